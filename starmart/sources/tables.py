"""Read the service's input tables (Parquet, one folder per data set)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.schemas import INPUT_SCHEMAS
from starmart.session import bound_tasks
from starmart.sinks import storage


def read_input(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read input table ``name`` from ``tables_dir`` with its declared schema.

    The declared schema keeps the scan's column pruning and filter pushdown:
    a query selecting two columns reads two columns.
    """
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    bound_tasks(spark, storage.size(spark, path))
    reader = spark.read
    if name in INPUT_SCHEMAS:
        reader = reader.schema(INPUT_SCHEMAS[name])
    return reader.parquet(path)


def song_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_input(spark, tables_dir, "song_records")


def listen_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_input(spark, tables_dir, "listen_events")


def event_csv_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_input(spark, tables_dir, "event_csv_rows")


def log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_input(spark, tables_dir, "log_lines")


def event_json_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_input(spark, tables_dir, "event_json_paths")
