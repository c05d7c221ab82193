"""File writers: quoted CSV extracts and Parquet datasets, and their readers."""

from __future__ import annotations

import os
import re
import sys
import uuid
from collections.abc import Iterator, Sequence
from itertools import groupby
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from starmart.sinks import storage

# Python workers get this module's functions by value: they need not have the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# CSV conventions of the play extract: header, every field in double quotes,
# inner quotes doubled, spaces kept, empty values as "".
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": '""',
    "encoding": "UTF-8",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    "mode": "FAILFAST",
    "encoding": "UTF-8",
}

_OPEN_WRITERS = "spark.sql.maxConcurrentOutputFileWriters"
OPEN_FOLDERS = 24


def write_csv_quoted(rows: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write rows as CSV files with a header line and every field quoted (by default
    into a folder that does not exist yet)."""
    writer = rows.write.mode(mode)
    for k, v in CSV_OPTIONS.items():
        writer = writer.option(k, v)
    writer.csv(path)


def read_csv_quoted(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV written by ``write_csv_quoted`` (or any quoted UTF-8 CSV) as text columns.

    CSV text has no nulls: an empty field, quoted or not, reads back as the
    empty string.
    """
    reader = spark.read.schema(schema)
    for k, v in CSV_READ_OPTIONS.items():
        reader = reader.option(k, v)
    df = reader.csv(path)
    return df.select(*[F.coalesce(F.col(f.name), F.lit("")).alias(f.name)
                       if f.dataType.simpleString() == "string" else F.col(f.name)
                       for f in schema.fields])


def laid_out_for_folders(rows: DataFrame, columns: Sequence[str], spread: Sequence[str] = (),
                         partitions: int | None = None) -> DataFrame:
    """Rows arranged for a write with one folder per value of ``columns``.

    Both ways split a hot folder (a prolific artist, a busy month) over tasks:

    * with ``spread`` columns (layouts with many small folders), rows are
      range-partitioned on the folder columns then ``spread``: each task writes
      a contiguous run of folders, all tasks in parallel.  Sampling the ranges
      reads the input once more, so use it where the input is cheap (a
      distinct over the catalog), not for a large join result;
    * without, a ``rebalance`` shuffle on the folder columns: adaptive execution
      splits skewed partitions and merges small ones, with no extra pass.
    """
    if spread:
        n = partitions or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return rows.repartitionByRange(n, *columns, *spread)
    return rows.hint("rebalance", *columns)


def write_parquet_overwrite(rows: DataFrame, path: str) -> None:
    """Write ``rows`` as an unpartitioned Parquet dataset at ``path``, replacing what an
    earlier write of the same run put there.  Replacing across runs goes through
    ``starmart.sinks.datasets.DatasetRoot``, which moves earlier output aside."""
    rows.write.mode("overwrite").parquet(path)


def write_few_folders(rows: DataFrame, path: str, columns: Sequence[str]) -> None:
    """Write ``rows`` as a new Parquet dataset at ``path`` with few folders, from the tasks that make them.

    For results far larger than their inputs, such as a join that fans out: nothing is
    shuffled or sorted after the join, and since equal values that follow one another
    take next to no space (numbers that rise evenly neither, in the format's second
    version), the files stay small.  Each task keeps ``OPEN_FOLDERS`` files open; only
    rows of further folders are sorted.
    """
    spark = rows.sparkSession
    before = spark.conf.get(_OPEN_WRITERS)
    spark.conf.set(_OPEN_WRITERS, str(OPEN_FOLDERS))
    try:
        (rows.write.mode("errorifexists").option("parquet.writer.version", "v2").option("compression", "zstd")
         .partitionBy(*columns).parquet(path))
    finally:
        spark.conf.set(_OPEN_WRITERS, before)


def write_new_folders(rows: DataFrame, path: str, columns: Sequence[str], spread: Sequence[str] = (),
                      partitions: int | None = None) -> None:
    """Write ``rows`` as a new Parquet dataset at ``path``, one folder per value of ``columns``
    (laid out by ``laid_out_for_folders``).

    Layouts with many small folders (those with ``spread`` columns) are written from
    Python where ``path`` is a mounted folder: there Spark's own writer starts a
    ``chmod`` process for every file and every folder, which takes far longer than the rows.
    """
    laid_out = laid_out_for_folders(rows, columns, spread, partitions)
    folder = storage.mounted(rows.sparkSession, path) if spread else None
    if folder is None:
        laid_out.write.mode("errorifexists").partitionBy(*columns).parquet(path)
    else:
        storage.make_folder(rows.sparkSession, path)
        _write_small_folders(laid_out, folder, columns)


# what may not stand in a folder name as it is, and what a null or empty value is called
_ESCAPED = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""")
_NO_VALUE = "__HIVE_DEFAULT_PARTITION__"
_ROWS_TOGETHER = 10_000  # rows of small files handed to Spark at once


def _folder(names: Sequence[str], values: Sequence[str | None]) -> str:
    def escaped(text: str) -> str:
        return _ESCAPED.sub(lambda c: f"%{ord(c[0]):02X}", text)
    return "/".join(f"{escaped(n)}={escaped(v) if v else _NO_VALUE}" for n, v in zip(names, values))


def _write_small_folders(rows: DataFrame, root: str, columns: Sequence[str]) -> None:
    """Each task writes its rows to one file in each of their folders.

    A file gets its name when it is complete, and a repeated task gives its files the same names.
    """
    keys = [f"_folder_{k}" for k in range(len(columns))]
    kept = [c for c in rows.columns if c not in columns]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, attempt = f"part-{TaskContext.get().partitionId():05d}.snappy.parquet", uuid.uuid4().hex[:8]
        values, writer, files = None, None, 0

        def finish() -> None:
            if writer:
                writer.close()
                os.replace(f"{folder}/.{attempt}-{name}", f"{folder}/{name}")

        for batch in batches:
            data, start = batch.select(kept), 0
            for of, same in groupby(zip(*[batch.column(k).to_pylist() for k in keys])):
                n = sum(1 for _ in same)
                if of != values:
                    finish()
                    values, folder, files = of, f"{root}/{_folder(columns, of)}", files + 1
                    os.makedirs(folder, exist_ok=True)
                    writer = pq.ParquetWriter(f"{folder}/.{attempt}-{name}", data.schema, store_schema=False)
                writer.write_batch(data.slice(start, n))
                start += n
        finish()
        yield pa.RecordBatch.from_pydict({"files": pa.array([files], pa.int64())})

    named = rows.select(*kept, *[F.col(c).cast("string").alias(k) for c, k in zip(columns, keys)])
    named.sortWithinPartitions(*keys).mapInArrow(write, "files long").agg(F.sum("files")).collect()


def write_parquet_partitioned(rows: DataFrame, path: str, columns: Sequence[str],
                              spread: Sequence[str] = (), partitions: int | None = None) -> None:
    """Write ``rows`` as a Parquet dataset at ``path``, one folder per value of ``columns``
    (see ``write_new_folders``), replacing what an earlier write of the same run put there."""
    spark = rows.sparkSession
    staged = storage.made_here(f"{path.rstrip('/')}-{uuid.uuid4().hex[:12]}")
    write_new_folders(rows, staged, columns, spread, partitions)
    if not storage.remove(spark, path):
        raise FileExistsError(f"{path} wasn't written by this run and won't be replaced")
    storage.move(spark, staged, path)
    spark.catalog.refreshByPath(path)


def _read_small_folders(spark: SparkSession, root: str, schema: StructType, columns: Sequence[str]) -> DataFrame:
    """The rows of all folders under ``root``, which tasks list and read; ``columns`` come from the folders' names."""
    kept = [f for f in schema.fields if f.name not in columns]
    names, keys = [f.name for f in kept], [f"_folder_{k}" for k in range(len(columns))]

    def inside(folder: str, depth: int) -> Iterator[str]:
        if not depth:
            yield folder
            return
        with os.scandir(f"{root}/{folder}") as entries:
            found = sorted(e.name for e in entries if "=" in e.name and e.name[0] not in "._")
        for name in found:
            yield from inside(f"{folder}/{name}" if folder else name, depth - 1)

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for outer in batch.column(0).to_pylist():
                yield pa.RecordBatch.from_pydict({"folder": pa.array(inside(outer, len(columns) - 1), pa.string())})

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, values, size = [], [], 0

        def together() -> Iterator[pa.RecordBatch]:
            of = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
            table = pa.Table.from_batches(parts)
            for key, texts in zip(keys, zip(*values)):
                table = table.append_column(key, pa.array(texts, pa.string()).take(pa.array(of)))
            return iter(table.combine_chunks().to_batches())

        for batch in batches:
            for folder in batch.column(0).to_pylist():
                texts = [unquote(level.split("=", 1)[1]) for level in folder.split("/")]
                with os.scandir(f"{root}/{folder}") as entries:
                    files = sorted(e.path for e in entries if e.name[0] not in "._")
                for file in files:
                    with pq.ParquetFile(file) as stored:
                        for rows in stored.iter_batches(_ROWS_TOGETHER, columns=names, use_threads=False):
                            parts.append(rows.select(names))
                            values.append([None if text == _NO_VALUE else text for text in texts])
                            size += len(rows)
                            if size >= _ROWS_TOGETHER:
                                yield from together()
                                parts, values, size = [], [], 0
        if parts:
            yield from together()

    outer = spark.createDataFrame([(name,) for name in inside("", 1)], "folder string")
    folders = outer.mapInArrow(list_folders, "folder string").repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions")))
    rows = folders.mapInArrow(read, StructType([*kept, *[StructField(k, StringType()) for k in keys]]))
    return rows.select(*[F.col(keys[columns.index(f.name)]).cast(f.dataType).alias(f.name)
                         if f.name in columns else F.col(f.name) for f in schema.fields])


def read_parquet(spark: SparkSession, path: str, schema: StructType | None = None,
                 small_folders: Sequence[str] = ()) -> DataFrame:
    """Read a (possibly partitioned) Parquet dataset.

    With a declared schema, partition columns come back with their declared
    types: a text id '007' stays '007', and the null partition comes back null.

    ``small_folders`` names the partition columns of a layout with many small folders.
    Where ``path`` is a mounted folder these are listed and read from Python: there
    Spark's own reader takes some milliseconds to open a file, far longer than its rows.
    """
    if schema is None:
        return spark.read.parquet(path)
    folder = storage.mounted(spark, path) if small_folders else None
    if folder is not None:
        return _read_small_folders(spark, folder, schema, list(small_folders))
    # partition columns come back last; restore the declared column order
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
