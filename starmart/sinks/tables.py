"""Persistent tables in the session catalog, stored as Parquet under one root.

Parquet tables have no MERGE, DELETE or TRUNCATE for external data, so every
change other than an append is written as a new version folder and the table
is then pointed at it.  A failed write leaves the table on its previous
version, and no write ever overwrites a folder its own plan is still reading.

Each switch to a new version is also recorded in a small log under the root
(``_versions``: table, folder, schema, layout, time).  A store opened on the
same root by a later application registers the latest version of every table
again, so jobs find their tables without a persistent metastore.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.functions.casts import cast_on_insert
from starmart.operators.keys import key_serial_counted
from starmart.schemas import I, L, S, struct
from starmart.sinks import storage

LOAD_MODES = ("insert", "delete")
SEQUENCES = struct(("table_name", S), ("last_id", L), ("committed_ms", L))
VERSIONS = struct(("table_name", S), ("path", S), ("schema_json", S), ("bucket_column", S),
                  ("sort_columns", S), ("buckets", I), ("committed_ms", L))


class TableStore:
    """A namespace of tables (one catalog database) stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database or f"starmart_{uuid.uuid4().hex[:10]}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` "
                  f"LOCATION '{self.root}/_catalog'")
        self._restore()

    # version log

    def _log(self, table: str, path: str, schema: StructType, bucket_column: str | None = None,
             sort_columns: Sequence[str] = (), buckets: int | None = None) -> None:
        row = (table, path, schema.json(), bucket_column, ",".join(sort_columns), buckets,
               time.time_ns() // 1_000_000)
        self.spark.createDataFrame([row], VERSIONS).coalesce(1).write.mode("append") \
            .parquet(f"{self.root}/_versions")

    def _restore(self) -> None:
        """Register the latest logged version of every table absent from the catalog."""
        try:
            log = self.spark.read.schema(VERSIONS).parquet(f"{self.root}/_versions")
            latest = (log.groupBy("table_name")
                      .agg(F.max_by(F.struct(*VERSIONS.fieldNames()), "committed_ms")
                           .alias("v"))
                      .select("v.*").collect())
        except AnalysisException:
            return
        for v in latest:
            if self.exists(v["table_name"]) or not v["path"]:
                continue
            schema = StructType.fromJson(json.loads(v["schema_json"]))
            self._register(v["table_name"], v["path"], schema, v["bucket_column"],
                           [c for c in (v["sort_columns"] or "").split(",") if c],
                           v["buckets"])

    def _register(self, table: str, path: str, schema: StructType,
                  bucket_column: str | None = None, sort_columns: Sequence[str] = (),
                  buckets: int | None = None) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name(table)}")
        if bucket_column:
            cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
            sort = ", ".join(f"`{c}`" for c in sort_columns)
            self.spark.sql(f"CREATE TABLE {self.name(table)} ({cols}) USING parquet "
                           f"CLUSTERED BY (`{bucket_column}`) "
                           + (f"SORTED BY ({sort}) " if sort else "")
                           + f"INTO {buckets} BUCKETS LOCATION '{path}'")
        else:
            self.spark.catalog.createTable(f"{self.database}.{table}", path=path,
                                           source="parquet", schema=schema)

    # serial keys

    def last_id(self, table: str, id_col: str) -> int:
        """The largest id stored in ``table`` (0 when empty).

        The last id is logged after every append; only rows above the logged
        value are then searched.  That filter reaches the Parquet reader, whose
        row-group statistics skip every row group at or below it, so the cost no
        longer grows with the table; and the answer stays exact when a run stopped
        after appending but before logging.
        """
        hint = 0
        try:
            log = self.spark.read.schema(SEQUENCES).parquet(f"{self.root}/_sequences")
            row = (log.where(F.col("table_name") == table)
                   .agg(F.max_by("last_id", "committed_ms")).first())
            hint = int(row[0]) if row and row[0] is not None else 0
        except AnalysisException:
            pass
        newer = self.read(table).where(F.col(id_col) > F.lit(hint)).agg(F.max(id_col)).first()[0]
        return max(hint, int(newer)) if newer is not None else hint

    def log_last_id(self, table: str, last_id: int) -> None:
        row = (table, int(last_id), time.time_ns() // 1_000_000)
        self.spark.createDataFrame([row], SEQUENCES).coalesce(1).write.mode("append") \
            .parquet(f"{self.root}/_sequences")

    # tables

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{table}")

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    def read_if_exists(self, table: str) -> DataFrame | None:
        return self.read(table) if self.exists(table) else None

    def schema(self, table: str) -> StructType:
        return self.read(table).schema

    def _new_version(self, table: str) -> str:
        return storage.made_here(f"{self.root}/{table}/v-{uuid.uuid4().hex[:12]}")

    def folder(self, table: str) -> str:
        """Where the rows of ``table`` lie now."""
        described = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name(table)}")
        return described.where("col_name = 'Location'").first()["data_type"]

    def remove_earlier_versions(self, table: str) -> list[str]:
        """Remove the versions of ``table`` before the current one; returns the folders left.

        Only folders made by this run are removed (see ``starmart.sinks.storage``).
        """
        current = self.folder(table).rsplit("/", 1)[-1]
        earlier = [f for f in storage.subfolders(self.spark, f"{self.root}/{table}") if f.rsplit("/", 1)[-1] != current]
        return [f for f in earlier if not storage.remove(self.spark, f)]

    def _point(self, table: str, path: str, schema: StructType) -> None:
        # Dropping an external table keeps its files; the new version is complete.
        self._register(table, path, schema)
        self._log(table, path, schema)

    def create(self, table: str, schema: StructType) -> None:
        """Create an empty table with ``schema`` when it is absent."""
        if self.exists(table):
            return
        path = self._new_version(table)
        self.spark.createDataFrame([], schema).write.mode("errorifexists").parquet(path)
        self._point(table, path, schema)

    def drop(self, table: str) -> None:
        """Remove a table from the namespace (its stored versions are left in place)."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name(table)}")
        self._log(table, "", StructType([]))

    def reset(self, tables: dict[str, StructType]) -> None:
        """Drop every given table and create it again, empty, with its schema."""
        for table in tables:
            self.drop(table)
        for table, schema in tables.items():
            self.create(table, schema)

    def replace(self, table: str, rows: DataFrame, schema: StructType | None = None) -> None:
        """Replace a table's rows: write a new version, then switch to it."""
        schema = schema or (self.schema(table) if self.exists(table) else rows.schema)
        conformed = cast_on_insert(rows, schema)
        path = self._new_version(table)
        conformed.write.mode("errorifexists").parquet(path)
        self._point(table, path, schema)

    def append(self, table: str, rows: DataFrame, columns: Sequence[str] | None = None) -> None:
        """Append rows bound by position to the table's columns (cast to its types).

        With ``columns``, each value goes to the column named at its place, and
        columns that aren't named are null.  A list that names an unknown column,
        names one twice or doesn't fit the rows is refused before anything is stored.
        """
        schema = self.schema(table)
        if columns is not None:
            unknown = sorted(set(columns) - set(schema.fieldNames()))
            if unknown or len(set(columns)) != len(columns) or len(columns) != len(rows.columns):
                raise ValueError(f"column list {list(columns)} doesn't fit table {table!r} and "
                                 f"rows of {len(rows.columns)} columns; unknown: {unknown}")
            named = rows.toDF(*columns)
            rows = named.select(*[F.col(f.name) if f.name in columns else F.lit(None).cast(f.dataType).alias(f.name)
                                  for f in schema.fields])
        conformed = cast_on_insert(rows, schema)
        conformed.write.insertInto(self.name(table), overwrite=False)

    def append_keyed(self, table: str, rows: DataFrame, columns: Sequence[str], key: str) -> None:
        """Append by column list, the table numbering ``key`` on from its largest value."""
        if key in columns:
            raise ValueError(f"{key!r} is generated and can't be in the column list")
        start = self.last_id(table, key)
        self.append(table, rows.limit(0), columns)  # refuses a wrong list before rows are computed
        keyed, count = key_serial_counted(rows.toDF(*columns), [], key, start)
        self.append(table, keyed.select(key, *columns), [key, *columns])
        self.log_last_id(table, start + count)

    def load(self, table: str, rows: DataFrame | None, mode: str = "insert") -> None:
        """Load a query result: ``insert`` appends it, ``delete`` empties the table
        (and does not reload it)."""
        if mode not in LOAD_MODES:
            raise ValueError(f"unknown load mode {mode!r}; expected one of {LOAD_MODES}")
        if mode == "insert":
            self.append(table, rows)
        else:
            self.clear(table)

    def clear(self, table: str) -> None:
        """Empty a table, keeping its columns and types."""
        schema = self.schema(table)
        self.replace(table, self.spark.createDataFrame([], schema), schema)

    def save_bucketed(self, table: str, rows: DataFrame, dist_key: str,
                      sort_key: Sequence[str], buckets: int | None = None,
                      mode: str = "append") -> None:
        """Store (or append to) a table bucketed by ``dist_key``, each bucket sorted.

        A stored table keeps its number of buckets; a new one has ``buckets``, by
        default as many as there are shuffle partitions.
        """
        from starmart.sinks.layout import save_dist_sort
        if self.exists(table):
            rows = cast_on_insert(rows, self.schema(table))
            described = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name(table)}")
            stored = described.where("col_name = 'Num Buckets'").first()
            buckets = int(stored["data_type"]) if stored else buckets
        buckets = buckets or int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        path = f"{self.root}/{table}/bucketed"
        save_dist_sort(rows, f"{self.database}.{table}", dist_key, sort_key, buckets, mode,
                       path=path)
        self._log(table, path, self.schema(table), dist_key, sort_key, buckets)

    def save_sorted(self, table: str, rows: DataFrame, sort_key: Sequence[str],
                    mode: str = "append") -> None:
        """Store (or append to) a table range-partitioned and sorted by ``sort_key``."""
        from starmart.sinks.layout import save_dist_sort
        if self.exists(table):
            rows = cast_on_insert(rows, self.schema(table))
        path = f"{self.root}/{table}/sorted"
        save_dist_sort(rows, f"{self.database}.{table}", None, sort_key, mode=mode, path=path)
        self._log(table, path, self.schema(table))


def jdbc_write(rows: DataFrame, url: str, table: str, properties: dict | None = None,
               mode: str = "overwrite") -> None:
    """Write rows to a relational database table over a JDBC connection.

    Each task opens its own connection and inserts its partition in batches.
    """
    rows.write.jdbc(url, table, mode=mode, properties=properties or {})


def jdbc_query(spark: SparkSession, url: str, query: str, properties: dict | None = None,
               parts: tuple[str, int, int, int] | None = None) -> DataFrame:
    """Read the result of a query over JDBC.

    ``parts`` (column, lowest value, highest value, number) splits it into ranges
    of an integer column, each read over a connection of its own.
    """
    reader = spark.read.format("jdbc").option("url", url).options(**(properties or {}))
    if not parts:
        return reader.option("query", query).load()
    names = ("partitionColumn", "lowerBound", "upperBound", "numPartitions")
    return (reader.option("dbtable", f"({query}) part")
            .options(**dict(zip(names, map(str, parts)))).load())
