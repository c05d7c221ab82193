"""Keep the three serving tables current as daily CSV log files arrive.

The CSV folder is read as a file stream (files stay splittable).  The order
of lines is (file, block start of the split, position in the split), which
follows (file, line) order; a file is always read whole by one micro-batch.
Each batch writes, per table, its last row per key together with that
line-order key into the batch's partition; the current table keeps, per key,
the row latest in (file, line) order over all batches, so the result does not
depend on the order files were delivered in.  Rows whose key text is not an
integer go to a quarantine, and so do damaged lines, such as one cut off when
its file was delivered; the rest of the file is loaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from starmart import schemas
from starmart.operators.merge import last_per_key
from starmart.operators.relational import count_rows
from starmart.plans import serving
from starmart.schemas import CSV_SCHEMA
from starmart.sources.csv_files import CSV_LOG_OPTIONS
from starmart.sources.json_files import relative_name
from starmart.streaming.state import BatchLog

LINE_ORDER = ["source_file", "_block", "_pos"]
ORDER_FIELDS = [("source_file", schemas.S), ("_block", schemas.L), ("_pos", schemas.L)]
TABLE_SCHEMAS = {"song_in_session": schemas.SONG_IN_SESSION,
                 "song_in_user_and_session": schemas.SONG_IN_USER_AND_SESSION,
                 "user_by_song": schemas.USER_BY_SONG}
DAMAGED = "_damaged"  # the text of a line that doesn't have the declared fields
QUARANTINE = schemas.struct(("source_file", schemas.S), ("table_name", schemas.S),
                            ("raw", schemas.S))


class ServingState:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        order = [StructField(n, d) for n, d in ORDER_FIELDS]
        self.tables = {t.name: BatchLog(spark, f"{self.root}/{t.name}",
                                        StructType(TABLE_SCHEMAS[t.name].fields + order))
                       for t in serving.SERVING_TABLES}
        self.quarantine = BatchLog(spark, f"{self.root}/quarantine", QUARANTINE)

    def current(self, name: str) -> DataFrame:
        table = next(t for t in serving.SERVING_TABLES if t.name == name)
        return last_per_key(self.tables[name].read(), table.key, LINE_ORDER, table.columns)


def serve_batch(state: ServingState, rows: DataFrame, batch_id: int) -> None:
    """Merge one micro-batch of CSV rows; safe to run again for the same batch id."""
    damaged = rows.where(F.col(DAMAGED).isNotNull()).select(
        "source_file", F.lit("csv_line").alias("table_name"), F.col(DAMAGED).alias("raw"))
    ordered = (rows.withColumn("_pos", F.monotonically_increasing_id())
               .where(F.col(DAMAGED).isNull()).drop(DAMAGED))
    extract = serving.play_extract(ordered, LINE_ORDER)
    bad = [damaged]
    for table in serving.SERVING_TABLES:
        good, quarantine = serving.typed_rows(extract, table, LINE_ORDER)
        latest = last_per_key(good.withColumns({f"_k{i}": F.col(c) for i, c in
                                                 enumerate(LINE_ORDER)}),
                              table.key, LINE_ORDER,
                              [*table.columns, "_k0", "_k1", "_k2"])
        state.tables[table.name].write(
            latest.withColumnsRenamed({f"_k{i}": c for i, c in enumerate(LINE_ORDER)}),
            batch_id)
        bad.append(quarantine.select("source_file", "table_name", "raw"))
    out = bad[0]
    for b in bad[1:]:
        out = out.unionByName(b)
    state.quarantine.write(out, batch_id)


def csv_stream(spark: SparkSession, csv_dir: str, glob: str = "*.csv",
               files_per_batch: int | None = None, name_depth: int = 2) -> DataFrame:
    """New CSV log files under ``csv_dir`` as a stream of text rows."""
    reader = spark.readStream.schema(StructType([*CSV_SCHEMA.fields, StructField(DAMAGED, schemas.S)]))
    options = CSV_LOG_OPTIONS | {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": DAMAGED}
    for k, v in options.items():
        reader = reader.option(k, v)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.csv(f"{csv_dir.rstrip('/')}/{glob}")
    return stream.select(relative_name(F.col("_metadata.file_path"), name_depth)
                         .alias("source_file"),
                         F.col("_metadata.file_block_start").alias("_block"), DAMAGED,
                         *[F.coalesce(F.col(c), F.lit("")).alias(c)
                           for c in CSV_SCHEMA.fieldNames()])


def incremental_serving(spark: SparkSession, csv_dir: str, root: str, checkpoint: str,
                        files_per_batch: int | None = None, glob: str = "*.csv"
                        ) -> DataFrame:
    """Merge every CSV file not merged yet, then return the serving tables' row counts."""
    state = ServingState(spark, root)

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist()
        try:
            serve_batch(state, rows, batch_id)
        finally:
            rows.unpersist()

    query = (csv_stream(spark, csv_dir, glob, files_per_batch).writeStream
             .foreachBatch(process).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return count_rows({t.name: state.current(t.name) for t in serving.SERVING_TABLES})
