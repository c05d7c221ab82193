"""The catalog and the logs read from folders of raw files, line by line.

Files are read as text, so they stay splittable, and every line has its number:
damaged lines can be named exactly, and arrival order is file, then line.  Each
reader parses a line once, into its columns and ``refused``: the line itself where
no job can use it, otherwise null.  ``split_refused`` stores both in one write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from starmart import schemas
from starmart.schemas import CSV_SCHEMA, EVENT_COLUMNS, SONG_SCHEMA, STAGING_EVENTS
from starmart.sources.csv_files import CSV_LOG_OPTIONS
from starmart.sources.json_files import is_object, parsed_list, path_values, relative_name, well_formed

# where each staging column lies in an event's JSON object
EVENT_PATHS = [(k, f"$['{name}']", name.lower()) for k, name in enumerate(EVENT_COLUMNS, 1)]
_DAMAGED = "_damaged"


def numbered_lines(spark: SparkSession, folder: str, name_depth: int, pattern: str) -> DataFrame:
    """``source_file``, ``line_no`` (from 1) and ``line`` of every text line under ``folder``.

    A large file is read in several splits.  The lines of each split are counted
    first; the counts, one row per split, place its lines in the file.  Spark's
    driver has listed all splits anyway, so every task can hold them, and the
    text isn't shuffled.
    """
    text = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", pattern).text(folder)
            .select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("split"),
                    F.monotonically_increasing_id().alias("at"), F.col("value").alias("line")))
    splits = text.groupBy("path", "split").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("lines"))
    before = Window.partitionBy("path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    placed = splits.select("path", "split", "first", F.coalesce(F.sum("lines").over(before), F.lit(0)).alias("before"))
    return text.join(F.broadcast(placed), ["path", "split"]).select(
        relative_name(F.col("path"), name_depth).alias("source_file"),
        (F.col("before") + F.col("at") - F.col("first") + 1).cast("int").alias("line_no"), "line")


def read_catalog(spark: SparkSession, folder: str, name_depth: int = 5) -> DataFrame:
    """Catalog records from JSON files; refused are lines that hold none."""
    parsed = numbered_lines(spark, folder, name_depth, "*.json").select(
        "source_file", "line_no", F.when(~well_formed("line"), F.col("line")).alias("refused"),
        F.from_json("line", SONG_SCHEMA).alias("r"))
    return parsed.select("source_file", "line_no", "r.*", "refused")


def read_log(spark: SparkSession, folder: str, paths: list[tuple[int, str, str]] | None = None,
             name_depth: int = 4) -> DataFrame:
    """Events from JSON log files, under the log's own field names.

    Refused are damaged lines, events without a time and plays without a listener.
    """
    parsed = numbered_lines(spark, folder, name_depth, "*.json").withColumn("parsed", parsed_list(F.col("line")))
    staged = parsed.select("source_file", "line_no", "line", is_object(F.col("line"), F.col("parsed")).alias("whole"),
                           *path_values(F.col("parsed"), paths or EVENT_PATHS, STAGING_EVENTS))
    usable = F.col("whole") & F.col("ts").isNotNull() & (
        (F.col("page") != "NextSong") | F.col("userid").isNotNull() | F.col("page").isNull())
    return staged.select("source_file", "line_no", *[
        F.col(c.lower()).cast(t).alias(c) for c, t in schemas.EVENT_FIELDS], F.when(~usable, F.col("line")).alias("refused"))


def read_csv_log(spark: SparkSession, folder: str, name_depth: int = 2) -> DataFrame:
    """Rows of text from CSV log files with a header line each; refused are damaged lines."""
    lines = numbered_lines(spark, folder, name_depth, "*.csv").where("line_no > 1 and trim(line) <> ''")
    whole = StructType([*CSV_SCHEMA.fields, StructField(_DAMAGED, schemas.S)])
    options = CSV_LOG_OPTIONS | {"header": "false", "mode": "PERMISSIVE", "columnNameOfCorruptRecord": _DAMAGED}
    parsed = lines.select("source_file", "line_no", "line", F.from_csv("line", whole.simpleString()[7:-1].replace(
        ":", " "), options).alias("r"))
    return parsed.select("source_file", "line_no", *[
        F.coalesce(F.col(f"r.{c}"), F.lit("")).alias(c) for c in CSV_SCHEMA.fieldNames()],
        F.when(F.col(f"r.{_DAMAGED}").isNotNull(), F.col("line")).alias("refused"))


def split_refused(parsed: DataFrame, folder: str, refused_folder: str) -> DataFrame:
    """Store what a reader parsed in ``folder``, a new one, and return its usable rows.

    The refused lines are added to ``refused_folder`` with their file and number.
    """
    parsed.write.mode("errorifexists").parquet(folder)
    stored = parsed.sparkSession.read.schema(parsed.schema).parquet(folder)
    stored.where("refused is not null").select("source_file", "line_no", F.col("refused").alias("line")).write.mode(
        "append").parquet(refused_folder)
    return stored.where("refused is null").drop("refused")
