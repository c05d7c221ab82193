"""File-level readers: how many files a load covers, and the first record of each file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.schemas import SONG_SCHEMA
from starmart.sources.json_files import relative_name


def count_files(spark: SparkSession, folder: str, pattern: str = "*.json") -> DataFrame:
    """Number of files matching ``pattern`` at any depth under ``folder`` (one row).

    Only file paths are read (the binary-file source with no content column
    selected), so the count costs a listing, not a scan.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", pattern).load(folder).select("path"))
    return files.agg(F.count(F.lit(1)).alias("file_count"))


def scan_first_records(spark: SparkSession, folder: str, schema: StructType = SONG_SCHEMA,
                       pattern: str = "*.json", name_depth: int = 5) -> DataFrame:
    """The first JSON record of every file under ``folder``; later lines are ignored.

    Each file is read whole as one text value (catalog files hold one record,
    rarely two), cut at its first line break and parsed with ``schema``.
    """
    files = (spark.read.option("recursiveFileLookup", "true")
             .option("pathGlobFilter", pattern).text(folder, wholetext=True))
    first = F.substring_index(F.col("value"), "\n", 1)
    parsed = files.select(relative_name(F.col("_metadata.file_path"), name_depth)
                          .alias("source_file"), F.from_json(first, schema).alias("r"))
    return parsed.where(F.col("r").isNotNull()).select("source_file", "r.*")
