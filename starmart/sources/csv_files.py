"""CSV readers for folders of daily log files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.schemas import CSV_SCHEMA
from starmart.sources.json_files import relative_name

# UTF-8, a header per file, quoted fields with doubled inner quotes, no trimming.
CSV_LOG_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}


def scan_csv_dir(spark: SparkSession, folder: str, schema: StructType = CSV_SCHEMA,
                 name_depth: int = 2, pattern: str = "*.csv", multi_line: bool = False
                 ) -> DataFrame:
    """Read every CSV file under ``folder`` into text columns, skipping each header.

    Fields keep their text exactly (no trimming, quoted commas and doubled
    quotes decoded); an empty field reads as the empty string.  Files stay
    splittable unless ``multi_line`` is set for values holding line breaks.
    ``source_file`` is the file's last ``name_depth`` path segments.
    """
    reader = spark.read.schema(schema).option("recursiveFileLookup", "true") \
        .option("pathGlobFilter", pattern).option("multiLine", str(multi_line).lower())
    for k, v in CSV_LOG_OPTIONS.items():
        reader = reader.option(k, v)
    df = reader.csv(folder)
    return df.select(relative_name(F.col("_metadata.file_path"), name_depth)
                     .alias("source_file"),
                     *[F.coalesce(F.col(f), F.lit("")).alias(f) for f in schema.fieldNames()])
