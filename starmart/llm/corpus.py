"""Reading documents, keeping intermediate tables, and choosing documents row by row."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.session import new_run_dir

# Spark 4.1 and later delete a query's shuffle files at its end; earlier ones ignore it
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

ROW_KEY = "row_key"
_ROW_BITS = 40  # a row key is its file's number above this many bits of the row's place in the file


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def batch_by_size(spark: SparkSession) -> None:
    """Hand texts to Python in batches of about 8 MB: Spark's 10,000 rows may be any size when texts are long."""
    spark.conf.set(BATCH_BYTES, str(8 << 20))


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to a fresh folder of the cluster's shared storage and read them back.

    Later steps then start from files: nothing is computed twice, a lost
    executor costs only its running tasks, and joins on the stored rows can be
    split by adaptive execution when one key holds many of them.
    """
    spark = rows.sparkSession
    path = new_run_dir(spark, purpose)
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")  # the written rows replace the shuffles behind them
    try:
        rows.write.parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(rows.schema).parquet(path)


def whole_row(docs: DataFrame) -> Column:
    """All columns of ``docs`` in one, so that none can clash with those added beside it."""
    return F.struct(*[F.col(f"`{c}`") for c in docs.columns])


def keyed(docs: DataFrame) -> DataFrame:
    """``row_key``, which no two rows share, and ``doc``: the row itself, whatever its columns are called.

    A ``doc_id`` may be null or come twice, so rows are told apart by this key.  It
    follows from where a row stands in its Parquet file, so reading the files again
    gives the same keys.  Rows that don't come from such files are stored first.
    """
    batch_by_size(docs.sparkSession)
    try:
        at = docs.metadataColumn("_metadata")
        placed = docs.select(at["file_path"].alias("path"), at["row_index"].alias("place"), whole_row(docs).alias("doc"))
    except AnalysisException:
        return keyed(stored(docs, "documents"))
    files = sorted(r[0] for r in placed.select("path").distinct().collect())
    numbers = docs.sparkSession.createDataFrame([*enumerate(files)], "number long, path string")
    # one short row per file, which the driver has listed anyway; without the hint texts would be shuffled by file
    return placed.join(F.broadcast(numbers), "path").select(
        (F.shiftleft("number", _ROW_BITS) + F.col("place")).alias(ROW_KEY), "doc")


def by_row(rows: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of keyed rows, with the row key as ``doc_id``, for operators that go by it."""
    return rows.select(F.col(ROW_KEY).alias("doc_id"), "doc.text")


def one_of_each(rows: DataFrame, groups: DataFrame, newest: bool) -> DataFrame:
    """One document of each group: that of the largest or smallest ``doc_id``, without one only if none has any.

    ``groups`` has the row key as ``doc_id``, and ``of_group``.  What is looked up for
    each document is the list of those that go; only where that list is too long to
    be held by every task are texts shuffled.
    """
    members = groups.select(F.col("doc_id").alias(ROW_KEY), "of_group").join(
        rows.select(ROW_KEY, F.col("doc.doc_id").alias("id")), ROW_KEY)
    sign = 1 if newest else -1
    rank = F.struct((F.col("id") * sign).alias("id"), (F.col(ROW_KEY) * sign).alias("key"))  # null is smallest
    best = members.groupBy("of_group").agg(F.max(rank).alias("best"), F.count(F.lit(1)).alias("n")).where("n > 1")
    gone = stored(members.join(best, "of_group").where(F.col("best.key") * sign != F.col(ROW_KEY)).select(ROW_KEY), "copies")
    return rows.join(gone, ROW_KEY, "left_anti").select("doc.*")
