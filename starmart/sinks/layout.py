"""Storage layouts: keyed tables grouped and sorted, star tables bucketed and sorted."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from starmart.sinks.files import read_parquet


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def sorted_ranges(df: DataFrame, key: Sequence[str], partitions: int | None = None
                  ) -> DataFrame:
    """Range-partition on the whole key and sort each partition by it.

    Ranging over the full (partition key, clustering key) rather than the
    partition key alone splits a hot partition key (a listener with a tenth
    of all rows) over consecutive files instead of one task; its rows still
    sit together, in order, in adjacent files.
    """
    n = partitions or _partitions(df)
    return df.repartitionByRange(n, *key).sortWithinPartitions(*key)


def layout_partition_cluster(df: DataFrame, path: str, partition_key: Sequence[str],
                             clustering_key: Sequence[str], partitions: int | None = None
                             ) -> DataFrame:
    """Store a keyed table grouped by partition key and ascending by clustering key.

    Each Parquet file covers a contiguous key range, so min/max statistics let
    a keyed read skip every file but the ones holding its key.  Returns the
    stored table read back.  ``path`` must not exist yet.
    """
    key = [*partition_key, *clustering_key]
    sorted_ranges(df, key, partitions).write.mode("errorifexists").parquet(path)
    return read_parquet(df.sparkSession, path, df.schema)


def save_dist_sort(df: DataFrame, table: str, dist_key: str | None, sort_key: Sequence[str],
                   buckets: int = 8, mode: str = "errorifexists", path: str | None = None) -> None:
    """Store a persistent table co-located by a distribution key and sorted by a sort key.

    With a distribution key the table is bucketed: rows with equal key share a
    bucket, so joins on that key read matching buckets without a shuffle, and
    each bucket file ascends by the sort key.  Without one, rows are range
    partitioned on the sort key and each file ascends by it.
    """
    writer_df = df if dist_key else sorted_ranges(df, sort_key)
    writer = writer_df.write.mode(mode).format("parquet")
    if path:
        writer = writer.option("path", path)
    if dist_key:
        writer = writer.bucketBy(buckets, dist_key).sortBy(*sort_key)
    writer.saveAsTable(table)
