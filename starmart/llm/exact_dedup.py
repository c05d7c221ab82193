"""Exact deduplication of an incoming batch against an immutable snapshot.

The snapshot's text digests are dealt into buckets, each with a static
binary-fuse filter.  Distinct digests of the batch are screened by their
bucket's filter: most are new and touch nothing else.  Only the positives are
joined with the snapshot's exact digests, and the texts behind each match are
compared byte by byte.  Copies inside the batch are grouped among themselves.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import fuse_filter
from starmart.llm.corpus import by_row, keyed, one_of_each, read_documents, stored

DIGESTS_PER_FILTER = 4096  # digests in one bucket, on average


def _keys(digests: pd.Series) -> np.ndarray:
    """The first eight bytes of each digest as an unsigned number."""
    return np.frombuffer(b"".join(d[:8] for d in digests), np.uint64)


def _filter_of(rows: pd.DataFrame) -> pd.DataFrame:
    built = fuse_filter.build(_keys(rows["digest"]))
    return pd.DataFrame([(rows["bucket"].iloc[0], *built)],
                        columns=["bucket", *fuse_filter.FuseFilter._fields])


def _screened(rows: pd.DataFrame, filters: pd.DataFrame) -> pd.DataFrame:
    """The rows whose digest the bucket's filter may hold."""
    if rows.empty or filters.empty:
        return rows[["digest"]].iloc[:0]
    f = filters.iloc[0]
    built = fuse_filter.FuseFilter(int(f.seed), int(f.segment), int(f.starts), f.slots)
    return rows.loc[fuse_filter.contains(built, _keys(rows["digest"])), ["digest"]]


def _same_bytes(matches: DataFrame, texts: DataFrame) -> DataFrame:
    """Of matches (digest, old_id, new_id), those whose two texts are equal."""
    ids = matches.select("digest", F.explode(F.array("old_id", "new_id")).alias("doc_id"))
    pair = texts.join(ids.hint("shuffle_hash"), "doc_id").groupBy("digest")
    equal = pair.agg(F.min("text").alias("low"), F.max("text").alias("high"))
    return equal.where(F.col("low") == F.col("high")).select("digest")


def exact_dedup(snapshot: DataFrame, batch: DataFrame) -> DataFrame:
    """Groups of equal texts over ``snapshot`` and ``batch``; the largest ``doc_id`` stays.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the document of its
    group that stays), ``group_size``, ``kept`` and ``text_sha256``.  A null
    text counts as the empty text.  Rows without a ``doc_id`` are counted in
    their group and stay only where no row of the group has one.
    """
    spark = snapshot.sparkSession
    text = F.coalesce(F.col("text"), F.lit("")).alias("text")
    docs = (snapshot.select("doc_id", text, F.lit(False).alias("incoming"))
            .unionByName(batch.select("doc_id", text, F.lit(True).alias("incoming"))))
    rows = stored(docs.select("doc_id", "incoming", F.unhex(F.sha2("text", 256)).alias("digest")),
                  "digests")
    groups = stored(rows.groupBy("digest", "incoming")
                    .agg(F.count(F.lit(1)).alias("size"), F.max("doc_id").alias("newest")),
                    "digest-groups")
    old, new = groups.where("not incoming"), groups.where("incoming")

    buckets = old.count() // DIGESTS_PER_FILTER + 1
    bucket = F.pmod(F.xxhash64("digest"), F.lit(buckets)).alias("bucket")
    filters = old.select("digest", bucket).groupBy("bucket").applyInPandas(
        _filter_of, "bucket long, seed long, segment long, starts long, slots binary")
    positives = (new.select("digest", bucket).groupBy("bucket")
                 .cogroup(filters.groupBy("bucket")).applyInPandas(_screened, "digest binary"))
    matches = stored(
        positives.join(old.select("digest", F.col("newest").alias("old_id"),
                                  F.col("size").alias("old_size")), "digest")
        .join(new.select("digest", F.col("newest").alias("new_id"),
                         F.col("size").alias("new_size")), "digest"), "digest-matches")
    checked = matches.join(_same_bytes(matches, docs.select("doc_id", "text")), "digest").select(
        "digest", F.greatest("old_id", "new_id").alias("shared_id"),
        (F.col("old_size") + F.col("new_size")).alias("shared_size"))

    decided = stored(groups.join(checked, "digest", "left").select(
        "digest", "incoming", F.coalesce("shared_id", "newest").alias("keep_id"),
        F.coalesce("shared_size", "size").alias("group_size")), "digest-decisions")
    return rows.join(decided, ["digest", "incoming"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def _by_age(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into the older half of the id range (the snapshot) and the newer (the batch)."""
    low, high = docs.agg(F.min("doc_id"), F.max("doc_id")).first()
    newer = F.coalesce(F.col("doc_id") > F.lit(((low or 0) + (high or 0)) // 2), F.lit(True))
    return docs.where(~newer), docs.where(newer)


def exact_dedup_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicate the newer half of the documents against the older half, as one result."""
    return exact_dedup(*_by_age(read_documents(spark, tables_dir)))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that stay of each group of equal texts, with all their columns."""
    rows = keyed(docs)
    groups = exact_dedup(*_by_age(by_row(rows))).withColumnRenamed("keep_id", "of_group")
    return one_of_each(rows, groups, newest=True)
