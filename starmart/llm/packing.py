"""Packing documents into training batches with little padding.

Documents are cut into sequences of at most ``MAX_TOKENS`` tokens.  A global
histogram of sequence lengths (one row per length, whatever the corpus size)
goes to the driver, where dynamic programming finds the bucket boundaries with
the least padding.  Inside each bucket, every task fills batches up to the
token budget.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from starmart.llm.corpus import ROW_KEY, keyed, read_documents, stored

MAX_TOKENS = 4096
BUCKETS = 12
BATCH_TOKENS = 65536
_TASK_BITS = 40  # a batch id is its task's number above this many bits of a counter


def best_boundaries(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Upper bounds of at most ``buckets`` length ranges with the least total padding.

    ``lengths`` are distinct and ascending.  A sequence is padded to the bound
    of its range; each bound is one of the lengths, the last the largest.
    """
    n = len(lengths)
    if n == 0:
        return []
    lengths = lengths.astype(np.float64)
    rows = np.concatenate([[0.0], np.cumsum(counts, dtype=np.float64)])
    tokens = np.concatenate([[0.0], np.cumsum(counts * lengths)])
    least = np.full(n + 1, np.inf)  # least[i]: padding of the i shortest lengths
    least[0] = 0
    choices = []
    for _ in range(min(buckets, n)):
        new, cut = np.full(n + 1, np.inf), np.zeros(n + 1, np.int64)
        new[0] = 0
        for end in range(1, n + 1):
            cost = least[:end] + lengths[end - 1] * (rows[end] - rows[:end]) - (tokens[end] - tokens[:end])
            cut[end] = np.argmin(cost)
            new[end] = cost[cut[end]]
        choices.append(cut)
        least = new
    bounds, end = [], n
    for cut in reversed(choices):
        if end:
            bounds.append(int(lengths[end - 1]))
            end = cut[end]
    return bounds[::-1]


def _batched(batch_tokens: int):
    """Number the batches of one task's rows, which arrive sorted by bucket."""
    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        batch = (TaskContext.get().partitionId() << _TASK_BITS) - 1
        bucket, used = None, 0
        for rows in parts:
            ids = np.empty(len(rows), np.int64)
            of = rows["bucket_tokens"].to_numpy()
            edges = np.flatnonzero(np.diff(of, prepend=-1))
            for start, end in zip(edges, [*edges[1:], len(rows)]):
                if of[start] != bucket:
                    bucket, used, batch = of[start], 0, batch + 1
                room = max(1, batch_tokens // int(bucket))
                place = used + np.arange(end - start)
                ids[start:end] = batch + place // room
                batch, used = batch + int(place[-1] // room), int(place[-1] % room) + 1
            yield rows.assign(batch_id=ids)
    return run


def pack(docs: DataFrame, tokens: Column | None = None, max_tokens: int = MAX_TOKENS,
         buckets: int = BUCKETS, batch_tokens: int = BATCH_TOKENS) -> DataFrame:
    """Place every token of every document in a batch.

    ``tokens`` is an array of each document's token ids.  By default the tokens are
    the UTF-8 bytes of the text and an end token, so a null or empty text is one end
    token.  Returns one row per sequence: ``doc_id``, ``start`` (its first token in the
    document), ``n_tokens``, ``content`` (its token ids, or its bytes without the end
    token), ``bucket_tokens`` (the padded length) and ``batch_id``.  A batch holds
    sequences of one bucket, at most ``batch_tokens`` padded tokens (or one longer
    sequence).  At most one batch per task and bucket is left part full.  Repeated
    rows are each placed; a ``row_key`` that tells them apart is kept.
    """
    spark = docs.sparkSession
    ids = ["doc_id", *[c for c in docs.columns if c == ROW_KEY]]
    if tokens is None:
        whole, count = F.coalesce("text", F.lit("")).cast("binary"), F.octet_length("whole") + 1
        content = F.expr("substring(whole, int(start + 1), n_tokens)")
    else:
        whole, count = tokens, F.coalesce(F.array_size("whole"), F.lit(0))
        content = F.expr("slice(whole, int(start + 1), n_tokens)")
    counted = docs.select(*ids, whole.alias("whole")).withColumn("all", count.cast("long"))
    pieces = stored(counted.where("all > 0").select("*", F.explode(
        F.sequence(F.lit(0).cast("long"), F.col("all") - 1, F.lit(max_tokens).cast("long"))).alias("start"))
        .withColumn("n_tokens", F.least(F.col("all") - F.col("start"), F.lit(max_tokens)).cast("int"))
        .select(*ids, "start", "n_tokens", content.alias("content")), "pieces")
    seen = pieces.groupBy("n_tokens").count().orderBy("n_tokens").toPandas()  # max_tokens rows at most
    bounds = best_boundaries(seen["n_tokens"].to_numpy(), seen["count"].to_numpy(), buckets)
    bucket = F.coalesce(*[F.when(F.col("n_tokens") <= b, F.lit(b)) for b in bounds], F.lit(max_tokens))
    order = ["bucket_tokens", F.xxhash64(*ids, "start"), *ids, "start"]
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = pieces.withColumn("bucket_tokens", bucket).repartitionByRange(parts, *order)
    return dealt.sortWithinPartitions(*order).mapInPandas(
        _batched(batch_tokens), StructType([*dealt.schema, StructField("batch_id", LongType())]))


def pack_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pack(read_documents(spark, tables_dir))


def pack_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The batches of what the corpus pipeline kept; a ``row_key`` tells documents without a ``doc_id`` apart."""
    return pack(keyed(docs).select(ROW_KEY, "doc.doc_id", "doc.text"))
