"""Remove word passages that an earlier document already has, found by fixed-block anchors.

Every document is cut into non-overlapping blocks of ``BLOCK`` words; an index
holds the first document of each block.  Any ``WINDOW`` consecutive words contain
one such block whole, so probing the index with every rolling ``BLOCK``-word
window of every document meets each repeated passage.  Around the hits, whole
``WINDOW``-word windows are compared, and runs of repeated windows make up the
maximal repeats.  A text that an earlier document repeats whole needs no such
comparison.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.corpus import read_documents, stored

BLOCK = 7
WINDOW = 2 * BLOCK - 1


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").split()


def _rolling(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` words from each position, from the hashes of the words."""
    count = max(0, len(hashes) - size + 1)
    total = np.zeros(count, np.uint64)
    for k in range(size):
        total = (total ^ (total >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + hashes[k:k + count]
    return total.view(np.int64)


def _word_hashes(text: str) -> np.ndarray:
    words = _words(text)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _block_hashes(words: np.ndarray) -> np.ndarray:
    """48 bits of hash for the block from each word: enough to find candidates.

    The other bits are zero and vanish when the many probes are compressed.
    """
    return _rolling(words, BLOCK) & -65536


def _blocks(step: int):
    """The blocks that start at every ``step``-th word, once per document."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for at in range(0, len(rows), 500):
                part = rows.iloc[at:at + 500]
                found = [np.unique(_block_hashes(_word_hashes(t))[::step]) for t in part["text"]]
                yield pd.DataFrame({"block": np.concatenate(found),
                                    "doc_id": np.repeat(part["doc_id"].to_numpy(), [len(x) for x in found])})
    return run


def _windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every window that contains a block with a hit, as 96 bits of hash."""
    reach = WINDOW - BLOCK + 1
    for rows in batches:
        out = []
        for doc_id, text, hits in zip(rows["doc_id"], rows["text"], rows["hits"]):
            words = _word_hashes(text)
            near = np.convolve(np.isin(_block_hashes(words), hits), np.ones(reach, int))[reach - 1:]
            starts = np.flatnonzero(near[:max(0, len(words) - WINDOW + 1)])
            more = _rolling(words * np.uint64(0xC2B2AE3D27D4EB4F) ^ (words >> np.uint64(31)), WINDOW)[starts]
            out.append((_rolling(words, WINDOW)[starts], (more >> 32).astype(np.int32),
                        np.full(len(starts), doc_id), starts.astype(np.int32)))
        if out:
            yield pd.DataFrame(dict(zip(("window", "more", "doc_id", "start"), map(np.concatenate, zip(*out)))))


def later_copies(docs: DataFrame) -> DataFrame:
    """``doc_id`` of every document whose whole text an earlier one has."""
    texts = docs.select("doc_id", F.unhex(F.sha2("text", 256)).alias("digest"))
    first = texts.groupBy("digest").agg(F.min("doc_id").alias("first_doc"), F.count(F.lit(1)).alias("n"))
    return texts.join(first.where("n > 1"), "digest").where("doc_id > first_doc").select("doc_id")


def repeated_windows(docs: DataFrame, copies: DataFrame) -> DataFrame:
    """(doc_id, start): windows whose words also start in a document with a smaller id.

    ``copies`` (see ``later_copies``) are left out; an earlier document stands for each.
    """
    columns = "block long, doc_id long"
    first = docs.mapInPandas(_blocks(BLOCK), columns).groupBy("block").agg(F.min("doc_id").alias("first_doc"))
    hits = docs.mapInPandas(_blocks(1), columns).join(first, "block").where("doc_id <> first_doc")
    marks = stored(hits, "block-hits")
    both = marks.select("doc_id", "block").union(marks.select("first_doc", "block").distinct())
    marked = both.join(copies, "doc_id", "left_anti").groupBy("doc_id").agg(F.collect_set("block").alias("hits"))
    windows = stored(docs.join(marked, "doc_id").mapInPandas(
        _windows, "window long, more int, doc_id long, start int"), "hit-windows")
    key = ["window", "more"]
    earliest = windows.groupBy(*key).agg(F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest"))
    return windows.join(earliest.where("earliest < latest"), key).where("doc_id > earliest").select(
        "doc_id", "start")


CUT = "n_words long, n_removed long, kept_sha256 string, text string"


def _cut(texts: pd.Series, starts: pd.Series, copied: pd.Series) -> pd.DataFrame:
    out = []
    for text, first, whole in zip(texts, starts, copied):
        words = _words(text)
        kept = np.full(len(words), not whole or len(words) < WINDOW)
        for at in first if first is not None else ():
            kept[at:at + WINDOW] = False
        rest = b" ".join([w for w, k in zip(words, kept) if k])
        out.append((len(words), len(words) - int(kept.sum()), hashlib.sha256(rest).hexdigest(),
                    rest.decode("utf-8", "surrogatepass")))
    return pd.DataFrame(out, columns=["n_words", "n_removed", "kept_sha256", "text"])


def remove_known_passages(docs: DataFrame) -> DataFrame:
    """``doc_id`` and, for every document, ``n_words``, ``n_removed``, ``kept_sha256`` and the ``text`` left.

    The words that stay are joined by single spaces.  Passages are judged on the
    input, not on what is left of earlier documents.  A null text has no words.
    Rows without a ``doc_id`` are neither compared nor cut; rows that repeat one
    are one document.
    """
    known = docs.where("doc_id is not null and text is not null").select("doc_id", "text")
    copies = stored(later_copies(known), "later-copies")
    windows = stored(repeated_windows(known, copies), "known-windows")
    whole = copies.withColumn("start", F.lit(None).cast("int"))
    found = windows.unionByName(whole).groupBy(F.col("doc_id").alias("of_doc")).agg(
        F.collect_set("start").alias("starts"), F.bool_or(F.col("start").isNull()).alias("copied"))
    joined = docs.select("doc_id", "text").join(found, F.col("doc_id") == F.col("of_doc"), "left")
    cut = F.pandas_udf(_cut, CUT)("text", "starts", F.coalesce("copied", F.lit(False)))
    return joined.select("doc_id", cut.alias("cut")).select("doc_id", "cut.*")


def remove_known_passages_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return remove_known_passages(read_documents(spark, tables_dir)).drop("text")
