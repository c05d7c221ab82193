"""Remove passages that occur more than once, anywhere in the corpus, byte for byte.

A string of ``least`` bytes counts as repeated when it also starts somewhere
else.  Comparing all suffixes of a corpus would ship its text hundreds of
times over, so suffixes are taken at anchors: of the 64-byte blocks inside each
``least``-byte window, the one with the smallest hash.  Equal windows have equal
anchors, whatever surrounds them, and each window belongs to exactly one.

1. Every anchor is listed with the hash of its surroundings (all windows it
   owns).  Equal surroundings are counted, not collected: they are repeats.
2. Where an anchor block has several different surroundings, one text of each
   is fetched, and a suffix array with its common-prefix interval tree gives the
   maximal repeats among them (``repeat_tree``).
3. An anchor block with more than ``MOST_VARIANTS`` different surroundings isn't
   gathered in one place: its windows are counted one by one instead.

``remove_repeats`` cuts the repeats out; ``shared_passages`` lists them, each with
every place where it stands.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from starmart.llm.corpus import ROW_KEY, keyed, read_documents, stored
from starmart.llm.repeat_tree import maximal_repeats, repeat_groups

LEAST_BYTES = 400
BLOCK = 64  # bytes of an anchor, a power of two
# A variant is compared at most once per byte of its surroundings, so the work on one
# anchor block grows in proportion to its variants: this many are some 15 MB and a few seconds.
MOST_VARIANTS = 20_000
VARIANTS_PER_TASK_GROUP = 5000  # on average
_PLACE_BITS = 24
_BYTES_AT_ONCE = 1 << 22  # of one text; below 1 << _PLACE_BITS
_U = np.uint64
_BYTE_VALUES = np.random.default_rng(64).integers(0, 1 << 64, 256, dtype=np.uint64)


def _block_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``BLOCK`` bytes from each position, by doubling their length."""
    h, size = _BYTE_VALUES[data], 1
    while size < BLOCK:
        h = h[:-size] * _U(pow(0x9E3779B97F4A7C15, size, 1 << 64)) + h[size:]
        size *= 2
    return (h ^ (h >> _U(32))) * _U(0xD6E8FEB86659FD93)


def _window_owners(data: np.ndarray, least: int) -> np.ndarray:
    """For each window start, the position of the smallest block hash inside it (first of equals)."""
    low = _U((1 << _PLACE_BITS) - 1)
    h = (_block_hashes(data) & ~low) | np.arange(len(data) - BLOCK + 1, dtype=np.uint64)
    span = least - BLOCK + 1
    rows = np.full((-(-len(h) // span), span), np.iinfo(np.uint64).max, np.uint64)
    rows.ravel()[:len(h)] = h
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(h) - span + 1
    return (np.minimum(behind[:count], ahead[span - 1:span - 1 + count]) & low).astype(np.int64)


def anchors(text: bytes, least: int = LEAST_BYTES) -> Iterator[tuple[int, int, int, int, int]]:
    """(block hash, surroundings hash, position, first and last window start) of each anchor."""
    of = xxhash.xxh3_64_intdigest
    for at in range(0, len(text) - least + 1, _BYTES_AT_ONCE):
        part = text[at:at + _BYTES_AT_ONCE + least - 1]
        owner = _window_owners(np.frombuffer(part, np.uint8), least)
        edges = np.flatnonzero(np.diff(owner, prepend=-1, append=-1)).tolist()
        for first, end in zip(edges, edges[1:]):
            own = int(owner[first])
            around = part[first:end - 1 + least]
            yield (of(part[own:own + BLOCK]) - (1 << 63), of(around, own - first) - (1 << 63),
                   at + own, at + first, at + end - 1)


def _listed(least: int):
    names = ["doc_id", "block", "around", "at", "first", "last"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            out = []
            for doc_id, text in zip(rows["doc_id"], rows["text"]):
                out += [(doc_id, *x) for x in anchors(text.encode("utf-8", "surrogatepass"), least)]
                if len(out) > 100_000:
                    yield pd.DataFrame(out, columns=names)
                    out = []
            yield pd.DataFrame(out, columns=names)
    return run


def _surroundings(least: int):
    """Cut the wanted surroundings out of each text."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            out = []
            for text, wanted in zip(rows["text"], rows["wanted"]):
                data = text.encode("utf-8", "surrogatepass")
                out += [(w["block"], w["around"], w["variants"], w["copies"], data[w["first"]:w["at"]],
                         data[w["at"]:w["last"] + least]) for w in wanted]
            yield pd.DataFrame(out, columns=["block", "around", "variants", "copies", "before", "after"])
    return run


def _compared(least: int):
    """How far each variant's text around the anchor is repeated in another variant."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("block", ignore_index=True)
        left, right = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
        before, after = rows["before"].tolist(), rows["after"].tolist()
        edges = np.flatnonzero(np.diff(rows["block"].to_numpy(), prepend=0) != 0).tolist()
        edges = sorted({0, *edges, len(rows)})
        for a, b in zip(edges, edges[1:]):
            for who, reach, depth in repeat_groups(before[a:b], after[a:b], least):
                left[a + who] = np.maximum(left[a + who], reach)
                right[a + who] = np.maximum(right[a + who], depth)
        found = right > 0
        return pd.DataFrame({"block": rows["block"], "around": rows["around"], "left": left,
                             "right": right})[found]
    return run


def _grouped(least: int):
    """The maximal repeats of each block: one row for each variant that has the repeat."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for block, part in rows.groupby("block"):
            part = part.loc[part.index.repeat(part["copies"].clip(upper=2))]  # two copies stand for any number
            around = part["around"].to_numpy()
            for who, left, right in maximal_repeats(part["before"].tolist(), part["after"].tolist(), least):
                members = np.unique(around[who])
                out += [(block, a, members[0], left, right) for a in members]
        return pd.DataFrame(out, columns=["block", "around", "named", "left", "right"])
    return run


def _windows(least: int):
    """Every window of each variant, as a hash and its distance before the anchor."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for block, around, before, after in zip(rows["block"], rows["around"], rows["before"], rows["after"]):
                text = before + after
                n = len(text) - least + 1
                yield pd.DataFrame({
                    "window": [xxhash.xxh3_128_digest(text[k:k + least]) for k in range(n)],
                    "block": block, "around": around, "ahead": len(before) - np.arange(n)})
    return run


def _by_block(variants: DataFrame) -> GroupedData:
    """Variants of blocks that can be compared in one place, whole blocks together."""
    few = variants.where(f"variants <= {MOST_VARIANTS}")
    groups = few.count() // VARIANTS_PER_TASK_GROUP + 1
    return few.groupBy(F.pmod(F.xxhash64("block"), F.lit(groups)))


def _counted_windows(variants: DataFrame, least: int) -> DataFrame:
    """(window, block, around, ahead) of the other blocks."""
    many = variants.where(f"variants > {MOST_VARIANTS}")
    return stored(many.mapInPandas(_windows(least), "window binary, block long, around long, ahead long"),
                  "passage-windows")


def _repeated_parts(variants: DataFrame, least: int) -> DataFrame:
    """(block, around, left, right): bytes before and after the anchor that are repeated."""
    compared = _by_block(variants).applyInPandas(_compared(least), "block long, around long, left long, right long")
    windows = _counted_windows(variants, least)
    again = windows.groupBy("window").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("window")
    counted = windows.join(again, "window").groupBy("block", "around").agg(
        F.max("ahead").alias("left"), (F.lit(least) - F.min("ahead")).alias("right"))
    return compared.unionByName(counted)


CUT = "text string, n_removed long, n_spans long, kept_sha256 string"


def _cut(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
    """Take sorted spans, which may overlap, out of each text's bytes."""
    out = []
    for text, first, last in zip(texts, starts, ends):
        data, kept, end, runs, removed = (text or "").encode("utf-8", "surrogatepass"), [], 0, 0, 0
        for a, b in zip(first if first is not None else (), last if last is not None else ()):
            if a > end or not runs:
                kept.append(data[end:a])
                runs, end = runs + 1, a
            if b > end:
                removed, end = removed + b - end, b
        rest = b"".join([*kept, data[end:]])
        out.append((rest.decode("utf-8", "ignore"), removed, runs, hashlib.sha256(rest).hexdigest()))
    return pd.DataFrame(out, columns=["text", "n_removed", "n_spans", "kept_sha256"])


def _anchored(docs: DataFrame, least: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """All anchors of ``docs``, their different surroundings, and the text of those that differ around one block."""
    listed = stored(docs.mapInPandas(
        _listed(least), "doc_id long, block long, around long, at long, first long, last long"), "anchors")
    kinds = stored(listed.groupBy("block", "around").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("doc_id", "at", "first", "last")).alias("one")),
        "anchor-kinds")
    blocks = kinds.groupBy("block").agg(F.count(F.lit(1)).alias("variants"))
    wanted = kinds.join(blocks.where("variants > 1"), "block").groupBy("one.doc_id").agg(F.collect_list(
        F.struct("block", "around", "variants", "copies", "one.at", "one.first", "one.last")).alias("wanted"))
    variants = stored(docs.join(wanted, "doc_id").select("text", "wanted").mapInPandas(
        _surroundings(least), "block long, around long, variants long, copies long, before binary, after binary"),
        "anchor-variants")
    return listed, kinds, variants


def _whole_repeats(kinds: DataFrame, least: int) -> DataFrame:
    """(block, around, left, right) of surroundings that come back whole."""
    return kinds.where("copies > 1").select(
        "block", "around", (F.col("one.at") - F.col("one.first")).alias("left"),
        (F.col("one.last") + least - F.col("one.at")).alias("right"))


def repeated_spans(docs: DataFrame, least: int = LEAST_BYTES) -> DataFrame:
    """(doc_id, start, end) of repeated bytes; spans may overlap.  ``docs`` has no nulls."""
    listed, kinds, variants = _anchored(docs, least)
    parts = _repeated_parts(variants, least)
    reach = stored(parts.unionByName(_whole_repeats(kinds, least)).groupBy("block", "around").agg(
        F.max("left").alias("left"), F.max("right").alias("right")), "repeated-parts")
    return listed.join(reach, ["block", "around"]).select(
        "doc_id", (F.col("at") - F.col("left")).alias("start"), (F.col("at") + F.col("right")).alias("end"))


def shared_passages(docs: DataFrame, least: int = LEAST_BYTES) -> DataFrame:
    """``passage``, ``doc_id``, ``start``, ``end``: repeated passages, each with all places where it stands.

    Rows with one ``passage`` have the same bytes, and no other place of the corpus
    has them.  A passage is as long as all its places agree, but ends with the
    surroundings of its anchor: longer ones come as several that overlap.  Around an
    anchor block with more than ``MOST_VARIANTS`` surroundings, passages are the
    repeated windows of ``least`` bytes.  Together they cover what ``remove_repeats``
    removes.  In a text of more than 4 MB, a passage across the end of such a part is
    listed as its two sides.  Rows without a ``doc_id`` or text have none.
    """
    listed, kinds, variants = _anchored(
        docs.where("doc_id is not null and text is not null").select("doc_id", "text"), least)
    name = F.md5(F.concat_ws(" ", "block", "named", "left", "right"))
    sides = ["block", "around", "left", "right"]
    grouped = _by_block(variants).applyInPandas(
        _grouped(least), "block long, around long, named long, left long, right long").select(
        name.alias("passage"), *sides)
    alone = _whole_repeats(kinds, least).join(variants.select("block").distinct(), "block", "left_anti").withColumn(
        "named", F.col("around")).select(name.alias("passage"), *sides)
    windows = _counted_windows(variants, least).join(kinds.select("block", "around", "copies"), ["block", "around"])
    again = windows.groupBy("window").agg(F.sum("copies").alias("n")).where("n > 1").select("window")
    counted = windows.join(again, "window").select(
        F.lower(F.hex("window")).alias("passage"), "block", "around", F.col("ahead").alias("left"),
        (F.lit(least) - F.col("ahead")).alias("right"))
    return listed.join(grouped.unionByName(alone).unionByName(counted), ["block", "around"]).select(
        "passage", "doc_id", (F.col("at") - F.col("left")).alias("start"), (F.col("at") + F.col("right")).alias("end"))


def remove_repeats(docs: DataFrame, least: int = LEAST_BYTES) -> DataFrame:
    """``doc`` (the columns of ``docs``) and ``cut``: what is left of the text, and what went.

    ``cut`` has ``text`` (a character cut in half is left out), ``n_removed`` bytes,
    ``n_spans`` removed runs and ``kept_sha256`` of the exact bytes that stay.
    Texts are judged on the input, not on what is left of others.  A null text
    is empty.  Rows without a ``doc_id`` are neither compared nor cut; rows that
    repeat one are copies of each other.
    """
    known = docs.where("doc_id is not null and text is not null").select("doc_id", "text")
    spans = repeated_spans(known, least).groupBy(F.col("doc_id").alias("of_doc")).agg(
        F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans"))
    whole = docs.select(F.struct("*").alias("doc"))
    return whole.join(spans, F.col("doc.doc_id") == F.col("of_doc"), "left").select(
        "doc", F.pandas_udf(_cut, CUT)("doc.text", "spans.start", "spans.end").alias("cut"))


def remove_repeats_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is removed from every document, and a digest of the bytes that stay."""
    docs = read_documents(spark, tables_dir).select("doc_id", "text")
    return remove_repeats(docs).select(
        "doc.doc_id", F.coalesce(F.octet_length("doc.text"), F.lit(0)).cast("long").alias("n_bytes"),
        "cut.n_removed", "cut.n_spans", "cut.kept_sha256")


def cut_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents without their repeated passages; one with nothing left goes."""
    others = [c for c in docs.columns if c != "text"]
    rows = keyed(docs).select(F.col(ROW_KEY).alias("doc_id"), "doc.text", F.struct(
        *[F.col(f"doc.`{c}`") for c in others]).alias("others"))  # a text is carried once
    left = remove_repeats(rows).where("length(cut.text) > 0")
    new = {"text": F.col("cut.text"), "n_chars": F.length("cut.text").cast("long")}
    return left.select(*[new.get(c, F.col(f"doc.others.`{c}`")).alias(c) for c in docs.columns])
