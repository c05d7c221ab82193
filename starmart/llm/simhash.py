"""Near-duplicate groups by SimHash fingerprints and a Gray-order hierarchical index.

Two fingerprints that differ in at most ``MAX_BITS`` (2) of 64 bits agree in at
least one of three bit fields.  For each field, fingerprints are turned so that
the field leads, and sorted by Gray rank over the cluster: neighbours in that
order share long bit patterns.  Each block of the order becomes a tree.  A node
holds the mask and pattern of the bits that all fingerprints below it share,
without those its upper nodes already hold.  A search adds up the bits in which
a fingerprint differs from the patterns on the way down, and leaves a whole
group as soon as the sum is too large.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.components import components, spanning_stars
from starmart.llm.corpus import by_row, keyed, one_of_each, read_documents, stored

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
FIELDS = ((0, 22), (22, 21), (43, 21))  # first bit and width of each field, from the top
BRANCHES = 4  # nodes below each node of the index
BLOCK = 1 << 13  # fingerprints of one field value from which they are spread over several trees
_FIELD_SHIFT = 32  # a value's field stands above this many bits
_ROWS = 1 << 18  # shingle hashes or steps of a search handled at once
_U = np.uint64


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles, as a signed number.

    A bit is set where more than half of the shingles' hashes have it.  A text
    of fewer words is one shingle; a text without words (or null) gives 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined, of = b" ".join(words), xxhash.xxh64_intdigest
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(shingle_words, len(words)) - 1
    first, last = starts[:len(words) - width].tolist(), ends[width:].tolist()
    ones = np.zeros(64, np.int64)
    for at in range(0, len(first), _ROWS):
        hashes = np.array([of(joined[s:e], HASH_SEED) for s, e in
                           zip(first[at:at + _ROWS], last[at:at + _ROWS])], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(first)).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (signed 64-bit) of every document."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return docs.select("doc_id", of("text").alias("fingerprint"))


def _gray_rank(bits):
    """Position of a bit pattern in the reflected Gray code (prefix xor from the top bit)."""
    for shift in (1, 2, 4, 8, 16, 32):
        bits = bits.bitwiseXOR(F.shiftrightunsigned(bits, shift))
    return bits


def gray_tree(prints: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """The index over unsigned fingerprints in Gray order: (mask, pattern) of each level's nodes, root first.

    The last level is the fingerprints themselves.  Each node has only the shared bits that its parent lacks.
    """
    every = some = prints
    levels = [(~(every ^ some), every)]
    while len(every) > 1:
        starts = np.arange(0, len(every), BRANCHES)
        every, some = np.bitwise_and.reduceat(every, starts), np.bitwise_or.reduceat(some, starts)
        levels.append((~(every ^ some), every))
    levels.reverse()
    below = [(mask & ~above[np.arange(len(mask)) // BRANCHES], pattern)
             for (above, _), (mask, pattern) in zip(levels, levels[1:])]
    return [levels[0], *below]


def search(tree: list[tuple[np.ndarray, np.ndarray]], wanted: np.ndarray, max_bits: int,
           ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (place in ``wanted``, place in the tree) of fingerprints that agree in the leading field and
    differ in at most ``max_bits`` bits.  Few steps are held at once, however many pairs there are."""
    field = _U(64 - min(width for _, width in FIELDS))
    start = np.arange(len(wanted))
    waiting = [(0, start, np.zeros_like(start), np.zeros_like(start))]
    while waiting:
        level, who, node, apart = waiting.pop()
        if len(who) > _ROWS:
            half = len(who) // 2
            waiting += [(level, who[part], node[part], apart[part]) for part in (slice(half), slice(half, None))]
            continue
        mask, pattern = tree[level]
        differing = (wanted[who] ^ pattern[node]) & mask[node]
        apart = apart + np.bitwise_count(differing)
        near = (apart <= max_bits) & (differing >> field == 0)
        who, node, apart = who[near], node[near], apart[near]
        if level + 1 == len(tree):
            yield who, node
        elif len(who):
            below = (node[:, None] * BRANCHES + np.arange(BRANCHES)).ravel()
            real = below < len(tree[level + 1][0])
            waiting.append((level + 1, np.repeat(who, BRANCHES)[real], below[real], np.repeat(apart, BRANCHES)[real]))


def _block(rows: pd.DataFrame, value: int | None) -> tuple:
    prints = rows["turned"].to_numpy()
    every, some = np.bitwise_and.reduce(prints), np.bitwise_or.reduce(prints)
    return value, prints[0], ~(every ^ some), every, prints.tobytes(), rows["id"].to_numpy().tobytes()


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Cut rows sorted by (value, rank) into blocks, each the ground of one tree.

    All fingerprints of a value are in one block, whose ``value`` is null.  Only where
    some may be in other blocks (at both ends of the task's rows, and when there
    are very many) they get blocks of their own, with the value to find each other by.
    """
    names = ["value", "low", "mask", "pattern", "prints", "ids"]
    held, spread = None, None
    for rows in batches:
        if rows.empty:
            continue
        if held is None:
            held, spread = rows[:0], rows["value"].iloc[0]
        rows = pd.concat([held, rows], ignore_index=True)
        values = rows["value"].to_numpy()
        first, last = np.searchsorted(values, spread, "right"), np.searchsorted(values, values[-1])
        first = min(first, last)
        out = [_block(rows[:first], spread)] if first else []
        again = np.diff(values[first:last], prepend=-1, append=-1) == 0
        partnered = rows[first:last][again[1:] | again[:-1]]
        out += [_block(part, None) for _, part in partnered.groupby(partnered["value"].to_numpy() >> _FIELD_SHIFT)]
        held = rows[last:]
        if len(held) >= BLOCK:
            spread = values[-1]
            out.append(_block(held, spread))
            held = held[:0]
        yield pd.DataFrame(out, columns=names).astype({"value": "Int64"})
    if held is not None and len(held):
        yield pd.DataFrame([_block(held, held["value"].iloc[0])], columns=names)


def _linked(max_bits: int):
    """Search each block's tree for the fingerprints of the other one; give the links as spanning stars."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for columns in zip(*[rows[c] for c in ("prints_a", "ids_a", "prints_b", "ids_b")]):
                wanted, ids, prints, others = (np.frombuffer(c, np.int64) for c in columns)
                for who, node in search(gray_tree(prints.view(_U)), wanted.view(_U), max_bits):
                    a, b = ids[who], others[node]
                    if (a != b).any():
                        yield spanning_stars(a[a != b], b[a != b])
    return run


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links between distinct fingerprints (``id``, ``fingerprint``) within ``max_bits`` bits.

    ``max_bits`` may be 0 to 2 (three fields find no more).  Returns (id, root)
    rows that connect exactly what the links connect.
    """
    if not 0 <= max_bits < len(FIELDS):
        raise ValueError(f"max_bits must be 0 to {len(FIELDS) - 1}, not {max_bits}")
    turned = [F.struct((F.shiftleft("fingerprint", first).bitwiseOR(
        F.shiftrightunsigned("fingerprint", 64 - first)) if first else F.col("fingerprint")).alias("turned"),
        F.lit(k).cast("long").alias("field"), F.lit(64 - width).alias("rest")) for k, (first, width) in enumerate(FIELDS)]
    ranked = prints.select("id", F.explode(F.array(*turned)).alias("t")).select(
        "id", "t.*", _gray_rank(F.col("t.turned")).alias("rank")).select(
        "id", "turned", "rank", (F.shiftleft("field", _FIELD_SHIFT) + F.expr("shiftrightunsigned(rank, rest)")).alias("value"))
    parts = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = stored(ranked.repartitionByRange(parts, "value", "rank").sortWithinPartitions("value", "rank").mapInPandas(
        _blocks, "value long, low long, mask long, pattern long, prints binary, ids binary"), "simhash-blocks")
    a, b = (blocks.where("value is not null").select("value", *[F.col(c).alias(f"{c}_{side}") for c in (
        "low", "mask", "pattern", "prints", "ids")]) for side in "ab")
    apart = F.bit_count(F.col("pattern_a").bitwiseXOR(F.col("pattern_b"))
                        .bitwiseAND(F.col("mask_a")).bitwiseAND(F.col("mask_b")))
    sides = ["prints_a", "ids_a", "prints_b", "ids_b"]
    across = a.join(b, "value").where((F.col("low_a") < F.col("low_b")) & (apart <= max_bits)).select(sides)
    within = blocks.select("prints", "ids", "prints", "ids").toDF(*sides)
    return within.union(across).mapInPandas(_linked(max_bits), "id long, root long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    Documents are linked when their fingerprints differ in at most ``max_bits``
    bits; ``component_id`` is the smallest ``doc_id`` reachable over links, the
    document itself included.  Texts without words (null, empty, blank) share
    fingerprint 0 and are linked like any other.  Rows without a ``doc_id``
    take part only through other rows of their fingerprint.
    """
    rows = stored(fingerprints(docs, shingle_words), "fingerprints")
    prints = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("id"))
    joined = components(near_links(prints.where("id is not null"), max_bits))
    groups = stored(prints.join(joined, "id", "left").select(
        "fingerprint", F.coalesce("root", "id").alias("component_id")), "simhash-groups")
    return rows.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicates_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return near_duplicates(read_documents(spark, tables_dir))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document (the smallest ``doc_id``) of each near-duplicate group, with all columns."""
    rows = keyed(docs)
    groups = near_duplicates(by_row(rows)).withColumnRenamed("component_id", "of_group")
    return one_of_each(rows, groups, newest=False)
