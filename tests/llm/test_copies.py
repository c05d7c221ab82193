"""Exact and near duplicates against brute-force versions."""

import hashlib
from collections import defaultdict

import numpy as np
import xxhash

from starmart.llm import fuse_filter, simhash
from starmart.llm.components import components
from starmart.llm.exact_dedup import drop_exact_copies, exact_dedup
from tests.llm.rows import documents, odd_texts, prose


def test_a_fuse_filter_holds_every_key_and_few_others():
    draw = np.random.default_rng(1)
    for count in (1, 2, 3, 100, 5000, 60_000):
        keys = draw.integers(0, 1 << 64, count, dtype=np.uint64)
        built = fuse_filter.build(np.concatenate([keys, keys[:3]]))
        assert fuse_filter.contains(built, keys).all()
        others = draw.integers(0, 1 << 64, 20_000, dtype=np.uint64)
        assert fuse_filter.contains(built, others).mean() < 0.02


def test_exact_copies_within_and_across_batches(spark):
    texts = odd_texts()
    docs = documents(spark, texts)
    groups = defaultdict(list)
    for k, t in texts.items():
        groups[t or ""].append(k)
    want = {k: (k, max(ids), len(ids), k == max(ids), hashlib.sha256(t.encode()).hexdigest())
            for t, ids in groups.items() for k in ids}
    for cut in (0, 107, 1000):  # everything new, half and half, nothing new
        got = exact_dedup(docs.where(f"doc_id < {cut}"), docs.where(f"doc_id >= {cut}")).collect()
        assert {r["doc_id"]: tuple(r) for r in got} == want


def test_exact_copies_without_ids_and_in_empty_tables(spark):
    docs = documents(spark, {1: "a"}, [(None, "a"), (None, "b"), (1, "a")])
    got = {(r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in exact_dedup(docs.limit(0), docs).collect()}
    assert got == {(1, 1, 3, True), (None, 1, 3, False), (None, None, 1, True)}
    assert exact_dedup(docs.limit(0), docs.limit(0)).count() == 0
    assert drop_exact_copies(spark, docs.limit(0), "").columns == docs.columns


def _print(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_near_groups(spark):
    texts = odd_texts()
    base = prose("near", 400)
    texts |= {200 + k: base + " tail" * k for k in range(6)}  # fingerprints drift step by step
    got = {r["doc_id"]: r for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    prints = {k: _print(t) for k, t in texts.items()}
    assert {k: r["fingerprint"] for k, r in got.items()} == {k: f"{v:016x}" for k, v in prints.items()}
    root = {k: k for k in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if (prints[a] ^ prints[b]).bit_count() <= 2:
                    root[a] = root[b] = min(root[a], root[b])
    assert {k: r["component_id"] for k, r in got.items()} == root


def test_near_links_find_every_pair_within_two_bits(spark):
    draw = np.random.default_rng(5)
    centre = [int(x) for x in draw.integers(0, 1 << 63, 40)]
    prints = {p ^ (1 << int(a)) ^ (1 << int(b)) for p in centre for a, b in draw.integers(0, 63, (30, 2))}
    prints = dict(enumerate(sorted(prints | set(centre))))
    rows = spark.createDataFrame(list(prints.items()), "id long, fingerprint long")
    got = dict(components(simhash.near_links(rows)).collect())
    root = {k: k for k in prints}

    def top(k):
        while root[k] != k:
            k = root[k]
        return k

    for a in prints:
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 2:
                x, y = sorted((top(a), top(b)))
                root[y] = x
    assert got == {k: top(k) for k in prints if top(k) != k}


def test_components_of_a_long_chain_and_no_links(spark):
    chain = spark.createDataFrame([(k + 1, k) for k in range(300)], "id long, root long").repartition(7)
    assert {tuple(r) for r in components(chain).collect()} == {(k, 0) for k in range(1, 301)}
    assert components(chain.limit(0)).count() == 0


def test_a_gray_tree_finds_what_comparing_all_finds():
    draw = np.random.default_rng(9)
    for count in (1, 2, 5, 300):
        near = draw.integers(0, 1 << 20, count, dtype=np.uint64) & draw.integers(0, 1 << 20, count, dtype=np.uint64)
        prints = np.unique(near | (draw.integers(0, 3, count, dtype=np.uint64) << np.uint64(60)))
        pairs = {(a, b) for who, node in simhash.search(simhash.gray_tree(prints), prints, 2)
                 for a, b in zip(who.tolist(), node.tolist())}
        assert pairs == {(a, b) for a, x in enumerate(prints.tolist()) for b, y in enumerate(prints.tolist())
                         if (x ^ y).bit_count() <= 2 and x >> 43 == y >> 43}


def test_a_field_value_spread_over_blocks_loses_no_link(spark):
    """A third of the fingerprints share a field, over several tasks and blocks."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3000")
    try:
        draw = np.random.default_rng(10)
        same = (draw.integers(0, 1 << 22, 9500) | (5 << 43)).tolist()  # more than one block holds
        prints = sorted({*same, *draw.integers(0, 1 << 62, 19_000).tolist()})
        rows = spark.createDataFrame(list(enumerate(prints)), "id long, fingerprint long")
        got = dict(components(simhash.near_links(rows)).collect())
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    root = list(range(len(prints)))
    each = np.array(prints)
    links = [(a, b) for a in root for b in np.flatnonzero(np.bitwise_count(each[:a] ^ each[a]) <= 2).tolist()]
    for _ in prints:
        before = root[:]
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
        if root == before:
            break
    assert got == {k: r for k, r in enumerate(root) if r != k}
