"""Repeated passages by bytes and by words against brute-force versions."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from starmart.llm import repeated_passages
from starmart.llm.block_anchors import WINDOW, remove_known_passages
from starmart.llm.repeat_tree import maximal_repeats, prefix_intervals
from tests.llm.rows import documents, odd_texts


def test_prefix_intervals_of_a_small_list():
    # common prefixes of: aab aac ab b ba
    assert sorted(prefix_intervals([2, 1, 0, 1])) == [(0, 0, 4), (1, 0, 2), (1, 3, 4), (2, 0, 1)]


@pytest.mark.parametrize("most_variants", [20_000, 1])  # by suffix array, and by counting windows
@pytest.mark.parametrize("least", [400, 70])
def test_repeated_bytes(spark, monkeypatch, most_variants, least):
    monkeypatch.setattr(repeated_passages, "MOST_VARIANTS", most_variants)
    data = {k: (t or "").encode() for k, t in odd_texts().items()}
    if most_variants == 1:
        data = {k: b for k, b in data.items() if len(b) < 50_000}
    docs = documents(spark, {k: odd_texts()[k] for k in data}).drop("doc", "cut")
    seen = Counter(b[k:k + least] for b in data.values() for k in range(len(b) - least + 1))
    want = {}
    for doc_id, b in data.items():
        gone = bytearray(len(b))
        for k in range(len(b) - least + 1):
            if seen[b[k:k + least]] > 1:
                gone[k:k + least] = b"\1" * least
        rest = bytes(x for x, g in zip(b, gone) if not g)
        want[doc_id] = (sum(gone), (b"\0" + gone).count(b"\0\1"), hashlib.sha256(rest).hexdigest())
    got = repeated_passages.remove_repeats(docs, least).select(
        "doc.doc_id", "cut.n_removed", "cut.n_spans", "cut.kept_sha256").collect()
    assert {r[0]: tuple(r)[1:] for r in got} == want


@pytest.mark.parametrize("seed", range(30))
def test_maximal_repeats_equal_those_of_all_lengths(seed):
    draw = random.Random(seed)
    before, after = ([bytes(draw.choices(b"ab", k=draw.randint(0, 5))) for _ in range(9)] for _ in range(2))
    found = defaultdict(list)
    for left in range(6):
        for right in range(6):
            same = defaultdict(list)
            for k, (b, a) in enumerate(zip(before, after)):
                if len(b) >= left and len(a) >= right:
                    same[b[len(b) - left:], a[:right]].append(k)
            for who in same.values():
                found[tuple(who)].append((left, right))
    want = {(who, *max(sides)) for who, sides in found.items() if len(who) > 1 and sum(max(sides)) >= 4}
    got = [(tuple(sorted(who.tolist())), left, right) for who, left, right in maximal_repeats(before, after, 4)]
    assert len(got) == len(set(got)) and set(got) == want


@pytest.mark.parametrize("most_variants", [20_000, 1])
def test_shared_passages_have_all_their_places(spark, monkeypatch, most_variants):
    monkeypatch.setattr(repeated_passages, "MOST_VARIANTS", most_variants)
    texts = {k: t for k, t in odd_texts().items() if len(t or "") < 50_000}
    data, least = {k: (t or "").encode() for k, t in texts.items()}, 70
    docs = documents(spark, texts, [(None, texts[110])])
    places = defaultdict(set)
    for row in repeated_passages.shared_passages(docs, least).collect():
        assert tuple(row)[1:] not in places[row["passage"]]
        places[row["passage"]].add(tuple(row)[1:])
    covered = {k: bytearray(len(b)) for k, b in data.items()}
    strings = set()
    for found in places.values():
        (passage,) = {data[k][start:end] for k, start, end in found}
        size = len(passage)
        assert size >= least and len(found) > 1 and passage not in strings
        strings.add(passage)
        assert found == {(k, at, at + size) for k, b in data.items() for at in range(len(b) - size + 1)
                         if b.startswith(passage, at)}
        for k, start, end in found:
            covered[k][start:end] = b"\1" * size
    seen = Counter(b[k:k + least] for b in data.values() for k in range(len(b) - least + 1))
    for doc_id, b in data.items():
        gone = bytearray(len(b))
        for k in range(len(b) - least + 1):
            if seen[b[k:k + least]] > 1:
                gone[k:k + least] = b"\1" * least
        assert covered[doc_id] == gone
    assert repeated_passages.shared_passages(docs.limit(0)).count() == 0


def test_repeated_bytes_of_rows_without_id_and_empty_tables(spark):
    text = odd_texts()[110]
    docs = documents(spark, {1: text}, [(None, text)])
    assert [r["cut"]["n_removed"] for r in repeated_passages.remove_repeats(docs).collect()] == [0, 0]
    assert repeated_passages.cut_repeats(spark, docs.limit(0), "").columns == docs.columns


def test_words_that_an_earlier_document_has(spark):
    words = {k: (t or "").encode().split() for k, t in odd_texts().items()}
    first = {}
    for k in sorted(words):
        for at in range(len(words[k]) - WINDOW + 1):
            first.setdefault(tuple(words[k][at:at + WINDOW]), k)
    want = {}
    for k, own in words.items():
        kept = [True] * len(own)
        for at in range(len(own) - WINDOW + 1):
            if first[tuple(own[at:at + WINDOW])] < k:
                kept[at:at + WINDOW] = [False] * WINDOW
        rest = b" ".join(w for w, stays in zip(own, kept) if stays)
        want[k] = (k, len(own), kept.count(False), hashlib.sha256(rest).hexdigest())
    got = remove_known_passages(documents(spark, odd_texts()))
    assert {r["doc_id"]: tuple(r)[:4] for r in got.collect()} == want
    assert remove_known_passages(documents(spark, odd_texts()).limit(0)).count() == 0
