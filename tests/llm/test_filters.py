"""Language, quality, perplexity and packing: held-out accuracy, brute force and exact sums."""

import itertools
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm import byte_conv, language_id, packing, quality_rules
from tests.llm.rows import documents, odd_texts, prose


def test_languages_are_told_apart_on_texts_never_learned_from(spark, sf_small):
    from starmart.llm.corpus import read_documents
    docs = read_documents(spark, sf_small)
    got = {r["doc_id"]: r for r in language_id.identify_languages(docs).collect()}
    checked = [(r["lang"], got[r["doc_id"]]) for r in docs.collect()]
    held = [(lang, r) for lang, r in checked if r["held_out"]]
    assert len(held) > 20 and sum(lang == r["lang_pred"] for lang, r in held) / len(held) > 0.95
    assert all(0 <= r["score"] <= 1 for _, r in checked)


def _network(seed, classes=3):
    draw = np.random.default_rng(seed)
    net = byte_conv.Network([draw.normal(0, 0.5, (w, 256, byte_conv.FILTERS)) for w in byte_conv.WIDTHS],
                            draw.normal(0, 0.5, (byte_conv.FILTERS * len(byte_conv.WIDTHS), classes)),
                            draw.normal(0, 0.5, classes))
    return net, draw.integers(97, 103, (5, 12)).astype(np.uint8)


def _probabilities(net, window):
    """The network's answer for one window, one filter and place at a time."""
    pooled = []
    for f in net.filters:
        for k in range(byte_conv.FILTERS):
            pooled.append(max(0.0, max(sum(f[place, window[at + place], k] for place in range(len(f)))
                                       for at in range(len(window) - len(f) + 1))))
    scores = [sum(p * w for p, w in zip(pooled, column)) + b for column, b in zip(net.dense.T, net.bias)]
    total = sum(math.exp(x) for x in scores)
    return [math.exp(x) / total for x in scores]


def test_network_equals_plain_loops():
    net, windows = _network(1)
    assert np.allclose(byte_conv.predict(net, windows), [_probabilities(net, w) for w in windows], atol=1e-5)


def test_gradients_equal_measured_slopes():
    net, windows = _network(2)
    labels, step = np.array([0, 1, 2, 1, 0]), 1e-6

    def loss():
        return -np.mean([math.log(_probabilities(net, w)[k]) for w, k in zip(windows, labels)])

    for values, slopes in zip(net.arrays(), byte_conv._gradients(net, windows, labels)):
        steepest = np.argsort(-np.abs(slopes), axis=None)[:4]
        for at in [*steepest, 0]:  # byte 0 isn't in the windows: the first weight of a filter has no slope
            place, found = np.unravel_index(at, values.shape), []
            for way in (step, -2 * step):
                values[place] += way
                found.append(loss())
            values[place] += step
            assert slopes[place] == pytest.approx((found[0] - found[1]) / (2 * step), abs=1e-6)


def test_texts_without_letters_and_tables_without_labels(spark):
    docs = documents(spark, odd_texts(), [(None, "text without an id")])
    got = {r["doc_id"]: r["lang_pred"] for r in language_id.identify_languages(docs).collect()}
    assert {k for k, lang in got.items() if lang == "und"} == {100, 101, 102}
    unlabelled = docs.selectExpr("doc_id", "text", "cast(null as string) lang")
    assert {r["lang_pred"] for r in language_id.identify_languages(unlabelled).collect()} == {"und"}
    assert language_id.keep_known_languages(spark, docs.limit(0), "").columns == docs.columns


def _counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
    seen, covered, lines, repeated = Counter(windows), set(), set(), 0
    for k, w in enumerate(windows):
        if seen[w] > 1:
            covered |= set(range(k, k + 8))
    for line in text.split("\n"):
        if line.split():
            repeated += line in lines
            lines.add(line)
    failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(covered), failed


def test_quality_counts_and_verdicts(spark):
    clean = {k: prose(k, 150) for k in range(1000, 1040)}
    texts = odd_texts() | clean | {2000: " ".join(w + "###" for w in prose(9, 150).split())}
    got = {r["doc_id"]: tuple(r)[1:] for r in quality_rules.apply_rules(documents(spark, texts)).collect()}
    assert {k: r[:6] for k, r in got.items()} == {k: _counts(t or "") for k, t in texts.items()}
    assert all(got[k][6] for k in clean) and not got[2000][6]
    assert not any(r[6] for r in got.values() if r[5])
    assert quality_rules.apply_rules(documents(spark, {})).count() == 0


def test_fences_weigh_a_source_by_its_documents(spark):
    sizes = {"small": 20, "nearly": 199, "just": 201, None: 2000}
    # each source has evenly spread values, in a range of its own
    values = {source: [10.0 * k + j / n for j in range(n)] for k, (source, n) in enumerate(sizes.items())}
    rows = [("en", source, *[v] * len(quality_rules.RATIOS)) for source, all_of in values.items() for v in all_of]
    got = {r["source"]: r for r in quality_rules.fences(spark.createDataFrame(
        rows, ["lang", "source", *quality_rules.RATIOS])).collect()}
    language = np.quantile([v for all_of in values.values() for v in all_of], [0.25, 0.75])
    for source, all_of in values.items():
        own = len(all_of) / (len(all_of) + quality_rules.STEADY)
        low, high = own * np.quantile(all_of, [0.25, 0.75]) + (1 - own) * language
        for name, (_, least) in quality_rules.RATIOS.items():
            reach = max(quality_rules.REACH * (high - low), least)
            assert got[source][f"low_{name}"] == pytest.approx(low - reach, abs=0.3)
            assert got[source][f"high_{name}"] == pytest.approx(high + reach, abs=0.3)


def _reference_model(texts, order):
    """Modified Kneser-Ney over dictionaries, from (half, text); gives P(last word | words before it)."""
    grams = Counter()
    for half, text in texts:
        words = _in_ends(half, text, order)
        grams.update(tuple(words[k:k + order]) for k in range(len(words) - order + 1))
    levels = [grams]
    while len(next(iter(levels[0]))) > 1:
        levels.insert(0, Counter(g[1:] for g in levels[0]))

    def discounts(level):
        n = [sum(c == k for c in level.values()) for k in range(1, 5)]
        y = n[0] / (n[0] + 2 * n[1]) if n[0] else 0.5
        d = [k - (k + 1) * y * n[k] / n[k - 1] if n[k - 1] and n[k] else 0.5 for k in (1, 2, 3)]
        return [min(max(x, 0.1), top) for x, top in zip(d, (0.9, 1.9, 2.9))]

    def context(gram):
        return gram[:-1] or gram[0][0]

    cuts, totals, held = [discounts(x) for x in levels], [], []
    for level, d in zip(levels, cuts):
        total, back = defaultdict(int), defaultdict(float)
        for g, c in level.items():
            total[context(g)] += c
            back[context(g)] += d[min(c, 3) - 1]
        totals.append(total)
        held.append(back)
    known = Counter(half for ((half, _),) in levels[0])

    def p(gram):
        k, before = len(gram) - 1, context(gram)
        lower = p(gram[1:]) if k else 1 / (known[gram[0][0]] + 1)
        if before not in totals[k]:
            return lower
        c = levels[k][gram]
        own = c - cuts[k][min(c, 3) - 1] if c else 0
        return (own + held[k][before] * lower) / totals[k][before]
    return p, [word for (word,) in levels[0]]


def _in_ends(half, text, order):
    words = text.split()
    return [(half, w) for w in ["\n"] * (order - 1) + words + ["\n"]] if words else []


@pytest.mark.parametrize("buckets", [1, 2, 3, 9])
def test_boundaries_have_the_least_padding(buckets):
    draw = np.random.default_rng(buckets)
    lengths, counts = np.array([1, 3, 4, 9, 11, 30, 31]), draw.integers(1, 50, 7)

    def padding(bounds):
        return sum(c * (min(b for b in bounds if b >= n) - n) for n, c in zip(lengths, counts))

    best = min(padding((*some, 31)) for size in range(buckets) for some in itertools.combinations(lengths[:-1], size))
    found = packing.best_boundaries(lengths, counts, buckets)
    assert len(found) <= buckets and found == sorted(found) and padding(found) == best
    assert packing.best_boundaries(lengths[:0], counts[:0], buckets) == []


def test_every_token_is_packed_once_within_the_budget(spark):
    texts = odd_texts()
    rows = packing.pack(documents(spark, texts), max_tokens=500, buckets=4, batch_tokens=2000).collect()
    covered = defaultdict(list)
    for r in rows:
        covered[r["doc_id"]].append((r["start"], r["n_tokens"], bytes(r["content"])))
    for k, t in texts.items():
        at = 0
        assert b"".join(content for *_, content in sorted(covered[k])) == (t or "").encode()
        for start, n, _ in sorted(covered[k]):
            assert start == at and n <= 500
            at += n
        assert at == len((t or "").encode()) + 1
    batches = defaultdict(list)
    for r in rows:
        batches[r["batch_id"]].append(r)
    for own in batches.values():
        assert len({r["bucket_tokens"] for r in own}) == 1
        assert len(own) * own[0]["bucket_tokens"] <= 2000 and all(r["n_tokens"] <= r["bucket_tokens"] for r in own)
    assert packing.pack(documents(spark, {})).count() == 0


def test_token_ids_are_packed_as_given(spark):
    docs = documents(spark, {1: "a b c d e", 2: "f", 3: None})
    rows = packing.pack(docs, F.transform(F.split("text", " "), F.ascii), max_tokens=2).orderBy("doc_id", "start")
    assert [(r["doc_id"], r["start"], r["content"]) for r in rows.collect()] == [
        (1, 0, [97, 98]), (1, 2, [99, 100]), (1, 4, [101]), (2, 0, [102])]
