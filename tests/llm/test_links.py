"""Token alignment, hard negatives and the web archive against plain loops and exact round trips."""

import base64
import gzip
import hashlib
import math
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from starmart.llm.hard_negatives import Block, centres, mine_negatives
from starmart.llm.incidence import Incidence, product
from starmart.llm.token_alignment import (BYTE_VOCABULARY, PIECE_MODEL, TokenAligner, align_tokens, byte_of_letter,
                                          token_links)
from starmart.llm.web_archive import export_warc, read_archive, restore_records, write_archive
from starmart.session import new_run_dir
from tests.llm.rows import documents, odd_texts, prose


def vocabularies():
    return tuple(os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (BYTE_VOCABULARY, PIECE_MODEL))


def test_product_equals_the_dense_one():
    draw = np.random.default_rng(2)
    dense = [(draw.random(shape) < 0.3).astype(int) for shape in ((7, 9), (9, 5))]
    a, b = (Incidence(np.concatenate([[0], m.sum(axis=1).cumsum()]), np.nonzero(m)[1], m.shape[1]) for m in dense)
    for at_once in (1, 4, 1000):
        got = np.zeros((7, 5), int)
        for i, j, value in product(a, b, at_once):
            got[i, j] = value
        assert (got == dense[0] @ dense[1]).all()
    assert (b.transposed().transposed().columns == b.columns).all()


def token_spans(text):
    """(id, start, end) in bytes of whole-text tokens under both vocabularies; none if a vocabulary changes the text."""
    if not text:
        return [], []
    byte_file, piece_file = vocabularies()
    tokenizer, pieces = Tokenizer.from_file(byte_file), SentencePieceProcessor(model_file=piece_file)
    tokenizer.encode_special_tokens = True
    spelled = byte_of_letter()
    a = [(k, bytes(spelled[c] for c in tokenizer.id_to_token(k)))
         for k in tokenizer.encode(" " + text, add_special_tokens=False).ids]
    b = [(k, bytes([int(pieces.id_to_piece(k)[3:5], 16)]) if pieces.is_byte(k)
          else pieces.id_to_piece(k).replace("▁", " ").encode()) for k in pieces.encode(text)]
    out = []
    for tokens in (a, b):
        if b"".join(t for _, t in tokens) != (" " + text).encode():
            return [], []
        end, spans = 0, []
        for k, t in tokens:
            spans.append((k, end, end + len(t)))
            end += len(t)
        out.append(spans)
    return tuple(out)


def expected_alignment(texts):
    links, groups, n = {}, {}, {}
    for doc, text in texts.items():
        a, b = token_spans(text)
        links[doc] = [(x[0], y[0]) for x in a for y in b if x[1] < y[2] and y[1] < x[2]] if len(a) < 900 else None
        if links[doc] is None:  # a long text: tokens meet in order
            links[doc], j = [], 0
            for x in a:
                while b[j][2] <= x[1]:
                    j += 1
                k = j
                while k < len(b) and b[k][1] < x[2]:
                    links[doc].append((x[0], b[k][0]))
                    k += 1
        cuts = sorted({x[2] for x in a} & {y[2] for y in b})
        parts, last = [], 0
        for cut in cuts:
            parts.append("|".join(",".join(str(t[0]) for t in side if last < t[2] <= cut) for side in (a, b))
                         if len(cuts) < 900 else "")
            last = cut
        n[doc], groups[doc] = (len(a), len(b), len(cuts)), ";".join(parts)
    count = Counter(pair for found in links.values() for pair in set(found))
    best = defaultdict(int)
    for (a, _), k in count.items():
        best[a] = max(best[a], k)
    return {doc: (*n[doc], len(found), sum(count[p] == best[p[0]] for p in found), sum(count[p] for p in found),
                  hashlib.sha256(groups[doc].encode()).hexdigest() if groups[doc].strip(";") else "")
            for doc, found in links.items()}


@pytest.mark.parametrize("common", [1 << 20, 40, 0])
def test_token_alignment_equals_whole_text_tokens(spark, common):
    texts = odd_texts() | {
        200: " two  blanks   and\n\n  lines \t x ", 201: "a ▁ sign", 202: "<|endoftext|> <s> </s>", 203: "don't we'll 12345",
        204: "\x1c \x00 !\x1c!", 205: "  ", 206: "深い　海 の\xa0 \xa0中", 207: "line\n word\r\n  next"}
    got = {r["doc_id"]: r for r in align_tokens(documents(spark, texts), *vocabularies(), common=common).collect()}
    assert set(got) == set(texts)
    for doc, want in expected_alignment(texts).items():
        names = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")[:7 if want[2] < 900 else 6]
        assert tuple(got[doc][c] for c in names) == want[:len(names)], texts[doc]


def test_token_links_cover_every_shared_byte(spark):
    texts = {1: "unbelievable co-operation, naïve", 2: None, 3: prose(3, 40)}
    rows = token_links(documents(spark, texts), *vocabularies()).collect()
    for doc, text in texts.items():
        a, b = token_spans(text)
        want = {(i, j): min(x[2], y[2]) - max(x[1], y[1]) for i, x in enumerate(a) for j, y in enumerate(b)
                if x[1] < y[2] and y[1] < x[2]}
        assert {(r["a_at"], r["b_at"]): r["shared_bytes"] for r in rows
                if r["doc_id"] == doc and r["shared_bytes"]} == want
    grouped = align_tokens(documents(spark, texts), *vocabularies()).agg(F.sum("n_group_links")).first()[0]
    assert len(rows) == grouped


def test_token_alignment_of_no_documents(spark):
    assert align_tokens(documents(spark, {}), *vocabularies()).count() == 0


def test_words_are_forgotten_and_learned_again(monkeypatch):
    monkeypatch.setattr("starmart.llm.token_alignment._KNOWN_WORDS", 1)
    both = TokenAligner(*vocabularies())
    first, again = (list(both.texts(["some words", None, "more words"])) for _ in range(2))
    assert [(x[0].tolist(), *x[1:]) for x in first] == [(x[0].tolist(), *x[1:]) for x in again]


VECTORS = "vec_id long, embedding array<float>, label int, anchor string, block string"


def vectors(spark, rows):
    return spark.createDataFrame([(*r, "x", "y") for r in rows], VECTORS).repartition(3)


def expected_negatives(rows, every):
    usable = {}
    for k, v, label in rows:
        if k is not None and label is not None and v and all(x is not None and math.isfinite(x) for x in v):
            whole = [math.floor(256 * float(np.float32(x))) for x in v]
            usable[k] = min(usable.get(k, (label, whole)), (label, whole))
    out = set()
    for a, (label, v) in usable.items():
        if a % every:
            continue
        ranked = sorted((-sum(x * y for x, y in zip(v, w)), k, other) for k, (other, w) in usable.items() if k != a)
        for minus, p, _ in [r for r in ranked if r[2] == label][:5]:
            hard = [r for r in ranked if r[2] != label and 50 * -minus <= 100 * -r[0] <= 95 * -minus][:3]
            out |= {(a, p, k, n, -minus, -s) for k, (s, n, _) in enumerate(hard, 1)}
    return out


def test_hard_negatives_equal_all_scores(spark):
    draw = np.random.default_rng(5)
    around = draw.normal(size=(6, 8))
    rows = [(k, (around[k % 6] + draw.normal(size=8) * 0.4).round(2).tolist(), int(draw.integers(0, 3))) for k in range(300)]
    rows += [(k, [0.5] * 8, k % 3) for k in range(300, 380)]  # copies: ties go by id
    rows += [(400, None, 1), (405, [0.1, None] * 4, 1), (410, [math.nan] * 8, 1), (415, [math.inf] * 8, 2), (420, [], 1),
             (425, [0.5] * 8, None), (430, [0.0] * 8, 1), (435, [3.0, 4.0], 1), (None, [1.0] * 8, 1), (440, [4000.0] * 8, 2),
             (5, rows[5][1], rows[5][2]), (5, [0.9] * 8, 2)]
    found = mine_negatives(vectors(spark, rows), F.col("vec_id") % 5 == 0, clusters=4)
    got = found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score").collect()
    assert len(got) == len(set(got)) > 100
    assert {tuple(r) for r in got} == expected_negatives(rows, 5)


def test_hard_negatives_of_no_vectors(spark):
    assert mine_negatives(vectors(spark, []), F.col("vec_id") % 5 == 0).count() == 0


def test_walks_end_early_where_vectors_lie_in_groups():
    import pandas as pd
    draw = np.random.default_rng(7)
    around = draw.normal(size=(20, 16)) * 300
    rows = np.rint(around[np.arange(40_000) % 20] + draw.normal(size=(40_000, 16)) * 5).astype(np.int64)
    block = Block(np.arange(len(rows)), np.zeros(len(rows), int), rows)
    members = rows[:200:20]
    centre = centres(members, 1)[0]
    width = np.arccos((members @ centre / np.linalg.norm(members, axis=1)).min())
    wanted = pd.DataFrame({"anchor": np.arange(0, 200, 20), "positive": 0, "label": 0, "low": -1 << 60, "high": 1 << 60,
                           "vector": [m.tobytes() for m in members]})
    found, scored = block.best(wanted, *block.sorted_for(centre, width), True, 5)
    assert len(found) == 50 and scored < 0.2 * len(members) * len(rows)


PAGES = [(3, "http://a/3", "same page"), (1, "http://a/1", "same page"), (2, None, "same page"), (4, "http://a/4", None),
         (5, "http://a/5\r\nWARC-Type: resource", ""), (6, "http://é/6", "ünï\r\n\r\nWARC/1.1\r\n"), (7, "http://a/7", "x" * 100_000),
         (8, "http://a/8", "twice"), (8, "http://a/8", "twice"), (None, "http://a/n", "no id"), (None, "http://a/m", "no id")]


def pages(spark, rows):
    return spark.createDataFrame([(*r, "x", "y") for r in rows],
                                 "page_id long, url string, html string, address string, first string").repartition(3)


@pytest.mark.parametrize("least", [0, 6])
def test_archive_names_the_first_page_of_each_payload(spark, least):
    folder = new_run_dir(spark, "t-archive")
    write_archive(pages(spark, PAGES), folder, "2026-01-01T00:00:00Z", least)
    want, seen = Counter(), {}
    for page, _, html in sorted(PAGES, key=lambda p: (p[0] is None, p[0] or 0)):
        data = (html or "").encode()
        revisit = data in seen and len(data) >= least
        want[page, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), "revisit" if revisit else "response",
             seen[data] if revisit else None] += 1
        seen.setdefault(data, page)
    assert Counter(map(tuple, read_archive(spark, folder).collect())) == want
    assert spark.read.parquet(f"{folder}/payloads").count() == len({p[2] or "" for p in PAGES})


def parsed(record):
    """Header lines, block and what follows it, read as any WARC reader does."""
    head, _, rest = record.partition(b"\r\n\r\n")
    lines = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    size = int(lines["Content-Length"])
    return lines, rest[:size], rest[size:]


def test_archive_restores_records_and_exports_files(spark):
    folder = new_run_dir(spark, "t-archive")
    write_archive(pages(spark, PAGES), folder, "2026-01-01T00:00:00Z")
    records = restore_records(spark, folder).collect()
    assert Counter(bytes(r["payload"]) for r in records) == Counter((p[2] or "").encode() for p in PAGES)
    for r in records:
        lines, block, end = parsed(bytes(r["record"]))
        assert end == b"\r\n\r\n"
        http, _, body = block.partition(b"\r\n\r\n")
        assert http.startswith(b"HTTP/1.1 200 OK") and body == (b"" if lines["WARC-Type"] == "revisit" else r["payload"])
    files = export_warc(spark, folder, f"{folder}/warc").collect()
    read = b"".join(gzip.open(f["path"]).read() for f in files)
    assert sum(f["records"] for f in files) == len(PAGES)
    written = Counter()
    while read:
        lines, block, rest = parsed(read)
        written[read[:len(read) - len(rest) + 4]] += 1
        read = rest[4:]
    assert written == Counter(bytes(r["record"]) for r in records)


def test_archive_finds_damaged_payloads(spark):
    folder = new_run_dir(spark, "t-archive")
    write_archive(pages(spark, PAGES), folder, "2026-01-01T00:00:00Z")
    spark.createDataFrame([(b"0" * 32, b"other bytes")], "address binary, payload binary").write.mode("append").parquet(
        f"{folder}/payloads")
    with pytest.raises(Exception, match="damaged payload"):
        read_archive(spark, folder).collect()


def test_archive_of_no_pages(spark):
    folder = new_run_dir(spark, "t-archive")
    write_archive(pages(spark, []), folder, "2026-01-01T00:00:00Z")
    assert read_archive(spark, folder).count() == 0
