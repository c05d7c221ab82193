"""Align the tokens of two tokenizers by the bytes they cover.

Both tokenizers see the same bytes: a space and the text.  Tokens by bytes is a
0/1 matrix for each of them; the product of one with the other's transpose
links the tokens that share bytes.  Byte offsets where tokens of both end cut
the text into groups; tokens by groups is another pair of matrices, whose
product links the tokens of a group.

Neither tokenizer joins bytes across a space that follows a visible character.
The matrices are therefore made of blocks, one for each such word, and the
products of a word are computed once however often it comes.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from starmart.llm.corpus import read_documents, stored
from starmart.llm.incidence import Incidence, of_groups, of_spans, product, starts_of

BYTE_VOCABULARY, PIECE_MODEL = "byte_bpe_50k.json", "piece_bpe_32k.model"
COMMON_LINKS = 1 << 20  # linked id pairs whose counts every task holds; the others are joined
_KNOWN_WORDS = 200_000  # words whose products a worker process remembers
_CHARS_AT_ONCE = 2_000_000
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"  # of byte-level vocabularies
_BLANKS = "".join(map(chr, (*range(9, 14), 0x20, 0x85, 0xa0, 0x1680, *range(0x2000, 0x200b), 0x2028, 0x2029, 0x202f,
                             0x205f, 0x3000)))  # white space of Unicode
_WORD_START = re.compile(f"(?<![{_BLANKS}])(?= )")
_COLUMNS = ("n_a", "n_b", "n_groups", "n_links", "n_group_links", "differs")
_ALIGNERS: dict[tuple[str, str], TokenAligner] = {}  # of this worker process


def byte_of_letter() -> dict[str, int]:
    """How byte-level vocabularies spell bytes: visible Latin-1 characters as themselves, others from 256 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


class Alignment(NamedTuple):
    """The tokens of a run of words under both vocabularies, and the group each is in."""

    ids_a: np.ndarray
    ids_b: np.ndarray
    spans_a: Incidence
    spans_b: Incidence
    groups_a: np.ndarray
    groups_b: np.ndarray
    n_groups: int

    def overlaps(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Links between tokens that share bytes: positions in a and b, number of bytes."""
        return product(self.spans_a, self.spans_b.transposed())

    def group_matrices(self) -> tuple[Incidence, Incidence]:
        """Tokens of a by groups, and groups by tokens of b: their product has the shared-group links."""
        return of_groups(self.groups_a, self.n_groups), of_groups(self.groups_b, self.n_groups).transposed()


def words_of(text: str) -> list[str]:
    """The words of a space and ``text``, each without the space it starts with."""
    if text[0] == " " or any(c + " " in text for c in _BLANKS):
        return [w[1:] for w in _WORD_START.split(" " + text) if w]
    return text.split(" ")


class TokenAligner:
    """Tokenize words under both vocabularies and remember how their tokens are linked."""

    def __init__(self, byte_vocabulary: str, piece_model: str):
        with open(byte_vocabulary, encoding="utf-8") as file:
            vocabulary = json.load(file)
        special = {t["content"] for t in vocabulary["added_tokens"]}
        spelled = byte_of_letter()
        ranks = {bytes(map(spelled.__getitem__, t)): k for t, k in vocabulary["model"]["vocab"].items()
                 if t not in special}
        self.bpe = tiktoken.Encoding("bytes", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.pieces = SentencePieceProcessor(model_file=piece_model)
        self.text_a = [b""] * (max(ranks.values()) + 1)
        for token, k in ranks.items():
            self.text_a[k] = token
        self.text_b = [self._piece(k) for k in range(self.pieces.get_piece_size())]
        if any(re.search(r"[^ ] ", t.decode("utf-8", "replace")) for t in self.text_b):
            raise ValueError(f"{piece_model} has pieces that run over the start of a word")
        self.len_a, self.len_b = (np.array([*map(len, t)]) for t in (self.text_a, self.text_b))
        self.code = np.dtype("<u4" if len(self.text_a) * len(self.text_b) < 1 << 32 else "<u8")
        digits = [str(k) for k in range(max(len(self.text_a), len(self.text_b)))]
        self.with_comma, self.with_bar, self.with_semicolon = (
            np.array([d + end for d in digits], object) for end in ",|;")
        self._forget()

    def _piece(self, k: int) -> bytes:
        piece = self.pieces.id_to_piece(k)
        if self.pieces.is_byte(k):
            return bytes([int(piece[3:5], 16)])
        return b"" if self.pieces.is_control(k) else piece.replace("▁", " ").encode()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.groups: list[str] = []
        self.links: list[bytes] = []
        self.numbers = np.zeros((0, len(_COLUMNS)), np.int64)

    def align(self, words: list[str]) -> tuple[Alignment, np.ndarray, np.ndarray]:
        """The alignment of ``words`` in a row, and how many tokens each has in a and in b.

        Words that a vocabulary can't give back byte for byte have none.
        """
        a, b = [self.bpe.encode_ordinary(" " + w) for w in words], self.pieces.encode(words, num_threads=1)
        for k, word in enumerate(words):
            b[k] = b[k] if word else [self.pieces.piece_to_id("▁")]  # a space that ends the text
            if not (b"".join(map(self.text_a.__getitem__, a[k])) == b"".join(map(self.text_b.__getitem__, b[k]))
                    == b" " + word.encode()):
                a[k], b[k] = [], []
        n_a, n_b = (np.array([*map(len, ids)], np.int64) for ids in (a, b))
        ids_a, ids_b = (np.fromiter((i for one in ids for i in one), np.int64) for ids in (a, b))
        spans_a, spans_b = of_spans(self.len_a[ids_a]), of_spans(self.len_b[ids_b])
        ends_a, ends_b = spans_a.starts[1:], spans_b.starts[1:]
        both = np.intersect1d(ends_a, ends_b, assume_unique=True)
        return Alignment(ids_a, ids_b, spans_a, spans_b, np.searchsorted(both, ends_a),
                         np.searchsorted(both, ends_b), len(both)), n_a, n_b

    def _learn(self, words: list[str]) -> None:
        x, n_a, n_b = self.align(words)
        word_a, word_b = np.repeat(np.arange(len(words)), n_a), np.repeat(np.arange(len(words)), n_b)
        links = [(word_a[i], x.ids_a[i] * len(self.text_b) + x.ids_b[j]) for i, j, _ in x.overlaps()]
        word, code = (np.concatenate(part) for part in zip(*links)) if links else (np.zeros(0, np.int64),) * 2
        in_group_a, in_group_b = (np.bincount(g, minlength=x.n_groups) for g in (x.groups_a, x.groups_b))
        last_a = np.append(x.groups_a[1:] != x.groups_a[:-1], True)[:len(x.ids_a)]
        last_b = np.append(x.groups_b[1:] != x.groups_b[:-1], True)[:len(x.ids_b)]
        spelled = np.empty(len(x.ids_a) + len(x.ids_b), object)  # each group: its tokens of a, then those of b
        spelled[np.arange(len(x.ids_a)) + starts_of(in_group_b)[x.groups_a]] = np.where(
            last_a, self.with_bar[x.ids_a], self.with_comma[x.ids_a])
        spelled[np.arange(len(x.ids_b)) + starts_of(in_group_a)[x.groups_b + 1]] = np.where(
            last_b, self.with_semicolon[x.ids_b], self.with_comma[x.ids_b])
        group_a, group_b = x.group_matrices()
        linked = np.bincount(word_a, group_b.sizes()[group_a.columns], len(words)).astype(np.int64)
        numbers = np.column_stack([n_a, n_b, np.bincount(word_a[last_a], minlength=len(words)),
                                   np.bincount(word, minlength=len(words)), linked, n_a == 0])
        token, link = starts_of(n_a + n_b), starts_of(numbers[:, 3])
        code = code.astype(self.code)
        for k, w in enumerate(words):
            self.known[w] = len(self.known)
            self.groups.append("".join(spelled[token[k]:token[k + 1]])[:-1])
            self.links.append(code[link[k]:link[k + 1]].tobytes())
        self.numbers = np.concatenate([self.numbers, numbers])

    def texts(self, texts: list[str | None]) -> Iterator[tuple]:
        """For each text: its numbers by ``_COLUMNS``, its groups, its different links and how often each comes."""
        split = [words_of(t) if t else [] for t in texts]
        if len(self.known) > _KNOWN_WORDS:
            self._forget()
        new = list({w for words in split for w in words if w not in self.known})
        if new:
            self._learn(new)
        for words in split:
            at = [*map(self.known.__getitem__, words)]
            numbers = self.numbers[at].sum(axis=0)
            if not at or numbers[-1]:
                yield np.zeros_like(numbers), "", b"", b""
                continue
            links = np.frombuffer(b"".join(map(self.links.__getitem__, at)), self.code)
            links, times = np.unique(links, return_counts=True)
            yield numbers, ";".join(map(self.groups.__getitem__, at)), links.tobytes(), times.astype("<u4").tobytes()


def aligner(byte_vocabulary: str, piece_model: str) -> TokenAligner:
    key = byte_vocabulary, piece_model
    if key not in _ALIGNERS:
        _ALIGNERS[key] = TokenAligner(*key)
    return _ALIGNERS[key]


def _in_parts(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Rows in runs of about ``_CHARS_AT_ONCE`` characters."""
    part = rows["text"].str.len().fillna(0).cumsum() // _CHARS_AT_ONCE
    return (rows for _, rows in rows.groupby(part.to_numpy()))


def token_links(docs: DataFrame, byte_vocabulary: str, piece_model: str) -> DataFrame:
    """Every link between tokens: ``doc_id``, ``a_at``, ``b_at``, ``a_id``, ``b_id`` and ``shared_bytes``.

    Positions count from 0.  Tokens of one group that share no byte are linked
    with 0 ``shared_bytes``.  A long text on which the tokenizers never agree is
    one group, whose links grow with the square of its length.
    """
    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        both = aligner(byte_vocabulary, piece_model)
        for rows in batches:
            for doc_id, text in zip(rows["doc_id"], rows["text"]):
                x, n_a, _ = both.align(words_of(text) if text else [])
                if not n_a.all():
                    continue
                for a, b, _ in product(*x.group_matrices()):
                    shared = (np.minimum(x.spans_a.starts[a + 1], x.spans_b.starts[b + 1])
                              - np.maximum(x.spans_a.starts[a], x.spans_b.starts[b])).clip(0)
                    yield pd.DataFrame({"doc_id": pd.array([doc_id] * len(a), "Int64"), "a_at": a, "b_at": b,
                                        "a_id": x.ids_a[a], "b_id": x.ids_b[b], "shared_bytes": shared})

    return docs.select("doc_id", "text").mapInPandas(
        link, "doc_id long, a_at long, b_at long, a_id int, b_id int, shared_bytes long")


def align_tokens(docs: DataFrame, byte_vocabulary: str, piece_model: str, common: int = COMMON_LINKS) -> DataFrame:
    """How the tokens of every text line up under a byte-level (a) and a piece vocabulary (b).

    Returns ``doc_id``, tokens ``n_a`` and ``n_b``, ``n_groups``, ``n_links``
    (pairs of tokens that share bytes), ``n_best`` (links whose id pair is
    linked in as many documents as any pair of its a id), ``count_sum`` (those
    numbers of documents, over all links), ``groups_sha256`` and
    ``n_group_links`` (pairs of tokens in one group).  Texts that are null,
    empty or not given back byte for byte by a vocabulary have zeros and no
    groups.  Every row counts as a document, repeated ones too.

    The counts of the ``common`` most frequent id pairs are held by every task;
    the rest of each text's links are joined with theirs.
    """
    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        both = aligner(byte_vocabulary, piece_model)
        for rows in batches:
            for part in _in_parts(rows):
                numbers, groups, links, times = zip(*both.texts(part["text"].tolist()))
                out = pd.DataFrame(np.array(numbers)[:, :-1], columns=_COLUMNS[:-1])
                yield out.assign(row=part["row"].array, doc_id=part["doc_id"].array, links=links, times=times,
                                 groups_sha256=[hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups])

    both = aligner(byte_vocabulary, piece_model)
    code, width = both.code, len(both.text_b)
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    aligned = stored(rows.mapInPandas(align, "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, "
                                             "n_group_links long, groups_sha256 string, links binary, times binary"),
                     "aligned-tokens")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            links, n = np.unique(np.frombuffer(b"".join(rows["links"]), code), return_counts=True)
            yield pd.DataFrame({"link": links.astype(np.int64), "n_docs": n})

    counts = stored(aligned.select("links").mapInPandas(count, "link long, n_docs long")
                    .groupBy("link").agg(F.sum("n_docs").alias("n_docs")), "link-counts")
    of_a = F.floor(F.col("link") / width).alias("a_id")
    highest = counts.groupBy(of_a).agg(F.max("n_docs").alias("highest"))
    counts = stored(counts.withColumn("a_id", of_a).join(highest, "a_id").select(
        "link", "n_docs", (F.col("n_docs") == F.col("highest")).alias("best")), "ranked-links")

    sizes = counts.groupBy("n_docs").count().toPandas().sort_values("n_docs", ascending=False)
    least = int(sizes["n_docs"][sizes["count"].cumsum() <= common].min()) if len(sizes) and (
        sizes["count"].iloc[0] <= common) else 1 << 62
    held = counts.where(F.col("n_docs") >= least).toPandas().sort_values("link")
    link, n_docs, best = held["link"].to_numpy(code), held["n_docs"].to_numpy(), held["best"].to_numpy(bool)

    def found(links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each link stands among the common ones, and whether it does."""
        if not len(link):
            return np.zeros(len(links), np.int64), np.zeros(len(links), bool)
        at = np.searchsorted(link, links).clip(max=len(link) - 1)
        return at, link[at] == links

    @F.pandas_udf("n_best long, count_sum long")
    def common_sums(links: pd.Series, times: pd.Series) -> pd.DataFrame:
        sums = np.zeros((len(links), 2), np.int64)
        for k, (ids, n) in enumerate(zip(links, times)):
            at, there = found(np.frombuffer(ids, code))
            if there.any():
                at, n = at[there], np.frombuffer(n, "<u4")[there].astype(np.int64)
                sums[k] = n[best[at]].sum(), n @ n_docs[at]
        return pd.DataFrame(sums, columns=["n_best", "count_sum"])

    def rest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            sizes = rows["links"].str.len().to_numpy() // code.itemsize
            links = np.frombuffer(b"".join(rows["links"]), code)
            rare = ~found(links)[1]
            yield pd.DataFrame({"row": np.repeat(rows["row"].to_numpy(), sizes)[rare], "link": links[rare].astype(np.int64),
                                "times": np.frombuffer(b"".join(rows["times"]), "<u4")[rare].astype(np.int64)})

    rare = aligned.select("row", "links", "times").mapInPandas(rest, "row long, link long, times long")
    rare_sums = rare.join(counts.where(F.col("n_docs") < least), "link").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("rare_best"),
        F.sum(F.col("times") * F.col("n_docs")).alias("rare_sum"))
    summed = aligned.withColumn("common", common_sums("links", "times")).drop("links", "times")
    return summed.join(rare_sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        (F.col("common.n_best") + F.coalesce("rare_best", F.lit(0))).alias("n_best"),
        (F.col("common.count_sum") + F.coalesce("rare_sum", F.lit(0))).alias("count_sum"),
        "groups_sha256", "n_group_links")


def align_tokens_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = os.environ["TOKENIZER_DIR"]
    return align_tokens(read_documents(spark, tables_dir), os.path.join(folder, BYTE_VOCABULARY),
                        os.path.join(folder, PIECE_MODEL))
