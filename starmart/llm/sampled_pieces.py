"""Encode documents as SentencePiece ids with one sampled segmentation per row."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from starmart.llm.corpus import read_documents
from starmart.llm.piece_lattice import PieceLattice

MODEL = "piece_bpe_32k.model"
_CHARS_AT_ONCE = 4_000_000  # the more, the more parts are alike
_LATTICES: dict[str, PieceLattice] = {}  # of this worker process, by model file


def lattice(model_file: str) -> PieceLattice:
    if model_file not in _LATTICES:
        _LATTICES[model_file] = PieceLattice(model_file)
    return _LATTICES[model_file]


def sample_pieces(docs: DataFrame, model_file: str, seed: int = 0) -> DataFrame:
    """``doc_id``, ``n_pieces``, ``piece_ids`` and ``lossless`` of every document.

    The segmentation is drawn from the piece lattice of the whole text with
    random numbers that depend only on ``seed`` and ``doc_id``; another seed gives
    another segmentation of the same text.  ``lossless`` says that the ids
    decode to exactly the text.  A null text has the ids of an empty one; rows
    without a ``doc_id`` share one key.
    """
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = lattice(model_file)
        for rows in batches:
            texts = [t or "" for t in rows["text"]]
            keys = [(seed << 40) ^ (-1 if pd.isna(k) else int(k)) for k in rows["doc_id"]]
            at = 0
            while at < len(texts):
                end, chars = at, 0
                while end < len(texts) and (end == at or chars + len(texts[end]) <= _CHARS_AT_ONCE):
                    chars += len(texts[end])
                    end += 1
                ids = pieces.encode(texts[at:end], keys[at:end])
                yield pd.DataFrame({
                    "doc_id": rows["doc_id"].iloc[at:end].array, "n_pieces": [len(x) for x in ids],
                    "piece_ids": ids, "lossless": [pieces.decode(x) == t for x, t in zip(ids, texts[at:end])]})
                at = end

    return docs.select("doc_id", "text").mapInPandas(
        encode, "doc_id long, n_pieces long, piece_ids array<int>, lossless boolean")


def sample_pieces_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sample_pieces(read_documents(spark, tables_dir), os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
