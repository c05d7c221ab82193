"""Tokenize documents into bit-plane files in document order, and read them back."""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starmart.llm.corpus import read_documents, stored
from starmart.llm.plane_files import PlaneReader, PlaneWriter
from starmart.session import new_run_dir

END_ID = 2
_DOCS_AT_ONCE = 200
VOCABULARY = "word_bpe_49k.json"
KNOWN_WORDS = 2_000_000  # words whose ids a worker process remembers
BREAK = "\0"  # between words that are encoded together
WORDS_TOGETHER = 200
_ENCODERS: dict[str, WordEncoder] = {}  # of this worker process, by vocabulary file


class WordEncoder:
    """Ids of texts under a vocabulary that drops white space and never joins text across it.

    Such a tokenizer gives a text the ids of its words, one after the other,
    so each distinct word is encoded once and then looked up.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer, self.known = Tokenizer.from_file(path), {}
        self.break_ids = self.tokenizer.encode(BREAK, add_special_tokens=False).ids

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids of each text; new words of all of them are encoded together."""
        split = [self._words(t.encode("utf-8", "surrogatepass")) for t in texts]
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        known = self.known
        self._learn(list(set(chain.from_iterable(split)).difference(known)))
        for words in split:
            yield np.frombuffer(b"".join(map(known.__getitem__, words)), "<u4")

    def _learn(self, new: list[bytes]) -> None:
        """Remember the ids of ``new`` words, many of which are encoded as one text.

        A break stands between them, whose only id no word without that character has.
        """
        size = WORDS_TOGETHER if len(self.break_ids) == 1 else 1
        alone = [w for w in new if BREAK.encode() in w] if size > 1 else []
        if alone:
            new = [w for w in new if BREAK.encode() not in w]
        groups = [new[at:at + size] for at in range(0, len(new), size)] + [[w] for w in alone]
        for words, found in zip(groups, self.tokenizer.encode_batch_fast(
                [f" {BREAK} ".join([w.decode("utf-8", "replace") for w in words]) for words in groups],
                add_special_tokens=False)):
            ids = np.array(found.ids, "<u4")
            ends = np.flatnonzero(ids == self.break_ids[0]).tolist() if len(words) > 1 else []
            data = ids.tobytes()
            for word, first, end in zip(words, [0, *[e + 1 for e in ends]], [*ends, len(ids)], strict=True):
                self.known[word] = data[4 * first:4 * end]

    @staticmethod
    def _words(data: bytes) -> list[bytes]:
        """ASCII letters in lower case, as the vocabulary has them, but for the names of special tokens."""
        return (data if b"<|" in data else data.lower()).split()


def encoder(path: str) -> WordEncoder:
    if path not in _ENCODERS:
        _ENCODERS[path] = WordEncoder(path)
    return _ENCODERS[path]


def write_token_files(docs: DataFrame, folder: str, vocabulary: str, end_id: int = END_ID,
                      unit: str = "byte") -> DataFrame:
    """Write every document's ids, each followed by ``end_id``, in ascending ``doc_id`` order.

    One file per task goes to ``folder``, which all executors share (a path or
    URI that pyarrow can open).  Returns the table of files: ``part`` (their
    order), ``path`` and ``n_ids``.  A repeated task writes a file of its own,
    and only the file of the attempt that succeeded is listed.  A null text is
    empty.  Rows without a ``doc_id`` come first; repeated rows are each written.
    """
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, encode = TaskContext.get(), encoder(vocabulary).encode
        store, root = fs.FileSystem.from_uri(folder)
        path = f"{root}/part-{task.partitionId():06d}-{uuid.uuid4().hex[:8]}.ids"
        writer = None
        for rows in batches:
            if writer is None and len(rows):
                store.create_dir(root)
                file = store.open_output_stream(path)
                writer = PlaneWriter(file, unit)
            for at in range(0, len(rows), _DOCS_AT_ONCE):
                part = rows.iloc[at:at + _DOCS_AT_ONCE]
                for doc_id, ids in zip(part["doc_id"], encode([t or "" for t in part["text"]])):
                    writer.add(None if pd.isna(doc_id) else int(doc_id), np.append(ids, np.uint32(end_id)))
        if writer is not None:
            writer.close()
            file.close()
            yield pd.DataFrame([(task.partitionId(), path, writer.total)], columns=["part", "path", "n_ids"])

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select("doc_id", "text").repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
    return stored(ordered.mapInPandas(write, "part int, path string, n_ids long"), "token-files")


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32``.

    The crc covers the ids as little-endian unsigned 32-bit integers.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, _ = fs.FileSystem.from_uri(folder)
        for rows in batches:
            for path, start in zip(rows["path"], rows["start"]):
                out = []
                with store.open_input_file(path) as file:
                    for doc_id, ids in PlaneReader(file, file.size()).documents():
                        out.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
                        start += len(ids)
                yield pd.DataFrame(out, columns=["doc_id", "start", "n_tokens", "ids_crc32"]).astype(
                    {"doc_id": "Int64"})

    spark = files.sparkSession
    listed = files.orderBy("part").toPandas()  # one row per written file
    if listed.empty:
        return spark.createDataFrame([], "doc_id long, start long, n_tokens long, ids_crc32 long")
    listed["start"] = listed["n_ids"].cumsum() - listed["n_ids"]
    table = spark.createDataFrame(listed[["path", "start"]]).repartition(len(listed), F.col("path"))
    return table.mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_files_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token-id files and read them back."""
    folder = new_run_dir(spark, "token-ids")
    folder = folder if "://" in folder else folder.replace("file:", "", 1)
    files = write_token_files(read_documents(spark, tables_dir), folder,
                              os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return read_token_files(files, folder)
