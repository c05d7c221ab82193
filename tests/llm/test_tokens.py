"""Token files and sampled pieces: exact round trips and the right distribution."""

import io
import os
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from starmart.llm.piece_lattice import SPACE, PieceLattice
from starmart.llm.plane_files import PlaneReader, PlaneWriter
from starmart.llm.sampled_pieces import MODEL, sample_pieces
from starmart.llm.token_files import VOCABULARY, WordEncoder, read_token_files, write_token_files
from starmart.session import new_run_dir
from tests.llm.rows import documents, odd_texts


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("unit", ["bit", "byte"])
def test_plane_files_give_back_every_range_and_document(unit):
    draw, file = np.random.default_rng(3), io.BytesIO()
    docs = {k: draw.integers(0, 1 << 32, size, dtype=np.uint32) for k, size in
            enumerate((5, 0, 700, 64, 1, 63, 3000))}
    writer = PlaneWriter(file, unit, block=64)
    for doc_id, ids in docs.items():
        writer.add(doc_id, ids)
    writer.close()
    reader = PlaneReader(file, len(file.getvalue()))
    assert [(k, x.tolist()) for k, x in reader.documents()] == [(k, x.tolist()) for k, x in docs.items()]
    every = np.concatenate(list(docs.values()))
    for start, stop in ((0, 0), (3, 70), (64, 128), (3800, len(every)), (0, len(every))):
        assert (reader.ids(start, stop) == every[start:stop]).all()
    with pytest.raises(ValueError):
        PlaneReader(io.BytesIO(file.getvalue()[:-9]), len(file.getvalue()) - 9)


def test_token_files_hold_what_the_tokenizer_gives(spark):
    # special token names made up as text, in the spelling of the vocabulary and in capitals
    texts = odd_texts() | {90: "end <|endoftext|> of", 91: "END <|ENDOFTEXT|> OF ΣΑΣ. It's"}
    folder, tokenizer = new_run_dir(spark, "t-ids"), Tokenizer.from_file(vocabulary(VOCABULARY))
    files = write_token_files(documents(spark, texts), folder, vocabulary(VOCABULARY))
    want, start = {}, 0
    for k in sorted(texts):
        ids = [*tokenizer.encode(texts[k] or "", add_special_tokens=False).ids, 2]
        want[k] = (k, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert {r["doc_id"]: tuple(r) for r in read_token_files(files, folder).collect()} == want


def test_new_words_are_encoded_together():
    """1,000 words made up for the test, and some that hold the character put between them."""
    class Counting:
        def __init__(self, tokenizer):
            self.tokenizer, self.texts = tokenizer, 0

        def encode_batch_fast(self, texts, **options):
            self.texts += len(texts)
            return self.tokenizer.encode_batch_fast(texts, **options)

    words = WordEncoder(vocabulary(VOCABULARY))
    tokenizer, words.tokenizer = words.tokenizer, Counting(words.tokenizer)
    texts = [" ".join(f"wörd{k}'s" for k in range(1000)), "a\0b \0 \0\0 c", "\0", "", "wörd1's  c"]
    assert [ids.tolist() for ids in words.encode(texts)] == [
        tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert words.tokenizer.texts < 20


def test_token_files_of_an_empty_table(spark):
    folder = new_run_dir(spark, "t-ids")
    files = write_token_files(documents(spark, {}), folder, vocabulary(VOCABULARY))
    assert read_token_files(files, folder).count() == 0


def test_sampled_pieces_decode_to_the_text_and_repeat(spark):
    docs = documents(spark, odd_texts(), [(None, "no id"), (101, "")])
    once, again = ({(r["doc_id"], r["n_pieces"]): r for r in sample_pieces(d, vocabulary(MODEL)).collect()}
                   for d in (docs, docs.repartition(7)))
    assert all(r["lossless"] for r in once.values())
    assert once == again
    other = {r["doc_id"]: r["piece_ids"] for r in sample_pieces(docs, vocabulary(MODEL), seed=1).collect()}
    assert other[106] != next(r["piece_ids"] for r in once.values() if r["doc_id"] == 106)


def test_segmentations_are_drawn_in_proportion_to_their_weight():
    lattice = PieceLattice(vocabulary(MODEL))
    weight = {lattice.text[k]: w for k, w in zip(lattice.node_piece, lattice.node_weight) if k >= 0}

    def ways(text):
        if not text:
            yield (), 1.0
        for end in range(1, len(text) + 1):
            if text[:end] in weight:
                for rest, w in ways(text[end:]):
                    yield (text[:end], *rest), weight[text[:end]] * w

    exact = dict(ways(b" the"))
    draws = 20_000
    found = Counter(tuple(lattice.text[k] for k in ids) for ids in lattice.encode(["the"] * draws, range(draws)))
    assert set(found) <= set(exact)
    for way, w in exact.items():
        p = w / sum(exact.values())
        assert abs(found[way] / draws - p) < 5 * (p * (1 - p) / draws) ** 0.5 + 1e-4
    assert SPACE not in lattice.decode(lattice.encode(["a b"], [0])[0])
