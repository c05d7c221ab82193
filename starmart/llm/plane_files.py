"""A file format for token ids: fixed-size blocks, transposed into planes and compressed.

Layout of a file::

    magic | planes of block 0 | planes of block 1 | ... | index | length of the index | magic

A block holds ``BLOCK`` ids (the last one fewer) as unsigned 32-bit integers.
Plane k of a block holds bit k (or byte k) of every id, compressed on its own
with zstandard: high bits are nearly constant and cost almost nothing.  The
index has the end of every compressed plane and every document's id and number
of token ids, so any range of ids is read from its blocks alone.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import zstandard

MAGIC = b"IDPLANE1"
BLOCK = 65536
PLANES = {"bit": 32, "byte": 4}


def to_planes(ids: np.ndarray, unit: str) -> list[bytes]:
    """The bit or byte planes of unsigned 32-bit ``ids``, lowest first."""
    data = np.ascontiguousarray(ids, "<u4").view(np.uint8).reshape(-1, 4)
    if unit == "bit":
        return [np.packbits((data[:, k // 8] >> (k % 8)) & 1).tobytes() for k in range(32)]
    return [data[:, k].tobytes() for k in range(4)]


def from_planes(planes: list[bytes], count: int, unit: str) -> np.ndarray:
    data = np.zeros((count, 4), np.uint8)
    for k, plane in enumerate(planes):
        raw = np.frombuffer(plane, np.uint8)
        if unit == "bit":
            data[:, k // 8] |= np.unpackbits(raw, count=count) << (k % 8)
        else:
            data[:, k] = raw
    return data.view("<u4").ravel()


class PlaneWriter:
    """Write documents' ids in the order they are given."""

    def __init__(self, file: BinaryIO, unit: str = "bit", block: int = BLOCK):
        self.file, self.unit, self.block = file, unit, block
        self.waiting, self.count, self.total = [], 0, 0
        self.ends, self.docs, self.sizes = [len(MAGIC)], [], []
        self.packer = zstandard.ZstdCompressor(level=3)
        file.write(MAGIC)

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.docs.append(doc_id)
        self.sizes.append(len(ids))
        self.waiting.append(ids)
        self.count += len(ids)
        if self.count >= self.block:
            self._flush(self.count - self.count % self.block)

    def _flush(self, upto: int) -> None:
        ids = np.concatenate([np.zeros(0, "<u4"), *self.waiting])
        for at in range(0, upto, self.block):
            for plane in to_planes(ids[at:min(at + self.block, upto)], self.unit):
                data = self.packer.compress(plane)
                self.file.write(data)
                self.ends.append(self.ends[-1] + len(data))
        self.waiting, self.count = [ids[upto:]], len(ids) - upto
        self.total += upto

    def close(self) -> None:
        self._flush(self.count)
        index = self.packer.compress(json.dumps({
            "unit": self.unit, "block": self.block, "ids": self.total, "ends": self.ends,
            "docs": self.docs, "sizes": self.sizes}).encode())
        self.file.write(index + len(index).to_bytes(8, "little") + MAGIC)


class PlaneReader:
    """Read ranges of ids, or document by document."""

    def __init__(self, file: BinaryIO, size: int):
        self.file = file
        tail = self._bytes(size - 16, size)
        if tail[8:] != MAGIC:
            raise ValueError("not a complete token-id file")
        start = size - 16 - int.from_bytes(tail[:8], "little")
        self.index = json.loads(zstandard.decompress(self._bytes(start, size - 16)))

    def _bytes(self, start: int, end: int) -> bytes:
        self.file.seek(start)
        return self.file.read(end - start)

    def _block(self, number: int) -> np.ndarray:
        unit, block = self.index["unit"], self.index["block"]
        planes = PLANES[unit]
        ends = self.index["ends"][number * planes:(number + 1) * planes + 1]
        data = self._bytes(ends[0], ends[-1])
        count = min(block, self.index["ids"] - number * block)
        return from_planes([zstandard.decompress(data[a - ends[0]:b - ends[0]])
                            for a, b in zip(ends, ends[1:])], count, unit)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop`` of the file, from the blocks that hold them."""
        block = self.index["block"]
        numbers = range(start // block, -(-stop // block)) if stop > start else ()
        found = np.concatenate([np.zeros(0, "<u4"), *map(self._block, numbers)])
        return found[start - start // block * block:][:stop - start]

    def documents(self) -> Iterator[tuple[int | None, np.ndarray]]:
        """(doc_id, ids) in file order; each block is read once."""
        rest, number = np.zeros(0, "<u4"), 0
        for doc_id, size in zip(self.index["docs"], self.index["sizes"]):
            parts, have = [rest], len(rest)
            while have < size:
                parts.append(self._block(number))
                have, number = have + len(parts[-1]), number + 1
            rest = np.concatenate(parts) if len(parts) > 1 else rest
            yield doc_id, rest[:size]
            rest = rest[size:]
