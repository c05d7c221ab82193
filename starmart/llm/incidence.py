"""Sparse 0/1 matrices in compressed rows, and their products row by row."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np


class Incidence(NamedTuple):
    """Row i has ones in ``columns[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray
    width: int

    def sizes(self) -> np.ndarray:
        return np.diff(self.starts)

    def transposed(self) -> Incidence:
        order = np.argsort(self.columns, kind="stable")
        rows = np.repeat(np.arange(len(self.starts) - 1), self.sizes())
        return Incidence(starts_of(np.bincount(self.columns, minlength=self.width)), rows[order], len(self.starts) - 1)


def starts_of(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def of_spans(sizes: np.ndarray) -> Incidence:
    """Tokens by bytes: each row covers the next ``sizes[i]`` columns."""
    starts = starts_of(sizes)
    return Incidence(starts, np.arange(starts[-1]), int(starts[-1]))


def of_groups(groups: np.ndarray, width: int) -> Incidence:
    """Tokens by groups: row i has its one in column ``groups[i]``."""
    return Incidence(np.arange(len(groups) + 1), groups, width)


def product(a: Incidence, b: Incidence, at_once: int = 1 << 22) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The entries (row, column, value) of a·b, in order.

    Gustavson's method: row i of the product is the sum of those rows of ``b``
    that row i of ``a`` names.  Rows are taken together up to about ``at_once``
    terms, so memory doesn't grow with the product.
    """
    terms = starts_of(b.sizes()[a.columns])  # of each entry of a
    upto, row, rows = terms[a.starts], 0, len(a.starts) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(upto, upto[row] + at_once, "right")) - 1)
        first, last = a.starts[row], a.starts[end]
        sizes = np.diff(terms[first:last + 1])
        within = np.arange(terms[last] - terms[first]) - np.repeat(terms[first:last] - terms[first], sizes)
        column = b.columns[np.repeat(b.starts[a.columns[first:last]], sizes) + within]
        key = np.repeat(np.repeat(np.arange(row, end), np.diff(a.starts[row:end + 1])), sizes) * b.width + column
        if (key[1:] < key[:-1]).any():
            key.sort()
        new = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.zeros(0, np.int64)
        yield key[new] // b.width, key[new] % b.width, np.diff(np.append(new, len(key)))
        row = end
