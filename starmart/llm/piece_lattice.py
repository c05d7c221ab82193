"""Sampled SentencePiece segmentations by forward filtering and backward sampling.

A text is cut before every run of spaces, and between letters and punctuation
where no piece of the vocabulary joins them, so each part has a lattice of its own.  The forward pass sums the
weights of all segmentations up to each position, for all distinct parts of a
batch side by side.  The backward pass walks from each part's end to its start, drawing the last
piece in proportion to its share of that sum.  The random numbers are a hash
of the row's key and the position in the text: the same row always gets the
same segmentation, in any batch, task or run.
"""

from __future__ import annotations

import re
import string

import numpy as np
from sentencepiece import SentencePieceProcessor

SPACE = "▁"  # stands for a space in the vocabulary
_LITERAL = "\ud800"  # stands for that character itself; never part of valid text
_LETTER = re.compile(r"[^\W\d_]")
_U = np.uint64
_SPELLED = 1e-6  # weight of a character that has no piece
_TINY = 1e-150


def draws(key: np.ndarray, counter: np.ndarray) -> np.ndarray:
    """Uniform numbers in [0, 1) that depend only on key and counter."""
    h = key.astype(_U) * _U(0x9E3779B97F4A7C15) + counter.astype(_U) * _U(0xD1342543DE82EF95)
    for shift in (32, 29, 32):
        h = (h ^ (h >> _U(shift))) * _U(0xDABA0B6EB09322E3)
    return (h >> _U(11)).astype(np.float64) * 2.0 ** -53


class PieceLattice:
    """Encode with sampled segmentations and decode without loss.

    Pieces are weighted by the vocabulary's own order: 1 / (rank + 1).
    Characters outside the vocabulary become byte pieces.
    """

    def __init__(self, model_file: str):
        model = SentencePieceProcessor(model_file=model_file)
        self.text, self.byte_ids, pieces = [], np.zeros(256, np.int64), {}
        for k in range(model.get_piece_size()):
            piece = model.id_to_piece(k)
            if model.is_byte(k):
                value = int(piece[3:5], 16)
                self.byte_ids[value] = k
                self.text.append(bytes([value]))
            elif model.is_control(k) or model.is_unknown(k) or model.is_unused(k):
                self.text.append(b"")
            else:
                self.text.append(piece.replace(SPACE, " ").encode())
                pieces[piece] = (k, 1.0 / (1.0 - model.get_score(k)))
        self.longest, self.size = max(map(len, pieces)), len(self.text)
        self._grow_trie(pieces)
        joined = {b for p in pieces for a, b in zip(p, p[1:]) if _LETTER.match(a)}
        apart = "".join(re.escape(c) for c in string.punctuation if c not in joined) or _LITERAL
        rest = f"[^{SPACE}{apart}]*"
        self.part = re.compile(f"{SPACE}*[{apart}]*{rest}(?:(?<!{_LETTER.pattern})[{apart}]+{rest})*")

    def _grow_trie(self, pieces: dict[str, tuple[int, float]]) -> None:
        """Steps (node, character) to node as sorted arrays; a node is a prefix of pieces."""
        chars = {c: k for k, c in enumerate(sorted({c for p in pieces for c in p}), 1)}
        self.char = np.zeros(0x110000, np.int64)
        self.char[[ord(c) for c in chars]] = list(chars.values())
        self.alphabet = len(chars) + 1
        nodes, steps = {"": 0}, []
        for piece in pieces:
            for end in range(1, len(piece) + 1):
                if piece[:end] not in nodes:
                    nodes[piece[:end]] = len(nodes)
                    steps.append((nodes[piece[:end - 1]] * self.alphabet + chars[piece[end - 1]],
                                  nodes[piece[:end]]))
        self.step, self.child = np.array(sorted(steps), np.int64).T.copy()
        self.node_piece, self.node_weight = np.full(len(nodes), -1), np.zeros(len(nodes))
        for piece, (k, weight) in pieces.items():
            self.node_piece[nodes[piece]], self.node_weight[nodes[piece]] = k, weight

    def _edges(self, points: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, ...]:
        """(last node, length, piece, weight) of every piece in every part, by last node.

        A part of n characters has n + 1 nodes, numbered on from the part before.
        """
        chars, ends = self.char[points], np.repeat(np.cumsum(sizes), sizes)
        first = np.arange(len(points)) + np.repeat(np.arange(len(sizes)), sizes)
        at, state, found = np.arange(len(points)), np.zeros(len(points), np.int64), []
        for length in range(1, self.longest + 1):
            inside = at + length <= ends[at]
            at, state = at[inside], state[inside]
            wanted = state * self.alphabet + chars[at + length - 1]
            place = np.minimum(np.searchsorted(self.step, wanted), len(self.step) - 1)
            known = self.step[place] == wanted
            at, state = at[known], self.child[place[known]]
            whole = self.node_piece[state] >= 0
            found.append((first[at[whole]] + length, np.full(int(whole.sum()), length),
                          self.node_piece[state[whole]], self.node_weight[state[whole]]))
            if length == 1:
                odd = np.ones(len(points), bool)
                odd[at[whole]] = False
                odd = np.flatnonzero(odd)
                found.append((first[odd] + 1, np.ones(len(odd), int), self.size + points[odd].astype(np.int64),
                              np.full(len(odd), _SPELLED)))
        last, length, piece, weight = map(np.concatenate, zip(*found))
        order = np.argsort(last, kind="stable")
        return last[order], length[order], piece[order], weight[order]

    def _shares(self, last, length, weight, sizes) -> tuple[np.ndarray, np.ndarray]:
        """First edge of each node, and of each edge the summed share of its node's mass up to it."""
        count = int(sizes.sum()) + len(sizes)
        edge = np.searchsorted(last, np.arange(count + 1))
        starts = np.cumsum(sizes + 1) - sizes - 1
        mass, share = np.zeros(count), np.empty(len(last))
        mass[starts] = 1.0
        by_size = np.argsort(-sizes, kind="stable")
        left = np.searchsorted(-sizes[by_size], -np.arange(1, sizes.max(initial=0) + 1), side="right")
        for offset, parts in enumerate(left, 1):  # parts with at least this many characters
            nodes = starts[by_size[:parts]] + offset
            edges, stop, total = edge[nodes], edge[nodes + 1], np.zeros(parts)
            active = np.arange(parts)
            while len(active):
                e = edges[active]
                total[active] += mass[nodes[active] - length[e]] * weight[e]
                share[e] = total[active]
                edges[active] = e + 1
                active = active[e + 1 < stop[active]]
            mass[nodes] = total
            share_of = np.repeat(total, stop - edge[nodes])
            own = np.arange(len(share_of)) + np.repeat(edge[nodes] - np.cumsum(stop - edge[nodes])
                                                       + stop - edge[nodes], stop - edge[nodes])
            share[own] /= share_of
            low = nodes[total < _TINY]
            for back in range(min(offset, self.longest) + 1 if len(low) else 0):
                mass[low - back] /= _TINY  # only ratios between near positions matter
        return edge, share

    def encode(self, texts: list[str], keys: list[int]) -> list[np.ndarray]:
        """One sampled segmentation of each text, as piece ids."""
        known, index, counts = {}, [], []
        for text in texts:
            parts = self.part.findall(SPACE + text.replace(SPACE, _LITERAL).replace(" ", SPACE))
            parts.pop()  # the empty match at the end
            index += [known.setdefault(p, len(known)) for p in parts]
            counts.append(len(parts))
        points = np.frombuffer("".join(known).encode("utf-32-le", "surrogatepass"), np.uint32)
        sizes = np.fromiter(map(len, known), np.int64, len(known))
        last, length, piece, weight = self._edges(points, sizes)
        edge, share = self._shares(last, length, weight, sizes)
        index, starts = np.array(index, np.int64), np.cumsum(sizes + 1) - sizes - 1
        return self._sampled(starts[index], sizes[index], (edge, share, length, piece),
                             np.array(counts), np.array(keys, np.int64))

    def _sampled(self, first, lengths, lattice, counts, keys) -> list[np.ndarray]:
        edge, share, length, piece = lattice
        node, text_starts = first + lengths, np.cumsum(counts) - counts
        before = np.cumsum(lengths) - lengths  # characters of the batch before each part
        per_text = np.repeat(np.arange(len(counts)), counts)
        offset = before - before[text_starts[per_text]] - first
        key, active, steps = keys[per_text], np.arange(len(first)), []
        taken = np.zeros(len(first), np.int64)
        while len(active):
            at = node[active]
            u = draws(key[active], offset[active] + at)
            chosen, beyond = edge[at], np.arange(len(at))
            while len(beyond):
                beyond = beyond[share[chosen[beyond]] <= u[beyond]]
                chosen[beyond] += 1
            steps.append((active, piece[chosen]))
            taken[active] += 1
            node[active] = at - length[chosen]
            active = active[node[active] > first[active]]
        ends = np.cumsum(taken)
        ids = np.zeros(ends[-1] if len(ends) else 0, np.int64)
        for k, (who, found) in enumerate(steps):
            ids[ends[who] - 1 - k] = found
        cuts = ends[np.cumsum(counts) - 1]
        return [self._spelled(x) for x in np.split(ids, cuts[:-1])]

    def _spelled(self, ids: np.ndarray) -> np.ndarray:
        """Replace characters outside the vocabulary by their byte pieces."""
        odd = np.flatnonzero(ids >= self.size)
        if len(odd):
            out, last = [], 0
            for k in odd:
                char = chr(ids[k] - self.size)
                data = (SPACE if char == _LITERAL else char).encode("utf-8", "surrogatepass")
                out += [ids[last:k], self.byte_ids[list(data)]]
                last = k + 1
            ids = np.concatenate([*out, ids[last:]])
        return ids.astype(np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text that any segmentation of it came from."""
        return b"".join(map(self.text.__getitem__, ids.tolist()))[1:].decode("utf-8", "surrogatepass")
