"""Static binary-fuse filters over 64-bit keys, built and probed with numpy.

A filter answers "was this key in the set?" with no false negatives and about
one false positive in 256, in a little over nine bits per key.  Each key owns
three slots in neighbouring segments; the slots of a stored key xor to its
fingerprint.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

_U = np.uint64


class FuseFilter(NamedTuple):
    seed: int
    segment: int  # slots per segment, a power of two
    starts: int  # slots that a key's first slot is chosen from
    slots: bytes  # one fingerprint byte per slot


def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """A 64-bit finalizer (xor-shifts and odd multipliers) of key plus seed."""
    h = keys.astype(_U) + _U((seed * 0x9E3779B97F4A7C15) & 0xFFFFFFFFFFFFFFFF)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        h = (h ^ (h >> _U(shift))) * _U(factor)
    return h ^ (h >> _U(31))


def _placed(keys: np.ndarray, seed: int, segment: int, starts: int):
    """The three slots and the fingerprint byte of each key."""
    h = _mixed(keys, seed)
    first = (((h >> _U(32)) * _U(starts)) >> _U(32)).astype(np.int64)
    base = first - first % segment
    inner = np.stack([first % segment,
                      ((h >> _U(16)) % _U(segment)).astype(np.int64),
                      (h % _U(segment)).astype(np.int64)], axis=1)
    slots = base[:, None] + np.array([0, segment, 2 * segment]) + inner
    return slots, (_mixed(h, 1) & _U(0xFF)).astype(np.uint8)


def _peeled(slots: np.ndarray, total: int) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Layers of (key, slot only that key still uses); None when keys are left over."""
    n = len(slots)
    users = np.bincount(slots.ravel(), minlength=total)
    who = np.zeros(total, np.int64)  # xor of the keys that use a slot
    np.bitwise_xor.at(who, slots.ravel(), np.repeat(np.arange(n), 3))
    layers, done = [], 0
    free = np.flatnonzero(users == 1)
    while len(free):
        keys, at = np.unique(who[free], return_index=True)
        layers.append((keys, free[at]))
        done += len(keys)
        touched = slots[keys].ravel()
        np.subtract.at(users, touched, 1)
        np.bitwise_xor.at(who, touched, np.repeat(keys, 3))
        touched = np.unique(touched)
        free = touched[users[touched] == 1]
    return layers if done == n else None


def build(keys: np.ndarray) -> FuseFilter:
    """A filter of ``keys`` (unsigned 64-bit; repeats count once)."""
    keys = np.unique(keys)
    n = max(len(keys), 2)
    segment = 1 << max(2, int(math.log(n) / math.log(3.33) + 2.25))
    room = n * max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(n))
    starts = max(1, math.ceil(room / segment) - 2) * segment
    total = starts + 2 * segment
    seed = 0
    while True:
        slots, marks = _placed(keys, seed, segment, starts)
        layers = _peeled(slots, total)
        if layers is not None:
            break
        seed += 1
    table = np.zeros(total, np.uint8)
    for chosen, slot in reversed(layers):
        table[slot] = marks[chosen] ^ np.bitwise_xor.reduce(table[slots[chosen]], axis=1)
    return FuseFilter(seed, segment, starts, table.tobytes())


def contains(filter_: FuseFilter, keys: np.ndarray) -> np.ndarray:
    """For each key: false if it was certainly not in the set, else true."""
    slots, marks = _placed(keys, filter_.seed, filter_.segment, filter_.starts)
    table = np.frombuffer(filter_.slots, np.uint8)
    return np.bitwise_xor.reduce(table[slots], axis=1) == marks
