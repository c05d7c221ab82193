"""A small byte convolutional network in numpy: filters of several widths, max pooling, softmax.

Input is a fixed-length window of bytes.  A filter of width w has one weight
for each byte value at each of its w places; its response is pooled to the
maximum over the window.  The pooled responses feed one softmax layer.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

WINDOW = 256  # bytes; shorter input is filled up with zero bytes
WIDTHS = (2, 3, 4)
FILTERS = 16  # of each width
_AT_ONCE = 64  # windows; their filter responses fit a processor's cache


@dataclass
class Network:
    filters: list[np.ndarray]  # of each width: (width, 256, FILTERS)
    dense: np.ndarray  # (pooled responses, classes)
    bias: np.ndarray

    def arrays(self) -> list[np.ndarray]:
        return [*self.filters, self.dense, self.bias]


def windows_of(data: bytes) -> np.ndarray:
    """All of ``data`` as consecutive windows, the last one filled up with zeros."""
    count = max(1, -(-len(data) // WINDOW))
    out = np.zeros(count * WINDOW, np.uint8)
    out[:len(data)] = np.frombuffer(data, np.uint8)
    return out.reshape(count, WINDOW)


def _responses(filters: np.ndarray, windows: np.ndarray) -> np.ndarray:
    width = len(filters)
    span = windows.shape[1] - width + 1
    total = filters[0].take(windows[:, :span], axis=0)
    for place in range(1, width):
        total += filters[place].take(windows[:, place:place + span], axis=0)
    return total


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def predict(net: Network, windows: np.ndarray) -> np.ndarray:
    """Class probabilities of each window."""
    pooled = np.empty((len(windows), FILTERS * len(net.filters)), np.float32)
    for at in range(0, len(windows), _AT_ONCE):
        part = windows[at:at + _AT_ONCE]
        pooled[at:at + len(part)] = np.concatenate(
            [_responses(f, part).max(axis=1) for f in net.filters], axis=1)
    return _softmax(np.maximum(pooled, 0) @ net.dense + net.bias)


def _gradients(net: Network, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
    """Gradients of the mean cross-entropy, in the order of ``net.arrays()``."""
    best, pooled = [], []
    for f in net.filters:
        r = _responses(f, windows)
        best.append(r.argmax(axis=1))
        pooled.append(r.max(axis=1))
    hidden = np.maximum(np.concatenate(pooled, axis=1), 0)
    error = _softmax(hidden @ net.dense + net.bias)
    error[np.arange(len(labels)), labels] -= 1
    error /= len(labels)
    back = (error @ net.dense.T) * (hidden > 0)
    out, row = [], np.arange(len(windows))[:, None]
    for k, (f, at) in enumerate(zip(net.filters, best)):
        grad, own = np.zeros_like(f), back[:, k * FILTERS:(k + 1) * FILTERS]
        for place in range(len(f)):
            np.add.at(grad[place], (windows[row, at + place], np.arange(FILTERS)), own)
        out.append(grad)
    return [*out, hidden.T @ error, error.sum(axis=0)]


def train(windows: np.ndarray, labels: np.ndarray, classes: int, passes: int = 8,
          batch: int = 64, rate: float = 0.01, seed: int = 7) -> Network:
    """Fit by Adam over shuffled batches; the same input gives the same network."""
    draw = np.random.default_rng(seed)
    net = Network([draw.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS],
                  draw.normal(0, 0.1, (FILTERS * len(WIDTHS), classes)).astype(np.float32),
                  np.zeros(classes, np.float32))
    mean = [np.zeros_like(a) for a in net.arrays()]
    square = [np.zeros_like(a) for a in net.arrays()]
    step = 0
    for _ in range(passes):
        order = draw.permutation(len(windows))
        for at in range(0, len(order), batch):
            chosen, step = order[at:at + batch], step + 1
            for a, g, m, s in zip(net.arrays(), _gradients(net, windows[chosen], labels[chosen]),
                                  mean, square):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                a -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.999 ** step)) + 1e-8)
    return net
