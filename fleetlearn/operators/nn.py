"""The training kernel that runs inside grouped pandas tasks: a 9-8-1 ReLU
network with squared-error loss and Adam, on NumPy arrays.

Flat weight layout: W1 (n_in x n_hidden, row-major), b1, W2, b2. Adam uses
beta1 0.9, beta2 0.999, epsilon 1e-7; rows are reshuffled every epoch and a
short last batch is kept.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from fleetlearn.schema import N_HIDDEN, N_IN

#: Rows evaluated at a time, which bounds the memory for a large shard.
EVAL_ROWS = 262_144
#: Mini-batches of a run whose rows are gathered at a time, unless they are large.
GATHER_STEPS, GATHER_ROWS = 16, 16_384
#: Predictions of many networks computed at a time, few enough for a core's cache, and networks among them.
BLOCK_VALUES, BLOCK_NETWORKS = 32_768, 512


def stable_seed(*parts) -> int:
    """A 32-bit seed from the parts, stable across processes (unlike ``hash``)."""
    text = ":".join(str(p) for p in parts).encode()
    return int.from_bytes(hashlib.blake2b(text, digest_size=4).digest(), "big")


def glorot_init(seed: int, n_in: int = N_IN, n_hidden: int = N_HIDDEN, out_bias: float = 0.0) -> np.ndarray:
    """Glorot-uniform kernels, zero biases (optionally a starting output bias)."""
    rng = np.random.default_rng(seed)
    l1 = np.sqrt(6.0 / (n_in + n_hidden))
    l2 = np.sqrt(6.0 / (n_hidden + 1))
    w1 = rng.uniform(-l1, l1, size=(n_in, n_hidden))
    w2 = rng.uniform(-l2, l2, size=n_hidden)
    return np.concatenate([w1.ravel(), np.zeros(n_hidden), w2, [out_bias]])


def unpack(w: np.ndarray, n_in: int = N_IN, n_hidden: int = N_HIDDEN):
    k = n_in * n_hidden
    return (
        w[:k].reshape(n_in, n_hidden),
        w[k : k + n_hidden],
        w[k + n_hidden : k + 2 * n_hidden],
        w[k + 2 * n_hidden],
    )


def predict(w: np.ndarray, x: np.ndarray) -> np.ndarray:
    w1, b1, w2, b2 = unpack(w)
    return np.maximum(0.0, x @ w1 + b1) @ w2 + b2


def sse(w: np.ndarray, x: np.ndarray, y: np.ndarray) -> float:
    total = 0.0
    for start in range(0, len(y), EVAL_ROWS):
        e = predict(w, x[start : start + EVAL_ROWS]) - y[start : start + EVAL_ROWS]
        total += float(e @ e)
    return total


def predict_each(weights: np.ndarray, x: np.ndarray) -> Iterator[tuple[slice, slice, np.ndarray]]:
    """Predictions of many networks (one per row of ``weights``) for the same rows.

    Yields ``(rows, networks, predictions)`` block by block. The next block
    overwrites the array.
    """
    k = N_IN * N_HIDDEN
    inputs = np.column_stack([x, np.ones(len(x))])
    for lo in range(0, len(weights), BLOCK_NETWORKS):
        part = weights[lo : lo + BLOCK_NETWORKS]
        # Per hidden unit, the weights of its inputs and its bias, for all networks side by side.
        first = np.ascontiguousarray(part[:, : k + N_HIDDEN].reshape(len(part), N_IN + 1, N_HIDDEN).transpose(2, 1, 0))
        second, bias = part[:, k + N_HIDDEN : k + 2 * N_HIDDEN].T.copy(), part[:, k + 2 * N_HIDDEN]
        size = max(1, BLOCK_VALUES // len(part))
        out, hidden = np.empty((size, len(part))), np.empty((size, len(part)))
        for start in range(0, len(x), size):
            rows = inputs[start : start + size]
            p, h = out[: len(rows)], hidden[: len(rows)]
            p[:] = bias
            for unit, scale in zip(first, second):
                np.matmul(rows, unit, out=h)
                np.maximum(h, 0.0, out=h)
                h *= scale
                p += h
            yield slice(start, start + len(rows)), slice(lo, lo + len(part)), p


def gradient(w: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Gradient of the mean squared error over the batch."""
    w1, b1, w2, b2 = unpack(w)
    h = x.dot(w1)
    h += b1
    np.maximum(h, 0.0, out=h)
    e = h.dot(w2)
    e += b2 - y
    e *= 2.0 / len(y)
    # Each hidden unit's share of an error is its output weight, where it is active.
    active = (h > 0) * e[:, None]
    return np.concatenate([(x.T.dot(active) * w2).ravel(), e.dot(h > 0) * w2, e.dot(h), [e.sum()]])


class Adam:
    """Adam state (first and second moments, step count) for one flat vector."""

    def __init__(self, size: int, lr: float = 0.01, beta1: float = 0.9, beta2: float = 0.999, eps: float = 1e-7):
        self.m = np.zeros(size)
        self.v = np.zeros(size)
        self.t = 0
        self.lr, self.beta1, self.beta2, self.eps = lr, beta1, beta2, eps

    def step(self, w: np.ndarray, g: np.ndarray) -> np.ndarray:
        self.t += 1
        self.m *= self.beta1
        self.m += (1 - self.beta1) * g
        g *= g
        g *= 1 - self.beta2
        self.v *= self.beta2
        self.v += g
        change = np.sqrt(self.v)
        change += self.eps
        np.divide(self.m, change, out=change)
        change *= self.lr * math.sqrt(1 - self.beta2**self.t) / (1 - self.beta1**self.t)
        return w - change


def train_epochs(
    w: np.ndarray,
    x: np.ndarray,
    y: np.ndarray,
    epochs: int,
    batch: int,
    opt: Adam,
    seed: int,
) -> np.ndarray:
    """Mini-batch Adam over the rows for ``epochs`` passes, reshuffled each pass."""
    w = np.array(w, dtype=float)
    n, size = len(y), batch * max(1, GATHER_ROWS // batch)
    rng = np.random.default_rng(seed)
    opt.m, opt.v = np.array(opt.m, dtype=float), np.array(opt.v, dtype=float)
    for _ in range(epochs if n else 0):
        order = rng.permutation(n)
        for start in range(0, n, size):
            rows, targets = x[order[start : start + size]], y[order[start : start + size]]
            for at in range(0, len(targets), batch):
                w = opt.step(w, gradient(w, rows[at : at + batch], targets[at : at + batch]))
    return w


@dataclass
class Run:
    """One network's training: start weights, rows, passes over them, optimizer and seed.

    ``x`` gives rows by an array of their numbers. ``table`` has ``x`` and ``y``
    side by side where they are stored so, and is then read in their place.
    """

    w: np.ndarray
    x: np.ndarray
    y: np.ndarray
    epochs: int
    opt: Adam
    seed: int
    table: np.ndarray | None = None

    def take(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Inputs and targets of the rows with these numbers."""
        if self.table is None:
            return self.x[numbers], self.y[numbers]
        rows = np.take(self.table, numbers, axis=0)
        return rows[:, :-1], rows[:, -1]

    def steps(self, batch: int) -> int:
        return self.epochs * -(-len(self.y) // batch)

    def batches(self, batch: int, size: int) -> Iterator[np.ndarray]:
        """Numbers of the rows of ``size`` batches at a time, -1 behind a short one."""
        rng = np.random.default_rng(self.seed)
        found: list[np.ndarray] = []
        for _ in range(self.epochs):
            order = rng.permutation(len(self.y))
            for start in range(0, len(order), batch):
                part = order[start : start + batch]
                found.append(part if len(part) == batch else np.concatenate([part, np.full(batch - len(part), -1)]))
                if len(found) == size:
                    yield np.array(found)
                    found = []
        if found:
            yield np.array(found)


def train_together(runs: list[Run], batch: int) -> list[np.ndarray]:
    """Each run's weights after ``train_epochs``, with all runs taking their steps side by side.

    A step of one small network is mostly the cost of calling NumPy; here one
    call serves every run that has steps left.
    """
    if not runs:
        return []
    order = sorted(range(len(runs)), key=lambda i: -runs[i].steps(batch))
    steps, count = np.array([runs[i].steps(batch) for i in order]), len(runs)
    k, shape = (N_IN + 1) * N_HIDDEN, (-1, N_HIDDEN, N_IN + 1)
    # Inside, a hidden unit's input weights and bias stand together, which suits the products below.
    place = np.concatenate([np.arange(k).reshape(N_IN + 1, N_HIDDEN).T.ravel(), np.arange(k, k + N_HIDDEN + 1)])
    w, m, v = (np.array([a(runs[i]) for i in order], dtype=float)[:, place] for a in (lambda r: r.w, lambda r: r.opt.m, lambda r: r.opt.v))
    t = np.array([runs[i].opt.t for i in order])
    lr, a = np.array([runs[i].opt.lr for i in order]), runs[0].opt
    size = max(1, min(GATHER_STEPS, GATHER_ROWS // batch, int(steps[0])))
    sources = [runs[i].batches(batch, size) for i in order]
    # Rows end in a 1, which the bias goes with. What stands behind a short batch has no share.
    rows, y, share = np.ones((size, count, batch, N_IN + 1)), np.zeros((size, count, batch)), np.zeros((size, count, batch))
    units, used, gradients, moves = np.empty((count, N_HIDDEN, batch)), np.empty((count, N_HIDDEN, batch)), np.empty_like(w), np.empty_like(w)
    for done in range(0, int(steps[0]), size):
        for at in range(int((steps > done).sum())):
            numbers = next(sources[at])
            n, there = len(numbers), numbers >= 0
            x, targets = runs[order[at]].take(numbers.ravel())
            rows[:n, at, :, :-1], y[:n, at] = x.reshape(n, batch, N_IN), targets.reshape(n, batch)
            share[:n, at] = there * (2.0 / there.sum(axis=1, keepdims=True))
        for step in range(min(size, int(steps[0]) - done)):
            n = count if steps[-1] > done + step else int((steps > done + step).sum())
            x, wn, mn, vn, h, back, g, move = rows[step, :n], w[:n], m[:n], v[:n], units[:n], used[:n], gradients[:n], moves[:n]
            second = wn[:, None, k:-1]
            np.matmul(wn[:, :k].reshape(shape), x.transpose(0, 2, 1), out=h)
            np.maximum(h, 0.0, out=h)
            e = np.matmul(second, h)[:, 0]
            e += wn[:, -1:]
            e -= y[step, :n]
            e *= share[step, :n]
            np.multiply(h > 0, e[:, None, :], out=back)
            np.multiply(np.matmul(back, x), second.transpose(0, 2, 1), out=g[:, :k].reshape(shape))
            g[:, k:-1] = np.matmul(h, e[:, :, None])[:, :, 0]
            e.sum(axis=1, out=g[:, -1])
            t[:n] += 1
            mn *= a.beta1
            mn += np.multiply(g, 1 - a.beta1, out=move)
            vn *= a.beta2
            g *= g
            vn += np.multiply(g, 1 - a.beta2, out=move)
            np.sqrt(vn, out=move)
            move += a.eps
            np.divide(mn, move, out=move)
            move *= (lr[:n] * np.sqrt(1 - a.beta2 ** t[:n]) / (1 - a.beta1 ** t[:n]))[:, None]
            wn -= move
    back_in_order = np.argsort(place)
    w, m, v = w[:, back_in_order], m[:, back_in_order], v[:, back_in_order]
    out: list = [None] * count
    for at, i in enumerate(order):
        out[i], runs[i].opt.m, runs[i].opt.v, runs[i].opt.t = w[at], m[at], v[at], int(t[at])
    return out
