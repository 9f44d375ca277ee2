"""Hashed character n-grams and a linear softmax over their averaged embeddings.

A text becomes one stream of code points in which everything but word characters is a
boundary. The n-grams of a word include one boundary on each side, so ``<to``, ``to>`` and
an inner ``to`` differ. N-grams are hashed to a fixed number of buckets. A bag of n-grams is
the mean of their embeddings, and a linear softmax reads that mean. Since both steps are linear,
a fitted model is stored as one score per bucket and class, and scoring is a table lookup.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np

BOUNDARY = 32


@lru_cache(maxsize=2)
def _word_characters(digits: bool) -> np.ndarray:
    test = str.isalnum if digits else str.isalpha
    return np.fromiter((test(chr(c)) for c in range(0x110000)), bool, 0x110000)


@dataclass
class Stream:
    """Texts as one array: codes, which of them are word characters, each text's start."""

    codes: np.ndarray
    inside: np.ndarray
    starts: np.ndarray


def stream_of(texts: list[str], digits: bool = False) -> Stream:
    """Lower-cased texts, each between boundaries; ``digits``: digits belong to words."""
    lowered = [f" {t.lower()} " for t in texts]
    codes = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32)
    inside = _word_characters(digits)[codes]
    starts = np.cumsum([0, *map(len, lowered)])[:-1]
    return Stream(np.where(inside, codes, BOUNDARY).astype(np.uint64), inside, starts)


def gram_buckets(stream: Stream, sizes: range, bits: int) -> list[np.ndarray]:
    """For each n-gram size, the bucket of the n-gram starting at every position.

    Bucket ``2 ** bits`` stands for "none": the n-gram would cross a boundary or the end.
    """
    codes, inside, out = stream.codes, stream.inside, []
    hashed, whole = codes, None
    for size in range(2, sizes.stop):
        n = max(0, len(codes) - size + 1)
        hashed = hashed[:n] * np.uint64(0x9E3779B97F4A7C15) + codes[size - 1 :]
        if size == 2:
            valid = inside[:n] | inside[1:]
        else:
            whole = inside[1 : n + 1] if whole is None else whole[:n] & inside[size - 2 : size - 2 + n]
            valid = whole
        if size in sizes:
            mixed = (hashed ^ (hashed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9 + 2 * size)
            bucket = np.full(len(codes), 1 << bits, np.int32)
            bucket[:n] = np.where(valid, mixed >> np.uint64(64 - bits), 1 << bits)
            out.append(bucket)
    return out


@dataclass
class Bags:
    """Bags of bucket numbers laid end to end; ``starts`` has where each one begins."""

    buckets: np.ndarray
    starts: np.ndarray

    def take(self, rows: np.ndarray) -> Bags:
        ends = np.append(self.starts[1:], len(self.buckets))
        sizes = (ends - self.starts)[rows]
        starts = np.cumsum(sizes) - sizes
        at = np.arange(sizes.sum()) + np.repeat(self.starts[rows] - starts, sizes)
        return Bags(self.buckets[at], starts)


def bags_of(grams: list[np.ndarray], starts: np.ndarray, bits: int) -> Bags:
    """The n-grams that begin in each ``[start, next start)``. Each bag must have one."""
    both = np.stack(grams, axis=1)
    valid = both < 1 << bits
    before = np.concatenate([[0], np.cumsum(valid.sum(axis=1))])
    return Bags(both[valid], before[starts])


def fit_bag_softmax(
    bags: Bags,
    labels: np.ndarray,
    classes: int,
    bits: int,
    weights: np.ndarray | None = None,
    dim: int = 8,
    epochs: int = 5,
    batch: int = 512,
    rate: float = 0.2,
    seed: int = 7,
) -> np.ndarray:
    """Train embeddings and softmax together; returns scores of shape (buckets + 1, classes).

    Stochastic gradient descent with per-parameter step sizes. The last row, for "none", is
    zero, and so is the row of every bucket that the training bags lack.
    """
    rng = np.random.default_rng(seed)
    buckets = 1 << bits
    embed = np.zeros((buckets, dim), np.float32)
    seen = np.unique(bags.buckets)
    embed[seen] = rng.normal(0, 0.1, (len(seen), dim))
    soft = rng.normal(0, 0.5, (dim, classes)).astype(np.float32)
    embed_sq, soft_sq = np.full_like(embed, 1e-8), np.full_like(soft, 1e-8)
    weights = np.ones(len(labels), np.float32) if weights is None else weights
    for _ in range(epochs):
        order = rng.permutation(len(labels))
        for at in range(0, len(order), batch):
            rows = order[at : at + batch]
            part = bags.take(rows)
            sizes = np.diff(np.append(part.starts, len(part.buckets)))
            mean = np.add.reduceat(embed[part.buckets], part.starts, axis=0) / sizes[:, None]
            error = softmax(mean @ soft)
            error[np.arange(len(rows)), labels[rows]] -= 1
            error *= weights[rows, None] / len(rows)
            to_soft = mean.T @ error
            to_mean = (error @ soft.T) / sizes[:, None]
            used, where = np.unique(part.buckets, return_inverse=True)
            spread = np.repeat(to_mean, sizes, axis=0)
            to_embed = np.stack([np.bincount(where, spread[:, k], len(used)) for k in range(dim)], axis=1)
            embed_sq[used] += to_embed**2
            soft_sq += to_soft**2
            embed[used] -= rate * to_embed / np.sqrt(embed_sq[used])
            soft -= rate * to_soft / np.sqrt(soft_sq)
    return np.vstack([embed @ soft, np.zeros((1, classes), np.float32)]).astype(np.float32)


def softmax(logits: np.ndarray) -> np.ndarray:
    raised = np.exp(logits - logits.max(axis=1, keepdims=True))
    return raised / raised.sum(axis=1, keepdims=True)
