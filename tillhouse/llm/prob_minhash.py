"""Weighted word shingles, probability Jaccard similarity, and ProbMinHash (Ertl, 2020).

With equal weights, probability Jaccard similarity reduces to standard Jaccard similarity. A shingle
that occurs n times has weight 1 + ln n, so repetition counts without dominating the text.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from xxhash import xxh3_64_intdigest

# The increment and the two multipliers of the SplitMix64 generator.
_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

_LOW_BITS = np.uint64(0xFFFFFFFF)
# Shingles above this document frequency are matched by matrix multiplication, the rest pairwise.
_FREQUENT_SHINGLE_THRESHOLD = 8
_COLUMN_BATCH_SIZE = 2048
_BOUND_TOLERANCE = 1e-3
_EXACT_TOLERANCE = 1e-9


class Shingles(NamedTuple):
    """The distinct shingles of a text as sorted hashes, with weights that sum to 1."""

    hashes: np.ndarray
    weights: np.ndarray


def compute_shingles(text: str | None, width: int) -> Shingles:
    """Compute lowercase word shingles. Null text or fewer than ``width`` words give one shingle."""
    words = (text or "").lower().split() or [""]
    hashes = np.fromiter(
        map(xxh3_64_intdigest, map(str.encode, words)), np.uint64, len(words)
    )
    width = min(width, len(words))
    n_shingles = len(words) - width + 1
    shingle_hashes = hashes[:n_shingles]
    for offset in range(1, width):
        shingle_hashes = (
            shingle_hashes * _FIRST_MULTIPLIER + hashes[offset : offset + n_shingles]
        )
    unique_hashes, counts = np.unique(shingle_hashes, return_counts=True)
    weights = 1 + np.log(counts)
    return Shingles(unique_hashes, weights / weights.sum())


def signatures(shingle_sets: Sequence[Shingles], size: int) -> np.ndarray:
    """Return a ProbMinHash signature of ``size`` shingle hashes for each text.

    Two texts collide in each slot with probability equal to their similarity. Each shingle drives a
    Poisson process seeded by its hash, with its weight as the rate. Arrivals are assigned to random
    slots, and each slot keeps the earliest. A shingle is dropped once it can no longer improve any
    slot in its signature.
    """
    hashes, weights, doc_idx = _concatenate_shingles(shingle_sets)
    min_arrivals = np.full(len(shingle_sets) * size, np.inf)
    slot_hashes = np.zeros(len(shingle_sets) * size, np.uint64)
    last_arrivals, n_draws = np.zeros(len(hashes)), 0
    while len(hashes):
        draw_idx = np.arange(n_draws + 1, n_draws + 2 + n_draws // 3, dtype=np.uint64)
        bits = _mix_bits(hashes + (draw_idx * _INCREMENT)[:, None])
        uniform = ((bits >> 32).view(np.int64) + 0.5) / 2**32
        arrivals = last_arrivals - np.cumsum(np.log(uniform), axis=0) / weights
        slots = doc_idx * size + ((bits & _LOW_BITS) * size >> 32).view(np.int64)
        np.minimum.at(min_arrivals, slots.ravel(), arrivals.ravel())
        min_idx = np.flatnonzero(arrivals == min_arrivals[slots])
        slot_hashes[slots.ravel()[min_idx]] = hashes[min_idx % len(hashes)]

        active = np.flatnonzero(
            arrivals[-1] < min_arrivals.reshape(-1, size).max(axis=1)[doc_idx]
        )
        hashes = hashes[active]
        weights = weights[active]
        doc_idx = doc_idx[active]
        last_arrivals = arrivals[-1, active]
        n_draws = n_draws + len(draw_idx)
    return slot_hashes.reshape(-1, size)


def band_keys(shingle_sets: Sequence[Shingles], bands: int, rows: int) -> np.ndarray:
    """Return one LSH key per text and band. Texts share a key if all rows of the band match."""
    banded = signatures(shingle_sets, bands * rows).reshape(-1, bands, rows)
    keys = _mix_bits(np.arange(bands, dtype=np.uint64))
    for row in range(rows):
        keys = _mix_bits(keys + banded[:, :, row])
    return keys.view(np.int64)


def similarity(left: Shingles, right: Shingles) -> float:
    """Return the exact similarity: the sum over shared i of 1 / sum_j max(x_j/x_i, y_j/y_i)."""
    _, left_idx, right_idx = np.intersect1d(
        left.hashes, right.hashes, assume_unique=True, return_indices=True
    )
    order = np.argsort(left.weights[left_idx] / right.weights[right_idx])
    x = left.weights[left_idx[order]]
    y = right.weights[right_idx[order]]
    # Sorted by weight ratio, the maximum is the y term for j <= i and the x term for j > i.
    return float(
        np.sum(1 / ((1 - np.cumsum(x)) / x + (1 - y.sum() + np.cumsum(y)) / y))
    )


def merge_similar(
    shingle_sets: Sequence[Shingles], labels: np.ndarray, threshold: float
) -> np.ndarray:
    """Assign each connected component of similar texts its smallest label.

    If shared shingles make up fractions a and b of two texts' weights, their similarity is at most
    1 / (1/a + 1/b - 1). Only pairs that pass this bound and are not yet merged are compared.
    """
    labels = labels.copy()
    overlap = _shared_weights(shingle_sets)
    for i in range(1, len(shingle_sets)):
        a, b = overlap[i, :i], overlap[:i, i]
        passes_bound = a * b > (threshold - _BOUND_TOLERANCE) * (a + b - a * b)
        candidates = np.flatnonzero(passes_bound & (labels[:i] != labels[i]))
        while len(candidates):
            j, candidates = candidates[0], candidates[1:]
            if (
                similarity(shingle_sets[i], shingle_sets[j])
                >= threshold - _EXACT_TOLERANCE
            ):
                min_label, max_label = sorted((labels[i], labels[j]))
                labels[labels == max_label] = min_label
                candidates = candidates[labels[candidates] != min_label]
    return labels


def _shared_weights(shingle_sets: Sequence[Shingles]) -> np.ndarray:
    """Return a matrix of the total shingle weight each text i shares with each other text j."""
    hashes, weights, doc_idx = _concatenate_shingles(shingle_sets)
    order = np.argsort(hashes)
    hashes = hashes[order]
    weights = weights[order]
    doc_idx = doc_idx[order]
    shingle_ids = np.cumsum(np.concatenate([[False], hashes[1:] != hashes[:-1]]))
    doc_freq = np.bincount(shingle_ids)[shingle_ids]
    n_docs = len(shingle_sets)
    overlap = np.zeros((n_docs, n_docs))

    rare = np.flatnonzero((doc_freq > 1) & (doc_freq <= _FREQUENT_SHINGLE_THRESHOLD))
    for offset in range(1, min(n_docs, _FREQUENT_SHINGLE_THRESHOLD)):
        left = rare[:-offset][shingle_ids[rare[:-offset]] == shingle_ids[rare[offset:]]]
        for src, dst in ((left, left + offset), (left + offset, left)):
            np.add.at(
                overlap.reshape(-1), doc_idx[src] * n_docs + doc_idx[dst], weights[src]
            )

    frequent = np.flatnonzero(doc_freq > _FREQUENT_SHINGLE_THRESHOLD)
    if len(frequent):
        col_idx = np.unique(shingle_ids[frequent], return_inverse=True)[1]
        for start in range(0, col_idx[-1] + 1, _COLUMN_BATCH_SIZE):
            batch = slice(
                *np.searchsorted(col_idx, [start, start + _COLUMN_BATCH_SIZE])
            )
            dense = np.zeros((n_docs, col_idx[batch][-1] - start + 1), np.float32)
            dense[doc_idx[frequent[batch]], col_idx[batch] - start] = weights[
                frequent[batch]
            ]
            overlap += dense @ np.sign(dense).T
    return overlap


def _concatenate_shingles(
    shingle_sets: Sequence[Shingles],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    hashes, weights = map(np.concatenate, zip(*shingle_sets))
    return (
        hashes,
        weights,
        np.repeat(
            np.arange(len(shingle_sets)),
            [len(shingles.hashes) for shingles in shingle_sets],
        ),
    )


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> 30)) * _FIRST_MULTIPLIER
    values = (values ^ (values >> 27)) * _SECOND_MULTIPLIER
    return values ^ (values >> 31)
