"""Build a sequence packing plan from a histogram of chunk lengths.

Patterns of a few lengths that fill a sequence are enumerated, their repeat counts are fitted to the
histogram by non-negative least squares and rounded, and the residual chunks are packed by best fit. The
cost depends on the capacity, not on the number of chunks. See Krell et al., "Efficient sequence
packing without cross-contamination" (2021).

A histogram has one count for each length from 0 to the capacity; the count for length 0 is always 0.
"""

from bisect import bisect_left, insort
from collections import Counter
from operator import itemgetter
from typing import NamedTuple

import numpy as np

MAX_CHUNKS_PER_PATTERN = 6

_TRIES_PER_LENGTH = 6
_FIT_STEPS = 60
_FIT_ROUNDS = 2


class Pattern(NamedTuple):
    """A sequence layout used ``repeats`` times. ``pieces`` lists its chunks as ``(length, count)`` pairs."""

    pieces: tuple[tuple[int, int], ...]
    repeats: int


def enumerate_patterns(histogram: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Sample distinct patterns that leave no room for another chunk.

    Each row holds up to ``MAX_CHUNKS_PER_PATTERN`` lengths, descending and zero-padded. Full enumeration would
    yield trillions, so each length seeds a few rows, which are extended with lengths sampled from the histogram
    and completed at each size with the longest length that fits. The fullest rows per seed length are kept.
    """
    capacity = len(histogram) - 1
    longest_fit = np.maximum.accumulate(
        np.where(histogram > 0, np.arange(capacity + 1), 0)
    )
    cumulative_counts = np.cumsum(histogram)
    candidates = np.zeros(
        (np.count_nonzero(histogram) * _TRIES_PER_LENGTH, MAX_CHUNKS_PER_PATTERN),
        np.int64,
    )
    candidates[:, 0] = np.repeat(np.flatnonzero(histogram), _TRIES_PER_LENGTH)
    completed = []
    for column in range(1, MAX_CHUNKS_PER_PATTERN):
        gaps = capacity - candidates.sum(axis=1)
        candidates[:, column] = longest_fit[gaps]
        completed.append(candidates.copy())
        candidates[:, column] = np.searchsorted(
            cumulative_counts, rng.random(len(gaps)) * cumulative_counts[gaps]
        )

    rows = np.vstack(completed)
    required_counts = (rows[:, :, None] == rows[:, None, :]).sum(axis=2) * (rows > 0)
    rows = rows[
        (required_counts <= histogram[rows]).all(axis=1)
        & (longest_fit[capacity - rows.sum(axis=1)] == 0)
    ]
    max_fill = np.zeros(capacity + 1, np.int64)
    np.maximum.at(max_fill, rows[:, 0], rows.sum(axis=1))
    return -np.unique(
        np.sort(-rows[rows.sum(axis=1) == max_fill[rows[:, 0]]], axis=1), axis=0
    )


def _count_used_chunks(
    patterns: np.ndarray, repeats: np.ndarray, capacity: int
) -> np.ndarray:
    used = np.bincount(
        patterns.ravel(), np.repeat(repeats, patterns.shape[1]), capacity + 1
    )
    used[0] = 0
    return used


def fit_repeats(
    patterns: np.ndarray, histogram: np.ndarray, steps: int = _FIT_STEPS
) -> np.ndarray:
    """Fit non-negative repeat counts that minimise the weighted squared error between used and available chunks.

    Each length is weighted by its number of tokens divided by its frequency. The multiplicative update
    lowers the error at every step and keeps the counts non-negative.
    """
    capacity = len(histogram) - 1
    weights = np.arange(capacity + 1) / np.maximum(histogram, 1)
    target = (weights * histogram)[patterns].sum(axis=1)
    # The solution is not unique. Favouring short patterns initially saves small chunks for filling gaps.
    repeats = 0.01 ** np.count_nonzero(patterns, axis=1)
    for _ in range(steps):
        repeats *= target / (weights * _count_used_chunks(patterns, repeats, capacity))[
            patterns
        ].sum(axis=1)
    return repeats


def round_repeats(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> tuple[list[Pattern], np.ndarray]:
    """Round repeat counts without exceeding the available chunks; return the plan and the residual histogram.

    Patterns with the longest chunks are allocated first. Each pattern's unused count carries over
    to the next, so that many small fractions still add up to whole sequences.
    """
    remaining = histogram.tolist()
    plan = []
    carry = 0.5
    order = np.lexsort((-repeats, -patterns[:, 0]))
    for row, fitted in zip(patterns[order].tolist(), repeats[order].tolist()):
        carry = min(carry, 1) + fitted
        if carry < 1 or not remaining[row[0]]:
            continue
        chunk_counts = Counter(filter(None, row))
        rounded = min(
            int(carry),
            *(remaining[length] // count for length, count in chunk_counts.items())
        )
        if rounded:
            for length, count in chunk_counts.items():
                remaining[length] -= rounded * count
            plan.append(Pattern(tuple(chunk_counts.items()), rounded))
            carry -= rounded
    return plan, np.array(remaining)


def pack_residuals(histogram: np.ndarray) -> list[Pattern]:
    """Pack chunks by best-fit decreasing, updating identical sequences in bulk."""
    capacity = len(histogram) - 1
    by_gap = [(capacity, Pattern((), int(histogram.sum())))]
    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[length])
        while remaining:
            gap, (chunks, repeats) = by_gap.pop(
                bisect_left(by_gap, length, key=itemgetter(0))
            )
            count = min(gap // length, remaining)
            num_updated = min(repeats, remaining // count)
            insort(
                by_gap,
                (
                    gap - count * length,
                    Pattern((*chunks, (length, count)), num_updated),
                ),
                key=itemgetter(0),
            )
            if num_updated < repeats:
                insort(
                    by_gap,
                    (gap, Pattern(chunks, repeats - num_updated)),
                    key=itemgetter(0),
                )
            remaining -= num_updated * count
    return [pattern for _, pattern in by_gap if pattern.pieces]


def plan_packing(histogram: np.ndarray) -> list[Pattern]:
    """Return a deterministic list of patterns that covers exactly the chunks in ``histogram``.

    Chunks longer than half the capacity each need their own sequence, so their patterns are planned first.
    """
    rng, plan = np.random.default_rng(0), []
    for length_threshold in ((len(histogram) - 1) // 2, 0):
        for _ in range(_FIT_ROUNDS):
            patterns = enumerate_patterns(histogram, rng)
            repeats = fit_repeats(patterns, histogram)
            selected = patterns[:, 0] > length_threshold
            rounded, histogram = round_repeats(
                patterns[selected], repeats[selected], histogram
            )
            plan += rounded
        for pattern in pack_residuals(histogram):
            if pattern.pieces[0][0] > length_threshold:
                plan.append(pattern)
                for length, count in pattern.pieces:
                    histogram[length] -= count * pattern.repeats
    return plan
