"""The pigeonhole filter for Jaccard similarity.

Two similar sets differ in at most ``d`` tokens. Hash all tokens into segments and allocate a probe budget
of ``d + 1``, at most two per segment: some segment then has fewer differences than its budget. With a budget
of one, its two subsets are equal; with two, they may also differ by one deletion. An inverted index
of segment subsets and their one-deletion neighbours therefore finds every similar pair under any
allocation, and each set spends its budget on the shortest posting lists. See Deng, Li, Wen and Feng,
"An efficient partition based method for exact set similarity joins" (VLDB 2015).
"""

from collections.abc import Iterator

import numpy as np

from casemill.llm.arrays import splitmix64, ranges
from casemill.llm.shingles import ShingleSets

# Band bounds grow by at least 1.5x, so this many bands cover any text that Spark can hold.
BAND_LIMIT = 64
_MAX_SET_SIZE = 2**31


class SizeBands:
    """Ranges of set sizes that share a segment count, for a similarity threshold of ``percent``.

    A pair is matched in the band of its larger set, which is the smaller set's band or the next one.
    """

    def __init__(self, percent: int):
        if not 0 < percent <= 100:
            raise ValueError("percent must lie between 1 and 100")
        max_sizes = [16]
        while max_sizes[-1] < _MAX_SET_SIZE:
            max_sizes.append(
                max(max_sizes[-1] * 3 // 2, max_sizes[-1] * 100 // percent)
            )
        self.percent = percent
        self.largest = np.array(max_sizes)
        # Extra segments let even the largest sets skip their longest posting lists.
        self.segments = (
            self.allowances(self.largest, np.arange(len(max_sizes))) * 9 // 8 + 2
        )

    def own(self, sizes: np.ndarray) -> np.ndarray:
        """Return the band index of each set size."""
        return np.searchsorted(self.largest, sizes)

    def largest_partner(self, sizes: np.ndarray) -> np.ndarray:
        """Return the maximum size of a similar set for each set size."""
        return sizes * 100 // self.percent

    def allowances(self, sizes: np.ndarray, bands: np.ndarray | int) -> np.ndarray:
        """Return each set's probe budget: its maximum Hamming distance to a similar set in the band, plus one."""
        max_match_sizes = np.minimum(self.largest_partner(sizes), self.largest[bands])
        return (100 - self.percent) * (sizes + max_match_sizes) // (
            100 + self.percent
        ) + 1


def hash_segment_subsets(
    sets: ShingleSets, segment_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each set's subset in each segment, and the subset index of each token.

    The hash is additive, so deleting a token from a subset is a subtraction.
    """
    offsets = np.cumsum(segment_counts) - segment_counts
    subset_ids = offsets[sets.owners] + (
        sets.tokens % segment_counts.astype(np.uint64)[sets.owners]
    ).astype(np.int64)
    subset_hashes = splitmix64(ranges(np.zeros_like(segment_counts), segment_counts))
    np.add.at(subset_hashes, subset_ids, sets.tokens)
    return subset_hashes, subset_ids


class SegmentIndex:
    """An inverted index of segment subsets and one-deletion neighbours, with the posting lists to probe per set."""

    def __init__(self, sets: ShingleSets, num_segments: int, budgets: np.ndarray):
        subset_hashes, token_subset_ids = hash_segment_subsets(
            sets, np.full(len(sets.sizes), num_segments)
        )
        deletion_hashes = subset_hashes[token_subset_ids] - sets.tokens
        subset_ids = np.arange(len(subset_hashes))
        # Key neighbours by the complement of their hash to keep them separate from full subsets.
        keys = np.concatenate([subset_hashes, ~deletion_hashes])
        order = np.argsort(keys)
        keys = keys[order]
        self._holders = np.concatenate([subset_ids // num_segments, sets.owners])[order]

        # A segment's first budget unit matches equal subsets; its second matches those that differ by one token.
        probes = np.concatenate([subset_hashes, ~subset_hashes, deletion_hashes])
        slots = np.concatenate(
            [2 * subset_ids, 2 * subset_ids + 1, 2 * token_subset_ids + 1]
        )
        order = np.argsort(probes)
        probes, slots = probes[order], slots[order]
        starts = np.searchsorted(keys, probes)
        lengths = np.searchsorted(keys, probes, side="right") - starts

        costs = np.bincount(slots, lengths, 2 * len(subset_hashes)).reshape(
            -1, num_segments, 2
        ) - [1, 0]
        selected = np.flatnonzero(self._allocate(costs, budgets)[slots] & (lengths > 0))
        selected = selected[np.argsort(slots[selected])]
        self._starts = starts[selected]
        self._lengths = lengths[selected]
        self._borders = np.searchsorted(
            slots[selected], np.arange(len(sets.sizes) + 1) * 2 * num_segments
        )

    @staticmethod
    def _allocate(costs: np.ndarray, budgets: np.ndarray) -> np.ndarray:
        """Return a mask of each set's cheapest slots. A segment's second slot is only selected after its first."""
        monotonic_costs = np.maximum.accumulate(costs, axis=2).reshape(len(costs), -1)
        cost_order = np.argsort(monotonic_costs, axis=1, kind="stable")
        selected = np.zeros(cost_order.shape, bool)
        np.put_along_axis(
            selected,
            cost_order,
            np.arange(selected.shape[1]) < budgets[:, None],
            axis=1,
        )
        return selected.ravel()

    def candidates(self, set_id: int) -> np.ndarray:
        """Return the indices of earlier sets that may be similar to set ``set_id``."""
        span = slice(self._borders[set_id], self._borders[set_id + 1])
        return np.flatnonzero(
            np.bincount(self._holders[ranges(self._starts[span], self._lengths[span])])[
                :set_id
            ]
        )


def _build_shared_token_bitsets(sets: ShingleSets) -> np.ndarray:
    """Build a bitset for each set, with one bit per token that occurs in at least two sets."""
    _, token_ids, frequencies = np.unique(
        sets.tokens, return_inverse=True, return_counts=True
    )
    # Sort by descending frequency so that common tokens cluster in a few 64-bit words.
    columns = np.argsort(np.argsort(-frequencies))[token_ids]
    shared = frequencies[token_ids] > 1
    bits = np.zeros(
        (len(sets.sizes), np.count_nonzero(frequencies > 1) // 64 + 1), np.uint64
    )
    words, offsets = np.divmod(columns[shared], 64)
    np.add.at(
        bits.ravel(),
        sets.owners[shared] * bits.shape[1] + words,
        np.uint64(1) << offsets.astype(np.uint64),
    )
    return bits


def _iter_verified_matches(
    sets: ShingleSets, labels: np.ndarray, bands: SizeBands, band: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each set's index, the earlier sets similar to it and their exact Jaccard similarities.

    Candidates that share the set's label at the time it is processed are skipped.
    """
    index = SegmentIndex(sets, bands.segments[band], bands.allowances(sets.sizes, band))
    bits = _build_shared_token_bitsets(sets)
    for set_id in range(1, len(labels)):
        candidates = index.candidates(set_id)
        candidates = candidates[labels[candidates] != labels[set_id]]
        if not len(candidates):
            continue
        words = np.flatnonzero(bits[set_id])
        overlaps = np.bitwise_count(
            bits[candidates[:, None], words] & bits[set_id, words]
        ).sum(axis=1, dtype=np.int64)
        union_sizes = np.maximum(
            sets.sizes[candidates] + sets.sizes[set_id] - overlaps, 1
        )
        is_match = 100 * overlaps >= bands.percent * union_sizes
        yield set_id, candidates[is_match], overlaps[is_match] / union_sizes[is_match]


def find_all_links(
    sets: ShingleSets, labels: np.ndarray, bands: SizeBands, band: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all pairs of similar sets in a band whose labels differ, and the similarity of each pair."""
    links = [np.zeros((0, 2), np.int64)]
    similarities = [np.zeros(0)]
    for set_id, matches, scores in _iter_verified_matches(sets, labels, bands, band):
        links.append(np.column_stack([matches, np.full(len(matches), set_id)]))
        similarities.append(scores)
    return np.concatenate(links), np.concatenate(similarities)


def find_spanning_links(
    sets: ShingleSets, labels: np.ndarray, bands: SizeBands, band: int
) -> np.ndarray:
    """Return pairs of similar sets that form a spanning forest of a band's similarity graph.

    Sets with the same label are treated as already connected. Every other candidate is verified by its
    exact intersection.
    """
    labels, links = labels.copy(), []
    for set_id, matches, _ in _iter_verified_matches(sets, labels, bands, band):
        while len(matches):
            links.append((matches[0], set_id))
            labels[labels == labels[matches[0]]] = labels[set_id]
            matches = matches[labels[matches] != labels[set_id]]
    return np.array(links, np.int64).reshape(-1, 2)
