"""Apply byte-pair encoding (BPE) merges to words using segment trees over the ranks of adjacent pairs.

Leaf ``i`` of a word's tree stores ``rank * width + i`` for the pair starting at symbol ``i``, and each
internal node stores the minimum of its children. The root is thus the leftmost pair with the lowest rank.
Each merge updates three leaves in logarithmic time. Merging stops when the root has no valid rank.
"""

import numpy as np

from casemill.llm.arrays import lengths_to_offsets, ranges

# Sentinel for a symbol merged into its neighbour, also used as padding beyond both ends of a word.
TOMBSTONE = -1

# Below this many words of the same width, vectorization is slower than a plain loop.
_MIN_FOREST_SIZE = 24


class MergeRules:
    """BPE merges in rank order, as rows of (left, right, merged) ids. For duplicate pairs, the last rule applies."""

    def __init__(self, merges: np.ndarray):
        self.no_rank = len(merges)
        self.merged = merges[:, 2]
        self.rank_of = {
            (left, right): rank for rank, (left, right, _) in enumerate(merges.tolist())
        }
        pair_keys = np.append(merges[:, 0] << 32 | merges[:, 1], np.iinfo(np.int64).min)
        self._ranks = np.argsort(pair_keys, kind="stable")
        self._pairs = pair_keys[self._ranks]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the rank of each symbol pair, or ``no_rank`` if it has no merge rule."""
        pair_keys = left << 32 | right
        indices = np.searchsorted(self._pairs, pair_keys, side="right") - 1
        return np.where(
            self._pairs[indices] == pair_keys, self._ranks[indices], self.no_rank
        )


def merge_word(symbols: list[int], width: int, rules: MergeRules) -> list[int]:
    """Apply merges to one word of at most ``width`` (a power of two) symbols. Removed symbols become ``TOMBSTONE``."""
    length = len(symbols)
    symbols = [*symbols, TOMBSTONE]
    prev_pos = list(range(-1, length))
    next_pos = list(range(1, length + 2))
    tree = [rules.no_rank * width] * (2 * width)

    def update_leaf(pos: int) -> None:
        node = width + pos
        min_key = (
            rules.rank_of.get((symbols[pos], symbols[next_pos[pos]]), rules.no_rank)
            * width
            + pos
        )
        while node and tree[node] != min_key:
            tree[node] = min_key
            min_key = min(min_key, tree[node ^ 1])
            node >>= 1

    for pos in range(length):
        update_leaf(pos)
    while tree[1] // width < rules.no_rank:
        rank, left = divmod(tree[1], width)
        right = next_pos[left]
        symbols[left], symbols[right] = int(rules.merged[rank]), TOMBSTONE
        next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
        for pos in (max(prev_pos[left], 0), left, right):
            update_leaf(pos)
    return symbols[:length]


def merge_forest(words: np.ndarray, rules: MergeRules) -> np.ndarray:
    """Run a vectorized :func:`merge_word` over the rows of a ``TOMBSTONE``-padded matrix, one merge per tree per step."""
    word_count, width = words.shape
    # Symbols and nodes both use ``2 * width`` slots per word, so a symbol's leaf is at its position plus ``width``.
    symbols = np.hstack([words, np.full_like(words, TOMBSTONE)])
    trees = np.zeros_like(symbols)
    trees[:, width:] = rules.ranks(
        words, symbols[:, 1 : width + 1]
    ) * width + np.arange(width)
    level_starts = [width >> shift for shift in range(1, width.bit_length())]
    for start in level_starts:
        children = trees[:, 2 * start : 4 * start]
        trees[:, start : 2 * start] = np.minimum(children[:, ::2], children[:, 1::2])

    symbols, trees = symbols.ravel(), trees.ravel()
    prev_pos = np.arange(len(symbols)) - 1
    next_pos = np.arange(len(symbols)) + 1
    active_offsets = np.arange(word_count) * 2 * width
    while len(
        active_offsets := active_offsets[
            trees[active_offsets + 1] < rules.no_rank * width
        ]
    ):
        ranks, positions = np.divmod(trees[active_offsets + 1], width)
        left = active_offsets + positions
        right = next_pos[left]
        symbols[left], symbols[right] = rules.merged[ranks], TOMBSTONE
        next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left

        changed = np.stack([np.maximum(prev_pos[left], active_offsets), left, right])
        nodes = changed - active_offsets + width
        min_keys = (
            rules.ranks(symbols[changed], symbols[next_pos[changed]]) * width
            + changed
            - active_offsets
        )
        for _ in level_starts:
            trees[active_offsets + nodes] = min_keys
            min_keys = np.minimum(min_keys, trees[active_offsets + (nodes ^ 1)])
            nodes >>= 1
        trees[active_offsets + 1] = min_keys[0]
    return symbols.reshape(word_count, -1)[:, :width]


def merge_words(
    symbols: np.ndarray, lengths: np.ndarray, rules: MergeRules
) -> np.ndarray:
    """Apply merges to concatenated words of the given ``lengths``. Removed symbols become ``TOMBSTONE``."""
    symbols = symbols.astype(np.int64)
    starts = lengths_to_offsets(lengths)[:-1]
    widths = 2 ** np.ceil(np.log2(np.maximum(lengths, 1))).astype(np.int64)
    for width in np.unique(widths[widths > 1]).tolist():
        word_indices = np.flatnonzero(widths == width)
        if len(word_indices) < _MIN_FOREST_SIZE:
            for word_slice in map(
                slice,
                starts[word_indices],
                starts[word_indices] + lengths[word_indices],
            ):
                symbols[word_slice] = merge_word(
                    symbols[word_slice].tolist(), width, rules
                )
        else:
            positions = ranges(starts[word_indices], lengths[word_indices])
            mask = np.arange(width) < lengths[word_indices, None]
            words = np.full(mask.shape, TOMBSTONE, np.int64)
            words[mask] = symbols[positions]
            symbols[positions] = merge_forest(words, rules)[mask]
    return symbols
