"""Word shingle sets for text similarity comparison."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from casemill.llm.arrays import (
    Words,
    lengths_to_offsets,
    hash_strings,
    splitmix64,
    ranges,
)

_HASH_MULTIPLIER = np.uint64(0xD1342543DE82EF95)


class ShingleSets(NamedTuple):
    """Sets of 64-bit shingle hashes, concatenated in ``tokens``; ``owners`` holds the set index of each hash."""

    tokens: np.ndarray
    owners: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_words: int) -> "ShingleSets":
        """Build the set of distinct shingles of ``shingle_words`` consecutive words for each text.

        Texts are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
        ``shingle_words`` words yields one shingle, and a text with no words yields none.
        """
        words = Words.of(pc.ascii_lower(texts))
        text_offsets = lengths_to_offsets(words.per_text + shingle_words)
        padded_hashes = np.zeros(text_offsets[-1], np.uint64)
        padded_hashes[ranges(text_offsets[:-1], words.per_text)] = hash_strings(
            words.vocabulary
        )[words.codes]

        shingle_counts = np.maximum(
            words.per_text - shingle_words + 1, words.per_text > 0
        )
        shingle_starts = ranges(text_offsets[:-1], shingle_counts)
        hashes = np.zeros(len(shingle_starts), np.uint64)
        for offset in range(shingle_words):
            hashes = hashes * _HASH_MULTIPLIER + padded_hashes[offset:][shingle_starts]
        hashes = splitmix64(hashes)

        for start, end in pairwise(lengths_to_offsets(shingle_counts).tolist()):
            hashes[start:end].sort()
        set_ids = np.repeat(np.arange(len(texts)), shingle_counts)
        is_distinct = np.ones(len(hashes), bool)
        is_distinct[1:] = (hashes[1:] != hashes[:-1]) | (set_ids[1:] != set_ids[:-1])
        return cls(
            hashes[is_distinct],
            set_ids[is_distinct],
            np.bincount(set_ids[is_distinct], minlength=len(texts)),
        )

    def only(self, mask: np.ndarray) -> "ShingleSets":
        """Return the sets selected by a boolean mask, reindexed from zero."""
        sizes = self.sizes[mask]
        return ShingleSets(
            self.tokens[mask[self.owners]],
            np.repeat(np.arange(len(sizes)), sizes),
            sizes,
        )

    def digests(self) -> np.ndarray:
        """Return two 64-bit checksums per set, used to detect identical sets."""
        checksums = np.zeros((2, len(self.sizes)), np.uint64)
        np.add.at(checksums[0], self.owners, self.tokens)
        np.add.at(checksums[1], self.owners, splitmix64(self.tokens))
        return checksums.T
