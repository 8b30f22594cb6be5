"""A minimal perfect hash mapping ``n`` distinct 64-bit keys to slots 0 to ``n - 1`` in about four bits per key.

Keys are hashed into a bit array. A key with no collision sets its bit; colliding keys are rehashed
at the next, smaller level. A key's slot is its rank: the number of set bits before its own. About 60% of
keys are placed at each level, so a lookup takes fewer than two probes on average. See Limasset et al.,
"Fast and scalable minimal perfect hashing for massive key sets" (SEA 2017).
"""

import numpy as np

from casemill.llm.arrays import lengths_to_offsets, splitmix64

_CELLS_PER_KEY = 2
_WORD_DTYPE = np.dtype("<u8")


def _cells(keys: np.ndarray, level: int, num_words: int) -> np.ndarray:
    return (splitmix64(keys, seed=level + 1) % np.uint64(64 * num_words)).astype(
        np.int64
    )


class PerfectHash:
    """``bits`` holds the concatenated levels as 64-bit words; ``row_words`` holds the word count of each level."""

    def __init__(self, row_words: list[int], bits: np.ndarray):
        self.row_words, self.bits = row_words, bits
        self._set_before = lengths_to_offsets(np.bitwise_count(bits))

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        """Build a perfect hash over ``keys``, which must be distinct."""
        if len(np.unique(keys)) < len(keys):
            raise ValueError("a perfect hash needs distinct keys")
        level_sizes, buffer = [], b""
        while len(keys):
            num_words = _CELLS_PER_KEY * len(keys) // 64 + 1
            cells = _cells(keys, len(level_sizes), num_words)
            has_one_key = np.bincount(cells, minlength=64 * num_words) == 1
            level_sizes.append(num_words)
            buffer += np.packbits(has_one_key, bitorder="little").tobytes()
            keys = keys[~has_one_key[cells]]
        return cls(level_sizes, np.frombuffer(buffer, _WORD_DTYPE))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Look up the slot of each key. An unknown key maps to -1 or to another key's slot."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        word_offset = 0
        for level, num_words in enumerate(self.row_words):
            cells = _cells(keys[pending], level, num_words)
            word = word_offset + cells // 64
            bit = np.uint64(1) << (cells % 64).astype(np.uint64)
            found = self.bits[word] & bit != 0
            ranks = self._set_before[word] + np.bitwise_count(
                self.bits[word] & (bit - np.uint64(1))
            )
            slots[pending[found]] = ranks[found]
            pending = pending[~found]
            word_offset = word_offset + num_words
            if not len(pending):
                break
        return slots

    def to_bytes(self) -> bytes:
        """Serialize the level count, level sizes and bits as little-endian 64-bit words."""
        return (
            np.array([len(self.row_words), *self.row_words], _WORD_DTYPE).tobytes()
            + self.bits.tobytes()
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "PerfectHash":
        """Deserialize the output of :meth:`to_bytes`."""
        words = np.frombuffer(data, _WORD_DTYPE)
        num_levels = int(words[0])
        return cls(words[1 : 1 + num_levels].tolist(), words[1 + num_levels :])
