"""NumPy and Arrow array utilities shared by the tasks of several operators."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest


def splitmix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash 64-bit integers with SplitMix64. For a given seed, distinct values never collide."""
    mixed = values.astype(np.uint64) + np.uint64(
        (seed + 1) * 0x9E3779B97F4A7C15 % 2**64
    )
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(31))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64, len(strings))


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert ``lengths`` to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array that has no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string, vectorised over eight-byte chunks to suit many short strings."""
    data, word_offsets = get_bytes_and_offsets(words)
    lengths = np.diff(word_offsets)
    chunk_counts = lengths // 8 + 1
    chunk_offsets = lengths_to_offsets(chunk_counts)
    byte_offsets = 8 * ranges(np.zeros_like(chunk_counts), chunk_counts)
    windows = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    chunks = windows[np.repeat(word_offsets[:-1], chunk_counts) + byte_offsets]
    chunks[chunk_offsets[1:] - 1] &= ((1 << 8 * (lengths % 8)) - 1).astype(np.uint64)
    return np.add.reduceat(
        splitmix64(
            chunks ^ splitmix64(np.repeat(lengths, chunk_counts) - byte_offsets)
        ),
        chunk_offsets[:-1],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of ``values`` between consecutive ``offsets``."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from the ``values`` between consecutive ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def count_pairs(
    group_ids: np.ndarray, item_ids: np.ndarray, num_items: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (group, item) pairs and their counts. Item ids must be below ``num_items``."""
    pairs, counts = np.unique(
        group_ids.astype(np.int64) * num_items + item_ids, return_counts=True
    )
    return *np.divmod(pairs, max(num_items, 1)), counts


class Words(NamedTuple):
    """Dictionary-encoded words in text order: ``codes`` indexes ``vocabulary`` and ``owners`` indexes the texts."""

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenise ``texts`` on ASCII whitespace."""
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten()
        is_non_empty = pc.binary_length(words).to_numpy() > 0
        encoded = words.dictionary_encode()
        text_indices = np.repeat(
            np.arange(len(texts)), word_lists.value_lengths().to_numpy()
        )[is_non_empty]
        word_counts = np.bincount(text_indices, minlength=len(texts))
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy()[is_non_empty],
            text_indices,
            word_counts,
        )
