"""Encode texts as token ids using a vocabulary file from the ``tokenizers`` library.

Ids are stored in binary columns as little-endian unsigned 32-bit integers, so Spark's built-in length,
substring, concatenation and hash functions work on them.

Most words in a corpus are repeats. If the tokenizer never merges across whitespace, each worker
encodes a word once and caches its ids, which produces identical output several times faster.
"""

import json
import os
from abc import ABC, abstractmethod
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from casemill.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
)
from casemill.llm.tasks import slice_by_bytes

TOKEN_ID_DTYPE = np.dtype("<u4")

# Each ``encode`` call scans the whole word cache, so pass this much text per call to amortize the cost.
ENCODE_BYTES = 2**22

_MEMORY_BYTES = 40 * 2**20
# Fixed overhead charged per cached batch, so that tiny batches cannot accumulate.
_BATCH_BYTES = 2**18
_NEW_WORDS_BYTES = 2**17
_WORDS_PER_STRING = 128

# Cannot occur inside a word, because the text would be split before its space.
_WORD_SEPARATOR = "\x7f\x7f \x00"

# Normalizers that need no context from across the start of a whitespace run.
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
# Pre-tokenizers that always split at the start of a whitespace run.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLITTERS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
)
_BYTE_MAPPER = {"type": "ByteLevel", "add_prefix_space": False}

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_MULTIBYTE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)


def resolve_tokenizer_path(file_name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"name the folder that holds {file_name}, or set TOKENIZER_DIR"
        )
    return os.path.join(directory, file_name)


def _preserves_word_boundaries(config: dict) -> bool:
    def get_steps(component: str, sequence_key: str) -> list[dict]:
        return (
            config[component].get(sequence_key, [config[component]])
            if config[component]
            else []
        )

    def matches_any(step: dict, patterns) -> bool:
        return any(
            all(step.get(name) == value for name, value in pattern.items())
            for pattern in patterns
        )

    pre_tokenizers = get_steps("pre_tokenizer", "pretokenizers")
    return (
        all(
            matches_any(step, _LOCAL_NORMALIZERS)
            for step in get_steps("normalizer", "normalizers")
        )
        and any(matches_any(step, _WORD_SPLITTERS) for step in pre_tokenizers[:1])
        and all(matches_any(step, [_BYTE_MAPPER]) for step in pre_tokenizers[1:])
        and all(
            [t["content"]] == t["content"].split() and not t["rstrip"]
            for t in config["added_tokens"]
        )
        and not any(token["single_word"] for token in config["added_tokens"])
        and not config["model"].get("dropout")
    )


def _word_start_mask(content: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces and line feeds that are guaranteed to follow a non-whitespace character."""
    mask = np.zeros(len(content) + 1, bool)
    mask[2:-1] = ((content[2:] == 0x20) | (content[2:] == 0x0A)) & (
        content[1:-1] > 0x20
    )
    for byte in _MULTIBYTE_SPACE_BYTES:
        mask[2:-1] &= content[:-2] != byte
    return mask


class Encoder(ABC):
    """Encodes texts word by word using a size-bounded LRU cache. Truncation and padding are ignored.

    Broadcast the encoder so that each worker builds its tables and warms its cache once per job.
    """

    def __init__(self, tokenizer_path: str):
        self.definition = Path(tokenizer_path).read_text(encoding="utf-8")
        self.keeps_words_apart = _preserves_word_boundaries(json.loads(self.definition))
        self._known: list[pa.RecordBatch] = []

    @abstractmethod
    def encode_afresh(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode ``words`` without the cache, returning the concatenated token ids and per-word offsets."""

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets, appending ``end_id`` to each text if given."""
        content, text_offsets = get_bytes_and_offsets(texts)
        is_word_start = (
            _word_start_mask(content)
            if self.keeps_words_apart
            else np.zeros(len(content) + 1, bool)
        )
        is_word_start[text_offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        words = to_binary_array(content, word_offsets).dictionary_encode()
        id_bytes, byte_offsets = get_bytes_and_offsets(
            self._ids_of(words.dictionary).take(words.indices)
        )
        ids = id_bytes.view(TOKEN_ID_DTYPE)
        offsets = (
            byte_offsets[np.searchsorted(word_offsets, text_offsets)]
            // TOKEN_ID_DTYPE.itemsize
        )
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return the ids of distinct ``words``, moving them to the front of the cache and evicting the oldest."""
        id_chunks, hit_indices = self._take_from_memory(words)
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        new_words = words.take(miss_indices).cast(pa.string())
        for chunk in slice_by_bytes(new_words, _NEW_WORDS_BYTES):
            id_chunks.append(
                to_binary_array(
                    *self.encode_afresh(
                        new_words[chunk].to_numpy(zero_copy_only=False).tolist()
                    )
                )
            )
        order = np.argsort(np.concatenate([hit_indices, miss_indices]))
        ids = pa.chunked_array(id_chunks, pa.binary()).combine_chunks().take(order)

        cache, free_bytes = [
            pa.record_batch({"word": words, "ids": ids}),
            *self._known,
        ], _MEMORY_BYTES
        self._known = [
            batch
            for batch in cache
            if len(batch)
            and (free_bytes := free_bytes - batch.nbytes - _BATCH_BYTES) >= 0
        ]
        return ids

    def _take_from_memory(self, words: pa.Array) -> tuple[list[pa.Array], np.ndarray]:
        """Pop cache hits, returning their ids and their indices in ``words``. Copies one cached batch at a time."""
        indices = pc.index_in(
            pa.chunked_array([batch["word"] for batch in self._known], pa.binary()),
            value_set=words,
        )
        hit_mask = indices.is_valid().combine_chunks()
        id_chunks = []
        offset = 0
        for i, batch in enumerate(self._known):
            batch_mask = hit_mask.slice(offset, len(batch))
            offset = offset + len(batch)
            id_chunks.append(batch["ids"].filter(batch_mask))
            self._known[i] = batch.filter(pc.invert(batch_mask))
        return id_chunks, indices.drop_null().to_numpy()


class LibraryEncoder(Encoder):
    """Encodes uncached words with the ``tokenizers`` library."""

    @cached_property
    def tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if self.keeps_words_apart:
            tokenizer.add_special_tokens([_WORD_SEPARATOR])
        return tokenizer

    def _encode_each(self, strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # Encode one string per call so the library does not start threads that compete with Spark's.
        encoded = [
            self.tokenizer.encode_batch_fast([string], add_special_tokens=False)[0].ids
            for string in strings
        ]
        offsets = lengths_to_offsets([len(ids) for ids in encoded])
        return (
            np.fromiter(chain.from_iterable(encoded), TOKEN_ID_DTYPE, offsets[-1]),
            offsets,
        )

    def encode_afresh(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if not self.keeps_words_apart:
            return self._encode_each(words)
        # Call overhead exceeds the cost of encoding a word, so batch words and end each with a separator token.
        batches = (
            words[start : start + _WORDS_PER_STRING]
            for start in range(0, len(words), _WORDS_PER_STRING)
        )
        ids, _ = self._encode_each(
            [_WORD_SEPARATOR.join([*batch, ""]) for batch in batches]
        )
        word_ends = np.flatnonzero(ids == self.tokenizer.token_to_id(_WORD_SEPARATOR))
        return np.delete(ids, word_ends), np.concatenate(
            [[0], word_ends - np.arange(len(word_ends))]
        )
