"""Byte-pair encoding (BPE) and decoding of documents, matching the output of the ``tokenizers`` library.

The library is used only for the normaliser and pre-tokenizer configured in the tokenizer file, so that both
implementations use the same Unicode tables. Merging (see :mod:`casemill.llm.merge_tree`) and decoding are
implemented here. Neither encoding nor decoding requires a shuffle.
"""

import json
import re
from collections.abc import Iterator
from functools import cached_property
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit
from tokenizers import Tokenizer

from casemill.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
    to_list_array,
)
from casemill.llm.merge_tree import TOMBSTONE, MergeRules, merge_words
from casemill.llm.tables import select_id_and_text
from casemill.llm.tasks import slice_by_bytes, slice_batches, map_partitions
from casemill.llm.tokenizing import ENCODE_BYTES, TOKEN_ID_DTYPE, Encoder
from casemill.operators.skew import spread
from casemill.schemas import STRING, record

_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def _parse_bpe_settings(tokenizer_json: str) -> dict:
    settings = json.loads(tokenizer_json)
    unsupported = [
        option for option in _UNSUPPORTED_MODEL_OPTIONS if settings["model"].get(option)
    ]
    unsupported += [
        option
        for option in _UNSUPPORTED_TOKEN_OPTIONS
        if any(t[option] for t in settings["added_tokens"])
    ]
    for component, supported_type in (("model", "BPE"), ("decoder", "ByteLevel")):
        if settings[component] and settings[component]["type"] != supported_type:
            unsupported.append(f"{component} {settings[component]['type']}")
    if unsupported:
        raise ValueError(
            f"the vocabulary file asks for what is not supported: {', '.join(unsupported)}"
        )
    return settings


class _Vocabulary:
    """The token ids, merge rules and preprocessing steps loaded from a tokenizer file for encoding."""

    def __init__(self, tokenizer_json: str):
        settings = json.loads(tokenizer_json)
        tokenizer = Tokenizer.from_str(tokenizer_json)
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._id_of = token_to_id = settings["model"]["vocab"]
        self._word_end = settings["model"].get("end_of_word_suffix") or ""
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in settings["model"]["merges"]
        )
        merges = [
            (token_to_id[left], token_to_id[right], token_to_id[left + right])
            for left, right in pairs
        ]
        self.rules = MergeRules(np.array(merges, np.int64).reshape(-1, 3))
        self.added_ids = {
            token["content"]: token["id"] for token in settings["added_tokens"]
        }
        longest_first = "|".join(
            map(re.escape, sorted(self.added_ids, key=len, reverse=True))
        )
        self.added_pattern = re.compile(f"({longest_first or '(?!)'})")

    def pieces(self, text: str) -> list[str]:
        """Normalise and pre-tokenize text that has no added tokens. Merges never cross piece boundaries."""
        normalized = (
            self._normalizer.normalize_str(text)
            if self._normalizer is not None
            else text
        )
        if self._splitter is None:
            return [normalized] if normalized else []
        return [piece for piece, _ in self._splitter.pre_tokenize_str(normalized)]

    def symbols(self, pieces: list[str], offsets: np.ndarray) -> np.ndarray:
        """Return the token id of each character in ``pieces``, or ``TOMBSTONE`` if it is out of vocabulary."""
        char_keys = (
            np.frombuffer("".join(pieces).encode("utf-32-le"), "<u4").astype(np.int64)
            * 2
        )
        char_keys[offsets[1:] - 1] += 1
        key_to_id = np.bincount(char_keys)
        for key in np.flatnonzero(key_to_id).tolist():
            key_to_id[key] = self._id_of.get(
                chr(key // 2) + self._word_end * (key % 2), TOMBSTONE
            )
        return key_to_id[char_keys]


class SegmentTreeEncoder(Encoder):
    """BPE encoder that uses segment trees to merge the symbols of each uncached word."""

    def __init__(self, tokenizer_path: str):
        super().__init__(tokenizer_path)
        _parse_bpe_settings(self.definition)

    @cached_property
    def vocabulary(self) -> _Vocabulary:
        return _Vocabulary(self.definition)

    def encode_afresh(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        vocabulary = self.vocabulary
        pieces = []
        word_offsets = [0]
        added_token_ids = {}
        for word in words:
            for part in vocabulary.added_pattern.split(word):
                if part in vocabulary.added_ids:
                    added_token_ids[len(pieces)] = vocabulary.added_ids[part]
                    pieces.append(part[0])
                else:
                    pieces += vocabulary.pieces(part)
            word_offsets.append(len(pieces))

        offsets = lengths_to_offsets(
            np.fromiter(map(len, pieces), np.int64, len(pieces))
        )
        symbols = vocabulary.symbols(pieces, offsets)
        symbols[offsets[list(added_token_ids)]] = list(added_token_ids.values())
        symbols, offsets = _drop_tombstones(symbols, offsets)
        ids, offsets = _drop_tombstones(
            merge_words(symbols, np.diff(offsets), vocabulary.rules), offsets
        )
        return ids.astype(TOKEN_ID_DTYPE), offsets[word_offsets]


def _drop_tombstones(
    symbols: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    valid_mask = symbols != TOMBSTONE
    return symbols[valid_mask], lengths_to_offsets(valid_mask)[offsets]


def _build_char_to_byte_map() -> dict[str, int]:
    """Map the byte-level alphabet to bytes. Visible Latin-1 bytes keep their code point; the rest start at U+0100."""
    extra_codes = count(256)
    return {
        chr(
            byte if chr(byte).isprintable() and byte != 0x20 else next(extra_codes)
        ): byte
        for byte in range(256)
    }


class Decoder:
    """Decodes token ids to text. A byte-level decoder concatenates bytes; without one, tokens are space-separated."""

    def __init__(self, tokenizer_path: str):
        settings = _parse_bpe_settings(Path(tokenizer_path).read_text(encoding="utf-8"))
        token_to_id = settings["model"]["vocab"] | {
            token["content"]: token["id"] for token in settings["added_tokens"]
        }
        self._byte_level = settings["decoder"] is not None
        byte_map = _build_char_to_byte_map() if self._byte_level else {}
        id_to_bytes = [None] * (max(token_to_id.values()) + 2)
        for token, token_id in token_to_id.items():
            id_to_bytes[token_id] = (
                bytes(map(byte_map.get, token))
                if byte_map.keys() >= set(token)
                else token.encode()
            )
        self._spellings = pa.array(id_to_bytes, pa.binary())

    def decode(self, encoded: pa.Array) -> pa.Array:
        """Decode each row of token ids to text."""
        data, byte_offsets = get_bytes_and_offsets(encoded)
        tokens = self._spellings.take(
            np.minimum(data.view(TOKEN_ID_DTYPE), len(self._spellings) - 1)
        )
        offsets = byte_offsets // TOKEN_ID_DTYPE.itemsize
        if tokens.null_count:
            tokens, offsets = (
                tokens.drop_null(),
                lengths_to_offsets(tokens.is_valid().to_numpy(zero_copy_only=False))[
                    offsets
                ],
            )
        joined = pc.binary_join(
            to_list_array(tokens, offsets), b"" if self._byte_level else b" "
        )
        if self._byte_level:
            return pa.array(
                [
                    text_bytes.decode(errors="replace")
                    for text_bytes in joined.to_pylist()
                ],
                pa.string(),
            )
        return joined.view(pa.string())


def encode_documents(
    documents_df: DataFrame, tokenizer_path: str, decode_again: bool = False
) -> DataFrame:
    """Tokenize each full ``text`` and return ``doc_id`` and ``ids`` (little-endian unsigned 32-bit integers).

    No special tokens are added, but any that appear in the text are encoded. Each input row produces one output
    row, including duplicates and rows with a null id. Null or empty text yields no ids. Other columns are ignored.
    If ``decode_again`` is set, the ids are also decoded into a ``text`` column in the same task.
    """
    broadcast = documents_df.sparkSession.sparkContext.broadcast
    encoder = broadcast(SegmentTreeEncoder(tokenizer_path))
    decoder = broadcast(Decoder(tokenizer_path)) if decode_again else None

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in slice_batches(batches, "text", ENCODE_BYTES):
            ids = to_binary_array(*encoder.value.encode(batch["text"]))
            for chunk in slice_by_bytes(ids):
                decoded = {"text": decoder.value.decode(ids[chunk])} if decoder else {}
                yield {"doc_id": batch["doc_id"][chunk], "ids": ids[chunk]} | decoded

    return map_partitions(
        select_id_and_text(spread(documents_df)),
        encode_partition,
        "doc_id long, ids binary" + ", text string" * decode_again,
    )


def decode_documents(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Replace the ``ids`` column with the decoded ``text``, overwriting any existing column of that name.

    Special tokens are kept in the text, unknown ids are skipped and invalid UTF-8 becomes U+FFFD. Null or
    empty ids decode to an empty string. Each input row produces one output row.
    """
    decoder = encoded_df.sparkSession.sparkContext.broadcast(Decoder(tokenizer_path))
    passthrough_schema = encoded_df.drop("ids", "text").schema

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in slice_batches(batches, "ids"):
            yield {name: batch[name] for name in passthrough_schema.names} | {
                "text": decoder.value.decode(batch["ids"])
            }

    input_df = encoded_df.drop("text").withColumn("ids", coalesce("ids", lit(b"")))
    return map_partitions(
        input_df, decode_partition, record(passthrough_schema, text=STRING)
    )
