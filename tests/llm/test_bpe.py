"""Test that both BPE encoders and the decoder match the ``tokenizers`` library on full texts."""

import json
from functools import cache
from hashlib import sha256
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from casemill.llm import tokenizing
from casemill.llm.bpe import (
    Decoder,
    SegmentTreeEncoder,
    decode_documents,
    encode_documents,
)
from casemill.llm.merge_tree import TOMBSTONE, MergeRules, merge_words
from casemill.llm.queries import (
    BYTE_VOCABULARY,
    WORD_VOCABULARY,
    bpe_round_trip_digests,
)
from casemill.llm.tokenizing import LibraryEncoder, resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    token_ids_to_bytes,
    reference_token_ids,
    generate_text,
    assign_sparse_ids,
)
from tests.support import create_df, physical_plan, tuples

FRAGMENTS = [
    "a",
    "B",
    "é",
    "é",
    "1",
    "!",
    "'s",
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    " ",
    "\x7f",
    "\x00",
    "😀",
]
FRAGMENTS += ["\x80", "<|endoftext|>", tokenizing._WORD_SEPARATOR]


def encode(encoder, texts) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


def write_modified_vocabulary(path: str, output_dir: Path, mutate) -> str:
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    mutate(config)
    (output_dir / "changed.json").write_text(json.dumps(config), encoding="utf-8")
    return str(output_dir / "changed.json")


def naive_bpe_merge(word: list[int], merges: list[tuple]) -> list[int]:
    ranks = {merge[:2]: rank for rank, merge in enumerate(merges)}
    while candidates := [
        (ranks[pair], pos) for pos, pair in enumerate(pairwise(word)) if pair in ranks
    ]:
        rank, pos = min(candidates)
        word = [*word[:pos], merges[rank][2], *word[pos + 2 :]]
    return word


@pytest.mark.parametrize("word_count", [12, 600])
def test_merge_words_merges_leftmost_lowest_rank_pair_first(word_count):
    rng = np.random.default_rng(word_count)
    merges = [
        (3, 3, 6),
        (0, 0, 3),
        (0, 1, 4),
        (1, 0, 5),
        (4, 2, 7),
        (6, 0, 8),
        (2, 5, 9),
        (7, 7, 10),
    ]
    words = [
        rng.choice(3, rng.integers(0, 70), p=[0.6, 0.2, 0.2]).tolist()
        for _ in range(word_count)
    ]
    lengths = np.array([len(word) for word in words])
    merged = merge_words(
        np.array(sum(words, [])), lengths, MergeRules(np.array(merges))
    )
    actual = [
        word[word != TOMBSTONE].tolist()
        for word in np.split(merged, lengths.cumsum()[:-1])
    ]
    assert actual == [naive_bpe_merge(word, merges) for word in words]


@cache
def all_encoders(name: str):
    path = resolve_tokenizer_path(name)
    return Tokenizer.from_file(path), LibraryEncoder(path), SegmentTreeEncoder(path)


@pytest.mark.parametrize("name", [BYTE_VOCABULARY, WORD_VOCABULARY])
@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join))
)
def test_encoders_match_reference_tokenizer(name, texts):
    tokenizer, *encoders = all_encoders(name)
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    for encoder in encoders:
        assert encoder.keeps_words_apart
        assert encode(encoder, texts) == expected


def test_word_cache_eviction_does_not_change_token_ids(monkeypatch, byte_vocabulary):
    monkeypatch.setattr(tokenizing, "_MEMORY_BYTES", 3 * tokenizing._BATCH_BYTES)
    encoder = LibraryEncoder(byte_vocabulary)
    texts = {seed: generate_text(seed, 300) for seed in range(5)}
    assert {
        seed: encode(encoder, [text])[0] for seed, text in texts.items()
    } == reference_token_ids(byte_vocabulary, texts)
    assert len(encoder._known) == 2


@pytest.mark.parametrize("kind", [LibraryEncoder, SegmentTreeEncoder])
def test_context_dependent_tokenizer_falls_back_to_full_text_encoding(
    kind, byte_vocabulary, tmp_path
):
    path = write_modified_vocabulary(
        byte_vocabulary,
        tmp_path,
        lambda c: c["pre_tokenizer"].update(add_prefix_space=True),
    )
    texts = dict(enumerate(EDGE_CASE_TEXTS[1:10]))
    assert not kind(path).keeps_words_apart
    assert encode(kind(path), list(texts.values())) == list(
        reference_token_ids(path, texts).values()
    )


def test_rejects_unsupported_model(byte_vocabulary, tmp_path):
    with pytest.raises(ValueError, match="dropout"):
        SegmentTreeEncoder(
            write_modified_vocabulary(
                byte_vocabulary, tmp_path, lambda c: c["model"].update(dropout=0.1)
            )
        )


def test_decoder_matches_reference_tokenizer(vocabulary):
    rows = [
        [],
        [2**31],
        *np.random.default_rng(0)
        .integers(0, [300] * 20 + [52_000] * 20, (50, 40))
        .tolist(),
    ]
    decoded = Decoder(vocabulary).decode(
        pa.array([token_ids_to_bytes(ids) for ids in rows])
    )
    assert decoded.to_pylist() == Tokenizer.from_file(vocabulary).decode_batch(
        rows, skip_special_tokens=False
    )


def test_encodes_edge_case_documents_without_truncation(spark, vocabulary):
    texts = assign_sparse_ids(EDGE_CASE_TEXTS)
    expected = {
        doc_id: token_ids_to_bytes(ids)
        for doc_id, ids in reference_token_ids(vocabulary, texts).items()
    }
    assert (
        dict(tuples(encode_documents(documents(spark, texts), vocabulary))) == expected
    )


def test_byte_level_round_trip_is_lossless_and_avoids_shuffle(spark, byte_vocabulary):
    rows = [*enumerate(EDGE_CASE_TEXTS), (4, "a"), (None, "no id")]
    encoded_df = encode_documents(
        create_df(spark, "doc_id long, text string", rows), byte_vocabulary
    )
    decoded_df = decode_documents(encoded_df, byte_vocabulary)
    assert sorted(tuples(decoded_df), key=str) == sorted(
        ((doc_id, text or "") for doc_id, text in rows), key=str
    )
    assert "Exchange" not in physical_plan(decoded_df)


def test_decoding_null_ids_overwrites_text_column_with_empty_string(
    spark, word_vocabulary
):
    encoded_df = create_df(
        spark, "text int, ids binary, note string", [(7, None, "kept")]
    )
    assert tuples(decode_documents(encoded_df, word_vocabulary), "note", "text") == [
        ("kept", "")
    ]


def test_round_trip_digests_match_reference_on_sample_data(
    spark, sample_dir, sample_texts, word_vocabulary
):
    tokenizer = Tokenizer.from_file(word_vocabulary)
    expected = [
        (
            doc_id,
            len(ids),
            sha256(token_ids_to_bytes(ids)).hexdigest(),
            sha256(tokenizer.decode(ids, False).encode()).hexdigest(),
        )
        for doc_id, ids in sorted(
            reference_token_ids(word_vocabulary, sample_texts).items()
        )
    ]
    result_df = bpe_round_trip_digests(spark, sample_dir)
    assert (
        tuples(result_df, "doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
        == expected
    )
