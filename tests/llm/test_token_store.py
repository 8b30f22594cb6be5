"""Tests for token store round trips and key lookups."""

from itertools import accumulate
from pathlib import Path
from zlib import crc32

import numpy as np
import pytest

from casemill.llm.perfect_hash import PerfectHash
from casemill.llm.queries import stored_token_digests
from casemill.llm.token_store import TokenStore, write_token_store
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    token_ids_to_bytes,
    reference_token_ids,
    generate_text,
    assign_sparse_ids,
)
from tests.support import create_df, tuples

TEXTS = assign_sparse_ids(
    [*EDGE_CASE_TEXTS, *(generate_text(seed, seed % 40) for seed in range(300))]
)


@pytest.fixture(scope="module")
def root(spark, byte_vocabulary, tmp_path_factory) -> Path:
    store_dir = tmp_path_factory.mktemp("tokens") / "a store"
    write_token_store(
        documents(spark, TEXTS),
        str(store_dir),
        byte_vocabulary,
        end_id=2,
        keys_per_index_file=20,
    )
    return store_dir


@pytest.fixture(scope="module")
def expected(byte_vocabulary) -> dict:
    return {
        doc_id: [*ids, 2]
        for doc_id, ids in sorted(reference_token_ids(byte_vocabulary, TEXTS).items())
    }


@pytest.mark.parametrize("count", [0, 1, 2, 65, 50_000])
def test_hash_is_minimal_perfect_and_compact(count):
    keys = np.arange(count, dtype=np.int64) * 2**40 + np.iinfo(np.int64).min
    serialized = PerfectHash.build(keys).to_bytes()
    assert np.array_equal(
        np.sort(PerfectHash.from_bytes(serialized).slots(keys)), np.arange(count)
    )
    assert len(serialized) <= 100 + count / 2


def test_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError):
        PerfectHash.build(np.array([5, 6, 5]))


def test_shards_contain_only_token_ids_in_key_order(root, expected):
    store = TokenStore.open(str(root))
    assert len(store.shard_files) > 1 and len(store.index_files) == 16
    stored_ids = np.concatenate(
        [np.fromfile(root / name, "<u2") for name in store.shard_files]
    )
    assert stored_ids.tolist() == [token for ids in expected.values() for token in ids]


def test_get_returns_tokens_for_stored_keys_and_none_for_missing_keys(root, expected):
    store = TokenStore.open(str(root))
    assert {doc_id: store.get(doc_id).tolist() for doc_id in expected} == expected
    assert [store.get(doc_id + 1000) for doc_id in expected] == [None] * len(expected)


def test_fetch_returns_each_known_key_once(spark, root, expected):
    requested_keys = list(expected)[::3] + list(expected)[100:130]
    keys_df = create_df(
        spark,
        "doc_id long, part string",
        [(key, "extra") for key in [*requested_keys, *requested_keys, None, 77]],
    )
    offsets = dict(zip(expected, accumulate(map(len, expected.values()), initial=0)))
    actual = tuples(TokenStore.open(str(root)).fetch(keys_df))
    assert actual == [
        (key, offsets[key], token_ids_to_bytes(expected[key]))
        for key in sorted(set(requested_keys))
    ]


def test_write_fails_if_store_exists(spark, root, byte_vocabulary):
    with pytest.raises(FileExistsError):
        write_token_store(documents(spark, {}), str(root), byte_vocabulary, 2)


def test_deduplicates_keys_and_preserves_token_ids_over_16_bits(
    spark, byte_vocabulary, tmp_path
):
    docs_df = create_df(
        spark,
        "doc_id long, text string",
        [(1, "b"), (1, "a"), (1, "a"), (None, "c"), (2, None)],
    )
    store = write_token_store(docs_df, str(tmp_path), byte_vocabulary, end_id=70_000)
    assert tuples(store.fetch(docs_df)) == [
        (1, 0, token_ids_to_bytes([64, 70_000])),
        (2, 2, token_ids_to_bytes([70_000])),
    ]


def test_empty_store_has_no_keys(spark, byte_vocabulary, tmp_path):
    store = write_token_store(documents(spark, {}), str(tmp_path), byte_vocabulary, 2)
    assert (
        store.get(0) is None and store.fetch(spark.range(5).toDF("doc_id")).count() == 0
    )


def test_sample_document_digests_match_reference(
    spark, sample_dir, sample_texts, byte_vocabulary
):
    expected_rows, offset = [], 0
    for doc_id, ids in sorted(
        reference_token_ids(byte_vocabulary, sample_texts).items()
    ):
        expected_rows.append(
            (doc_id, offset, len(ids) + 1, crc32(token_ids_to_bytes([*ids, 2])))
        )
        offset += len(ids) + 1
    assert (
        tuples(
            stored_token_digests(spark, sample_dir),
            "doc_id",
            "start",
            "n_tokens",
            "ids_crc32",
        )
        == expected_rows
    )
