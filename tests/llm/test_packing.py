"""Tests that sequence packing preserves all tokens, respects capacity and leaves little unused space."""

import math
from collections import defaultdict
from itertools import accumulate
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from casemill.llm.packing import assemble_sequences, chunk_documents, pack_chunks
from casemill.llm.packing_plan import (
    enumerate_patterns,
    fit_repeats,
    pack_residuals,
    plan_packing,
    round_repeats,
)
from casemill.llm.queries import packed_piece_digests
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    token_ids_to_bytes,
    reference_token_ids,
    assign_sparse_ids,
    with_clashing_columns,
)
from tests.support import dicts, create_df, tuples

PIECES_SCHEMA = "doc_id long, piece int, length long"


def count_sequences(plan) -> int:
    return sum(pattern.repeats for pattern in plan)


def best_fit_decreasing(lengths, capacity: int) -> int:
    gaps = []
    for length in sorted(lengths, reverse=True):
        gap = min((gap for gap in gaps if gap >= length), default=capacity)
        if gap < capacity:
            gaps.remove(gap)
        gaps.append(gap - length)
    return len(gaps)


def count_gapless_sequences(rows: list[dict], capacity: int) -> int:
    spans_by_sequence = defaultdict(list)
    for row in rows:
        spans_by_sequence[row["sequence_id"]].append((row["offset"], row["length"]))
    for spans in spans_by_sequence.values():
        offsets, lengths = zip(*sorted(spans))
        assert (
            list(offsets) == list(accumulate(lengths[:-1], initial=0))
            and sum(lengths) <= capacity
        )
    assert sorted(spans_by_sequence) == list(range(len(spans_by_sequence)))
    return len(spans_by_sequence)


def expected_pieces(vocabulary: str, texts: dict, capacity: int):
    for doc_id, ids in sorted(reference_token_ids(vocabulary, texts).items()):
        ids_with_eos = [*ids, 1]
        for start in range(0, len(ids_with_eos), capacity):
            chunk = ids_with_eos[start : start + capacity]
            yield doc_id, start // capacity, start, len(chunk), token_ids_to_bytes(
                chunk
            )


@settings(deadline=None)
@given(
    st.integers(1, 40).flatmap(
        lambda capacity: st.tuples(
            st.just(capacity), st.lists(st.integers(1, capacity))
        )
    )
)
def test_plan_contains_exactly_the_input_chunks(case):
    capacity, lengths = case
    histogram = np.bincount(np.array(lengths, int), minlength=capacity + 1)
    plan = plan_packing(histogram)
    packed_lengths = [
        length
        for chunks, repeats in plan
        for length, count in chunks
        for _ in range(count * repeats)
    ]
    assert sorted(packed_lengths) == sorted(lengths)
    assert all(
        sum(length * count for length, count in chunks) <= capacity
        for chunks, _ in plan
    )
    assert count_sequences(pack_residuals(histogram)) == best_fit_decreasing(
        lengths, capacity
    )


def test_fit_recovers_known_repeats_and_leaves_unused_pattern_at_zero():
    patterns = np.array([[7, 3, 0], [5, 3, 2], [4, 4, 2], [7, 2, 1]])
    histogram = np.bincount([7, 3] * 50 + [5, 3, 2] * 20 + [4, 4, 2] * 30, minlength=11)
    assert fit_repeats(patterns, histogram, steps=5000) == pytest.approx(
        [50, 20, 30, 0], abs=0.05
    )


def test_fitted_patterns_outperform_best_fit_on_adversarial_input():
    histogram = np.bincount([51, 27, 26] * 600 + [23] * 1200, minlength=101)
    assert count_sequences(pack_residuals(histogram)) == 1100
    assert count_sequences(plan_packing(histogram)) <= 905


@pytest.mark.parametrize("copies", [1, 10**6])
def test_fit_packs_most_chunks_and_approaches_lower_bound(copies):
    lengths = np.random.default_rng(0).lognormal(4.6, 0.9, 20_000).astype(int) % 512 + 1
    histogram = np.bincount(lengths, minlength=513) * copies
    patterns = enumerate_patterns(histogram, np.random.default_rng(0))
    _, residuals = round_repeats(patterns, fit_repeats(patterns, histogram), histogram)
    assert residuals.sum() < 0.2 * histogram.sum()
    assert (
        count_sequences(plan_packing(histogram)) <= 1.002 * copies * lengths.sum() / 512
    )


def test_edge_case_documents_round_trip_through_sequences(spark, word_vocabulary):
    texts = assign_sparse_ids([*EDGE_CASE_TEXTS, "a " * 63, "a " * 64, "a " * 127])
    packed_df = pack_chunks(
        chunk_documents(documents(spark, texts), word_vocabulary, 64, end_id=1), 64
    )
    rows = dicts(packed_df)
    sequences = {
        row["sequence_id"]: row for row in dicts(assemble_sequences(packed_df))
    }
    assert count_gapless_sequences(rows, 64) == len(sequences)
    recovered = []
    for row in rows:
        sequence = sequences[row["sequence_id"]]
        byte_offset = 4 * row["offset"]
        assert (row["doc_id"], row["offset"]) in zip(
            sequence["doc_ids"], sequence["offsets"]
        )
        ids = sequence["ids"][byte_offset : byte_offset + 4 * row["length"]]
        recovered.append(
            (row["doc_id"], row["piece"], row["start"], row["length"], ids)
        )
    assert sorted(recovered) == list(expected_pieces(word_vocabulary, texts, 64))


def test_packs_all_chunks_with_duplicate_rows_and_skewed_lengths(spark):
    rows = [(doc_id, 0, 7) for doc_id in range(3000)] + [
        (None, None, 2),
        (5, 0, 2),
    ] * 500
    packed_rows = dicts(
        pack_chunks(with_clashing_columns(create_df(spark, PIECES_SCHEMA, rows)), 23)
    )
    assert len(packed_rows) == 4000 and count_gapless_sequences(packed_rows, 23) == 1000
    assert {row["seat"] for row in packed_rows} == {"extra"}


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="no length between"):
        pack_chunks(create_df(spark, PIECES_SCHEMA, [(1, 0, length)]), 10)


def test_sample_documents_pack_into_minimum_sequence_count(
    spark, sample_dir, sample_texts, word_vocabulary
):
    result_df = packed_piece_digests(spark, sample_dir)
    expected = [
        (*metadata, crc32(ids))
        for *metadata, ids in expected_pieces(word_vocabulary, sample_texts, 4096)
    ]
    assert (
        tuples(result_df, "doc_id", "piece", "start", "length", "ids_crc32") == expected
    )
    assert count_gapless_sequences(dicts(result_df), 4096) == math.ceil(
        sum(chunk[3] for chunk in expected) / 4096
    )
