"""Test that the Jaccard join finds exactly the same connected components as a brute-force all-pairs comparison."""

import random
import re
import string
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from casemill.llm import duckdb_sql, jaccard_join
from casemill.llm.jaccard_join import (
    drop_near_duplicates,
    jaccard_components,
    find_similar_pairs,
)
from casemill.llm.pigeonhole import BAND_LIMIT, SizeBands, SegmentIndex
from casemill.llm.queries import near_duplicate_components
from casemill.llm.shingles import ShingleSets
from casemill.operators.components import REMAINDER_EDGES_CONF
from casemill.session import session_settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    assign_sparse_ids,
    with_clashing_columns,
)
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_matches_sql,
    create_df,
    physical_plan,
    tuples,
)

LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def get_shingles(text: str | None, size: int) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER_CASE))
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    }


def is_similar(left: set, right: set, percent: int) -> bool:
    overlap = len(left & right)
    return overlap > 0 and 100 * overlap >= percent * (len(left) + len(right) - overlap)


def brute_force_clusters(texts: dict, size: int, percent: int) -> list[tuple]:
    sets, components = {key: get_shingles(text, size) for key, text in texts.items()}, {
        key: key for key in texts
    }
    for a, b in combinations(texts, 2):
        if components[a] != components[b] and is_similar(sets[a], sets[b], percent):
            low, high = sorted((components[a], components[b]))
            components = {
                key: low if label == high else label
                for key, label in components.items()
            }
    return sorted((key, len(sets[key]), components[key]) for key in texts)


def generate_variants(
    seed: int, num_words: int, count: int, max_edits: int, drifting: bool = False
) -> list[str]:
    """Generate near duplicates by replacing, deleting or inserting words. Edits accumulate if ``drifting`` is set."""
    rng = random.Random(seed)
    base_words = generate_text(seed, num_words).split()
    variants = []
    for _ in range(count):
        words = base_words if drifting else list(base_words)
        for _ in range(rng.randint(1, max_edits)):
            pos = rng.randrange(len(words) + 1)
            words[pos : pos + rng.randint(0, 1)] = [
                f"w{rng.randrange(10**6)}"
            ] * rng.randint(0, 1)
        variants.append(" ".join(words))
    return variants


@pytest.mark.parametrize("size", [1, 3, 5])
def test_shingle_set_sizes_and_overlaps_match_reference(size):
    texts = [text or "" for text in EDGE_CASE_TEXTS[:-1]]
    texts += ["A b", "a\tB", "a b c", "É", "é", "a a a a a a a", "a b a b a b a"]
    sets = ShingleSets.of(pa.array(texts), size)
    hashed = [set(sets.tokens[sets.owners == i].tolist()) for i in range(len(texts))]
    reference = [get_shingles(text, size) for text in texts]
    assert sets.sizes.tolist() == list(map(len, reference))
    assert [len(a & b) for a, b in combinations(hashed, 2)] == [
        len(a & b) for a, b in combinations(reference, 2)
    ]


@pytest.mark.parametrize("percent", [1, 50, 80, 90, 100])
def test_matches_are_at_most_one_band_higher_and_segment_counts_exceed_allowances(
    percent,
):
    bands = SizeBands(percent)
    sizes = np.arange(1, 50_000)
    own_band = bands.own(sizes)
    max_match_band = bands.own(bands.largest_partner(sizes))
    assert len(bands.largest) <= BAND_LIMIT and (max_match_band <= own_band + 1).all()
    assert all(
        (bands.allowances(sizes, band) < bands.segments[band]).all()
        for band in (own_band, max_match_band)
    )


@pytest.mark.parametrize("segments", [4, 7, 12])
def test_index_has_no_false_negatives_even_with_fewer_segments_than_differences(
    segments,
):
    texts = generate_variants(1, 60, 80, 4) + [
        generate_text(seed, 60) for seed in range(2, 22)
    ]
    sets = [get_shingles(text, 1) for text in texts]
    index = SegmentIndex(
        ShingleSets.of(pa.array(texts), 1), segments, np.full(len(texts), 7)
    )
    candidates = {(j, i) for i in range(len(texts)) for j in index.candidates(i)}
    similar_pairs = {
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if len(sets[a] ^ sets[b]) <= 6
    }
    assert (
        len(similar_pairs) > 1000
        and similar_pairs <= candidates
        and all(i < 80 for _, i in candidates)
    )


def test_allowance_allocation_avoids_long_posting_lists():
    prefix = " ".join(f"common{i}" for i in range(40))
    texts = [
        f"{prefix} " + " ".join(f"own{i}-{j}" for j in range(25)) for i in range(50)
    ]
    index = SegmentIndex(ShingleSets.of(pa.array(texts), 1), 30, np.full(50, 8))
    assert not any(len(index.candidates(i)) for i in range(50))


@pytest.mark.parametrize(
    "size, percent, settings",
    [(3, 90, {}), (5, 80, LARGE_DATA_SETTINGS | {REMAINDER_EDGES_CONF: "150"})],
)
def test_components_match_brute_force_across_many_small_blocks(
    spark, size, percent, settings
):
    groups = [generate_variants(seed, 3 * seed, 4, 2) for seed in range(1, 40)]
    groups += [
        generate_variants(50, 110, 120, 5),
        generate_variants(51, 80, 60, 1, drifting=True),
        [generate_text(52, 30)] * 100,
    ]
    texts = assign_sparse_ids(
        [
            *EDGE_CASE_TEXTS,
            EDGE_CASE_TEXTS[-1] + " more",
            *(text for group in groups for text in group),
        ]
    )
    with session_settings(spark, settings):
        actual = tuples(
            jaccard_components(documents(spark, texts), size, percent, block_bytes=6000)
        )
    assert actual == brute_force_clusters(texts, size, percent)


def test_pairs_and_match_counts_equal_brute_force_across_many_small_blocks(
    spark, as_if_large
):
    groups = [generate_variants(seed, 4 * seed, 4, 2) for seed in range(1, 30)]
    groups += [
        generate_variants(50, 110, 60, 5) * 2,
        generate_variants(51, 80, 30, 1, drifting=True),
        [generate_text(52, 30)] * 100,
    ]
    texts = assign_sparse_ids(
        [
            *EDGE_CASE_TEXTS,
            EDGE_CASE_TEXTS[-1] + " more",
            *(text for group in groups for text in group),
        ]
    )
    sets = {key: get_shingles(text, 3) for key, text in texts.items()}
    matches = {
        key: [
            other
            for other in set(sets) - {key}
            if is_similar(sets[key], sets[other], 80)
        ]
        for key in sets
    }
    canonical = {
        key: min([key, *(other for other in matches[key] if sets[other] == sets[key])])
        for key in sets
    }
    edges = {
        (canonical[key], canonical[other])
        for key in sets
        for other in matches[key]
        if canonical[key] < canonical[other]
    }

    members_df, pairs_df = find_similar_pairs(
        documents(spark, texts), 3, 80, block_bytes=6000
    )
    assert tuples(members_df) == sorted(
        (key, len(sets[key]), canonical[key], len(matches[key])) for key in sets
    )
    assert tuples(pairs_df) == sorted(
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b])) for a, b in edges
    )
    assert len(edges) > 500


def test_find_similar_pairs_handles_duplicate_rows_null_ids_and_empty_input(spark):
    rows = [
        (5, "a b c d"),
        (5, "a b c d"),
        (3, "A b c d"),
        (7, "a b c d e"),
        (7, "a b c d e f"),
        (None, "a b c d"),
    ]
    members_df, pairs_df = find_similar_pairs(
        create_df(spark, "doc_id long, text string", rows), 1, 60
    )
    assert tuples(members_df) == [
        (None, 4, None, 0),
        (3, 4, 3, 2),
        (5, 4, 3, 2),
        (5, 4, 3, 2),
        (7, 5, 7, 2),
        (7, 6, 7, 2),
    ]
    assert tuples(pairs_df) == [(3, 7, 0.8)]
    assert list(map(tuples, find_similar_pairs(documents(spark, {})))) == [[], []]


def test_posting_list_stats_are_exact_under_key_skew(spark, as_if_large):
    postings = [(i, 0 if i % 3 == 0 else i // 2) for i in range(3, 300)]
    index = {
        signature: [doc_id for doc_id, sig in postings if sig == signature]
        for _, signature in postings
    }
    shared_df = jaccard_join._filter_shared_postings(
        create_df(spark, "doc_id long, signature long", postings)
    )
    expected = [
        (doc_id, len(index[sig]), index[sig][0])
        for doc_id, sig in postings
        if len(index[sig]) > 1
    ]
    assert tuples(
        shared_df, "doc_id", "cost", "pivot"
    ) == expected and "Union" in physical_plan(shared_df)


def test_threshold_is_inclusive_and_large_near_duplicate_cluster_scales_linearly(
    spark, monkeypatch
):
    row_counts = []
    original_map_groups = jaccard_join.map_groups

    def map_groups_spy(df, *args):
        row_counts.append(df.count())
        return original_map_groups(df, *args)

    monkeypatch.setattr(jaccard_join, "map_groups", map_groups_spy)
    base_text = generate_text(0, 100)
    texts = {doc_id: f"{base_text} w{doc_id}" for doc_id in range(10, 1510)}
    texts |= dict(
        enumerate(
            map(" ".join, ["abcdefghijk", "abcdefghijkl", "mnopqrstuv", "mnopqrstuvw"]),
            1,
        )
    )
    components_df = jaccard_components(
        documents(spark, texts), 3, 90, block_bytes=30_000
    )
    actual = dict(tuples(components_df, "doc_id", "component_id"))
    assert actual == {1: 1, 2: 1, 3: 3, 4: 4} | dict.fromkeys(range(10, 1510), 10)
    assert sum(row_counts) < 6 * len(texts)


def test_drop_near_duplicates_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = generate_text(0, 200)
    rows = [
        (5, text),
        (3, text + " end"),
        (3, text + " end"),
        (9, text),
        (7, generate_text(1, 200)),
    ]
    rows += [(1, None), (2, ""), (None, text)]
    input_df = with_clashing_columns(
        create_df(spark, "doc_id long, text string", rows).select("text", "doc_id")
    )
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert tuples(deduplicated_df, "doc_id") == [(None,), (1,), (2,), (3,), (7,)]


def test_components_match_reference_sql_on_sample_data(spark, sample_dir):
    assert_matches_sql(
        near_duplicate_components(spark, sample_dir),
        sample_dir,
        duckdb_sql.NEAR_DUPLICATE_COMPONENTS,
    )
