"""Test the generic operators against brute-force results, on both the small-data and skew-handling paths."""

import random
import statistics
from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode_outer,
    isnotnull,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from casemill.operators import ordered, series, skew
from casemill.operators.components import REMAINDER_EDGES_CONF, connected_components
from casemill.operators.raking import rake
from casemill.operators.rows import (
    first_per_key,
    last_per_key,
    generate_surrogate_keys,
    top,
)
from casemill.session import scratch_tables, session_settings
from tests.support import dicts, create_df, physical_plan, tuples

NO_COALESCE_SETTINGS = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.enabled": "false",
}


@pytest.fixture(params=["ordinary", "hot keys split"])
def either_path(request):
    if request.param != "ordinary":
        request.getfixturevalue("as_if_large")


def create_skewed_df(spark, num_rows: int = 60_000):
    """Create a DataFrame where a third of the rows have key 0 and a sixth have a null key."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 6 != 1, col("id") % 5000)
    return spark.range(num_rows).withColumn("key", key)


def max_partition_fraction(df) -> float:
    sizes = [
        count
        for _, count in tuples(
            df.select(spark_partition_id().alias("task")).groupBy("task").count()
        )
    ]
    return max(sizes) / sum(sizes)


def test_first_and_last_per_key_preserve_whole_rows_and_null_keys(spark):
    df = create_df(
        spark,
        "n int, key string, v string",
        [(3, "a", "x"), (1, "a", None), (2, None, "y"), (4, None, "z")],
    )
    assert tuples(first_per_key(df, ["key"], ["n"], copies=F.count("*"))) == [
        (1, "a", None, 2),
        (2, None, "y", 2),
    ]
    assert tuples(last_per_key(df, ["key"], ["n"])) == [(3, "a", "x"), (4, None, "z")]


def test_surrogate_keys_are_unique_and_above_lower_bound(spark):
    ids = [
        value
        for (value,) in spark.range(0, 1000, 1, 7)
        .select(generate_surrogate_keys(above=2**40))
        .collect()
    ]
    assert len(set(ids)) == 1000 and min(ids) > 2**40


def test_top_limits_rows_before_shuffle(spark):
    assert "TakeOrderedAndProject" in physical_plan(
        top(create_skewed_df(spark), 3, ["key"], "place")
    )
    assert "row_number(), 3, Partial" in physical_plan(
        top(create_skewed_df(spark), 3, ["id"], "place", per=["key"])
    )


def test_find_hot_keys_returns_only_skewed_keys(spark, as_if_large):
    assert tuples(skew.find_hot_keys(create_skewed_df(spark), ["key"]), "key") == [
        (None,),
        (0,),
    ]
    assert skew.find_hot_keys(create_skewed_df(spark), ["id"]) is None


def test_hot_keys_are_found_from_a_sample_with_default_settings(spark):
    assert tuples(
        skew.find_hot_keys(create_skewed_df(spark, 1_000_000), ["key"]), "key"
    ) == [(None,), (0,)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti", "right"])
@pytest.mark.parametrize("rows", [12, 3000])
def test_salted_join_matches_unsalted_join(spark, as_if_large, how, rows):
    fact_df = create_skewed_df(spark, rows)
    lookup_df = create_df(
        spark,
        "key long, name string",
        [(None, "nobody"), *((n, str(n)) for n in range(0, 6000, 2))],
    )
    salted_df = skew.join_many_to_one(fact_df, lookup_df, "key", how, spread_by=["id"])
    assert "_salt" in physical_plan(salted_df)
    assert salted_df.columns == fact_df.join(lookup_df, "key", how).columns
    assert tuples(salted_df) == tuples(fact_df.join(lookup_df, "key", how))


def test_salted_join_balances_partitions(spark, as_if_large):
    lookup_df = spark.range(5000).toDF("key")
    with session_settings(spark, NO_COALESCE_SETTINGS):
        assert (
            max_partition_fraction(
                create_skewed_df(spark).join(lookup_df, "key", "left")
            )
            > 0.33
        )
        assert (
            max_partition_fraction(
                skew.join_many_to_one(
                    create_skewed_df(spark), lookup_df, "key", "left", spread_by=["id"]
                )
            )
            < 0.12
        )


@pytest.mark.parametrize("how", ["left", "left_semi", "left_anti"])
def test_small_batch_prefilters_large_table_before_shuffle(spark, how):
    batch_df = create_df(
        spark, "id long, key long", [(1, 5), (2, 5), (3, None), (4, -1)]
    )
    large_df = spark.range(3_000_000).select(
        col("id").alias("key"), (col("id") * 2).alias("twice")
    )
    assert (
        tuples(skew.prefilter_by_batch_keys(large_df, batch_df, "key")) == [(5, 10)]
        and skew.prefilter_by_batch_keys(large_df, large_df, "key") is large_df
    )
    joined_df = skew.join_many_to_one(batch_df, large_df, "key", how, spread_by=["id"])
    assert tuples(joined_df) == tuples(batch_df.join(large_df, "key", how))


def test_spread_repartitions_only_medium_sized_tables(spark):
    small_df, medium_df, large_df = (
        spark.range(0, num_rows, 1, 1) for num_rows in (10, 10**6, 10**9)
    )
    assert skew.spread(small_df) is small_df and skew.spread(large_df) is large_df
    assert (
        skew.spread(medium_df).rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )


def test_large_file_is_rebalanced_without_losing_records(spark):
    files_df = create_df(
        spark, "file int, size int", [(1, 9000), (2, 3), (3, None)]
    ).repartition(1)

    def explode_records(df):
        return df.select("file", explode_outer(sequence(lit(1), "size")).alias("n"))

    records_df = skew.unpack_and_rebalance(
        files_df, col("size") > 100, explode_records, spread_by=["file", "n"]
    )
    assert (
        tuples(records_df) == tuples(explode_records(files_df))
        and max_partition_fraction(records_df) < 0.3
    )


def test_broadcasts_only_tables_within_size_limit(spark):
    small_df = spark.range(10).toDF("key")
    large_df = spark.range(10**9).toDF("key")
    assert "BroadcastHashJoin" in physical_plan(
        skew.join_many_to_one(large_df, small_df, "key", spread_by=["key"])
    )
    assert "BroadcastHashJoin" not in physical_plan(
        large_df.join(skew.broadcast_lookup(large_df, "key"), "key")
    )


@pytest.mark.parametrize(
    ("threshold", "fits"),
    [("-1", False), ("7999", False), ("8000b", True), ("1MB", True)],
)
def test_join_respects_session_broadcast_threshold(spark, threshold, fits):
    with session_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": threshold,
            skew.HOT_KEY_ROWS_CONF: "1",
        },
    ):
        joined_df = skew.join_many_to_one(
            create_skewed_df(spark),
            spark.range(1000).toDF("key"),
            "key",
            spread_by=["id"],
        )
        assert ("_salt" not in physical_plan(joined_df)) == fits


def test_with_previous_splits_hot_keys_across_partitions(spark, as_if_large):
    with session_settings(spark, NO_COALESCE_SETTINGS):
        lagged_df = ordered.with_previous(
            create_skewed_df(spark), ["key"], ["id"], ["id"]
        )
        assert max_partition_fraction(lagged_df.where(isnotnull("previous"))) < 0.12


def generate_events(count: int, seed: int) -> list[tuple]:
    """Generate (id, key, timestamp, value) rows with a hot key, null keys and many tied timestamps."""
    rng = random.Random(seed)
    keys = ["hot"] * 6 + [None] * 3 + list("abcdefghijk")
    timestamps = [
        datetime(2025, 3, 8) + timedelta(hours=hour) for hour in range(0, 60, 4)
    ]
    return [
        (
            event_id,
            rng.choice(keys),
            rng.choice(timestamps),
            rng.choice(["x", "x", "y", None]),
        )
        for event_id in range(count)
    ]


def create_events_df(spark, rows):
    return create_df(spark, "id long, key string, at timestamp_ntz, v string", rows)


def get_preceding_events(rows, row) -> list[tuple]:
    preceding = [
        other
        for other in rows
        if other[1] == row[1] and (other[2], other[0]) < (row[2], row[0])
    ]
    return sorted(preceding, key=lambda other: (other[2], other[0]))


def test_with_previous(spark, either_path):
    rows = generate_events(300, seed=1)
    actual = dicts(
        ordered.with_previous(
            create_events_df(spark, rows), ["key"], ["at", "id"], ["v"]
        )
    )
    expected = {
        row[0]: (
            {"v": preceding[-1][3]}
            if (preceding := get_preceding_events(rows, row))
            else None
        )
        for row in rows
    }
    assert (
        len(actual) == 300
        and {row["id"]: row["previous"] for row in actual} == expected
    )


@pytest.mark.parametrize("same_time", [False, True])
def test_compute_lookback_stats(spark, either_path, same_time):
    rows = [
        (event_id, key, datetime(2025, 1, 1) if same_time else ts, value)
        for event_id, key, ts, value in generate_events(300, seed=2)
    ]
    expected = []
    for row in rows:
        preceding = get_preceding_events(rows, row)
        previous_id_and_gap = (
            (preceding[-1][0], (row[2] - preceding[-1][2]) / timedelta(hours=1))
            if preceding
            else (None, None)
        )
        expected.append(
            (
                row[0],
                *previous_id_and_gap,
                sum(row[2] - other[2] <= timedelta(hours=8) for other in preceding),
            )
        )
    assert (
        tuples(
            ordered.compute_lookback_stats(
                create_events_df(spark, rows), ["key"], "at", "id", span_hours=8
            )
        )
        == expected
    )


def test_as_of_join(spark, either_path):
    events = generate_events(200, seed=3)
    states = generate_events(80, seed=4)
    expected = []
    for event_id, key, ts, _ in events:
        candidates = [
            (state[2], state[0])
            for state in states
            if key is not None and state[1] == key and state[2] <= ts
        ]
        expected.append((event_id, max(candidates)[1] if candidates else None))
    joined_df = ordered.as_of_join(
        create_events_df(spark, events),
        create_events_df(spark, states),
        "key",
        "at",
        "id",
    )
    assert tuples(joined_df, "id", col("state.id").alias("state_id")) == expected


def test_versions(spark, either_path):
    rows = generate_events(300, seed=5)
    changes_by_key = defaultdict(list)
    for _, key, ts, value in sorted(rows, key=lambda row: (row[2], row[0])):
        if not changes_by_key[key] or changes_by_key[key][-1][0] != value:
            changes_by_key[key].append((value, ts))
    expected = {
        (
            key,
            version,
            value,
            ts,
            history[version][1] if version < len(history) else None,
        )
        for key, history in changes_by_key.items()
        for version, (value, ts) in enumerate(history, 1)
    }
    actual = tuples(
        ordered.versions(create_events_df(spark, rows), "key", "at", "id", ["v"])
    )
    assert len(actual) == len(expected) and set(actual) == expected


def test_fill_missing_days(spark):
    daily_df = create_df(
        spark,
        "key int, day date, n long",
        [(1, date(2025, 1, 2), 5), (1, date(2025, 1, 4), 7)],
    )
    filled_df = series.fill_missing_days(
        daily_df, "key", ["n"], date(2025, 1, 1), date(2025, 1, 5)
    )
    assert [(day.day, n) for _, day, n in tuples(filled_df)] == [
        (1, 0),
        (2, 5),
        (3, 0),
        (4, 7),
        (5, 0),
    ]


def test_exact_median(spark, either_path):
    rng = random.Random(6)
    groups = {key: [rng.randrange(6) for _ in range(key)] for key in range(1, 12)} | {
        0: list(range(200))
    }
    df = create_df(
        spark,
        "key int, v int",
        [(key, v) for key, values in groups.items() for v in (*values, None)],
    )
    expected = sorted(
        (key, statistics.median(values)) for key, values in groups.items()
    )
    assert tuples(series.exact_median(df, "key", "v")) == expected


@pytest.mark.parametrize("remainder_edges", [0, 40, 10_000])
def test_connected_components_of_chains_stars_and_loops(spark, remainder_edges):
    nodes = [f"n{i}" for i in range(400)]
    random.Random(7).shuffle(nodes)
    chain = nodes[:200]
    star = nodes[200:398]
    pair = nodes[398:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        pair,
        pair[::-1],
        ("alone", "alone"),
    ]
    nodes_by_component = defaultdict(list)
    with session_settings(
        spark, {REMAINDER_EDGES_CONF: str(remainder_edges)}
    ), scratch_tables(spark) as materialize_temp:
        for node, component in tuples(
            connected_components(
                create_df(spark, "a string, b string", edges), materialize_temp
            )
        ):
            nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == sorted(
        map(sorted, (chain, star, pair))
    )


def test_connected_components_with_hub_node_and_salted_joins(spark, as_if_large):
    edges = [(0, n) for n in range(1, 60)] + [(n, n + 1) for n in range(100, 130)]
    with session_settings(spark, {REMAINDER_EDGES_CONF: "30"}), scratch_tables(
        spark
    ) as materialize_temp:
        components_df = connected_components(
            create_df(spark, "a long, b long", edges), materialize_temp
        )
        assert sorted(
            count for _, count in tuples(components_df.groupBy("component").count())
        ) == [31, 60]


@pytest.mark.parametrize("block_labels", [0, 3, 100])
def test_raking_recovers_known_factors(spark, block_labels):
    row_factors = {"x": 2, None: 3}
    column_factors = {"p": 1, "q": 5, None: 2}
    cells = [
        (row, column, sample, sample * row_factors[row] * column_factors[column])
        for row, samples in {"x": (10, 20, 30), None: (11, 19, 33)}.items()
        for column, sample in zip(column_factors, samples)
    ]
    cells_df = create_df(spark, "r string, c string, sample long, target long", cells)
    raked_cells = dicts(
        rake(
            cells_df,
            ["r", "c"],
            "target",
            "sample",
            tolerance=1e-6,
            block_labels=block_labels,
        )
    )
    assert len(raked_cells) == 6
    for cell in raked_cells:
        assert cell["weight"] == pytest.approx(
            row_factors[cell["r"]] * column_factors[cell["c"]], rel=1e-6
        )


@pytest.mark.parametrize(
    ("huge", "lone_cells", "block_labels"),
    [(10**6, 0, 0), (10**10, 0, 512), (10**10, 1000, 512)],
)
def test_raking_converges_when_dominant_cell_has_rare_labels(
    spark, as_if_large, huge, lone_cells, block_labels
):
    cells = [
        ("x", "p", huge, 2 * huge),
        ("y", "q", huge, 15 * huge),
        ("x", "q", 2, 20),
        ("y", "p", 1, 3),
    ]
    cells += [(f"z{i:04}", f"z{i}", 1, 1 + i % 7) for i in range(lone_cells)]
    cells_df = create_df(spark, "r string, c string, sample long, target long", cells)
    weights = [
        weight
        for *_, weight in tuples(
            rake(cells_df, ["r", "c"], "target", "sample", block_labels=block_labels)
        )
    ]
    assert weights == pytest.approx(
        [2, 10, 3, 15, *(1 + i % 7 for i in range(lone_cells))], rel=1e-5
    )


@pytest.mark.parametrize("block_labels", [2, 512])
def test_raking_matches_marginals_when_no_exact_cell_fit_exists(spark, block_labels):
    cells = [
        ("x", "p", 10**7, 3 * 10**7),
        ("y", "q", 10**7, 10**8),
        ("x", "q", 2, 50),
        ("y", "p", 3, 4),
    ]
    cells_df = create_df(spark, "r string, c string, sample long, target long", cells)
    raked_df = rake(cells_df, ["r", "c"], "target", "sample", block_labels=block_labels)
    xp, xq, yp, yq = (weight for *_, weight in tuples(raked_df))
    assert xp * yq == pytest.approx(xq * yp) and 2 * xq - 3 * yp == pytest.approx(
        50 - 4
    )
    assert 10**7 * xp + 2 * xq == pytest.approx(3 * 10**7 + 50, abs=1e-3)
