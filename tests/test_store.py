"""Test the store's atomic commits and partitioning, and the shared directory for intermediate tables."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when

from casemill.session import (
    materialize,
    scratch_tables,
    get_shared_dir,
    run_concurrently,
)
from casemill.sources.store import Store
from tests.support import create_df, tuples


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_df(spark, "row_id long, v string", pairs)


@pytest.fixture
def store(spark, tmp_path, rows):
    return Store.create(
        spark,
        str(tmp_path / "my data/data/store"),
        things=rows((1, "a"), (None, "n")).coalesce(1),
    )


def read_committed_rows(store: Store, table: str = "things") -> list[tuple]:
    return tuples(Store(store.spark, store.root).read(table))


def test_changes_are_visible_only_after_publish(store, rows):
    snapshot_df = store.read("things")
    assert store.append("things", rows((2, "b"))).count == 1
    store.append("others", rows((9, "z")))
    assert read_committed_rows(store) == [
        (None, "n"),
        (1, "a"),
    ] and "others" not in Store(store.spark, store.root)

    store.publish()
    assert read_committed_rows(store) == [
        (None, "n"),
        (1, "a"),
        (2, "b"),
    ] and read_committed_rows(store, "others") == [(9, "z")]
    assert tuples(snapshot_df) == [(None, "n"), (1, "a")]


def test_partial_write_failure_leaves_table_unchanged(spark, store):
    failing_expr = when(col("row_id") == 99, raise_error(lit("lost"))).otherwise("x")
    with pytest.raises(PySparkException):
        store.replace(
            "things",
            spark.range(0, 100, 1, 4).toDF("row_id").withColumn("v", failing_expr),
        )
    store.publish()
    assert read_committed_rows(store) == [(None, "n"), (1, "a")]


def test_second_writer_fails_on_commit_conflict(spark, store):
    Store(spark, store.root).publish()
    with pytest.raises(FileExistsError):
        store.publish()
    with pytest.raises(FileExistsError):
        Store.create(spark, store.root)


def test_store_opens_latest_version(spark, store):
    for version in range(2, 24):
        store.publish(number=version)
        assert Store(spark, store.root).note == {"number": version}


def test_highest_id_covers_all_tables_and_replaced_rows(spark, store, rows):
    store.append("pointers", rows((50, "dangling")))
    store.replace("pointers", rows((3, "c")))
    store.publish()
    assert Store(spark, store.root).highest_id("row_id") == 50


def test_partitions_are_read_and_replaced_independently(spark, store, rows, tmp_path):
    store.declare("ranges", rows().schema, partition_by="row_id div 10")
    store.append("ranges", rows((1, "a"), (12, "b"), (25, "c"), (None, "n")))
    store.append("ranges", rows((13, "d")))
    unchanged_files = set(store.read("ranges", [0, None]).inputFiles())
    assert sorted(store.partitions_of("ranges", rows((19, "x"), (None, "x")))) == [
        "1",
        "None",
    ]
    assert tuples(store.read("ranges", [1])) == [(12, "b"), (13, "d")]

    store.replace("ranges", rows((14, "e")), partitions=[1, 2])
    store.publish()
    assert read_committed_rows(store, "ranges") == [(None, "n"), (1, "a"), (14, "e")]
    assert unchanged_files < set(store.read("ranges").inputFiles())
    with pytest.raises(ValueError, match="no partitions"):
        store.replace("things", rows(), partitions=[1])

    successor = Store(spark, store.root).successor(str(tmp_path / "next"))
    successor.replace("ranges", store.read("ranges"))
    assert (
        tuples(successor.read("ranges", [1])) == [(14, "e")]
        and successor.highest_id("row_id") == 25
    )


def test_append_split_routes_rows_and_returns_counts(store, rows):
    mixed_df = rows((1, "odd"), (2, "even"), (3, "odd"))
    counts = store.append_split(
        mixed_df,
        col("v"),
        dict.fromkeys(["odd", "even", "neither"], mixed_df.drop("v").schema),
    )
    assert counts == {"odd": 2, "even": 1, "neither": 0}
    assert [tuples(store.read(table)) for table in counts] == [[(1,), (3,)], [(2,)], []]


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    file, *_ = materialize(spark.range(3), "numbers").inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_scratch_cleanup_removes_only_scratch_tables(spark):
    materialized_df = materialize(spark.range(3), "numbers")
    paths_before = set(Path(get_shared_dir(spark)).iterdir())
    with scratch_tables(spark) as materialize_temp:
        assert materialize_temp(materialized_df).count() == 3
    assert (
        set(Path(get_shared_dir(spark)).iterdir()) == paths_before
        and materialized_df.count() == 3
    )


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(5).count) == [3, 5]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
