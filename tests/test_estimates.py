"""Check that sketches stay within their error bounds and iterative algorithms satisfy their invariants."""

import bisect
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit

from casemill.quality import duckdb_sql as quality_sql
from casemill.quality.queries import approx_feed_profile
from casemill.reports import duckdb_sql as report_sql
from casemill.reports import queries as reports
from casemill.reports.volume import rolling_complainants
from casemill.transforms.queries import customer_identity_clusters
from tests.support import dicts, run_sql, read_table_rows, tuples


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_close_counts(result_df, exact, approx_col: str) -> None:
    """Assert that ``approx_col`` is within 5% or 2 of the exact count and all other columns match."""
    actual, expected = (
        {
            tuple(value for name, value in row.items() if name != approx_col): row[
                approx_col
            ]
            for row in rows
        }
        for rows in (dicts(result_df), exact.to_pylist())
    )
    assert actual == pytest.approx(expected, rel=0.05, abs=2)


def test_feed_profile(spark, data_dir):
    exact = run_sql(data_dir, quality_sql.EXACT_FEED_PROFILE)
    assert_close_counts(approx_feed_profile(spark, data_dir), exact, "approx_distinct")


def test_rolling_complainants(spark, data_dir):
    exact = run_sql(data_dir, report_sql.EXACT_ROLLING_COMPLAINANTS)
    assert_close_counts(
        reports.approx_rolling_complainants(spark, data_dir), exact, "approx_customers"
    )


def test_rolling_complainants_at_high_cardinality(spark):
    day = expr("TIMESTAMP_NTZ '2025-01-01' + make_dt_interval(id DIV 100000)").alias(
        "complaint_date"
    )
    customer_id = (col("id") % 150_000).alias("customer_id")
    complaints_df = spark.range(300_000).select(
        lit(1).alias("type_id"), customer_id, day
    )
    estimates = [row[-1] for row in tuples(rolling_complainants(complaints_df))]
    assert estimates == pytest.approx([100_000, 150_000, 150_000], rel=0.05)


def test_resolution_percentiles(spark, data_dir):
    exact = run_sql(data_dir, report_sql.SORTED_RESOLUTION_HOURS).to_pylist()
    hours_by_group = {
        (row["type_id"], row["severity_id"]): row["hours"] for row in exact
    }
    for row in dicts(reports.approx_resolution_percentiles(spark, data_dir)):
        hours = hours_by_group.pop((row["type_id"], row["severity_id"]))
        assert row["resolutions"] == len(hours)
        for name, quantile in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
            ranks = range(
                bisect.bisect_left(hours, row[name]) + 1,
                bisect.bisect_right(hours, row[name]) + 1,
            )
            assert (
                min(abs(rank - quantile * len(hours)) for rank in ranks)
                <= 0.01 * len(hours) + 1
            )
    assert not hours_by_group


def test_satisfaction_weights_match_marginals_and_are_log_linear(spark, data_dir):
    cells = dicts(reports.satisfaction_survey_weights(spark, data_dir))
    levels = {
        (dim, cell[dim])
        for cell in cells
        for dim in ("region", "age_group", "customer_type")
    }
    for dim, level in levels:
        margin_cells = [cell for cell in cells if cell[dim] == level]
        weighted_total = sum(cell["weight"] * cell["answers"] for cell in margin_cells)
        assert weighted_total == pytest.approx(
            sum(cell["finished"] for cell in margin_cells), rel=1e-9
        )
    if cells:
        design_matrix = np.array(
            [[cell[dim] == level for dim, level in levels] for cell in cells], float
        )
        log_weights = [math.log(cell["weight"]) for cell in cells]
        assert design_matrix @ np.linalg.lstsq(design_matrix, log_weights)[
            0
        ] == pytest.approx(log_weights, abs=1e-9)


def test_identity_clusters_match_bfs_connected_components(spark, data_dir):
    contacts = defaultdict(set)
    owners = defaultdict(set)
    for row in read_table_rows(data_dir, "raw_customers"):
        if (uuid := row["customer_uuid"]) is not None:
            email, digits = (row["email"] or "").strip().lower(), re.sub(
                "[^0-9]", "", row["phone"] or ""
            )
            contacts[uuid] |= {
                value
                for value, valid in ((email, "@" in email), (digits, len(digits) >= 7))
                if valid
            }
            for contact in contacts[uuid]:
                owners[contact].add(uuid)

    expected = []
    for uuid in contacts:
        cluster, frontier = set(), {uuid}
        while frontier:
            cluster |= frontier
            frontier = {
                other
                for node in frontier
                for contact in contacts[node]
                for other in owners[contact]
            } - cluster
        expected.append((uuid, min(cluster), len(cluster)))
    assert Counter(tuples(customer_identity_clusters(spark, data_dir))) == Counter(
        expected
    )
