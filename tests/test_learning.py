"""Check that models beat their baselines on the holdout set, never train on it and handle edge-case inputs."""

import math
import random
import statistics
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from operator import itemgetter

import numpy as np
import pytest
from pyspark.ml.clustering import LDA

from casemill.catalog import get_package_queries
from casemill.learning import labels, outcomes, queries, topics
from casemill.learning.dirichlet import fit_topics
from casemill.learning.features import with_hashed_features, words
from casemill.learning.forecast import forecast_volume
from casemill.learning.queries import HOLDOUT_START
from casemill.learning.segments import cluster
from tests.support import dicts, create_df, read_table_rows, tuples, write_tables

WAREHOUSE = ("stored_customers", "stored_complaints", "stored_resolutions")

# Maps each supervised query to its prediction column.
PREDICTION_COLUMNS = {
    "learn_complaint_type": "predicted_type_id",
    "learn_severity": "predicted_severity_id",
    "learn_resolution_hours": "predicted_hours",
    "learn_low_satisfaction": "risk",
}


def is_held_out(complaint: dict) -> bool:
    return complaint["complaint_date"] >= HOLDOUT_START


def invented_word(number: int) -> str:
    return "zq" + "".join("bcdfghjklm"[int(digit)] for digit in str(number))


def collect_predictions(spark, query_name: str, data_dir: str) -> dict:
    result_df = get_package_queries("learning")[query_name](spark, data_dir)
    return dict(tuples(result_df, result_df.columns[0], PREDICTION_COLUMNS[query_name]))


@pytest.mark.parametrize(
    ("query", "label", "accuracy"),
    [
        (queries.learn_complaint_type, "type_id", 0.7),
        (queries.learn_severity, "severity_id", 0.6),
    ],
)
def test_predicts_labels_for_exactly_the_holdout_rows(
    spark, sample_dir, query, label, accuracy
):
    rows = dicts(query(spark, sample_dir))
    holdout = filter(is_held_out, read_table_rows(sample_dir, "stored_complaints"))
    get_id_and_label = itemgetter("complaint_id", label)
    assert sorted(map(get_id_and_label, rows)) == sorted(map(get_id_and_label, holdout))
    assert (
        statistics.mean(row[label] == row[f"predicted_{label}"] for row in rows)
        >= accuracy
    )
    assert all(0 < row.get("confidence", 1) <= 1 for row in rows)


def test_predicted_hours_beat_median_baseline(spark, sample_dir):
    train = [
        row["resolution_time_hours"]
        for row in read_table_rows(sample_dir, "stored_complaints")
        if not is_held_out(row)
    ]
    median = float(statistics.median(hours for hours in train if hours is not None))
    pairs = tuples(
        queries.learn_resolution_hours(spark, sample_dir).dropna().drop("complaint_id")
    )
    assert sum(abs(float(y) - y_pred) for y, y_pred in pairs) <= 0.85 * sum(
        abs(float(y) - median) for y, _ in pairs
    )


def test_dissatisfied_customers_get_higher_risk_scores(spark, sample_dir):
    rows = dicts(queries.learn_low_satisfaction(spark, sample_dir))
    positives, negatives = (
        np.array([row["risk"] for row in rows if row["is_low"] is flag])
        for flag in (True, False)
    )
    assert (positives[:, None] > negatives).mean() >= 0.65
    assert all(0 <= row["risk"] <= 1 for row in rows) and any(
        row["is_low"] is None for row in rows
    )


@pytest.mark.parametrize("name", PREDICTION_COLUMNS)
def test_holdout_labels_do_not_leak_and_edge_cases_are_scored(
    spark, awkward_dir, tmp_path, name
):
    tables = {table: read_table_rows(awkward_dir, table) for table in WAREHOUSE}
    holdout = {
        row["complaint_id"]: row
        for row in filter(is_held_out, tables["stored_complaints"])
    }
    label = {"learn_complaint_type": "type_id", "learn_severity": "severity_id"}.get(
        name
    )
    for row in holdout.values():
        row.update({label: 1234} if label else {"resolution_time_hours": None})
    for row in tables["stored_resolutions"]:
        if row["complaint_id"] in holdout:
            row["customer_satisfaction_score"] = 1

    original = collect_predictions(spark, name, awkward_dir)
    assert original and all(
        math.isfinite(value) and value >= 0 for value in original.values()
    )
    assert collect_predictions(
        spark, name, write_tables(tmp_path, **tables)
    ) == pytest.approx(original, abs=1e-6)


@pytest.mark.parametrize("name", PREDICTION_COLUMNS)
@pytest.mark.parametrize("training_rows", [0, 1])
def test_predictions_are_null_only_without_training_rows(
    spark, awkward_dir, tmp_path, name, training_rows
):
    tables = {table: read_table_rows(awkward_dir, table) for table in WAREHOUSE}
    complaints = tables["stored_complaints"] = list(
        filter(is_held_out, tables["stored_complaints"])
    )
    if training_rows:
        overrides = {
            "complaint_id": 9999,
            "complaint_date": datetime(2025, 1, 1),
            "resolution_time_hours": 3,
        }
        complaints.append(complaints[0] | overrides | {"complaint_text": ""})
        resolution = {
            "resolution_id": -1,
            "complaint_id": 9999,
            "resolution_status": "Closed",
        }
        tables["stored_resolutions"].append(
            resolution | {"customer_satisfaction_score": 5}
        )
    predictions = collect_predictions(
        spark, name, write_tables(tmp_path, **tables)
    ).values()
    assert predictions and all(
        math.isfinite(value) if training_rows else value is None
        for value in predictions
    )


@pytest.mark.parametrize("name", get_package_queries("learning"))
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert dicts(get_package_queries("learning")[name](spark, empty_dir)) == []


def test_forecast_beats_seasonal_naive_baseline(spark, sample_dir):
    counts = Counter(
        (r["type_id"], r["complaint_date"].date())
        for r in read_table_rows(sample_dir, "stored_complaints")
    )
    rows = tuples(queries.forecast_daily_volume(spark, sample_dir))
    assert len(rows) == 7 * 28 and all(
        actual == counts[type_id, day] for type_id, day, actual, _ in rows
    )

    def seasonal_naive(type_id: int, day: date) -> int:
        return counts[
            type_id, date(2025, 5, 27) + timedelta((day - date(2025, 6, 3)).days % 7)
        ]

    assert sum(abs(row[2] - row[3]) for row in rows) < sum(
        abs(row[2] - seasonal_naive(*row[:2])) for row in rows
    )


def test_forecast_learns_weekly_seasonality_and_ignores_outliers_and_future_rows(spark):
    start = datetime(2025, 6, 3)
    history = [start - timedelta(lag) for lag in range(1, 85)]
    rows = [(1, day) for day in history for _ in range(4 if day.weekday() >= 5 else 20)]
    rows += (
        [(1, history[5])] * 150
        + [(1, start)] * 500
        + [(2, start), (3, datetime(1970, 1, 1)), (4, history[0])]
    )
    result = tuples(
        forecast_volume(
            create_df(spark, "type_id long, complaint_date timestamp_ntz", rows),
            start.date(),
        )
    )
    assert Counter(row[0] for row in result) == {1: 28, 3: 28, 4: 28}
    for type_id, day, _, forecast in result:
        expected = {1: 4 if day.weekday() >= 5 else 20, 3: 0}.get(type_id, forecast)
        assert forecast >= 0 and forecast == pytest.approx(expected, rel=0.25)


def test_forecast_uses_history_older_than_one_year(spark):
    start = datetime(2025, 6, 3)
    days = [start - timedelta(lag) for lag in range(1, 729)]
    rows = [
        (1, day)
        for day in days
        for _ in range(10 if day.weekday() == 0 and (start - day).days > 364 else 2)
    ]
    result = tuples(
        forecast_volume(
            create_df(spark, "type_id long, complaint_date timestamp_ntz", rows),
            start.date(),
            7,
        )
    )
    by_weekday = {day.weekday(): forecast for _, day, _, forecast in result}
    assert by_weekday[0] > 1.5 * by_weekday[1]


def test_classifier_handles_high_cardinality_labels(spark):
    train_df = create_df(
        spark,
        "type_id long, complaint_text string",
        [(n, invented_word(n)) for n in range(120)],
    )
    predictions_df = labels.predict_label(
        train_df, train_df.where("type_id >= 100"), "type_id"
    )
    assert tuples(predictions_df, "type_id", "predicted_type_id") == [
        (n, n) for n in range(100, 120)
    ]


def test_regressor_learns_rare_category_in_high_cardinality_feature(spark):
    rows = [(1, 1, 1, f"desk {n % 600}", 5) for n in range(2400)] + [
        (1, 1, 1, "rare desk", 200)
    ] * 3
    ddl = "type_id long, severity_id long, priority int, channel string, resolution_time_hours int"
    train_df = create_df(spark, ddl, rows)
    hours = dict(
        tuples(outcomes.predict_hours(train_df, train_df), "channel", "predicted_hours")
    )
    assert [hours["desk 0"], hours["rare desk"]] == pytest.approx([5, 200], rel=0.1)


def test_customer_clusters_have_low_within_cluster_variance(spark, sample_dir):
    rows = dicts(queries.cluster_customers(spark, sample_dir))
    complaints_by_customer = defaultdict(list)
    for complaint in read_table_rows(sample_dir, "stored_complaints"):
        complaints_by_customer[complaint["customer_id"]].append(complaint)
    assert len(rows) == len(complaints_by_customer)
    for row in rows:
        complaints = complaints_by_customer[row["customer_id"]]
        assert row["complaints"] == len(complaints)
        assert row["high_priority_share"] == pytest.approx(
            statistics.mean(c["severity_id"] <= 2 for c in complaints)
        )
        assert row["days_since_last"] == min(
            (date(2025, 7, 1) - c["complaint_date"].date()).days for c in complaints
        )

    points = np.array(
        [
            [math.log(r["complaints"]), r["high_priority_share"], r["days_since_last"]]
            for r in rows
        ]
    )
    points = (points - points.mean(0)) / points.std(0)
    labels = np.array([row["cluster"] for row in rows])
    assert set(labels) == set(range(5))
    distances = (
        (points[:, None] - [points[labels == label].mean(0) for label in range(5)]) ** 2
    ).sum(2)
    assert (distances.argmin(1) == labels).mean() >= 0.95
    assert distances[np.arange(len(rows)), labels].sum() <= 0.4 * (points**2).sum()


def test_identical_customers_share_a_cluster(spark):
    ddl = "customer_id long, complaints long, high_priority_share double, days_since_last int"
    assert (
        tuples(
            cluster(create_df(spark, ddl, [(n, 3, 1 / 3, 9) for n in range(7)])),
            "cluster",
        )
        == [(0,)] * 7
    )


def test_recovers_synthetic_topics_across_complaint_types(spark):
    # Each synthetic text mixes type-specific words with words from a theme that is independent of the type.
    themes = list(
        map(
            str.split,
            [
                "mould damp smell cellar",
                "wheelchair ramp stairs lift",
                "spam texts night phone",
            ],
        )
    )
    type_words = ["invoice fee", "parcel courier", "password login"]
    rng = random.Random(1)
    texts = [
        " ".join(["The", type_words[n % 3], *rng.sample(themes[n // 300], 3)])
        for n in range(900)
    ]
    rows = [
        (n, n % 3, datetime(2025, 1 + n % 2, 5), text) for n, text in enumerate(texts)
    ]
    rows.append((900, 0, datetime(2025, 1, 5), ""))
    ddl = "complaint_id long, type_id long, complaint_date timestamp_ntz, complaint_text string"
    topic_rows = dicts(topics.monthly_topics(create_df(spark, ddl, rows), topics=6))

    assert [row["complaints"] for row in topic_rows if row["topic"] is None] == [1]
    volumes = Counter()
    for row in filter(lambda row: row["topic"] is not None, topic_rows):
        top_words = row["top_words"].split(", ")
        assert set(top_words) <= {word for theme in themes for word in theme}
        (theme,) = [
            i for i, theme in enumerate(themes) if set(top_words[:3]) <= set(theme)
        ]
        volumes[theme] += row["complaints"]
    assert volumes == {0: 300, 1: 300, 2: 300}


def test_recovers_rare_word_topic_in_large_vocabulary(spark):
    # Synthetic texts: eight topics with 650 common words each, and one with four rare words.
    common_texts = [
        " ".join(map(invented_word, range(650 * topic, 650 * topic + 650)))
        for topic in range(8)
    ]
    texts = [text for text in common_texts for _ in range(30)] + [
        "mould damp smell cellar"
    ] * 24
    ddl = "complaint_id long, type_id long, complaint_date timestamp_ntz, complaint_text string"
    df = topics.monthly_topics(
        create_df(
            spark,
            ddl,
            [(n, n % 3, datetime(2025, 1, 5), t) for n, t in enumerate(texts)],
        )
    )
    assert ("cellar, damp, mould, smell", 24) in tuples(df, "top_words", "complaints")


def test_batched_lda_topic_assignments_match_spark_ml(spark):
    # Synthetic texts sampled from three overlapping vocabulary ranges.
    rng = random.Random(2)
    word_ids = [
        rng.sample(range(n % 3 * 8, n % 3 * 8 + 10), 1 + n % 9) for n in range(150)
    ]
    texts_df = create_df(
        spark, "text string", [(" ".join(map(invented_word, ids)),) for ids in word_ids]
    )
    features_df = with_hashed_features(texts_df.coalesce(2), words("text"), 64)
    lda = LDA(
        k=5,
        seed=7,
        maxIter=3,
        subsamplingRate=1.0,
        learningOffset=1e-3,
        topicConcentration=1e-3,
    )
    topic = fit_topics(features_df, 64, topics=5, passes=3, seed=7).strongest_topic(
        "features"
    )
    rows = (
        lda.fit(features_df).transform(features_df).withColumn("topic", topic).collect()
    )
    assert [row["topic"] for row in rows] == [
        row["topicDistribution"].toArray().argmax() for row in rows
    ]


def test_topic_counts_sum_to_monthly_complaint_totals(spark, awkward_dir):
    volumes = Counter()
    for row in dicts(queries.discover_complaint_topics(spark, awkward_dir)):
        volumes[row["month"]] += row["complaints"]
    complaints = read_table_rows(awkward_dir, "stored_complaints")
    assert volumes == Counter(
        row["complaint_date"].date().replace(day=1) for row in complaints
    )
