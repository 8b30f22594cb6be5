"""Named queries that train on historical warehouse data and score a later holdout period to avoid leakage."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from casemill.learning import forecast, labels, outcomes, segments, topics
from casemill.learning.features import split_by_date
from casemill.operators.skew import spread
from casemill.session import materialize, scratch_tables
from casemill.sources.tables import Warehouse
from casemill.vocabulary import AS_OF

# Complaints on or after this date (the last quarter) are held out of training.
HOLDOUT_START = datetime(2025, 4, 1)
FORECAST_DAYS = 28


def _load_train_test_split(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return split_by_date(
        spread(Warehouse.from_folder(spark, data_dir).complaints), HOLDOUT_START
    )


def learn_complaint_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the type of each holdout complaint from its text alone."""
    predictions_df = labels.predict_label(
        *_load_train_test_split(spark, data_dir), "type_id"
    )
    return predictions_df.select("complaint_id", "type_id", "predicted_type_id")


def learn_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the staff-assigned severity of each holdout complaint."""
    predictions_df = labels.predict_label(
        *_load_train_test_split(spark, data_dir), "severity_id", ["type_id", "channel"]
    )
    return predictions_df.select(
        "complaint_id", "severity_id", "predicted_severity_id", "confidence"
    )


def learn_resolution_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the resolution time of each holdout complaint from its intake features."""
    predictions_df = outcomes.predict_hours(*_load_train_test_split(spark, data_dir))
    return predictions_df.select(
        "complaint_id", "resolution_time_hours", "predicted_hours"
    )


def learn_low_satisfaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the risk of customer dissatisfaction for each finished holdout case."""
    with scratch_tables(spark) as save:
        cases_df = save(
            outcomes.get_finished_cases(Warehouse.from_folder(spark, data_dir))
        )
        predictions_df = outcomes.predict_dissatisfaction(
            *split_by_date(cases_df, HOLDOUT_START)
        )
        return materialize(
            predictions_df.select("resolution_id", "is_low", "risk"), "risks"
        )


def forecast_daily_volume(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Backtest the last four weeks, returning forecast and actual daily volume per type."""
    start_date = as_of.date() - timedelta(days=FORECAST_DAYS)
    return forecast.forecast_volume(
        Warehouse.from_folder(spark, data_dir).complaints, start_date, FORECAST_DAYS
    )


def cluster_customers(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Assign each customer with a complaint to one of five behavioural segments."""
    return segments.cluster(
        segments.build_behaviour_features(
            Warehouse.from_folder(spark, data_dir), as_of.date()
        )
    )


def discover_complaint_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return topics not captured by the fixed complaint types, with their top words and monthly volume."""
    return topics.monthly_topics(Warehouse.from_folder(spark, data_dir).complaints)
