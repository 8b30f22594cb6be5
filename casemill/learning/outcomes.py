"""Predict case outcomes: resolution time and customer dissatisfaction."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    exp,
    expm1,
    greatest,
    isnotnull,
    least,
    lit,
    log1p,
    unwrap_udt,
)

from casemill.functions.dates import hours_between
from casemill.learning.features import traits, with_hashed_features
from casemill.operators.rows import literal_array
from casemill.reports.star import finished_resolutions, join_complaints, with_customer
from casemill.sources.tables import Warehouse
from casemill.transforms.cloud import with_sentiment

INTAKE_FEATURES = ("type_id", "severity_id", "priority", "channel")
CASE_FEATURES = (
    *INTAKE_FEATURES,
    "sentiment",
    "resolution_status",
    "region",
    "age_group",
    "customer_type",
)
LOW_SCORE = 2

_MAX_HOURS = 1e8
_NUM_FEATURES = 2**14


def _sum_feature_weights(weights: list[float]) -> Column:
    """Sum the weights of the active features in each row's hashed ``traits`` vector.

    ``model.transform`` would ship the training summary, and with it the session, to the executors;
    Spark 4.1 cannot serialise a session that has observed a query.
    """
    weights_array = literal_array(weights, "double")
    return aggregate(
        unwrap_udt("traits")["indices"],
        lit(0.0),
        lambda acc, index: acc + weights_array[index],
    )


def predict_hours(train_df: DataFrame, complaints_df: DataFrame) -> DataFrame:
    """Add ``predicted_hours`` to ``complaints_df`` using intake features; null without training rows.

    Resolution times are long-tailed and feature effects are multiplicative, so a linear model is fitted
    to log hours. This predicts the median, which minimises absolute error.
    """
    labelled_df = train_df.where(isnotnull("resolution_time_hours"))
    if labelled_df.isEmpty():
        return complaints_df.withColumn("predicted_hours", lit(None).cast("double"))

    log_hours = log1p(greatest(col("resolution_time_hours").cast("double"), lit(0.0)))
    examples_df = with_hashed_features(
        labelled_df, traits(INTAKE_FEATURES), _NUM_FEATURES
    ).select("features", log_hours.alias("label"))
    model = LinearRegression(solver="l-bfgs", regParam=1e-3, tol=1e-5).fit(examples_df)

    predicted_log_hours = model.intercept + _sum_feature_weights(
        model.coefficients.toArray().tolist()
    )
    hours = least(greatest(expm1(predicted_log_hours), lit(0.0)), lit(_MAX_HOURS))
    features_df = with_hashed_features(
        complaints_df, traits(INTAKE_FEATURES), _NUM_FEATURES, "traits"
    )
    return features_df.select(*complaints_df.columns, hours.alias("predicted_hours"))


def get_finished_cases(warehouse: Warehouse) -> DataFrame:
    """Return finished resolutions with categorical and duration features, and ``is_low`` (null without a score)."""
    complaints_df = with_sentiment(warehouse.complaints).select(
        "complaint_id", "customer_id", "complaint_date", "sentiment", *INTAKE_FEATURES
    )
    enriched_df = with_customer(
        complaints_df, warehouse, "region", "age_group", "customer_type", how="left"
    )
    elapsed_hours = hours_between(col("complaint_date"), col("resolution_date"))
    hours = coalesce(col("resolution_time_hours").cast("double"), elapsed_hours)
    return join_complaints(finished_resolutions(warehouse), enriched_df).select(
        "resolution_id",
        "complaint_date",
        (col("customer_satisfaction_score") <= LOW_SCORE).alias("is_low"),
        *CASE_FEATURES,
        log1p(greatest(hours, lit(0.0))).alias("log_hours"),
        hours.isNull().alias("is_untimed"),
    )


def _with_feature_vector(cases_df: DataFrame) -> DataFrame:
    return with_hashed_features(
        cases_df, traits(CASE_FEATURES), _NUM_FEATURES, "traits"
    )


def predict_dissatisfaction(train_df: DataFrame, cases_df: DataFrame) -> DataFrame:
    """Add ``risk``, the logistic regression probability of a low score, to :func:`get_finished_cases` rows."""
    labelled_df = train_df.where(isnotnull("is_low")).withColumn(
        "label", col("is_low").cast("double")
    )
    if labelled_df.isEmpty():
        return cases_df.withColumn("risk", lit(None).cast("double"))

    assembler = VectorAssembler(
        inputCols=["traits", "log_hours", "is_untimed"], outputCol="features"
    )
    regression = LogisticRegression(
        family="binomial", regParam=0.01, maxIter=25, tol=1e-4
    )
    model = regression.fit(assembler.transform(_with_feature_vector(labelled_df)))
    *categorical_weights, log_hours_weight, untimed_weight = (
        model.coefficients.toArray().tolist()
    )
    duration_term = log_hours_weight * col("log_hours") + untimed_weight * col(
        "is_untimed"
    ).cast("int")
    log_odds = (
        model.intercept + duration_term + _sum_feature_weights(categorical_weights)
    )
    return _with_feature_vector(cases_df).select(
        *cases_df.columns, (1 / (1 + exp(-log_odds))).alias("risk")
    )
