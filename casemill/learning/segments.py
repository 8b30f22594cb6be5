"""Behavioural customer segmentation by complaint frequency, severity and recency."""

from datetime import date
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, datediff, lit, log, stddev_pop

from casemill.functions.complaints import is_high_priority
from casemill.reports.star import with_severity
from casemill.session import materialize, scratch_tables, run_concurrently
from casemill.sources.tables import Warehouse

BEHAVIOUR_FEATURES = ("complaints", "high_priority_share", "days_since_last")

# k-means converges to a local optimum, so run several initialisations and keep the lowest-cost model.
_NUM_INITS = 3


def build_behaviour_features(warehouse: Warehouse, as_of: date) -> DataFrame:
    """Compute frequency, severity and recency features for each customer with a complaint."""
    return (
        with_severity(warehouse.complaints, warehouse, "left")
        .groupBy("customer_id")
        .agg(
            count("*").alias("complaints"),
            avg(is_high_priority(col("severity_name")).cast("int")).alias(
                "high_priority_share"
            ),
            datediff(lit(as_of), F.max("complaint_date").cast("date")).alias(
                "days_since_last"
            ),
        )
    )


def _standardized_feature_vector(customers_df: DataFrame) -> Column:
    features = [log("complaints"), col("high_priority_share"), col("days_since_last")]
    stats = customers_df.agg(
        *[array(avg(feature), stddev_pop(feature)) for feature in features]
    ).first()
    scaled = [
        (feature - mean) / std if std > 1e-12 else lit(0.0)
        for feature, (mean, std) in zip(features, stats)
    ]
    return array_to_vector(array(*scaled))


def cluster(customers_df: DataFrame, num_clusters: int = 5) -> DataFrame:
    """Add a k-means ``cluster`` column to :func:`build_behaviour_features` rows.

    Most customers share a feature vector with many others, so the model is fitted to the distinct vectors
    weighted by customer count. This has the same optimum with far fewer rows.
    """
    with scratch_tables(customers_df.sparkSession) as save:
        customers_df = save(customers_df)
        weighted_points_df = save(customers_df.groupBy(*BEHAVIOUR_FEATURES).count())
        return materialize(
            _assign_clusters(customers_df, weighted_points_df, num_clusters), "segments"
        )


def _assign_clusters(
    customers_df: DataFrame, weighted_points_df: DataFrame, num_clusters: int
) -> DataFrame:
    if len(weighted_points_df.take(2)) < 2:
        return customers_df.withColumn("cluster", lit(0))

    feature_vector = _standardized_feature_vector(customers_df)
    train_df = weighted_points_df.withColumn("features", feature_vector)
    estimators = [
        KMeans(k=num_clusters, seed=seed, weightCol="count", maxIter=50, tol=0.01)
        for seed in range(_NUM_INITS)
    ]
    models = run_concurrently(
        customers_df.sparkSession,
        *[partial(estimator.fit, train_df) for estimator in estimators]
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    predictions_df = best_model.transform(
        customers_df.withColumn("features", feature_vector)
    )
    return predictions_df.select(
        *customers_df.columns, col("prediction").alias("cluster")
    )
