"""Named report queries. For warehouse reports, ``data_dir`` may also be a store written by a load."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from casemill.reports import cloud, customers, feed, handling, local, statistics, volume
from casemill.sources.tables import Feed, Warehouse, read_repartitioned
from casemill.vocabulary import AS_OF


def _local_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    return local.analytics_view(Warehouse.from_folder(spark, data_dir))


def _publish_view(df: DataFrame, name: str) -> DataFrame:
    df.createOrReplaceTempView(name)
    return df


def local_analytics_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the local detail view and register it as the temp view ``local_analytics_view``."""
    return _publish_view(_local_detail(spark, data_dir), "local_analytics_view")


def local_summary_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the local daily summary and register it as the temp view ``local_summary_view``."""
    return _publish_view(
        local.summary_view(_local_detail(spark, data_dir)), "local_summary_view"
    )


def resolved_by_severity_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return resolved volume and mean resolution time by region and severity."""
    return local.resolved_by_severity_region(_local_detail(spark, data_dir))


def top_types_by_customer_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent pairs of customer type and complaint type."""
    return local.top_types_by_customer_type(_local_detail(spark, data_dir))


def local_daily_trend(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Return unweighted and weighted daily metrics for the last 30 days of the local summary."""
    return local.daily_trend(Warehouse.from_folder(spark, data_dir), as_of)


def open_high_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Critical and High complaints with an open resolution row, oldest first."""
    return local.open_high_priority(_local_detail(spark, data_dir))


def cloud_analytics_view(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the cloud detail view and register temp views ``cloud_analytics_view`` and ``cloud_analytics_preview``."""
    detail = cloud.analytics_view(Warehouse.from_folder(spark, data_dir), as_of).drop(
        "customer_id"
    )
    _publish_view(cloud.preview(detail), "cloud_analytics_preview")
    return _publish_view(detail, "cloud_analytics_view")


def cloud_summary_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cloud daily summary and register it as the temp view ``cloud_summary_view``."""
    return _publish_view(
        cloud.summary_view(Warehouse.from_folder(spark, data_dir)), "cloud_summary_view"
    )


def cloud_daily_trend(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Return daily volume, urgent cases and resolutions for the last 30 days."""
    return cloud.daily_trend(Warehouse.from_folder(spark, data_dir), as_of)


def resolved_types_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank complaint types by resolved volume, with mean resolution time."""
    return cloud.resolved_types_by_volume(Warehouse.from_folder(spark, data_dir))


def satisfaction_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean customer satisfaction per region."""
    return cloud.satisfaction_by_region(Warehouse.from_folder(spark, data_dir))


def severity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored complaints per severity."""
    return cloud.severity_counts(Warehouse.from_folder(spark, data_dir))


def store_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return warehouse row counts, distinct label counts, date range, and mean resolution time and satisfaction."""
    return statistics.store_statistics(Warehouse.from_folder(spark, data_dir))


def store_freshness_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return freshness and volume metrics for the warehouse."""
    return statistics.freshness_and_volume(Warehouse.from_folder(spark, data_dir))


def severity_reclassification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the source severity of complaints with the severity assigned by the keyword rules."""
    return feed.severity_reclassification(
        read_repartitioned(spark, data_dir, "raw_complaints")
    )


def segment_channel_sentiment(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Aggregate sentiment and urgency by customer segment and channel, directly from the raw feed."""
    return feed.segment_channel_sentiment(
        Feed.from_folder(spark, data_dir).spread(), as_of
    )


def customer_complaint_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per customer summarizing complaint history and satisfaction."""
    return customers.complaint_profiles(Warehouse.from_folder(spark, data_dir))


def repeat_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each complaint to the customer's previous one of the same type and count recent repeats."""
    return customers.repeat_complaints(
        Warehouse.from_folder(spark, data_dir).complaints
    )


def demographic_complaint_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complaint rates per demographic group, normalized by group size."""
    return customers.demographic_rates(Warehouse.from_folder(spark, data_dir))


def signup_cohort_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each monthly signup cohort that complains in each subsequent month."""
    return customers.signup_cohorts(Warehouse.from_folder(spark, data_dir))


def satisfaction_survey_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute survey weights that make satisfaction responses representative of all finished cases."""
    return customers.satisfaction_weights(Warehouse.from_folder(spark, data_dir))


def urgent_work_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most urgent unfinished complaints per region."""
    return handling.urgent_work_queue(Warehouse.from_folder(spark, data_dir))


def daily_open_backlog(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Return daily opened, finished and backlog counts per severity for the past year."""
    today = as_of.date()
    return handling.open_backlog(
        Warehouse.from_folder(spark, data_dir), today - timedelta(days=365), today
    )


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize transitions between resolution statuses and their durations."""
    return handling.status_transitions(
        Warehouse.from_folder(spark, data_dir).resolutions
    )


def resolver_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score resolvers on volume, speed, satisfaction and reopened complaints."""
    return handling.resolver_scorecard(
        Warehouse.from_folder(spark, data_dir).resolutions
    )


def approx_resolution_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate percentiles of resolution hours per complaint type and severity."""
    return handling.resolution_percentiles(Warehouse.from_folder(spark, data_dir))


def complaint_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate complaints by month, region, category and severity, with all subtotals."""
    return volume.complaint_cube(Warehouse.from_folder(spark, data_dir))


def weekday_hour_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complaint volume by channel, weekday and hour."""
    return volume.weekday_hour_load(Warehouse.from_folder(spark, data_dir))


def daily_volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a complaint type's volume spiked above its rolling baseline."""
    return volume.volume_spikes(Warehouse.from_folder(spark, data_dir).complaints)


def approx_rolling_complainants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct customer counts per complaint type over a rolling 30-day window."""
    return volume.rolling_complainants(
        Warehouse.from_folder(spark, data_dir).complaints
    )


def resolution_waiting_curve(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the share of complaints still unresolved after each day, by severity, treating open cases as censored."""
    return handling.waiting_curve(Warehouse.from_folder(spark, data_dir), as_of)
