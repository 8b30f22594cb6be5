"""Feed profiling. Tasks pre-aggregate rows into sketches or label counts, so raw records are never shuffled."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    spark_partition_id,
    struct,
    unix_date,
    when,
    xxhash64,
)

from casemill.functions.aggregates import safe_divide
from casemill.functions.dates import day_of
from casemill.session import get_shuffle_partitions

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14

HEAVY_HITTER_SHARE = 0.005

DRIFT_FIELDS = ("complaint_type", "severity", "status", "channel")
DRIFT_BASELINE_DAYS = 28


def profile_string_columns(table_name: str, df: DataFrame) -> DataFrame:
    """Compute each string column's null, empty and approximate distinct counts and maximum length in one pass."""

    def profile_column(name: str) -> Column:
        # Hash the values first because the HLL sketch ignores empty strings.
        sketch = hll_sketch_agg(when(isnotnull(name), xxhash64(name)), _SKETCH_BITS)
        return struct(
            lit(name).alias("column_name"),
            count("*").alias("total_rows"),
            count_if(isnull(name)).alias("null_values"),
            count_if(col(name) == "").alias("empty_values"),
            F.max(length(name)).alias("max_length"),
            hll_sketch_estimate(sketch).alias("approx_distinct"),
        )

    profiles = array(
        *[profile_column(name) for name, dtype in df.dtypes if dtype == "string"]
    )
    return df.agg(profiles.alias("profiles")).select(
        lit(table_name).alias("table_name"), inline("profiles")
    )


def frequent_complainants(
    raw_complaints: DataFrame, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Return the heavy hitters: customers with at least ``min_share`` of the records that have a customer key.

    The first pass sketches the top ``2 / min_share`` customers in each group of partitions. A customer is
    omitted only where its share is below half of ``min_share``, so its remaining counts still rank it
    among the candidates. The second pass counts only those. Neither pass shuffles the full set of customer keys.
    """
    keys_df = raw_complaints.select("customer_uuid").where(isnotnull("customer_uuid"))
    k = math.ceil(2 / min_share)
    grouped_df = keys_df.withColumn(
        "tasks", spark_partition_id() % get_shuffle_partitions(keys_df.sparkSession)
    )
    sketch = expr(f"approx_top_k(customer_uuid, {k}, {8 * k})")
    top_k_df = (
        grouped_df.groupBy("tasks").agg(sketch.alias("top")).select(inline("top"))
    )
    ranked_df = (
        top_k_df.groupBy("item")
        .agg(F.sum("count").alias("records"))
        .orderBy(desc("records"))
    )
    candidates = [row["item"] for row in ranked_df.take(2 * k)]

    candidate_key = when(
        col("customer_uuid").isin(candidates), col("customer_uuid")
    ).alias("customer_uuid")
    counts_df = keys_df.groupBy(candidate_key).agg(count("*").alias("approx_records"))
    totals_df = counts_df.agg(
        collect_list(struct("*")).alias("counts"),
        F.sum("approx_records").alias("total_records"),
    )
    is_frequent = isnotnull("customer_uuid") & (
        col("approx_records") / col("total_records") >= min_share
    )
    return (
        totals_df.select(inline("counts"), "total_records")
        .where(is_frequent)
        .orderBy(desc("approx_records"))
    )


def label_drift(raw_complaints: DataFrame) -> DataFrame:
    """Compare each day's label distribution with the previous 28 days to detect changes in upstream exports.

    ``drift`` is the total variation distance: the fraction of the day's records that would need a different
    label to match the baseline distribution. It is null if the baseline is empty. ``new_labels`` counts the
    distinct values, including null, that are absent from the baseline.
    """

    def sum_over_baseline(count_col: str, *keys: str) -> Column:
        window = (
            Window.partitionBy(*keys)
            .orderBy(unix_date("extract_day"))
            .rangeBetween(-DRIFT_BASELINE_DAYS, -1)
        )
        return coalesce(F.sum(count_col).over(window), lit(0))

    labels_df = raw_complaints.unpivot(
        day_of("extracted_at").alias("extract_day"), DRIFT_FIELDS, "field", "label"
    )
    counts_df = labels_df.groupBy("extract_day", "field", "label").count()
    totals_df = counts_df.groupBy("extract_day", "field").agg(
        F.sum("count").alias("records")
    )
    comparison_df = counts_df.withColumn(
        "usual", sum_over_baseline("count", "field", "label")
    ).join(
        totals_df.withColumn("baseline_records", sum_over_baseline("records", "field")),
        ["extract_day", "field"],
    )
    delta = safe_divide(col("count"), col("records")) - safe_divide(
        col("usual"), col("baseline_records")
    )
    return comparison_df.groupBy(
        "extract_day", "field", "records", "baseline_records"
    ).agg(
        count_if(col("usual") == 0).alias("new_labels"),
        F.sum(when(delta < 0, 0).otherwise(delta)).alias("drift"),
    )
