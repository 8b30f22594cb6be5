"""Data quality metrics for transformed data.

A report is a set of row counts, each labelled ``metric`` or ``metric:column``. Jobs collect them
during the write; :func:`compute_metrics` computes them separately. Both need only a single pass.
"""

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit, split_part, when, xxhash64

from casemill import vocabulary as V
from casemill.functions.aggregates import total
from casemill.functions.dates import timestamp_ntz_lit
from casemill.operators.rows import join_null_safe
from casemill.operators.skew import broadcast_lookup

ALL_COLUMNS = "*"
MAX_ORPHAN_EXAMPLES = 10

Counts = dict[str, Column]


def compute_metrics(
    table_name: str,
    rows: DataFrame,
    counts: Counts,
    **unique_keys: Sequence[Column | str],
) -> DataFrame:
    """Evaluate ``counts`` and return them as rows of ``table_name, metric, column_name, value``.

    Pass at most one ``label=columns`` argument to also count duplicates on ``columns``, excluding first occurrences.
    """
    aggregates = [count.alias(label) for label, count in counts.items()]
    if unique_keys:
        ((label, identity),) = unique_keys.items()
        rows = rows.groupBy(*identity).agg((F.count("*") - 1).alias(label), *aggregates)
        aggregates = [total(name).alias(name) for name in (*counts, label)]
    metric, column = (split_part("label", lit(":"), lit(part)) for part in (1, 2))
    return (
        rows.agg(*aggregates)
        .unpivot([], None, "label", "value")
        .select(
            lit(table_name).alias("table_name"),
            metric.alias("metric"),
            when(column == "", ALL_COLUMNS).otherwise(column).alias("column_name"),
            "value",
        )
    )


def as_violations(metrics_df: DataFrame) -> DataFrame:
    """Convert :func:`compute_metrics` output to rule results, with ``passed`` true when ``violations`` is zero."""
    renamed_df = metrics_df.withColumnsRenamed(
        {"metric": "rule", "value": "violations"}
    )
    return renamed_df.withColumn("passed", col("violations") == 0)


def count_repeats(rows: DataFrame, identity: Sequence[Column | str]) -> int:
    """Count duplicates on the ``identity`` columns, excluding first occurrences."""
    return rows.groupBy(*identity).count().agg(total(col("count") - 1)).first()[0]


def get_data_columns(rows: DataFrame) -> list[str]:
    """Return the data column names, key first, excluding ``record_no`` and internal columns."""
    return [
        name
        for name in rows.columns
        if name != "record_no" and not name.startswith("_")
    ]


def row_fingerprint(rows: DataFrame) -> list[Column | str]:
    """Return the key and a hash of the other data columns, to compare rows without shuffling their text."""
    key, *value_cols = get_data_columns(rows)
    return [key, xxhash64(*value_cols, *map(isnull, value_cols))]


def basic_counts(rows: DataFrame) -> Counts:
    """Return aggregates for the total row count and each data column's null count."""
    null_counts = {
        f"missing_values:{name}": count_if(isnull(name))
        for name in get_data_columns(rows)
    }
    return {"total_records": F.count("*")} | null_counts


def _count_not_in(column: str, allowed: Iterable[str]) -> Column:
    return F.count("*") - count_if(col(column).isin(*allowed))


def local_customer_counts(customers: DataFrame) -> Counts:
    """Return basic counts plus invalid age group and region counts for locally transformed customers."""
    return basic_counts(customers) | {
        "invalid_age_groups": _count_not_in("age_group", (*V.AGE_GROUPS, V.UNKNOWN)),
        "invalid_regions": _count_not_in("region", (*V.REGIONS, V.UNKNOWN)),
    }


def with_listed_type(complaints: DataFrame, complaint_types: DataFrame) -> DataFrame:
    """Add ``_listed_type``, which is null if the complaint's type is not in the lookup table."""
    type_names_df = broadcast_lookup(
        complaint_types, col("type_name").alias("_listed_type")
    )
    return complaints.join(
        type_names_df, col("complaint_type") == col("_listed_type"), "left"
    )


def local_complaint_counts(complaints: DataFrame, as_of: datetime) -> Counts:
    """Return basic counts plus invalid label and future date counts for the output of :func:`with_listed_type`."""
    return basic_counts(complaints) | {
        "invalid_severities": _count_not_in("severity", V.SEVERITIES),
        "invalid_types": count_if(isnull("_listed_type")),
        "future_dates": count_if(col("complaint_date") > timestamp_ntz_lit(as_of)),
    }


def orphaned_customers(
    complaints: DataFrame, customers: DataFrame, *aggregates: Column
) -> DataFrame:
    """Return the ``customer_uuid`` values in complaints, including null, that have no matching customer."""
    referenced_df = complaints.groupBy("customer_uuid").agg(
        F.count("*").alias("complaints"), *aggregates
    )
    return join_null_safe(
        referenced_df,
        customers.select("customer_uuid").distinct(),
        ["customer_uuid"],
        "left_anti",
    )


def get_orphan_examples(orphans_df: DataFrame) -> list[str | None]:
    """Return the first few orphaned keys as examples for the report."""
    return [
        row["customer_uuid"]
        for row in orphans_df.orderBy("customer_uuid").take(MAX_ORPHAN_EXAMPLES)
    ]


def get_column_types(rows: DataFrame) -> dict[str, str]:
    """Return the type of each data column."""
    return dict(rows.select(*get_data_columns(rows)).dtypes)


def as_report(metrics: Mapping[str, int]) -> dict:
    """Nest labelled metrics as ``{metric: value or {column: value}}`` for a run record."""
    report: dict = {}
    for label, value in metrics.items():
        metric, _, column = label.partition(":")
        if column:
            report.setdefault(metric, {})[column] = value
        else:
            report[metric] = value
    return report
