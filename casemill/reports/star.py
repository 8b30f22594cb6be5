"""Star schema joins, each designed to handle the known skew of its join key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lower

from casemill.functions.complaints import is_finished
from casemill.operators.skew import join_many_to_one, broadcast_lookup
from casemill.sources.tables import Warehouse


def lowercase_columns(*names: str) -> list[Column]:
    """Lowercase the values of the named columns for case-insensitive grouping."""
    return [lower(name).alias(name) for name in names]


def with_severity(df: DataFrame, warehouse: Warehouse, how: str = "inner") -> DataFrame:
    """Add ``severity_name`` and ``severity_level``."""
    severities = broadcast_lookup(
        warehouse.severities, "severity_id", "severity_name", "severity_level"
    )
    return df.drop("severity_level").join(severities, "severity_id", how)


def with_type(df: DataFrame, warehouse: Warehouse, how: str = "inner") -> DataFrame:
    """Add ``type_name`` and ``category``."""
    return df.join(
        broadcast_lookup(warehouse.types, "type_id", "type_name", "category"),
        "type_id",
        how,
    )


def with_customer(
    complaints: DataFrame,
    warehouse: Warehouse,
    *columns: Column | str,
    how: str = "inner"
) -> DataFrame:
    """Add the given customer ``columns``. The input must be unique on ``complaint_id``."""
    customers = warehouse.customers.select("customer_id", *columns)
    facts = complaints.drop(*customers.columns[1:])
    return join_many_to_one(
        facts, customers, "customer_id", how, spread_by=["complaint_id"]
    )


def join_complaints(
    resolutions: DataFrame, complaints: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join resolutions to their complaints; a ``right`` join also keeps complaints with no resolution."""
    return join_many_to_one(
        resolutions, complaints, "complaint_id", how, spread_by=["resolution_id"]
    )


def with_complaint(
    resolutions: DataFrame, warehouse: Warehouse, *columns: Column | str
) -> DataFrame:
    """Add the given complaint ``columns``, dropping resolutions with no matching complaint."""
    return join_complaints(
        resolutions, warehouse.complaints.select("complaint_id", *columns)
    )


def with_complainant(
    resolutions: DataFrame, warehouse: Warehouse, *columns: Column | str
) -> DataFrame:
    """Add the given customer ``columns``, dropping resolutions with no matching complaint or customer."""
    complaints = warehouse.complaints.select("complaint_id", "customer_id")
    return join_complaints(resolutions, with_customer(complaints, warehouse, *columns))


def finished_resolutions(warehouse: Warehouse) -> DataFrame:
    """Return the resolution rows with status Resolved or Closed (case-insensitive)."""
    return warehouse.resolutions.where(is_finished("resolution_status"))
