"""Named queries on the assistant's call log."""

from pyspark.sql import DataFrame, SparkSession

from casemill.chat import calls
from casemill.sources.tables import read_repartitioned, read_table


def build_chat_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a chat request body for each logged prompt."""
    return calls.build_requests(read_table(spark, data_dir, "chat_calls"))


def parse_chat_completions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the content, model, finish reason and token usage from each logged response."""
    return calls.parse_completions(read_repartitioned(spark, data_dir, "chat_calls"))


def chat_usage_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the assistant's call counts and token usage by day and model."""
    return calls.aggregate_usage_by_model(
        read_repartitioned(spark, data_dir, "chat_calls")
    )
