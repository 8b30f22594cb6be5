"""Build chat requests from logged prompts and parse logged responses. No external service is called."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    get_json_object,
    lit,
    nullif,
    struct,
    to_json,
)

from casemill.functions.aggregates import total
from casemill.functions.dates import day_of
from casemill.functions.json_text import (
    extract_json_fields,
    parse_json_integer,
    parse_object,
)
from casemill.operators.rows import evaluate_once
from casemill.schemas import texts

# Default request values.
DEFAULT_MODEL = "gpt-4o-mini"
DEFAULT_TEMPERATURE = 0.7
DEFAULT_PROMPT = "Tell me a three sentence bedtime story about a unicorn."

TOKEN_COUNT_FIELDS = ("prompt_tokens", "completion_tokens", "total_tokens")

_RESPONSE_SCHEMA = texts("model", "choices", "usage")


def build_requests(
    calls_df: DataFrame,
    model: str = DEFAULT_MODEL,
    temperature: float = DEFAULT_TEMPERATURE,
) -> DataFrame:
    """Build one JSON request body per call for batch submission. Null or empty prompts use the default."""
    prompt = nullif("prompt", lit(""))
    content = coalesce(prompt, lit(DEFAULT_PROMPT)).alias("content")
    messages = array(struct(lit("user").alias("role"), content))
    body = struct(
        lit(model).alias("model"),
        messages.alias("messages"),
        lit(temperature).alias("temperature"),
    )
    deduplicated_df = calls_df.select("call_id", "prompt").distinct()
    return deduplicated_df.select(
        "call_id",
        content,
        prompt.isNull().alias("used_default"),
        to_json(body).alias("request"),
    )


def _parse_responses(calls_df: DataFrame) -> DataFrame:
    """Parse the logged responses. Run this before deduplication to avoid shuffling large JSON payloads."""
    response = col("answer")
    parsed_df = evaluate_once(
        calls_df,
        "answer",
        parse_object(
            "response", _RESPONSE_SCHEMA, ["choices", "usage", *TOKEN_COUNT_FIELDS]
        ),
    )
    return parsed_df.withColumn(
        "usage", extract_json_fields(response["usage"], TOKEN_COUNT_FIELDS)
    ).select(
        "call_id",
        day_of("called_at").alias("call_day"),
        response.isNotNull().alias("valid"),
        response["model"].alias("model"),
        get_json_object(response["choices"], "$[0].message.content").alias("content"),
        get_json_object(response["choices"], "$[0].finish_reason").alias(
            "finish_reason"
        ),
        *[
            parse_json_integer(col("usage")[name]).alias(name)
            for name in TOKEN_COUNT_FIELDS
        ],
    )


def parse_completions(calls_df: DataFrame) -> DataFrame:
    """Return the model, first choice and token usage for each call. Malformed responses yield null fields."""
    return _parse_responses(calls_df).drop("call_day").distinct()


def aggregate_usage_by_model(calls_df: DataFrame) -> DataFrame:
    """Aggregate call, answer, truncated response and token counts by day and model."""
    deduplicated_df = (
        _parse_responses(calls_df)
        .withColumn("has_answer", col("content").isNotNull())
        .drop("content")
        .distinct()
    )
    return deduplicated_df.groupBy("call_day", "model").agg(
        count("*").alias("calls"),
        count_if("has_answer").alias("answered"),
        count_if(col("finish_reason") == "length").alias("cut_short"),
        *[total(name).alias(name) for name in TOKEN_COUNT_FIELDS],
    )
