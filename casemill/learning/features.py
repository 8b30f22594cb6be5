"""Feature extraction and the time-based train/test split."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    lit,
    lower,
    regexp_extract_all,
)

from casemill.functions.dates import timestamp_ntz_lit


def split_by_date(df: DataFrame, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` by ``complaint_date`` into rows before ``cutoff`` and rows on or after it."""
    is_before_cutoff = col("complaint_date") < timestamp_ntz_lit(cutoff)
    return df.where(is_before_cutoff), df.where(~is_before_cutoff)


def words(text: Column | str) -> Column:
    """Tokenise ``text`` into lowercase words."""
    return regexp_extract_all(
        lower(coalesce(text, lit(""))), lit(r"\p{L}[\p{L}\p{M}]*"), 0
    )


def traits(columns: Sequence[str]) -> Column:
    """Encode categorical columns as lowercase tokens such as ``channel=web``. Null is its own category."""
    tokens = [
        lower(concat_ws("=", lit(name), col(name).cast("string"))) for name in columns
    ]
    return array(*tokens).cast("array<string>")


def with_hashed_features(
    df: DataFrame, tokens: Column, num_features: int, output_col: str = "features"
) -> DataFrame:
    """Add a binary feature vector of hashed ``tokens``. Hashing needs no vocabulary and handles unseen tokens."""
    hashing_tf = HashingTF(
        numFeatures=num_features, binary=True, inputCol="_tokens", outputCol=output_col
    )
    return hashing_tf.transform(df.withColumn("_tokens", tokens)).drop("_tokens")
