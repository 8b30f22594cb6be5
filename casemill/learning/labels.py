"""Text classification for staff-assigned complaint labels, such as type and severity."""

from collections.abc import Sequence

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, array_position, col, concat, get, lit

from casemill.learning.features import traits, with_hashed_features, words
from casemill.operators.rows import literal_array

_NUM_FEATURES = 2**16


def predict_label(
    train_df: DataFrame,
    cases_df: DataFrame,
    label_col: str,
    categorical_cols: Sequence[str] = (),
) -> DataFrame:
    """Add ``predicted_<label_col>`` and its probability, ``confidence``, to ``cases_df``; null without training rows.

    Fits naive Bayes on all words in the complaint text plus ``categorical_cols``. Training is a single
    aggregation, and the model uses half a megabyte per class regardless of the row count.
    """
    label_type = train_df.schema[label_col].dataType
    labels = sorted(
        value for (value,) in train_df.select(label_col).distinct().collect()
    )
    if not labels:
        null_lit = lit(None)
        return cases_df.withColumns(
            {
                f"predicted_{label_col}": null_lit.cast(label_type),
                "confidence": null_lit.cast("double"),
            }
        )

    classes = literal_array(labels, label_type.simpleString())
    tokens = concat(words("complaint_text"), traits(categorical_cols))
    examples_df = with_hashed_features(train_df, tokens, _NUM_FEATURES).withColumn(
        "label", array_position(classes, col(label_col)) - 1
    )
    # Most hash buckets are empty, so the default smoothing of 1 would overwhelm the counts of a small class.
    model = NaiveBayes(smoothing=0.05).fit(examples_df)
    return model.transform(
        with_hashed_features(cases_df, tokens, _NUM_FEATURES)
    ).select(
        *cases_df.columns,
        get(classes, col("prediction").cast("int")).alias(f"predicted_{label_col}"),
        array_max(vector_to_array(col("probability"))).alias("confidence"),
    )
