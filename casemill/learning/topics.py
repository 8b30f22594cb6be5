"""Discover topics in complaint text that span the fixed complaint types.

A topic model of the raw text would mostly reproduce the existing types, so type-specific words are
removed before running latent Dirichlet allocation. The remaining vocabulary is hashed into the model,
including its rare words, and every training pass scans every complaint.
"""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    length,
    lit,
    size,
    sort_array,
    struct,
    trunc,
)

from casemill.functions.aggregates import safe_divide, share_of_group
from casemill.learning.dirichlet import fit_topics
from casemill.learning.features import with_hashed_features, words
from casemill.operators.rows import top, union_all
from casemill.operators.skew import join_many_to_one, broadcast_lookup, spread
from casemill.session import Saver, materialize, scratch_tables

# Complaints are short; with few topics each would be a mix of unrelated phrases.
NUM_TOPICS = 40
NUM_TOP_WORDS = 8
NUM_WORD_FEATURES = 2**14

_MIN_DOC_FREQ = 3
_MAX_DOC_FRACTION = 0.5
# A word is type-specific if its top type's share of occurrences exceeds that type's share of complaints by this much.
_MAX_EXCESS_TYPE_SHARE = 0.3
_NUM_PASSES = 8


def _select_cross_type_words(
    doc_words_df: DataFrame, type_counts_df: DataFrame
) -> DataFrame:
    """Select content words that are within the document frequency limits and not specific to one type."""
    num_docs = type_counts_df.agg(F.sum("count")).first()[0] or 1
    type_shares_df = broadcast_lookup(
        type_counts_df, "type_id", (col("count") / num_docs).alias("type_share")
    )
    word_type_counts_df = (
        doc_words_df.groupBy("word", "type_id")
        .agg(count("*").alias("uses"))
        .join(type_shares_df, "type_id")
    )
    word_stats_df = word_type_counts_df.groupBy("word").agg(
        F.sum("uses").alias("uses"),
        (
            F.max("uses") / F.sum("uses")
            - F.max(struct("uses", "type_share"))["type_share"]
        ).alias("excess"),
    )
    is_content_word = (length("word") > 2) & ~col("word").isin(
        StopWordsRemover.loadDefaultStopWords("english")
    )
    is_informative = col("uses").between(
        _MIN_DOC_FREQ, _MAX_DOC_FRACTION * num_docs
    ) & (col("excess") < _MAX_EXCESS_TYPE_SHARE)
    return word_stats_df.where(is_content_word & is_informative).select("word")


def _build_corpus(complaints_df: DataFrame, save: Saver) -> DataFrame:
    """Return each complaint's ``type_id``, ``month`` and distinct in-vocabulary ``words``."""
    key_cols = ["complaint_id", "type_id", "month"]
    with_month_df = complaints_df.withColumn(
        "month", trunc(col("complaint_date").cast("date"), "month")
    )
    tokens_df = save(
        spread(with_month_df).select(
            *key_cols, array_distinct(words("complaint_text")).alias("words")
        )
    )
    doc_words_df = tokens_df.select(*key_cols, explode("words").alias("word"))
    vocabulary_df = save(
        _select_cross_type_words(
            doc_words_df, save(tokens_df.groupBy("type_id").count())
        )
    )
    filtered_df = join_many_to_one(
        doc_words_df, vocabulary_df, "word", "left_semi", spread_by=["complaint_id"]
    )
    return (
        union_all([filtered_df, tokens_df.select(key_cols)])
        .groupBy(key_cols)
        .agg(collect_set("word").alias("words"))
    )


def _with_dominant_topic(corpus_df: DataFrame, topics: int, seed: int) -> DataFrame:
    features_df = with_hashed_features(corpus_df, col("words"), NUM_WORD_FEATURES)
    has_words = size("words") > 0
    if corpus_df.where(has_words).isEmpty():
        return corpus_df.withColumn("topic", lit(None).cast("int"))
    model = fit_topics(
        features_df.where(has_words), NUM_WORD_FEATURES, topics, _NUM_PASSES, seed
    )
    return features_df.select(
        *corpus_df.columns, model.strongest_topic("features").alias("topic")
    )


def _get_top_topic_words(doc_topics_df: DataFrame) -> DataFrame:
    """Return each topic's most frequent words, dropping those below a quarter of the top word's count."""
    word_counts_df = (
        doc_topics_df.select("topic", explode("words").alias("word"))
        .groupBy("topic", "word")
        .count()
    )
    ranked_df = top(
        word_counts_df, NUM_TOP_WORDS, [desc("count"), "word"], "place", per=["topic"]
    )
    top_words_df = ranked_df.groupBy("topic").agg(
        sort_array(collect_list(struct("place", "word", "count"))).alias("top")
    )
    frequent_words = F.filter(
        "top", lambda entry: 4 * entry["count"] >= col("top")[0]["count"]
    )
    return top_words_df.select(
        "topic", array_join(frequent_words["word"], ", ").alias("top_words")
    )


def monthly_topics(
    complaints_df: DataFrame, topics: int = NUM_TOPICS, seed: int = 0
) -> DataFrame:
    """Return top words, complaint count, share of monthly volume and largest type share per topic and month.

    A low ``largest_type_share`` indicates a topic that spans several complaint types. Complaints with no
    in-vocabulary words are counted under a null topic.
    """
    with scratch_tables(complaints_df.sparkSession) as save:
        doc_topics_df = save(
            _with_dominant_topic(
                spread(save(_build_corpus(complaints_df, save))), topics, seed
            )
        )
        volumes_df = (
            doc_topics_df.groupBy("topic", "month", "type_id")
            .count()
            .join(_get_top_topic_words(doc_topics_df), "topic", "left")
            .groupBy("topic", "top_words", "month")
            .agg(
                F.sum("count").alias("complaints"),
                safe_divide(F.max("count"), F.sum("count")).alias("largest_type_share"),
            )
        )
        return materialize(
            volumes_df.withColumn(
                "share_of_month", share_of_group("complaints", "month")
            ),
            "topics",
        )
