"""Build training sequences from raw documents: quality and toxicity filtering, near-duplicate removal, packing.

Each stage takes a SparkSession, the previous stage's output and the directory of corpus tables, which
holds the labelled documents used to train both filters. ``python corpus_pipeline.py DATA OUTPUT``
runs all stages and writes the result as Parquet.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from casemill.llm import queries
from casemill.llm.jaccard_join import drop_near_duplicates
from casemill.llm.packing import chunk_documents, pack_chunks
from casemill.llm.tables import read_corpus_table
from casemill.llm.tokenizing import resolve_tokenizer_path
from casemill.operators.skew import spread
from casemill.session import build_session, scratch_tables


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality rows. Null text is treated as empty. If there are no labels, all rows are kept."""
    return spread(docs).where(
        queries.train_quality_scorer(spark, sf_dir) >= queries.THRESHOLD
    )


def keep_non_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic rows, keeping null and empty texts. If there are no labels, all rows are kept."""
    return spread(docs).where(
        queries.train_toxicity_scorer(spark, sf_dir) < queries.THRESHOLD
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near duplicates, keeping one row with the smallest id per cluster.

    Texts are linked at 80% Jaccard similarity or more over five-word shingles. Texts with no words are kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, percent=80)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack the documents, returning chunks with ``ids``, ``sequence_id`` and ``offset``.

    A null or empty text produces a single end-of-text token.
    """
    tokenizer_path = resolve_tokenizer_path(queries.WORD_VOCABULARY)
    sequence_length = queries.SEQUENCE_TOKENS
    return pack_chunks(
        chunk_documents(docs, tokenizer_path, sequence_length, queries.WORD_END_ID),
        sequence_length,
    )


STAGES = [
    ("quality", keep_good_quality),
    ("toxicity", keep_non_toxic),
    ("near_duplicates", keep_one_of_each_group),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory for the next stage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *filters, (_, pack) = STAGES
    with scratch_tables(spark) as materialize:
        for _, stage in filters:
            docs = materialize(stage(spark, docs, sf_dir))
        # Packing materializes its own chunks, so its result stays valid after the scratch tables are deleted.
        return pack(spark, docs, sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a corpus."
    )
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument("output", help="new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.data).write.parquet(arguments.output)
