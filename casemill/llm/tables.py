"""Corpus table schemas and the document projection shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>, label int",
}


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``, including any columns beyond those in ``TABLE_SCHEMAS``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD so that Python can decode the text."""
    return make_valid_utf8(coalesce(text, lit("")))


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and sanitized ``text``, so other columns cannot collide with intermediate ones."""
    return documents.select(
        col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
