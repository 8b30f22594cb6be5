"""Named queries over the corpus tables. Each takes a Spark session and the directory containing the tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    col,
    crc32,
    floor,
    format_string,
    length,
    log,
    octet_length,
    sha2,
)

from casemill.llm.bpe import encode_documents
from casemill.llm.jaccard_join import jaccard_components
from casemill.llm.main_text import extract_main_text
from casemill.llm.packing import chunk_documents, pack_chunks
from casemill.llm.quality import fit_quality_model
from casemill.llm.tables import read_corpus_table
from casemill.llm.token_store import write_token_store
from casemill.llm.tokenizing import TOKEN_ID_DTYPE, resolve_tokenizer_path
from casemill.llm.top_k_search import quantize_vector, top_k_inner_products
from casemill.llm.toxicity import fit_toxicity_model
from casemill.operators.skew import spread
from casemill.session import new_folder

BYTE_VOCABULARY = "byte_bpe_50k.json"
BYTE_END_ID = 2
WORD_VOCABULARY = "word_bpe_49k.json"
WORD_END_ID = 1
SEQUENCE_TOKENS = 4096

# Scores at or above this threshold predict label 1.
THRESHOLD = 0.5
# (num_folds, holdout_fold): IDs with crc32(doc_id) % num_folds == holdout_fold are held out of training.
QUALITY_FOLD, TOXICITY_FOLD = (3, 1), (5, 0)


def _token_count() -> Column:
    return (length("ids") / TOKEN_ID_DTYPE.itemsize).cast("long").alias("n_tokens")


def _is_holdout(num_folds: int, holdout_fold: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds == holdout_fold


def _predict(documents: DataFrame, fold: tuple[int, int], score: Column) -> DataFrame:
    scored = spread(documents).select(
        "doc_id", _is_holdout(*fold).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def train_quality_scorer(spark: SparkSession, data_dir: str) -> Column:
    """Train on the labels in ``data_dir``, with a size bucket as metadata, and return the quality score of ``text``."""
    labels = read_corpus_table(spark, data_dir, "labels").where(
        ~_is_holdout(*QUALITY_FOLD)
    )
    size_bucket = array(
        format_string("bytes=4^%d", floor(log(4.0, octet_length("text"))))
    )
    model = fit_quality_model(
        read_corpus_table(spark, data_dir, "documents"), labels, size_bucket
    )
    return model.score("text", size_bucket)


def train_toxicity_scorer(spark: SparkSession, data_dir: str) -> Column:
    """Return the toxicity score of ``text``. The labels in ``data_dir`` supply the known positives and class prior."""
    documents, labels = (
        read_corpus_table(spark, data_dir, name).where(~_is_holdout(*TOXICITY_FOLD))
        for name in ("documents", "labels")
    )
    prior = labels.agg(avg((col("toxic") == 1).cast("int"))).first()[0] or 0.0
    return fit_toxicity_model(documents, labels.where("toxic = 1"), prior).score("text")


def main_text_of_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text, with boilerplate removed, and its length."""
    extracted = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return extracted.withColumn("n_chars", length("text").cast("long"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, using a model trained without the labels of the held-out third."""
    return _predict(
        read_corpus_table(spark, data_dir, "documents"),
        QUALITY_FOLD,
        train_quality_scorer(spark, data_dir),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, using a model trained without the text or labels of the held-out fifth."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return _predict(documents, TOXICITY_FOLD, train_toxicity_scorer(spark, data_dir))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components at a Jaccard similarity of at least 90% on three-word shingles."""
    return jaccard_components(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=3, percent=90
    )


def highest_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 100th embedding, find the top 10 others by inner product, with vectors quantized to steps of 1/1024."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize_vector("embedding", 1024).alias("vector")
    )
    queries = vectors.where("vec_id % 100 = 0").withColumnRenamed("vec_id", "query_id")
    return top_k_inner_products(queries, vectors, k=10, exclude_own=True)


def stored_token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to a token store, fetch each by key and return its offset, token count and checksum."""
    documents = read_corpus_table(spark, data_dir, "documents")
    tokenizer_path = resolve_tokenizer_path(BYTE_VOCABULARY, tokenizer_dir)
    store = write_token_store(
        documents, new_folder(spark, "tokens"), tokenizer_path, BYTE_END_ID
    )
    return store.fetch(documents).select(
        "doc_id", "start", _token_count(), crc32("ids").alias("ids_crc32")
    )


def bpe_round_trip_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning its token count and digests of the token IDs and decoded text."""
    tokenizer_path = resolve_tokenizer_path(WORD_VOCABULARY, tokenizer_dir)
    round_tripped = encode_documents(
        read_corpus_table(spark, data_dir, "documents"),
        tokenizer_path,
        decode_again=True,
    )
    digests = [
        sha2("ids", 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    ]
    return round_tripped.select("doc_id", _token_count(), *digests)


def packed_piece_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 4,096-token sequences and return each chunk's checksum, sequence ID and offset."""
    documents = read_corpus_table(spark, data_dir, "documents")
    chunks = chunk_documents(
        documents,
        resolve_tokenizer_path(WORD_VOCABULARY, tokenizer_dir),
        SEQUENCE_TOKENS,
        WORD_END_ID,
    )
    return pack_chunks(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )
