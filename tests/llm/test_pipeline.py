"""Per-stage and end-to-end tests for the corpus pipeline."""

import pytest

import corpus_pipeline
from casemill.llm import queries
from casemill.llm.tables import read_corpus_table
from casemill.session import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    with_clashing_columns,
    write_corpus,
)
from tests.llm.test_packing import count_gapless_sequences, expected_pieces
from tests.support import dicts, tuples

# Synthetic data: clean text, uppercase spam, text with a made-up toxic word, and near-duplicates of the clean text.
CLEAN = {doc_id: generate_text(doc_id, 80 + doc_id % 50) for doc_id in range(300)}
LOW_QUALITY = {
    doc_id: "!! ".join(generate_text(doc_id, 80).upper().split())
    for doc_id in range(300, 360)
}
TOXIC = {
    doc_id: f"grulx {generate_text(doc_id, 80)} grulx grulx"
    for doc_id in range(360, 420)
}
NEAR_DUPLICATES = {420 + i: CLEAN[i % 5] + " kalo" * (i % 2) for i in range(40)}


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    texts = CLEAN | LOW_QUALITY | TOXIC | NEAR_DUPLICATES
    labels = [
        {
            "doc_id": key,
            "quality": int(key not in LOW_QUALITY),
            "toxic": int(key in TOXIC),
        }
        for key in list(texts)[::2]
    ]
    rows = [{"doc_id": key, "text": text} for key, text in texts.items()]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"), documents=rows, labels=labels
    )


def test_packs_exactly_the_clean_documents(spark, corpus_dir, word_vocabulary):
    packed_df = corpus_pipeline.run(spark, corpus_dir)
    expected = list(expected_pieces(word_vocabulary, CLEAN, 4096))
    assert tuples(packed_df, "doc_id", "piece", "start", "length", "ids") == expected
    assert count_gapless_sequences(dicts(packed_df), 4096) < 25


def test_each_stage_removes_target_documents_and_handles_edge_cases(
    spark, corpus_dir, tmp_path
):
    edge_case_rows = [
        {"doc_id": -1 - i, "text": text} for i, text in enumerate(EDGE_CASE_TEXTS)
    ] * 2 + [{}]
    data_dirs = (corpus_dir, write_corpus(tmp_path, documents=edge_case_rows))
    corpus_df, edge_case_df = (
        with_clashing_columns(read_corpus_table(spark, data_dir, "documents"))
        for data_dir in data_dirs
    )
    docs_df, expected_ids = corpus_df.union(edge_case_df), set(
        CLEAN | LOW_QUALITY | TOXIC | NEAR_DUPLICATES
    )
    for (_, stage), removed in zip(
        corpus_pipeline.STAGES, (LOW_QUALITY, TOXIC, NEAR_DUPLICATES)
    ):
        docs_df, expected_ids = materialize(
            stage(spark, docs_df, corpus_dir), "stage"
        ), expected_ids - set(removed)
        assert docs_df.dtypes == corpus_df.dtypes
        assert tuples(docs_df.where("doc_id >= 0"), "doc_id") == [
            (key,) for key in sorted(expected_ids)
        ]
    first_chunks_df = corpus_pipeline.pack_sequences(spark, docs_df, corpus_dir).where(
        "piece = 0"
    )
    assert tuples(first_chunks_df, "doc_id") == tuples(docs_df, "doc_id")


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.stored_token_digests,
        queries.main_text_of_pages,
        queries.highest_inner_products,
        queries.quality_scores,
        queries.toxicity_scores,
        queries.near_duplicate_components,
        queries.bpe_round_trip_digests,
        queries.packed_piece_digests,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_corpus_dir, query):
    assert dicts(query(spark, empty_corpus_dir)) == []
