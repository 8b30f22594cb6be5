"""Test the quality and toxicity classifiers for numerical correctness, held-out accuracy and data leakage."""

import random
from itertools import combinations
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import array

from casemill.llm.quality import FactorisationMachine, features, fit_quality_model
from casemill.llm.queries import train_toxicity_scorer, quality_scores, toxicity_scores
from casemill.llm.tables import read_corpus_table
from casemill.llm.toxicity import fit_toxicity_model, compute_risk_gradients
from casemill.llm.training import SparseRows, sample_ids, sigmoid, with_texts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
    write_corpus,
)
from tests.support import dicts, evaluate, create_df, read_table_rows, tuples

# (query, label column, number of folds, held-out fold)
QUERIES = [(quality_scores, "quality", 3, 1), (toxicity_scores, "toxic", 5, 0)]


def to_sparse_rows(dense: np.ndarray) -> SparseRows:
    return SparseRows(
        np.count_nonzero(dense, axis=1), np.nonzero(dense)[1], dense[dense != 0]
    )


def numerical_gradient(func, x: np.ndarray) -> np.ndarray:
    deltas = 1e-6 * np.eye(x.size).reshape(-1, *x.shape)
    return np.array(
        [(func(x + delta) - func(x - delta)) / 2e-6 for delta in deltas]
    ).reshape(x.shape)


def test_factorisation_machine_predictions_and_gradient_match_naive_pairwise_sum():
    rng = np.random.default_rng(0)
    dense = rng.normal(size=(6, 7)) * (rng.random((6, 7)) < 0.6)
    labels = np.array([0, 1, 1, 0, 1, 0])
    dense[[2, 5]] = 0

    def naive_predict(weights: np.ndarray) -> np.ndarray:
        interactions = sum(
            weights[1:, i] @ weights[1:, j] * dense[:, i] * dense[:, j]
            for i, j in combinations(range(7), 2)
        )
        return sigmoid(dense @ weights[0] + interactions)

    model = FactorisationMachine(rng.normal(0, 0.5, (4, 7)))
    expected = numerical_gradient(
        lambda weights: -np.log(np.abs(1 - labels - naive_predict(weights))).mean(),
        model.weights,
    )
    assert model.probabilities(to_sparse_rows(dense)) == pytest.approx(
        naive_predict(model.weights)
    )
    assert model.gradient(to_sparse_rows(dense), labels) == pytest.approx(
        expected, abs=1e-6
    )


def test_quality_model_learns_nonlinear_text_metadata_interaction(spark):
    cases = [
        ("def return", "code", 1),
        ("def return", "news", 0),
        ("said today", "code", 0),
        ("said today", "news", 1),
    ]
    df = create_df(
        spark,
        "doc_id long, text string, kind string, quality int",
        [(n, *cases[n % 4]) for n in range(80)],
    )
    score_col = fit_quality_model(with_clashing_columns(df), df, array("kind")).score(
        "text", array("kind")
    )
    assert all(
        abs(score - label) < 0.2
        for score, label in tuples(df.select(score_col, "quality"))
    )


def test_features_do_not_truncate_long_text():
    rows = features(
        pa.array([generate_text(0, 30_000), generate_text(0, 30_000) + " zzz"]),
        pa.array([[], []], pa.list_(pa.string())),
    )
    assert not np.array_equal(
        rows.take(np.array([0])).values, rows.take(np.array([1])).values
    )


@pytest.mark.parametrize("unlabelled_margin", [0, -6])
def test_non_negative_risk_gradients_match_finite_differences(unlabelled_margin):
    is_positive = np.arange(12) < 4
    margins = np.random.default_rng(0).normal(
        np.where(is_positive, 1, unlabelled_margin)
    )

    def negative_class_risk(margins: np.ndarray) -> float:
        return (
            sigmoid(margins[~is_positive]).mean()
            - 0.3 * sigmoid(margins[is_positive]).mean()
        )

    expected = numerical_gradient(
        lambda x: 0.3 * sigmoid(-x[is_positive]).mean()
        + max(0, negative_class_risk(x)),
        margins,
    )
    assert (negative_class_risk(margins) < 0) == (unlabelled_margin < 0)
    assert compute_risk_gradients(margins, is_positive, 0.3) == pytest.approx(
        expected, abs=1e-8
    )


def test_detects_unlabelled_toxic_texts(spark):
    # The insults are synthetic: one stem with several suffixes.
    rng = random.Random(0)
    insults = {
        n: " ".join(f"grulx{rng.choice('aeiou')}" for _ in range(3))
        for n in range(0, 1500, 5)
    }
    texts = {n: f"{generate_text(n, 60)} {insults.get(n, '')}" for n in range(1500)}
    positives_df = create_df(
        spark, "doc_id long", [(n,) for n in [*list(insults)[:80], 0, None, 10**9]]
    )
    score_col = fit_toxicity_model(
        documents(spark, texts), positives_df, prior=0.2
    ).score("v")
    flagged_ids = [
        n
        for n, score in zip(texts, evaluate(spark, score_col, texts.values()))
        if score >= 0.5
    ]
    assert flagged_ids == list(insults)
    unseen_score, *edge_case_scores = evaluate(
        spark, score_col, ["You “GRULXY”,grulxish thing!", *EDGE_CASE_TEXTS]
    )
    assert unseen_score > 0.5 and all(
        0 <= edge_case_scores[0] <= score < 0.5 for score in edge_case_scores
    )


def test_detects_toxic_passage_at_any_position_in_long_text(spark):
    # The insult is synthetic.
    texts = {n: generate_text(n, 60) + " grulx" * 3 * (n % 5 == 0) for n in range(500)}
    positives_df = create_df(spark, "doc_id long", [(n,) for n in range(0, 300, 5)])
    model = fit_toxicity_model(documents(spark, texts), positives_df, prior=0.2)
    words = generate_text(1000, 20_050).split()
    toxic_texts = [
        " ".join([*words[:pos], *["grulx"] * 10, *words[pos:]])
        for pos in (0, 395, 9_999, len(words))
    ]
    *toxic_scores, clean_score, empty_score = model.probabilities(
        pa.array([*toxic_texts, " ".join(words), ""])
    )
    assert min(toxic_scores) > 0.5 > clean_score >= empty_score


def test_toxicity_model_trained_on_few_positives_generalizes_to_another_corpus(
    spark, sample_dir, data_root
):
    eval_dir = str(data_root / "sf0.1")
    labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(eval_dir, "labels")
    }
    is_flagged = (train_toxicity_scorer(spark, sample_dir) >= 0.5).alias("flagged")
    predictions = dict(
        tuples(
            read_corpus_table(spark, eval_dir, "documents").select("doc_id", is_flagged)
        )
    )
    false_positive_rate, recall = (
        np.mean([predictions[doc_id] for doc_id in labels if labels[doc_id] == target])
        for target in (0, 1)
    )
    assert recall > 0.85 and false_positive_rate < 0.01


def test_sample_is_bounded_and_deterministic_with_duplicate_ids(spark):
    df = create_df(
        spark,
        "doc_id long, text string",
        [(n % 50, f"text {n}") for n in range(500)] + [(None, "no id")],
    )
    samples = [
        tuples(with_texts(sample_ids(df.select("doc_id").repartition(n), 95), df))
        for n in (1, 3)
    ]
    assert samples[0] == samples[1] and len(samples[0]) == 10


@pytest.mark.parametrize(("query", "label", "folds", "remainder"), QUERIES)
def test_held_out_accuracy(spark, data_root, query, label, folds, remainder):
    data_dir = str(data_root / "sf0.1")
    rows = dicts(query(spark, data_dir))
    labels = {row["doc_id"]: row[label] for row in read_table_rows(data_dir, "labels")}
    assert len(rows) == len(read_table_rows(data_dir, "documents"))
    assert all(
        row["held_out"] == (crc32(str(row["doc_id"]).encode()) % folds == remainder)
        for row in rows
    )
    assert all(row["predicted"] == (row["score"] >= 0.5) for row in rows)
    held_out = [
        (labels[row["doc_id"]], row["predicted"])
        for row in rows
        if row["held_out"] and row["doc_id"] in labels
    ]
    assert np.mean([actual == predicted for actual, predicted in held_out]) > 0.98
    assert all(
        np.mean(
            [predicted == target for actual, predicted in held_out if actual == target]
        )
        > 0.9
        for target in (0, 1)
    )


@pytest.mark.parametrize(("query", "label", "folds", "remainder"), QUERIES)
def test_scores_ignore_held_out_labels_and_other_columns(
    spark, sample_dir, tmp_path, query, label, folds, remainder
):
    labels = read_table_rows(sample_dir, "labels")
    for row in labels:
        row[label] ^= crc32(str(row["doc_id"]).encode()) % folds == remainder
    minimal_docs = [
        {"doc_id": row["doc_id"], "text": row["text"]}
        for row in reversed(read_table_rows(sample_dir, "documents"))
    ]
    modified_dir = write_corpus(tmp_path, documents=minimal_docs, labels=labels)
    before, after = (
        dict(tuples(query(spark, data_dir), "doc_id", "score"))
        for data_dir in (sample_dir, modified_dir)
    )
    assert after == pytest.approx(before)


@pytest.mark.parametrize("labelled", [True, False])
@pytest.mark.parametrize(
    ("query", "without_labels"), [(quality_scores, 0.5), (toxicity_scores, 0.0)]
)
def test_scoring_handles_edge_case_documents_and_labels(
    spark, tmp_path, query, without_labels, labelled
):
    rows = [
        {"doc_id": doc_id, "text": text} for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ] * 2 + [{"text": "no id"}]
    labels = [
        {"doc_id": n, "quality": [0, 1, 1, None][n % 4], "toxic": [1, 0, None][n % 3]}
        for n in range(20)
    ] + [{}]
    scores = tuples(
        query(spark, write_corpus(tmp_path, documents=rows, labels=labels * labelled)),
        "doc_id",
        "score",
    )
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    assert (
        dict(scores)[0] == dict(scores)[1]
        and len(set(scores)) == len(EDGE_CASE_TEXTS) + 1
    )
    assert labelled or {score for _, score in scores} == {without_labels}
