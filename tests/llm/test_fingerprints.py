"""Test document fingerprints, which are computed by summing paragraph hashes."""

import struct
from hashlib import blake2b

import pytest
from pyspark.sql.functions import col, lit

from casemill.llm.fingerprints import (
    fingerprint,
    estimate_similarity,
    update_fingerprint,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tests.support import evaluate, tuples


def summed_one_by_one(text: str | None) -> bytes:
    hash_sums, sign_sums = [0] * 6, [0] * 128
    for paragraph in (text or "").encode().split(b"\n"):
        digest = blake2b(paragraph).digest()
        hash_sums = [
            (acc + value) % 2**64
            for acc, value in zip(hash_sums, struct.unpack("<6Q", digest[:48]))
        ]
        if paragraph.strip():
            bits = f"{int.from_bytes(digest[48:]):0128b}"
            sign_sums = [
                (acc + 2 * int(bit) - 1) % 2**16 for acc, bit in zip(sign_sums, bits)
            ]
    return struct.pack("<6Q128H", *hash_sums, *sign_sums)


def paragraphs(start: int, end: int) -> str:
    return "\n\n".join(f"Paragraph {i}." for i in range(start, end))


def test_fingerprint_matches_reference_on_edge_case_texts(spark):
    df = documents(spark, dict(enumerate(EDGE_CASE_TEXTS))).select(
        "doc_id", fingerprint("text")
    )
    assert tuples(df) == list(enumerate(map(summed_one_by_one, EDGE_CASE_TEXTS)))
    assert tuples(documents(spark, {}).select(fingerprint("text"))) == []


def test_fingerprint_ignores_paragraph_order_but_not_duplicates(spark):
    texts = [
        "a\nb\nc",
        "c\na\nb",
        "a\nb\nc\nc",
        "a\nb\nc\n",
        "a b\nc",
        "a\nb\nc" + "\nc" * 2**16,
    ]
    original, reordered, *others = evaluate(spark, fingerprint("v"), texts)
    assert original == reordered and len({original, *others}) == 5


def test_incremental_update_matches_full_recomputation(spark):
    edits = [(["b"], ["x", "x"]), (None, ["d", None]), (["a", "c"], None), ([], [])]
    updated = update_fingerprint(fingerprint(lit("a\nb\nc")), col("v")[0], col("v")[1])
    expected = map(summed_one_by_one, ["a\nx\nx\nc", "a\nb\nc\nd", "b", "a\nb\nc"])
    assert evaluate(spark, updated, edits, "array<array<string>>") == list(expected)
    updated_from_null = update_fingerprint(
        "v", lit(None).cast("array<string>"), lit(["a"])
    )
    assert evaluate(spark, updated_from_null, [None], "binary") == [
        summed_one_by_one("a")
    ]


def test_similarity_approximates_paragraph_overlap(spark):
    pairs = [(None, ""), ("a\nb", "b\na"), ("", "a")]
    pairs += [
        (paragraphs(0, 600), paragraphs(shift, shift + 600)) for shift in (30, 200, 600)
    ]
    actual = evaluate(
        spark,
        estimate_similarity(fingerprint(col("v")[0]), fingerprint(col("v")[1])),
        pairs,
        "array<string>",
    )
    assert actual[:3] == [1, 1, 0] and actual[3:] == pytest.approx(
        [570 / 630, 0.5, 0], abs=0.12
    )
