"""Homomorphic fingerprints of documents as multisets of paragraphs.

Each newline-delimited paragraph is hashed to a wide vector, and a fingerprint is the element-wise sum
of those vectors modulo a power of two. Fingerprints are therefore independent of paragraph order,
and a paragraph can be added or removed without reading the rest of the text.

Six lanes modulo 2^64 hold uniform hash values that distinguish multisets; they protect against accidental
collisions, not adversarial ones. Another 128 lanes modulo 2^16 get +1 or -1 per paragraph, so that the inner
product of two fingerprints estimates how many paragraphs the documents share.

All functions are row-wise column expressions and require no shuffle. Null text is treated as an empty string,
which is one empty paragraph. A null fingerprint represents zero paragraphs.
"""

from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import array_compact

from casemill.llm.arrays import to_binary_array, get_bytes_and_offsets
from casemill.llm.tasks import apply_arrow_udf, apply_text_udf

_IDENTITY_LANES, _SIGN_LANES = 6, 128
_VECTOR_DTYPE = np.dtype(
    [("identity", "<u8", _IDENTITY_LANES), ("signs", "<i2", _SIGN_LANES)]
)
_DIGEST_DTYPE = np.dtype(
    [("identity", "<u8", _IDENTITY_LANES), ("signs", "u1", _SIGN_LANES // 8)]
)
_PARAGRAPHS_PER_BATCH = 2**15


def _sum_paragraph_vectors(paragraph_lists: pa.Array) -> np.ndarray:
    """Hash each paragraph to a vector and return the sum for each list."""
    sums = np.zeros(len(paragraph_lists), _VECTOR_DTYPE)
    paragraphs = paragraph_lists.flatten().cast(pa.large_binary())
    row_indices = np.repeat(
        np.arange(len(sums)), paragraph_lists.value_lengths().fill_null(0).to_numpy()
    )
    for offset in range(0, len(paragraphs), _PARAGRAPHS_PER_BATCH):
        chunk = slice(offset, offset + _PARAGRAPHS_PER_BATCH)
        contents = paragraphs[chunk].to_numpy(zero_copy_only=False)
        digests = np.frombuffer(
            b"".join([blake2b(content).digest() for content in contents]), _DIGEST_DTYPE
        )
        signs = np.unpackbits(digests["signs"], axis=1).astype(np.int16) * 2 - 1
        # Blank lines affect equality but should not count towards similarity.
        signs[[not content.strip() for content in contents]] = 0
        rows, starts = np.unique(row_indices[chunk], return_index=True)
        sums["identity"][rows] += np.add.reduceat(digests["identity"], starts)
        sums["signs"][rows] += np.add.reduceat(signs, starts, dtype=np.int16)
    return sums


def _serialize_vectors(vectors: np.ndarray) -> pa.Array:
    return to_binary_array(vectors, np.arange(len(vectors) + 1))


def _deserialize_vectors(fingerprints: pa.Array) -> np.ndarray:
    data, offsets = get_bytes_and_offsets(
        fingerprints.fill_null(bytes(_VECTOR_DTYPE.itemsize))
    )
    if (np.diff(offsets) != _VECTOR_DTYPE.itemsize).any():
        raise ValueError(f"a fingerprint has {_VECTOR_DTYPE.itemsize} bytes")
    return data.view(_VECTOR_DTYPE)


def fingerprint(text: Column | str) -> Column:
    """Compute a 304-byte fingerprint of the full text that is independent of paragraph order."""
    return apply_text_udf(
        lambda texts: _serialize_vectors(
            _sum_paragraph_vectors(pc.split_pattern(texts, "\n"))
        ),
        "binary",
        text,
    )


def update_fingerprint(
    old_fingerprint: Column | str, removed: Column | str, inserted: Column | str
) -> Column:
    """Incrementally update a fingerprint from arrays of ``removed`` and ``inserted`` paragraphs, ignoring nulls."""

    def update(
        fingerprints: pa.Array, removed_lists: pa.Array, inserted_lists: pa.Array
    ) -> pa.Array:
        vectors = _deserialize_vectors(fingerprints).copy()
        removed_sums = _sum_paragraph_vectors(removed_lists)
        inserted_sums = _sum_paragraph_vectors(inserted_lists)
        for field in _VECTOR_DTYPE.names:
            vectors[field] += inserted_sums[field] - removed_sums[field]
        return _serialize_vectors(vectors)

    return apply_arrow_udf(
        update,
        "binary",
        old_fingerprint,
        array_compact(removed),
        array_compact(inserted),
    )


def estimate_similarity(
    left_fingerprint: Column | str, right_fingerprint: Column | str
) -> Column:
    """Estimate the paragraph-level Jaccard similarity (0 to 1) of two fingerprints. Equal fingerprints score 1.

    The standard error is about 0.05, regardless of document length.
    """

    def estimate(*fingerprints: pa.Array) -> pa.Array:
        vectors = [_deserialize_vectors(column) for column in fingerprints]
        left, right = (vector["signs"].astype(np.float64) for vector in vectors)
        intersection = np.vecdot(left, right)
        union = np.vecdot(left, left) + np.vecdot(right, right) - intersection
        return pa.array(
            np.where(
                vectors[0] == vectors[1],
                1.0,
                np.clip(intersection / np.maximum(union, 1), 0, 1),
            )
        )

    return apply_arrow_udf(estimate, "double", left_fingerprint, right_fingerprint)
