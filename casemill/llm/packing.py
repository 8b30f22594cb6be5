"""Pack documents into fixed-capacity training sequences, splitting only those that exceed the capacity.

Spark builds a histogram of chunk lengths, :mod:`casemill.llm.packing_plan` turns it into packing
patterns, and each chunk is then assigned a slot by its rank among chunks of the same length.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from casemill.llm.arrays import to_binary_array, lengths_to_offsets, ranges
from casemill.llm.packing_plan import Pattern, plan_packing
from casemill.llm.tables import select_id_and_text
from casemill.llm.tasks import apply_arrow_udf, slice_batches, map_partitions
from casemill.llm.tokenizing import ENCODE_BYTES, LibraryEncoder
from casemill.operators.skew import spread
from casemill.session import materialize, get_shuffle_partitions

_BUCKETS_PER_TASK = 4


def chunk_documents(
    documents: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each full ``text``, append ``end_id`` and split into chunks every ``capacity`` tokens.

    Returns ``doc_id``, the zero-based chunk index ``piece``, its ``start`` in the document, ``length`` and
    the 32-bit ``ids``. A null or empty text yields one chunk containing only ``end_id``. Every row is treated
    as a document, including duplicates and rows with a null ID. Other columns are ignored.
    """
    encoder = documents.sparkSession.sparkContext.broadcast(
        LibraryEncoder(tokenizer_path)
    )

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in slice_batches(batches, "text", ENCODE_BYTES):
            ids, doc_offsets = encoder.value.encode(batch["text"], end_id)
            counts = -(-np.diff(doc_offsets) // capacity)
            rows = np.repeat(np.arange(len(batch)), counts)
            chunk_indices = ranges(np.zeros_like(counts), counts)
            chunk_offsets = np.append(
                doc_offsets[rows] + chunk_indices * capacity, len(ids)
            )
            yield {
                "doc_id": batch["doc_id"].take(rows),
                "piece": chunk_indices.astype(np.int32),
                "start": chunk_indices * capacity,
                "length": np.diff(chunk_offsets),
                "ids": to_binary_array(ids, chunk_offsets),
            }

    return map_partitions(
        select_id_and_text(spread(documents)),
        chunk_partition,
        "doc_id long, piece int, start long, length long, ids binary",
    )


class _PackingSlots:
    """The slots of a packing plan, indexed from 0 in order of chunk length."""

    def __init__(self, plan: list[Pattern]):
        runs, sequence_id = [], 0
        for chunks, repeats in plan:
            offset = 0
            for length, count in chunks:
                runs.append((length, sequence_id, offset, count, repeats))
                offset += length * count
            sequence_id += repeats
        self._runs = np.array(sorted(runs), np.int64).reshape(-1, 5)
        self._borders = lengths_to_offsets(self._runs[:, 3] * self._runs[:, 4])

    def locate(self, slots: pa.Array) -> pa.Array:
        """Return the sequence ID and offset of each slot."""
        slots = slots.to_numpy()
        run = np.searchsorted(self._borders, slots, side="right") - 1
        length, first_sequence, first_offset, count, _ = self._runs[run].T
        repeat, position = np.divmod(slots - self._borders[run], count)
        columns = [first_sequence + repeat, first_offset + position * length]
        return pa.StructArray.from_arrays(columns, ["sequence_id", "offset"])


def _assign_slots_by_length(df: DataFrame, histogram: np.ndarray) -> DataFrame:
    """Add ``seat``, a zero-based global slot index ordered by ``length``.

    Rows are ranked within buckets: one per length, with frequent lengths salted into several. The
    broadcast tables have at most one row per length plus a few per shuffle partition.
    """
    spark = df.sparkSession
    rows_per_bucket = math.ceil(
        max(1, histogram.sum()) / (_BUCKETS_PER_TASK * get_shuffle_partitions(spark))
    )
    salt_counts = pa.table(
        {
            "length": np.arange(len(histogram)),
            "shares": histogram // rows_per_bucket + 1,
        }
    )
    salt = pmod(xxhash64("row.doc_id", "row.piece"), "shares")
    salted = df.join(
        broadcast(spark.createDataFrame(salt_counts)), "length"
    ).withColumn("share", salt)

    bucket_keys = ["length", "share"]
    sizes = (
        salted.groupBy(bucket_keys)
        .count()
        .toArrow()
        .sort_by([(name, "ascending") for name in bucket_keys])
    )
    offsets = sizes.select(bucket_keys).append_column(
        "first_seat", [lengths_to_offsets(sizes["count"].to_numpy())[:-1]]
    )
    rank = (
        row_number().over(
            Window.partitionBy(bucket_keys).orderBy("row.doc_id", "row.piece")
        )
        - 1
    )
    ranked = salted.withColumn("place", rank).join(
        broadcast(spark.createDataFrame(offsets)), bucket_keys
    )
    return ranked.select("row", (col("first_seat") + col("place")).alias("seat"))


def pack_chunks(chunks: DataFrame, capacity: int) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and ``offset``, using few sequences of at most ``capacity`` tokens.

    ``chunks`` needs ``doc_id``, ``piece`` and ``length``. Other columns pass through a single shuffle;
    existing ``sequence_id`` and ``offset`` columns are replaced. Sequences are numbered from 0 and have no gaps.
    Chunks of equal length are ordered by hash and ID, and duplicate rows each get their own slot. Empty input
    returns no rows. Raises ``ValueError`` if a length is null or outside 1 to ``capacity``.
    """
    chunks = materialize(chunks.drop("sequence_id", "offset"), "pieces")
    histogram = np.zeros(capacity + 1, np.int64)
    length_or_zero = when(col("length").between(1, capacity), col("length")).otherwise(
        0
    )
    for length, count in chunks.groupBy(length_or_zero).count().collect():
        histogram[length] = count
    if histogram[0]:
        raise ValueError(
            f"{histogram[0]} pieces have no length between 1 and {capacity}"
        )

    slots = chunks.sparkSession.sparkContext.broadcast(
        _PackingSlots(plan_packing(histogram))
    )
    indexed = _assign_slots_by_length(
        chunks.select("length", struct("*").alias("row")), histogram
    )
    location = apply_arrow_udf(
        lambda slot_ids: slots.value.locate(slot_ids),
        "sequence_id long, offset long",
        "seat",
    )
    return indexed.select("row", location.alias("place")).select("row.*", "place.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per packed sequence: ``sequence_id``, the concatenated ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(sorted_chunks.alias("pieces"))
    return sequences.select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )
