"""Helpers for running NumPy and Arrow code in Spark tasks on size-bounded batches of text."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from casemill.llm.tables import sanitize_text
from casemill.session import distribute_package

# Intermediate arrays are tens of times larger than the input text.
SLICE_BYTES = 2**21

# Sending a batch to Python holds several copies of it outside the executor heap.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8_000_000


def prepare_session(spark: SparkSession) -> None:
    """Distribute this package to the executors and cap the Arrow batch size, unless a limit is already set."""
    distribute_package(spark)
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def slice_by_bytes(values: pa.Array, target_bytes: int = SLICE_BYTES) -> list[slice]:
    """Return consecutive slices of ``values`` of about ``target_bytes`` each, without splitting any value."""
    slice_ids = (
        np.cumsum(pc.binary_length(values).fill_null(0).to_numpy(), dtype=np.int64)
        // target_bytes
    )
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
    return [slice(start, end) for start, end in pairwise([*starts, len(values)])]


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    target_bytes: int = SLICE_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` with :func:`slice_by_bytes` on ``column``, releasing unused memory after each slice."""
    for batch in batches:
        for chunk in slice_by_bytes(batch[column], target_bytes):
            yield batch[chunk]
            for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
                pool.release_unused()


def map_partitions(
    rows: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterable[dict]],
    schema,
) -> DataFrame:
    """Apply ``compute`` to each partition's Arrow batches. It must yield dictionaries of columns."""
    prepare_session(rows.sparkSession)
    return rows.mapInArrow(
        lambda batches: map(pa.record_batch, compute(batches)), schema
    )


def map_groups(
    rows: DataFrame,
    keys: list[str],
    compute: Callable[..., dict],
    schema: str,
    beside: DataFrame | None = None,
) -> DataFrame:
    """Apply ``compute``, which returns a dictionary of columns, to each group. ``keys`` must bound the group size.

    If ``beside`` is given, it is cogrouped on the same keys and its rows are passed as a second argument.
    """
    prepare_session(rows.sparkSession)
    grouped = rows.groupBy(*keys)
    if beside is None:
        return grouped.applyInArrow(lambda group: pa.table(compute(group)), schema)
    return grouped.cogroup(beside.groupBy(*keys)).applyInArrow(
        lambda left, right: pa.table(compute(left, right)), schema
    )


def apply_arrow_udf(
    compute: Callable[..., pa.Array], return_type: str, *columns: Column | str
) -> Column:
    """Apply ``compute`` to batches of ``columns`` as an Arrow UDF with the given ``return_type``."""
    prepare_session(SparkSession.active())
    return arrow_udf(lambda *arrays: compute(*arrays), return_type)(*columns)


def apply_text_udf(
    compute: Callable[[pa.Array], pa.Array], return_type: str, text: Column | str
) -> Column:
    """Like :func:`apply_arrow_udf` for a text column. ``compute`` receives size-bounded slices with no nulls."""
    return apply_arrow_udf(
        lambda texts: pa.concat_arrays(
            [compute(texts[chunk]) for chunk in slice_by_bytes(texts)]
        ),
        return_type,
        sanitize_text(text),
    )
