"""Distributed counting of repeated n-grams for hosts that are too large for a single task.

Pages are parsed once, in the task that reads them, and saved in shards of bounded size (identified by the ``share``
column). The shards are not shuffled again: any side input a step needs is sent to the bucket that holds the shard.

Most token n-grams occur in only one shard and can be counted locally, so shards first exchange short prefixes of
their 64-bit n-gram hashes. Only when another shard has the same prefix is the full hash sent, along with its local
document frequency, to the task that aggregates that hash range for the host. Equal hashes have equal prefixes, so
no repeated n-gram is missed. Results are returned in the order in which the values were sent.
"""

import pickle
from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    posexplode,
    shiftleft,
    shiftright,
    spark_partition_id,
    struct,
)

from casemill.llm.arrays import lengths_to_offsets
from casemill.llm.outlines import Outline, Tokens
from casemill.llm.sections import memberships
from casemill.llm.tasks import slice_batches, map_groups, map_partitions
from casemill.operators.skew import broadcast_lookup
from casemill.session import Saver, materialize_bucketed

# Each hash range is handled by one task and holds about this many shards' worth of n-grams.
_SHARDS_PER_RANGE = 4

# Shards are stored and read in bundles of about this many full shards. A shard id is a bundle id plus a 10-bit index.
_SHARDS_PER_BUNDLE = 8
_SHARD_INDEX_BITS = 10
_BUCKET_BYTES = 2**25

_HASH_RANGE_SCHEMA = "host string, share long, range long, hashes binary"

_IDENTITIES_TYPE = pa.list_(pa.struct([("key", pa.binary()), ("variant", pa.binary())]))


def serialize(value) -> bytes:
    """Pickle ``value`` and compress it with zstd."""
    content = pickle.dumps(value, pickle.HIGHEST_PROTOCOL)
    return len(content).to_bytes(8) + pa.Codec("zstd", compression_level=3).compress(
        content, asbytes=True
    )


def unpacked(content: bytes):
    """Deserialize bytes produced by :func:`serialize`."""
    return pickle.loads(pa.decompress(content[8:], int.from_bytes(content[:8]), "zstd"))


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with nulls."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def given(group: pa.Table, column: str) -> list:
    """Return the non-null values of ``column`` from rows combined by :func:`union_by_name`."""
    return group[column].drop_null().to_pylist()


def _iter_numbered_shards(
    batches: Iterator[pa.RecordBatch], share_bytes: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    bundle_id = shard_index = bundle_bytes = 0
    for batch in batches:
        host_offsets = lengths_to_offsets(
            [len(list(rows)) for _, rows in groupby(batch["host"].to_pylist())]
        )
        for shard in slice_batches(
            (batch[start:end] for start, end in pairwise(host_offsets)),
            "html",
            share_bytes,
        ):
            if (
                bundle_bytes >= _SHARDS_PER_BUNDLE * share_bytes
                or shard_index == 2**_SHARD_INDEX_BITS
            ):
                bundle_id = bundle_id + 1
                shard_index = 0
                bundle_bytes = 0
            yield (bundle_id << _SHARD_INDEX_BITS) + shard_index, shard
            shard_index = shard_index + 1
            bundle_bytes = bundle_bytes + shard["html"].nbytes


def _parse_shards(
    batches: Iterator[pa.RecordBatch], share_bytes: int
) -> Iterator[dict]:
    for shard_id, shard in _iter_numbered_shards(batches, share_bytes):
        pages = list(
            map(Outline.of, shard["html"].to_pylist(), shard["folders"].to_pylist())
        )
        yield {
            "host": shard["host"][:1],
            "share": [shard_id],
            "shares": shard["shares"][:1],
            # A prefix space over twice the host's size in bytes keeps accidental collisions rare.
            "prefix_bits": [
                (shard["shares"][0].as_py() * share_bytes).bit_length() + 1
            ],
            "identities": pa.array(
                [[(page.key, page.variant) for page in pages]], _IDENTITIES_TYPE
            ),
            "memberships": pa.array([memberships(pages)], _IDENTITIES_TYPE),
            "unmarked": [
                any(
                    passage.article is None
                    for page in pages
                    for passage in page.passages
                )
            ],
            "addresses": [serialize(shard.select(["page_id", "url"]).to_pydict())],
            "tokens": [serialize(Tokens.of(pages).compact())],
            "layouts": [serialize([page.with_items([]) for page in pages])],
        }


def save_shards(
    pages_df: DataFrame, share_bytes: int, shard_count: int = 0
) -> DataFrame:
    """Parse pages and save one row per shard, each covering about ``share_bytes`` of a host's HTML.

    Each row holds the pages' serialized ``addresses``, ``tokens`` and ``layouts``. The table is bucketed by
    ``bundle``, with enough buckets for about ``shard_count`` full shards.
    """
    identities_ddl = "array<struct<key binary, variant binary>>"
    metadata_ddl = f"shares long, prefix_bits long, identities {identities_ddl}, memberships {identities_ddl}, unmarked boolean"
    schema = f"host string, share long, {metadata_ddl}, addresses binary, tokens binary, layouts binary"
    parsed_df = map_partitions(
        pages_df.sortWithinPartitions("host"),
        partial(_parse_shards, share_bytes=share_bytes),
        schema,
    )
    shards_df = parsed_df.withColumn(
        "share", shiftleft(spark_partition_id().cast("long"), 40) + col("share")
    )
    bucket_count = max(
        2 * pages_df.sparkSession.sparkContext.defaultParallelism,
        shard_count * share_bytes // _BUCKET_BYTES,
    )
    return materialize_bucketed(
        union_with_bundle_id(shards_df), "shares", "bundle", bucket_count
    )


def load_shard_tokens(shard: dict) -> Tokens:
    """Deserialize the token stream of a saved shard's pages."""
    return Tokens.restored(*unpacked(shard["tokens"]))


def union_with_bundle_id(*dfs: DataFrame) -> DataFrame:
    """Combine ``dfs`` with :func:`union_by_name` and add a ``bundle`` column derived from the shard id."""
    return union_by_name(*dfs).withColumn(
        "bundle", shiftright("share", _SHARD_INDEX_BITS)
    )


def make_shard_mapper(
    func: Callable[[dict, pa.Table], dict],
) -> Callable[[pa.Table, pa.Table], dict]:
    """Build a mapper that calls ``func`` on each shard in a bundle, passing that shard's side input rows."""

    def map_bundle(shards: pa.Table, side_input: pa.Table) -> dict:
        side_input = side_input.sort_by("share")
        shard_ids = shards["share"].to_numpy()
        spans = zip(
            shards.to_pylist(),
            *np.searchsorted(
                side_input["share"].to_numpy(), [shard_ids, shard_ids + 1]
            ),
        )
        results = pa.concat_tables(
            pa.table(func(shard, side_input[start:end])) for shard, start, end in spans
        )
        return dict(zip(results.column_names, results.combine_chunks().columns))

    return map_bundle


def select_distinct_pages(shards_df: DataFrame, identities_col: str) -> DataFrame:
    """Deduplicate ``identities_col`` entries by host and key, returning each shard's kept indices as ``counted``."""
    pages_df = shards_df.select(
        "host", "share", posexplode(identities_col).alias("place", "page")
    )
    deduped_df = pages_df.groupBy("host", "page.key").agg(
        F.min(struct("page.variant", "share", "place")).alias("first")
    )
    return (
        deduped_df.select("host", "first.*")
        .groupBy("host", "share")
        .agg(collect_list("place").alias("counted"))
    )


def get_distinct_page_indices(side_input: pa.Table) -> list[int]:
    """Return the page indices in a shard's :func:`select_distinct_pages` row, or an empty list if it has none."""
    return [index for indices in given(side_input, "counted") for index in indices]


def count_doc_frequencies(
    doc_indices: np.ndarray, hashes: np.ndarray, included_docs: list[int]
) -> tuple[np.ndarray, ...]:
    """Return the sorted unique ``hashes``, their document frequencies in ``included_docs`` and the inverse indices."""
    hashes, inverse = np.unique_inverse(hashes)
    doc_count = doc_indices.max(initial=0) + 1
    hash_doc_keys = np.sort(
        (inverse * doc_count + doc_indices)[
            np.isin(np.arange(doc_count), included_docs)[doc_indices]
        ]
    )
    return (
        hashes,
        np.bincount(
            hash_doc_keys[np.diff(hash_doc_keys, prepend=-1) > 0] // doc_count,
            minlength=len(hashes),
        ),
        inverse,
    )


def _serialize_hashes(hashes: np.ndarray) -> bytes:
    """Delta-encode sorted hashes and transpose the bytes so that the mostly zero high bytes are contiguous."""
    return serialize(
        np.diff(hashes, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()
    )


def _deserialize_hashes(content: bytes) -> np.ndarray:
    return (
        np.frombuffer(unpacked(content), np.uint8)
        .reshape(8, -1)
        .T.flatten()
        .view(np.uint64)
        .cumsum()
    )


def _downcast_counts(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(int(counts.max(initial=0))))


def _partition_by_hash_range(
    shard: dict, hashes: np.ndarray, hash_bits: int, doc_freqs: np.ndarray | None = None
) -> dict:
    """Split a shard's sorted ``hashes`` of width ``hash_bits``, and any ``doc_freqs``, into one row per hash range."""
    range_width = np.uint64(
        2 ** (hash_bits - 1) // (1 + shard["shares"] // _SHARDS_PER_RANGE) + 1
    )
    range_ids, sizes = np.unique(
        (hashes >> np.uint64(1)) // range_width, return_counts=True
    )
    parts = [slice(*span) for span in pairwise(lengths_to_offsets(sizes))]
    rows = {
        "host": pa.array([shard["host"]] * len(parts), pa.string()),
        "share": np.full(len(parts), shard["share"], np.int64),
        "range": range_ids.astype(np.int64),
        "hashes": pa.array(
            [_serialize_hashes(hashes[part]) for part in parts], pa.binary()
        ),
    }
    if doc_freqs is not None:
        rows["holders"] = pa.array(
            [serialize(_downcast_counts(doc_freqs[part])) for part in parts],
            pa.binary(),
        )
    return rows


def _merge_range_results(side_input: pa.Table, column: str) -> np.ndarray:
    """Concatenate a shard's per-range results from ``column``, in the order in which the values were sent."""
    rows = side_input.select(["range", column]).drop_null().sort_by("range")
    return np.concatenate([np.zeros(0, bool), *map(unpacked, given(rows, column))])


def _count_hash_prefixes(
    shard: dict, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique prefixes of ``hashes`` and the number of hashes with each prefix."""
    return np.unique(hashes >> np.uint64(64 - shard["prefix_bits"]), return_counts=True)


def _find_shared_prefixes(group: pa.Table) -> dict:
    shard_prefixes = [_deserialize_hashes(part) for part in given(group, "hashes")]
    _, inverse, shard_counts = np.unique(
        np.concatenate(shard_prefixes), return_inverse=True, return_counts=True
    )
    parts = np.split(
        (shard_counts > 1)[inverse],
        lengths_to_offsets([len(part) for part in shard_prefixes])[1:-1],
    )
    return {name: group[name] for name in ("share", "range")} | {
        "common": [serialize(part) for part in parts]
    }


def _sum_ngram_counts(group: pa.Table) -> dict:
    doc_freqs = [unpacked(part) for part in given(group, "holders")]
    _, inverse = np.unique_inverse(
        np.concatenate([_deserialize_hashes(part) for part in given(group, "hashes")])
    )
    totals = _downcast_counts(np.bincount(inverse, np.concatenate(doc_freqs)))[inverse]
    parts = np.split(
        totals, lengths_to_offsets([len(part) for part in doc_freqs])[1:-1]
    )
    return {name: group[name] for name in ("share", "range")} | {
        "totals": [serialize(part) for part in parts]
    }


def _aggregate_by_hash_range(partial_counts_df: DataFrame) -> DataFrame:
    return map_groups(
        partial_counts_df,
        ["host", "range"],
        _sum_ngram_counts,
        "share long, range long, totals binary",
    )


def _count_local_frequencies(
    shard: dict, side_input: pa.Table, page_indices: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return :func:`count_doc_frequencies` for a shard, plus a mask of the unique hashes other shards may contain."""
    hashes, doc_freqs, inverse = count_doc_frequencies(
        page_indices, hashes, get_distinct_page_indices(side_input)
    )
    return (
        hashes,
        doc_freqs,
        inverse,
        np.repeat(
            _merge_range_results(side_input, "common"),
            _count_hash_prefixes(shard, hashes)[1],
        ),
    )


def aggregate_ngram_counts(
    shards_df: DataFrame, distinct_pages_df: DataFrame, ngram_size: int, save: Saver
) -> DataFrame:
    """Count cross-shard n-grams over the distinct pages, producing side input for :func:`get_host_doc_frequencies`."""

    def get_ngrams(shard: dict) -> tuple[np.ndarray, np.ndarray]:
        return load_shard_tokens(shard).runs(ngram_size)[1:]

    def emit_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for shard in (row for batch in batches for row in batch.to_pylist()):
            yield _partition_by_hash_range(
                shard,
                _count_hash_prefixes(shard, get_ngrams(shard)[1])[0],
                shard["prefix_bits"],
            )

    def emit_shared_hashes(shard: dict, side_input: pa.Table) -> dict:
        hashes, doc_freqs, _, shared_mask = _count_local_frequencies(
            shard, side_input, *get_ngrams(shard)
        )
        return _partition_by_hash_range(
            shard, hashes[shared_mask], 64, doc_freqs[shared_mask]
        )

    tokens_df = shards_df.select(
        "bundle", "host", "share", "shares", "prefix_bits", "tokens"
    )
    prefixes_df = map_partitions(tokens_df, emit_prefixes, _HASH_RANGE_SCHEMA)
    shared_prefixes_df = save(
        map_groups(
            prefixes_df,
            ["host", "range"],
            _find_shared_prefixes,
            "share long, range long, common binary",
        )
    )
    partial_counts_df = map_groups(
        tokens_df,
        ["bundle"],
        make_shard_mapper(emit_shared_hashes),
        f"{_HASH_RANGE_SCHEMA}, holders binary",
        union_with_bundle_id(distinct_pages_df, shared_prefixes_df),
    )
    return union_by_name(
        shared_prefixes_df, save(_aggregate_by_hash_range(partial_counts_df))
    )


def get_host_doc_frequencies(
    shard: dict, side_input: pa.Table, page_indices: np.ndarray, hashes: np.ndarray
) -> np.ndarray:
    """Count the host's distinct pages that contain each of a shard's n-grams, given their page indices and hashes."""
    _, doc_freqs, inverse, shared_mask = _count_local_frequencies(
        shard, side_input, page_indices, hashes
    )
    doc_freqs[shared_mask] = _merge_range_results(side_input, "totals")
    return doc_freqs[inverse]


def _emit_section_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for shard in (row for batch in batches for row in batch.to_pylist()):
        ngrams = unpacked(shard["section_runs"])
        hashes, doc_freqs, _ = count_doc_frequencies(
            ngrams.members, ngrams.hashes, shard["counted"] or []
        )
        yield _partition_by_hash_range(shard, hashes, 64, doc_freqs)


def aggregate_section_counts(
    shards_df: DataFrame, distinct_memberships_df: DataFrame
) -> DataFrame:
    """Count the host's distinct section memberships that contain each n-gram in a shard's ``section_runs``."""
    ngrams_df = shards_df.select("host", "share", "shares", "section_runs")
    ngrams_df = ngrams_df.join(
        broadcast_lookup(distinct_memberships_df, "share", "counted"), "share", "left"
    )
    return _aggregate_by_hash_range(
        map_partitions(
            ngrams_df, _emit_section_ngrams, f"{_HASH_RANGE_SCHEMA}, holders binary"
        )
    )


def lookup_section_counts(hashes: np.ndarray, side_input: pa.Table) -> np.ndarray:
    """Look up the aggregated count in ``side_input`` for each of a shard's section n-gram ``hashes``."""
    return _merge_range_results(side_input, "totals").astype(np.int64)[
        np.unique_inverse(hashes)[1]
    ]


def max_frequency_per_token(
    token_count: int, starts: np.ndarray, doc_freqs: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Return, for each token, the maximum document frequency of the n-grams that cover it."""
    max_freqs = np.ones(token_count, np.int64)
    window_size = 1
    max_freqs[starts] = doc_freqs
    while step := min(window_size, ngram_size - window_size):
        max_freqs[step:], window_size = (
            np.maximum(max_freqs[step:], max_freqs[:-step]),
            window_size + step,
        )
    return max_freqs
