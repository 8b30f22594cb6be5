"""Sharded storage for raw token ids, with a perfect hash index for constant-time document lookup.

A store is a directory on a file system accessible to both Spark and PyArrow:

- ``shards/*.ids`` contain only little-endian token ids, concatenated in ascending ``doc_id`` order.
  Ids are 16-bit if the vocabulary fits, otherwise 32-bit.
- ``index/*.mph`` each cover one hash partition of the keys. They contain the byte length of a minimal
  perfect hash, the hash itself, and one slot per key with its fingerprint, offset, shard and token count.
- ``manifest.json`` is written last and lists the committed files. Each task attempt writes to a unique
  file name, so orphaned files from a lost executor are never read.
"""

import json
import math
import re
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import lru_cache, partial
from itertools import pairwise
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from casemill.files import exists, qualify_path, write_json
from casemill.llm.arrays import to_binary_array, lengths_to_offsets, splitmix64
from casemill.llm.perfect_hash import PerfectHash
from casemill.llm.tables import select_id_and_text
from casemill.llm.tasks import slice_batches, map_groups, map_partitions
from casemill.llm.tokenizing import (
    ENCODE_BYTES,
    TOKEN_ID_DTYPE,
    Encoder,
    LibraryEncoder,
)
from casemill.session import scratch_tables, get_shuffle_partitions

KEYS_PER_INDEX_FILE = 2**16

_SLOT_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("offset", "<i8"), ("shard", "<i4"), ("n_tokens", "<i4")]
)
_LOCATION_SCHEMA = "doc_id long, shard int, offset long, n_tokens int"
_FILE_LOCATION_SCHEMA = f"{_LOCATION_SCHEMA}, file string"
_PAYLOAD_SCHEMA = "doc_id long, start long, ids binary"
_LENGTH_BYTES = 8
_SPARK_HASH_SEED = 42
_IDS_PER_READ = 2**20


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    uri = (
        location
        if location.startswith("/")
        else quote(re.sub("^s3[an]:", "s3:", location), safe="/:@")
    )
    return FileSystem.from_uri(uri)


def _open_output_stream(location: str) -> pa.NativeFile:
    filesystem, path = _resolve_filesystem(location)
    filesystem.create_dir(path.rpartition("/")[0])
    return filesystem.open_output_stream(path)


def _open_input_file(location: str) -> pa.NativeFile:
    filesystem, path = _resolve_filesystem(location)
    return filesystem.open_input_file(path)


def _index_partition_id(num_partitions: int) -> Column:
    return pmod(xxhash64("doc_id"), lit(num_partitions)).alias("part")


def _runs(*columns: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of consecutive rows with equal values in all ``columns``."""
    boundaries = (
        np.flatnonzero(np.any([np.diff(column) != 0 for column in columns], axis=0)) + 1
    )
    return (
        slice(start, end) for start, end in pairwise([0, *boundaries, len(columns[0])])
    )


@lru_cache(maxsize=1024)
def _load_perfect_hash(index_file: str) -> tuple[PerfectHash, int]:
    """Return an index file's perfect hash and the byte offset of its slots. Safe to cache: the file is immutable."""
    with _open_input_file(index_file) as file:
        length = int.from_bytes(file.read(_LENGTH_BYTES), "little")
        return PerfectHash.from_bytes(file.read(length)), _LENGTH_BYTES + length


@dataclass(frozen=True)
class TokenStore:
    """A persisted token store. ``shard_starts`` holds each shard's global token offset; empty files are None."""

    root: str
    id_type: str
    shard_files: list[str | None]
    shard_starts: list[int]
    index_files: list[str | None]

    @classmethod
    def open(cls, root: str) -> "TokenStore":
        """Open the store at an absolute path or URI. Does not require a Spark session."""
        with _open_input_file(f"{root}/manifest.json") as file:
            return cls(**json.loads(file.read()) | {"root": root})

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids, or None, using one index read, one shard read and no Spark session."""
        key = np.array([doc_id], "<i8")
        _, slots = self._find(
            xxh64_intdigest(key.tobytes(), _SPARK_HASH_SEED) % len(self.index_files),
            key,
        )
        return (
            self._read(slots["shard"][0], slots["offset"][0], slots["n_tokens"][0])
            if len(slots)
            else None
        )

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``start`` (global token offset) and 32-bit ``ids`` per distinct ``doc_id`` in ``keys``.

        Null and unknown keys are dropped. Keys are repartitioned by index file and then by shard,
        where reads of adjacent documents are coalesced.
        """
        store = keys.sparkSession.sparkContext.broadcast(self)
        distinct_keys = keys.select(col("doc_id").cast("long")).dropna().distinct()
        with_partition_id = distinct_keys.select(
            "*", _index_partition_id(len(self.index_files))
        )
        by_index_file = with_partition_id.repartition("part").sortWithinPartitions(
            "part"
        )
        locations = map_partitions(
            by_index_file,
            lambda batches: store.value._locations(batches),
            _LOCATION_SCHEMA,
        )
        # An explicit partition count stops Spark coalescing these narrow rows into a few tasks that do all the reads.
        by_shard = locations.repartitionById(
            len(self.shard_files), "shard"
        ).sortWithinPartitions("shard", "offset")
        return map_partitions(
            by_shard, lambda batches: store.value._payloads(batches), _PAYLOAD_SCHEMA
        )

    def _find(
        self, partition_id: int, keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up ``keys`` in one index file and return the matching keys and their slots."""
        if self.index_files[partition_id] is None:
            return keys[:0], np.empty(0, _SLOT_DTYPE)
        index_file = f"{self.root}/{self.index_files[partition_id]}"
        perfect_hash, slots_offset = _load_perfect_hash(index_file)
        slot_indices = perfect_hash.slots(keys).clip(min=0)
        first_slot = int(slot_indices.min())
        num_slots = int(np.ptp(slot_indices)) + 1
        with _open_input_file(index_file) as file:
            buffer = file.read_at(
                num_slots * _SLOT_DTYPE.itemsize,
                slots_offset + first_slot * _SLOT_DTYPE.itemsize,
            )
        slots = np.frombuffer(buffer, _SLOT_DTYPE)[slot_indices - first_slot]
        is_match = slots["fingerprint"] == splitmix64(keys)
        return keys[is_match], slots[is_match]

    def _read(self, shard: int, offset: int, count: int) -> np.ndarray:
        itemsize = np.dtype(self.id_type).itemsize
        with _open_input_file(f"{self.root}/{self.shard_files[shard]}") as file:
            return np.frombuffer(
                file.read_at(int(count) * itemsize, int(offset) * itemsize),
                self.id_type,
                count,
            )

    def _locations(self, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            keys = batch["doc_id"].to_numpy()
            partition_ids = batch["part"].to_numpy()
            for run in _runs(partition_ids):
                matched_keys, slots = self._find(partition_ids[run.start], keys[run])
                yield {"doc_id": matched_keys} | {
                    name: slots[name].copy() for name in ("shard", "offset", "n_tokens")
                }

    def _payloads(self, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            shards, offsets, token_counts = (
                batch[name].to_numpy() for name in ("shard", "offset", "n_tokens")
            )
            batch_offsets = lengths_to_offsets(token_counts)[:-1]
            for run in _runs(
                shards, offsets - batch_offsets, batch_offsets // _IDS_PER_READ
            ):
                shard = shards[run.start]
                doc_offsets = lengths_to_offsets(token_counts[run])
                ids = self._read(shard, offsets[run.start], doc_offsets[-1]).astype(
                    TOKEN_ID_DTYPE
                )
                starts = self.shard_starts[shard] + offsets[run]
                yield {
                    "doc_id": batch["doc_id"][run],
                    "start": starts,
                    "ids": to_binary_array(ids, doc_offsets),
                }


def _write_shard(
    batches: Iterator[pa.RecordBatch],
    root: str,
    encoder: Encoder,
    end_id: int,
    id_type: str,
) -> Iterator[dict]:
    """Deduplicate and encode a partition's sorted documents into one shard file, yielding their locations."""
    slices = slice_batches(batches, "text", ENCODE_BYTES)
    batch = next(slices, None)
    if batch is None:
        return
    shard = TaskContext.get().partitionId()
    file_name = f"shards/{shard:05d}-{uuid.uuid4().hex}.ids"
    tokens_written = 0
    last_key = None
    with _open_output_stream(f"{root}/{file_name}") as file:
        while batch is not None:
            keys = batch["doc_id"].to_numpy()
            deduplicated = batch.filter(
                np.concatenate([[keys[0] != last_key], keys[1:] != keys[:-1]])
            )
            ids, doc_offsets = encoder.encode(deduplicated["text"], end_id)
            file.write(ids.astype(id_type).view(np.uint8))
            yield {
                "doc_id": deduplicated["doc_id"],
                "shard": np.full(len(deduplicated), shard, np.int32),
                "offset": tokens_written + doc_offsets[:-1],
                "n_tokens": np.diff(doc_offsets).astype(np.int32),
                "file": pa.repeat(file_name, len(deduplicated)),
            }
            batch, tokens_written, last_key = (
                next(slices, None),
                tokens_written + len(ids),
                keys[-1],
            )


def _write_index_file(locations: pa.Table, root: str) -> dict:
    partition_id = locations["part"][0].as_py()
    keys = locations["doc_id"].to_numpy()
    perfect_hash = PerfectHash.build(keys)
    slots = np.empty(len(keys), _SLOT_DTYPE)
    slot_indices = perfect_hash.slots(keys)
    slots["fingerprint"][slot_indices] = splitmix64(keys)
    for field in ("shard", "offset", "n_tokens"):
        slots[field][slot_indices] = locations[field].to_numpy()
    file_name = f"index/{partition_id:05d}-{uuid.uuid4().hex}.mph"
    header = perfect_hash.to_bytes()
    with _open_output_stream(f"{root}/{file_name}") as file:
        file.write(
            len(header).to_bytes(_LENGTH_BYTES, "little") + header + slots.tobytes()
        )
    return {"part": [partition_id], "file": [file_name]}


def write_token_store(
    documents: DataFrame,
    root: str,
    tokenizer_path: str,
    end_id: int,
    keys_per_index_file: int = KEYS_PER_INDEX_FILE,
) -> TokenStore:
    """Encode each ``text`` in full, append ``end_id`` and write a new store with one shard per shuffle partition.

    A null or empty text is stored as just ``end_id``. Rows are deduplicated by ``doc_id``, keeping the
    first text in sort order; rows with a null ``doc_id`` are dropped. Empty input produces an empty
    store. Other columns are ignored. Only file names and totals are collected to the driver.
    """
    spark = documents.sparkSession
    root, num_shards = qualify_path(spark, root), get_shuffle_partitions(spark)
    if exists(spark, f"{root}/manifest.json"):
        raise FileExistsError(root)
    encoder = spark.sparkContext.broadcast(LibraryEncoder(tokenizer_path))
    id_type = (
        "<u2"
        if max(end_id, *Tokenizer.from_file(tokenizer_path).get_vocab().values())
        < 2**16
        else "<u4"
    )

    valid_docs = select_id_and_text(documents).dropna(subset="doc_id")
    sorted_docs = valid_docs.repartitionByRange(
        num_shards, "doc_id"
    ).sortWithinPartitions("doc_id", "text")
    write_results = map_partitions(
        sorted_docs,
        lambda batches: _write_shard(batches, root, encoder.value, end_id, id_type),
        _FILE_LOCATION_SCHEMA,
    )
    with scratch_tables(spark) as materialize:
        locations = materialize(write_results)
        shard_files, shard_sizes, total_keys = [None] * num_shards, [0] * num_shards, 0
        for shard, file, num_keys, num_tokens in (
            locations.groupBy("shard", "file")
            .agg(F.count("*"), F.sum("n_tokens"))
            .collect()
        ):
            shard_files[shard], shard_sizes[shard], total_keys = (
                file,
                num_tokens,
                total_keys + num_keys,
            )

        # Use a power of two so that signed and unsigned hashes map to the same partition.
        num_partitions = 2 ** math.ceil(
            math.log2(max(1, total_keys / keys_per_index_file))
        )
        index_entries = locations.drop("file").select(
            "*", _index_partition_id(num_partitions)
        )
        index = map_groups(
            index_entries,
            ["part"],
            partial(_write_index_file, root=root),
            "part long, file string",
        )
        file_by_partition = dict(index.collect())

    index_files = [
        file_by_partition.get(partition_id) for partition_id in range(num_partitions)
    ]
    store = TokenStore(
        root,
        id_type,
        shard_files,
        lengths_to_offsets(shard_sizes)[:-1].tolist(),
        index_files,
    )
    write_json(spark, f"{root}/manifest.json", asdict(store))
    return store
