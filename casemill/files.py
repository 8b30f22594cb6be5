"""Helpers for directories and small JSON files, such as run records, on any Hadoop-compatible filesystem."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, datetime, timezone
from itertools import count

from pyspark.sql import SparkSession


def _resolve_filesystem(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, so it resolves the same way without Spark's configuration."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in ``directory``, excluding marker and hidden files."""
    fs, hadoop_path = _resolve_filesystem(spark, directory)
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a randomly named directory under ``parent`` and delete only that directory on exit."""
    path = f"{parent}/scratch-{uuid.uuid4().hex}"
    fs, temp_dir = _resolve_filesystem(spark, path)
    fs.mkdirs(temp_dir)
    try:
        yield path
    finally:
        fs.delete(temp_dir, True)


def to_json(content: dict) -> str:
    """Serialize ``content`` as indented JSON, with dates and timestamps in ISO format."""
    return json.dumps(
        content,
        indent=2,
        default=lambda v: v.isoformat() if isinstance(v, date) else str(v),
    )


def read_json(spark: SparkSession, path: str) -> dict:
    """Read a JSON object from a file."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file atomically, failing if it already exists."""
    parent_dir = path.rpartition("/")[0]
    fs, temp_path = _resolve_filesystem(
        spark, f"{parent_dir}/_draft-{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    target_path = _resolve_filesystem(spark, path)[1]
    if fs.exists(target_path) or not fs.rename(temp_path, target_path):
        raise FileExistsError(path)


def write_json(spark: SparkSession, path: str, content: dict) -> None:
    """Write a JSON object to a new file atomically."""
    write_bytes(spark, path, to_json(content).encode())


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, consistent with all warehouse timestamps."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def make_timestamped_path(spark: SparkSession, parent: str, run_time: datetime) -> str:
    """Return an unused ``YYYYMMDD_HHMMSS`` path under ``parent``, adding a numeric suffix on collision."""
    base_path = f"{parent}/{run_time:%Y%m%d_%H%M%S}"
    candidates = (
        base_path if suffix == 1 else f"{base_path}_{suffix}" for suffix in count(1)
    )
    return next(path for path in candidates if not exists(spark, path))
