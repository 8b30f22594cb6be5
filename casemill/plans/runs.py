"""Run options, phase orchestration and run records shared by the local and cloud pipelines.

Phases exchange only file paths, so each can run independently and a failed run can be resumed.
"""

import logging
import time
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime

from pyspark.sql import SparkSession

from casemill import __version__, files
from casemill.sources.extracts import validate_format, write_extract
from casemill.sources.mock import mock_feed
from casemill.sources.tables import Feed

logger = logging.getLogger(__name__)

SUCCESS, FAILED = "SUCCESS", "FAILED"
PHASES = ("extract", "transform", "load")
MODES = {"full": PHASES} | {phase: (phase,) for phase in PHASES}

_HANDOVER_KEYS = ("extract_path", "customers_path", "complaints_path")


@dataclass(frozen=True)
class RunOptions:
    """Configuration for a pipeline run.

    Attributes:
        output: Folder for extracts, transformed files and run records.
        store: Warehouse root path, required by the load phase.
        phases: Consecutive phases to run, such as ``MODES["full"]``.
        data_dir: Folder with the raw tables to extract and, optionally, the two lookup tables.
        mock_records: Number of mock complaints to generate, with outcomes, instead of reading ``data_dir``.
        extract_path: Input path for a run that starts at the transform phase.
        customers_path: Customers input path for a run that starts at the load phase.
        complaints_path: Complaints input path for a run that starts at the load phase.
        extract_format: json or csv; the cloud rules require json.
        keep_store: Append to the local warehouse instead of truncating it first.
        strict_dates: Fail the cloud transform on any unparseable date.
        as_of: Reference time for ages, tenures and load timestamps.
        seed: Random seed for mock data.
    """

    output: str
    store: str | None = None
    phases: tuple[str, ...] = PHASES
    data_dir: str | None = None
    mock_records: int | None = None
    extract_path: str | None = None
    customers_path: str | None = None
    complaints_path: str | None = None
    extract_format: str = "json"
    keep_store: bool = False
    strict_dates: bool = False
    as_of: datetime = field(default_factory=files.utc_now)
    seed: int = 0

    def __post_init__(self):
        validate_format(self.extract_format)
        if self.phases not in (*MODES.values(), PHASES[:2], PHASES[1:]):
            raise ValueError(f"phases must be consecutive ones of {PHASES}")
        first_phase = self.phases[0]
        if first_phase == "extract" and (self.mock_records is None) == (
            not self.data_dir
        ):
            raise ValueError("the extract needs either data_dir or mock_records")
        if first_phase == "transform" and not self.extract_path:
            raise ValueError("the transform needs extract_path")
        if first_phase == "load" and not (self.customers_path and self.complaints_path):
            raise ValueError("the load needs customers_path and complaints_path")
        if "load" in self.phases and not self.store:
            raise ValueError("the load needs store")

    @property
    def is_mock(self) -> bool:
        """Whether the run uses mock data; only then may the load generate mock resolutions."""
        return self.mock_records is not None

    @classmethod
    def to_resume(cls, spark: SparkSession, record_path: str) -> "RunOptions":
        """Build options to resume a run from its failed phase, reusing the saved outputs."""
        record = files.read_json(spark, record_path)
        if record["status"] != FAILED:
            raise ValueError(f"the run in {record_path} did not fail")
        config = record["options"]
        remaining_phases = tuple(
            config["phases"][config["phases"].index(record["failed_phase"]) :]
        )
        return cls(
            **config
            | {
                "phases": remaining_phases,
                "as_of": datetime.fromisoformat(config["as_of"]),
            }
        )


Phase = Callable[[SparkSession, RunOptions], dict]


@contextmanager
def timed(record: dict) -> Iterator[dict]:
    """Store the block's timing and status in ``record``. Exceptions are recorded and re-raised."""
    record.update(status=FAILED, started_at=files.utc_now())
    start = time.monotonic()
    try:
        yield record
        record["status"] = SUCCESS
    except Exception as error:
        record["error"] = str(error)
        raise
    finally:
        record.update(
            ended_at=files.utc_now(), duration_seconds=time.monotonic() - start
        )


def extract(spark: SparkSession, options: RunOptions, rules: str) -> dict:
    """Run the extract phase: write out the raw tables, or a mock feed generated for ``rules``."""
    if options.is_mock:
        feed = mock_feed(
            spark, options.mock_records, rules, options.as_of, options.seed
        )
    else:
        feed = Feed.from_folder(spark, options.data_dir).spread()
    return write_extract(
        feed, f"{options.output}/extracted", options.extract_format, files.utc_now()
    )


def new_transform_folder(spark: SparkSession, output: str) -> str:
    """Return a new timestamped folder path for transformed files."""
    return files.make_timestamped_path(spark, f"{output}/transformed", files.utc_now())


def save_transform_record(spark: SparkSession, folder: str, **tables: dict) -> dict:
    """Save and return transform metadata: timestamp, version, and each table's path, counts and report."""
    record = {"transformed_at": files.utc_now(), "version": __version__}
    record |= {
        f"{name}_path": f"{folder}/{name}" for name in tables if name in Feed._fields
    } | tables
    files.write_json(spark, f"{folder}/transform.json", record)
    return record


def run_phases(
    spark: SparkSession, options: RunOptions, phases: Mapping[str, Phase]
) -> dict:
    """Run the selected phases, stopping at the first failure, then save and return the run or error record."""
    record: dict = {"phases": {}}
    try:
        with timed(record):
            for name in options.phases:
                logger.info("starting the %s phase", name)
                with timed(record["phases"].setdefault(name, {})) as result:
                    result.update(phases[name](spark, options))
                options = replace(
                    options,
                    **{key: result[key] for key in _HANDOVER_KEYS if key in result},
                )
    except Exception:
        record["failed_phase"] = list(record["phases"])[-1]
        logger.exception("the %s phase failed", record["failed_phase"])

    folder = files.make_timestamped_path(
        spark, f"{options.output}/runs", record["started_at"]
    )
    record["options"] = asdict(options)
    record["record_path"] = (
        f"{folder}/{'run' if record['status'] == SUCCESS else 'error'}.json"
    )
    files.write_json(spark, record["record_path"], record)
    return record
