"""Write a stream to a store with exactly-once semantics."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from casemill.files import read_json
from casemill.schemas import INPUT_TABLES
from casemill.session import session_settings, create_small_df
from casemill.sources.store import Store

# Process a large backlog in batches of this size, so that a failure reprocesses at most one batch.
BATCH_BYTES = 2**40

# Every shuffle partition of a streaming aggregation writes state files in every batch, even if it is empty.
SUMMARY_PARTITIONS = 4


def stream_table(
    spark: SparkSession, data_dir: str, table: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read an input table as a file stream, oldest files first."""
    # The default maxFileAge silently skips files more than a week older than the newest one.
    reader = spark.readStream.schema(INPUT_TABLES[table]).options(
        maxFileAge="36500d", maxBytesPerTrigger=batch_bytes
    )
    # The file source requires a directory unless given a glob pattern, which can also match a single file.
    return reader.parquet(f"{data_dir}/{{{table}.parquet}}")


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and the function that writes each of its micro-batches to a store.

    After a restart, Spark replays the last batch from the checkpoint with the same batch ID. The
    store commits that ID together with the batch's changes, so no batch is applied twice.
    """

    stream: DataFrame
    apply: Callable[[Store, DataFrame], object]
    output_mode: str = "append"
    partitions: int | None = None

    @classmethod
    def summarising(cls, aggregated_df: DataFrame, table: str) -> "StreamJob":
        """Create a job that overwrites ``table`` with a low-cardinality streaming aggregation on every batch."""
        return cls(
            aggregated_df,
            lambda store, batch_df: store.replace(table, batch_df),
            "complete",
            SUMMARY_PARTITIONS,
        )

    def process(self, root: str, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the store at ``root``, unless it is already committed."""
        store = Store(batch_df.sparkSession, root)
        stream_id = read_json(store.spark, f"{root}/checkpoint/metadata")["id"]
        if store.progress.get("stream_id", stream_id) != stream_id:
            raise RuntimeError(
                f"the checkpoint in {root} is not the one that its tables were written with"
            )
        if batch_id <= store.progress.get("batch_id", -1):
            # Stateful operators commit their state only if the batch is executed.
            batch_df.write.format("noop").mode("append").save()
            return
        self.apply(store, batch_df)
        store.progress.update(stream_id=stream_id, batch_id=batch_id)
        store.publish(action="stream batch")

    def start(self, root: str, **trigger) -> StreamingQuery:
        """Start or resume the job on the store at ``root``, with a trigger such as ``processingTime="1 minute"``."""
        writer = self.stream.writeStream.outputMode(self.output_mode).trigger(**trigger)
        writer = writer.option("checkpointLocation", f"{root}/checkpoint").foreachBatch(
            partial(self.process, root)
        )
        # A streaming query copies the session configuration when it starts.
        conf_overrides = (
            {"spark.sql.shuffle.partitions": str(self.partitions)}
            if self.partitions
            else {}
        )
        with session_settings(self.stream.sparkSession, conf_overrides):
            return writer.start()

    def catch_up(self, root: str) -> Store:
        """Process all available data, stop, and return the store. Its tables are empty if no batch has run yet."""
        self.start(root, availableNow=True).awaitTermination()
        store = Store(self.stream.sparkSession, root)
        if not store.version:
            self.apply(store, create_small_df(store.spark, [], self.stream.schema))
        return store
