"""Base classes for streaming jobs: query startup, backlog processing and batch replay."""

import json
import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from topuplens import filesystem
from topuplens.sinks.versioned import VersionedTable
from topuplens.sources.streams import LogSource

DEFAULT_BATCH_SECONDS = 1.0

# Applied to each streaming query unless already set on the session.
STREAM_DEFAULTS = {
    # Keep state on disk and checkpoint it as a changelog, so executor memory does not limit its size.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would cost an extra lookup per write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Let AQE coalesce the partitions of a small cached batch, so it is written as fewer files.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}

# On a mounted filesystem, the default checkpoint file manager spawns several processes per rename.
MOUNTED_CHECKPOINT_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}

# Serializes query startup, so that no query picks up another's config overrides.
_START_LOCK = threading.Lock()


class BatchKey(NamedTuple):
    """Identifies a micro-batch across replays. A new checkpoint gets a new stream ID and restarts at batch 0."""

    stream_id: str
    number: int

    @property
    def label(self) -> str:
        """The batch's commit label, which tables use as an idempotency key."""
        return f"{self.stream_id}.{self.number}"


class StreamJob(ABC):
    """A streaming job that consumes the log and maintains tables in its `output` directory.

    The checkpoint is stored there too, so a job recreated on that directory resumes where it stopped.
    """

    def __init__(self, spark: SparkSession, source: LogSource, output: str):
        self.spark = spark
        self.source = source
        self.output = output
        self.checkpoint = f"{output}/checkpoint"

    @abstractmethod
    def writer(self, log_df: DataFrame) -> DataStreamWriter:
        """Transform the log stream and configure its sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def starting_positions(self) -> DataFrame | None:
        """Return the starting offsets, or None to read from the earliest records."""
        return None

    def batch_to_replay(self) -> BatchKey | None:
        """Return the batch that a stopped job started but did not commit to its checkpoint, if any."""
        batch_id = filesystem.get_max_numeric_name(
            self.spark, f"{self.checkpoint}/offsets"
        )
        if batch_id is None or filesystem.exists(
            self.spark, f"{self.checkpoint}/commits/{batch_id}"
        ):
            return None
        return BatchKey(
            json.loads(filesystem.read_text(self.spark, f"{self.checkpoint}/metadata"))[
                "id"
            ],
            batch_id,
        )

    def stream_settings(self) -> dict[str, str]:
        """Return the Spark settings that apply only to this job's query."""
        # The state partition count is fixed on the first run, so Spark's default of 200 would be permanent.
        shuffle_conf = {
            "spark.sql.shuffle.partitions": str(
                self.spark.sparkContext.defaultParallelism
            )
        }
        is_mounted = filesystem.qualify_path(self.spark, self.checkpoint).startswith(
            "file:"
        )
        defaults = (
            STREAM_DEFAULTS
            | shuffle_conf
            | (MOUNTED_CHECKPOINT_DEFAULTS if is_mounted else {})
        )
        return {
            name: value
            for name, value in defaults.items()
            if self.spark.conf.get(name, None) is None
        }

    def start(
        self, batch_seconds: float = DEFAULT_BATCH_SECONDS, follow: bool = True
    ) -> StreamingQuery:
        """Start the query. Trigger every `batch_seconds` if `follow`, otherwise process available data and stop."""
        interval = f"{int(batch_seconds * 1000)} milliseconds"
        trigger = {"processingTime": interval} if follow else {"availableNow": True}
        log_df = self.source.stream(
            self.spark, self.starting_positions(), batch_seconds
        )
        writer = (
            self.writer(log_df)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
        )
        # A query copies the session config when it starts.
        with _START_LOCK, _override_spark_conf(self.spark, self.stream_settings()):
            return writer.start()

    def catch_up(self) -> DataFrame:
        """Process all available records under the usual rate limits and return the result."""
        self.start(follow=False).awaitTermination()
        return self.result()


class TableJob(StreamJob):
    """A streaming job that commits each micro-batch to versioned tables."""

    output_mode = "append"

    @abstractmethod
    def transform(self, log_df: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to `store`."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_key: BatchKey) -> None:
        """Write one micro-batch. The last batch may be replayed after a restart."""

    def open_table(self, name: str, schema: str, **options) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.output}/{name}", schema, **options)

    def writer(self, log_df: DataFrame) -> DataStreamWriter:
        def store_batch(batch_df: DataFrame, batch_id: int) -> None:
            stream_id = self.spark.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            self.store(batch_df, BatchKey(stream_id, batch_id))

        stream_df = self.transform(log_df)
        return stream_df.writeStream.outputMode(self.output_mode).foreachBatch(
            store_batch
        )


@contextmanager
def _override_spark_conf(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
