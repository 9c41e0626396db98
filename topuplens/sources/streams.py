"""File and Kafka streaming sources for the log. Both produce the recharge_log schema."""

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topuplens import filesystem
from topuplens.operators.joins import broadcast_if_small
from topuplens.operators.offsets import (
    EARLIEST_OFFSET,
    build_kafka_options,
    filter_unread_records,
)
from topuplens.sources.tables import (
    PARTITION_KEY,
    SCHEMAS,
    repartition_for_parsing,
    table_path,
)
from topuplens.workspace import resolve_output_folder

# Default rate limits. They split a backlog into many batches, so a restart reprocesses at most one.
MAX_RATE_PER_PARTITION = 5000
FILE_BYTES_PER_CORE_AND_BATCH = 256 * 1024 * 1024


class LogSource(Protocol):
    def stream(
        self,
        spark: SparkSession,
        offsets_df: DataFrame | None = None,
        batch_seconds: float = 1,
    ) -> DataFrame:
        """Stream records from `offsets_df` for the topics it lists, otherwise from the earliest offset."""

    def partitions(self, spark: SparkSession) -> DataFrame:
        """Return every partition, including idle ones, with the `first_offset` that reads it in full."""


@dataclass(frozen=True)
class FileLogSource:
    """A log source backed by a single Parquet file or a directory that receives new files."""

    path: str
    files_per_batch: int | None = None
    bytes_per_batch: int | None = None
    # Whether to repartition a single small file across all cores. Only worthwhile before parsing.
    spread: bool = True

    def stream(
        self,
        spark: SparkSession,
        offsets_df: DataFrame | None = None,
        batch_seconds: float = 1,
    ) -> DataFrame:
        reader = spark.readStream.schema(SCHEMAS["recharge_log"]).option(
            *self._limit(spark)
        )
        # By default, Spark ignores files more than a week older than the latest one.
        reader = reader.option("maxFileAge", "36500d")
        is_file = filesystem.is_file(spark, self.path)
        # The file source accepts only directories and globs; the glob {name} matches a single file.
        parent_dir, sep, name = self.path.rpartition("/")
        log_df = reader.parquet(
            f"{parent_dir}{sep}{{{name}}}" if is_file else self.path
        )
        if offsets_df is not None:
            log_df = filter_unread_records(log_df, offsets_df)
        return (
            repartition_for_parsing(log_df, scan=self.snapshot(spark))
            if is_file and self.spread
            else log_df
        )

    def partitions(self, spark: SparkSession) -> DataFrame:
        return (
            self.snapshot(spark)
            .groupBy(*PARTITION_KEY)
            .agg(F.min("record_offset").alias("first_offset"))
        )

    def snapshot(self, spark: SparkSession) -> DataFrame:
        """Read the currently available records as a batch DataFrame."""
        return spark.read.schema(SCHEMAS["recharge_log"]).parquet(self.path)

    def _limit(self, spark: SparkSession) -> tuple[str, int]:
        if self.files_per_batch:
            return "maxFilesPerTrigger", self.files_per_batch
        num_cores = spark.sparkContext.defaultParallelism
        return (
            "maxBytesPerTrigger",
            self.bytes_per_batch or num_cores * FILE_BYTES_PER_CORE_AND_BATCH,
        )


def get_retained_log_source(data_dir: str, spread: bool = True) -> FileLogSource:
    """Return a streaming source for the recharge_log table in `data_dir`."""
    return FileLogSource(table_path(data_dir, "recharge_log"), spread=spread)


@dataclass(frozen=True)
class KafkaLogSource:
    """A log source backed by Kafka topics. Requires Spark's Kafka connector, spark-sql-kafka-0-10.

    Spark rate-limits the whole batch and divides the limit among partitions in proportion to their
    lag, so the per-partition limit is multiplied by `partitions_per_topic`.
    """

    servers: str
    topics: Sequence[str]
    partitions_per_topic: int
    records_per_partition_second: int = MAX_RATE_PER_PARTITION
    # Additional connector options, such as kafka.security.protocol or failOnDataLoss.
    options: Mapping[str, str] = field(default_factory=dict)
    # The connector's data source format name.
    connector: str = "kafka"

    def stream(
        self,
        spark: SparkSession,
        offsets_df: DataFrame | None = None,
        batch_seconds: float = 1,
    ) -> DataFrame:
        # minPartitions splits the offset range of a hot partition across several tasks.
        default_options = {"minPartitions": spark.sparkContext.defaultParallelism}
        stream_dfs = [
            spark.readStream.format(self.connector)
            .options(**(default_options | options))
            .load()
            for options in self.reader_options(offsets_df, batch_seconds)
        ]
        return to_log_records(reduce(DataFrame.unionByName, stream_dfs))

    def partitions(self, spark: SparkSession) -> DataFrame:
        """Discover partitions with a query from the latest offsets, which reports them all but reads no backlog."""
        options = self._options(
            subscribe=",".join(self.topics), startingOffsets="latest"
        )
        probe_query = (
            spark.readStream.format(self.connector)
            .options(**options)
            .load()
            .writeStream.format("noop")
            .option(
                "checkpointLocation", resolve_output_folder(spark, "partition_probe")
            )
            .trigger(availableNow=True)
            .start()
        )
        probe_query.awaitTermination()
        end_offsets = json.loads(probe_query.lastProgress.json)["sources"][0][
            "endOffset"
        ]
        rows = [
            (topic, int(partition), EARLIEST_OFFSET)
            for topic in end_offsets
            for partition in end_offsets[topic]
        ]
        return spark.createDataFrame(
            rows, "topic string, partition_id bigint, first_offset bigint"
        )

    def reader_options(
        self, offsets_df: DataFrame | None, batch_seconds: float
    ) -> list[dict[str, str]]:
        """Build options for up to two readers: one for topics with stored offsets, one for new topics."""

        def max_offsets_per_trigger(num_partitions: int) -> str:
            return str(
                math.ceil(
                    self.records_per_partition_second * num_partitions * batch_seconds
                )
            )

        reader_configs, new_topics = [], list(self.topics)
        if offsets_df is not None:
            topic_offsets_df = offsets_df.filter(F.col("topic").isin(new_topics))
            if resume_options := build_kafka_options(
                topic_offsets_df.withColumn("group_id", F.lit(""))
            ).first():
                assignment = json.loads(resume_options.assignment_json)
                new_topics = [topic for topic in new_topics if topic not in assignment]
                reader_configs.append(
                    self._options(
                        assign=resume_options.assignment_json,
                        startingOffsets=resume_options.offsets_json,
                        maxOffsetsPerTrigger=max_offsets_per_trigger(
                            resume_options.partition_count
                        ),
                    )
                )
        if new_topics:
            reader_configs.append(
                self._options(
                    subscribe=",".join(new_topics),
                    startingOffsets="earliest",
                    maxOffsetsPerTrigger=max_offsets_per_trigger(
                        self.partitions_per_topic * len(new_topics)
                    ),
                )
            )
        return reader_configs

    def _options(self, **overrides: str) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options, **overrides}


@dataclass(frozen=True)
class BoundedLog:
    """Limits a source to selected partitions and exclusive end offsets, so a job stops at a set position."""

    source: LogSource
    ends: DataFrame

    @classmethod
    def of(cls, source: LogSource, end_offsets_df: DataFrame) -> "BoundedLog":
        """Bound `source` using one row per partition. A null `until_offset` leaves that partition unbounded."""
        return cls(
            source,
            broadcast_if_small(
                end_offsets_df.selectExpr(*PARTITION_KEY, "until_offset AS end_offset")
            ),
        )

    def stream(
        self,
        spark: SparkSession,
        offsets_df: DataFrame | None = None,
        batch_seconds: float = 1,
    ) -> DataFrame:
        log_df = self.source.stream(spark, offsets_df, batch_seconds).join(
            self.ends, list(PARTITION_KEY)
        )
        return log_df.filter("end_offset IS NULL OR record_offset < end_offset").drop(
            "end_offset"
        )

    def partitions(self, spark: SparkSession) -> DataFrame:
        return self.source.partitions(spark).join(
            self.ends, list(PARTITION_KEY), "left_semi"
        )


def to_log_records(kafka_df: DataFrame) -> DataFrame:
    """Rename and cast the Kafka source columns to match the recharge_log schema."""
    return kafka_df.selectExpr(
        "topic",
        "bigint(`partition`) AS partition_id",
        "`offset` AS record_offset",
        "`timestamp` AS appended_at",
        "string(key) AS msg_key",
        "string(value) AS payload",
    )
