"""A fault injection drill that verifies the monitor's crash recovery on real storage."""

import logging
import math

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from topuplens.sources.streams import FileLogSource, get_retained_log_source
from topuplens.sources.tables import table_path
from topuplens.streaming.base import BatchKey
from topuplens.streaming.monitor import Monitor, MonitorSettings
from topuplens.workspace import resolve_output_folder

logger = logging.getLogger(__name__)

FILES_PER_CORE_AND_BATCH = 2


class InjectedFailure(Exception):
    """Raised to simulate a crash during a recovery drill."""


class FaultInjectingMonitor(Monitor):
    """Commits `whole_batches` batches, then fails between the next counter write and offset commit."""

    def __init__(
        self, spark: SparkSession, settings: MonitorSettings, whole_batches: int
    ):
        super().__init__(spark, settings)
        self._batches_left = whole_batches
        self._has_stopped = False

    def store_offsets(self, batch: BatchKey) -> None:
        if not self._batches_left:
            self._has_stopped = True
            raise InjectedFailure(
                f"stopped before storing the offsets of batch {batch.number}"
            )
        self._batches_left -= 1
        super().store_offsets(batch)

    def run_until_stop(self) -> None:
        try:
            self.catch_up()
        except StreamingQueryException:
            if not self._has_stopped:
                raise
            logger.info("the drill has stopped the monitor")


def split_into_batches(
    spark: SparkSession, source: FileLogSource, num_batches: int
) -> tuple[FileLogSource, int]:
    """Return a source with the same records in about `num_batches` batches, and the actual batch count.

    Batches read whole files, so a log with too few files is first copied into smaller ones. A large
    log is split into more batches than requested to cap the batch size.
    """
    num_cores = spark.sparkContext.defaultParallelism
    log_df, path = source.snapshot(spark), source.path
    num_files = len(log_df.inputFiles())
    if num_files < num_batches:
        path = resolve_output_folder(spark, "log_segments")
        log_df.write.option(
            "maxRecordsPerFile", math.ceil(log_df.count() / num_batches / num_cores)
        ).parquet(path)
        num_files = len(FileLogSource(path).snapshot(spark).inputFiles())
    files_per_batch = min(
        math.ceil(num_files / num_batches), FILES_PER_CORE_AND_BATCH * num_cores
    )
    return FileLogSource(path, files_per_batch), math.ceil(num_files / files_per_batch)


def recharge_monitor_crash_recovery(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Crash the monitor between a counter write and its offset commit, then restart it.

    The returned counters match an uninterrupted run: the restart replays the failed batch and counts
    it exactly once. The drill always uses a new directory, isolated from production counters.
    """
    source, batches = split_into_batches(
        spark, get_retained_log_source(data_dir), batches
    )
    dictionary = table_path(data_dir, "province_lines")
    settings = MonitorSettings(
        source, dictionary, resolve_output_folder(spark, "recovery_drill")
    )
    FaultInjectingMonitor(spark, settings, whole_batches=batches // 2).run_until_stop()
    return Monitor(spark, settings).catch_up()
