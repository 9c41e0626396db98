"""The recharge monitor, which aggregates the log stream into running counters and commits offsets."""

import logging
import re
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topuplens import filesystem
from topuplens.operators import counters, offsets
from topuplens.operators.backlog import find_blocking_records
from topuplens.operators.digest import LogSummary, prepare_summary_input, digest_of
from topuplens.operators.orders import (
    BAD_RECORD_ERROR,
    classify_records,
    fail_on_bad_records,
)
from topuplens.sinks.records import CounterTable, QuarantineTable
from topuplens.sinks.versioned import VersionedTable
from topuplens.sources.inputs import read_log_for_parsing
from topuplens.sources.streams import LogSource, get_retained_log_source
from topuplens.sources.tables import (
    MONITOR_GROUP,
    PARTITION_KEY,
    read_table,
    table_path,
)
from topuplens.streaming.base import BatchKey, TableJob
from topuplens.streaming.dictionary import DictionarySnapshot
from topuplens.threads import run_uninterruptibly, run_concurrently
from topuplens.workspace import resolve_output_folder

logger = logging.getLogger(__name__)

# A batch's offset commit label includes the offset table version that its checkpoint started from.
BATCH_COMMIT_PATTERN = re.compile(r"[0-9a-f-]{36}\.\d+(\.from-(?P<version>\d+))?")


@dataclass(frozen=True)
class MonitorSettings:
    source: LogSource
    # Path to a tab-separated text file, or a Parquet table of its lines.
    dictionary: str
    # Directory for the counter, offset and quarantine tables and the checkpoint.
    output: str
    group_id: str = MONITOR_GROUP
    # Fail on a bad record instead of quarantining it.
    fail_fast: bool = False
    # Pick up dictionary changes in the next batch, without a restart.
    refresh_dictionary: bool = False
    # When resuming from stored offsets, consume partitions with no offset instead of reporting them.
    adopt_partitions: bool = False

    @classmethod
    def for_tables(cls, data_dir: str, output: str, **options) -> "MonitorSettings":
        """Create settings that read the log and the dictionary from the tables in `data_dir`."""
        dictionary = table_path(data_dir, "province_lines")
        return cls(get_retained_log_source(data_dir), dictionary, output, **options)


class Monitor(TableJob):
    """Adds each batch's aggregates to the counters at all four grains, then commits its end offsets.

    All four grains are committed atomically. Every commit carries the batch label, so replay is
    idempotent: it completes missing writes without double counting. There is no watermark, so an
    order counts toward its own day and minute however late it arrives.

    Stopping the query waits for the in-flight batch, leaving counters and offsets consistent.

    The offset table is the source of truth at startup. After any write to it outside a batch, the
    monitor starts a new checkpoint from the table and keeps incrementing the same counters.
    """

    def __init__(self, spark: SparkSession, settings: MonitorSettings):
        super().__init__(spark, settings.source, settings.output)
        self.settings = settings
        self.dictionary = DictionarySnapshot(
            spark, settings.dictionary, settings.refresh_dictionary
        )
        self.counters = CounterTable(spark, f"{self.output}/counters")
        self.offsets = self.open_table(
            "offsets",
            f"{offsets.LEDGER_SCHEMA}, orders bigint",
            fold=offsets.fold_ledger,
        )
        self.quarantine = QuarantineTable(spark, f"{self.output}/quarantine")
        self._known_partitions: DataFrame | None = None
        self._choose_checkpoint()

    def tables(self) -> list[VersionedTable]:
        return [self.counters, self.offsets, self.quarantine]

    def assume_partitions(self, partitions_df: DataFrame) -> None:
        """Use the given source partitions instead of discovering them at every start.

        Partition discovery on a file source scans the whole log, so runs over the same files can share a list.
        """
        self._known_partitions = partitions_df

    def take_over(self, stored_offsets_df: DataFrame) -> None:
        """Seed the offset table from another deployment's offsets, unless it is already initialized."""
        if not self.offsets.version:
            self._replace_offsets(offsets.to_ledger_entries(stored_offsets_df))

    def reposition(self, positions_df: DataFrame, keep_others: bool = True) -> None:
        """Move a stopped monitor's offsets for the given partitions forward or backward in one commit.

        Reprocessed records are counted again. If `keep_others` is false, the group's other rows are deleted.
        """
        updates_df = self._of_group(
            positions_df.selectExpr(*PARTITION_KEY, "until_offset AS edited")
        )
        joined_df = self.offsets.read().join(
            updates_df, list(offsets.OFFSET_KEY), "full"
        )
        if not keep_others:
            joined_df = joined_df.filter(
                F.isnotnull("edited") | (F.col("group_id") != self.settings.group_id)
            )
        merged_df = joined_df.withColumn(
            "until_offset", F.coalesce("edited", "until_offset")
        )
        self._replace_offsets(merged_df.fillna(0, ["records", "orders"]))

    def starting_positions(self) -> DataFrame | None:
        """Return the group's offsets as of checkpoint creation, or None if it started without any.

        They are saved with the checkpoint so that a replayed batch contains the same records.
        """
        positions_table = self._kept_positions()
        checkpoint_exists = filesystem.exists(self.spark, f"{self.checkpoint}/metadata")
        if self.offsets.version and not checkpoint_exists:
            stored_df = offsets.get_group_offsets(
                self.offsets.read(), self.settings.group_id
            )
            unassigned_df = offsets.unassigned_partitions(self._partitions(), stored_df)
            if self.settings.adopt_partitions:
                positions_table.replace(
                    stored_df.unionByName(offsets.to_earliest_offsets(unassigned_df))
                )
            else:
                run_concurrently(
                    self.spark,
                    lambda: positions_table.replace(stored_df),
                    lambda: self._report(unassigned_df),
                )
        return positions_table.read() if positions_table.version else None

    def transform(self, log_df: DataFrame) -> DataFrame:
        classified_df = classify_records(log_df)
        return prepare_summary_input(
            fail_on_bad_records(classified_df)
            if self.settings.fail_fast
            else classified_df
        )

    def store(self, batch_df: DataFrame, batch: BatchKey) -> None:
        run_uninterruptibly(self.spark, lambda: self._store(batch_df, batch))

    def store_counters(self, increments_df: DataFrame, batch: BatchKey) -> None:
        self.counters.append(
            counters.to_counter_writes(increments_df, self.now()), batch.label
        )

    def store_offsets(self, batch: BatchKey) -> None:
        """Commit the offsets prepared during the counter write, once the counters are stored."""
        self.offsets.commit_prepared()

    def has_offsets_of(self, batch: BatchKey) -> bool:
        return self.offsets.has(self._offsets_label(batch))

    def result(self) -> DataFrame:
        """Return the counters that have not expired."""
        unexpired_df = self.counters.read().filter(counters.is_live_at(self.now()))
        return unexpired_df.select(*counters.COUNTER_KEY_COLUMNS, "counter_value")

    def now(self) -> Column:
        """Return the current time, used to write and expire minute keys."""
        return F.current_timestamp()

    def _choose_checkpoint(self) -> None:
        batch_match = BATCH_COMMIT_PATTERN.fullmatch(self.offsets.last_label)
        self._begun_from = (
            int(batch_match["version"] or 0) if batch_match else self.offsets.version
        )
        self._suffix = f".from-{self._begun_from}" if self._begun_from else ""
        self.checkpoint = f"{self.output}/checkpoint{self._suffix}"

    def _partitions(self) -> DataFrame:
        return (
            self.source.partitions(self.spark)
            if self._known_partitions is None
            else self._known_partitions
        )

    def _kept_positions(self) -> VersionedTable:
        return VersionedTable(
            self.spark,
            f"{self.checkpoint}/starting_positions",
            offsets.POSITIONS_SCHEMA,
        )

    def _offsets_label(self, batch: BatchKey) -> str:
        return batch.label + self._suffix

    def _replace_offsets(self, ledger_df: DataFrame) -> None:
        batch = self.batch_to_replay()
        if batch and self.counters.has(batch.label) and not self.has_offsets_of(batch):
            raise RuntimeError(
                f"batch {batch.number} is counted but lacks its offsets; run it before changing them"
            )
        self.offsets.replace(ledger_df)
        self._choose_checkpoint()

    def _of_group(self, df: DataFrame) -> DataFrame:
        return df.withColumn("group_id", F.lit(self.settings.group_id))

    def _with_idle_partitions(self, ranges_df: DataFrame) -> DataFrame:
        """On a checkpoint's first batch, add a row for every assigned partition so a successor consumes it."""
        if self.offsets.version > self._begun_from:
            return ranges_df
        first_offsets_df = self._partitions().selectExpr(
            *PARTITION_KEY, "first_offset AS record_offset"
        )
        if (positions_table := self._kept_positions()).version:
            first_offsets_df = offsets.filter_unread_records(
                first_offsets_df, positions_table.read()
            )
        idle_df = self._of_group(
            first_offsets_df.withColumnRenamed("record_offset", "until_offset")
        )
        return offsets.fold_ledger(
            ranges_df.unionByName(offsets.to_ledger_entries(idle_df))
        )

    def _store(self, batch_df: DataFrame, batch: BatchKey) -> None:
        with digest_of(batch_df) as summary:
            run_concurrently(
                self.spark,
                lambda: self._count_orders(summary, batch),
                lambda: self._set_aside(summary, batch),
                lambda: self._prepare_offsets(summary, batch),
            )
            if summary.record_count:
                self.store_offsets(batch)
            counts = (summary.record_count, summary.order_count, summary.reject_count)
            logger.info(
                "batch %d: %d records, %d orders, %d in quarantine",
                batch.number,
                *counts,
            )

    def _count_orders(self, summary: LogSummary, batch: BatchKey) -> None:
        if summary.order_count:
            self.store_counters(
                counters.to_counter_increments(summary.kpis, self.dictionary.current()),
                batch,
            )

    def _set_aside(self, summary: LogSummary, batch: BatchKey) -> None:
        if summary.reject_count:
            self.quarantine.append(summary.rejects, batch.label)

    def _prepare_offsets(self, summary: LogSummary, batch: BatchKey) -> None:
        if summary.record_count:
            self.offsets.prepare(
                self._with_idle_partitions(self._of_group(summary.ranges)),
                self._offsets_label(batch),
            )

    def _report(self, unassigned_df: DataFrame) -> None:
        report_table = VersionedTable(
            self.spark, f"{self.output}/unread_partitions", unassigned_df.schema
        )
        report_table.replace(unassigned_df)
        if count := report_table.read().count():
            logger.warning(
                "partitions without an offset stay unread: %d, see %s",
                count,
                report_table.path,
            )


def recharge_monitor_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the monitor from the earliest record in the log and return the stored counters."""
    settings = MonitorSettings.for_tables(
        data_dir, resolve_output_folder(spark, "monitor", output)
    )
    return Monitor(spark, settings).catch_up()


def recharge_monitor_resume(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Resume the monitor from its consumer group's stored offsets and return the counters it adds.

    New offsets are committed to a copy of the offset table, `output`/offsets. Partitions skipped
    because they have no stored offset are listed in `output`/unread_partitions.
    """
    settings = MonitorSettings.for_tables(
        data_dir, resolve_output_folder(spark, "monitor", output)
    )
    monitor = Monitor(spark, settings)
    monitor.take_over(read_table(spark, data_dir, "stored_offsets"))
    return monitor.catch_up()


def stream_dictionary_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    dictionary: str | None = None,
) -> DataFrame:
    """Run the monitor with dictionary refresh enabled and return its province counters.

    `dictionary` (a text file, or the province_lines table by default) is checked before each batch.
    A new name applies from that batch onward; existing counts remain under the old name.
    """
    settings = MonitorSettings(
        get_retained_log_source(data_dir),
        dictionary or table_path(data_dir, "province_lines"),
        resolve_output_folder(spark, "monitor", output),
        refresh_dictionary=True,
    )
    return Monitor(spark, settings).catch_up().filter(counters.IS_PROVINCE_KEY)


def recharge_monitor_strict(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the monitor in fail-fast mode and report where each partition is blocked by a bad record."""
    output = resolve_output_folder(spark, "monitor", output)
    try:
        Monitor(
            spark, MonitorSettings.for_tables(data_dir, output, fail_fast=True)
        ).catch_up()
    except StreamingQueryException as exc:
        if not (error_match := BAD_RECORD_ERROR.search(str(exc))):
            raise
        logger.warning("the monitor is blocked by a %s", error_match[0])
    return find_blocking_records(read_log_for_parsing(spark, data_dir))
