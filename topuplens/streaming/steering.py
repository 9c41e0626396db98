"""Offset management for the monitor: skip bad records, rewind to a timestamp or hand over to a successor."""

from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from topuplens.functions.expressions import named_exprs
from topuplens.operators import offsets
from topuplens.operators.orders import extract_rejects
from topuplens.sources.streams import BoundedLog
from topuplens.sources.tables import (
    PARTITION_KEY,
    read_log,
    read_table,
    repartition_for_parsing,
)
from topuplens.streaming.monitor import Monitor, MonitorSettings
from topuplens.workspace import truncate_lineage, resolve_output_folder

DEFAULT_HANDOVER_TIME = datetime(2024, 3, 1, tzinfo=UTC)
DEFAULT_REWIND_TIME = datetime(2024, 3, 8, tzinfo=UTC)


def skip_next_bad_record(log_df: DataFrame, positions_df: DataFrame) -> DataFrame:
    """Return the offset just past the first bad record at or after each position, if there is one."""
    unread_df = offsets.filter_unread_records(log_df, positions_df).join(
        positions_df, list(PARTITION_KEY), "left_semi"
    )
    bad_records_df = extract_rejects(repartition_for_parsing(unread_df, scan=log_df))
    return bad_records_df.groupBy(*PARTITION_KEY).agg(
        *named_exprs(until_offset="min(record_offset) + 1")
    )


def _build_bounded_monitor(
    spark: SparkSession, settings: MonitorSettings, end_offsets_df: DataFrame
) -> Monitor:
    return Monitor(
        spark, replace(settings, source=BoundedLog.of(settings.source, end_offsets_df))
    )


def recharge_monitor_reposition(
    spark: SparkSession, data_dir: str, rewind_to: datetime = DEFAULT_REWIND_TIME
) -> DataFrame:
    """Run an offset reset drill: read up to the stored offsets, skip the next bad records, then rewind.

    All three runs start from the offset table and increment the same counters. As in production, the
    result therefore excludes skipped records and double counts those reprocessed from `rewind_to`.
    Only partitions with a stored offset are read, and the drill always uses a new directory.
    """
    log_df = read_log(spark, data_dir)
    stored_offsets_df = read_table(spark, data_dir, "stored_offsets")
    settings = MonitorSettings.for_tables(
        data_dir, resolve_output_folder(spark, "reposition_drill")
    )
    end_offsets_df = truncate_lineage(
        offsets.get_group_offsets(stored_offsets_df, settings.group_id)
    )

    initial_monitor = _build_bounded_monitor(spark, settings, end_offsets_df)
    partitions_df = truncate_lineage(initial_monitor.source.partitions(spark))
    initial_monitor.assume_partitions(partitions_df)
    initial_monitor.take_over(stored_offsets_df)
    initial_monitor.reposition(offsets.to_earliest_offsets(end_offsets_df))
    initial_monitor.catch_up()

    monitor = _build_bounded_monitor(
        spark,
        settings,
        end_offsets_df.selectExpr(*PARTITION_KEY, "bigint(NULL) AS until_offset"),
    )
    monitor.assume_partitions(partitions_df)
    monitor.reposition(skip_next_bad_record(log_df, end_offsets_df))
    monitor.catch_up()
    monitor.reposition(
        offsets.get_offsets_for_time(log_df, rewind_to).join(
            end_offsets_df, list(PARTITION_KEY), "left_semi"
        )
    )
    return monitor.catch_up()


def recharge_monitor_handover(
    spark: SparkSession, data_dir: str, handover_at: datetime = DEFAULT_HANDOVER_TIME
) -> DataFrame:
    """Run a handover drill: read up to `handover_at`, then resume a successor from the offset table alone.

    Returns each partition's handover offset and the record and order counts before and after it, to
    verify that partitions idle until the handover are not lost. The drill always uses a new directory.
    """
    log_df = read_log(spark, data_dir)
    settings = MonitorSettings.for_tables(
        data_dir, resolve_output_folder(spark, "handover_drill")
    )
    end_offsets_df = settings.source.partitions(spark).join(
        offsets.get_offsets_for_time(log_df, handover_at), list(PARTITION_KEY), "left"
    )
    _build_bounded_monitor(spark, settings, truncate_lineage(end_offsets_df)).catch_up()

    successor = Monitor(spark, settings)
    handover_offsets_df = successor.offsets.read()
    successor.reposition(
        offsets.get_group_offsets(handover_offsets_df, settings.group_id)
    )
    successor.catch_up()
    before_df = handover_offsets_df.selectExpr(
        *PARTITION_KEY,
        "until_offset AS handover_offset",
        "records AS records_before",
        "orders AS orders_before",
    )
    return (
        successor.offsets.read()
        .join(before_df, list(PARTITION_KEY), "left")
        .fillna(0, ["records_before", "orders_before"])
        .selectExpr(
            *(*PARTITION_KEY, "handover_offset", "until_offset"),
            *("records_before", "records - records_before AS records_after"),
            *("orders_before", "orders - orders_before AS orders_after"),
        )
    )
