"""Operational jobs for consumers: offset management, lag monitoring and batch audits."""

from pyspark.sql import DataFrame, SparkSession

from topuplens.operators import backlog, batches, lag_history, offsets, traffic
from topuplens.sinks.versioned import VersionedTable
from topuplens.sources.inputs import read_dictionary, read_orders
from topuplens.sources.streams import MAX_RATE_PER_PARTITION
from topuplens.sources.tables import MONITOR_GROUP, read_log, read_table
from topuplens.workspace import resolve_output_folder


def starting_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a stream reader's partition assignment and starting offsets from each group's stored offsets."""
    return offsets.build_kafka_options(read_table(spark, data_dir, "stored_offsets"))


def offset_commit_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the latest commit for each key and write a new version of the offset table."""
    updated = offsets.apply_commits(
        read_table(spark, data_dir, "stored_offsets"),
        read_table(spark, data_dir, "batch_ranges"),
    )
    table = VersionedTable(
        spark, resolve_output_folder(spark, "offsets", output), updated.schema
    )
    table.replace(updated)
    return table.read()


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each consumer group's lag and flag where a restart would skip records or be out of range."""
    return backlog.compute_consumer_lag(
        read_log(spark, data_dir), read_table(spark, data_dir, "stored_offsets")
    )


def consumer_lag_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each group's lag in records after every batch, to show whether it is catching up."""
    return lag_history.compute_lag_history(
        read_log(spark, data_dir), read_table(spark, data_dir, "batch_ranges")
    )


def rate_capped_backlog_ranges(
    spark: SparkSession, data_dir: str, records_per_batch: int = MAX_RATE_PER_PARTITION
) -> DataFrame:
    """Split the retained log into batch offset ranges that respect the rate limit."""
    return backlog.split_offset_ranges(read_log(spark, data_dir), records_per_batch)


def offsets_rewind_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the starting offsets and the volume to reprocess when replaying the log from each date."""
    return backlog.find_rewind_offsets(read_log(spark, data_dir))


def offset_holes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List offset gaps in the retained log, to distinguish lost records from skipped ones."""
    return backlog.find_offset_gaps(read_log(spark, data_dir))


def offset_range_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps and overlaps between the offset ranges of a consumer's consecutive batches."""
    return offsets.find_range_discontinuities(
        read_table(spark, data_dir, "batch_ranges")
    )


def replay_miscount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the error in daily order counts and amounts caused by replays and skipped offsets."""
    return batches.reconcile_batch_counts(
        read_orders(spark, data_dir),
        offsets.get_offset_ranges(read_log(spark, data_dir)),
        read_table(spark, data_dir, "batch_ranges"),
    )


def counter_corrections(
    spark: SparkSession, data_dir: str, group_id: str = MONITOR_GROUP
) -> DataFrame:
    """Compute the increments that correct the counters for replays and skipped offsets."""
    return batches.compute_counter_corrections(
        read_log(spark, data_dir),
        read_table(spark, data_dir, "batch_ranges"),
        read_dictionary(spark, data_dir),
        group_id,
    )


def batch_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size, partition skew and wait time of each past batch, for tuning the rate limit."""
    return batches.profile_batch_load(
        read_log(spark, data_dir), read_table(spark, data_dir, "batch_ranges")
    )


def intake_headroom(
    spark: SparkSession, data_dir: str, records_per_second: int = MAX_RATE_PER_PARTITION
) -> DataFrame:
    """Compare each partition's daily peak records per second with the rate limit."""
    return traffic.find_peak_throughput(read_log(spark, data_dir), records_per_second)


def partition_key_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find skewed partitions and check whether a single hot message key is the cause."""
    return traffic.compute_partition_skew(read_log(spark, data_dir))


def batch_counter_increments(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    group_id: str = MONITOR_GROUP,
) -> DataFrame:
    """Rebuild the counter increments of each past batch. Rewriting a batch overwrites its previous rows."""
    increments = batches.compute_batch_increments(
        read_orders(spark, data_dir),
        read_table(spark, data_dir, "batch_ranges"),
        read_dictionary(spark, data_dir),
        group_id,
    )
    path = resolve_output_folder(spark, "batch_increments", output)
    table = VersionedTable(spark, path, increments.schema, slice_by=["batch_time"])
    table.append(increments)
    return table.read()
