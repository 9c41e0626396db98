"""Consumer lag history: each group's unread record count at each of its batch times.

Joining every batch to its pending records would be quadratic in how long a group is stalled.
Instead, the count is derived from three running sums:

    pending = at or above the offset - arrived after the batch + below the offset and arrived after the batch

The last term is rarely nonzero, as it requires clock skew or an offset that was moved ahead. It is
computed only over the affected records, by matching binary prefixes of record and committed offsets.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topuplens.functions.expressions import named_exprs
from topuplens.operators.backlog import BlockSpec, summarize_blocks, with_pending
from topuplens.operators.joins import broadcast_if_small, join_offset_ranges
from topuplens.operators.offsets import OFFSET_KEY
from topuplens.sources.tables import PARTITION_KEY, POSITION_KEY
from topuplens.workspace import truncate_lineage

BATCH_KEY = ("group_id", "batch_time")
# Groups arrival times (in microseconds) into blocks of about a minute, per partition and offset prefix.
ARRIVAL_BLOCK_SPEC = BlockSpec((*PARTITION_KEY, "level", "prefix"), block_bits=26)
WHOLE_PARTITION = ("64 AS level", "0L AS prefix")


def compute_lag_history(log: DataFrame, ranges: DataFrame) -> DataFrame:
    """Compute lag per consumer group and batch, across all partitions of every topic the group has read."""
    log = log.select(*POSITION_KEY, "appended_at")
    blocks = summarize_blocks(log)
    partitions = blocks.groupBy(*PARTITION_KEY).agg(
        *named_exprs(first_offset="min(first_offset)")
    )
    start_offsets = truncate_lineage(_get_committed_offsets(ranges, partitions))
    # If any record is pending, the earliest arrival at or above the offset is the oldest one.
    unadjusted_lag = with_pending(start_offsets, log, blocks).selectExpr(
        *BATCH_KEY,
        *PARTITION_KEY,
        "pending",
        "if(oldest <= batch_time, oldest, NULL) AS oldest",
    )
    adjustments = _compute_late_arrival_adjustments(
        start_offsets,
        log,
        truncate_lineage(_find_arrivals_after_commit(log, ranges, partitions)),
    )
    zero_lag_defaults = ranges.selectExpr(*BATCH_KEY, "0L AS pending")
    previous_lag = F.lag("lag_records").over(
        Window.partitionBy("group_id").orderBy("batch_time")
    )
    return (
        unadjusted_lag.unionByName(adjustments, allowMissingColumns=True)
        .unionByName(zero_lag_defaults, allowMissingColumns=True)
        .groupBy(*BATCH_KEY, *PARTITION_KEY)
        .agg(*named_exprs(pending="sum(pending)", oldest="min(oldest)"))
        .groupBy(*BATCH_KEY)
        .agg(
            *named_exprs(
                lag_records="sum(pending)",
                lagging_partitions="count_if(pending > 0)",
                largest_lag="max(pending)",
                oldest_pending_at="min(oldest)",
            )
        )
        .withColumn("lag_change", F.col("lag_records") - previous_lag)
    )


def _get_committed_offsets(ranges: DataFrame, partitions: DataFrame) -> DataFrame:
    """Return `start_offset` per batch and subscribed partition: the latest commit, or else the first offset."""
    subscribed_partitions = (
        ranges.select("group_id", "topic").distinct().join(partitions, "topic")
    )
    commits = (
        ranges.filter("is_committed")
        .select(*BATCH_KEY, *PARTITION_KEY, "until_offset")
        .distinct()
    )
    committed_offset = F.last("until_offset", ignorenulls=True).over(
        Window.partitionBy(*OFFSET_KEY).orderBy("batch_time")
    )
    return (
        ranges.select(*BATCH_KEY)
        .distinct()
        .join(broadcast_if_small(subscribed_partitions), "group_id")
        .join(commits, [*BATCH_KEY, *PARTITION_KEY], "left")
        .select(
            *BATCH_KEY,
            *PARTITION_KEY,
            F.coalesce(committed_offset, "first_offset").alias("start_offset"),
        )
    )


def _find_arrivals_after_commit(
    log: DataFrame, ranges: DataFrame, partitions: DataFrame
) -> DataFrame:
    """Find records that arrived after some consumer group had committed a higher offset."""
    offset_desc_window = Window.partitionBy(*PARTITION_KEY).orderBy(
        F.desc("until_offset")
    )
    committed_ranges = (
        ranges.filter("is_committed")
        .groupBy(*PARTITION_KEY, "until_offset")
        .agg(*named_exprs(batch_time="min(batch_time)"))
        .join(partitions, list(PARTITION_KEY))
        .select(
            *PARTITION_KEY,
            F.greatest(
                F.lead("until_offset").over(offset_desc_window), "first_offset"
            ).alias("from_offset"),
            "until_offset",
            F.min("batch_time").over(offset_desc_window).alias("passed_at"),
        )
    )
    return (
        join_offset_ranges(log, truncate_lineage(committed_ranges))
        .filter("passed_at < appended_at")
        .select(*log.columns)
    )


def _compute_late_arrival_adjustments(
    start_offsets: DataFrame, log: DataFrame, late_records: DataFrame
) -> DataFrame:
    """Compute the lag formula's second and third terms for each start offset, as signed `pending` counts."""
    record_prefixes = _explode_bit_prefixes(late_records, "record_offset", bit=0)
    records = log.selectExpr("*", *WHOLE_PARTITION).unionByName(record_prefixes)
    arrivals = records.withColumn("record_offset", F.unix_micros("appended_at"))
    prefix_keys = record_prefixes.select(*ARRIVAL_BLOCK_SPEC.keys).distinct()
    start_prefixes = _explode_bit_prefixes(start_offsets, "start_offset", bit=1).join(
        prefix_keys, list(ARRIVAL_BLOCK_SPEC.keys), "left_semi"
    )
    range_queries = (
        start_offsets.selectExpr("*", *WHOLE_PARTITION, "-1 AS sign")
        .unionByName(start_prefixes.selectExpr("*", "1 AS sign"))
        .withColumn("start_offset", F.unix_micros("batch_time") + 1)
    )
    counts_after_batch = with_pending(
        range_queries,
        arrivals,
        summarize_blocks(arrivals, axis=ARRIVAL_BLOCK_SPEC),
        ARRIVAL_BLOCK_SPEC,
    )
    return counts_after_batch.selectExpr(
        *BATCH_KEY, *PARTITION_KEY, "sign * pending AS pending"
    )


def _explode_bit_prefixes(df: DataFrame, offset_col: str, bit: int) -> DataFrame:
    """Emit a row per bit position (`level`) where the offset has `bit`, with the higher bits as `prefix`.

    One offset is less than another if and only if it has 0 where the other has 1 after a common prefix.
    """
    unsigned_offset = f"({offset_col} ^ shiftleft(1L, 63))"
    levels = (
        f"filter(sequence(0, 63), level -> bit_get({unsigned_offset}, level) = {bit})"
    )
    return df.selectExpr("*", f"explode({levels}) AS level").selectExpr(
        "*",
        f"shiftrightunsigned(shiftrightunsigned({unsigned_offset}, level), 1) AS prefix",
    )
