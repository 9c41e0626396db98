"""Consumer offsets: consumed ranges, resume positions and discontinuities between batches."""

import math
from collections.abc import Sequence
from datetime import datetime
from itertools import batched

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from topuplens.functions.expressions import named_exprs
from topuplens.functions.times import HOUR, time_bucket
from topuplens.operators.joins import choose_join_hint
from topuplens.operators.running import filter_with_previous_row
from topuplens.sources.tables import PARTITION_KEY

OFFSET_KEY = (*PARTITION_KEY, "group_id")
# Sentinel below every real offset; Spark's Kafka source treats it as the earliest retained offset.
EARLIEST_OFFSET = -2
POSITIONS_SCHEMA = "topic string, partition_id bigint, until_offset bigint"
# Maximum number of lower bounds pushed down to a scan; partitions with similar offsets share one.
MAX_SCAN_BOUNDS = 16

# until_offset is the next offset to read. Offsets can have gaps, so records are counted as well.
RANGE_MEASURES = {
    "first_offset": "min(record_offset)",
    "until_offset": "max(record_offset) + 1",
    "records": "count(*)",
}

LEDGER_SCHEMA = """topic string, partition_id bigint, group_id string, first_offset bigint,
    until_offset bigint, records bigint"""


def get_offset_ranges(records: DataFrame) -> DataFrame:
    """Return the offset range of each partition's records, regardless of payload."""
    return records.groupBy(*PARTITION_KEY).agg(*named_exprs(**RANGE_MEASURES))


def fold_ledger(entries: DataFrame) -> DataFrame:
    """Merge ledger entries from multiple batches, regardless of the order they were read in."""
    count_exprs = {
        name: f"sum({name})"
        for name in ("records", "orders")
        if name in entries.columns
    }
    return entries.groupBy(*OFFSET_KEY).agg(
        *named_exprs(
            first_offset="min(first_offset)",
            until_offset="max(until_offset)",
            **count_exprs,
        )
    )


def to_ledger_entries(stored_offsets: DataFrame) -> DataFrame:
    """Convert offset table rows to ledger entries with zero counts and a null first offset."""
    return stored_offsets.selectExpr(
        *OFFSET_KEY,
        "bigint(NULL) AS first_offset",
        "until_offset",
        "0L AS records",
        "0L AS orders",
    )


def get_group_offsets(stored_offsets: DataFrame, group_id: str) -> DataFrame:
    """Return a consumer group's resume position for each partition with a stored offset."""
    return stored_offsets.filter(F.col("group_id") == group_id).select(
        *PARTITION_KEY, "until_offset"
    )


def get_offsets_for_time(log: DataFrame, timestamp: datetime) -> DataFrame:
    """Return each partition's lowest offset appended at or after `timestamp`, omitting partitions with none."""
    records_since = log.filter(F.col("appended_at") >= F.lit(timestamp))
    return records_since.groupBy(*PARTITION_KEY).agg(
        *named_exprs(until_offset="min(record_offset)")
    )


def build_offset_pushdown_filter(positions: Sequence[Row]) -> Column:
    """Build a file-skipping predicate matching all records at or after `positions`, with few false positives."""
    sorted_positions = sorted(positions, key=lambda position: position.until_offset)
    condition = F.lit(False)
    for chunk in batched(
        sorted_positions, math.ceil(len(sorted_positions) / MAX_SCAN_BOUNDS) or 1
    ):
        topic_filter, partition_filter = (
            F.col(name).isin(sorted({row[name] for row in chunk}))
            for name in PARTITION_KEY
        )
        condition |= (
            topic_filter
            & partition_filter
            & (F.col("record_offset") >= chunk[0].until_offset)
        )
    return condition


def filter_unread_records(log: DataFrame, positions: DataFrame) -> DataFrame:
    """Return the records a consumer starting from `positions` would read. The log may be a stream.

    For topics with positions, only the listed partitions are read; other topics are read in full.
    The positions (one per partition, as in a streaming checkpoint) are pushed down as literal scan bounds.
    """
    start_positions = positions.collect()
    is_unlisted_topic = ~F.col("topic").isin(
        sorted({position.topic for position in start_positions})
    )
    join_hint = choose_join_hint(
        sum(
            len(position.topic.encode()) + 16 * len(position)
            for position in start_positions
        )
    )
    return (
        log.filter(is_unlisted_topic | build_offset_pushdown_filter(start_positions))
        .join(positions.hint(join_hint), list(PARTITION_KEY), "left")
        .filter(is_unlisted_topic | F.expr("record_offset >= until_offset"))
        .select(*log.columns)
    )


def unassigned_partitions(partitions: DataFrame, positions: DataFrame) -> DataFrame:
    """Return the partitions that a consumer starting from `positions` would skip."""
    topic_partitions = partitions.join(
        positions.select("topic").distinct(), "topic", "left_semi"
    )
    return topic_partitions.join(positions, list(PARTITION_KEY), "left_anti")


def to_earliest_offsets(partitions: DataFrame) -> DataFrame:
    """Return positions that start each partition at its earliest offset."""
    return partitions.selectExpr(*PARTITION_KEY, f"{EARLIEST_OFFSET}L AS until_offset")


def build_kafka_options(stored_offsets: DataFrame) -> DataFrame:
    """Serialize each consumer group's offsets as JSON options for Spark's Kafka source.

    `offsets_json` is for the startingOffsets option and `assignment_json` for assign. Each row holds
    one entry per partition, as the reader itself will.
    """

    def json_by_topic_sql(value_expr: str) -> str:
        return f"to_json(map_from_entries(transform(topics, t -> (t.topic, {value_expr}))))"

    return (
        stored_offsets.groupBy("group_id", "topic")
        .agg(
            *named_exprs(
                starts="sort_array(collect_list(struct(partition_id, until_offset)))"
            )
        )
        .groupBy("group_id")
        .agg(
            *named_exprs(
                partition_count="sum(size(starts))",
                topics="sort_array(collect_list(struct(topic, starts)))",
            )
        )
        .selectExpr(
            "group_id",
            "partition_count",
            f"{json_by_topic_sql('map_from_entries(t.starts)')} AS offsets_json",
            f"{json_by_topic_sql('t.starts.partition_id')} AS assignment_json",
        )
    )


def apply_commits(stored_offsets: DataFrame, ranges: DataFrame) -> DataFrame:
    """Upsert committed ranges into the offset table. The latest commit wins, even if its offset is lower."""
    latest_commits = (
        ranges.filter("is_committed")
        .groupBy(*OFFSET_KEY)
        .agg(
            *named_exprs(
                committed="max_by(until_offset, batch_time)",
                committed_at="max(batch_time)",
            )
        )
    )
    return (
        stored_offsets.selectExpr(*OFFSET_KEY, "until_offset AS previous_offset")
        .join(latest_commits, list(OFFSET_KEY), "full")
        .selectExpr(
            *OFFSET_KEY,
            "coalesce(committed, previous_offset) AS until_offset",
            "previous_offset",
            "committed_at",
            """CASE WHEN previous_offset IS NULL THEN 'inserted'
                    WHEN committed IS NULL THEN 'kept'
                    ELSE 'replaced' END AS merge_action""",
        )
    )


def find_range_discontinuities(ranges: DataFrame) -> DataFrame:
    """Find ranges that do not start where the previous range for the same group and partition ended."""
    return filter_with_previous_row(
        ranges.distinct(),
        OFFSET_KEY,
        block=time_bucket("batch_time", HOUR),
        order="batch_time",
        breaks="from_offset <> previous.until_offset",
    ).selectExpr(
        "group_id",
        *PARTITION_KEY,
        "batch_time",
        "from_offset",
        "previous.until_offset AS previous_until",
        """CASE WHEN from_offset > previous.until_offset THEN 'gap'
                WHEN previous.is_committed THEN 'rewind'
                ELSE 'replay' END AS kind""",
        "abs(from_offset - previous.until_offset) AS width",
    )
