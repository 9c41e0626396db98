"""Reconstruction of past batches from their recorded offset ranges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topuplens.functions.expressions import named_exprs
from topuplens.functions.times import millis_between
from topuplens.operators.counters import to_counter_increments
from topuplens.operators.grids import cross_join_dimension
from topuplens.operators.joins import broadcast_if_small, join_offset_ranges
from topuplens.operators.kpis import GRAIN_COLUMNS, ORDER_AMOUNTS, compute_kpis
from topuplens.operators.offsets import OFFSET_KEY
from topuplens.operators.orders import extract_orders
from topuplens.operators.running import filter_with_previous_row, running_total
from topuplens.sources.tables import PARTITION_KEY, POSITION_KEY
from topuplens.workspace import truncate_lineage

OFFSET_RANGE_KEY = (*PARTITION_KEY, "from_offset", "until_offset")
# A partition's range boundaries are sorted in blocks of 2**20 offsets.
STEP_BLOCK_BITS = 20


def compute_batch_increments(
    orders: DataFrame, ranges: DataFrame, province_lookup: DataFrame, group_id: str
) -> DataFrame:
    """Compute the counter increments for each batch of a consumer group, committed or not."""
    batches = (
        ranges.filter(F.col("group_id") == group_id)
        .select("batch_time", *OFFSET_RANGE_KEY)
        .distinct()
    )
    kpis = compute_kpis(join_offset_ranges(orders, batches), within=["batch_time"])
    return to_counter_increments(
        kpis, broadcast_if_small(province_lookup), within=["batch_time"]
    )


def profile_batch_load(log: DataFrame, ranges: DataFrame) -> DataFrame:
    """Compute each batch's size, skew and wait time, aggregating each distinct offset range only once."""
    records = log.selectExpr(
        *POSITION_KEY, "appended_at", "octet_length(payload) AS bytes"
    )
    range_stats = (
        join_offset_ranges(records, ranges.select(*OFFSET_RANGE_KEY).distinct())
        .groupBy(*OFFSET_RANGE_KEY)
        .agg(
            *named_exprs(held="count(*)", bytes="sum(bytes)", oldest="min(appended_at)")
        )
    )
    return (
        ranges.distinct()
        .join(range_stats, list(OFFSET_RANGE_KEY), "left")
        .fillna(0, ["held", "bytes"])
        .groupBy("group_id", "batch_time")
        .agg(
            *named_exprs(
                range_count="count(*)",
                empty_ranges="count_if(held = 0)",
                records="sum(held)",
                largest_range="max(held)",
                payload_bytes="sum(bytes)",
            ),
            millis_between("min(oldest)", "batch_time").alias("max_wait_ms"),
        )
    )


def flatten(weighted_ranges: DataFrame) -> DataFrame:
    """Convert each consumer group's overlapping ranges into disjoint ranges with summed `weight`.

    Uses a sweep line: each range adds its weight at its start and subtracts it at its end. Shared
    boundaries of contiguous batches cancel out, so the output grows with the number of gaps and
    overlaps rather than the number of batches.
    """
    weight_deltas = (
        weighted_ranges.filter("from_offset < until_offset")
        .selectExpr(
            *OFFSET_KEY,
            "stack(2, from_offset, weight, until_offset, -weight) AS (at, step)",
        )
        .groupBy(*OFFSET_KEY, "at")
        .agg(*named_exprs(step="sum(step)"))
        .filter("step <> 0")
    )
    block = F.shiftright("at", STEP_BLOCK_BITS)
    cumulative_weights = running_total(
        weight_deltas, OFFSET_KEY, block=block, order=["at"], amount="step"
    )
    return filter_with_previous_row(
        cumulative_weights,
        OFFSET_KEY,
        block=block,
        order="at",
        breaks="previous.running_total <> 0",
    ).selectExpr(
        *OFFSET_KEY,
        "previous.at AS from_offset",
        "at AS until_offset",
        "previous.running_total AS weight",
    )


def compute_counter_corrections(
    log: DataFrame, ranges: DataFrame, province_lookup: DataFrame, group_id: str
) -> DataFrame:
    """Compute the increments that make a consumer group count skipped or reread orders exactly once.

    Each record between the group's lowest and highest offsets gets a weight of 1 minus its read count,
    and only records with a nonzero weight are parsed. Later records are left to future batches.
    """
    group_ranges = ranges.filter(
        (F.col("group_id") == group_id) & F.expr("from_offset < until_offset")
    )
    expected_reads = group_ranges.groupBy(*OFFSET_KEY).agg(
        *named_exprs(
            from_offset="min(from_offset)", until_offset="max(until_offset)", weight="1"
        )
    )
    actual_reads = group_ranges.distinct().selectExpr(
        "group_id", *OFFSET_RANGE_KEY, "-1 AS weight"
    )
    miscounted_records = join_offset_ranges(
        log, truncate_lineage(flatten(expected_reads.unionByName(actual_reads)))
    )
    weighted_orders = extract_orders(miscounted_records, "weight").selectExpr(
        *GRAIN_COLUMNS, *(f"{name} * weight AS {name}" for name in ORDER_AMOUNTS)
    )
    increments = to_counter_increments(
        compute_kpis(weighted_orders), broadcast_if_small(province_lookup)
    )
    # Drop the floating-point residue left by monetary amounts that cancel out.
    return increments.filter("abs(amount) > 1e-9")


def reconcile_batch_counts(
    orders: DataFrame, retained_ranges: DataFrame, ranges: DataFrame
) -> DataFrame:
    """Reconcile each consumer group's daily order counts and amounts against the true totals.

    The true totals come from a synthetic group with a null `group_id` that reads each partition's
    retained range once. A single scan of the orders thus covers both sides, with map-side aggregation.
    """
    full_log_ranges = retained_ranges.selectExpr(
        *PARTITION_KEY, "first_offset AS from_offset", "until_offset", "1L AS weight"
    )
    consumed_ranges = flatten(ranges.distinct().withColumn("weight", F.lit(1)))
    weighted_ranges = truncate_lineage(
        consumed_ranges.unionByName(full_log_ranges, allowMissingColumns=True)
    )
    daily_totals = truncate_lineage(
        join_offset_ranges(orders, weighted_ranges)
        .groupBy("group_id", "day")
        .agg(
            *named_exprs(
                counted_total="sum(weight)",
                read_orders="count(*)",
                reread_orders="count_if(weight > 1)",
                counted_money="sum(money * weight)",
            )
        )
    )
    true_totals = daily_totals.filter("group_id IS NULL").selectExpr(
        "day", "counted_total AS true_total", "counted_money AS true_money"
    )
    return (
        cross_join_dimension(true_totals, ranges.select("group_id"))
        .join(daily_totals, ["group_id", "day"], "left")
        .fillna(0)
        .selectExpr(
            *("group_id", "day", "true_total", "counted_total"),
            "true_total - read_orders AS unread_orders",
            *("reread_orders", "true_money", "counted_money"),
        )
    )
