"""Detect streaks of consecutive failed orders per province, in arrival order.

A province has too many orders for one task, so they are first aggregated into runs within
arrival-time blocks. Only the runs at block boundaries are then merged across blocks.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topuplens.functions.expressions import named_exprs
from topuplens.functions.times import MINUTE, time_bucket
from topuplens.operators.running import running_total
from topuplens.sources.tables import POSITION_KEY

BLOCK_SECONDS = 5 * MINUTE
# Splitting a block with at most this many orders is not worth the extra shuffle.
SMALL_BLOCK_ORDERS = 50_000
MAX_ORDERS_PER_CHUNK = 1_000_000

OUTCOME_SCHEMA = """p_code string, block bigint, appended_at timestamp, topic string,
    partition_id bigint, record_offset bigint, failed boolean"""
RUN_SCHEMA = """p_code string, block bigint, piece int, run bigint, failures bigint,
    started_at timestamp, last_failure_at timestamp, recovered_at timestamp"""

BLOCK_KEY = ("p_code", "block")
# Only a chunk's first run can extend an earlier run, and only an unrecovered run can be extended.
IS_BOUNDARY_RUN = "(run = 0 OR recovered_at IS NULL)"


def extract_outcomes(orders: DataFrame) -> DataFrame:
    """Project orders to the columns needed for streak detection (OUTCOME_SCHEMA)."""
    return orders.withColumn(
        "block", time_bucket("appended_at", BLOCK_SECONDS)
    ).selectExpr(
        "p_code", "block", "appended_at", *POSITION_KEY, "s_order = 0 AS failed"
    )


def split_into_chunks(
    outcomes: DataFrame, small_block: int = SMALL_BLOCK_ORDERS
) -> DataFrame:
    """Split each block into chunks of consecutive orders, identified by the `piece` column.

    A block is normally one chunk. If a traffic spike makes any block larger than `small_block`,
    range partitioning splits it evenly, even if all its orders arrived in the same millisecond.
    """
    max_block_size, total_orders = (
        outcomes.groupBy(*BLOCK_KEY)
        .count()
        .selectExpr("max(count)", "sum(count)")
        .first()
    )
    if (max_block_size or 0) <= small_block:
        return outcomes.withColumn("piece", F.lit(0))
    num_partitions = max(
        4 * outcomes.sparkSession.sparkContext.defaultParallelism,
        total_orders // MAX_ORDERS_PER_CHUNK,
    )
    partitioned = outcomes.repartitionByRange(
        num_partitions, "p_code", "appended_at", *POSITION_KEY
    )
    return partitioned.withColumn("piece", F.spark_partition_id())


def find_failure_runs(outcomes: DataFrame, min_failures: int) -> DataFrame:
    """Find runs that may form or extend a streak. A run is consecutive failures plus the closing success."""
    preceding_window = (
        Window.partitionBy(*BLOCK_KEY, "piece")
        .orderBy("appended_at", *POSITION_KEY)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        outcomes.withColumn(
            "run", F.expr("count_if(NOT failed)").over(preceding_window)
        )
        .groupBy(*BLOCK_KEY, "piece", "run")
        .agg(
            *named_exprs(
                failures="count_if(failed)",
                started_at="min(appended_at) FILTER (WHERE failed)",
                last_failure_at="max(appended_at) FILTER (WHERE failed)",
                recovered_at="max(appended_at) FILTER (WHERE NOT failed)",
            )
        )
        .filter(f"{IS_BOUNDARY_RUN} OR failures >= {min_failures}")
    )


def merge_runs_into_streaks(runs: DataFrame, min_failures: int) -> DataFrame:
    """Merge runs across chunks and number each province code's streaks of at least `min_failures`."""
    streak_measures = {
        "start": "min(start)",
        "failures": "sum(failures)",
        "started_at": "min(started_at)",
        "last_failure_at": "max(last_failure_at)",
        "recovered_at": "max(recovered_at)",
    }
    runs = runs.withColumn("start", F.struct("block", "piece", "run"))
    preceding_window = (
        Window.partitionBy("p_code")
        .orderBy("block", "piece", "run")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    streaks = (
        runs.filter(IS_BOUNDARY_RUN)
        .withColumn("chain", F.count("recovered_at").over(preceding_window))
        .groupBy("p_code", "chain")
        .agg(*named_exprs(**streak_measures))
        .drop("chain")
        .unionByName(
            runs.filter(f"NOT {IS_BOUNDARY_RUN}").select("p_code", *streak_measures)
        )
        .filter(f"failures >= {min_failures}")
    )
    chunk_key = F.struct("start.block", "start.piece")
    numbered_streaks = running_total(
        streaks, ["p_code"], block=chunk_key, order=["start.run"], amount="1"
    )
    return numbered_streaks.selectExpr(
        "p_code",
        "running_total AS streak_no",
        *("failures", "started_at", "last_failure_at", "recovered_at"),
    )
