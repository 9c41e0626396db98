"""Latency percentiles and outliers, which totals do not show. All functions expect successful orders."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topuplens.functions.expressions import named_exprs
from topuplens.operators.running import running_total
from topuplens.sources.tables import POSITION_KEY

PERCENTILES = (50, 95, 99)
# A block holds up to 2**16 distinct latencies, about a minute; a full year is half a million blocks.
BLOCK_BITS = 16


def compute_exact_percentiles(successful_orders: DataFrame, *keys: str) -> DataFrame:
    """Compute exact p50, p95 and p99 latency per group using the nearest-rank method.

    Spark's built-in exact percentile holds a group's values in a single task's memory. This instead
    counts each distinct value and accumulates the counts block by block.
    """
    latency_counts = successful_orders.groupBy(*keys, "times").agg(
        *named_exprs(orders="count(*)")
    )
    percentile_exprs = {
        f"p{percentile}_ms": f"min(times) FILTER (WHERE running_total * 100 >= group_total * {percentile})"
        for percentile in PERCENTILES
    }
    block = F.shiftright("times", BLOCK_BITS)
    return (
        running_total(
            latency_counts, keys, block=block, order=["times"], amount="orders"
        )
        .groupBy(*keys)
        .agg(
            *named_exprs(
                succ="sum(orders)",
                negative_times="sum(if(times < 0, orders, 0))",
                min_ms="min(times)",
                **percentile_exprs,
                max_ms="max(times)",
            )
        )
    )


def rank_slowest_requests(successful_orders: DataFrame, top_n: int) -> DataFrame:
    """Return each day's `top_n` slowest requests, ranking each request by its slowest order.

    Spark applies the rank limit in each task before shuffling by day.
    """
    order_struct = (
        "struct(-times AS speed, topic, partition_id, record_offset, p_code, money)"
    )
    rank_window = Window.partitionBy("day").orderBy("speed", *POSITION_KEY)
    return (
        successful_orders.groupBy("request_id", "day")
        .agg(*named_exprs(slowest=f"min({order_struct})"))
        .select("day", "request_id", "slowest.*")
        .withColumn("place", F.row_number().over(rank_window))
        .filter(f"place <= {top_n}")
        .selectExpr(
            "day",
            "place",
            *POSITION_KEY,
            "request_id",
            "p_code",
            "money",
            "-speed AS times",
        )
    )
