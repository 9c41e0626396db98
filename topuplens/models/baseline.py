"""Baseline processing time per province, estimated by sigma clipping.

A single clock error can dominate the mean of millions of normal durations. Values far from the mean
are therefore removed and the mean recomputed, iterating until no more values are removed.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from topuplens.functions.expressions import named_exprs, null_safe_join_condition
from topuplens.operators.joins import choose_join_hint, estimate_size_bytes
from topuplens.operators.orders import successes
from topuplens.sources.inputs import read_orders
from topuplens.workspace import truncate_lineage, staged

CLIP_STDDEVS = 3
MAX_ITERATIONS = 20

# Decimals preserve the variance of durations that span decades but differ by only milliseconds.
EXACT_DECIMAL_TYPE = "decimal(38, 0)"
SUM_EXPRS = {
    "kept": "sum(orders)",
    "summed": f"sum(cast(times AS {EXACT_DECIMAL_TYPE}) * orders)",
    "squared": f"sum(cast(times AS {EXACT_DECIMAL_TYPE}) * orders * times)",
    "lowest": "min(times)",
    "highest": "max(times)",
}


def clip_outliers(successful_orders: DataFrame) -> DataFrame:
    """Return the sigma-clipped mean and standard deviation of processing time per province.

    `rounds` counts the iterations that removed values. Durations are aggregated into a histogram
    once. A province's retained values always form an interval, so each iteration joins the
    histogram to the intervals of the unconverged provinces and re-aggregates.
    """
    histogram = staged(
        successful_orders.groupBy("p_code", "times").agg(
            *named_exprs(orders="count(*)")
        )
    ).alias("counts")
    sums = histogram.groupBy("p_code").agg(
        *named_exprs(succ="sum(orders)", rounds="0", **SUM_EXPRS)
    )
    converged = []
    while True:
        province_stats = truncate_lineage(_with_clip_bounds(sums))
        converged.append(province_stats.filter("NOT shrinks"))
        intervals = province_stats.filter("shrinks").selectExpr(
            "p_code", "succ", "rounds + 1 AS rounds", "low", "high"
        )
        if not (size_bytes := estimate_size_bytes(intervals)):
            columns = ("p_code", "succ", "kept", "rounds", "mean_ms", "stddev_ms")
            return reduce(DataFrame.union, converged).select(*columns)
        sums = (
            histogram.join(
                intervals.hint(choose_join_hint(size_bytes)).alias("codes"),
                null_safe_join_condition("counts", "codes", ["p_code"]),
            )
            .filter("times BETWEEN low AND high")
            .groupBy("codes.p_code", "succ", "rounds")
            .agg(*named_exprs(**SUM_EXPRS))
        )


def _with_clip_bounds(sums: DataFrame) -> DataFrame:
    """Add the mean, standard deviation and inclusive bounds `low` and `high` in integer milliseconds.

    The sums are centered on an integer near the mean (`centre`) to keep them small. Bounds are
    estimated in floating point, then boundary values are checked with exact integer arithmetic.
    """

    def within_bounds_expr(distance: str) -> str:
        scaled_deviation = f"(cast({distance} AS {EXACT_DECIMAL_TYPE}) * kept - summed)"
        squared_threshold = f"try_multiply({CLIP_STDDEVS**2}, try_multiply(squared, kept) - summed * summed)"
        float_fallback = f"abs({distance} - shift) <= {CLIP_STDDEVS} * stddev_ms"
        return f"coalesce(try_multiply({scaled_deviation}, {scaled_deviation}) <= {squared_threshold}, {float_fallback})"

    return (
        sums.selectExpr("*", "summed DIV kept AS centre")
        .selectExpr(
            "* EXCEPT (summed, squared)",
            f"summed - cast(centre AS {EXACT_DECIMAL_TYPE}) * kept AS summed",
            f"squared - centre * (2 * summed - cast(centre AS {EXACT_DECIMAL_TYPE}) * kept) AS squared",
        )
        .selectExpr("*", "double(summed) / kept AS shift")
        .selectExpr(
            "*",
            "sqrt(greatest(double(squared) / kept - shift * shift, 0)) AS stddev_ms",
        )
        .selectExpr(
            "*",
            f"bigint(rint(shift - {CLIP_STDDEVS} * stddev_ms)) AS below",
            f"bigint(rint(shift + {CLIP_STDDEVS} * stddev_ms)) AS above",
        )
        .selectExpr(
            *(
                "p_code",
                "succ",
                "kept",
                "rounds",
                "centre + shift AS mean_ms",
                "stddev_ms",
                "lowest",
                "highest",
            ),
            f"greatest(lowest, centre + below + if({within_bounds_expr('below')}, 0, 1)) AS low",
            f"least(highest, centre + above - if({within_bounds_expr('above')}, 0, 1)) AS high",
        )
        .selectExpr(
            "*",
            f"(low > lowest OR high < highest) AND rounds < {MAX_ITERATIONS} AS shrinks",
        )
    )


def processing_time_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each province's baseline processing time, excluding outliers such as clock errors."""
    return clip_outliers(successes(read_orders(spark, data_dir)))
