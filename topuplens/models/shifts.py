"""Detection of shifts in hourly failure rates.

A shift is a deviation from the baseline that is both large and statistically significant. Scores are
summed over consecutive hours that shift in the same direction, so long outages are detected even at
low order volumes.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from topuplens.functions.expressions import named_exprs, with_struct_fields
from topuplens.functions.times import HOUR, hour_of_day
from topuplens.operators.spans import ActivitySessions

# Likelihood-ratio thresholds, corresponding to p-values of about 1 in 70 and 1 in two million.
MIN_HOUR_SCORE = 6
MIN_RUN_SCORE = 25
# Minimum effect size, since any difference is significant given enough orders.
MIN_RATE_SHIFT = 0.05

# The input has one row per hour and `member`, such as a province.
HOUR_COLUMNS = ("member", "hour_start", "orders", "failures")


def shifts_of_whole(hours: DataFrame) -> DataFrame:
    """Find runs of hours whose failure rate deviates from the same hour of day on other dates."""
    return _aggregate_runs(
        _with_robust_baseline(hours, Window.partitionBy(hour_of_day("hour_start")))
    )


def shifts_of_members(hours: DataFrame) -> DataFrame:
    """Find runs of hours in which a member deviates from both its own history and its peers."""
    return _aggregate_runs(
        _with_peer_adjustment(
            _with_robust_baseline(hours, Window.partitionBy("member"))
        )
    )


def _aggregate_runs(hours: DataFrame) -> DataFrame:
    """Return one row per significant run; `sign` is 1 for failures above baseline and -1 for below."""
    shifted_hours = (
        _score_hours(hours)
        .filter("sign <> 0")
        .selectExpr("*", "struct(member, sign) AS series")
    )
    sessionizer = ActivitySessions(
        "series", HOUR, ("orders", "failures", "usual", "evidence")
    )
    return (
        sessionizer.join_up(
            shifted_hours.selectExpr(
                "*", "hour_start AS first_at", "hour_start AS last_at"
            )
        )
        .filter(f"evidence >= {MIN_RUN_SCORE}")
        .selectExpr(
            "series.*",
            "first_at AS started_at",
            f"timestamp_seconds(unix_seconds(last_at) + {HOUR}) AS ended_at",
            "orders AS total",
            "1 - failures / orders AS success_rate",
            "1 - usual / orders AS usual_success_rate",
        )
    )


def _leave_one_out_sum(value_expr: str, window: WindowSpec) -> Column:
    return F.expr(f"sum({value_expr})").over(window) - F.expr(value_expr)


def _with_robust_baseline(hours: DataFrame, baseline_window: WindowSpec) -> DataFrame:
    """Add a baseline that excludes outages, which would inflate it and make normal hours look anomalous."""
    scored = _score_hours(
        _with_baseline(hours.selectExpr("*", "0 AS sign"), baseline_window)
    )
    return _with_baseline(scored, baseline_window)


def _with_baseline(hours: DataFrame, baseline_window: WindowSpec) -> DataFrame:
    """Add baseline failures (`usual`) and sample size (`basis`) from the other non-outage hours."""
    return hours.select(
        *HOUR_COLUMNS,
        _leave_one_out_sum("if(sign > 0, 0, orders)", baseline_window).alias("basis"),
        _leave_one_out_sum("if(sign > 0, 0, failures)", baseline_window).alias(
            "failed"
        ),
    ).selectExpr(
        "*", "orders * (failed + 1) / (basis + 2) AS usual", "usual AS expected"
    )


def _with_peer_adjustment(hours: DataFrame) -> DataFrame:
    """Adjust `expected` toward observed failures, bounded by the peers' shift in the same hour."""
    hour_window = Window.partitionBy("hour_start")
    peer_adjusted_failures = "greatest(0, orders - (orders - usual) * try_divide(peer_successes, peer_usual))"
    return hours.select(
        "*",
        _leave_one_out_sum("orders", hour_window).alias("peer_orders"),
        _leave_one_out_sum("orders - failures", hour_window).alias("peer_successes"),
        _leave_one_out_sum("orders - usual", hour_window).alias("peer_usual"),
    ).selectExpr(
        *HOUR_COLUMNS,
        "usual",
        f"sort_array(array(usual, {peer_adjusted_failures}, failures))[1] AS expected",
        "least(basis, peer_orders) AS basis",
    )


def _score_hours(hours: DataFrame) -> DataFrame:
    """Add `sign` and the likelihood-ratio score `evidence`, discounted for small baseline samples."""
    log_likelihood_terms = (
        f"if({observed} > 0, ({observed}) * ln(({observed}) / ({expected})), 0)"
        for observed, expected in (
            ("failures", "expected"),
            ("orders - failures", "orders - expected"),
        )
    )
    measures = named_exprs(
        excess="failures - expected",
        evidence=f"2 * ({' + '.join(log_likelihood_terms)}) * basis / (basis + orders)",
    )
    has_shifted = (
        f"abs(excess) >= {MIN_RATE_SHIFT}D * orders AND evidence >= {MIN_HOUR_SCORE}"
    )
    return with_struct_fields(hours, F.struct(*measures)).selectExpr(
        *HOUR_COLUMNS,
        "usual",
        "evidence",
        f"if({has_shifted}, int(signum(excess)), 0) AS sign",
    )
