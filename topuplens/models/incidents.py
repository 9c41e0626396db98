"""Detection and root cause analysis of success rate incidents.

Incidents are detected per province, then per fee class, then across all remaining orders. This keeps
the total from masking a small province's outage, and reports a global outage only once.

An incident's failures are then segmented by every combination of province code, result code and fee
class, and compared with the baseline from non-incident hours. Within each segmentation, the segments
with the largest excess are selected until they explain most of it. The segmentation that needs the
fewest segments is reported as the root cause.
"""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topuplens.functions.expressions import named_exprs, null_safe_join_condition
from topuplens.functions.times import HOUR, hour_start
from topuplens.models.shifts import shifts_of_members, shifts_of_whole
from topuplens.operators.breakdowns import FEE_CLASS
from topuplens.operators.kpis import aggregate_grains
from topuplens.operators.orders import IS_SUCCESS, filter_valid_request_times
from topuplens.sources.inputs import read_orders
from topuplens.workspace import truncate_lineage

DIMENSIONS = ("p_code", "result_code", "fee_class")
ALL_ORDERS = "all"
SCOPES = ("p_code", "fee_class", ALL_ORDERS)
MIN_EXPLAINED_SHARE = 0.8


def find_root_causes(orders: DataFrame) -> DataFrame:
    """Return one row per incident and cause. `dimensions` lists the columns that identify the cause.

    The total and both rates cover the incident's `scope`: one province code, one fee class or all
    orders. Orders in a concurrent, narrower incident are counted at their baseline success rate.
    """
    cells = truncate_lineage(
        orders.groupBy(
            hour_start("request_ts").alias("hour_start"),
            "p_code",
            "result_code",
            *named_exprs(fee_class=FEE_CLASS),
        ).agg(*named_exprs(orders="count(*)", failures=f"count_if(NOT {IS_SUCCESS})"))
    ).selectExpr("*", "NULL AS incident", "double(failures) AS unexplained")
    for scope in SCOPES:
        cells = truncate_lineage(_mark_incidents(cells, scope))
    return _select_best_segmentation(_aggregate_segments(cells)).selectExpr(
        "incident.started_at",
        "incident.ended_at",
        "incident.scope",
        "if(incident.sign > 0, 'drop', 'rise') AS shift",
        *("incident.total", "incident.success_rate", "incident.usual_success_rate"),
        *("cause_no", "grain AS dimensions", *DIMENSIONS),
        *("failures", "double(expected) AS expected_failures", "explained_share"),
    )


def _mark_incidents(cells: DataFrame, scope: str) -> DataFrame:
    """Set `incident` on unassigned cells that fall within a rate shift at this scope.

    The next scope sees these cells at their baseline failure counts. Dropping them would change
    the order mix, which would be detected as another shift.
    """
    detect_shifts = shifts_of_whole if scope == ALL_ORDERS else shifts_of_members
    # Wrap the join key in an array to make the join null-safe.
    member_key = F.expr(f"array(string({'NULL' if scope == ALL_ORDERS else scope}))")
    hourly_counts = cells.groupBy(member_key.alias("member"), "hour_start").agg(
        *named_exprs(orders="sum(orders)", failures="sum(unexplained)")
    )
    hour_start_seconds = (
        f"sequence(unix_seconds(started_at), unix_seconds(ended_at) - 1, {HOUR})"
    )
    incident_hours = detect_shifts(hourly_counts).selectExpr(
        f"struct('{scope}' AS scope, *) AS found",
        "member",
        f"explode(transform({hour_start_seconds}, s -> timestamp_seconds(s))) AS hour_start",
    )
    return (
        cells.withColumn("member", member_key)
        .join(incident_hours, ["member", "hour_start"], "left")
        .withColumn("incident", F.coalesce("incident", "found"))
        .withColumn(
            "unexplained",
            F.expr("ifnull(orders * (1 - incident.usual_success_rate), failures)"),
        )
        .drop("member", "found")
    )


def _aggregate_segments(cells: DataFrame) -> DataFrame:
    """Sum each incident's observed and expected failures by every segmentation that includes its scope."""
    # Expected failures use the non-incident rates for the same province and fee class.
    baseline_keys = ("p_code", "fee_class")
    baseline_rates = (
        cells.filter("incident IS NULL")
        .groupBy(*DIMENSIONS)
        .agg(*named_exprs(orders="sum(orders)", failures="sum(failures)"))
        .withColumn(
            "rate",
            F.col("failures")
            / F.sum("orders").over(Window.partitionBy(*baseline_keys)),
        )
        .filter("failures > 0")
    )
    incident_cells = cells.filter("incident IS NOT NULL")
    expected_failures = (
        incident_cells.groupBy("incident", *baseline_keys)
        .agg(*named_exprs(placed="sum(orders)"))
        .alias("placed")
        .join(
            baseline_rates.alias("usual"),
            null_safe_join_condition("placed", "usual", baseline_keys),
        )
        .selectExpr(
            "incident",
            *(f"usual.{name}" for name in DIMENSIONS),
            "placed * rate AS expected",
        )
    )
    grouping_sets = {
        ",".join(dimensions): ("incident", *dimensions)
        for num_dimensions in range(1, len(DIMENSIONS) + 1)
        for dimensions in combinations(DIMENSIONS, num_dimensions)
    }
    measures = {
        "failures": "sum(ifnull(failures, 0))",
        # Sum as decimals so that summation order cannot affect tie-breaking.
        "expected": "sum(cast(ifnull(expected, 0) AS decimal(18, 6)))",
    }
    observed_and_expected = incident_cells.filter("failures > 0").unionByName(
        expected_failures, allowMissingColumns=True
    )
    return aggregate_grains(observed_and_expected, grouping_sets, measures).filter(
        f"incident.scope = '{ALL_ORDERS}' OR contains(grain, incident.scope)"
    )


def _select_best_segmentation(segments: DataFrame) -> DataFrame:
    """Return each incident's causes from the segmentation that needs the fewest segments.

    Ties go to the segmentation whose selected segments cover the most excess and the fewest
    expected failures.
    """
    segmentation_window = Window.partitionBy("incident", "grain")
    excess_rank_window = segmentation_window.orderBy(F.desc("excess"), *DIMENSIONS)
    selection_window = Window.partitionBy("incident").orderBy(
        "causes", F.desc("sharpness"), F.length("grain"), "grain"
    )
    # An outage displaces baseline failures, so the selected segments' excess can exceed the total.
    share_denominator = "double(greatest(all_excess, chosen_excess))"
    return (
        segments.selectExpr("*", "incident.sign * (failures - expected) AS excess")
        .withColumns(
            {
                "cause_no": F.row_number().over(excess_rank_window),
                "running_excess": F.sum("excess").over(excess_rank_window),
                "all_excess": F.sum("excess").over(segmentation_window),
                "all_expected": F.sum("expected").over(segmentation_window),
            }
        )
        .filter(
            f"cause_no = 1 OR excess > 0 AND running_excess - excess < {MIN_EXPLAINED_SHARE} * all_excess"
        )
        .withColumns(
            {
                "causes": F.count("*").over(segmentation_window),
                "chosen_excess": F.sum("excess").over(segmentation_window),
                "chosen_expected": F.sum("expected").over(segmentation_window),
            }
        )
        .selectExpr(
            "*",
            f"try_divide(excess, {share_denominator}) AS explained_share",
            f"""try_divide(chosen_excess, {share_denominator})
                - ifnull(try_divide(chosen_expected, all_expected), 0) AS sharpness""",
        )
        .withColumn("choice", F.rank().over(selection_window))
        .filter("choice = 1")
    )


def incident_root_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect success rate shifts and the fewest provinces, result codes and fees that explain them."""
    return find_root_causes(filter_valid_request_times(read_orders(spark, data_dir)))
