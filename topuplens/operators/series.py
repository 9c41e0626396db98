"""KPI time series by request time.

Orders are first aggregated into calendar slots, so window sizes depend on the date range rather
than on traffic volume. Input orders must have a non-null `request_ts`.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topuplens.functions.expressions import named_exprs
from topuplens.functions.times import (
    DAY,
    MINUTE,
    hour_of_day,
    hour_start,
    minute_of_day,
    utc_date,
)
from topuplens.operators.grids import fill_missing_slots
from topuplens.operators.kpis import aggregate_partial_sums, roll_up, aggregate_measures
from topuplens.operators.provinces import with_province

MINUTES_PER_DAY = DAY // MINUTE

MEASURE_VECTOR_COLUMNS = {
    "total": "total_by_hour",
    "succ": "succ_by_hour",
    "total_money": "money_by_hour",
    "total_time": "time_by_hour",
}


def compute_hourly_running_totals(orders: DataFrame) -> DataFrame:
    """Return running totals for all 24 hours of each date with orders, plus the prior day's running count."""
    hourly_totals = aggregate_measures(
        orders,
        utc_date("request_ts").alias("order_date"),
        hour_of_day("request_ts").alias("hour_no"),
    )
    day_window = Window.partitionBy("order_date").orderBy("hour_no")
    same_hour_window = Window.partitionBy("hour_no").orderBy(F.unix_date("order_date"))
    return (
        fill_missing_slots(hourly_totals, ["order_date"], "hour_no", 24)
        .select(
            *("order_date", "hour_no", "total", "succ"),
            F.sum("total").over(day_window).alias("running_total"),
            F.sum("succ").over(day_window).alias("running_succ"),
            F.sum("total_money").over(day_window).alias("running_money"),
        )
        .select(
            "*",
            F.try_divide("running_succ", "running_total").alias("running_rate"),
            F.max("running_total")
            .over(same_hour_window.rangeBetween(-1, -1))
            .alias("previous_running_total"),
        )
    )


def compute_rolling_hour_totals(orders: DataFrame) -> DataFrame:
    """Return trailing 60-minute totals for every minute of each date with orders.

    Minutes in a date's last hour are replicated to the next date as negative slots, so dates can
    be processed independently even though the trailing window crosses midnight.
    """
    minute_totals = aggregate_measures(
        orders,
        utc_date("request_ts").alias("order_date"),
        minute_of_day("request_ts").alias("slot"),
    )
    day_offsets = f"if(slot > {MINUTES_PER_DAY - 60}, array(0, 1), array(0))"
    trailing_window = Window.partitionBy("date_no").orderBy("slot").rangeBetween(-59, 0)
    return (
        fill_missing_slots(minute_totals, ["order_date"], "slot", MINUTES_PER_DAY)
        .selectExpr("*", f"explode({day_offsets}) AS shift")
        .selectExpr(
            "unix_date(order_date) + shift AS date_no",
            f"slot - shift * {MINUTES_PER_DAY} AS slot",
            "succ",
            "total_money",
        )
        .select(
            "*",
            F.sum("succ").over(trailing_window).alias("trailing_succ"),
            F.sum("total_money").over(trailing_window).alias("trailing_money"),
        )
        .filter("slot >= 0")
        .selectExpr(
            f"timestamp_seconds(date_no * {DAY}L + slot * {MINUTE}) AS minute_start",
            *("succ", "total_money", "trailing_succ", "trailing_money"),
        )
    )


def compare_week_over_week(orders: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Compare each province's daily success count and amount with those from seven days earlier."""
    daily_totals = aggregate_measures(
        orders, utc_date("request_ts").alias("placed_on"), "p_code"
    )
    return (
        with_province(daily_totals, dictionary)
        .selectExpr("*", "explode(array(0, 7)) AS age")
        .groupBy(*named_exprs(order_date="date_add(placed_on, age)"), "province")
        .agg(
            *named_exprs(
                succ="sum(if(age = 0, succ, 0))",
                total_money="sum(if(age = 0, total_money, 0))",
                previous_succ="sum(if(age = 7, succ, 0))",
                previous_money="sum(if(age = 7, total_money, 0))",
                has_orders="bool_or(age = 0)",
            )
        )
        .withColumn(
            "has_orders", F.max("has_orders").over(Window.partitionBy("order_date"))
        )
        .filter("has_orders")
        .drop("has_orders")
        .selectExpr(
            "*", "try_divide(succ - previous_succ, previous_succ) AS succ_growth"
        )
    )


def build_hour_vectors(orders: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Aggregate the four measures into 24-element hourly arrays per province and weekday (1 is Monday)."""
    partial_sums = aggregate_partial_sums(
        orders,
        "p_code",
        (F.weekday(utc_date("request_ts")) + 1).alias("weekday"),
        hour_of_day("request_ts").alias("hour_no"),
    )
    return _pack_hours(with_province(partial_sums, dictionary), "province", "weekday")


def merge_hour_vectors(vectors: DataFrame, *keys: str) -> DataFrame:
    """Sum `build_hour_vectors` rows element-wise by key, e.g. across loads or a province's weekdays."""
    vector_columns = ", ".join(MEASURE_VECTOR_COLUMNS.values())
    hourly_rows = vectors.selectExpr(
        *keys, f"posexplode(arrays_zip({vector_columns})) AS (hour_no, element)"
    )
    measures = (
        f"element.{vector} AS {measure}"
        for measure, vector in MEASURE_VECTOR_COLUMNS.items()
    )
    return _pack_hours(hourly_rows.selectExpr(*keys, "hour_no", *measures), *keys)


def _pack_hours(partial_sums: DataFrame, *keys: str) -> DataFrame:
    map_entry = f"struct(hour_no, struct({', '.join(MEASURE_VECTOR_COLUMNS)}))"
    return (
        roll_up(partial_sums, *keys, "hour_no")
        .groupBy(*keys)
        .agg(*named_exprs(hours=f"map_from_entries(collect_list({map_entry}))"))
        .selectExpr(
            *keys,
            *(
                f"transform(sequence(0, 23), h -> if(hours[h] IS NULL, 0, hours[h].{measure})) AS {vector}"
                for measure, vector in MEASURE_VECTOR_COLUMNS.items()
            ),
        )
    )


def smoothed_rate(orders: DataFrame, weight: float) -> DataFrame:
    """Return each province code's hourly success rate and its exponentially weighted moving average.

    The recurrence s = weight * rate + (1 - weight) * previous s unrolls to a running sum of terms
    scaled by powers of the decay. Those powers would overflow on a long series, so they reset in
    each segment of rows, and each segment carries over the previous one's final value. Segments are
    long enough that the decay across one underflows a double, so older segments contribute exactly zero.
    """
    if not 0 < weight < 1:
        raise ValueError("weight must lie between 0 and 1")
    decay = f"{1 - weight}D"
    segment_length = math.ceil(750 / -math.log1p(-weight))
    series_window = Window.partitionBy("p_code").orderBy("hour_start")
    segment_window = Window.partitionBy("p_code", "stretch").orderBy("hour_start")
    scaled_term = f"if(step = 0, 1, {weight}D) * success_rate / scale"
    segment_end_value = f"if(place = {segment_length - 1}, own_part, NULL)"
    return (
        aggregate_measures(
            orders, "p_code", hour_start("request_ts").alias("hour_start")
        )
        .withColumn("step", F.row_number().over(series_window) - 1)
        .selectExpr(
            "*",
            "succ / total AS success_rate",
            f"step div {segment_length} AS stretch",
            f"step % {segment_length} AS place",
            f"pow({decay}, step % {segment_length} - {segment_length // 2}) AS scale",
        )
        .withColumn(
            "own_part",
            F.expr(f"sum({scaled_term})").over(segment_window) * F.col("scale"),
        )
        .withColumn(
            "taken_over",
            F.expr(f"last({segment_end_value}, true)").over(
                series_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .selectExpr(
            *("p_code", "hour_start", "total", "success_rate"),
            f"least(1, own_part + ifnull(taken_over, 0) * pow({decay}, place + 1)) AS smoothed_rate",
        )
    )
