"""Hourly order forecast per province, modeled as the product of three factors.

    baseline daily volume  x  province share  x  hour-of-day share

The baseline is a median over recent weekdays or weekend days, so it is robust to spikes. The
hour-of-day share is the province's own seasonality shrunk toward the global seasonality, with
stronger shrinkage for provinces with fewer orders.
"""

import statistics
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topuplens.functions.expressions import named_exprs
from topuplens.functions.times import HOUR, time_bucket
from topuplens.operators.orders import filter_valid_request_times
from topuplens.sources.inputs import read_orders
from topuplens.workspace import truncate_lineage

FORECAST_START = datetime(2024, 3, 4, tzinfo=UTC)
HORIZON_HOURS = 7 * 24
# Lookback window for volumes; seasonality is estimated from the full history.
RECENT_HOURS = 14 * 24
# Weight of the global seasonality prior, as an equivalent number of a province's own orders.
GLOBAL_SEASONALITY_WEIGHT = 100
# An hour is a spike if it exceeds SPIKE_FACTOR times this quantile of the province's hourly counts.
BUSY_HOUR_QUANTILE = 0.98
SPIKE_FACTOR = 2

# Hour and day indexes start at the Unix epoch, 1970-01-01, which was a Thursday.
DAY_NO = "floor(hour_index / 24)"
IS_WEEKEND = f"pmod({DAY_NO}, 7) IN (2, 3)"


def forecast_hourly_orders(
    orders: DataFrame, start: datetime, horizon_hours: int = HORIZON_HOURS
) -> DataFrame:
    """Return hourly forecasts and actuals from `start` onward, fitted on the orders before `start`."""
    start_hour = int(start.timestamp()) // HOUR
    is_recent = f"hour_index >= {start_hour - RECENT_HOURS}"
    hourly_counts = truncate_lineage(
        orders.filter("p_code IS NOT NULL")
        .groupBy("p_code", time_bucket("request_ts", HOUR).alias("hour_index"))
        .agg(*named_exprs(orders="count(*)"))
    )
    history = _cap_hourly_spikes(hourly_counts.filter(f"hour_index < {start_hour}"))
    history = history.selectExpr("*", "pmod(hour_index, 24) AS hour_no")
    province_stats = (
        history.groupBy("p_code", "hour_no")
        .agg(
            *named_exprs(
                orders="sum(orders)", recent=f"sum(if({is_recent}, orders, 0))"
            )
        )
        .groupBy("p_code")
        .agg(
            *named_exprs(
                total="sum(orders)",
                recent="sum(recent)",
                by_hour="map_from_entries(collect_list((hour_no, orders)))",
            )
        )
    )
    weekday_share, weekend_share = _baseline_day_shares(history.filter(is_recent))
    global_shares = ", ".join(f"{share}D" for share in _global_hourly_shares(history))
    hour_share = f"""(ifnull(by_hour[hour_no], 0) + {GLOBAL_SEASONALITY_WEIGHT} * array({global_shares})[hour_no])
        / (total + {GLOBAL_SEASONALITY_WEIGHT})"""
    return (
        province_stats.selectExpr(
            "*",
            f"explode(sequence({start_hour}L, {start_hour + horizon_hours - 1}L)) AS hour_index",
        )
        .selectExpr("*", "int(pmod(hour_index, 24)) AS hour_no")
        .selectExpr(
            "p_code",
            "hour_index",
            f"recent * if({IS_WEEKEND}, {weekend_share}D, {weekday_share}D) * {hour_share} AS forecast",
        )
        .join(hourly_counts, ["p_code", "hour_index"], "left")
        .selectExpr(
            "p_code",
            f"timestamp_seconds(hour_index * {HOUR}) AS hour_start",
            "ifnull(orders, 0) AS actual",
            "forecast",
        )
    )


def _cap_hourly_spikes(hourly_counts: DataFrame) -> DataFrame:
    """Cap hourly counts so that one-off bursts of resent records do not distort the forecast."""
    busy_hour_count = F.percentile("orders", BUSY_HOUR_QUANTILE).over(
        Window.partitionBy("p_code")
    )
    return hourly_counts.withColumn(
        "orders", F.least("orders", F.ceil(SPIKE_FACTOR * busy_hour_count))
    )


def _global_hourly_shares(history: DataFrame) -> list[float]:
    """Return the share of all orders in each of the 24 hours of the day."""
    orders_by_hour = dict(history.groupBy("hour_no").sum("orders").collect())
    return [
        orders_by_hour.get(hour, 0) / max(sum(orders_by_hour.values()), 1)
        for hour in range(24)
    ]


def _baseline_day_shares(recent_history: DataFrame) -> tuple[float, float]:
    """Return the median weekday and weekend daily volumes as shares of all recent orders."""
    by_day = recent_history.groupBy(*named_exprs(day_no=DAY_NO, is_weekend=IS_WEEKEND))
    days = by_day.agg(*named_exprs(orders="sum(orders)")).collect()
    if not days:
        return 0.0, 0.0
    daily_counts = [day.orders for day in days]

    def median_share(is_weekend: bool) -> float:
        matching_counts = [day.orders for day in days if day.is_weekend == is_weekend]
        return statistics.median(matching_counts or daily_counts) / sum(daily_counts)

    return median_share(False), median_share(True)


def hourly_volume_forecast(
    spark: SparkSession, data_dir: str, start: datetime = FORECAST_START
) -> DataFrame:
    """Forecast each province's hourly orders for the week from `start`, alongside the actuals."""
    return forecast_hourly_orders(
        filter_valid_request_times(read_orders(spark, data_dir)), start
    )
