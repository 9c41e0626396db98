"""Metrics and chart data for the recharge dashboard, computed from the retained log."""

from pyspark.sql import DataFrame, SparkSession

from topuplens.operators import breakdowns, series
from topuplens.operators.orders import filter_valid_request_times
from topuplens.sources.inputs import read_dictionary, read_orders

OVERVIEW_OF_LOGS = """
    SELECT day, total, succ, total_money,
           try_cast(total_time AS bigint) AS total_time,
           succ / total AS success_rate,
           try_divide(double(total_time), succ) AS mean_time_ms,
           peak.clock AS peak_minute,
           peak.orders AS peak_orders
    FROM (
        SELECT day, sum(orders) AS total, sum(successes) AS succ, sum(money) AS total_money,
               sum(times) AS total_time, min(struct(-orders, clock, orders)) AS peak
        FROM (
            SELECT day, hour || minutes AS clock, sum(t_order) AS orders,
                   sum(s_order) AS successes, sum(money) AS money,
                   sum(cast(times AS decimal(19, 0))) AS times
            FROM logs
            GROUP BY day, hour, minutes)
        GROUP BY day)
"""


def daily_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's four measures, success rate, mean processing time and peak minute.

    The orders remain available to SQL queries in the session as the temporary view `logs`.
    """
    read_orders(spark, data_dir).createOrReplaceTempView("logs")
    return spark.sql(OVERVIEW_OF_LOGS)


def intraday_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly running totals for each date, compared with the same hour of the previous day."""
    return series.compute_hourly_running_totals(
        filter_valid_request_times(read_orders(spark, data_dir))
    )


def minute_moving_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return successes and amounts per minute, including empty minutes, with rolling one-hour totals."""
    return series.compute_rolling_hour_totals(
        filter_valid_request_times(read_orders(spark, data_dir))
    )


def smoothed_success_rate(
    spark: SparkSession, data_dir: str, weight: float = 0.2
) -> DataFrame:
    """Compute the exponentially smoothed hourly success rate for each province code."""
    return series.smoothed_rate(
        filter_valid_request_times(read_orders(spark, data_dir)), weight
    )


def province_week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each province's daily successes and amounts with the same weekday a week earlier."""
    orders = filter_valid_request_times(read_orders(spark, data_dir))
    return series.compare_week_over_week(orders, read_dictionary(spark, data_dir))


def province_hour_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the four measures into 24-hour vectors per province and weekday, for load heat maps."""
    orders = filter_valid_request_times(read_orders(spark, data_dir))
    return series.build_hour_vectors(orders, read_dictionary(spark, data_dir))


def kpi_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the KPIs by day, month and all time, per province and across all provinces."""
    return breakdowns.calendar_rollup(
        read_orders(spark, data_dir), read_dictionary(spark, data_dir)
    )


def province_top_ten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day's top ten provinces by successful recharges."""
    orders = read_orders(spark, data_dir)
    return breakdowns.rank_top_provinces(
        orders, read_dictionary(spark, data_dir), places=10
    )


def failure_code_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down failed recharges and their fees by day, province and failure code."""
    return breakdowns.failures_by_code(
        read_orders(spark, data_dir), read_dictionary(spark, data_dir)
    )


def fee_histogram(
    spark: SparkSession, data_dir: str, band_width: int = 10
) -> DataFrame:
    """Build a histogram of orders, failures and total amount, bucketed by recharge amount."""
    return breakdowns.aggregate_fee_bands(read_orders(spark, data_dir), band_width)
