"""Jobs that compute the four measures at a single grain from the retained log, without writing output."""

from pyspark.sql import DataFrame, SparkSession

from topuplens.operators.kpis import (
    GRAINS,
    aggregate_partial_sums,
    roll_up,
    aggregate_measures,
)
from topuplens.operators.orders import extract_orders
from topuplens.operators.provinces import with_province
from topuplens.sources.inputs import read_dictionary, read_log_for_parsing, read_orders


def kpi_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order count, success count, amount and processing time by day."""
    return aggregate_measures(read_orders(spark, data_dir), *GRAINS["day"])


def kpi_hour_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the four measures by day and hour."""
    return aggregate_measures(read_orders(spark, data_dir), *GRAINS["hour"])


def kpi_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the four measures by minute."""
    return aggregate_measures(read_orders(spark, data_dir), *GRAINS["minute"])


def kpi_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the four measures by day and province name, falling back to the code if it is unmapped."""
    sums_by_code = aggregate_partial_sums(
        read_orders(spark, data_dir), *GRAINS["province"]
    )
    return roll_up(
        with_province(sums_by_code, read_dictionary(spark, data_dir)), "day", "province"
    )


def kpi_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the four measures by day, sales channel and app version, to detect bad releases."""
    orders = extract_orders(
        read_log_for_parsing(spark, data_dir), more_fields=["channel", "appVersion"]
    )
    sums = aggregate_measures(
        orders.withColumnRenamed("appVersion", "app_version"),
        "day",
        "channel",
        "app_version",
    )
    return sums.selectExpr("*", "succ / total AS success_rate")
