"""Readers for the inputs shared by most jobs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topuplens import filesystem
from topuplens.operators.orders import extract_orders
from topuplens.operators.provinces import parse_dictionary
from topuplens.sinks.records import OrderTable
from topuplens.sources.tables import (
    read_log,
    read_table,
    repartition_for_parsing,
    table_path,
)

ORDERS_TABLE = "recharge_orders"


def read_log_for_parsing(
    spark: SparkSession,
    data_dir: str,
    arrived_from: datetime | None = None,
    arrived_before: datetime | None = None,
) -> DataFrame:
    """Read the log, optionally filtered by arrival time. The scan skips files outside the bounds."""
    log_df = read_log(spark, data_dir)
    if arrived_from:
        log_df = log_df.filter(F.col("appended_at") >= F.lit(arrived_from))
    if arrived_before:
        log_df = log_df.filter(F.col("appended_at") < F.lit(arrived_before))
    return repartition_for_parsing(log_df)


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the log in `data_dir`, falling back to the orders table if there is no log.

    The log takes precedence because the orders table may be stale.
    """
    orders_path = f"{data_dir}/{ORDERS_TABLE}"
    log_path = table_path(data_dir, "recharge_log")
    if filesystem.exists(spark, orders_path) and not filesystem.exists(spark, log_path):
        return OrderTable(spark, orders_path).read_days()
    return read_log(spark, data_dir)


def records_to_orders(records_df: DataFrame) -> DataFrame:
    """Extract orders from the output of `read_records`, unless it is already parsed."""
    return (
        extract_orders(repartition_for_parsing(records_df))
        if "payload" in records_df.columns
        else records_df
    )


def read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return records_to_orders(read_records(spark, data_dir))


def read_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_dictionary(read_table(spark, data_dir, "province_lines"))
