"""Jobs that measure the request-to-notification latency of successful recharges."""

from pyspark.sql import DataFrame, SparkSession

from topuplens.operators.breakdowns import CALENDAR_PERIODS
from topuplens.operators.latency import compute_exact_percentiles, rank_slowest_requests
from topuplens.operators.orders import successes
from topuplens.operators.sketches import (
    SUMMARY_SCHEMA,
    merge_summaries,
    quantiles_from_summaries,
    time_summaries,
)
from topuplens.sinks.loads import LoadTracker
from topuplens.sinks.versioned import VersionedTable
from topuplens.sources.inputs import records_to_orders, read_orders, read_records
from topuplens.workspace import resolve_output_folder


def processing_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact percentiles of processing time per day and province code."""
    return compute_exact_percentiles(
        successes(read_orders(spark, data_dir)), "day", "p_code"
    )


def slowest_orders(spark: SparkSession, data_dir: str, top_n: int = 20) -> DataFrame:
    """List each day's `top_n` slowest requests with their log positions, for investigation."""
    return rank_slowest_requests(successes(read_orders(spark, data_dir)), top_n)


def approx_processing_time_quantiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store daily processing time sketches and use them to estimate daily, monthly and all-time quantiles.

    The sketches persist beyond log retention: each run merges in only the records not yet loaded.
    """
    path = resolve_output_folder(spark, "time_summaries", output)
    table = VersionedTable(
        spark,
        path,
        SUMMARY_SCHEMA,
        fold=lambda summaries: merge_summaries(summaries, "day"),
    )

    def append_summaries(records: DataFrame, label: str) -> None:
        table.append(time_summaries(successes(records_to_orders(records))), label)

    LoadTracker(spark, table).add(read_records(spark, data_dir), append_summaries)
    return quantiles_from_summaries(
        table.read().selectExpr("*", CALENDAR_PERIODS), "period"
    )
