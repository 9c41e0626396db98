"""Hourly KPIs finalized after a short grace period, for consumers that cannot handle restatements."""

from pyspark.sql import DataFrame, SparkSession

from topuplens.functions.expressions import named_exprs
from topuplens.functions.times import HOUR, MINUTE, hour_start
from topuplens.operators.orders import filter_valid_request_times, extract_orders
from topuplens.sources.streams import LogSource, get_retained_log_source
from topuplens.streaming.base import BatchKey, TableJob
from topuplens.workspace import cached, resolve_output_folder

GRACE_SECONDS = 10 * MINUTE

HOURLY_MEASURES = {
    "total": "count_if(NOT is_late)",
    "succ": "count_if(NOT is_late AND s_order = 1)",
    "total_money": "sum(if(is_late, 0, money))",
    "late_orders": "count_if(is_late)",
    "late_money": "sum(if(is_late, money, 0))",
}
HOUR_SCHEMA = """hour_start timestamp, total bigint, succ bigint, total_money double,
    late_orders bigint, late_money double"""
LATE_ORDER_SCHEMA = """hour_start timestamp, topic string, partition_id bigint, record_offset bigint,
    appended_at timestamp, request_id string, p_code string, s_order int, money double"""


class FinalizedHourKpis(TableJob):
    """Aggregates hourly KPIs, determining lateness only from each order's request and arrival times.

    A watermark would let one bad timestamp in the year 2037 close every hourly window, and would
    make the results depend on batch boundaries.
    """

    def __init__(self, spark: SparkSession, source: LogSource, output: str):
        super().__init__(spark, source, output)
        self.hours = self.open_table("hours", HOUR_SCHEMA, fold=_merge_hourly_measures)
        self.late_orders = self.open_table("late_orders", LATE_ORDER_SCHEMA)

    def transform(self, log_df: DataFrame) -> DataFrame:
        is_late = f"unix_seconds(appended_at) >= unix_seconds(hour_start) + {HOUR + GRACE_SECONDS}"
        return (
            filter_valid_request_times(extract_orders(log_df))
            .withColumn("hour_start", hour_start("request_ts"))
            .selectExpr(*self.late_orders.columns, f"{is_late} AS is_late")
        )

    def result(self) -> DataFrame:
        return self.hours.read()

    def store(self, batch_df: DataFrame, batch_key: BatchKey) -> None:
        # Each late order forms its own group, so only late orders and hourly aggregates need caching.
        late_key = f"if(is_late, struct({', '.join(self.late_orders.columns)}), NULL)"
        agg_df = batch_df.groupBy("hour_start", *named_exprs(late_order=late_key)).agg(
            *named_exprs(**HOURLY_MEASURES)
        )
        with cached(agg_df):
            self.late_orders.append(
                agg_df.filter("late_orders > 0").select("late_order.*"), batch_key.label
            )
            self.hours.append(_merge_hourly_measures(agg_df), batch_key.label)


def _merge_hourly_measures(figures: DataFrame) -> DataFrame:
    return figures.groupBy("hour_start").agg(
        *named_exprs(**{name: f"sum({name})" for name in HOURLY_MEASURES})
    )


def stream_closed_hours(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish hourly KPIs that are final ten minutes after the hour ends; store late orders separately."""
    output = resolve_output_folder(spark, "closed_hours", output)
    return FinalizedHourKpis(
        spark, get_retained_log_source(data_dir), output
    ).catch_up()
