"""Streaming jobs that monitor recharge failures by province."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topuplens.functions.expressions import named_exprs
from topuplens.functions.times import DAY
from topuplens.operators import streaks
from topuplens.operators.joins import semi_join_if_small
from topuplens.operators.orders import filter_valid_request_times, extract_orders
from topuplens.sources.streams import LogSource, get_retained_log_source
from topuplens.streaming.base import BatchKey, TableJob
from topuplens.streaming.lookback import HistoryTable, TimeRanges
from topuplens.streaming.running_kpis import RunningAggregate
from topuplens.workspace import resolve_output_folder

ALERT_WINDOW = "60 minutes"
ALERT_SLIDE = "15 minutes"
MIN_FAILURES_TO_ALERT = 2
MIN_STREAK_LENGTH = 3


class FailureAlerts(RunningAggregate):
    """Flags sliding windows in which more than half of a province's orders failed.

    Failure counts never decrease, so a window already in the table is upserted on every change.
    This lets later successes retract an alert.
    """

    key = ("p_code", "window_start")
    schema = "p_code string, window_start timestamp, total bigint, failures bigint, is_alert boolean"

    def aggregate(self, orders_df: DataFrame) -> DataFrame:
        return (
            filter_valid_request_times(orders_df)
            .groupBy("p_code", F.window("request_ts", ALERT_WINDOW, ALERT_SLIDE))
            .agg(*named_exprs(total="count(*)", failures="count_if(s_order = 0)"))
            .filter(f"failures >= {MIN_FAILURES_TO_ALERT}")
            .selectExpr(
                "*", "window.start AS window_start", "2 * failures > total AS is_alert"
            )
        )

    def result(self) -> DataFrame:
        alerts_df = self.table.read().filter("is_alert").drop("is_alert")
        return alerts_df.selectExpr("*", "failures / total AS failure_rate")


class FailureStreaks(TableJob):
    """Maintains failure runs per arrival-time block, recomputing the blocks affected by each batch.

    Partitions are consumed at different rates, so an out-of-order success may split a streak that
    was already reported. All outcomes are therefore stored, not just the length of the open streak.
    """

    def __init__(self, spark: SparkSession, source: LogSource, output: str):
        super().__init__(spark, source, output)
        blocks_per_day = DAY // streaks.BLOCK_SECONDS
        self.outcomes = HistoryTable(
            spark, f"{output}/outcomes", streaks.OUTCOME_SCHEMA, "block", blocks_per_day
        )
        self.runs = self.open_table(
            "runs", streaks.RUN_SCHEMA, slice_by=streaks.BLOCK_KEY
        )

    def transform(self, log_df: DataFrame) -> DataFrame:
        return streaks.extract_outcomes(extract_orders(log_df))

    def result(self) -> DataFrame:
        return streaks.merge_runs_into_streaks(self.runs.read(), MIN_STREAK_LENGTH)

    def store(self, batch_df: DataFrame, batch_key: BatchKey) -> None:
        new_outcomes_df = self.outcomes.add(batch_df, batch_key.label)
        has_history = self.outcomes.version > 1
        block_ranges = TimeRanges.covering(new_outcomes_df, "block", has_history)
        if not block_ranges.bounds:
            return
        affected_df = self.outcomes.near(block_ranges)
        if has_history:
            affected_df = semi_join_if_small(
                affected_df, new_outcomes_df.select(*streaks.BLOCK_KEY).distinct()
            )
        runs_df = streaks.find_failure_runs(
            streaks.split_into_chunks(affected_df), MIN_STREAK_LENGTH
        )
        self.runs.append(runs_df, batch_key.label)


def stream_sliding_failure_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Alert when most of a province's recharges fail in a one-hour window sliding every 15 minutes."""
    output = resolve_output_folder(spark, "failure_alerts", output)
    return FailureAlerts(spark, get_retained_log_source(data_dir), output).catch_up()


def stream_failure_streaks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Detect outages (three or more consecutive failures in a province) and the success that ends each."""
    output = resolve_output_folder(spark, "failure_streaks", output)
    return FailureStreaks(spark, get_retained_log_source(data_dir), output).catch_up()
