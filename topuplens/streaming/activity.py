"""Sessionization jobs based on gaps between arrivals: minute counter expiry and province inactivity.

Time is measured by the log's append timestamps. Records without a key are sessionized under the
null key, so the last session always ends at the timestamp of the last record.
"""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topuplens.functions.expressions import named_exprs
from topuplens.functions.times import HOUR, millis_between
from topuplens.operators.counters import (
    MINUTE_KEY,
    MINUTE_KEY_TTL_SECONDS,
    expires_at_sql,
)
from topuplens.operators.orders import extract_arrivals
from topuplens.operators.spans import ActivitySessions
from topuplens.sources.streams import LogSource, get_retained_log_source
from topuplens.streaming.base import BatchKey, TableJob
from topuplens.workspace import resolve_output_folder


class _SessionizationJob(TableJob):
    """Maintains a table of activity sessions per key."""

    spans: ActivitySessions
    schema: str

    def __init__(self, spark: SparkSession, source: LogSource, output: str):
        super().__init__(spark, source, output)
        self.table = self.open_table(
            "spans",
            self.schema,
            fold=lambda sessions_df: self.complete(self.spans.join_up(sessions_df)),
        )

    @abstractmethod
    def events(self, log_df: DataFrame) -> DataFrame:
        """Extract each record's `appended_at`, key and measures."""

    def complete(self, sessions_df: DataFrame) -> DataFrame:
        """Add any derived columns that are stored with a session."""
        return sessions_df

    def transform(self, log_df: DataFrame) -> DataFrame:
        return self.events(log_df)

    def keyed_spans(self) -> DataFrame:
        """Return sessions with a non-null key, adding the log's latest timestamp as `log_end`."""
        sessions_df = self.table.read()
        log_end = sessions_df.agg(F.max("last_at")).scalar()
        return sessions_df.filter(f"{self.spans.key} IS NOT NULL").withColumn(
            "log_end", log_end
        )

    def store(self, batch_df: DataFrame, batch_key: BatchKey) -> None:
        sessions_df = self.complete(self.spans.of(batch_df, "appended_at"))
        self.table.append(sessions_df, batch_key.label)


class ExpiringMinuteCounters(_SessionizationJob):
    """Maintains minute counters with a TTL. Each session covers a key's writes until it expires."""

    spans = ActivitySessions("counter_key", MINUTE_KEY_TTL_SECONDS, ("succ", "money"))
    schema = """counter_key string, first_at timestamp, last_at timestamp, succ bigint, money double,
        expires_at timestamp"""

    def events(self, log_df: DataFrame) -> DataFrame:
        return extract_arrivals(
            log_df, "day", "hour", "minutes", "s_order", "money"
        ).selectExpr(
            "appended_at", f"{MINUTE_KEY} AS counter_key", "s_order AS succ", "money"
        )

    def complete(self, sessions_df: DataFrame) -> DataFrame:
        return sessions_df.selectExpr("*", f"{expires_at_sql('last_at')} AS expires_at")

    def result(self) -> DataFrame:
        return (
            self.keyed_spans()
            .groupBy("counter_key")
            .agg(
                *named_exprs(
                    succ="max_by(succ, last_at)",
                    money="max_by(money, last_at)",
                    restarts="count(*) - 1",
                    expires_at="max(expires_at)",
                    is_live="bool_or(expires_at >= log_end)",
                )
            )
        )


class ProvinceInactivity(_SessionizationJob):
    """Detects the inactivity gap after each session of orders for a province code."""

    spans = ActivitySessions("p_code", longest_pause_seconds=2 * HOUR)
    schema = "p_code string, first_at timestamp, last_at timestamp"

    def events(self, log_df: DataFrame) -> DataFrame:
        return extract_arrivals(log_df, "p_code")

    def result(self) -> DataFrame:
        next_session_start = F.lead("first_at").over(
            Window.partitionBy("p_code").orderBy("first_at")
        )
        gap_end = "coalesce(resumed_at, log_end)"
        return (
            self.keyed_spans()
            .withColumn("resumed_at", next_session_start)
            .filter(self.spans.is_break("last_at", gap_end))
            .withColumn("silent_ms", millis_between("last_at", gap_end))
            .selectExpr("p_code", "last_at AS silent_from", "resumed_at", "silent_ms")
        )


def stream_minute_counter_expiry(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain minute counters that expire 24 hours after their last write and restart from zero."""
    output = resolve_output_folder(spark, "minute_counters", output)
    return ExpiringMinuteCounters(
        spark, get_retained_log_source(data_dir), output
    ).catch_up()


def stream_province_silence(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Detect gaps of over two hours in a province's recharges, such as during a feed outage."""
    output = resolve_output_folder(spark, "province_silence", output)
    return ProvinceInactivity(
        spark, get_retained_log_source(data_dir), output
    ).catch_up()
