"""Sessionization: split each key's events wherever the inactivity gap exceeds a threshold.

Sessions can be merged as new events arrive in any order, so a stream stores sessions rather than
raw events. Unlike a session window, this needs no watermark and does not drop late data.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topuplens.functions.expressions import named_exprs
from topuplens.functions.times import time_bucket


@dataclass(frozen=True)
class ActivitySessions:
    """Builds sessions as rows of `key`, `first_at`, `last_at` and the sums of `measures`."""

    key: str
    longest_pause_seconds: int
    measures: Sequence[str] = ()

    def of(self, events: DataFrame, time_column: str) -> DataFrame:
        """Group events into sessions.

        Events in a time bucket as wide as the maximum gap always share a session, so they are
        pre-aggregated before any shuffle. Even a hot key then has only one row per bucket.
        """
        partial_sessions = events.groupBy(
            self.key, time_bucket(time_column, self.longest_pause_seconds)
        ).agg(
            *named_exprs(
                first_at=f"min({time_column})",
                last_at=f"max({time_column})",
                **self._sums(),
            )
        )
        return self.join_up(partial_sessions)

    def join_up(self, sessions: DataFrame) -> DataFrame:
        """Merge sessions that overlap or are at most `longest_pause_seconds` apart."""
        key_window = Window.partitionBy(self.key).orderBy("first_at", "last_at")
        preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
        session_index = F.expr(
            f"count_if({self.is_break('reached', 'first_at')})"
        ).over(key_window)
        return (
            sessions.withColumn("reached", F.max("last_at").over(preceding_window))
            .withColumn("span_no", session_index)
            .groupBy(self.key, "span_no")
            .agg(
                *named_exprs(
                    first_at="min(first_at)", last_at="max(last_at)", **self._sums()
                )
            )
            .drop("span_no")
        )

    def is_break(self, gap_start: str, gap_end: str) -> str:
        """Return a SQL predicate that is true when the gap exceeds `longest_pause_seconds`."""
        return f"unix_micros({gap_end}) - unix_micros({gap_start}) > {self.longest_pause_seconds * 10**6}"

    def _sums(self) -> dict[str, str]:
        return {name: f"sum({name})" for name in self.measures}
