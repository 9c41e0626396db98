"""Streaming jobs that track each request's latest status and whether it received a notification."""

from pyspark.sql import DataFrame, SparkSession

from topuplens.functions.times import DAY, MINUTE
from topuplens.operators import requests
from topuplens.operators.joins import semi_join_if_small
from topuplens.operators.orders import extract_orders
from topuplens.sources.streams import LogSource, get_retained_log_source
from topuplens.sources.tables import POSITION_KEY
from topuplens.streaming.base import BatchKey, TableJob
from topuplens.streaming.lookback import HistoryTable, TimeRanges
from topuplens.workspace import resolve_output_folder

MATCH_WINDOW_SECONDS = 10 * MINUTE


class OrderStatuses(TableJob):
    """Maintains one row per request. Each batch appends only its own requests, which are merged on read."""

    def __init__(self, spark: SparkSession, source: LogSource, output: str):
        super().__init__(spark, source, output)
        self.table = self.open_table(
            "statuses",
            requests.STATUS_SCHEMA,
            fold=requests.fold_statuses,
            cluster_by=["request_id"],
        )

    def transform(self, log_df: DataFrame) -> DataFrame:
        return extract_orders(log_df)

    def result(self) -> DataFrame:
        return self.table.read().drop(*POSITION_KEY)

    def store(self, batch_df: DataFrame, batch: BatchKey) -> None:
        self.table.append(requests.get_request_statuses(batch_df), batch.label)


class RequestMatches(TableJob):
    """Tracks each request's match status and updates it when a notification arrives in a later batch.

    A stream-stream outer join requires a watermark and would drop late notifications from a lagging
    partition. Instead, each batch looks up the stored events close in time to its own.
    """

    def __init__(self, spark: SparkSession, source: LogSource, output: str):
        super().__init__(spark, source, output)
        # The position alone is unique. Adding tick to the key enables predicate pushdown on it.
        key_cols = ("tick", *POSITION_KEY)
        self.events = HistoryTable(
            spark,
            f"{output}/events",
            requests.EVENT_SCHEMA,
            "tick",
            DAY * requests.TICKS_PER_SECOND,
        )
        self.matches = self.open_table("matches", requests.MATCH_SCHEMA, key=key_cols)
        self.open_requests = self.open_table(
            "unanswered", requests.MATCH_SCHEMA, key=key_cols, cluster_by=key_cols
        )

    def transform(self, log_df: DataFrame) -> DataFrame:
        return requests.extract_events(log_df)

    def result(self) -> DataFrame:
        return self.matches.read().drop("tick")

    def unanswered(self) -> DataFrame:
        """Return the requests with no notification yet, read from a small dedicated table."""
        return self.open_requests.read().filter(requests.IS_UNANSWERED).drop("tick")

    def store(self, batch_df: DataFrame, batch: BatchKey) -> None:
        new_events_df = self.events.add(batch_df, batch.label)
        has_history = self.events.version > 1
        tick_ranges = TimeRanges.covering(new_events_df, "tick", has_history)
        if not tick_ranges.bounds:
            return
        # The batch affects requests up to one match window away, whose notifications can be two windows away.
        window_ticks = MATCH_WINDOW_SECONDS * requests.TICKS_PER_SECOND
        is_affected = tick_ranges.within(window_ticks)
        candidates_df = self.events.near(tick_ranges, 2 * window_ticks)
        if has_history:
            candidates_df = semi_join_if_small(
                candidates_df, new_events_df.select("request_id").distinct()
            )
        self.matches.append(
            requests.match_requests(candidates_df, window_ticks).filter(is_affected),
            batch.label,
        )
        self._store_unanswered(batch, is_affected)

    def _store_unanswered(self, batch: BatchKey, is_affected: str) -> None:
        """Upsert the batch's unanswered requests and any open requests that it answered."""
        matches_df = self.matches.added_by(batch.label)
        updates_df = matches_df.filter(requests.IS_UNANSWERED)
        if self.open_requests.version:
            open_requests_df = self.open_requests.read().filter(is_affected)
            answered_df = matches_df.filter(f"NOT {requests.IS_UNANSWERED}")
            updates_df = updates_df.unionByName(
                answered_df.join(open_requests_df, list(POSITION_KEY), "left_semi")
            )
        self.open_requests.append(updates_df, batch.label)


def stream_order_status_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a table of each request's latest status for point lookups of recharges."""
    output = resolve_output_folder(spark, "order_statuses", output)
    return OrderStatuses(spark, get_retained_log_source(data_dir), output).catch_up()


def stream_request_notify_match(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Match requests to notifications within a ten-minute window and store the unmatched requests."""
    output = resolve_output_folder(spark, "request_matches", output)
    return RequestMatches(spark, get_retained_log_source(data_dir), output).catch_up()
