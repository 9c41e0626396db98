"""Track the latest status of each request and match requests to their notifications."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topuplens.functions.expressions import named_exprs
from topuplens.functions.times import millis_between
from topuplens.operators.orders import IS_ORDER, IS_REQUEST, classify_records
from topuplens.sources.tables import POSITION_KEY

# Columns retained from a request's latest order. The first four form the sort key that selects it.
LATEST_ORDER_COLUMNS = (
    "updated_at",
    *POSITION_KEY,
    "day",
    "result_code",
    "p_code",
    "s_order",
    "money",
    "times",
)
STATUS_SCHEMA = """request_id string, day string, result_code string, p_code string, s_order int,
    money double, times bigint, updated_at timestamp, first_seen timestamp, notifications bigint,
    topic string, partition_id bigint, record_offset bigint"""

TICKS_PER_SECOND = 10**6
# An event is a request record or an order. `tick` is its arrival time in epoch microseconds.
EVENT_SCHEMA = """topic string, partition_id bigint, record_offset bigint, request_id string,
    tick bigint, is_request boolean, is_success boolean"""
MATCH_SCHEMA = """topic string, partition_id bigint, record_offset bigint, request_id string,
    tick bigint, notifications bigint, status string, wait_ms bigint"""
IS_UNANSWERED = "status = 'unanswered'"

# Width of the time blocks in which ticks are sorted, as a multiple of the match tolerance.
WINDOWS_PER_BLOCK = 6
# Duplicate request records with the same tick are salted across at most this many tasks.
MAX_SALTS = 256


def get_request_statuses(orders: DataFrame) -> DataFrame:
    """Return the latest status of each request in `orders`, as STATUS_SCHEMA rows."""
    return fold_statuses(
        orders.selectExpr(
            "*",
            "appended_at AS updated_at",
            "appended_at AS first_seen",
            "1L AS notifications",
        )
    )


def fold_statuses(statuses: DataFrame) -> DataFrame:
    """Merge each request's statuses by `updated_at`, so late data cannot overwrite a newer status."""
    return (
        statuses.groupBy("request_id")
        .agg(
            *named_exprs(
                latest=f"max(struct({', '.join(LATEST_ORDER_COLUMNS)}))",
                first_seen="min(first_seen)",
                notifications="sum(notifications)",
            )
        )
        .select("request_id", "latest.*", "first_seen", "notifications")
    )


def extract_events(log: DataFrame) -> DataFrame:
    """Extract request records and orders as EVENT_SCHEMA rows, parsing the log once."""
    return (
        classify_records(log)
        .filter(f"request_id IS NOT NULL AND ({IS_REQUEST} OR {IS_ORDER})")
        .selectExpr(
            *POSITION_KEY,
            "request_id",
            "unix_micros(appended_at) AS tick",
            f"{IS_REQUEST} AS is_request",
            f"NOT {IS_REQUEST} AND s_order = 1 AS is_success",
        )
    )


def match_requests(events: DataFrame, tolerance_ticks: int) -> DataFrame:
    """Match each request record to orders with the same ID that arrived within `tolerance_ticks` of it.

    During a retry storm, a direct join would pair every duplicate request with every notification.
    Instead, matches are aggregated once per ID and tick, then joined back to the salted request
    records. Each aggregate is replicated only across its records' salt range, normally one value.
    """
    num_salts = min(events.sparkSession.sparkContext.defaultParallelism, MAX_SALTS)
    events = events.withColumn(
        "salt", F.when(F.col("is_request"), F.pmod(F.hash(*POSITION_KEY), num_salts))
    )
    tick_counts = events.groupBy("request_id", "tick").agg(
        *named_exprs(
            salts="sequence(min(salt), max(salt))",
            answers="count_if(NOT is_request)",
            successes="count_if(is_success)",
        )
    )
    response_counts = _count_responses_in_window(
        tick_counts, tolerance_ticks
    ).withColumn("salt", F.explode("salts"))
    wait_ms = millis_between("timestamp_micros(tick)", "timestamp_micros(first_answer)")
    return (
        events.filter("is_request")
        .join(response_counts, ["request_id", "tick", "salt"])
        .withColumn("wait_ms", wait_ms)
        .selectExpr(
            *POSITION_KEY,
            "request_id",
            "tick",
            "answers AS notifications",
            """CASE WHEN successes > 0 THEN 'succeeded'
                    WHEN answers > 0 THEN 'failed'
                    ELSE 'unanswered' END AS status""",
            "if(answers > 0, wait_ms, NULL) AS wait_ms",
        )
    )


def _count_responses_in_window(
    tick_counts: DataFrame, tolerance_ticks: int
) -> DataFrame:
    """Sum `answers` and `successes` within `tolerance_ticks` of each tick, and add `first_answer`.

    Each count is the difference of two running totals. Ticks are partitioned into time blocks so no
    single task processes all of a hot ID. Responses near a boundary are replicated to the adjacent block.
    """
    block_width = tolerance_ticks * WINDOWS_PER_BLOCK
    overlap = f"if(answers > 0, {tolerance_ticks}, 0)"
    block_ids = f"sequence((tick - {overlap}) div {block_width}, (tick + {overlap}) div {block_width})"
    block_window = Window.partitionBy("request_id", "block")
    through_end_window = block_window.orderBy("tick").rangeBetween(
        Window.unboundedPreceding, tolerance_ticks
    )
    before_start_window = block_window.orderBy("tick").rangeBetween(
        Window.unboundedPreceding, -tolerance_ticks - 1
    )
    from_start_window = block_window.orderBy(F.desc("tick")).rangeBetween(
        Window.unboundedPreceding, tolerance_ticks
    )
    windowed_counts = {
        name: F.sum(name).over(through_end_window)
        - F.zeroifnull(F.sum(name).over(before_start_window))
        for name in ("answers", "successes")
    }
    first_response_tick = F.expr("min(if(answers > 0, tick, NULL))").over(
        from_start_window
    )
    return (
        tick_counts.selectExpr("*", f"explode({block_ids}) AS block")
        .withColumns(windowed_counts | {"first_answer": first_response_tick})
        .filter(f"block = tick div {block_width}")
    )
