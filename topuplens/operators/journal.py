"""The counter journal, which records the increments sent to the store by each batch write attempt."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topuplens.functions.expressions import named_exprs
from topuplens.functions.times import time_bucket
from topuplens.operators.counters import (
    COUNTER_KEY_COLUMNS,
    IS_DAY_KEY,
    IS_MINUTE_KEY,
    IS_PROVINCE_KEY,
    MINUTE_KEY_TTL_SECONDS,
    apply_writes,
    expires_at_sql,
    is_live_at,
)
from topuplens.operators.joins import broadcast_if_small
from topuplens.workspace import truncate_lineage

# Batch IDs restart from 0 in each run.
BATCH_KEY = ("run_id", "batch_id")
ATTEMPT_KEY = (*BATCH_KEY, "written_at")

# Predicates that identify a journal row's grain, listed in write order.
GRAIN_PREDICATES = {
    "day": f"{IS_DAY_KEY} AND counter_field IN ('total', 'succ', 'money', 'ttime')",
    "hour": f"{IS_DAY_KEY} AND left(counter_field, 2) IN ('t-', 's-')",
    "province": IS_PROVINCE_KEY,
    "minute": IS_MINUTE_KEY,
}


def get_latest_attempts(journal: DataFrame) -> DataFrame:
    """Return the timestamp of the latest write attempt for each batch."""
    return journal.groupBy(*BATCH_KEY).agg(*named_exprs(written_at="max(written_at)"))


def compact(journal: DataFrame, attempts: DataFrame) -> DataFrame:
    """Compact the journal to one row per counter, using only the given attempts (one per batch)."""
    return (
        journal.distinct()
        .join(broadcast_if_small(attempts), list(ATTEMPT_KEY), "left_semi")
        .groupBy(*COUNTER_KEY_COLUMNS)
        .agg(
            *named_exprs(
                counter_value="sum(amount)",
                batches="count(*)",
                last_written_at="max(written_at)",
            )
        )
    )


def replay_journal(dump: DataFrame, journal: DataFrame) -> DataFrame:
    """Replay every journaled attempt on top of the dump, reproducing the store's key expiry.

    Writes are pre-aggregated to keep hot counters small. Minute keys use 24-hour buckets, within
    which they cannot expire. Other keys never have their TTL refreshed, so their writes are only
    split into those before and after the expiry recorded in the dump.
    """
    fixed_expiries = dump.filter(
        f"expires_at IS NOT NULL AND NOT {IS_MINUTE_KEY}"
    ).selectExpr(*COUNTER_KEY_COLUMNS, "expires_at AS deadline")
    writes = (
        journal.distinct()
        .join(broadcast_if_small(fixed_expiries), list(COUNTER_KEY_COLUMNS), "left")
        .groupBy(
            *COUNTER_KEY_COLUMNS,
            F.expr("if(written_at <= deadline, deadline, NULL) AS kept_expiry"),
            time_bucket(
                f"if({IS_MINUTE_KEY}, written_at, NULL)", MINUTE_KEY_TTL_SECONDS
            ),
        )
        .agg(
            *named_exprs(
                counter_value="sum(amount)",
                first="min(written_at)",
                last="max(written_at)",
            )
        )
        .selectExpr(
            *COUNTER_KEY_COLUMNS,
            "counter_value",
            "first AS written_at",
            f"coalesce({expires_at_sql('last')}, kept_expiry) AS expires_at",
        )
    )
    journal_end = journal.agg(F.max("written_at")).scalar()
    return apply_writes(dump.unionByName(writes, allowMissingColumns=True)).select(
        *COUNTER_KEY_COLUMNS,
        "counter_value",
        "expires_at",
        is_live_at(journal_end).alias("is_live"),
    )


def find_partial_writes(journal: DataFrame) -> DataFrame:
    """Find attempts with missing grains and flag whether a later retry of the batch wrote all grains.

    Only the order count is sensitive to duplicates, so an attempt's other rows are combined into one
    before the shuffle.
    """
    counted_key = f"if({IS_DAY_KEY} AND counter_field = 'total', counter_key, NULL)"
    grain_flags = {
        grain: f"bool_or({predicate})" for grain, predicate in GRAIN_PREDICATES.items()
    }
    missing_grains_sql = ", ".join(
        f"if(bool_or({grain}), NULL, '{grain}')" for grain in GRAIN_PREDICATES
    )
    attempts = truncate_lineage(
        journal.groupBy(*ATTEMPT_KEY, *named_exprs(counted_key=counted_key))
        .agg(*named_exprs(amount="max(amount)", **grain_flags))
        .groupBy(*ATTEMPT_KEY)
        .agg(
            *named_exprs(
                missing_grains=f"concat_ws(',', {missing_grains_sql})",
                order_count="try_cast(sum(if(counted_key IS NULL, 0, amount)) AS bigint)",
            )
        )
    )
    completed_batches = (
        attempts.filter("missing_grains = ''")
        .groupBy(*BATCH_KEY)
        .agg(*named_exprs(completed_at="max(written_at)"))
    )
    return (
        attempts.filter("missing_grains <> ''")
        .join(completed_batches, list(BATCH_KEY), "left")
        .selectExpr(
            *attempts.columns, "(completed_at > written_at) IS TRUE AS is_repaired"
        )
    )
