"""Running counters in the key/field layout that dashboards read from a key-value store.

A-<day>                  total, succ, money, ttime, and t-<hour>, s-<hour> for each hour
B-<day>                  success count, with one field per province name
C-<day><hour><minutes>   succ, money; expires 24 hours after its last write
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topuplens.functions.expressions import named_exprs
from topuplens.functions.times import DAY
from topuplens.operators.provinces import with_province

DAY_PREFIX = "A-"
PROVINCE_PREFIX = "B-"
MINUTE_PREFIX = "C-"
MINUTE_KEY_TTL_SECONDS = DAY

COUNTER_KEY_COLUMNS = ("counter_key", "counter_field")
IS_DAY_KEY = f"startswith(counter_key, '{DAY_PREFIX}')"
IS_PROVINCE_KEY = f"startswith(counter_key, '{PROVINCE_PREFIX}')"
IS_MINUTE_KEY = f"startswith(counter_key, '{MINUTE_PREFIX}')"
MINUTE_KEY = f"concat('{MINUTE_PREFIX}', day, hour, minutes)"

# Maps each grain to the SQL for a KPI row's counter key and its increments by field.
COUNTER_LAYOUT = {
    "day": (
        f"concat('{DAY_PREFIX}', day)",
        "map('total', total, 'succ', succ, 'money', total_money, 'ttime', counter_time)",
    ),
    "hour": (
        f"concat('{DAY_PREFIX}', day)",
        "map('t-' || hour, total, 's-' || hour, succ)",
    ),
    "province": (f"concat('{PROVINCE_PREFIX}', day)", "map(province, succ)"),
    "minute": (MINUTE_KEY, "map('succ', succ, 'money', total_money)"),
}

# Each row aggregates consecutive writes to a counter; written_at is the time of the first.
WRITE_SCHEMA = """counter_key string, counter_field string, counter_value double,
    written_at timestamp, expires_at timestamp"""


def to_counter_increments(
    kpis: DataFrame, province_lookup: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Convert KPI rows of all grains to an increment (`amount`) per counter, including zeros.

    Provinces with the same name share a counter. B counters exclude orders without a province code.
    """
    key_cases = " ".join(
        f"WHEN '{grain}' THEN {key}" for grain, (key, _) in COUNTER_LAYOUT.items()
    )
    field_cases = " ".join(
        f"WHEN '{grain}' THEN {fields}" for grain, (_, fields) in COUNTER_LAYOUT.items()
    )
    return (
        with_province(
            kpis.filter("grain <> 'province' OR p_code IS NOT NULL"), province_lookup
        )
        .selectExpr(
            *within,
            f"CASE grain {key_cases} END AS counter_key",
            f"explode_outer(CASE grain {field_cases} END) AS (counter_field, amount)",
        )
        .groupBy(*within, *COUNTER_KEY_COLUMNS)
        .agg(*named_exprs(amount="sum(amount)"))
    )


def expires_at_sql(written_at: str) -> str:
    """Return SQL for the expiry time of `counter_key` after a write; null except for minute keys."""
    expiry_sql = f"timestamp_micros(unix_micros({written_at}) + {MINUTE_KEY_TTL_SECONDS * 10**6})"
    return f"if({IS_MINUTE_KEY}, {expiry_sql}, NULL)"


def is_live_at(timestamp: Column) -> Column:
    """Return whether a counter is unexpired at `timestamp`. It is still live at exactly `expires_at`."""
    return F.coalesce(F.col("expires_at") >= timestamp, F.lit(True))


def to_counter_writes(increments: DataFrame, written_at: Column) -> DataFrame:
    """Convert increments to WRITE_SCHEMA rows with the same write timestamp."""
    return increments.withColumn("written_at", written_at).selectExpr(
        *COUNTER_KEY_COLUMNS,
        "amount AS counter_value",
        "written_at",
        f"{expires_at_sql('written_at')} AS expires_at",
    )


def apply_writes(writes: DataFrame) -> DataFrame:
    """Reduce WRITE_SCHEMA rows to one per counter, summing the writes since its last reset.

    A write after the previous write's expiry resets the counter to zero. Dumped values have a null
    written_at, so they sort first. Callers pre-aggregate consecutive writes, so even a hot counter
    has few rows here.
    """
    counter_window = Window.partitionBy(*COUNTER_KEY_COLUMNS)
    previous_expiry = F.lag("expires_at").over(
        counter_window.orderBy("written_at", "expires_at")
    )
    last_restart = F.expr(
        "max(if(written_at > previous_expiry, written_at, NULL))"
    ).over(counter_window)
    return (
        writes.withColumn("previous_expiry", previous_expiry)
        .withColumn("last_restart", last_restart)
        .filter("last_restart IS NULL OR written_at >= last_restart")
        .groupBy(*COUNTER_KEY_COLUMNS)
        .agg(
            *named_exprs(
                counter_value="sum(counter_value)",
                written_at="min(written_at)",
                expires_at="max(struct(written_at, expires_at)).expires_at",
            )
        )
    )


def drop_expired(counters: DataFrame) -> DataFrame:
    """Drop counters that expired before the latest `written_at`, since no later write can add to them."""
    return counters.filter(is_live_at(counters.agg(F.max("written_at")).scalar()))


def merge_increments(
    store: DataFrame, increments: DataFrame, written_at: Column
) -> DataFrame:
    """Upsert the increments into the store after dropping counters that expired before `written_at`."""
    return (
        store.filter(is_live_at(written_at))
        .join(increments, list(COUNTER_KEY_COLUMNS), "full")
        .withColumn("written_at", written_at)
        .selectExpr(
            *COUNTER_KEY_COLUMNS,
            "ifnull(counter_value, 0) + ifnull(amount, 0) AS counter_value",
            f"""coalesce(if(amount IS NULL, NULL, {expires_at_sql("written_at")}), expires_at)
                AS expires_at""",
            """CASE WHEN amount IS NULL THEN 'kept'
                    WHEN counter_value IS NULL THEN 'inserted'
                    ELSE 'added' END AS merge_action""",
        )
    )


def build_daily_view(store: DataFrame) -> DataFrame:
    """Pivot the A and B counters to one typed row per day and check consistency across grains."""

    def sum_day_fields_sql(condition: str, value_col: str = "whole") -> str:
        return f"sum({value_col}) FILTER (WHERE {IS_DAY_KEY} AND counter_field {condition})"

    return (
        store.filter(
            f"({IS_DAY_KEY} OR {IS_PROVINCE_KEY}) AND length(counter_key) = 10"
        )
        .selectExpr(
            "*",
            "substr(counter_key, 3) AS day",
            "try_cast(counter_value AS bigint) AS whole",
        )
        .groupBy("day")
        .agg(
            *named_exprs(
                total=sum_day_fields_sql("= 'total'"),
                succ=sum_day_fields_sql("= 'succ'"),
                total_money=sum_day_fields_sql("= 'money'", "counter_value"),
                total_time=sum_day_fields_sql("= 'ttime'"),
                hourly_total=sum_day_fields_sql("LIKE 't-%'"),
                hourly_succ=sum_day_fields_sql("LIKE 's-%'"),
                province_succ=f"sum(whole) FILTER (WHERE {IS_PROVINCE_KEY})",
            )
        )
        .fillna(0, ["hourly_total", "hourly_succ", "province_succ"])
        .selectExpr(
            "*",
            """(total = hourly_total AND succ = hourly_succ AND succ = province_succ) IS TRUE
               AS is_consistent""",
        )
    )
