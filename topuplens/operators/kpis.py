"""KPI aggregation: four measures (orders, successes, money, processing time) at four grains."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame

from topuplens.functions.expressions import named_exprs

GRAINS = {
    "day": ("day",),
    "hour": ("day", "hour"),
    "province": ("day", "p_code"),
    "minute": ("day", "hour", "minutes"),
}
GRAIN_COLUMNS = ("day", "hour", "minutes", "p_code")

ORDER_AMOUNTS = ("t_order", "s_order", "money", "times")
# A bad clock can add decades to a duration, and millions of those overflow a bigint. Sum durations as
# decimals and cast once at the end, so the result is null only if the final total overflows.
PARTIAL_SUMS = {
    "total": "sum(t_order)",
    "succ": "sum(s_order)",
    "total_money": "sum(money)",
    "total_time": "sum(cast(times AS decimal(28, 0)))",
}
PARTIAL_SUM_SCHEMA = (
    "total bigint, succ bigint, total_money double, total_time decimal(38, 0)"
)
PARTIAL_SUM_MERGES = {name: f"sum({name})" for name in PARTIAL_SUMS}
MEASURES = PARTIAL_SUMS | {
    "total_time": f"try_cast({PARTIAL_SUMS['total_time']} AS bigint)"
}
MEASURE_SCHEMA = "total bigint, succ bigint, total_money double, total_time bigint"
ROLLED_UP_MEASURES = PARTIAL_SUM_MERGES | {
    "total_time": """if(count(total_time) = count(*),
        try_cast(sum(cast(total_time AS decimal(38, 0))) AS bigint), NULL)"""
}
# Counters are doubles, so their processing time total never overflows.
GRAIN_MEASURES = MEASURES | {"counter_time": "sum(double(times))"}

KPI_COLUMNS = ("grain", *GRAIN_COLUMNS, *GRAIN_MEASURES)


def aggregate_measures(orders: DataFrame, *keys: str | Column) -> DataFrame:
    """Aggregate the four measures by `keys`. Map-side aggregation keeps hot keys from skewing the shuffle."""
    return orders.groupBy(*keys).agg(*named_exprs(**MEASURES))


def aggregate_partial_sums(orders: DataFrame, *keys: str | Column) -> DataFrame:
    """Like `aggregate_measures`, but return partial sums for further aggregation."""
    return orders.groupBy(*keys).agg(*named_exprs(**PARTIAL_SUMS))


def merge_partial_sums(partial_sums: DataFrame, *keys: str) -> DataFrame:
    return partial_sums.groupBy(*keys).agg(*named_exprs(**PARTIAL_SUM_MERGES))


def roll_up(aggregates: DataFrame, *keys: str | Column) -> DataFrame:
    """Roll up partial sums or measures to final measures at a coarser grain."""
    return aggregates.groupBy(*keys).agg(*named_exprs(**ROLLED_UP_MEASURES))


def aggregate_grains(
    df: DataFrame, grains: Mapping[str, Sequence[str]], measures: Mapping[str, str]
) -> DataFrame:
    """Aggregate by multiple grouping sets in one pass and one shuffle.

    The `grain` column names each row's grouping set. It distinguishes a null in the data from a
    column that is null because it is not part of the set.
    """
    grouping_columns = list(
        dict.fromkeys(name for keys in grains.values() for name in keys)
    )
    cases = []
    for grain, keys in grains.items():
        grouping_id_bits = "".join(
            "0" if name in keys else "1" for name in grouping_columns
        )
        cases.append(f"WHEN {int(grouping_id_bits, 2)} THEN '{grain}'")
    return df.groupingSets(
        [list(keys) for keys in grains.values()], *grouping_columns
    ).agg(*named_exprs(grain=f"CASE grouping_id() {' '.join(cases)} END", **measures))


def compute_kpis(orders: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Compute the four measures at all four grains, additionally grouped by the `within` columns."""
    grains = {grain: (*within, *keys) for grain, keys in GRAINS.items()}
    return aggregate_grains(orders, grains, GRAIN_MEASURES).selectExpr(
        *within, *KPI_COLUMNS
    )
