"""KPI breakdowns by period, province, result code and fee band.

Province names are joined after aggregating by code, which avoids joining the lookup table to raw orders.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topuplens.functions.expressions import magnitude_bucket, named_exprs
from topuplens.operators.kpis import (
    MEASURES,
    ROLLED_UP_MEASURES,
    aggregate_grains,
    aggregate_partial_sums,
    aggregate_measures,
)
from topuplens.operators.orders import IS_SUCCESS
from topuplens.operators.provinces import with_province
from topuplens.operators.running import running_total

# Expands a day into one (period_kind, period) row for each period that contains it.
CALENDAR_PERIODS = (
    "stack(3, 'day', day, 'month', left(day, 6), 'all', 'all') AS (period_kind, period)"
)

# Lower bound of a fee's power-of-two bucket: 0 below 1, then 1, 2, 4 and so on. Null if the fee is null.
FEE_CLASS = "if(fee < 1, 0D, pow(2, floor(log2(fee) + 1e-12)))"


def calendar_rollup(orders: DataFrame, province_lookup: DataFrame) -> DataFrame:
    """Aggregate the measures by day, month and all time, both per province and nationwide."""
    period_keys = ("period_kind", "period")
    partial_sums = with_province(
        aggregate_partial_sums(orders, "day", "p_code"), province_lookup
    ).selectExpr("*", CALENDAR_PERIODS)
    grains = {"province": (*period_keys, "province"), "country": period_keys}
    return aggregate_grains(partial_sums, grains, ROLLED_UP_MEASURES).selectExpr(
        *period_keys,
        "grain = 'province' AS by_province",
        "province",
        *MEASURES,
        "succ / total AS success_rate",
    )


def rank_top_provinces(
    orders: DataFrame, province_lookup: DataFrame, places: int
) -> DataFrame:
    """Return each day's top provinces by successful orders.

    The share's denominator includes orders without a province. The daily total is ranked with the
    provinces as place 0, so only the top rows are needed and Spark can apply the rank limit in each
    task before the shuffle.
    """
    totals = aggregate_grains(
        with_province(aggregate_measures(orders, "day", "p_code"), province_lookup),
        {"day": ("day",), "province": ("day", "province")},
        ROLLED_UP_MEASURES,
    )
    rank_window = Window.partitionBy("day").orderBy(
        F.desc("succ"), F.asc_nulls_first("province")
    )
    return (
        totals.filter("grain = 'day' OR province IS NOT NULL")
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(f"rank <= {places + 1}")
        .withColumn("of_day", F.first("succ").over(rank_window))
        .filter("rank > 1")
        .selectExpr(
            *("day", "rank - 1 AS place", "province", "total", "succ"),
            "succ / total AS success_rate",
            "try_divide(succ, of_day) AS share",
        )
    )


def failures_by_code(orders: DataFrame, province_lookup: DataFrame) -> DataFrame:
    """Aggregate failed orders by day, province and result code, with each code's shares and rank."""
    totals_by_code = orders.groupBy("day", "p_code", "result_code").agg(
        *named_exprs(orders="count(*)", fees="sum(ifnull(fee, 0))")
    )
    province_day_window = Window.partitionBy("day", "province")
    return (
        with_province(totals_by_code, province_lookup)
        .groupBy("day", "province", "result_code")
        .agg(*named_exprs(orders="sum(orders)", fees="sum(fees)"))
        .withColumn("all_orders", F.sum("orders").over(province_day_window))
        .filter(f"NOT {IS_SUCCESS}")
        .select(
            "*",
            F.sum("orders").over(province_day_window).alias("all_failures"),
            F.rank().over(province_day_window.orderBy(F.desc("orders"))).alias("place"),
        )
        .selectExpr(
            *("day", "province", "result_code"),
            "orders AS failures",
            "fees AS failed_fees",
            "orders / all_failures AS share_of_failures",
            "orders / all_orders AS share_of_orders",
            "place",
        )
    )


def aggregate_fee_bands(orders: DataFrame, width: int) -> DataFrame:
    """Aggregate the measures by fee band, with the cumulative share of orders. Null fees form a null band."""
    # Avoid floor(): it returns a bigint, which a mistyped fee can overflow.
    band_start_sql = f"fee - fee % {width} - if(fee % {width} < 0, {width}, 0)"
    band_totals = aggregate_measures(
        orders, *named_exprs(fee_from=band_start_sql)
    ).drop("total_time")
    return running_total(
        band_totals.selectExpr("*", "fee_from IS NOT NULL AS has_fee"),
        ["has_fee"],
        block=magnitude_bucket("fee_from"),
        order=["fee_from"],
        amount="total",
    ).selectExpr(
        *("fee_from", "total", "succ"),
        "succ / total AS success_rate",
        "total_money",
        "if(has_fee, running_total / group_total, NULL) AS cumulative_share",
    )
