"""Ordered window operations for groups that may be too large for one task.

A window function shuffles an entire group to one task. These operators split each group into
blocks of consecutive rows and process the blocks in parallel, leaving only one or two rows per
block for the group-wide step.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topuplens.functions.expressions import named_exprs, null_safe_join_condition
from topuplens.workspace import truncate_lineage


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    *,
    block: Column,
    order: Sequence[str],
    amount: str,
) -> DataFrame:
    """Add `running_total`, the cumulative sum of `amount` within each group, and `group_total`.

    Rows are ordered by `block`, then by `order`. Null keys are grouped like any other value.
    """
    block_keys = [*keys, "_block"]
    df = truncate_lineage(df.withColumn("_block", block))
    group_window = Window.partitionBy(*keys)
    block_totals = (
        df.groupBy(*block_keys)
        .agg(*named_exprs(in_block=f"sum({amount})"))
        .select(
            "*",
            F.sum("in_block")
            .over(group_window.orderBy("_block"))
            .alias("through_block"),
            F.sum("in_block").over(group_window).alias("group_total"),
        )
    )
    cumulative_window = (
        Window.partitionBy(*block_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        df.withColumn("_so_far", F.expr(f"sum({amount})").over(cumulative_window))
        .alias("rows")
        .join(
            block_totals.alias("blocks"),
            null_safe_join_condition("rows", "blocks", block_keys),
        )
        .selectExpr(
            "rows.*",
            "through_block - in_block + _so_far AS running_total",
            "group_total",
        )
        .drop("_block", "_so_far")
    )


def filter_with_previous_row(
    df: DataFrame, keys: Sequence[str], *, block: Column, order: str, breaks: str
) -> DataFrame:
    """Filter by the SQL predicate `breaks`, which can reference the preceding row as `previous`.

    `block` must be non-decreasing in `order`. The first row of each group has no preceding row and
    is never returned.
    """
    current_row = F.struct(*df.columns)
    block_window = Window.partitionBy(*keys, "_block").orderBy(order)
    candidates = (
        df.withColumn("_block", block)
        .select(
            "*",
            F.lag(current_row).over(block_window).alias("previous"),
            F.lead("_block").over(block_window).alias("_followed"),
        )
        .selectExpr("*", "previous IS NULL OR _followed IS NULL AS _is_edge")
        .filter(f"_is_edge OR ({breaks})")
    )
    # A group's block boundary rows share one window partition; interior rows stay partitioned by block.
    boundary_window = Window.partitionBy(
        *keys, F.expr("if(_is_edge, NULL, _block)")
    ).orderBy(order)
    return (
        candidates.withColumn(
            "previous", F.coalesce("previous", F.lag(current_row).over(boundary_window))
        )
        .filter(f"previous IS NOT NULL AND ({breaks})")
        .select(*df.columns, "previous")
    )
