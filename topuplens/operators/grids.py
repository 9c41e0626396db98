"""Gap filling for time series: generate rows for periods with no activity."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topuplens.operators.joins import broadcast_if_small


def fill_missing_slots(
    df: DataFrame, keys: Sequence[str], slot_col: str, num_slots: int
) -> DataFrame:
    """Zero-fill each group so it has a row for every `slot_col` value from 0 to `num_slots` - 1.

    Each row generates the missing rows after it, and a group's first row also those before it, so
    the input is scanned once and no join is needed.
    """
    measures = [name for name in df.columns if name not in (*keys, slot_col)]
    slot_window = Window.partitionBy(*keys).orderBy(slot_col)
    return (
        df.select(
            "*",
            F.lag(slot_col).over(slot_window).alias("_before"),
            F.lead(slot_col, default=num_slots).over(slot_window).alias("_after"),
        )
        .selectExpr(
            "*",
            f"explode(sequence(if(_before IS NULL, 0, {slot_col}), _after - 1)) AS _slot",
        )
        .selectExpr(
            *keys,
            f"_slot AS {slot_col}",
            *(f"if(_slot = {slot_col}, {name}, 0) AS {name}" for name in measures),
        )
    )


def cross_join_dimension(df: DataFrame, dimension: DataFrame) -> DataFrame:
    """Cross join `df` with the distinct values of a single-column report `dimension`.

    The dimension holds a report's dates, hours or consumer groups, so the grid is no larger than the report.
    """
    repartitioned = df.repartition(df.sparkSession.sparkContext.defaultParallelism)
    return repartitioned.crossJoin(broadcast_if_small(dimension.distinct()))
