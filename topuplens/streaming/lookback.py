"""Time-range lookups that limit how much of a job's stored history each batch scans."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topuplens.sinks.versioned import VersionedTable
from topuplens.sources.tables import POSITION_KEY

MAX_TIME_RANGES = 32


@dataclass(frozen=True)
class TimeRanges:
    """A small set of ranges over an integer time column that cover every row in a batch.

    With a single range, one partition lagging by days would force every batch to scan all those days.
    """

    time: str
    bounds: list[tuple[int, int]]

    @classmethod
    def covering(cls, df: DataFrame, time_col: str, has_history: bool) -> Self:
        """Compute ranges covering `df`. Without history there is nothing to prune, so one is enough."""
        min_time, max_time = df.selectExpr(
            f"min({time_col})", f"max({time_col})"
        ).first()
        if min_time is None:
            return cls(time_col, [])
        if not has_history:
            return cls(time_col, [(min_time, max_time)])
        bucket = F.expr(
            f"({time_col} - {min_time}) div {(max_time - min_time) // MAX_TIME_RANGES + 1}"
        )
        bounds = df.groupBy(bucket).agg(F.min(time_col), F.max(time_col)).collect()
        return cls(time_col, [(low, high) for _, low, high in sorted(bounds)])

    def within(self, margin: int = 0) -> str:
        """Build a SQL predicate for times within `margin` of any range. Enables Parquet row group skipping."""
        return " OR ".join(
            f"{self.time} >= {low - margin} AND {self.time} <= {high + margin}"
            for low, high in self.bounds
        )


class HistoryTable(VersionedTable):
    """A table partitioned by epoch day, derived from `time_col` and `units_per_day`."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        time_col: str,
        units_per_day: int,
    ):
        layout = {
            "partition_by": ["epoch_day"],
            "cluster_by": ["epoch_day", time_col, *POSITION_KEY],
        }
        super().__init__(spark, path, f"{schema}, epoch_day bigint", **layout)
        self._time = time_col
        self._per_day = units_per_day

    def add(self, df: DataFrame, label: str) -> DataFrame:
        """Append a batch and return its committed rows."""
        day_expr = (
            f"({self._time} - pmod({self._time}, {self._per_day})) DIV {self._per_day}"
        )
        self.append(
            df.selectExpr("*", f"{day_expr} AS epoch_day").hint(
                "rebalance", "epoch_day"
            ),
            label,
        )
        return self.added_by(label)

    def near(self, ranges: TimeRanges, margin: int = 0) -> DataFrame:
        """Read the records within `margin` of any range, pruning the partitions of other days."""
        days = [
            ((low - margin) // self._per_day, (high + margin) // self._per_day)
            for low, high in ranges.bounds
        ]
        partition_filter = TimeRanges("epoch_day", sorted(set(days))).within()
        return (
            self.read(where=partition_filter)
            .filter(ranges.within(margin))
            .drop("epoch_day")
        )
