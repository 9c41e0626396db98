"""Tables partitioned by order date."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topuplens.sinks.versioned import VersionedTable

# A failed order's day can be any eight characters. Values not matching the date pattern share one partition.
FALLBACK_PARTITION = "other"
DAY_PARTITION_EXPR = f"if(day RLIKE '20[0-9][0-9][01][0-9][0-3][0-9]', day, '{FALLBACK_PARTITION}') AS day_folder"


class DayRange(NamedTuple):
    """An inclusive range of yyyyMMdd dates from `first` to `last`. Either bound may be omitted."""

    first: str | None = None
    last: str | None = None

    def include(self, day_col: str = "day") -> Column:
        meets_lower_bound = F.col(day_col) >= self.first if self.first else F.lit(True)
        return (
            meets_lower_bound & (F.col(day_col) <= self.last)
            if self.last
            else meets_lower_bound
        )


ALL_DAYS = DayRange()


class DayPartitionedTable(VersionedTable):
    """A versioned table in which each commit overwrites only the days it contains."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        outer_folders: Sequence[str] = (),
    ):
        self.folders = (*outer_folders, "day_folder")
        super().__init__(
            spark,
            path,
            f"{schema}, day_folder string",
            slice_by=["day"],
            partition_by=self.folders,
        )

    def read_days(self, day_range: DayRange = ALL_DAYS) -> DataFrame:
        """Read the rows in `day_range`, using partition pruning to skip other days."""
        partition_filter = day_range.include("day_folder") | (
            F.col("day_folder") == FALLBACK_PARTITION
        )
        return self.read(where=partition_filter & day_range.include()).drop(
            "day_folder"
        )
