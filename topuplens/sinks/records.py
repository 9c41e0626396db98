"""Tables shared across jobs: orders, rejected records and running counters."""

from pyspark.sql import DataFrame, SparkSession

from topuplens.operators import counters
from topuplens.operators.orders import ORDER_SCHEMA, REJECT_SCHEMA
from topuplens.sinks.by_day import (
    ALL_DAYS,
    DAY_PARTITION_EXPR,
    DayRange,
    DayPartitionedTable,
)
from topuplens.sinks.versioned import VersionedTable
from topuplens.sources.tables import POSITION_KEY


class OrderTable(DayPartitionedTable):
    """Parsed orders, usable by any operator that accepts orders without reparsing the log."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, ORDER_SCHEMA)

    def store(self, orders: DataFrame, day_range: DayRange = ALL_DAYS) -> None:
        """Overwrite the entire table or, if `day_range` is bounded, only the days in it that have orders."""
        df = (
            orders.filter(day_range.include())
            .selectExpr("*", DAY_PARTITION_EXPR)
            .hint("rebalance", *self.folders)
        )
        if day_range == ALL_DAYS:
            self.replace(df)
        else:
            self.append(df)


class CounterTable(VersionedTable):
    """Running counters. Expired minute-level keys are dropped during compaction."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark,
            path,
            counters.WRITE_SCHEMA,
            fold=counters.apply_writes,
            prune=counters.drop_expired,
        )


class QuarantineTable(VersionedTable):
    """Rejected records, deduplicated by log position so that writes are idempotent."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, REJECT_SCHEMA, key=POSITION_KEY)

    def add(self, rejects: DataFrame) -> None:
        # Rejected records are sparse; rebalance to avoid writing one small file per task.
        self.append(rejects.hint("rebalance"))
