"""Single-pass summary of a range of the log: KPIs, offset ranges and rejected records."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame

from topuplens.operators.kpis import (
    GRAIN_COLUMNS,
    GRAIN_MEASURES,
    GRAINS,
    KPI_COLUMNS,
    ORDER_AMOUNTS,
    aggregate_grains,
)
from topuplens.operators.offsets import RANGE_MEASURES
from topuplens.operators.orders import IS_BAD, IS_ORDER, REJECT_COLUMNS
from topuplens.sources.tables import PARTITION_KEY, POSITION_KEY
from topuplens.workspace import cached

IS_KPI = "day IS NOT NULL"
IS_RANGE = "topic IS NOT NULL"
IS_REJECT = "reject IS NOT NULL"


@dataclass(frozen=True)
class LogSummary:
    """KPIs at all grains, per-partition offset ranges and rejected records, with counts."""

    kpis: DataFrame
    ranges: DataFrame
    rejects: DataFrame
    record_count: int
    order_count: int
    reject_count: int


def prepare_summary_input(classified_records: DataFrame) -> DataFrame:
    """Select each record's position, plus grain columns and amounts for orders and a struct for rejects."""
    order_columns = (*GRAIN_COLUMNS, *ORDER_AMOUNTS)
    return classified_records.selectExpr(
        *POSITION_KEY,
        *(f"if({IS_ORDER}, {name}, NULL) AS {name}" for name in order_columns),
        f"if({IS_BAD}, struct({', '.join(REJECT_COLUMNS)}), NULL) AS reject",
    )


def aggregate_summary_groups(records: DataFrame) -> DataFrame:
    """Aggregate `prepare_summary_input` rows into KPIs, offset ranges and rejects using grouping sets.

    Each rejected record forms its own group.
    """
    grouping_sets = GRAINS | {"partition": PARTITION_KEY, "reject": ("reject",)}
    # Spark pushes this filter below the aggregation, so a record enters only the relevant grouping sets.
    return aggregate_grains(
        records, grouping_sets, GRAIN_MEASURES | RANGE_MEASURES
    ).filter(f"{IS_KPI} OR {IS_RANGE} OR {IS_REJECT}")


@contextmanager
def digest_of(records: DataFrame) -> Iterator[LogSummary]:
    """Yield a LogSummary of `prepare_summary_input` rows, reading and parsing them only once.

    Only the aggregates are cached, never the records, and they are unpersisted on exit.
    """
    with cached(aggregate_summary_groups(records)) as aggregates:
        counts = aggregates.selectExpr(
            f"sum(records) FILTER (WHERE {IS_RANGE})",
            f"sum(total) FILTER (WHERE {IS_RANGE})",
            f"sum(records) FILTER (WHERE {IS_REJECT})",
        ).first()
        yield LogSummary(
            aggregates.filter(IS_KPI).selectExpr(*KPI_COLUMNS),
            aggregates.filter(IS_RANGE).selectExpr(
                *PARTITION_KEY, *RANGE_MEASURES, "ifnull(total, 0) AS orders"
            ),
            aggregates.filter(IS_REJECT).select("reject.*"),
            *(count or 0 for count in counts),
        )
