"""Incremental loading that processes each record exactly once, even when input logs overlap."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topuplens.functions.expressions import named_exprs
from topuplens.operators.backlog import OFFSET_BITMAP_AGG, OFFSET_WORD_INDEX
from topuplens.operators.joins import broadcast_if_small
from topuplens.operators.offsets import build_offset_pushdown_filter
from topuplens.sinks.versioned import VersionedTable, generate_commit_label
from topuplens.sources.tables import PARTITION_KEY

BITMAP_KEY = (*PARTITION_KEY, "word")
# `bits` marks all offsets in the table once the latest load commits; `new_bits` marks those that load adds.
POSITIONS_SCHEMA = """topic string, partition_id bigint, word bigint, bits bigint, new_bits bigint,
    last_arrival timestamp"""


class LoadTracker:
    """Tracks the records loaded into a table as offset bitmaps in a sidecar table.

    A load's offsets are committed first and take effect only once the target table has a commit with
    the same label. A failure between the two commits therefore causes no data loss or duplicates.
    """

    def __init__(self, spark: SparkSession, table: VersionedTable):
        self.table = table
        self.positions = VersionedTable(
            spark, f"{table.path}/positions", POSITIONS_SCHEMA
        )
        if table.version and not self.positions.version:
            raise ValueError(
                f"it is not known which records {table.path} holds; use a new folder"
            )

    def add(self, log: DataFrame, commit: Callable[[DataFrame, str], None]) -> None:
        """Call `commit` with the records not yet loaded and the commit label to use.

        The call is skipped if the table already has a version and there are no new records.
        """
        is_initial_load = not self.table.version
        label = generate_commit_label()
        bitmaps = log.groupBy(*PARTITION_KEY, *named_exprs(word=OFFSET_WORD_INDEX)).agg(
            *named_exprs(bits=OFFSET_BITMAP_AGG, last_arrival="max(appended_at)")
        )
        bitmaps = (
            bitmaps.selectExpr("*", "bits AS new_bits")
            if is_initial_load
            else self._beside_held(bitmaps)
        )
        self.positions.replace(bitmaps, label)
        if is_initial_load:
            commit(log, label)
        elif not (
            delta := self.positions.read()
            .filter("new_bits != 0")
            .select(*BITMAP_KEY, "new_bits")
        ).isEmpty():
            commit(_filter_by_bitmaps(log, delta), label)

    def last_arrival(self) -> Column:
        """Return the latest arrival time across all loads, including the one in progress."""
        return self.positions.read().agg(F.max("last_arrival")).scalar()

    def _beside_held(self, bitmaps: DataFrame) -> DataFrame:
        was_committed = self.positions.last_label == self.table.last_label
        committed_bitmaps = self.positions.read().selectExpr(
            *BITMAP_KEY,
            "bits AS held" if was_committed else "bits & ~new_bits AS held",
            "last_arrival AS held_arrival",
        )
        return bitmaps.join(committed_bitmaps, list(BITMAP_KEY), "full").selectExpr(
            *BITMAP_KEY,
            "ifnull(bits, 0) | ifnull(held, 0) AS bits",
            "ifnull(bits, 0) & ~ifnull(held, 0) AS new_bits",
            "greatest(last_arrival, held_arrival) AS last_arrival",
        )


def _filter_by_bitmaps(log: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return the records marked in `new_bits`. Predicate pushdown skips each partition's earlier payloads."""
    start_offsets = bitmaps.groupBy(*PARTITION_KEY).agg(
        *named_exprs(until_offset="min(word) * 64")
    )
    return (
        log.filter(build_offset_pushdown_filter(start_offsets.collect()))
        .withColumn("word", F.expr(OFFSET_WORD_INDEX))
        .join(broadcast_if_small(bitmaps), list(BITMAP_KEY))
        .filter("bit_get(new_bits, int(record_offset & 63)) = 1")
        .select(*log.columns)
    )
