"""Record counts over the offset ranges of log partitions.

Offsets can have gaps, so counts cannot be derived by subtracting offsets. Partitions can also be
heavily skewed, so a partition's records are never sorted in a single task. Instead, records are
first aggregated map-side into offset blocks.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from topuplens.functions.expressions import named_exprs
from topuplens.functions.times import utc_date
from topuplens.operators.grids import cross_join_dimension
from topuplens.operators.joins import broadcast_if_small
from topuplens.operators.offsets import OFFSET_KEY, RANGE_MEASURES
from topuplens.operators.orders import IS_BAD, IS_ORDER, classify_records
from topuplens.operators.running import filter_with_previous_row, running_total
from topuplens.sources.tables import PARTITION_KEY
from topuplens.workspace import truncate_lineage

# A block spans 2**16 offsets: small enough to sort, while 10**11 records need only 1.5 million blocks.
BLOCK_BITS = 16
OFFSET_WORD_INDEX = "shiftright(record_offset, 6)"
OFFSET_BITMAP_AGG = "bit_or(shiftleft(1L, int(record_offset & 63)))"


class BlockSpec(NamedTuple):
    """The grouping keys within which `record_offset` orders records, and the block width in bits."""

    keys: tuple[str, ...]
    block_bits: int

    @property
    def block(self) -> str:
        return f"shiftright(record_offset, {self.block_bits})"


OFFSET_BLOCK_SPEC = BlockSpec(PARTITION_KEY, BLOCK_BITS)


def build_offset_bitmaps(records: DataFrame, *extra_keys: str) -> DataFrame:
    """Encode offsets as bitmaps: bit i of `bits` is set if offset 64 * `word` + i is present."""
    return records.groupBy(
        *PARTITION_KEY, *named_exprs(word=OFFSET_WORD_INDEX), *extra_keys
    ).agg(*named_exprs(bits=OFFSET_BITMAP_AGG, lowest="min(record_offset)"))


def _set_bit_positions(bitmap_expr: str) -> str:
    return f"filter(sequence(0, 63), i -> bit_get({bitmap_expr}, i) = 1)"


def summarize_blocks(
    log: DataFrame, *extra_keys: Column, axis: BlockSpec = OFFSET_BLOCK_SPEC
) -> DataFrame:
    """Return the offset range, record count and earliest arrival time of each offset block."""
    return truncate_lineage(
        log.groupBy(*axis.keys, *named_exprs(block=axis.block), *extra_keys).agg(
            *named_exprs(**RANGE_MEASURES, appended_at="min(appended_at)")
        )
    )


def with_pending(
    start_offsets: DataFrame,
    log: DataFrame,
    blocks: DataFrame,
    axis: BlockSpec = OFFSET_BLOCK_SPEC,
) -> DataFrame:
    """Add the count (`pending`) and earliest arrival (`oldest`) of records from each `start_offset` on.

    Each start offset becomes a marker row, sorted first among the records of its own block and then
    among the summaries of later `blocks`. Each step is a single running sum, regardless of how many
    start offsets a partition has.
    """
    block_keys = [*axis.keys, "block"]
    markers = truncate_lineage(
        start_offsets.selectExpr(
            *axis.keys, "start_offset AS record_offset", "struct(*) AS start"
        ).selectExpr(
            "*",
            f"{axis.block} AS block",
            "0L AS pending",
            "cast(NULL AS timestamp) AS oldest",
        )
    )
    records = log.selectExpr(
        *axis.keys,
        "record_offset",
        f"{axis.block} AS block",
        "1L AS records",
        "appended_at",
    )
    # Markers have null `records`. The null ordering includes the record at a marker's own offset
    # but excludes the summary of its own block.
    markers = _with_preceding_totals(
        markers,
        records.join(
            broadcast_if_small(markers.select(*block_keys)), block_keys, "left_semi"
        ),
        Window.partitionBy(*block_keys).orderBy(
            F.desc("record_offset"), F.asc_nulls_last("records")
        ),
    )
    markers = _with_preceding_totals(
        markers,
        blocks,
        Window.partitionBy(*axis.keys).orderBy(
            F.desc("block"), F.asc_nulls_first("records")
        ),
    )
    return markers.select("start.*", "pending", "oldest")


def _with_preceding_totals(
    markers: DataFrame, record_counts: DataFrame, window: WindowSpec
) -> DataFrame:
    """Update each marker's `pending` and `oldest` from the `record_counts` rows that sort before it."""
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        markers.unionByName(record_counts, allowMissingColumns=True)
        .withColumns(
            {
                "pending": F.col("pending")
                + F.expr("sum(ifnull(records, 0))").over(running_window),
                "oldest": F.least("oldest", F.min("appended_at").over(running_window)),
            }
        )
        .filter("records IS NULL")
        .selectExpr(*markers.columns)
    )


def compute_consumer_lag(log: DataFrame, committed_offsets: DataFrame) -> DataFrame:
    """Compute each consumer group's lag for every partition of the topics it consumes."""
    blocks = summarize_blocks(log)
    partitions = blocks.groupBy(*PARTITION_KEY).agg(
        *named_exprs(first_offset="min(first_offset)", end_offset="max(until_offset)")
    )
    consumer_positions = (
        committed_offsets.select("group_id", "topic")
        .distinct()
        .join(partitions, "topic")
        .join(committed_offsets, list(OFFSET_KEY), "left")
        .selectExpr("*", "coalesce(until_offset, first_offset) AS start_offset")
    )
    return with_pending(consumer_positions, log, blocks).selectExpr(
        "group_id",
        *PARTITION_KEY,
        "until_offset",
        "end_offset",
        "pending AS lag_records",
        "oldest AS oldest_pending_at",
        """CASE WHEN until_offset IS NULL THEN 'unassigned'
                WHEN until_offset < first_offset THEN 'expired'
                WHEN until_offset > end_offset THEN 'ahead'
                WHEN until_offset = end_offset THEN 'caught_up'
                ELSE 'behind' END AS status""",
    )


def find_rewind_offsets(log: DataFrame) -> DataFrame:
    """Find, per arrival date and partition, the offset from which to replay all of that date's records.

    Arrival times can be out of order, so this is the minimum offset on or after that date.
    """
    blocks = summarize_blocks(log, utc_date("appended_at").alias("replay_date"))
    # Fall back to the partition's end offset for dates after its last record.
    end_offsets = blocks.groupBy(*PARTITION_KEY).agg(
        *named_exprs(first_offset="max(until_offset)")
    )
    date_desc_window = Window.partitionBy(*PARTITION_KEY).orderBy(F.desc("replay_date"))
    start_offsets = (
        cross_join_dimension(end_offsets, blocks.select("replay_date"))
        .unionByName(blocks, allowMissingColumns=True)
        .groupBy("replay_date", *PARTITION_KEY)
        .agg(F.min(F.min("first_offset")).over(date_desc_window).alias("start_offset"))
    )
    return with_pending(start_offsets, log, blocks).selectExpr(
        *start_offsets.columns, "pending AS records_to_replay"
    )


def split_offset_ranges(log: DataFrame, records_per_batch: int) -> DataFrame:
    """Split each partition into contiguous offset ranges of up to `records_per_batch` records.

    Records are counted from the bitmaps, and only words that contain a range boundary are unpacked.
    """
    batch_size = records_per_batch
    bitmaps = running_total(
        build_offset_bitmaps(log).selectExpr(
            *PARTITION_KEY, "word", "bits", "bit_count(bits) AS held"
        ),
        PARTITION_KEY,
        block=F.shiftright("word", BLOCK_BITS),
        order=["word"],
        amount="held",
    )
    boundary_records = (
        bitmaps.selectExpr("*", "running_total - held AS before")
        .filter(
            f"before = 0 OR running_total = group_total OR running_total % {batch_size} < held"
        )
        .selectExpr("*", f"posexplode({_set_bit_positions('bits')}) AS (nth, bit)")
        .selectExpr(
            *PARTITION_KEY,
            "group_total",
            "word * 64 + bit AS record_offset",
            "before + nth + 1 AS rank",
        )
        .filter(f"rank = 1 OR rank = group_total OR rank % {batch_size} = 0")
    )
    # Each boundary record extends its own range; the last record of a full range also sets the
    # start of the next one.
    bounds = boundary_records.selectExpr(
        *PARTITION_KEY,
        f"""stack(2,
            (rank - 1) div {batch_size}, if(rank = 1, record_offset, NULL),
                record_offset + 1, (rank - 1) % {batch_size} + 1,
            if(rank % {batch_size} = 0 AND rank < group_total, rank div {batch_size}, NULL), record_offset + 1,
                NULL, NULL
        ) AS (batch_no, from_offset, until_offset, records)""",
    )
    return (
        bounds.filter("batch_no IS NOT NULL")
        .groupBy(*PARTITION_KEY, "batch_no")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("from_offset", "until_offset", "records")
            )
        )
    )


def find_offset_gaps(log: DataFrame) -> DataFrame:
    """Find the ranges of missing offsets between consecutive records of a partition.

    Only the offsets that start or end a run of set bits are unpacked from the bitmaps.
    """
    run_starts = "bits & ~shiftleft(bits, 1)"
    run_ends = "bits & ~shiftrightunsigned(bits, 1)"
    runs = (
        build_offset_bitmaps(log)
        .selectExpr(
            "*",
            f"inline(arrays_zip({_set_bit_positions(run_starts)}, {_set_bit_positions(run_ends)})) AS (opens, closes)",
        )
        .selectExpr(
            *PARTITION_KEY, "word * 64 + opens AS first", "word * 64 + closes AS last"
        )
    )
    return filter_with_previous_row(
        runs,
        PARTITION_KEY,
        block=F.shiftright("first", BLOCK_BITS + 6),
        order="first",
        breaks="first > previous.last + 1",
    ).selectExpr(
        *PARTITION_KEY,
        "previous.last + 1 AS from_offset",
        "first AS until_offset",
        "first - previous.last - 1 AS missing",
    )


def find_blocking_records(log: DataFrame) -> DataFrame:
    """Find each partition's first bad record; count preceding records and orders, and blocked records."""
    bitmaps = truncate_lineage(build_offset_bitmaps(classify_records(log), "outcome"))
    first_bad_records = (
        bitmaps.filter(IS_BAD)
        .groupBy(*PARTITION_KEY)
        .agg(
            *named_exprs(
                blocking_offset="min(lowest)", reason="min_by(outcome, lowest)"
            )
        )
    )
    preceding_count = """CASE
        WHEN blocking_offset IS NULL OR word < shiftright(blocking_offset, 6) THEN bit_count(bits)
        WHEN lowest < blocking_offset THEN bit_count(bits & ~shiftleft(-1L, int(blocking_offset & 63)))
        ELSE 0 END"""
    return (
        bitmaps.join(broadcast_if_small(first_bad_records), list(PARTITION_KEY), "left")
        .selectExpr("*", f"{preceding_count} AS before")
        .groupBy(*PARTITION_KEY, "blocking_offset", "reason")
        .agg(
            *named_exprs(
                records_before="sum(before)",
                orders_before=f"sum(if({IS_ORDER}, before, 0))",
                records_blocked="sum(bit_count(bits) - before)",
            )
        )
    )
