"""Join helpers for cases where the planner's estimates are not good enough.

A side is broadcast only if its measured size is within the limit. Otherwise both sides are shuffled,
and adaptive query execution splits skewed partitions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from topuplens.functions.expressions import (
    first_matching_rule,
    null_safe_join_condition,
)
from topuplens.sources.tables import PARTITION_KEY

BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024
# Fixed size per hash table field and per array element, excluding variable-length content.
FIELD_BYTES, ELEMENT_BYTES = 16, 8

# Ranges are indexed in cells of 2**shift offsets, using the smallest shift that stays within the cell limit.
CELL_SHIFTS = (6, 14, 22, 30, 38, 46, 54, 62)
# Fewer cells keep a broadcast index small; more cells reduce shuffle skew for long ranges.
CELLS_PER_BROADCAST_RANGE = 16
CELLS_PER_SHUFFLED_RANGE = 4096


def _row_size_sql(df: DataFrame) -> str:
    """Return SQL for the approximate size of a row in a hash table, in bytes."""
    return _fields_size_sql("", df.schema)


def _fields_size_sql(prefix: str, schema: StructType) -> str:
    content_sizes = (
        _content_size_sql(f"{prefix}`{field.name}`", field.dataType) for field in schema
    )
    return " + ".join([f"{FIELD_BYTES * len(schema)}L", *content_sizes])


def _content_size_sql(expr: str, kind: DataType) -> str:
    match kind:
        case StringType() | BinaryType():
            return f"ifnull(octet_length({expr}), 0)"
        case StructType():
            return _fields_size_sql(f"{expr}.", kind)
        case ArrayType():
            merge_sql = f"(total, item) -> total + {ELEMENT_BYTES} + {_content_size_sql('item', kind.elementType)}"
            return f"ifnull(aggregate({expr}, 0L, {merge_sql}), 0)"
        case MapType():
            entry_type = (
                StructType().add("key", kind.keyType).add("value", kind.valueType)
            )
            return _content_size_sql(f"map_entries({expr})", ArrayType(entry_type))
        case _:
            return "0"


def estimate_size_bytes(df: DataFrame) -> int:
    return df.selectExpr(f"sum({_row_size_sql(df)})").first()[0] or 0


def choose_join_hint(size_bytes: int) -> str:
    """Return the join strategy hint for a side of the given size."""
    return "broadcast" if size_bytes <= BROADCAST_LIMIT_BYTES else "merge"


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast or sort-merge join hint based on the measured size of `df`."""
    return df.hint(choose_join_hint(estimate_size_bytes(df)))


def semi_join_if_small(df: DataFrame, filter_keys: DataFrame) -> DataFrame:
    """Semi join `df` on all columns of `filter_keys`, skipping the join if they are too large to broadcast.

    Use this only as an optimization, where extra rows add work but do not change the result.
    """
    if estimate_size_bytes(filter_keys) > BROADCAST_LIMIT_BYTES:
        return df
    join_condition = null_safe_join_condition("rows", "wanted", filter_keys.columns)
    return df.alias("rows").join(
        F.broadcast(filter_keys).alias("wanted"), join_condition, "left_semi"
    )


def join_offset_ranges(records: DataFrame, ranges: DataFrame) -> DataFrame:
    """Range join each record to its partition's offset ranges on from <= offset < until.

    Joining on the partition alone would compare each record with all the partition's ranges in a
    single task. Instead, offsets are binned into cells and the cell number is added to the join key.
    Long ranges use wider cells, which bounds the index rows per range. Each record probes one cell
    per cell width in use, and there is usually only one width.
    """
    range_index, shifts, size_bytes = _build_range_index(
        ranges, CELLS_PER_BROADCAST_RANGE
    )
    if size_bytes > BROADCAST_LIMIT_BYTES:
        range_index, shifts, size_bytes = _build_range_index(
            ranges, CELLS_PER_SHUFFLED_RANGE
        )
    return (
        records.withColumn("_shift", F.explode(F.lit(shifts)))
        .selectExpr("*", "shiftright(record_offset, _shift) AS _cell")
        .join(
            range_index.hint(choose_join_hint(size_bytes)),
            [*PARTITION_KEY, "_shift", "_cell"],
        )
        .filter("from_offset <= record_offset AND record_offset < until_offset")
        .drop("_shift", "_cell")
    )


def _build_range_index(
    ranges: DataFrame, max_cells: int
) -> tuple[DataFrame, list[int], int]:
    """Return the index (one row per range and overlapping cell), its shifts and its estimated size in bytes."""
    first_cell = "shiftright(from_offset, _shift)"
    last_cell = "shiftright(until_offset - 1, _shift)"
    shift_rules = {
        str(
            shift
        ): f"shiftright(until_offset - 1, {shift}) - shiftright(from_offset, {shift}) < {max_cells}"
        for shift in CELL_SHIFTS
    }
    ranges_with_shift = ranges.filter("from_offset < until_offset").selectExpr(
        "*", f"int({first_matching_rule(shift_rules)}) AS _shift"
    )
    shifts, size_bytes = ranges_with_shift.selectExpr(
        "collect_set(_shift)",
        f"sum(({last_cell} - {first_cell} + 1) * ({_row_size_sql(ranges)}))",
    ).first()
    range_index = ranges_with_shift.selectExpr(
        "*", f"explode(sequence({first_cell}, {last_cell})) AS _cell"
    )
    return range_index, sorted(shifts or CELL_SHIFTS[:1]), size_bytes or 0
