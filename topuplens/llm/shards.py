"""Hash-sharded tables with a key for nearly every word of a corpus.

One Spark row per key would make the shuffle several times larger than the text. Instead, each row
(a *pack*) batches all of one block's keys for one shard into a flat array. A block sends each key
once, with its local count or minimum, so hot keys are pre-aggregated before the shuffle. A response
is an array in the same order as the requested keys, so it does not need to include them.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from topuplens.llm.arrays import (
    split_at_offsets,
    flatten_texts,
    find_run_starts,
    sum_by_group,
)

PACKS_SCHEMA = "block long, shard long, keys binary, values binary"
RESPONSES_SCHEMA = "block long, shard long, answer binary"
COUNTS_SCHEMA = "shard long, keys binary, counts binary"


def assign_shards(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    """Range-partition 64-bit hashes into equal-width shards, so sorted hashes are also sorted by shard."""
    shift = np.uint64(32)
    return ((hashes >> shift) * np.uint64(n_shards) >> shift).astype(np.int64)


def pack_entries(
    block_id: int,
    shard_ids: np.ndarray,
    keys: np.ndarray,
    values: np.ndarray,
    key_bounds: np.ndarray | None = None,
) -> pa.Table:
    """Build packs from entries already sorted by shard. `key_bounds` delimits variable-length keys."""
    shard_starts = find_run_starts(shard_ids)
    bounds = np.append(shard_starts, len(shard_ids))
    return pa.table(
        {
            "block": np.full(len(shard_starts), block_id),
            "shard": shard_ids[shard_starts],
            "keys": split_at_offsets(
                keys, bounds if key_bounds is None else key_bounds[bounds]
            ),
            "values": split_at_offsets(values, bounds),
        }
    )


def unpack_entries(
    column: pa.ChunkedArray, dtype: type | str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated entries of all packs and the offsets that delimit each pack."""
    data, bounds = flatten_texts(column)
    return np.frombuffer(data, dtype), bounds // np.dtype(dtype).itemsize


def build_responses(
    packs: pa.Table, responses: np.ndarray, bounds: np.ndarray
) -> pa.Table:
    return packs.select(["block", "shard"]).append_column(
        "answer", split_at_offsets(responses, bounds)
    )


def counted(block_id: int, hashes: np.ndarray, n_shards: int) -> pa.Table:
    """Count the occurrences of each distinct hash in a block and pack the counts by shard."""
    keys, counts = np.unique(hashes, return_counts=True)
    return pack_entries(block_id, assign_shards(keys, n_shards), keys, counts)


def expand_responses(
    hashes: np.ndarray, responses: bytes, dtype: type = np.int64
) -> np.ndarray:
    """Expand the responses for distinct hashes to one value per occurrence in `hashes`."""
    return np.frombuffer(responses, dtype)[np.unique(hashes, return_inverse=True)[1]]


def apply_per_shard(
    packs: DataFrame,
    shard_fn: Callable[[pa.Table], pa.Table],
    schema: str = RESPONSES_SCHEMA,
) -> DataFrame:
    """Group packs by shard and apply `shard_fn` to each group."""

    def process_shard(shard: pa.Table) -> pa.Table:
        return shard_fn(shard)

    return packs.groupBy("shard").applyInArrow(process_shard, schema)


class CountTable(NamedTuple):
    """Aggregated counts in COUNTS_SCHEMA, with the packs and minimum count used to build them."""

    rows: DataFrame
    packs: DataFrame
    min_count: int


def build_count_table(packs: DataFrame, min_count: int) -> CountTable:
    """Aggregate packs from `counted` into one row per shard, with sorted keys and corpus-wide counts."""
    return CountTable(
        apply_per_shard(packs, partial(_sum_counts, min_count), COUNTS_SCHEMA),
        packs,
        min_count,
    )


def join_counts(packs: DataFrame, table: CountTable) -> DataFrame:
    """Left-join packs to a count table, shard by shard. Missing keys get a count of 0.

    If the table was built from the same packs, aggregation and lookup run in the same task. Spark cannot
    tell that both sides are co-partitioned, and would otherwise shuffle the table and fetch all the
    packs a second time.
    """
    if packs is table.packs:
        aggregate_shard = partial(_sum_counts, table.min_count)
        return apply_per_shard(
            packs, lambda shard: _lookup_counts(shard, aggregate_shard(shard))
        )
    return (
        packs.groupBy("shard")
        .cogroup(table.rows.groupBy("shard"))
        .applyInArrow(_lookup_counts, RESPONSES_SCHEMA)
    )


def _sum_counts(min_count: int, packs: pa.Table) -> pa.Table:
    keys, group_ids = np.unique(
        unpack_entries(packs["keys"], np.uint64)[0], return_inverse=True
    )
    counts = sum_by_group(group_ids, unpack_entries(packs["values"], np.int64)[0])
    is_frequent = counts >= min_count
    return pa.table(
        {
            "shard": packs["shard"][:1],
            "keys": [keys[is_frequent].tobytes()],
            "counts": [counts[is_frequent].tobytes()],
        }
    )


def _lookup_counts(packs: pa.Table, table: pa.Table) -> pa.Table:
    lookup_keys, bounds = unpack_entries(packs["keys"], np.uint64)
    keys = unpack_entries(table["keys"], np.uint64)[0]
    counts = unpack_entries(table["counts"], np.int64)[0]
    if not len(keys):
        return build_responses(packs, np.zeros(len(lookup_keys), np.int64), bounds)
    indices = np.minimum(np.searchsorted(keys, lookup_keys), len(keys) - 1)
    return build_responses(
        packs, np.where(keys[indices] == lookup_keys, counts[indices], 0), bounds
    )
