"""Salted two-level shuffle for very large corpora, so no task receives a pack from every block.

A common word appears in nearly all blocks, so its shard would grow with the corpus. To limit this
skew, blocks are hashed into salt buckets of bounded size (the `team` column). A bucket's packs for a
shard are merged and forwarded as if they came from a single block, and the response is then split
back into per-block responses. Both steps are skipped if the corpus fits in one bucket.
"""

import math
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from topuplens.llm import arrays, shards

BLOCKS_PER_TEAM = 1 << 18


class MergedPacks(NamedTuple):
    """A merged pack, with a callback that splits its response into one response per original pack."""

    keys: bytes
    values: bytes
    share_out: Callable[[bytes], pa.Table]


class TwoLevelShuffle:
    def __init__(
        self,
        packs: DataFrame,
        n_blocks: int,
        merge_fn: Callable[[pa.Table], MergedPacks],
    ):
        self._packs, self._merge = packs, merge_fn
        self._n_teams = math.ceil(n_blocks / BLOCKS_PER_TEAM)

    def packs(self) -> DataFrame:
        """Return the packs to send to the shards, merged per salt bucket if there is more than one."""
        if self._n_teams <= 1:
            return self._packs
        merge_fn = self._merge

        def merge_bucket(packs: pa.Table) -> pa.Table:
            keys, values, _ = merge_fn(packs)
            routing_columns = {"block": packs["team"][:1], "shard": packs["shard"][:1]}
            return pa.table(routing_columns | {"keys": [keys], "values": [values]})

        return self._by_team().applyInArrow(merge_bucket, shards.PACKS_SCHEMA)

    def to_blocks(self, answers: DataFrame) -> DataFrame:
        """Convert the responses to `packs()` back into per-block responses."""
        if self._n_teams <= 1:
            return answers
        merge_fn = self._merge

        def split_response(packs: pa.Table, response: pa.Table) -> pa.Table:
            return merge_fn(packs).share_out(response["answer"][0].as_py())

        return (
            self._by_team()
            .cogroup(answers.groupBy("shard", "block"))
            .applyInArrow(split_response, shards.RESPONSES_SCHEMA)
        )

    def _by_team(self) -> GroupedData:
        return self._packs.withColumn(
            "team", F.pmod(F.xxhash64("block"), self._n_teams)
        ).groupBy("shard", "team")


def merge_equal_keys(
    key_type: type | np.dtype, value_type: type, combine: Callable, packs: pa.Table
) -> MergedPacks:
    """Merge packs by key. Keys and responses must be fixed-width; `combine` takes group IDs and values."""
    keys, bounds = shards.unpack_entries(packs["keys"], key_type)
    unique_keys, group_ids = np.unique(keys, return_inverse=True)
    values = combine(
        group_ids, shards.unpack_entries(packs["values"], value_type)[0]
    ).astype(value_type)

    def split_response(response: bytes) -> pa.Table:
        return shards.build_responses(
            packs,
            np.frombuffer(response, f"S{len(response) // len(unique_keys)}")[group_ids],
            bounds,
        )

    return MergedPacks(unique_keys.tobytes(), values.tobytes(), split_response)


merge_counts = partial(merge_equal_keys, np.uint64, np.int64, arrays.sum_by_group)
