"""Hamming-distance self-join of 64-bit fingerprints, using a range join on their segment popcounts.

Each fingerprint maps to a point with 32 coordinates: the number of set bits in each two-bit segment.
The Manhattan distance between two points is a lower bound on the Hamming distance.

A single 32-dimensional grid has too many neighbouring cells to probe, so the range join uses several
grids. The axes are grouped into d + k bands, and points within distance d differ in at most d of them.
There is one grid per combination of k bands, with cells of width 1 along those axes and unbounded
along the others. Points in range therefore share a cell in at least one grid. Candidate pairs within
a cell are filtered by Manhattan distance and then verified by exact Hamming distance.

A larger k produces more grids with finer cells. It affects the cost but never the connected components.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topuplens.operators.joins import broadcast_if_small
from topuplens.workspace import truncate_lineage

SEGMENTS = 32
LOW_BITS = 0x5555555555555555
CELL_CAPACITY = 512
FEWEST_BANDS, MOST_BANDS = 4, 8
# Probability that two random segments have the same popcount.
EQUAL_COUNT_PROBABILITY = 3 / 8
# Comparing a point with this many unrelated points costs about as much as shuffling it to one more grid.
MAX_RANDOM_COLLISIONS = 128


def choose_band_count(n_fingerprints: int, max_distance: int) -> int:
    """Return the fewest bands per grid that keep random collisions within the limit, up to the allowed maximum."""
    band_counts = range(FEWEST_BANDS, min(MOST_BANDS, SEGMENTS - max_distance) + 1)
    for n_bands in band_counts:
        n_axes = SEGMENTS * n_bands / (max_distance + n_bands)
        if n_fingerprints * EQUAL_COUNT_PROBABILITY**n_axes <= MAX_RANDOM_COLLISIONS:
            return n_bands
    return max(band_counts, default=FEWEST_BANDS)


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int,
    cell_capacity: int = CELL_CAPACITY,
    bands_per_grid: int = FEWEST_BANDS,
) -> DataFrame:
    """Return edges `(one, other)` with the same connected components as all pairs within `max_distance` bits.

    `fingerprints` has one column of distinct longs, `fingerprint`. Each cell emits a spanning forest rather
    than all its pairs. Cells larger than `cell_capacity` are hash-partitioned, and each pair of partitions forms
    a tile that is compared independently, so no edge is lost and no tile holds more than two partitions of a cell.
    """
    if not 0 <= max_distance <= SEGMENTS - bands_per_grid:
        raise ValueError(
            f"max_distance must lie between 0 and {SEGMENTS - bands_per_grid}"
        )
    bands = _band_masks(max_distance + bands_per_grid)
    grids = np.array(
        [sum(grid_bands) for grid_bands in combinations(bands, bands_per_grid)],
        np.uint64,
    )
    exploded = fingerprints.withColumn(
        "grid", F.explode(F.lit(grids.view(np.int64).tolist()))
    )
    cells = exploded.withColumn(
        "cell", F.expr(f"{segment_counts('fingerprint')} & grid")
    )
    members = F.expr(
        f"collect_list(struct(fingerprint, {segment_counts('fingerprint')} AS point))"
    )
    tiles = (
        _split_into_tiles(cells, cell_capacity)
        .repartition("grid", "cell", "tile")
        .groupBy("grid", "cell", "tile")
        .agg(members.alias("members"))
        .filter("size(members) > 1")
        .select("grid", "members")
    )
    return tiles.mapInArrow(
        partial(_link_tiles, max_distance, bands), "one long, other long"
    )


def segment_counts(fingerprint: str) -> str:
    """Return SQL for the segment popcounts in unary (00, 01, 11), so `bit_count(p ^ q)` is Manhattan distance."""
    low = f"({fingerprint} & {LOW_BITS})"
    high = f"(shiftrightunsigned({fingerprint}, 1) & {LOW_BITS})"
    return f"({low} | {high} | shiftleft({low} & {high}, 1))"


def _band_masks(n_bands: int) -> list[int]:
    """Return bit masks that split the segments into nearly equal contiguous bands, in ascending order."""
    bit_offsets = [2 * (SEGMENTS * band // n_bands) for band in range(n_bands + 1)]
    return [(1 << stop) - (1 << start) for start, stop in pairwise(bit_offsets)]


def _split_into_tiles(cells: DataFrame, capacity: int) -> DataFrame:
    partition_counts = cells.groupBy("grid", "cell").agg(
        F.ceil(F.count("*") / capacity).alias("n_parts")
    )
    oversized_cells = broadcast_if_small(
        truncate_lineage(partition_counts.filter("n_parts > 1"))
    )
    return (
        cells.join(oversized_cells, ["grid", "cell"], "left")
        .fillna({"n_parts": 1})
        .selectExpr(
            "*",
            "pmod(xxhash64(fingerprint), n_parts) AS part",
            "explode(sequence(0, n_parts - 1)) AS partner",
        )
        .selectExpr(
            "fingerprint",
            "grid",
            "cell",
            "least(part, partner) * n_parts + greatest(part, partner) AS tile",
        )
    )


def _link_tiles(
    max_distance: int, bands: list[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tiles in batches:
        sizes = tiles["members"].value_lengths().to_numpy()
        fingerprints, points = (
            field.to_numpy().view(np.uint64)
            for field in tiles["members"].flatten().flatten()
        )
        grids = np.repeat(
            tiles["grid"].to_numpy().astype(np.int64).view(np.uint64), sizes
        )
        tile_ends = np.repeat(np.cumsum(sizes), sizes)
        indices = np.arange(len(fingerprints))
        parents = np.arange(len(fingerprints))
        for offset in count(1):
            indices = indices[indices + offset < tile_ends[indices]]
            if not len(indices):
                break
            matches = indices[
                np.bitwise_count(points[indices] ^ points[indices + offset])
                <= max_distance
            ]
            matches = matches[
                np.bitwise_count(fingerprints[matches] ^ fingerprints[matches + offset])
                <= max_distance
            ]
            matches = matches[
                _is_first_shared_grid(
                    grids[matches], points[matches] ^ points[matches + offset], bands
                )
            ]
            _union_sets(parents, matches, matches + offset)
        non_roots = np.flatnonzero(parents != np.arange(len(fingerprints)))
        signed = fingerprints.view(np.int64)
        yield pa.record_batch(
            {"one": signed[non_roots], "other": signed[_find_roots(parents, non_roots)]}
        )


def _is_first_shared_grid(
    grids: np.ndarray, diff_bits: np.ndarray, bands: list[int]
) -> np.ndarray:
    """Return whether each pair's grid consists of its lowest matching bands, to deduplicate pairs across grids."""
    masks = np.array(bands, np.uint64)[:, None]
    is_skipped_band = (masks & grids == 0) & (masks < grids)
    return ~(is_skipped_band & (masks & diff_bits == 0)).any(axis=0)


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    while (parents[nodes] != parents[parents[nodes]]).any():
        parents[nodes] = parents[parents[nodes]]
    return parents[nodes]


def _union_sets(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while len(left):
        left = _find_roots(parents, left)
        right = _find_roots(parents, right)
        left, right = left[left != right], right[left != right]
        parents[np.maximum(left, right)] = np.minimum(left, right)
