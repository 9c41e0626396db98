"""Blockwise suffix sorting with a difference cover (Kärkkäinen, "Fast BWT in small space", 2007).

Only the suffixes at cover positions, 7 of every 32, are ranked globally. The rest are sorted one
bucket at a time by their first 32 bytes. Any two suffixes reach ranked positions at some common
offset, so one rank comparison breaks a remaining tie regardless of the common prefix length.
"""

from collections.abc import Callable, Iterator

import numpy as np

from topuplens.llm.arrays import sliding_view

PERIOD = 32
# Difference cover: every residue modulo PERIOD is the difference of two of these values.
COVER = (0, 1, 2, 3, 7, 11, 19)
BUCKET_SUFFIXES = 1 << 16

IS_COVERED = np.isin(np.arange(PERIOD), COVER)
COVER_SLOT = np.cumsum(IS_COVERED) - 1
COVERED_AFTER = IS_COVERED[np.add.outer(np.arange(PERIOD), np.arange(PERIOD)) % PERIOD]
# For each pair of residues, the smallest offset that puts both in the cover.
COMMON_COVER_OFFSET = (COVERED_AFTER[:, None] & COVERED_AFTER[None, :]).argmax(axis=2)


class _SuffixSorter:
    """Sorts suffixes incrementally. `is_head` marks the start of each run of tied suffixes."""

    def __init__(self, suffixes: np.ndarray, uint64_view: np.ndarray):
        self.suffixes = suffixes
        self.is_head = np.zeros(len(suffixes) + 1, bool)
        self.is_head[[0, -1]] = True
        self.tied = np.arange(len(suffixes))
        for offset in range(0, PERIOD, 8):
            self.refine(
                uint64_view[self.suffixes[self.tied] + offset].astype(np.uint64)
            )

    def tied_runs(self) -> np.ndarray:
        return np.cumsum(self.is_head[self.tied]) - 1

    def refine(self, keys: np.ndarray) -> None:
        """Sort each run of tied suffixes by `keys` and split it where the keys differ."""
        tied, key_order = self.tied, np.argsort(keys)
        order = key_order[
            np.sort(self.tied_runs()[key_order] << 32 | np.arange(len(tied)))
            & 0xFFFFFFFF
        ]
        self.suffixes[tied], keys = self.suffixes[tied[order]], keys[order]
        self.is_head[tied[1:]] |= keys[1:] != keys[:-1]
        self.tied = tied[~(self.is_head[tied] & self.is_head[tied + 1])]


def iter_sorted_buckets(
    text: np.ndarray, suffixes: np.ndarray, bucket_size: int = BUCKET_SUFFIXES
) -> Iterator[np.ndarray]:
    """Yield the given suffixes in lexicographic order, one bucket at a time.

    `text` must not contain zero bytes. Suffixes with the same first eight bytes share a bucket.
    """
    uint64_view = sliding_view(
        np.concatenate([text, np.zeros(PERIOD, np.uint8)]), ">u8"
    )
    rank_at = _rank_cover(len(text), uint64_view)
    prefixes = uint64_view[suffixes].astype(np.uint64)
    bucket_ids = np.searchsorted(np.sort(prefixes)[bucket_size::bucket_size], prefixes)
    rng = np.random.default_rng(0)
    for bucket_id in np.flatnonzero(np.bincount(bucket_ids)):
        sorter = _SuffixSorter(suffixes[bucket_ids == bucket_id], uint64_view)
        # The offset depends on both suffixes, so ties need a comparison sort: quicksort all runs at once.
        while len(sorter.tied):
            tied_suffixes = sorter.suffixes[sorter.tied]
            run_ids = sorter.tied_runs()
            run_sizes = np.bincount(run_ids)
            pivots = tied_suffixes[np.cumsum(run_sizes) - 1 - rng.integers(run_sizes)][
                run_ids
            ]
            offsets = COMMON_COVER_OFFSET[tied_suffixes % PERIOD, pivots % PERIOD]
            sorter.refine(
                np.sign(rank_at(tied_suffixes + offsets) - rank_at(pivots + offsets))
            )
        yield sorter.suffixes


def _rank_cover(
    text_length: int, uint64_view: np.ndarray
) -> Callable[[np.ndarray], np.ndarray]:
    """Rank the cover suffixes by prefix doubling and return a rank lookup. The empty suffix has rank 0."""
    cover_positions = np.add.outer(np.arange(0, text_length + 1, PERIOD), COVER).ravel()
    ranks = np.zeros(len(cover_positions), np.int32)
    sorter = _SuffixSorter(cover_positions[cover_positions < text_length], uint64_view)

    def to_cover_indices(positions: np.ndarray) -> np.ndarray:
        return positions // PERIOD * len(COVER) + COVER_SLOT[positions & (PERIOD - 1)]

    pending = np.arange(len(sorter.suffixes))
    prefix_length = PERIOD
    while len(pending):
        run_starts = np.maximum.accumulate(
            np.where(sorter.is_head[pending], pending, 0)
        )
        ranks[to_cover_indices(sorter.suffixes[pending])] = run_starts + 1
        pending = sorter.tied
        sorter.refine(ranks[to_cover_indices(sorter.suffixes[pending] + prefix_length)])
        prefix_length *= 2
    return lambda positions: ranks[to_cover_indices(positions)]
