"""Exact substring deduplication across documents using sharded suffix arrays.

A *window* is the first `min_length` bytes of a suffix. Its *anchor* is its minimizer, the shorter
substring with the smallest hash, so equal windows have equal anchors. Adjacent windows usually
share an anchor and are shuffled together as one *excerpt* of the text.

1. Count the anchors. A suffix whose anchor is unique in the corpus cannot have a match.
2. Shard the remaining suffixes by anchor. Windows with a hot anchor are sharded by their own hash
   instead, so that skew does not make a shard too large for one task.
3. Build each shard's suffix array one bucket at a time. Equal windows end up adjacent.
4. Remove the windows that also occur in an earlier document.

Hashes are only used for partitioning. Matches are found by comparing the actual bytes.
"""

from collections.abc import Iterable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from topuplens.llm import arrays, shards
from topuplens.llm.blocks import Blocks, owner_ids
from topuplens.llm.cuts import SPANS_TYPE, merge_windows_to_spans
from topuplens.llm.frames import staged_without_shuffles
from topuplens.llm.relay import MergedPacks, TwoLevelShuffle, merge_counts
from topuplens.llm.suffix_array import iter_sorted_buckets

RESULT_SCHEMA = f"text string, kept_bytes binary, n_bytes long, n_removed long, removed_spans {SPANS_TYPE}"

TEXT_BYTES_PER_COUNT_SHARD = 8 << 20
TEXT_BYTES_PER_SUFFIX_SHARD = 1 << 20
# An anchor with this many occurrences produces about half a megabyte of excerpts.
HOT_ANCHOR_COUNT = 8192
# Terminates each excerpt. Safe because UTF-8 never uses bytes above 0xF4.
TERMINATOR = b"\xfe"


def remove_repeated_bytes(
    docs: DataFrame, min_length: int = 50, hot_anchor_count: int = HOT_ANCHOR_COUNT
) -> DataFrame:
    """Remove substrings of at least `min_length` UTF-8 bytes that occur in a document with a smaller doc_id.

    Matches are found in the original input and never span documents. Each row keeps its other
    columns and gains the following, which replace existing columns of the same name:

    - `removed_spans`: the maximal removed ranges, as byte offsets with an exclusive `stop`
    - `n_bytes`, `n_removed`: the original and removed byte counts
    - `kept_bytes`: the exact remaining bytes
    - `text`: the remaining bytes decoded, dropping partial characters at span boundaries

    Null text is returned as an empty string. Rows with the same doc_id are not deduplicated against
    each other, and rows with a null doc_id neither lose bytes nor cause removals. Empty input produces
    an empty result. Long texts are searched in full, and their suffixes are sharded like any others.
    """
    if min_length < 8:
        raise ValueError("min_length must be at least 8 bytes")
    result_schema = StructType.fromDDL(RESULT_SCHEMA)
    blocks = Blocks.of(docs.drop(*result_schema.names[1:]))
    search = _DuplicateSubstringSearch(min_length, hot_anchor_count)

    count_anchors = partial(
        search.count_anchors, blocks.n_shards(TEXT_BYTES_PER_COUNT_SHARD)
    )
    anchor_shuffle = TwoLevelShuffle(
        blocks.visit(count_anchors, shards.PACKS_SCHEMA), blocks.count, merge_counts
    )
    repeated_anchors = shards.build_count_table(anchor_shuffle.packs(), min_count=2)
    counts_df = staged_without_shuffles(
        anchor_shuffle.to_blocks(
            shards.join_counts(anchor_shuffle.packs(), repeated_anchors)
        )
    )

    send_excerpts = partial(
        search.send_excerpts, blocks.n_shards(TEXT_BYTES_PER_SUFFIX_SHARD)
    )
    excerpt_shuffle = TwoLevelShuffle(
        blocks.revisit([counts_df], send_excerpts, shards.PACKS_SCHEMA),
        blocks.count,
        partial(_merge, min_length),
    )
    shard_matches_df = shards.apply_per_shard(
        excerpt_shuffle.packs(), partial(_find_duplicate_windows, min_length)
    )
    matches_df = staged_without_shuffles(excerpt_shuffle.to_blocks(shard_matches_df))

    deduplicated_df = blocks.revisit(
        [counts_df, matches_df], search.cut, StructType([blocks.others, *result_schema])
    )
    return deduplicated_df.select("others.*", *result_schema.names)


class _Excerpts(NamedTuple):
    """A block's distinct excerpts, sorted by shard key (`routes`), and their occurrences (`place_*`)."""

    texts: list[bytes]
    routes: np.ndarray
    least_owners: np.ndarray
    place_excerpts: np.ndarray
    place_starts: np.ndarray
    place_owners: np.ndarray


class _DuplicateSubstringSearch(NamedTuple):
    """The three passes over a block: count anchors, emit excerpts and remove duplicates."""

    length: int
    hot_anchor_count: int

    def count_anchors(
        self, n_shards: int, block_id: int, documents: pa.RecordBatch
    ) -> pa.Table:
        _, _, anchors = _anchored_runs(
            *arrays.flatten_texts(documents["text"]), self.length
        )
        return shards.counted(block_id, anchors, n_shards)

    def send_excerpts(
        self,
        n_shards: int,
        block_id: int,
        documents: pa.RecordBatch,
        anchor_counts: bytes,
    ) -> pa.Table:
        excerpts = self._excerpts(documents, anchor_counts)
        keys, key_bounds = _join_with_terminators(excerpts.texts)
        return shards.pack_entries(
            block_id,
            shards.assign_shards(excerpts.routes, n_shards),
            keys,
            excerpts.least_owners,
            key_bounds,
        )

    def cut(
        self,
        block_id: int,
        documents: pa.RecordBatch,
        anchor_counts: bytes,
        matches: bytes,
    ) -> pa.Table:
        data, bounds = arrays.flatten_texts(documents["text"])
        duplicate_starts = self._repeated_windows(
            self._excerpts(documents, anchor_counts), matches
        )
        removals = merge_windows_to_spans(
            duplicate_starts, self.length, bounds, documents["doc_id"]
        )
        kept_segments = [
            [data[start:stop] for start, stop in spans] for spans in removals.kept()
        ]
        return pa.table(
            {
                "others": documents["others"],
                "text": [
                    "".join(segment.decode(errors="ignore") for segment in segments)
                    for segments in kept_segments
                ],
                "kept_bytes": [b"".join(segments) for segments in kept_segments],
                "n_bytes": np.diff(bounds),
                "n_removed": removals.n_removed(),
                "removed_spans": removals.spans(),
            }
        )

    def _excerpts(self, documents: pa.RecordBatch, anchor_counts: bytes) -> _Excerpts:
        data, bounds = arrays.flatten_texts(documents["text"])
        starts, run_sizes, anchors = _anchored_runs(data, bounds, self.length)
        counts = shards.expand_responses(anchors, anchor_counts)
        is_hot = counts > self.hot_anchor_count
        shard_by_anchor = (counts > 1) & ~is_hot
        hot_window_starts = arrays.ranges(starts[is_hot], run_sizes[is_hot])
        stops = (
            np.concatenate(
                [
                    starts[shard_by_anchor] + run_sizes[shard_by_anchor] - 1,
                    hot_window_starts,
                ]
            )
            + self.length
        )
        starts = np.concatenate([starts[shard_by_anchor], hot_window_starts])
        shard_keys = np.concatenate(
            [
                anchors[shard_by_anchor],
                _window_hashes(data, hot_window_starts, self.length),
            ]
        )

        order = np.argsort(shard_keys, kind="stable")
        starts, stops, shard_keys = starts[order], stops[order], shard_keys[order]
        texts, excerpt_ids = _factorize(
            data[start:stop] for start, stop in zip(starts.tolist(), stops.tolist())
        )
        doc_ids = owner_ids(documents)[arrays.find_text_indices(bounds, starts)]
        first_indices = np.unique(excerpt_ids, return_index=True)[1]
        return _Excerpts(
            texts,
            shard_keys[first_indices],
            arrays.least_by_group(excerpt_ids, doc_ids),
            excerpt_ids,
            starts,
            doc_ids,
        )

    def _repeated_windows(self, excerpts: _Excerpts, matches: bytes) -> np.ndarray:
        window_counts = _count_windows(excerpts.texts, self.length)
        excerpt_ids = excerpts.place_excerpts
        is_duplicate = _expand_to_occurrences(
            matches,
            window_counts,
            excerpt_ids,
            excerpts.place_owners > excerpts.least_owners[excerpt_ids],
        )
        return arrays.ranges(excerpts.place_starts, window_counts[excerpt_ids])[
            is_duplicate
        ]


def _merge(length: int, packs: pa.Table) -> MergedPacks:
    """Deduplicate the excerpts in `packs`, keeping the smallest doc_id for each."""
    doc_ids, pack_bounds = shards.unpack_entries(packs["values"], np.int64)
    texts, excerpt_ids = _factorize(
        arrays.flatten_texts(packs["keys"])[0].split(TERMINATOR)[:-1]
    )
    min_doc_ids = arrays.least_by_group(excerpt_ids, doc_ids)
    window_counts = _count_windows(texts, length)

    def scatter_response(response: bytes) -> pa.Table:
        is_duplicate = _expand_to_occurrences(
            response, window_counts, excerpt_ids, doc_ids > min_doc_ids[excerpt_ids]
        )
        return shards.build_responses(
            packs,
            is_duplicate,
            arrays.sizes_to_offsets(window_counts[excerpt_ids])[pack_bounds],
        )

    return MergedPacks(
        TERMINATOR.join([*texts, b""]), min_doc_ids.tobytes(), scatter_response
    )


def _find_duplicate_windows(length: int, packs: pa.Table) -> pa.Table:
    """Flag each window in a shard's excerpts that also occurs in an earlier document."""
    merged = _merge(length, packs)
    # Adding one preserves the sort order and reserves zero as the end-of-text sentinel.
    text = np.frombuffer(merged.keys, np.uint8) + np.uint8(1)
    bounds = np.concatenate([[0], np.flatnonzero(text == TERMINATOR[0] + 1) + 1])
    suffixes = arrays.window_starts(bounds, length + len(TERMINATOR))
    windows = arrays.sliding_view(text, f"S{length}")
    doc_ids = np.repeat(np.frombuffer(merged.values, np.int64), np.diff(bounds))
    is_duplicate = np.zeros(len(text), bool)
    for bucket in iter_sorted_buckets(text, suffixes):
        run_starts = arrays.find_run_starts(windows[bucket])
        min_doc_ids = np.minimum.reduceat(doc_ids[bucket], run_starts)
        is_duplicate[bucket] = (
            np.repeat(min_doc_ids, np.diff(run_starts, append=len(bucket)))
            < doc_ids[bucket]
        )
    return merged.share_out(is_duplicate[suffixes].tobytes())


def _expand_to_occurrences(
    response: bytes,
    window_counts: np.ndarray,
    excerpt_ids: np.ndarray,
    is_later_doc: np.ndarray,
) -> np.ndarray:
    """Expand window flags to all excerpt occurrences: the earliest document uses `response`, later ones are all True."""
    window_flags = np.frombuffer(response, bool)[
        arrays.ranges(
            arrays.sizes_to_offsets(window_counts)[excerpt_ids],
            window_counts[excerpt_ids],
        )
    ]
    return window_flags | np.repeat(is_later_doc, window_counts[excerpt_ids])


def _count_windows(texts: list[bytes], length: int) -> np.ndarray:
    return np.fromiter(map(len, texts), np.int64) - length + 1


def _anchored_runs(
    data: bytes, bounds: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start offset, size and anchor hash of each run of windows that share an anchor."""
    anchor_length = 8 * max(length // 16, 1)
    hashes = eight_byte_hashes = arrays.mix_hashes(
        arrays.sliding_view(data, "<u8").copy()
    )
    for offset in range(8, anchor_length, 8):
        hashes = arrays.mix_hashes(hashes[:-8]) + eight_byte_hashes[offset:]

    # Compute a sliding minimum by doubling. The low 32 bits hold the position, so the leftmost wins ties.
    position_mask = np.uint64(0xFFFFFFFF)
    minimizers = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while step := min(width, length - anchor_length + 1 - width):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        width = width + step

    window_starts = arrays.window_starts(bounds, length)
    run_starts = arrays.find_run_starts(minimizers[window_starts])
    run_offsets = window_starts[run_starts]
    return (
        run_offsets,
        np.diff(run_starts, append=len(window_starts)),
        arrays.mix_hashes(hashes[minimizers[run_offsets] & position_mask]),
    )


def _window_hashes(data: bytes, starts: np.ndarray, length: int) -> np.ndarray:
    uint64_view = arrays.sliding_view(data, "<u8")
    hashes = np.zeros(len(starts), np.uint64)
    for offset in [*range(0, length - 8, 8), length - 8]:
        hashes = arrays.mix_hashes(hashes + uint64_view[starts + offset])
    return hashes


def _factorize(texts: Iterable[bytes]) -> tuple[list[bytes], np.ndarray]:
    """Return the distinct texts in order of first appearance, and each input's index into that list."""
    code_by_text: dict[bytes, int] = {}
    codes = np.fromiter(
        (code_by_text.setdefault(text, len(code_by_text)) for text in texts), np.int64
    )
    return list(code_by_text), codes


def _join_with_terminators(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.fromiter(map(len, texts), np.int64) + len(TERMINATOR)
    return np.frombuffer(
        TERMINATOR.join([*texts, b""]), np.uint8
    ), arrays.sizes_to_offsets(sizes)
