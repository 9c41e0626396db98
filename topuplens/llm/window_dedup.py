"""Word n-gram deduplication across documents, with a count-min sketch as a prefilter.

Most windows (word n-grams) occur only once, so ruling them out should be as cheap as possible.

1. Build a sketch of each block's windows. The sketch width grows with the corpus, so it is
   partitioned into slices and never held in one place. All cells for a window are in the same
   slice, and a block emits only the cells it updates, at four bytes per window.
2. Sum the block sketches per slice and estimate each window's count as the minimum of its cells.
   The sketch never underestimates, so there are no false negatives.
3. Group only the candidate duplicates, by a 128-bit BLAKE2 digest of their words, to find the
   smallest doc_id for each.
"""

from functools import partial
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from topuplens.llm import arrays, shards
from topuplens.llm.blocks import Blocks, owner_ids
from topuplens.llm.cuts import SPANS_TYPE, merge_windows_to_spans
from topuplens.llm.frames import staged_without_shuffles
from topuplens.llm.relay import TwoLevelShuffle, merge_equal_keys
from topuplens.llm.words import Words, split_words, window_hashes

RESULT_SCHEMA = f"text string, n_words long, n_removed long, removed_spans {SPANS_TYPE}"

# These sizes give a false positive rate of about 2% for typical word lengths.
TEXT_BYTES_PER_SLICE = 4 << 20
SLICE_WIDTH = 1 << 21
SKETCH_DEPTH = 3
DIGEST_DTYPE = np.dtype("S16")


def remove_repeated_windows(
    docs: DataFrame, length: int = 13, slice_width: int = SLICE_WIDTH
) -> DataFrame:
    """Remove every window of `length` consecutive words that occurs in a document with a smaller doc_id.

    Text is split on ASCII whitespace and words are compared without normalization. Matches are found
    in the original input. Each row keeps its other columns and gains the following, which replace
    existing columns of the same name:

    - `removed_spans`: the maximal removed ranges, as word offsets with an exclusive `stop`
    - `n_words`, `n_removed`: the original and removed word counts
    - `text`: the remaining words, joined by single spaces

    Null text is returned as an empty string. Rows with the same doc_id are not deduplicated against
    each other, and rows with a null doc_id neither lose words nor cause removals. Empty input produces
    an empty result. Long texts are searched in full. The sketch's `slice_width` affects performance
    but never the result.
    """
    if length < 1:
        raise ValueError("length must be at least one word")
    result_schema = StructType.fromDDL(RESULT_SCHEMA)
    blocks = Blocks.of(docs.drop(*result_schema.names[1:]))
    search = _DuplicateWindowSearch(length, blocks.n_shards(TEXT_BYTES_PER_SLICE))

    merge_sketches = partial(merge_equal_keys, np.uint32, np.uint8, _sum_capped_at_two)
    sketch_shuffle = TwoLevelShuffle(
        blocks.visit(search.sketch, shards.PACKS_SCHEMA), blocks.count, merge_sketches
    )
    slice_estimates_df = shards.apply_per_shard(
        sketch_shuffle.packs(), partial(estimate, slice_width)
    )
    estimates_df = staged_without_shuffles(sketch_shuffle.to_blocks(slice_estimates_df))

    merge_candidates = partial(
        merge_equal_keys, DIGEST_DTYPE, np.int64, arrays.least_by_group
    )
    candidate_shuffle = TwoLevelShuffle(
        blocks.revisit([estimates_df], search.send_suspects, shards.PACKS_SCHEMA),
        blocks.count,
        merge_candidates,
    )
    min_doc_ids_df = staged_without_shuffles(
        candidate_shuffle.to_blocks(
            shards.apply_per_shard(candidate_shuffle.packs(), _earliest_owners)
        )
    )

    deduplicated_df = blocks.revisit(
        [estimates_df, min_doc_ids_df],
        search.cut,
        StructType([blocks.others, *result_schema]),
    )
    return deduplicated_df.select("others.*", *result_schema.names)


def estimate(slice_width: int, sketches: pa.Table) -> pa.Table:
    """Merge the block sketches for one slice and flag the entries that may be duplicates."""
    keys, bounds = shards.unpack_entries(sketches["keys"], np.uint32)
    counts, _ = shards.unpack_entries(sketches["values"], np.uint8)
    hashes = keys.astype(np.uint64)
    min_counts = np.full(len(keys), np.inf)
    for _ in range(SKETCH_DEPTH):
        hashes = arrays.mix_hashes(hashes)
        cells = shards.assign_shards(hashes, slice_width)
        min_counts = np.minimum(min_counts, np.bincount(cells, weights=counts)[cells])
    return shards.build_responses(sketches, min_counts >= 2, bounds)


def _sum_capped_at_two(groups: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return np.minimum(arrays.sum_by_group(groups, counts), 2)


def _earliest_owners(packs: pa.Table) -> pa.Table:
    digests, bounds = shards.unpack_entries(packs["keys"], DIGEST_DTYPE)
    groups = (
        arrays.split_at_offsets(digests, np.arange(len(digests) + 1))
        .dictionary_encode()
        .indices.to_numpy()
    )
    min_doc_ids = arrays.least_by_group(
        groups, shards.unpack_entries(packs["values"], np.int64)[0]
    )
    return shards.build_responses(packs, min_doc_ids[groups], bounds)


class _DuplicateWindowSearch(NamedTuple):
    """The three passes over a block: build the sketch, emit candidates and remove duplicates."""

    length: int
    n_shards: int

    def sketch(self, block_id: int, documents: pa.RecordBatch) -> pa.Table:
        """Count window hashes, capped at two. The high 32 bits select the slice and the low 32 bits the cells."""
        hashes, counts = np.unique(
            self._windows(split_words(documents["text"]))[1], return_counts=True
        )
        slice_ids = shards.assign_shards(hashes, self.n_shards)
        return shards.pack_entries(
            block_id,
            slice_ids,
            hashes.astype(np.uint32),
            np.minimum(counts, 2).astype(np.uint8),
        )

    def send_suspects(
        self, block_id: int, documents: pa.RecordBatch, estimates: bytes
    ) -> pa.Table:
        words = split_words(documents["text"])
        starts, digests, groups = self._suspects(words, estimates)
        doc_ids = owner_ids(documents)[arrays.find_text_indices(words.bounds, starts)]
        shard_ids = shards.assign_shards(digests.view(">u8")[::2], self.n_shards)
        return shards.pack_entries(
            block_id, shard_ids, digests, arrays.least_by_group(groups, doc_ids)
        )

    def cut(
        self,
        block_id: int,
        documents: pa.RecordBatch,
        estimates: bytes,
        min_doc_ids: bytes,
    ) -> pa.Table:
        words = split_words(documents["text"])
        starts, _, groups = self._suspects(words, estimates)
        doc_ids = owner_ids(documents)[arrays.find_text_indices(words.bounds, starts)]
        duplicate_starts = starts[
            np.frombuffer(min_doc_ids, np.int64)[groups] < doc_ids
        ]
        removals = merge_windows_to_spans(
            duplicate_starts, self.length, words.bounds, documents["doc_id"]
        )
        kept_texts = [
            b"".join(
                words.data[words.starts[start] : words.starts[stop]]
                for start, stop in spans
            )[:-1]
            for spans in removals.kept()
        ]
        return pa.table(
            {
                "others": documents["others"],
                "text": pa.array(kept_texts, pa.string()),
                "n_words": np.diff(words.bounds),
                "n_removed": removals.n_removed(),
                "removed_spans": removals.spans(),
            }
        )

    def _windows(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        starts = arrays.window_starts(words.bounds, self.length)
        return starts, window_hashes(words.hashes(), self.length)[starts]

    def _suspects(
        self, words: Words, estimates: bytes
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the candidate windows' start offsets, their distinct digests and each window's digest index."""
        starts, hashes = self._windows(words)
        starts = starts[shards.expand_responses(hashes, estimates, bool)]
        ngrams = words.phrases(starts, self.length)
        digests = b"".join(
            [
                blake2b(ngram, digest_size=DIGEST_DTYPE.itemsize).digest()
                for ngram in ngrams
            ]
        )
        return starts, *np.unique(
            np.frombuffer(digests, DIGEST_DTYPE), return_inverse=True
        )
