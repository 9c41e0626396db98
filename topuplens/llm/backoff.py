"""Document scoring with a stupid-backoff n-gram model (Brants et al., 2007).

For each order, documents are exploded into hashed n-grams and partitioned by hash. The same
partitions are aggregated into a count table and joined to it. The counts are then joined back to the
documents, where each word is scored by its longest known n-gram and the log scores are summed. The
model stays distributed, so neither its vocabulary nor its size is limited.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topuplens.llm import arrays, shards
from topuplens.llm.blocks import Blocks
from topuplens.llm.frames import select_id_and_text, staged_without_shuffles
from topuplens.llm.relay import TwoLevelShuffle, merge_counts
from topuplens.llm.words import LOWERCASE_TABLE, split_words, window_hashes

TEXT_BYTES_PER_SHARD = 4 << 20
SCORES_SCHEMA = (
    "doc_id long, n_words long, n_unknown long, n_full_order long, log10_score double"
)


def score_documents(
    docs: DataFrame,
    training: DataFrame | None = None,
    order: int = 3,
    penalty: float = 0.4,
) -> DataFrame:
    """Score each row using n-gram counts from `training`, or leave-one-out counts from `docs` if omitted.

    Words are split on ASCII whitespace, with A-Z lowercased. A word's score is
    count(n-gram) / count(its first n - 1 words) for the longest known n-gram ending in that word, times
    `penalty` for each backoff step. The shorter context at the start of a text is not penalized.
    An unknown word is scored as if seen once, with one extra penalty.

    Returns `doc_id`, `n_words`, `n_unknown`, `n_full_order` (words whose highest-order n-gram was
    known), `log10_score` (summed over words) and `perplexity`. Text that is null or has no words scores 0
    with a null perplexity. Duplicate rows contribute to each other's counts. `doc_id` is passed
    through and may be null or duplicated; other columns are ignored. Empty input produces an empty
    result, and long texts are never truncated.
    """
    if order < 1 or not 0 < penalty <= 1:
        raise ValueError("order must be at least 1, and penalty above 0 and at most 1")
    blocks = Blocks.of(select_id_and_text(docs))
    train_blocks = (
        blocks if training is None else Blocks.of(select_id_and_text(training))
    )
    n_shards = max(
        blocks.n_shards(TEXT_BYTES_PER_SHARD),
        train_blocks.n_shards(TEXT_BYTES_PER_SHARD),
    )
    leave_out = training is None

    def lookup_ngram_counts(n: int) -> DataFrame:
        ngrams = explode_ngrams(blocks, n, n_shards)
        query_packs = ngrams.packs()
        train_packs = (
            query_packs
            if leave_out
            else explode_ngrams(train_blocks, n, n_shards).packs()
        )
        # Prune singleton n-grams: they are unknown anyway once a row's own counts are subtracted.
        count_table = shards.build_count_table(
            train_packs, min_count=2 if leave_out and n > 1 else 1
        )
        return staged_without_shuffles(
            ngrams.to_blocks(shards.join_counts(query_packs, count_table))
        )

    n_words = (
        train_blocks.visit(_count_block_words, "total long")
        .agg(F.sum("total"))
        .first()[0]
        or 0
    )
    counts = [lookup_ngram_counts(n) for n in range(1, order + 1)]
    scores = blocks.revisit(
        counts, partial(_score_block, n_words, penalty, leave_out), SCORES_SCHEMA
    )
    return scores.withColumn(
        "perplexity", F.expr("pow(10, try_divide(-log10_score, n_words))")
    )


def explode_ngrams(blocks: Blocks, n: int, n_shards: int) -> TwoLevelShuffle:
    """Return the 64-bit hashes of all n-grams, counted per block and packed by shard."""

    def explode_block(block: int, documents: pa.RecordBatch) -> pa.Table:
        words = split_words(documents["text"], LOWERCASE_TABLE)
        ngrams = window_hashes(words.hashes(), n)[arrays.window_starts(words.bounds, n)]
        return shards.counted(block, ngrams, n_shards)

    return TwoLevelShuffle(
        blocks.visit(explode_block, shards.PACKS_SCHEMA), blocks.count, merge_counts
    )


def _count_block_words(block: int, documents: pa.RecordBatch) -> pa.Table:
    return pa.table(
        {"total": split_words(documents["text"], LOWERCASE_TABLE).bounds[-1:]}
    )


def _score_block(
    corpus_words: int,
    penalty: float,
    leave_out: bool,
    block: int,
    documents: pa.RecordBatch,
    *answers: bytes
) -> pa.Table:
    words = split_words(documents["text"], LOWERCASE_TABLE)
    hashes = words.hashes()
    doc_lengths = np.diff(words.bounds)
    row_ids = np.repeat(np.arange(len(doc_lengths)), doc_lengths)

    def get_counts_by_end_position(n: int) -> tuple[np.ndarray, np.ndarray]:
        starts = arrays.window_starts(words.bounds, n)
        ngrams = window_hashes(hashes, n)[starts]
        ends = starts + n - 1
        ngram_ids = np.unique(ngrams, return_inverse=True)[1]
        counts = np.zeros(len(hashes), np.int64)
        counts[ends] = np.frombuffer(answers[n - 1], np.int64)[ngram_ids]
        if leave_out:
            _, inverse, tf = np.unique(
                row_ids[starts] << 32 | ngram_ids,
                return_inverse=True,
                return_counts=True,
            )
            counts[ends] -= tf[inverse]
        return ends, counts

    _, counts = get_counts_by_end_position(1)
    is_unknown = counts == 0
    scores = np.where(is_unknown, penalty, counts) / np.maximum(
        corpus_words - leave_out * doc_lengths[row_ids], 1
    )
    for n in range(2, len(answers) + 1):
        context_counts, (ends, counts) = counts, get_counts_by_end_position(n)
        known_ends = np.flatnonzero(counts > 0)
        scores[ends] *= penalty
        scores[known_ends] = counts[known_ends] / np.maximum(
            context_counts[known_ends - 1], counts[known_ends]
        )
    return pa.table(
        {
            "doc_id": documents["doc_id"],
            "n_words": doc_lengths,
            "n_unknown": np.bincount(row_ids[is_unknown], minlength=len(doc_lengths)),
            "n_full_order": np.bincount(
                row_ids[counts > 0], minlength=len(doc_lengths)
            ),
            "log10_score": np.bincount(
                row_ids, np.log10(scores), len(doc_lengths)
            ).astype(float),
        }
    )
