"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002)."""

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topuplens.llm import arrays
from topuplens.llm.components import find_component_roots
from topuplens.llm.frames import select_id_and_text, filter_by_doc_keys, text_hash
from topuplens.llm.hamming_join import choose_band_count, find_spanning_edges
from topuplens.llm.words import LOWERCASE_TABLE, split_words
from topuplens.operators.joins import broadcast_if_small
from topuplens.workspace import staged

SEED = 42


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return `doc_id`, `text_hash` and the 64-bit SimHash `fingerprint` for each row.

    Text is split on ASCII whitespace, with A-Z lowercased. A fingerprint bit is set if it is set in
    more than half of the shingles' XXH64 hashes, counting duplicates. A text shorter than
    `shingle_words` is a single shingle, and a null text or one with no words has fingerprint 0.
    Long texts are not truncated or sampled.
    """
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")
    return select_id_and_text(docs, text_hash().alias("text_hash")).mapInArrow(
        partial(_fingerprint, shingle_words),
        "doc_id long, text_hash long, fingerprint long",
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return the `fingerprints` output with each row assigned to a near-duplicate group.

    Groups are the connected components of fingerprints within Hamming distance `max_distance`.
    Sharing a doc_id does not link rows, and all texts with no words fall into one group.

    `component_id` is the group's smallest doc_id, and is null only if all of its doc_ids are null.
    `is_first` flags the group's representative rows: those with that doc_id, with ties broken by the
    smallest `text_hash`. Other input columns are ignored. Empty input produces an empty result.
    """
    fingerprints_df = staged(fingerprints(docs, shingle_words))
    sort_key = F.struct(F.isnull("doc_id").alias("lacks_id"), "doc_id", "text_hash")
    distinct_df = staged(
        fingerprints_df.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("n_rows")
        )
    )
    # Each narrow row fans out to dozens of grids in the Hamming join, so repartition to use all cores.
    repartitioned_df = distinct_df.select("fingerprint").repartition(
        _n_partitions(docs), "fingerprint"
    )
    edges_df = find_spanning_edges(
        repartitioned_df,
        max_distance,
        bands_per_grid=choose_band_count(distinct_df.count(), max_distance),
    )
    roots_df = broadcast_if_small(
        find_component_roots(edges_df).toDF("fingerprint", "root")
    )

    def with_root(df: DataFrame) -> DataFrame:
        return df.join(roots_df, "fingerprint", "left").withColumn(
            "root", F.coalesce("root", "fingerprint")
        )

    groups_df = (
        with_root(distinct_df)
        .groupBy("root")
        .agg(F.min("first").alias("first"), F.sum("n_rows").alias("n_rows"))
    )
    duplicate_groups_df = broadcast_if_small(
        staged(groups_df.filter("n_rows > 1").select("root", "first"))
    )
    return (
        with_root(fingerprints_df)
        .join(duplicate_groups_df, "root", "left")
        .withColumn("first", F.coalesce("first", sort_key))
        .withColumn("is_first", sort_key == F.col("first"))
        .selectExpr(
            *fingerprints_df.columns, "first.doc_id AS component_id", "is_first"
        )
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one representative row per group, with all columns, even if it has exact duplicates."""
    groups_df = near_duplicate_groups(docs, shingle_words, max_distance)
    duplicate_keys_df = staged(
        groups_df.groupBy("doc_id", "text_hash", "is_first")
        .count()
        .filter("NOT is_first OR count > 1")
    )
    deduplicated_first_df = filter_by_doc_keys(
        docs, duplicate_keys_df.filter("is_first"), "left_semi"
    ).dropDuplicates(["doc_id", "text"])
    return filter_by_doc_keys(docs, duplicate_keys_df, "left_anti").union(
        deduplicated_first_df
    )


def _n_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _fingerprint(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.iter_chunks(batches):
        words = split_words(chunk["text"], LOWERCASE_TABLE)
        n_words = np.diff(words.bounds)
        n_shingles = np.where(
            n_words > 0, np.maximum(n_words - shingle_words + 1, 1), 0
        )
        shingles = words.phrases(
            arrays.ranges(words.bounds[:-1], n_shingles),
            np.repeat(np.minimum(n_words, shingle_words), n_shingles),
        )
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
        bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
        bit_counts = np.array(
            [
                doc_bits.sum(axis=0, dtype=np.uint32)
                for doc_bits in np.split(bits, np.cumsum(n_shingles)[:-1])
            ]
        )
        simhashes = np.packbits(bit_counts > n_shingles[:, None] // 2).view("<i8")
        yield chunk.select(["doc_id", "text_hash"]).append_column(
            "fingerprint", pa.array(simhashes)
        )
