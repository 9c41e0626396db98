"""Reports that run each corpus operator on a full table in a data directory, with production settings.

Reports contain digests instead of texts and token IDs, so that two runs are cheap to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topuplens.llm import (
    backoff,
    bpe,
    licences,
    mixing,
    quality,
    simhash,
    suffix_dedup,
    window_dedup,
)
from topuplens.llm.licence_notices import SHORT_NAME_NOTICES, NOTICES
from topuplens.llm.tables import read_corpus
from topuplens.llm.warc import WarcArchive
from topuplens.workspace import resolve_output_folder

SOURCE_WEIGHTS = (5, 2, 1)


def token_digests(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Return each row's token count and token IDs, with SHA-256 digests of the IDs and decoded text."""
    return bpe.encode(docs, bpe.read_ranks(ranks_path), round_trip=True).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "ids",
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, ranks_path: str | None = None
) -> DataFrame:
    """BPE-encode and decode every document, and report token counts and digests."""
    return token_digests(read_corpus(spark, data_dir), ranks_path).drop("ids")


def plan_production_mix(sizes_df: DataFrame) -> DataFrame:
    """Build a mixing plan with a budget of 1.5 times the corpus size and at most two epochs per source."""
    weights_df = mixing.assign_round_robin_weights(sizes_df, SOURCE_WEIGHTS)
    return mixing.plan_mix(sizes_df, weights_df, budget_share=1.5, max_epochs=2)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the mix, with its source's size and target."""
    sizes_df = mixing.document_sizes(read_corpus(spark, data_dir))
    return mixing.with_repeats(sizes_df, plan_production_mix(sizes_df)).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * repeats AS taken",
        "source",
        "repeats",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's basic counts, whether it is kept, and the probability that it is good."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    scored_df = quality.judge_quality(read_corpus(spark, data_dir))
    return scored_df.select("doc_id", *count_columns, "base_failed", "kept", "quality")


def licence_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licences in each document. The base columns cover only the three short-name notices."""

    def format_labels(matches_column: str) -> Column:
        return F.array_join(
            F.sort_array(F.array_distinct(f"{matches_column}.label")), ","
        )

    short_name_indices = [NOTICES.index(notice) for notice in SHORT_NAME_NOTICES]
    matches_df = licences.scan_licences(read_corpus(spark, data_dir))
    return matches_df.withColumn(
        "base",
        F.filter("matches", lambda match: match["notice"].isin(short_name_indices)),
    ).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").alias("first_word"),
        F.array_max("base.start").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("matches").alias("labels"),
        F.coalesce(F.array_max("matches.score"), F.lit(0.0)).alias("score"),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 50-byte substrings, keeping each in its first document, and report removals per document."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    return suffix_dedup.remove_repeated_bytes(docs, min_length=50).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash fingerprint and the first document in its near-duplicate group."""
    groups_df = simhash.near_duplicate_groups(
        read_corpus(spark, data_dir), shingle_words=4, max_distance=4
    )
    return groups_df.selectExpr(
        "doc_id", "format_string('%016x', fingerprint) AS fingerprint", "component_id"
    )


def repeated_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 13-word windows, keeping each in its first document, and report removals per document."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    return window_dedup.remove_repeated_windows(docs, length=13).selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to a WARC archive and report the records read back from it."""
    archive = WarcArchive(spark, resolve_output_folder(spark, "warc", output))
    archive.write(read_corpus(spark, data_dir, "pages"), min_revisit_bytes=0)
    return archive.records().select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram backoff model built from all other documents (leave-one-out)."""
    return backoff.score_documents(read_corpus(spark, data_dir), order=3)
