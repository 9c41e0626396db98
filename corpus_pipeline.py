"""Five-stage pipeline that transforms raw documents into a tokenised training mix.

Each stage's output is materialised to shared storage and read back, so earlier stages are never
recomputed, even after an executor is lost.

Every stage processes texts without truncation and returns empty output for empty input. The first
four stages preserve all input columns, regardless of their names and including null values.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topuplens.llm import mixing, quality, reports, simhash, suffix_dedup
from topuplens.llm.tables import read_corpus
from topuplens.workspace import staged


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return rows that pass the quality rules, unchanged.

    Null and empty texts are dropped. Duplicate rows get the same verdict.
    """
    return quality.keep_good_documents(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Return the row with the smallest doc_id (nulls last) in each SimHash cluster, unchanged."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-byte substrings that also occur under a smaller doc_id, and recompute `n_chars`.

    All rows are kept, and null text becomes an empty string. Rows with equal or null doc_ids are not
    deduplicated against each other.
    """
    packed_df = docs.withColumn("row", F.struct("*")).select(
        "doc_id", "text", F.col("row").withField("text", F.lit("")).alias("row")
    )
    row = (
        F.col("row")
        .withField("text", F.col("text"))
        .withField("n_chars", F.length("text").cast("long"))
    )
    return (
        suffix_dedup.remove_repeated_bytes(packed_df, min_length=50)
        .select(row.alias("row"))
        .select("row.*")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by the mix plan, emitting each row zero, one or two times with its original doc_id."""
    return mixing.apply_mix(
        docs, reports.plan_production_mix(mixing.document_sizes(docs))
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token ids and round-trip digests for every row, including duplicates. Null text yields no tokens."""
    return reports.token_digests(docs)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`. An empty table produces no rows."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir))
    return docs
