"""Small test corpora. All text is synthetic."""

import random
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Row = tuple[int | None, str | None]

SYLLABLES = "ba ko li mu ne or pa ré si tu vo ña ße".split()
SOURCES = ("web", "books", None)
FUNCTION_WORDS = "the of and to a in is that".split()

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """block content others words lines size repeats target source_size draw seed epochs text_hash
    fingerprint root first n_words n_bytes n_removed removed_spans kept_bytes kept votes quality ids decoded
    matches payload original refers_to count row rows copy plan docs keys a.b""".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate deterministic text from synthetic words, with a few sentences per line."""
    rng = random.Random(seed)
    words = [
        (
            rng.choice(FUNCTION_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(SYLLABLES, k=3))
        )
        for _ in range(n_words)
    ]
    separators = {8: ". ", 16: ". ", 0: ".\n"}
    return (
        "".join(
            word + separators.get(pos % 24, " ") for pos, word in enumerate(words, 1)
        ).rstrip(" .\n")
        + "."
    )


def make_edge_case_rows() -> list[Row]:
    """Build (doc_id, text) rows for edge-case tests.

    Covers exact and near-duplicate texts, shared passages, nulls, tied ids, duplicate rows, and empty
    and very long texts.
    """
    passage = generate_text(1, 60)
    article = generate_text(2, 400)
    long_text = generate_text(3, 20_000)
    return [
        (10, article),
        (4, article),
        (4, article),
        (4, generate_text(4, 70)),
        (11, article.replace(" the ", " THE ", 1) + " postscript"),
        (None, article),
        (None, generate_text(5, 60)),
        (None, None),
        (-(2**63), f"{generate_text(6, 30)} {passage}"),
        (2**63 - 1, f"{passage}\n{generate_text(5, 60)}"),
        (20, f"{passage[:200]}é{generate_text(7, 20)} {passage} {passage}"),
        (19, f"{passage[:200]}è\x00 \x1c   😀 It's 12,345 漢字\r\n\t\v\f  end  "),
        (21, None),
        (22, ""),
        (23, " \n\t "),
        (24, "two words"),
        (25, "Two  Words\n"),
        (26, "again " * 300),
        (27, "again " * 40),
        (28, "a" * 5000),
        (29, "b" + "a" * 70),
        (30, long_text),
        (31, long_text[70_000:90_000]),
        (32, "\x00" * 60),
        (33, "\x00" * 55),
        *(
            (100 + n, f"{generate_text(100 + n, 55)} {passage[n : 3 * n + 40]}")
            for n in range(25)
        ),
    ]


def documents(spark: SparkSession, rows: Sequence[Row]) -> DataFrame:
    """Build a multi-partition documents DataFrame with round-robin sources and conflicting column names."""
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
        "source": pa.array(
            [SOURCES[n % len(SOURCES)] for n in range(len(rows))], pa.string()
        ),
    }
    docs = spark.createDataFrame(pa.table(columns)).repartition(3)
    return with_conflicting_columns(
        docs.withColumn("n_chars", F.length("text").cast("long"))
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    non_string_exprs = (
        "timestamp_seconds(0) AS fetched_at",
        "map('size', array(1.5)) AS details",
    )
    return df.withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra"))
    ).selectExpr("*", *non_string_exprs)
