"""Test empty-array handling in partitions containing only a null, empty or single-character text."""

import pytest

from tests.comparison import assert_rows
from topuplens.llm import (
    backoff,
    bpe,
    licences,
    quality,
    simhash,
    suffix_dedup,
    window_dedup,
)


def round_trip(docs):
    return bpe.encode(
        docs, {bytes([byte]): byte for byte in range(256)}, round_trip=True
    )


@pytest.mark.parametrize(
    "operator, measure",
    [
        (round_trip, "length(decoded)"),
        (quality.judge_quality, "n_words"),
        (licences.scan_licences, "n_words"),
        (suffix_dedup.remove_repeated_bytes, "length(text)"),
        (window_dedup.remove_repeated_windows, "length(text)"),
        (simhash.fingerprints, "int(fingerprint != 0)"),
        (backoff.score_documents, "n_unknown"),
    ],
)
def test_handles_partitions_with_single_null_or_short_text(spark, operator, measure):
    docs = spark.range(0, 3, numPartitions=3).selectExpr(
        "int(id) AS doc_id", "array(NULL, '', 'a')[id] AS text"
    )
    assert_rows(operator(docs).selectExpr("doc_id", measure), [(0, 0), (1, 0), (2, 1)])
