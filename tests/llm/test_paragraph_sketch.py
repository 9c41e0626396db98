"""Test paragraph differences decoded by sketch peeling against exact set differences."""

import random

import xxhash
from pyspark.sql import functions as F

from tests.comparison import collect_rows
from tests.llm.corpora import make_edge_case_rows, with_conflicting_columns
from topuplens.llm.paragraph_sketch import (
    WIDTH,
    compare_versions,
    fingerprint_difference,
)


def digests(text):
    lines = (line for line in (text or "").encode().split(b"\n") if line.split())
    return {
        int.from_bytes(xxhash.xxh64_digest(line, 42), signed=True) for line in lines
    }


def make_paragraphs(numbers):
    return "\n".join(f"paragraph {number}" for number in numbers)


def compare_text_pairs(spark, pairs):
    pairs_df = with_conflicting_columns(
        spark.createDataFrame(pairs, "old string, new string")
    )
    return compare_versions(
        pairs_df.withColumn("new_change", F.lit("extra")), "old", ["new"]
    )


def test_peeling_recovers_exact_paragraph_differences(spark):
    rng = random.Random(11)
    texts = [text for _, text in make_edge_case_rows()]
    pairs = [
        *zip(texts, texts[1:]),
        *(
            (
                make_paragraphs(rng.choices(range(n), k=n)),
                make_paragraphs(rng.choices(range(n), k=n)),
            )
            for n in range(150)
        ),
        (make_paragraphs(range(20_000)), make_paragraphs(range(3, 20_001))),
        (make_paragraphs(range(5000)), make_paragraphs(range(5000, 9000))),
    ]
    rows = collect_rows(
        compare_text_pairs(spark, pairs),
        "old",
        "new",
        "old_fingerprint = new_fingerprint",
        "new_change.*",
    )
    assert len(rows) == len(pairs)
    for old, new, fingerprints_match, removed, added, width, jaccard_similarity in rows:
        old, new = digests(old), digests(new)
        assert (removed, added, fingerprints_match) == (
            sorted(old - new),
            sorted(new - old),
            old == new,
        )
        assert jaccard_similarity == (
            len(old & new) / len(old | new) if old | new else 1
        )
        assert 3 * width >= len(old ^ new) and (width == WIDTH or len(old ^ new) > 4)


def test_fingerprint_difference_decodes_small_diff_and_is_null_for_large_diff(spark):
    old = make_paragraphs(range(3000))
    fingerprints_df = compare_text_pairs(
        spark,
        [
            (old, make_paragraphs(range(2, 3001))),
            (old, make_paragraphs(range(500, 3000))),
        ],
    )
    diff_col = fingerprint_difference(
        F.col("old_fingerprint"), F.col("new_fingerprint")
    )
    small_diff, large_diff = collect_rows(
        fingerprints_df.select(diff_col, F.length("old_fingerprint"))
    )
    assert small_diff[0] == {
        "removed": sorted(digests(make_paragraphs([0, 1]))),
        "added": sorted(digests(make_paragraphs([3000]))),
    }
    assert large_diff[0] is None and large_diff[1] < 1600


def test_empty_input_returns_no_fingerprints(spark):
    assert collect_rows(compare_text_pairs(spark, [])) == []
