"""Test size estimation across column types, so that large join inputs are never broadcast."""

import pytest

from topuplens.operators.joins import estimate_size_bytes


@pytest.mark.parametrize(
    "value",
    [
        "text",
        "binary(text)",
        "named_struct('a.b', text)",
        "array(array(text, NULL), NULL)",
        "map(1, struct(binary(text)))",
        "sequence(1L, length(text) DIV 8)",
    ],
)
def test_size_estimate_includes_values_at_any_nesting_depth(spark, value):
    df = spark.range(4).selectExpr("if(id > 0, repeat('x', 10000), NULL) AS text")
    assert estimate_size_bytes(df.selectExpr(f"{value} AS value")) == pytest.approx(
        30_000, rel=0.02
    )
