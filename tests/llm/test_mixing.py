"""Test source target allocation (capped water-filling) and document sampling to meet those targets."""

import random

import pytest

from tests.comparison import assert_rows, collect_rows
from tests.llm.corpora import documents, make_edge_case_rows
from topuplens.llm import mixing, reports


def make_sizes_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, source string, size long")


def make_weights_df(spark, rows):
    return spark.createDataFrame(rows, "source string, weight int")


def test_assigns_weights_in_code_point_order_with_nulls_last(spark):
    names = ["", "B", "a", "src10", "src2", "é", "￿", "😀", None]
    weights = mixing.assign_round_robin_weights(
        make_sizes_df(spark, [(1, name, 1) for name in reversed(names * 2)]), (5, 2, 1)
    )
    assert_rows(weights, list(zip(names, [5.0, 2.0, 1.0] * 3)))


@pytest.mark.parametrize(
    "budget_share, targets",
    [
        # With a 1500-word budget, a is capped at 100. Of the remaining 1400, b's share of 700 is
        # capped at 500, and c and null split the last 900.
        (1.5, [100, 500, 450, 450, 0, 0]),
        (9, [100, 500, 600, 600, 0, 0]),
    ],
)
def test_redistributes_excess_budget_until_no_source_exceeds_cap(
    spark, budget_share, targets
):
    source_sizes = {
        "a": 50,
        "b": 250,
        "c": 300,
        None: 300,
        "empty": 0,
        "unweighted": 100,
    }
    sizes = make_sizes_df(
        spark, [(1, source, size) for source, size in source_sizes.items()]
    )
    weights = make_weights_df(
        spark, [("a", 5), ("b", 2), ("c", 1), (None, 1), ("empty", 7), ("absent", 3)]
    )
    plan = mixing.plan_mix(sizes, weights, budget_share, max_epochs=2)
    assert dict(collect_rows(plan, "source", "target")) == pytest.approx(
        dict(zip(source_sizes, targets))
    )


def test_sampled_size_is_within_half_a_document_of_source_target(spark):
    rng = random.Random(7)
    rows = [
        (n, "hot" if n % 3 else f"source {n % 50}", rng.randint(0, 100))
        for n in range(30_000)
    ]
    sizes = make_sizes_df(spark, rows)
    weights = mixing.assign_round_robin_weights(sizes, (5, 2, 1))

    def sample_mix(sizes, seed):
        return mixing.with_repeats(
            sizes, mixing.plan_mix(sizes, weights, budget_share=0.6, seed=seed)
        )

    mix_df = sample_mix(sizes, seed=1)
    totals = (
        mix_df.selectExpr("source", "target", "size * repeats AS taken")
        .groupBy("source", "target")
        .sum("taken")
    )
    assert all(
        abs(sampled_size - target) <= 50
        for _, target, sampled_size in collect_rows(totals)
    )
    repeats = dict(collect_rows(mix_df, "doc_id", "repeats"))
    assert set(repeats.values()) == {0, 1, 2}
    assert (
        dict(
            collect_rows(sample_mix(sizes.repartition(5), seed=1), "doc_id", "repeats")
        )
        == repeats
    )
    assert dict(collect_rows(sample_mix(sizes, seed=2), "doc_id", "repeats")) != repeats


def test_short_documents_fill_target_when_long_document_does_not_fit(spark):
    sizes = make_sizes_df(
        spark, [(n, str(n % 10), 5000 if n < 10 else 10) for n in range(500)]
    )
    plan = mixing.plan_mix(
        sizes, mixing.assign_round_robin_weights(sizes, [1]), budget_share=0.05
    )
    totals = (
        mixing.with_repeats(sizes, plan)
        .selectExpr("source", "size * repeats AS taken")
        .groupBy("source")
        .sum()
    )
    assert_rows(totals, [(str(source), 270) for source in range(10)])


@pytest.mark.parametrize(
    "rows", [make_edge_case_rows(), [(1, None)], []], ids=["odd", "no words", "empty"]
)
def test_apply_mix_repeats_rows_according_to_plan(spark, rows):
    docs = documents(spark, rows)
    sizes = mixing.document_sizes(docs)
    plan = reports.plan_production_mix(sizes)
    assert_rows(
        sizes.select("doc_id", "size"),
        [(n, len((text or "").encode().split())) for n, text in rows],
    )
    planned_rows = collect_rows(
        mixing.with_repeats(docs, plan), "doc_id", "text", "repeats"
    )
    assert len(planned_rows) == len(rows) and all(
        0 <= repeats <= 2 for *_, repeats in planned_rows
    )
    mix_df = mixing.apply_mix(docs, plan)
    assert mix_df.columns == docs.columns
    assert_rows(
        mix_df.select("doc_id", "text"),
        [row[:2] for row in planned_rows for _ in range(row[2])],
    )
