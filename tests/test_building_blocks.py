"""Test operators that partition large groups against single-task reference implementations."""

from collections import Counter
from datetime import timedelta
from itertools import accumulate, groupby, pairwise, product
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.builders import BASE_TIME, frame, make_log_df, make_record
from tests.comparison import assert_rows, assert_same_rows, collect_rows
from topuplens.operators import grids, joins, series, streaks
from topuplens.operators.backlog import split_offset_ranges
from topuplens.operators.batches import flatten
from topuplens.operators.joins import (
    choose_join_hint,
    estimate_size_bytes,
    semi_join_if_small,
    join_offset_ranges,
)
from topuplens.operators.orders import filter_valid_request_times
from topuplens.operators.running import filter_with_previous_row, running_total
from topuplens.operators.spans import ActivitySessions
from topuplens.sources.inputs import read_dictionary, read_orders

STEP_SCHEMA = "name string, at bigint, amount bigint"
OFFSET_RANGE_SCHEMA = (
    "topic string, partition_id bigint, from_offset bigint, until_offset bigint"
)


@pytest.fixture
def steps() -> dict[str | None, list[tuple]]:
    """Return STEP_SCHEMA rows grouped by `name` and sorted by `at`."""
    rng = Random(3)
    return {
        name: [
            (name, position, rng.randrange(-1, 3))
            for position in sorted(rng.sample(range(-99, 99), size))
        ]
        for name, size in (("busy", 120), (None, 15), ("single", 1))
    }


def test_running_total(spark, steps):
    steps_df = frame(
        spark, [row for group in steps.values() for row in reversed(group)], STEP_SCHEMA
    )
    expected = [
        (*row, cumulative_sum, sum(amount for *_, amount in group))
        for group in steps.values()
        for row, cumulative_sum in zip(
            group, accumulate(amount for *_, amount in group), strict=True
        )
    ]
    totals_df = running_total(
        steps_df, ["name"], block=F.shiftright("at", 3), order=["at"], amount="amount"
    )
    assert_rows(totals_df, expected)


def test_filter_with_previous_row(spark, steps):
    steps_df = frame(
        spark, [row for group in steps.values() for row in reversed(group)], STEP_SCHEMA
    )
    filtered_df = filter_with_previous_row(
        steps_df,
        ["name"],
        block=F.shiftright("at", 3),
        order="at",
        breaks="amount > previous.amount",
    )
    pairs = [pair for group in steps.values() for pair in pairwise(group)]
    assert_rows(
        filtered_df.select("name", "at", "previous.at"),
        [
            (row[0], row[1], previous[1])
            for previous, row in pairs
            if row[2] > previous[2]
        ],
    )


@pytest.mark.parametrize("broadcast_limit", [0, 2**25])
def test_offset_range_join_handles_any_range_length(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    offsets = [-1, 0, 63, 64, 2**14, 2**22 - 1, 2**40, 2**63 - 2]
    positions = list(product(["log"], [0, 1], offsets))
    ranges = [
        ("log", 0, start, end) for start, end in product(offsets, [*offsets, 2**63 - 1])
    ]
    joined_df = join_offset_ranges(
        frame(
            spark, positions, "topic string, partition_id bigint, record_offset bigint"
        ),
        frame(spark, ranges, OFFSET_RANGE_SCHEMA),
    )
    expected = [
        ("log", 0, offset, start, end)
        for offset in offsets
        for *_, start, end in ranges
        if start <= offset < end
    ]
    assert_rows(joined_df, expected)


@pytest.mark.parametrize(
    ("limit", "hint", "rows_kept"), [(2000, "broadcast", 1), (1000, "merge", 2)]
)
def test_broadcasts_only_when_estimated_size_is_within_limit(
    spark, monkeypatch, limit, hint, rows_kept
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", limit)
    texts_df = frame(spark, [("x" * 1000,), (None,)], "text string")
    assert choose_join_hint(estimate_size_bytes(texts_df)) == hint
    assert (
        semi_join_if_small(
            frame(spark, [("y",), (None,)], "text string"), texts_df
        ).count()
        == rows_kept
    )


def test_flattening_overlapping_ranges_preserves_weight_per_offset(spark):
    rng = Random(4)
    boundary_offsets = range(2**20 - 40, 2**20 + 40)
    ranges = [("log", 0, *rng.choices(boundary_offsets, k=2)) for _ in range(20)]
    flattened_df = flatten(
        frame(spark, ranges, OFFSET_RANGE_SCHEMA).selectExpr(
            "*", "'g' AS group_id", "1 AS weight"
        )
    )
    weights_df = flattened_df.selectExpr(
        "explode(sequence(from_offset, until_offset - 1))", "weight"
    )
    assert_rows(
        weights_df,
        list(
            Counter(
                offset for *_, start, end in ranges for offset in range(start, end)
            ).items()
        ),
    )


@pytest.mark.parametrize("size", [1, 7, 64, 300, 1000])
def test_offset_ranges_are_split_by_record_count(spark, size):
    offsets = sorted(Random(5).sample(range(2**22 - 200, 2**22 + 200), 300))
    batches = [offsets[start : start + size] for start in range(0, len(offsets), size)]
    bounds = [offsets[0], *(batch[-1] + 1 for batch in batches)]
    assert_rows(
        split_offset_ranges(
            make_log_df(spark, [make_record(offset, None) for offset in offsets]), size
        ),
        [
            ("log", 0, n, bounds[n], bounds[n + 1], len(batch))
            for n, batch in enumerate(batches)
        ],
    )


def test_cross_join_is_complete_when_dimension_exceeds_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 48)
    dimension_df = frame(spark, [(hour // 2,) for hour in range(40)], "hour int")
    grid_df = grids.cross_join_dimension(
        frame(spark, [("a",), (None,)], "name string"), dimension_df
    )
    assert_rows(grid_df, list(product(["a", None], range(20))))


def test_late_event_merges_two_sessions(spark):
    sessionizer = ActivitySessions(
        "name", longest_pause_seconds=60, measures=["amount"]
    )

    def make_sessions(*seconds: float):
        events = [("a", BASE_TIME + timedelta(seconds=second), 1) for second in seconds]
        return sessionizer.of(
            frame(spark, events, "name string, at timestamp, amount bigint"), "at"
        )

    existing_df = make_sessions(0, 120, 180.001)
    assert_rows(existing_df.select("amount"), [(1,), (1,), (1,)])
    assert_rows(
        sessionizer.join_up(existing_df.union(make_sessions(60))).select("amount"),
        [(3,), (1,)],
    )


def test_chunking_skewed_timestamp_preserves_failure_streaks(spark):
    rng = Random(6)
    failure_flags = [rng.random() < 0.9 or 200 < offset < 400 for offset in range(600)]
    outcomes = [
        ("100", 0, BASE_TIME, "log", 0, offset, is_failure)
        for offset, is_failure in enumerate(failure_flags)
    ]
    chunks_df = streaks.split_into_chunks(
        frame(spark, outcomes, streaks.OUTCOME_SCHEMA), small_block=10
    )
    assert chunks_df.select("piece").distinct().count() > 1
    run_lengths = [
        len(list(run)) for is_failure, run in groupby(failure_flags) if is_failure
    ]
    assert_rows(
        streaks.merge_runs_into_streaks(
            streaks.find_failure_runs(chunks_df, 3), 3
        ).select("streak_no", "failures"),
        list(enumerate((length for length in run_lengths if length >= 3), 1)),
    )


@pytest.mark.parametrize("weight", [0.2, 0.9])
def test_exponential_smoothing_matches_recurrence_over_one_year(spark, weight):
    rates = Random(7).choices([0, 1], k=365 * 24)
    orders_df = frame(
        spark,
        [
            (None, BASE_TIME + timedelta(hours=hour), 1, rate, 0, 0)
            for hour, rate in enumerate(rates)
        ],
        "p_code string, request_ts timestamp, t_order int, s_order int, money double, times bigint",
    )
    smoothed = collect_rows(
        series.smoothed_rate(orders_df, weight).orderBy("hour_start"), "smoothed_rate"
    )
    expected = accumulate(rates, lambda acc, rate: weight * rate + (1 - weight) * acc)
    assert [rate for (rate,) in smoothed] == pytest.approx(list(expected), abs=1e-12)


def test_merged_partial_hour_vectors_match_full_aggregation(spark, odd_dir):
    orders_df = filter_valid_request_times(read_orders(spark, odd_dir))
    provinces_df = read_dictionary(spark, odd_dir)
    left_df, right_df = (
        series.build_hour_vectors(
            orders_df.filter(f"partition_id {operator} 0"), provinces_df
        )
        for operator in "=>"
    )
    merged_df = series.merge_hour_vectors(
        left_df.union(right_df), "province", "weekday"
    )
    assert_same_rows(merged_df, series.build_hour_vectors(orders_df, provinces_df))
