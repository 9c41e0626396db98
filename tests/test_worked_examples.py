"""Boundary tests for reports, using small synthetic inputs and hand-computed expected results."""

from datetime import date, timedelta
from random import Random

import pytest

from tests.builders import (
    FAILURE_CODE,
    BASE_TIME,
    PROVINCE_LINES,
    compact,
    make_notification,
    make_record,
    records,
    write_tables,
)
from tests.comparison import assert_rows, assert_same_rows, run_duckdb
from topuplens.catalog import get_all_jobs
from topuplens.verification import load_duckdb_sql

MINUTE = timedelta(minutes=1)
DAY = timedelta(days=1)
TIMES = [BASE_TIME + n * MINUTE for n in range(60)]


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: get_all_jobs()[name](
        spark, write_tables(tmp_path, **tables)
    )


def test_consumer_lag_counts_records_and_distinguishes_all_five_states(run):
    log = [
        make_record(10, None, TIMES[1]),
        make_record(20, None, TIMES[2]),
        make_record(30, None, TIMES[0]),
    ]
    stored_offsets = [
        ("log", 0, str(offset), offset) for offset in (9, 10, 21, 31, 32)
    ] + [("log", 1, "elsewhere", 0)]
    lag_df = run("consumer_lag", recharge_log=log, stored_offsets=stored_offsets)
    assert_rows(
        lag_df.drop("group_id", "topic", "partition_id"),
        [
            (9, 31, 3, BASE_TIME, "expired"),
            (10, 31, 3, BASE_TIME, "behind"),
            (21, 31, 1, BASE_TIME, "behind"),
            (31, 31, 0, None, "caught_up"),
            (32, 31, 0, None, "ahead"),
            (None, 31, 3, BASE_TIME, "unassigned"),
        ],
    )


def test_lag_history_tracks_commits_and_rewinds_but_ignores_uncommitted_batches(run):
    log = [
        make_record(0, None),
        make_record(5, None, TIMES[3]),
        make_record(9, None, TIMES[1]),
        make_record(0, None, TIMES[2], 1),
    ]
    batches = [(1, 10, False), (2, 6, True), (3, 10, False), (4, 5, True)]
    ranges = [
        ("g", TIMES[minute], "log", 0, 0, until, committed)
        for minute, until, committed in batches * 2
    ]
    assert_rows(
        run(
            "consumer_lag_history",
            recharge_log=log,
            batch_ranges=[*ranges, ("idle", BASE_TIME, "gone", 0, 0, 1, True)],
        ),
        [
            ("g", TIMES[1], 2, 1, 2, TIMES[0], None),
            ("g", TIMES[2], 2, 2, 1, TIMES[1], 0),
            ("g", TIMES[3], 2, 2, 1, TIMES[1], 0),
            ("g", TIMES[4], 3, 2, 2, TIMES[1], 1),
            ("idle", BASE_TIME, 0, 0, 0, None, None),
        ],
    )


def test_lag_history_matches_duckdb_for_out_of_order_arrivals(run, tmp_path):
    rng = Random(1)
    offsets = rng.sample(range(-70_000, 200_000), 400)
    log = [
        make_record(offset, None, rng.choice(TIMES), rng.randrange(2))
        for offset in offsets
    ]
    ranges = [
        (
            group,
            time,
            "log",
            rng.randrange(3),
            0,
            rng.choice(offsets) + rng.randrange(2),
            rng.random() < 0.8,
        )
        for group in "ab"
        for time in TIMES
    ]
    history_df = run("consumer_lag_history", recharge_log=log, batch_ranges=ranges)
    assert_same_rows(
        history_df,
        run_duckdb(load_duckdb_sql("plans", "consumer_lag_history"), str(tmp_path)),
    )


def test_rewind_starts_at_min_offset_on_or_after_date(run):
    midnight = BASE_TIME + DAY / 2
    log = [
        make_record(1, None),
        make_record(4, None, midnight),
        make_record(8, None),
        make_record(3, None, partition=1),
    ]
    first_day = date(2024, 3, 1)
    second_day = date(2024, 3, 2)
    assert_rows(
        run("offsets_rewind_to_date", recharge_log=log).drop("topic"),
        [
            (first_day, 0, 1, 3),
            (second_day, 0, 4, 2),
            (first_day, 1, 3, 1),
            (second_day, 1, 4, 0),
        ],
    )


def test_offset_audit_detects_gaps_replays_and_rewinds(run):
    spans = [
        (0, 10, True),
        (10, 10, True),
        (12, 20, False),
        (12, 25, True),
        (5, 9, True),
    ]
    ranges = [("g", time, "log", 0, *span) for time, span in zip(TIMES, spans)] * 2
    assert_rows(
        run("offset_range_audit", batch_ranges=ranges).drop(
            "group_id", "topic", "partition_id"
        ),
        [
            (TIMES[2], 12, 10, "gap", 2),
            (TIMES[3], 12, 20, "replay", 8),
            (TIMES[4], 5, 25, "rewind", 20),
        ],
    )


def test_miscount_audit_weights_orders_by_read_count(run):
    log = records(
        [
            *(make_notification(fee=fee) for fee in (1, 10, 100)),
            make_notification(BASE_TIME + DAY),
        ]
    )
    ranges = [("g", TIMES[0], "log", 0, 0, 2, False)] * 2 + [
        ("g", TIMES[1], "log", 0, 1, 2, True)
    ]
    assert_rows(
        run("replay_miscount_audit", recharge_log=log, batch_ranges=ranges),
        [("g", "20240301", 3, 3, 1, 1, 111, 21), ("g", "20240302", 1, 0, 1, 0, 50, 0)],
    )


def test_batch_profile_counts_bytes_and_empty_ranges(run):
    log = [
        make_record(0, "é", TIMES[1]),
        make_record(1, None, TIMES[2]),
        make_record(2, "left out"),
    ]
    ranges = [("g", BASE_TIME, "log", partition, 0, 2, True) for partition in (0, 0, 1)]
    assert_rows(
        run(
            "batch_load_profile",
            recharge_log=log,
            batch_ranges=[*ranges, ("g", TIMES[1], "log", 0, 3, 9, False)],
        ),
        [
            ("g", BASE_TIME, 2, 1, 2, 2, 2, -60_000),
            ("g", TIMES[1], 1, 1, 0, 0, 0, None),
        ],
    )


def test_partial_write_is_repaired_only_by_later_complete_attempt(run):
    complete_attempt = [
        ("A-1", "total", 2.9),
        ("A-1", "t-12", 0),
        ("B-1", "North", 0),
        ("C-1", "succ", 0),
    ]
    attempts = [
        complete_attempt[:1] * 2,
        complete_attempt,
        [("a-1", "total", 1), complete_attempt[2]],
    ]
    deltas = [
        (1, 0, time, *write)
        for time, writes in zip(TIMES, attempts)
        for write in writes
    ]
    assert_rows(
        run("torn_batch_writes", counter_deltas=deltas),
        [
            (1, 0, TIMES[0], "hour,province,minute", 2, True),
            (1, 0, TIMES[2], "day,hour,minute", 0, False),
        ],
    )


def test_day_view_truncates_counts_and_requires_both_totals(run):
    fields = {
        "total": 3.9,
        "succ": 1,
        "money": 2.5,
        "t-01": 1.9,
        "t-02": 2.9,
        "s-01": 1,
    }
    counters = [("A-20240301", field, value, None) for field, value in fields.items()]
    counters += [
        (key, "North", 1, BASE_TIME)
        for key in ("B-20240301", "B-any text", "B-2024", "b-20240302")
    ]
    assert_rows(
        run("counter_store_day_view", counter_store=counters),
        [
            ("20240301", 3, 1, 2.5, None, 3, 1, 1, True),
            ("any text", None, None, None, None, 0, 0, 1, False),
        ],
    )


def test_percentiles_are_not_interpolated(run):
    log = records(
        [
            *(make_notification(millis=millis) for millis in range(-1, 19)),
            make_notification(code=None, millis=7),
        ]
    )
    assert_rows(
        run("processing_time_percentiles", recharge_log=log),
        [
            ("20240301", "100", 20, 1, -1, 8, 17, 18, 18),
            ("20240301", None, 1, 0, 7, 7, 7, 7, 7),
        ],
    )


def test_top_ten_breaks_ties_by_name_and_computes_share_of_overall_total(run):
    codes = ["200", "200", None, *"abcdefghi", "Z", "100", "100", "100"]
    log = records(
        [
            *(make_notification(code=code) for code in codes),
            make_notification(BASE_TIME + DAY, FAILURE_CODE),
        ]
    )
    top_provinces = [
        ("North", 3),
        ("South", 2),
        ("Z", 1),
        *((code, 1) for code in "abcdefg"),
    ]
    assert_rows(
        run("province_top_ten", recharge_log=log, province_lines=PROVINCE_LINES),
        [
            *(
                ("20240301", rank, name, n, n, 1.0, n / 16)
                for rank, (name, n) in enumerate(top_provinces, 1)
            ),
            ("20240302", 1, "North", 1, 0, 0.0, None),
        ],
    )


def test_slowest_orders_are_deduplicated_by_request_id(run):
    lines = [make_notification(serial=n, millis=5) for n in range(21)] + [
        make_notification(serial=20, millis=9)
    ] * 2
    slowest_df = run("slowest_orders", recharge_log=records(lines))
    expected = [(1, 21, 9), *((offset + 2, offset, 5) for offset in range(19))]
    assert_rows(slowest_df.select("place", "record_offset", "times"), expected)
    assert (
        slowest_df.filter("place = 1").first().request_id
        == f"{compact(BASE_TIME)}000020"
    )


def test_hourly_volume_is_anomalous_only_beyond_five_deviations(run):
    totals = [1, 1, 1, 1, 0, 6, 7]
    log = [
        make_record(10 * n + i, make_notification(), BASE_TIME + n * DAY)
        for n, total in enumerate(totals)
        for i in range(total)
    ]
    assert_rows(
        run(
            "hourly_volume_anomalies",
            recharge_log=[*log, make_record(99, None, BASE_TIME + 4 * DAY)],
        ),
        [
            ("100", BASE_TIME + n * DAY, total, 1, 0, total - 1, total == 7)
            for n, total in enumerate(totals)
        ],
    )


def test_channel_kpis_allow_null_channel_and_version(run):
    lines = [
        make_notification(result=result, channel="app", appVersion="2.1")
        for result in ("0000", FAILURE_CODE)
    ]
    assert_rows(
        run(
            "kpi_channel", recharge_log=records([*lines, make_notification(millis=-5)])
        ),
        [
            ("20240301", "app", "2.1", 2, 1, 50, 1000, 0.5),
            ("20240301", None, None, 1, 1, 50, -5, 1.0),
        ],
    )


def test_key_skew_reports_hot_key_per_partition(run):
    keys = [
        (0, "b"),
        (0, "b"),
        (0, "a"),
        (0, "a"),
        (0, "c"),
        (0, None),
        (1, None),
        (1, None),
    ]
    log = [
        make_record(n, None, partition=partition)._replace(msg_key=key)
        for n, (partition, key) in enumerate(keys)
    ]
    assert_rows(
        run("partition_key_skew", recharge_log=log),
        [("log", 0, 6, 3, "a", 2 / 6, 1.5), ("log", 1, 2, 0, None, 1.0, 0.5)],
    )
