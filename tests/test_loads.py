"""Tests for rerunning jobs into the same output as records are appended to and trimmed from the log."""

from datetime import timedelta

import pytest

from tests.builders import (
    BASE_TIME,
    PROVINCE_LINES,
    compact,
    make_log_df,
    make_notification,
    make_record,
    records,
    write_tables,
)
from tests.comparison import assert_rows, collect_rows
from topuplens.plans.backfill import (
    SHRUNK_DAYS_SCHEMA,
    kpi_backfill_all_grains,
    late_day_restatement,
)
from topuplens.plans.counter_store import counter_store_merge
from topuplens.plans.latency import approx_processing_time_quantiles
from topuplens.plans.redrive import QuarantineRedrive, quarantine_redrive
from topuplens.sinks.loads import LoadTracker
from topuplens.sinks.records import CounterTable
from topuplens.sinks.versioned import VersionedTable
from topuplens.sources.inputs import read_dictionary
from topuplens.streaming.monitor import recharge_monitor_stream

FEBRUARY = BASE_TIME - timedelta(days=2)
# Two orders from 28 February arrive on time. A third arrives late, in March, along with an order from that day.
FULL_LOG = [
    *records([make_notification(FEBRUARY)] * 2, at=FEBRUARY),
    *records([make_notification(FEBRUARY), make_notification()], first_offset=2),
]


@pytest.mark.parametrize(
    ("job", "row", "column"),
    [
        (late_day_restatement, "true", "total"),
        (counter_store_merge, "counter_field = 'total'", "counter_value"),
        (approx_processing_time_quantiles, "period = 'all'", "succ"),
    ],
)
def test_counts_each_record_once_across_identical_appended_trimmed_and_disjoint_logs(
    spark, tmp_path, job, row, column
):
    runs = [
        ([61, 62, 63], 3),
        ([61, 62, 63], 3),
        ([61, 62, 63, 64], 4),
        ([63, 64, 66], 5),
        ([5, 65, 2**40], 8),
    ]
    for run_index, (offsets, expected_total) in enumerate(runs):
        data_dir = write_tables(
            tmp_path / str(run_index),
            recharge_log=[make_record(n, make_notification()) for n in offsets],
        )
        assert collect_rows(
            job(spark, data_dir, str(tmp_path / "output")).filter(row), column
        ) == [(expected_total,)]


def test_next_run_fully_reprocesses_interrupted_load(spark, output):
    table = VersionedTable(spark, output, "record_offset bigint")
    for n_records, commit in (
        (2, table.append),
        (4, lambda *_: None),
        (3, table.append),
        (5, table.append),
    ):
        LoadTracker(spark, table).add(
            make_log_df(spark, records(["{}"] * n_records)), commit
        )
    assert_rows(table.read(), [(offset,) for offset in range(5)])


def test_rerun_preserves_originally_published_values(spark, tmp_path, output):
    for run_index, log in enumerate((FULL_LOG[:2], FULL_LOG[1:])):
        daily_df = late_day_restatement(
            spark, write_tables(tmp_path / str(run_index), recharge_log=log), output
        )
    assert_rows(
        daily_df,
        [
            ("20240228", 2, 2, 100, 3, 3, 150, "restated"),
            ("20240301", None, None, None, 1, 1, 50, "new"),
        ],
    )


def test_summaries_persist_after_log_is_trimmed(spark, tmp_path, output):
    for run_index, log in enumerate((FULL_LOG, FULL_LOG[2:])):
        quantiles_df = approx_processing_time_quantiles(
            spark, write_tables(tmp_path / str(run_index), recharge_log=log), output
        )
    assert_rows(
        quantiles_df.filter("period IN ('20240228', 'all')").select("period", "succ"),
        [("20240228", 3), ("all", 4)],
    )


def test_bounded_backfill_preserves_earlier_days_and_unbounded_reports_shrunk_days(
    spark, tmp_path, output
):
    kpi_backfill_all_grains(
        spark, write_tables(tmp_path / "whole", recharge_log=FULL_LOG), output
    )
    trimmed_dir = write_tables(tmp_path / "trimmed", recharge_log=FULL_LOG[2:])
    for first_day, expected_total, expected_shrunk_days in (
        ("20240301", 3, []),
        (None, 1, [("20240228", 3, 1)]),
    ):
        daily_df = kpi_backfill_all_grains(
            spark, trimmed_dir, output, first_day
        ).filter("grain = 'day'")
        assert_rows(
            daily_df.select("day", "total"),
            [("20240228", expected_total), ("20240301", 1)],
        )
        assert_rows(
            VersionedTable(spark, f"{output}/shrunk_days", SHRUNK_DAYS_SCHEMA).read(),
            expected_shrunk_days,
        )


def test_lenient_parsing_rolls_over_timestamp_fields_and_repairs_nothing_else(
    spark, tmp_path
):
    expected_latencies = {
        ("20240230120000000-1", "20240301120001000 UTC"): 1000,
        ("20231301000075500", "20240101000115500"): 0,
        ("20240300000000000", "20240229000000000"): 0,
        ("20240001990000000", "20231205030000001"): 1,
        ("00000101000000000", "00010101000000000"): 366 * 86_400_000,
        ("2024030112000000", compact(BASE_TIME)): None,
        (compact(BASE_TIME), "２" * 17): None,
        (compact(BASE_TIME), None): None,
    }
    lines = [
        make_notification(requestId=request_id, receiveNotifyTime=notify_time)
        for request_id, notify_time in expected_latencies
    ]
    log = records(
        [
            *lines,
            make_notification(fee="n/a", receiveNotifyTime=f"{compact(BASE_TIME)}Z"),
        ]
    )
    outcomes_df = quarantine_redrive(
        spark, write_tables(tmp_path, recharge_log=log, province_lines=PROVINCE_LINES)
    )
    expected = [
        (offset, millis is not None, millis)
        for offset, millis in enumerate([*expected_latencies.values(), None])
    ]
    assert_rows(outcomes_df.select("record_offset", "is_recovered", "times"), expected)
    expected_first_row = (
        "log",
        0,
        0,
        "bad_request_time",
        True,
        "20240230",
        "12",
        "00",
        "North",
        50,
        1000,
    )
    assert_rows(outcomes_df.filter("record_offset = 0"), [expected_first_row])


def test_redrive_adds_recovered_orders_to_monitor_counters_exactly_once(
    spark, tmp_path, output, monkeypatch
):
    recoverable_line = make_notification(receiveNotifyTime=f"{compact(BASE_TIME)}Z")
    log = records([make_notification(), "{", recoverable_line, recoverable_line])
    initial_dir, appended_dir = (
        write_tables(tmp_path / str(n), recharge_log=log[:n]) for n in (3, 4)
    )
    recharge_monitor_stream(spark, initial_dir, output)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(CounterTable, "append", lambda *_: 1 / 0)
        quarantine_redrive(spark, initial_dir, output)

    for data_dir, expected_total in (
        (initial_dir, 2),
        (appended_dir, 3),
        (appended_dir, 3),
    ):
        quarantine_redrive(spark, data_dir, output)
        redrive = QuarantineRedrive(spark, output, read_dictionary(spark, data_dir))
        assert collect_rows(
            redrive.counters.read().filter("counter_field = 'total'"), "counter_value"
        ) == [(expected_total,)]
    assert collect_rows(redrive.still_quarantined(), "payload") == [("{",)]
