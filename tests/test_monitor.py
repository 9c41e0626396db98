"""Tests for the monitor's counters, offsets, quarantine, key expiry, shutdown and restart."""

import threading
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.builders import (
    FAILURE_CODE,
    BASE_TIME,
    append_log_file,
    frame,
    make_notification,
    make_record,
    records,
    make_request_line,
    write_tables,
)
from tests.comparison import assert_rows, collect_rows
from topuplens.operators.offsets import OFFSET_KEY
from topuplens.sinks.versioned import VersionedTable
from topuplens.sources.streams import FileLogSource
from topuplens.sources.tables import SCHEMAS, table_path
from topuplens.streaming.monitor import (
    Monitor,
    MonitorSettings,
    recharge_monitor_resume,
    stream_dictionary_refresh,
)
from topuplens.streaming.recovery import FaultInjectingMonitor

TOTAL = ("A-20240301", "total")
MINUTE_SUCCESSES = ("C-202403011200", "succ")


@pytest.fixture
def data_dir(tmp_path: Path) -> str:
    return write_tables(tmp_path)


@pytest.fixture
def settings(tmp_path: Path, data_dir: str, output: str) -> MonitorSettings:
    """Return settings for a monitor that processes one input file per micro-batch."""
    dictionary_path = tmp_path / "provinces.tsv"
    dictionary_path.write_text("100\tNorth\n101\tNorth\n")
    source = FileLogSource(table_path(data_dir, "recharge_log"), files_per_batch=1)
    return MonitorSettings(source, str(dictionary_path), output)


def values(counters_df: DataFrame) -> dict[tuple[str, str], float]:
    return {(key, field): value for key, field, value in collect_rows(counters_df)}


def offsets(monitor: Monitor) -> DataFrame:
    return monitor.offsets.read().select(*OFFSET_KEY, "until_offset")


def test_counters_accumulate_across_batches_at_all_four_grains(
    spark, data_dir, settings
):
    failure = make_notification(
        BASE_TIME + timedelta(minutes=61), FAILURE_CODE, code="777"
    )
    append_log_file(
        data_dir,
        records([make_notification(fee=10.5), failure, "{}", make_request_line()]),
    )
    late_lines = [
        make_notification(code="101", millis=-300),
        make_notification(code=None),
    ]
    append_log_file(
        data_dir,
        records(
            late_lines, first_offset=7, partition=1, at=BASE_TIME + timedelta(days=400)
        ),
    )
    monitor = Monitor(spark, settings)
    assert values(monitor.catch_up()) == {
        ("A-20240301", "total"): 4,
        ("A-20240301", "succ"): 3,
        ("A-20240301", "money"): 110.5,
        ("A-20240301", "ttime"): 1700,
        ("A-20240301", "t-12"): 3,
        ("A-20240301", "s-12"): 3,
        ("A-20240301", "t-13"): 1,
        ("A-20240301", "s-13"): 0,
        ("B-20240301", "North"): 2,
        ("B-20240301", "777"): 0,
        ("C-202403011200", "succ"): 3,
        ("C-202403011200", "money"): 110.5,
        ("C-202403011301", "succ"): 0,
        ("C-202403011301", "money"): 0,
    }
    assert_rows(
        offsets(monitor), [("log", 0, "kpi-monitor", 4), ("log", 1, "kpi-monitor", 9)]
    )
    assert_rows(
        monitor.quarantine.read(), [("log", 0, 2, BASE_TIME, "{}", "no_service")]
    )


def test_batch_without_orders_commits_only_offsets_and_empty_batch_commits_nothing(
    spark, data_dir, settings
):
    append_log_file(data_dir, records([make_request_line()]))
    append_log_file(data_dir, [])
    monitor = Monitor(spark, settings)
    monitor.catch_up()
    assert (
        monitor.counters.version,
        monitor.quarantine.version,
        monitor.offsets.version,
    ) == (0, 0, 1)


def test_minute_key_expires_one_day_after_last_write(spark, data_dir, settings):
    monitor = Monitor(spark, settings)

    def get_counters_after(hours: float, write: bool) -> dict:
        monitor.now = lambda: F.lit(BASE_TIME + timedelta(hours=hours))
        if write:
            append_log_file(data_dir, [make_record(int(hours), make_notification())])
        return values(monitor.catch_up() if write else monitor.result())

    assert get_counters_after(0, write=True)[MINUTE_SUCCESSES] == 1
    assert get_counters_after(24, write=True)[MINUTE_SUCCESSES] == 2
    assert get_counters_after(48, write=False)[MINUTE_SUCCESSES] == 2
    assert MINUTE_SUCCESSES not in get_counters_after(48.001, write=False)
    counters_after_expiry = get_counters_after(49, write=True)
    assert (counters_after_expiry[MINUTE_SUCCESSES], counters_after_expiry[TOTAL]) == (
        1,
        3,
    )


def test_crashes_before_offset_commit_cause_no_data_loss_or_duplicates(
    spark, data_dir, settings
):
    for first_offset in (0, 2):
        append_log_file(data_dir, records([make_notification(), "{}"], first_offset))
    for completed_batches, expected_total, expected_offsets in (
        (0, 1, []),
        (0, 1, []),
        (1, 2, [(2,)]),
    ):
        monitor = FaultInjectingMonitor(spark, settings, completed_batches)
        monitor.run_until_stop()
        assert values(monitor.result())[TOTAL] == expected_total
        assert collect_rows(offsets(monitor), "until_offset") == expected_offsets

    monitor = Monitor(spark, settings)
    assert values(monitor.catch_up())[TOTAL] == 2
    assert collect_rows(monitor.offsets.read(), "until_offset", "records") == [(4, 4)]
    assert monitor.quarantine.read().count() == 2


def test_fail_fast_commits_nothing_from_failed_batch(spark, data_dir, settings):
    append_log_file(data_dir, records([make_notification()]))
    append_log_file(
        data_dir,
        records([make_notification(), make_notification(fee=None)], first_offset=1),
    )
    monitor = Monitor(spark, replace(settings, fail_fast=True))
    with pytest.raises(
        StreamingQueryException, match="topic log, partition 0, offset 2: no_fee"
    ):
        monitor.catch_up()
    assert values(monitor.result())[TOTAL] == 1
    assert_rows(offsets(monitor), [("log", 0, "kpi-monitor", 1)])

    permissive_monitor = Monitor(spark, settings)
    assert values(permissive_monitor.catch_up())[TOTAL] == 2
    assert collect_rows(permissive_monitor.quarantine.read(), "record_offset") == [(2,)]


def test_resume_advances_only_own_consumer_group_offsets(spark, tmp_path, output):
    log = [
        *records([make_notification()] * 3),
        make_record(0, make_notification(), partition=1),
        make_record(0, make_notification(), partition=2),
        make_record(4, make_notification(), topic="new"),
    ]
    unchanged_offsets = [
        ("log", 2, "kpi-monitor", 99),
        ("log", 0, "billing", 0),
        ("gone", 0, "kpi-monitor", 8),
    ]
    stored_offsets = [("log", 0, "kpi-monitor", 1), *unchanged_offsets]
    data_dir = write_tables(
        tmp_path / "first", recharge_log=log, stored_offsets=stored_offsets
    )
    assert values(recharge_monitor_resume(spark, data_dir, output))[TOTAL] == 3

    updated_offsets_df = offsets(
        Monitor(spark, MonitorSettings.for_tables(data_dir, output))
    )
    assert_rows(
        updated_offsets_df,
        [
            ("log", 0, "kpi-monitor", 3),
            ("new", 0, "kpi-monitor", 5),
            *unchanged_offsets,
        ],
    )
    unread_partitions = VersionedTable(
        spark, f"{output}/unread_partitions", "topic string, partition_id bigint"
    )
    assert_rows(unread_partitions.read(), [("log", 1)])

    data_dir = write_tables(
        tmp_path / "second",
        recharge_log=log,
        stored_offsets=collect_rows(updated_offsets_df),
    )
    assert_rows(recharge_monitor_resume(spark, data_dir), [])


def test_partitions_without_a_stored_offset_can_be_adopted(spark, data_dir, settings):
    append_log_file(
        data_dir,
        [
            *records([make_notification()] * 2),
            make_record(0, make_notification(), partition=1),
        ],
    )
    monitor = Monitor(spark, replace(settings, adopt_partitions=True))
    monitor.take_over(
        frame(spark, [("log", 0, "kpi-monitor", 1)], SCHEMAS["stored_offsets"])
    )
    assert values(monitor.catch_up())[TOTAL] == 2
    assert_rows(
        offsets(monitor), [("log", 0, "kpi-monitor", 2), ("log", 1, "kpi-monitor", 1)]
    )


@pytest.mark.parametrize(
    ("refresh", "expected"),
    [(False, [("North", 2)]), (True, [("North", 1), ("Nord", 1)])],
)
def test_dictionary_updates_apply_only_when_refresh_is_enabled(
    spark, data_dir, settings, refresh, expected
):
    monitor = Monitor(spark, replace(settings, refresh_dictionary=refresh))
    query = monitor.start(batch_seconds=0.1)
    try:
        for offset in (0, 1):
            append_log_file(data_dir, [make_record(offset, make_notification())])
            query.processAllAvailable()
            Path(settings.dictionary).write_text("100\tNord\n")
    finally:
        query.stop()
    assert_rows(
        monitor.result().filter("counter_key LIKE 'B-%'").drop("counter_key"), expected
    )


def test_refresh_job_reloads_dictionary_between_batches_of_one_run(
    spark, data_dir, settings, monkeypatch
):
    original_store_offsets = Monitor.store_offsets

    def store_offsets_and_update_dictionary(*args) -> None:
        original_store_offsets(*args)
        Path(settings.dictionary).write_text("100\tNord\n")

    monkeypatch.setattr(Monitor, "store_offsets", store_offsets_and_update_dictionary)
    monkeypatch.setattr("topuplens.sources.streams.FILE_BYTES_PER_CORE_AND_BATCH", 1)
    for offset in (0, 1):
        append_log_file(data_dir, [make_record(offset, make_notification())])
    counters_df = stream_dictionary_refresh(
        spark, data_dir, dictionary=settings.dictionary
    )
    assert_rows(counters_df, [("B-20240301", "North", 1), ("B-20240301", "Nord", 1)])


def test_graceful_shutdown_completes_only_the_in_flight_batch(
    spark, data_dir, settings
):
    write_started = threading.Event()

    class SlowMonitor(Monitor):
        def store_counters(self, increments, batch):
            threading.Timer(0.7, write_started.set).start()
            spark.range(1).selectExpr(
                "reflect('java.lang.Thread', 'sleep', 1500L)"
            ).collect()
            super().store_counters(increments, batch)

    for offset in (0, 1):
        append_log_file(data_dir, [make_record(offset, make_notification())])
    monitor = SlowMonitor(spark, settings)
    query = monitor.start(batch_seconds=0.1)
    assert write_started.wait(60)
    query.stop()
    assert query.exception() is None
    assert values(monitor.result())[TOTAL] == 1
    assert_rows(offsets(monitor), [("log", 0, "kpi-monitor", 1)])
    assert values(Monitor(spark, settings).catch_up())[TOTAL] == 2
