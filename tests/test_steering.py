"""Test that the offset table sets each run's starting offsets, covering edits, rewinds, handovers and idle partitions."""

from datetime import timedelta
from functools import partial
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    BASE_TIME,
    PROVINCE_LINES,
    append_log_file,
    frame,
    make_notification,
    make_record,
    records,
    write_tables,
)
from tests.comparison import assert_rows, collect_rows
from tests.fake_services import FakeConnection
from topuplens.operators import offsets
from topuplens.operators.offsets import POSITIONS_SCHEMA
from topuplens.sinks.offset_database import OffsetDatabase
from topuplens.sources.streams import BoundedLog, FileLogSource
from topuplens.sources.tables import SCHEMAS
from topuplens.streaming.live import LiveMonitor
from topuplens.streaming.monitor import Monitor, MonitorSettings
from topuplens.streaming.recovery import FaultInjectingMonitor
from topuplens.streaming.steering import (
    DEFAULT_REWIND_TIME,
    recharge_monitor_handover,
    recharge_monitor_reposition,
)

FEBRUARY = BASE_TIME - timedelta(days=3)


def make_settings(tmp_path, log, **options) -> MonitorSettings:
    data_dir = write_tables(tmp_path, recharge_log=log, province_lines=PROVINCE_LINES)
    return MonitorSettings.for_tables(data_dir, str(tmp_path / "output"), **options)


def get_total_amount(monitor: Monitor) -> float:
    counters_df = monitor.catch_up().filter(
        "counter_key LIKE 'A-%' AND counter_field = 'money'"
    )
    return sum(value for (value,) in collect_rows(counters_df, "counter_value"))


def test_reposition_skips_poison_record_in_fail_fast_mode(spark, tmp_path):
    settings = make_settings(
        tmp_path, records([make_notification(fee=1)]), fail_fast=True
    )
    assert get_total_amount(Monitor(spark, settings)) == 1
    append_log_file(
        str(tmp_path), records(["{", make_notification(fee=10)], first_offset=1)
    )
    with pytest.raises(StreamingQueryException, match="offset 1: bad_json"):
        Monitor(spark, settings).catch_up()

    Monitor(spark, settings).reposition(frame(spark, [("log", 0, 2)], POSITIONS_SCHEMA))
    assert get_total_amount(Monitor(spark, settings)) == 11


def test_rewind_replays_records_once_and_preserves_other_offsets(spark, tmp_path):
    log = [
        *records(make_notification(fee=fee) for fee in (1, 10, 100)),
        make_record(5, make_notification(fee=1000), partition=1),
    ]
    settings = make_settings(tmp_path, log)
    monitor = Monitor(spark, settings)
    monitor.take_over(
        frame(spark, [("log", 0, "billing", 7)], SCHEMAS["stored_offsets"])
    )
    assert get_total_amount(monitor) == 1111

    monitor.reposition(frame(spark, [("log", 0, 1)], POSITIONS_SCHEMA))
    offsets_df = monitor.offsets.read().select(
        "group_id", "partition_id", "until_offset"
    )
    assert_rows(
        offsets_df, [("kpi-monitor", 0, 1), ("kpi-monitor", 1, 6), ("billing", 0, 7)]
    )
    assert [get_total_amount(Monitor(spark, settings)) for _ in range(2)] == [
        1221,
        1221,
    ]


def test_reposition_raises_when_batch_is_partially_committed(spark, tmp_path):
    settings = make_settings(tmp_path, records([make_notification()]))
    FaultInjectingMonitor(spark, settings, whole_batches=0).run_until_stop()
    with pytest.raises(RuntimeError, match="lacks its offsets"):
        Monitor(spark, settings).reposition(
            frame(spark, [("log", 1, 0)], POSITIONS_SCHEMA)
        )


def test_next_run_starts_from_offset_edited_in_database(spark, tmp_path):
    settings = make_settings(tmp_path, records([make_notification(fee=1)] * 3))
    stored_offsets = {}
    make_monitor = partial(
        LiveMonitor,
        spark,
        settings,
        database=OffsetDatabase(partial(FakeConnection, stored_offsets), "offsets"),
    )
    assert get_total_amount(make_monitor()) == 3

    append_log_file(
        str(tmp_path),
        records(
            [make_notification(fee=10), make_notification(fee=100)], first_offset=3
        ),
    )
    for new_offset, expected_amount in ((4, 103), (2, 214), (5, 214)):
        stored_offsets["log", 0, "kpi-monitor"] = new_offset
        assert get_total_amount(make_monitor()) == expected_amount
        assert stored_offsets == {("log", 0, "kpi-monitor"): 5}


def test_reposition_job_counts_record_once_per_run_that_reads_it(spark, tmp_path):
    log = [
        *records(
            [
                make_notification(fee=1),
                make_notification(fee=1),
                make_notification(fee=10),
                None,
                make_notification(fee=100),
                "",
            ]
        ),
        make_record(6, make_notification(fee=1000), at=DEFAULT_REWIND_TIME),
        make_record(7, make_notification(fee=10_000), partition=1),
        make_record(
            0, make_notification(fee=100_000), at=DEFAULT_REWIND_TIME, partition=2
        ),
    ]
    stored_offsets = [
        *(("log", partition, "kpi-monitor", 2) for partition in (0, 1, 3)),
        ("log", 2, "billing", 0),
    ]
    counters_df = recharge_monitor_reposition(
        spark, write_tables(tmp_path, recharge_log=log, stored_offsets=stored_offsets)
    )
    amount_df = counters_df.filter("counter_key LIKE 'A-%' AND counter_field = 'money'")
    assert_rows(amount_df, [("A-20240301", "money", 1 + 1 + 100 + 2 * 1000 + 10_000)])


def test_reposition_job_looks_up_partitions_and_end_offsets_once(spark, tmp_path):
    stored_offsets = [("log", 0, "kpi-monitor", 1)]
    data_dir = write_tables(
        tmp_path,
        recharge_log=records([make_notification()] * 2, at=DEFAULT_REWIND_TIME),
        stored_offsets=stored_offsets,
    )
    with (
        patch.object(
            FileLogSource,
            "partitions",
            autospec=True,
            side_effect=FileLogSource.partitions,
        ) as partitions_spy,
        patch.object(
            offsets, "unassigned_partitions", wraps=offsets.unassigned_partitions
        ) as unassigned_spy,
        patch.object(BoundedLog, "of", wraps=BoundedLog.of) as bounded_log_spy,
    ):
        recharge_monitor_reposition(spark, data_dir)
    assert partitions_spy.call_count == 1
    assert [call.args[0].inputFiles() for call in unassigned_spy.call_args_list] == [
        []
    ] * 3
    assert [call.args[1].inputFiles() for call in bounded_log_spy.call_args_list] == [
        []
    ] * 2


def test_handover_consumes_previously_idle_partition(spark, tmp_path):
    log = [
        *records([make_notification(), "{}"], at=FEBRUARY),
        make_record(4, make_notification()),
        make_record(5, make_notification(), at=FEBRUARY),
        make_record(70, make_notification(), partition=1),
        make_record(3, make_notification(), at=FEBRUARY, partition=2),
    ]
    assert_rows(
        recharge_monitor_handover(spark, write_tables(tmp_path, recharge_log=log)),
        [
            ("log", 0, 2, 6, 2, 2, 1, 2),
            ("log", 1, 70, 71, 0, 1, 0, 1),
            ("log", 2, 4, 4, 1, 0, 1, 0),
        ],
    )


def test_handover_without_stored_offsets_reads_from_earliest(spark, tmp_path):
    data_dir = write_tables(tmp_path, recharge_log=records([make_notification()]))
    assert_rows(
        recharge_monitor_handover(spark, data_dir), [("log", 0, None, 1, 0, 1, 0, 1)]
    )
