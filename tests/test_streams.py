"""Tests that streaming results are independent of record order, batching, restarts and replays."""

import os
from datetime import datetime, timedelta
from functools import partial
from pathlib import Path

import pyarrow as pa
import pytest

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
from tests.comparison import assert_rows, assert_same_rows
from tests.concurrency import submit_test_cases
from tests.odd_tables import make_edge_case_tables
from topuplens.catalog import get_all_jobs
from topuplens.plans.backfill import kpi_backfill_all_grains
from topuplens.sinks import versioned
from topuplens.sources.streams import get_retained_log_source
from topuplens.sources.tables import read_log
from topuplens.streaming.closed_hours import FinalizedHourKpis
from topuplens.streaming.deduplication import stream_kpi_deduplicated
from topuplens.streaming.failures import (
    stream_failure_streaks,
    stream_sliding_failure_alerts,
)
from topuplens.streaming.intake import OffsetLedger, stream_raw_archive
from topuplens.streaming.lookback import TimeRanges
from topuplens.streaming.requests import RequestMatches

STREAMS = {
    name: job for name, job in get_all_jobs().items() if name.startswith("stream_")
}


def minutes_after_base(minutes: float) -> datetime:
    return BASE_TIME + timedelta(minutes=minutes)


def force_batch_replay(output: Path, batch: int) -> None:
    """Simulate a crash after the batch is written but before it is committed to the checkpoint."""
    for file_name in (str(batch), f".{batch}.crc"):
        (output / "checkpoint" / "commits" / file_name).unlink()


@pytest.fixture(scope="module")
def interrupted_runs(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("streams")
    tables = make_edge_case_tables(seed=2)
    log = tables.pop("recharge_log")

    def run_with_restarts(name: str) -> tuple[str, pa.Table]:
        data_dir = write_tables(root / name, recharge_log=log[:300], **tables)
        output = root / name / "output"
        catch_up = partial(STREAMS[name], spark.newSession(), data_dir, str(output))
        catch_up()
        append_log_file(data_dir, log[300:600])
        catch_up()
        force_batch_replay(output, batch=1)
        append_log_file(data_dir, log[600:])
        return data_dir, catch_up().toArrow()

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(versioned, "MERGE_FACTOR", 2)
        yield from submit_test_cases(request, run_with_restarts)


def test_archive_matches_source_log_and_supports_backfill(spark, tmp_path, output):
    log = make_edge_case_tables()["recharge_log"]
    data_dir = write_tables(tmp_path)
    for chunk in (log[:300], [], log[300:]):
        append_log_file(data_dir, chunk)
        stream_raw_archive(spark, data_dir, output)
    assert_same_rows(
        read_log(spark, output).drop("arrival_date"), read_log(spark, data_dir)
    )
    assert_same_rows(
        kpi_backfill_all_grains(spark, output), kpi_backfill_all_grains(spark, data_dir)
    )


def test_ledger_skips_empty_batch_but_commits_batch_without_orders(
    spark, tmp_path, output
):
    data_dir = write_tables(tmp_path)
    ledger = OffsetLedger(
        spark, get_retained_log_source(data_dir), output, group_id="audit"
    )
    ledger.catch_up()
    assert ledger.table.version == 0
    append_log_file(
        data_dir, [make_record(5, None), make_record(9, make_request_line())]
    )
    assert_rows(ledger.catch_up(), [("log", 0, "audit", 5, 10, 2)])


def test_reads_file_with_old_modification_time(spark, tmp_path, output):
    data_dir = write_tables(tmp_path, recharge_log=[make_record(0, None)])
    ledger = OffsetLedger(spark, get_retained_log_source(data_dir), output)
    ledger.catch_up()
    append_log_file(data_dir, [make_record(1, None)])
    os.utime(max(tmp_path.glob("recharge_log.parquet/*")), (0, 0))
    assert_rows(ledger.catch_up().select("records"), [(2,)])


def test_state_partitions_match_default_parallelism_without_changing_session_conf(
    spark, empty_dir, output
):
    session = spark.newSession()
    session.conf.unset("spark.sql.shuffle.partitions")
    original_conf = session.conf.getAll
    stream_kpi_deduplicated(session, empty_dir, output)
    assert (
        len(list(Path(output).glob("checkpoint/state/0/[0-9]*")))
        == spark.sparkContext.defaultParallelism
    )
    assert session.conf.getAll == original_conf


def test_lagging_partition_does_not_widen_lookback(spark):
    batch_df = frame(spark, [(-7,), (1000,), (1004,)], "tick bigint")
    lookback_df = (
        spark.range(-20, 2000)
        .toDF("tick")
        .filter(TimeRanges.covering(batch_df, "tick", True).within(1))
    )
    assert_rows(lookback_df, [(tick,) for tick in (-8, -7, -6, *range(999, 1006))])


def test_late_orders_are_routed_to_side_table(spark, tmp_path, output):
    log = [
        make_record(0, make_notification(BASE_TIME.replace(year=2037))),
        make_record(
            1,
            make_notification(fee=10),
            minutes_after_base(70) - timedelta(milliseconds=1),
        ),
        make_record(2, make_notification(fee=20), minutes_after_base(70)),
    ]
    job = FinalizedHourKpis(
        spark, get_retained_log_source(write_tables(tmp_path, recharge_log=log)), output
    )
    assert_rows(
        job.catch_up().filter("year(hour_start) = 2024"), [(BASE_TIME, 1, 1, 10, 1, 20)]
    )
    assert_rows(job.late_orders.read().select("record_offset", "money"), [(2, 20)])


def test_later_successes_retract_alert(spark, tmp_path, output):
    data_dir = write_tables(
        tmp_path, recharge_log=records([make_notification(result=FAILURE_CODE)] * 2)
    )
    alerts_df = stream_sliding_failure_alerts(spark, data_dir, output)
    assert_rows(
        alerts_df,
        [("100", minutes_after_base(-minutes), 2, 2, 1) for minutes in (0, 15, 30, 45)],
    )
    append_log_file(
        data_dir,
        records([make_notification(minutes_after_base(20))] * 2, first_offset=2),
    )
    alerts_df = stream_sliding_failure_alerts(spark, data_dir, output)
    assert_rows(alerts_df, [("100", minutes_after_base(-45), 2, 2, 1)])


def test_success_from_lagging_partition_splits_reported_streak(spark, tmp_path, output):
    failures = [
        make_record(
            offset,
            make_notification(result=FAILURE_CODE),
            minutes_after_base(4 * offset),
        )
        for offset in range(7)
    ]
    data_dir = write_tables(tmp_path, recharge_log=failures)
    assert_rows(
        stream_failure_streaks(spark, data_dir, output),
        [("100", 1, 7, BASE_TIME, minutes_after_base(24), None)],
    )
    append_log_file(
        data_dir,
        [make_record(0, make_notification(), minutes_after_base(9), partition=1)],
    )
    assert_rows(
        stream_failure_streaks(spark, data_dir, output),
        [
            ("100", 1, 3, BASE_TIME, minutes_after_base(8), minutes_after_base(9)),
            ("100", 2, 4, minutes_after_base(12), minutes_after_base(24), None),
        ],
    )


def test_response_in_later_batch_removes_request_from_unanswered_table(
    spark, tmp_path, output
):
    data_dir = write_tables(
        tmp_path,
        recharge_log=records(
            [make_request_line(serial=1), make_request_line(serial=2)]
        ),
    )
    job = RequestMatches(spark, get_retained_log_source(data_dir), output)
    job.catch_up()
    assert_rows(job.unanswered().select("record_offset"), [(0,), (1,)])
    responses = [
        make_record(2, make_notification(serial=1), minutes_after_base(10)),
        make_record(3, make_notification(serial=2), minutes_after_base(11)),
    ]
    append_log_file(data_dir, responses)
    assert_rows(
        job.catch_up().select("status", "wait_ms"),
        [("succeeded", 600_000), ("unanswered", None)],
    )
    assert_rows(job.unanswered().select("record_offset"), [(1,)])
