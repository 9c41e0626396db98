"""Tests for the physical plan properties that determine performance at scale."""

import re
from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame

from tests.builders import (
    FAILURE_CODE,
    BASE_TIME,
    append_log_file,
    frame,
    make_notification,
    records,
    make_request_line,
    write_tables,
)
from tests.comparison import assert_rows
from topuplens.catalog import get_all_jobs
from topuplens.operators.digest import aggregate_summary_groups, prepare_summary_input
from topuplens.operators.offsets import POSITIONS_SCHEMA, filter_unread_records
from topuplens.operators.orders import classify_records, fail_on_bad_records
from topuplens.plans.backfill import KpiTable, kpi_backfill_all_grains
from topuplens.plans.consumers import offset_holes
from topuplens.plans.kpis import kpi_day
from topuplens.sinks.by_day import DayRange
from topuplens.sources.inputs import read_log_for_parsing
from topuplens.sources.tables import read_log
from topuplens.streaming.failures import stream_failure_streaks
from topuplens.streaming.requests import stream_request_notify_match
from topuplens.workspace import get_shared_folder

# The JVM interprets larger methods instead of JIT-compiling them, which triples parsing time.
JIT_METHOD_SIZE_LIMIT = 8000


@pytest.fixture
def session(spark):
    """Return a session that reads the sample as many splits, like a real log, with AQE off so plans are final."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 1000)
    session.conf.set("spark.sql.adaptive.enabled", False)
    return session


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df: DataFrame, mode: str = "formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def test_kpi_reads_one_column_and_shuffles_only_partial_aggregates(
    session, sample_dir, plan_of
):
    plan = plan_of(kpi_day(session, sample_dir))
    assert re.findall("ReadSchema: (.*)", plan) == ["struct<payload:string>"]
    operators = re.findall(r"\(\d+\) (Exchange|HashAggregate)", plan)
    assert operators == ["HashAggregate", "Exchange", "HashAggregate"]


def test_offset_jobs_prune_payload_column(session, sample_dir, plan_of):
    assert "payload" not in plan_of(offset_holes(session, sample_dir))


@pytest.mark.parametrize(
    "name",
    [
        "daily_overview",
        "failure_code_breakdown",
        "intraday_running_totals",
        "kpi_calendar_rollup",
        "kpi_channel",
        "minute_moving_totals",
        "province_top_ten",
        "province_week_over_week",
        "slowest_orders",
    ],
)
def test_report_parses_json_once_and_stays_within_jit_limit(
    session, sample_dir, plan_of, name
):
    report_df = get_all_jobs()[name](session, sample_dir)
    plan = plan_of(report_df)
    assert plan.count("from_json") == 1
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)
    assert get_max_method_size(plan_of(report_df, "codegen")) < JIT_METHOD_SIZE_LIMIT


def test_monitor_parses_json_once_and_stays_within_jit_limit(
    session, sample_dir, plan_of
):
    summary_df = aggregate_summary_groups(
        prepare_summary_input(
            fail_on_bad_records(classify_records(read_log(session, sample_dir)))
        )
    )
    assert plan_of(summary_df).count("from_json") == 1
    assert get_max_method_size(plan_of(summary_df, "codegen")) < JIT_METHOD_SIZE_LIMIT


def test_resume_offset_filter_is_pushed_down_to_scan(session, sample_dir, plan_of):
    positions_df = frame(
        session,
        [("log", partition, 1000 + partition) for partition in range(99)],
        POSITIONS_SCHEMA,
    )
    plan = plan_of(filter_unread_records(read_log(session, sample_dir), positions_df))
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(record_offset,1000\)", plan)


def test_arrival_time_filters_are_pushed_down_to_scan(session, sample_dir, plan_of):
    plan = plan_of(
        read_log_for_parsing(
            session, sample_dir, BASE_TIME, BASE_TIME + timedelta(days=1)
        )
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(appended_at.*LessThan\(appended_at", plan
    )


def corrupt_files(folder: str, pattern: str) -> None:
    """Overwrite matching files with zeros so that any query that reads them fails."""
    files = list(Path(folder).rglob(pattern))
    assert files
    for file in files:
        file.write_bytes(bytes(file.stat().st_size))


@pytest.mark.parametrize(
    ("job", "table", "folder"), [(kpi_backfill_all_grains, KpiTable, "/kpis")]
)
def test_reading_one_day_prunes_other_partitions_after_two_commits(
    spark, tmp_path, output, job, table, folder
):
    data_dir = write_tables(
        tmp_path,
        recharge_log=records(
            [make_notification(), make_notification(BASE_TIME + timedelta(days=1))]
        ),
    )
    for _ in range(2):
        job(spark, data_dir, output, first_day="20240301")
    corrupt_files(output, "day_folder=20240301/*.parquet")
    assert_rows(
        table(spark, output + folder)
        .read_days(DayRange("20240302"))
        .select("day")
        .distinct(),
        [("20240302",)],
    )


@pytest.mark.parametrize("job", [stream_failure_streaks, stream_request_notify_match])
def test_batch_reads_history_partitions_only_for_affected_dates(
    spark, tmp_path, output, job
):
    lines = [
        make_request_line(),
        *[make_notification(result=FAILURE_CODE)] * 3,
        make_notification(),
    ]
    data_dir = write_tables(tmp_path, recharge_log=records(lines))
    job(spark, data_dir, output)
    corrupt_files(output, "epoch_day=*/*.parquet")
    append_log_file(
        data_dir, records(lines, first_offset=5, at=BASE_TIME + timedelta(days=1))
    )
    assert job(spark, data_dir, output).count() == 2


def get_max_method_size(generated_code: str) -> int:
    return max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code)))


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
