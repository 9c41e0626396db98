"""Tests for the output tables of batch jobs and their behavior on reruns."""

from datetime import timedelta
from pathlib import Path

import pytest

from tests.builders import (
    BASE_TIME,
    PROVINCE_LINES,
    make_notification,
    records,
    write_tables,
)
from tests.comparison import assert_rows, assert_same_rows
from topuplens.catalog import get_all_jobs
from topuplens.operators.offsets import OFFSET_KEY, apply_commits
from topuplens.plans.backfill import KpiTable, kpi_backfill_all_grains
from topuplens.plans.consumers import batch_counter_increments, offset_commit_upsert
from topuplens.plans.counter_store import (
    counter_delta_compaction,
    counter_store_merge,
    counter_store_recovery,
)
from topuplens.plans.dashboards import daily_overview
from topuplens.plans.kpis import kpi_day
from topuplens.sinks.records import QuarantineTable
from topuplens.sinks.versioned import VersionedTable
from topuplens.sources.tables import SCHEMAS, read_table

NEXT_DAY = BASE_TIME + timedelta(days=1)


@pytest.mark.parametrize(
    "name",
    [
        "approx_processing_time_quantiles",
        "counter_delta_compaction",
        "counter_store_merge",
        "kpi_backfill_all_grains",
        "late_day_restatement",
    ],
)
def test_rerun_is_idempotent(spark, odd_dir, output, name):
    job = get_all_jobs()[name]
    first_result = job(spark, odd_dir, output).toArrow()
    assert_same_rows(job(spark, odd_dir, output), first_result)


def test_backfill_overwrites_only_days_in_input(spark, tmp_path, output):
    first_log = records([make_notification(), make_notification(NEXT_DAY), "{}"])
    second_log = records(
        [make_notification(NEXT_DAY, code="200", fee=7)], first_offset=10
    )
    for run_index, log in enumerate((first_log, second_log)):
        kpi_backfill_all_grains(
            spark, write_tables(tmp_path / str(run_index), recharge_log=log), output
        )

    province_df = KpiTable(spark, f"{output}/kpis").read().filter("grain = 'province'")
    money_df = province_df.select("day", "p_code", "total_money")
    assert_rows(money_df, [("20240301", "100", 50), ("20240302", "200", 7)])
    assert len(list(Path(output).glob("kpis/*/grain=minute/day_folder=20240301"))) == 1
    quarantine_df = QuarantineTable(spark, f"{output}/quarantine").read()
    assert_rows(quarantine_df.select("record_offset", "reason"), [(2, "no_service")])


def test_incremental_load_merges_into_stored_counters(spark, tmp_path, output):
    initial_counters = [("A-20240301", "total", 5, None)]
    for run_index, written_at in enumerate(
        (BASE_TIME, NEXT_DAY + timedelta(milliseconds=1))
    ):
        log = records([make_notification()], first_offset=run_index, at=written_at)
        data_dir = write_tables(
            tmp_path / str(run_index), recharge_log=log, counter_store=initial_counters
        )
        merged_df = counter_store_merge(spark, data_dir, output)
    assert_rows(
        merged_df.filter(
            "counter_field = 'total' OR counter_key LIKE 'C-%' AND counter_field = 'succ'"
        ),
        [
            ("A-20240301", "total", 7, None, "added"),
            ("C-202403011200", "succ", 1, written_at + timedelta(days=1), "inserted"),
        ],
    )


def test_reprocessed_batch_overwrites_its_increments(spark, tmp_path, output):
    log = records([make_notification(), make_notification(code="200")])
    first = [
        ("kpi-monitor", BASE_TIME, "log", 0, 0, 2, True),
        ("kpi-monitor", NEXT_DAY, "log", 0, 0, 2, False),
    ]
    second = [("kpi-monitor", NEXT_DAY, "log", 0, 1, 2, True)]
    for run_index, ranges in enumerate((first, second)):
        tables = {
            "recharge_log": log,
            "batch_ranges": ranges,
            "province_lines": PROVINCE_LINES,
        }
        increments_df = batch_counter_increments(
            spark, write_tables(tmp_path / str(run_index), **tables), output
        )
    province_df = increments_df.filter("counter_key LIKE 'B-%'").select(
        "batch_time", "counter_field"
    )
    assert_rows(
        province_df, [(BASE_TIME, "North"), (BASE_TIME, "South"), (NEXT_DAY, "South")]
    )


def test_compaction_records_applied_attempts(spark, tmp_path, output):
    attempts = [(1, 0, BASE_TIME, 1), (1, 0, NEXT_DAY, 2), (2, 0, BASE_TIME, 4)]
    deltas = [(*attempt, "A-1", "total", amount) for *attempt, amount in attempts]
    compacted_df = counter_delta_compaction(
        spark, write_tables(tmp_path, counter_deltas=deltas), output
    )
    assert_rows(compacted_df, [("A-1", "total", 6, 2, NEXT_DAY)])
    schema = "run_id bigint, batch_id bigint, written_at timestamp"
    compacted_batches = VersionedTable(spark, f"{output}/folded_batches", schema)
    assert_rows(compacted_batches.read(), [(1, 0, NEXT_DAY), (2, 0, BASE_TIME)])


def test_recovery_restores_only_unexpired_counters(spark, odd_dir, output):
    all_counters_df = counter_store_recovery(spark, odd_dir, output)
    restored_df = VersionedTable(spark, output, SCHEMAS["counter_store"]).read()
    assert not all_counters_df.filter("NOT is_live").isEmpty()
    assert_same_rows(restored_df, all_counters_df.filter("is_live").drop("is_live"))


def test_offset_upsert_is_idempotent(spark, odd_dir):
    applied_df = offset_commit_upsert(spark, odd_dir).select(
        *OFFSET_KEY, "until_offset"
    )
    reapplied_df = apply_commits(applied_df, read_table(spark, odd_dir, "batch_ranges"))
    assert_same_rows(reapplied_df.select(*applied_df.columns), applied_df)
