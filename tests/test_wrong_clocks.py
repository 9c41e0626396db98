"""Tests that bigint overflow from clock-skewed durations does not fail jobs or corrupt other metrics."""

from datetime import UTC, datetime, timedelta

import pytest

from tests.builders import make_notification, records, write_tables
from tests.comparison import assert_rows, collect_rows
from topuplens.plans.dashboards import daily_overview, kpi_calendar_rollup
from topuplens.plans.kpis import kpi_day, kpi_province
from topuplens.streaming.monitor import recharge_monitor_stream
from topuplens.streaming.running_kpis import stream_kpi_day

NUM_CLOCK_SKEW_RECORDS = 40_000
CLOCK_SKEW_MILLIS = timedelta(days=9000 * 365) // timedelta(milliseconds=1)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    skewed_notification = make_notification(
        datetime(1, 1, 1, tzinfo=UTC), millis=CLOCK_SKEW_MILLIS
    )
    log = records(
        [make_notification(), *[skewed_notification] * NUM_CLOCK_SKEW_RECORDS]
    )
    return write_tables(tmp_path_factory.mktemp("clocks"), recharge_log=log)


@pytest.mark.parametrize("job", [kpi_day, daily_overview, stream_kpi_day])
def test_only_overflowing_sum_is_null(spark, data_dir, job):
    daily_df = job(spark, data_dir).select("day", "succ", "total_time")
    assert_rows(
        daily_df, [("00010101", NUM_CLOCK_SKEW_RECORDS, None), ("20240301", 1, 1000)]
    )


def test_overflow_propagates_to_rollup_as_null(spark, data_dir):
    grand_total_df = kpi_calendar_rollup(spark, data_dir).filter(
        "period = 'all' AND NOT by_province"
    )
    assert_rows(
        grand_total_df.select("succ", "total_time"),
        [(NUM_CLOCK_SKEW_RECORDS + 1, None)],
    )


def test_counter_stores_sum_beyond_bigint_range(spark, data_dir):
    total_time_df = recharge_monitor_stream(spark, data_dir).filter(
        "counter_field = 'ttime'"
    )
    assert dict(
        collect_rows(total_time_df, "counter_key", "counter_value")
    ) == pytest.approx(
        {
            "A-00010101": float(NUM_CLOCK_SKEW_RECORDS * CLOCK_SKEW_MILLIS),
            "A-20240301": 1000,
        }
    )


@pytest.mark.parametrize("job", [kpi_day, kpi_province, daily_overview])
def test_total_is_correct_when_only_partial_sums_exceed_bigint(spark, tmp_path, job):
    placed_at = datetime(5000, 1, 1, tzinfo=UTC)
    clock_ahead = make_notification(placed_at, millis=CLOCK_SKEW_MILLIS // 2)
    clock_behind = make_notification(
        placed_at, code="101", millis=-CLOCK_SKEW_MILLIS // 2
    )
    log = records(
        [
            *[clock_ahead] * 2 * NUM_CLOCK_SKEW_RECORDS,
            *[clock_behind] * 2 * NUM_CLOCK_SKEW_RECORDS,
            make_notification(placed_at),
        ]
    )
    data_dir = write_tables(
        tmp_path,
        recharge_log=log,
        province_lines=[(1, "100\tNorth"), (2, "101\tNorth")],
    )
    assert_rows(job(spark, data_dir).select("total_time"), [(1000,)])
