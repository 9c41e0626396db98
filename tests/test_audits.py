"""Test the audit jobs on logs small enough to verify manually."""

from collections import Counter
from datetime import timedelta

from tests.builders import (
    BASE_TIME,
    make_notification,
    make_record,
    records,
    write_tables,
)
from tests.comparison import assert_rows, collect_rows
from topuplens.plans.consumers import (
    batch_counter_increments,
    counter_corrections,
    intake_headroom,
    offset_holes,
)
from topuplens.plans.counter_store import counter_store_merge

SECOND = timedelta(seconds=1)


def test_batch_increments_plus_corrections_match_recomputed_counters(spark, tmp_path):
    log = records(
        make_notification(BASE_TIME + 40 * i * SECOND, fee=2**i) for i in range(8)
    )
    offset_ranges = [(0, 3), (1, 3), (2, 4), (6, 8)]
    batch_ranges = [
        ("kpi-monitor", BASE_TIME + n * SECOND, "log", 0, *bounds, True)
        for n, bounds in enumerate(offset_ranges)
    ]
    data_dir = write_tables(tmp_path, recharge_log=log, batch_ranges=batch_ranges)

    corrected_totals = Counter()
    for job in (batch_counter_increments, counter_corrections):
        for key, field, amount in collect_rows(
            job(spark, data_dir), "counter_key", "counter_field", "amount"
        ):
            corrected_totals[key, field] += amount
    recomputed_df = counter_store_merge(spark, data_dir).select(
        "counter_key", "counter_field", "counter_value"
    )
    assert_rows(
        recomputed_df,
        [(*counter, value) for counter, value in corrected_totals.items()],
    )


def test_records_over_rate_limit_are_counted_per_second(spark, tmp_path):
    seconds = (0, 1, 1.2, 1.999, 2, 5, 5, 5)
    log = [
        make_record(offset, None, BASE_TIME + second * SECOND)
        for offset, second in enumerate(seconds)
    ]
    headroom_df = intake_headroom(
        spark, write_tables(tmp_path, recharge_log=log), records_per_second=2
    )
    assert_rows(
        headroom_df, [(BASE_TIME.date(), "log", 0, 8, BASE_TIME + SECOND, 3, 1.5, 2)]
    )


def test_detects_offset_gaps_within_and_across_bitmaps(spark, tmp_path):
    log = [make_record(offset, None) for offset in (60, 62, 63, 64, 127, 129, 2**40)]
    gaps_df = offset_holes(spark, write_tables(tmp_path, recharge_log=log))
    assert_rows(
        gaps_df.select("from_offset", "until_offset"),
        [(61, 62), (65, 127), (128, 129), (130, 2**40)],
    )
