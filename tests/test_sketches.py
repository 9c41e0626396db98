"""Test that sketch estimates stay within their stated error bounds of the exact results."""

from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest

from tests.builders import BASE_TIME, make_notification, records, write_tables
from tests.comparison import assert_rows, collect_rows
from topuplens.operators.orders import successes
from topuplens.plans.latency import approx_processing_time_quantiles
from topuplens.sources.inputs import read_orders


@pytest.fixture(params=["odd_dir", "large_sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_quantile_rank_error_is_at_most_half_a_percent(spark, data_dir):
    latencies_by_period = defaultdict(list)
    for day, millis in collect_rows(
        successes(read_orders(spark, data_dir)), "day", "times"
    ):
        for period in (day, day[:6], "all"):
            latencies_by_period[period].append(millis)
    estimates = collect_rows(approx_processing_time_quantiles(spark, data_dir))
    assert sorted(row[:2] for row in estimates) == sorted(
        (key, len(latencies)) for key, latencies in latencies_by_period.items()
    )
    for period, _, *quantiles in estimates:
        for rank, estimate in zip((0.5, 0.95, 0.99), quantiles, strict=True):
            low, high = np.quantile(
                latencies_by_period[period],
                [rank - 0.005, rank + 0.005],
                method="inverted_cdf",
            )
            assert low <= estimate <= high


def test_stored_sketches_cover_days_trimmed_from_log(spark, tmp_path, output):
    for day in (0, 1):
        log = records(
            [make_notification(BASE_TIME + timedelta(days=day), millis=100 + day)],
            first_offset=day,
        )
        data_dir = write_tables(tmp_path / str(day), recharge_log=log)
        quantiles_df = approx_processing_time_quantiles(spark, data_dir, output)
    assert_rows(
        quantiles_df.filter("period = '202403'"), [("202403", 2, 100, 101, 101)]
    )
