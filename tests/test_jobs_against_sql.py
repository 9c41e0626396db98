"""Test that jobs without a reference SQL query return no rows for empty input tables."""

import pyarrow as pa
import pytest
from tests.concurrency import submit_test_cases
from topuplens.catalog import get_all_jobs

JOBS = get_all_jobs()
# Approximate and model-based jobs, validated separately in test_sketches and test_models.
JOBS_WITHOUT_SQL = (
    "approx_processing_time_quantiles",
    "hourly_volume_forecast",
    "incident_root_cause",
    "order_failure_risk",
    "processing_time_baseline",
    "province_load_clusters",
)
SHARED_STATEMENTS = {
    "recharge_monitor_stream": "monitor_counters",
    "recharge_monitor_crash_recovery": "monitor_counters",
}


@pytest.fixture(scope="module")
def data_dirs(sample_dir, odd_dir, empty_dir) -> dict[str, str]:
    return {"sample": sample_dir, "odd": odd_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(request, spark, data_dirs):
    def run_job(name: str, tables: str) -> pa.Table:
        return JOBS[name](spark.newSession(), data_dirs[tables]).toArrow()

    yield from submit_test_cases(request, run_job)


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("name", JOBS_WITHOUT_SQL)
def test_estimation_job_returns_no_rows_for_empty_input(results, name, tables):
    assert results[name, tables].result().num_rows == 0
