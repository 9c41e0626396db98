"""Test the models against brute-force references, synthetic ground truth and holdout data."""

from collections import Counter, defaultdict
from datetime import timedelta
from fractions import Fraction
from itertools import product
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.builders import FAILURE_CODE, BASE_TIME, frame
from tests.comparison import assert_rows, assert_same_rows, collect_rows
from topuplens.models.baseline import clip_outliers, processing_time_baseline
from topuplens.models.clusters import cluster_by_load, province_load_clusters
from topuplens.models.forecast import (
    FORECAST_START,
    forecast_hourly_orders,
    hourly_volume_forecast,
)
from topuplens.models.incidents import DIMENSIONS, find_root_causes, incident_root_cause
from topuplens.models.risk import TRAINING_END, order_failure_risk, score_holdout_orders
from topuplens.operators.orders import filter_valid_request_times, successes
from topuplens.sources.inputs import read_orders

HOUR = timedelta(hours=1)


def expected_baselines(latencies: list[tuple[str | None, int]]) -> dict:
    baselines = {}
    for code in {code for code, _ in latencies}:
        values = retained = [
            millis for row_code, millis in latencies if row_code == code
        ]
        for iteration in range(21):
            mean = Fraction(sum(retained), len(retained))
            variance = sum((value - mean) ** 2 for value in retained) / len(retained)
            baselines[code] = pytest.approx(
                [len(values), len(retained), iteration, float(mean), variance**0.5]
            )
            inliers = [
                value for value in retained if (value - mean) ** 2 <= 9 * variance
            ]
            if inliers == retained:
                break
            retained = inliers
    return baselines


def test_outlier_clipping_matches_brute_force(spark):
    values = {
        "single": [-5],
        "exactly three deviations": [0] * 9 + [10],
        "exactly three deviations of decades": [7] * 9 + [-(10**12) - 1],
        "just beyond": [0] * 10 + [10],
        None: [10**14 + millis for millis in range(40)] + [-(10**14), 0],
        "never settles": [0] * 30 + [3**power for power in range(28)],
    }
    latencies = [(code, millis) for code, group in values.items() for millis in group]
    baselines_df = clip_outliers(frame(spark, latencies, "p_code string, times bigint"))
    assert {
        code: stats for code, *stats in collect_rows(baselines_df)
    } == expected_baselines(latencies)


def test_sample_baselines_match_brute_force(spark, sample_dir):
    expected = expected_baselines(
        collect_rows(successes(read_orders(spark, sample_dir)), "p_code", "times")
    )
    assert {
        code: stats
        for code, *stats in collect_rows(processing_time_baseline(spark, sample_dir))
    } == expected


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_profiles_are_assigned_to_nearest_centroid(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    hourly_counts = defaultdict(lambda: np.zeros(24))
    for code, request_ts in collect_rows(
        filter_valid_request_times(read_orders(spark, data_dir)), "p_code", "request_ts"
    ):
        hourly_counts[code][request_ts.hour] += 1
    result = sorted(collect_rows(province_load_clusters(spark, data_dir)))
    assert {row[:2] for row in result} == {
        (code, hourly_counts[code].sum()) for code in hourly_counts.keys() - {None}
    }
    assert all((cluster is None) == (total < 20) for _, total, cluster, _ in result)

    members = [
        (hourly_counts[code] / total, cluster, distance)
        for code, total, cluster, distance in result
        if total >= 20
    ]
    assert list(dict.fromkeys(cluster for _, cluster, _ in members)) == [0, 1, 2, 3]
    centroids = np.array(
        [np.mean([row[0] for row in members if row[1] == n], axis=0) for n in range(4)]
    )
    for profile, cluster, distance in members:
        distances = np.linalg.norm(centroids - profile, axis=1)
        assert [distance, distance] == pytest.approx(
            [distances[cluster], distances.min()], abs=1e-9
        )


def test_identical_profiles_produce_fewer_clusters(spark):
    orders = (
        [("b", BASE_TIME)] * 20
        + [("c", BASE_TIME)] * 40
        + [("a", BASE_TIME + HOUR)] * 20
        + [("d", BASE_TIME), (None, BASE_TIME)]
    )
    assert_rows(
        cluster_by_load(
            frame(spark, orders, "p_code string, request_ts timestamp"), clusters=4
        ),
        [("a", 20, 0, 0), ("b", 20, 1, 0), ("c", 40, 1, 0), ("d", 1, None, None)],
    )


@pytest.mark.parametrize("tables", ["sample_dir", "large_sample_dir"])
def test_forecast_outperforms_seasonal_naive_and_mean_baselines(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    orders = collect_rows(
        filter_valid_request_times(read_orders(spark, data_dir)), "p_code", "request_ts"
    )
    counts = Counter(
        (code, ts.replace(minute=0, second=0, microsecond=0)) for code, ts in orders
    )
    recent_counts = Counter(
        code
        for code, ts in orders
        if FORECAST_START - 336 * HOUR <= ts < FORECAST_START
    )
    training_codes = {code for code, ts in orders if ts < FORECAST_START} - {None}

    rows = collect_rows(hourly_volume_forecast(spark, data_dir))
    forecast_hours = [FORECAST_START + hour * HOUR for hour in range(168)]
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, counts[key]) for key in product(training_codes, forecast_hours)
    )
    predictions = [
        (prediction, counts[code, ts - 168 * HOUR], recent_counts[code] / 336)
        for code, ts, _, prediction in rows
    ]
    model_sse, seasonal_naive_sse, mean_baseline_sse = (
        (np.transpose(predictions) - [row[2] for row in rows]) ** 2
    ).sum(axis=1)
    assert model_sse < min(seasonal_naive_sse, mean_baseline_sse)


def test_forecast_is_robust_to_historical_volume_spike(spark):
    steady_orders = [
        ("100", FORECAST_START - hours * HOUR) for hours in range(1, 337)
    ] * 10
    spike_orders = [("100", FORECAST_START - 60 * HOUR)] * 2000
    orders_df = frame(
        spark, steady_orders + spike_orders, "p_code string, request_ts timestamp"
    )
    predictions = [
        prediction
        for (prediction,) in collect_rows(
            forecast_hourly_orders(orders_df, FORECAST_START), "forecast"
        )
    ]
    assert predictions == pytest.approx([10] * 168, rel=0.1)


def test_future_orders_do_not_leak_into_forecast(spark, odd_dir):
    orders_df = filter_valid_request_times(read_orders(spark, odd_dir))
    history_df = orders_df.where(F.col("request_ts") < F.lit(FORECAST_START))
    forecast = (
        forecast_hourly_orders(orders_df, FORECAST_START).drop("actual").toArrow()
    )
    assert_same_rows(
        forecast, forecast_hourly_orders(history_df, FORECAST_START).drop("actual")
    )
    assert all(
        0 <= prediction < float("inf")
        for prediction in forecast["forecast"].to_pylist()
    )


@pytest.mark.parametrize(
    ("tables", "least_area"), [("sample_dir", 0.58), ("large_sample_dir", 0.64)]
)
def test_risk_model_meets_min_holdout_auc_and_is_calibrated(
    spark, request, tables, least_area
):
    data_dir = request.getfixturevalue(tables)
    scored_pdf = pd.DataFrame(order_failure_risk(spark, data_dir).toArrow().to_pydict())
    ranks = scored_pdf.risk.rank()[scored_pdf.is_failure]
    area_under_roc = (ranks.mean() - (len(ranks) + 1) / 2) / (
        ~scored_pdf.is_failure
    ).sum()
    assert area_under_roc >= least_area

    training_df = read_orders(spark, data_dir).where(
        F.col("request_ts") < F.lit(TRAINING_END)
    )
    assert scored_pdf.risk.mean() == pytest.approx(
        collect_rows(training_df, "1 - avg(s_order)")[0][0], rel=0.25
    )


def test_scores_every_holdout_order_without_label_leakage(spark, odd_dir):
    orders_df = filter_valid_request_times(read_orders(spark, odd_dir))
    is_holdout = F.col("request_ts") >= F.lit(TRAINING_END)
    some_unseen_codes = F.when(is_holdout & F.expr("fee = 10"), "unseen").otherwise(
        orders_df.p_code
    )
    orders_df = orders_df.withColumn("p_code", some_unseen_codes)
    relabeled_df = orders_df.withColumn(
        "s_order", F.when(is_holdout, 0).otherwise(orders_df.s_order)
    )
    risks = score_holdout_orders(orders_df, TRAINING_END).drop("is_failure").toArrow()
    assert_same_rows(
        risks, score_holdout_orders(relabeled_df, TRAINING_END).drop("is_failure")
    )
    assert (
        sum(0 <= risk <= 1 for risk in risks["risk"].to_pylist())
        == orders_df.where(is_holdout).count()
    )


def test_detects_injected_incidents_and_their_root_causes(spark):
    def generate_result_code(hour: int, code: str | None, fee: float) -> str:
        if (hour in (30, 31) and code is None) or (hour == 80 and fee == 500):
            return rng.choice(("2001", "2002", "2003"))
        if hour in (100, 101, 102) and code == "tiny":
            return "7777"
        if hour == 140 and rng.random() < 0.3:
            return "9999"
        return rng.choices(
            ("0000", FAILURE_CODE, "2001", "2002", "2003"), (96, 1, 1, 1, 1)
        )[0]

    rng = Random(8)
    codes = ["100", "200", "300", None] * 15 + ["tiny"]
    orders = [
        (BASE_TIME + hour * HOUR, code, fee, generate_result_code(hour, code, fee))
        for hour, code, fee in product(range(168), codes, (10, 50, 500))
    ]
    schema = "request_ts timestamp, p_code string, fee double, result_code string"
    causes_df = find_root_causes(frame(spark, orders, schema))
    assert_rows(causes_df.select("shift").distinct(), [("drop",)])
    assert_rows(
        causes_df.select("started_at", "ended_at", "scope", "dimensions", *DIMENSIONS),
        [
            (
                BASE_TIME + 30 * HOUR,
                BASE_TIME + 32 * HOUR,
                "p_code",
                "p_code",
                None,
                None,
                None,
            ),
            (
                BASE_TIME + 80 * HOUR,
                BASE_TIME + 81 * HOUR,
                "fee_class",
                "fee_class",
                None,
                None,
                256,
            ),
            (
                BASE_TIME + 100 * HOUR,
                BASE_TIME + 103 * HOUR,
                "p_code",
                "p_code,result_code",
                "tiny",
                "7777",
                None,
            ),
            (
                BASE_TIME + 140 * HOUR,
                BASE_TIME + 141 * HOUR,
                "all",
                "result_code",
                None,
                "9999",
                None,
            ),
        ],
    )


def test_persistent_fault_is_flagged_only_when_it_pauses(spark):
    def generate_result_code(hour: int, code: str, order_index: int) -> str:
        is_faulty = code == "" and order_index < 40 and hour != 50
        return "0000 " if is_faulty else FAILURE_CODE if order_index >= 95 else "0000"

    orders = [
        (
            BASE_TIME + hour * HOUR,
            code,
            None,
            generate_result_code(hour, code, order_index),
        )
        for hour, code, order_index in product(
            range(96), ("", "100", "200"), range(100)
        )
    ]
    clock_skewed_order = (BASE_TIME.replace(year=2037), "999", -5, FAILURE_CODE)
    schema = "request_ts timestamp, p_code string, fee double, result_code string"
    causes_df = find_root_causes(frame(spark, [*orders, clock_skewed_order], schema))
    assert_rows(
        causes_df.select(
            "started_at", "scope", "shift", "p_code", "result_code", "failures"
        ),
        [(BASE_TIME + 50 * HOUR, "p_code", "rise", "", "0000 ", 0)],
    )


def test_root_causes_explain_most_of_each_incident(spark, large_sample_dir):
    incidents_df = (
        incident_root_cause(spark, large_sample_dir)
        .groupBy("started_at")
        .sum("explained_share")
    )
    shares = [share for _, share in collect_rows(incidents_df)]
    assert shares and min(shares) >= 0.8
