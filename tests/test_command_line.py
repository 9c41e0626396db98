"""Test the CLI commands and the deployment configuration file."""

import json
import sys
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.builders import (
    BASE_TIME,
    PROVINCE_LINES,
    make_notification,
    records,
    write_tables,
)
from tests.comparison import assert_rows
from topuplens.catalog import get_all_jobs
from topuplens.cli import main
from topuplens.config import Deployment
from topuplens.sources.tables import table_path

ROOT = Path(__file__).parents[1]


@pytest.fixture
def data_dir(tmp_path: Path) -> str:
    return write_tables(
        tmp_path,
        recharge_log=records([make_notification(fee=fee) for fee in (10, 60, 70)]),
        province_lines=PROVINCE_LINES,
        stored_offsets=[("log", 0, "night-shift", 1)],
    )


@pytest.fixture
def config(tmp_path: Path, data_dir: str, output: str) -> Path:
    path = tmp_path / "monitor.toml"
    path.write_text(f"""
        stop_file = {json.dumps(f"{data_dir}/STOP")}
        stored_offsets = {json.dumps(table_path(data_dir, "stored_offsets"))}
        [source.files]
        path = {json.dumps(table_path(data_dir, "recharge_log"))}
        [monitor]
        group_id = "night-shift"
        dictionary = {json.dumps(table_path(data_dir, "province_lines"))}
        output = {json.dumps(output)}
        """)
    return path


def test_every_job_appears_in_list_output_and_readme(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        get_all_jobs()
    )
    readme = (ROOT / "README.md").read_text(encoding="utf-8")
    assert [name for name in get_all_jobs() if f"`{name}`" not in readme] == []


def test_run_writes_result_and_passes_options(spark, data_dir, output):
    main(
        [
            "run",
            "fee_histogram",
            "--data",
            data_dir,
            "--result",
            output,
            "--band-width",
            "50",
        ]
    )
    assert_rows(
        spark.read.parquet(output).select("fee_from", "total"), [(0, 1), (50, 2)]
    )


def test_naive_timestamp_defaults_to_utc(spark, data_dir, output):
    options = ["--data", data_dir, "--result", output, "--start", "2024-03-02T12:00"]
    main(["run", "hourly_volume_forecast", *options])
    assert_rows(
        spark.read.parquet(output).selectExpr("min(hour_start)"),
        [(BASE_TIME.replace(day=2),)],
    )


def test_monitor_uses_config_file(spark, config):
    main(["monitor", str(config), "--catch-up"])
    counters_df = Deployment.from_file(str(config)).monitor(spark).result()
    assert_rows(
        counters_df.filter("counter_key LIKE 'B-%'"), [("B-20240301", "North", 2)]
    )


def test_reposition_resets_offsets_and_compact_merges_files(spark, config):
    main(["monitor", str(config), "--catch-up"])
    main(["reposition", str(config), "log:0:2"])
    main(["monitor", str(config), "--catch-up"])
    main(["compact", str(config)])
    counters_df = Deployment.from_file(str(config)).monitor(spark).result()
    assert_rows(
        counters_df.filter("counter_key LIKE 'B-%'"), [("B-20240301", "North", 3)]
    )
    assert len(counters_df.inputFiles()) == 1


def test_stop_file_shuts_down_monitor(spark, data_dir, config):
    Path(data_dir, "STOP").touch()
    main(["monitor", str(config)])
    assert spark.streams.active == []


def test_rejects_unknown_config_key(config):
    config.write_text(config.read_text() + "fail_fats = true")
    with pytest.raises(TypeError, match="fail_fats"):
        Deployment.from_file(str(config))


def test_example_config_is_valid(monkeypatch):
    monkeypatch.setitem(sys.modules, "redis", SimpleNamespace(Redis=dict))
    monkeypatch.setitem(sys.modules, "pymysql", SimpleNamespace(connect=dict))
    # Dummy password used only in this test.
    monkeypatch.setenv("OFFSET_DATABASE_PASSWORD", "made-up")
    deployment = Deployment.from_file(str(ROOT / "monitor.example.toml"))
    assert deployment.settings.source.topics == ["recharge-log"]
    assert deployment.key_value_store.connect()["port"] == 6379
    assert deployment.offset_database.connect()["password"] == "made-up"
