"""Tests for atomic, idempotent commits and snapshot isolation in versioned tables."""

import shutil
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from tests.builders import BASE_TIME, frame
from tests.comparison import assert_rows
from topuplens import filesystem
from topuplens.functions.expressions import named_exprs
from topuplens.operators.counters import WRITE_SCHEMA
from topuplens.sinks.records import CounterTable
from topuplens.sinks.versioned import MERGE_FACTOR, VersionedTable

SCHEMA = "name string, amount bigint"


def add_up(rows: DataFrame) -> DataFrame:
    return rows.groupBy("name").agg(*named_exprs(amount="sum(amount)"))


@pytest.mark.parametrize(
    ("combining", "expected"),
    [
        ({}, [("a", 1), (None, 2), ("b", 3), ("a", 10), (None, 20)]),
        ({"key": ["name"]}, [("a", 10), (None, 20), ("b", 3)]),
        ({"fold": add_up}, [("a", 11), (None, 22), ("b", 3)]),
    ],
)
def test_commits_append_upsert_or_aggregate(spark, output, combining, expected):
    table = VersionedTable(spark, output, SCHEMA, **combining)
    assert_rows(table.read(), [])
    table.append(frame(spark, [("a", 1), (None, 2), ("b", 3)], SCHEMA))
    table.append(frame(spark, [("a", 10), (None, 20)], SCHEMA))
    assert_rows(VersionedTable(spark, output, SCHEMA, **combining).read(), expected)


def test_commit_overwrites_entire_slices(spark, output):
    table = VersionedTable(spark, output, SCHEMA, slice_by=["name"])
    table.append(
        frame(spark, [("a", 1), ("a", 2), (None, 3), ("b", 4), ("b", 4)], SCHEMA)
    )
    table.append(frame(spark, [("a", 5), (None, 6), (None, 7)], SCHEMA))
    assert_rows(table.read(), [("a", 5), (None, 6), (None, 7), ("b", 4), ("b", 4)])


def test_duplicate_label_is_skipped_after_reopening(spark, output):
    for amount in (1, 2):
        table = VersionedTable(spark, output, SCHEMA)
        table.append(frame(spark, [("a", amount)], SCHEMA), "load.1")
    table.replace(frame(spark, [("b", 3)], SCHEMA), "load.2")
    assert_rows(table.read(as_of="load.1"), [("a", 1)])
    assert_rows(table.read(), [("b", 3)])


@pytest.mark.parametrize("labels", [("load.0", "load.1"), ("", "")])
@pytest.mark.parametrize(
    "second_write", [VersionedTable.append, VersionedTable.replace]
)
def test_detects_concurrent_writers(spark, output, labels, second_write):
    rows = frame(spark, [("a", 1)], SCHEMA)
    VersionedTable(spark, output, SCHEMA).append(rows)
    first_writer, second_writer = (
        VersionedTable(spark, output, SCHEMA) for _ in range(2)
    )
    first_writer.append(rows, labels[0])
    second_write(second_writer, rows, labels[1])
    with pytest.raises(RuntimeError, match="two writers"):
        VersionedTable(spark, output, SCHEMA)


def test_merging_slices_preserves_partitioning(spark, output, monkeypatch):
    monkeypatch.setattr("topuplens.sinks.versioned.MERGE_FACTOR", 2)
    table = VersionedTable(
        spark, output, SCHEMA, slice_by=["name"], partition_by=["name"]
    )
    for rows in ([("a", 1), ("b", 2)], [("a", 3)], [], [("c", 4)], [("b", 5)]):
        table.append(frame(spark, rows, SCHEMA))
    assert_rows(table.read(), [("a", 3), ("b", 5), ("c", 4)])
    assert len(table.read().inputFiles()) == 4


def test_label_must_be_valid_in_directory_name(spark, output):
    with pytest.raises(ValueError, match="label"):
        VersionedTable(spark, output, SCHEMA).append(
            frame(spark, [], SCHEMA), "../other"
        )


def test_reader_snapshot_is_isolated_from_later_commits(spark, output):
    table = VersionedTable(spark, output, SCHEMA)
    table.replace(frame(spark, [("old", 1)], SCHEMA))
    snapshot_df = table.read()
    table.replace(frame(spark, [("new", 2)], SCHEMA))
    assert_rows(snapshot_df, [("old", 1)])


def test_incomplete_write_is_ignored(spark, output):
    VersionedTable(spark, output, SCHEMA).append(frame(spark, [("a", 1)], SCHEMA))
    (committed_dir,) = Path(output).iterdir()
    incomplete_dir = committed_dir.with_name(
        "commit=000000000002-000000000002-batch.1-0123abcd"
    )
    shutil.copytree(
        committed_dir, incomplete_dir, ignore=shutil.ignore_patterns("*_SUCCESS*")
    )

    table = VersionedTable(spark, output, SCHEMA)
    assert_rows(table.read(), [("a", 1)])
    table.append(frame(spark, [("b", 2)], SCHEMA), "batch.1")
    assert_rows(table.read(), [("a", 1), ("b", 2)])


def test_prepared_rows_are_visible_only_after_commit(spark, output):
    table = VersionedTable(spark, output, SCHEMA)
    table.prepare(frame(spark, [("a", 1)], SCHEMA), "batch.0")
    assert_rows(VersionedTable(spark, output, SCHEMA).read(), [])
    table.commit_prepared()
    assert_rows(VersionedTable(spark, output, SCHEMA).read(), [("a", 1)])


def test_old_commits_can_be_deleted_after_compaction(spark, tmp_path, output):
    table = VersionedTable(spark, output, SCHEMA, fold=add_up, cluster_by=["name"])
    for batch_id in range(MERGE_FACTOR + 2):
        table.append(frame(spark, [("a", 1)], SCHEMA), f"batch.{batch_id}")
    superseded = [Path(commit_dir).name for commit_dir in table.superseded()]
    assert len(superseded) == MERGE_FACTOR

    vacuumed_dir = shutil.copytree(
        output, tmp_path / "kept", ignore=shutil.ignore_patterns(*superseded)
    )
    table = VersionedTable(spark, str(vacuumed_dir), SCHEMA, fold=add_up)
    assert_rows(table.read(), [("a", MERGE_FACTOR + 2)])
    assert table.has(f"batch.{MERGE_FACTOR + 1}")


def test_full_history_is_not_listed_on_open_or_rewritten_on_commit(
    spark, output, monkeypatch
):
    monkeypatch.setattr("topuplens.sinks.commit_folders.VOLUME_SIZE", 2)
    monkeypatch.setattr("topuplens.sinks.versioned.MERGE_FACTOR", 2)
    monkeypatch.setattr("topuplens.sinks.versioned.MOST_BYTES_MERGED_BY_A_COMMIT", 0)
    writer = VersionedTable(spark, output, SCHEMA, fold=add_up)
    df = frame(spark, [("a", 1)], SCHEMA)
    for batch_id in range(9):
        writer.append(df, f"batch.{batch_id}")

    list_calls = []
    list_dirs = filesystem.folders_holding
    monkeypatch.setattr(
        filesystem,
        "folders_holding",
        lambda *args: list_calls.append(args) or list_dirs(*args),
    )
    table = VersionedTable(spark, output, SCHEMA, fold=add_up)
    assert (table.version, table.last_label, table.has("batch.9"), len(list_calls)) == (
        9,
        "batch.8",
        False,
        2,
    )
    assert table.has("batch.0", ever=True) and table.superseded() == []

    table.compact()
    writer.append(df)
    compacted = VersionedTable(spark, output, SCHEMA, fold=add_up)
    assert_rows(compacted.read(), [("a", 10)])
    assert len(compacted.read().inputFiles()) == 2 and len(compacted.superseded()) == 9


def test_compaction_drops_expired_minute_keys(spark, output):
    table = CounterTable(spark, output)
    for key, hours in (("C-1", 0), ("A-1", 0), ("C-2", 1), ("C-3", 25)):
        written_at = BASE_TIME + timedelta(hours=hours)
        expires_at = written_at + timedelta(days=1) if key.startswith("C") else None
        table.append(
            frame(spark, [(key, "succ", 1, written_at, expires_at)], WRITE_SCHEMA)
        )
    table.compact()
    assert_rows(table.read().select("counter_key"), [("A-1",), ("C-2",), ("C-3",)])
