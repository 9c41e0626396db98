"""Test the monitor against fakes of the broker, key-value store and offset database."""

import json
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    BASE_TIME,
    PROVINCE_LINES,
    append_log_file,
    frame,
    make_notification,
    records,
    write_tables,
)
from tests.comparison import assert_rows
from tests.fake_broker import FakeBroker
from tests.fake_services import FakeConnection, FakeRedis
from topuplens.sinks.key_value import KeyValueStore
from topuplens.sinks.offset_database import OffsetDatabase
from topuplens.sinks.versioned import VersionedTable
from topuplens.sources.streams import KafkaLogSource, to_log_records
from topuplens.sources.tables import table_path
from topuplens.streaming.live import LiveMonitor, recharge_monitor_live_services
from topuplens.streaming.monitor import MonitorSettings


class FailingConnection(FakeConnection):
    def commit(self) -> None:
        raise ConnectionError("the database went away")


def test_failure_between_store_write_and_offset_commit_does_not_double_count(
    spark, tmp_path, output
):
    log = records([make_notification(fee=10.5)] * 3)
    data_dir = write_tables(tmp_path, recharge_log=log, province_lines=PROVINCE_LINES)
    connect_store = partial(FakeRedis, str(tmp_path / "store.json"))
    offsets = {("log", 0, "kpi-monitor"): 1, ("log", 0, "billing"): 0}

    def run_monitor(connection_cls: type) -> None:
        database = OffsetDatabase(partial(connection_cls, offsets), "offsets")
        recharge_monitor_live_services(
            spark, data_dir, output, None, KeyValueStore(connect_store), database
        )

    with pytest.raises(StreamingQueryException, match="went away"):
        run_monitor(FailingConnection)
    assert connect_store().content()["B-20240301"] == {"North": 2}
    assert offsets["log", 0, "kpi-monitor"] == 1

    append_log_file(data_dir, records([make_notification(fee=1)], first_offset=3))
    run_monitor(FakeConnection)
    store = connect_store().content()
    assert store["A-20240301"] == {
        "total": 3,
        "succ": 3,
        "money": 22,
        "ttime": 3000,
        "t-12": 3,
        "s-12": 3,
    }
    assert store["B-20240301"] == {"North": 3}
    assert store["C-202403011200"] == {"succ": 3, "money": 22}
    assert store["lives"] == {
        key: 86_400
        for key in store
        if key == "C-202403011200" or key.startswith("sent:")
    }
    assert offsets == {("log", 0, "kpi-monitor"): 4, ("log", 0, "billing"): 0}


def test_batch_replay_is_idempotent_after_ttl_expiry(
    spark, tmp_path, output, monkeypatch
):
    data_dir = write_tables(
        tmp_path,
        recharge_log=records([make_notification()]),
        province_lines=PROVINCE_LINES,
    )
    connect_store = partial(FakeRedis, str(tmp_path / "store.json"))
    run_monitor = partial(
        recharge_monitor_live_services,
        spark,
        data_dir,
        output,
        None,
        KeyValueStore(connect_store),
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(LiveMonitor, "store_offsets", lambda *_: 1 / 0)
        run_monitor()
    connect_store().wait_for_years()
    run_monitor()
    assert connect_store().content()["B-20240301"] == {"North": 1}


def test_unread_partitions_are_reported_even_when_idle(spark, tmp_path, output):
    spark.dataSource.register(FakeBroker)
    topics_path = tmp_path / "topics.json"
    topics_path.write_text(
        json.dumps({"log": [[make_notification()], [make_notification()], []]})
    )
    source = KafkaLogSource(str(topics_path), ["log"], 1, connector="FakeBroker")
    settings = MonitorSettings(
        source, table_path(write_tables(tmp_path), "province_lines"), output
    )
    database = OffsetDatabase(
        partial(FakeConnection, {("log", 0, "kpi-monitor"): 1}), "offsets"
    )
    LiveMonitor(spark, settings, database=database).starting_positions()
    unread_table = VersionedTable(
        spark, f"{output}/unread_partitions", "topic string, partition_id bigint"
    )
    assert_rows(unread_table.read(), [("log", 1), ("log", 2)])


def test_monitor_resumes_existing_topic_and_starts_new_topic_within_rate_limit(
    spark, tmp_path, output
):
    spark.dataSource.register(FakeBroker)
    topics_path = tmp_path / "topics.json"
    topics_path.write_text(
        json.dumps(
            {"old": [[make_notification()] * 4, [make_notification()]], "new": [["{}"]]}
        )
    )
    source = KafkaLogSource(
        str(topics_path),
        ["old", "new"],
        1,
        records_per_partition_second=1,
        connector="FakeBroker",
    )
    provinces_path = table_path(
        write_tables(tmp_path, province_lines=PROVINCE_LINES), "province_lines"
    )
    offsets = {("old", 0, "kpi-monitor"): 1}
    monitor = LiveMonitor(
        spark,
        MonitorSettings(source, provinces_path, output, adopt_partitions=True),
        database=OffsetDatabase(partial(FakeConnection, offsets), "offsets"),
    )
    query = monitor.start()
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert offsets == {
        ("old", 0, "kpi-monitor"): 4,
        ("old", 1, "kpi-monitor"): 1,
        ("new", 0, "kpi-monitor"): 1,
    }
    assert_rows(
        monitor.result().filter("counter_key LIKE 'B-%'"), [("B-20240301", "North", 4)]
    )
    assert monitor.counters.version == 2


def test_first_run_subscribes_from_earliest_offset():
    source = KafkaLogSource(
        "broker:9092",
        ["a", "b"],
        partitions_per_topic=3,
        options={"failOnDataLoss": "false"},
    )
    assert source.reader_options(None, batch_seconds=2) == [
        {
            "kafka.bootstrap.servers": "broker:9092",
            "failOnDataLoss": "false",
            "subscribe": "a,b",
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": "60000",
        }
    ]


def test_topics_with_stored_offsets_are_assigned_and_others_subscribed(spark):
    stored_offsets = [("a", 10, 2**40), ("a", 2, 70), ("other", 0, 1)]
    offsets_df = frame(
        spark, stored_offsets, "topic string, partition_id bigint, until_offset bigint"
    )
    assign_options, subscribe_options = KafkaLogSource(
        "broker:9092", ["a", "b"], 3
    ).reader_options(offsets_df, batch_seconds=1)
    assert assign_options == {
        "kafka.bootstrap.servers": "broker:9092",
        "assign": '{"a":[2,10]}',
        "startingOffsets": '{"a":{"2":70,"10":1099511627776}}',
        "maxOffsetsPerTrigger": "10000",
    }
    assert (
        subscribe_options["subscribe"],
        subscribe_options["maxOffsetsPerTrigger"],
    ) == ("b", "15000")


def test_converts_kafka_messages_to_log_records(spark):
    messages_df = spark.createDataFrame(
        [
            (b"100", "充值".encode(), "a", 2, 70, BASE_TIME),
            (None, None, "a", 2, 71, BASE_TIME),
        ],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp",
    )
    assert_rows(
        to_log_records(messages_df),
        [("a", 2, 70, BASE_TIME, "100", "充值"), ("a", 2, 71, BASE_TIME, None, None)],
    )
