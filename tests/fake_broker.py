"""A Spark data source that accepts Kafka connector options and serves messages from a JSON file."""

import json
from collections.abc import Iterator
from pathlib import Path

from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    SimpleDataSourceStreamReader,
)

from tests.builders import BASE_TIME


class FakeBroker(DataSource):
    """Fake Kafka source backed by the JSON file named in `kafka.bootstrap.servers`.

    The file maps each topic to one list of payloads per partition. All message timestamps are years
    old, so a reader with a recent `startingTimestamp` receives no messages.
    """

    def schema(self) -> str:
        return "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"

    def reader(self, schema) -> DataSourceReader:
        return _SnapshotReader(_StreamReader(self.options))

    def simpleStreamReader(self, schema) -> SimpleDataSourceStreamReader:
        return _StreamReader(self.options)


class _StreamReader(SimpleDataSourceStreamReader):
    def __init__(self, options: dict[str, str]):
        self._options = options
        self._topics = json.loads(Path(options["kafka.bootstrap.servers"]).read_text())

    def initialOffset(self) -> dict:
        if "assign" in self._options:
            return json.loads(self._options["startingOffsets"])
        starts_after_messages = (
            int(self._options.get("startingTimestamp", 0))
            > 1000 * BASE_TIME.timestamp()
        )
        from_end = (
            starts_after_messages or self._options.get("startingOffsets") == "latest"
        )
        return {
            topic: {
                str(partition): len(msgs) if from_end else 0
                for partition, msgs in enumerate(self._topics[topic])
            }
            for topic in self._options["subscribe"].split(",")
        }

    def read(self, start: dict) -> tuple[Iterator[tuple], dict]:
        backlog = [
            (None, payload.encode(), topic, int(partition), offset, BASE_TIME)
            for topic, offsets in start.items()
            for partition, start_offset in offsets.items()
            for offset, payload in enumerate(self._topics[topic][int(partition)])
            if offset >= start_offset
        ]
        batch = backlog[: int(self._options.get("maxOffsetsPerTrigger", len(backlog)))]
        end = {topic: dict(offsets) for topic, offsets in start.items()}
        for _, _, topic, partition, offset, _ in batch:
            end[topic][str(partition)] = offset + 1
        return iter(batch), end

    def readBetweenOffsets(self, start: dict, end: dict) -> Iterator[tuple]:
        messages, _ = self.read(start)
        return (
            message
            for message in messages
            if message[4] < end[message[2]][str(message[3])]
        )


class _SnapshotReader(DataSourceReader):
    def __init__(self, stream: _StreamReader):
        self._stream = stream

    def read(self, partition) -> Iterator[tuple]:
        messages, _ = self._stream.read(self._stream.initialOffset())
        return messages
