"""Fake Redis and database clients that open no network connections."""

import fcntl
import json
from pathlib import Path
from typing import Self


class FakeRedis:
    """The subset of the redis-py client used by the monitor, backed by a file shared across processes."""

    def __init__(self, path: str):
        self._path = Path(path)
        self._changed = {}

    def content(self) -> dict:
        """Return the stored hashes and scalar values by key, with TTLs in seconds under 'lives'."""
        return (
            json.loads(self._path.read_text()) if self._path.exists() else {"lives": {}}
        )

    def wait_for_years(self) -> None:
        content = self.content()
        self._path.write_text(
            json.dumps(
                {key: content[key] for key in content.keys() - content["lives"].keys()}
            )
        )

    def pipeline(self) -> Self:
        return self

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._changed = {}

    def watch(self, *keys: str) -> None:
        self._lock = self._path.with_suffix(".lock").open("w")
        fcntl.flock(self._lock, fcntl.LOCK_EX)

    def mget(self, keys: list[str]) -> list[bytes | None]:
        content = self.content()
        return [str(content[key]).encode() if key in content else None for key in keys]

    def multi(self) -> None:
        self._changed = self.content()

    def execute_command(
        self, command: str, key: str, field: str, amount: float
    ) -> None:
        assert isinstance(amount, {"HINCRBY": int, "HINCRBYFLOAT": float}[command])
        fields = self._changed.setdefault(key, {})
        fields[field] = fields.get(field, 0) + amount

    def expire(self, key: str, seconds: int) -> None:
        if not self._changed:
            self.watch()
            self.multi()
        self._changed["lives"][key] = seconds

    def set(self, key: str, value: int) -> None:
        self._changed[key] = value
        self._changed["lives"].pop(key, None)

    def execute(self) -> None:
        self._path.write_text(json.dumps(self._changed))
        self._lock.close()


class FakeConnection:
    """Fake DB-API connection and cursor, backed by a dict mapping (topic, partition, group) to offset."""

    def __init__(self, table: dict[tuple[str, int, str], int]):
        self._table = table
        self._uncommitted = {}

    def cursor(self) -> Self:
        return self

    def execute(self, statement: str, parameters: tuple) -> None:
        assert (
            statement
            == "SELECT topic, partitionId, groupId, untilOffset FROM offsets WHERE groupId = %s"
        )
        self._found = [
            (*key, offset)
            for key, offset in self._table.items()
            if key[2:] == parameters
        ]

    def fetchall(self) -> list[tuple]:
        return self._found

    def executemany(self, statement: str, rows: list[tuple]) -> None:
        assert statement.startswith(
            "REPLACE INTO offsets (topic, partitionId, groupId, untilOffset) VALUES"
        )
        self._uncommitted |= {row[:3]: row[3] for row in rows}

    def commit(self) -> None:
        self._table |= self._uncommitted

    def close(self) -> None:
        self._uncommitted = {}
