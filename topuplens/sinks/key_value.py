"""Write counter increments to a Redis-compatible store that serves the dashboards."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import batched
from typing import Any

from pyspark.sql import DataFrame, Row

from topuplens.functions.times import DAY
from topuplens.operators.counters import (
    COUNTER_KEY_COLUMNS,
    IS_MINUTE_KEY,
    MINUTE_KEY_TTL_SECONDS,
)

COMMAND_SCHEMA = """command string, counter_key string, counter_field string, amount double,
    life_seconds int"""

COMMANDS_PER_TRANSACTION = 500
# How long to retain an idempotency key after its batch commits, in case a task is still running.
IDEMPOTENCY_KEY_GRACE_SECONDS = DAY


def to_store_commands(increments: DataFrame) -> DataFrame:
    """Convert each increment to a Redis command, with a TTL for minute-level keys."""
    return increments.selectExpr(
        "if(counter_field = 'money', 'HINCRBYFLOAT', 'HINCRBY') AS command",
        *COUNTER_KEY_COLUMNS,
        "amount",
        f"if({IS_MINUTE_KEY}, {MINUTE_KEY_TTL_SECONDS}, NULL) AS life_seconds",
    )


@dataclass(frozen=True)
class KeyValueStore:
    """A Redis-compatible sink. `connect` runs on the executors and returns a redis-py client.

    Increments are not idempotent, and Spark retries both tasks and batches. Each increment is therefore
    written atomically with an idempotency key holding the batch number, and skipped if already applied.
    Idempotency keys do not expire until released, so a batch can be replayed after any delay.
    """

    connect: Callable[[], Any]
    most_connections: int = 200

    def send(self, commands: DataFrame, stream_id: str, batch_number: int) -> None:
        commands.coalesce(self.most_connections).foreachPartition(
            lambda rows: self.send_rows(rows, stream_id, batch_number)
        )

    def release(self, commands: DataFrame, stream_id: str) -> None:
        """Set a TTL on the commands' idempotency keys. Call only once their batch cannot be replayed."""

        def release_partition(rows: Iterable[Row]) -> None:
            with self.connect() as client:
                for chunk in batched(rows, COMMANDS_PER_TRANSACTION):
                    with client.pipeline() as transaction:
                        for row in chunk:
                            transaction.expire(
                                _idempotency_key(stream_id, row),
                                IDEMPOTENCY_KEY_GRACE_SECONDS,
                            )
                        transaction.execute()

        commands.coalesce(self.most_connections).foreachPartition(release_partition)

    def send_rows(self, rows: Iterable[Row], stream_id: str, batch_number: int) -> None:
        """Send one task's commands, failing if a concurrent task attempt modifies the watched keys."""
        with self.connect() as client:
            for chunk in batched(rows, COMMANDS_PER_TRANSACTION):
                idempotency_keys = [_idempotency_key(stream_id, row) for row in chunk]
                with client.pipeline() as transaction:
                    transaction.watch(*idempotency_keys)
                    applied_batches = transaction.mget(idempotency_keys)
                    transaction.multi()
                    for row, key, last_applied in zip(
                        chunk, idempotency_keys, applied_batches, strict=True
                    ):
                        if last_applied is None or int(last_applied) < batch_number:
                            _queue_command(transaction, row)
                            transaction.set(key, batch_number)
                    transaction.execute()


def _idempotency_key(stream_id: str, row: Row) -> str:
    return f"sent:{stream_id}:{row.counter_key}:{row.counter_field}"


def _queue_command(transaction: Any, row: Row) -> None:
    amount = int(row.amount) if row.command == "HINCRBY" else row.amount
    transaction.execute_command(row.command, row.counter_key, row.counter_field, amount)
    if row.life_seconds:
        transaction.expire(row.counter_key, row.life_seconds)
