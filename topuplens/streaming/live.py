"""Monitor integration with external services: a key-value store and an offset database."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topuplens.functions.expressions import named_exprs
from topuplens.operators.counters import COUNTER_KEY_COLUMNS
from topuplens.operators.offsets import get_group_offsets
from topuplens.sinks.key_value import COMMAND_SCHEMA, KeyValueStore, to_store_commands
from topuplens.sinks.offset_database import OffsetDatabase
from topuplens.sinks.versioned import VersionedTable
from topuplens.sources.streams import KafkaLogSource
from topuplens.sources.tables import read_table
from topuplens.streaming.base import BatchKey
from topuplens.streaming.monitor import Monitor, MonitorSettings
from topuplens.workspace import resolve_output_folder

logger = logging.getLogger(__name__)


class LiveMonitor(Monitor):
    """A monitor that also writes counters to `key_value_store` and offsets to `database`.

    Each batch's commands are committed to an outbox and sent from there, so a replay sends identical
    commands even if the dictionary has since changed. Both services are optional.

    Database rows updated, inserted or deleted while the monitor is stopped determine its next starting
    offsets. The database is treated as new and initialized only if it has no rows for the consumer group.
    """

    def __init__(
        self,
        spark: SparkSession,
        settings: MonitorSettings,
        key_value_store: KeyValueStore | None = None,
        database: OffsetDatabase | None = None,
    ):
        super().__init__(spark, settings)
        self.key_value_store = key_value_store
        self.database = database
        self.outbox = self.open_table("outbox", COMMAND_SCHEMA, fold=_merge_commands)

    def tables(self) -> list[VersionedTable]:
        return [*super().tables(), self.outbox]

    def reposition(self, positions_df: DataFrame, keep_others: bool = True) -> None:
        """Reset offsets, also in the database if configured. Database rows must be deleted there directly."""
        if not self.database:
            super().reposition(positions_df, keep_others)
        elif keep_others:
            self._follow_database()
            super().reposition(positions_df)
            self._write_database()
        else:
            raise ValueError("delete the rows in the offset database instead")

    def starting_positions(self) -> DataFrame | None:
        if self.database:
            self._follow_database()
        return super().starting_positions()

    def store_counters(self, increments_df: DataFrame, batch: BatchKey) -> None:
        self.outbox.append(to_store_commands(increments_df), batch.label)
        commands = self.outbox.added_by(batch.label)
        super().store_counters(commands, batch)
        if self.key_value_store and not self.has_offsets_of(batch):
            self.key_value_store.send(commands, batch.stream_id, batch.number)

    def store_offsets(self, batch: BatchKey) -> None:
        super().store_offsets(batch)
        if self.database:
            self._write_database()
        if self.key_value_store and self.outbox.has(batch.label):
            self.key_value_store.release(
                self.outbox.added_by(batch.label), batch.stream_id
            )

    def _write_database(self) -> None:
        self.database.write(
            self.offsets.read().filter(F.col("group_id") == self.settings.group_id)
        )

    def _follow_database(self) -> None:
        """Sync offsets from the database, unless they match the monitor's or lag only by its last batch."""
        group_id = self.settings.group_id
        version = self.offsets.version
        db_offsets_df = get_group_offsets(
            self.database.read(self.spark, group_id), group_id
        )
        batch = self.batch_to_replay()
        local_versions = (
            [version, version - 1]
            if batch and self.has_offsets_of(batch)
            else [version]
        )
        local_snapshots = (
            set(get_group_offsets(self.offsets.read(v), group_id).collect())
            for v in local_versions
        )
        if (
            db_snapshot := set(db_offsets_df.collect())
        ) and db_snapshot not in local_snapshots:
            logger.warning("the offsets of %s are taken from the database", group_id)
            super().reposition(db_offsets_df, keep_others=False)


def _merge_commands(commands: DataFrame) -> DataFrame:
    return commands.groupBy("command", *COUNTER_KEY_COLUMNS, "life_seconds").agg(
        *named_exprs(amount="sum(amount)")
    )


def recharge_monitor_live_services(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    broker: KafkaLogSource | None = None,
    key_value_store: KeyValueStore | None = None,
    database: OffsetDatabase | None = None,
) -> DataFrame:
    """Update a deployment's key-value store and offsets, and return the aggregated store commands.

    The log and offsets fall back to the input tables if `broker` or `database` is omitted. Without a
    store, no commands are sent. Omitting all three performs a dry run of migrating a deployment.
    """
    settings = MonitorSettings.for_tables(
        data_dir, resolve_output_folder(spark, "live_monitor", output)
    )
    settings = replace(settings, source=broker or settings.source)
    monitor = LiveMonitor(spark, settings, key_value_store, database)
    if not database:
        monitor.take_over(read_table(spark, data_dir, "stored_offsets"))
    if not key_value_store:
        logger.warning(
            "dry run: the store commands are only written to %s", monitor.outbox.path
        )
    monitor.catch_up()
    return monitor.outbox.read()
