"""A deployment of the monitor as described by a TOML file; monitor.example.toml shows all keys."""

import os
import pkgutil
import tomllib
from dataclasses import dataclass
from functools import partial
from pathlib import Path

from pyspark.sql import SparkSession

from topuplens.sinks.key_value import KeyValueStore
from topuplens.sinks.offset_database import OffsetDatabase
from topuplens.sources.streams import KafkaLogSource, FileLogSource, LogSource
from topuplens.sources.tables import SCHEMAS
from topuplens.streaming.base import DEFAULT_BATCH_SECONDS
from topuplens.streaming.live import LiveMonitor
from topuplens.streaming.monitor import Monitor, MonitorSettings


@dataclass(frozen=True)
class Deployment:
    settings: MonitorSettings
    batch_seconds: float = DEFAULT_BATCH_SECONDS
    # Path to a Parquet table of starting offsets.
    stored_offsets: str | None = None
    # Once this path exists, the monitor finishes its current batch and stops.
    stop_file: str | None = None
    key_value_store: KeyValueStore | None = None
    offset_database: OffsetDatabase | None = None

    @classmethod
    def from_file(cls, path: str) -> "Deployment":
        """Load a TOML config file. A missing or unknown key raises a TypeError naming the key."""
        config = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        settings = MonitorSettings(
            _build_source(config.pop("source", {})), **config.pop("monitor", {})
        )
        for name, service in (
            ("key_value_store", KeyValueStore),
            ("offset_database", OffsetDatabase),
        ):
            if name in config:
                config[name] = _build_service(service, **config[name])
        return cls(settings, **config)

    def monitor(self, spark: SparkSession) -> Monitor:
        """Build the monitor for this deployment without starting it."""
        if self.key_value_store or self.offset_database:
            monitor = LiveMonitor(
                spark, self.settings, self.key_value_store, self.offset_database
            )
        else:
            monitor = Monitor(spark, self.settings)
        if self.stored_offsets:
            reader = spark.read.schema(SCHEMAS["stored_offsets"])
            monitor.take_over(reader.parquet(self.stored_offsets))
        return monitor


def _build_source(source_config: dict) -> LogSource:
    if list(source_config) == ["files"]:
        return FileLogSource(**source_config["files"])
    if list(source_config) == ["broker"]:
        return KafkaLogSource(**source_config["broker"])
    raise ValueError("configure either [source.files] or [source.broker]")


def _build_service(
    service: type,
    client: str,
    arguments: dict | None = None,
    arguments_from_environment: dict[str, str] | None = None,
    **options,
):
    """Build a service that uses `client` as its connection factory.

    Secrets are read from environment variables to keep them out of the config file.
    """
    secrets = {
        name: os.environ[env_var]
        for name, env_var in (arguments_from_environment or {}).items()
    }
    return service(
        partial(pkgutil.resolve_name(client), **(arguments or {}), **secrets), **options
    )
