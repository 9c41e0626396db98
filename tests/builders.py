"""Builders for small test logs and tables. All log lines, codes and names are synthetic."""

import json
import os
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from topuplens.sources.tables import SCHEMAS, table_path

BASE_TIME = datetime(2024, 3, 1, 12, tzinfo=UTC)
FAILURE_CODE = "1001"
PROVINCE_LINES = [(1, "100\tNorth"), (2, "200\tSouth")]

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


class Record(NamedTuple):
    topic: str
    partition_id: int
    record_offset: int
    appended_at: datetime
    msg_key: str | None
    payload: str | None


def compact(timestamp: datetime) -> str:
    return (
        f"{timestamp.year:04d}{timestamp:%m%d%H%M%S}{timestamp.microsecond // 1000:03d}"
    )


def make_notification(
    at: datetime = BASE_TIME,
    result: str | None = "0000",
    fee: float | str | None = 50,
    code: str | None = "100",
    millis: int = 1000,
    serial: int = 0,
    **overrides: object,
) -> str:
    """Build the JSON result notification for a request made at time `at`. Fields set to None are omitted."""
    payload = {
        "serviceName": "reChargeNotifyReq",
        "bussinessRst": result,
        "chargefee": fee,
        "requestId": f"{compact(at)}{serial:06d}",
        "receiveNotifyTime": compact(at + timedelta(milliseconds=millis)),
        "provinceCode": code,
    }
    return json.dumps(
        {
            name: value
            for name, value in (payload | overrides).items()
            if value is not None
        }
    )


def make_request_line(at: datetime = BASE_TIME, serial: int = 0) -> str:
    return make_notification(
        at, serial=serial, serviceName="sendRechargeReq", receiveNotifyTime=None
    )


def make_record(
    offset: int,
    payload: str | None,
    at: datetime = BASE_TIME,
    partition: int = 0,
    topic: str = "log",
) -> Record:
    return Record(topic, partition, offset, at, None, payload)


def records(
    payloads: Iterable[str | None], first_offset: int = 0, **record_kwargs
) -> list[Record]:
    """Build one record per payload, at consecutive offsets."""
    return [
        make_record(offset, payload, **record_kwargs)
        for offset, payload in enumerate(payloads, first_offset)
    ]


def make_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    types = {
        name: ARROW_TYPES[sql_type]
        for name, sql_type in map(str.split, schema.split(","))
    }
    return pa.Table.from_pylist(
        [dict(zip(types, row, strict=True)) for row in rows], pa.schema(types)
    )


def frame(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def make_log_df(spark: SparkSession, log_records: Iterable[Record]) -> DataFrame:
    return frame(spark, log_records, SCHEMAS["recharge_log"])


def write_tables(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write all tables to `data_dir` and return its path. Unspecified tables are written empty."""
    for name, schema in SCHEMAS.items():
        _add_file(
            Path(table_path(str(data_dir), name)),
            make_arrow_table(tables.get(name, []), schema),
        )
    return str(data_dir)


def append_log_file(data_dir: str, log_records: Iterable[Record]) -> None:
    """Append a Parquet file to the log table to simulate new streaming input."""
    _add_file(
        Path(table_path(data_dir, "recharge_log")),
        make_arrow_table(log_records, SCHEMAS["recharge_log"]),
    )


def _add_file(table_dir: Path, table: pa.Table) -> None:
    """Atomically add a Parquet file with a later modification time than the previous one.

    The streaming file source orders files by modification time and must never see a partial write.
    """
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.glob("*.parquet")))
    temp_path = table_dir / "_unfinished"
    pq.write_table(table, temp_path)
    os.utime(temp_path, (BASE_TIME.timestamp() + file_index,) * 2)
    temp_path.rename(table_dir / f"{file_index:04d}.parquet")
