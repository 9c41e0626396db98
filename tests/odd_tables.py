"""Small versions of all input tables, covering the data quality issues the jobs must handle.

The malformed lines are synthetic test data.
"""

from collections import Counter
from datetime import UTC, datetime, timedelta
from random import Random

from tests.builders import (
    FAILURE_CODE,
    BASE_TIME,
    Record,
    make_notification,
    make_request_line,
)

START = datetime(2024, 2, 24, tzinfo=UTC)

# Starting offsets per partition: zero, just before a block boundary, and beyond the 32-bit range.
FIRST_OFFSETS = {
    ("log", 0): 0,
    ("log", 2): 2**16 - 40,
    ("log", 10): 2**40 - 70,
    ('Zweit"ü', 0): 5,
}
CODES = ("100", "100", "100", "200", "201", "300", "South", " 100", "", None)
RESULTS = ("0000", "0000", "0000", "0000", FAILURE_CODE, FAILURE_CODE, "0", "0000 ")
FEES = (10, 30, 49.9, 50, "50", "1,000", " 20 ", 0, -5, 0.1, 1e6)

MALFORMED_LINES = (
    None,
    "",
    "null",
    "[1, 2]",
    "plain text",
    make_notification()[:-9],
    make_notification() + " and more",
    "{}",
    '{"serviceName": null, "Größe": {"serviceName": "inner"}}',
    '{"serviceName": "first", "x": 1, "x": null, "serviceName": "LastReq"}',
    make_notification(fee="n/a", result=FAILURE_CODE),
    make_notification(fee="NaN"),
    make_notification(fee=None),
    make_notification(result=None),
    make_notification(requestId="20240301"),
    make_notification(requestId="20240230120000000001"),
    make_notification(receiveNotifyTime="2024-03-01 12:00"),
    make_notification(serviceName=" reChargeNotifyReq"),
    make_notification(serviceName="SENDRECHARGEREQ", requestId=None),
)
EDGE_CASE_ORDERS = (
    make_notification(result=FAILURE_CODE, fee=None, receiveNotifyTime="soon"),
    make_notification(result=FAILURE_CODE, requestId="20240230120000000001"),
    make_notification(result=FAILURE_CODE, requestId="R/..%=é:😀 ?*0001"),
    make_notification(serviceName="RECHARGENOTIFYREQ", provinceCode=200),
    make_notification(datetime(2037, 1, 1, tzinfo=UTC), millis=-400_000_000_000),
    make_notification(
        datetime(1969, 12, 31, 23, 59, 59, 999_000, tzinfo=UTC),
        millis=1_700_000_000_000,
    ),
    make_notification(
        datetime(1, 1, 1, tzinfo=UTC), receiveNotifyTime="99991231235959999"
    ),
    make_notification(datetime(9999, 12, 31, 23, 59, 59, tzinfo=UTC), millis=0),
    make_notification(
        datetime(2024, 2, 29, 23, 59, 59, tzinfo=UTC), retMsg="x" * 30_000
    ),
)

PROVINCE_LINES = (
    "100\tOld North",
    "",
    "200\tSouth\textra",
    "201\tSouth",
    "no tab",
    "100\tNorth",
    "100\t\t",
    "\tNameless",
    " 100\t\tpadded",
    "900\tunused",
)


def make_edge_case_tables(seed: int = 1) -> dict[str, list]:
    """Return shuffled rows for each input table, keyed by table name."""
    rng = Random(seed)
    log = _make_log(rng)
    tables = {
        "recharge_log": log,
        "province_lines": list(enumerate(PROVINCE_LINES, 1)),
        "stored_offsets": _make_stored_offsets(log),
        "batch_ranges": _make_batch_ranges(rng),
        "counter_store": _make_counter_store(),
        "counter_deltas": _make_counter_deltas(rng),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def _make_log(rng: Random) -> list[Record]:
    events = [
        (_random_timestamp(rng), line) for line in (*MALFORMED_LINES, *EDGE_CASE_ORDERS)
    ]
    # Align request bursts to ten-minute intervals so timestamps tie and fall exactly on boundaries.
    burst_times = [_random_timestamp(rng) for _ in range(40)]
    for serial in range(240):
        request_ts = rng.choice(burst_times) + timedelta(minutes=10 * rng.randrange(4))
        if rng.random() < 0.8:
            events.append((request_ts, make_request_line(request_ts, serial)))
        province_code = rng.choice(CODES)
        for _ in range(rng.choice((0, 1, 1, 1, 1, 2))):
            result = rng.choice(RESULTS)
            fee = rng.choice(FEES)
            line = make_notification(
                request_ts,
                result,
                fee,
                province_code,
                rng.randrange(-2, 30) * 250,
                serial,
            )
            events += [
                (request_ts + _random_delay(rng), line)
                for _ in range(rng.choice((1, 1, 1, 2)))
            ]
    # Simulate a hot key: a third of the log duplicates one request's lines, all in the same millisecond.
    hot_key_lines = (
        make_request_line(serial=999),
        make_notification(serial=999),
        make_notification(result=FAILURE_CODE, serial=999),
    )
    events += [(BASE_TIME, rng.choice(hot_key_lines)) for _ in range(len(events) // 2)]

    next_offsets, log = Counter(FIRST_OFFSETS), []
    for timestamp, line in sorted(
        events, key=lambda event: event[0] + timedelta(hours=rng.uniform(0, 9))
    ):
        topic_partition = rng.choice(list(FIRST_OFFSETS))
        key = CODES[len(log) % len(CODES)]
        log.append(
            Record(
                *topic_partition, next_offsets[topic_partition], timestamp, key, line
            )
        )
        next_offsets[topic_partition] += rng.choice((*[1] * 30, 2, 3, 130))
    return log


def _random_timestamp(rng: Random) -> datetime:
    return START + timedelta(minutes=10 * rng.randrange(16 * 144))


def _random_delay(rng: Random) -> timedelta:
    minutes = rng.choice((0, 0, 1, 1, 10, 10, -10, 60, 70, 120, 1440, 1441, 5000))
    return timedelta(
        minutes=minutes, microseconds=rng.choice((0, 0, 0, 1000, -1000, 400))
    )


def _make_stored_offsets(log: list[Record]) -> list[tuple]:
    end_offset = max(row.record_offset for row in log if row[:2] == ("log", 0)) + 1
    return [
        ("log", 0, "kpi-monitor", 150),
        ("log", 10, "kpi-monitor", 7),
        ("gone", 0, "kpi-monitor", 1),
        ("log", 0, "KPI-monitor", end_offset),
        ("log", 2, "KPI-monitor", 2**16),
        ("log", 10, "KPI-monitor", 2**62),
        ("log", 77, "KPI-monitor", 0),
        ('Zweit"ü', 0, "billing", 5),
        ("log", 2, "billing", 2**16 - 1),
    ]


def _make_batch_ranges(rng: Random) -> list[tuple]:
    rows = [
        ("whole", START, "log", 10, 0, 2**61, True),
        ("idle", START, "gone", 0, 3, 3, False),
    ]
    for group_id in ("kpi-monitor", "billing"):
        for (topic, partition), offset in FIRST_OFFSETS.items():
            for batch in range(12):
                offset = max(0, offset + rng.choice((0, 0, 0, 0, 9, -15, -90)))
                until_offset = offset + rng.choice((0, 1, 64, 100, 150))
                batch_ts = START + timedelta(hours=9 * batch)
                row = (
                    group_id,
                    batch_ts,
                    topic,
                    partition,
                    offset,
                    until_offset,
                    rng.random() < 0.8,
                )
                rows += [row] * rng.choice((1, 1, 2))
                offset = until_offset
    return rows


def _make_counter_store() -> list[tuple]:
    consistent_counters = {
        "total": 3.9,
        "succ": 2,
        "money": 60.5,
        "ttime": -7.9,
        "t-12": 3,
        "s-12": 2,
    }
    return [
        *(
            ("A-20240301", field, value, None)
            for field, value in consistent_counters.items()
        ),
        ("B-20240301", "North", 2, None),
        ("B-20240302", "total", 1, START + timedelta(days=2)),
        ("A-no date!", "succ", 1, None),
        ("a-20240301", "total", 1, None),
        ("A-202403011", "total", 1, None),
        ("C-202403011200", "succ", 2, START),
        ("C-202403011200", "money", 60.5, None),
        ("C-202402230000", "succ", 4, START),
        ("C-202403011201", "succ", 1, START + timedelta(days=99)),
    ]


def _make_counter_deltas(rng: Random) -> list[tuple]:
    counters = [
        ("A-20240301", "total"),
        ("A-20240302", "total"),
        ("A-20240301", "t-12"),
        ("B-20240302", "total"),
        ("C-202403011200", "succ"),
        ("C-202403011201", "succ"),
        ("c-202403011200", "succ"),
    ]
    rows = []
    for run in (1, 2):
        for batch in range(8):
            for attempt in range(rng.choice((1, 1, 2, 3))):
                attempt_ts = START + timedelta(hours=12 * (batch * batch + attempt))
                for counter in counters[: rng.choice((1, 3, 4, 7, 7, 7))]:
                    row = (
                        run,
                        batch,
                        attempt_ts,
                        *counter,
                        rng.choice((0, 1, 2.5, -1)),
                    )
                    rows += [row] * rng.choice((1, 1, 2))
    return rows
