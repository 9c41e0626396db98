"""Tests for order classification, rejection reasons and field parsing.

The malformed lines are synthetic test data.
"""

import json
import math
import re
from datetime import UTC, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from tests.builders import (
    FAILURE_CODE,
    BASE_TIME,
    make_log_df,
    make_notification,
    records,
    make_request_line,
)
from tests.comparison import assert_rows, collect_rows
from topuplens.operators.orders import (
    classify_records,
    fail_on_bad_records,
    extract_orders,
    parse_fields,
    extract_rejects,
)

VALID_LINE = make_notification()

LINES_BY_OUTCOME = {
    "order": [
        VALID_LINE,
        f" \n{VALID_LINE}\t",
        make_notification(serviceName="RECHARGENOTIFYREQ"),
        VALID_LINE.replace("y", rf"\u{ord('y'):04x}"),
        VALID_LINE.replace("{", '{"serviceName": "other", "bussinessRst": null, '),
        make_notification(upstream={"serviceName": "other", "chargefee": "n/a"}),
        make_notification(
            _unreadable="a field that shares a name with the parser's own"
        ),
        make_notification(code=None),
        make_notification(fee=" -1,000.5e1 "),
        make_notification(result=FAILURE_CODE, fee=None),
        make_notification(
            result=FAILURE_CODE, requestId="no time at all", receiveNotifyTime="soon"
        ),
        make_notification(result="0000 ", fee=None),
    ],
    "other_service": [
        make_request_line(),
        make_notification(serviceName="reChargeNotifyReq "),
        make_notification(serviceName="reChargeNotifyRe\n"),
        make_notification(serviceName="", fee="n/a"),
        make_notification(serviceName=7),
    ],
    "bad_json": [
        None,
        "",
        " ",
        "null",
        "17",
        '"text"',
        VALID_LINE + ',{"_marker":""}]} junk',
        '{}],"_listed":[' + VALID_LINE,
        f"[{VALID_LINE}]",
        VALID_LINE[:-1],
        f"{VALID_LINE} x",
        VALID_LINE + VALID_LINE,
        f"{VALID_LINE},{VALID_LINE}",
        f"{VALID_LINE}]}}",
        f"{VALID_LINE},null]}}",
        f'{VALID_LINE}],"more":[{VALID_LINE}',
        VALID_LINE.replace('"', "'"),
        VALID_LINE.replace("50", "NaN"),
        VALID_LINE.replace('"100"', r'"\x"'),
        VALID_LINE.replace("}", ",}"),
    ],
    "no_service": [
        "{}",
        VALID_LINE.replace("serviceName", "ServiceName"),
        VALID_LINE.replace("}", ',"serviceName":null}'),
    ],
    "bad_fee": [
        make_notification(result=result, fee=fee)
        for result in ("0000", FAILURE_CODE)
        for fee in ("", "n/a", "NaN", "Infinity", "1e999", "5d", "0x10", "5 0", True)
    ],
    "no_fee": [make_notification(fee=None, requestId=None)],
    "no_result": [make_notification(result=None, requestId=None)],
    "bad_request_id": [
        make_notification(requestId=None),
        make_notification(result=FAILURE_CODE, requestId="20240301120"),
    ],
    "bad_request_time": [
        make_notification(requestId=text, receiveNotifyTime=None)
        for text in (
            "202403011200",
            "20230229120000000",
            "20240301120060000",
            "20240301240000000",
        )
    ],
    "bad_notify_time": [
        make_notification(receiveNotifyTime=text)
        for text in (
            None,
            "202403011200000001",
            "2024030112000000 ",
            "+0240301120000000",
            "20240301120000.00",
        )
    ],
}
CASES = [
    (line, outcome) for outcome, lines in LINES_BY_OUTCOME.items() for line in lines
]


@pytest.fixture
def edge_log(spark):
    return make_log_df(spark, records(line for line, _ in CASES))


def test_classifies_each_line_with_expected_outcome(edge_log):
    assert (
        collect_rows(
            classify_records(edge_log).orderBy("record_offset"), "payload", "outcome"
        )
        == CASES
    )


def test_orders_and_rejects_cover_all_records_except_other_services(edge_log):
    expected_orders = [(line,) for line in LINES_BY_OUTCOME["order"]]
    expected_rejects = [
        case for case in CASES if case[1] not in ("order", "other_service")
    ]
    assert_rows(extract_orders(edge_log, "payload").select("payload"), expected_orders)
    assert_rows(extract_rejects(edge_log).select("payload", "reason"), expected_rejects)


def test_failed_order_contributes_only_to_order_count(spark):
    request_ts = datetime(2024, 2, 29, 8, 5, 59, 999_000, tzinfo=UTC)
    lines = [
        make_notification(request_ts, fee="1,000", millis=-250),
        make_notification(result=FAILURE_CODE, fee=30),
    ]
    orders_df = extract_orders(make_log_df(spark, records(lines)))
    assert_rows(
        orders_df.select(
            "day",
            "hour",
            "minutes",
            "request_ts",
            "fee",
            "t_order",
            "s_order",
            "money",
            "times",
        ),
        [
            ("20240229", "08", "05", request_ts, 1000, 1, 1, 1000, -250),
            ("20240301", "12", "00", BASE_TIME, 30, 1, 0, 0, 0),
        ],
    )


def test_timestamps_ignore_dst_transition_in_session_timezone(spark):
    dst_gap_ts = datetime(2024, 3, 10, 2, 30, tzinfo=UTC)
    log_df = make_log_df(
        spark, records([make_notification(dst_gap_ts, millis=3_600_000)])
    )
    assert collect_rows(extract_orders(log_df), "request_ts", "times") == [
        (dst_gap_ts, 3_600_000)
    ]


def test_fail_fast_error_identifies_bad_record(spark):
    log_df = make_log_df(
        spark,
        records(
            [VALID_LINE, make_request_line(), make_notification(fee=None)],
            first_offset=40,
            partition=3,
        ),
    )
    with pytest.raises(
        SparkRuntimeException, match="topic log, partition 3, offset 42: no_fee"
    ):
        fail_on_bad_records(classify_records(log_df)).collect()


def reference_parse_time(text: str | None) -> datetime | None:
    parts = re.fullmatch(
        r"(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)(\d{3})", text or "", re.ASCII
    )
    try:
        return parts and datetime(
            *map(int, parts.groups()[:6]), int(parts[7]) * 1000, tzinfo=UTC
        )
    except ValueError:
        return None


def reference_parse_fee(text: str | None) -> float | None:
    number = re.fullmatch(
        r" *[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)? *", (text or "").replace(",", "")
    )
    return float(number[0]) if number and math.isfinite(float(number[0])) else None


TIMESTAMP_LIKE_STRINGS = st.from_regex(
    r"(0000|1582|1900|2024|9999)[01][0-3][0-3][0189][0-2][0-4]([0-6]0){2}00[01]",
    fullmatch=True,
)
NUMBER_LIKE_VALUES = st.text("0123456789.,-+eE ", max_size=5) | st.integers()
LINES = st.fixed_dictionaries(
    {},
    optional={
        "provinceCode": st.none() | st.text() | st.integers(),
        "chargefee": NUMBER_LIKE_VALUES,
        "receiveNotifyTime": TIMESTAMP_LIKE_STRINGS,
    },
)


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(lines=st.lists(LINES, min_size=40, max_size=60), escape=st.booleans())
def test_parsed_fields_match_reference_implementation(spark, lines, escape):
    log_df = make_log_df(
        spark, records(json.dumps(line, ensure_ascii=escape) for line in lines)
    )
    raw_records = [
        {name: str(value) for name, value in line.items() if value is not None}
        for line in lines
    ]
    assert collect_rows(parse_fields(log_df), "p_code", "fee", "notify_ts") == [
        (
            record.get("provinceCode"),
            reference_parse_fee(record.get("chargefee")),
            reference_parse_time(record.get("receiveNotifyTime")),
        )
        for record in raw_records
    ]
