"""Parse raw log records into typed recharge orders and rejected records with rejection reasons.

All transformations are narrow (no shuffle), support batch and streaming, and parse each line once.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topuplens.functions.expressions import first_matching_rule, with_struct_fields
from topuplens.functions.payloads import (
    parse_decimal,
    equals_ignoring_case,
    finite_or_null,
    may_contain_letter,
    with_json_object,
)
from topuplens.functions.times import (
    parse_compact_digits,
    parse_compact_timestamp,
    parse_lenient_timestamp,
    millis_between,
)
from topuplens.sources.tables import POSITION_KEY

# Service names and result codes, spelled exactly as the recharge services log them.
NOTIFY_SERVICE = "reChargeNotifyReq"
REQUEST_SERVICE = "sendRechargeReq"
SUCCESS_CODE = "0000"
# A letter in NOTIFY_SERVICE that is rare in other lines. Prefiltering on it avoids parsing most of them.
NOTIFY_LETTER = "y"
# All six fields are read as strings because the services quote numbers inconsistently.
LINE_SCHEMA = """serviceName string, bussinessRst string, chargefee string, requestId string,
    receiveNotifyTime string, provinceCode string"""

ORDER = "order"
OTHER_SERVICE = "other_service"
IS_NOTIFICATION = equals_ignoring_case("service_name", NOTIFY_SERVICE)
IS_REQUEST = equals_ignoring_case("service_name", REQUEST_SERVICE)
IS_SUCCESS = f"result_code = '{SUCCESS_CODE}'"
IS_ORDER = f"outcome = '{ORDER}'"
IS_BAD = f"outcome NOT IN ('{ORDER}', '{OTHER_SERVICE}')"

# The first matching rule determines a record's outcome.
OUTCOME_RULES = {
    "bad_json": "NOT is_object",
    "no_service": "service_name IS NULL",
    OTHER_SERVICE: f"NOT {IS_NOTIFICATION}",
    "bad_fee": "has_fee AND fee IS NULL",
    "no_fee": f"{IS_SUCCESS} AND NOT has_fee",
    "no_result": "result_code IS NULL",
    "bad_request_id": "request_id IS NULL OR length(request_id) < 12",
    "bad_request_time": f"{IS_SUCCESS} AND request_ts IS NULL",
    "bad_notify_time": f"{IS_SUCCESS} AND notify_ts IS NULL",
    ORDER: "true",
}

# Time periods are substrings of the request ID, so they reflect request time rather than arrival
# time. They are kept as is even when a failed order's ID does not contain a valid date.
ORDER_MEASURES = {
    "day": "substr(request_id, 1, 8)",
    "hour": "substr(request_id, 9, 2)",
    "minutes": "substr(request_id, 11, 2)",
    "t_order": "1",
    "s_order": f"if({IS_SUCCESS}, 1, 0)",
    "money": f"if({IS_SUCCESS}, fee, 0D)",
    "times": f"if({IS_SUCCESS}, elapsed_ms, 0L)",
}

ORDER_SCHEMA = """topic string, partition_id bigint, record_offset bigint, appended_at timestamp,
    request_id string, result_code string, p_code string, fee double, day string, hour string,
    minutes string, request_ts timestamp, t_order int, s_order int, money double, times bigint"""
ORDER_COLUMNS = tuple(field.split()[0] for field in ORDER_SCHEMA.split(","))

REJECT_SCHEMA = """topic string, partition_id bigint, record_offset bigint, appended_at timestamp,
    payload string, reason string"""
REJECT_COLUMNS = (*POSITION_KEY, "appended_at", "payload", "outcome AS reason")

# Extracts the `fail_on_bad_records` message from the resulting exception.
BAD_RECORD_ERROR = re.compile(
    r"bad record in topic .*?, partition -?\d+, offset -?\d+: \w+"
)


def parse_fields(
    log: DataFrame, more_fields: Sequence[str] = (), lenient_times: bool = False
) -> DataFrame:
    """Parse each payload into typed columns, regardless of service. Unparseable values become null.

    `more_fields` are parsed in the same pass and added as string columns with the same names.
    """
    numeric_columns = {
        "_fee": parse_decimal("line.chargefee"),
        "_requested": parse_compact_digits("substr(line.requestId, 1, 17)"),
        "_notified": parse_compact_digits("line.receiveNotifyTime"),
    }
    if lenient_times:
        request_ts = parse_lenient_timestamp("line.requestId")
        notify_ts = parse_lenient_timestamp("line.receiveNotifyTime")
    else:
        request_ts = parse_compact_timestamp("_requested")
        notify_ts = parse_compact_timestamp("_notified")
    typed_fields = F.struct(
        finite_or_null("_fee").alias("fee"),
        request_ts.alias("request_ts"),
        notify_ts.alias("notify_ts"),
    )
    schema = ", ".join([LINE_SCHEMA, *(f"`{name}` string" for name in more_fields)])
    parsed_log = with_json_object(log, "line", "payload", schema)
    return (
        with_struct_fields(parsed_log.withColumns(numeric_columns), typed_fields)
        .withColumn("elapsed_ms", millis_between("request_ts", "notify_ts"))
        .selectExpr(
            f"* EXCEPT (line, {', '.join(numeric_columns)})",
            "line IS NOT NULL AS is_object",
            "line.serviceName AS service_name",
            "line.bussinessRst AS result_code",
            "line.requestId AS request_id",
            "line.provinceCode AS p_code",
            "line.chargefee IS NOT NULL AS has_fee",
            *(f"line.`{name}`" for name in more_fields),
        )
    )


def classify_records(
    log: DataFrame, more_fields: Sequence[str] = (), lenient_times: bool = False
) -> DataFrame:
    """Add parsed fields, `outcome` and order measures (meaningful only when the outcome is 'order')."""
    return parse_fields(log, more_fields, lenient_times).selectExpr(
        "*",
        f"{first_matching_rule(OUTCOME_RULES)} AS outcome",
        *(f"{expression} AS {name}" for name, expression in ORDER_MEASURES.items()),
    )


def fail_on_bad_records(classified: DataFrame) -> DataFrame:
    """Pass records through; evaluating a bad record fails the job with its position and reason."""
    message = "'bad record in topic %s, partition %d, offset %d: %s'"
    error_expr = (
        f"raise_error(format_string({message}, {', '.join(POSITION_KEY)}, outcome))"
    )
    return classified.filter(f"if({IS_BAD}, {error_expr}, true)")


def extract_orders(
    log: DataFrame, *extra_columns: str, more_fields: Sequence[str] = ()
) -> DataFrame:
    """Return one order per valid notification. Resent notifications are not deduplicated."""
    candidates = log.filter(may_contain_letter("payload", NOTIFY_LETTER))
    orders = classify_records(candidates, more_fields).filter(IS_ORDER)
    return orders.selectExpr(*ORDER_COLUMNS, *extra_columns, *more_fields)


def extract_arrivals(log: DataFrame, *order_columns: str) -> DataFrame:
    """Return `appended_at` for every record, plus `order_columns` (null for non-order records).

    Lets a job read both the orders and the arrival times of the whole log in a single pass.
    """
    candidate_payload = F.when(
        may_contain_letter("payload", NOTIFY_LETTER), F.col("payload")
    )
    return classify_records(log.withColumn("payload", candidate_payload)).selectExpr(
        "appended_at",
        *(f"if({IS_ORDER}, {name}, NULL) AS {name}" for name in order_columns),
    )


def extract_rejects(log: DataFrame) -> DataFrame:
    """Return records that are neither orders nor well-formed lines from other services, with reasons."""
    return classify_records(log).filter(IS_BAD).selectExpr(*REJECT_COLUMNS)


def successes(orders: DataFrame) -> DataFrame:
    return orders.filter("s_order = 1")


def filter_valid_request_times(orders: DataFrame) -> DataFrame:
    """Keep orders whose request ID starts with a valid timestamp. Only failed orders can lack one."""
    return orders.filter("request_ts IS NOT NULL")
