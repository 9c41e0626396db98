"""Data quality metrics for the log: rejected, duplicate and late records, and schema drift."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topuplens.functions.expressions import (
    first_matching_rule,
    magnitude_bucket,
    named_exprs,
    null_safe_join_condition,
)
from topuplens.functions.payloads import may_contain_letter, with_json_object
from topuplens.functions.times import DAY, HOUR, MINUTE, millis_between, utc_date
from topuplens.operators.orders import (
    IS_ORDER,
    IS_REQUEST,
    NOTIFY_LETTER,
    classify_records,
    extract_orders,
)
from topuplens.sources.tables import POSITION_KEY
from topuplens.workspace import truncate_lineage, staged

OCCURRENCE_MEASURES = {
    "records": "count(*)",
    "first_seen": "min(appended_at)",
    "last_seen": "max(appended_at)",
}
ROLLED_UP_OCCURRENCE_MEASURES = {
    "records": "sum(records)",
    "first_seen": "min(first_seen)",
    "last_seen": "max(last_seen)",
}

# The first matching condition determines an order's delay band.
DELAY_BANDS = {
    "unknown": "delay_ms IS NULL",
    "early": "delay_ms < 0",
    "minute": f"delay_ms <= {MINUTE * 1000}",
    "hour": f"delay_ms <= {HOUR * 1000}",
    "day": f"delay_ms <= {DAY * 1000}",
    "later": "true",
}

# The first matching condition determines a request's status.
REQUEST_STATUSES = {
    "unrequested": "NOT asked",
    "unanswered": "NOT answered",
    "failed": "credits = 0",
    "credited_repeatedly": "credits > 1",
    "amount_differs": "asked_fee IS DISTINCT FROM credited",
    "settled": "true",
}

# Request IDs are counted per hash bucket. A bucket is skewed if its count exceeds the mean plus the threshold.
ID_BUCKETS = 1024
SKEWED_BUCKET_THRESHOLD = 10_000
REQUEST_ID_PATTERN = r'"requestId"\s*:\s*"?([^",}\s]{12,})'


def outcomes_by_arrival_date(log: DataFrame) -> DataFrame:
    """Return the record count and share of each outcome per arrival date."""
    daily_total = F.sum("records").over(Window.partitionBy("arrival_date"))
    return (
        classify_records(log)
        .groupBy(utc_date("appended_at").alias("arrival_date"), "outcome")
        .agg(*named_exprs(**OCCURRENCE_MEASURES))
        .withColumn("share", F.col("records") / daily_total)
        .select(
            "arrival_date", "outcome", "records", "share", "first_seen", "last_seen"
        )
    )


def profile_fields(log: DataFrame) -> DataFrame:
    """Return the frequency and first/last seen times of each top-level field per service.

    There are few distinct field lists, so records are aggregated by field list before exploding.
    """
    # The parsed map keeps duplicate keys and a plain lookup returns the first, so search from the end.
    position_from_end = (
        "nullif(array_position(reverse(map_keys(line)), 'serviceName'), 0)"
    )
    field_list_counts = truncate_lineage(
        with_json_object(log, "line", "payload")
        .filter("line IS NOT NULL")
        .groupBy(
            *named_exprs(
                service=f"lower(try_element_at(map_values(line), -int({position_from_end})))",
                names="map_keys(line)",
            )
        )
        .agg(*named_exprs(**OCCURRENCE_MEASURES))
    )
    service_totals = field_list_counts.groupBy("service").agg(
        *named_exprs(of_service="sum(records)")
    )
    return (
        field_list_counts.selectExpr(
            "*", "explode(array_distinct(names)) AS field_name"
        )
        .groupBy("service", "field_name")
        .agg(*named_exprs(**ROLLED_UP_OCCURRENCE_MEASURES))
        .alias("fields")
        .join(
            service_totals.alias("services"),
            null_safe_join_condition("fields", "services", ["service"]),
        )
        .selectExpr(
            "fields.service",
            "field_name",
            "records",
            "records / of_service AS share",
            "first_seen",
            "last_seen",
        )
    )


def find_duplicate_requests(log: DataFrame) -> DataFrame:
    """Return requests with multiple orders and the excess amount from successes after the first.

    Payloads are compared by SHA-256 digest, which is an eighth of their size in the shuffle. Most
    requests have one order, so partial aggregation would not help: orders are shuffled just once,
    by request ID. Only skewed IDs, with too many orders for one task, use multi-stage aggregation.
    """
    orders = extract_orders(log, "unhex(sha2(payload, 256)) AS payload_digest").select(
        *(
            *POSITION_KEY,
            "appended_at",
            "request_id",
            "payload_digest",
            "s_order",
            "money",
        ),
        magnitude_bucket("money").alias("magnitude"),
    )
    skewed_buckets = _find_skewed_buckets(log)
    if not skewed_buckets:
        return _aggregate_duplicates(_filter_duplicate_orders(orders))
    orders = staged(orders)
    is_skewed = _id_bucket().isin(skewed_buckets)
    unskewed_duplicates = _aggregate_duplicates(
        _filter_duplicate_orders(orders.filter(~is_skewed))
    )
    return unskewed_duplicates.unionByName(
        _aggregate_duplicates(orders.filter(is_skewed))
    )


def _id_bucket() -> Column:
    return F.pmod(F.xxhash64("request_id"), ID_BUCKETS)


def _find_skewed_buckets(log: DataFrame) -> list[int]:
    """Find skewed ID buckets by regex, without parsing. A misread ID affects the plan, never the result."""
    request_ids = F.explode(
        F.regexp_extract_all("payload", F.lit(REQUEST_ID_PATTERN))
    ).alias("request_id")
    bucket_counts = dict(
        log.filter(may_contain_letter("payload", NOTIFY_LETTER))
        .select(request_ids)
        .groupBy(_id_bucket())
        .count()
        .collect()
    )
    threshold = sum(bucket_counts.values()) / ID_BUCKETS + SKEWED_BUCKET_THRESHOLD
    return [bucket for bucket, count in bucket_counts.items() if count > threshold]


def _filter_duplicate_orders(orders: DataFrame) -> DataFrame:
    """Keep orders that share a request ID, partitioned and sorted for `_aggregate_duplicates`."""
    request_window = Window.partitionBy("request_id").orderBy(
        "magnitude", "payload_digest"
    )
    order_count = F.count("*").over(
        request_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return orders.withColumn("of_request", order_count).filter("of_request > 1")


def _aggregate_duplicates(orders: DataFrame) -> DataFrame:
    """Return one summary row for each request with multiple orders.

    Amounts are first summed per magnitude bucket, and the first success is subtracted only from its
    own bucket, so small later fees are not lost to floating-point rounding against a huge first fee.
    """
    arrival_struct = "struct(appended_at, topic, partition_id, record_offset, money)"
    excess_money_expr = "part.money - if(part.first = min(first), part.first.money, 0)"
    return (
        orders.groupBy("request_id", "magnitude")
        .agg(
            *named_exprs(
                **OCCURRENCE_MEASURES,
                distinct_payloads="count(DISTINCT payload_digest)",
                succ="sum(s_order)",
                money="sum(money)",
                first=f"min(if(s_order = 1, {arrival_struct}, NULL))",
            )
        )
        .groupBy("request_id")
        .agg(
            *named_exprs(
                notifications="sum(records)",
                distinct_payloads="sum(distinct_payloads)",
                succ="sum(succ)",
                is_conflict="sum(succ) BETWEEN 1 AND sum(records) - 1",
                first_seen="min(first_seen)",
                last_seen="max(last_seen)",
                excess_money=f"aggregate(collect_list((first, money)), 0D, (sum, part) -> sum + ({excess_money_expr}))",
            )
        )
        .filter("notifications > 1")
    )


def aggregate_delay_bands(orders: DataFrame) -> DataFrame:
    """Aggregate order counts and amounts by arrival date and request-to-arrival delay band."""
    daily_total = F.sum("total").over(Window.partitionBy("arrival_date"))
    return (
        orders.withColumn("delay_ms", millis_between("request_ts", "appended_at"))
        .groupBy(
            utc_date("appended_at").alias("arrival_date"),
            *named_exprs(band=first_matching_rule(DELAY_BANDS)),
        )
        .agg(
            *named_exprs(
                total="count(*)", total_money="sum(money)", max_delay_ms="max(delay_ms)"
            )
        )
        .withColumn("share", F.col("total") / daily_total)
        .select("arrival_date", "band", "total", "total_money", "share", "max_delay_ms")
    )


def reconcile_requests(log: DataFrame) -> DataFrame:
    """Reconcile request records with their orders, with no time bound, and aggregate by day and status."""
    is_credit = f"{IS_ORDER} AND s_order = 1"
    return (
        classify_records(log)
        .filter(f"request_id IS NOT NULL AND ({IS_REQUEST} OR {IS_ORDER})")
        .selectExpr(
            "request_id",
            "day",
            "fee",
            f"{IS_REQUEST} AS is_request",
            f"{is_credit} AS is_credit",
        )
        .groupBy("request_id", "day")
        .agg(
            *named_exprs(
                asked="bool_or(is_request)",
                answered="bool_or(NOT is_request)",
                credits="count_if(is_credit)",
                asked_fee="max(fee) FILTER (WHERE is_request)",
                credited="sum(fee) FILTER (WHERE is_credit)",
            )
        )
        .groupBy("day", *named_exprs(status=first_matching_rule(REQUEST_STATUSES)))
        .agg(
            *named_exprs(
                requests="count(*)",
                asked_money="sum(ifnull(asked_fee, 0))",
                credited_money="sum(ifnull(credited, 0))",
            )
        )
    )
