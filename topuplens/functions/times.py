"""Time expressions computed arithmetically in UTC, independent of the session time zone.

Arguments are column names or SQL expressions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def parse_compact_digits(text: str) -> Column:
    """Parse 17 characters as a 1-prefixed bigint for `parse_compact_timestamp`, or null if invalid.

    The prefix preserves leading zeros and makes the cast fail on a sign or a leading space.
    """
    return F.expr(
        f"if(octet_length({text}) = 17, try_cast('1' || {text} AS bigint), NULL)"
    )


def parse_compact_timestamp(digits: str) -> Column:
    """Convert `parse_compact_digits` output (yyyyMMddHHmmssSSS) to a timestamp, or null if invalid.

    Arithmetic is faster than Spark's pattern parser. Year 0 and second 60 are treated as invalid.
    """
    year_to_minute_args = ", ".join(
        f"int({digits} div {10**offset} % {10**width})"
        for offset, width in ((13, 4), (11, 2), (9, 2), (7, 2), (5, 2))
    )
    millis = f"{digits} % 100000"
    return F.expr(f"""
        CASE WHEN {digits} >= {10001 * 10**13} AND {millis} < 60000
        THEN timestamp_millis(unix_millis(try_make_timestamp({year_to_minute_args}, 0, 'Z')) + {millis})
        END""")


def parse_lenient_timestamp(text: str) -> Column:
    """Parse a 17-digit yyyyMMddHHmmssSSS prefix as a timestamp, or return null if there is none.

    Out-of-range fields roll over, starting with the month: 30 February 2024 becomes 1 March.
    """
    year, month, day, hour, minute, millis = (
        f"try_cast(substr({text}, {start}, {width}) AS int)"
        for start, width in ((1, 4), (5, 2), (7, 2), (9, 2), (11, 2), (13, 5))
    )
    days = f"unix_date(add_months(DATE '1970-01-01', ({year} - 1970) * 12 + {month} - 1)) + {day} - 1L"
    seconds = f"({days}) * {DAY} + {hour} * {HOUR} + {minute} * {MINUTE}"
    return F.expr(
        f"if({text} RLIKE '^[0-9]{{17}}', timestamp_millis(({seconds}) * 1000 + {millis}), NULL)"
    )


def millis_between(start: str, end: str) -> Column:
    """Return the signed milliseconds from `start` to `end`, truncating both to milliseconds first."""
    return F.expr(f"unix_millis({end}) - unix_millis({start})")


def time_bucket(timestamp: str, seconds: int) -> Column:
    """Return the timestamp's bucket index, using buckets of `seconds` counted from the Unix epoch."""
    return F.expr(f"floor(unix_seconds({timestamp}) / {seconds})")


def utc_date(timestamp: str) -> Column:
    return F.expr(f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / {DAY})))")


def hour_start(timestamp: str) -> Column:
    return F.expr(
        f"timestamp_seconds(floor(unix_seconds({timestamp}) / {HOUR}) * {HOUR})"
    )


def hour_of_day(timestamp: str) -> Column:
    return F.expr(f"int(pmod(unix_seconds({timestamp}), {DAY}) div {HOUR})")


def minute_of_day(timestamp: str) -> Column:
    return F.expr(f"int(pmod(unix_seconds({timestamp}), {DAY}) div {MINUTE})")
