"""Expressions for parsing log payloads. Inputs are column names or SQL expressions."""

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topuplens.functions.expressions import with_struct_fields

# Characters allowed in a decimal number. A cast alone would also accept NaN, 5d, 0x10 and tabs.
DECIMAL_CHARS_PATTERN = r"^[-+0-9.,eE ]+\z"

STRICT_JSON_OPTIONS = """map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
    'columnNameOfCorruptRecord', '_unreadable')"""
# The field name is random so that payloads cannot spoof it.
SENTINEL_FIELD = f"_{secrets.token_hex(8)}"


def parse_decimal(column: str) -> Column:
    """Parse a decimal string as a double, ignoring commas and surrounding spaces. Return null if invalid."""
    cast_expr = f"try_cast(replace({column}, ',', '') AS double)"
    return F.expr(f"if({column} RLIKE r'{DECIMAL_CHARS_PATTERN}', {cast_expr}, NULL)")


def finite_or_null(column: str) -> Column:
    """Replace non-finite values with null, since they would permanently corrupt a running sum."""
    return F.expr(f"if(abs({column}) < double('Infinity'), {column}, NULL)")


def equals_ignoring_case(column: str, word: str) -> str:
    """Build a SQL predicate for case-insensitive equality with `word` (ASCII letters only).

    The cheap equality and length checks short-circuit for nearly all rows. `lower` would copy every
    string and make each executor spend seconds building Unicode tables.
    """
    case_insensitive_match = (
        f"octet_length({column}) = {len(word)} AND {column} RLIKE '(?i){word}'"
    )
    return f"({column} = '{word}' OR {case_insensitive_match})"


def may_contain_letter(payload: str, letter: str) -> Column:
    """Build a predicate that is false only if no string in the JSON contains `letter` in either case.

    JSON encodes a letter literally or as a \\u escape, so checking for both avoids false negatives.
    """
    substrings = (letter.lower(), letter.upper(), r"\u")
    return F.expr(
        " OR ".join(f"contains({payload}, r'{substring}')" for substring in substrings)
    )


def with_json_object(
    df: DataFrame, output_col: str, json_col: str, schema: str | None = None
) -> DataFrame:
    """Parse `json_col` into `output_col`, which is null unless the input is exactly one JSON object.

    The result is a struct with the fields of `schema`, or a map of all fields if no schema is given.

    `from_json` stops at the closing brace and ignores trailing content. To reject such input, it is
    parsed as the first element of an array whose second element must be an appended sentinel. The array
    and sentinel use a random field name so that a payload cannot close the array and inject its own.
    """
    sentinel = SENTINEL_FIELD
    element_type = (
        f"struct<{schema}, {sentinel} string>" if schema else "map<string, string>"
    )
    wrapped_json = (
        f"""concat('{{"{sentinel}":[', {json_col}, ',{{"{sentinel}":""}}]}}')"""
    )
    parsed = f"from_json({wrapped_json}, '{sentinel} array<{element_type}>, _unreadable string', {STRICT_JSON_OPTIONS})"
    is_single_object = f"_unreadable IS NULL AND size({sentinel}) = 2 AND get({sentinel}, 1)['{sentinel}'] IS NOT NULL"
    return with_struct_fields(df, F.expr(parsed)).selectExpr(
        f"* EXCEPT ({sentinel}, _unreadable)",
        f"if({is_single_object}, get({sentinel}, 0), NULL) AS {output_col}",
    )
