"""Helpers for building column lists and join conditions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def named_exprs(**expressions: str) -> list[Column]:
    """Build columns from SQL expressions, aliased by keyword: `named_exprs(total="count(*)")`."""
    return [
        F.expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def first_matching_rule(rules: Mapping[str, str]) -> str:
    """Build a SQL CASE expression that returns the name of the first matching rule."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{name}'" for name, condition in rules.items()
    )
    return f"CASE {when_clauses} END"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of an expensive struct expression as columns, evaluating it only once per row.

    Catalyst inlines a regular column's expression into every filter it pushes down. Filters on
    generator output are not pushed down, and this generator emits exactly one row per input row.
    """
    return df.select("*", F.inline(F.array(struct)))


def null_safe_join_condition(
    left_alias: str, right_alias: str, join_keys: Sequence[str]
) -> Column:
    """Build a null-safe equality condition for joining two aliased DataFrames."""
    return F.expr(
        " AND ".join(f"{left_alias}.{key} <=> {right_alias}.{key}" for key in join_keys)
    )


def magnitude_bucket(column: str) -> Column:
    """Return a logarithmic bucket ID that is monotonically non-decreasing in `column`.

    There are 16 buckets per power of two, so about 33,000 buckets cover all doubles.
    """
    return F.expr(
        f"bigint(signum({column}) * floor(16 * log2(1 + abs(double({column})))))"
    )
