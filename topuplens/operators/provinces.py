"""Parse the province dictionary and map province codes to names."""

from pyspark.sql import DataFrame

from topuplens.functions.expressions import named_exprs
from topuplens.operators.kpis import aggregate_measures

# Trailing empty fields are ignored, so a valid line needs a tab followed by a non-tab character.
IS_WELL_FORMED = "contains(trim(TRAILING '\t' FROM line_text), '\t')"


def parse_dictionary(lines: DataFrame) -> DataFrame:
    """Parse tab-separated code/name pairs, untrimmed, keeping the last well-formed line per `p_code`."""
    return (
        lines.filter(IS_WELL_FORMED)
        .selectExpr(
            "split_part(line_text, '\t', 1) AS p_code",
            "split_part(line_text, '\t', 2) AS p_name",
            "line_no",
        )
        .groupBy("p_code")
        .agg(*named_exprs(p_name="max_by(p_name, line_no)", line_no="max(line_no)"))
    )


def find_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return lines that do not contain a code/name pair, with their line numbers."""
    return lines.filter(f"NOT {IS_WELL_FORMED}")


def with_province(df: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add `province` by looking up `p_code`, falling back to the code itself if it is unmapped.

    Multiple codes can share a name, so per-code totals must be re-aggregated afterwards.
    """
    return df.join(dictionary.select("p_code", "p_name"), "p_code", "left").selectExpr(
        *df.columns, "coalesce(p_name, p_code) AS province"
    )


def compute_code_coverage(orders: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return order counts and mapping status for every code in the orders or the dictionary."""
    codes_per_name = dictionary.groupBy("p_name").agg(
        *named_exprs(codes_with_name="count(*)")
    )
    return (
        aggregate_measures(orders, "p_code")
        .join(dictionary.join(codes_per_name, "p_name"), "p_code", "full")
        .selectExpr(
            "p_code",
            "p_name",
            "ifnull(total, 0) AS total",
            "ifnull(succ, 0) AS succ",
            "ifnull(codes_with_name, 0) AS codes_with_name",
            """CASE WHEN p_code IS NULL THEN 'missing'
                    WHEN p_name IS NULL THEN 'unknown'
                    WHEN total IS NULL THEN 'unused'
                    ELSE 'mapped' END AS status""",
        )
    )
