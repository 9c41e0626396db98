"""Read the province dictionary as numbered lines from a Parquet table or a text file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topuplens.operators.running import running_total
from topuplens.sources.tables import SCHEMAS


def read_dictionary_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read line_no and line_text from Parquet if the path ends in .parquet, otherwise from UTF-8 text."""
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.schema(SCHEMAS["province_lines"]).parquet(path)
    return read_numbered_lines(spark, path)


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file with 1-based line numbers. Files in a directory are ordered by name.

    A single task reads each file split sequentially, so IDs increase in line order within a split.
    """
    lines_df = spark.read.text(path).selectExpr(
        "value AS line_text",
        "struct(_metadata.file_path, _metadata.file_block_start) AS split",
        "monotonically_increasing_id() AS line_id",
    )
    numbered_df = running_total(
        lines_df, [], block=F.col("split"), order=["line_id"], amount="1"
    )
    return numbered_df.selectExpr("running_total AS line_no", "line_text")
