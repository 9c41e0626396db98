"""Hourly volume anomaly detection using the median absolute deviation, which is robust to outliers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topuplens.functions.expressions import named_exprs
from topuplens.functions.times import hour_of_day, hour_start
from topuplens.operators.grids import cross_join_dimension
from topuplens.operators.orders import extract_arrivals
from topuplens.sources.inputs import read_log_for_parsing
from topuplens.workspace import truncate_lineage

ANOMALY_THRESHOLD = 5


def score_hourly_volumes(log: DataFrame) -> DataFrame:
    """Score each province's hourly order count against the same hour of day across all dates.

    Hours with no log records at all are omitted, as such gaps are not attributable to a province.
    """
    hourly_counts = truncate_lineage(
        extract_arrivals(log, "p_code")
        .groupBy("p_code", hour_start("appended_at").alias("hour_start"))
        .agg(*named_exprs(total="count(*)"))
    )
    provinces = hourly_counts.select("p_code").dropna().distinct()
    hour_of_day_window = Window.partitionBy("p_code", "hour_no")
    return (
        cross_join_dimension(provinces, hourly_counts.select("hour_start"))
        .join(hourly_counts, ["p_code", "hour_start"], "left")
        .fillna(0, ["total"])
        .withColumn("hour_no", hour_of_day("hour_start"))
        .withColumn("usual_total", F.median("total").over(hour_of_day_window))
        .withColumn(
            "spread",
            F.expr("median(abs(total - usual_total))").over(hour_of_day_window),
        )
        .selectExpr(
            "* EXCEPT (hour_no)", "(total - usual_total) / greatest(spread, 1) AS score"
        )
        .selectExpr("*", f"abs(score) > {ANOMALY_THRESHOLD} AS is_anomaly")
    )


def hourly_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hours in which a province's order volume is unusually high or low for the time of day."""
    return score_hourly_volumes(read_log_for_parsing(spark, data_dir))
