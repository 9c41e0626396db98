"""Traffic distribution across time, partitions and message keys. Payloads are never read."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topuplens.functions.expressions import named_exprs
from topuplens.functions.times import utc_date
from topuplens.sources.tables import PARTITION_KEY


def find_peak_throughput(log: DataFrame, max_records_per_second: int) -> DataFrame:
    """Return the earliest peak second and the records over the rate limit per arrival date and partition."""
    return (
        log.groupBy(
            *PARTITION_KEY,
            *named_exprs(second="timestamp_seconds(unix_seconds(appended_at))"),
        )
        .agg(*named_exprs(arrived="count(*)"))
        .groupBy(utc_date("second").alias("arrival_date"), *PARTITION_KEY)
        .agg(
            *named_exprs(
                records="sum(arrived)",
                peak_at="min(struct(-arrived, second)).second",
                peak_records="max(arrived)",
                share_of_limit=f"max(arrived) / {max_records_per_second}",
                records_over_limit=f"sum(greatest(arrived - {max_records_per_second}, 0))",
            )
        )
    )


def compute_partition_skew(log: DataFrame) -> DataFrame:
    """Return each partition's load relative to its topic's mean, and its most frequent message key."""
    topic_mean = F.avg("records").over(Window.partitionBy("topic"))
    return (
        log.groupBy(*PARTITION_KEY, "msg_key")
        .agg(*named_exprs(of_key="count(*)"))
        .groupBy(*PARTITION_KEY)
        .agg(
            *named_exprs(
                records="sum(of_key)",
                keys="count(msg_key)",
                top_key="min(struct(-of_key, msg_key)).msg_key",
                top_key_share="max(of_key) / sum(of_key)",
            )
        )
        .withColumn("relative_load", F.col("records") / topic_mean)
    )
