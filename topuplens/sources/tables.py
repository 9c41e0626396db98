"""Input table schemas and readers. Each table is a `<name>.parquet` file or directory in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession

# The default consumer group under which the monitor stores its offsets.
MONITOR_GROUP = "kpi-monitor"

PARTITION_KEY = ("topic", "partition_id")
POSITION_KEY = (*PARTITION_KEY, "record_offset")

SCHEMAS = {
    # The retained records of the message topics, unique on POSITION_KEY.
    "recharge_log": """topic string, partition_id bigint, record_offset bigint,
        appended_at timestamp, msg_key string, payload string""",
    # The lines of the province dictionary file.
    "province_lines": "line_no bigint, line_text string",
    # The offsets from which each consumer group resumes.
    "stored_offsets": "topic string, partition_id bigint, group_id string, until_offset bigint",
    # The offset ranges [from_offset, until_offset) read by past batches. May contain duplicates.
    "batch_ranges": """group_id string, batch_time timestamp, topic string, partition_id bigint,
        from_offset bigint, until_offset bigint, is_committed boolean""",
    # A snapshot of the running counters. A null expires_at means the counter never expires.
    "counter_store": """counter_key string, counter_field string, counter_value double,
        expires_at timestamp""",
    # The journal of counter increments. May contain duplicates.
    "counter_deltas": """run_id bigint, batch_id bigint, written_at timestamp, counter_key string,
        counter_field string, amount double""",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "recharge_log")


def repartition_for_parsing(
    log_df: DataFrame, scan: DataFrame | None = None
) -> DataFrame:
    """Repartition the log across all cores if its scan would leave at least half of them idle.

    Parsing costs several times as much as a shuffle. Larger logs are returned unchanged.
    For a stream, pass a batch read of the same files as `scan`.
    """
    num_cores = log_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = (log_df if scan is None else scan).select().rdd.getNumPartitions()
    return (
        log_df.repartition(num_cores, "record_offset")
        if 2 * num_partitions <= num_cores
        else log_df
    )
