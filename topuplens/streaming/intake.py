"""Streaming jobs that process raw records without parsing payloads: offset ledger and archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from topuplens.functions.expressions import named_exprs
from topuplens.functions.times import utc_date
from topuplens.operators.offsets import LEDGER_SCHEMA, fold_ledger, get_offset_ranges
from topuplens.sources.streams import LogSource, get_retained_log_source
from topuplens.sources.tables import MONITOR_GROUP, PARTITION_KEY, SCHEMAS, table_path
from topuplens.streaming.base import BatchKey, StreamJob, TableJob
from topuplens.workspace import cached, resolve_output_folder


class OffsetLedger(TableJob):
    """Commits a batch's offset ranges atomically across partitions. Empty batches are skipped."""

    def __init__(
        self,
        spark: SparkSession,
        source: LogSource,
        output: str,
        group_id: str = MONITOR_GROUP,
    ):
        super().__init__(spark, source, output)
        self.group_id = group_id
        self.table = self.open_table("offsets", LEDGER_SCHEMA, fold=fold_ledger)

    def transform(self, log_df: DataFrame) -> DataFrame:
        return log_df.select(*PARTITION_KEY, "record_offset")

    def result(self) -> DataFrame:
        return self.table.read()

    def store(self, batch_df: DataFrame, batch: BatchKey) -> None:
        with cached(get_offset_ranges(batch_df)) as ranges_df:
            if ranges_df.count():
                entries_df = ranges_df.withColumn("group_id", F.lit(self.group_id))
                self.table.append(entries_df, batch.label)


class RawArchive(StreamJob):
    """Archives raw records as Parquet, partitioned by arrival date.

    Spark's file sink records committed files in a metadata log that readers use, so a restart
    neither loses nor duplicates records. The archive is written as the recharge_log table under
    `output`, so that directory can be used as the data directory for a backfill.
    """

    def writer(self, log_df: DataFrame) -> DataStreamWriter:
        return (
            log_df.withColumn("arrival_date", utc_date("appended_at"))
            .writeStream.format("parquet")
            .partitionBy("arrival_date")
            .option("path", table_path(self.output, "recharge_log"))
        )

    def result(self) -> DataFrame:
        schema = f"{SCHEMAS['recharge_log']}, arrival_date date"
        return self.spark.read.schema(schema).parquet(
            table_path(self.output, "recharge_log")
        )


def stream_offset_ledger(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track the end offset and record count per partition for the monitor's consumer group."""
    output = resolve_output_folder(spark, "offset_ledger", output)
    return OffsetLedger(
        spark, get_retained_log_source(data_dir, spread=False), output
    ).catch_up()


def stream_raw_archive(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive every record so that KPIs can be rebuilt after the topic's retention period.

    Reads the archive back and returns summary statistics per arrival date and partition.
    """
    output = resolve_output_folder(spark, "archive", output)
    archive = RawArchive(spark, get_retained_log_source(data_dir, spread=False), output)
    return (
        archive.catch_up()
        .groupBy("arrival_date", *PARTITION_KEY)
        .agg(
            *named_exprs(
                records="count(*)",
                null_payloads="count_if(payload IS NULL)",
                payload_bytes="sum(ifnull(octet_length(payload), 0))",
                first_offset="min(record_offset)",
                last_offset="max(record_offset)",
            )
        )
    )
