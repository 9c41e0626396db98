"""Typed KPI tables updated from the log stream. No watermark is set, so late orders are never dropped."""

from pyspark.sql import DataFrame, SparkSession

from topuplens.functions.expressions import named_exprs
from topuplens.operators.kpis import GRAINS, MEASURE_SCHEMA, aggregate_measures
from topuplens.operators.orders import extract_orders
from topuplens.operators.provinces import with_province
from topuplens.sources.streams import LogSource, get_retained_log_source
from topuplens.sources.tables import table_path
from topuplens.streaming.base import BatchKey, TableJob
from topuplens.streaming.dictionary import DictionarySnapshot
from topuplens.workspace import resolve_output_folder

# Orders are pre-aggregated map-side, and state grows with the number of time buckets, not with traffic.
# Each state store partition writes a file per batch, so use far fewer partitions than cores.
CORES_PER_STATE_PARTITION = 32
MIN_STATE_PARTITIONS = 4


class RunningAggregate(TableJob):
    """A streaming aggregation of orders that upserts the changed rows after each batch.

    Rows hold totals rather than increments, so rewriting a replayed batch is idempotent.
    """

    output_mode = "update"
    key: tuple[str, ...]
    schema: str

    def __init__(self, spark: SparkSession, source: LogSource, output: str):
        super().__init__(spark, source, output)
        self.table = self.open_table("table", self.schema, key=self.key)

    def aggregate(self, orders_df: DataFrame) -> DataFrame:
        return aggregate_measures(orders_df, *self.key)

    def stream_settings(self) -> dict[str, str]:
        num_cores = self.spark.sparkContext.defaultParallelism
        num_partitions = max(
            MIN_STATE_PARTITIONS, num_cores // CORES_PER_STATE_PARTITION
        )
        return super().stream_settings() | {
            "spark.sql.shuffle.partitions": str(num_partitions)
        }

    def transform(self, log_df: DataFrame) -> DataFrame:
        return self.aggregate(extract_orders(log_df)).selectExpr(*self.table.columns)

    def store(self, batch_df: DataFrame, batch: BatchKey) -> None:
        self.table.append(batch_df)

    def result(self) -> DataFrame:
        return self.table.read()


class DayKpis(RunningAggregate):
    key = GRAINS["day"]
    schema = f"day string, {MEASURE_SCHEMA}"


class HourKpis(RunningAggregate):
    key = GRAINS["hour"]
    schema = "day string, hour string, total bigint, succ bigint"


class MinuteKpis(RunningAggregate):
    key = GRAINS["minute"]
    schema = "day string, hour string, minutes string, succ bigint, total_money double"


class ProvinceKpis(TableJob):
    """Aggregates each batch by province code before looking up names, to avoid an order-level join."""

    def __init__(
        self, spark: SparkSession, source: LogSource, output: str, dictionary: str
    ):
        super().__init__(spark, source, output)
        self.dictionary = DictionarySnapshot(spark, dictionary)
        schema = "day string, province string, succ bigint"
        self.table = self.open_table("table", schema, fold=_sum_by_province)

    def transform(self, log_df: DataFrame) -> DataFrame:
        return extract_orders(log_df).select(*GRAINS["province"], "s_order")

    def store(self, batch_df: DataFrame, batch: BatchKey) -> None:
        by_code_df = batch_df.groupBy(*GRAINS["province"]).agg(
            *named_exprs(succ="sum(s_order)")
        )
        by_name_df = _sum_by_province(
            with_province(by_code_df, self.dictionary.current())
        )
        self.table.append(by_name_df, batch.label)

    def result(self) -> DataFrame:
        return self.table.read()


def _sum_by_province(sums: DataFrame) -> DataFrame:
    return sums.groupBy("day", "province").agg(*named_exprs(succ="sum(succ)"))


def stream_kpi_day(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain running daily totals: orders, successes, recharge amount and processing time."""
    output = resolve_output_folder(spark, "kpi_day", output)
    return DayKpis(spark, get_retained_log_source(data_dir), output).catch_up()


def stream_kpi_hour(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain running order and success counts per hour."""
    output = resolve_output_folder(spark, "kpi_hour", output)
    return HourKpis(spark, get_retained_log_source(data_dir), output).catch_up()


def stream_kpi_minute(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain running success counts and amounts per minute. Minutes with only failures show zeros."""
    output = resolve_output_folder(spark, "kpi_minute", output)
    return MinuteKpis(spark, get_retained_log_source(data_dir), output).catch_up()


def stream_kpi_province(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain running success counts per day and province name."""
    output = resolve_output_folder(spark, "kpi_province", output)
    dictionary = table_path(data_dir, "province_lines")
    return ProvinceKpis(
        spark, get_retained_log_source(data_dir), output, dictionary
    ).catch_up()
