"""Daily KPIs with resent notifications deduplicated."""

from pyspark.sql import DataFrame, SparkSession

from topuplens.functions.expressions import named_exprs
from topuplens.operators.kpis import (
    PARTIAL_SUM_SCHEMA,
    merge_partial_sums,
    aggregate_partial_sums,
    roll_up,
)
from topuplens.operators.orders import ORDER_MEASURES, extract_orders
from topuplens.sources.streams import LogSource, get_retained_log_source
from topuplens.streaming.base import BatchKey, TableJob
from topuplens.workspace import cached, resolve_output_folder

# Orders matching on these columns are duplicates. A failure and a later success of one request are not.
DEDUP_KEY = ("request_id", "result_code", "p_code", "money", "times")
DERIVED_COLUMNS = {name: ORDER_MEASURES[name] for name in ("day", "t_order", "s_order")}
DUPLICATES_SCHEMA = """request_id string, result_code string, p_code string, money double, times bigint,
    day string, copies bigint"""


class DeduplicatedDayKpis(TableJob):
    """Deduplicates orders using state that never expires, since a duplicate may arrive at any time.

    The state counts duplicates, whereas `dropDuplicates` would discard them. This reports how many
    were dropped, and map-side aggregation reduces a burst of duplicates before the shuffle.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, source: LogSource, output: str):
        super().__init__(spark, source, output)
        self.days = self.open_table(
            "days",
            f"day string, {PARTIAL_SUM_SCHEMA}",
            fold=lambda partial_sums_df: merge_partial_sums(partial_sums_df, "day"),
        )
        self.resent = self.open_table("resent", DUPLICATES_SCHEMA, key=DEDUP_KEY)

    def transform(self, log_df: DataFrame) -> DataFrame:
        # In a stream, current_timestamp() is the batch timestamp and is stable across replays. An
        # order updated by a batch is therefore new if it was seen at no other timestamp.
        return (
            extract_orders(log_df)
            .selectExpr(*DEDUP_KEY, "current_timestamp() AS seen_at")
            .groupBy(*DEDUP_KEY)
            .agg(*named_exprs(copies="count(*)", is_new="min(seen_at) = max(seen_at)"))
            .select("*", *named_exprs(**DERIVED_COLUMNS))
        )

    def result(self) -> DataFrame:
        dropped_counts_df = (
            self.resent.read()
            .groupBy("day")
            .agg(*named_exprs(dropped="sum(copies - 1)"))
        )
        return (
            roll_up(self.days.read(), "day")
            .join(dropped_counts_df, "day", "left")
            .fillna(0, ["dropped"])
        )

    def store(self, batch_df: DataFrame, batch_key: BatchKey) -> None:
        with cached(batch_df):
            # The upsert also runs on replay, because state is only committed if the batch is consumed.
            self.resent.append(batch_df.filter("copies > 1"))
            self.days.append(
                aggregate_partial_sums(batch_df.filter("is_new"), "day"),
                batch_key.label,
            )


def stream_kpi_deduplicated(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain daily KPIs over deduplicated notifications and count the dropped duplicates."""
    output = resolve_output_folder(spark, "kpi_deduplicated", output)
    return DeduplicatedDayKpis(
        spark, get_retained_log_source(data_dir), output
    ).catch_up()
