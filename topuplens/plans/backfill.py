"""Jobs that rebuild or refresh published KPI tables from the retained log."""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topuplens.functions.expressions import named_exprs
from topuplens.operators.digest import prepare_summary_input, digest_of
from topuplens.operators.kpis import (
    MEASURE_SCHEMA,
    PARTIAL_SUM_SCHEMA,
    merge_partial_sums,
    aggregate_partial_sums,
)
from topuplens.operators.orders import classify_records, extract_orders
from topuplens.sinks.by_day import DAY_PARTITION_EXPR, DayRange, DayPartitionedTable
from topuplens.sinks.loads import LoadTracker
from topuplens.sinks.records import QuarantineTable
from topuplens.sinks.versioned import VersionedTable
from topuplens.sources.inputs import read_log_for_parsing
from topuplens.sources.tables import read_log, repartition_for_parsing
from topuplens.threads import run_concurrently
from topuplens.workspace import resolve_output_folder

logger = logging.getLogger(__name__)

INITIAL_LOAD_CUTOFF = datetime(2024, 3, 1, tzinfo=UTC)

KPI_TABLE_SCHEMA = f"grain string, day string, hour string, minutes string, p_code string, {MEASURE_SCHEMA}"
SHRUNK_DAYS_SCHEMA = "day string, stored_total bigint, total bigint"


class KpiTable(DayPartitionedTable):
    """KPIs for all grains, partitioned by grain and day."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, KPI_TABLE_SCHEMA, outer_folders=["grain"])

    def replace_days(self, kpis: DataFrame) -> None:
        """Overwrite the days present in `kpis`, leaving all other days unchanged."""
        # The output is many small files; an explicit partition count stops Spark from using a single task.
        num_partitions = kpis.sparkSession.sparkContext.defaultParallelism
        self.append(
            kpis.selectExpr("*", DAY_PARTITION_EXPR).repartition(
                num_partitions, *self.folders
            )
        )

    def days_shrunk_by(self, kpis: DataFrame) -> DataFrame:
        """Return the days whose order count in `kpis` is lower than the stored count."""
        stored = self.read(where="grain = 'day'").selectExpr(
            "day", "total AS stored_total"
        )
        return stored.join(kpis.filter("grain = 'day'"), "day").filter(
            "total < stored_total"
        )


def kpi_backfill_all_grains(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_day: str | None = None,
    last_day: str | None = None,
    arrived_from: datetime | None = None,
    arrived_before: datetime | None = None,
) -> DataFrame:
    """Recompute the four measures by day, hour, province code and minute in one pass over the log.

    KPIs are written to `output`/kpis, partitioned by grain and day, and rejected records to
    `output`/quarantine. A run overwrites only the days from `first_day` to `last_day` that have orders
    in the log. Records outside the arrival time bounds are skipped at scan time.

    A truncated log still contains a few late-arriving orders for earlier days, so set `first_day` in
    that case. Days whose order count decreases are reported in `output`/shrunk_days.
    """
    output = resolve_output_folder(spark, "backfill", output)
    table = KpiTable(spark, f"{output}/kpis")
    log = read_log_for_parsing(spark, data_dir, arrived_from, arrived_before)
    with digest_of(prepare_summary_input(classify_records(log))) as summary:
        kpis = summary.kpis.filter(DayRange(first_day, last_day).include())
        if table.version:
            report = VersionedTable(spark, f"{output}/shrunk_days", SHRUNK_DAYS_SCHEMA)
            report.replace(table.days_shrunk_by(kpis))
            if count := report.read().count():
                logger.warning(
                    "%d days lose orders since version %d, see %s",
                    count,
                    table.version,
                    report.path,
                )
        run_concurrently(
            spark,
            lambda: table.replace_days(kpis),
            lambda: QuarantineTable(spark, f"{output}/quarantine").add(summary.rejects),
        )
    return table.read_days()


class DailyKpiTable(VersionedTable):
    """Incrementally loaded daily sums, with the initial load tracked separately as `is_published`."""

    def __init__(self, spark: SparkSession, path: str):
        schema = f"day string, is_published boolean, {PARTIAL_SUM_SCHEMA}"
        super().__init__(
            spark,
            path,
            schema,
            fold=lambda sums: merge_partial_sums(sums, "day", "is_published"),
        )
        self._loads = LoadTracker(spark, self)

    def add_load(self, log: DataFrame) -> None:
        """Add the orders that have not been loaded yet, writing only the affected days."""

        def commit(records: DataFrame, label: str) -> None:
            sums = aggregate_partial_sums(
                extract_orders(repartition_for_parsing(records)), "day"
            )
            self.append(sums.withColumn("is_published", F.lit(not self.version)), label)

        self._loads.add(log, commit)


def late_day_restatement(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    published_at: datetime = INITIAL_LOAD_CUTOFF,
) -> DataFrame:
    """Publish the daily KPIs as of `published_at`, merge in later records, and report the changes.

    Orders can arrive days late, so a published figure may need to be restated. Subsequent runs with
    the same `output` preserve the published figures and merge only new records.
    """
    log = read_log(spark, data_dir)
    table = DailyKpiTable(spark, resolve_output_folder(spark, "daily_kpis", output))
    if not table.version:
        table.add_load(log.filter(F.col("appended_at") < F.lit(published_at)))
    table.add_load(log)
    return (
        table.read()
        .groupBy("day")
        .agg(
            *named_exprs(
                published_total="sum(total) FILTER (WHERE is_published)",
                published_succ="sum(succ) FILTER (WHERE is_published)",
                published_money="sum(total_money) FILTER (WHERE is_published)",
                total="sum(total)",
                succ="sum(succ)",
                total_money="sum(total_money)",
                merge_action="""CASE WHEN every(is_published) THEN 'kept'
                                     WHEN any(is_published) THEN 'restated'
                                     ELSE 'new' END""",
            )
        )
    )
