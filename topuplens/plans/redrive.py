"""Reprocess orders that were quarantined only because of malformed timestamps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topuplens.operators import counters
from topuplens.operators.joins import broadcast_if_small
from topuplens.operators.kpis import compute_kpis
from topuplens.operators.orders import (
    IS_ORDER,
    ORDER_COLUMNS,
    ORDER_SCHEMA,
    classify_records,
    extract_rejects,
)
from topuplens.operators.provinces import with_province
from topuplens.sinks.records import CounterTable, QuarantineTable
from topuplens.sinks.versioned import VersionedTable
from topuplens.sources.inputs import read_dictionary, read_log_for_parsing
from topuplens.sources.tables import POSITION_KEY
from topuplens.workspace import resolve_output_folder

COUNTED_LABEL_PREFIX = "counted."


class QuarantineRedrive:
    """Redrives the quarantine into the counters in `output`, which may be a stopped monitor's directory.

    Recovered orders are committed first, then added to the counters under the same label, and then
    marked as counted. If a run is interrupted between these steps, the next run completes them.
    """

    def __init__(self, spark: SparkSession, output: str, dictionary: DataFrame):
        self.dictionary = broadcast_if_small(dictionary)
        self.quarantine = QuarantineTable(spark, f"{output}/quarantine")
        self.counters = CounterTable(spark, f"{output}/counters")
        self.recovered = VersionedTable(spark, f"{output}/recovered", ORDER_SCHEMA)

    def still_quarantined(self) -> DataFrame:
        return self.quarantine.read().join(
            self.recovered.read(), list(POSITION_KEY), "left_anti"
        )

    def run(self) -> None:
        self._count_recovered()
        reparsed = classify_records(self.still_quarantined(), lenient_times=True)
        self.recovered.append(reparsed.filter(IS_ORDER).select(*ORDER_COLUMNS))
        self._count_recovered()

    def outcomes(self) -> DataFrame:
        """Return every record ever quarantined, with order details for those that were recovered."""
        orders = with_province(self.recovered.read(), self.dictionary)
        return (
            self.quarantine.read()
            .join(orders, list(POSITION_KEY), "left")
            .selectExpr(
                *(*POSITION_KEY, "reason", "t_order IS NOT NULL AS is_recovered"),
                *("day", "hour", "minutes", "province", "money", "times"),
            )
        )

    def _count_recovered(self) -> None:
        label = self.recovered.last_label
        if not label or label.startswith(COUNTED_LABEL_PREFIX):
            return
        orders = self.recovered.added_by(label)
        if not self.counters.has(label, ever=True):
            increments = counters.to_counter_increments(
                compute_kpis(orders), self.dictionary
            )
            self.counters.append(
                counters.to_counter_writes(increments, F.current_timestamp()), label
            )
        self.recovered.append(orders.limit(0), COUNTED_LABEL_PREFIX + label)


def quarantine_redrive(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Reprocess rejected records with lenient timestamp parsing and count recovered orders exactly once.

    Text after a timestamp's 17 digits is ignored, and out-of-range fields roll over, so 30 February
    becomes a date in March. Orders are still attributed to the day, hour and minute in their request ID.
    The log's rejected records are first added to the quarantine table in `output`.
    """
    redrive = QuarantineRedrive(
        spark,
        resolve_output_folder(spark, "redrive", output),
        read_dictionary(spark, data_dir),
    )
    redrive.quarantine.add(extract_rejects(read_log_for_parsing(spark, data_dir)))
    redrive.run()
    return redrive.outcomes()
