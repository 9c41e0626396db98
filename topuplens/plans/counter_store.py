"""Jobs that maintain, restore and validate the running counter store."""

from pyspark.sql import DataFrame, SparkSession

from topuplens.operators import counters, journal
from topuplens.operators.joins import broadcast_if_small
from topuplens.operators.kpis import compute_kpis
from topuplens.sinks.loads import LoadTracker
from topuplens.sinks.versioned import VersionedTable
from topuplens.sources.inputs import records_to_orders, read_dictionary
from topuplens.sources.tables import SCHEMAS, read_log, read_table
from topuplens.workspace import truncate_lineage, resolve_output_folder


def counter_store_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the entire log into the stored counters in one write, timestamped with the latest arrival.

    The first run starts from the snapshot. Subsequent runs start from the latest version in `output`
    and add only the records that have not been loaded yet.
    """
    schema = f"{SCHEMAS['counter_store']}, merge_action string"
    table = VersionedTable(
        spark, resolve_output_folder(spark, "counter_store", output), schema
    )
    load_tracker = LoadTracker(spark, table)

    def merge_records(records: DataFrame, label: str) -> None:
        store = (
            table.read()
            if table.version
            else read_table(spark, data_dir, "counter_store")
        )
        province_lookup = broadcast_if_small(read_dictionary(spark, data_dir))
        increments = counters.to_counter_increments(
            compute_kpis(records_to_orders(records)), province_lookup
        )
        table.replace(
            counters.merge_increments(store, increments, load_tracker.last_arrival()),
            label,
        )

    load_tracker.add(read_log(spark, data_dir), merge_records)
    return table.read()


def counter_delta_compaction(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compact the journal to one row per counter, using only the latest attempt of each batch.

    Writes a new version of `output`/counters and records the included attempts in
    `output`/folded_batches under the same commit label. The journal is not modified.
    """
    output = resolve_output_folder(spark, "compaction", output)
    deltas = read_table(spark, data_dir, "counter_deltas")
    attempts = journal.get_latest_attempts(deltas)
    attempts_table = VersionedTable(spark, f"{output}/folded_batches", attempts.schema)
    label = f"compaction.{attempts_table.version + 1}"
    attempts_table.replace(attempts, label)
    compacted = journal.compact(deltas, attempts_table.read())
    table = VersionedTable(spark, f"{output}/counters", compacted.schema)
    table.replace(compacted, label)
    return table.read()


def counter_store_recovery(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Restore a lost store by replaying the journal onto its snapshot, preserving any double counts.

    Only unexpired counters are written to `output`; the returned DataFrame also includes expired ones.
    """
    snapshot = read_table(spark, data_dir, "counter_store")
    restored = truncate_lineage(
        journal.replay_journal(snapshot, read_table(spark, data_dir, "counter_deltas"))
    )
    table = VersionedTable(
        spark, resolve_output_folder(spark, "restored_store", output), snapshot.schema
    )
    table.replace(restored.filter("is_live"))
    return restored


def counter_store_day_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counters as a typed daily table and flag days that are inconsistent across grains."""
    return counters.build_daily_view(read_table(spark, data_dir, "counter_store"))


def torn_batch_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find partial batch writes that updated only some grains, and whether a retry completed them."""
    return journal.find_partial_writes(read_table(spark, data_dir, "counter_deltas"))
