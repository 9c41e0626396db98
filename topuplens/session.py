"""SparkSession builder with defaults tuned for these jobs."""

from pyspark.sql import SparkSession

# These settings do not affect results; the jobs work with any session.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this type has statistics that enable predicate pushdown on timestamps.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed join partitions even if this introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for each column costs milliseconds in every micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A monitor batch nearly fills the default 100-entry codegen cache and would evict its own classes.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # No job adds JARs to its session, so all streams can share compiled code.
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    app_name: str = "topuplens", settings: dict[str, str] | None = None
) -> SparkSession:
    """Return the active session or create one, with the master set by spark-submit or `settings`."""
    builder = SparkSession.builder.appName(app_name).config(
        map=DEFAULT_SETTINGS | (settings or {})
    )
    return SparkSession.getActiveSession() or builder.getOrCreate()
