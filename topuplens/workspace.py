"""Helpers for materializing intermediate results on shared storage, where they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="topuplens-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def resolve_output_folder(
    spark: SparkSession, name: str, output: str | None = None
) -> str:
    """Return `output` if provided, otherwise a unique path under the shared directory."""
    return output or f"{get_shared_folder(spark)}/{name}-{uuid.uuid4().hex}"


def truncate_lineage(rows: DataFrame) -> DataFrame:
    """Checkpoint aggregated rows to avoid recomputation when a plan reuses them or a loop extends them."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def staged(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Stage rows as compressed Parquet. Use instead of `truncate_lineage` for data as large as the log."""
    spark = rows.sparkSession
    path = resolve_output_folder(spark, "staged")
    rows.write.parquet(path, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse across several writes and unpersist it on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
