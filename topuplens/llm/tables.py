"""Reader for the corpus tables in a data directory: `documents` and `pages`."""

from pyspark.sql import DataFrame, SparkSession

from topuplens import filesystem
from topuplens.sources.tables import table_path

# A Parquet file up to this size may be a single row group, which only one task can read.
ROW_GROUP_BYTES = 128 << 20


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a corpus table, repartitioning it across all cores only if it is a single small file."""
    path = table_path(data_dir, table_name)
    df = spark.read.parquet(path)
    if (
        filesystem.is_file(spark, path)
        and filesystem.size(spark, path) <= ROW_GROUP_BYTES
    ):
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df
