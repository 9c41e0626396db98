"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topuplens.operators.joins import broadcast_if_small
from topuplens.workspace import staged

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def null_to_empty(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def select_id_and_text(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        null_to_empty("text").alias("text"),
        *extra_cols
    )


def text_hash() -> Column:
    """Hash `text` to distinguish rows that share a doc_id."""
    return F.xxhash64(F.col("text").cast("string"))


def filter_by_doc_keys(docs: DataFrame, doc_keys: DataFrame, how: str) -> DataFrame:
    """Semi-join or anti-join `docs` with `doc_keys` on `doc_id` and `text_hash`."""
    keys = broadcast_if_small(doc_keys.select("doc_id", "text_hash")).alias("keys")
    same_id = F.col("docs.doc_id").eqNullSafe(F.col("keys.doc_id"))
    return docs.alias("docs").join(
        keys, same_id & (text_hash() == F.col("keys.text_hash")), how
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once no matter how often lambdas in `body` reference it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def staged_without_shuffles(df: DataFrame) -> DataFrame:
    """Like `staged`, but save disk space by using zstd compression and deleting shuffle files after the write."""
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_SETTING)
    conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return staged(df, compression="zstd")
    finally:
        conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)
