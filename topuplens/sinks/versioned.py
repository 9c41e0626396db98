"""A versioned Parquet table with atomic, idempotent writes.

Each write goes to its own directory and is committed once its `_SUCCESS` marker exists.
Nothing is overwritten or deleted, so readers get snapshot isolation and never see a partial
write. A table supports a single writer; only `compact` may run concurrently with it.
"""

import uuid
from collections.abc import Callable, Sequence
from functools import reduce
from itertools import groupby, takewhile

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from topuplens import filesystem
from topuplens.functions.expressions import null_safe_join_condition
from topuplens.sinks.commit_folders import SUCCESS_MARKER, CommitFolders, CommitSegment

# Tiered compaction: every 16 commits are merged into one segment, then every 16 of those, and so on,
# up to a size limit. Larger merges are left to `compact`, so rewriting history never blocks a batch.
MERGE_FACTOR = 16
MOST_BYTES_MERGED_BY_A_COMMIT = 64 * 1024 * 1024

Transform = Callable[[DataFrame], DataFrame]


class VersionedTable:
    """A table stored as a sequence of commits, which are merged on read.

    Set at most one merge strategy. With `key`, rows are upserted on those columns. With `slice_by`,
    a commit overwrites every slice it has rows for, such as a whole day. With `fold`, rows from
    several commits are aggregated by that function, such as a sum per day; it must give the same
    result on partially aggregated input. By default, rows are appended.

    Compaction filters rows with `prune` and clusters them by `cluster_by`, so that a filter on
    those columns skips most files.

    An instance sees the commits that existed when it was created, plus its own.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        *,
        key: Sequence[str] = (),
        slice_by: Sequence[str] = (),
        fold: Transform | None = None,
        prune: Transform | None = None,
        partition_by: Sequence[str] = (),
        cluster_by: Sequence[str] = (),
    ):
        self._spark = spark
        self.path = path
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.columns = self._schema.names
        self._key = key
        self._slice_by = slice_by
        self._fold = fold
        self._prune = prune
        self._partition_by = partition_by
        self._cluster_by = cluster_by
        self._folders = CommitFolders(spark, path)
        self._prepared: CommitSegment | None = None

    @property
    def version(self) -> int:
        return self._folders.version

    @property
    def last_label(self) -> str:
        """The label of the latest commit, or an empty string if there is none."""
        return self._folders.last_label()

    def has(self, label: str, ever: bool = False) -> bool:
        """Return whether the label is in the last few hundred commits or, with `ever`, in any commit."""
        return self._folders.labelled(label, ever) is not None

    def read(
        self, as_of: str | int | None = None, where: Column | str = "true"
    ) -> DataFrame:
        """Read the latest version, or time travel to the version number or label `as_of`.

        `where` is applied before commits are merged, so it prunes partitions in all of them. It
        must keep or drop whole keys and slices.
        """
        version = self._labelled(as_of).last if isinstance(as_of, str) else as_of
        return self._combine(
            list(self._folders.live(self.version if version is None else version)),
            where,
        )

    def added_by(self, label: str) -> DataFrame:
        """Return the rows written by the commit with this label."""
        return self._combine([self._labelled(label)])

    def append(self, df: DataFrame, label: str = "") -> None:
        """Commit `df`, which must be pre-aggregated if `fold` is set. No-op if the table `has` the label."""
        if not self.has(label):
            self._merge_recent()
            self._write(
                df, self.version + 1, self.version + 1, label or generate_commit_label()
            )

    def prepare(self, df: DataFrame, label: str) -> None:
        """Stage `df`, the slow phase of `append`. The rows become visible on `commit_prepared`."""
        self._prepared = None
        if not self.has(label):
            self._merge_recent()
            self._prepared = self._write(
                df, self.version + 1, self.version + 1, label, finish=False
            )

    def commit_prepared(self) -> None:
        if self._prepared:
            filesystem.create_empty_file(
                self._spark, f"{self._prepared.path}/{SUCCESS_MARKER}"
            )
            self._folders.add(self._prepared)
            self._prepared = None

    def replace(self, df: DataFrame, label: str = "") -> None:
        """Commit `df` as the table's entire contents. No-op if the table `has` the label."""
        if not self.has(label):
            self._write(df, 1, self.version + 1, label or generate_commit_label())

    def compact(self) -> None:
        """Compact all commits into one segment. Creates no new version, so a concurrent writer is safe."""
        self._merge(list(self._folders.live(self.version)))

    def superseded(self) -> list[str]:
        """List the directories the latest version no longer needs, for a retention policy to expire.

        A label is tracked only while its directory exists, so the latest commit is never listed.
        """
        live_segments = set(self._folders.live(self.version))
        return [
            seg.path
            for seg in self._folders.all()
            if seg not in live_segments and seg.last < self.version
        ]

    def _labelled(self, label: str) -> CommitSegment:
        if segment := self._folders.labelled(label, ever=True):
            return segment
        raise FileNotFoundError(f"{self.path} has no commit labelled {label!r}")

    def _combine(
        self, segments: list[CommitSegment], where: Column | str = "true"
    ) -> DataFrame:
        if not segments:
            return self._spark.createDataFrame([], self._schema).limit(0)
        schema = StructType(list(self._schema)).add("commit", "string")
        volume_dfs = [
            self._spark.read.schema(schema)
            .option("basePath", volume)
            .parquet(*(seg.path for seg in volume_segments))
            for volume, volume_segments in groupby(segments, lambda seg: seg.volume)
        ]
        df = reduce(DataFrame.unionByName, volume_dfs).filter(where)
        if len(segments) > 1 and self._key:
            latest_commit = F.max("commit").over(Window.partitionBy(*self._key))
            df = df.withColumn("newest", latest_commit).filter("commit = newest")
        elif len(segments) > 1 and self._slice_by:
            latest_commit = df.groupBy(*self._slice_by).agg(
                F.max("commit").alias("commit")
            )
            join_condition = null_safe_join_condition(
                "rows", "newest", latest_commit.columns
            )
            df = df.alias("rows").join(
                latest_commit.alias("newest"), join_condition, "left_semi"
            )
        elif len(segments) > 1 and self._fold:
            df = self._fold(df.drop("commit"))
        return df.selectExpr(*self.columns)

    def _merge_recent(self) -> None:
        if not self.version or self.version % MERGE_FACTOR:
            return
        self._folders.look_again()
        tier_size, segments_to_merge = MERGE_FACTOR, []
        while self.version % tier_size == 0:
            recent = list(
                takewhile(
                    lambda seg: seg.first > self.version - tier_size,
                    self._folders.live(self.version),
                )
            )
            if (
                sum(filesystem.size(self._spark, seg.path) for seg in recent)
                > MOST_BYTES_MERGED_BY_A_COMMIT
            ):
                break
            tier_size, segments_to_merge = tier_size * MERGE_FACTOR, recent
        self._merge(segments_to_merge)

    def _merge(self, segments: list[CommitSegment]) -> None:
        if len(segments) > 1:
            df = (
                self._prune(self._combine(segments))
                if self._prune
                else self._combine(segments)
            )
            if self._cluster_by:
                df = df.repartitionByRange(*self._cluster_by).sortWithinPartitions(
                    *self._cluster_by
                )
            else:
                df = df.hint("rebalance", *self._partition_by)
            self._write(df, segments[-1].first, segments[0].last, label="")

    def _write(
        self, df: DataFrame, first: int, last: int, label: str, finish: bool = True
    ) -> CommitSegment:
        segment = self._folders.new_part(first, last, label)
        (
            df.selectExpr(*self.columns)
            .write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", finish)
            .parquet(segment.path, partitionBy=list(self._partition_by) or None)
        )
        if finish:
            self._folders.add(segment)
        return segment


def generate_commit_label() -> str:
    return f"write.{uuid.uuid4().hex[:16]}"
