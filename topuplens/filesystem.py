"""Hadoop FileSystem helpers that work with local, HDFS and object store paths."""

import re
from contextlib import closing

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = _get_fs_and_path(spark, location)
    return fs.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    fs, path = _get_fs_and_path(spark, location)
    return fs.isFile(path)


def size(spark: SparkSession, location: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.getContentSummary(path).getLength()


def create_empty_file(spark: SparkSession, location: str) -> None:
    fs, path = _get_fs_and_path(spark, location)
    fs.create(path, False).close()


def read_text(spark: SparkSession, location: str) -> str:
    fs, path = _get_fs_and_path(spark, location)
    with closing(fs.open(path)) as stream:
        return stream.readAllBytes().decode()


def get_max_numeric_name(spark: SparkSession, folder: str) -> int | None:
    """Return the largest numeric entry name, or None if the directory is missing or has no such entry."""
    fs, path = _get_fs_and_path(spark, folder)
    names = (
        [status.getPath().getName() for status in fs.listStatus(path)]
        if fs.exists(path)
        else []
    )
    return max(map(int, filter(str.isdecimal, names)), default=None)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Qualify a path with Hadoop's default scheme and working directory, for clients with other defaults."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.makeQualified(path).toString()


def folders_holding(spark: SparkSession, parent: str, file_name: str) -> list[str]:
    """Return the names of the immediate subdirectories of `parent` that contain `file_name`."""
    escaped_parent = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", parent)
    fs, pattern = _get_fs_and_path(spark, f"{escaped_parent}/*/{file_name}")
    return [
        status.getPath().getParent().getName()
        for status in fs.globStatus(pattern) or ()
    ]


def get_file_signature(
    spark: SparkSession, location: str
) -> list[tuple[str, int, int]]:
    """Return (name, size, modification time) for a file or each directory entry, to detect rewrites."""
    fs, path = _get_fs_and_path(spark, location)
    return sorted(
        (status.getPath().getName(), status.getLen(), status.getModificationTime())
        for status in fs.listStatus(path)
    )
