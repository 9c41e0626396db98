"""Province dictionary snapshots for streaming jobs."""

import logging

from pyspark.sql import DataFrame, SparkSession

from topuplens import filesystem
from topuplens.operators.joins import broadcast_if_small
from topuplens.operators.provinces import parse_dictionary
from topuplens.sources.dictionary import read_dictionary_lines
from topuplens.workspace import truncate_lineage

logger = logging.getLogger(__name__)


class DictionarySnapshot:
    """A snapshot of the dictionary, loaded at startup and isolated from later changes to the file.

    With `follow_changes`, it is reloaded whenever the file's size or modification time changes.
    """

    def __init__(self, spark: SparkSession, path: str, follow_changes: bool = False):
        self._spark = spark
        self._path = path
        self._follow_changes = follow_changes
        self._load()

    def current(self) -> DataFrame:
        """Return the snapshot for the next batch, reusing the last one if the file is missing."""
        if (
            self._follow_changes
            and filesystem.exists(self._spark, self._path)
            and filesystem.get_file_signature(self._spark, self._path) != self._stamp
        ):
            logger.info("reloading the province dictionary from %s", self._path)
            self._load()
        return self._names

    def _load(self) -> None:
        self._stamp = filesystem.get_file_signature(self._spark, self._path)
        dictionary_df = parse_dictionary(read_dictionary_lines(self._spark, self._path))
        self._names = broadcast_if_small(truncate_lineage(dictionary_df))
