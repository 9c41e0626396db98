"""Store consumer group offsets in a SQL table that external tools read."""

from collections.abc import Callable
from contextlib import closing
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from topuplens.operators.offsets import OFFSET_KEY
from topuplens.sources.tables import SCHEMAS

# The columns of the offset table. The first three are its primary key.
COLUMNS = "topic, partitionId, groupId, untilOffset"


@dataclass(frozen=True)
class OffsetDatabase:
    """An offset store accessed through a DB-API `connect` function. Requires REPLACE INTO (e.g. MySQL).

    Spark's JDBC writer can neither upsert nor write in a single transaction. Collecting to the driver
    is safe: a group has one row per partition, which the streaming checkpoint also stores as one unit.
    """

    connect: Callable[[], Any]
    table: str
    # The parameter placeholder used by the DB-API driver.
    placeholder: str = "%s"

    def read(self, spark: SparkSession, group_id: str) -> DataFrame:
        """Return the consumer group's offsets with the stored_offsets schema."""
        statement = (
            f"SELECT {COLUMNS} FROM {self.table} WHERE groupId = {self.placeholder}"
        )
        with closing(self.connect()) as connection, closing(
            connection.cursor()
        ) as cursor:
            cursor.execute(statement, (group_id,))
            return spark.createDataFrame(
                list(cursor.fetchall()), SCHEMAS["stored_offsets"]
            )

    def write(self, offsets: DataFrame) -> None:
        """Upsert the offsets in a single transaction."""
        rows = [
            tuple(row) for row in offsets.select(*OFFSET_KEY, "until_offset").collect()
        ]
        placeholders = ", ".join([self.placeholder] * 4)
        with closing(self.connect()) as connection, closing(
            connection.cursor()
        ) as cursor:
            cursor.executemany(
                f"REPLACE INTO {self.table} ({COLUMNS}) VALUES ({placeholders})", rows
            )
            connection.commit()
