"""A table of each city's latest reading, seeded from the archive and kept current by upserts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from barograph.operators.latest import latest_per_city
from barograph.operators.messages import decode_messages
from barograph.schemas import READING, READING_FIELDS
from barograph.sources.versioned import VersionedTable

_TABLE_SCHEMA = f"{READING}, from_topic boolean, source_id bigint"


class LatestReadings:
    """A table holding the latest reading for each city.

    Timestamp ties prefer topic messages over archived readings, then the highest ID. The
    tiebreakers are stored with each row, so out-of-order and duplicate deliveries are safe.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = VersionedTable(spark, path, _TABLE_SCHEMA)

    def read(self) -> DataFrame:
        """Return the readings with an ``origin`` column set to ``archive`` or ``topic``."""
        origin = when(col("from_topic"), "topic").otherwise("archive")
        return self._table.read().select(*READING_FIELDS, origin.alias("origin"))

    def start_from(self, readings: DataFrame) -> None:
        """Overwrite the table with the latest archived reading for each city."""
        self._keep_newest(_to_upsert_rows(readings, "reading_id", from_topic=False))

    def upsert(self, messages: DataFrame) -> None:
        """Update cities that have a newer reading in ``messages`` and insert new cities."""
        decoded = decode_messages(messages, keep=["message_id"])
        updates = _to_upsert_rows(decoded, "message_id", from_topic=True)
        self._keep_newest(updates.unionByName(self._table.read()))

    def _keep_newest(self, candidates: DataFrame) -> None:
        self._table.replace(
            latest_per_city(candidates, tiebreak=["from_topic", "source_id"])
        )


def _to_upsert_rows(readings: DataFrame, id_column: str, from_topic: bool) -> DataFrame:
    return readings.select(
        *READING_FIELDS,
        lit(from_topic).alias("from_topic"),
        col(id_column).alias("source_id"),
    )
