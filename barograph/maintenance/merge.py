"""Merge a topic backlog into an archive keyed by timestamp and location."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, when

from barograph.operators.latest import greatest_per_key
from barograph.operators.messages import decode_messages
from barograph.operators.projection import replace_nan_metrics
from barograph.schemas import METRICS, READING
from barograph.sources.versioned import VersionedTable
from barograph.sources.workspace import cached

_KEY_COLUMNS = ("timestamp", "location")
_VALUE_COLUMNS = (*METRICS, "condition")


class KeyedArchive:
    """An archive with one reading per (timestamp, location). A null location is a valid key value.

    ``action`` records the outcome of the last merge that included the row's key.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = VersionedTable(
            spark, path, f"{READING}, action string", dated_by="timestamp"
        )

    def read(self) -> DataFrame:
        """Return the readings as of the last completed merge."""
        return self._table.read()

    def start_from(self, readings: DataFrame) -> None:
        """Initialize the archive, keeping the reading with the highest ``reading_id`` per key."""
        deduplicated = replace_nan_metrics(
            greatest_per_key(readings, _KEY_COLUMNS, ["reading_id"])
        )
        self._table.replace(deduplicated.withColumn("action", lit("untouched")))

    def merge(self, messages: DataFrame) -> None:
        """Upsert the latest message per key, reading only the affected date partitions."""
        decoded = decode_messages(messages, keep=["message_id"])
        with cached(greatest_per_key(decoded, _KEY_COLUMNS, ["message_id"])) as updates:
            existing = self._table.read_dates_of(updates)
            self._table.replace_dates(_upsert_readings(existing, updates))


def _upsert_readings(existing: DataFrame, updates: DataFrame) -> DataFrame:
    key = struct(*_KEY_COLUMNS).alias("key")
    values = struct(*_VALUE_COLUMNS)
    old, new = col("old"), col("new")
    action = (
        when(new.isNull(), col("action"))
        .when(old.isNull(), "inserted")
        .when(old == new, "unchanged")
        .otherwise("updated")
    )
    return (
        existing.select(key, values.alias("old"), "action")
        .join(updates.select(key, values.alias("new")), "key", "full")
        .select("key.*", coalesce(new, old).alias("values"), action.alias("action"))
        .select(*_KEY_COLUMNS, "values.*", "action")
    )
