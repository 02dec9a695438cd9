"""Input tables in a data directory, each a Parquet file or directory named ``<table>.parquet``.

Schemas are declared rather than inferred.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from barograph import schemas
from barograph.sources.archive import Archive
from barograph.sources.stores import DATE_COLUMN, ParquetStore
from barograph.sources.topics import LandedTopic


@dataclass(frozen=True)
class Tables:
    """Accessors for the tables in ``data_dir``."""

    spark: SparkSession
    data_dir: str

    def readings(self) -> DataFrame:
        """Load readings with their unique ``reading_id`` from plain Parquet or the ingest archive.

        Spark reads missing declared columns as null, so the ID column's presence is checked first.
        """
        archive = Archive(self._path("readings"))
        if archive.exists(self.spark):
            return archive.read(self.spark).drop(DATE_COLUMN)
        if "reading_id" not in ParquetStore(archive.path).read(self.spark).columns:
            raise ValueError(f"the readings in {archive.path} have no reading_id")
        return self._read("readings", schemas.ARCHIVED_READING)

    def topic(self) -> LandedTopic:
        """Return the landed message topic."""
        return LandedTopic(self._path("weather_messages"))

    def messages(self) -> DataFrame:
        """Read all messages from the landed topic."""
        return self.topic().read(self.spark)

    def response_store(self) -> ParquetStore:
        """Return the landing store for weather provider responses."""
        return ParquetStore(self._path("weather_responses"), schemas.RESPONSE)

    def responses(self) -> DataFrame:
        """Read the landed provider responses, which may contain duplicates."""
        return self.response_store().read(self.spark)

    def document_store(self) -> ParquetStore:
        """Return the Parquet export of the legacy schemaless readings store."""
        return ParquetStore(self._path("history_docs"), schemas.DOCUMENT)

    def documents(self) -> DataFrame:
        """Read the exported documents."""
        return self.document_store().read(self.spark)

    def measurement_store(self) -> ParquetStore:
        """Return the landing store for long-format sensor records."""
        return ParquetStore(self._path("measurements"), schemas.MEASUREMENT)

    def measurements(self) -> DataFrame:
        """Read the long-format sensor records."""
        return self.measurement_store().read(self.spark)

    def sensors(self) -> DataFrame:
        """Read the sensor registry."""
        return self._read("sensors", schemas.SENSOR)

    def cities(self) -> DataFrame:
        """Read the polled cities with their province, coordinates and UTC offset."""
        return self._read("cities", schemas.CITY)

    def watchlist(self) -> DataFrame:
        """Read the cities selected for the live and history views."""
        return self._read("watchlist", schemas.WATCHLIST)

    def dashboard_views(self) -> DataFrame:
        """Read the user settings recorded for each dashboard view."""
        return self._read("dashboard_views", schemas.DASHBOARD_VIEW)

    def alert_rules(self) -> DataFrame:
        """Read the user-defined threshold rules."""
        return self._read("alert_rules", schemas.ALERT_RULE)

    def _path(self, table_name: str) -> str:
        return f"{self.data_dir}/{table_name}.parquet"

    def _read(self, table_name: str, schema: str) -> DataFrame:
        return ParquetStore(self._path(table_name), schema).read(self.spark)
