"""Migrate untyped documents to a typed table so that range queries can prune date partitions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count

from barograph.functions.times import utc_date
from barograph.operators.history import clean_documents, get_rejected_documents
from barograph.schemas import TYPED_DOCUMENT
from barograph.sources.versioned import VersionedTable


def history_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table of typed documents, partitioned by date."""
    return VersionedTable(spark, path, TYPED_DOCUMENT, dated_by="timestamp")


def migrate_documents(
    documents: DataFrame, history: VersionedTable, rejects: VersionedTable
) -> None:
    """Overwrite matching ``history`` partitions with valid documents, ``rejects`` with the rest."""
    history.replace_dates(clean_documents(documents))
    rejects.replace(get_rejected_documents(documents))


def summarize_history_table(history: DataFrame) -> DataFrame:
    """Return the document count, time range and mean temperature per date and city."""
    return history.groupBy(utc_date("timestamp").alias("event_date"), "location").agg(
        count("*").alias("documents"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
        avg("temperature_c").alias("avg_temp"),
    )
