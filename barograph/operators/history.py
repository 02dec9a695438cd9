"""History queries: load and clean stored readings, filtered by time range and city."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from barograph.functions.numbers import is_not_missing, nan_to_null, parse_number
from barograph.functions.times import (
    DAY,
    HOUR,
    iso_lower_bound,
    to_utc,
    timestamp_literal,
    parse_iso,
)
from barograph.operators.joins import Cities, filter_by_cities
from barograph.operators.projection import with_columns_no_pushdown
from barograph.operators.series import sort_by_time
from barograph.schemas import METRICS
from barograph.sources.addresses import HistoryStore
from barograph.sources.stores import DATE_COLUMN
from barograph.sources.versioned import VersionedTable

# Supported time ranges for history queries.
TIME_RANGES = {"1h": HOUR, "24h": DAY, "7d": 7 * DAY, "30d": 30 * DAY}


def range_start(time_range: str, now: datetime | None = None) -> datetime:
    """Return the start time of a named range. Raise ``ValueError`` for an unknown name."""
    if time_range not in TIME_RANGES:
        raise ValueError(
            f"time range must be one of {', '.join(TIME_RANGES)}, not {time_range!r}"
        )
    return to_utc(now) - TIME_RANGES[time_range]


def within_range(
    df: DataFrame, time_range: str, now: datetime | None = None
) -> DataFrame:
    """Return the rows at or after the start of the range, including future timestamps.

    Spark cannot infer a date filter from a timestamp filter, so date-partitioned data is also
    filtered by date to enable partition pruning.
    """
    start = range_start(time_range, now)
    if DATE_COLUMN in df.columns:
        df = df.filter(col(DATE_COLUMN) >= start.date())
    return df.filter(col("timestamp") >= timestamp_literal(start))


def cast_documents(documents: DataFrame) -> DataFrame:
    """Cast ``timestamp`` to a timestamp and metrics to doubles. Unparseable values become null.

    Timestamps may be stored as dates, ISO strings, or strings alongside a ``native_time``; metrics
    as numbers or strings. MongoDB's ``_id`` becomes the string column ``object_id``. Other fields
    are unchanged.
    """
    if "_id" in documents.columns:
        documents = documents.withColumn("_id", col("_id").cast("string"))
        documents = documents.withColumnRenamed("_id", "object_id")
    # Parse the timestamp first so a range filter can drop most rows before the metrics are parsed.
    with_timestamp = _convert_columns(
        documents, {"timestamp": _parse_stored_time(documents)}
    ).drop("native_time")
    return _convert_columns(
        with_timestamp,
        {metric: _parse_stored_number(with_timestamp, metric) for metric in METRICS},
    )


def clean_documents(documents: DataFrame) -> DataFrame:
    """Cast the documents and keep those with a timestamp and all four metrics."""
    return cast_documents(documents).filter(
        col("timestamp").isNotNull() & is_not_missing(*METRICS)
    )


def get_rejected_documents(documents: DataFrame) -> DataFrame:
    """Return the documents that :func:`clean_documents` drops, unchanged."""
    is_invalid = _parse_stored_time(documents).isNull()
    for metric in METRICS:
        is_invalid |= _parse_stored_number(documents, metric).isNull()
    return documents.filter(is_invalid)


def select_history(
    documents: DataFrame,
    time_range: str,
    cities: Cities = None,
    now: datetime | None = None,
) -> DataFrame:
    """Return the cleaned documents for a time range and the selected cities, unsorted."""
    now = to_utc(now)
    recent = prefilter_since(documents, range_start(time_range, now))
    cleaned = clean_documents(filter_by_cities(recent, cities))
    return within_range(cleaned, time_range, now).drop(DATE_COLUMN)


def load_history(
    spark: SparkSession,
    store: HistoryStore,
    time_range: str,
    cities: Cities = None,
    now: datetime | None = None,
) -> DataFrame:
    """Load cleaned readings for a time range and cities from any history store, oldest first."""
    now = to_utc(now)
    start = range_start(time_range, now)
    is_versioned = isinstance(store, VersionedTable)
    documents = (
        store.read_since(start.date())
        if is_versioned
        else store.read_since(spark, start)
    )
    return sort_by_time(select_history(documents, time_range, cities, now))


def prefilter_since(documents: DataFrame, start: datetime) -> DataFrame:
    """Apply a coarse filter on unparsed timestamps that can be pushed down to the store."""
    if not _is_string_column(documents, "timestamp"):
        return documents
    is_recent = col("timestamp") >= iso_lower_bound(start)
    if "native_time" in documents.columns:
        is_recent |= col("native_time") >= timestamp_literal(start)
    return documents.filter(is_recent)


def _convert_columns(documents: DataFrame, conversions: dict[str, Column]) -> DataFrame:
    """Convert columns, parsing strings only once. Allow predicate pushdown if none are strings."""
    if any(_is_string_column(documents, name) for name in conversions):
        return with_columns_no_pushdown(documents, conversions)
    return documents.withColumns(conversions)


def _parse_stored_time(documents: DataFrame) -> Column:
    raw = col("timestamp")
    parsed = parse_iso(raw) if _is_string_column(documents, "timestamp") else raw
    return (
        coalesce("native_time", parsed)
        if "native_time" in documents.columns
        else parsed
    )


def _parse_stored_number(documents: DataFrame, metric: str) -> Column:
    if _is_string_column(documents, metric):
        return parse_number(col(metric))
    return nan_to_null(col(metric).cast("double"))


def _is_string_column(documents: DataFrame, column: str) -> bool:
    return dict(documents.dtypes)[column] == "string"
