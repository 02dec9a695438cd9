"""Builders for small test inputs. All cities and readings are synthetic."""

import json
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barograph import schemas

NOON = datetime(2024, 1, 30, 12)
CALM_READING = {
    "location": "Ashby",
    "temperature_c": 30.0,
    "humidity": 70.0,
    "pressure_mb": 1010.0,
    "wind_kph": 10.0,
    "condition": "Sunny",
}


def at(minutes: float = 0, microseconds: int = 0) -> datetime:
    """Return a timestamp offset from noon on 30 January 2024. Naive datetimes in tests are UTC."""
    return NOON + timedelta(minutes=minutes, microseconds=microseconds)


def arrow_table(schema: str, rows: Iterable[tuple | Mapping]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def table(
    spark: SparkSession, schema: str, rows: Iterable[tuple | Mapping]
) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def reading(minutes: float = 0, **changes) -> dict:
    """Build a reading from ``CALM_READING`` with the given field overrides."""
    return {"timestamp": at(minutes), **CALM_READING, **changes}


def readings(spark: SparkSession, *rows: Mapping) -> DataFrame:
    """Build a DataFrame of archived readings with IDs starting at 1."""
    records = (
        {"reading_id": reading_id, **row}
        for reading_id, row in enumerate(rows, start=1)
    )
    return table(spark, schemas.ARCHIVED_READING, records)


def payload(minutes: float = 0, without: str | None = None, **changes) -> bytes:
    """Build a JSON payload from ``CALM_READING`` with the given fields overridden or omitted."""
    fields = {
        name: value
        for name, value in reading(minutes, **changes).items()
        if name != without
    }
    return json.dumps(
        fields, default=lambda timestamp: f"{timestamp.isoformat()}+00:00"
    ).encode()


def messages(
    spark: SparkSession,
    *values: bytes | None,
    first_id: int = 1,
    received_at: datetime = NOON,
) -> DataFrame:
    """Build a DataFrame of landed messages with consecutive IDs."""
    indexed = enumerate(values, start=first_id)
    rows = [
        (message_id, 0, message_id, received_at, value) for message_id, value in indexed
    ]
    return table(spark, schemas.MESSAGE, rows)


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration."""
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def crash_after(owner: object, method: str, calls: int = 1) -> Iterator[None]:
    """Simulate a crash right after a write, before the job commits its progress."""
    original_write = getattr(owner, method)
    results = []

    def write_and_crash(*args, **kwargs):
        results.append(original_write(*args, **kwargs))
        if len(results) == calls:
            raise OSError("machine lost")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, method, write_and_crash)
        with pytest.raises((StreamingQueryException, OSError), match="machine lost"):
            yield
