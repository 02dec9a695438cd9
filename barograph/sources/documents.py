"""Schemaless document stores for readings, where ``timestamp`` may be a date or a string.

Both stores are read using ``schemas.DOCUMENT``: native dates map to ``native_time``, string
timestamps stay in ``timestamp``, and metrics are cast to strings regardless of their stored type.
"""

import json
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, schema_of_variant, when

from barograph import schemas
from barograph.functions.times import iso_lower_bound, parse_iso
from barograph.schemas import METRICS, READING_FIELDS
from barograph.sources.archive import Archive, Snapshot
from barograph.sources.stores import DATE_COLUMN, MongoStore

_UNTYPED_FIELDS = ("timestamp", *METRICS)
_STORED_DOCUMENT_SCHEMA = (
    "origin string, object_id string, location string, condition string, extra string, "
    + ", ".join(f"{name} variant" for name in _UNTYPED_FIELDS)
)


@dataclass(frozen=True)
class DocumentFolder(Archive):
    """Parquet document store with variant columns, partitioned by date in place of an index.

    Reads also return each document's ``origin`` and its timestamp storage type, ``stored_as``.
    """

    schema: str = _STORED_DOCUMENT_SCHEMA

    def read(self, spark: SparkSession, snapshot: Snapshot | None = None) -> DataFrame:
        native_time = _stored_time("TIMESTAMP")
        string_time = _stored_time("STRING")
        return (
            super()
            .read(spark, snapshot)
            .select(
                "origin",
                "object_id",
                when(native_time.isNull(), "text").otherwise("date").alias("stored_as"),
                native_time.alias("native_time"),
                string_time.alias("timestamp"),
                "location",
                *(col(metric).cast("string") for metric in METRICS),
                "condition",
                "extra",
                DATE_COLUMN,
            )
        )

    def import_documents(self, export_df: DataFrame) -> None:
        """Append exported documents without validation, including malformed ones."""
        timestamp = coalesce(
            *(col(name).cast("variant") for name in ("native_time", "timestamp"))
        )
        self.append(
            _to_variant_documents(
                export_df.withColumn("timestamp", timestamp), "older"
            ),
            label="import",
        )

    def append_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Idempotently append a micro-batch of readings with IDs, storing native timestamps."""
        fields = {"object_id": col("reading_id"), "extra": lit(None)}
        documents_df = batch_df.withColumns(
            {name: value.cast("string") for name, value in fields.items()}
        )
        super().append_batch(_to_variant_documents(documents_df, "stream"), batch_id)

    def _time(self) -> Column:
        return coalesce(_stored_time("TIMESTAMP"), parse_iso(_stored_time("STRING")))


@dataclass(frozen=True)
class MongoDocuments(MongoStore):
    """A MongoDB collection of readings, with filtering and projection pushed down to the server."""

    schema: str | None = schemas.DOCUMENT

    def read(self, spark: SparkSession) -> DataFrame:
        return self._aggregate(spark, [_document_projection_stage()])

    def read_since(self, spark: SparkSession, start: datetime) -> DataFrame:
        """Read from ``start`` using date and string bounds, as MongoDB only compares like types."""
        date_bound = {"$date": {"$numberLong": str(int(start.timestamp() // 1) * 1000)}}
        predicates = [
            {"timestamp": {"$gte": bound}}
            for bound in (date_bound, iso_lower_bound(start))
        ]
        return self._aggregate(
            spark, [{"$match": {"$or": predicates}}, _document_projection_stage()]
        )

    def append_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert readings by ``reading_id`` so that replaying a batch is idempotent."""
        self.append(
            batch_df.select(
                col("reading_id").cast("string").alias("_id"), *READING_FIELDS
            )
        )

    def _aggregate(self, spark: SparkSession, stages: list[dict]) -> DataFrame:
        options = {**self.options, "aggregation.pipeline": json.dumps(stages)}
        return MongoStore.read(replace(self, options=options), spark)


def _stored_time(data_type: str) -> Column:
    return when(
        schema_of_variant("timestamp") == data_type,
        col("timestamp").try_cast(data_type),
    )


def _to_variant_documents(documents_df: DataFrame, origin: str) -> DataFrame:
    variant_columns = {name: col(name).cast("variant") for name in _UNTYPED_FIELDS}
    return documents_df.withColumns({**variant_columns, "origin": lit(origin)})


def _document_projection_stage() -> dict:
    """Build the aggregation stage that projects documents to ``schemas.DOCUMENT``."""

    def select_timestamp_of_type(bson_type: str) -> dict:
        return {
            "$cond": [{"$eq": [{"$type": "$timestamp"}, bson_type]}, "$timestamp", None]
        }

    def cast_to_string(field: str) -> dict:
        return {"$convert": {"input": f"${field}", "to": "string", "onError": None}}

    is_schema_field = {"$in": ["$$this.k", ["_id", *READING_FIELDS]]}
    extra_fields = {
        "$filter": {
            "input": {"$objectToArray": "$$ROOT"},
            "cond": {"$not": [is_schema_field]},
        }
    }
    return {
        "$project": {
            "object_id": cast_to_string("_id"),
            "native_time": select_timestamp_of_type("date"),
            "timestamp": select_timestamp_of_type("string"),
            **{
                field: cast_to_string(field)
                for field in ("location", *METRICS, "condition")
            },
            "extra": {
                "$cond": [
                    {"$eq": [extra_fields, []]},
                    None,
                    {"$arrayToObject": extra_fields},
                ]
            },
        }
    }
