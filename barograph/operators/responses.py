"""Parse and validate weather provider responses into readings."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from barograph.functions.payloads import JsonObject, parse_object
from barograph.operators.projection import with_columns_no_pushdown
from barograph.schemas import METRICS, READING_FIELDS

HTTP_OK = 200

# Schema of the required subset of the response body, and the JSON path of each reading field.
BODY_FIELDS = (
    "location struct<name string>, "
    "current struct<temp_c double, humidity double, pressure_mb double, wind_kph double, "
    "condition struct<text string>>"
)
BODY_PATHS = {
    "location": "location.name",
    "temperature_c": "current.temp_c",
    "humidity": "current.humidity",
    "pressure_mb": "current.pressure_mb",
    "wind_kph": "current.wind_kph",
    "condition": "current.condition.text",
}


def validate_responses(responses: DataFrame) -> DataFrame:
    """Return one row per ``response_id`` with its ``verdict`` and, if ``ok``, its reading.

    The other verdicts are ``no_answer``, ``http_error``, ``bad_body`` and ``missing_key``. A key
    with a null value is not missing. The reading uses the fetch time and the provider's location
    name. Deduplication runs after flattening, so the bodies are never shuffled.
    """
    parsed_df, body = _parse_bodies(responses, BODY_FIELDS)
    verdict = (
        when(col("status_code").isNull(), "no_answer")
        .when(col("status_code") != HTTP_OK, "http_error")
        .when(~body.is_object(), "bad_body")
        .when(~reduce(and_, map(body.has, BODY_PATHS.values())), "missing_key")
        .otherwise("ok")
    )
    fields = {
        name: body.number(path) if name in METRICS else body.text(path)
        for name, path in BODY_PATHS.items()
    }
    is_ok = col("verdict") == "ok"
    flattened_df = with_columns_no_pushdown(parsed_df, {"verdict": verdict}).select(
        "response_id",
        "verdict",
        col("fetched_at").alias("timestamp"),
        *(when(is_ok, field).alias(name) for name, field in fields.items()),
    )
    return flattened_df.dropDuplicates(["response_id"])


def responses_to_readings(responses: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Convert valid responses to readings, deduplicated by ``response_id``."""
    successful_df = responses.filter(col("status_code") == HTTP_OK)
    return (
        validate_responses(successful_df)
        .filter(col("verdict") == "ok")
        .select(*keep, *READING_FIELDS)
    )


def extract_resolved_names(responses: DataFrame) -> DataFrame:
    """Return successful responses that name a city, as ``resolved`` in place of ``body``."""
    successful_df = responses.filter(col("status_code") == HTTP_OK)
    parsed_df, body = _parse_bodies(successful_df, "location struct<name string>")
    resolved_df = with_columns_no_pushdown(
        parsed_df, {"resolved": body.text(BODY_PATHS["location"])}
    )
    return resolved_df.filter(col("resolved").isNotNull()).drop("body", "_parsed")


def _parse_bodies(responses: DataFrame, schema: str) -> tuple[DataFrame, JsonObject]:
    parsed_df = with_columns_no_pushdown(
        responses, {"_parsed": parse_object(col("body"), schema)}
    )
    return parsed_df, JsonObject(col("body"), col("_parsed"))
