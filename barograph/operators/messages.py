"""Encode readings as JSON messages and decode them.

There are two decoding modes. Strict mode is used for storage and never imputes values. Lenient
mode is used for the live view and fills in defaults so that incomplete messages are still shown.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    monotonically_increasing_id,
    nvl2,
    octet_length,
    regexp_replace,
    struct,
    to_json,
    when,
    xxhash64,
)

from barograph.functions.payloads import JsonObject, parse_object
from barograph.functions.times import parse_iso
from barograph.operators.projection import with_columns_no_pushdown, replace_nan_metrics
from barograph.schemas import METRICS, READING, READING_FIELDS

_WIRE_FIELDS = READING.replace("timestamp timestamp", "timestamp string")
_WIRE_FORMAT = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
}
_QUOTED_INFINITY = rf'("(?:{"|".join(METRICS)})":)"(?<sign>-?)Infinity"'


def encode_messages(readings: DataFrame) -> DataFrame:
    """Encode each reading as a binary ``value``: a UTF-8 JSON object with all seven fields.

    Timestamps keep microsecond precision, and nulls are written explicitly. JSON has no NaN or
    infinity, so NaN is encoded as null and infinity as a number that overflows a double.
    """
    json_str = to_json(struct(*READING_FIELDS), _WIRE_FORMAT)
    has_infinity = greatest(*map(F.abs, METRICS)) == math.inf
    unquoted = regexp_replace(json_str, _QUOTED_INFINITY, "$1${sign}1e999")
    value = when(has_infinity, unquoted).otherwise(json_str)
    return replace_nan_metrics(readings).select(value.cast("binary").alias("value"))


def parse_messages(messages: DataFrame) -> tuple[DataFrame, JsonObject]:
    """Parse each ``value`` once. Return the rows with ``sent_at`` added, and a payload accessor.

    ``sent_at`` is the timestamp in the payload, or null if that is not a valid ISO string.
    """
    payload = JsonObject(col("value"), col("_parsed"))
    parsed = with_columns_no_pushdown(
        messages, {"_parsed": parse_object(col("value"), _WIRE_FIELDS)}
    )
    return (
        with_columns_no_pushdown(
            parsed, {"sent_at": parse_iso(payload.printed("timestamp"))}
        ),
        payload,
    )


def decode_messages(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Decode messages in strict mode, returning the ``keep`` columns and the reading fields.

    Messages without a valid timestamp are dropped. Missing fields become null, as do quoted,
    malformed and NaN metrics. Unknown keys are ignored.
    """
    parsed, payload = parse_messages(messages)
    return parsed.filter(col("sent_at").isNotNull()).select(
        *keep,
        col("sent_at").alias("timestamp"),
        payload.printed("location").alias("location"),
        *(payload.number(metric).alias(metric) for metric in METRICS),
        payload.printed("condition").alias("condition"),
    )


def decode_with_reading_ids(messages: DataFrame, batch_id: int) -> DataFrame:
    """Decode a micro-batch in strict mode and assign each reading a unique ``reading_id``.

    Messages with a topic offset use their ``message_id``. Duplicate lines in a text file share an
    ID, so without an offset it is hashed together with the row's position in the batch.
    """
    position_cols = "received_at", lit(batch_id), monotonically_increasing_id()
    reading_id = nvl2(
        "topic_offset", "message_id", xxhash64("message_id", *position_cols)
    )
    readings = decode_messages(
        messages, keep=["message_id", "topic_offset", "received_at"]
    )
    return readings.select(reading_id.alias("reading_id"), *READING_FIELDS)


def has_required_keys(payload: JsonObject) -> Column:
    """Return true where both keys required by lenient mode are present, regardless of value."""
    return payload.has("timestamp") & payload.has("location")


def decode_leniently(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Decode in lenient mode, returning ``message_id``, ``keep``, the reading and ``time_filled``.

    Unparseable timestamps fall back to the broker timestamp. Quoted numbers are accepted, and
    missing or invalid metrics default to 0, which advisories treat as a real value. A missing
    condition defaults to an empty string.
    """
    parsed, payload = parse_messages(messages)
    condition = when(payload.has("condition"), payload.printed("condition")).otherwise(
        ""
    )
    return parsed.filter(has_required_keys(payload)).select(
        "message_id",
        *keep,
        coalesce("sent_at", "received_at").alias("timestamp"),
        payload.printed("location").alias("location"),
        *(
            coalesce(payload.lenient_number(metric), lit(0.0)).alias(metric)
            for metric in METRICS
        ),
        condition.alias("condition"),
        col("sent_at").isNull().alias("time_filled"),
    )


def get_rejected_messages(messages: DataFrame) -> DataFrame:
    """Return the original messages that :func:`decode_messages` drops, each with a ``reason``."""
    parsed, payload = parse_messages(messages)
    reason = (
        when(payload_bytes() == 0, "empty")
        .when(~payload.is_object(), "not_object")
        .when(payload.printed("timestamp").isNull(), "no_timestamp")
        .otherwise("bad_timestamp")
    )
    return parsed.filter(col("sent_at").isNull()).select(
        *messages.columns, reason.alias("reason")
    )


def payload_bytes() -> Column:
    """Return the size of a message's ``value`` in bytes, or 0 if it is null."""
    return coalesce(octet_length("value"), lit(0)).cast("long")
