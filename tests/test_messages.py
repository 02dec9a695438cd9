"""Tests for message encoding and strict and lenient decoding. Corrupt payloads are synthetic."""

import json
import math
from datetime import datetime

from hypothesis import given, settings
from hypothesis import strategies as st

from barograph import schemas
from barograph.operators.messages import (
    decode_leniently,
    decode_messages,
    encode_messages,
    get_rejected_messages,
)
from tests.builders import NOON, at, messages, payload, reading, readings, table
from tests.comparison import collect_rows

NON_OBJECT_PAYLOADS = [
    b"ping",
    b" ",
    b"null",
    b"17",
    b"[]",
    b"[" + payload() + b"]",
    payload()[:-1],
    payload() + b" trailing",
    payload() + payload(),
    payload() + b"," + payload(),
    payload() + b"]",
    payload() + b",null] junk",
    payload() + b",{}]",
    payload() + b',{"_seal": 0}]',
    payload().replace(b'"', b"'"),
    payload().replace(b"Ashby", b"Ash\xff"),
]
INVALID_TIMESTAMPS = [
    "",
    "pending",
    "2024",
    "2024-01-30",
    "12:30:00",
    "2024-02-30T00:00:00",
    "2024-01-30T24:00:00",
    "2024-01-30T12:00:00.1234567",
    "2024-01-30T12:00:00 UTC",
    "2024-01-30T12:00:00\n",
    1706616000,
    {"at": "2024-01-30T12:00:00"},
]


def collect_column(df, column_name):
    return [value for (value,) in collect_rows(df.select(column_name))]


def test_equivalent_timestamp_formats_decode_to_same_instant(spark):
    timestamps = [
        "2024-01-30T12:00:00.5",
        "2024-01-30 12:00:00.500Z",
        "2024-01-30T20:00:00.500000+08:00",
        "2024-01-30T08:30:00.5-03:30",
    ]
    decoded_df = decode_messages(
        messages(spark, *(payload(timestamp=ts) for ts in timestamps))
    )
    assert collect_column(decoded_df, "timestamp") == [at(microseconds=500_000)] * len(
        timestamps
    )


def test_each_message_is_decoded_or_rejected_with_reason(spark):
    invalid_by_reason = {
        "empty": [None, b""],
        "not_object": NON_OBJECT_PAYLOADS,
        "no_timestamp": [
            b"{}",
            payload(timestamp=None),
            b'{"relay": ' + payload() + b"}",
        ],
        "bad_timestamp": [payload(timestamp=ts) for ts in INVALID_TIMESTAMPS],
    }
    expected = [
        (value, reason)
        for reason, values in invalid_by_reason.items()
        for value in values
    ]
    valid = [
        payload(),
        b" " + payload() + b"\n",
        payload(without="location"),
        payload(humidity=[1]),
    ]
    messages_df = messages(spark, *(value for value, _ in expected), *valid)
    assert (
        collect_rows(get_rejected_messages(messages_df).select("value", "reason"))
        == expected
    )
    assert decode_messages(messages_df).count() == len(valid)


def test_strict_and_lenient_decoding_differ_on_invalid_metrics(spark):
    cases = [
        (31, 31.0, 31.0),
        ("31.5", None, 31.5),
        ("hot", None, 0.0),
        ("", None, 0.0),
        (None, None, 0.0),
        (True, None, 0.0),
        ({"value": 1}, None, 0.0),
        (math.nan, None, 0.0),
        ("NaN", None, 0.0),
        (-math.inf, -math.inf, -math.inf),
        ("Infinity", None, math.inf),
    ]
    raw_values, expected_strict, expected_lenient = map(list, zip(*cases, strict=True))
    messages_df = messages(
        spark, *(payload(temperature_c=value) for value in raw_values)
    )
    assert (
        collect_column(decode_messages(messages_df), "temperature_c") == expected_strict
    )
    assert (
        collect_column(decode_leniently(messages_df), "temperature_c")
        == expected_lenient
    )
    assert set(collect_column(decode_messages(messages_df), "humidity")) == {70.0}


def test_lenient_decoding_distinguishes_missing_keys_from_nulls(spark):
    messages_df = messages(
        spark,
        payload(without="timestamp"),
        payload(without="location"),
        payload(location=None),
        payload(timestamp=None),
        payload(without="condition"),
        payload(condition=None),
        *NON_OBJECT_PAYLOADS,
        received_at=at(7),
    )
    df = decode_leniently(messages_df).select(
        "timestamp", "location", "condition", "time_filled"
    )
    assert collect_rows(df) == [
        (NOON, None, "Sunny", False),
        (at(7), "Ashby", "Sunny", True),
        (NOON, "Ashby", "", False),
        (NOON, "Ashby", None, False),
    ]


def test_wire_format_is_standard_json_with_all_keys(spark):
    edge_case = reading(
        timestamp=at(0, 7), humidity=math.nan, wind_kph=math.inf, condition=None
    )
    (value,) = collect_column(encode_messages(readings(spark, edge_case)), "value")
    assert json.loads(value, parse_constant=str) == {
        **edge_case,
        "timestamp": "2024-01-30T12:00:00.000007+00:00",
        "humidity": None,
    }


texts = st.none() | st.text() | st.just('"humidity":"Infinity"')
metrics = st.none() | st.floats(allow_nan=False)
times = st.datetimes(datetime(1, 1, 2), datetime(9999, 12, 30))


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(times, texts, metrics, metrics, metrics, metrics, texts), min_size=20
    )
)
def test_encode_decode_round_trip(spark, rows):
    assert (
        collect_rows(
            decode_messages(encode_messages(table(spark, schemas.READING, rows)))
        )
        == rows
    )
