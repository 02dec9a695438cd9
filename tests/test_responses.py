"""Tests for flattening provider responses. All bodies, including malformed ones, are synthetic."""

import json
import math

import pytest
from pyspark.sql import DataFrameWriter

from barograph import schemas
from barograph.operators.messages import decode_messages
from barograph.operators.responses import validate_responses, responses_to_readings
from barograph.sources.archive import Archive
from barograph.sources.stores import ParquetStore
from barograph.sources.topics import JsonLinesTopic
from barograph.streaming import ingest
from barograph.streaming.ingest import run_publisher
from tests.builders import CALM_READING, NOON, at, crash_after, table
from tests.comparison import assert_same_rows, collect_rows


def body(name="Ashby", without=None, **overrides):
    current = {
        "temp_c": 30.0,
        "humidity": 70,
        "pressure_mb": 1010.0,
        "wind_kph": 10.0,
        "condition": {"text": "Sunny"},
        **overrides,
    }
    current.pop(without, None)
    return json.dumps({"location": {"name": name}, "current": current})


def responses(spark, *http_responses):
    rows = [
        (response_id, NOON, "asked", *response)
        for response_id, response in enumerate(http_responses)
    ]
    return table(spark, schemas.RESPONSE, rows)


def test_validation_reports_first_failed_check(spark):
    cases = [
        (None, body(), "no_answer"),
        (203, body(), "http_error"),
        (500, "<html>", "http_error"),
        (200, None, "bad_body"),
        (200, "[]", "bad_body"),
        (200, body()[:-1], "bad_body"),
        (200, "{}", "missing_key"),
        (200, body(without="wind_kph"), "missing_key"),
        (200, body(condition="Sunny"), "missing_key"),
        (200, body(condition=None), "missing_key"),
    ]
    validated_df = validate_responses(responses(spark, *(case[:2] for case in cases)))
    expected = [
        (response_id, case[2], NOON, *[None] * 6)
        for response_id, case in enumerate(cases)
    ]
    assert_same_rows(validated_df, expected)


def test_null_nan_and_mistyped_values_are_accepted_as_null(spark):
    payload = body(
        name=5,
        temp_c=None,
        humidity="70",
        pressure_mb=math.nan,
        condition={"text": "5"},
    )
    flattened_df = responses_to_readings(responses(spark, (200, payload)))
    assert collect_rows(flattened_df) == [(NOON, None, None, None, None, 10.0, "5")]


def test_deduplicates_redelivered_responses_but_keeps_distinct_ids(spark):
    same_body_df = responses(spark, (200, body()), (200, body()))
    assert (
        collect_rows(responses_to_readings(same_body_df.union(same_body_df)))
        == [(NOON, *CALM_READING.values())] * 2
    )


@pytest.mark.parametrize(
    "crash_point",
    [(DataFrameWriter, "text"), (JsonLinesTopic, "publish_batch"), (Archive, "append")],
    ids=["written", "published", "noted"],
)
def test_each_response_is_published_exactly_once_across_crashes(
    spark, tmp_path, monkeypatch, crash_point
):
    monkeypatch.setattr(ingest, "_BATCHES_PER_MERGE", 2)
    source = ParquetStore(f"{tmp_path}/responses", schemas.RESPONSE)
    topic = JsonLinesTopic(f"{tmp_path}/topic")
    fetch_times = {"Ashby": at(-1_000_000), "Brill": at(0), "Corve": at(1)}
    rows = [
        (response_id, fetch_times[city], city, 200, body(city))
        for response_id, city in enumerate(fetch_times)
    ]

    def append_and_publish(batch):
        source.append(table(spark, schemas.RESPONSE, batch))
        run_publisher(spark, source, topic, f"{tmp_path}/progress")

    append_and_publish(rows[:2])
    with crash_after(*crash_point):
        append_and_publish(rows[2:])
    append_and_publish(rows)
    published_df = decode_messages(topic.read(spark)).select("location", "timestamp")
    assert_same_rows(published_df, list(fetch_times.items()))
