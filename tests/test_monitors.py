"""Check that stateful streams recover their state on restart and replay batches idempotently."""

import random

import pytest

from barograph import schemas
from barograph.sources import filesystem
from barograph.sources.archive import Archive
from barograph.sources.stores import ParquetStore
from barograph.sources.versioned import VersionedTable
from barograph.streaming.comparison import COMPARISON_SCHEMA, run_comparison
from barograph.streaming.cooldown import NOTIFICATION_SCHEMA, run_cooldown
from barograph.streaming.hourly import HourlySummary, run_hourly_summary
from barograph.streaming.silence import ALARM_SCHEMA, run_silence_alarms
from barograph.streaming.unique import run_deduplicated_archive
from tests.builders import at, crash_after, messages, payload, table
from tests.comparison import assert_same_rows

CRASH_POINTS = [(ParquetStore, "append_batch"), (VersionedTable, "replace")]


@pytest.mark.parametrize("crash_point", CRASH_POINTS, ids=["output", "state"])
def test_cooldowns_survive_restarts_and_crashes(
    spark, tmp_path, topic, subscription, crash_point
):
    store = ParquetStore(f"{tmp_path}/notifications", NOTIFICATION_SCHEMA)

    def publish_readings(*timestamps):
        topic.land(
            messages(spark, *(payload(timestamp=ts, humidity=99) for ts in timestamps))
        )

    publish_readings(at(20), at(0, 5), at(0, 5))
    run_cooldown(spark, topic, store, subscription)
    publish_readings(at(30, 4), at(30, 5), at(30, 6), at(-60), at(200))
    with crash_after(*crash_point):
        run_cooldown(spark, topic, store, subscription)
    run_cooldown(spark, topic, store, subscription)
    assert_same_rows(
        store.read(spark).select("timestamp", "muted_before"),
        [(at(0, 5), 0), (at(30, 5), 4), (at(200), 1)],
    )


@pytest.mark.parametrize("crash_point", CRASH_POINTS, ids=["output", "state"])
def test_sessions_survive_restarts_and_crashes(
    spark, tmp_path, topic, subscription, crash_point
):
    store = ParquetStore(f"{tmp_path}/alarms", ALARM_SCHEMA)

    def ingest_batch(*payloads):
        topic.land(messages(spark, *payloads))
        run_silence_alarms(spark, topic, store, subscription)

    ingest_batch(payload(0), payload(999, location=None))
    ingest_batch(payload(120), payload(250, location="Brill"))
    assert store.read(spark).isEmpty()
    with crash_after(*crash_point):
        ingest_batch(payload(timestamp=at(250, 1), location="Brill"))
    ingest_batch(payload(120))
    assert_same_rows(store.read(spark), [("Ashby", at(0), at(120), at(240), 2)])


@pytest.mark.usefixtures("tiny_slices")
def test_hot_key_notifications_match_sequential_reference(
    spark, tmp_path, topic, subscription
):
    minutes = sorted(random.Random(0).choices(range(0, 700, 2), k=300))
    expected, muted_count = [], 0
    for minute in minutes:
        if expected and at(minute - 30) < expected[-1][0]:
            muted_count += 1
        else:
            expected.append((at(minute), muted_count))
            muted_count = 0

    store = ParquetStore(f"{tmp_path}/notifications", NOTIFICATION_SCHEMA)
    topic.land(messages(spark, *(payload(minute, humidity=99) for minute in minutes)))
    run_cooldown(spark, topic, store, subscription)
    assert_same_rows(store.read(spark).select("timestamp", "muted_before"), expected)


def test_late_readings_update_hourly_summary_exactly_once(
    spark, tmp_path, topic, subscription
):
    def ingest_batch(*payloads):
        summary = HourlySummary(spark, f"{tmp_path}/hourly")
        topic.land(messages(spark, *payloads))
        run_hourly_summary(spark, topic, summary, subscription)
        return summary.read()

    ingest_batch(payload(0, temperature_c=20), payload(2880, temperature_c=None))
    with crash_after(VersionedTable, "replace_dates"):
        ingest_batch(payload(59, temperature_c=44))
    assert_same_rows(
        ingest_batch(),
        [
            ("Ashby", at(0), 2, 32, 20, 44, 1),
            ("Ashby", at(2880), 1, None, None, None, 0),
        ],
    )


def test_deduplicates_by_decoded_values_across_restarts(
    spark, tmp_path, topic, subscription
):
    archive = Archive(f"{tmp_path}/archive")

    def ingest_batch(*payloads):
        topic.land(messages(spark, *payloads))
        run_deduplicated_archive(spark, topic, archive, subscription)

    ingest_batch(payload(0, location=None), payload(0, location=None), payload(9000))
    noon_with_offset = "2024-01-30 20:00:00+08:00"
    duplicate = payload(
        timestamp=noon_with_offset, without="location", humidity=70, uv=1
    )
    with crash_after(filesystem, "mark"):
        ingest_batch(duplicate, payload(0, location=None, humidity=71), payload(-9000))
    ingest_batch()
    assert_same_rows(
        archive.read(spark).select("timestamp", "humidity"),
        [(at(0), 70), (at(0), 71), (at(9000), 70), (at(-9000), 70)],
    )


def test_hourly_comparison_waits_for_slower_stream(
    spark, tmp_path, topic, subscription
):
    sensor_store = ParquetStore(f"{tmp_path}/sensors", schemas.MEASUREMENT)
    store = ParquetStore(f"{tmp_path}/comparisons", COMPARISON_SCHEMA)

    def ingest_measurement(minute, value):
        record = ("t-1", at(minute), "temperature", value, "celsius", "Ashby")
        sensor_store.append(table(spark, schemas.MEASUREMENT, [record]))
        run_comparison(spark, topic, sensor_store, store, subscription)
        return store.read(spark)

    topic.land(messages(spark, payload(0), payload(500)))
    assert ingest_measurement(10, 32.0).isEmpty()
    assert ingest_measurement(69.99, 0.0).isEmpty()
    assert_same_rows(ingest_measurement(70, 0.0), [("Ashby", at(0), 1, 1, 30, 32, 2)])
    topic.land(messages(spark, payload(1)))
    assert (
        ingest_measurement(11, 0.0).count() == 1
    ), "a finished hour takes no more rows"
