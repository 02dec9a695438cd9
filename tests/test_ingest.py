"""Ingest into the three stores across batches, restarts and failures. Messages are synthetic."""

import os
import signal
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from barograph.sources import filesystem
from barograph.sources.archive import Archive
from barograph.sources.stores import ParquetStore
from barograph.sources.topics import JsonLinesTopic, LandedTopic, Subscription
from barograph.streaming.ingest import IngestStores, run_ingest, statistics_store
from barograph.streaming.runner import run_queries
from tests.builders import at, crash_after, messages, payload
from tests.comparison import assert_same_rows, collect_rows

TRIGGER_INTERVAL = timedelta(milliseconds=100)


def test_late_readings_count_only_in_open_windows_but_always_reach_archive_and_alerts(
    spark, tmp_path, topic, subscription
):
    stores = IngestStores.under(str(tmp_path))
    for minutes in ([0, 4.99, 5, 20], [1, 8, 12], [60]):
        topic.land(
            messages(
                spark, *(payload(minute, humidity=99) for minute in minutes), b"junk"
            )
        )
        run_ingest(spark, topic, stores, subscription)

    expected_counts = {
        **dict.fromkeys([*range(-4, 0), *range(5, 8), *range(9, 13)], 1),
        **dict.fromkeys([*range(5), 8], 2),
        **dict.fromkeys(range(16, 21), 1),
    }
    stats_df = stores.statistics.read(spark)
    assert_same_rows(
        stats_df.select("window_start", "reading_count"),
        [(at(start), count) for start, count in expected_counts.items()],
    )
    assert stats_df.filter("computed_at IS NULL").isEmpty()
    assert stores.archive.read(spark).count() == 8
    assert stores.alerts.read(spark).filter("detected_at IS NOT NULL").count() == 8

    files_before = set(tmp_path.rglob("*.parquet"))
    run_ingest(spark, topic, stores, subscription)
    assert set(tmp_path.rglob("*.parquet")) == files_before


def test_window_closes_when_watermark_equals_window_end(
    spark, tmp_path, topic, subscription
):
    stores = IngestStores(statistics=statistics_store(f"{tmp_path}/statistics"))
    topic.land(messages(spark, payload(0), payload(11, location="Brill")))
    run_ingest(spark, topic, stores, subscription)
    assert collect_rows(stores.statistics.read(spark).select("window_end")) == [
        (at(1),)
    ]


def test_batch_replay_after_lost_commit_is_idempotent(
    spark, tmp_path, topic, subscription
):
    stores = IngestStores(archive=Archive(f"{tmp_path}/archive"))
    topic.land(messages(spark, payload(0), payload(1)))
    run_ingest(spark, topic, stores, subscription)
    for commit_file in tmp_path.glob("progress/archive/commits/*"):
        commit_file.unlink()
    run_ingest(spark, topic, stores, subscription)
    assert stores.archive.read(spark).count() == 2


def test_start_latest_skips_backlog_only_on_first_run(spark, tmp_path):
    json_topic = JsonLinesTopic(f"{tmp_path}/in box,1")
    stores = IngestStores(archive=Archive(f"{tmp_path}/archive"))
    for minute in range(3):
        json_topic.publish(messages(spark, payload(minute)))
        run_ingest(
            spark,
            json_topic,
            stores,
            Subscription(f"{tmp_path}/progress", start="latest"),
        )
    assert_same_rows(
        stores.archive.read(spark).select("timestamp"), [(at(1),), (at(2),)]
    )


def test_start_latest_does_not_read_backlog_files(spark, tmp_path, topic, subscription):
    (tmp_path / "topic").mkdir()
    (tmp_path / "topic" / "backlog.parquet").write_text(
        "made up, and fatal to any reader"
    )
    stores = IngestStores.under(str(tmp_path))
    from_latest = replace(subscription, start="latest")
    run_ingest(spark, topic, stores, from_latest)
    topic.land(messages(spark, payload(0), payload(60)))
    run_ingest(spark, topic, stores, from_latest)
    assert (
        stores.archive.read(spark).count(),
        stores.statistics.read(spark).count(),
    ) == (2, 5)


def test_restart_from_latest_completes_interrupted_first_batch(
    spark, tmp_path, topic, subscription
):
    stores = IngestStores(Archive(f"{tmp_path}/archive"))
    topic.land(messages(spark, payload()))
    with crash_after(filesystem, "put_in_place"):
        run_ingest(spark, topic, stores, subscription)
    run_ingest(spark, topic, stores, replace(subscription, start="latest"))
    assert stores.archive.read(spark).count() == 1


def test_file_with_old_modification_time_is_archived(spark, tmp_path, subscription):
    input_dir = tmp_path / "inbox"
    stores = IngestStores(Archive(f"{tmp_path}/archive"))
    input_dir.mkdir()
    for age_in_days in (0, 30):
        file = input_dir / f"{age_in_days}.json"
        file.write_bytes(b"\n".join([payload()] * 2))
        os.utime(file, (0, time.time() - age_in_days * 86_400))
        run_ingest(spark, JsonLinesTopic(str(input_dir)), stores, subscription)
    assert stores.archive.read(spark).select("reading_id").distinct().count() == 4


@pytest.mark.parametrize("old", [datetime(1969, 12, 31, 12), datetime(1901, 1, 1, 12)])
def test_pre_epoch_reading_is_assigned_to_windows(
    spark, tmp_path, topic, subscription, old
):
    stores = IngestStores(statistics=statistics_store(f"{tmp_path}/statistics"))
    topic.land(messages(spark, payload(timestamp=old), payload()))
    run_ingest(spark, topic, stores, subscription)
    expected_starts = [(old - timedelta(minutes=offset),) for offset in range(5)]
    assert_same_rows(
        stores.statistics.read(spark).select("window_start"), expected_starts
    )


def test_undecodable_messages_can_be_quarantined(spark, tmp_path, topic, subscription):
    stores = IngestStores(quarantine=ParquetStore(f"{tmp_path}/quarantine"))
    topic.land(messages(spark, payload(), b"\xff made-up junk"))
    run_ingest(spark, topic, stores, subscription)
    quarantined_df = stores.quarantine.read(spark).select(
        "topic_offset", "value", "reason"
    )
    assert collect_rows(quarantined_df) == [(2, b"\xff made-up junk", "not_object")]


def test_missing_topic_or_no_configured_store_raises(
    spark, tmp_path, topic, subscription
):
    with pytest.raises(FileNotFoundError):
        LandedTopic(f"{tmp_path}/typo").stream(spark, subscription)
    topic.land(messages(spark))
    with pytest.raises(ValueError, match="store"):
        run_ingest(spark, topic, IngestStores(), subscription)


def test_all_queries_stop_when_one_fails(spark, topic, subscription):
    def fail_batch(*_):
        raise OSError("store unreachable")

    topic.land(messages(spark, payload()))
    stream_df = topic.stream(spark, subscription)
    writers = {
        "healthy": stream_df.writeStream.format("noop"),
        "failing": stream_df.writeStream.foreachBatch(fail_batch),
    }
    with pytest.raises(StreamingQueryException, match="store unreachable"):
        run_queries(writers, replace(subscription, every=TRIGGER_INTERVAL))
    assert spark.streams.active == []


@pytest.mark.parametrize("number", [signal.SIGINT, signal.SIGTERM])
def test_all_queries_stop_on_signal(spark, topic, subscription, number):
    topic.land(messages(spark, payload()))
    stream_df = topic.stream(spark, subscription)
    writers = {
        "healthy": stream_df.writeStream.format("noop"),
        "signalling": stream_df.writeStream.foreachBatch(
            lambda *_: os.kill(os.getpid(), number)
        ),
    }
    original_handler = signal.getsignal(number)
    with pytest.raises(KeyboardInterrupt):
        run_queries(writers, replace(subscription, every=TRIGGER_INTERVAL))
    assert spark.streams.active == []
    assert signal.getsignal(number) == original_handler


def test_all_ingest_queries_stop_when_one_terminates(
    spark, tmp_path, topic, subscription
):
    topic.land(messages(spark, payload()))
    stores = IngestStores.under(str(tmp_path))
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            run_ingest,
            spark,
            topic,
            stores,
            replace(subscription, every=TRIGGER_INTERVAL),
        )
        while len(spark.streams.active) < 3 and not future.done():
            time.sleep(0.05)
        spark.streams.active[0].stop()
        future.result(timeout=120)
    assert spark.streams.active == []
