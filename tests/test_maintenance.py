"""Check that maintenance jobs are idempotent and leave their tables unchanged on failure."""

from datetime import timedelta

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from barograph.maintenance.latest import LatestReadings
from barograph.maintenance.merge import KeyedArchive
from barograph.maintenance.repair import is_late, repair_windows, statistics_table
from barograph.operators.messages import decode_messages
from barograph.operators.window_stats import Windowing, window_stats
from barograph.plans.upkeep.jobs import backfill_alerts, compact_archive
from barograph.sources.stores import ParquetStore
from barograph.sources.tables import Tables
from barograph.sources.workspace import materialize
from tests.builders import at, messages, payload, reading, readings
from tests.comparison import assert_same_rows, collect_rows


def test_compaction_is_idempotent(spark, awkward_tables, tmp_path):
    first_report = collect_rows(compact_archive(spark, awkward_tables, str(tmp_path)))
    retained_counts = {
        day: rows_after for day, _, _, _, rows_after in first_report if rows_after
    }
    file_partitions = [path.parents[1].name for path in tmp_path.rglob("*.parquet")]
    assert len(retained_counts) < len(first_report)
    assert sorted(file_partitions) == [
        f"event_date={day}" for day in sorted(retained_counts)
    ]

    second_report_df = compact_archive(spark, awkward_tables, str(tmp_path))
    assert_same_rows(
        second_report_df, [(day, n, 0, 0, n) for day, n in retained_counts.items()]
    )


def test_backfill_rerun_overwrites_previous_output(spark, awkward_tables, tmp_path):
    alert_count = backfill_alerts(
        spark, awkward_tables, str(tmp_path), now=at(0)
    ).count()
    rerun_df = backfill_alerts(spark, awkward_tables, str(tmp_path), now=at(1))
    assert collect_rows(rerun_df.groupBy("detected_at").count()) == [
        (at(1), alert_count)
    ]


def test_merge_is_idempotent_and_rewrites_only_affected_partitions(spark, tmp_path):
    archive = KeyedArchive(spark, str(tmp_path))
    archive.start_from(
        readings(spark, reading(-3000), reading(0, location=None), reading(1))
    )
    unaffected_files = set(tmp_path.rglob("event_date=2024-01-28/*"))
    backlog_df = messages(
        spark, payload(0, location=None, humidity=None), payload(1), payload(2)
    )
    archive.merge(backlog_df)
    assert_same_rows(
        archive.read().select("timestamp", "humidity", "action"),
        [
            (at(-3000), 70, "untouched"),
            (at(0), None, "updated"),
            (at(1), 70, "unchanged"),
            (at(2), 70, "inserted"),
        ],
    )
    merged_rows = collect_rows(archive.read().drop("action"))
    archive.merge(backlog_df)
    assert_same_rows(archive.read().drop("action"), merged_rows)
    assert set(tmp_path.rglob("event_date=2024-01-28/*")) == unaffected_files


def test_merge_write_failure_leaves_archive_unchanged(spark, tmp_path, monkeypatch):
    archive = KeyedArchive(spark, str(tmp_path))
    archive.start_from(readings(spark, reading(0)))
    rows_before = collect_rows(archive.read())

    original_append = ParquetStore.append

    def append_with_task_failure(store, df):
        original_append(
            store, df.withColumn("action", raise_error("disk full").cast("string"))
        )

    monkeypatch.setattr(ParquetStore, "append", append_with_task_failure)
    with pytest.raises(PySparkException):
        archive.merge(messages(spark, payload(0, humidity=1)))
    assert collect_rows(archive.read()) == rows_before


def test_latest_readings_upsert_is_idempotent_and_order_independent(spark, tmp_path):
    first_df = messages(
        spark, payload(5, humidity=1), payload(0, location="Brill"), first_id=-9
    )
    second_df = messages(spark, payload(5, humidity=None), first_id=-5)
    latest_table = LatestReadings(spark, str(tmp_path))
    latest_table.start_from(readings(spark, reading(5), reading(1, location="Brill")))
    for batch_df in (second_df, first_df, second_df, first_df):
        latest_table.upsert(batch_df)
    assert_same_rows(
        latest_table.read().select("location", "humidity", "origin"),
        [("Ashby", None, "topic"), ("Brill", 70, "archive")],
    )


def test_window_repair_matches_backfill_and_is_idempotent(
    spark, awkward_tables, tmp_path
):
    uneven_windows = Windowing(size=timedelta(minutes=25), slide=timedelta(minutes=10))
    messages_df = Tables(spark, awkward_tables).messages()
    decoded_df = materialize(decode_messages(messages_df, keep=["received_at"]))
    expected = collect_rows(window_stats(decoded_df, uneven_windows, at(0)))
    stats = statistics_table(spark, str(tmp_path))
    stats.replace(
        window_stats(decoded_df.filter(~is_late(uneven_windows)), uneven_windows, at(0))
    )
    assert stats.read().count() < len(expected)
    for _ in range(2):
        repair_windows(stats, decoded_df, uneven_windows, at(0))
        assert_same_rows(stats.read(), expected)
