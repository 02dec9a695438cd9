"""Tests for the archive lifecycle: streaming ingest, reporting, compaction and resumed ingest."""

from datetime import timedelta

import pytest

from barograph import schemas
from barograph.maintenance.compaction import compact
from barograph.plans.catalogue import jobs
from barograph.plans.timeline import NOW
from barograph.sources import filesystem
from barograph.sources.archive import Archive
from barograph.sources.tables import Tables
from barograph.streaming.ingest import IngestStores, MaintenancePolicy, run_ingest
from tests.builders import at, crash_after, messages, payload, reading, readings, table
from tests.comparison import assert_same_rows, collect_rows

MINUTES_PER_DAY = 1_440
JOBS = jobs()


@pytest.fixture
def archive(tmp_path):
    return Archive(f"{tmp_path}/readings.parquet")


def list_files_by_date(root_dir):
    partition_dirs = root_dir.glob("*/event_date=*")
    return {path.name[-5:]: sorted(path.rglob("*.parquet")) for path in partition_dirs}


def read_stored_ids(spark, archive):
    return sorted(
        reading_id
        for (reading_id,) in collect_rows(archive.read(spark).select("reading_id"))
    )


def test_reports_run_on_ingested_archive(spark, tmp_path, archive, topic, subscription):
    temperatures = [20, 45, 21, 22, 5, 41]
    payloads = (
        payload(minute, temperature_c=value)
        for minute, value in enumerate(temperatures)
    )
    topic.land(messages(spark, *payloads))
    run_ingest(spark, topic, IngestStores(archive), subscription)
    rules = [
        (rule, "heat", rule, "temperature_c", ">", 44.0 - 2 * rule, "HOT")
        for rule in (1, 2)
    ]
    table(spark, schemas.ALERT_RULE, rules).write.parquet(
        f"{tmp_path}/alert_rules.parquet"
    )

    alerts_df = JOBS["custom_rule_alerts"](spark, str(tmp_path))
    assert_same_rows(
        alerts_df.select("reading_id", "rule_id", "is_first"),
        [(2, 1, True), (2, 2, False), (6, 2, True)],
    )
    points_df = JOBS["downsample_chart_series"](spark, str(tmp_path))
    temperature_df = points_df.filter("metric = 'temperature_c'").select(
        "reading_id", "value"
    )
    assert_same_rows(temperature_df, [(1, 20), (2, 45), (5, 5), (6, 41)])


def test_rejects_readings_without_id_column(spark, tmp_path, archive):
    readings(spark, reading()).drop("reading_id").write.parquet(archive.path)
    with pytest.raises(ValueError, match="reading_id"):
        Tables(spark, str(tmp_path)).readings()


def test_compaction_rewrites_partitions_only_when_needed_and_ingest_resumes(
    spark, tmp_path, archive, topic, subscription
):
    def publish_and_ingest(first_id, *minutes):
        topic.land(messages(spark, *map(payload, minutes), first_id=first_id))
        run_ingest(spark, topic, IngestStores(archive), subscription)

    def compact_and_list_files(now):
        compact(spark, archive, now, retention=timedelta(days=2))
        archive.release_outdated(spark)
        return list_files_by_date(tmp_path)

    publish_and_ingest(
        10,
        -3 * MINUTES_PER_DAY,
        -2 * MINUTES_PER_DAY - 1,
        -2 * MINUTES_PER_DAY,
        -MINUTES_PER_DAY,
        0,
    )
    publish_and_ingest(20, 0, 1)
    files_before = list_files_by_date(tmp_path)
    files_after = compact_and_list_files(at(0))
    assert read_stored_ids(spark, archive) == [12, 13, 14, 21]
    assert files_after.keys() == {"01-28", "01-29", "01-30"}
    assert files_after["01-29"] == files_before["01-29"]
    assert (len(files_before["01-30"]), len(files_after["01-30"])) == (2, 1)

    publish_and_ingest(30, MINUTES_PER_DAY)
    files_next_day = compact_and_list_files(at(MINUTES_PER_DAY))
    assert read_stored_ids(spark, archive) == [13, 14, 21, 30]
    assert "01-28" not in files_next_day
    assert files_next_day["01-30"] == files_after["01-30"]


def test_recompacting_working_copy_deletes_expired_partitions(
    spark, small_tables, tmp_path
):
    for days in (0, 20):
        report_df = JOBS["compact_archive"](
            spark, small_tables, str(tmp_path), NOW + timedelta(days)
        )
    retained_dates = {
        f"{day:%m-%d}" for day, *_, rows_after in collect_rows(report_df) if rows_after
    }
    assert list_files_by_date(tmp_path).keys() == retained_dates
    assert 0 < len(retained_dates) < report_df.count()


@pytest.mark.parametrize("step", ["put_in_place", "mark"])
def test_crash_between_partitions_causes_no_data_loss_or_duplicates(
    spark, archive, step
):
    batch_df = readings(
        spark,
        reading(0),
        reading(0),
        reading(MINUTES_PER_DAY),
        reading(MINUTES_PER_DAY),
    )
    with crash_after(filesystem, step):
        archive.append_batch(batch_df, 7)
    archive.append_batch(batch_df, 7)
    assert read_stored_ids(spark, archive) == [1, 2, 3, 4]

    with crash_after(filesystem, step):
        compact(spark, archive, at(0))
    assert read_stored_ids(spark, archive) in ([1, 2, 3, 4], [1, 3, 4])
    compact(spark, archive, at(0))
    archive.append_batch(batch_df, 7)
    assert read_stored_ids(spark, archive) == [1, 3]


def test_rewrite_preserves_concurrently_appended_rows(spark, archive):
    first_df, second_df = (
        readings(spark, reading(reading_id=reading_id)) for reading_id in (1, 2)
    )
    archive.append(first_df)
    snapshot = archive.snapshot(spark)
    archive.append(second_df)
    archive.replace(snapshot, first_df.limit(0))
    archive.release_outdated(spark)
    assert read_stored_ids(spark, archive) == [2]


def test_parts_from_previous_run_are_marked_outdated_but_not_deleted(
    spark, archive, start_new_run
):
    archive.append(readings(spark, reading()))
    start_new_run()
    compact(spark, archive, at(99 * MINUTES_PER_DAY))
    archive.release_outdated(spark)
    assert archive.read(spark).isEmpty()
    assert spark.read.parquet(*archive.outdated_parts(spark)).count() == 1


def test_maintenance_policy_compacts_archive_during_ingest(
    spark, archive, topic, subscription
):
    policy = MaintenancePolicy(every_batches=2, retention=timedelta(days=99_999))
    for message_id, expected_ids in enumerate([[0], [0], [0, 2]]):
        topic.land(messages(spark, payload(), first_id=message_id))
        run_ingest(spark, topic, IngestStores(archive), subscription, upkeep=policy)
        assert read_stored_ids(spark, archive) == expected_ids


def test_duplicate_lookup_lists_and_reads_only_matching_partitions(
    spark, archive, monkeypatch
):
    archive.append(
        readings(spark, *map(reading, (-MINUTES_PER_DAY, 0, 5, MINUTES_PER_DAY)))
    )
    listed_paths = []
    original_children = filesystem.children
    monkeypatch.setattr(
        filesystem,
        "children",
        lambda *args: listed_paths.append(args[1]) or original_children(*args),
    )
    candidates_df = archive.read_around(readings(spark, reading(0)))
    assert listed_paths == [f"{archive.path}/event_date=2024-01-30"]
    assert len(candidates_df.inputFiles()) == 1
    assert collect_rows(candidates_df.select("reading_id")) == [(2,)]
