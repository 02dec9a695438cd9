"""Tests for topics, stores and versioned tables. Hosts and credentials are fake; no host is contacted."""

from datetime import timedelta
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from barograph import schemas
from barograph.sources import filesystem
from barograph.sources.addresses import open_archive, open_store, topic_at
from barograph.sources.archive import Archive
from barograph.sources.documents import DocumentFolder
from barograph.sources.stores import ParquetStore
from barograph.sources.topics import (
    JsonLinesTopic,
    LandedTopic,
    Subscription,
    from_kafka_records,
)
from barograph.sources.versioned import VersionedTable
from barograph.sources.workspace import Scratch, job_folder, materialize
from tests.builders import NOON, messages, table
from tests.comparison import assert_same_rows, collect_rows

NOTE_SCHEMA = "day timestamp, note string"
TODAY, TOMORROW = NOON, NOON + timedelta(days=1)


def create_notes_df(spark, *rows):
    return table(spark, NOTE_SCHEMA, rows)


def test_kafka_topic_tolerates_data_loss_and_limits_batch_size():
    topic = topic_at(
        "kafka://one.test:9092,two.test:9092/weather?kafka.security.protocol=SSL"
    )
    assert topic.reader_options(
        Subscription("progress", "latest", max_per_batch=200)
    ) == {
        "kafka.bootstrap.servers": "one.test:9092,two.test:9092",
        "kafka.security.protocol": "SSL",
        "subscribe": "weather",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
        "maxRecordsPerPartition": "500000",
        "maxOffsetsPerTrigger": "200",
    }
    assert topic.reader_options()["startingOffsets"] == "earliest"
    assert (
        topic.writer_options().items()
        >= {"topic": "weather", "kafka.acks": "all"}.items()
    )


def test_kafka_records_convert_to_message_schema(spark):
    schema = "value binary, partition int, offset bigint, timestamp timestamp"
    records_df = table(
        spark, schema, [(b"a", 1, 5, NOON), (b"b", 0, 6, NOON), (b"c", 1, 6, NOON)]
    )
    converted_df = from_kafka_records(records_df)
    assert converted_df.dtypes == messages(spark).dtypes
    ids = [row[0] for row in collect_rows(converted_df)]
    assert ids == sorted(set(ids))


def test_mongo_store_parses_uri_and_omits_credentials_from_repr():
    store = open_store(
        "mongodb+srv://user:made-up@db.test/weather.alerts?tls=true", schemas.ALERT
    )
    assert store.connector_options() == {
        "connection.uri": "mongodb+srv://user:made-up@db.test/?tls=true",
        "database": "weather",
        "collection": "alerts",
    }
    assert "made-up" not in repr(store)


def test_resolves_file_paths_and_rejects_invalid_source_config():
    assert topic_at("hdfs:///topic.parquet/") == LandedTopic("hdfs:///topic.parquet/")
    assert topic_at("inbox") == JsonLinesTopic("inbox")
    assert open_store("hdfs:///archive") == ParquetStore("hdfs:///archive")
    with pytest.raises(ValueError, match="Kafka"):
        topic_at("kafka://one.test:9092")
    with pytest.raises(ValueError, match="MongoDB"):
        open_store("mongodb://db.test/weather")
    with pytest.raises(ValueError, match="start"):
        Subscription("progress", start="newest")


def test_open_archive_resolves_backend_from_uri():
    assert open_archive("hdfs:///archive/") == Archive("hdfs:///archive")
    assert open_archive("old.documents") == DocumentFolder("old.documents")
    assert open_archive("mongodb://db.test/weather.readings").schema == schemas.DOCUMENT


def test_job_dirs_are_unique_and_under_checkpoint_dir(spark):
    first_dir = job_folder(spark)
    second_dir = job_folder(spark)
    assert first_dir != second_dir
    assert first_dir.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_retried_batch_appends_only_missing_rows(spark, tmp_path):
    store = ParquetStore(str(tmp_path), NOTE_SCHEMA, dated_by="day")
    batch = [(TODAY, "twin"), (TODAY, "twin"), (TOMORROW, None)]
    store.append_batch(create_notes_df(spark, *batch), 0)
    for attempt_rows in ([], batch[:1], batch, batch):
        store.append_batch(create_notes_df(spark, *attempt_rows), 1)
    assert_same_rows(
        store.read(spark), [(day, note, day.date()) for day, note in batch * 2]
    )


def test_versioned_table_reads_latest_version_of_each_date_partition(spark, tmp_path):
    versioned_table = VersionedTable(spark, str(tmp_path), NOTE_SCHEMA, dated_by="day")
    assert not versioned_table.exists()
    assert versioned_table.read().count() == 0

    versioned_table.replace(
        create_notes_df(spark, (TODAY, "first"), (TOMORROW, "first"))
    )
    for note in ("second", "third", "fourth"):
        versioned_table.replace_dates(create_notes_df(spark, (TOMORROW, note)))
    assert_same_rows(versioned_table.read(), [(TODAY, "first"), (TOMORROW, "fourth")])
    assert_same_rows(
        versioned_table.read_dates_of(create_notes_df(spark, (TODAY, "other"))),
        [(TODAY, "first")],
    )


def test_truncated_table_does_not_restore_rows_from_previous_run(
    spark, tmp_path, start_new_run
):
    VersionedTable(spark, str(tmp_path), NOTE_SCHEMA, "day").replace(
        create_notes_df(spark, (TODAY, "gone"))
    )
    start_new_run()
    versioned_table = VersionedTable(spark, str(tmp_path), NOTE_SCHEMA, "day")
    versioned_table.replace(create_notes_df(spark))
    for batch_id in range(3):
        versioned_table.replace_dates(create_notes_df(spark), batch_id)
    assert versioned_table.read().count() == 0
    assert versioned_table.has_batch(2)
    assert not versioned_table.has_batch(3)


def test_failed_write_is_not_visible_to_readers(spark, tmp_path):
    versioned_table = VersionedTable(spark, str(tmp_path), NOTE_SCHEMA)
    versioned_table.replace(create_notes_df(spark, (TODAY, "kept")), batch_id=0)
    with pytest.raises(PySparkException):
        versioned_table.replace(
            versioned_table.read().withColumn("note", raise_error("disk full")),
            batch_id=1,
        )
    assert collect_rows(versioned_table.read()) == [(TODAY, "kept")]
    assert not versioned_table.has_batch(1)


def test_cleanup_deletes_only_current_run_versions_and_retains_version_being_read(
    spark, tmp_path, start_new_run
):
    VersionedTable(spark, str(tmp_path), NOTE_SCHEMA).replace(
        create_notes_df(spark, (TODAY, "earlier run"))
    )
    start_new_run()
    versioned_table = VersionedTable(spark, str(tmp_path), NOTE_SCHEMA)
    for note in ("one", "two", "three"):
        snapshot_df = versioned_table.read()
        versioned_table.replace(create_notes_df(spark, (TODAY, note)))
    assert collect_rows(snapshot_df) == [(TODAY, "two")]
    assert len(list(tmp_path.iterdir())) == 3

    versioned_table.release_outdated()
    (remaining_version_path,) = versioned_table.outdated_versions()
    assert collect_rows(spark.read.parquet(remaining_version_path)) == [
        (TODAY, "earlier run")
    ]


def test_cleanup_deletes_only_scratch_tables(spark, tmp_path):
    result = materialize(create_notes_df(spark, (TODAY, "stays")))
    with Scratch(spark) as scratch:
        released_df = scratch.materialize(result)
        retained_df = scratch.materialize(result)
        scratch.release(released_df, result)
        assert not filesystem.exists(spark, released_df.inputFiles()[0])
        assert retained_df.count() == 1
    assert not filesystem.exists(spark, retained_df.inputFiles()[0])
    assert collect_rows(result) == [(TODAY, "stays")]
    filesystem.remove_owned_folders(spark, [str(tmp_path)])
    assert tmp_path.exists()


def test_cluster_without_checkpoint_dir_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        job_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
