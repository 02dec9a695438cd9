"""End-to-end CLI tests, from publishing provider responses to querying history."""

import pytest

from barograph.cli import main
from barograph.plans.catalogue import jobs
from barograph.plans.expected import load_expected_sql
from barograph.sources.archive import Archive
from barograph.sources.stores import ParquetStore
from tests.comparison import assert_matches_sql, assert_same_rows, collect_rows


def run(command, *positional, **options):
    flags = [
        f"--{key}" if value is True else f"--{key}={value}"
        for key, value in options.items()
    ]
    assert main([command, *positional, *flags]) == 0


def test_publish_ingest_and_query(spark, small_tables, tmp_path):
    topic = tmp_path / "topic"
    archive = tmp_path / "archive"
    checkpoint_dir = tmp_path / "progress"
    result_dir = tmp_path / "result"
    run("publish", responses=f"{small_tables}/weather_responses.parquet", topic=topic)
    run(
        "ingest",
        topic=topic,
        archive=archive,
        progress=checkpoint_dir,
        start="earliest",
        once=True,
    )
    watchlist = f"{small_tables}/watchlist.parquet"
    run(
        "history",
        store=archive,
        range="24h",
        watchlist=watchlist,
        now="2024-01-31",
        save=result_dir,
    )
    history_df = spark.read.parquet(str(result_dir))
    assert history_df.select("reading_id").distinct().count() == history_df.count()
    history_df = history_df.drop("reading_id")
    assert (
        assert_matches_sql(
            history_df, load_expected_sql()["responses_to_history"], small_tables
        )
        > 0
    )


def test_history_reads_current_version_of_rebuilt_store(spark, small_tables, tmp_path):
    for _ in range(2):
        run("run", "build_history_store", f"--output-dir={tmp_path}", data=small_tables)
    stores = {
        "old": f"{small_tables}/history_docs.parquet",
        "new": tmp_path / "history",
    }
    for name, store in stores.items():
        run("history", store=store, range="7d", now="2024-01-31", save=tmp_path / name)
    old_df, new_df = (spark.read.parquet(f"{tmp_path}/{name}") for name in stores)
    assert new_df.schema == old_df.schema
    assert {"object_id", "extra"} <= set(new_df.columns)
    assert_same_rows(new_df, collect_rows(old_df))


def test_compacts_archive_from_previous_run(
    spark, small_tables, tmp_path, start_new_run, capsys
):
    topic = f"{small_tables}/weather_messages.parquet"
    archive = tmp_path / "archive"
    checkpoint_dir = tmp_path / "progress"
    run(
        "ingest",
        topic=topic,
        archive=archive,
        progress=checkpoint_dir,
        start="earliest",
        once=True,
    )
    ingested_parts = sorted(map(str, archive.glob("*/part=*")))
    start_new_run()
    run("compact", archive=archive, now="2024-03-01", retention=1)
    assert Archive(str(archive)).read(spark).isEmpty()
    capsys.readouterr()
    run("outdated", archive=archive)
    assert capsys.readouterr().out.split() == ingested_parts


@pytest.mark.parametrize(
    ("command", "store", "job"),
    [
        ("notify", "notifications", "stream_alert_cooldown"),
        ("silence", "alarms", "stream_silent_cities"),
    ],
)
def test_monitors(spark, small_tables, tmp_path, command, store, job):
    topic = f"{small_tables}/weather_messages.parquet"
    output = f"{tmp_path}/output"
    run(
        command,
        f"--{store}={output}",
        topic=topic,
        progress=tmp_path,
        start="earliest",
        once=True,
    )
    assert assert_matches_sql(
        ParquetStore(output).read(spark), load_expected_sql()[job], small_tables
    )


@pytest.mark.usefixtures("spark")
def test_live_view_is_printed_after_processing_backlog(
    awkward_tables, tmp_path, capsys
):
    topic = f"{awkward_tables}/weather_messages.parquet"
    run("live", topic=topic, folder=tmp_path, city="Brill", start="earliest", once=True)
    stdout = capsys.readouterr().out
    assert "Brill" in stdout
    assert "Ashby" not in stdout


@pytest.mark.usefixtures("spark")
def test_jobs_are_listed_and_run_by_name(small_tables, capsys):
    run("list")
    assert len(capsys.readouterr().out.splitlines()) == len(jobs())
    run("run", "condition_classes", data=small_tables)
    assert "condition_class" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="no use for now"):
        run("run", "condition_classes", data=small_tables, now="2024-01-31")
