"""Tests for the physical plan properties that the jobs rely on to scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from barograph.operators.history import load_history
from barograph.operators.messages import decode_messages
from barograph.plans.catalogue import jobs
from barograph.plans.timeline import NOW
from barograph.sources.archive import Archive
from barograph.sources.tables import Tables
from barograph.sources.workspace import materialize
from barograph.streaming.cooldown import (
    COOLDOWN,
    count_alerts_per_instant,
    with_successors,
)
from tests.builders import settings

JOBS = jobs()
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def plan(spark, capsys):
    def explain(df):
        with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
            df.explain()
        return capsys.readouterr().out

    return explain


def test_range_query_uses_partition_pruning_and_pushdown(
    spark, awkward_tables, tmp_path, plan
):
    store = Archive(str(tmp_path))
    store.append(Tables(spark, awkward_tables).readings())
    plan_text = plan(load_history(spark, store, "24h", ["Ashby", "Brill"], NOW))
    assert re.search(
        r"PartitionFilters: \[[^\]]*event_date#\d+ >= 2024-01-30", plan_text
    )
    assert "GreaterThanOrEqual(timestamp," in plan_text
    assert "In(location, [Ashby,Brill])" in plan_text


@pytest.mark.parametrize(
    ("name", "day"),
    [("history_trend_series", "2024-01-23"), ("history_range_coverage", "2023-12-31")],
)
def test_range_filter_is_pushed_down_to_untyped_documents(
    spark, awkward_tables, plan, name, day
):
    plan_text = plan(JOBS[name](spark, awkward_tables))
    assert (
        f"Or(GreaterThanOrEqual(timestamp,{day}),GreaterThanOrEqual(native_time,"
        in plan_text
    )


def test_custom_rules_do_not_shuffle_readings(spark, awkward_tables, plan):
    with settings(spark, NO_BROADCAST):
        plan_text = plan(JOBS["custom_rule_alerts"](spark, awkward_tables))
    assert "partitioning" not in plan_text


@pytest.mark.usefixtures("tiny_slices")
def test_alert_counts_shuffle_key_includes_slice(spark, awkward_tables, plan):
    counts_df = materialize(
        count_alerts_per_instant(Tables(spark, awkward_tables).readings())
    )
    plan_text = plan(with_successors(counts_df, COOLDOWN))
    first_shuffles = [
        re.findall(r"Exchange hashpartitioning\(.*", plan_text[: scan.start()])[-1]
        for scan in re.finditer("FileScan", plan_text)
    ]
    assert first_shuffles
    assert all("_slice" in shuffle for shuffle in first_shuffles)


def test_filters_do_not_duplicate_json_parsing(spark, awkward_tables, plan):
    decoded_df = decode_messages(Tables(spark, awkward_tables).messages())
    plan_text = plan(
        decoded_df.filter("location = 'Ashby' AND condition <> ''").select("timestamp")
    )
    assert plan_text.count("from_json") == 1
    assert "Python" not in plan_text


@pytest.mark.parametrize(
    ("name", "unread"),
    [
        ("topic_offset_gaps", "value"),
        ("provider_poll_health", "body"),
        ("feed_gaps", "condition"),
    ],
)
def test_unused_large_columns_are_pruned(spark, awkward_tables, plan, name, unread):
    read_schemas = re.findall(
        r"ReadSchema: (\S+)", plan(JOBS[name](spark, awkward_tables))
    )
    assert read_schemas
    assert not any(f"{unread}:" in schema for schema in read_schemas)


@pytest.mark.parametrize(
    "name",
    [
        "last_conditions",
        "condition_spells",
        "pressure_tendency",
        "rolling_temperature_scores",
    ],
)
def test_job_uses_single_shuffle(spark, awkward_tables, plan, name):
    assert plan(JOBS[name](spark, awkward_tables)).count("Exchange") == 1


@pytest.mark.usefixtures("tiny_slices")
@pytest.mark.parametrize(
    "name",
    ["condition_spells", "frozen_feeds", "view_snapshots", "smoothed_temperature"],
)
def test_raw_rows_shuffle_key_includes_slice(spark, awkward_tables, plan, name):
    plan_text = plan(JOBS[name](spark, awkward_tables))
    above_first_scan = plan_text[: plan_text.index("FileScan")]
    assert (
        "_slice" in re.findall(r"Exchange hashpartitioning\(.*", above_first_scan)[-1]
    )


@pytest.mark.parametrize("name", ["backfill_window_stats", "repair_window_stats"])
def test_window_stats_write_needs_no_extra_shuffle(
    spark, awkward_tables, plan, monkeypatch, name
):
    original_write = DataFrameWriter.parquet
    plans_by_path = {}

    def explain_and_write(writer, path):
        plans_by_path[path] = plan(writer._df)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    JOBS[name](spark, awkward_tables)
    [plan_text] = [
        plan_text for path, plan_text in plans_by_path.items() if path.endswith("-all")
    ]
    assert plan_text.count("Exchange") == 1
    assert "Aggregate" not in plan_text.partition("Exchange")[2]


@pytest.mark.parametrize("name", ["sample_history", "daily_extreme_cities"])
def test_rankings_apply_group_limit_before_shuffle(spark, awkward_tables, plan, name):
    assert re.search(
        r"WindowGroupLimit.*Partial", plan(JOBS[name](spark, awkward_tables))
    )


@pytest.mark.parametrize(
    "name",
    [
        "neighbour_temperature_check",
        "custom_rule_alerts",
        "history_view",
        "province_rollup",
    ],
)
def test_joins_do_not_require_broadcast_or_cartesian_product(
    spark, awkward_tables, plan, name
):
    with settings(spark, NO_BROADCAST):
        assert not re.search(
            "Broadcast|Cartesian", plan(JOBS[name](spark, awkward_tables))
        )


@pytest.mark.parametrize(
    "name", ["archive_advisories", "prevailing_condition_timeline"]
)
def test_large_watchlist_is_joined_after_aggregation(spark, awkward_tables, plan, name):
    with settings(spark, NO_BROADCAST):
        plan_text = plan(JOBS[name](spark, awkward_tables))
    before_first_shuffle = plan_text[: plan_text.index("FileScan")].rpartition(
        "Exchange"
    )[2]
    assert "partial_max" in before_first_shuffle


@pytest.mark.parametrize(
    "name",
    ["multivariate_anomaly_scores", "daily_city_summary", "alert_window_context"],
)
def test_skewed_join_partition_is_split(spark, awkward_tables, tmp_path, plan, name):
    tables = Tables(spark, awkward_tables)
    tables.readings().repartition(8).write.parquet(f"{tmp_path}/readings.parquet")
    tables.cities().write.parquet(f"{tmp_path}/cities.parquet")
    skew_join_conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with settings(spark, NO_BROADCAST | skew_join_conf):
        result_df = JOBS[name](spark, str(tmp_path))
        result_df.collect()
        assert "skew=true" in plan(result_df)
