"""Tests for history queries on untyped and typed stores, using synthetic malformed values."""

import math
from datetime import datetime

import pytest

from barograph import schemas
from barograph.maintenance.migration import history_table, migrate_documents
from barograph.operators.history import clean_documents, load_history, select_history
from barograph.operators.joins import filter_by_cities
from barograph.operators.series import sort_by_time, select_metric
from barograph.sources.stores import ParquetStore
from barograph.sources.tables import Tables
from barograph.sources.versioned import VersionedTable
from tests.builders import CALM_READING, reading, readings, table
from tests.comparison import assert_same_rows, collect_rows

NOW = datetime(2024, 1, 31)


def document(object_id, timestamp="2024-01-30T23:30:00", **overrides):
    fields = {name: str(value) for name, value in CALM_READING.items()}
    return {"object_id": object_id, "timestamp": timestamp, **fields, **overrides}


def test_time_range_is_start_inclusive_open_ended_and_timezone_aware(spark, tmp_path):
    store = ParquetStore(str(tmp_path), schemas.DOCUMENT)
    documents = [
        document("future", "2024-02-01T00:00:00Z"),
        document("on the cutoff", "2024-01-30T23:00:00Z"),
        document("just before", "2024-01-30T22:59:59.999999Z"),
        document("looks later", "2024-01-31T06:00:00+08:00"),
        document("looks earlier", "2024-01-30T05:20:00-18:00"),
        document("native", "junk", native_time=datetime(2024, 1, 30, 23, 10)),
        document("native wins", native_time=datetime(2024, 1, 1)),
        document("no time", "junk"),
        document("no wind", wind_kph=None),
        document("no condition", condition=None),
    ]
    store.append(table(spark, schemas.DOCUMENT, documents))
    matched_ids = [
        row[0] for row in collect_rows(load_history(spark, store, "1h", now=NOW))
    ]
    assert matched_ids == [
        "on the cutoff",
        "native",
        "looks earlier",
        "no condition",
        "future",
    ]


def test_time_range_includes_offset_timestamp_with_earlier_local_date(spark):
    documents_df = table(
        spark, schemas.DOCUMENT, [document("west", "2024-01-29 12:00:00-12:00")]
    )
    assert select_history(documents_df, "24h", now=NOW).count() == 1


def test_cleaning_parses_numeric_strings_and_drops_invalid_rows(spark):
    expected = {
        " 31.5 ": 31.5,
        "+31.5": 31.5,
        "3.15e+01": 31.5,
        ".5": 0.5,
        "-inf": -math.inf,
    }
    invalid_values = ["n/a", "NaN", "31,5", "12.0 kph", "", "12f", "1d", "0x1p3", "1 2"]
    documents = [document(text, humidity=text) for text in [*expected, *invalid_values]]
    cleaned_df = clean_documents(table(spark, schemas.DOCUMENT, documents))
    assert dict(collect_rows(cleaned_df.select("object_id", "humidity"))) == expected


def test_cleaning_casts_id_to_string_and_preserves_extra_fields(spark):
    schema = f"_id bigint, {schemas.READING}, uv int"
    cleaned_df = clean_documents(
        table(spark, schema, [{"_id": 7, **reading(), "uv": 3}])
    )
    assert collect_rows(cleaned_df.select("object_id", "uv")) == [("7", 3)]
    assert collect_rows(clean_documents(cleaned_df)) == collect_rows(cleaned_df)


def test_rejects_unknown_ranges_and_metrics(spark):
    with pytest.raises(ValueError, match="'2h'"):
        select_history(readings(spark), "2h")
    with pytest.raises(ValueError, match="'uv'"):
        select_metric(readings(spark), "uv")


def test_sorts_by_time_ascending_and_descending(spark):
    readings_df = readings(spark, reading(5), reading(9), reading(1))
    assert [row[0] for row in collect_rows(sort_by_time(readings_df))] == [3, 1, 2]
    assert [
        row[0] for row in collect_rows(sort_by_time(readings_df, newest_first=True))
    ] == [2, 1, 3]


def test_city_filter_matches_exact_names_from_list_or_dataframe(spark):
    readings_df = readings(
        spark, *(reading(location=name) for name in ("Ashby", "ASHBY", "Ashby ", None))
    )
    names = ["Ashby", "Ashby", None]
    for cities in (names, table(spark, schemas.WATCHLIST, [(name,) for name in names])):
        assert (
            collect_rows(filter_by_cities(readings_df, cities))
            == collect_rows(readings_df)[:1]
        )
    assert filter_by_cities(readings_df, []).count() == 0
    assert filter_by_cities(readings_df, None).count() == 4
    with pytest.raises(TypeError):
        filter_by_cities(readings_df, "Ashby")


def test_migration_is_lossless_and_idempotent(spark, awkward_tables, tmp_path):
    source = Tables(spark, awkward_tables).document_store()
    history = history_table(spark, f"{tmp_path}/history")
    rejects = VersionedTable(spark, f"{tmp_path}/rejects", schemas.DOCUMENT)
    for _ in range(2):
        migrate_documents(source.read(spark), history, rejects)

    unmigrated_df = source.read(spark).join(history.read(), "object_id", "left_anti")
    assert_same_rows(rejects.read(), collect_rows(unmigrated_df))
    last_day_df = load_history(spark, history, "24h", now=NOW)
    assert_same_rows(
        last_day_df, collect_rows(load_history(spark, source, "24h", now=NOW))
    )
    scanned_partitions = {file.split("/")[-2] for file in last_day_df.inputFiles()}
    assert scanned_partitions == {"event_date=2024-01-30", "event_date=2024-01-31"}
