"""Operators that slice a series must match a sequential computation over the full series."""

import statistics
from collections import Counter
from datetime import timedelta
from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from barograph.functions.times import HOUR, MINUTE, to_micros
from barograph.operators.asof import as_of_join, trailing_join
from barograph.operators.components import connected_components
from barograph.operators.folds import MIN, MOMENTS, SUM
from barograph.operators.running import with_running_aggregates
from barograph.operators.runs import find_runs
from barograph.operators.sessions import find_sessions
from barograph.operators.slices import SLICE_COLUMN, SLICE_ROWS_SETTING, slice_series
from barograph.operators.smoothing import smooth_exponentially
from tests.builders import at, settings, table
from tests.comparison import assert_same_rows, collect_rows

POINTS_SCHEMA = "key string, timestamp timestamp, reading_id bigint, value double"


@pytest.fixture(params=[1, 30, 10**6], ids=["many cuts", "few cuts", "no cuts"])
def points(request, spark):
    """Yield sorted rows for long, short and single-point series with many tied timestamps."""
    rng = Random(request.param)
    ids = rng.sample(range(1000), 321)
    keys = ["long"] * 300 + ["short"] * 20 + [""]
    rows = [
        (
            key,
            at(rng.choice([0, rng.randrange(600)])),
            reading_id,
            rng.choice([1.0, 1.0, 2.5]),
        )
        for key, reading_id in zip(keys, ids, strict=True)
    ]
    with settings(spark, {SLICE_ROWS_SETTING: str(request.param)}):
        yield sorted(rows)


def create_shuffled_df(spark, rows):
    return table(spark, POINTS_SCHEMA, Random(0).sample(rows, len(rows)))


def filter_rows_by_key(rows, key):
    return [row for row in rows if row[0] == key]


def test_slicing_splits_hot_key_with_tied_timestamps_but_not_short_series(spark):
    rows = [("busy", at(0), i, 1.0) for i in range(6000)]
    rows += [(f"quiet {i}", at(0), i, 1.0) for i in range(12000)]
    with settings(spark, {SLICE_ROWS_SETTING: "500"}):
        sliced_df = slice_series(
            table(spark, POINTS_SCHEMA, rows), ["key"], ["timestamp", "reading_id"]
        ).rows
    sliced_rows = sorted(
        collect_rows(sliced_df.select("key", "reading_id", SLICE_COLUMN))
    )
    hot_key_slice_ids = [slice_id for key, _, slice_id in sliced_rows if key == "busy"]
    assert hot_key_slice_ids == sorted(hot_key_slice_ids)
    assert max(Counter(hot_key_slice_ids).values()) < 3 * 500
    assert {slice_id for key, _, slice_id in sliced_rows if key != "busy"} == {None}


def test_slice_size_grows_to_respect_split_point_limit(spark, tiny_slices, monkeypatch):
    monkeypatch.setattr("barograph.operators.slices.MAX_CUTS", 10)
    df = spark.range(20_000).withColumn("key", lit("busy"))
    slice_sizes = dict(
        collect_rows(
            slice_series(df, ["key"], ["id"]).rows.groupBy(SLICE_COLUMN).count()
        )
    )
    assert len(slice_sizes) <= 11
    assert sum(slice_sizes.values()) == 20_000
    assert max(slice_sizes.values()) < 20_000 / 3


def test_running_aggregates(spark, points):
    value = col("value")
    result = with_running_aggregates(
        create_shuffled_df(spark, points),
        ["key"],
        ["timestamp", "reading_id"],
        before={"sum_before": (SUM, value)},
        after={"min_after": (MIN, value)},
    )
    expected = []
    for row in points:
        preceding = [
            other[3] for other in filter_rows_by_key(points, row[0]) if other < row
        ]
        following = [
            other[3] for other in filter_rows_by_key(points, row[0]) if other > row
        ]
        expected.append(
            (*row, sum(preceding) if preceding else None, min(following, default=None))
        )
    assert_same_rows(result, expected)


def test_as_of_join(spark, points):
    probe_rows = [
        (key, at(minute))
        for key in ("long", "", "unknown")
        for minute in range(-2, 620, 2)
    ]
    probes_df = table(spark, "key string, moment timestamp", probe_rows * 2)
    result = as_of_join(
        probes_df,
        create_shuffled_df(spark, points),
        ["key"],
        col("moment"),
        ["reading_id"],
    )
    expected = []
    for key, as_of_time in probe_rows * 2:
        candidates = [
            row for row in filter_rows_by_key(points, key) if row[1] <= as_of_time
        ]
        expected.append((key, as_of_time, candidates[-1][2] if candidates else None))
    assert_same_rows(result.select("key", "moment", "match.reading_id"), expected)


def test_trailing_variance_is_numerically_stable_for_large_values(spark, points):
    points = [(*row[:3], row[3] + 1e6) for row in points]
    points_df = create_shuffled_df(spark, points)
    lookback_micros = lit(to_micros(HOUR))
    result = trailing_join(
        points_df,
        points_df,
        ["key"],
        col("timestamp"),
        lookback_micros,
        {"past": (MOMENTS, col("value"))},
    )
    expected = []
    for key, time, reading_id, _ in points:
        window_values = [
            row[3]
            for row in filter_rows_by_key(points, key)
            if time - HOUR <= row[1] < time
        ]
        moments = (
            (len(window_values), statistics.pvariance(window_values))
            if window_values
            else (None, None)
        )
        expected.append((reading_id, *moments))
    variance = col("past.squares") / col("past.count")
    assert_same_rows(result.select("reading_id", "past.count", variance), expected)


@pytest.mark.parametrize("least_rows", [1, 4])
def test_find_runs(spark, points, least_rows):
    meets_min_length = col("row_count") >= least_rows
    result = find_runs(
        create_shuffled_df(spark, points), ["key"], ["value"], keep=meets_min_length
    )
    runs = [list(run) for _, run in groupby(points, lambda row: (row[0], row[3]))]
    expected = []
    for run, next_run in zip(runs, [*runs[1:], None], strict=True):
        key, started_at, first_id, value = run[0]
        next_started_at = next_run[0][1] if next_run and next_run[0][0] == key else None
        if len(run) >= least_rows:
            expected.append(
                (
                    key,
                    value,
                    first_id,
                    started_at,
                    run[-1][1],
                    len(run),
                    next_started_at,
                )
            )
    assert_same_rows(result, expected)


@pytest.mark.parametrize("half_life", [HOUR, timedelta(seconds=20)])
def test_exponential_smoothing(spark, points, half_life):
    expected = []
    for (key, time), tied_rows in groupby(points, lambda row: row[:2]):
        value = level = statistics.mean(row[3] for row in tied_rows)
        if expected and expected[-1][0] == key:
            decay = 0.5 ** ((time - expected[-1][1]) / half_life)
            level = decay * expected[-1][3] + (1 - decay) * value
        expected.append((key, time, value, level))
    assert_same_rows(
        smooth_exponentially(
            create_shuffled_df(spark, points), ["key"], "value", half_life
        ),
        expected,
    )


def test_session_gap_is_inclusive_and_nested_intervals_are_merged(spark):
    intervals = [
        (at(0), at(100)),
        (at(30), at(31)),
        (at(110), at(110)),
        (at(120, 1), at(121)),
    ]
    schema = "key int, started_at timestamp, ended_at timestamp, n int"
    intervals_df = table(spark, schema, [(1, *interval, 1) for interval in intervals])
    assert_same_rows(
        find_sessions(intervals_df, ["key"], 10 * MINUTE, {"n": F.sum}),
        [(1, at(0), at(110), 3), (1, at(120, 1), at(121), 1)],
    )


def test_connected_components_of_chain_star_self_loop_and_isolated_node(spark):
    expected = [set(range(300)), set(range(300, 400)), {400}, {401}]
    edges = (
        [(n, n + 1) for n in range(299)]
        + [(n, 300) for n in range(301, 400)]
        + [(400, 400)]
    )
    nodes_df = table(spark, "node bigint", [(node,) for node in range(402)])
    edges_df = table(spark, "source bigint, target bigint", edges * 2)
    nodes_by_component = {}
    for node, component in collect_rows(connected_components(nodes_df, edges_df)):
        nodes_by_component.setdefault(component, set()).add(node)
    assert sorted(nodes_by_component.values(), key=min) == expected
