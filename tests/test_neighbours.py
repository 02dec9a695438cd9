"""Tests for temperature differences between neighbouring cities. All cities are synthetic."""

import math
from itertools import product
from statistics import median

import pytest

from barograph import schemas
from barograph.analytics.neighbours import neighbour_differences
from tests.builders import at, reading, readings, settings, table
from tests.comparison import assert_same_rows
from tests.shuffles import shuffle_row_counts


def cities(spark, *sites):
    return table(
        spark, schemas.CITY, [(name, None, lat, lon, 0) for name, lat, lon in sites]
    )


def lattice(lat, lon, size):
    """Return a square grid of cities 0.6 degrees apart, extending north and east of (lat, lon)."""
    return [
        (f"{row}-{column}", lat + 0.6 * row, (lon + 0.6 * column + 180) % 360 - 180)
        for row, column in product(range(size), repeat=2)
    ]


def great_circle_km(point_a, point_b):
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (*point_a, *point_b))
    sin_lat = math.sin((lat_b - lat_a) / 2)
    sin_lon = math.sin((lon_b - lon_a) / 2)
    return (
        2
        * 6371
        * math.asin(
            math.sqrt(sin_lat**2 + math.cos(lat_a) * math.cos(lat_b) * sin_lon**2)
        )
    )


def test_hourly_means_are_not_shuffled_once_per_adjacent_grid_cell(spark):
    sites = lattice(40, 5, 20)
    hourly_rows = [
        reading(60 * hour, location=name) for name, *_ in sites for hour in range(48)
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = neighbour_differences(
            readings(spark, *hourly_rows), cities(spark, *sites)
        )
        shuffle_sizes = shuffle_row_counts(result_df)
    # One shuffle each for the aggregation, the city join and the neighbour join.
    # The neighbour join may replicate some rows.
    assert len([size for size in shuffle_sizes if size >= len(hourly_rows)]) == 3
    assert max(shuffle_sizes) < 2 * len(hourly_rows)


@pytest.mark.parametrize(
    ("lat", "lon", "distance_km"),
    [(-3, 177, 100), (84.5, -3, 100), (40, 5, 60), (-3, -3, 250)],
)
def test_finds_neighbours_across_region_boundaries(spark, lat, lon, distance_km):
    sites = lattice(lat, lon, 10)
    temps = {name: float(i * 37 % 41) for i, (name, *_) in enumerate(sites)}
    expected = []
    for name, *coords in sites:
        nearby = [
            temps[other_name]
            for other_name, *other_coords in sites
            if other_name != name
            and great_circle_km(coords, other_coords) <= distance_km
        ]
        if len(nearby) >= 2:
            median_temp = median(nearby)
            expected.append(
                (
                    name,
                    at(),
                    temps[name],
                    len(nearby),
                    median_temp,
                    temps[name] - median_temp,
                )
            )
    df = readings(
        spark, *(reading(location=name, temperature_c=temps[name]) for name in temps)
    )
    assert expected
    assert_same_rows(
        neighbour_differences(df, cities(spark, *sites), distance_km), expected
    )


def test_excludes_rows_without_valid_location_timestamp_coordinates_or_temperature(
    spark,
):
    cities_df = cities(
        spark,
        ("Ashby", 0.1, 0.0),
        ("Brill", -0.1, 0.0),
        ("Blank", 0.0, 0.1),
        ("Lonely", 50.0, 50.0),
        ("Nowhere", None, 0.0),
        ("Beyond", 0.0, 360.0),
        (None, 0.0, 0.0),
    )
    names = ["Ashby", "Brill", "Lonely", "Nowhere", "Beyond", "Unlisted", None]
    df = readings(
        spark,
        *(
            reading(location=name, timestamp=ts)
            for name in names
            for ts in (at(), None)
        ),
        *(reading(location="Blank", temperature_c=value) for value in (None, math.nan)),
    )
    assert_same_rows(
        neighbour_differences(df, cities_df, min_neighbours=0),
        [("Ashby", at(), 30, 1, 30, 0), ("Brill", at(), 30, 1, 30, 0)],
    )
    assert neighbour_differences(readings(spark), cities_df).isEmpty()
    assert neighbour_differences(df, cities(spark)).isEmpty()


def test_duplicate_city_rows_are_counted_separately(spark):
    ashby = ("Ashby", 0.1, 0.1)
    brill = ("Brill", -0.1, 0.2)
    cities_df = cities(
        spark, ashby, ashby, brill, ("Cray", 0.2, 0.8), ("Cray", 0.2, 0.95)
    )
    temps = {"Ashby": 10.0, "Brill": 20.0, "Cray": 40.0}
    df = readings(
        spark, *(reading(location=name, temperature_c=temps[name]) for name in temps)
    )
    assert_same_rows(
        neighbour_differences(df, cities_df),
        [
            ("Ashby", at(), 10, 6, 40, -30),
            ("Brill", at(), 20, 4, 25, -5),
            ("Cray", at(), 40, 3, 10, 30),
            ("Cray", at(), 40, 3, 10, 30),
        ],
    )
