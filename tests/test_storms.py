"""Test storm system detection against a reference flood fill over adjacent (hour, city) cells."""

from barograph import schemas
from barograph.analytics.storms import find_storm_systems
from barograph.functions.times import HOUR
from barograph.plans.trends.jobs import storm_systems
from tests.builders import at, reading, readings, table
from tests.comparison import assert_same_rows, run_reference_sql


def flood_fill(cells, neighbors):
    unvisited = set(cells)
    while unvisited:
        component = [unvisited.pop()]
        for hour, city in component:
            adjacent = {
                (hour + step * HOUR, neighbor)
                for step in (-1, 0, 1)
                for neighbor in neighbors[city]
            }
            component += adjacent & unvisited
            unvisited -= adjacent
        cities = {city for _, city in component}
        yield *min(component), max(component)[0], len(component), len(cities), min(
            map(cells.get, component)
        )


def test_storm_systems_match_reference_flood_fill(spark, data_dir):
    neighbors = dict(
        run_reference_sql(
            data_dir, "SELECT location, list(nearby) FROM cities_in_reach GROUP BY 1"
        )
    )
    sql = """
        SELECT date_trunc('hour', timestamp), location, min(pressure_mb)
        FROM archive WHERE pressure_mb < 995 GROUP BY ALL
    """
    cells = {
        (hour, city): pressure
        for hour, city, pressure in run_reference_sql(data_dir, sql)
        if city in neighbors
    }
    assert_same_rows(storm_systems(spark, data_dir), list(flood_fill(cells, neighbors)))


def test_storm_system_connects_adjacent_cities_across_antimeridian(spark):
    # At the equator, 0.899 degrees of longitude is just under 100 km and 0.9 degrees is just over.
    longitudes = [170 + 0.899 * step for step in range(25)]
    longitudes.append(longitudes[-1] + 0.9)
    wrapped_longitudes = [lon - 360 if lon > 180 else lon for lon in longitudes]
    cities = [
        (f"{n:02}", None, 0.0, lon, 0) for n, lon in enumerate(wrapped_longitudes)
    ]
    low_pressure_rows = [
        reading(60 * n, location=city[0], pressure_mb=990 - n)
        for n, city in enumerate(cities)
    ]
    assert_same_rows(
        find_storm_systems(
            readings(spark, *low_pressure_rows), table(spark, schemas.CITY, cities)
        ),
        [
            (at(0), "00", at(24 * 60), 25, 25, 966),
            (at(25 * 60), "25", at(25 * 60), 1, 1, 965),
        ],
    )
