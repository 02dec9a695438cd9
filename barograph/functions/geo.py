"""Great-circle distances, and a spatial grid that turns proximity searches into equi-joins.

Locations are represented as 3D Cartesian points rather than latitude/longitude pairs, so the
poles and the antimeridian need no special handling.
"""

import math
from itertools import product

from pyspark.sql import Column
from pyspark.sql.functions import col, cos, floor, radians, sin, struct

EARTH_RADIUS_KM = 6371.0

_AXES = ("x", "y", "z")
_CELLS_PER_AXIS = 2**20


def has_coordinates() -> Column:
    """Check whether ``lat`` and ``lon`` are within their valid ranges."""
    return col("lat").between(-90, 90) & col("lon").between(-180, 180)


def point() -> Column:
    """Convert ``lat`` and ``lon`` to Earth-centred Cartesian coordinates in kilometres."""
    lat, lon = radians("lat"), radians("lon")
    unit_vector = (cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat))
    return struct(
        *(
            (coord * EARTH_RADIUS_KM).alias(axis)
            for coord, axis in zip(unit_vector, _AXES, strict=True)
        )
    )


def chord_km(distance_km: float) -> float:
    """Convert a great-circle distance to its chord length."""
    angle = min(distance_km / EARTH_RADIUS_KM, math.pi)
    return 2 * EARTH_RADIUS_KM * math.sin(angle / 2)


def is_within(point_a: Column, point_b: Column, distance_km: float) -> Column:
    """Check whether the great-circle distance between two points is at most ``distance_km``."""
    deltas = [point_a[axis] - point_b[axis] for axis in _AXES]
    return sum(delta * delta for delta in deltas) <= chord_km(distance_km) ** 2


def box(position: Column, cell_size_km: float) -> Column:
    """Return the ID of the grid cell that contains a point."""
    return _encode_cell_id(*(floor(position[axis] / cell_size_km) for axis in _AXES))


def neighbour_cell_offsets(radius: int) -> list[int]:
    """Return the ID offsets of all cells up to ``radius`` cells away, including the centre."""
    return [
        _encode_cell_id(*offset)
        for offset in product(range(-radius, radius + 1), repeat=len(_AXES))
    ]


def _encode_cell_id(x, y, z):
    return (x * _CELLS_PER_AXIS + y) * _CELLS_PER_AXIS + z
