"""Positions and distances on a spherical Earth.

Positions are Earth-centred Cartesian coordinates in metres. Spatial grids over these coordinates have no
discontinuity at the antimeridian and no singularity at the poles.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattshed.functions.columns import ColumnOrName, as_column

EARTH_RADIUS_M = 6_371_000.0
AXES = ("x", "y", "z")


def has_valid_coordinates(
    latitude: ColumnOrName = "latitude", longitude: ColumnOrName = "longitude"
) -> Column:
    return as_column(latitude).between(-90, 90) & as_column(longitude).between(
        -180, 180
    )


def position(
    latitude: ColumnOrName = "latitude", longitude: ColumnOrName = "longitude"
) -> Column:
    """Convert latitude and longitude in degrees to a Cartesian (x, y, z) struct."""
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(longitude)
    return F.struct(
        (EARTH_RADIUS_M * F.cos(lat_rad) * F.cos(lon_rad)).alias("x"),
        (EARTH_RADIUS_M * F.cos(lat_rad) * F.sin(lon_rad)).alias("y"),
        (EARTH_RADIUS_M * F.sin(lat_rad)).alias("z"),
    )


def vector_length(components: list[Column]) -> Column:
    x, y, z = components
    return F.sqrt(x * x + y * y + z * z)


def chord_distance(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the Euclidean distance between two positions, in metres."""
    return vector_length(
        [as_column(start)[axis] - as_column(end)[axis] for axis in AXES]
    )


def great_circle_distance(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the great-circle distance between two positions, in metres."""
    return (
        2
        * EARTH_RADIUS_M
        * F.asin(F.least(chord_distance(start, end) / (2 * EARTH_RADIUS_M), F.lit(1.0)))
    )


def arc_to_chord_length(arc_length_m: float) -> float:
    """Convert a great-circle distance to the corresponding chord length, in metres."""
    return (
        2
        * EARTH_RADIUS_M
        * math.sin(min(arc_length_m / (2 * EARTH_RADIUS_M), math.pi / 2))
    )
