"""Geospatial expressions over ``latitude`` and ``longitude`` columns in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_METRES = 6_371_000


def has_valid_coordinates() -> Column:
    """Return true if both coordinates are non-null and in range."""
    return F.expr("latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180")


def grid_cell_columns(cells_per_degree: int) -> list[Column]:
    """Return the ``lat_cell`` and ``lon_cell`` indices on a regular grid."""
    return [
        F.expr(f"floor(latitude * {cells_per_degree}) AS lat_cell"),
        F.expr(f"floor(longitude * {cells_per_degree}) AS lon_cell"),
    ]


def distance_metres_sql(other_lat: str, other_lon: str) -> str:
    """Return SQL for the haversine distance to another point; all coordinates must be non-null."""
    haversine = (
        f"pow(sin(radians({other_lat} - latitude) / 2), 2) + cos(radians(latitude))"
        f" * cos(radians({other_lat})) * pow(sin(radians({other_lon} - longitude) / 2), 2)"
    )
    return f"({2 * EARTH_RADIUS_METRES} * asin(sqrt(least({haversine}, 1D))))"


def cartesian_metres() -> dict[str, Column]:
    """Return Earth-centred ``x``, ``y`` and ``z``, continuous at the poles and antimeridian."""
    axis_distance = f"{EARTH_RADIUS_METRES} * cos(radians(latitude))"
    return {
        "x": F.expr(f"{axis_distance} * cos(radians(longitude))"),
        "y": F.expr(f"{axis_distance} * sin(radians(longitude))"),
        "z": F.expr(f"{EARTH_RADIUS_METRES} * sin(radians(latitude))"),
    }
