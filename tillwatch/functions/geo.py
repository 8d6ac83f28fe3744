"""Geospatial helpers for coordinates, distances and grid cells."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import asin, cos, floor, least, lit, radians, sin, sqrt, when

from tillwatch.functions.basic import ColumnOrName, as_column

EARTH_RADIUS_KM = 6371.0


class CoordinateColumns(NamedTuple):
    """A pair of latitude and longitude columns, in degrees."""

    latitude: ColumnOrName
    longitude: ColumnOrName


TRANSACTION_COORDS = CoordinateColumns("latitude", "longitude")
HOME_COORDS = CoordinateColumns("home_lat", "home_lon")


def has_valid_coordinates(coords: CoordinateColumns) -> Column:
    """Check that the coordinates are non-null, in range and not the placeholder (0, 0)."""
    latitude, longitude = map(as_column, coords)
    return (
        latitude.between(-90, 90)
        & longitude.between(-180, 180)
        & ((latitude != 0) | (longitude != 0))
    )


def distance_km(start: CoordinateColumns, end: CoordinateColumns) -> Column:
    """Return the great-circle (haversine) distance in km, or null if either point is invalid."""
    lat_a, lon_a, lat_b, lon_b = (radians(degrees) for degrees in (*start, *end))
    haversine = (
        sin((lat_b - lat_a) / 2) ** 2
        + cos(lat_a) * cos(lat_b) * sin((lon_b - lon_a) / 2) ** 2
    )
    angle = 2 * asin(sqrt(least(haversine, lit(1.0))))
    return when(
        has_valid_coordinates(start) & has_valid_coordinates(end),
        EARTH_RADIUS_KM * angle,
    )


def grid_cell(coords: CoordinateColumns, cells_per_degree: int) -> list[Column]:
    """Return the ``cell_row`` and ``cell_col`` of valid coordinates on a regular lat/lon grid."""
    return [
        floor(as_column(degrees) * cells_per_degree).cast("int").alias(name)
        for degrees, name in zip(coords, ("cell_row", "cell_col"))
    ]
