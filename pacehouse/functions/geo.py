"""Geospatial expressions on an activity's start coordinates (``lat``, ``lng``)."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    floor,
    greatest,
    least,
    lit,
    radians,
    sin,
    sqrt,
)

EARTH_RADIUS_KM = 6371


def has_valid_coordinates() -> Column:
    """Check that coordinates are in range and not (0, 0), which devices send without a GPS fix."""
    lat, lng = col("lat"), col("lng")
    return lat.between(-90, 90) & lng.between(-180, 180) & ((lat != 0) | (lng != 0))


def grid_cell(cells_per_degree: int) -> list[Column]:
    """Return the start point's grid indices, ``cell_y`` and ``cell_x``."""
    return [
        floor(col("lat") * cells_per_degree).cast("int").alias("cell_y"),
        floor(col("lng") * cells_per_degree).cast("int").alias("cell_x"),
    ]


def distance_km_from(lat: Column, lng: Column) -> Column:
    """Return the haversine distance in km from the given coordinates to the start point."""
    lat_term = sin(radians(col("lat") - lat) / 2) ** 2
    lng_term = sin(radians(col("lng") - lng) / 2) ** 2
    haversine = lat_term + cos(radians("lat")) * cos(radians(lat)) * lng_term
    clamped = greatest(lit(0.0), least(lit(1.0), haversine))
    return 2 * EARTH_RADIUS_KM * asin(sqrt(clamped))
