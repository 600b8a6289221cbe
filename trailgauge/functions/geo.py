"""Geospatial distance expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trailgauge.functions.columns import ColumnOrName

EARTH_RADIUS_KM = 6371.0


def distance_km(
    lat_a: ColumnOrName, lon_a: ColumnOrName, lat_b: ColumnOrName, lon_b: ColumnOrName
) -> Column:
    """Return the haversine distance between two points given in degrees: exactly 0 if equal, null if either is null."""
    lat_a, lon_a, lat_b, lon_b = (
        F.radians(degrees) for degrees in (lat_a, lon_a, lat_b, lon_b)
    )
    lat_term = F.pow(F.sin((lat_b - lat_a) / 2), 2)
    lon_term = F.cos(lat_a) * F.cos(lat_b) * F.pow(F.sin((lon_b - lon_a) / 2), 2)
    haversine = lat_term + lon_term
    return (
        2
        * EARTH_RADIUS_KM
        * F.asin(F.sqrt(F.when(haversine > 1, 1.0).otherwise(haversine)))
    )
