"""Great-circle distance and grid cells over GPS degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
# Cell index = floor(degrees x 100): cells of 0.01 degree, about one kilometre.
CELLS_PER_DEGREE = 100.0


def haversine_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Haversine distance in km on a sphere of radius 6371 km."""
    dlat = F.radians(lat2 - lat1)
    dlng = F.radians(lng2 - lng1)
    a = (F.pow(F.sin(dlat / 2), 2)
         + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(dlng / 2), 2))
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(a))


def grid_cell(degrees: Column) -> Column:
    """Index of the ~1 km grid cell holding a coordinate, as bigint."""
    return F.floor(degrees * F.lit(CELLS_PER_DEGREE)).cast("bigint")
