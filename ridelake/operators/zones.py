"""Service zones of each city, from where its rides start."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions.geo import grid_cell, haversine_km
from ridelake.operators.cities import with_city_key

ZONES_PER_CITY = 8
# Starts farther from the city's middle than this are faulty: zero or swapped coordinates, say.
CITY_RADIUS_KM = 50
# The middle is a median whose rank is off by at most one in this many starts.
MEDIAN_ACCURACY = 100_000


def city_middles(starts: DataFrame) -> DataFrame:
    """Each city's median latitude and longitude of ride starts."""
    return (starts.where(F.col("city_key").isNotNull()).groupBy("city_key")
            .agg(F.percentile_approx("lat_start", 0.5, MEDIAN_ACCURACY).alias("mid_lat"),
                 F.percentile_approx("lng_start", 0.5, MEDIAN_ACCURACY).alias("mid_lng")))


def _starts(rides: DataFrame) -> DataFrame:
    """Rides with ``city_key``, the grid cell of their start, and whether it is ``usable`` (in the city)."""
    rows = with_city_key(rides.select("ride_id", "city_name", "lat_start", "lng_start"))
    complete = F.col("lat_start").isNotNull() & F.col("lng_start").isNotNull()
    away = haversine_km(F.col("lat_start"), F.col("lng_start"), F.col("mid_lat"), F.col("mid_lng"))
    return rows.join(city_middles(rows), "city_key", "left").select(
        "ride_id", "city_key", "lat_start", "lng_start",
        grid_cell(F.col("lat_start")).alias("cell_lat"), grid_cell(F.col("lng_start")).alias("cell_lng"),
        F.coalesce(complete & (away <= CITY_RADIUS_KM), F.lit(False)).alias("usable"))


def nearest_zones(points: np.ndarray, weights: np.ndarray, zones: int) -> np.ndarray:
    """Zone (from 1) of each point, by weighted k-means; at most ``zones``, all of them with points.

    The first centre is the heaviest point, each next one the point that adds most to the squared
    distances. Centres then move to the means of their points until that lowers the distances no more.
    """
    centers = points[[np.argmax(weights)]]
    near = ((points - centers[0]) ** 2).sum(axis=1)
    while len(centers) < zones and near.max() > 0:
        centers = np.vstack([centers, points[np.argmax(near * weights)]])
        near = np.minimum(near, ((points - centers[-1]) ** 2).sum(axis=1))
    best, cost = None, np.inf
    while True:
        distance = ((points[:, None, :] - centers[None]) ** 2).sum(axis=2)
        zone = distance.argmin(axis=1)
        total = (distance.min(axis=1) * weights).sum()
        if total >= cost:
            return np.unique(best, return_inverse=True)[1] + 1
        best, cost = zone, total
        mass = np.bincount(zone, weights, len(centers))
        moved = np.stack([np.bincount(zone, weights * points[:, i], len(centers)) for i in (0, 1)], axis=1)
        centers = np.where(mass[:, None] > 0, moved / np.maximum(mass, 1)[:, None], centers)


def _zoned_cells(starts: DataFrame, zones: int) -> DataFrame:
    """Each city's grid cells with rides and their zone.

    A city has as many cells as its area allows, however many rides start there, so that one task can hold them.
    """
    cells = (starts.where("usable").groupBy("city_key", "cell_lat", "cell_lng")
             .agg(F.count("*").alias("rides"), F.avg("lat_start").alias("lat"), F.avg("lng_start").alias("lng")))

    def assign(city: pd.DataFrame) -> pd.DataFrame:
        city = city.sort_values(["cell_lat", "cell_lng"], ignore_index=True)
        # Degrees of longitude shrink towards the poles.
        flat = np.column_stack([city.lat, city.lng * np.cos(np.radians(np.average(city.lat, weights=city.rides)))])
        return city.assign(zone=nearest_zones(flat, city.rides.to_numpy(float), zones))

    return cells.groupBy("city_key").applyInPandas(
        assign, "city_key string, cell_lat bigint, cell_lng bigint, rides bigint, lat double, lng double, zone bigint")


def ride_zone_clusters(rides: DataFrame, zones_per_city: int = ZONES_PER_CITY) -> DataFrame:
    """One row per service zone: its centre, the rides starting in it and its number of ~1 km cells."""
    mean = lambda c: F.sum(F.col(c) * F.col("rides")) / F.sum("rides")
    return (_zoned_cells(_starts(rides), zones_per_city).groupBy("city_key", "zone")
            .agg(mean("lat").alias("center_lat"), mean("lng").alias("center_lng"),
                 F.sum("rides").alias("rides"), F.count("*").alias("cells")))


def ride_zone_assignments(rides: DataFrame, zones_per_city: int = ZONES_PER_CITY) -> DataFrame:
    """Each ride's city and service zone, numbered as in :func:`ride_zone_clusters`.

    The zone is NULL for rides without a city or a start in it.
    """
    starts = _starts(rides)
    zones = _zoned_cells(starts, zones_per_city).select("city_key", "cell_lat", "cell_lng", "zone")
    inside = (starts.where("usable").join(zones, ["city_key", "cell_lat", "cell_lng"], "left")
              .select("ride_id", "city_key", "zone"))
    return inside.unionByName(starts.where("not usable").select(
        "ride_id", "city_key", F.lit(None).cast("bigint").alias("zone")))
