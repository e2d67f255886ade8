"""Stops of other routes within walking distance."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS = 6_371_000.0
WALK_METRES = 500.0


def surface_metres(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Shortest way between two points on a sphere, in metres; coordinates are in degrees."""
    lat_a, lon_a, lat_b, lon_b = map(F.radians, (lat_a, lon_a, lat_b, lon_b))
    half = F.sin((lat_b - lat_a) / 2) ** 2 + F.cos(lat_a) * F.cos(lat_b) * F.sin((lon_b - lon_a) / 2) ** 2
    return 2 * EARTH_RADIUS * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def nearby_routes(stops: DataFrame, routes: DataFrame, metres: float = WALK_METRES) -> DataFrame:
    """For every stop and other route with a stop within ``metres``: ``stop_id, route_no, nearest_id, metres``.

    Places are points in space on a grid of cubes as wide as the distance, so a
    stop can only be near those in its own and the 26 cubes around, anywhere on
    the globe.  Of a route's stops at one point only the one with the smallest
    id is compared, and stops at one point are compared once.
    """
    known = routes.where(F.col("route_no").isNotNull()).select("route_no").distinct()
    spots = (stops.join(known, "route_no", "left_semi").select("id", "route_no", F.col("latitude").cast("double").alias("lat"),
                                                               F.col("longitude").cast("double").alias("lon")))
    lat, lon = F.radians("lat"), F.radians("lon")
    cube = [F.floor(part * EARTH_RADIUS / metres) for part in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]
    points = spots.select("lat", "lon", *[c.alias(n) for n, c in zip("xyz", cube)]).distinct()
    around = F.array(*[F.struct((F.col("x") + i).alias("x"), (F.col("y") + j).alias("y"), (F.col("z") + k).alias("z"))
                       for i in (-1, 0, 1) for j in (-1, 0, 1) for k in (-1, 0, 1)])
    here = points.select("lat", "lon", F.explode(around).alias("c")).select(F.col("lat").alias("lat_a"), F.col("lon").alias("lon_a"), "c.*")
    distance = surface_metres(F.col("lat_a"), F.col("lon_a"), F.col("lat"), F.col("lon"))
    near = here.join(points, ["x", "y", "z"]).withColumn("metres", distance).where(F.col("metres") <= metres).drop("x", "y", "z")
    # The nearest stop of each route from each point; then every stop at the point.
    there = spots.groupBy("lat", "lon", "route_no").agg(F.min("id").alias("nearest_id"))
    best = (near.join(there, ["lat", "lon"]).groupBy("lat_a", "lon_a", "route_no")
            .agg(F.min(F.struct("metres", "nearest_id")).alias("best")))
    own = spots.select(F.col("id").alias("stop_id"), F.col("route_no").alias("_own"), F.col("lat").alias("lat_a"), F.col("lon").alias("lon_a"))
    return (own.join(best, ["lat_a", "lon_a"]).where(F.col("route_no") != F.col("_own"))
            .select("stop_id", "route_no", "best.nearest_id", "best.metres"))
