"""Riding times from the busiest stop to every other, with any number of changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import strip_ws
from ..session import checkpoint_root


def timed_positions(stops: DataFrame, routes: DataFrame) -> DataFrame:
    """``route_no, stop_index, stop, minute``: when a ride from a route's first stop passes each named one.

    Stops share a route's duration evenly.  The duration is that of the route's
    earliest stored row; routes without one, or with a negative one, are left out.
    """
    age = F.struct(F.col("created_at").isNull(), "created_at", "id")
    durations = routes.groupBy("route_no").agg(F.min_by("duration_mins", age).alias("duration")).where("duration >= 0")
    sizes = stops.groupBy("route_no").agg(F.count("*").alias("n"))
    even = F.floor(F.col("duration") / (F.col("n") - 1) * (F.col("stop_index") - 1) + 0.5).cast("int")
    minute = (F.when((F.col("n") <= 1) | (F.col("stop_index") == 1), 0)
              .when(F.col("stop_index") >= F.col("n"), F.col("duration")).otherwise(even))
    return (stops.join(durations.join(sizes, "route_no"), "route_no")
            .select("route_no", "stop_index", F.lower(strip_ws("stop_name")).alias("stop"), minute.alias("minute"))
            .where("length(stop) > 0 and stop_index is not null").distinct())


def busiest_stop(positions: DataFrame) -> DataFrame:
    """The ``stop`` on the most routes; of several, the first in code-point order."""
    served = positions.select("stop", "route_no").distinct().groupBy("stop").agg(F.count("*").alias("routes"))
    return served.orderBy(F.desc("routes"), "stop").limit(1).select("stop")


def one_more_ride(positions: DataFrame, boarded: DataFrame) -> DataFrame:
    """``stop, minutes``: the earliest arrivals by one ride from the ``boarded`` stops, reached after ``minutes``.

    Boarding anywhere on a route is as good as having left its first stop at
    some minute; the least such minute among the stops before gives a stop's arrival.
    """
    before = Window.partitionBy("route_no").orderBy("stop_index").rangeBetween(Window.unboundedPreceding, -1)
    left_at = F.min(F.col("minutes") - F.col("minute")).over(before)
    return (positions.join(boarded.select("stop", "minutes"), "stop", "left")
            .select("stop", (left_at + F.col("minute")).alias("minutes")).where("minutes is not null")
            .groupBy("stop").agg(F.min("minutes").alias("minutes")))


def travel_times(stops: DataFrame, routes: DataFrame) -> DataFrame:
    """``stop, minutes``: the least riding time from the busiest stop to every stop; null where no ride leads.

    Stops of equal name, whatever its case, are one stop, and changing there
    takes no time.  Every pass adds one ride and goes on only from stops that the
    pass before reached sooner, so there are as many passes as the longest of the
    quickest journeys has rides, whatever the size of the network.
    """
    checkpoint_root(stops.sparkSession)
    positions = timed_positions(stops, routes).repartition("route_no").checkpoint()
    reached = busiest_stop(positions).select("stop", F.lit(0).alias("minutes"), F.lit(True).alias("sooner")).checkpoint()
    while not (boarded := reached.where("sooner")).isEmpty():
        arrivals = one_more_ride(positions, boarded).withColumn("known", F.lit(None).cast("int"))
        reached = (reached.select("stop", "minutes", F.col("minutes").alias("known")).unionByName(arrivals)
                   .groupBy("stop").agg(F.min("minutes").alias("minutes"), F.min("known").alias("known"))
                   .select("stop", "minutes", (F.col("known").isNull() | (F.col("minutes") < F.col("known"))).alias("sooner"))
                   .checkpoint())
    return positions.select("stop").distinct().join(reached.select("stop", "minutes"), "stop", "left")
