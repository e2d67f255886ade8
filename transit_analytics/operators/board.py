"""The live departure board: which buses each route shows, their status and load."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.clock import hours_minutes
from .catalog import route_rows
from .trips import completed, lit_, mid_trip, relevant, with_trip_minutes

# Occupancy bands of the board, by rounded percentage.
BOARD_BANDS = ((85, "Almost Full"), (60, "Filling Up"))
EXPRESS_CLASSES = ("metro_express", "metro_luxury")


def relevant_buses(buses: DataFrame, now, window: int = 60) -> DataFrame:
    """Buses worth showing: delayed or broken down, or not arrived and leaving within ``window``."""
    return with_trip_minutes(buses).where(relevant(now, window))


def display_buses(buses: DataFrame, now, window=60, fallback: int = 2, keys=("route_no",)) -> DataFrame:
    """Buses each route shows: all its relevant ones, else its next ``fallback`` departures.

    Adds ``dep``, ``arr`` and ``fallback``.  ``window`` may be a number or a
    column, with ``keys`` then naming it as well as the route, so several
    look-ahead windows come from one pass.  Whether a route has a relevant
    bus is a per-route aggregate, and the next departures are a top-k, so
    neither sends a whole busy route to one task.
    """
    keys = list(keys)
    b = with_trip_minutes(buses)
    rel = b.where(relevant(now, window))
    with_relevant = rel.select(*keys).distinct()
    w = Window.partitionBy(*keys).orderBy("dep", "registration")
    nxt = (b.where(F.col("dep") > lit_(now)).withColumn("_k", F.row_number().over(w))
           .where(F.col("_k") <= fallback).drop("_k"))
    fb = nxt.join(with_relevant, keys, "left_anti")
    return rel.withColumn("fallback", F.lit(False)).unionByName(fb.withColumn("fallback", F.lit(True)))


def measured_load(capacity: str = "capacity", seats: str = "seats_occupied"):
    """``min(100, round(seats / capacity * 100))`` in double precision; NULL for zero capacity."""
    pct = F.floor(F.try_divide(F.col(seats).cast("double"), F.col(capacity).cast("double")) * 100 + 0.5)
    pct = F.when(F.col(capacity) != 0, pct)
    return F.when(pct > 100, F.lit(100)).otherwise(pct).cast("int")


def board_band(pct) -> F.Column:
    c = lit_(pct) if not isinstance(pct, str) else F.col(pct)
    return (F.when(c >= 85, F.lit("Almost Full")).when(c >= 60, F.lit("Filling Up"))
            .when(c == 0, F.lit("Empty")).when(c.isNotNull(), F.lit("Available")))


def measured_occupancy(buses: DataFrame, routes: DataFrame) -> DataFrame:
    """Ticketed load and its band for every bus of a known route; status is ignored."""
    r = route_rows(routes).select("route_no", "capacity")
    b = buses.join(r, "route_no").withColumn("pct", measured_load())
    return b.withColumn("band", board_band("pct"))


def filter_board(shown: DataFrame, routes: DataFrame, bus_type: str | None = None, quick: str | None = None,
                 route_text: str | None = None) -> DataFrame:
    """Keep whole routes of the board by class, then by one of: free seats, express, route text.

    ``quick='seats'`` keeps a route when one of its shown buses is running
    below 85 percent; ``quick='express'`` keeps express and luxury classes;
    otherwise a route text keeps numbers containing it, ignoring case.
    Buses of unknown routes drop out.
    """
    r = route_rows(routes).select("route_no", "bus_type", "capacity")
    b = shown.join(r, "route_no").withColumn("load", measured_load())
    if bus_type:
        b = b.where(F.col("bus_type") == bus_type)
    if quick == "seats":
        ok = (b.groupBy("route_no")
              .agg(F.bool_or(F.coalesce((F.col("status") == "running") & (F.col("load") < 85), F.lit(False)))
                   .alias("_ok")).where("_ok").select("route_no"))
        b = b.join(ok, "route_no", "left_semi")
    elif quick == "express":
        b = b.where(F.col("bus_type").isin(*EXPRESS_CLASSES))
    elif route_text is not None and route_text.strip():
        b = b.where(F.lower("route_no").contains(route_text.strip().lower()))
    return b


def board_tier(now):
    """Headline preference on the board: mid-trip, next to leave, running, any."""
    return (F.when(mid_trip(now), F.lit(1)).when(F.coalesce(F.col("dep") > lit_(now), F.lit(False)), F.lit(2))
            .when(F.coalesce(F.col("status") == "running", F.lit(False)), F.lit(3)).otherwise(F.lit(4)))


def primary_bus(shown: DataFrame, now, keys=("route_no",)) -> DataFrame:
    """Headline bus per route among its shown buses: lowest tier, earliest departure, smallest registration."""
    best = (shown.withColumn("tier", board_tier(now))
            .groupBy(*keys).agg(F.min(F.struct("tier", F.col("dep").isNull().alias("_nd"), "dep", "registration"))
                                .alias("_b")))
    return best.select(*keys, F.col("_b.registration").alias("registration"), F.col("_b.tier").alias("tier"))


def fleet_preview(shown: DataFrame, n: int = 3, keys=("route_no",)) -> DataFrame:
    """First ``n`` shown buses per route in departure order, and how many more the route shows."""
    w = Window.partitionBy(*keys).orderBy(F.col("dep").asc_nulls_last(), "registration")
    first = shown.withColumn("position", F.row_number().over(w)).where(F.col("position") <= n)
    counts = shown.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return first.join(counts, list(keys)).select(
        *keys, "position", "registration", F.greatest(F.col("_n") - n, F.lit(0)).alias("more"))


def nest_fleet(shown: DataFrame, keys=("route_no",)) -> DataFrame:
    """One row per route with its shown registrations in departure order (unknown times last)."""
    g = shown.groupBy(*keys).agg(F.sort_array(F.collect_list(
        F.struct(F.col("dep").isNull().alias("_nd"), "dep", "registration"))).alias("_l"))
    return g.select(*keys, F.transform("_l", lambda x: x["registration"]).alias("registrations"))


def board_summary(shown: DataFrame, keys=()) -> DataFrame:
    """Board header: routes with a shown bus, shown buses, and those whose stored status is running."""
    agg = [F.count_distinct("route_no").alias("routes"), F.count(F.lit(1)).alias("buses"),
           F.count_if(F.coalesce(F.col("status") == "running", F.lit(False))).alias("running")]
    return shown.groupBy(*keys).agg(*agg) if keys else shown.agg(*agg)


def departs_in(now) -> F.Column:
    """Board departs-in text; NULL when a trip time is malformed."""
    diff = F.col("dep") - lit_(now)
    text = (F.when(completed(now), F.lit("Trip completed"))
            .when(mid_trip(now), F.lit("En Route"))
            .when(F.col("status") == "delayed",
                  F.format_string("Delayed %d min", F.coalesce(F.col("delay_mins"), F.lit(0))))
            .when(diff <= 0, F.lit("En Route"))
            .when(diff < 60, F.format_string("%d min", diff))
            .otherwise(hours_minutes(diff)))
    return F.when(F.col("dep").isNotNull() & F.col("arr").isNotNull(), text)


def badge(now) -> F.Column:
    """Board status badge; needs ``departs_in`` and is NULL with it."""
    text = (F.when(completed(now), F.lit("COMPLETED"))
            .when(F.col("status").isin("running", "delayed", "breakdown"), F.upper("status"))
            .otherwise(F.col("departs_in")))
    return F.when(F.col("departs_in").isNotNull(), text)


def trip_status(buses: DataFrame, now) -> DataFrame:
    """Status badge and departs-in text of every bus at minute ``now``."""
    b = with_trip_minutes(buses).withColumn("departs_in", departs_in(now))
    return b.withColumn("badge", badge(now))

