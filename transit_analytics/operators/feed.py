"""Analytics over the vehicle change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.clock import NETWORK_TZ, local_wall_clock
from .maintenance import bus_event_problem

# A fleet of up to so many vehicles is sent to the events; a larger one is joined in parts.
SENT_VEHICLES = 1_000_000
VEHICLE_PARTS = 32


def with_known_vehicle(events: DataFrame, buses: DataFrame, sent_vehicles: int = SENT_VEHICLES) -> DataFrame:
    """Add ``known``: whether the event names a stored bus.

    One vehicle may send a large share of all events, so events are never
    gathered by registration alone.
    """
    fleet = buses.select("registration").distinct().withColumn("known", F.lit(True))
    if fleet.limit(sent_vehicles + 1).count() <= sent_vehicles:
        marked = events.join(F.broadcast(fleet), "registration", "left")
    else:
        parts = fleet.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(VEHICLE_PARTS - 1))))
        marked = (events.withColumn("_part", F.pmod(F.xxhash64("seq"), F.lit(VEHICLE_PARTS)).cast("int"))
                  .join(parts, ["registration", "_part"], "left").drop("_part"))
    return marked.withColumn("known", F.coalesce("known", F.lit(False)))


def with_reason(events: DataFrame, buses: DataFrame) -> DataFrame:
    """Add ``reason``: why an event cannot be applied to the fleet, or NULL."""
    reason = F.coalesce(bus_event_problem(), F.when(~F.col("known"), F.lit("unknown_registration")))
    return with_known_vehicle(events, buses).withColumn("reason", reason).drop("known")


def fleet_status_by_hour(changes: DataFrame, buses: DataFrame, tz: str = NETWORK_TZ) -> DataFrame:
    """Per route, local date and hour, and reported status: valid events and distinct vehicles reporting it.

    Events are taken once per ``seq``; invalid events, events without a
    status and events of unknown vehicles are left out.  Vehicles are counted
    per (route, hour, status) after a first aggregation per vehicle, so one
    chatty vehicle is combined map-side before the shuffle.
    """
    fleet = buses.select("registration", "route_no").distinct()
    e = (changes.distinct().where(bus_event_problem().isNull() & F.col("status").isNotNull())
         .join(fleet, "registration"))
    local = local_wall_clock("changed_at", tz)
    per_vehicle = (e.groupBy("route_no", F.to_date(local).alias("local_date"), F.hour(local).alias("hour"), "status",
                             "registration").agg(F.count(F.lit(1)).alias("_n")))
    return per_vehicle.groupBy("route_no", "local_date", "hour", "status").agg(
        F.sum("_n").alias("events"), F.count(F.lit(1)).alias("vehicles"))
