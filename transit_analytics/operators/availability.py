"""How long vehicles were running, delayed, in depot or broken down."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.clock import local_wall_clock
from ..functions.ranking import grouped_running_max
from ..schemas import BUS_STATUSES

MINUTE, DAY = 60_000_000, 86_400_000_000


def _local_micros(ts: str) -> F.Column:
    """Microseconds of the network's wall clock since 1970."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), local_wall_clock(ts))


def fleet_availability(changes: DataFrame, buses: DataFrame) -> DataFrame:
    """Per route and local day: minutes its vehicles spent in each status.

    A vehicle keeps an event's status until its next event, and the last one
    until the newest event of the whole feed.  The next event is found by a
    running extreme over range-partitioned events, so a vehicle that sends a
    large share of the feed is spread over many tasks.
    """
    newest = changes.agg(F.max(_local_micros("changed_at"))).first()[0]
    events = (changes.where(F.col("status").isin(*BUS_STATUSES)).select("seq", "registration", "status", _local_micros("changed_at").alias("start"))
              .distinct().join(buses.select("registration", "route_no"), "registration")
              .withColumn("_back", -F.col("start")))
    held = grouped_running_max(events, ["registration"], [F.col("start").desc(), F.col("seq").desc()], "_back", "_next")
    held = held.withColumn("stop", F.coalesce(-F.col("_next"), F.lit(newest))).where("stop > start")
    days = held.withColumn("day", F.explode(F.sequence(F.expr(f"start div {DAY}"), F.expr(f"(stop - 1) div {DAY}"))))
    spent = F.least("stop", (F.col("day") + 1) * DAY) - F.greatest("start", F.col("day") * DAY)
    minutes = lambda status: (F.coalesce(F.sum(F.when(F.col("status") == status, spent)), F.lit(0)) / MINUTE).alias(status)
    return (days.groupBy("route_no", "day").agg(*map(minutes, BUS_STATUSES))
            .withColumn("day", F.date_from_unix_date(F.col("day").cast("int"))))
