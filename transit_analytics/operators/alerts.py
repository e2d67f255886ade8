"""Messages to riders: the next arrival at their stop, and notices in their language."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import labels, tracking
from .catalog import stop_counts

NOTICE_MINUTES = 5
LANGUAGES = ("en", "te", "hi")


def arrival_alerts(riders: DataFrame, buses: DataFrame, stops: DataFrame, dictionary: DataFrame, now: int,
                   notice: int = NOTICE_MINUTES) -> DataFrame:
    """The next bus of every rider who wants alerts, ``notice`` minutes before it reaches their stop.

    The next bus is found once per stop that any rider waits at, and then
    joined to the riders.
    """
    waiting = riders.where(F.col("notifications")).select("user_id", "lang", "route_no", "stop_index")
    places = (waiting.select("route_no", "stop_index").distinct().join(stops.select("route_no", "stop_index"), ["route_no", "stop_index"], "left_semi")
              .join(stop_counts(stops).select("route_no", "n"), "route_no"))
    arrivals = (tracking.calling_between(buses, stops, F.lit(now + notice)).select("route_no", "registration", "status", "d", "a").join(places, "route_no")
                .withColumn("minute", tracking.scheduled_minute(F.col("stop_index"), F.col("n")))
                .where(F.col("minute") >= now + notice))
    nearest = arrivals.groupBy("route_no", "stop_index").agg(F.min(F.struct("minute", "registration", "status")).alias("bus"))
    found = waiting.join(nearest, ["route_no", "stop_index"]).select(
        "user_id", "lang", "bus.registration", "bus.minute", (F.col("bus.minute") - notice).alias("alert_minute"),
        F.concat(F.lit("status."), "bus.status").alias("key"))
    return labels.localize(found, dictionary, "key", F.col("lang"), label_col="status_label").drop("lang", "key")


def localized_announcements(announcements: DataFrame, dictionary: DataFrame, languages=LANGUAGES) -> DataFrame:
    """Every active notice once per language, with its type labelled in that language; messages stay as written."""
    notices = announcements.where(F.col("active")).select(
        "id", "type", "message", F.concat(F.lit("notice."), "type").alias("key"), F.explode(F.array(*map(F.lit, languages))).alias("lang"))
    return labels.localize(notices, dictionary, "key", F.col("lang")).select("id", "lang", "type", "label", "message")
