"""Refunds for rides that a breakdown of the bus interrupted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.spans import overlapping_spans
from . import catalog


def breakdown_refunds(tickets: DataFrame, buses: DataFrame, routes: DataFrame, incidents: DataFrame) -> DataFrame:
    """Every ticket whose ride a breakdown of its bus hit: ``ticket_id, user_id, registration, breakdowns, refund``.

    A ride lasts from the sale for its route's duration.  Incidents without a
    report time, or resolved before it, do not count.
    """
    broken = incidents.where("resolved_at is null or resolved_at >= reported_at").select(
        F.col("bus_registration").alias("registration"), F.col("reported_at").alias("began"), F.col("resolved_at").alias("ended"))
    broken = broken.where(F.col("began").isNotNull())
    lasting = (buses.select("registration", "route_no").join(catalog.route_rows(routes).select("route_no", "duration_mins"), "route_no")
               .where("duration_mins >= 0").join(broken.select("registration"), "registration", "left_semi"))
    rides = (tickets.select("ticket_id", "user_id", "registration", "sold_at", "fare").distinct()
             .join(lasting, "registration")
             .withColumns({"began": F.col("sold_at"), "ended": F.timestamp_add("MINUTE", F.col("duration_mins"), F.col("sold_at"))}))
    hits = overlapping_spans(rides, broken, "registration", "ticket_id").where("n > 0")
    return rides.join(hits, "ticket_id").select(
        "ticket_id", "user_id", "registration", F.col("n").alias("breakdowns"),
        F.coalesce("fare", F.lit(0)).cast("decimal(10,2)").alias("refund"))
