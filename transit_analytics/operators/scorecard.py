"""Weekly scorecard per route from daily summaries that can be merged.

A summary holds counts and two sketches: one of the riders, one of the delays.
Sketches of several days merge into that of the span, so a week never needs the
tickets and vehicle reports again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.clock import local_wall_clock

SPAN_DAYS = 7
# 2 ** 14 registers: a standard error of 0.8 percent.
RIDER_REGISTERS = 14
# A rank error of about 0.2 percent.
DELAY_ITEMS = 1600


def daily_summaries(tickets: DataFrame, changes: DataFrame, buses: DataFrame) -> DataFrame:
    """``route_no, day, tickets, riders, reports, delays`` for each route and day with a ticket or a reported delay.

    Rows of vehicles that are not in ``buses`` are left out.
    """
    routes = buses.select("registration", "route_no")
    sold = (tickets.select("ticket_id", "registration", F.col("service_date").alias("day"), "user_id").distinct()
            .join(routes, "registration").groupBy("route_no", "day")
            .agg(F.count("*").alias("tickets"), F.hll_sketch_agg("user_id", RIDER_REGISTERS).alias("riders")))
    reported = (changes.where(F.col("delay_mins").isNotNull()).select("seq", "registration", "changed_at", "delay_mins").distinct()
                .join(routes, "registration").groupBy("route_no", F.to_date(local_wall_clock("changed_at")).alias("day"))
                .agg(F.count("*").alias("reports"), F.kll_sketch_agg_bigint("delay_mins", DELAY_ITEMS).alias("delays")))
    return sold.join(reported, ["route_no", "day"], "full").fillna(0, ["tickets", "reports"])


def route_scorecard(summaries: DataFrame, days: int = SPAN_DAYS) -> DataFrame:
    """For every summary, the figures of its route over that day and the ``days - 1`` before it."""
    spans = summaries.withColumn("day", F.explode(F.transform(F.sequence(F.lit(0), F.lit(days - 1)), lambda i: F.date_add("day", i))))
    merged = (spans.join(summaries.select("route_no", "day"), ["route_no", "day"], "left_semi").groupBy("route_no", "day")
              .agg(F.sum("tickets").alias("tickets"), F.hll_union_agg("riders").alias("riders"), F.sum("reports").alias("reports"),
                   F.kll_merge_agg_bigint("delays").alias("delays")))
    delay = lambda share: F.when(F.col("reports") > 0, F.kll_sketch_get_quantile_bigint("delays", F.lit(share))).cast("int")
    return merged.select("route_no", "day", "tickets", F.coalesce(F.hll_sketch_estimate("riders"), F.lit(0)).alias("riders"), "reports",
                         delay(0.5).alias("delay_p50"), delay(0.9).alias("delay_p90"))
