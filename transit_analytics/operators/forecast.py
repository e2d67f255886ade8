"""Forecast of the next day's ticket sales per route and hour.

A few simple estimates are blended.  Which blend is used is learned from the
past alone: the last known day is forecast from the days before it, and the
blend that does best there forecasts the day to come.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.clock import local_wall_clock
from ..session import checkpoint_root

RECENT_DAYS = 28
SAME_WEEKDAYS = 8
# Shares of: the mean of recent days, the mean of the same weekday, the last day, the route's usual day spread over the network's hours.
BLENDS = [(1, 0, 0, 0), (0, 0, 1, 0), (0.8, 0, 0.2, 0), (0.5, 0.5, 0, 0), (0.2, 0.8, 0, 0),
          (0.9, 0, 0, 0.1), (0.75, 0, 0, 0.25), (0.5, 0, 0, 0.5), (0.4, 0.4, 0, 0.2)]
ESTIMATES = ("recent", "weekday", "last", "usual")


def hourly_sales(tickets: DataFrame, buses: DataFrame) -> DataFrame:
    """Tickets sold per route, service date and local hour; those of unknown vehicles are left out."""
    sold = tickets.select("ticket_id", "registration", "service_date", "sold_at").distinct()
    per_bus = sold.groupBy("registration", "service_date", F.hour(local_wall_clock("sold_at")).alias("hour")).agg(F.count("*").alias("n"))
    return (per_bus.join(buses.select("registration", "route_no"), "registration")
            .groupBy("route_no", "service_date", "hour").agg(F.sum("n").alias("n")))


def estimates(sales: DataFrame, dates: list[dt.date], day: dt.date) -> DataFrame:
    """``route_no, hour`` and the estimates for ``day``, for every route and hour with a sale before it.

    ``dates`` are the days of service.  A day without a sale at an hour counts as 0.
    """
    past = [d for d in dates if d < day]
    recent = [d for d in past if d >= day - dt.timedelta(RECENT_DAYS)] or past[-1:]
    same = [d for d in past if d.weekday() == day.weekday()][-SAME_WEEKDAYS:] or recent

    def mean(days: list[dt.date]) -> Column:
        return F.coalesce(F.sum(F.when(F.col("service_date").isin(days), F.col("n"))), F.lit(0)) / len(days)

    found = (sales.where(F.col("service_date") < F.lit(day)).groupBy("route_no", "hour")
             .agg(mean(recent).alias("recent"), mean(same).alias("weekday"), mean(past[-1:]).alias("last")))
    hours = found.groupBy("hour").agg(F.sum("recent").alias("at_hour"))  # at most 24 rows
    total = F.broadcast(hours.agg(F.sum("at_hour").alias("in_all")))
    hours = F.broadcast(hours.join(total).select("hour", F.when(F.col("in_all") > 0, F.col("at_hour") / F.col("in_all")).alias("share")))
    routes = found.groupBy("route_no").agg(F.sum("recent").alias("a_day"))
    return (found.join(routes, "route_no").join(hours, "hour")
            .select("route_no", "hour", "recent", "weekday", "last", F.coalesce(F.col("a_day") * F.col("share"), F.lit(0.0)).alias("usual")))


def _blend(shares: tuple[float, ...]) -> Column:
    return sum((F.col(name) * share for name, share in zip(ESTIMATES, shares)), F.lit(0.0))


def forecast_ridership(tickets: DataFrame, buses: DataFrame) -> DataFrame:
    """``route_no, hour, forecast, actual`` for the latest service date, which the forecast does not see.

    There is a row for every route and hour with a sale on an earlier date;
    ``actual`` is what was sold.  With fewer than two dates before the latest,
    the mean of recent days is used.
    """
    checkpoint_root(tickets.sparkSession)
    sales = hourly_sales(tickets, buses).checkpoint()
    dates = sorted(r["service_date"] for r in sales.select("service_date").distinct().collect())
    if len(dates) < 2:
        return sales.where("false").select("route_no", "hour", F.lit(0.0).alias("forecast"), F.col("n").alias("actual"))

    def with_actual(day: dt.date) -> DataFrame:
        sold = sales.where(F.col("service_date") == F.lit(day)).select("route_no", "hour", F.col("n").alias("actual"))
        return estimates(sales, dates, day).join(sold, ["route_no", "hour"], "left").fillna(0, ["actual"])

    best = BLENDS[0]
    if len(dates) > 2:
        errors = with_actual(dates[-2]).agg(*[F.sum((_blend(b) - F.col("actual")) ** 2).alias(str(i)) for i, b in enumerate(BLENDS)]).first()
        best = min(zip(errors, BLENDS))[1]
    return with_actual(dates[-1]).select("route_no", "hour", _blend(best).alias("forecast"), "actual")
