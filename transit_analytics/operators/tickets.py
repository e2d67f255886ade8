"""Ticket sales: load of trips, fares due against fares paid, and riders' own tickets.

A ticket sent twice has the same values, so ``distinct`` on the columns in use
counts it once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.ranking import grouped_row_number
from . import catalog


def _vehicle_routes(buses: DataFrame) -> DataFrame:
    return buses.select("registration", "route_no")


def trip_load(tickets: DataFrame, buses: DataFrame, routes: DataFrame) -> DataFrame:
    """Riders getting on, getting off and on board after each stop of every trip, with the load in percent.

    A trip is one vehicle on one service date.  Tickets whose stops are missing
    or not in travel order are left out.  Sales are counted per trip and stop
    before anything is joined, so a busy vehicle costs no more than its stops.
    """
    rides = (tickets.select("ticket_id", "registration", "service_date", "board_index", "alight_index").distinct()
             .where("board_index < alight_index"))
    moves = rides.select("registration", "service_date", F.explode(F.array(
        F.struct(F.col("board_index").alias("stop_index"), F.lit(1).alias("on"), F.lit(0).alias("off")),
        F.struct(F.col("alight_index").alias("stop_index"), F.lit(0).alias("on"), F.lit(1).alias("off")))).alias("m"))
    stops = moves.groupBy("registration", "service_date", "m.stop_index").agg(
        F.sum("m.on").alias("boarded"), F.sum("m.off").alias("alighted"))
    so_far = Window.partitionBy("registration", "service_date").orderBy("stop_index")
    stops = stops.withColumn("on_board", F.sum(F.col("boarded") - F.col("alighted")).over(so_far))
    capacity = _vehicle_routes(buses).join(catalog.route_rows(routes).select("route_no", "capacity"), "route_no").drop("route_no")
    pct = F.when(F.col("capacity") != 0, F.least(F.lit(100), F.floor(F.col("on_board") / F.col("capacity") * 100 + 0.5)))
    return stops.join(capacity, "registration", "left").select(
        "registration", "service_date", "stop_index", "boarded", "alighted", "on_board", pct.cast("int").alias("pct"))


def priced_sales(tickets: DataFrame, buses: DataFrame, routes: DataFrame) -> DataFrame:
    """Tickets counted per vehicle, date and paid fare, with the vehicle's route and the fare due (null if unknown)."""
    sales = (tickets.select("ticket_id", "registration", "service_date", "fare").distinct()
             .groupBy("registration", "service_date", "fare").agg(F.count("*").alias("n")))
    due = catalog.route_fares(catalog.route_rows(routes)).select("route_no", F.col("total").cast("decimal(10,2)").alias("fare_due"))
    return sales.join(_vehicle_routes(buses), "registration", "left").join(due, "route_no", "left")


def reconcile_fares(sales: DataFrame) -> DataFrame:
    """Per route and service date: tickets, fares paid and due, and how many were below, above or without a fare."""
    total = lambda amount: F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(20,2)")
    count = lambda which: F.coalesce(F.sum(F.when(which, F.col("n"))), F.lit(0)).cast("bigint")
    return sales.where(F.col("fare_due").isNotNull()).groupBy("route_no", "service_date").agg(
        F.sum("n").alias("tickets"), total(F.col("fare") * F.col("n")).alias("revenue"), total(F.col("fare_due") * F.col("n")).alias("due"),
        count(F.col("fare") < F.col("fare_due")).alias("underpaid"), count(F.col("fare") > F.col("fare_due")).alias("overpaid"),
        count(F.col("fare").isNull()).alias("unpriced"))


def unpriced_vehicles(tickets: DataFrame, buses: DataFrame, routes: DataFrame) -> DataFrame:
    """Tickets of vehicles or routes that are not known, with the reason."""
    known = catalog.route_rows(routes).select("route_no", F.lit(True).alias("_route"))
    vehicles = _vehicle_routes(buses).join(known, "route_no", "left").drop("route_no").withColumn("_bus", F.lit(True))
    reason = F.when(F.col("_bus").isNull(), F.lit("unknown_vehicle")).when(F.col("_route").isNull(), F.lit("unknown_route"))
    return (tickets.join(vehicles, "registration", "left").withColumn("reason", reason).drop("_bus", "_route")
            .where(F.col("reason").isNotNull()).distinct())


def rider_tickets(tickets: DataFrame, buses: DataFrame, stops: DataFrame) -> DataFrame:
    """Every rider's tickets with route, stop names and fare, numbered newest first, and the month's trips and spending.

    Paper tickets have no rider and are left out.  Where several stops claim a
    position, the one stored first gives the name.
    """
    own = (tickets.where(F.col("user_id").isNotNull())
           .select("ticket_id", "user_id", "registration", "service_date", "sold_at", "board_index", "alight_index", "fare").distinct())
    own = grouped_row_number(own, ["user_id"], [F.col("sold_at").desc_nulls_last(), F.col("ticket_id").desc()], "recency")
    own = own.withColumn("month", F.trunc("service_date", "month"))
    months = own.groupBy("user_id", "month").agg(
        F.count("*").alias("month_trips"), F.coalesce(F.sum("fare"), F.lit(0)).cast("decimal(20,2)").alias("month_spent"))
    first = F.min(F.struct(F.col("created_at").isNull(), "created_at", "id", "stop_name"))["stop_name"]
    names = stops.groupBy("route_no", "stop_index").agg(first.alias("stop"))
    place = lambda index, name: names.select("route_no", F.col("stop_index").alias(index), F.col("stop").alias(name))
    return (own.join(months, ["user_id", "month"]).join(_vehicle_routes(buses), "registration", "left")
            .join(place("board_index", "from_stop"), ["route_no", "board_index"], "left")
            .join(place("alight_index", "to_stop"), ["route_no", "alight_index"], "left")
            .select("user_id", "ticket_id", "recency", "service_date", "route_no", "from_stop", "to_stop", "fare", "month_trips", "month_spent"))


def revenue_totals(tickets: DataFrame, buses: DataFrame, routes: DataFrame) -> DataFrame:
    """Tickets and money per route, per bus class and for the network, each per service date and over all dates.

    Tickets of an unknown vehicle or route count under ``unknown``.  They are
    added up per vehicle and date before anything is joined.
    """
    sales = (tickets.select("ticket_id", "registration", "service_date", "fare").distinct().groupBy("registration", "service_date")
             .agg(F.count("*").alias("tickets"), F.coalesce(F.sum("fare"), F.lit(0)).cast("decimal(20,2)").alias("revenue")))
    known = _vehicle_routes(buses).join(catalog.route_rows(routes).select("route_no", "bus_type"), "route_no")
    unknown = F.col("route_no").isNull()
    sales = sales.join(known, "registration", "left").withColumns(
        {"bus_type": F.when(unknown, F.lit("unknown")).otherwise(F.col("bus_type")), "route_no": F.coalesce("route_no", F.lit("unknown"))})
    levels = [["bus_type", "route_no"], ["bus_type"], []]
    sets = [[F.col(c) for c in level + date] for level in levels for date in (["service_date"], [])]
    level = F.when(F.grouping("route_no") == 0, "route").when(F.grouping("bus_type") == 0, "class").otherwise("network")
    return (sales.groupingSets(sets, "bus_type", "route_no", "service_date")
            .agg(level.alias("level"), F.count("*").alias("groups"), F.sum("tickets").alias("tickets"),
                 F.sum("revenue").cast("decimal(20,2)").alias("revenue"))
            .where("groups > 0").select("level", "bus_type", "route_no", "service_date", "tickets", "revenue"))
