"""Route master data: lookups, listings, per-route stops and buses, fares."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.ranking import global_row_number, grouped_row_number
from .trips import with_trip_minutes

# Fare per kilometre by route class, and the flat fee with and without A/C.
FARE_RATES = {"city_ordinary": 1.8, "metro_express": 2.5, "metro_luxury": 3.5}
DEFAULT_FARE_RATE = 2.0
AC_FEE, ORDINARY_FEE = 20, 10


def route_rows(routes: DataFrame) -> DataFrame:
    """One row per route number: its earliest-created version, ties by smallest id.

    Route tables carry exact repeats and second versions of a number; every
    join to routes goes through this so each bus sees exactly one route row.
    ``row_number() = 1`` is planned with a partial group limit before the
    shuffle, so repeated versions are cut map-side.
    """
    w = Window.partitionBy("route_no").orderBy(F.col("created_at").asc_nulls_last(), F.col("id").asc_nulls_last())
    return (routes.where(F.col("route_no").isNotNull())
            .withColumn("_v", F.row_number().over(w)).where(F.col("_v") == 1).drop("_v"))


def lookup_routes(routes: DataFrame, requests: DataFrame, text_col: str = "route_text") -> DataFrame:
    """Exact, case-sensitive route lookup for each request; unknown numbers give no row."""
    r = routes.select("route_no", "from_stop", "to_stop").distinct()
    q = requests.select("seq", F.col(text_col).alias("route_no")).where(F.col("route_no").isNotNull())
    return q.join(r, "route_no").select("seq", "route_no", "from_stop", "to_stop").distinct()


def list_routes(routes: DataFrame, limit: int | None = None) -> DataFrame:
    """Every distinct route number ranked in code-point order (``10K`` before ``6H``).

    With ``limit`` only the first ones are kept, as a top-k that never
    ranks the whole table.
    """
    d = routes.where(F.col("route_no").isNotNull()).select("route_no").distinct()
    if limit is not None:
        w = Window.orderBy("route_no")
        return d.orderBy("route_no").limit(limit).withColumn("rank", F.row_number().over(w)).select("route_no", "rank")
    return global_row_number(d, [F.col("route_no")]).select("route_no", "rank")


def route_stops(stops: DataFrame) -> DataFrame:
    """Each route's stops numbered in travel order (stop_index, then id)."""
    s = stops.select("id", "route_no", "stop_index", "stop_name")
    return grouped_row_number(s, ["route_no"], [F.col("stop_index").asc_nulls_last(), F.col("id")],
                              name="position").select("route_no", "position", "stop_index", "stop_name", "id")


def route_buses(buses: DataFrame) -> DataFrame:
    """Each route's buses numbered by departure minute (unknown last), then registration."""
    b = with_trip_minutes(buses.select("registration", "route_no", "departure_time", "arrival_time"))
    return grouped_row_number(b, ["route_no"], [F.col("dep").asc_nulls_last(), F.col("registration")],
                              name="position").select("route_no", "position", "registration")


def active_announcements(announcements: DataFrame) -> DataFrame:
    """Notices whose ``active`` is true, ranked newest first (undated first), ties by id."""
    a = announcements.where(F.col("active") == F.lit(True)).select("id", "type", "message", "created_at")
    ranked = global_row_number(a, [F.col("created_at").desc_nulls_first(), F.col("id").asc_nulls_last()])
    return ranked.select("id", "rank", "type", "message")


def buses_on_routes(buses: DataFrame, requests: DataFrame, text_col: str = "route_text") -> DataFrame:
    """Buses whose route number equals each request's route text exactly."""
    q = requests.select("seq", F.col(text_col).alias("route_no")).where(F.col("route_no").isNotNull())
    return q.join(buses.select("route_no", "registration"), "route_no").select("seq", "registration")


def with_route(rows: DataFrame, routes: DataFrame, columns=("bus_type", "capacity", "from_stop", "to_stop"),
               how: str = "inner") -> DataFrame:
    """Add route columns to buses or slots; rows of unknown routes drop out of an inner join."""
    r = route_rows(routes).select("route_no", *columns)
    return rows.join(r, "route_no", how)


def route_stop_counts(routes: DataFrame, stops: DataFrame, assumed: int = 5) -> DataFrame:
    """Stops per route number; a route with none is assumed to have ``assumed``."""
    counts = stops.groupBy("route_no").agg(F.count_distinct("id").alias("_n"))
    r = routes.where(F.col("route_no").isNotNull()).select("route_no").distinct()
    return (r.join(counts, "route_no", "left")
            .select("route_no", F.coalesce("_n", F.lit(assumed)).cast("long").alias("n"),
                    F.col("_n").isNotNull().alias("has_stops")))


def stop_counts(stops: DataFrame) -> DataFrame:
    """Stop rows per route number and the route's last stop index (for bus-side joins)."""
    return stops.groupBy("route_no").agg(F.count(F.lit(1)).alias("n"), F.max("stop_index").alias("last_index"))


def fare_parts(rates: dict[str, float] | None = None, default_rate: float = DEFAULT_FARE_RATE, ac_fee: int = AC_FEE,
               ordinary_fee: int = ORDINARY_FEE) -> tuple[Column, Column]:
    """``round(km * class rate)`` and the A/C or ordinary fee of a route."""
    rates = rates or FARE_RATES
    rate_map = F.create_map(*[x for k, v in rates.items() for x in (F.lit(k), F.lit(float(v)))])
    rate = F.coalesce(F.try_element_at(rate_map, F.col("bus_type")), F.lit(float(default_rate)))
    base = F.floor(F.col("distance_km").cast("double") * rate + 0.5).cast("int")
    fee = F.when(F.col("ac") == F.lit(True), F.lit(ac_fee)).otherwise(F.lit(ordinary_fee))
    return base, fee


def route_fares(routes: DataFrame) -> DataFrame:
    """Whole-route fare: distance fare plus fee."""
    base, fee = fare_parts()
    return routes.select("id", "route_no", base.alias("base"), fee.alias("fee"), (base + fee).alias("total"))
