"""Jobs on tickets, riders, pass renewals, incidents and fleet availability."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import alerts, availability, forecast, incidents, journeys, nearby, passes, refunds, scorecard, tickets, travel
from ..session import work_dir
from ..sources import load_table, write_table
from ..sources.storage import folder_values, next_run, path_exists, stable_dir
from .maintenance import append_new
from .reports import SERVICE_MINUTE

RENEWAL_DATE = "2026-03-09"


def trip_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passenger load of every bus trip after each stop, from ticket sales."""
    return tickets.trip_load(load_table(spark, data_dir, "tickets"), load_table(spark, data_dir, "buses"), load_table(spark, data_dir, "routes"))


def reconcile_fares(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fares paid against fares due per route and service date; tickets of unknown vehicles or routes are quarantined."""
    tables = [load_table(spark, data_dir, t) for t in ("tickets", "buses", "routes")]
    write_table(tickets.unpriced_vehicles(*tables), f"{out_dir or work_dir(spark, 'reconcile_fares')}/quarantine")
    return tickets.reconcile_fares(tickets.priced_sales(*tables))


def rider_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rider's journeys, newest first, with the month's trips and spending."""
    return tickets.rider_tickets(load_table(spark, data_dir, "tickets"), load_table(spark, data_dir, "buses"), load_table(spark, data_dir, "bus_stops"))


def fleet_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes each route's vehicles spent in each status, per local day."""
    return availability.fleet_availability(load_table(spark, data_dir, "bus_changes"), load_table(spark, data_dir, "buses"))


def arrival_alerts(spark: SparkSession, data_dir: str, now: int = SERVICE_MINUTE) -> DataFrame:
    """Next arrival alert of every rider who wants one."""
    return alerts.arrival_alerts(*(load_table(spark, data_dir, t) for t in ("riders", "buses", "bus_stops", "ui_text")), now)


def localized_announcements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active notices with their type labelled in each rider language."""
    return alerts.localized_announcements(load_table(spark, data_dir, "announcements"), load_table(spark, data_dir, "notice_text"))


def renew_passes(spark: SparkSession, data_dir: str, as_of: str = RENEWAL_DATE, out_dir: str | None = None) -> DataFrame:
    """Renew or expire passes on a date, write the new register, and collect each renewal's charge once.

    A night starts from the register that the last earlier night wrote, with
    passes added that were issued since; the first one starts from the source.
    Charges of all nights lie together, one per pass and paid-until date.  A
    second run for a date finds the same changes and writes nothing.
    """
    out = out_dir or stable_dir(spark, "renew_passes", data_dir)
    register = load_table(spark, data_dir, "epasses")
    nights = folder_values(spark, f"{out}/register", "as_of")
    if earlier := [night for night in nights if night < as_of]:
        last = spark.read.schema(register.schema).parquet(f"{out}/register/as_of={earlier[-1]}")
        register = last.unionByName(register.join(last.select("id"), "id", "left_anti"))
    changed = passes.renewals(register, as_of)
    if as_of not in nights:
        write_table(passes.apply_renewals(register, changed), f"{out}/register/as_of={as_of}", "append")
    charges = changed.where("action = 'renew'").select("id", "pass_id", F.col("valid_until").alias("paid_until"), "charge",
                                                       F.lit(as_of).cast("date").alias("charged_on"))
    append_new(spark, charges, f"{out}/charges", ["id", "paid_until"])
    return changed


def apply_incident_changes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The incident register after its feed; invalid events and incomplete new incidents are quarantined with a reason."""
    out = out_dir or work_dir(spark, "apply_incident_changes")
    changes = load_table(spark, data_dir, "incident_changes")
    problem = changes.withColumn("reason", incidents.incident_event_problem())
    write_table(problem.where(F.col("reason").isNotNull()).distinct(), f"{out}/invalid_events")
    stored = load_table(spark, data_dir, "breakdown_cases")
    reported = incidents.new_incidents(stored, changes)
    write_table(reported.where(F.col("reason").isNotNull()), f"{out}/incomplete_incidents")
    register = incidents.update_incidents(stored, changes).unionByName(reported.where(F.col("reason").isNull()).drop("reason"))
    return write_table(register, f"{out}/breakdown_cases")


def plan_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best journey for every searched pair of stops, with one change of bus where no single route goes there."""
    return journeys.plan_journeys(load_table(spark, data_dir, "search_log", ["from_stop", "to_stop"]),
                                  load_table(spark, data_dir, "bus_stops", ["route_no", "stop_index", "stop_name"]),
                                  load_table(spark, data_dir, "routes", ["route_no"]))


def forecast_ridership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets expected per route and hour on the latest service date, from earlier dates only, beside those sold."""
    return forecast.forecast_ridership(load_table(spark, data_dir, "tickets"), load_table(spark, data_dir, "buses"))


def breakdown_refunds(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Tickets to refund because a breakdown hit the ride; each is paid once, and tickets of unknown buses or routes are quarantined."""
    out = out_dir or stable_dir(spark, "breakdown_refunds", data_dir)
    sold, buses, routes, cases = (load_table(spark, data_dir, t) for t in ("tickets", "buses", "routes", "breakdown_cases"))
    append_new(spark, tickets.unpriced_vehicles(sold, buses, routes), f"{out}/quarantine", "ticket_id")
    due = write_table(refunds.breakdown_refunds(sold, buses, routes, cases), f"{work_dir(spark, 'breakdown_refunds')}/due")
    append_new(spark, due, f"{out}/refunds", "ticket_id")
    return due


def revenue_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticket revenue per route, bus class and day, with every subtotal and the grand total."""
    return tickets.revenue_totals(*(load_table(spark, data_dir, t) for t in ("tickets", "buses", "routes")))


def dispatch_replacements(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Spare buses for open breakdowns with passengers; a later run leaves standing orders as they are and adds new ones."""
    path = f"{out_dir or stable_dir(spark, 'dispatch_replacements', data_dir)}/orders"
    orders = spark.read.parquet(path) if path_exists(spark, path) else None
    found = incidents.dispatch_replacements(load_table(spark, data_dir, "breakdown_cases"), load_table(spark, data_dir, "buses"), orders)
    found = write_table(found, f"{work_dir(spark, 'dispatch_replacements')}/decisions")
    append_new(spark, found.where("sent"), path, "id")
    return found


def nearby_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every stop, the other routes within a 500-metre walk and their nearest stop."""
    return nearby.nearby_routes(load_table(spark, data_dir, "bus_stops"), load_table(spark, data_dir, "routes"))


def travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least riding time from the busiest stop to every other, with any number of changes."""
    return travel.travel_times(load_table(spark, data_dir, "bus_stops", ["route_no", "stop_index", "stop_name"]),
                               load_table(spark, data_dir, "routes", ["route_no", "duration_mins", "created_at", "id"]))


def route_scorecard(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Riders, tickets and delays per route over each day and the six before it, from stored daily summaries.

    Every run stores the summaries of its days anew; the newest run of a day counts.
    """
    path = f"{out_dir or stable_dir(spark, 'route_scorecard', data_dir)}/summaries"
    summaries = scorecard.daily_summaries(*(load_table(spark, data_dir, t) for t in ("tickets", "bus_changes", "buses")))
    run = next_run(spark, path)
    summaries.write.parquet(f"{path}/run={run}")
    stored = spark.read.parquet(path)
    newest = stored.groupBy("day").agg(F.max("run").alias("run"))
    return scorecard.route_scorecard(stored.join(F.broadcast(newest), ["day", "run"], "left_semi").drop("run"))
