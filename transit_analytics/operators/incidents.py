"""Breakdown incidents: what is still open on each route and how fast incidents close."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.ranking import grouped_row_number
from ..schemas import DEFAULTS, ENUMS, SCHEMAS
from .maintenance import apply_updates, latest_values

UNRESOLVED = ("open", "under_recovery")


def incident_summary(incidents: DataFrame) -> DataFrame:
    """Per route and severity: incidents by status, riders on unresolved ones, and mean minutes to resolve.

    Severity and status are grouped as stored.  Resolution time counts only
    resolved incidents whose resolution is not before the report.
    """
    i = incidents.distinct()
    unresolved = F.coalesce(F.col("status").isin(*UNRESOLVED), F.lit(False))
    minutes = (F.unix_micros("resolved_at") - F.unix_micros("reported_at")) / 60e6
    closed = (F.col("status") == "resolved") & (minutes >= 0)
    return i.groupBy("route_no", "severity").agg(
        F.count(F.lit(1)).alias("incidents"),
        F.count_if(F.col("status") == "open").alias("open"),
        F.count_if(F.col("status") == "under_recovery").alias("under_recovery"),
        F.count_if(F.col("status") == "resolved").alias("resolved"),
        F.coalesce(F.sum(F.when(unresolved, F.col("passengers_on_board"))), F.lit(0)).cast("long")
        .alias("riders_affected"),
        F.count_if(unresolved & ~F.coalesce(F.col("recovery_sent"), F.lit(False))).alias("awaiting_recovery"),
        F.avg(F.when(closed, minutes)).alias("mean_minutes_to_resolve"),
    )


def open_incidents(incidents: DataFrame, buses_now: DataFrame, routes: DataFrame) -> DataFrame:
    """Unresolved incidents with the vehicle's current status, load and own route.

    ``buses_now`` is the bus snapshot after the change feed.  The route an
    incident names need not be the vehicle's, so both are returned, with
    flags for an unknown vehicle or route.
    """
    known_routes = routes.where(F.col("route_no").isNotNull()).select("route_no").distinct().withColumn(
        "route_known", F.lit(True))
    v = buses_now.select(F.col("registration").alias("bus_registration"), F.col("route_no").alias("vehicle_route"),
                         F.col("status").alias("vehicle_status"), F.col("seats_occupied").alias("vehicle_seats"),
                         F.lit(True).alias("vehicle_known"))
    i = incidents.distinct().where(F.coalesce(F.col("status").isin(*UNRESOLVED), F.lit(False)))
    return (i.join(v, "bus_registration", "left").join(known_routes, "route_no", "left")
            .select("incident_id", "route_no", "bus_registration", "severity", "status", "reported_at",
                    "passengers_on_board", "vehicle_route", "vehicle_status", "vehicle_seats",
                    F.coalesce("vehicle_known", F.lit(False)).alias("vehicle_known"),
                    F.coalesce("route_known", F.lit(False)).alias("route_known"),
                    F.coalesce(F.col("vehicle_route") == F.col("route_no"), F.lit(False)).alias("on_own_route")))


FEED_COLUMNS = ("bus_registration", "route_no", "location", "issue_type", "severity", "passengers_on_board", "recovery_sent",
                "status", "resolved_at", "remarks")
# A first report must name these.
REQUIRED = ("bus_registration", "route_no", "location", "issue_type")


def incident_event_problem() -> F.Column:
    """Why an incident event cannot be applied, or NULL."""
    allowed = ENUMS["breakdown_cases"]
    return F.coalesce(*(F.when(F.col(c).isNotNull() & ~F.col(c).isin(*allowed[c]), F.lit(f"invalid_{c}")) for c in ("severity", "status")))


def update_incidents(incidents: DataFrame, changes: DataFrame) -> DataFrame:
    """Stored incidents with the latest valid value of every column that the feed sets."""
    valid = changes.where(incident_event_problem().isNull())
    return apply_updates(incidents, valid, ["incident_id"], ["changed_at", "seq"], FEED_COLUMNS)


def new_incidents(incidents: DataFrame, changes: DataFrame) -> DataFrame:
    """Incidents that only the feed knows, completed with the schema's defaults, in the register's columns.

    ``reason`` names the first required column that no event sets, else it is
    NULL.  The report time is that of the earliest event; ids are left to the
    database.
    """
    valid = changes.where(incident_event_problem().isNull()).join(incidents.select("incident_id"), "incident_id", "left_anti")
    defaults = DEFAULTS["breakdown_cases"]
    value = lambda c: F.coalesce(F.col(f"{c}.value"), F.lit(defaults[c])) if c in defaults else F.col(f"{c}.value")
    first = valid.groupBy("incident_id").agg(F.min("changed_at").alias("reported_at"))
    rows = (latest_values(valid, ["incident_id"], ["changed_at", "seq"], FEED_COLUMNS)
            .select("incident_id", *(value(c).alias(c) for c in FEED_COLUMNS)).join(first, "incident_id")
            .withColumn("id", F.lit(None).cast("string")))
    missing = F.coalesce(*(F.when(F.col(c).isNull(), F.lit(f"missing_{c}")) for c in REQUIRED))
    return rows.select(*(F.col(f.name).cast(f.dataType) for f in SCHEMAS["breakdown_cases"].fields), missing.alias("reason"))


SEVERITY_ORDER = ("critical", "high", "medium", "low")


def dispatch_replacements(incidents: DataFrame, buses: DataFrame, orders: DataFrame | None = None) -> DataFrame:
    """Every open incident with passengers, its priority on its route, and the spare bus of that route sent to it, if any.

    The gravest incidents come first, then those with most passengers.  A bus
    in the depot is spare unless an incident of its own is unresolved.  Both
    sides are numbered per route and matched by number, so no bus goes twice.
    ``orders`` (``id, registration``) were given before: while their incident
    is open it keeps its bus, which is not sent elsewhere.
    """
    gravity = F.array_position(F.array(*map(F.lit, SEVERITY_ORDER)), F.col("severity"))
    needs = incidents.where("status = 'open' and passengers_on_board > 0").select(
        "id", "incident_id", "route_no", "passengers_on_board", F.when(gravity > 0, gravity).otherwise(len(SEVERITY_ORDER) + 1).alias("_gravity"))
    needs = grouped_row_number(needs, ["route_no"], ["_gravity", F.col("passengers_on_board").desc(), "id"], "priority")
    busy = incidents.where("status <> 'resolved'").select(F.col("bus_registration").alias("registration"))
    waiting, kept = needs.withColumn("turn", F.col("priority")), None
    if orders is not None:
        held = orders.select("id", "registration").join(needs.select("id"), "id", "left_semi")
        busy = busy.unionByName(held.select("registration"))
        waiting = grouped_row_number(needs.join(held, "id", "left_anti"), ["route_no"], ["priority"], "turn")
        kept = needs.join(held, "id")
    spare = buses.where("status = 'depot'").select("registration", "route_no").join(busy, "registration", "left_anti")
    found = waiting.join(grouped_row_number(spare, ["route_no"], ["registration"], "turn"), ["route_no", "turn"], "left")
    columns = ["id", "incident_id", "route_no", "priority", F.col("registration").isNotNull().alias("sent"), "registration"]
    found = found.select(*columns)
    return found if kept is None else found.unionByName(kept.select(*columns))
