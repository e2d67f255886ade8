"""Read-only reports over a network data folder, one function per report.

Reports that depend on the time of day evaluate it at ``now``, a local
minute of day.  The default is the morning service minute 06:20 so that
scheduled runs are reproducible; pass another minute to look at another time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.clock import utc_date
from ..functions.ranking import grouped_row_number
from ..operators import board, catalog, feed, incidents, labels, maintenance, passes, quality, schedule, search, tracking
from ..schemas import STORED_TABLES
from ..session import checkpoint_root
from ..sources import load_table

SERVICE_MINUTE = 6 * 60 + 20
BOARD_WINDOW = 60


def _t(spark: SparkSession, data_dir: str, table: str, columns=None) -> DataFrame:
    return load_table(spark, data_dir, table, columns)


def _buses(spark, data_dir, extra=()):
    cols = ["registration", "route_no", "status", "seats_occupied", "departure_time", "arrival_time", "delay_mins",
            *extra]
    return _t(spark, data_dir, "buses", cols)


def _shown(spark, data_dir, now, window=BOARD_WINDOW):
    return board.display_buses(_buses(spark, data_dir), now, window)


def _slots(spark, data_dir):
    return schedule.day_schedule(_t(spark, data_dir, "routes", ["route_no"]),
                                 _t(spark, data_dir, "buses", ["registration", "route_no", "departure_time",
                                                               "arrival_time"]),
                                 _t(spark, data_dir, "timetable", ["id", "route_no", "departure_time",
                                                                   "arrival_time"]))


# ------------------------------------------------------------------ board


def relevant_buses(spark: SparkSession, data_dir: str, now: int = SERVICE_MINUTE, window: int = BOARD_WINDOW):
    """Buses worth showing now: delayed or broken down, or leaving within the window."""
    return board.relevant_buses(_buses(spark, data_dir), now, window).select("registration", "route_no")


def buses_on_routes(spark: SparkSession, data_dir: str):
    """Buses of the route each logged route-number request names exactly."""
    req = search.distinct_requests(_t(spark, data_dir, "search_log", ["seq", "route_text"]))
    return catalog.buses_on_routes(_t(spark, data_dir, "buses", ["registration", "route_no"]), req)


def with_route(spark: SparkSession, data_dir: str):
    """Buses with their route's class, capacity and termini; buses of unknown routes dropped."""
    b = _t(spark, data_dir, "buses", ["registration", "route_no"])
    return catalog.with_route(b, _t(spark, data_dir, "routes")).select(
        "registration", "route_no", "bus_type", "capacity", "from_stop", "to_stop")


def display_buses(spark: SparkSession, data_dir: str, now: int = SERVICE_MINUTE, window: int = BOARD_WINDOW):
    """Buses each route shows: its relevant ones, else its next two departures."""
    return _shown(spark, data_dir, now, window).select("route_no", "registration", "fallback")


def filter_board(spark: SparkSession, data_dir: str, now: int = SERVICE_MINUTE, quick: str = "seats"):
    """The board's free-seats quick filter: whole routes with a running bus below 85 percent."""
    b = board.filter_board(_shown(spark, data_dir, now), _t(spark, data_dir, "routes"), quick=quick)
    return b.select("route_no", "registration")


def primary_bus(spark: SparkSession, data_dir: str, now: int = SERVICE_MINUTE):
    """Headline bus per route among its shown buses."""
    return board.primary_bus(_shown(spark, data_dir, now), now)


def fleet_preview(spark: SparkSession, data_dir: str, now: int = SERVICE_MINUTE):
    """First three shown buses per route and how many more it shows."""
    return board.fleet_preview(_shown(spark, data_dir, now))


def nest_fleet(spark: SparkSession, data_dir: str, now: int = SERVICE_MINUTE):
    """One row per route with its shown buses nested in departure order."""
    return board.nest_fleet(_shown(spark, data_dir, now))


def board_summary(spark: SparkSession, data_dir: str, now: int = SERVICE_MINUTE):
    """Board header counts over buses of known routes, with no search and no filter."""
    known = _t(spark, data_dir, "routes", ["route_no"]).distinct()
    shown = board.display_buses(_buses(spark, data_dir).join(known, "route_no", "left_semi"), now)
    return board.board_summary(shown)


def trip_status(spark: SparkSession, data_dir: str, now: int = SERVICE_MINUTE):
    """Board badge and departs-in text of every bus."""
    return board.trip_status(_buses(spark, data_dir), now).select("registration", "departs_in", "badge")


def measured_occupancy(spark: SparkSession, data_dir: str):
    """Ticketed load percentage and band of every bus of a known route."""
    return board.measured_occupancy(_buses(spark, data_dir), _t(spark, data_dir, "routes")).select(
        "registration", "pct", "band")


# ------------------------------------------------------------------ clock and labels


def normalize_trip_times(spark: SparkSession, data_dir: str):
    """Trip times as minutes and padded text, with the past-midnight flag."""
    return labels.normalize_trip_times(_buses(spark, data_dir)).select(
        "registration", "dep", "arr", "dep_text", "crosses_midnight")


def _distinct_changes(spark, data_dir):
    return _t(spark, data_dir, "bus_changes", ["seq", "changed_at"]).distinct()


def with_local_clock(spark: SparkSession, data_dir: str):
    """Local wall-clock fields of every vehicle event."""
    return labels.with_local_clock(_distinct_changes(spark, data_dir), "changed_at").select(
        "seq", "local_date", "hour", "minute_of_day", "clock12")


def with_day_period(spark: SparkSession, data_dir: str):
    """Service period of every vehicle event."""
    return labels.with_day_period(_distinct_changes(spark, data_dir), "changed_at").select("seq", "hour", "period")


def describe_trips(spark: SparkSession, data_dir: str):
    """Display fields of every bus trip of a known route."""
    return schedule.describe_trips(_buses(spark, data_dir), _t(spark, data_dir, "routes")).select(
        "registration", "dep12", "duration_text", "class_label", "from_short", "to_short")


def localize(spark: SparkSession, data_dir: str, lang: str = "te"):
    """Each bus's status label in ``lang``, falling back to English, then to the key."""
    b = _t(spark, data_dir, "buses", ["registration", "status"]).withColumn(
        "key", F.concat(F.lit("status."), F.col("status")))
    return labels.localize(b, _t(spark, data_dir, "ui_text"), "key", lang).select("registration", "key", "label")


def localized_passes(spark: SparkSession, data_dir: str, lang: str = "te"):
    """Each pass's type and status labelled in ``lang``, falling back to English, then to the key."""
    p = _t(spark, data_dir, "epasses", ["id", "pass_id", "pass_type", "status"]).withColumns({
        "type_key": F.concat(F.lit("pass_type."), F.col("pass_type")),
        "status_key": F.concat(F.lit("pass_status."), F.col("status"))})
    d = _t(spark, data_dir, "ui_text")
    p = labels.localize(p, d, "type_key", lang, label_col="type_label")
    p = labels.localize(p, d, "status_key", lang, label_col="status_label")
    return p.select("id", "pass_id", "type_label", "status_label")


def active_announcements(spark: SparkSession, data_dir: str):
    """Active notices, newest first."""
    return catalog.active_announcements(_t(spark, data_dir, "announcements"))


# ------------------------------------------------------------------ passes


def validate_applications(spark: SparkSession, data_dir: str):
    """Applications flagged for a missing or short identity number."""
    return passes.validate_applications(_t(spark, data_dir, "pass_applications")).select(
        "application_id", "valid", "reason")


def assign_pass_ids(spark: SparkSession, data_dir: str):
    """Pass number of every application."""
    return passes.assign_pass_ids(_t(spark, data_dir, "pass_applications")).select("application_id", "pass_id")


def pass_status(spark: SparkSession, data_dir: str):
    """Stored status and decision time of every pass that has decision events."""
    p = passes.pass_status(_t(spark, data_dir, "epasses"), _t(spark, data_dir, "pass_changes", ["pass_id"]))
    return p.select("id", "pass_id", "status", "decided_at")


def latest_active_pass(spark: SparkSession, data_dir: str):
    """Newest active pass per holder mobile number."""
    return passes.latest_active_pass(_t(spark, data_dir, "epasses"), by="mobile")


def pass_progress(spark: SparkSession, data_dir: str):
    """Tracker steps and labels of every pass."""
    return passes.pass_progress(_t(spark, data_dir, "epasses"))


# ------------------------------------------------------------------ schedule


def upcoming_departures(spark: SparkSession, data_dir: str, now: int = SERVICE_MINUTE, horizon: int = 120):
    """Timetable slots leaving within the next two hours."""
    return schedule.upcoming_departures(_t(spark, data_dir, "timetable"), now, horizon).select("id", "route_no", "dep")


def dedupe_departures(spark: SparkSession, data_dir: str):
    """One slot per route and departure text from the route's buses."""
    return schedule.dedupe_departures(_t(spark, data_dir, "buses", ["registration", "route_no", "departure_time",
                                                                    "arrival_time"]))


def day_schedule(spark: SparkSession, data_dir: str):
    """Every known route's day schedule: bus departures, or timetable rows when it has no bus."""
    return _slots(spark, data_dir)


def slot_states(spark: SparkSession, data_dir: str, now: int = SERVICE_MINUTE):
    """State and text of every day-schedule slot."""
    return schedule.slot_states(_slots(spark, data_dir), now).select("slot_id", "route_no", "state", "text")


def next_departure(spark: SparkSession, data_dir: str, now: int = SERVICE_MINUTE):
    """First slot of each route at or after now."""
    return schedule.next_departure(_slots(spark, data_dir), now)


def now_dividers(spark: SparkSession, data_dir: str, now: int = SERVICE_MINUTE):
    """Planned slots where the timetable draws its 'now' line."""
    return schedule.now_dividers(_slots(spark, data_dir), now).select(
        "route_no", F.col("slot_id").alias("registration"), "departure_time")


def schedule_summary(spark: SparkSession, data_dir: str, now: int = SERVICE_MINUTE):
    """Per route slot counts: total, not planned, done and upcoming."""
    return schedule.schedule_summary(_slots(spark, data_dir), now)


def departure_countdowns(spark: SparkSession, data_dir: str, now: int = SERVICE_MINUTE):
    """Countdown of every timetable slot in both text styles."""
    return schedule.departure_countdowns(_t(spark, data_dir, "timetable"), now).select(
        "id", "diff", "short_text", "long_text")


# ------------------------------------------------------------------ catalog and search


def lookup_routes(spark: SparkSession, data_dir: str):
    """Exact route lookups of the logged route-number requests."""
    req = search.distinct_requests(_t(spark, data_dir, "search_log", ["seq", "route_text"]))
    return catalog.lookup_routes(_t(spark, data_dir, "routes"), req)


def search_routes_by_number(spark: SparkSession, data_dir: str, limit: int = 20):
    """Route-number search of every logged request, capped per request."""
    req = search.distinct_requests(_t(spark, data_dir, "search_log", ["seq", "route_text"]))
    return search.search_routes_by_number(_t(spark, data_dir, "routes", ["route_no"]), req, limit)


def search_routes_by_text(spark: SparkSession, data_dir: str):
    """Timetable text search of every logged request."""
    req = search.distinct_requests(_t(spark, data_dir, "search_log", ["seq", "route_text"]))
    return search.search_routes_by_text(_t(spark, data_dir, "routes", ["route_no", "from_stop", "to_stop"]), req)


def _stops(spark, data_dir):
    return _t(spark, data_dir, "bus_stops", ["id", "route_no", "stop_index", "stop_name", "city"])


def match_stops(spark: SparkSession, data_dir: str):
    """Stop rows matching each typed stop text."""
    terms = search.search_terms(_t(spark, data_dir, "search_log"))
    return search.match_stops(_stops(spark, data_dir), terms)


def stop_match_bounds(spark: SparkSession, data_dir: str):
    """First and last matching stop position per typed text and route."""
    terms = search.search_terms(_t(spark, data_dir, "search_log"))
    return search.stop_match_bounds(_stops(spark, data_dir), terms)


def _stop_requests(spark, data_dir):
    return search.stop_requests(_t(spark, data_dir, "search_log"))


def direct_routes(spark: SparkSession, data_dir: str):
    """Routes serving each stop-to-stop request in travel order."""
    return search.direct_routes(_stops(spark, data_dir), _stop_requests(spark, data_dir))


def endpoint_routes(spark: SparkSession, data_dir: str):
    """Routes whose termini match each stop-to-stop request either way."""
    return search.endpoint_routes(_t(spark, data_dir, "routes"), _stop_requests(spark, data_dir))


def search_journeys(spark: SparkSession, data_dir: str):
    """Stop-to-stop search over all logged requests."""
    checkpoint_root(spark)
    # The requests feed both the distinct text pairs and the final join; materialise them once.
    requests = _stop_requests(spark, data_dir).checkpoint(eager=True)
    return search.search_journeys(_t(spark, data_dir, "routes"), _stops(spark, data_dir), requests)


def suggest_stops(spark: SparkSession, data_dir: str, limit: int = 6):
    """Typing suggestions for every logged origin text of two or more characters."""
    terms = search.search_terms(_t(spark, data_dir, "search_log"), columns=("from_stop",), min_length=2)
    return search.suggest_stops(_stops(spark, data_dir), terms, limit)


def list_routes(spark: SparkSession, data_dir: str):
    """All route numbers in text order."""
    return catalog.list_routes(_t(spark, data_dir, "routes", ["route_no"]))


def recent_searches(spark: SparkSession, data_dir: str, n: int = 3):
    """Each user's latest distinct stop-to-stop searches."""
    return search.recent_searches(_t(spark, data_dir, "search_log"), n)


def route_stops(spark: SparkSession, data_dir: str):
    """Each route's stops in travel order."""
    return catalog.route_stops(_stops(spark, data_dir))


def route_buses(spark: SparkSession, data_dir: str):
    """Each route's buses in departure order."""
    return catalog.route_buses(_buses(spark, data_dir))


def route_stop_counts(spark: SparkSession, data_dir: str):
    """Stops per route, five assumed when none."""
    return catalog.route_stop_counts(_t(spark, data_dir, "routes", ["route_no"]), _stops(spark, data_dir))


def route_fares(spark: SparkSession, data_dir: str):
    """Whole-route fare of every route row."""
    r = _t(spark, data_dir, "routes").distinct()
    return catalog.route_fares(r)


# ------------------------------------------------------------------ tracking


def stop_times(spark: SparkSession, data_dir: str):
    """Time at which each bus reaches each stop of its route."""
    return tracking.stop_times(_buses(spark, data_dir), _stops(spark, data_dir)).select(
        "registration", "stop_id", "stop_index", "minute", "time_text")


def bus_positions(spark: SparkSession, data_dir: str, now: int = SERVICE_MINUTE):
    """Stop position of every bus on the schedule clock."""
    return tracking.bus_positions(_buses(spark, data_dir), _stops(spark, data_dir), now).select(
        "registration", "n", "position")


def stop_progress(spark: SparkSession, data_dir: str, now: int = SERVICE_MINUTE):
    """Each stop of each bus marked passed, current or upcoming."""
    return tracking.stop_progress(_buses(spark, data_dir), _stops(spark, data_dir), now).select(
        "registration", "stop_id", "state", "is_last")


def select_bus(spark: SparkSession, data_dir: str, now: int = SERVICE_MINUTE):
    """Bus to track per route, with no pinned bus."""
    return tracking.select_bus(_buses(spark, data_dir), now)


def fleet_activity(spark: SparkSession, data_dir: str, now: int = SERVICE_MINUTE):
    """Per route: buses in total, active and completed."""
    return tracking.fleet_activity(_buses(spark, data_dir), now)


def trip_phase(spark: SparkSession, data_dir: str, now: int = SERVICE_MINUTE):
    """Clock-only phase and status-aware completion of every bus."""
    return tracking.trip_phase(_buses(spark, data_dir), now).select(
        "registration", "phase", "minutes_to_departure", "completed")


def estimated_occupancy(spark: SparkSession, data_dir: str, now: int = SERVICE_MINUTE):
    """Load, seats left, source and advice of every bus of a known route."""
    return tracking.estimated_occupancy(_buses(spark, data_dir), _t(spark, data_dir, "routes"), now).select(
        "registration", "pct", "seats_left", "source", "advice")


def stop_arrivals_board(spark: SparkSession, data_dir: str, now: int = SERVICE_MINUTE, horizon: int = 60):
    """Per stop name, the buses due within the next hour, soonest first."""
    a = tracking.stop_arrivals(_buses(spark, data_dir), _stops(spark, data_dir), now, horizon).select(
        "stop_key", "registration", "route_no", "minute", "stop_id")
    ranked = grouped_row_number(a, ["stop_key"], [F.col("minute"), F.col("registration"), F.col("route_no"),
                                                  F.col("stop_id")])
    return ranked.select("stop_key", "rank", "registration", "route_no", "minute")


# ------------------------------------------------------------------ quality


def _stored(spark, data_dir, names=STORED_TABLES):
    return {t: _t(spark, data_dir, t) for t in names}


def check_constraints(spark: SparkSession, data_dir: str):
    """NOT NULL and enum violations across the seven stored tables."""
    return quality.check_constraints(_stored(spark, data_dir))


def check_keys(spark: SparkSession, data_dir: str):
    """Primary and unique key values held by more than one row."""
    return quality.check_keys(_stored(spark, data_dir, ("routes", "bus_stops", "buses", "epasses", "breakdown_cases")))


def check_references(spark: SparkSession, data_dir: str):
    """Stops, buses and slots whose route number is in no route."""
    t = _stored(spark, data_dir, ("bus_stops", "buses", "timetable"))
    return quality.check_references(t, _t(spark, data_dir, "routes", ["route_no"]))


# ------------------------------------------------------------------ incidents


def incident_summary(spark: SparkSession, data_dir: str):
    """Per route and severity: incidents by status, riders on unresolved ones, minutes to resolve."""
    return incidents.incident_summary(_t(spark, data_dir, "breakdown_cases"))


def fleet_status_by_hour(spark: SparkSession, data_dir: str):
    """Per route, local date and hour, and reported status: valid events and vehicles reporting it."""
    return feed.fleet_status_by_hour(_t(spark, data_dir, "bus_changes"),
                                     _t(spark, data_dir, "buses", ["registration", "route_no"]))


def open_incidents(spark: SparkSession, data_dir: str):
    """Unresolved incidents with the vehicle's status after the change feed, and its own route."""
    buses_now = maintenance.apply_bus_changes(_t(spark, data_dir, "buses"), _t(spark, data_dir, "bus_changes"))
    return incidents.open_incidents(_t(spark, data_dir, "breakdown_cases"), buses_now,
                                    _t(spark, data_dir, "routes", ["route_no"]))


def pass_expiry_report(spark: SparkSession, data_dir: str):
    """Active passes per type and route after decision events, and those lapsed at the register's date.

    The register's date is the UTC date of its newest decision event.
    """
    changes = _t(spark, data_dir, "pass_changes")
    register = passes.apply_pass_changes(_t(spark, data_dir, "epasses"), changes)
    as_of = changes.select(utc_date(F.max("changed_at")).alias("d")).first()["d"]
    return passes.pass_expiry(register, as_of).withColumn("as_of", F.lit(as_of).cast("date"))
