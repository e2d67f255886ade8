"""The three passenger screens as whole-network jobs.

* :func:`live_board` — for every distinct search, the matched routes and their
  shown buses with headline flag, status text and load.
* :func:`route_detail` — for every route, the tracked bus with its time and
  state at each stop, load, seats left and fare.
* :func:`timetable_board` — for every route matching a text, its day slots
  with state, next-departure flag, 'now' divider and countdown.

The ``*_frame`` functions take DataFrames, so streaming jobs can run them on
each micro-batch's snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.clock import clock12, hhmm
from ..functions.text import strip_ws
from ..operators import board, catalog, schedule, search, tracking
from ..operators.trips import lit_
from ..session import checkpoint_root
from ..sources import load_table
from .reports import SERVICE_MINUTE

STOP_WINDOW, DEFAULT_WINDOW = 180, 60
BOARD_COLUMNS = ["window", "route_no", "bus_type", "from_stop", "to_stop", "registration", "departure_time", "arrival_time",
                 "status", "fallback", "is_primary", "badge", "departs_in", "pct", "band"]


# ------------------------------------------------------------------ live board


SEARCH_KEY = ["mode", "window", "rt", "from_t", "to_t"]


def keyed_requests(search_log: DataFrame) -> DataFrame:
    """Every logged request with what its board depends on: mode, look-ahead window and trimmed texts.

    A route text searches by number; otherwise two stop texts search stop
    order and termini; otherwise all routes are listed.  The window is 180
    minutes whenever both stops were given.  Texts that the mode ignores are
    blank, so requests with equal keys show the same board.
    """
    text = {name: F.coalesce(strip_ws(column), F.lit("")) for name, column in
            (("rt", "route_text"), ("from_t", "from_stop"), ("to_t", "to_stop"))}
    req = search_log.select("seq", *(c.alias(name) for name, c in text.items()))
    both = (F.length("from_t") > 0) & (F.length("to_t") > 0)
    req = req.withColumns({
        "mode": F.when(F.length("rt") > 0, F.lit("number")).when(both, F.lit("stops")).otherwise(F.lit("all")),
        "window": F.when(both, F.lit(STOP_WINDOW)).otherwise(F.lit(DEFAULT_WINDOW)),
    })
    used = F.col("mode") == "stops"
    return req.withColumns({c: F.when(used, F.col(c)).otherwise(F.lit("")) for c in ("from_t", "to_t")})


def distinct_searches(search_log: DataFrame) -> DataFrame:
    """One row per distinct search, named by the first request that made it."""
    return keyed_requests(search_log).groupBy(*SEARCH_KEY).agg(F.min("seq").alias("search"))


def search_routes(routes: DataFrame, stops: DataFrame, search_log: DataFrame) -> DataFrame:
    """Routes matched by each distinct search, with its mode and look-ahead window."""
    # Every branch below reads the searches; materialise them once in the shared checkpoint folder.
    checkpoint_root(search_log.sparkSession)
    req = distinct_searches(search_log).withColumnRenamed("search", "seq").checkpoint(eager=True)
    by_number = search.search_routes_by_number(
        routes, req.where(F.col("mode") == "number").select("seq", F.col("rt").alias("route_text")), None)
    by_stops = search.search_journeys(routes, stops, req.where(F.col("mode") == "stops").select("seq", "from_t", "to_t"))
    # Requests without texts are all one search, which lists every route once.
    unfiltered = req.where(F.col("mode") == "all").agg(F.min("seq")).scalar()
    by_all = (routes.where(F.col("route_no").isNotNull()).select("route_no").distinct()
              .withColumn("seq", unfiltered).where(F.col("seq").isNotNull()))
    matched = by_number.select("seq", "route_no").unionByName(by_stops.select("seq", "route_no")).unionByName(
        by_all.select("seq", "route_no"))
    # Matches outnumber searches by far; they pass by a hash table of the searches instead of being sorted.
    return matched.join(req.select("seq", "mode", "window").hint("shuffle_hash"), "seq").withColumnRenamed("seq", "search")


def route_board(buses: DataFrame, routes: DataFrame, now, windows=(DEFAULT_WINDOW, STOP_WINDOW)) -> DataFrame:
    """Per look-ahead window and known route: shown buses with headline flag, status and load.

    It depends on the route and window only, so it is computed once and
    joined to however many searches matched the route.
    """
    r = catalog.route_rows(routes).select("route_no", "bus_type", "capacity", "from_stop", "to_stop")
    each = buses.withColumn("window", F.explode(F.array(*[F.lit(w) for w in windows])))
    shown = board.display_buses(each, now, F.col("window"), keys=("route_no", "window"))
    shown = shown.join(r, "route_no")
    primary = board.primary_bus(shown, now, keys=("route_no", "window")).select(
        "route_no", "window", F.col("registration").alias("_primary"))
    out = shown.join(primary, ["route_no", "window"]).withColumn("is_primary", F.col("registration") == F.col("_primary"))
    out = out.withColumns({"departs_in": board.departs_in(now), "pct": board.measured_load()})
    return out.withColumns({"badge": board.badge(now), "band": board.board_band("pct")}).drop("_primary")


def boards_of_searches(matched: DataFrame, boards: DataFrame) -> DataFrame:
    """The boards of all routes that each search matches."""
    return matched.join(boards.hint("shuffle_hash"), ["route_no", "window"]).select("search", "mode", *BOARD_COLUMNS)


def board_rows(matched: DataFrame, buses: DataFrame, routes: DataFrame, now, bus_type: str | None = None,
               quick: str | None = None, route_text: str | None = None) -> DataFrame:
    """Board rows for searches already matched to routes (see :func:`search_routes`).

    The class filter always applies; then the ``seats`` or ``express`` quick
    filter, or else a route text the numbers must contain (ignoring case).
    """
    rows = boards_of_searches(matched, route_board(buses, routes, now))
    if bus_type:
        rows = rows.where(F.col("bus_type") == bus_type)
    if quick == "express":
        rows = rows.where(F.col("bus_type").isin(*board.EXPRESS_CLASSES))
    elif quick == "seats":
        keep = (rows.groupBy("search", "route_no").agg(F.bool_or(F.coalesce(
            (F.col("status") == "running") & (F.col("pct") < 85), F.lit(False))).alias("_ok")).where("_ok"))
        rows = rows.join(keep.select("search", "route_no"), ["search", "route_no"], "left_semi")
    elif route_text is not None and route_text.strip():
        rows = rows.where(F.lower("route_no").contains(route_text.strip().lower()))
    return rows


def live_board_frame(buses: DataFrame, routes: DataFrame, stops: DataFrame, search_log: DataFrame, now,
                     bus_type: str | None = None, quick: str | None = None,
                     route_text: str | None = None) -> DataFrame:
    """Board rows for every distinct search: search, route and shown bus."""
    return board_rows(search_routes(routes, stops, search_log), buses, routes, now, bus_type, quick, route_text)


def live_board(spark: SparkSession, data_dir: str, now: int = SERVICE_MINUTE, bus_type: str | None = None,
               quick: str | None = None, route_text: str | None = None) -> DataFrame:
    """Live board for every distinct search at minute ``now``, optionally filtered as on the screen.

    Riders repeat each other's searches, so a board is built once per search;
    :func:`live_board_searches` tells which one each request shows.
    """
    return live_board_frame(
        load_table(spark, data_dir, "buses"), load_table(spark, data_dir, "routes"),
        load_table(spark, data_dir, "bus_stops", ["id", "route_no", "stop_index", "stop_name", "city"]),
        load_table(spark, data_dir, "search_log"), now, bus_type, quick, route_text)


def live_board_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The search whose live board answers each logged request."""
    log = load_table(spark, data_dir, "search_log")
    return keyed_requests(log.distinct()).join(distinct_searches(log), SEARCH_KEY).select("seq", "search")


# ------------------------------------------------------------------ route tracker


def route_detail_frame(buses: DataFrame, routes: DataFrame, stops: DataFrame, now,
                       pinned: DataFrame | None = None) -> DataFrame:
    """One row per route and stop with the tracked bus's time and state; bare routes keep one row."""
    base_fare, fee = catalog.fare_parts()
    r = catalog.route_rows(routes).select("route_no", "capacity", (base_fare + fee).alias("fare"))
    tracked = tracking.with_delayed_minutes(tracking.select_bus(
        buses, now, pinned, ["departure_time", "arrival_time", "status", "seats_occupied", "delay_mins"]))
    fleet = tracking.fleet_activity(buses, now).select(
        "route_no", F.col("total").alias("fleet_total"), F.col("active").alias("fleet_active"),
        F.col("completed").alias("fleet_completed"))
    has_bus = F.col("registration").isNotNull()
    rt = (r.join(tracked, "route_no", "left").join(fleet, "route_no", "left")
          .join(catalog.stop_counts(stops), "route_no", "left")
          .withColumn("n", F.coalesce("n", F.lit(tracking.ASSUMED_STOPS)).cast("long"))
          .withColumns({"position": F.coalesce(tracking.position_expr(now), F.lit(1)), "phase": tracking.phase(now),
                        "pct": F.when(has_bus, tracking.estimated_load(now)).otherwise(F.lit(0))}))
    load = tracking.load_details()
    rt = rt.withColumns(load | {c: F.when(has_bus, load[c]) for c in ("source", "advice")})
    s = stops.select(F.col("id").alias("stop_id"), "route_no", "stop_index", "stop_name")
    j = rt.join(s, "route_no", "left")
    minute = F.when(F.col("registration").isNotNull() & F.col("stop_id").isNotNull(),
                    tracking.scheduled_minute(F.col("stop_index"), F.col("n")))
    j = j.withColumn("minute", minute)
    time_text = (F.when(F.col("stop_id").isNull(), F.lit(None))
                 .when(F.col("registration").isNull(), F.lit("--:--"))
                 .when(F.col("n") <= 1, hhmm("dep")).otherwise(hhmm("minute")))
    state = (F.when(F.col("stop_id").isNull(), F.lit(None))
             .when(F.col("stop_index") < F.col("position"), F.lit("passed"))
             .when(F.col("stop_index") == F.col("position"), F.lit("current"))
             .otherwise(F.lit("upcoming")))
    return j.withColumns({"time_text": time_text, "state": state,
                          "is_last": F.col("stop_index") == F.col("last_index")}).select(
        "route_no", "registration", "tier", "phase", "position", "n", "stop_id", "stop_index", "stop_name",
        "minute", "time_text", "state", "is_last", "pct", "seats_left", "source", "advice", "fare", "fleet_total",
        "fleet_active", "fleet_completed")


def route_detail(spark: SparkSession, data_dir: str, now: int = SERVICE_MINUTE) -> DataFrame:
    """Tracker rows for every route at minute ``now``, with no pinned bus."""
    return route_detail_frame(load_table(spark, data_dir, "buses"), load_table(spark, data_dir, "routes"),
                              load_table(spark, data_dir, "bus_stops"), now)


# ------------------------------------------------------------------ timetable


def timetable_frame(routes: DataFrame, buses: DataFrame, timetable: DataFrame, now,
                    matching: DataFrame | None = None) -> DataFrame:
    """Every slot of the chosen routes with state, text, next flag, divider, countdown and labels."""
    slots = schedule.day_schedule(routes, buses, timetable)
    if matching is not None:
        slots = slots.join(matching.select("route_no").distinct(), "route_no", "left_semi")
    st = schedule.slot_states(slots, now)
    nxt = schedule.next_departure(slots, now).select("route_no", F.col("slot_id").alias("_next"))
    div = schedule.now_dividers(slots, now).select("slot_id", F.lit(True).alias("divider"))
    short, _ = schedule.countdown_texts(F.col("dep") - lit_(now))
    r = catalog.route_rows(routes).select("route_no", "bus_type", "from_stop", "to_stop")
    out = (st.join(nxt, "route_no", "left").join(div, "slot_id", "left").join(r, "route_no", "left")
           .withColumns({"is_next": F.coalesce(F.col("slot_id") == F.col("_next"), F.lit(False)),
                         "divider": F.coalesce("divider", F.lit(False)),
                         "countdown": short,
                         "dep12": clock12("departure_time"), "arr12": clock12("arrival_time"),
                         "class_label": schedule.class_label("bus_type"),
                         "from_short": schedule.short_stop_name("from_stop"),
                         "to_short": schedule.short_stop_name("to_stop")}))
    return out.select("route_no", "slot_id", "departure_time", "arrival_time", "days", "state", "text", "is_next",
                      "divider", "countdown", "dep12", "arr12", "class_label", "from_short", "to_short")


def timetable_board(spark: SparkSession, data_dir: str, now: int = SERVICE_MINUTE, text: str = "") -> DataFrame:
    """Timetable rows of every route whose number or termini contain ``text`` (all routes for '')."""
    routes = load_table(spark, data_dir, "routes")
    matching = search.routes_matching(routes, text)
    return timetable_frame(routes, load_table(spark, data_dir, "buses"), load_table(spark, data_dir, "timetable"),
                           now, matching)
