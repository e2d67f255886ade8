"""The vehicle feed as a stream: the live bus snapshot and the screens built on it.

The snapshot has one row per vehicle: for each changeable column the newest
``(changed_at, seq, value)`` set by a valid event.  Maxima are
idempotent, so repeated or replayed events need no deduplication state, and
a late event never replaces a newer value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.clock import MINUTES_PER_DAY, local_wall_clock
from ..operators import maintenance, schedule
from ..operators.feed import with_reason
from ..sources import load_table, read_stream
from ..plans.screens import BOARD_COLUMNS, boards_of_searches, route_board, route_detail_frame, search_routes
from ..session import checkpoint_root
from .sinks import EventLog, SnapshotSink, append_batches, latest_batch, run_to_end, start, stream_dir, whole_batches

COLUMNS = maintenance.BUS_CHANGE_COLUMNS
# Clock ticks enter the feed as events of this registration, which set nothing but the time.
CLOCK = ""


def combine_bus_values(fleet: DataFrame):
    """Merges new events into the stored state of the vehicles in ``fleet``.

    Events are combined before the join, so a vehicle that reports very often
    reaches it as one row.
    """
    fleet = fleet.select("registration").distinct()

    def merge(stored: DataFrame | None, events: DataFrame) -> DataFrame:
        valid = events.where(maintenance.bus_event_problem().isNull())
        values = [F.max(F.when(F.col(c).isNotNull(), F.struct("changed_at", "seq", F.col(c).alias("value")))).alias(c) for c in COLUMNS]
        new = valid.groupBy("registration").agg(*values, F.max("changed_at").alias("seen_at")).join(fleet, "registration", "left_semi")
        if stored is None:
            return new
        return stored.select(new.columns).unionByName(new).groupBy("registration").agg(*(F.max(c).alias(c) for c in new.columns[1:]))

    return merge


def _bus_state(spark: SparkSession, out: str, fleet: DataFrame) -> SnapshotSink:
    return SnapshotSink(spark, f"{out}/state", ["registration"], combine_bus_values(fleet))


def current_buses(buses: DataFrame, latest: DataFrame) -> DataFrame:
    """Stored buses overlaid with the newest values from the state rows."""
    return maintenance.merge_bus_values(buses, latest.select("registration", *COLUMNS))


def start_bus_state(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                    trigger: str | None = None) -> list[StreamingQuery]:
    """Start the snapshot upsert; ignored events are stored once each in ``quarantine`` with their reason."""
    out, buses = stream_dir(spark, "bus_state_stream", data_dir, out_dir), load_table(spark, data_dir, "buses")
    state, quarantine = _bus_state(spark, out, buses), EventLog(spark, f"{out}/quarantine")

    def update(batch: DataFrame, batch_id: int) -> None:
        state(batch, batch_id)
        quarantine(batch.where(F.col("reason").isNotNull()), batch_id)

    events = with_reason(read_stream(spark, data_dir, "bus_changes"), buses)
    return [start(events.writeStream.foreachBatch(update), f"{out}/_checkpoint", trigger)]


def current_bus_state(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The bus snapshot: stored buses overlaid with the newest valid values from the feed."""
    out, buses = stream_dir(spark, "bus_state_stream", data_dir, out_dir), load_table(spark, data_dir, "buses")
    latest = _bus_state(spark, out, buses).latest()
    cur = buses if latest is None else current_buses(buses, latest)
    return cur.select("registration", *COLUMNS)


def bus_state_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Upsert the vehicle feed into the bus snapshot as a stream and return the snapshot table.

    Ignored events (invalid values, unknown vehicles) go to a quarantine with their reason.
    """
    run_to_end(start_bus_state(spark, data_dir, out_dir))
    return current_bus_state(spark, data_dir, out_dir)


def local_minute(ts: F.Column) -> F.Column:
    local = local_wall_clock(ts)
    return F.hour(local) * 60 + F.minute(local)


def start_screen(spark: SparkSession, data_dir: str, job: str, build, out_dir: str | None = None,
                 trigger: str | None = None, ticks: DataFrame | None = None) -> list[StreamingQuery]:
    """Keep a screen current: per micro-batch, refresh the bus snapshot and rebuild the screen at the newest time seen.

    ``build(buses, now)`` returns the screen, each row once, for a bus snapshot and a local
    minute; each rebuilt screen gets a folder of its own.  ``ticks`` is a stream
    with a column ``timestamp``, such as Spark's ``rate`` source, that moves the
    clock while no vehicle reports; without it time stands still between events.
    A stream started with ticks needs them again when it resumes.
    """
    out = stream_dir(spark, job, data_dir, out_dir)
    screens = whole_batches(spark, f"{out}/screen")
    buses = load_table(spark, data_dir, "buses")
    feed, fleet = read_stream(spark, data_dir, "bus_changes"), buses.select("registration")
    if ticks is not None:
        feed = feed.unionByName(ticks.select(F.lit(CLOCK).alias("registration"), F.col("timestamp").alias("changed_at")),
                                allowMissingColumns=True)
        fleet = fleet.union(spark.createDataFrame([(CLOCK,)], fleet.schema))
    state = _bus_state(spark, out, fleet)

    def refresh(batch: DataFrame, batch_id: int) -> None:
        state(batch, batch_id)
        snapshot = state.version(batch_id)
        # The clock is the newest event seen for any vehicle, so it never moves back.
        clock = snapshot.agg(F.max("seen_at").alias("t")).select(local_minute(F.col("t")).alias("m")).first()
        if clock is None or clock["m"] is None:
            return
        now = int(clock["m"])
        screens(build(current_buses(buses, snapshot), now).withColumn("tick", F.lit(now)), batch_id)

    return [start(feed.writeStream.foreachBatch(refresh), f"{out}/_checkpoint", trigger)]


def current_screen(spark: SparkSession, data_dir: str, job: str, build, out_dir: str | None = None) -> DataFrame:
    """The newest rebuilt screen; before any event, the screen of the stored buses at minute 0 without rows."""
    out = stream_dir(spark, job, data_dir, out_dir)
    screen = latest_batch(spark, f"{out}/screen")
    if screen is None:
        empty = build(load_table(spark, data_dir, "buses"), 0).limit(0)
        return empty.withColumns({"tick": F.lit(None).cast("int"), "batch_id": F.lit(None).cast("long")})
    return screen


def _board_builder(spark: SparkSession, data_dir: str):
    """Screen builder for the live board.

    Which routes each logged search matches depends on neither buses nor
    time, so it is computed once, materialised, and only the per-route board
    is rebuilt each micro-batch.
    """
    routes = load_table(spark, data_dir, "routes")
    stops = load_table(spark, data_dir, "bus_stops", ["id", "route_no", "stop_index", "stop_name", "city"])
    log = load_table(spark, data_dir, "search_log")
    checkpoint_root(spark)
    matched = search_routes(routes, stops, log).checkpoint(eager=True)
    # A search matches a route once, so distinct boards of routes give distinct rows.
    return lambda buses, now: boards_of_searches(matched, route_board(buses, routes, now).select(*BOARD_COLUMNS).distinct())


def _tracker_builder(spark: SparkSession, data_dir: str, pinned: DataFrame | None):
    routes = load_table(spark, data_dir, "routes")
    stops = load_table(spark, data_dir, "bus_stops")
    return lambda buses, now: route_detail_frame(buses, routes, stops, now, pinned).distinct()


def start_live_board(spark: SparkSession, data_dir: str, out_dir: str | None = None, trigger: str | None = None,
                     ticks: DataFrame | None = None) -> list[StreamingQuery]:
    """Start keeping every logged search's live board current."""
    return start_screen(spark, data_dir, "live_board_stream", _board_builder(spark, data_dir), out_dir, trigger, ticks)


def live_board_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keep every logged search's live board current as buses change and the feed's clock advances."""
    build = _board_builder(spark, data_dir)
    run_to_end(start_screen(spark, data_dir, "live_board_stream", build, out_dir))
    return current_screen(spark, data_dir, "live_board_stream", build, out_dir)


def start_route_detail(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       pinned: DataFrame | None = None, trigger: str | None = None,
                       ticks: DataFrame | None = None) -> list[StreamingQuery]:
    """Start keeping every route's tracker current; the tracked bus is chosen again each batch unless pinned."""
    return start_screen(spark, data_dir, "route_detail_stream", _tracker_builder(spark, data_dir, pinned), out_dir,
                        trigger, ticks)


def route_detail_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        pinned: DataFrame | None = None) -> DataFrame:
    """Keep every route's tracker current; the tracked bus is chosen again each batch unless pinned."""
    build = _tracker_builder(spark, data_dir, pinned)
    run_to_end(start_screen(spark, data_dir, "route_detail_stream", build, out_dir))
    return current_screen(spark, data_dir, "route_detail_stream", build, out_dir)


def _day_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    return schedule.day_schedule(load_table(spark, data_dir, "routes"), load_table(spark, data_dir, "buses"),
                                 load_table(spark, data_dir, "timetable"))


def _slot_screen(slots: DataFrame, now: int) -> DataFrame:
    return schedule.slot_states(slots, now).select("slot_id", "route_no", "state", "text", F.lit(now).alias("tick")).distinct()


def local_minute_number(ts: F.Column) -> F.Column:
    """Minutes of local time since 1970."""
    return F.unix_date(F.to_date(local_wall_clock(ts))).cast("long") * MINUTES_PER_DAY + local_minute(ts)


def advance_clock(stored: DataFrame | None, minutes: DataFrame) -> DataFrame:
    """``previous, newest``: the clock before and after a batch of ``minutes``; it never moves back."""
    new = minutes.agg((F.min("minute") - 1).alias("previous"), F.max("minute").alias("newest"))
    if stored is None:
        return new
    return (new.withColumn("previous", F.lit(None).cast("long"))
            .unionByName(stored.select(F.coalesce("newest", "previous").alias("previous"), "newest"))
            .agg(F.max("previous").alias("previous"), F.max("newest").alias("newest")))


def slot_changes_between(day_changes: DataFrame, after: int, until: int) -> DataFrame:
    """State changes at every minute later than ``after`` and up to ``until``."""
    day = F.explode(F.sequence(F.lit(after // MINUTES_PER_DAY), F.lit(until // MINUTES_PER_DAY)))
    at = F.col("day") * MINUTES_PER_DAY + F.col("minute")
    return (day_changes.withColumn("day", day).where((at > after) & (at <= until))
            .select("slot_id", "route_no", "state", F.date_from_unix_date(F.col("day").cast("int")).alias("local_date"), "minute"))


def start_slot_states(spark: SparkSession, data_dir: str, out_dir: str | None = None, trigger: str | None = None,
                      ticks: DataFrame | None = None) -> list[StreamingQuery]:
    """Start reclassifying the fixed day schedule at every minute that the local clock passes.

    The clock is the newest time in the vehicle feed and in ``ticks``, as in
    ``start_screen``.  Each batch writes the states at its newest minute, and
    the changes of all minutes since the batch before it.
    """
    out = stream_dir(spark, "slot_state_stream", data_dir, out_dir)
    checkpoint_root(spark)
    # The schedule does not change while the clock ticks: derive it once.
    slots = _day_slots(spark, data_dir).checkpoint(eager=True)
    day_changes = schedule.slot_changes(slots).checkpoint(eager=True)
    clock = SnapshotSink(spark, f"{out}/clock", ["newest"], advance_clock)
    states, changes = whole_batches(spark, f"{out}/states"), append_batches(f"{out}/changes")

    def tick(batch: DataFrame, batch_id: int) -> None:
        clock(batch.select(local_minute_number(F.col("changed_at")).alias("minute")), batch_id)
        at = clock.version(batch_id).first()
        if at is None or at["newest"] is None:
            return
        after = at["newest"] - 1 if at["previous"] is None else at["previous"]
        changes(slot_changes_between(day_changes, after, at["newest"]), batch_id)
        states(_slot_screen(slots, at["newest"] % MINUTES_PER_DAY), batch_id)

    feed = read_stream(spark, data_dir, "bus_changes").select("changed_at")
    if ticks is not None:
        feed = feed.union(ticks.select("timestamp"))
    return [start(feed.writeStream.foreachBatch(tick), f"{out}/_checkpoint", trigger)]


def slot_state_changes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every change of a slot's state that the started stream has seen, by local date and minute."""
    return spark.read.parquet(f"{stream_dir(spark, 'slot_state_stream', data_dir, out_dir)}/changes").drop("batch_id").dropDuplicates()


def current_slot_states(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Slot states at the newest tick; without rows before any event."""
    out = stream_dir(spark, "slot_state_stream", data_dir, out_dir)
    states = latest_batch(spark, f"{out}/states")
    if states is None:
        return _slot_screen(_day_slots(spark, data_dir), 0).limit(0).withColumn("batch_id", F.lit(None).cast("long"))
    return states


def slot_state_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Reclassify the fixed day schedule at each tick of the vehicle feed's local clock."""
    run_to_end(start_slot_states(spark, data_dir, out_dir))
    return current_slot_states(spark, data_dir, out_dir)
