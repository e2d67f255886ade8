"""Streams give the batch answer after restarts, replays and reordering."""

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest

from transit_analytics.operators import maintenance, passes, search
from transit_analytics.sources import load_table
from transit_analytics.streaming import buses as bus_streams
from transit_analytics.streaming import passes as pass_streams
from transit_analytics.streaming import searches as search_streams
from transit_analytics.streaming.sinks import latest_batch, whole_batches

from .compare import data_dir, rows_of_spark


def _split_feed(src: str, dst: str, feed: str, static: tuple[str, ...]) -> list[tuple[str, object]]:
    """Copy static tables and cut the feed into three parts, the last one replaying the first reversed."""
    for t in static:
        shutil.copy(os.path.join(src, f"{t}.parquet"), os.path.join(dst, f"{t}.parquet"))
    table = pq.read_table(os.path.join(src, f"{feed}.parquet"))
    n = table.num_rows
    parts = [table.slice(0, n // 2), table.slice(n // 2), table.slice(0, n // 2).take(list(range(n // 2 - 1, -1, -1)))]
    return [(os.path.join(dst, f"{feed}-{i}.parquet"), p) for i, p in enumerate(parts)]


def _publish(part) -> None:
    """Land one part of the feed as a new file."""
    name, table = part
    pq.write_table(table, name)


CASES = {
    "pass_status_stream": ("pass_changes", ("epasses",)),
    "bus_state_stream": ("bus_changes", ("buses",)),
    "recent_searches_stream": ("search_log", ()),
}


def _batch_answer(spark, name, folder):
    if name == "pass_status_stream":
        known = load_table(spark, folder, "epasses", ["pass_id"])
        ev = load_table(spark, folder, "pass_changes").join(known, "pass_id", "left_semi")
        latest = passes.latest_pass_events(ev)
        from pyspark.sql import functions as F
        return latest.select("pass_id", "status",
                             F.when(F.col("status").isin("active", "rejected"), F.col("changed_at")).alias("decided_at"),
                             "events")
    if name == "bus_state_stream":
        b = maintenance.apply_bus_changes(load_table(spark, folder, "buses"), load_table(spark, folder, "bus_changes"))
        return b.select("registration", *maintenance.BUS_CHANGE_COLUMNS)
    return search.recent_searches(load_table(spark, folder, "search_log"))


JOB = {
    "pass_status_stream": pass_streams.pass_status_stream,
    "bus_state_stream": bus_streams.bus_state_stream,
    "recent_searches_stream": search_streams.recent_searches_stream,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_stream_restart_and_replay(spark, name):
    feed, static = CASES[name]
    src = data_dir("sf0.01")
    work = tempfile.mkdtemp(prefix="transit-stream-test-")
    folder = os.path.join(work, "data")
    os.makedirs(folder)
    files = _split_feed(src, folder, feed, static)
    out = os.path.join(work, "out")
    _publish(files[0])
    first = rows_of_spark(JOB[name](spark, folder, out_dir=out))
    assert first, "the first half of the feed gives a result"
    _publish(files[1])
    _publish(files[2])
    resumed = rows_of_spark(JOB[name](spark, folder, out_dir=out))
    again = rows_of_spark(JOB[name](spark, folder, out_dir=out))
    fresh = rows_of_spark(JOB[name](spark, folder, out_dir=os.path.join(work, "fresh")))
    want = rows_of_spark(_batch_answer(spark, name, src))
    assert resumed == want
    assert again == want
    assert fresh == want


def _local_minute(ts):
    import datetime as dt
    local = ts.replace(tzinfo=dt.timezone.utc).astimezone(dt.timezone(dt.timedelta(hours=5, minutes=30)))
    return local.hour * 60 + local.minute


@pytest.mark.parametrize("screen", ["live_board_stream", "route_detail_stream"])
def test_live_screens_equal_the_batch_screen_at_the_feed_clock(spark, screen):
    from pyspark.sql import functions as F

    from transit_analytics.plans import screens

    src = data_dir("sf0.01")
    work = tempfile.mkdtemp(prefix="transit-screen-test-")
    folder = os.path.join(work, "data")
    os.makedirs(folder)
    files = _split_feed(src, folder, "bus_changes", ("buses", "routes", "bus_stops", "search_log"))
    for f in files:
        _publish(f)
    job = getattr(bus_streams, screen)
    got = job(spark, folder, out_dir=os.path.join(work, "out"))
    buses = load_table(spark, src, "buses")
    changes = load_table(spark, src, "bus_changes")
    valid = changes.join(buses.select("registration"), "registration", "left_semi").where(
        maintenance.bus_event_problem().isNull())
    now = _local_minute(valid.agg(F.max("changed_at")).first()[0])
    snapshot = maintenance.apply_bus_changes(buses, changes)
    if screen == "live_board_stream":
        want = screens.live_board_frame(snapshot, load_table(spark, src, "routes"),
                                        load_table(spark, src, "bus_stops"), load_table(spark, src, "search_log"), now)
    else:
        want = screens.route_detail_frame(snapshot, load_table(spark, src, "routes"),
                                          load_table(spark, src, "bus_stops"), now)
    assert set(got.select("tick").distinct().collect()[0]) == {now}
    assert rows_of_spark(got.select(*want.columns)) == rows_of_spark(want)


def test_a_feed_landing_folder_is_streamed_file_by_file(spark):
    src = data_dir("sf0.01")
    work = tempfile.mkdtemp(prefix="transit-landing-test-")
    folder = os.path.join(work, "data")
    landing = os.path.join(folder, "pass_changes.parquet")
    os.makedirs(landing)
    shutil.copy(os.path.join(src, "epasses.parquet"), os.path.join(folder, "epasses.parquet"))
    table = pq.read_table(os.path.join(src, "pass_changes.parquet"))
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), os.path.join(landing, "part-0.parquet"))
    out = os.path.join(work, "out")
    pass_streams.pass_status_stream(spark, folder, out_dir=out)
    pq.write_table(table.slice(half), os.path.join(landing, "part-1.parquet"))
    got = rows_of_spark(pass_streams.pass_status_stream(spark, folder, out_dir=out))
    assert got == rows_of_spark(_batch_answer(spark, "pass_status_stream", src))


def test_continuous_run_reaches_the_batch_answer(spark):
    src = data_dir("sf0.01")
    work = tempfile.mkdtemp(prefix="transit-continuous-test-")
    queries = pass_streams.start_pass_status(spark, src, out_dir=work, trigger="1 second")
    try:
        for q in queries:
            q.processAllAvailable()
    finally:
        for q in queries:
            q.stop()
    got = rows_of_spark(pass_streams.current_pass_status(spark, src, out_dir=work))
    assert got == rows_of_spark(_batch_answer(spark, "pass_status_stream", src))


def test_an_event_log_stores_each_event_once(spark):
    from pyspark.sql import functions as F

    from transit_analytics.streaming.sinks import EventLog

    log = EventLog(spark, os.path.join(tempfile.mkdtemp(prefix="transit-log-test-"), "events"))

    def batch(*events):
        rows = spark.createDataFrame(events, "seq long, at string")
        return rows.select("seq", F.to_timestamp("at").alias("changed_at"))

    first = [(1, "2026-01-01 10:00:00"), (1, "2026-01-01 10:00:00"), (2, "2026-01-02 10:00:00"), (None, None)]
    for _ in range(2):  # a batch that is retried returns the same events
        assert sorted(r.seq or 0 for r in log(batch(*first), 0).collect()) == [0, 1, 2]
    assert [r.seq for r in log(batch((3, "2026-01-02 09:00:00"), *first), 1).collect()] == [3]
    assert sorted(r.seq or 0 for r in log.stored().collect()) == [0, 1, 2, 3]


def test_slot_stream_skips_no_minute_between_batches(spark):
    src = data_dir("sf0.001")
    work = tempfile.mkdtemp(prefix="transit-slot-changes-test-")
    folder = os.path.join(work, "data")
    os.makedirs(folder)
    files = _split_feed(src, folder, "bus_changes", ("buses", "routes", "timetable"))
    for part in files:
        _publish(part)
        bus_streams.slot_state_stream(spark, folder, out_dir=f"{work}/steps")
    steps = rows_of_spark(bus_streams.slot_state_changes(spark, folder, f"{work}/steps"))
    bus_streams.slot_state_stream(spark, folder, out_dir=f"{work}/once")
    assert steps == rows_of_spark(bus_streams.slot_state_changes(spark, folder, f"{work}/once"))
    assert len({(r[3], r[4]) for r in steps}) > 100


def test_screens_move_with_ticks_while_no_vehicle_reports(spark):
    src = data_dir("sf0.001")
    work = tempfile.mkdtemp(prefix="transit-ticks-test-")
    folder = os.path.join(work, "ticks")

    def tick(name: str, at: str) -> None:
        spark.sql(f"select timestamp'{at}' as timestamp").write.parquet(os.path.join(work, name))
        os.makedirs(folder, exist_ok=True)
        for part in os.listdir(os.path.join(work, name)):
            if part.startswith("part-"):
                shutil.copy(os.path.join(work, name, part), folder)

    screens = [(bus_streams.start_route_detail, lambda out: bus_streams.current_screen(spark, src, "route_detail_stream", None, out)),
               (bus_streams.start_slot_states, lambda out: bus_streams.current_slot_states(spark, src, out))]
    for name, at in (("first", "2026-04-01 06:00:00"), ("second", "2026-04-01 06:07:00")):  # later than every event
        tick(name, at)
        for number, (start, current) in enumerate(screens):
            out = os.path.join(work, f"out-{number}")
            for query in start(spark, src, out_dir=out, ticks=spark.readStream.schema("timestamp timestamp").parquet(folder)):
                query.awaitTermination()
            rows = current(out).select("tick").distinct().collect()
            assert [r.tick for r in rows] == [_local_minute(spark.sql(f"select timestamp'{at}'").first()[0])]


def test_a_retried_screen_is_read_from_its_last_whole_attempt(spark, tmp_path):
    path = str(tmp_path / "screen")
    write = whole_batches(spark, path)
    for batch_id, rows in ((0, 3), (10, 5), (10, 5), (2, 7)):
        write(spark.range(rows), batch_id)
    (tmp_path / "screen" / "batch_id=10.2").mkdir()  # cut short: without a success marker
    latest = latest_batch(spark, path)
    assert sorted((r.id, r.batch_id) for r in latest.collect()) == [(i, 10) for i in range(5)]
    assert "Aggregate" not in latest._jdf.queryExecution().executedPlan().toString()
