"""Worked examples of the network rules, on small tables built here."""

import datetime as dt

from transit_analytics.functions.clock import clock12, duration_text, minutes_of_day
from transit_analytics.operators import board, catalog, maintenance, passes, search

from .helpers import bus, minutes, route, stops, table


def one(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_minutes_of_day_accepts_loose_times(spark):
    texts = ["06:05", "6:5", "06:05:00", " 06:30", "30:05", "06.05", "", None, "ab:10", "6:", " "]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(minutes_of_day("t")).collect()]
    assert got == [365, 365, 365, 390, 1805, None, 0, 0, None, None, None]


def test_twelve_hour_clock_and_durations(spark):
    df = spark.createDataFrame([("00:05", 45), ("12:30", 60), ("13:07", 75), ("", 125), ("x", 0)], "t string, d int")
    got = df.select(clock12("t").alias("c"), duration_text("d").alias("d")).collect()
    assert [tuple(r) for r in got] == [("12:05 AM", "45 min"), ("12:30 PM", "1h"), ("1:07 PM", "1h 15min"),
                                       ("--", "2h 5min"), (None, "0 min")]


def test_measured_load_rounds_like_the_board(spark):
    cases = [(23, 40, 57, "Available"), (34, 40, 85, "Almost Full"), (36, 60, 60, "Filling Up"),
             (0, 40, 0, "Empty"), (50, 40, 100, "Almost Full"), (1, 0, None, None)]
    b = table(spark, "buses", [bus(f"B{i}", f"R{i}", "06:00", "07:00", seats=s) for i, (s, _, _, _) in enumerate(cases)])
    r = table(spark, "routes", [route(f"R{i}", capacity=c) for i, (_, c, _, _) in enumerate(cases)])
    got = dict((reg, (p, band)) for reg, p, band in one(board.measured_occupancy(b, r), "registration", "pct", "band"))
    assert [got[f"B{i}"] for i in range(len(cases))] == [(p, band) for _, _, p, band in cases]


def test_relevance_window_edges(spark):
    b = table(spark, "buses", [bus("B1", "R1", "07:20", "08:00"), bus("B2", "R1", "07:21", "08:00")])
    assert one(board.relevant_buses(b, minutes("06:20"), 60), "registration") == [("B1",)]


def test_after_midnight_trip_falls_back_and_reads_completed(spark):
    b = table(spark, "buses", [bus("B1", "R1", "23:15", "00:20")])
    now = minutes("23:00")
    assert board.relevant_buses(b, now).count() == 0
    shown = board.display_buses(b, now)
    assert one(shown, "registration", "fallback") == [("B1", True)]
    assert one(board.trip_status(b, now), "badge") == [("COMPLETED",)]


def test_fallback_shows_next_two_departures(spark):
    b = table(spark, "buses", [bus("B1", "22C", "05:00", "06:00", status="depot"),
                               bus("B2", "22C", "06:00", "07:00", status="depot"),
                               bus("B3", "22C", "07:00", "08:00", status="depot")])
    shown = board.display_buses(b, minutes("03:00"), 60)
    assert sorted(one(shown, "registration")) == [("B1",), ("B2",)]


def test_express_quick_filter_ignores_route_text(spark):
    b = table(spark, "buses", [bus("B1", "E1", "06:10", "07:00"), bus("B2", "L1", "06:10", "07:00"),
                               bus("B3", "O1", "06:10", "07:00")])
    r = table(spark, "routes", [route("E1", bus_type="metro_express"), route("L1", bus_type="metro_luxury"),
                                route("O1")])
    shown = board.display_buses(b, minutes("06:20"))
    kept = board.filter_board(shown, r, quick="express", route_text="zzz")
    assert sorted(one(kept, "route_no")) == [("E1",), ("L1",)]


def test_primary_bus_prefers_mid_trip_then_next(spark):
    b = table(spark, "buses", [bus("B1", "R1", "05:30", "06:35"), bus("B2", "R1", "06:00", "06:40", status="delayed"),
                               bus("B3", "R1", "07:00", "07:40")])
    now = minutes("06:20")
    p = board.primary_bus(board.display_buses(b, now), now)
    assert one(p, "registration", "tier") == [("B1", 1)]


def test_number_search_treats_underscore_as_wildcard_but_text_search_does_not(spark):
    r = table(spark, "routes", [route("900R"), route("90R")])
    req = spark.createDataFrame([(1, "9_0")], "seq long, route_text string")
    assert one(search.search_routes_by_number(r, req), "route_no") == [("900R",)]
    assert search.search_routes_by_text(r, req).count() == 0


def test_identity_numbers_are_counted_as_stored(spark):
    # Made-up identity numbers for the test.
    apps = table(spark, "pass_applications", [
        {"application_id": 1, "aadhaar": "12345678901", "pass_type": "daily"},
        {"application_id": 2, "aadhaar": "123456789012", "pass_type": "daily"},
        {"application_id": 3, "aadhaar": "1234567890123", "pass_type": "daily"},
        {"application_id": 4, "aadhaar": None, "pass_type": "daily"}])
    got = sorted(one(passes.validate_applications(apps), "application_id", "valid", "reason"))
    assert got == [(1, False, "identity_short"), (2, True, None), (3, True, None), (4, False, "identity_missing")]


def test_daily_pass_is_valid_thirty_days_from_the_utc_date(spark):
    # Made-up applicant for the test.
    apps = table(spark, "pass_applications", [{
        "application_id": 7, "holder_name": "Test Rider", "aadhaar": "999988887777", "mobile": "0000000000",
        "pass_type": "daily", "route": "900R", "payment": "upi_autopay",
        "submitted_at": dt.datetime(2024, 1, 15, 20, 0)}])
    p = passes.issue_passes(apps).collect()[0]
    assert (p.pass_id, p.amount, p.valid_from, p.valid_until, p.aadhaar_last4, p.auto_renewal) == (
        "CTP-2024-RVP-0040007", 50, dt.date(2024, 1, 15), dt.date(2024, 2, 14), "7777", True)


def test_recent_searches_keep_latest_distinct_pairs(spark):
    t0 = dt.datetime(2026, 1, 1, 8)
    pairs = [("A", "1"), ("B", "1"), ("C", "1"), ("A", "1"), ("D", "1")]
    log = spark.createDataFrame(
        [(i, 5, f, t, None, t0 + dt.timedelta(minutes=i)) for i, (f, t) in enumerate(pairs)] + [(0, 5, "A", "1", None, t0)],
        "seq long, user_id long, from_stop string, to_stop string, route_text string, searched_at timestamp")
    got = sorted(one(search.recent_searches(log), "rank", "from_stop"))
    assert got == [(1, "D"), (2, "A"), (3, "C")]


def test_late_pending_does_not_replace_newer_active(spark):
    ch = spark.createDataFrame([(1, "P1", "active", dt.datetime(2026, 1, 1, 10, 5)),
                                (2, "P1", "pending", dt.datetime(2026, 1, 1, 10, 0)),
                                (2, "P1", "pending", dt.datetime(2026, 1, 1, 10, 0)),
                                (3, "P1", "Active", dt.datetime(2026, 1, 1, 11, 0))],
                               "seq long, pass_id string, status string, changed_at timestamp")
    got = passes.latest_pass_events(ch).collect()[0]
    assert (got.status, got.changed_at, got.events) == ("active", dt.datetime(2026, 1, 1, 10, 5), 2)


def test_late_vehicle_events_never_overwrite_newer_values(spark):
    b = table(spark, "buses", [bus("B1", "R1", "06:00", "07:00", seats=5)])
    ch = table(spark, "bus_changes", [
        {"seq": 1, "registration": "B1", "changed_at": dt.datetime(2026, 1, 1, 10), "seats_occupied": 20},
        {"seq": 2, "registration": "B1", "changed_at": dt.datetime(2026, 1, 1, 9), "seats_occupied": 30,
         "status": "delayed"},
        {"seq": 3, "registration": "B1", "changed_at": dt.datetime(2026, 1, 1, 11), "seats_occupied": -1},
        {"seq": 4, "registration": "B1", "changed_at": dt.datetime(2026, 1, 1, 12), "status": "lost"},
        {"seq": 5, "registration": "ZZ", "changed_at": dt.datetime(2026, 1, 1, 12), "status": "running"}])
    got = maintenance.apply_bus_changes(b, ch).collect()
    assert [(r.registration, r.status, r.seats_occupied) for r in got] == [("B1", "delayed", 20)]


def test_insert_ignore_keeps_existing_rows_and_appends_keyless_tables(spark):
    r = table(spark, "routes", [route("R1", rid="a"), route("R1", rid="b", created=dt.datetime(2024, 1, 1))])
    once = maintenance.insert_ignore_table(table(spark, "routes", []), r, "routes")
    twice = maintenance.insert_ignore_table(once, r, "routes")
    assert one(twice, "id") == [("b",)]
    t = table(spark, "timetable", [{"id": "t1", "route_no": "R1", "departure_time": "05:00", "arrival_time": "06:00"}])
    assert maintenance.insert_ignore_table(t, t, "timetable").count() == 2


def test_fares_by_class_and_air_conditioning(spark):
    r = table(spark, "routes", [route("A", bus_type="city_ordinary", km="25.0"), route("B", bus_type="metro_luxury",
                                                                                    ac=True, km="25.0"),
                                route("C", bus_type="other", ac=None, km="11.25")])
    got = sorted(one(catalog.route_fares(r), "route_no", "total"))
    assert got == [("A", 55), ("B", 108), ("C", 33)]


def test_defaults_fill_only_omitted_columns(spark):
    import decimal

    payload = spark.createDataFrame(
        [("Stop A", "R1", 1, None, decimal.Decimal("17.1"), decimal.Decimal("83.2")),
         ("Stop A", "R1", 1, "Gate", decimal.Decimal("17.1"), decimal.Decimal("83.2"))],
        "stop_name string, route_no string, stop_index int, landmark string, latitude decimal(9,6), "
        "longitude decimal(9,6)")
    at = dt.datetime(2026, 1, 1, 9)
    rows = maintenance.apply_defaults(payload, "bus_stops", as_of=at).collect()
    assert [(r.city, r.district, r.landmark, r.created_at) for r in rows] == [
        ("Visakhapatnam", "Visakhapatnam", None, at), ("Visakhapatnam", "Visakhapatnam", "Gate", at)]
    assert len({r.id for r in rows}) == 2 and all(r.id for r in rows)
    again = maintenance.apply_defaults(payload.drop("landmark"), "bus_stops", as_of=at).collect()
    assert all(r.landmark is None for r in again)
    buses = maintenance.apply_defaults(
        spark.createDataFrame([("B1", "R1", "06:00", "07:00", None)],
                              "registration string, route_no string, departure_time string, arrival_time string, "
                              "status string"), "buses", as_of=at).collect()[0]
    assert (buses.status, buses.seats_occupied, buses.delay_mins, buses.current_stop_index, buses.last_gps_update) == (
        None, 0, 0, 1, at)


def test_board_quick_filters_and_route_text(spark):
    from transit_analytics.plans import screens

    r = table(spark, "routes", [route("10K", capacity=40, bus_type="metro_express", frm="Alpha Gate", to="Beta"),
                                route("20R", capacity=40, frm="Alpha Gate", to="Gamma")])
    s = table(spark, "bus_stops", stops("10K", 3, ["Alpha Gate", "Mid", "Beta"]) +
              stops("20R", 3, ["Alpha Gate", "Other", "Gamma"]))
    b = table(spark, "buses", [bus("B1", "10K", "06:10", "07:00", seats=39), bus("B2", "20R", "06:15", "07:00", seats=10)])
    log = spark.createDataFrame([(1, 7, "alpha", "", None, None)],
                                "seq long, user_id long, from_stop string, to_stop string, route_text string, "
                                "searched_at timestamp")
    now = minutes("06:20")

    def routes_of(**kw):
        return sorted(r_[0] for r_ in screens.live_board_frame(b, r, s, log, now, **kw).select("route_no").collect())

    assert routes_of() == ["10K", "20R"]
    assert routes_of(quick="seats") == ["20R"]
    assert routes_of(quick="express") == ["10K"]
    assert routes_of(route_text=" 2 ") == ["20R"]
    assert routes_of(bus_type="city_ordinary", quick="express") == []
