"""Forecasts, refunds, renewals, dispatch orders, scorecards and nearby stops on small tables and over several runs."""
import datetime as dt
import decimal
from collections import Counter, defaultdict

import duckdb

from transit_analytics.operators.corrections import suggest_corrections
from transit_analytics.operators.forecast import forecast_ridership
from transit_analytics.operators.incidents import dispatch_replacements
from transit_analytics.operators.refunds import breakdown_refunds
from transit_analytics.plans import service
from transit_analytics.sources import load_table

from .compare import data_dir
from .helpers import bus, route, stops, table

DAY = dt.date(2026, 3, 9)


def test_forecast_sees_only_the_past_and_beats_repeating_it(spark):
    folder = data_dir("sf0.01")
    tickets, buses = load_table(spark, folder, "tickets"), load_table(spark, folder, "buses")
    rows = {(r.route_no, r.hour): r for r in forecast_ridership(tickets, buses).collect()}
    last, before = [r[0] for r in tickets.select("service_date").distinct().orderBy("service_date", ascending=False).take(2)]
    counts = Counter(duckdb.sql(f"""SELECT route_no, hour(sold_at + INTERVAL 330 MINUTE)::INT AS h, service_date
        FROM (SELECT DISTINCT ticket_id, registration, service_date, sold_at FROM '{folder}/tickets.parquet')
        JOIN '{folder}/buses.parquet' USING (registration)""").fetchall())
    assert set(rows) == {(r, h) for r, h, d in counts if d < last}
    assert all(r.actual == counts[key + (last,)] for key, r in rows.items())
    error = sum((r.forecast - r.actual) ** 2 for r in rows.values())
    assert error <= sum((counts[key + (before,)] - r.actual) ** 2 for key, r in rows.items())
    assert all(r.forecast >= 0 for r in rows.values())
    changed = tickets.where(f"service_date < '{last}' or ticket_id % 3 = 0")
    again = {(r.route_no, r.hour): r.forecast for r in forecast_ridership(changed, buses).collect()}
    assert again == {key: r.forecast for key, r in rows.items()}


def ticket(n, at, registration="B1", **more):
    return {"ticket_id": n, "registration": registration, "service_date": DAY, "sold_at": at, "fare": decimal.Decimal("20.00")} | more


def test_refunds_of_touching_long_and_repeated_breakdowns(spark):
    at = lambda hour, minute=0, day=9: dt.datetime(2026, 3, day, hour, minute)
    cases = [("B1", at(8), at(9)), ("B1", at(8, 30), at(8, 40)), ("B1", at(20), None), ("B1", at(12), at(11)), ("B1", None, at(23)), ("B2", at(1, day=1), at(5, day=9))]
    incidents = table(spark, "breakdown_cases", [{"id": str(i), "bus_registration": b, "reported_at": s, "resolved_at": e} for i, (b, s, e) in enumerate(cases)])
    sold = [ticket(1, at(7, 9)), ticket(2, at(7, 10)), ticket(3, at(8, 35)), ticket(4, at(9)), ticket(5, at(9, 1)), ticket(6, at(11, 30)), ticket(7, at(9, day=20), fare=None),
            ticket(8, at(5), "B2", user_id=4), ticket(9, at(5, 1), "B2"), ticket(10, at(8), "B3"), ticket(3, at(8, 35))]
    found = breakdown_refunds(table(spark, "tickets", sold), table(spark, "buses", [bus(b, "1K", "08:00", "09:00") for b in ("B1", "B2", "B3")]),
                              table(spark, "routes", [route("1K")]), incidents).collect()  # rides last 50 minutes
    assert {r.ticket_id: (r.breakdowns, float(r.refund)) for r in found} == {
        2: (1, 20), 3: (2, 20), 4: (1, 20), 7: (1, 0), 8: (1, 20)}


def write(spark, folder, **tables):
    for name, rows in tables.items():
        table(spark, name, rows).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def test_each_renewal_is_charged_once_over_several_nights(spark, tmp_path):
    rows = [{"id": str(i), "pass_id": f"P{i}", "pass_type": "monthly", "status": "active", "auto_renewal": i != 3, "valid_until": DAY + dt.timedelta(i)} for i in range(-1, 7)]
    write(spark, tmp_path, epasses=rows)
    out, seen = str(tmp_path / "out"), []
    for night in range(4):
        changed = service.renew_passes(spark, str(tmp_path), str(DAY + dt.timedelta(night)), out).collect()
        again = service.renew_passes(spark, str(tmp_path), str(DAY + dt.timedelta(night)), out).collect()
        assert sorted(changed) == sorted(again)
        seen += [(r.id, r.action) for r in changed]
    assert sorted(seen) == sorted([("-1", "expire"), *((str(i), "renew") for i in (0, 1, 2, 4, 5, 6))])
    charges = spark.read.parquet(f"{out}/charges").collect()
    assert sorted(c.id for c in charges) == ["0", "1", "2", "4", "5", "6"]
    assert {c.paid_until for c in charges if c.id == "0"} == {DAY + dt.timedelta(30)}


def test_dispatch_by_gravity_and_standing_orders(spark):
    case = lambda i, severity, riders, status="open", registration="X": {
        "id": i, "incident_id": i, "route_no": "1K", "severity": severity, "passengers_on_board": riders, "status": status, "bus_registration": registration}
    cases = [case("a", "low", 50), case("b", "severe", 99), case("c", "high", 3), case("d", "high", 9), case("e", "critical", 0), case("f", "high", 5, "closed", "S1")]
    buses = table(spark, "buses", [bus(r, "1K", "08:00", "09:00", status) for r, status in (("S1", "depot"), ("S2", "depot"), ("S3", "depot"), ("S4", "running"))])
    first = dispatch_replacements(table(spark, "breakdown_cases", cases), buses)
    assert [r[3:] for r in first.orderBy("priority").collect()] == [(1, True, "S2"), (2, True, "S3"), (3, False, None), (4, False, None)]
    orders = spark.createDataFrame([("c", "S3"), ("d", "S2")], "id string, registration string")
    graver = dispatch_replacements(table(spark, "breakdown_cases", [*cases, case("g", "critical", 70)]), buses, orders)
    assert {r.id: r.registration for r in graver.collect()} == {"g": None, "d": "S2", "c": "S3", "a": None, "b": None}


def test_refunds_and_orders_are_written_once(spark, tmp_path):
    folder = data_dir("sf0.01")
    for job, name, key in ((service.breakdown_refunds, "refunds", "ticket_id"), (service.dispatch_replacements, "orders", "id")):
        first, second = (sorted(job(spark, folder, out_dir=str(tmp_path / name)).collect(), key=str) for _ in range(2))
        assert first == second
        stored = spark.read.parquet(str(tmp_path / name / name))
        assert stored.count() == stored.select(key).distinct().count() > 0


def test_scorecard_stays_within_its_errors_and_replaces_days(spark, tmp_path):
    folder = data_dir("sf0.01")
    rows = [service.route_scorecard(spark, folder, out_dir=str(tmp_path)).collect() for _ in range(2)]
    assert sorted(rows[0], key=str) == sorted(rows[1], key=str)
    sold, delays = defaultdict(set), defaultdict(list)
    for r, d, t, u in duckdb.sql(f"SELECT DISTINCT route_no, service_date, ticket_id, user_id FROM '{folder}/tickets.parquet' JOIN '{folder}/buses.parquet' USING (registration)").fetchall():
        sold[r, d].add((t, u))
    for r, d, _, m in duckdb.sql(f"""SELECT DISTINCT route_no, (changed_at + INTERVAL 330 MINUTE)::DATE, seq, c.delay_mins FROM '{folder}/bus_changes.parquet' c
            JOIN '{folder}/buses.parquet' USING (registration) WHERE c.delay_mins IS NOT NULL""").fetchall():
        delays[r, d].append(m)
    assert {(r.route_no, r.day) for r in rows[0]} == set(sold) | set(delays)
    for r in rows[0]:
        week = [(r.route_no, r.day - dt.timedelta(i)) for i in range(7)]
        tickets, reports = set().union(*(sold.get(k, set()) for k in week)), sum((delays.get(k, []) for k in week), [])
        riders = len({u for _, u in tickets if u is not None})
        assert (r.tickets, r.reports) == (len(tickets), len(reports)) and abs(r.riders - riders) <= 0.05 * riders
        for share, value in ((0.5, r.delay_p50), (0.9, r.delay_p90)):
            if not reports:
                assert value is None
            else:
                assert sum(m <= value for m in reports) >= (share - 0.01) * len(reports)
                assert sum(m < value for m in reports) <= (share + 0.01) * len(reports)


def test_corrections_find_every_name_within_two_edits(spark):
    names = ["Karo Gate", "KARO gate ", "Kāro Gate", "Karo Gates East", "Kro Gat", "Aro Gate", "a", "ab", "", None, "50% gate"]
    typed = ["kao gate", "karo gate", "aro gat", "b", "", None, "karo  gate", "%"]
    found = suggest_corrections(spark.createDataFrame([(t,) for t in typed], "typed string"), table(spark, "bus_stops", stops("1", len(names), names))).collect()

    def edits(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row, above = [i], row
            for j, y in enumerate(b, 1):
                row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
        return row[-1]

    clean = lambda texts: {t.strip().lower() for t in texts if t and t.strip()}
    assert {tuple(r) for r in found} == {(t, n, edits(t, n)) for t in clean(typed) for n in clean(names) if edits(t, n) <= 2}
