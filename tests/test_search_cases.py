"""Hand-worked searches: versions of a route with other termini, and boards of many routes."""

from transit_analytics.operators import search
from transit_analytics.plans import screens

from .helpers import bus, joined_rows, route, stops, table


def _requests(spark, *pairs):
    return spark.createDataFrame([(i, f, t) for i, (f, t) in enumerate(pairs)], "seq long, from_t string, to_t string")


def test_termini_of_two_versions_of_a_route_are_not_mixed(spark):
    routes = table(spark, "routes", [route("1A", frm="Harbour", to="Market"), route("1A", frm="Temple", to="Airport", rid="second")])
    asked = _requests(spark, ("Harbour", "Airport"), ("Market", "harb"), ("temple", "AIRPORT"), ("Temple", "Market"))
    found = {(r.seq, r.route_no) for r in search.endpoint_routes(routes, asked).collect()}
    assert found == {(1, "1A"), (2, "1A")}
    journeys = search.search_journeys(routes, table(spark, "bus_stops", stops("1A", 2)), asked)
    assert {(r.seq, r.by_stops, r.by_endpoints) for r in journeys.collect()} == {(1, False, True), (2, False, True)}


def test_direct_routes_of_odd_requests(spark):
    asked = spark.createDataFrame([(1, "Mill", "dock"), (1, "Mill", "dock"), (2, "MILL", "Dock"), (3, "dock", "mill"), (4, "%", "dock"), (5, "mill", "%"),
                                   (6, "m_ll", "m_ll"), (7, "nowhere", "dock"), (8, None, "dock"), (None, "mill", "dock")], "seq long, from_t string, to_t string")
    served = stops("1A", 3, ["Mill", "Dock", "Mill"]) + stops("2B", 2, ["Dock", "MILL "]) + stops("3C", 2, [None, "Dock"]) + stops(None, 2, ["Mill", "Dock"])
    found = search.direct_routes(table(spark, "bus_stops", served), asked).collect()
    assert sorted(map(tuple, found), key=str) == sorted(
        [(1, "1A"), (1, "1A"), (2, "1A"), (3, "1A"), (3, "2B"), (4, "1A"), (5, "1A"), (6, "1A"), (None, "1A")], key=str)


def test_journeys_look_up_texts_of_any_case_once(spark, monkeypatch):
    asked = spark.createDataFrame([(1, "Mill", "dock"), (1, "Mill", "dock"), (2, "MILL", "Dock"), (3, "mill", "DOCK"), (4, "dock", "Mill"),
                                   (5, "m_ll", "dock"), (6, None, "dock"), (None, "mill", "dock")], "seq long, from_t string, to_t string")
    looked_up, journey_pairs = [], search.journey_pairs
    monkeypatch.setattr(search, "journey_pairs", lambda r, s, pairs: looked_up.append(pairs) or journey_pairs(r, s, pairs))
    routes = table(spark, "routes", [route("1A", frm="Mill", to="Dock"), route("2B"), route(None, frm="Mill", to="Dock")])
    served = table(spark, "bus_stops", stops("1A", 2, ["Mill", "Dock"]) + stops("2B", 2, ["Dock", "MILL "]) + stops("ghost", 2, ["Mill", "Dock"]))
    found = search.search_journeys(routes, served, asked).collect()
    both, ends = (True, True), (False, True)
    assert sorted(map(tuple, found), key=str) == sorted([(1, "1A", *both), (1, "1A", *both), (2, "1A", *both), (3, "1A", *both), (4, "1A", *ends),
                                                         (4, "2B", True, False), (5, "1A", True, False), (None, "1A", *both)], key=str)
    assert sorted(map(tuple, looked_up[0].where("from_t is not null").collect())) == [("dock", "mill"), ("m_ll", "dock"), ("mill", "dock")]


def test_a_text_that_matches_every_route_is_not_listed_for_each_pair(spark):
    lines = {f"{n}K": ["Depot", f"Stop {n}K"] for n in range(100, 200)}
    served = table(spark, "bus_stops", sum((stops(r, 2, names) for r, names in lines.items()), []))
    pairs = spark.createDataFrame([("%", f"stop {r}") for r in lines] + [(f"stop {r}", "%") for r in lines], "from_t string, to_t string")
    found = search.direct_pairs(served, pairs)
    assert {tuple(r) for r in found.collect()} == {("%", f"stop {r}", r) for r in lines}
    assert max(joined_rows(found)) == 2 * len(lines)


def test_an_unfiltered_board_shows_every_route_once_per_search(spark):
    numbers = [f"{i}K" for i in range(45)]
    routes = table(spark, "routes", [route(n) for n in numbers])
    buses = table(spark, "buses", [bus(f"B{n}", n, "06:30", "07:30") for n in numbers])
    log = table(spark, "search_log", [{"seq": i, "user_id": i} for i in range(5)] + [
        {"seq": 7, "user_id": 1, "route_text": " k "}, {"seq": 8, "user_id": 2, "route_text": "k"}, {"seq": 9, "user_id": 2, "route_text": "44"}])
    board = screens.live_board_frame(buses, routes, table(spark, "bus_stops", []), log, 380)
    shown = sorted((r.search, r.route_no) for r in board.select("search", "route_no").collect())
    assert shown == sorted([(0, n) for n in numbers] + [(7, n) for n in numbers] + [(9, "44K")])
