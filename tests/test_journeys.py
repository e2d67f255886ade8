"""Journeys with a change against a search of every pair of rides."""
import random
from fnmatch import fnmatchcase

import pytest

from transit_analytics.functions.text import rarer_first
from transit_analytics.operators.journeys import plan_journeys, single_rides

from .helpers import joined_rows, route, stops, table


def best_journeys(network, searches):
    """The fewest rides, then the least length, by trying every ride and every pair of rides."""
    rides = [(r, i, j) for r, names in network.items() for i in range(len(names)) for j in range(i + 1, len(names))]
    found = {}
    for start, end in searches:
        matches = lambda text, name: fnmatchcase(name.lower(), f"*{text.lower().replace('_', '?').replace('%', '*')}*")
        out = [(r, i, j) for r, i, j in rides if matches(start, network[r][i])]
        into = [(r, i, j) for r, i, j in rides if matches(end, network[r][j])]
        one = [j - i for r, i, j in out if (r, i, j) in into]
        two = [j - i + l - k for r, i, j in out for s, k, l in into if r != s and network[r][j].strip().lower() == network[s][k].strip().lower()]
        if one or two:
            found[start, end] = (1, min(one)) if one else (2, min(two))
    return found


@pytest.mark.parametrize("seed", range(3))
def test_small_networks_with_hubs_and_loops(spark, seed):
    draw = random.Random(seed)
    names = ["Hub", " hub ", "Alpha", "Beta gate", "gamma", "Delta", "Epsilon", "Zeta", "Eta", "Theta", "Iota", "Kappa"]
    network = {f"{n}K": draw.choices(names[2:], k=draw.randint(1, 4)) + ["Hub"] * draw.randint(0, 2) + draw.choices(names, k=2) for n in range(7)}
    network["loop"] = ["Alpha", "Lambda", "Alpha", "Mu"]
    texts = ["Alpha", "alpha", "eta", "Hub", "%", "_eta", "gamma", "Lambda", "Mu", "Kappa", "a%a", "nowhere"]
    searches = [(a, b) for a in texts for b in texts]
    log = table(spark, "search_log", [{"seq": i, "user_id": 1, "from_stop": f" {a}\t", "to_stop": b} for i, (a, b) in enumerate(searches * 2)]
                + [{"seq": 9999, "from_stop": "Alpha"}, {"seq": 9998, "from_stop": " ", "to_stop": "Mu"}])
    unknown = stops("ghost", 2, ["Lambda", "Kappa"])
    rows = plan_journeys(log, table(spark, "bus_stops", sum((stops(r, len(n), n) for r, n in network.items()), unknown)),
                         table(spark, "routes", [route(r) for r in network])).collect()
    assert {(r.from_stop, r.to_stop): (r.rides, r.length) for r in rows} == best_journeys(network, searches)
    for r in rows:
        assert (r.change_stop is None) == (r.second_route is None) == (r.rides == 1)
        assert r.first_route != r.second_route


def test_no_searches(spark):
    empty = [table(spark, name, []) for name in ("search_log", "bus_stops", "routes")]
    assert plan_journeys(*empty).collect() == []


def test_pairs_start_from_the_text_with_fewer_matches(spark):
    matches = spark.createDataFrame([("%", r) for r in "ABC"] + [("hub", r) for r in "AB"] + [("mu", "A"), (None, "A")], "term string, route_no string")
    pairs = spark.createDataFrame([("%", "mu"), ("mu", "%"), ("hub", "hub"), ("hub", "%"), ("nowhere", "mu"), (None, "mu")], "a string, b string")
    found = sorted(tuple(r) for r in rarer_first(pairs, "a", "b", matches).collect())
    assert found == [("hub", "%", True), ("hub", "hub", True), ("mu", "%", False), ("mu", "%", True)]


def test_a_text_that_matches_every_route_is_not_listed_for_each_pair(spark):
    routes = [f"{n}K" for n in range(200)]
    positions = spark.createDataFrame([("%", r, [1, 2]) for r in routes] + [(f"stop {r}", r, [2]) for r in routes], "term string, route_no string, at array<int>")
    pairs = spark.createDataFrame([("%", f"stop {r}") for r in routes] + [(f"stop {r}", "%") for r in routes], "origin string, target string")
    rides = single_rides(pairs, positions)
    assert {tuple(r) for r in rides.collect()} == {("%", f"stop {r}", 1, r) for r in routes}
    assert max(joined_rows(rides)) == len(pairs.collect())
