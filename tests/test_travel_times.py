"""Riding times against a search by hand along every pair of stops."""
import heapq
import math
import random
from collections import defaultdict

import pytest

from transit_analytics.operators.travel import travel_times

from .helpers import route, stops, table


def quickest(network, durations):
    """Riding time to every stop from the one on most routes, settling the nearest stop first."""
    gaps, served = defaultdict(list), defaultdict(set)
    for no, names in network.items():
        names = [name and name.strip().lower() for name in names]
        n = len(names)
        at = [0 if i == 0 else durations[no] if i == n - 1 else math.floor(durations[no] / (n - 1) * i + 0.5) for i in range(n)]
        for i, name in enumerate(names):
            if name:
                served[name].add(no)
                gaps[name] += [(names[j], at[j] - at[i]) for j in range(i + 1, n) if names[j]]
    start = min(served, key=lambda name: (-len(served[name]), name))
    found, waiting = {}, [(0, start)]
    while waiting:
        minutes, name = heapq.heappop(waiting)
        if name not in found:
            found[name] = minutes
            for other, gap in gaps[name]:
                heapq.heappush(waiting, (minutes + gap, other))
    return {name: found.get(name) for name in served}


def tables(spark, network, durations):
    rows = sum((stops(no, len(names), names) for no, names in network.items()), stops("ghost", 3, ["Far", "Away", "S1"]))
    return table(spark, "bus_stops", rows), table(spark, "routes", [route(no) | {"duration_mins": d} for no, d in durations.items()])


@pytest.mark.parametrize("seed", range(3))
def test_random_networks(spark, seed):
    draw = random.Random(seed)
    names = [f"S{n}" for n in range(30)] + [" s1\t", "S2 ", None, ""]
    network = {f"{n}K": draw.choices(names, k=draw.randint(1, 6)) for n in range(12)}
    durations = {no: draw.randint(0, 60) for no in network}
    rows = travel_times(*tables(spark, network, durations)).collect()
    assert len(rows) == len({r.stop for r in rows})
    assert {r.stop: r.minutes for r in rows} == quickest(network, durations)


def test_many_changes_and_a_slow_single_ride(spark):
    """The quickest way takes five short rides, though one long ride leads there too."""
    network = {f"{n}": [f"P{n}", f"P{n + 1}"] for n in range(5)} | {"slow": ["P0", "P5"], "a": ["P0"], "back": ["Island", "P0"]}
    durations = {f"{n}": 2 for n in range(5)} | {"slow": 90, "a": 5, "back": 4}
    found = {r.stop: r.minutes for r in travel_times(*tables(spark, network, durations)).collect()}
    assert found == {"p0": 0, "p1": 2, "p2": 4, "p3": 6, "p4": 8, "p5": 10, "island": None}


def test_earliest_row_of_a_route_gives_its_duration(spark):
    first, second = route("1", rid="a") | {"duration_mins": 7}, route("1", rid="b") | {"duration_mins": 3}
    undated = route("1", rid="0") | {"duration_mins": 1, "created_at": None}
    backwards = route("2") | {"duration_mins": -4}
    found = travel_times(table(spark, "bus_stops", stops("1", 2, ["A", "B"]) + stops("2", 2, ["A", "C"])),
                         table(spark, "routes", [second, undated, first, backwards]))
    assert {r.stop: r.minutes for r in found.collect()} == {"a": 0, "b": 7}


def test_no_stops(spark):
    assert travel_times(table(spark, "bus_stops", []), table(spark, "routes", [])).collect() == []
