"""Journeys between two typed stops, with one change of bus where no single route goes there.

Everything is worked out once per distinct text, whatever its case, and per
stop name.  For every text and stop name only the two shortest rides on
different routes are kept: whatever the other ride's route is, one of them can
be combined with it, so a hub served by most routes costs no more than others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import contains_match, rarer_first, strip_ws
from ..session import checkpoint_root


def _served_stops(stops: DataFrame, routes: DataFrame) -> DataFrame:
    """Named stop positions on known routes; ``place`` is what stops of equal name share."""
    known = routes.where(F.col("route_no").isNotNull()).select("route_no").distinct()
    return (stops.where(F.col("stop_name").isNotNull() & F.col("stop_index").isNotNull()).join(known, "route_no", "left_semi")
            .select("route_no", "stop_index", F.lower("stop_name").alias("name"), strip_ws("stop_name").alias("shown"))
            .withColumn("place", F.lower("shown")).distinct())


def matched_positions(stops: DataFrame, terms: DataFrame) -> DataFrame:
    """``term, route_no, at``: the sorted positions on each route whose stop matches a lower-cased text."""
    hits = contains_match(terms, "term", stops, "name", wildcards=True)
    return (hits.join(stops.select("name", "route_no", "stop_index").distinct(), "name")
            .groupBy("term", "route_no").agg(F.array_sort(F.collect_set("stop_index")).alias("at")))


def _shortest_gap(starts: Column, ends: Column) -> Column:
    """The least positive distance from one of ``starts`` to one of ``ends``, in one pass over both in order."""
    stop = lambda kind: lambda at: F.struct(at.alias("at"), F.lit(kind).alias("kind"))
    line = F.array_sort(F.concat(F.transform(ends, stop(0)), F.transform(starts, stop(1))))
    nothing = F.struct(F.lit(None).cast("int").alias("start"), F.lit(None).cast("int").alias("gap"))
    step = lambda seen, s: F.struct(F.when(s["kind"] == 1, s["at"]).otherwise(seen["start"]).alias("start"),
                                    F.when(s["kind"] == 1, seen["gap"]).otherwise(F.least(seen["gap"], s["at"] - seen["start"])).alias("gap"))
    return F.aggregate(line, nothing, step, lambda seen: seen["gap"])


def single_rides(pairs: DataFrame, positions: DataFrame) -> DataFrame:
    """The shortest ride of each ``(origin, target)`` that one route serves: ``length, first_route``."""
    side = lambda term: positions.select(F.col("term").alias(term), "route_no", F.col("at").alias(f"{term}_at"))
    pick = lambda ordered, swapped: F.when(F.col("in_order"), F.col(ordered)).otherwise(F.col(swapped))
    rides = (rarer_first(pairs, "origin", "target", positions)
             .join(side("rarer"), "rarer").join(side("commoner"), ["commoner", "route_no"])
             .select(pick("rarer", "commoner").alias("origin"), pick("commoner", "rarer").alias("target"), "route_no",
                     pick("rarer_at", "commoner_at").alias("origin_at"), pick("commoner_at", "rarer_at").alias("target_at"))
             .where(F.array_min("origin_at") < F.array_max("target_at"))
             .select("origin", "target", F.struct(_shortest_gap(F.col("origin_at"), F.col("target_at")).alias("length"),
                                                  F.col("route_no").alias("first_route")).alias("ride")))
    return rides.groupBy("origin", "target").agg(F.min("ride").alias("ride")).select("origin", "target", "ride.*")


def _legs(stops: DataFrame, positions: DataFrame, towards: bool) -> DataFrame:
    """``term, place, legs``: per text and stop name, the two shortest rides on different routes.

    Rides go from a stop that matches the text to the named one, or the other
    way if ``towards``.
    """
    marks = positions.select("term", "route_no", F.explode("at").alias("stop_index"))
    marks = marks.select("term", "route_no", "stop_index", F.lit(None).cast("string").alias("place"), F.col("stop_index").alias("mark"))
    passed = (positions.select("term", "route_no").join(stops.select("route_no", "stop_index", "place").distinct(), "route_no")
              .select("term", "route_no", "stop_index", "place", F.lit(None).cast("int").alias("mark")))
    line = Window.partitionBy("term", "route_no").orderBy("stop_index")
    if towards:
        gap = F.min("mark").over(line.rangeBetween(1, Window.unboundedFollowing)) - F.col("stop_index")
    else:
        gap = F.col("stop_index") - F.max("mark").over(line.rangeBetween(Window.unboundedPreceding, -1))
    rides = (marks.unionByName(passed).withColumn("gap", gap).where("place is not null and gap is not null")
             .groupBy("term", "place", "route_no").agg(F.min("gap").alias("gap")))
    shortest = Window.partitionBy("term", "place").orderBy("gap", "route_no")
    return (rides.withColumn("n", F.row_number().over(shortest)).where("n <= 2")
            .groupBy("term", "place").agg(F.collect_list(F.struct("gap", "route_no")).alias("legs")))


def changed_rides(pairs: DataFrame, stops: DataFrame, positions: DataFrame) -> DataFrame:
    """The shortest journey of each ``(origin, target)`` over two routes: ``length, first_route, place, second_route``.

    The change is looked for among the places that the text with fewer of them
    reaches, so that a hub at one end does not list the whole network.
    """
    checkpoint_root(pairs.sparkSession)

    def legs(term: str, towards: bool) -> DataFrame:
        found = _legs(stops, positions.join(pairs.select(F.col(term).alias("term")).distinct(), "term", "left_semi"), towards)
        return found.select(F.col("term").alias(term), "place", F.col("legs").alias(f"{term}_legs")).checkpoint()

    ways = {"origin": legs("origin", False), "target": legs("target", True)}
    for term, found in ways.items():
        pairs = pairs.join(found.groupBy(term).agg(F.count("*").alias(f"{term}_places")), term)
    fewer = F.col("origin_places") <= F.col("target_places")
    met = (pairs.where(fewer).join(ways["origin"], "origin").join(ways["target"], ["target", "place"])
           .unionByName(pairs.where(~fewer).join(ways["target"], "target").join(ways["origin"], ["origin", "place"])))
    both = F.flatten(F.transform("origin_legs", lambda a: F.transform("target_legs", lambda b: F.struct(
        (a["gap"] + b["gap"]).alias("length"), a["route_no"].alias("first_route"), F.col("place").alias("place"),
        b["route_no"].alias("second_route")))))
    best = F.array_min(F.filter(both, lambda j: j["first_route"] != j["second_route"]))
    return met.groupBy("origin", "target").agg(F.min(best).alias("j")).where("j is not null").select("origin", "target", "j.*")


def plan_journeys(search_log: DataFrame, stops: DataFrame, routes: DataFrame) -> DataFrame:
    """The best journey of every distinct pair of typed stops: fewest rides, then fewest stops on the way.

    Texts match stop names as fragments in which ``%`` and ``_`` are wildcards.
    Of equally good journeys the one with the smallest first route, place of
    change and second route is given.  Searches without a journey give no row.
    """
    checkpoint_root(search_log.sparkSession)
    searches = (search_log.select(strip_ws("from_stop").alias("from_stop"), strip_ws("to_stop").alias("to_stop"))
                .where("length(from_stop) > 0 and length(to_stop) > 0").distinct()
                .withColumns({"origin": F.lower("from_stop"), "target": F.lower("to_stop")}))
    pairs = searches.select("origin", "target").distinct().checkpoint()
    served = _served_stops(stops, routes).checkpoint()
    terms = pairs.select(F.explode(F.array("origin", "target")).alias("term")).distinct()
    positions = matched_positions(served, terms).checkpoint()
    single = single_rides(pairs, positions).checkpoint()
    changed = changed_rides(pairs.join(single, ["origin", "target"], "left_anti"), served, positions)
    names = served.groupBy("place").agg(F.min("shown").alias("change_stop"))
    found = single.withColumn("rides", F.lit(1)).unionByName(
        changed.join(names, "place").drop("place").withColumn("rides", F.lit(2)), allowMissingColumns=True)
    return searches.join(found, ["origin", "target"]).select(
        "from_stop", "to_stop", "rides", "length", "first_route", "change_stop", "second_route")
