"""Route and stop search for every logged request at once.

Typed texts are matched against stop and route names by substring, which is
a non-equi condition.  Here it becomes equi-joins (see
:func:`transit_analytics.functions.text.contains_match`), computed once per
distinct text or text pair and then joined back to the requests, so popular
searches cost the same as rare ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import contains_match, rarer_first, strip_ws
from ..session import checkpoint_root


def distinct_requests(search_log: DataFrame) -> DataFrame:
    """One row per logged search.

    A repeated ``seq`` is the same search delivered twice with the same
    values, so a hash-based ``distinct`` removes it.
    """
    return search_log.distinct()


def stop_requests(search_log: DataFrame) -> DataFrame:
    """Stop-to-stop requests: both texts non-empty after trimming, as ``seq, from_t, to_t``."""
    r = distinct_requests(search_log).select(
        "seq", "user_id", strip_ws("from_stop").alias("from_t"), strip_ws("to_stop").alias("to_t"))
    return r.where((F.length("from_t") > 0) & (F.length("to_t") > 0))


# ---------------------------------------------------------------- by number


def search_routes_by_number(routes: DataFrame, requests: DataFrame, limit: int | None = 20,
                            text_col: str = "route_text") -> DataFrame:
    """Routes whose number is ``ILIKE '%text%'`` for the trimmed text, first ``limit`` by number.

    ``%`` and ``_`` typed by the rider act as wildcards.  The cap is per
    request, never global.
    """
    q = requests.select("seq", strip_ws(text_col).alias("text")).where(F.length("text") > 0)
    texts = q.select(F.col("text"), F.lower("text").alias("tkey")).distinct()
    names = routes.where(F.col("route_no").isNotNull()).select("route_no").distinct().withColumn(
        "nkey", F.lower("route_no"))
    hits = contains_match(texts, "tkey", names, "nkey", wildcards=True)
    per_text = texts.join(hits, "tkey").join(names, "nkey").select("text", "route_no").distinct()
    w = Window.partitionBy("text").orderBy("route_no")
    ranked = per_text.withColumn("rank", F.row_number().over(w))
    if limit is not None:
        ranked = ranked.where(F.col("rank") <= limit)
    return q.join(ranked, "text").select("seq", "route_no", "rank")


def search_routes_by_text(routes: DataFrame, requests: DataFrame, text_col: str = "route_text") -> DataFrame:
    """Routes whose number, origin or destination contains the text, caseless and literal.

    The text is used exactly as typed (not trimmed) and the empty text keeps
    every route.
    """
    q = requests.select("seq", F.col(text_col).alias("text")).where(F.col("text").isNotNull())
    texts = q.select("text", F.lower("text").alias("tkey")).distinct()
    r = routes.where(F.col("route_no").isNotNull())
    fields = (r.select("route_no", F.lower("route_no").alias("nkey"))
              .unionByName(r.select("route_no", F.lower("from_stop").alias("nkey")))
              .unionByName(r.select("route_no", F.lower("to_stop").alias("nkey")))
              .where(F.col("nkey").isNotNull()).distinct())
    hits = contains_match(texts, "tkey", fields, "nkey", wildcards=False, empty_matches_all=True)
    per_text = texts.join(hits, "tkey").join(fields, "nkey").select("text", "route_no").distinct()
    return q.join(per_text, "text").select("seq", "route_no")


def routes_matching(routes: DataFrame, text: str) -> DataFrame:
    """Routes whose number, origin or destination contains one literal text, ignoring case.

    The single-screen form of :func:`search_routes_by_text`; the empty text keeps all routes.
    """
    q = text.lower()
    hit = (F.coalesce(F.lower("route_no").contains(q), F.lit(False))
           | F.coalesce(F.lower("from_stop").contains(q), F.lit(False))
           | F.coalesce(F.lower("to_stop").contains(q), F.lit(False)))
    return routes.where(F.col("route_no").isNotNull() & hit)


# ---------------------------------------------------------------- by stops


def search_terms(search_log: DataFrame, columns=("from_stop", "to_stop"), min_length: int = 1) -> DataFrame:
    """Distinct trimmed stop texts typed by riders, at least ``min_length`` characters."""
    r = distinct_requests(search_log)
    terms = None
    for c in columns:
        t = r.select(strip_ws(c).alias("term"))
        terms = t if terms is None else terms.unionByName(t)
    return terms.where(F.length("term") >= min_length).distinct()


def _stop_term_matches(terms: DataFrame, stops: DataFrame) -> DataFrame:
    """``(term, nkey)``: the lower-cased stop names each term matches with ``ILIKE '%term%'``."""
    t = terms.select("term", F.lower("term").alias("tkey"))
    names = stops.select(F.lower("stop_name").alias("nkey"))
    hits = contains_match(t, "tkey", names, "nkey", wildcards=True)
    return t.join(hits, "tkey").select("term", "nkey")


def match_stops(stops: DataFrame, terms: DataFrame) -> DataFrame:
    """Stop rows whose name is ``ILIKE '%term%'`` for each term (``%`` and ``_`` are wildcards)."""
    m = _stop_term_matches(terms, stops)
    s = stops.where(F.col("stop_name").isNotNull()).select(
        "route_no", "stop_index", "stop_name", F.lower("stop_name").alias("nkey"))
    return m.join(s, "nkey").select("term", "route_no", "stop_index", "stop_name").distinct()


def stop_match_bounds(stops: DataFrame, terms: DataFrame) -> DataFrame:
    """Lowest and highest matching ``stop_index`` per term and route.

    Stops are first reduced to bounds per (name, route), so a hub name shared
    by many rows costs one row per route before the join.
    """
    m = _stop_term_matches(terms, stops)
    per_name = (stops.where(F.col("stop_name").isNotNull() & F.col("stop_index").isNotNull())
                .groupBy(F.lower("stop_name").alias("nkey"), "route_no")
                .agg(F.min("stop_index").alias("lo"), F.max("stop_index").alias("hi")))
    return (m.join(per_name, "nkey").groupBy("term", "route_no")
            .agg(F.min("lo").alias("min_index"), F.max("hi").alias("max_index")))


def _caseless(requests: DataFrame) -> DataFrame:
    """Requests with lower-cased texts: names match whatever the case, so texts that differ only in it are searched once."""
    return requests.select("seq", F.lower("from_t").alias("from_t"), F.lower("to_t").alias("to_t"))


def _pair_keys(requests: DataFrame) -> DataFrame:
    return requests.select("from_t", "to_t").distinct()


def direct_pairs(stops: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per distinct ``(from_t, to_t)``: routes whose first origin match precedes the last destination match."""
    terms = pairs.select(F.col("from_t").alias("term")).unionByName(pairs.select(F.col("to_t").alias("term"))).distinct()
    # Both texts of a pair are looked up in the bounds; materialise them once.
    checkpoint_root(stops.sparkSession)
    bounds = stop_match_bounds(stops, terms).checkpoint()
    side = lambda term: bounds.select(F.col("term").alias(term), "route_no", F.struct("min_index", "max_index").alias(f"{term}_at"))
    pick = lambda ordered, swapped: F.when(F.col("in_order"), F.col(ordered)).otherwise(F.col(swapped))
    return (rarer_first(pairs, "from_t", "to_t", bounds)
            .join(side("rarer"), "rarer").join(side("commoner"), ["commoner", "route_no"])
            .where(pick("rarer_at.min_index", "commoner_at.min_index") < pick("commoner_at.max_index", "rarer_at.max_index"))
            .select(pick("rarer", "commoner").alias("from_t"), pick("commoner", "rarer").alias("to_t"), "route_no"))


def direct_routes(stops: DataFrame, requests: DataFrame) -> DataFrame:
    """Routes serving each stop-to-stop request in travel order (route need not be in ``routes``)."""
    checkpoint_root(stops.sparkSession)
    requests = _caseless(requests)
    pairs = _pair_keys(requests).checkpoint()
    return requests.join(direct_pairs(stops, pairs), ["from_t", "to_t"]).select("seq", "route_no")


def endpoint_pairs(routes: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per distinct ``(from_t, to_t)``: routes whose termini contain the two texts, either way round.

    Texts and names compare trimmed and lower-cased as literal substrings.
    Both termini must belong to one stored row, since versions of a route may
    run between different places.  The first text finds termini by join; the
    second is then tested on the other terminus of the same row.
    """
    keys = pairs.select("from_t", "to_t", F.lower("from_t").alias("tkey"), F.lower("to_t").alias("_second"))
    a, b = F.lower(strip_ws("from_stop")), F.lower(strip_ws("to_stop"))
    ends = (routes.where(F.col("route_no").isNotNull()).select("route_no", F.explode(F.array(
        F.struct(a.alias("nkey"), b.alias("other")), F.struct(b.alias("nkey"), a.alias("other")))).alias("_e"))
        .select("route_no", "_e.nkey", "_e.other").distinct())
    m = contains_match(keys.select("tkey"), "tkey", ends.select("nkey"), "nkey", wildcards=False)
    return (keys.join(m, "tkey").join(ends, "nkey").where(F.contains("other", "_second"))
            .select("from_t", "to_t", "route_no").distinct())


def endpoint_routes(routes: DataFrame, requests: DataFrame) -> DataFrame:
    """Routes whose two termini match each request in either direction."""
    return requests.join(endpoint_pairs(routes, _pair_keys(requests)), ["from_t", "to_t"]).select("seq", "route_no")


def journey_pairs(routes: DataFrame, stops: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per distinct text pair: known routes matched by stop order, by termini, or both."""
    known = routes.where(F.col("route_no").isNotNull()).select("route_no").distinct()
    d = direct_pairs(stops, pairs).withColumn("s", F.lit(True)).withColumn("e", F.lit(False))
    e = endpoint_pairs(routes, pairs).withColumn("s", F.lit(False)).withColumn("e", F.lit(True))
    return (d.unionByName(e).join(known, "route_no", "left_semi")
            .groupBy("from_t", "to_t", "route_no")
            .agg(F.bool_or("s").alias("by_stops"), F.bool_or("e").alias("by_endpoints")))


def search_journeys(routes: DataFrame, stops: DataFrame, requests: DataFrame) -> DataFrame:
    """Stop-to-stop search: stop-order matches united with terminus matches, over known routes only."""
    checkpoint_root(stops.sparkSession)
    requests = _caseless(requests)
    j = journey_pairs(routes, stops, _pair_keys(requests).checkpoint())
    return requests.join(j, ["from_t", "to_t"]).select("seq", "route_no", "by_stops", "by_endpoints")


# ---------------------------------------------------------------- suggestions and history


def suggest_stops(stops: DataFrame, terms: DataFrame, limit: int = 6) -> DataFrame:
    """Suggestions per typed term: the first ``limit`` matching stop rows, then one per name.

    Rows are taken in ``(route_no, stop_index, id)`` order before names are
    deduplicated, so a term can show fewer than ``limit`` names.  Each name
    keeps its first position and the city of its last row among those taken.
    """
    m = _stop_term_matches(terms, stops)
    s = stops.where(F.col("stop_name").isNotNull()).select(
        "id", "route_no", "stop_index", "stop_name", "city", F.lower("stop_name").alias("nkey"))
    rows = m.join(s, "nkey")
    w = Window.partitionBy("term").orderBy(F.col("route_no").asc_nulls_last(), F.col("stop_index").asc_nulls_last(),
                                           F.col("id").asc_nulls_last())
    first = rows.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= limit)
    names = first.groupBy("term", "stop_name").agg(F.min("rn").alias("first_rn"), F.max_by("city", "rn").alias("city"))
    wn = Window.partitionBy("term").orderBy("first_rn")
    return names.withColumn("rank", F.row_number().over(wn)).select("term", "stop_name", "city", "rank")


def recent_searches(search_log: DataFrame, n: int = 3) -> DataFrame:
    """Each user's ``n`` most recently used distinct (from, to) pairs, newest first.

    Texts are trimmed and compared case-sensitively; blanks are dropped.  A
    pair's latest use is its greatest ``(searched_at, seq)``.  The per-pair
    maximum aggregates map-side and the top ``n`` is limited before the
    shuffle, so a very active user costs little.
    """
    r = (distinct_requests(search_log)
         .select("user_id", strip_ws("from_stop").alias("from_stop"), strip_ws("to_stop").alias("to_stop"),
                 F.struct("searched_at", "seq").alias("used"))
         .where((F.length("from_stop") > 0) & (F.length("to_stop") > 0)))
    latest = r.groupBy("user_id", "from_stop", "to_stop").agg(F.max("used").alias("used"))
    w = Window.partitionBy("user_id").orderBy(F.col("used").desc())
    return (latest.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("user_id", "rank", "from_stop", "to_stop"))
