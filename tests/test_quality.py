"""Constraint, key and reference checks on small tables with odd rows."""

from transit_analytics.operators import quality

from .helpers import bus, route, stops, table


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_null_enum_is_only_a_not_null_violation(spark):
    r = table(spark, "routes", [route("1K", rid="a"), dict(route("2K", rid="b"), bus_type=None),
                                dict(route("3K", rid="c"), bus_type="CITY"), dict(route("3K", rid="c"), bus_type="CITY")])
    got = rows(quality.check_constraints({"routes": r}), "id", "rule", "value")
    assert got == [("b", "not_null:bus_type", None), ("c", "enum:bus_type", "CITY")]


def test_key_check_counts_rows_and_versions(spark):
    same = route("5R", rid="x")
    r = table(spark, "routes", [same, same, dict(route("5R", rid="y"), capacity=60), route("6R", rid="z"),
                                dict(route("7R", rid="w"), route_no=None), dict(route("8R", rid="v"), route_no=None)])
    got = rows(quality.check_keys({"routes": r}), "key_name", "key_value", "rows", "versions")
    assert got == [("id", "x", 2, 1), ("route_no", "5R", 3, 2)]


def test_pair_key_text_and_exact_case(spark):
    s = table(spark, "bus_stops", stops("9K", 2) + [dict(stops("9K", 1)[0], id="dup")] + stops("9k", 1))
    got = rows(quality.check_keys({"bus_stops": s}), "key_name", "key_value", "rows", "versions")
    assert got == [("route_no,stop_index", "9K|1", 2, 2)]


def test_orphans_compare_route_numbers_exactly(spark):
    r = table(spark, "routes", [route("12K")])
    b = table(spark, "buses", [bus("B1", "12K", "06:00", "07:00"), bus("B2", "12k", "06:00", "07:00"),
                               dict(bus("B3", "12K", "06:00", "07:00"), route_no=None)])
    got = rows(quality.check_references({"buses": b}, r), "table_name", "id", "route_no")
    assert got == [("buses", "id-B2", "12k"), ("buses", "id-B3", None)]
