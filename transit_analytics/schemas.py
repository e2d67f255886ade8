"""Declared table schemas, enumerations, defaults and keys of the network tables."""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, B, D, TS = T.StringType(), T.IntegerType(), T.LongType(), T.BooleanType(), T.DateType(), T.TimestampType()


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, T.StructType] = {
    "routes": _struct(
        ("id", S), ("route_no", S), ("route_name", S), ("from_stop", S), ("to_stop", S), ("bus_type", S),
        ("ac", B), ("depot", S), ("capacity", I), ("fleet_size", I), ("distance_km", T.DecimalType(9, 3)),
        ("duration_mins", I), ("first_departure", S), ("last_departure", S), ("created_at", TS)),
    "bus_stops": _struct(
        ("id", S), ("stop_name", S), ("route_no", S), ("stop_index", I), ("city", S), ("district", S),
        ("landmark", S), ("latitude", T.DecimalType(9, 6)), ("longitude", T.DecimalType(9, 6)), ("created_at", TS)),
    "timetable": _struct(
        ("id", S), ("route_no", S), ("departure_time", S), ("arrival_time", S), ("days_of_operation", S),
        ("created_at", TS)),
    "buses": _struct(
        ("id", S), ("registration", S), ("route_no", S), ("status", S), ("current_stop_index", I),
        ("seats_occupied", I), ("departure_time", S), ("arrival_time", S), ("driver_name", S),
        ("driver_mobile", S), ("delay_mins", I), ("last_gps_update", TS), ("created_at", TS)),
    "bus_changes": _struct(
        ("seq", L), ("registration", S), ("changed_at", TS), ("status", S), ("seats_occupied", I),
        ("delay_mins", I), ("current_stop_index", I), ("last_gps_update", TS)),
    "search_log": _struct(
        ("seq", L), ("user_id", L), ("from_stop", S), ("to_stop", S), ("route_text", S), ("searched_at", TS)),
    "pass_applications": _struct(
        ("application_id", L), ("holder_name", S), ("aadhaar", S), ("mobile", S), ("pass_type", S),
        ("route", S), ("cfms_id", S), ("org_name", S), ("payment", S), ("submitted_at", TS)),
    "epasses": _struct(
        ("id", S), ("pass_id", S), ("holder_name", S), ("aadhaar_last4", S), ("mobile", S), ("pass_type", S),
        ("route", S), ("cfms_id", S), ("org_name", S), ("payment_method", S), ("amount", T.DecimalType(10, 2)),
        ("status", S), ("valid_from", D), ("valid_until", D), ("auto_renewal", B), ("rejection_reason", S),
        ("approved_by", S), ("approved_at", TS), ("created_at", TS), ("updated_at", TS)),
    "pass_changes": _struct(("seq", L), ("pass_id", S), ("status", S), ("changed_at", TS)),
    "breakdown_cases": _struct(
        ("id", S), ("incident_id", S), ("bus_registration", S), ("route_no", S), ("location", S),
        ("reported_at", TS), ("issue_type", S), ("severity", S), ("passengers_on_board", I),
        ("recovery_sent", B), ("status", S), ("resolved_at", TS), ("remarks", S)),
    "announcements": _struct(("id", S), ("message", S), ("type", S), ("active", B), ("created_at", TS)),
    "ui_text": _struct(("lang", S), ("key", S), ("text", S)),
    "notice_text": _struct(("lang", S), ("key", S), ("text", S)),
    "incident_changes": _struct(
        ("seq", L), ("incident_id", S), ("changed_at", TS), ("bus_registration", S), ("route_no", S), ("location", S),
        ("issue_type", S), ("severity", S), ("passengers_on_board", I), ("recovery_sent", B), ("status", S),
        ("resolved_at", TS), ("remarks", S)),
    "riders": _struct(("user_id", L), ("lang", S), ("route_no", S), ("stop_index", I), ("notifications", B)),
    "tickets": _struct(
        ("ticket_id", L), ("registration", S), ("service_date", D), ("sold_at", TS), ("user_id", L), ("board_index", I),
        ("alight_index", I), ("fare", T.DecimalType(10, 2))),
}

# The seven tables the network database stores; the others are feeds and logs.
STORED_TABLES = ("routes", "bus_stops", "buses", "epasses", "breakdown_cases", "announcements", "timetable")

# Columns declared NOT NULL, besides the generated id.
NOT_NULL: dict[str, tuple[str, ...]] = {
    "routes": ("route_no", "route_name", "from_stop", "to_stop", "bus_type", "depot", "capacity", "fleet_size",
               "distance_km", "duration_mins", "first_departure", "last_departure"),
    "bus_stops": ("stop_name", "route_no", "stop_index", "city", "district", "latitude", "longitude"),
    "buses": ("registration", "route_no", "status", "current_stop_index", "seats_occupied", "departure_time",
              "arrival_time", "delay_mins"),
    "epasses": ("pass_id", "holder_name", "aadhaar_last4", "mobile", "pass_type", "route", "payment_method",
                "amount", "status", "valid_from", "valid_until"),
    "breakdown_cases": ("incident_id", "bus_registration", "route_no", "location", "issue_type", "severity",
                        "passengers_on_board", "status"),
    "announcements": ("message", "type"),
    "timetable": ("route_no", "departure_time", "arrival_time", "days_of_operation"),
}

# Allowed values of the enumerated columns, compared exactly.
ENUMS: dict[str, dict[str, tuple[str, ...]]] = {
    "routes": {"bus_type": ("city_ordinary", "metro_express", "metro_luxury")},
    "buses": {"status": ("running", "delayed", "depot", "breakdown")},
    "epasses": {"pass_type": ("daily", "monthly", "student", "senior"),
                "status": ("active", "pending", "rejected", "expired")},
    "breakdown_cases": {"severity": ("low", "medium", "high", "critical"),
                        "status": ("open", "under_recovery", "resolved")},
    "announcements": {"type": ("info", "warning", "success")},
}

BUS_STATUSES = ENUMS["buses"]["status"]
PASS_STATUSES = ENUMS["epasses"]["status"]
PASS_TYPES = ENUMS["epasses"]["pass_type"]

# Primary and unique keys; a tuple names a composite key.
KEYS: dict[str, tuple[tuple[str, ...], ...]] = {
    "routes": (("id",), ("route_no",)),
    "bus_stops": (("id",), ("route_no", "stop_index")),
    "buses": (("id",), ("registration",)),
    "epasses": (("id",), ("pass_id",)),
    "breakdown_cases": (("id",), ("incident_id",)),
    "announcements": (("id",),),
    "timetable": (("id",),),
}

# Natural key used when loading or inserting; None means rows always append.
NATURAL_KEY: dict[str, tuple[str, ...] | None] = {
    "routes": ("route_no",),
    "bus_stops": ("route_no", "stop_index"),
    "buses": ("registration",),
    "epasses": ("pass_id",),
    "breakdown_cases": ("incident_id",),
    "announcements": None,
    "timetable": None,
}

# Child tables that reference routes.route_no and are removed with their route.
ROUTE_CHILDREN = ("bus_stops", "buses", "timetable")

# Column defaults declared by the schema; "now" and "today" are the insert time.
DEFAULTS: dict[str, dict[str, object]] = {
    "routes": {"ac": False, "capacity": 52, "fleet_size": 5},
    "bus_stops": {"city": "Visakhapatnam", "district": "Visakhapatnam"},
    "buses": {"status": "running", "current_stop_index": 1, "seats_occupied": 0, "delay_mins": 0,
              "last_gps_update": "now"},
    "epasses": {"payment_method": "UPI Autopay", "amount": 0, "status": "pending", "valid_from": "today",
                "auto_renewal": True},
    "breakdown_cases": {"reported_at": "now", "severity": "medium", "passengers_on_board": 0,
                        "recovery_sent": False, "status": "open"},
    "announcements": {"type": "info", "active": True},
    "timetable": {"days_of_operation": "All Days"},
}
