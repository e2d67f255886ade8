"""Builders of small network tables for unit tests."""

from __future__ import annotations

import datetime as dt

from transit_analytics.schemas import SCHEMAS


def table(spark, name, rows):
    """A DataFrame of ``name``'s declared schema from dicts; omitted columns are NULL."""
    schema = SCHEMAS[name]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def bus(reg, route, dep, arr, status="running", seats=0, delay=0):
    return {"id": f"id-{reg}", "registration": reg, "route_no": route, "status": status, "seats_occupied": seats,
            "departure_time": dep, "arrival_time": arr, "delay_mins": delay, "current_stop_index": 1}


def route(no, capacity=40, bus_type="city_ordinary", ac=False, km="10.000", frm="A", to="B", created=None, rid=None):
    import decimal
    return {"id": rid or f"r-{no}", "route_no": no, "route_name": f"{frm} – {to}", "from_stop": frm, "to_stop": to,
            "bus_type": bus_type, "ac": ac, "depot": "D", "capacity": capacity, "fleet_size": 5,
            "distance_km": decimal.Decimal(km), "duration_mins": 50, "first_departure": "05:00",
            "last_departure": "22:00", "created_at": created or dt.datetime(2025, 1, 1)}


def stops(route_no, n, names=None):
    import decimal
    return [{"id": f"s-{route_no}-{i}", "stop_name": (names[i - 1] if names else f"Stop {i}"), "route_no": route_no,
             "stop_index": i, "city": "C", "district": "D", "latitude": decimal.Decimal("17.0"),
             "longitude": decimal.Decimal("83.0")} for i in range(1, n + 1)]


def minutes(hhmm: str) -> int:
    h, m = hhmm.split(":")
    return int(h) * 60 + int(m)


def joined_rows(frame):
    """How many rows each join of a collected query gave."""
    plans, found = [frame._jdf.queryExecution().executedPlan()], []
    while plans:
        plan = plans.pop()
        kind = plan.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            plans.append(plan.executedPlan())
        elif kind.endswith("QueryStageExec"):
            plans.append(plan.plan())
        elif kind.endswith("JoinExec"):
            found.append(plan.metrics().apply("numOutputRows").value())
        plans += [plan.children().apply(i) for i in range(plan.children().size())]
    return found
