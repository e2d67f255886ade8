"""Physical plans stay on the JVM and never compare every row with every row."""

import pytest

from transit_analytics.plans import reports, screens

from .compare import data_dir

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")
CHECKED = ["relevant_buses", "display_buses", "primary_bus", "filter_board", "match_stops", "stop_match_bounds",
           "direct_routes", "endpoint_routes", "search_journeys", "search_routes_by_number", "search_routes_by_text",
           "suggest_stops", "stop_times", "bus_positions", "stop_progress", "select_bus", "estimated_occupancy",
           "slot_states", "now_dividers", "next_departure", "check_keys", "check_constraints", "recent_searches",
           "localize", "with_local_clock"]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", CHECKED)
def test_report_plan_has_no_python_or_nested_loops(spark, name):
    df = getattr(reports, name)(spark, data_dir("sf0.001"))
    plan = plan_text(df)
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"


@pytest.mark.parametrize("job", [screens.live_board, screens.route_detail, screens.timetable_board])
def test_screen_plan_has_no_python_or_nested_loops(spark, job):
    plan = plan_text(job(spark, data_dir("sf0.001")))
    for op in FORBIDDEN:
        assert op not in plan


def test_scans_prune_columns(spark):
    df = reports.relevant_buses(spark, data_dir("sf0.001"))
    plan = plan_text(df)
    assert "driver_name" not in plan and "ReadSchema" in plan


@pytest.mark.parametrize("name", ["display_buses", "fleet_preview", "search_routes_by_number", "suggest_stops",
                                  "recent_searches", "with_route"])
def test_top_k_is_limited_before_the_shuffle(spark, name):
    plan = plan_text(getattr(reports, name)(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


@pytest.mark.parametrize("name", ["primary_bus", "select_bus", "next_departure", "latest_active_pass",
                                  "dedupe_departures", "fleet_activity", "schedule_summary"])
def test_best_of_group_uses_aggregation_not_windows(spark, name):
    plan = plan_text(getattr(reports, name)(spark, data_dir("sf0.001")))
    head = plan.split("\n")[:6]
    assert not any("Window [" in line for line in head)
    assert "Aggregate" in plan
