"""Every report and job with a SQL statement returns the same rows as that SQL run in DuckDB."""

import pytest

from transit_analytics.plans import maintenance, reports, screens, service
from transit_analytics.streaming import buses as bus_streams
from transit_analytics.streaming import passes as pass_streams
from transit_analytics.streaming import searches as search_streams
from transit_analytics.streaming import tickets as ticket_streams
from transit_analytics.plans.sql_statements import report_sql

from .compare import data_dir, diff, duck, rows_of_spark, rows_of_sql

SQL = report_sql()
# Jobs whose function name differs from the report name.
JOBS = {
    "load_table": maintenance.load_table_job,
    "apply_defaults": maintenance.apply_defaults_job,
    "pass_status_stream": pass_streams.pass_status_stream,
    "bus_state_stream": bus_streams.bus_state_stream,
    "recent_searches_stream": search_streams.recent_searches_stream,
    "search_sessions": search_streams.search_sessions,
    "popular_routes": ticket_streams.popular_routes,
    "live_board": screens.live_board,
    "live_board_searches": screens.live_board_searches,
    "timetable_board": screens.timetable_board,
    "route_detail": screens.route_detail,
}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_report_matches_sql(spark, name, sf):
    folder = data_dir(sf)
    job = JOBS.get(name) or next(getattr(m, name) for m in (reports, service, maintenance) if hasattr(m, name))
    df = job(spark, folder)
    got = rows_of_spark(df)
    want = rows_of_sql(duck(folder), SQL[name], df.columns)
    only_spark, only_sql = diff(got, want)
    assert not only_spark and not only_sql, f"{name}: spark-only {only_spark} sql-only {only_sql}"
