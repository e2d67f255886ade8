"""Streams that are stopped and started again, with files that come late, out of order and twice."""
import datetime as dt

import pytest

from transit_analytics.sources import load_table
from transit_analytics.streaming.searches import merge_sessions, search_sessions
from transit_analytics.streaming.tickets import popular_routes

from .compare import data_dir, rows_of_spark


@pytest.mark.parametrize("job, table, key", [(search_sessions, "search_log", "seq"), (popular_routes, "tickets", "ticket_id")])
def test_results_equal_a_single_run_over_everything(spark, tmp_path, job, table, key):
    source, folder = data_dir("sf0.01"), str(tmp_path / "data")
    for name in {"search_log", "tickets", "buses", "routes"} - {table}:
        load_table(spark, source, name).write.parquet(f"{folder}/{name}.parquet")
    rows = load_table(spark, source, table)
    for part in (f"{key} % 3 = 2", f"{key} % 3 = 0", f"{key} % 3 < 2"):
        rows.where(part).repartition(3).write.mode("append").parquet(f"{folder}/{table}.parquet")
        found = job(spark, folder, out_dir=str(tmp_path / "split"))
    assert rows_of_spark(found) == rows_of_spark(job(spark, source, out_dir=str(tmp_path / "whole")))


def test_a_late_search_joins_two_sessions(spark):
    at = lambda *minutes: spark.createDataFrame([(1, dt.datetime(2026, 3, 8, 23) + dt.timedelta(minutes=m)) for m in minutes], "user_id long, searched_at timestamp")
    counts = lambda sessions: sorted(r.searches for r in sessions.collect())
    assert counts(merge_sessions(None, at(0, 30, 61))) == [1, 2]  # exactly half an hour keeps a session open
    stored = merge_sessions(None, at(0, 59, 119))
    assert counts(stored) == [1, 1, 1]
    assert counts(merge_sessions(stored, at(30))) == [1, 3]
    assert counts(merge_sessions(stored, at(30, 89))) == [5]
