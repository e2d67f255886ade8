"""Invariants that hold at every minute of the day on the network tables."""

import pytest
from pyspark.sql import functions as F

from transit_analytics.plans import reports, screens

from .compare import data_dir

MINUTES = [0, 300, 380, 390, 750, 1100, 1439]


def test_every_shown_route_has_one_headline_bus(spark):
    board = screens.live_board(spark, data_dir("sf0.01"), now=390)
    per_route = board.groupBy("search", "route_no").agg(F.count_if("is_primary").alias("p"))
    assert per_route.where(F.col("p") != 1).count() == 0


@pytest.mark.parametrize("now", MINUTES)
def test_done_plus_upcoming_is_total(spark, now):
    s = reports.schedule_summary(spark, data_dir("sf0.01"), now=now)
    assert s.where(F.col("done") + F.col("upcoming") != F.col("total")).count() == 0


@pytest.mark.parametrize("now", MINUTES)
def test_estimated_load_stays_within_bounds(spark, now):
    o = reports.estimated_occupancy(spark, data_dir("sf0.01"), now=now)
    bad = o.where((F.col("pct") < 0) & (F.col("pct").isNotNull()) & (F.col("source") == "estimate"))
    assert bad.count() == 0
    assert o.where(F.col("pct") > 100).count() == 0
