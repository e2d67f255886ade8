"""Jobs that write can be run again without writing anything twice."""

import os
import tempfile

from pyspark.sql import functions as F

from transit_analytics.plans import maintenance

from .compare import data_dir, rows_of_spark


def _fresh():
    return tempfile.mkdtemp(prefix="transit-rerun-test-")


def test_issuing_twice_appends_each_pass_once(spark):
    out, folder = _fresh(), data_dir("sf0.01")
    first = rows_of_spark(maintenance.issue_passes(spark, folder, out_dir=out))
    second = rows_of_spark(maintenance.issue_passes(spark, folder, out_dir=out))
    register = spark.read.parquet(os.path.join(out, "epasses"))
    assert first == second
    assert register.count() == register.select("pass_id").distinct().count() == len(first)
    rejected = spark.read.parquet(os.path.join(out, "rejected"))
    assert rejected.count() == rejected.select("application_id").distinct().count() > 0


def test_loading_a_route_batch_twice_adds_no_row(spark):
    out, folder = _fresh(), data_dir("sf0.01")
    first = rows_of_spark(maintenance.insert_ignore_routes(spark, folder, out_dir=out))
    second = rows_of_spark(maintenance.insert_ignore_routes(spark, folder, out_dir=out))
    assert first == second
    assert len({r[1] for r in first}) == len(first)


def test_landing_the_feed_again_writes_no_duplicate(spark):
    out, folder = _fresh(), data_dir("sf0.01")
    counts = rows_of_spark(maintenance.ingest_bus_changes(spark, folder, out_dir=out))
    landed = spark.read.parquet(os.path.join(out, "events"))
    n = landed.count()
    assert n == landed.select("seq").distinct().count()
    again = rows_of_spark(maintenance.ingest_bus_changes(spark, folder, out_dir=out))
    assert again == counts
    assert spark.read.parquet(os.path.join(out, "events")).count() == n
    quarantined = spark.read.parquet(os.path.join(out, "events")).where("quarantined = 'true'")
    assert quarantined.where(F.col("reason").isNull()).count() == 0
    assert sorted(r[0] for r in quarantined.select("reason").distinct().collect()) == [
        "invalid_status", "negative_seats", "unknown_registration"]


def test_snapshot_load_writes_the_same_clean_tables(spark):
    folder = data_dir("sf0.01")
    a, b = _fresh(), _fresh()
    maintenance.load_network_snapshot(spark, folder, out_dir=a)
    maintenance.load_network_snapshot(spark, folder, out_dir=b)
    for t in maintenance.MASTER_TABLES:
        assert rows_of_spark(spark.read.parquet(f"{a}/clean/{t}")) == rows_of_spark(spark.read.parquet(f"{b}/clean/{t}"))
