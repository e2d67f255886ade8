"""Results do not depend on the session time zone."""

import pytest

from transit_analytics.plans import maintenance, reports
from transit_analytics.plans.sql_statements import report_sql

from .compare import data_dir, duck, rows_of_spark, rows_of_sql

SQL = report_sql()


@pytest.mark.parametrize("name", ["with_local_clock", "with_day_period", "assign_pass_ids", "issue_passes",
                                  "ingest_bus_changes", "fleet_status_by_hour"])
def test_same_rows_in_another_session_zone(spark, name):
    folder = data_dir("sf0.01")
    job = getattr(reports, name, None) or getattr(maintenance, name)
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = job(spark, folder)
        dates = [f.name for f in df.schema.fields if f.dataType.simpleString() in ("date", "int", "string", "bigint")]
        got = rows_of_spark(df.select(*dates))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == rows_of_sql(duck(folder), SQL[name], dates)
