"""Jobs that land feeds and maintain tables, writing under the shared checkpoint folder.

Every job returns a small DataFrame describing its result, read back from
what it wrote.  Jobs that must be safe to rerun (landing a feed, appending to
the pass register, loading a route batch) keep their outputs in a folder
derived from the source, so a second run finds the first run's work.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.clock import utc_date
from ..functions.ranking import grouped_running_max
from ..operators import feed, maintenance, passes
from ..schemas import ENUMS, NATURAL_KEY, NOT_NULL, SCHEMAS
from ..session import work_dir
from ..sources import load_table, read_stream, write_table
from ..sources.storage import read_or_empty, stable_dir
from ..streaming.sinks import EventLog, run_to_end, start

SNAPSHOT_COLUMNS = ("registration", "route_no", "status", "seats_occupied", "delay_mins", "current_stop_index",
                 "last_gps_update")


def load_table_job(spark: SparkSession, data_dir: str, table: str = "routes",
                   columns=("route_no", "bus_type", "capacity", "distance_km")) -> DataFrame:
    """Typed scan of one table with the chosen columns, every stored row kept."""
    return load_table(spark, data_dir, table, list(columns) if columns else None)


def apply_defaults_job(spark: SparkSession, data_dir: str, table: str = "bus_stops",
                       sent=("stop_name", "route_no", "stop_index", "landmark", "latitude", "longitude")) -> DataFrame:
    """Complete an insert payload that sends only ``sent`` columns with the schema's defaults.

    The stored rows stand in for the payload; the insert time is each row's
    own ``created_at`` so the result is reproducible.
    """
    rows = load_table(spark, data_dir, table)
    payload = rows.select(*sent, F.col("created_at").alias("_at"))
    return maintenance.apply_defaults(payload, table, as_of=F.col("_at"))


def apply_bus_changes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Upsert the vehicle change feed into a new bus snapshot; ignored events are quarantined with a reason."""
    out = out_dir or work_dir(spark, "apply_bus_changes")
    buses = load_table(spark, data_dir, "buses")
    changes = load_table(spark, data_dir, "bus_changes")
    ignored = feed.with_reason(changes, buses).where(F.col("reason").isNotNull())
    write_table(ignored.dropDuplicates(["seq"]), f"{out}/quarantine")
    snap = write_table(maintenance.apply_bus_changes(buses, changes), f"{out}/buses")
    return snap.select(*SNAPSHOT_COLUMNS)


def apply_pass_changes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply pass decision events to the pass register and write the updated register."""
    out = out_dir or work_dir(spark, "apply_pass_changes")
    reg = passes.apply_pass_changes(load_table(spark, data_dir, "epasses"), load_table(spark, data_dir, "pass_changes"))
    return write_table(reg, f"{out}/epasses").select("id", "pass_id", "status", "updated_at")


# ---------------------------------------------------------------- landing the vehicle feed


def land_bus_changes(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Stream the feed into one table of distinct events in folders by day, and return it.

    Events that cannot be applied are kept apart in folders ``quarantined=true``,
    with their ``reason``.  A rerun after a stop resumes where it left off and
    never writes an event twice.
    """
    log = EventLog(spark, f"{out_dir}/events", by=["quarantined"])
    events = feed.with_reason(read_stream(spark, data_dir, "bus_changes"), load_table(spark, data_dir, "buses"))
    events = events.withColumn("quarantined", F.col("reason").isNotNull())
    run_to_end([start(events.writeStream.foreachBatch(log), f"{out_dir}/_checkpoint")])
    return log.stored()


def bus_feed_day_counts(events: DataFrame, buses: DataFrame) -> DataFrame:
    """Per UTC day of distinct events: all, invalid ones, those of unknown vehicles, and late ones.

    An event is late when an earlier-numbered event of the same vehicle has a
    later ``changed_at``; the running maximum is computed range-partitioned so
    a chatty vehicle does not land in one task.
    """
    e = feed.with_known_vehicle(events.select("seq", "registration", "changed_at", "status", "seats_occupied"), buses)
    e = e.select("seq", "registration", "changed_at", "known", maintenance.bus_event_problem().isNotNull().alias("invalid"))
    e = grouped_running_max(e, ["registration"], [F.col("seq")], "changed_at", "_prev_max")
    return (e.groupBy(utc_date("changed_at").alias("day")).agg(
        F.count(F.lit(1)).alias("events"), F.count_if("invalid").alias("invalid"),
        F.count_if(~F.col("known")).alias("unknown"),
        F.count_if(F.coalesce(F.col("changed_at") < F.col("_prev_max"), F.lit(False))).alias("late")))


def ingest_bus_changes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land the vehicle feed (deduplicated, validated, quarantined) and report daily counts of what has landed."""
    out = out_dir or stable_dir(spark, "ingest_bus_changes", data_dir)
    return bus_feed_day_counts(land_bus_changes(spark, data_dir, out), load_table(spark, data_dir, "buses"))


# ---------------------------------------------------------------- nightly master-data load


def _dedupe_on_key(table: str, good: DataFrame) -> DataFrame:
    key = NATURAL_KEY[table]
    d = good.distinct()
    if not key:
        return d
    w = Window.partitionBy(*key).orderBy(F.col("created_at").asc_nulls_last(), F.col("id").asc_nulls_last())
    return d.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")


MASTER_TABLES = ("routes", "bus_stops", "timetable", "buses")
# Enumerations the nightly load enforces.
LOAD_ENUMS = {"routes": ("bus_type",), "buses": ("status",)}


def load_network_snapshot(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate, quarantine and key-dedupe the master tables, and write the clean tables.

    A row is bad when a NOT NULL column is null, an enforced enumeration has
    another value, or (for stops, slots and buses) its route number is in no
    route.  Good rows keep one per natural key: the earliest created, ties by
    smallest id.  The clean tables depend only on the input, so a rerun
    writes the same tables.
    """
    out = out_dir or work_dir(spark, "load_network_snapshot")
    routes = load_table(spark, data_dir, "routes")
    known = routes.where(F.col("route_no").isNotNull()).select("route_no").distinct().withColumn("_known", F.lit(True))
    stats = []
    quarantined = []
    for t in MASTER_TABLES:
        df = routes if t == "routes" else load_table(spark, data_dir, t)
        checked = _check_master(t, df, None if t == "routes" else known)
        quarantined.append(checked.where(F.col("reason").isNotNull()).select(
            F.lit(t).alias("table_name"), "id", "reason"))
        clean = write_table(_dedupe_on_key(t, checked.where(F.col("reason").isNull()).drop("reason")),
                            f"{out}/clean/{t}")
        read = checked.groupBy(F.lit(t).alias("table_name")).agg(
            F.count(F.lit(1)).alias("rows_read"), F.count_if(F.col("reason").isNotNull()).alias("rows_bad"))
        kept = clean.groupBy(F.lit(t).alias("table_name")).agg(F.count(F.lit(1)).alias("rows_kept"))
        stats.append(read.join(kept, "table_name", "full").select(
            "table_name", F.coalesce("rows_read", F.lit(0)).alias("rows_read"),
            F.coalesce("rows_bad", F.lit(0)).alias("rows_bad"), F.coalesce("rows_kept", F.lit(0)).alias("rows_kept")))
    write_table(reduce(DataFrame.unionByName, quarantined), f"{out}/quarantine")
    return reduce(DataFrame.unionByName, stats)


def _check_master(table: str, df: DataFrame, known: DataFrame | None) -> DataFrame:
    checks = [F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in NOT_NULL[table]]
    for c in LOAD_ENUMS.get(table, ()):
        checks.append(F.when(F.col(c).isNotNull() & ~F.col(c).isin(*ENUMS[table][c]), F.lit(f"enum:{c}")))
    d = df.withColumn("reason", F.coalesce(*checks))
    if known is not None:
        d = d.join(known, "route_no", "left").withColumn(
            "reason", F.coalesce("reason", F.when(F.col("_known").isNull(), F.lit("unknown_route")))).drop("_known")
    return d


# ---------------------------------------------------------------- passes and routes registers


def append_new(spark: SparkSession, rows: DataFrame, path: str, key: str | list[str]) -> None:
    """Append the rows whose ``key`` (one or more columns) is not yet stored at ``path`` (creating it on first use)."""
    stored = read_or_empty(spark, path, rows.schema)
    rows.join(stored.select(key), key, "left_anti").write.mode("append").parquet(path)


def issue_passes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Issue pending passes for valid applications, quarantine the rest, append new passes to the register.

    The register lives in a folder derived from the source; a pass number
    already in it is never appended again, so reruns add nothing.
    """
    out = out_dir or stable_dir(spark, "issue_passes", data_dir)
    apps = load_table(spark, data_dir, "pass_applications")
    screened = passes.screen_applications(apps)
    rejected = screened.where(F.col("reason").isNotNull())
    append_new(spark, rejected, f"{out}/rejected", "application_id")
    issued = passes.issue_passes(apps)
    append_new(spark, issued.drop("application_id"), f"{out}/epasses", "pass_id")
    return issued.select("application_id", "pass_id", "aadhaar_last4", "amount", "status", "valid_from",
                         "valid_until", "auto_renewal", "payment_method")


def insert_ignore_routes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load every route row as a batch into a route table, keeping existing rows on key conflict.

    The target starts empty; the first row per route number in
    ``(created_at, id)`` order wins, and a second run of the same batch adds
    no row.
    """
    out = out_dir or stable_dir(spark, "insert_ignore_routes", data_dir)
    target_path = f"{out}/routes"
    batch = load_table(spark, data_dir, "routes")
    target = read_or_empty(spark, target_path, SCHEMAS["routes"])
    merged = maintenance.insert_ignore_table(target, batch, "routes")
    new = merged.join(target.select("route_no"), "route_no", "left_anti")
    new.write.mode("append").parquet(target_path)
    return spark.read.parquet(target_path).select("id", "route_no", "duration_mins", "created_at")


def cascade_delete_routes(spark: SparkSession, data_dir: str, suffix: str = "K", out_dir: str | None = None) -> DataFrame:
    """Delete routes whose number ends with ``suffix`` with their stops, buses and slots; write the six tables."""
    out = out_dir or work_dir(spark, "cascade_delete_routes")
    names = ("routes", "bus_stops", "buses", "timetable", "breakdown_cases", "epasses")
    tables = {t: load_table(spark, data_dir, t) for t in names}
    doomed = tables["routes"].where(F.col("route_no").endswith(suffix)).select("route_no")
    after = maintenance.cascade_delete(tables, doomed)
    rows = []
    for t in names:
        written = write_table(after[t], f"{out}/{t}")
        before = tables[t].groupBy(F.lit(t).alias("table_name")).agg(F.count(F.lit(1)).alias("rows_before"))
        after_n = written.groupBy(F.lit(t).alias("table_name")).agg(F.count(F.lit(1)).alias("rows_after"))
        rows.append(before.join(after_n, "table_name", "full").select(
            "table_name", F.coalesce("rows_before", F.lit(0)).alias("rows_before"),
            F.coalesce("rows_after", F.lit(0)).alias("rows_after")))
    return reduce(DataFrame.unionByName, rows)
