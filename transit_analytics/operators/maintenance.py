"""Table maintenance as DataFrame transformations: defaults, keyed inserts, updates, deletes.

Parquet files are immutable, so each operation returns the new table; jobs
write it as a new version instead of mutating in place.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import BUS_STATUSES, DEFAULTS, NATURAL_KEY, ROUTE_CHILDREN, SCHEMAS


def apply_defaults(rows: DataFrame, table: str, as_of=None) -> DataFrame:
    """Complete inserted rows: absent columns get the schema default, a fresh id and timestamps.

    Only columns missing from ``rows`` are filled; an explicit NULL stays NULL.
    ``as_of`` (a timestamp Column or literal) stands for the insert time.
    """
    now = F.current_timestamp() if as_of is None else (as_of if isinstance(as_of, F.Column) else F.lit(as_of))
    schema = SCHEMAS[table]
    cols = []
    for f in schema.fields:
        if f.name in rows.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
            continue
        default = DEFAULTS.get(table, {}).get(f.name)
        if f.name == "id":
            value = F.expr("uuid()")
        elif f.name == "created_at" or default == "now":
            value = now
        elif default == "today":
            value = F.to_date(now)
        elif default is not None:
            value = F.lit(default)
        else:
            value = F.lit(None)
        cols.append(value.cast(f.dataType).alias(f.name))
    return rows.select(*cols)


def insert_ignore(target: DataFrame, batch: DataFrame, key: Iterable[str] | None, order: Iterable) -> DataFrame:
    """Insert batch rows whose key is new: existing rows win, then the first batch row in ``order``.

    Tables without a natural key always append.  Rows with a NULL key are
    never inserted.  Running the same batch again changes nothing.
    """
    if not key:
        return target.unionByName(batch)
    key = list(key)
    nonnull = F.lit(True)
    for k in key:
        nonnull = nonnull & F.col(k).isNotNull()
    w = Window.partitionBy(*key).orderBy(*order)
    first = batch.where(nonnull).withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")
    new = first.join(target.select(*key).distinct(), key, "left_anti")
    return target.unionByName(new)


def insert_ignore_table(target: DataFrame, batch: DataFrame, table: str) -> DataFrame:
    """:func:`insert_ignore` with the table's natural key and batch order ``(created_at, id)``."""
    return insert_ignore(target, batch, NATURAL_KEY[table],
                         [F.col("created_at").asc_nulls_last(), F.col("id").asc_nulls_last()])


def apply_updates(target: DataFrame, changes: DataFrame, key: Iterable[str], order: Iterable[str],
                  columns: Iterable[str]) -> DataFrame:
    """Keyed update: per key and column, the value of the last change (by ``order``) that sets it.

    A NULL in a change means "not set".  Keys absent from ``target`` change
    nothing and rows without a change keep their values.  Maxima of
    ``(order..., value)`` are idempotent, so repeated or reordered changes
    give the same table.
    """
    return merge_values(target, latest_values(changes, key, order, columns), key, columns)


def latest_values(changes: DataFrame, key: Iterable[str], order: Iterable[str], columns: Iterable[str]) -> DataFrame:
    """Per key and column: ``(order..., value)`` of the last change that sets it."""
    return changes.groupBy(*key).agg(*(
        F.max(F.when(F.col(c).isNotNull(), F.struct(*order, F.col(c).alias("value")))).alias(c) for c in columns))


def merge_values(target: DataFrame, latest: DataFrame, key: Iterable[str], columns: Iterable[str]) -> DataFrame:
    """Overlay :func:`latest_values` on the stored rows."""
    u = latest.select(*key, *[F.col(c).alias(f"_u_{c}") for c in columns])
    return target.join(u, list(key), "left").withColumns({c: F.coalesce(F.col(f"_u_{c}.value"), F.col(c)) for c in columns}).drop(
        *[f"_u_{c}" for c in columns])


BUS_CHANGE_COLUMNS = ("status", "seats_occupied", "delay_mins", "current_stop_index", "last_gps_update")


def bus_event_problem() -> F.Column:
    """Why a vehicle event cannot be applied, or NULL."""
    return (F.when(F.col("status").isNotNull() & ~F.col("status").isin(*BUS_STATUSES), F.lit("invalid_status"))
            .when(F.col("seats_occupied") < 0, F.lit("negative_seats")))


def latest_bus_values(changes: DataFrame, columns: Iterable[str] = BUS_CHANGE_COLUMNS) -> DataFrame:
    """Per registration and column: the newest non-NULL value among valid events, with its version.

    Each column keeps ``(changed_at, seq, value)``; taking maxima is
    idempotent, so duplicates and replays in any order give the same result,
    and the aggregation combines map-side for a very chatty vehicle.
    """
    return latest_values(changes.where(bus_event_problem().isNull()), ["registration"], ["changed_at", "seq"], columns)


def merge_bus_values(buses: DataFrame, latest: DataFrame, columns: Iterable[str] = BUS_CHANGE_COLUMNS) -> DataFrame:
    """Overlay the newest event values on the stored buses; unknown registrations change nothing."""
    return merge_values(buses, latest, ["registration"], columns)


def apply_bus_changes(buses: DataFrame, changes: DataFrame) -> DataFrame:
    """The bus snapshot after the change feed: per column, the latest valid value set wins."""
    return merge_bus_values(buses, latest_bus_values(changes))


def cascade_delete(tables: dict[str, DataFrame], route_nos: DataFrame) -> dict[str, DataFrame]:
    """Remove routes and their stops, buses and slots; incidents and passes stay as they are."""
    doomed = route_nos.select("route_no").where(F.col("route_no").isNotNull()).distinct()
    out = dict(tables)
    for t in ("routes",) + ROUTE_CHILDREN:
        if t in out:
            out[t] = out[t].join(doomed, "route_no", "left_anti")
    return out
