"""Trip columns and predicates shared by the board, tracker and timetable.

Three different notions of a trip being over coexist on purpose:
``completed`` (status-aware, used by the tracker and board), the clock-only
phase of :func:`trip_phase`, and a schedule slot being ``departed``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.clock import minutes_of_day

# Statuses that keep a bus on the board whatever the clock says.
STICKY_STATUSES = ("delayed", "breakdown")


def lit_(v) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def with_trip_minutes(df: DataFrame, dep: str = "departure_time", arr: str = "arrival_time") -> DataFrame:
    """Add ``dep`` and ``arr``: minutes of day of the stored times (NULL when malformed)."""
    return df.withColumns({"dep": minutes_of_day(dep), "arr": minutes_of_day(arr)})


def sticky() -> Column:
    return F.coalesce(F.col("status").isin(*STICKY_STATUSES), F.lit(False))


def mid_trip(now) -> Column:
    """Between departure and arrival, both inclusive; a trip past midnight never is."""
    n = lit_(now)
    return F.coalesce((F.col("dep") <= n) & (n <= F.col("arr")), F.lit(False))


def completed(now) -> Column:
    """Past the undelayed arrival and neither delayed nor broken down; unknown arrival is not completed."""
    return F.coalesce(lit_(now) > F.col("arr"), F.lit(False)) & ~sticky()


def relevant(now, window=60) -> Column:
    """Worth showing: sticky, or not yet arrived and leaving within ``window`` minutes (a number or column)."""
    n = lit_(now)
    return sticky() | F.coalesce((n <= F.col("arr")) & (F.col("dep") <= n + lit_(window)), F.lit(False))
