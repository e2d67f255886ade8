"""Clock arithmetic on local ``HH:MM`` texts and UTC instants.

Trip times are stored as local wall-clock text.  :func:`minutes_of_day` is the
one parser every operator uses, so all of them agree on malformed input.
Instants are converted without the session time zone, because the session
belongs to whoever runs the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_, strip_ws

NETWORK_TZ = "Asia/Kolkata"
MINUTES_PER_DAY = 1440


def _part(c: Column, i: int) -> Column:
    return strip_ws(F.split_part(c, F.lit(":"), F.lit(i)))


def minutes_of_day(t: str | Column) -> Column:
    """Minutes since midnight of an ``H:M`` text.

    NULL or empty text is 0.  Otherwise the first two ``:``-separated parts,
    trimmed, must be digit strings; the value is ``h * 60 + m`` with no range
    check, so ``30:05`` is 1805 and ``06:05:00`` is 365.  Any other text is NULL.
    """
    c = col_(t)
    h, m = _part(c, 1), _part(c, 2)
    ok = h.rlike("^[0-9]+$") & m.rlike("^[0-9]+$")
    value = F.try_add(F.try_multiply(h.try_cast("int"), F.lit(60)), m.try_cast("int"))
    return F.when(c.isNull() | (c == ""), F.lit(0)).when(ok, value).cast("int")


def hhmm(minutes: str | Column) -> Column:
    """Minutes as zero-padded ``HH:MM`` of the day, wrapping modulo 24 hours."""
    m = F.pmod(col_(minutes), F.lit(MINUTES_PER_DAY))
    return F.when(m.isNotNull(), F.format_string("%02d:%02d", F.floor(m / 60).cast("int"), (m % 60).cast("int")))


def clock12(t: str | Column) -> Column:
    """12-hour text of an ``H:M`` text: ``--`` for NULL or empty, ``h:MM AM``/``PM``.

    Hours 0 and 12 show as 12; the parts must be digit strings, else NULL.
    """
    c = col_(t)
    h, m = _part(c, 1), _part(c, 2)
    ok = h.rlike("^[0-9]+$") & m.rlike("^[0-9]+$")
    hi, mi = h.try_cast("long"), m.try_cast("long")
    h12 = F.when(hi % 12 == 0, F.lit(12)).otherwise(hi % 12)
    text = F.format_string("%d:%02d %s", h12, mi, F.when(hi < 12, F.lit("AM")).otherwise(F.lit("PM")))
    return F.when(c.isNull() | (c == ""), F.lit("--")).when(ok, text)


def duration_text(minutes: str | Column) -> Column:
    """``N min`` below an hour, ``Hh`` on whole hours, else ``Hh Mmin``."""
    d = col_(minutes)
    h, m = F.floor(d / 60).cast("long"), F.pmod(d, F.lit(60))
    return (F.when(d.isNull(), F.lit(None)).when(d < 60, F.format_string("%d min", d))
            .when(m == 0, F.format_string("%dh", h))
            .otherwise(F.format_string("%dh %dmin", h, m)))


def hours_minutes(minutes: str | Column, minute_suffix: str = "m") -> Column:
    """``Hh Mm`` for a positive count of minutes."""
    d = col_(minutes)
    return F.when(d.isNotNull(),
                  F.format_string("%dh %d" + minute_suffix, F.floor(d / 60).cast("long"), F.pmod(d, F.lit(60))))


def utc_wall_clock(ts: str | Column) -> Column:
    """The UTC wall clock of an instant, as ``TIMESTAMP_NTZ``, whatever the session zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(col_(ts)),
                           F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def local_wall_clock(ts: str | Column, tz: str = NETWORK_TZ) -> Column:
    """The wall clock of an instant in ``tz``, as ``TIMESTAMP_NTZ``."""
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall_clock(ts))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC."""
    return F.to_date(utc_wall_clock(ts))


def clock12_of(local: Column) -> Column:
    """``hh:mm AM``/``PM`` of a wall clock, the hour zero-padded, 0 shown as 12."""
    h = F.hour(local)
    h12 = F.when(h % 12 == 0, F.lit(12)).otherwise(h % 12)
    return F.format_string("%02d:%02d %s", h12, F.minute(local), F.when(h < 12, F.lit("AM")).otherwise(F.lit("PM")))


def day_period(hour: str | Column) -> Column:
    """Service period of a local hour; bounds are inclusive and the first case wins."""
    h = col_(hour)
    return (F.when(h.between(6, 9), F.lit("morning_peak"))
            .when(h.between(17, 20), F.lit("evening_peak"))
            .when((h >= 22) | (h < 5), F.lit("night"))
            .otherwise(F.lit("off_peak")))
