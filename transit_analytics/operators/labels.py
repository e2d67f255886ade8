"""Clock fields, service periods, normalised trip times and localised labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.clock import NETWORK_TZ, clock12_of, day_period, hhmm, local_wall_clock, minutes_of_day


def normalize_trip_times(trips: DataFrame) -> DataFrame:
    """Trip times as minutes of day and back as padded ``HH:MM``, flagging trips past midnight."""
    t = trips.withColumns({"dep": minutes_of_day("departure_time"), "arr": minutes_of_day("arrival_time")})
    return t.withColumns({"dep_text": hhmm("dep"), "crosses_midnight": F.col("arr") < F.col("dep")})


def with_local_clock(events: DataFrame, ts_col: str, tz: str = NETWORK_TZ) -> DataFrame:
    """Local date, hour, minute of day and 12-hour clock of an instant, whatever the session zone."""
    local = local_wall_clock(ts_col, tz)
    e = events.withColumn("_local", local)
    return e.withColumns({
        "local_date": F.to_date("_local"),
        "hour": F.hour("_local"),
        "minute_of_day": F.hour("_local") * 60 + F.minute("_local"),
        "clock12": clock12_of(F.col("_local")),
    }).drop("_local")


def with_day_period(events: DataFrame, ts_col: str, tz: str = NETWORK_TZ) -> DataFrame:
    """Service period of each event's local hour: morning or evening peak, night or off-peak."""
    e = events.withColumn("hour", F.hour(local_wall_clock(ts_col, tz)))
    return e.withColumn("period", day_period("hour"))


def localize(rows: DataFrame, dictionary: DataFrame, key_col: str, lang: str | F.Column,
             fallback_lang: str = "en", label_col: str = "label") -> DataFrame:
    """Label rows from a ``(lang, key, text)`` dictionary: own language, else the fallback, else the key.

    Empty texts count as missing.  The dictionary is joined twice on its
    key; it is deduplicated per language and key first, so a repeated entry
    cannot multiply rows.
    """
    d = (dictionary.where(F.col("text").isNotNull() & (F.col("text") != ""))
         .groupBy("lang", "key").agg(F.min("text").alias("text")))
    lang_c = F.lit(lang) if isinstance(lang, str) else lang
    r = rows.withColumn("_lang", lang_c)
    own = d.select(F.col("lang").alias("_lang"), F.col("key").alias(key_col), F.col("text").alias("_own"))
    fb = d.where(F.col("lang") == fallback_lang).select(F.col("key").alias(key_col), F.col("text").alias("_fb"))
    j = r.join(own, ["_lang", key_col], "left").join(fb, key_col, "left")
    return j.withColumn(label_col, F.coalesce("_own", "_fb", key_col)).drop("_lang", "_own", "_fb")
