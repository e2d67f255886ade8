"""The clock parser and formatters agree with a plain statement of their rules on random text."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from transit_analytics.functions.clock import clock12, hhmm, minutes_of_day

TEXT = st.one_of(st.none(), st.text(alphabet="0123456789: .\tab", max_size=9))


def python_minutes(t):
    if t is None or t == "":
        return 0
    parts = t.split(":")
    if len(parts) < 2:
        return None
    h, m = parts[0].strip(" \t"), parts[1].strip(" \t")
    if not (re.fullmatch("[0-9]+", h) and re.fullmatch("[0-9]+", m)):
        return None
    v = int(h) * 60 + int(m)
    return v if v < 2 ** 31 else None


def python_clock12(t):
    if t is None or t == "":
        return "--"
    parts = t.split(":")
    if len(parts) < 2:
        return None
    h, m = parts[0].strip(" \t"), parts[1].strip(" \t")
    if not (re.fullmatch("[0-9]+", h) and re.fullmatch("[0-9]+", m)):
        return None
    hv, mv = int(h), int(m)
    return f"{hv % 12 or 12}:{mv:02d} {'AM' if hv < 12 else 'PM'}"


@settings(max_examples=60, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=40))
def test_minutes_and_twelve_hour_text(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(minutes_of_day("t").alias("m"), clock12("t").alias("c")).collect()
    assert [r.m for r in got] == [python_minutes(t) for t in texts]
    assert [r.c for r in got] == [python_clock12(t) for t in texts]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(min_value=-5000, max_value=5000)), min_size=1, max_size=40))
def test_minutes_format_wraps_the_day(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "m int")
    got = [r[0] for r in df.select(hhmm("m")).collect()]
    assert got == [None if v is None else f"{(v % 1440) // 60:02d}:{v % 60:02d}" for v in values]
