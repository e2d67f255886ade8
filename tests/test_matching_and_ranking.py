"""The equi-join substring matcher and the range-partitioned rankings agree with brute force."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from transit_analytics.functions.ranking import global_row_number, grouped_row_number, grouped_running_max
from transit_analytics.functions.text import contains_match, like_contains_pattern

NAMES = ["rtc complex", "mvp colony", "rushikonda", "100% road", "a_b junction", "back\\slash stop", "gajuwaka",
         "nad x road", "", "é bus stand", "kommadi", "rtc"]
TERMS = ["rtc", "c", "%", "_", "__", "%%_", "a_b", "100%", "x r", "\\s", "k_m", "o%i", "zzz", "", "é", "ad%ro"]


def brute(spark, wildcards, empty_all=False):
    t = spark.createDataFrame([(x,) for x in TERMS], "tkey string")
    n = spark.createDataFrame([(x,) for x in NAMES], "nkey string")
    pairs = t.crossJoin(n)
    if wildcards:
        cond = F.like(F.col("nkey"), like_contains_pattern(F.col("tkey")))
    else:
        cond = F.col("nkey").contains(F.col("tkey")) & ((F.length("tkey") > 0) | F.lit(empty_all))
    return sorted(tuple(r) for r in pairs.where(cond).distinct().collect())


def fast(spark, wildcards, empty_all=False):
    t = spark.createDataFrame([(x,) for x in TERMS], "tkey string")
    n = spark.createDataFrame([(x,) for x in NAMES], "nkey string")
    got = contains_match(t, "tkey", n, "nkey", wildcards=wildcards, empty_matches_all=empty_all)
    return sorted(tuple(r) for r in got.distinct().collect())


def test_like_matcher_equals_nested_loop(spark):
    assert fast(spark, True) == brute(spark, True)


def test_literal_matcher_equals_nested_loop(spark):
    assert fast(spark, False) == brute(spark, False)
    assert fast(spark, False, True) == brute(spark, False, True)


def _skewed(spark):
    rng = random.Random(7)
    rows = [("hot" if i % 3 == 0 else f"g{rng.randrange(40)}", rng.randrange(1000), i) for i in range(3000)]
    rows += [(None, 5, 99999)]
    return spark.createDataFrame(rows, "g string, v int, k int")


def test_grouped_row_number_equals_window(spark):
    df = _skewed(spark)
    got = grouped_row_number(df, ["g"], [F.col("v"), F.col("k")], partitions=7)
    want = df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy("v", "k")))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_global_row_number_equals_window(spark):
    df = _skewed(spark)
    got = global_row_number(df, [F.col("v").desc(), F.col("k")], partitions=5)
    want = df.withColumn("rank", F.row_number().over(Window.orderBy(F.col("v").desc(), "k")))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_grouped_running_max_equals_window(spark):
    df = _skewed(spark)
    got = grouped_running_max(df, ["g"], [F.col("k")], "v", "prev", partitions=6)
    w = Window.partitionBy("g").orderBy("k").rowsBetween(Window.unboundedPreceding, -1)
    want = df.withColumn("prev", F.max("v").over(w))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


WORDS = st.text(alphabet="ab%_ \\", max_size=6)


@settings(max_examples=25, deadline=None)
@given(st.lists(WORDS, min_size=1, max_size=8), st.lists(WORDS, min_size=1, max_size=8), st.booleans())
def test_matcher_equals_nested_loop_on_random_text(spark, terms, names, wildcards):
    t = spark.createDataFrame([(x,) for x in terms], "tkey string")
    n = spark.createDataFrame([(x,) for x in names], "nkey string")
    got = sorted(tuple(r) for r in contains_match(t, "tkey", n, "nkey", wildcards=wildcards).distinct().collect())
    pairs = t.crossJoin(n)
    cond = (F.like(F.col("nkey"), like_contains_pattern(F.col("tkey"))) if wildcards
            else F.col("nkey").contains(F.col("tkey")) & (F.length("tkey") > 0))
    want = sorted(tuple(r) for r in pairs.where(cond).distinct().collect())
    assert got == want
