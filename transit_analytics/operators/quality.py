"""Data-quality reports on the stored tables: constraints, keys and route references."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import ENUMS, KEYS, NOT_NULL, ROUTE_CHILDREN


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def violation_array(table: str, df: DataFrame) -> F.Column:
    """Array of ``(rule, value)`` structs for every rule a row breaks."""
    checks = []
    for c in NOT_NULL.get(table, ()):
        if c in df.columns:
            checks.append(F.when(F.col(c).isNull(), F.struct(F.lit(f"not_null:{c}").alias("rule"),
                                                             F.lit(None).cast("string").alias("value"))))
    for c, allowed in ENUMS.get(table, {}).items():
        checks.append(F.when(F.col(c).isNotNull() & ~F.col(c).isin(*allowed),
                             F.struct(F.lit(f"enum:{c}").alias("rule"), F.col(c).cast("string").alias("value"))))
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def check_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table, row id and broken NOT NULL or enum rule; exact repeats report once."""
    frames = []
    for name, df in tables.items():
        v = df.select(F.col("id").cast("string").alias("id"), F.explode(violation_array(name, df)).alias("_v"))
        frames.append(v.select(F.lit(name).alias("table_name"), "id", F.col("_v.rule").alias("rule"),
                               F.col("_v.value").alias("value")))
    return _union(frames).distinct()


def key_value(key: tuple[str, ...]) -> F.Column:
    return F.col(key[0]).cast("string") if len(key) == 1 else F.concat_ws("|", *[F.col(k).cast("string") for k in key])


def check_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Key values held by two or more rows, with how many rows and how many distinct versions.

    Every row gives one entry per key with a digest of all its columns, so only
    keys and digests are shuffled, and all tables are counted together.
    """
    frames = []
    for name, df in tables.items():
        keys = KEYS.get(name, ())
        if not keys:
            continue
        version = F.unhex(F.sha2(F.to_json(F.struct(*(F.col(c).cast("string").alias(c) for c in df.columns))), 256))
        entries = F.array(*[F.struct(F.lit(",".join(k)).alias("key_name"), key_value(k).alias("key_value"),
                                     reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in k]).alias("ok"))
                            for k in keys])
        frames.append(df.select(F.lit(name).alias("table_name"), F.explode(entries).alias("_k"), version.alias("version")))
    key = ["table_name", "key_name", "key_value"]
    versions = (_union(frames).where(F.col("_k.ok")).select("table_name", "_k.key_name", "_k.key_value", "version")
                .groupBy(*key, "version").agg(F.count(F.lit(1)).alias("copies")))
    return (versions.groupBy(*key).agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("versions"))
            .where(F.col("rows") >= 2))


def orphans(child: DataFrame, routes: DataFrame) -> DataFrame:
    """Rows whose ``route_no`` equals no route number exactly (a NULL one matches nothing)."""
    known = routes.where(F.col("route_no").isNotNull()).select("route_no").distinct()
    return child.join(known, "route_no", "left_anti")


def check_references(tables: dict[str, DataFrame], routes: DataFrame) -> DataFrame:
    """Stops, buses and slots whose route is missing; exact repeated rows report once."""
    frames = [orphans(tables[t], routes).select(F.lit(t).alias("table_name"), "id", "route_no")
              for t in ROUTE_CHILDREN if t in tables]
    return _union(frames).distinct()
