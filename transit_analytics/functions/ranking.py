"""Row numbering that holds up when one group is huge.

A window partitioned by a hot key sends the whole group to one task.  These
helpers range-partition on (group, order) instead, so a big group is spread
over many tasks, number rows inside each partition, and add the counts of the
partitions before it.  The per-partition tally is one row per (partition,
group), so the join back is not skewed either.

For "first k per group" prefer ``row_number() <= k`` over a window: Spark then
plans a partial group limit before the shuffle, which is already skew-safe.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root


def _sort_key(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def grouped_row_number(df: DataFrame, group: Sequence[str], order: Sequence[Column | str], name: str = "rank",
                       partitions: int | None = None) -> DataFrame:
    """Add ``name``: 1, 2, ... within each ``group`` in ``order``.

    ``order`` must make rows unique within a group (add a key as last tie-break),
    so the numbering is deterministic.  An empty ``group`` numbers the whole
    frame.  The ordered frame is checkpointed to the shared checkpoint folder,
    which fixes the partition layout the numbering depends on.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g).asc_nulls_first() for g in group] + [_sort_key(o) for o in order]
    tagged = (df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    gcols = list(group)
    renamed = {g: f"_g{i}" for i, g in enumerate(gcols)}
    tally = (tagged.groupBy("_pid", *gcols).agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
             .withColumnsRenamed(renamed).withColumnRenamed("_pid", "_tpid"))
    before = Window.partitionBy(*renamed.values()).orderBy("_tpid").rowsBetween(Window.unboundedPreceding, -1)
    tally = tally.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    cond = [F.col("_pid") == F.col("_tpid")] + [F.col(g).eqNullSafe(F.col(r)) for g, r in renamed.items()]
    out = tagged.join(tally, cond).select(
        *[F.col(c) for c in df.columns],
        (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast("int").alias(name))
    return out


def global_row_number(df: DataFrame, order: Sequence[Column | str], name: str = "rank",
                      partitions: int | None = None) -> DataFrame:
    """Add ``name``: a 1-based position over the whole frame in ``order``, without one-task windows."""
    return grouped_row_number(df, [], order, name, partitions)


def grouped_running_max(df: DataFrame, group: Sequence[str], order: Sequence[Column | str], value: str,
                        name: str, partitions: int | None = None) -> DataFrame:
    """Add ``name``: the maximum of ``value`` over earlier rows of the same group in ``order``.

    Rows are range-partitioned on (group, order), so one very large group is
    split across tasks.  Each partition computes its own running maximum; the
    maxima of the partitions before it are carried in from a per-(partition,
    group) tally.  ``order`` must be unique within a group.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g).asc_nulls_first() for g in group] + [_sort_key(o) for o in order]
    ranged = (df.repartitionByRange(n, *keys).withColumn("_pid", F.spark_partition_id())
              .checkpoint(eager=True))
    gcols = list(group)
    local_w = Window.partitionBy("_pid", *gcols).orderBy(*[_sort_key(o) for o in order]).rowsBetween(
        Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.max(value).over(local_w))
    renamed = {g: f"_g{i}" for i, g in enumerate(gcols)}
    tally = (ranged.groupBy("_pid", *gcols).agg(F.max(value).alias("_pmax"))
             .withColumnsRenamed(renamed).withColumnRenamed("_pid", "_tpid"))
    carry_w = Window.partitionBy(*renamed.values()).orderBy("_tpid").rowsBetween(Window.unboundedPreceding, -1)
    tally = tally.withColumn("_carry", F.max("_pmax").over(carry_w))
    cond = [F.col("_pid") == F.col("_tpid")] + [F.col(g).eqNullSafe(F.col(r)) for g, r in renamed.items()]
    return local.join(tally, cond).select(*[F.col(c) for c in df.columns],
                                          F.greatest("_local", "_carry").alias(name))
