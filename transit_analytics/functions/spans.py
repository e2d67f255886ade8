"""Counting how spans of time overlap, without pairing them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .clock import utc_date


def overlapping_spans(spans: DataFrame, others: DataFrame, key: str, span_id: str) -> DataFrame:
    """``span_id, n``: how many of ``others`` with the same key share a moment with each span.

    Both have ``began`` and ``ended``; touching counts, and a null ``ended`` of
    ``others`` means without end.  The number is that of the others begun by the
    end of a span less those ended before it began, so no pair is ever formed.
    Both are running counts, taken day by day with the counts of earlier days
    added, so that a busy key is spread over its days.
    """
    def moments(rows: DataFrame, at: str, order: int, **columns) -> DataFrame:
        nothing = F.lit(None)
        filled = {"span": nothing.cast(spans.schema[span_id].dataType), "begun": nothing.cast("int"), "over": nothing.cast("int")} | columns
        return rows.where(F.col(at).isNotNull()).select(
            F.col(key).alias("key"), F.col(at).alias("at"), F.lit(order).alias("order"), *[c.alias(n) for n, c in filled.items()])

    # At one moment: beginnings first, then the spans' own ends and beginnings, then endings.
    one, span = F.lit(1), F.col(span_id)
    line = (moments(others, "began", 0, begun=one).unionByName(moments(others, "ended", 3, over=one))
            .unionByName(moments(spans, "ended", 1, span=span)).unionByName(moments(spans, "began", 2, span=span))
            .withColumn("day", utc_date("at")))
    days = line.groupBy("key", "day").agg(F.count("begun").alias("begun"), F.count("over").alias("over"))
    before = Window.partitionBy("key").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("key", "day", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("begun", "over")])
    so_far = Window.partitionBy("key", "day").orderBy("at", "order").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = line.withColumns({c: F.count(c).over(so_far) for c in ("begun", "over")}).where(F.col("span").isNotNull())
    n = F.when(F.col("order") == 1, F.col("begun") + F.col("begun_before")).otherwise(-F.col("over") - F.col("over_before"))
    return counted.join(days, ["key", "day"]).groupBy(F.col("span").alias(span_id)).agg(F.sum(n).alias("n"))
