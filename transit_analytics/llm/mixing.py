"""Mixing of sources to target weights by Poisson replication.

Each source has a mean repetition rate that brings it to its share of the
mixture.  A document's number of copies is drawn from the Poisson distribution
with that mean, by inverting it at a uniform number hashed from the document's
id, so a rerun draws the same corpus without any shared state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root
from .text import shuffle_partitions

# exp(-rate) must not vanish: a larger rate is drawn as a sum of smaller ones.
LARGEST_RATE = 100
# A source's distribution takes up to 2 KB, so these are at most 20 MB; with more sources the join is left to Spark.
BROADCAST_SOURCES = 10_000


def repetition_rates(docs: DataFrame, targets: DataFrame | None = None, source: str = "source", text: str = "text",
                     epochs: float = 1.0) -> DataFrame:
    """``(source, rate)``: how often a document of each source should appear on average.

    ``targets(source, weight)`` gives the mixture by bytes of text; without it
    every source gets weight equal to the square root of its size, which lifts
    small sources.  The mixture holds ``epochs`` times the bytes of ``docs``.
    A source without a positive weight gets rate 0; null is a source of its own,
    whose weight is that of a null in ``targets``.
    """
    checkpoint_root(docs.sparkSession)
    sizes = docs.groupBy(F.col(source).alias("source")).agg(
        F.sum(F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("double").alias("size")).checkpoint()
    if targets is None:
        weighted = sizes.withColumn("weight", F.sqrt("size"))
    else:
        given = targets.groupBy(F.col("source").alias("s")).agg(F.sum("weight").cast("double").alias("weight"))
        weighted = (sizes.join(given, F.col("source").eqNullSafe(F.col("s")), "left").drop("s")
                    .withColumn("weight", F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0))))
    size, weight = weighted.agg(F.sum("size"), F.sum("weight")).first()
    scale = epochs * size / weight if weight else 0.0
    return weighted.select("source", (F.col("weight") / F.col("size") * scale).alias("rate"))


def _with_distribution(rates: DataFrame) -> DataFrame:
    """Add ``draws``, into how many equal parts the rate is split, and ``cdf`` of one part."""
    return (rates.withColumn("draws", F.greatest(F.lit(1), F.ceil(F.col("rate") / LARGEST_RATE)).cast("int"))
            .withColumn("mean", F.col("rate") / F.col("draws"))
            .withColumn("cdf", F.expr("""
                aggregate(sequence(1, cast(mean + 12 * sqrt(mean) + 25 as int)),
                          struct(exp(-mean) as p, array(exp(-mean)) as cdf),
                          (s, k) -> struct(s.p * mean / k as p,
                                           concat(s.cdf, array(element_at(s.cdf, -1) + s.p * mean / k)) as cdf)).cdf""")))


def mix_sources(docs: DataFrame, rates: DataFrame, doc_id: str = "doc_id", source: str = "source", seed: int = 17,
                copy: str = "copy") -> DataFrame:
    """``docs`` with every row repeated as often as drawn, in a random global order.

    ``rates(source, rate)`` has one row per source; a source without a rate is
    left out.  ``copy`` numbers the repetitions from 1 (a column of that name is
    replaced).  Repeated rows draw the same count, rows without an id draw by
    the seed alone, and all other columns pass through.
    """
    checkpoint_root(docs.sparkSession)
    rates = rates.checkpoint()
    drawn = _with_distribution(rates).select(F.col("source").alias("_source"), F.col("draws").alias("_draws"), F.col("cdf").alias("_cdf"))
    if rates.count() <= BROADCAST_SOURCES:
        drawn = F.broadcast(drawn)
    uniform = lambda k: (F.shiftrightunsigned(F.xxhash64(F.col(doc_id), F.lit(seed), k), 11) + 0.5) / float(1 << 53)
    count = F.aggregate(F.sequence(F.lit(1), F.col("_draws")), F.lit(0), lambda n, k: n + F.aggregate(
        "_cdf", F.lit(0), lambda m, c: m + (c < uniform(k)).cast("int")))
    copies = (docs.drop(copy).join(drawn, F.col(source).eqNullSafe(F.col("_source")))
              .withColumn("_count", count).where("_count > 0")
              .withColumn(copy, F.explode(F.sequence(F.lit(1), F.col("_count"))))
              .drop("_source", "_draws", "_cdf", "_count"))
    place = F.xxhash64(F.lit(seed), F.col(doc_id), F.col(copy))
    return (copies.withColumn("_place", place).repartition(shuffle_partitions(docs.sparkSession), "_place")
            .sortWithinPartitions("_place").drop("_place"))
