"""Ticket sales as a stream: the routes that are popular now."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..sources import load_table, read_stream
from .sinks import EventLog, SnapshotSink, run_to_end, start, stream_dir

HALF_LIFE_DAYS = 7
SCORES = "route_no string, score double, as_of timestamp"


def _faded(at: Column, as_of: Column) -> Column:
    """What is left at ``as_of`` of a weight of 1 at ``at``."""
    return F.pow(F.lit(0.5), (F.unix_micros(as_of) - F.unix_micros(at)) / (HALF_LIFE_DAYS * 86_400e6))


def fade_scores(routes_of: DataFrame):
    """Merges new tickets into the routes' scores; ``routes_of`` gives each vehicle's known route.

    Scores are held as they were at the newest sale and fade together, so no
    old ticket is read again.  Tickets without a known route only move the
    clock; they add up under a null route.
    """
    def merge(stored: DataFrame | None, tickets: DataFrame) -> DataFrame:
        times = [tickets.agg(F.max("sold_at")).first()[0]] + ([] if stored is None else [stored.agg(F.max("as_of")).first()[0]])
        as_of = F.lit(max((t for t in times if t is not None), default=None)).cast("timestamp")
        new = (tickets.groupBy("registration").agg(F.sum(_faded(F.col("sold_at"), as_of)).alias("score"))
               .join(routes_of, "registration", "left").select("route_no", "score"))
        if stored is not None:
            new = new.unionByName(stored.select("route_no", (F.col("score") * _faded(F.col("as_of"), as_of)).alias("score")))
        return new.groupBy("route_no").agg(F.sum("score").alias("score")).withColumn("as_of", as_of)

    return merge


def _scores(spark: SparkSession, data_dir: str, out: str) -> SnapshotSink:
    known = load_table(spark, data_dir, "routes", ["route_no"]).distinct()
    routes_of = load_table(spark, data_dir, "buses", ["registration", "route_no"]).join(known, "route_no", "left_semi")
    return SnapshotSink(spark, f"{out}/scores", ["route_no"], fade_scores(routes_of))


def start_popular_routes(spark: SparkSession, data_dir: str, out_dir: str | None = None, trigger: str | None = None) -> list[StreamingQuery]:
    """Start the ticket stream that keeps every route's fading score; tickets are stored once each."""
    out = stream_dir(spark, "popular_routes", data_dir, out_dir)
    log, scores = EventLog(spark, f"{out}/tickets", key="ticket_id", at="sold_at"), _scores(spark, data_dir, out)
    sold = read_stream(spark, data_dir, "tickets").select("ticket_id", "registration", "sold_at")
    return [start(sold.writeStream.foreachBatch(lambda batch, batch_id: scores(log(batch, batch_id), batch_id)), f"{out}/_checkpoint", trigger)]


def current_popular_routes(spark: SparkSession, data_dir: str, n: int = 8, out_dir: str | None = None) -> DataFrame:
    """The ``n`` routes with the highest scores, rank 1 first; equal scores by route number."""
    scores = _scores(spark, data_dir, stream_dir(spark, "popular_routes", data_dir, out_dir)).latest()
    if scores is None:
        scores = spark.createDataFrame([], SCORES)
    order = [F.col("score").desc(), F.col("route_no")]
    top = scores.where(F.col("route_no").isNotNull()).orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "route_no", "score")  # n rows


def popular_routes(spark: SparkSession, data_dir: str, n: int = 8, out_dir: str | None = None) -> DataFrame:
    """The home screen's popular routes, from ticket sales that lose half their weight every week."""
    run_to_end(start_popular_routes(spark, data_dir, out_dir))
    return current_popular_routes(spark, data_dir, n, out_dir)
