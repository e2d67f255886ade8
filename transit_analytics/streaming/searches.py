"""Rider searches as a stream: each user's recent searches, and the sessions that they form."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.clock import utc_date
from ..functions.spans import overlapping_spans
from ..functions.text import strip_ws
from ..sources import load_table, read_stream
from .sinks import EventLog, SnapshotSink, run_to_end, start, stream_dir

PAIRS = "user_id long, rank int, from_stop string, to_stop string, used struct<searched_at: timestamp, seq: long>"


def search_pairs(search_log: DataFrame) -> DataFrame:
    """Trimmed, non-blank stop-to-stop searches with the time and number of their use."""
    s = search_log.select("user_id", strip_ws("from_stop").alias("from_stop"), strip_ws("to_stop").alias("to_stop"),
                          F.struct("searched_at", "seq").alias("used"))
    return s.where((F.length("from_stop") > 0) & (F.length("to_stop") > 0) & F.col("used.searched_at").isNotNull())


def latest_pairs(stored: DataFrame | None, pairs: DataFrame, n: int) -> DataFrame:
    """Each user's ``n`` latest distinct pairs among the stored and the new ones.

    Keeping only ``n`` is exact: a pair that fell out can only come back with a
    use newer than the ``n``-th, and then that use is its latest.  Uses are
    combined by maximum, so replayed searches change nothing.
    """
    rows = pairs if stored is None else stored.select(pairs.columns).unionByName(pairs)
    latest = rows.groupBy("user_id", "from_stop", "to_stop").agg(F.max("used").alias("used"))
    newest = Window.partitionBy("user_id").orderBy(F.col("used").desc())
    return (latest.withColumn("rank", F.row_number().over(newest)).where(F.col("rank") <= n)
            .select("user_id", "rank", "from_stop", "to_stop", "used"))


def _stored(spark: SparkSession, data_dir: str, n: int, out_dir: str | None) -> tuple[str, SnapshotSink]:
    out = stream_dir(spark, "recent_searches_stream", data_dir, out_dir)
    return out, SnapshotSink(spark, f"{out}/latest", ["user_id", "rank"], lambda old, new: latest_pairs(old, new, n))


def start_recent_searches(spark: SparkSession, data_dir: str, n: int = 3, out_dir: str | None = None,
                          trigger: str | None = None) -> list[StreamingQuery]:
    """Start the search log stream keeping each user's ``n`` latest distinct searches."""
    out, latest = _stored(spark, data_dir, n, out_dir)
    pairs = search_pairs(read_stream(spark, data_dir, "search_log"))
    return [start(pairs.writeStream.foreachBatch(latest), f"{out}/_checkpoint", trigger)]


def current_recent_searches(spark: SparkSession, data_dir: str, n: int = 3, out_dir: str | None = None) -> DataFrame:
    """Every user's current latest searches, rank 1 the newest."""
    rows = _stored(spark, data_dir, n, out_dir)[1].latest()
    if rows is None:
        rows = spark.createDataFrame([], PAIRS)
    return rows.select("user_id", "rank", "from_stop", "to_stop")


def recent_searches_stream(spark: SparkSession, data_dir: str, n: int = 3, out_dir: str | None = None) -> DataFrame:
    """Keep every user's ``n`` latest distinct searches current from the search log stream."""
    run_to_end(start_recent_searches(spark, data_dir, n, out_dir))
    return current_recent_searches(spark, data_dir, n, out_dir)


SESSIONS = "user_id long, started timestamp, ended timestamp, searches long"


def _join_up(spans: DataFrame, keys: list[str], minutes: int) -> DataFrame:
    """Spans with the same keys that lie at most ``minutes`` apart as one span, with their searches added up."""
    line = Window.partitionBy(*keys).orderBy("started", "ended")
    reached = F.max("ended").over(line.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.col("started") > F.timestamp_add("MINUTE", F.lit(minutes), reached), 1).otherwise(0)
    return (spans.withColumn("_opens", opens).withColumn("_span", F.sum("_opens").over(line)).groupBy(*keys, "_span")
            .agg(F.min("started").alias("started"), F.max("ended").alias("ended"), F.sum("searches").alias("searches")).drop("_span"))


def merge_sessions(stored: DataFrame | None, searches: DataFrame, minutes: int = 30) -> DataFrame:
    """Sessions of the stored ones and new searches, in whatever order they come.

    A search joins two stored sessions when it lies between them.  Searches are
    joined up within each day first, so that a very active user's days are
    worked on apart and only their sessions meet.
    """
    new = searches.where(F.col("searched_at").isNotNull()).select(
        "user_id", F.col("searched_at").alias("started"), F.col("searched_at").alias("ended"), F.lit(1).cast("long").alias("searches"))
    new = _join_up(new.withColumn("day", utc_date("started")), ["user_id", "day"], minutes).drop("day")
    return _join_up(new if stored is None else stored.select(new.columns).unionByName(new), ["user_id"], minutes)


def start_search_sessions(spark: SparkSession, data_dir: str, out_dir: str | None = None, trigger: str | None = None) -> list[StreamingQuery]:
    """Start the search log stream that keeps every user's sessions; searches are stored once each."""
    out = stream_dir(spark, "search_sessions", data_dir, out_dir)
    log, sessions = EventLog(spark, f"{out}/searches", at="searched_at"), SnapshotSink(spark, f"{out}/sessions", ["user_id", "started"], merge_sessions)
    seen = read_stream(spark, data_dir, "search_log").select("seq", "user_id", "searched_at")
    return [start(seen.writeStream.foreachBatch(lambda batch, batch_id: sessions(log(batch, batch_id), batch_id)), f"{out}/_checkpoint", trigger)]


def current_search_sessions(spark: SparkSession, data_dir: str, out_dir: str | None = None, minutes: int = 30) -> DataFrame:
    """Every session with the tickets that its user bought from its start until ``minutes`` after its end."""
    out = stream_dir(spark, "search_sessions", data_dir, out_dir)
    sessions = SnapshotSink(spark, f"{out}/sessions", ["user_id", "started"]).latest()
    if sessions is None:
        sessions = spark.createDataFrame([], SESSIONS)
    tickets = load_table(spark, data_dir, "tickets", ["ticket_id", "user_id", "sold_at"]).where("user_id is not null").distinct()
    spans = sessions.select("user_id", F.struct("user_id", "started").alias("session"), F.col("started").alias("began"),
                            F.timestamp_add("MINUTE", F.lit(minutes), F.col("ended")).alias("ended"))
    bought = overlapping_spans(spans, tickets.select("user_id", F.col("sold_at").alias("began"), F.col("sold_at").alias("ended")), "user_id", "session")
    return (sessions.join(bought.select("session.*", "n"), ["user_id", "started"])
            .select("user_id", "started", "ended", "searches", F.col("n").alias("tickets")))


def search_sessions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Search sessions, at least 30 minutes of silence apart, and the tickets that followed each."""
    run_to_end(start_search_sessions(spark, data_dir, out_dir))
    return current_search_sessions(spark, data_dir, out_dir)
