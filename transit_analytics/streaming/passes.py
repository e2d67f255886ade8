"""Pass decisions as a stream: each pass's current status and decision time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.passes import DECIDED_STATUSES
from ..schemas import PASS_STATUSES
from ..sources import load_table, read_stream
from .sinks import EventLog, SnapshotSink, run_to_end, start, stream_dir

STATUS = "pass_id string, latest struct<changed_at: timestamp, seq: long, status: string>, events long"


def combine_decisions(stored: DataFrame | None, decisions: DataFrame) -> DataFrame:
    """Per pass: the newest decision by (changed_at, seq) and the number of decisions, stored and new together."""
    new = decisions.groupBy("pass_id").agg(F.max(F.struct("changed_at", "seq", "status")).alias("latest"),
                                           F.count(F.lit(1)).alias("events"))
    rows = new if stored is None else stored.select(new.columns).unionByName(new)
    return rows.groupBy("pass_id").agg(F.max("latest").alias("latest"), F.sum("events").alias("events"))


def _statuses(spark: SparkSession, out: str) -> SnapshotSink:
    return SnapshotSink(spark, f"{out}/status", ["pass_id"], combine_decisions)


def start_pass_status(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      trigger: str | None = None) -> list[StreamingQuery]:
    """Start the pass decision stream.

    Each batch's valid decisions are stored by day, and those that are new are
    added to the statuses, so repeated ones never count twice.
    """
    out = stream_dir(spark, "pass_status_stream", data_dir, out_dir)
    log, statuses = EventLog(spark, f"{out}/decisions"), _statuses(spark, out)
    valid = read_stream(spark, data_dir, "pass_changes").where(F.col("status").isin(*PASS_STATUSES))
    return [start(valid.writeStream.foreachBatch(lambda batch, batch_id: statuses(log(batch, batch_id), batch_id)),
                  f"{out}/_checkpoint", trigger)]


def current_pass_status(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        pass_ids: DataFrame | None = None) -> DataFrame:
    """Current status, decision time and count of distinct valid events of registered passes, or of those in ``pass_ids``."""
    stored = _statuses(spark, stream_dir(spark, "pass_status_stream", data_dir, out_dir)).latest()
    cur = spark.createDataFrame([], STATUS) if stored is None else stored
    for wanted in (load_table(spark, data_dir, "epasses", ["pass_id"]), pass_ids):
        if wanted is not None:
            cur = cur.join(wanted.select("pass_id"), "pass_id", "left_semi")
    status = F.col("latest.status")
    return cur.select("pass_id", status.alias("status"),
                      F.when(status.isin(*DECIDED_STATUSES), F.col("latest.changed_at")).alias("decided_at"), "events")


def pass_status_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       pass_ids: DataFrame | None = None) -> DataFrame:
    """Run the pass decision stream to the end of what is available and return each pass's current state.

    By default every pass in the register is reported.
    """
    run_to_end(start_pass_status(spark, data_dir, out_dir))
    return current_pass_status(spark, data_dir, out_dir, pass_ids)
