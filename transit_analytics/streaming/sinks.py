"""Batch-tagged append sinks and their current views."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import chain, count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ..functions.clock import utc_date
from ..sources.storage import path_exists, read_or_empty, stable_dir


def append_batches(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch's rows to its own ``batch_id=N`` folder under ``path``."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(f"{path}/batch_id={batch_id}")

    return sink


def whole_batches(spark: SparkSession, path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each attempt at a batch to a folder of its own.

    The first is ``batch_id=N``, the next ``batch_id=N.1`` and so on, so a batch
    that is retried never stands twice in one folder, however large it is.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        names = (f"{path}/batch_id={batch_id}{suffix}" for suffix in chain([""], (f".{n}" for n in count(1))))
        batch.write.parquet(next(name for name in names if not path_exists(spark, name)))

    return sink


def latest_batch(spark: SparkSession, path: str) -> DataFrame | None:
    """Rows of the newest batch that ``whole_batches`` wrote under ``path``; only that batch's last whole attempt is read."""
    names = _written(spark, path)
    if not names:
        return None
    batch_id, attempt = names[-1]
    rows = spark.read.parquet(f"{path}/batch_id={batch_id}" + (f".{attempt}" if attempt else ""))
    return rows.withColumn("batch_id", F.lit(batch_id).cast("long"))


def stream_dir(spark: SparkSession, job: str, data_dir: str, out_dir: str | None) -> str:
    """Where a streaming job keeps its checkpoint and outputs; stable per source so restarts resume."""
    return out_dir or stable_dir(spark, job, data_dir)


def start(writer, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Start a query that resumes from ``checkpoint``.

    With ``trigger`` (for example ``"25 seconds"``) it keeps running on that
    interval; without, it processes everything available now and stops.
    """
    w = writer.option("checkpointLocation", checkpoint)
    w = w.trigger(processingTime=trigger) if trigger else w.trigger(availableNow=True)
    return w.start()


def run_to_end(queries: Sequence[StreamingQuery]) -> None:
    """Wait for queries started without a trigger interval to finish."""
    for q in queries:
        q.awaitTermination()


def _written(spark: SparkSession, root: str) -> list[tuple[int, int]]:
    """Batch and attempt of the folders ``batch_id=N`` and ``batch_id=N.A`` under ``root`` that hold a success marker, ascending."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    ids = []
    for status in fs.listStatus(path):
        entry = status.getPath().getName()
        if entry.startswith("batch_id=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            batch_id, _, attempt = entry.split("=", 1)[1].partition(".")
            ids.append((int(batch_id), int(attempt or 0)))
    return sorted(ids)


def _batch_ids(spark: SparkSession, root: str) -> list[int]:
    return [batch_id for batch_id, _ in _written(spark, root)]


class EventLog:
    """A ``foreachBatch`` sink that stores every event once, in folders by UTC day.

    Events are told apart by ``key``.  One that is delivered again has its old
    time ``at``, so only the days that occur in a batch are searched for it, and
    no list of seen keys is kept.  A retried batch finds its own rows in the
    same way.  ``by`` names further columns to make folders of.  A day's events
    are gathered in a few tasks first, so a batch adds few files to a folder.
    """

    FILES = 4

    def __init__(self, spark: SparkSession, path: str, by: Sequence[str] = (), key: str = "seq", at: str = "changed_at"):
        self.spark, self.path, self.by, self.key, self.at = spark, path, list(by), key, at

    def __call__(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Store the events that are new, and return those stored by this batch."""
        events = batch.withColumns({"day": utc_date(self.at), "batch_id": F.lit(batch_id).cast("long")})
        file = F.pmod(F.xxhash64(self.key), F.lit(self.FILES))
        new, on_days = events.withColumn("_file", file).repartition("day", "_file").dropDuplicates(["day", "_file", self.key]), F.lit(True)
        if path_exists(self.spark, self.path):
            days = [r["day"] for r in events.select("day").distinct().collect()]  # calendar days
            on_days = F.col("day").isin([d for d in days if d is not None]) | F.col("day").isNull()
            stored = read_or_empty(self.spark, self.path, events.schema).where(on_days)
            new = new.join(stored.select(F.col(self.key).alias("_key")), F.expr(f"{self.key} <=> _key"), "left_anti").repartition("day", "_file")
        new.drop("_file").write.mode("append").partitionBy(*self.by, "day").parquet(self.path)
        return read_or_empty(self.spark, self.path, events.schema).where(on_days & (F.col("batch_id") == batch_id))

    def stored(self) -> DataFrame:
        """All stored events, once the log has been written."""
        return self.spark.read.parquet(self.path)


class SnapshotSink:
    """A ``foreachBatch`` sink keeping a keyed table as one version per micro-batch.

    ``merge(previous, batch)`` gives the new version; by default each batch's
    rows replace the previous rows with the same key.  The result is written as
    version ``batch_id``.  A retried batch appends the same rows to its own
    version again, so readers drop exact repeats by key.  Each batch costs the
    size of the table, not of the history.
    """

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str],
                 merge: Callable[[DataFrame | None, DataFrame], DataFrame] | None = None):
        self.spark, self.root, self.keys = spark, root, list(keys)
        self.merge = merge or self._replace
        self._ids: list[int] | None = None

    def _replace(self, prev: DataFrame | None, batch: DataFrame) -> DataFrame:
        return batch if prev is None else prev.join(batch.select(*self.keys), self.keys, "left_anti").unionByName(batch)

    def _committed(self) -> list[int]:
        # Listed once per run; versions written later in the run are recorded as they commit.
        if self._ids is None:
            self._ids = _batch_ids(self.spark, self.root)
        return self._ids

    def version(self, batch_id: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/batch_id={batch_id}").dropDuplicates(self.keys)

    def latest(self, below: int | None = None) -> DataFrame | None:
        ids = [i for i in self._committed() if below is None or i < below]
        return self.version(ids[-1]) if ids else None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.merge(self.latest(below=batch_id), batch).write.mode("append").parquet(f"{self.root}/batch_id={batch_id}")
        ids = self._committed()
        if batch_id not in ids:
            ids.append(batch_id)
            ids.sort()
