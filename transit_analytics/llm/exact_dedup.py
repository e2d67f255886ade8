"""Exact duplicates by a tree of merges over sorted runs of text digests.

Every partition starts with a sorted run of digests.  In each round the
partitions of a group of ``fan_in`` exchange slices of their runs, so each
keeps one slice of the digest range for the whole group, and merge what they
receive; equal digests become one entry that keeps the surviving identifier
and the number of rows.  After the last round each partition holds one range of
digests for the whole corpus.  No partition ever receives more than ``fan_in``
entries of one digest, so a text repeated in a third of all rows costs no more
than any other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root
from .text import shuffle_partitions, text_bytes

FAN_IN = 4
TEXT = ["slot", "digest", "n_bytes"]
RUN = "slot int, digest binary, n_bytes bigint, keep_id bigint, group_size bigint"


def text_digest(text: Column | str) -> Column:
    """SHA-256 and length in bytes of the text with A-Z lower-cased; null counts as empty."""
    @F.arrow_udf("struct<digest: binary, n_bytes: bigint>")
    def digest(texts: pa.Array) -> pa.Array:
        found = [(hashlib.sha256(t.lower()).digest(), len(t)) for t in text_bytes(texts)]
        return pa.StructArray.from_arrays([pa.array([d for d, _ in found], pa.binary()),
                                           pa.array([n for _, n in found], pa.int64())], ["digest", "n_bytes"])

    return digest(text)


def _merge_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge neighbouring entries of one text in a sorted run, holding back the last text of each batch."""
    held = None
    for batch in batches:
        run = pa.Table.from_batches([batch])
        if held is not None:
            run = pa.concat_tables([held, run], promote_options="default")  # the batches' columns may be declared non-null
        run = (run.group_by(TEXT, use_threads=False).aggregate([("keep_id", "max"), ("group_size", "sum")])
               .select([*TEXT, "keep_id_max", "group_size_sum"]).rename_columns([*TEXT, "keep_id", "group_size"]))
        if run.num_rows:
            last = pc.equal(run["digest"], run["digest"][run.num_rows - 1])
            held = run.filter(last)
            yield from run.filter(pc.invert(last)).combine_chunks().to_batches()
    if held is not None:
        yield from held.combine_chunks().to_batches()


def merge_runs(entries: DataFrame, partitions: int, fan_in: int = FAN_IN) -> DataFrame:
    """One entry ``(digest, n_bytes, keep_id, group_size)`` per text, of any number of entries per text.

    Entries merge only if digest and length agree.  ``keep_id`` is the largest
    identifier; merging is associative, so a lost task can be run again.
    """
    rounds = 1
    while fan_in ** rounds < partitions:
        rounds += 1
    slots = fan_in ** rounds
    goal = F.conv(F.hex(F.substring("digest", 1, 4)), 16, 10).cast("bigint") * slots
    goal = F.shiftright(goal, 32).cast("int")
    runs = entries.select(F.pmod(F.spark_partition_id(), F.lit(slots)).alias("slot"), "digest", "n_bytes", "keep_id", "group_size")
    for r in range(rounds):
        unit = fan_in ** (rounds - 1 - r)
        digit = lambda slot: F.floor(slot / unit).cast("int") % fan_in
        # Slots that differ only in this digit of their number exchange slices.
        runs = (runs.withColumn("slot", (F.col("slot") + (digit(goal) - digit(F.col("slot"))) * unit).cast("int"))
                .repartitionById(slots, "slot").sortWithinPartitions(*TEXT).mapInArrow(_merge_sorted, RUN))
    return runs.drop("slot")


def exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                     partitions: int | None = None) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when identical after lower-casing A-Z; null is empty.  The
    row with the largest id of each group is kept.  Repeated rows with that id
    are all marked kept; rows with a null id are kept only in groups without any
    id.  Other columns are not read, and an empty table gives an empty result.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    rows = (docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), text_digest(text).alias("t"))
            .select("doc_id", "t.digest", "t.n_bytes").checkpoint())
    entries = rows.select("digest", "n_bytes", F.col("doc_id").alias("keep_id"), F.lit(1).cast("bigint").alias("group_size"))
    groups = merge_runs(entries, partitions or shuffle_partitions(spark)).where("group_size > 1")
    return rows.join(groups, ["digest", "n_bytes"], "left").select(
        F.col("doc_id").alias(doc_id),
        F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
        F.when(F.col("group_size").isNull(), F.lit(True)).otherwise(F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
