"""From raw documents to training shards.

Each stage takes what the stage before it kept, is written as Parquet, and is
read again by the next one, so a lost executor never costs more than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from transit_analytics.llm.decontaminate import benchmark_hits
from transit_analytics.llm.mixing import mix_sources, repetition_rates
from transit_analytics.llm.near_dedup import keep_one_per_group
from transit_analytics.llm.queries import TOXIC_SCORE, document_dimensions
from transit_analytics.llm.sharding import arrange_in_shards
from transit_analytics.llm.text import read_documents
from transit_analytics.llm.toxicity import toxicity, train_on_labels
from transit_analytics.session import work_dir

SHARD_BYTES = 32 << 20


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that the model trained on the labelled ones finds toxic."""
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")
    model = train_on_labels(docs, labels)
    return docs.where(toxicity("text", model) < TOXIC_SCORE)


def remove_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints differ in three bits or fewer."""
    return keep_one_per_group(docs)


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that hold a ten-word passage of a benchmark item."""
    benchmark = spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")
    return benchmark_hits(docs, benchmark).where("benchmark.n_hit = 0").drop("benchmark")


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources come closer to equal shares."""
    return mix_sources(docs, repetition_rates(docs)).drop("copy")


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place documents in shards of nearly equal bytes, one file each."""
    return arrange_in_shards(docs, document_dimensions(), SHARD_BYTES)


STAGES = [
    ("toxicity", remove_toxic),
    ("near duplicates", remove_near_copies),
    ("benchmark decontamination", remove_benchmark_text),
    ("source mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; every stage's output stays in the run's work folder."""
    folder, docs = work_dir(spark, "corpus-pipeline"), read_documents(spark, data_dir)
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
