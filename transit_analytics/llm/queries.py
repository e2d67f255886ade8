"""The corpus operators applied to whole tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_dir
from .byte_tokens import decode_ids, encode_texts, load_vocabulary
from .decontaminate import benchmark_hits
from .exact_dedup import exact_duplicates
from .language_model import score_texts, train_language_model
from .licenses import license_scan
from .mixing import mix_sources, repetition_rates
from .near_dedup import near_duplicates
from .quality import quality_decisions
from .repeats import word_runs
from .sharding import document_size, shard_documents, text_place
from .text import read_documents
from .token_files import read_tokens, write_tokens
from .toxicity import toxicity, train_on_labels
from .whitening import fit_whitening, whiten

TOXIC_SCORE = 0.3


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its SimHash (three-word shingles) and the smallest id it reaches over links of 3 bits or fewer."""
    found = near_duplicates(read_documents(spark, data_dir))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the id that stays of its group of equal texts, and the group's size."""
    return exact_duplicates(read_documents(spark, data_dir))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its words inside ten-word passages of benchmark items, and a digest of those items' ids."""
    benchmark = spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")
    hits = benchmark_hits(read_documents(spark, data_dir).select("doc_id", "text"), benchmark)
    return hits.select("doc_id", "benchmark.n_words", "benchmark.n_hit", F.size("benchmark.items").cast("bigint").alias("n_items"),
                       F.sha2(F.array_join("benchmark.items", ","), 256).alias("items_sha256"),
                       (F.col("benchmark.n_hit") > 0).alias("contaminated"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus with sources brought towards equal shares, each document repeated as often as drawn, shuffled."""
    docs = read_documents(spark, data_dir)
    return mix_sources(docs, repetition_rates(docs))


def document_dimensions() -> list[Column]:
    """Metadata by which documents are kept together: language, source and length."""
    return [text_place("lang"), text_place("source"), F.log2(document_size("text"))]


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its place in one of 40 shards of nearly equal bytes."""
    placed = shard_documents(read_documents(spark, data_dir), document_dimensions(), 40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def token_file_index(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the whole corpus as token ids, then list every document as read back: place, length and checksum."""
    path = work_dir(spark, "token-files")
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_tokens(read_documents(spark, data_dir), path, tokenizer, end_id=2)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity; a quarter of the documents is held out from learning."""
    docs = read_documents(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train_on_labels(docs, labels.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), toxicity("text", model).alias("score"))
            .withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int")))


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log10 probability under a model of the corpus; a seventh of the documents is held out from learning."""
    docs = read_documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    model = train_language_model(docs.where(~held_out))
    return score_texts(docs, model).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                                           F.lit(model.tokens).cast("bigint").alias("train_tokens"), "base_score", "score")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's perplexity under a model of the documents marked as good, and whether its language's limit keeps it."""
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")
    return quality_decisions(read_documents(spark, data_dir), labels.where("quality = 1").select("doc_id"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the known licences and notices that it is or holds as a line."""
    return license_scan(read_documents(spark, data_dir))


def byte_token_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's byte-level BPE ids, by number and digest, and a digest of the bytes that they decode to."""
    vocabulary = load_vocabulary(spark, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    coded = read_documents(spark, data_dir).select("doc_id", encode_texts("text", vocabulary).alias("ids"))
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2(decode_ids("ids", vocabulary), 256).alias("decoded_sha256"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every complete embedding along the 16 leading components of the distinct ones, in steps of 1/64.

    Entries beyond 1e13 count as that.  Embeddings of another length than most are left out.
    """
    rows = spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet")
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    step = lambda c: F.floor(F.greatest(F.least(c.cast("double"), F.lit(1e13)), F.lit(-1e13)) * 64) + 1_000_000
    rows = rows.where(finite).select("vec_id", F.transform("embedding", step).alias("vector"))
    fit = fit_whitening(rows)
    found = rows.where(F.size("vector") == len(fit.sums)).select("vec_id", whiten("vector", fit).alias("w"))
    explained = F.array(*map(F.lit, fit.explained.tolist())).cast("array<double>")
    return (found.select("vec_id", "w.deviation", F.posexplode("w.whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(fit.n).cast("bigint").alias("n"), "deviation", "whitened",
                    F.get(explained, F.col("at")).alias("explained"), F.lit(fit.identity_error).alias("identity_error")))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Every document's runs of repeated words: their number, the strongest, and digests of all runs and of the text without repeats."""
    found = docs.select("doc_id", word_runs("text").alias("found")).select("doc_id", "found.*")
    lines = F.transform("runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n")))
    stronger = lambda a, b: F.coalesce(b["length"] * a["period"] > a["length"] * b["period"], F.lit(True))
    best = F.aggregate("runs", F.lit(None).cast("struct<start: bigint, length: bigint, period: bigint>"),
                       lambda a, b: F.when(stronger(a, b), b).otherwise(a))
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
