"""Toxic documents by class-conditional Kneser-Ney word models.

Toxic and ordinary text each have a model of words.  A word's counts are
discounted; what is taken off goes to a backoff model of its first letters, and
from there to continuation counts that both classes share, so an expression
seen too rarely to tell the classes apart counts the same in both.

A few words make a long text toxic and would vanish in its average, so the two
log-likelihoods are compared per word both over the whole text and over its
most telling passage, and a logistic curve turns the two into a probability.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root
from .text import built_once, plain_words, text_bytes

STEM_LETTERS = 5
PASSAGE_WORDS = 2
# About so many documents of each class are learned from at most; they are chosen by a hash of their id.
TRAINING_DOCUMENTS = 10_000
# What is taken off every count; words and stems that are no more frequent in either class are left to what lies below them.
RARE = 2
# Words and stems kept at most, each: those that tell the classes apart best.
MAX_EXPRESSIONS = 1_000_000


@dataclass
class ToxicityModel:
    """Log-likelihood ratios of words and stems in executors' reach, and the curve's weights."""

    ratios: Broadcast
    weights: tuple[float, float, float]


class _Ratios(dict):
    def __init__(self, data: tuple[dict[bytes, float], dict[str, float]]):
        super().__init__(data[0])
        self.stems = data[1]

    def __missing__(self, word: bytes) -> float:
        return self.stems.get(word.decode(errors="replace")[:STEM_LETTERS], 0.0)


def _evidence(text: Column | str, ratios: Broadcast) -> Column:
    """Log-likelihood ratio per word: ``mean`` over the text, ``peak`` over its most telling words."""
    @F.arrow_udf("struct<mean: double, peak: double>")
    def compare(texts: pa.Array) -> pa.Array:
        known = built_once(ratios, _Ratios)
        means, peaks = [], []
        for text in text_bytes(texts):
            words = plain_words(text)
            each = np.fromiter(map(known.__getitem__, words), np.float64, len(words)) if words else np.zeros(1)
            top = np.partition(each, -PASSAGE_WORDS)[-PASSAGE_WORDS:] if len(each) > PASSAGE_WORDS else each
            means.append(each.mean())
            peaks.append(top.mean())
        return pa.StructArray.from_arrays([pa.array(means, pa.float64()), pa.array(peaks, pa.float64())], ["mean", "peak"])

    return compare(text)


def _words(text: Column | str) -> Column:
    @F.arrow_udf("array<string>")
    def words(texts: pa.Array) -> pa.Array:
        return pa.array(([w.decode(errors="replace") for w in plain_words(t)] for t in text_bytes(texts)), pa.list_(pa.string()))

    return words(text)


def _ratios(sample: DataFrame) -> tuple[dict[bytes, float], dict[str, float]]:
    """Ratios of the words and stems of ``sample(text, toxic)`` that are frequent enough in one class."""
    classes = {True: "toxic", False: "plain"}
    per_class = [F.coalesce(F.sum(F.when(F.col("toxic") == c, F.col("n"))), F.lit(0)).alias(name) for c, name in classes.items()]
    words = (sample.select("toxic", F.explode(_words("text")).alias("word")).groupBy("toxic", "word").agg(F.count("*").alias("n"))
             .groupBy("word").agg(*per_class).withColumn("stem", F.substring("word", 1, STEM_LETTERS)).checkpoint())
    stems = words.groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("plain").alias("plain"), F.count("*").alias("types")).checkpoint()
    n = {c: words.agg(F.sum(c)).first()[0] or 0 for c in classes.values()}
    if not all(n.values()):
        return {}, {}
    types = words.count()
    freed = {(name, c): table.agg(F.sum(F.least(F.col(c), F.lit(RARE)))).first()[0] / n[c]
             for name, table in (("word", words), ("stem", stems)) for c in classes.values()}
    kept = lambda c: F.greatest(F.col(c) - RARE, F.lit(0.0)) / n[c]
    stems = stems.select("stem", "types", F.greatest("toxic", "plain").alias("most"),
                         *((kept(c) + freed["stem", c] * F.col("types") / types).alias(f"stem_{c}") for c in classes.values()))
    words = words.where(F.greatest("toxic", "plain") > RARE).join(stems, "stem")
    likelihood = lambda c: kept(c) + freed["word", c] * F.col(f"stem_{c}") / F.col("types")
    telling = lambda table: table.orderBy(F.abs("ratio").desc()).limit(MAX_EXPRESSIONS).collect()
    found = telling(words.select("word", F.ln(likelihood("toxic") / likelihood("plain")).alias("ratio")))
    backoff = telling(stems.where(F.col("most") > RARE).select("stem", F.ln(F.col("stem_toxic") / F.col("stem_plain")).alias("ratio")))
    return {w.encode(): r for w, r in found}, dict(map(tuple, backoff))


def _fit_curve(rows: list[tuple[float, float, bool, float]]) -> tuple[float, float, float]:
    """Weights of mean, peak and intercept by ridge-penalised logistic regression; a row's last value is how many it stands for."""
    if not rows:
        return 0.0, 1.0, -math.log(9)
    x = np.array([[m, p, 1.0] for m, p, *_ in rows])
    y, many, w = np.array([r[2] for r in rows], float), np.array([r[3] for r in rows]), np.zeros(3)
    penalty = np.diag([1.0, 0.01, 0.01])
    loss = lambda w: many @ np.logaddexp(0, (1 - 2 * y) * (x @ w)) + w @ penalty @ w / 2
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (many * p * (1 - p))[:, None]).T @ x + penalty, x.T @ (many * (y - p)) - penalty @ w)
        while loss(w + step) > loss(w) and np.abs(step).max() > 1e-9:  # too far when classes are very uneven
            step /= 2
        w = w + step
    return tuple(map(float, w))


def _sample(labelled: DataFrame, doc_id: str, toxic: str) -> DataFrame:
    """Labelled rows chosen by a hash of their id, with ``_toxic``, ``_curve`` and ``_many``, the rows that each stands for.

    Each class is sampled at its own share.
    """
    place = F.pmod(F.xxhash64(F.col(doc_id), F.lit("toxicity")), F.lit(1_000_000))
    rows = labelled.where(F.col(toxic).isNotNull()).withColumns({"_toxic": F.col(toxic) == 1, "_curve": place % 5 == 0})
    share = {r["_toxic"]: min(1.0, TRAINING_DOCUMENTS / r["count"]) for r in rows.groupBy("_toxic").count().collect()}
    own_share = F.when(F.col("_toxic"), share.get(True, 1.0)).otherwise(share.get(False, 1.0))
    return rows.where(place / 1_000_000 < own_share).withColumn("_many", 1 / own_share)


def _train(sample: DataFrame, text: str) -> ToxicityModel:
    """Four fifths of the sample give the word counts, and the others fit the curve."""
    spark = sample.sparkSession
    checkpoint_root(spark)
    rows = sample.where(F.col(text).isNotNull()).select(F.col(text).alias("text"), F.col("_toxic").alias("toxic"), "_curve", "_many")
    ratios = spark.sparkContext.broadcast({"data": _ratios(rows.where("not _curve"))})
    seen = rows.where("_curve").select(_evidence("text", ratios).alias("e"), "toxic", "_many")
    return ToxicityModel(ratios, _fit_curve([tuple(r) for r in seen.select("e.mean", "e.peak", "toxic", "_many").collect()]))


def train_toxicity(labelled: DataFrame, text: str = "text", toxic: str = "toxic", doc_id: str = "doc_id") -> ToxicityModel:
    """Learn from documents marked toxic (1) or not (0); rows with a null label or text are left out.

    About ``TRAINING_DOCUMENTS`` of each class are used at most.  Without
    examples of both classes every text gets the same low score.
    """
    return _train(_sample(labelled.where(F.col(text).isNotNull()), doc_id, toxic), text)


def train_on_labels(docs: DataFrame, labels: DataFrame, text: str = "text", toxic: str = "toxic", doc_id: str = "doc_id") -> ToxicityModel:
    """As ``train_toxicity``, with the labels in a table of their own.

    The labels are sampled before they meet the documents, so that few enough
    travel to the texts at any size, and no text is shuffled.
    """
    chosen = _sample(labels.select(F.col(doc_id).alias("_id"), toxic), "_id", toxic).select("_id", "_toxic", "_curve", "_many")
    return _train(docs.select(doc_id, text).join(F.broadcast(chosen), F.col(doc_id) == F.col("_id")), text)


def toxicity(text: Column | str, model: ToxicityModel) -> Column:
    """Probability from 0 to 1 that a text is toxic; null and empty texts have no evidence either way."""
    mean, peak, base = model.weights
    evidence = _evidence(text, model.ratios)
    return F.transform(F.array(evidence), lambda e: 1 / (1 + F.exp(-(e["mean"] * mean + e["peak"] * peak + base))))[0]
