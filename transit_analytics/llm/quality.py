"""Text quality as perplexity under a Kneser-Ney model of trusted text.

The model reads a text from start to end and predicts each letter, and each gap
between words, from the three letters and gaps before it, by interpolated
modified Kneser-Ney smoothing.  The letter groups of all documents
are counted, with their counts in trusted text, which may be 0: joins of each
order's counts with those of its contexts and of the next shorter order then
give the probability of every group that a document can ask for.  The groups
used most travel to the executors; documents are joined with the table for the
others.  A document is kept if its perplexity is no higher than a quantile of
the trusted documents' perplexities in its language.

A group is its last ``letter`` and the ``context`` before it, packed into one
number with 21 bits a letter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root
from .text import beside_texts, pieces, word_list

ORDER = 4
LETTER_BITS = 21
# Stands for the white space between words, before a text and after it.
GAP = "\n"
# Groups sent to executors at most (24 bytes each).
FREQUENT_GROUPS = 4_000_000
TRUSTED_QUANTILE = 0.99
CHUNK_BYTES = 1 << 23

COUNTS = "context bigint, letter int, n bigint, used bigint"
SCORE = "struct<total: double, letters: bigint, rest: array<struct<context: bigint, letter: int>>>"


def _parts(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Distinct parts of texts that hold each of their letter groups once, then the part and text of every occurrence.

    A word with the gaps around it is one part, and two letters on either side
    of a gap are another, so that repeated words are taken apart only once.
    """
    split = pc.ascii_split_whitespace(texts.fill_null(""))
    coded = split.flatten().dictionary_encode()
    # A text that starts or ends with a blank has an empty piece there, which is no word.
    word, sizes = coded.indices.to_numpy(), pc.list_value_length(split).to_numpy()
    is_word = (pc.binary_length(coded.dictionary).to_numpy() > 0)[word]
    word, text = word[is_word], np.repeat(np.arange(len(sizes)), sizes)[is_word]
    words = [w.decode(errors="replace") for w in word_list(coded.dictionary)]

    heads = pa.array([(w + GAP)[:2] for w in words], pa.string()).dictionary_encode()
    tails = pa.array([*((GAP + w)[-2:] for w in words), GAP + GAP], pa.string()).dictionary_encode()
    before = np.roll(word, 1)
    before[np.diff(text, prepend=-1) > 0] = len(words)  # the start of a text
    border = tails.indices.to_numpy()[before].astype(np.int64) * len(heads.dictionary) + heads.indices.to_numpy()[word]
    borders = pa.array(border).dictionary_encode()
    head, tail = heads.dictionary.to_pylist(), tails.dictionary.to_pylist()
    parts = [GAP + w + GAP for w in words]
    parts += [tail[b // len(head)] + GAP + head[b % len(head)] for b in borders.dictionary.to_pylist()]
    return parts, np.stack([borders.indices.to_numpy() + len(words), word], 1).ravel(), np.repeat(text, 2)


def _groups(parts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Contexts and letters of all groups inside the parts, and the places of their parts in the list."""
    codes = np.frombuffer("".join(part + " " for part in parts).encode("utf-32-le"), np.uint32).astype(np.int64)
    end = codes == ord(" ")  # parts hold no blank
    part = np.cumsum(end) - end
    at = np.flatnonzero((part[ORDER - 1:] == part[:1 - ORDER]) & ~end[ORDER - 1:]) + ORDER - 1
    context = np.zeros(len(at), np.int64)
    for back in range(ORDER - 1, 0, -1):
        context = context << LETTER_BITS | codes[at - back]
    return context, codes[at].astype(np.int32), part[at]


def _count_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, CHUNK_BYTES):
        parts, part, text = _parts(batch["text"])
        trusted = batch["trusted"].to_numpy(zero_copy_only=False)[text]
        context, letter, place = _groups(parts)
        n, used = (np.bincount(p, minlength=len(parts))[place] for p in (part[trusted], part))
        sums = pa.table({"context": context, "letter": letter, "n": n, "used": used}).group_by(["context", "letter"]).aggregate(
            [("n", "sum"), ("used", "sum")])
        yield from sums.select(["context", "letter", "n_sum", "used_sum"]).rename_columns(["context", "letter", "n", "used"]).to_batches()


def _shorter(letters: int) -> Column:
    """The context of a group's last ``letters`` letters."""
    return F.col("context").bitwiseAND(F.lit((1 << LETTER_BITS * (letters - 1)) - 1).cast("bigint"))


def _smoothed(counts: DataFrame, shorter: DataFrame | None, size: int, letters: int) -> DataFrame:
    """``counts`` of groups of ``size`` letters with their probabilities ``p`` instead of ``n``."""
    n1, n2, n3, n4 = (c or 1 for c in counts.agg(*(F.count_if(F.col("n") == k) for k in (1, 2, 3, 4))).first())
    y = n1 / (n1 + 2 * n2)
    discounts = [min(max(k - (k + 1) * y * more / few, 0.1), k - 0.1) for k, few, more in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]
    taken = (F.when(F.col("n") == 0, 0.0).when(F.col("n") == 1, discounts[0]).when(F.col("n") == 2, discounts[1])
             .otherwise(discounts[2]))
    split = counts.withColumn("taken", taken)
    contexts = split.groupBy("context").agg(F.sum("n").alias("total"), F.sum("taken").alias("freed"))
    joined = split.join(contexts, "context")
    if shorter is None:
        below = F.lit(1.0 / (letters + 1))
    else:
        joined = joined.withColumn("rest", _shorter(size - 1)).join(
            shorter.select(F.col("context").alias("rest"), "letter", F.col("p").alias("below")), ["rest", "letter"])
        below = F.col("below")
    p = F.when(F.col("total") > 0, (F.col("n") - F.col("taken") + F.col("freed") * below) / F.col("total")).otherwise(below)
    return joined.withColumn("p", p).select(*(c for c in counts.columns if c != "n"), "p").checkpoint()


def train_quality(docs: DataFrame, text: str = "text", trusted: str = "trusted") -> DataFrame:
    """Learn from the texts with a true ``trusted``; one row per letter group of all texts: ``context, letter, used, p``.

    ``used`` is how often the texts hold the group.  Null texts are empty, and
    without any trusted text every letter is equally likely.
    """
    checkpoint_root(docs.sparkSession)
    orders = [docs.select(F.col(text).alias("text"), F.col(trusted).alias("trusted")).mapInArrow(_count_groups, COUNTS)
              .groupBy("context", "letter").agg(F.sum("n").alias("n"), F.sum("used").alias("used")).checkpoint()]
    for size in range(ORDER - 1, 0, -1):  # shorter groups count the distinct letters before them
        orders.append(orders[-1].groupBy(_shorter(size).alias("context"), "letter").agg(F.count_if(F.col("n") > 0).alias("n")).checkpoint())
    letters, shorter = orders[-1].where("n > 0").count(), None
    for size, order in enumerate(reversed(orders), 1):
        shorter = _smoothed(order, shorter, size, letters)
    return shorter


def _key(context: np.ndarray, letter: np.ndarray) -> np.ndarray:
    """A number by which groups are sorted; groups with equal contexts never share it."""
    return context * np.int64(0x1E3779B97F4A7C15) + letter * np.int64(0x42B2AE3D27D4EB4F)


def _frequent(groups: DataFrame) -> Broadcast:
    """The groups used most as arrays sorted by key: keys, contexts, log probabilities."""
    size = groups.count()
    if size > FREQUENT_GROUPS:
        bar = groups.agg(F.percentile_approx("used", F.lit(1 - FREQUENT_GROUPS / size), F.lit(10_000))).first()[0]
        groups = groups.where(F.col("used") > bar)
    table = groups.select("context", "letter", F.ln("p").alias("p")).toArrow()
    context, letter, p = (table[c].to_numpy() for c in table.column_names)
    key = _key(context, letter)
    order = np.argsort(key)
    return groups.sparkSession.sparkContext.broadcast((key[order], context[order], p[order]))


def _score(text: Column | str, frequent: Broadcast) -> Column:
    """Sum of a text's log probabilities over frequent groups, its number of letters, and its other groups."""
    def chunk(texts: pa.Array) -> pa.Array:
        keys, contexts, chances = frequent.value
        parts, part, doc = _parts(texts)
        context, letter, place = _groups(parts)
        wanted = _key(context, letter)
        at = np.minimum(np.searchsorted(keys, wanted), max(len(keys) - 1, 0))
        there = (keys[at] == wanted) & (contexts[at] == context) if len(keys) else np.zeros(len(wanted), bool)
        known = np.bincount(place[there], chances[at[there]], len(parts))
        others = np.flatnonzero(~there)
        other = np.bincount(place[others], minlength=len(parts))

        each = other[part]
        rest = others[np.repeat((np.cumsum(other) - other)[part] - (np.cumsum(each) - each), each) + np.arange(each.sum())]
        ends = np.cumsum(np.bincount(doc, each, len(texts)))
        groups = pa.StructArray.from_arrays([pa.array(context[rest]), pa.array(letter[rest])], ["context", "letter"])
        return pa.StructArray.from_arrays(
            [pa.array(np.bincount(doc, known[part], len(texts))),
             pa.array(np.bincount(doc, np.bincount(place, minlength=len(parts))[part], len(texts)).astype(np.int64)),
             pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]).astype(np.int32)), groups)], ["total", "letters", "rest"])

    @F.arrow_udf(SCORE)
    def score(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        return pa.concat_arrays([chunk(piece["text"]) for piece in pieces(iter([batch]), CHUNK_BYTES)] or [chunk(texts)])

    return score(text)


def with_perplexity(docs: DataFrame, groups: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``perplexity`` per letter instead of the text; null for texts without words.

    ``groups`` is what ``train_quality`` learned with these documents among its own.
    """
    scored = (docs.withColumn("_score", _score(text, _frequent(groups))).drop(text)
              .withColumn("_row", F.monotonically_increasing_id()).checkpoint())
    rest = (scored.select("_row", F.inline("_score.rest")).join(groups.select("context", "letter", "p"), ["context", "letter"])
            .groupBy("_row").agg(F.sum(F.ln("p")).alias("_rest")))
    mean = (F.col("_score.total") + F.coalesce("_rest", F.lit(0.0))) / F.col("_score.letters")
    return (scored.join(rest, "_row", "left")
            .withColumn("perplexity", F.when(F.col("_score.letters") > 0, F.exp(F.least(-mean, F.lit(700.0)))))
            .drop("_row", "_score", "_rest").checkpoint())


def quality_decisions(docs: DataFrame, trusted_ids: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang",
                      quantile: float = TRUSTED_QUANTILE) -> DataFrame:
    """One row per document: ``doc_id, lang, perplexity, threshold, keep``.

    ``trusted_ids`` has the ids of trusted documents in its only column.  Null
    is a language of its own; a language without trusted documents takes the
    quantile over all of them.  Texts without words are not kept; repeated rows
    are judged alike, and an empty table gives an empty result.
    """
    ids = beside_texts(trusted_ids.toDF("_trusted").distinct())
    marked = docs.join(ids, F.col(doc_id) == F.col("_trusted"), "left").withColumn("_trusted", F.col("_trusted").isNotNull())
    groups = train_quality(marked, text, "_trusted")
    scored = with_perplexity(docs.select(F.col(doc_id).alias("doc_id"), F.col(lang).alias("lang"), F.col(text).alias("text")), groups)
    good = scored.join(ids, F.col("doc_id") == F.col("_trusted"), "left_semi")
    cut = F.percentile_approx("perplexity", F.lit(quantile), F.lit(10_000))
    overall = good.agg(cut).first()[0]
    by_lang = good.groupBy(F.col("lang").alias("_lang")).agg(cut.alias("threshold"))
    return (scored.join(by_lang, F.col("lang").eqNullSafe(F.col("_lang")), "left")
            .select(F.col("doc_id").alias(doc_id), F.col("lang").alias(lang), "perplexity", F.coalesce("threshold", F.lit(overall).cast("double")).alias("threshold"))
            .withColumn("keep", F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(False))))
