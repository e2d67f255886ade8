"""A hierarchical Pitman-Yor language model over a whole corpus.

A word's probability depends on the whole word before it: each word has a
restaurant in which the words that follow it are seated at tables, and every
table sends one customer to the restaurant of single words that all share, which
itself falls back to equal chances for every word.  Every pair of neighbouring
words is kept with its count.

Seatings are sampled by Gibbs sweeps over the table of pairs; the sweeps exchange
table counts by word.  A pair that occurs once always has one table, so only
repeated pairs are seated.  Predictions use seatings averaged over several samples.

A text's log probability is a sum over its words, as if no pair were known, and
over its known pairs, which make it likelier.  The words and pairs that occur
most travel to the executors; the others are dealt out by key, together with the
places in texts where they occur, and summed up there.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from ..session import checkpoint_root, shuffles_freed, work_dir
from .text import pieces, shuffle_partitions, word_list

DISCOUNT, STRENGTH = 0.8, 10.0
SWEEPS, SAMPLES = 2, 3
CHUNK_BYTES = 1 << 21
# Words whose restaurants are sent to the table of pairs, and words and pairs sent to texts (20 bytes each).
FREQUENT_WORDS = 500_000
FREQUENT_ENTRIES = 3_000_000
# Bytes of text whose pairs are added up together, and words and pairs that are looked up together.
PART_BYTES = 1 << 24
PART_ENTRIES = 1_000_000
END = b"\n"

COUNTED = "part int, contexts array<bigint>, words array<bigint>, n array<int>"
PAIRS = "context bigint, word bigint, n bigint"
SEATED = "context bigint, word bigint, n bigint, tables double"
WORDS = "word bigint, n bigint, customers double, tables double, root_tables double"
ENTRIES = "key bigint, seen bigint, n bigint, value float"
DEALT = "part int, keys array<bigint>, n array<bigint>, value array<float>"
PARTIAL = ("part int, row bigint, docs array<int>, keys array<bigint>, "
           "doc_id bigint, n_tokens bigint, n_known bigint, base double, score double")
SUMS = "row bigint, doc_id bigint, n_tokens bigint, n_known bigint, base double, score double"


def _before(tokens: np.ndarray) -> np.ndarray:
    """The token before each; the first follows the last, which is an end."""
    return np.concatenate([tokens[-1:], tokens[:-1]])


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Tokens of some texts at a time: documents, lengths, word numbers, hashes of the words before, hashes by number."""
    for batch in pieces(batches, CHUNK_BYTES):
        split = pc.ascii_split_whitespace(pc.ascii_lower(batch["text"].fill_null("")))
        coded = split.flatten().dictionary_encode()
        # A text that starts or ends with a blank has an empty piece there, which is no word.
        numbers, sizes = coded.indices.to_numpy(), pc.list_value_length(split).to_numpy().astype(np.int64)
        is_word = (pc.binary_length(coded.dictionary).to_numpy() > 0)[numbers]
        lengths = np.bincount(np.repeat(np.arange(len(sizes)), sizes)[is_word], minlength=len(sizes)) + 1
        words = [*word_list(coded.dictionary), END]
        ids = np.full(lengths.sum(), len(words) - 1)
        inside = np.ones(len(ids), bool)
        inside[np.cumsum(lengths) - 1] = False
        ids[inside] = numbers[is_word]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)).view(np.int64)
        yield batch["doc_id"], lengths, ids, hashes[_before(ids)], hashes


def _count(parts: int):
    """Pairs of some texts at a time with their counts, as one row of lists per part."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, ids, _, hashes in _chunks(batches):
            pairs, n = np.unique(_before(ids) * len(hashes) + ids, return_counts=True)
            contexts, words = hashes[pairs // len(hashes)], hashes[pairs % len(hashes)]
            # Pairs of one context stay close together, but those of a very frequent one are spread over 16 parts.
            part, _, *lists = _deal(contexts + (words & 15), parts, contexts, words, n.astype(np.int32))
            yield pa.RecordBatch.from_arrays([part, *lists], ["part", "contexts", "words", "n"])

    return run


def _add_up(counted: pa.Table) -> pa.Table:
    """Each pair of one part once, by context; those that occur once come first, so that readers can skip them."""
    context, word, n = (_flat(counted[name]) for name in ("contexts", "words", "n"))
    order = np.lexsort((word, context))
    context, word = context[order], word[order]
    first = np.flatnonzero(np.concatenate([[True], (context[1:] != context[:-1]) | (word[1:] != word[:-1])]))
    n = np.add.reduceat(n[order], first, dtype=np.int64)
    order = np.argsort(n > 1, kind="stable")
    return pa.table({"context": context[first][order], "word": word[first][order], "n": n[order]})


def _seat(n: np.ndarray, new_table: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Tables taken by ``n`` customers of one dish, where a new table has weight ``new_table``.

    Customers sit down one by one at first, then in blocks of a twentieth of
    those already seated, for whom the chances hardly differ.
    """
    tables, seated, at = np.ones(len(n)), np.ones(len(n), np.int64), np.flatnonzero(n > 1)
    while len(at):
        block = np.minimum(np.maximum(1, seated[at] // 20), n[at] - seated[at])
        chance = new_table[at] / (seated[at] - DISCOUNT * tables[at] + new_table[at])
        if block.max() == 1:
            tables[at] += rng.random(len(at)) < chance
        else:
            tables[at] += rng.binomial(block, chance)
        seated[at] += block
        at = at[seated[at] < n[at]]
    return tables


@dataclass
class Totals:
    """Customers and tables of the shared restaurant, and the number of distinct words."""

    root_customers: float
    root_tables: float
    types: int

    def unseen(self) -> float:
        """Probability of one word that the shared restaurant does not serve."""
        return (STRENGTH + DISCOUNT * self.root_tables) / (STRENGTH + self.root_customers) / (self.types + 1)

    def root(self, customers, root_tables):
        """Probability of a word in the shared restaurant; numbers or columns."""
        return (customers - DISCOUNT * root_tables) / (STRENGTH + self.root_customers) + self.unseen()


def _seat_pairs(samples: int):
    """Tables of repeated pairs, averaged over ``samples`` seatings."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                n, weight = batch["n"].to_numpy(), batch["weight"].to_numpy()
                rng = np.random.default_rng(batch["word"][0].as_py() & 0xFFFFFFFF)
                tables = sum(_seat(n, weight, rng) for _ in range(samples)) / samples
                yield pa.RecordBatch.from_arrays([batch["context"], batch["word"], batch["n"], pa.array(tables)],
                                                 ["context", "word", "n", "tables"])

    return run


def _seat_words(totals: Totals, samples: int):
    """Tables of words in the shared restaurant, averaged over ``samples`` seatings."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opening = (STRENGTH + DISCOUNT * totals.root_tables) / (totals.types + 1)
        for batch in batches:
            if batch.num_rows:
                customers = np.rint(batch["customers"].to_numpy()).astype(np.int64)
                rng = np.random.default_rng(batch["word"][0].as_py() & 0xFFFFFFFF)
                tables = sum(_seat(customers, np.full(len(customers), opening), rng) for _ in range(samples)) / samples
                yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(tables)], ["word", "n", "customers", "tables", "root_tables"])

    return run


def _least_count(table: DataFrame, count: str, rows: int) -> int:
    """The least count for which at most ``rows`` rows of ``table`` have a greater one."""
    for value, n in sorted(table.groupBy(count).count().collect(), reverse=True):  # one row per distinct count
        rows -= n
        if rows < 0:
            return value
    return 0


def _kept(table: DataFrame, path: str) -> DataFrame:
    """``table`` as written to ``path``, without the shuffle files that it took."""
    with shuffles_freed(table.sparkSession):
        table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def _weigh_frequent(frequent):
    """Adds the ``weight`` of pairs whose words are both frequent; that of others is null."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, opening, shared = frequent.value
        for batch in batches:
            room, has_room = _find(words, batch["context"].to_numpy())
            dish, has_dish = _find(words, batch["word"].to_numpy())
            both, weight = has_room & has_dish, np.zeros(batch.num_rows)
            weight[both] = opening[room[both]] * shared[dish[both]]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(weight, mask=~both)], [*batch.schema.names, "weight"])

    return run


def _rooms(words: DataFrame, totals: Totals, rare: int) -> tuple[DataFrame, Broadcast]:
    """What a pair's weight takes from its context and its word; the broadcast has the words that occur more than ``rare`` times."""
    rooms = words.select("word", "n", (STRENGTH + DISCOUNT * F.col("tables")).alias("opening"),
                         totals.root(F.col("customers"), F.col("root_tables")).alias("shared"))
    top = rooms.where(F.col("n") > rare).drop("n").toArrow().sort_by("word")
    return rooms, words.sparkSession.sparkContext.broadcast(tuple(column.to_numpy() for column in top.columns))


def _weigh(pairs: DataFrame, rooms: DataFrame, frequent: Broadcast) -> tuple[DataFrame, DataFrame]:
    """Pairs with the ``weight`` of a new table for the word in the restaurant of its context.

    Frequent words are looked up where the pairs are; only pairs with a rarer word, the second table, are shuffled.
    """
    weighed = pairs.mapInArrow(_weigh_frequent(frequent), StructType([*pairs.schema, StructField("weight", DoubleType())]))
    far = (weighed.where("weight is null").drop("weight").join(rooms.select(F.col("word").alias("context"), "opening"), "context")
           .join(rooms.select("word", "shared"), "word").select(*pairs.columns, (F.col("opening") * F.col("shared")).alias("weight")))
    return weighed.where("weight is not null"), far


@dataclass
class LanguageModel:
    """Pairs of neighbouring words and single words of the training texts, with their customers and tables."""

    pairs: DataFrame
    words: DataFrame
    totals: Totals
    tokens: int
    rare: int


def train_language_model(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> LanguageModel:
    """Learn from all texts of ``docs``; null texts are empty and consist of the end alone."""
    spark = docs.sparkSession
    checkpoint_root(spark)
    folder = work_dir(spark, "language-model")
    kept = lambda table, name: _kept(table, f"{folder}/{name}")
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    parts = max(4 * shuffle_partitions(spark), size // PART_BYTES)
    pairs = kept(docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text")).mapInArrow(_count(parts), COUNTED)
                 .groupBy("part").applyInArrow(_add_up, PAIRS), "pairs")
    # Every word is also a context, since the end of a text comes before its first word.
    first = kept(pairs.groupBy("word").agg(F.sum("n").alias("n"), F.count("*").cast("double").alias("customers"))
                 .join(pairs.groupBy(F.col("context").alias("word")).agg(F.count("*").cast("double").alias("tables")), "word")
                 .select("word", "n", "customers", "tables", F.lit(1.0).alias("root_tables")), "words")

    def totals_of(words: DataFrame) -> tuple[Totals, int]:
        types, tokens, *root = words.agg(F.count("*"), F.sum("n"), F.sum("customers"), F.sum("root_tables")).first()
        return Totals(*(x or 0.0 for x in root), types), tokens or 0

    words, (totals, tokens) = first, totals_of(first)
    rare = _least_count(words, "n", FREQUENT_WORDS)
    for sweep in range(SWEEPS + 1):
        samples = SAMPLES if sweep == SWEEPS else 1
        rooms, frequent = _rooms(words, totals, rare)
        near, far = _weigh(pairs.where("n > 1"), rooms, frequent)
        seated = near.unionByName(far).mapInArrow(_seat_pairs(samples), SEATED)
        if sweep == SWEEPS:
            seated = kept(seated, "repeated")
        more, none = F.col("tables") - 1, F.lit(0.0)
        sides = F.array(F.struct(F.col("word"), more.alias("customers"), none.alias("tables")),
                        F.struct(F.col("context").alias("word"), none.alias("customers"), more.alias("tables")))
        added = (seated.where("tables > 1").select(F.explode(sides).alias("side")).groupBy("side.word")
                 .agg(F.sum("side.customers").alias("more_customers"), F.sum("side.tables").alias("more_tables")))
        words = kept(first.join(added, "word", "left").select(
            "word", "n", (F.col("customers") + F.coalesce("more_customers", none)).alias("customers"),
            (F.col("tables") + F.coalesce("more_tables", none)).alias("tables")).mapInArrow(_seat_words(totals, samples), WORDS), f"words-{sweep}")
        totals = totals_of(words)[0]
        frequent.destroy()  # every executor has a copy on its disk
    once = pairs.where("n = 1").withColumn("tables", F.lit(1.0))
    return LanguageModel(once.unionByName(seated), words, totals, tokens, rare)


def _pair_keys(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    turned = contexts.view(np.uint64)
    return (turned << np.uint64(1) | turned >> np.uint64(63)).view(np.int64) ^ words


def _pair_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How much likelier a known pair is than its word would be after a context that it never followed."""
    for batch in batches:
        context, word, n, tables, weight = (column.to_numpy() for column in batch.columns)
        value = np.log10(1 + (n - DISCOUNT * tables) / weight).astype(np.float32)
        yield pa.RecordBatch.from_arrays([pa.array(_pair_keys(context, word)), batch["n"], pa.array(np.zeros(len(n), np.int64)), pa.array(value)],
                                         ["key", "seen", "n", "value"])


def _entries(model: LanguageModel, rooms: tuple[DataFrame, Broadcast], seen: str) -> DataFrame:
    """What known words and pairs add to a text's score, for those whose count fulfils ``seen``.

    A word's value is relative to an unknown word; ``n`` is 0 for pairs.
    """
    totals = model.totals
    chance = totals.root(F.col("customers"), F.col("root_tables")) * (STRENGTH + DISCOUNT * F.col("tables")) / (STRENGTH + F.col("n"))
    words = model.words.where(f"n {seen}").select(F.col("word").alias("key"), F.col("n").alias("seen"), "n",
                                                  F.log10(chance / totals.unseen()).cast("float").alias("value"))
    near, far = (side.select("context", "word", "n", "tables", "weight").mapInArrow(_pair_entries, ENTRIES)
                 for side in _weigh(model.pairs.where(f"n {seen}"), *rooms))
    # Pairs with a rare word are written first, so that their shuffle files are gone before texts are looked up.
    return words.unionByName(near).unionByName(_kept(far, f"{work_dir(far.sparkSession, 'language-model')}/rare"))


def _find(sorted_values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the wanted values, and which of them are there.

    They are looked up in ascending order, which is several times faster in a long table.
    """
    if not len(sorted_values):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    order, at = np.argsort(wanted), np.empty(len(wanted), np.int64)
    at[order] = np.minimum(np.searchsorted(sorted_values, wanted[order]), len(sorted_values) - 1)
    return at, sorted_values[at] == wanted


def _deal(keys: np.ndarray, parts: int, *columns: np.ndarray) -> list[pa.Array]:
    """Keys and their columns as one row of lists per part."""
    part = (keys.view(np.uint64) % np.uint64(parts)).astype(np.min_scalar_type(parts))
    order, sizes = np.argsort(part, kind="stable"), np.bincount(part, minlength=parts)
    used = np.flatnonzero(sizes)
    offsets = pa.array(np.concatenate([[0], np.cumsum(sizes[used])]).astype(np.int32))
    return [pa.array(used.astype(np.int32)), *(pa.ListArray.from_arrays(offsets, pa.array(c[order])) for c in (keys, *columns))]


def _deal_entries(parts: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in batched(batches, 50):
            table = pa.Table.from_batches(some)
            keys, n, value = (table[name].to_numpy() for name in ("key", "n", "value"))
            yield pa.RecordBatch.from_arrays(_deal(keys, parts, n, value), ["part", "keys", "n", "value"])

    return run


def _score_frequent(frequent, totals: Totals, tokens: int, parts: int):
    """One row per document with what its frequent words and pairs add, and rows of the others by part.

    A document's row has its own number, to which its other words and pairs refer.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, n, value = frequent.value
        row = TaskContext.get().partitionId() << 33
        names = [column.split()[0] for column in PARTIAL.split(", ")]
        for doc_ids, lengths, ids, before, hashes in _chunks(batches):
            size, doc = len(doc_ids), np.repeat(np.arange(len(doc_ids), dtype=np.int32), lengths)
            place, there = _find(keys, hashes)
            at, word = place[ids], there[ids]
            pair_keys = _pair_keys(before, hashes[ids])
            pair_at, pair = _find(keys, pair_keys)
            total = lambda docs, weights=None: np.bincount(docs, weights, size)
            rows = np.arange(row, row + size)
            base = total(doc[word], np.log10(n[at[word]] + 1)) - lengths * np.log10(tokens + totals.types + 1)
            score = total(doc[word], value[at[word]]) + total(doc[pair], value[pair_at[pair]]) + lengths * np.log10(totals.unseen())
            yield pa.RecordBatch.from_arrays(
                [pa.array((rows % parts).astype(np.int32)), pa.array(rows), pa.nulls(size, pa.list_(pa.int32())), pa.nulls(size, pa.list_(pa.int64())),
                 doc_ids, pa.array(lengths), pa.array(total(doc[word])), pa.array(base), pa.array(score)], names)
            part, others, docs = _deal(np.concatenate([hashes[ids[~word]], pair_keys[~pair]]), parts, np.concatenate([doc[~word], doc[~pair]]))
            none = [pa.nulls(len(part), kind) for kind in (pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64())]
            yield pa.RecordBatch.from_arrays([part, pa.array(np.full(len(part), row)), docs, others, *none], names)
            row += size

    return run


def _flat(column: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(column).to_numpy()


def _score_others(texts: pa.Table, entries: pa.Table) -> pa.Table:
    """Sums per document over one part of the words and pairs; documents' own rows stay as they are."""
    own = texts.filter(pc.is_valid(texts["n_tokens"])).select(["row", "doc_id", "n_tokens", "n_known", "base", "score"])
    texts = texts.filter(pc.is_valid(texts["keys"]))
    keys, n, value = (_flat(entries[name]) for name in ("keys", "n", "value"))
    order = np.argsort(keys)
    at, there = _find(keys[order], _flat(texts["keys"]))
    at = order[at[there]] if len(order) else at[there]
    rows = (np.repeat(texts["row"].to_numpy(), pc.list_value_length(texts["keys"]).to_numpy()) + _flat(texts["docs"]))[there]
    rows, place = np.unique(rows, return_inverse=True)
    total = lambda weights: pa.array(np.bincount(place, weights, len(rows)).astype(np.float64))  # whole numbers if there are no rows
    sums = pa.table([pa.array(rows, pa.int64()), pa.nulls(len(rows), pa.int64()), pa.nulls(len(rows), pa.int64()),
                     total(n[at] > 0).cast(pa.int64()), total(np.log10(n[at] + 1)), total(value[at])], own.column_names)
    return pa.concat_tables([own, sums])


def score_texts(docs: DataFrame, model: LanguageModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id, n_tokens, n_known, base_score, score``.

    ``score`` is the log10 probability of the text's words and its end,
    ``base_score`` that of single words with one added to every count, and
    ``n_known`` the tokens seen in training.  Null texts are empty, repeated rows
    and rows without an id are scored one by one, and no other column is read.
    """
    spark = docs.sparkSession
    counts = model.pairs.select("n").unionByName(model.words.select("n"))
    bar = _least_count(counts, "n", FREQUENT_ENTRIES)
    rooms = _rooms(model.words, model.totals, model.rare)
    top = _entries(model, rooms, f"> {bar}").select("key", "n", "value").toArrow()
    order = np.argsort(top["key"].to_numpy())
    frequent = spark.sparkContext.broadcast(tuple(top[name].to_numpy()[order] for name in ("key", "n", "value")))
    parts = max(shuffle_partitions(spark), counts.count() // PART_ENTRIES)
    texts = (docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
             .mapInArrow(_score_frequent(frequent, model.totals, model.tokens, parts), PARTIAL))
    others = _entries(model, rooms, f"<= {bar}").mapInArrow(_deal_entries(parts), DEALT)
    return (texts.groupBy("part").cogroup(others.groupBy("part")).applyInArrow(_score_others, SUMS)
            .groupBy("row").agg(F.max("doc_id").alias(doc_id), F.max("n_tokens").alias("n_tokens"), F.sum("n_known").alias("n_known"),
                                F.sum("base").alias("base_score"), F.sum("score").alias("score")).drop("row"))
