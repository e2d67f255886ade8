"""Documents that contain passages of benchmark items.

The windows of all items, ten consecutive words each, form one Aho-Corasick
automaton.  It scans every document once over its normalised words; a match is
mapped back to the words, and to the characters, of the original text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root
from .text import built_once, plain_words, text_bytes

WINDOW_WORDS = 10
# Items whose texts are larger than this together are scanned for in several automata, one after the other.
AUTOMATON_BYTES = 16 << 20

SCAN = ("struct<n_words: bigint, spans: array<struct<first_word: int, last_word: int, start: int, stop: int>>, "
        "items: array<string>>")
_WORD = re.compile("[0-9A-Za-z\u0080-\U0010ffff]+")


def _automaton(items: list[tuple[str | None, str]], window: int) -> ahocorasick.Automaton:
    owners = defaultdict(set)
    for item_id, text in items:
        words = plain_words(text.encode())
        for i in range(max(1, len(words) - window + 1) if words else 0):
            owners[b" %b " % b" ".join(words[i:i + window])].add(item_id)
    found = ahocorasick.Automaton()
    for passage, ids in owners.items():
        found.add_word(passage.decode("latin-1"), (passage.count(b" ") - 1, frozenset(ids)))
    found.make_automaton()
    return found


def _scan(text: bytes, automaton: ahocorasick.Automaton) -> tuple[int, list, list]:
    words = plain_words(text)
    if not words or not len(automaton):
        return len(words), [], []
    line = (b" %b " % b" ".join(words)).decode("latin-1")
    spans, items, at, word = [], set(), 0, -1
    for end, (size, ids) in automaton.iter(line):
        word, at = word + line.count(" ", at, end + 1), end + 1  # the blank at ``end`` follows word number ``word - 1``
        first, last = word - size, word - 1
        items |= ids
        while spans and spans[-1][1] >= first - 1:
            before = spans.pop()
            first, last = min(first, before[0]), max(last, before[1])
        spans.append((first, last))
    if spans:
        places = [m.span() for m in _WORD.finditer(text.decode(errors="replace"))]
        spans = [(a, b, places[a][0], places[b][1]) for a, b in spans]
    return len(words), spans, sorted(i for i in items if i is not None)


def scan_for_items(text: Column | str, items, window: int = WINDOW_WORDS) -> Column:
    """Word count, covered passages and found items of each text; ``items`` is a broadcast of ``{"data": [(id, text), ...]}``."""
    @F.arrow_udf(SCAN)
    def scan(texts: pa.Array) -> pa.Array:
        automaton = built_once(items, lambda rows: _automaton(rows, window))
        rows = [_scan(t, automaton) for t in text_bytes(texts)]
        names = ("first_word", "last_word", "start", "stop")
        return pa.array([{"n_words": n, "spans": [dict(zip(names, s)) for s in spans], "items": ids}
                         for n, spans, ids in rows],
                        pa.struct([("n_words", pa.int64()), ("spans", pa.list_(pa.struct([(c, pa.int32()) for c in names]))),
                                   ("items", pa.list_(pa.string()))]))

    return scan(text)


def covered_words(spans: Column) -> Column:
    """Number of words that lie in any of the spans."""
    start = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(-1).alias("last"))
    return F.aggregate(F.array_sort(spans), start, lambda s, x: F.struct(
        (s["n"] + F.greatest(F.lit(0), x["last_word"] - F.greatest(s["last"], x["first_word"] - 1))).alias("n"),
        F.greatest(s["last"], x["last_word"]).alias("last")))["n"]


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                   item_text: str = "text", window: int = WINDOW_WORDS,
                   automaton_bytes: int = AUTOMATON_BYTES) -> DataFrame:
    """``docs`` with a column ``benchmark``: ``n_words, spans, items, n_hit``.

    Words are runs of letters, digits and non-ASCII characters with A-Z
    lower-cased.  An item of fewer than ``window`` words is one window; an item
    without words is ignored.  ``spans`` are the covered passages by word and by
    character offset in the original text, ``items`` the distinct ids with a
    window in the text (an item without an id covers words but is not named),
    ``n_hit`` the covered words.  Null texts have no words; all rows and columns
    of ``docs`` stay, a column named ``benchmark`` is replaced.
    """
    spark = docs.sparkSession
    wanted = benchmark.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("text")).where("text is not null").distinct()
    size = wanted.agg(F.coalesce(F.sum(F.octet_length("text") + 16), F.lit(0))).first()[0]
    groups = -(-size // automaton_bytes) or 1

    def automaton(group: int) -> Column:
        part = wanted.where(F.pmod(F.xxhash64("id", "text"), F.lit(groups)) == group).collect()  # about automaton_bytes
        return scan_for_items(F.col(text), spark.sparkContext.broadcast({"data": [tuple(r) for r in part]}), window)

    if groups == 1:
        scans = docs.withColumn("benchmark", automaton(0))
    else:
        # One automaton is in memory at a time: the documents are written once, and each pass keeps only what it finds.
        checkpoint_root(spark)
        scans = docs.withColumn("_row", F.monotonically_increasing_id()).withColumn("benchmark", automaton(0)).checkpoint()
        found = [scans.select("_row", automaton(g).alias("b")).where("size(b.spans) > 0").select("_row", "b.spans", "b.items").checkpoint()
                 for g in range(1, groups)]
        more = reduce(DataFrame.unionByName, found).groupBy("_row").agg(
            F.flatten(F.collect_list("spans")).alias("_spans"), F.flatten(F.collect_list("items")).alias("_items"))
        joined = lambda old, new: F.concat(old, F.coalesce(new, F.array()))
        scans = scans.join(more, "_row", "left").withColumn("benchmark", F.struct(
            F.col("benchmark.n_words"), joined("benchmark.spans", F.col("_spans")).alias("spans"),
            F.array_sort(F.array_distinct(joined("benchmark.items", F.col("_items")))).alias("items"))).drop("_row", "_spans", "_items")
    return scans.withColumn("benchmark", F.col("benchmark").withField("n_hit", covered_words(F.col("benchmark.spans"))))
