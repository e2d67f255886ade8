"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Fingerprints of eight bytes that differ in at most three bits agree in at
least five of their eight byte positions.  The index therefore lists every
distinct fingerprint under combinations of four positional bytes, chosen so
that any five positions contain one of them: the 14 sets of four positions
whose numbers XOR to zero.  Fingerprints that meet in a list are tallied by
shared positional bytes, and those with five or more are verified bit by bit.

A list grows with the number of *distinct* fingerprints that agree in 32 bits,
which is small unless a corpus holds a huge family of near copies.  Such a list
is split by the same rule over its remaining bits, in eight parts of four bits,
then of two, after which no list can hold more than 256 fingerprints.  A list
yields a spanning forest of its links, never all its pairs.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root
from .graph import connected_components
from .text import beside_texts, text_bytes

BITS_APART = 3
SHARED_BYTES = 8 - BITS_APART
LIST_LIMIT = 512


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64, len(words) - size + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start:start + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """64-bit SimHash of a text's word shingles, as a signed long.

    Words are split at ASCII white space after lower-casing A-Z; every
    occurrence of a shingle counts.  A text with fewer words is one shingle; an
    empty or null text has fingerprint 0.
    """
    @F.arrow_udf("bigint")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array((_simhash(t, shingle_words) for t in text_bytes(texts)), pa.int64())

    return fingerprint(text)


def _splits(bits: tuple[int, ...]) -> list[tuple[int, ...]]:
    """The sets of half of ``bits`` such that changing any three bits leaves one set untouched."""
    step = len(bits) // 8
    parts = [bits[i * step:(i + 1) * step] for i in range(8)]
    return [sum((parts[i] for i in four), ()) for four in combinations(range(8), 4)
            if four[0] ^ four[1] ^ four[2] ^ four[3] == 0]


def _mask(bits: tuple[int, ...]) -> int:
    return int(np.array([sum(1 << b for b in bits)], np.uint64).view(np.int64)[0])


def _index_masks() -> list[list[tuple[int, int]]]:
    """Per level the pairs (mask of the list to split, mask of the finer list)."""
    levels, lists = [], [()]
    for _ in range(3):
        finer = {fixed: [tuple(sorted(fixed + more)) for more in _splits(tuple(b for b in range(64) if b not in fixed))]
                 for fixed in lists}
        levels.append([(_mask(fixed), _mask(f)) for fixed, fs in finer.items() for f in fs])
        lists = sorted({f for fs in finer.values() for f in fs})
    return levels


def _forest(prints: np.ndarray, bits_apart: int) -> list[tuple[int, int]]:
    """Links that connect all fingerprints of one list which chains of close pairs connect."""
    apart = prints[:, None] ^ prints[None, :]
    shared = (apart.view(np.uint8).reshape(len(prints), len(prints), 8) == 0).sum(axis=2)
    close = (shared >= SHARED_BYTES) & (np.bitwise_count(apart) <= bits_apart)
    left, links = np.ones(len(prints), bool), []
    for root in range(len(prints)):
        if not left[root]:
            continue
        left[root], reached = False, [root]
        while reached:
            at = reached.pop()
            new = np.flatnonzero(close[at] & left)
            left[new] = False
            reached.extend(new.tolist())
            links.extend((at, j) for j in new.tolist())
    return links


def _links_of_lists(bits_apart: int):
    @F.arrow_udf("array<struct<a: bigint, b: bigint>>")
    def links(lists: pa.Array) -> pa.Array:
        out = []
        for one in lists:
            prints = one.values.to_numpy(zero_copy_only=False).astype(np.int64)
            found = _forest(prints.view(np.uint64), bits_apart)
            out.append([{"a": int(prints[i]), "b": int(prints[j])} for i, j in found])
        return pa.array(out, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))

    return links


def close_links(prints: DataFrame, bits_apart: int = BITS_APART, list_limit: int = LIST_LIMIT) -> DataFrame:
    """Links ``(a, b)`` that connect the distinct fingerprints ``prints(fp)`` wherever chains of close pairs do."""
    if not 0 <= bits_apart <= BITS_APART:
        raise ValueError(f"the index guarantees matches for up to {BITS_APART} differing bits")
    if list_limit < 256:
        raise ValueError("lists of 256 fingerprints cannot be split further")
    spark = prints.sparkSession
    links, found, to_split = _links_of_lists(bits_apart), None, prints.withColumn("mask", F.lit(0).cast("long"))
    for level, masks in enumerate(_index_masks()):
        finer = F.broadcast(spark.createDataFrame(masks, "mask long, finer long"))  # 14, 196 or 2,744 rows
        if level == 0:
            entries = to_split.select("fp", F.explode(F.array(*(F.lit(f) for _, f in masks))).alias("mask"))
        else:
            entries = to_split.join(finer, "mask").select("fp", F.col("finer").alias("mask")).distinct()
        entries = entries.withColumn("key", F.col("fp").bitwiseAND(F.col("mask")))
        sizes = entries.groupBy("mask", "key").agg(F.count("*").alias("size")).where("size > 1")
        shared = entries.join(sizes, ["mask", "key"]).checkpoint()
        lists = shared.where(F.col("size") <= list_limit).groupBy("mask", "key").agg(F.collect_list("fp").alias("fps"))
        part = lists.select(F.explode(links("fps")).alias("l")).select("l.a", "l.b")
        found = part if found is None else found.union(part)
        to_split = shared.where(F.col("size") > list_limit).select("fp", "mask")
        if to_split.isEmpty():
            break
    return found


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 3,
                    bits_apart: int = BITS_APART) -> DataFrame:
    """One row per document: its id, ``fingerprint`` and ``component_id``.

    Documents whose fingerprints differ in at most ``bits_apart`` bits are
    linked; ``component_id`` is the smallest id reachable over links.  Empty
    and null texts share fingerprint 0 and so one component.  Repeated rows
    stay repeated, other columns are not read, a null id is kept but never
    names a component, and an empty table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select(F.col(doc_id).alias("doc_id"), simhash(F.col(text), shingle_words).alias("fp")).checkpoint()
    prints = rows.groupBy("fp").agg(F.min("doc_id").alias("first_id")).checkpoint()
    roots = connected_roots(prints, bits_apart)
    return (rows.join(roots, "fp")
            .select(F.col("doc_id").alias(doc_id), F.col("fp").alias("fingerprint"), "component_id"))


def connected_roots(prints: DataFrame, bits_apart: int) -> DataFrame:
    """``(fp, component_id)`` for the distinct fingerprints ``prints(fp, first_id)``."""
    nodes = connected_components(close_links(prints.select("fp"), bits_apart)).select(F.col("node").alias("fp"), "root")
    members = prints.join(nodes, "fp", "left").withColumn("root", F.coalesce("root", "fp")).checkpoint()
    first = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return members.join(first, "root").select("fp", "component_id")


def keep_one_per_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 3,
                       bits_apart: int = BITS_APART) -> DataFrame:
    """``docs`` without near copies: of each linked group the row with the smallest id stays.

    Rows that repeat an id are told apart by their fingerprints, and equal ones
    stay once.  Rows without an id cannot be named as copies and stay.
    """
    found = near_duplicates(docs.select(doc_id, text), doc_id, text, shingle_words, bits_apart).checkpoint()
    named = found.where(F.col(doc_id).isNotNull()).groupBy(doc_id).agg(
        F.count("*").alias("rows"), F.min("component_id").alias("component_id")).checkpoint()
    repeated = named.where("rows > 1").select(doc_id)
    copies = named.where((F.col("rows") > 1) | (F.col(doc_id) != F.col("component_id"))).select(doc_id)
    kept = docs.join(beside_texts(copies), doc_id, "left_anti")
    if repeated.isEmpty():
        return kept
    first = found.where(F.col(doc_id) == F.col("component_id")).select(F.col(doc_id).alias("_id"), F.col("fingerprint").alias("_print"))
    again = (docs.join(repeated, doc_id, "left_semi").withColumn("_fp", simhash(text, shingle_words))
             .join(first.distinct(), F.expr(f"`{doc_id}` = _id and _fp = _print"), "left_semi")
             .dropDuplicates([doc_id, "_fp"]).drop("_fp"))
    return kept.unionByName(again)
