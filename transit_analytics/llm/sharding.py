"""Balanced shards of similar documents by a k-d tree.

The tree splits the corpus at weighted medians along the metadata dimension in
which a node is widest, until every leaf has its share of the bytes.  Medians
come from histograms over all rows of all nodes of a level at once, each pass
looking closer at the bin that holds the median, so no node is ever sorted or
gathered; only histogram bins reach the driver, at most ``HISTOGRAM_ROWS``.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.ranking import grouped_row_number
from ..session import checkpoint_root

HISTOGRAM_ROWS = 1 << 16
# A cut may be off by this share of a shard; smaller bins are not looked into.
CUT_TOLERANCE = 0.001
# Bytes that a document takes in a shard besides its text.
ROW_BYTES = 16


@dataclass
class Split:
    """Where one node is cut: rows whose position along ``dimension`` is at least ``cut`` go right."""

    node: int
    dimension: int
    low: float
    high: float
    right: int = 0
    cut: int = 0


SPLIT = "node int, dimension int, low double, high double, right int, cut long"


def text_place(column: Column | str) -> Column:
    """A number by which equal strings lie together and apart from others, however alike; nulls lie together too."""
    return F.shiftrightunsigned(F.xxhash64(column), 11).cast("double")


def document_size(text: Column | str) -> Column:
    return (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_BYTES).cast("bigint")


def _located(docs: DataFrame, doc_id: str, text: str, dimensions: list[Column]) -> DataFrame:
    """Add what the tree looks at: ``_size``, ``_at`` (the dimensions) and ``_tie``, which orders equal positions.

    Equal texts get neighbouring ties, so a cut parts few of them.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    tie = F.shiftleft(F.shiftright(F.crc32(body), 16), 16).bitwiseOR(F.xxhash64(doc_id).bitwiseAND(F.lit(0xFFFF)))
    return (docs.withColumn("_size", document_size(text)).withColumn("_tie", tie)
            .withColumn("_at", F.array(*(F.coalesce(d.cast("double"), F.lit(0.0)) for d in dimensions))))


def _position(dimension: Column, low: Column, high: Column) -> Column:
    """A row's place in its node: 30 bits along the node's dimension, then the tie."""
    width = high - low
    share = F.when(width > 0, (F.get("_at", dimension) - low) / width).otherwise(F.lit(0.0))
    return F.shiftleft((share * ((1 << 30) - 1)).cast("bigint"), 32).bitwiseOR(F.col("_tie"))


def _descend(rows: DataFrame, splits: list[Split]) -> DataFrame:
    """Move rows from the split nodes to their children."""
    table = rows.sparkSession.createDataFrame([(s.node, s.dimension, s.low, s.high, s.right, s.cut) for s in splits], SPLIT)
    moved = rows.join(F.broadcast(table.withColumnRenamed("node", "_node")), "_node", "left")  # at most one row per shard
    return (moved.withColumn("_node", F.when(F.col("cut").isNotNull() & (_position(*map(F.col, ("dimension", "low", "high"))) >= F.col("cut")), F.col("right"))
                             .otherwise(F.col("_node")))
            .drop("dimension", "low", "high", "right", "cut"))


def _find_cuts(rows: DataFrame, splits: dict[int, Split], wanted: dict[int, float], tolerance: float) -> None:
    """Set the cut of every split so that about the wanted bytes lie left of it."""
    spark = rows.sparkSession
    search = {node: (0, (1 << 62) - 1) for node in splits}
    while search:
        bins = max(16, HISTOGRAM_ROWS // len(search))
        table = spark.createDataFrame(
            [(n, splits[n].dimension, splits[n].low, splits[n].high, a, b, -(-(b - a + 1) // bins)) for n, (a, b) in search.items()],
            "_node int, dimension int, low double, high double, first long, last long, width long")
        found = (rows.join(F.broadcast(table), "_node").withColumn("place", _position(*map(F.col, ("dimension", "low", "high"))))
                 .where("place between first and last")
                 .groupBy("_node", F.expr("(place - first) div width").alias("bin"))
                 .agg(F.sum("_size"), F.min("place"), F.max("place")).collect())
        by_node = defaultdict(list)
        for node, bin_, size, first, last in found:
            by_node[node].append((bin_, size, first, last))
        for node in list(search):
            for _, size, first, last in sorted(by_node[node]):
                if size <= wanted[node]:
                    wanted[node] -= size
                    splits[node].cut = last + 1
                elif first == last or size <= tolerance:
                    splits[node].cut = first if wanted[node] < size / 2 else last + 1
                    del search[node]
                    break
                else:
                    search[node] = (first, last)
                    break
            else:
                del search[node]


def fit_tree(rows: DataFrame, shards: int) -> tuple[DataFrame, list[list[Split]]]:
    """Rows with their leaf ``_node`` (0 to ``shards`` - 1), and the splits of each level of the tree."""
    rows = rows.withColumn("_node", F.lit(0))
    leaves, levels, whole = {0: shards}, [], None
    while any(n > 1 for n in leaves.values()):
        dimensions = len(rows.select("_at").first()[0]) if whole is None and not rows.isEmpty() else len(whole or ())
        if not dimensions:
            break
        at = [F.element_at("_at", i + 1) for i in range(dimensions)]
        stats = rows.groupBy("_node").agg(F.sum("_size"), F.array(*map(F.min, at)), F.array(*map(F.max, at))).collect()
        whole = whole or [(high - low) or 1.0 for low, high in zip(stats[0][2], stats[0][3])]
        total, splits, wanted = sum(s[1] for s in stats), {}, {}
        for node, size, low, high in stats:
            if leaves[node] > 1:
                widest = max(range(dimensions), key=lambda i: (high[i] - low[i]) / whole[i])
                left = leaves[node] // 2
                splits[node] = Split(node, widest, low[widest], high[widest], node + left)
                wanted[node] = size * left / leaves[node]
        _find_cuts(rows, splits, wanted, CUT_TOLERANCE * total / shards)
        levels.append(list(splits.values()))
        rows = _descend(rows, levels[-1]).checkpoint()
        leaves = {child: n for node, k in leaves.items()
                  for child, n in (((node, k // 2), (node + k // 2, k - k // 2)) if k > 1 else ((node, k),))}
    return rows, levels


def _find_leaves(rows: DataFrame, levels: list[list[Split]]) -> DataFrame:
    """Add ``_node``, the leaf of each row, by walking down the whole tree at once.

    The tree travels as one array with an entry per split; a child is the
    number of a split, or -1 less the number of a leaf.
    """
    splits = [s for level in levels for s in level]
    entry = {(depth, s.node): i for i, (depth, s) in enumerate((d, s) for d, level in enumerate(levels) for s in level)}
    depth_of = [d for d, level in enumerate(levels) for _ in level]
    child = lambda i, node: next((entry[d, node] for d in range(depth_of[i] + 1, len(levels)) if (d, node) in entry), -1 - node)
    tree = [(s.dimension, s.low, s.high, s.cut, child(i, s.node), child(i, s.right)) for i, s in enumerate(splits)]
    if not tree:
        return rows.withColumn("_node", F.lit(0))
    table = rows.sparkSession.createDataFrame([(0, tree)], "_one int, _tree array<struct<dimension: int, low: double, high: double, cut: long, "
                                                           "left: int, right: int>>")

    def step(at: Column, _: Column) -> Column:
        split = F.get("_tree", at)
        right = _position(split["dimension"], split["low"], split["high"]) >= split["cut"]
        return F.when(at < 0, at).when(right, split["right"]).otherwise(split["left"])

    leaf = F.aggregate(F.sequence(F.lit(1), F.lit(len(levels))), F.lit(0), step)
    return (rows.withColumn("_one", F.lit(0)).join(F.broadcast(table), "_one")  # one row, about 40 bytes per shard
            .withColumn("_node", -1 - leaf).drop("_one", "_tree"))


def shard_documents(docs: DataFrame, dimensions: list[Column], shards: int, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """One row per document: ``doc_id, size, text_crc32, shard, slot``.

    ``size`` is the text's bytes plus 16; shards (0 to ``shards`` - 1) get nearly
    equal sizes, as near as single documents allow.  ``slot`` numbers the
    documents of a shard from 0 by id, without gaps.  Nulls count as 0 in a
    dimension and as an empty text; repeated rows stay repeated and take slots of
    their own; an empty table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    rows = (_located(docs, doc_id, text, dimensions)
            .select(F.col(doc_id).alias("doc_id"), F.crc32(F.coalesce(F.col(text), F.lit(""))).alias("text_crc32"),
                    "_size", "_tie", "_at").checkpoint())
    placed, _ = fit_tree(rows, shards)
    placed = placed.select("doc_id", F.col("_size").alias("size"), "text_crc32", F.col("_node").alias("shard"))
    ranked = grouped_row_number(placed, ["shard"], ["doc_id", "text_crc32"], "slot")
    return ranked.withColumn("slot", F.col("slot").cast("bigint") - 1).withColumnRenamed("doc_id", doc_id)


def arrange_in_shards(docs: DataFrame, dimensions: list[Column], shard_bytes: int, doc_id: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """``docs`` with a column ``shard``, each shard in a partition of its own, so that it is written as one file.

    The number of shards is the corpus size over ``shard_bytes``, rounded up.
    """
    checkpoint_root(docs.sparkSession)
    located = _located(docs, doc_id, text, dimensions)
    rows = located.select("_size", "_tie", "_at").checkpoint()
    shards = -(-(rows.agg(F.sum("_size")).first()[0] or 0) // shard_bytes) or 1
    _, levels = fit_tree(rows, shards)
    placed = _find_leaves(located, levels).withColumn("shard", F.col("_node")).drop("_size", "_tie", "_at", "_node")
    return placed.repartitionById(shards, "shard")
