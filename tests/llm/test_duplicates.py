"""Exact and near duplicates against brute force on small tables."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from transit_analytics.llm import near_dedup
from transit_analytics.llm.exact_dedup import exact_duplicates, merge_runs
from transit_analytics.llm.graph import connected_components

from .conftest import ODD_TEXTS


def _components(nodes, linked):
    """Smallest reachable node of every node, by flood fill."""
    root = {}
    for start in sorted(nodes):
        stack = [start] if start not in root else []
        while stack:
            at = stack.pop()
            if at not in root:
                root[at] = start
                stack.extend(n for n in nodes if n not in root and linked(at, n))
    return root


def test_exact_duplicates_of_odd_texts(odd_docs):
    groups = defaultdict(list)
    for i, text in enumerate(ODD_TEXTS):
        groups[(text or "").encode().lower()].append(i)
    want = {i: (max(ids), len(ids), i == max(ids), hashlib.sha256(text).hexdigest()) for text, ids in groups.items() for i in ids}
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in exact_duplicates(odd_docs).collect()}
    assert got == want


@pytest.mark.parametrize("partitions", [1, 5, 20])
def test_merging_leaves_one_entry_per_text_however_the_runs_lie(spark, partitions):
    rng = random.Random(partitions)
    rows = [(hashlib.sha256(str(rng.randrange(40)).encode()).digest(), 1, i, 1) for i in range(600)]
    rows += [(hashlib.sha256(b"hot").digest(), 3, i, 1) for i in range(600, 1000)]
    entries = spark.createDataFrame(rows, "digest binary, n_bytes long, keep_id long, group_size long").repartition(7)
    want = defaultdict(list)
    for digest, _, i, _ in rows:
        want[digest].append(i)
    got = merge_runs(entries, partitions).collect()
    assert len(got) == len(want)
    assert {bytes(r.digest): (r.keep_id, r.group_size) for r in got} == {d: (max(v), len(v)) for d, v in want.items()}


def test_runs_longer_than_an_arrow_batch_merge_across_batches(spark, make_docs):
    texts = [f"text {i % 30}" for i in range(200)]
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "7")
    try:
        got = {r.doc_id: (r.keep_id, r.group_size) for r in exact_duplicates(make_docs(texts), partitions=1).collect()}
    finally:
        spark.conf.set(setting, before)
    same = {i: [j for j in range(200) if j % 30 == i % 30] for i in range(200)}
    assert got == {i: (max(ids), len(ids)) for i, ids in same.items()}


def test_exact_duplicates_with_repeated_and_missing_ids(make_docs):
    got = exact_duplicates(make_docs(["a", "A", "b", "b", "c"], ids=[5, 5, None, 2, None])).collect()
    assert sorted((r.doc_id or -1, r.keep_id or -1, r.group_size, r.kept) for r in got) == [
        (-1, -1, 1, True), (-1, 2, 2, False), (2, 2, 2, True), (5, 5, 2, True), (5, 5, 2, True)]


def test_empty_tables(make_docs):
    none = make_docs(["a"]).where("false")
    assert exact_duplicates(none).count() == 0
    assert near_dedup.near_duplicates(none).count() == 0
    assert near_dedup.keep_one_per_group(none).count() == 0


def _simhash_by_hand(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_counts_every_shingle(odd_docs):
    got = {r.doc_id: r.fp % 2**64 for r in odd_docs.select("doc_id", near_dedup.simhash("text").alias("fp")).collect()}
    assert got == {i: _simhash_by_hand(t) for i, t in enumerate(ODD_TEXTS)}


@pytest.mark.parametrize("limit", [near_dedup.LIST_LIMIT, 256])
def test_links_reach_every_chain_of_close_fingerprints(spark, limit):
    """A large family in 14 changing bits makes lists that must be split; the rest are random."""
    rng = random.Random(limit)
    base = rng.getrandbits(64)
    family = {base ^ sum(1 << b for b in rng.sample(range(14), rng.randrange(8))) for _ in range(1500)}
    prints = sorted(family | {rng.getrandbits(64) for _ in range(200)} | {base ^ 7 << 40, base ^ 15 << 50})
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    links = near_dedup.close_links(spark.createDataFrame([(p,) for p in signed], "fp long"), list_limit=limit).collect()
    assert all((a ^ b).bit_count() <= 3 for a, b in ((r.a % 2**64, r.b % 2**64) for r in links))
    want = _components(prints, lambda a, b: (a ^ b).bit_count() <= 3)
    neighbours = defaultdict(set)
    for r in links:
        neighbours[r.a % 2**64].add(r.b % 2**64)
        neighbours[r.b % 2**64].add(r.a % 2**64)
    assert _components(prints, lambda a, b: b in neighbours[a]) == want


def test_index_lists_cover_every_choice_of_three_changed_bits():
    for masks in near_dedup._index_masks()[:1]:
        fixed = [m % 2**64 for _, m in masks]
        assert len(fixed) == 14
        for a in range(0, 64, 5):
            for b in range(0, 64, 7):
                for c in range(64):
                    assert any(not m & (1 << a | 1 << b | 1 << c) for m in fixed)


def test_near_duplicates_and_what_stays(make_docs):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(400)]
    text = " ".join(rng.choice(words) for _ in range(3000))
    near = text.replace("w7 ", "w8 ", 1)
    other = " ".join(rng.choice(words) for _ in range(3000))
    docs = make_docs([other, near, text, text, None, "", other], ids=[9, 4, 3, 3, 7, 8, None])
    prints = [_simhash_by_hand(t) for t in (text, near, other)]
    assert (prints[0] ^ prints[1]).bit_count() <= 3 < (prints[0] ^ prints[2]).bit_count()
    got = sorted((r.doc_id or 0, r.component_id) for r in near_dedup.near_duplicates(docs).collect())
    assert got == [(0, 9), (3, 3), (3, 3), (4, 3), (7, 7), (8, 7), (9, 9)]
    kept = near_dedup.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 3, 7, 9]


def test_connected_components_of_chains_and_stars(spark):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 50)] + [(rng.randrange(200, 260), rng.randrange(200, 260)) for _ in range(45)]
    links += [(5, None), (None, None), (300, 300)]
    known = {tuple(sorted(x)) for x in links if None not in x and x[0] != x[1]}
    nodes = {n for link in known for n in link}
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == _components(nodes, lambda a, b: (min(a, b), max(a, b)) in known)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_component_table_has_one_row_per_node(spark):
    links = spark.createDataFrame([(1, 2), (2, 3), (2, 1)], "a long, b long")
    assert connected_components(links).groupBy("node").count().where(F.col("count") > 1).isEmpty()
