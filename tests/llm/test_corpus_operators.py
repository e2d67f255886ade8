"""Decontamination, mixing, sharding, token files, toxicity, quality, likelihood and licences on small tables."""

import math
import os
import random
import re
import tempfile
import textwrap
from collections import Counter
from importlib.resources import files

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from transit_analytics.llm import language_model, quality, token_files
from transit_analytics.llm import toxicity as toxicity_model
from transit_analytics.llm.decontaminate import benchmark_hits
from transit_analytics.llm.language_model import DISCOUNT, STRENGTH, score_texts, train_language_model
from transit_analytics.llm.licenses import KNOWN_TEXTS, license_scan
from transit_analytics.llm.mixing import mix_sources, repetition_rates
from transit_analytics.llm.quality import quality_decisions
from transit_analytics.llm.sharding import arrange_in_shards, shard_documents, text_place
from transit_analytics.llm.toxicity import toxicity, train_on_labels, train_toxicity

from .conftest import ODD_TEXTS

WORD = re.compile("[0-9a-z\u0080-\U0010ffff]+")


def _plain(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


# ------------------------------------------------------------ decontamination


@pytest.mark.parametrize("automaton_bytes", [1 << 20, 200])
def test_benchmark_hits_equal_a_search_of_every_window(spark, make_docs, automaton_bytes):
    rng = random.Random(5)
    some = lambda n: " ".join(rng.choice(["ab", "Cd", "é", "x1", "fox", "dog"]) for _ in range(n))
    items = [(str(i), some(25)) for i in range(12)] + [("short", "x1 Fox, é"), ("none", " ... "), ("null", None), (None, "dog dog dog dog")]
    texts = [None, "", "x1 - FOX\n\té!", some(3), *(f"{some(9)}, {items[i][1].upper()}? {some(30)} {items[i + 1][1][20:]}" for i in range(8)), some(2000)]
    docs = make_docs(texts).withColumn("spans", F.lit("clash"))
    windows = {}
    for item, text in items:
        words = _plain(text)
        for i in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[i:i + 10]), set()).add(item)
    got = {r.doc_id: r.benchmark for r in benchmark_hits(docs, spark.createDataFrame(items, "item_id string, text string"),
                                                         automaton_bytes=automaton_bytes).collect()}
    for i, text in enumerate(texts):
        words, hit, found = _plain(text), set(), set()
        for window, ids in windows.items():
            for at in range(len(words) - len(window) + 1):
                if tuple(words[at:at + len(window)]) == window:
                    hit.update(range(at, at + len(window)))
                    found |= ids
        assert (got[i].n_words, got[i].n_hit, got[i]["items"]) == (len(words), len(hit), sorted(found - {None}))
        covered = [w for s in got[i].spans for w in _plain(text[s.start:s.stop])]
        if automaton_bytes > 1000:
            assert covered == [words[k] for k in sorted(hit)]


# --------------------------------------------------------------------- mixing


def test_mixing_reaches_the_target_shares(spark, make_docs):
    n = 6000
    docs = make_docs([f"text {i:05d}" for i in range(n)], sources=[["big", "small", None][0 if i % 10 < 7 else 1 if i % 10 < 9 else 2] for i in range(n)])
    targets = spark.createDataFrame([("big", 1.0), ("small", 2.0), (None, 1.0), ("unknown", 5.0)], "source string, weight double")
    rates = repetition_rates(docs, targets)
    assert {r.source: round(r.rate, 6) for r in rates.collect()} == {"big": round(0.25 / 0.7, 6), "small": 2.5, None: 2.5}
    mixed = mix_sources(docs, rates).cache()
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    for source, share in (("big", 0.25), ("small", 0.5), (None, 0.25)):
        assert abs(counts[source] - share * n) < 5 * math.sqrt(share * n)
    copies = Counter(r[0] for r in mixed.where("source = 'small'").groupBy("doc_id").count().select("count").collect())
    for k in (1, 2, 3):  # counts of copies follow the Poisson distribution
        expected = n * 0.2 * math.exp(-2.5) * 2.5**k / math.factorial(k)
        assert abs(copies[k] - expected) < 5 * math.sqrt(expected)
    ids = [r.doc_id for r in mixed.select("doc_id").collect()]
    assert abs(np.corrcoef(ids, range(len(ids)))[0, 1]) < 0.1
    again = mix_sources(docs.repartition(3), rates)
    assert again.groupBy("doc_id").count().exceptAll(mixed.groupBy("doc_id").count()).isEmpty()


def test_mixing_draws_large_rates_in_parts(spark, make_docs):
    docs = make_docs(["x"] * 40)
    mixed = mix_sources(docs, spark.createDataFrame([("web", 250.0)], "source string, rate double"))
    assert abs(mixed.count() - 10_000) < 500
    assert mix_sources(docs, spark.createDataFrame([], "source string, rate double")).count() == 0


def test_mixing_passes_odd_rows_through(odd_docs):
    rates = repetition_rates(odd_docs.withColumn("source", F.lit("one")))
    assert [round(r.rate, 9) for r in rates.collect()] == [1.0]
    assert mix_sources(odd_docs, repetition_rates(odd_docs)).drop("copy").exceptAll(odd_docs.crossJoin(odd_docs.sparkSession.range(20)).drop("id")).isEmpty()


# ------------------------------------------------------------------- sharding


def test_shards_are_even_and_slots_have_no_gap(make_docs):
    rng = random.Random(2)
    texts = ["copy " * 20] * 1500 + ["".join(rng.choices("abc ", k=rng.randrange(400))) for _ in range(2500)]
    docs = make_docs(texts, langs=[rng.choice(["en", "de", None]) for _ in texts], sources=[f"s{rng.randrange(5)}" for _ in texts])
    rows = shard_documents(docs, [text_place("lang"), text_place("source"), F.col("n_chars")], 7).toPandas()
    assert len(rows) == len(texts)
    sizes = rows.groupby("shard")["size"].sum()
    assert sorted(sizes.index) == list(range(7))
    assert sizes.max() - sizes.min() < 0.02 * sizes.mean() + 416
    for _, slots in rows.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))


def test_sources_with_a_common_start_get_shards_of_their_own(make_docs):
    sources = [f"https://example.org/{'a' if i % 2 else 'b'}" for i in range(200)]
    rows = shard_documents(make_docs(["some text"] * 200, sources=sources), [text_place("source")], 2).collect()
    assert len({(r.doc_id % 2, r.shard) for r in rows}) == 2


def test_sharding_odd_rows(odd_docs):
    placed = shard_documents(odd_docs.unionByName(odd_docs), [F.lit(None).cast("double")], 3)
    assert placed.count() == 2 * len(ODD_TEXTS)
    assert shard_documents(odd_docs.where("false"), [F.lit(0)], 3).count() == 0
    rows = odd_docs.crossJoin(odd_docs.sparkSession.range(40)).withColumn("doc_id", F.col("doc_id") * 40 + F.col("id")).drop("id")
    even = arrange_in_shards(rows.where("length(text) < 99"), [text_place("lang"), F.col("n_chars")], 2000)
    sizes = [r.s for r in even.groupBy("shard").agg(F.sum(F.octet_length("text") + 16).alias("s")).collect()]
    assert len(sizes) > 5 and max(sizes) < 2200 and max(sizes) - min(sizes) < 300
    arranged = arrange_in_shards(odd_docs, [text_place("lang")], 20_000)
    assert arranged.drop("shard").exceptAll(odd_docs).isEmpty() and arranged.count() == len(ODD_TEXTS)


# ---------------------------------------------------------------- token files


def test_blocks_round_trip():
    rng = np.random.default_rng(0)
    for n in (0, 1, 1023, 1024, 5000):
        for high in (1, 2, 300, 49_408, 2**32):
            ids = rng.integers(0, high, n).astype("<u4")
            ids[rng.random(n) < 0.05] = high - 1
            assert (token_files.decode_blocks(memoryview(token_files.encode_blocks(ids)), n) == ids).all()


def test_outliers_do_not_widen_a_block():
    few = np.where(np.arange(1024) % 100, 5, 2**31).astype("<u4")
    assert len(token_files.encode_blocks(few)) < 1024


def test_token_files_hold_what_the_tokenizer_gives(spark, make_docs):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ODD_TEXTS + ["it's <|endoftext|>x don't 12ab!!3 —dash—", "İstanbul ŉ éte 日本語。テスト", "'s 'S ''s a'b"]
    docs = make_docs(texts, ids=[3 * i + 1 for i in range(len(texts))][::-1])
    path = tempfile.mkdtemp(prefix="token-test-") + "/files"
    token_files.write_tokens(docs, path, file, 2)
    tokenizer, at = Tokenizer.from_file(file), 0
    got = {r.doc_id: r for r in token_files.read_tokens(spark, path).collect()}
    for row in sorted(docs.collect(), key=lambda r: r.doc_id):
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids + [2]
        assert (got[row.doc_id].start, got[row.doc_id].n_tokens) == (at, len(ids))
        assert np.frombuffer(got[row.doc_id].ids, "<u4").tolist() == ids
        at += len(ids)


# ------------------------------------------------------------- learned models


def _sentences(rng, words, n):
    return " ".join(rng.choice(words) for _ in range(n))


def test_toxicity_separates_held_out_texts(spark, make_docs):
    rng = random.Random(4)
    plain, rude = [f"wort{i}" for i in range(300)], ["grumbold", "snarfel", "blettig"]  # invented insults
    texts, marks = [], []
    for i in range(900):
        words = [rng.choice(plain) for _ in range(rng.randrange(5, 200))]
        if i % 5 == 0:
            words[1:3] = [rng.choice(rude) + rng.choice(["", "s", "er"]) for _ in range(2)]
        texts.append(" ".join(words))
        marks.append(int(i % 5 == 0))
    docs = make_docs(texts)
    labels = spark.createDataFrame([(i, m if i % 7 else None) for i, m in enumerate(marks[:600])], "id long, toxic int")
    model = train_toxicity(docs.join(labels, docs.doc_id == labels.id))
    score = {r.doc_id: r.s for r in docs.select("doc_id", toxicity("text", model).alias("s")).collect()}
    assert all((score[i] >= 0.3) == bool(marks[i]) for i in range(600, 900))


def test_toxicity_learns_from_few_toxic_among_many_ordinary_texts(make_docs, monkeypatch):
    monkeypatch.setattr(toxicity_model, "TRAINING_DOCUMENTS", 100)
    fit, examples = toxicity_model._fit_curve, []
    monkeypatch.setattr(toxicity_model, "_fit_curve", lambda rows: examples.extend(rows) or fit(rows))
    rng = random.Random(7)
    plain, rude = [f"wort{i}" for i in range(50)], ["grumbold", "snarfel"]  # invented insults
    texts = [" ".join([_sentences(rng, plain, 20), *(rude if i % 50 == 0 else ())]) for i in range(6000)]
    docs = make_docs(texts).withColumn("toxic", (F.col("doc_id") % 50 == 0).cast("int"))
    model = train_toxicity(docs.where("doc_id < 5000"))
    rows = docs.where("doc_id >= 5000").select("toxic", toxicity("text", model).alias("s")).collect()
    assert sum(toxic for _, _, toxic, *_ in examples) >= 10  # a fifth of the 100 toxic texts
    assert all((r.s >= 0.3) == bool(r.toxic) for r in rows)


def test_toxicity_from_a_table_of_labels_is_the_same(spark, make_docs):
    texts = [f"{'vile' if i % 3 == 0 else 'mild'} word{i % 17} and more" for i in range(150)]
    docs = make_docs(texts)
    labels = docs.select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("toxic")).where("doc_id <> 4")
    scores = [docs.orderBy("doc_id").select(toxicity("text", m).alias("s")).collect()
              for m in (train_on_labels(docs, labels), train_toxicity(docs.join(labels, "doc_id")))]
    assert [r.s for r in scores[0]] == pytest.approx([r.s for r in scores[1]])
    assert scores[0][0].s > 0.5 > scores[0][1].s


def test_toxicity_of_odd_texts_and_without_examples(spark, odd_docs):
    model = train_toxicity(odd_docs.withColumn("toxic", F.lit(0)))
    scores = [r.s for r in odd_docs.select(toxicity("text", model).alias("s")).collect()]
    assert len(scores) == len(ODD_TEXTS) and all(0 <= s < 0.3 for s in scores)


def test_quality_keeps_trusted_language_and_drops_noise(spark, make_docs):
    rng = random.Random(6)
    words = ["water", "winter", "wander", "render", "tender", "intend"]
    good = [_sentences(rng, words, 60) for _ in range(200)]
    noise = ["".join(rng.choices("#%&xqz ", k=300)) for _ in range(20)]
    docs = make_docs(good + noise + [None, ""], langs=["en", None] * 111)
    trusted = spark.createDataFrame([(i,) for i in range(150)], "doc_id long")
    rows = {r.doc_id: r for r in quality_decisions(docs, trusted).collect()}
    assert sum(rows[i].keep for i in range(200)) >= 190
    assert not any(rows[i].keep for i in range(200, 222))
    assert len(rows) == 222
    assert quality_decisions(docs.where("false"), trusted).count() == 0


def _letter_groups(text):
    padded = "\n\n" + "".join("\n" + word for word in (text or "").split()) + "\n"
    return [padded[i:i + 4] for i in range(len(padded) - 3)]


def _letter_chances(texts):
    """Kneser-Ney probabilities of letter groups by plain counting."""
    counts = Counter(group for text in texts for group in _letter_groups(text))
    orders = [counts]
    for _ in range(3):
        orders.append(Counter(g[1:] for g in orders[-1]))

    def chance(group):
        if not group:
            return 1 / (len(orders[-1]) + 1)
        order = orders[4 - len(group)]
        n = [sum(c == k for c in order.values()) or 1 for k in (1, 2, 3, 4)]
        y = n[0] / (n[0] + 2 * n[1])
        discount = [0, *(min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.1), k - 0.1) for k in (1, 2, 3))]
        same = [c for g, c in order.items() if g[:-1] == group[:-1]]
        if not same:
            return chance(group[1:])
        freed = sum(discount[min(c, 3)] for c in same)
        return (order[group] - discount[min(order[group], 3)] + freed * chance(group[1:])) / sum(same)

    return chance


@pytest.mark.parametrize("frequent", [4_000_000, 30, 0])
def test_perplexity_uses_every_letter_group(spark, make_docs, monkeypatch, frequent):
    monkeypatch.setattr(quality, "FREQUENT_GROUPS", frequent)
    rng = random.Random(3)
    texts = [_sentences(rng, ["water", "winter", "Ünï", "日本語", "a", "intend"], 20) for _ in range(12)] + ["rare qu\U0001f600", "unseen wintry", "x", " ", None]
    docs = make_docs(texts)
    groups = quality.train_quality(docs.withColumn("trusted", F.col("doc_id") < 13))
    got = {r.doc_id: r.perplexity for r in quality.with_perplexity(docs, groups).collect()}
    chance = _letter_chances(texts[:13])
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        logs = [math.log(chance(group)) for group in _letter_groups(text)]
        assert got[i] == (pytest.approx(math.exp(-sum(logs) / len(logs))) if logs else None)


def test_perplexity_depends_on_the_order_of_words(spark, make_docs):
    docs = make_docs(["rot wan rot wan rot wan"] * 20 + ["rot wan rot wan", "rot rot wan wan"])
    trusted = spark.createDataFrame([(i,) for i in range(20)], "doc_id long")
    got = {r.doc_id: r.perplexity for r in quality_decisions(docs, trusted).collect()}
    assert got[20] < 0.8 * got[21]


def test_a_large_corpus_keeps_the_groups_of_a_small_language(spark, make_docs):
    docs = make_docs(["lorem ipsum dolor ", *["zyxwvu"] * 10], langs=["la", *["xx"] * 10])
    docs = docs.withColumn("text", F.when(F.col("doc_id") == 0, F.repeat("text", F.lit(3_000_000))).otherwise(F.col("text")))
    got = {r.doc_id: r.perplexity for r in quality_decisions(docs, docs.select("doc_id")).collect()}
    assert got[1] < 12  # the first letter is rare, the others follow from those before them


def test_language_model_counts_exactly_and_beats_single_words(spark, make_docs):
    rng = random.Random(8)
    kinds = [[f"{a}{b}" for b in "abcdefghij"] for a in ("kol", "rim", "dus")]
    texts = [_sentences(rng, kinds[i % 3], rng.randrange(1, 80)) for i in range(600)] + [None, "Kola KOLA new-word"]
    docs = make_docs(texts, ids=[*range(600), None, 601])
    train = docs.where("doc_id < 500")
    counts = Counter(w for t in texts[:500] for w in [*t.split(), "\n"])
    n, v = sum(counts.values()), len(counts)
    model = train_language_model(train)
    assert model.tokens == n
    rows = {r.doc_id: r for r in score_texts(docs, model).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        words = [*(text or "").lower().split(), "\n"]
        row = rows[i if i != 600 else None]
        assert (row.n_tokens, row.n_known) == (len(words), sum(w in counts for w in words))
        assert row.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in words))
    held = range(500, 600)
    assert sum(rows[i].score for i in held) > 0.85 * sum(rows[i].base_score for i in held)


def test_language_model_probabilities_sum_to_one(make_docs):
    rng = random.Random(9)
    model = train_language_model(make_docs([_sentences(rng, ["aa", "bb", "cc", "dd"], 30) for _ in range(50)]))
    totals, words, pairs = model.totals, model.words.collect(), model.pairs.collect()
    shared = sum(float(totals.root(w.customers, w.root_tables)) for w in words) + totals.unseen()
    assert shared == pytest.approx(1)
    assert {w.word for w in words} == {p.context for p in pairs}
    for context in words:
        kept = sum(p.n - DISCOUNT * p.tables for p in pairs if p.context == context.word)
        size = STRENGTH + context.n
        assert kept / size + (STRENGTH + DISCOUNT * context.tables) / size * shared == pytest.approx(1, abs=1e-5)


def test_language_model_tells_contexts_with_the_same_ending_apart(spark, make_docs):
    model = train_language_model(make_docs(["nation builds", "button presses"] * 50))
    got = {r.doc_id: r.score for r in score_texts(make_docs(["nation builds", "nation presses", "button presses", "button builds"]), model).collect()}
    assert got[0] > got[1] + 1 and got[2] > got[3] + 1


def test_language_model_frees_the_disk_of_its_steps(spark, make_docs):
    rng = random.Random(11)
    docs = make_docs([" ".join(str(rng.randrange(10**6)) for _ in range(500)) for _ in range(100)])  # 50,000 pairs of 16 bytes
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffled = lambda: {path: os.path.getsize(path) for path in disk.getAllFiles().mkString("\n").split("\n") if "shuffle_" in path}
    before = shuffled()
    train_language_model(docs)
    assert sum(size for path, size in shuffled().items() if path not in before) < 400_000


@pytest.mark.parametrize("frequent", [0, 5, 1000])
def test_language_model_scores_equal_plain_sums(spark, make_docs, monkeypatch, frequent):
    monkeypatch.setattr(language_model, "FREQUENT_WORDS", frequent)
    monkeypatch.setattr(language_model, "FREQUENT_ENTRIES", frequent)
    rng = random.Random(10)
    texts = [None, "", *(_sentences(rng, ["aa", "bb", "cc", "dd", "ee"], rng.randrange(1, 30)) for _ in range(40))]
    model = train_language_model(make_docs(texts))
    totals, number = model.totals, lambda word: xxhash.xxh64_intdigest(word) - (xxhash.xxh64_intdigest(word) >> 63 << 64)
    words, pairs = {w.word: w for w in model.words.collect()}, {(p.context, p.word): p for p in model.pairs.collect()}

    def chance(context, word):
        served, room, pair = words.get(word), words.get(context), pairs.get((context, word))
        shared = totals.root(served.customers, served.root_tables) if served else totals.unseen()
        kept, opening, size = (pair.n - DISCOUNT * pair.tables if pair else 0), STRENGTH, STRENGTH
        if room:
            opening, size = STRENGTH + DISCOUNT * room.tables, STRENGTH + room.n
        return (kept + opening * shared) / size

    texts += ["aa new ee", "ee ee ee ee aa"]
    rows = {r.doc_id: r.score for r in score_texts(make_docs(texts), model).collect()}
    for i, text in enumerate(texts):
        tokens = [number(w.encode()) for w in ["\n", *(text or "").lower().split(), "\n"]]
        assert rows[i] == pytest.approx(sum(math.log10(chance(*pair)) for pair in zip(tokens, tokens[1:])), rel=1e-5)


# ------------------------------------------------------------------- licences


def test_licences_by_line_and_by_whole_text(make_docs):
    mit = next(t for name, t in KNOWN_TEXTS if name == "MIT")
    texts = [mit, "Copyright (c) 2020 A. Person\n" + mit.upper().replace(",", " ,"), "Intro.\nlicensed under the apache licence,  version 2.0",
             "Released under the MIT License, sort of.", None, "", "© me"]
    got = {r.doc_id: (r.licenses, r.text_license) for r in license_scan(make_docs(texts)).collect()}
    assert got == {0: (["MIT"], "MIT"), 1: (["MIT"], "MIT"), 2: (["Apache-2.0"], None), **{i: ([], None) for i in range(3, 7)}}


def test_whole_licences_of_each_family_however_wrapped(make_docs):
    texts = {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in files("transit_analytics.llm").joinpath("license_texts").iterdir()}
    families = ("Apache", "GPL", "LGPL", "BSD-2", "BSD-3", "MPL", "Unlicense", "CC0", "CC-BY-SA", "GFDL", "Artistic", "OFL", "Zlib")
    assert all(any(name.startswith(family) for name in texts) for family in families)
    texts["MIT"] = next(t for name, t in KNOWN_TEXTS if name == "MIT")
    fill = lambda part, width: part if re.search(r"copyright\W*(\(c\)|\d|yyyy)", part, re.IGNORECASE) else textwrap.fill(part, width, break_on_hyphens=False, break_long_words=False)
    names, docs = [], []
    for name, text in texts.items():
        for width in (40, 71, 10_000):
            names.append(name.split("+")[0])
            docs.append("\n\n".join(fill(part, width) for part in re.split(r"\n\s*\n", text)))
    got = {r.doc_id: r.text_license for r in license_scan(make_docs(docs)).collect()}
    assert [got[i] for i in range(len(docs))] == names


def test_copyright_lines_do_not_change_a_licence(make_docs):
    bsd = files("transit_analytics.llm").joinpath("license_texts", "BSD-3-Clause.txt").read_text("utf-8").split("\n", 1)[1]
    holders = ["Copyright (c) 2020, A. Person", "Copyright The Example Authors", "(C) 1999 Someone\nAll rights reserved.", "copyright by Someone"]  # made up
    got = license_scan(make_docs([f"{h}\n{bsd}" for h in holders])).collect()
    assert [r.text_license for r in got] == ["BSD-3-Clause"] * len(holders)
