"""Runs of repeated words against a test of every lag at every place."""
import hashlib
import random

import pytest

from transit_analytics.llm import repeats as R
from transit_analytics.llm.queries import repeated_passages


def runs_of(words):
    """Every maximal stretch at every lag, without those that have a smaller period."""
    found = []
    for q in range(1, len(words) // 3 + 1):
        start = q
        while start < len(words):
            end = start
            while end < len(words) and words[end] == words[end - q]:
                end += 1
            first, length = start - q, end - start + q
            if length >= max(24, 3 * q) and not any(
                    all(words[k] == words[k - r] for k in range(first + r, end)) for r in range(1, q)):
                found.append((first, length, q))
            start = max(end, start + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def make_texts():
    draw, texts = random.Random(1), [None, "", " \t\n", "a " * 23, "a " * 24, "a " * 5000, "a b\x0bc\x1fd " * 9, "ä b c " * 12]
    for _ in range(250):
        words = []
        for _ in range(draw.randrange(7)):
            if draw.random() < 0.6:
                period = [draw.choice("abc") for _ in range(draw.randint(1, 12))]
                words += (period * 40)[:draw.randint(1, 80)]
            else:
                words += [draw.choice("abcdefghijklmnop") for _ in range(draw.randrange(40))]
        texts.append(draw.choice([" ", "  ", "\t"]).join(words))
    return texts + texts[-3:]


@pytest.mark.parametrize("limits", [{}, {"BATCH_BYTES": 500}, {"SPLITS": 1}])
def test_runs_equal_a_search_of_every_lag(make_docs, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(R, name, value)
    texts = make_texts()
    rows = make_docs(texts).select("doc_id", R.word_runs("text").alias("f")).orderBy("doc_id").collect()
    total = 0
    for text, row in zip(texts, rows):
        words = (text or "").encode().split()
        runs = runs_of(words)
        dropped = {i for start, length, q in runs for i in range(start + q, start + length)}
        assert [(r.start, r.length, r.period) for r in row.f.runs] == runs
        assert row.f.n_words == len(words)
        assert bytes(row.f.collapsed) == b" ".join(w for i, w in enumerate(words) if i not in dropped)
        total += len(runs)
    assert total > 200


def test_the_strongest_run_and_digests(make_docs):
    lead, middle = "x " * 24, "u v w " * 40 + "- "
    rows = repeated_passages(make_docs([lead + "- " + middle + "y " * 40, "nothing here", lead + "- " + lead, None])).orderBy("doc_id").collect()
    assert rows[0][1:6] == (3, 25, 120, 3, 40_000)  # as strong as the last run, and earlier
    assert rows[0].runs_sha256 == hashlib.sha256(b"0,24,1\n25,120,3\n146,40,1\n").hexdigest()
    assert rows[0].collapsed_sha256 == hashlib.sha256(b"x - u v w - y").hexdigest()
    assert rows[1][1:6] == (0, None, None, None, None)
    assert rows[2][1:6] == (2, 0, 24, 1, 24_000)  # of equal runs the first
    assert rows[3].runs_sha256 == rows[3].collapsed_sha256 == hashlib.sha256(b"").hexdigest()


def test_an_empty_table_gives_no_rows(make_docs):
    assert repeated_passages(make_docs([])).collect() == []
