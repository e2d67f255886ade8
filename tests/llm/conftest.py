import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Made up for the tests: copies, near-empty texts, odd white space, letters outside ASCII, nulls in every column.
ODD_TEXTS = [
    "The quick brown fox jumps over the lazy dog.",
    "the QUICK brown fox jumps over the lazy dog.",
    "The quick brown fox jumps over the lazy dog.",
    None,
    "",
    " \t\n",
    "word",
    "Ünïcode Wörter  und geschützte\tLeerzeichen",
    "ÜNÏCODE wörter",
    "x " * 30_000,
    "a b",
    "!!! ***",
]


@pytest.fixture
def make_docs(spark):
    """Documents from texts, numbered from 0 unless ids are given; with a column that clashes with inner names."""
    def make(texts, ids=None, langs=None, sources=None):
        n = len(texts)
        rows = [(i, t, lang, source, len(t or "")) for i, t, lang, source in
                zip(ids or range(n), texts, langs or ["en"] * n, sources or ["web"] * n)]
        return spark.createDataFrame(rows, SCHEMA)

    return make


@pytest.fixture
def odd_docs(make_docs):
    n = len(ODD_TEXTS)
    return make_docs(ODD_TEXTS, langs=[None, "en"] * (n // 2), sources=["web", None] * (n // 2))
