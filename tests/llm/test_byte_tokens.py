"""Byte-level BPE against the tokenizer library, and back to the same bytes."""
import base64
import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from transit_analytics.llm import byte_tokens as B
from transit_analytics.llm.queries import byte_token_round_trip

# Made up for the tests: contractions, blanks of every kind, signs, unassigned and very new letters, one very long word.
TEXTS = [None, "", " ", "\n\n  x  y\t z ", "don't we'll 'S <|endoftext|>", "Straße 12½ ٣٤ 漢字かな 👩‍🚀", "a" * 30_000,
         "࢏౜ \U000323b0\U00016ec0 ͸", "".join(map(chr, range(1, 0x800))), "the the the", "the the the"]


@pytest.fixture(scope="module")
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def library(rank_file):
    with open(rank_file, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    return tiktoken.Encoding("test", pat_str=B.PATTERN, mergeable_ranks=ranks, special_tokens={})


@pytest.mark.parametrize("batch_chars", [B.BATCH_CHARS, 40])
def test_ids_equal_the_librarys_and_decode_to_the_text(spark, make_docs, rank_file, library, batch_chars, monkeypatch):
    monkeypatch.setattr(B, "BATCH_CHARS", batch_chars)
    draw = random.Random(5)
    texts = TEXTS + ["".join(draw.choice("ab 'st1é\n-") for _ in range(draw.randrange(300))) for _ in range(40)]
    vocabulary = B.load_vocabulary(spark, rank_file)
    coded = make_docs(texts).select("doc_id", B.encode_texts("text", vocabulary).alias("ids"))
    rows = coded.select("doc_id", "ids", B.decode_ids("ids", vocabulary).alias("text")).orderBy("doc_id").collect()
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in rows] == [library.encode_ordinary(t or "") for t in texts]
    assert [bytes(r.text).decode() for r in rows] == [t or "" for t in texts]


def test_perfect_hash_numbers_every_token_once(rank_file):
    with open(rank_file, "rb") as file:
        tokens = [base64.b64decode(line.split()[0]) for line in file]
    vocabulary = B.Vocabulary(tokens)
    hashes = B.string_hashes(vocabulary.tokens)
    assert np.array_equal(np.sort(vocabulary.numbers(hashes)), np.arange(len(tokens)))
    assert vocabulary.find(vocabulary.tokens).tolist() == list(range(len(tokens)))
    assert vocabulary.find(pa.array([b"no such token", b"\xff\xfe\xfd", b""], pa.large_binary())).tolist() == [-1, -1, -1]


def test_an_empty_table_gives_no_rows(spark, make_docs, rank_file, tmp_path):
    make_docs([]).write.parquet(f"{tmp_path}/documents.parquet")
    assert byte_token_round_trip(spark, str(tmp_path)).collect() == []
