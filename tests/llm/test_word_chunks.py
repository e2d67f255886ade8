"""Words of the language model, text by text, against Python's own splitting."""
import numpy as np
import pyarrow as pa
import pytest
import xxhash

from transit_analytics.llm import language_model

TEXTS = [None, "", " ", "a\x0bB\x0cc\x1cd\x85e  É Üx ÉÉÉ", "\n\nOne two\t", " İ straße 日本語 x\x00y", "z" * 99, "END \n x"]


@pytest.mark.parametrize("piece", [1, 20, 1 << 20])
def test_words_and_order_are_kept(monkeypatch, piece):
    monkeypatch.setattr(language_model, "CHUNK_BYTES", piece)
    batch = pa.record_batch({"doc_id": pa.array(range(len(TEXTS))), "text": pa.array(TEXTS)})
    found, before = [], []
    for ids, lengths, words, rooms, hashes in language_model._chunks(iter([batch, batch.slice(0, 0), batch.slice(3, 2)])):
        found += zip(ids.to_pylist(), (part.tolist() for part in np.split(hashes[words].view(np.uint64), np.cumsum(lengths)[:-1])))
        before += rooms[np.concatenate([[0], np.cumsum(lengths)[:-1]])].tolist()
    expected = [(i, [xxhash.xxh64_intdigest(w) for w in (TEXTS[i] or "").encode().lower().split() + [b"\n"]]) for i in [*range(len(TEXTS)), 3, 4]]
    assert found == expected
    assert len(set(before)) == 1  # every text starts after an end
