"""Small text helpers shared by the corpus operators.

They work on UTF-8 bytes: ``bytes.lower`` changes A-Z only and ``bytes.split``
splits at the six ASCII white-space characters only, and both run in C.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BROADCAST_IDS = 1_000_000


def _word_byte(b: int) -> int:
    if 65 <= b <= 90:
        return b + 32
    return b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32


# Lower-cases A-Z and turns every ASCII character but letters and digits into a blank.
PLAIN_WORDS = bytes(_word_byte(b) for b in range(256))


def text_bytes(texts: pa.Array) -> Iterator[bytes]:
    """The texts of an Arrow column as UTF-8, one at a time; null is empty."""
    for value in texts.cast(pa.large_binary()):
        yield value.as_py() or b""


def pieces(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Rows with about ``size`` bytes of ``text`` at a time; a longer text is a piece of its own."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch["text"]).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            read = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, read + size, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def word_list(words: pa.Array) -> list[bytes]:
    """An Arrow column of words without nulls as a list; much faster than Arrow's own for short values."""
    words = words.cast(pa.large_binary())
    places = np.frombuffer(words.buffers()[1], np.int64, len(words) + 1, words.offset * 8).tolist()
    data = (words.buffers()[2] or pa.py_buffer(b"")).to_pybytes()
    return [data[start:end] for start, end in zip(places, places[1:])]


def plain_words(text: bytes) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters, with A-Z lower-cased."""
    return text.translate(PLAIN_WORDS).split()


def built_once(shared: Broadcast, build: Callable):
    """What ``build`` makes of a broadcast ``{"data": ...}``, made once in each worker process."""
    held = shared.value
    if "built" not in held:
        held["built"] = build(held.pop("data"))
    return held["built"]


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def beside_texts(marks: DataFrame) -> DataFrame:
    """A narrow table of document ids and marks, prepared for a join with documents.

    Up to ``BROADCAST_IDS`` rows are sent to the documents, so their texts are
    not shuffled; more are joined as Spark sees fit.
    """
    return F.broadcast(marks) if marks.limit(BROADCAST_IDS + 1).count() <= BROADCAST_IDS else marks


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
