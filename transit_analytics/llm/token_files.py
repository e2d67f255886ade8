"""Token ids of a corpus in compact binary files.

Documents are written in ascending order of id.  A file row is a segment: the
ids and token counts of its documents, an index of block starts, and blocks of
1,024 token ids in patched frame-of-reference form: the block's minimum is
subtracted, the rest is packed at the width that fits nine tenths of the block,
and larger values are listed as exceptions.
"""

from __future__ import annotations

import string
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .text import built_once, pieces, shuffle_partitions, word_list

BLOCK = 1024
FITTING = 0.9
SEGMENT_TOKENS = 1 << 19
CACHED_WORDS = 2_500_000
PIECE_BYTES = 1 << 24
HEADER = "<4sII"
MAGIC = b"PFR1"
# ``start`` counts the token ids of the part before the segment.
SEGMENT = "part int, start bigint, n_tokens bigint, data binary"
TOKENS = "part int, doc_id bigint, first bigint, n_tokens bigint, ids binary"


def _bits(values: np.ndarray) -> np.ndarray:
    """Bits needed for each value."""
    return np.frexp(values.astype(np.float64))[1].astype(np.uint8)


def encode_blocks(ids: np.ndarray) -> bytes:
    """Block index and packed blocks of an array of unsigned 32-bit ids."""
    blocks = -(-len(ids) // BLOCK)
    padded = np.full(blocks * BLOCK, ids[-1] if len(ids) else 0, "<u4")
    padded[:len(ids)] = ids
    rest = padded.reshape(blocks, BLOCK)
    base = rest.min(axis=1) if blocks else np.zeros(0, "<u4")
    rest = rest - base[:, None]
    fitting = int(BLOCK * FITTING)
    width = _bits(np.partition(rest, fitting, axis=1)[:, fitting]) if blocks else np.zeros(0, np.uint8)
    large = _bits(rest) > width[:, None]
    packed = [b""] * blocks
    for w in np.unique(width):
        at = np.flatnonzero(width == w)
        bits = np.unpackbits(np.ascontiguousarray(rest[at]).view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")[:, :w]
        rows = np.packbits(bits.reshape(len(at), -1), axis=1, bitorder="little")
        for i, row in zip(at, rows):
            packed[i] = row.tobytes()
    exceptions = large.sum(axis=1).astype("<u2")
    for i in np.flatnonzero(exceptions):
        places = np.flatnonzero(large[i])
        packed[i] += places.astype("<u2").tobytes() + rest[i][places].astype("<u4").tobytes()
    starts = np.concatenate([[0], np.cumsum([len(p) for p in packed])]).astype("<u4")[:blocks]
    return b"".join([starts.tobytes(), base.astype("<u4").tobytes(), width.tobytes(), exceptions.tobytes(), *packed])


def decode_blocks(data: memoryview, n_tokens: int) -> np.ndarray:
    blocks = -(-n_tokens // BLOCK)
    starts, base = np.frombuffer(data, "<u4", 2 * blocks).reshape(2, blocks).astype(np.int64)
    width = np.frombuffer(data, np.uint8, blocks, 8 * blocks)
    exceptions = np.frombuffer(data, "<u2", blocks, 9 * blocks)
    body = np.frombuffer(data, np.uint8, offset=11 * blocks)
    out = np.zeros((blocks, BLOCK), "<u4")
    for w in np.unique(width[width > 0]).astype(int):
        at = np.flatnonzero(width == w)
        rows = body[starts[at][:, None] + np.arange(BLOCK * w // 8)]
        bits = np.zeros((len(at) * BLOCK, 32), np.uint8)
        bits[:, :w] = np.unpackbits(rows, axis=1, bitorder="little").reshape(-1, w)
        out[at] = np.packbits(bits, axis=1, bitorder="little").view("<u4").reshape(-1, BLOCK)
    for i in np.flatnonzero(exceptions):
        n, start = int(exceptions[i]), int(starts[i]) + BLOCK * int(width[i]) // 8
        places = np.frombuffer(body[start:start + 2 * n].tobytes(), "<u2")
        out[i][places] = np.frombuffer(body[start + 2 * n:start + 6 * n].tobytes(), "<u4")
    return (out + base.astype("<u4")[:, None]).reshape(-1)[:n_tokens]


def encode_segment(doc_ids: list[int | None], counts: list[int], ids: np.ndarray) -> bytes:
    known = np.array([d is not None for d in doc_ids], np.uint8)
    return b"".join([struct.pack(HEADER, MAGIC, len(doc_ids), len(ids)), known.tobytes(),
                     np.array([d or 0 for d in doc_ids], "<i8").tobytes(), np.array(counts, "<u4").tobytes(), encode_blocks(ids)])


def decode_segment(data: bytes) -> tuple[list[int | None], np.ndarray, np.ndarray]:
    """Document ids, token counts and all token ids of a segment."""
    magic, docs, n_tokens = struct.unpack_from(HEADER, data)
    if magic != MAGIC:
        raise ValueError("not a segment of token ids")
    at = struct.calcsize(HEADER)
    known = np.frombuffer(data, np.uint8, docs, at)
    doc_ids = np.frombuffer(data, "<i8", docs, at + docs)
    counts = np.frombuffer(data, "<u4", docs, at + 9 * docs)
    ids = decode_blocks(memoryview(data)[at + 13 * docs:], n_tokens)
    return [int(d) if k else None for d, k in zip(doc_ids, known)], counts, ids


class WordEncoder:
    """Token ids of white-space separated words as little-endian unsigned 32-bit bytes.

    The tokenizer drops white space and never joins characters across it, so a
    text's ids are those of its words.  Words are encoded once and remembered;
    a word of letters with ASCII punctuation around it is encoded in parts.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.whole = {i for t, i in self.tokenizer.get_vocab(with_added_tokens=False).items() if t.endswith("</w>")}
        self.known: dict[bytes, bytes] = {}
        self.lowers = self._encode(string.ascii_uppercase) == self._encode(string.ascii_lowercase)
        self.marks = lru_cache(1 << 16)(self._encode)

    def _encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _learn_letters(self, words: list[str]) -> None:
        """Encode words of letters together; each ends with the only id that ends a word."""
        for i in range(0, len(words), 256):
            part = words[i:i + 256]
            ids = self.tokenizer.encode_batch_fast([" ".join(part)], add_special_tokens=False)[0].ids
            ends = [k + 1 for k, t in enumerate(ids) if t in self.whole]
            if len(ends) == len(part) and ends[-1] == len(ids):
                raw = np.array(ids, "<u4").tobytes()
                self.known.update((w.encode(), raw[4 * a:4 * b]) for w, a, b in zip(part, [0, *ends], ends))
            else:
                self.known.update((w.encode(), self._encode(w)) for w in part)

    def learn(self, words: set[bytes]) -> None:
        """Remember the ids of words that are not known yet."""
        parts, letters = [], set()
        for raw in words:
            word = raw.decode(errors="replace")
            core = word.strip(string.punctuation)
            if core.isalpha() and core.lower().isalpha() and "<|" not in word and "'" not in word:
                lead, core, tail = word.partition(core)
                core = core.lower() if self.lowers and core.isascii() else core
                letters.add(core)
                if core != word:
                    parts.append((raw, lead, core.encode(), tail))
            else:
                self.known[raw] = self._encode(word)
        self._learn_letters([w for w in letters if w.encode() not in self.known])
        for raw, lead, core, tail in parts:
            self.known[raw] = self.marks(lead) + self.known[core] + self.marks(tail)

    def texts(self, texts: pa.Array, end: bytes) -> Iterator[bytes]:
        """The ids of each text and ``end``; a word that the texts repeat is looked up once."""
        split = pc.ascii_split_whitespace(texts.fill_null(""))
        coded = split.flatten().dictionary_encode()
        words = word_list(coded.dictionary)
        if new := set(words).difference(self.known):
            if len(self.known) > CACHED_WORDS:
                self.known.clear()
                new = set(words)
            self.learn(new)
        ids = pa.array([*map(self.known.__getitem__, words)], pa.large_binary()).take(coded.indices)
        places = np.frombuffer(ids.buffers()[1], np.int64, len(ids) + 1, ids.offset * 8) if len(ids) else np.zeros(1, np.int64)
        data = memoryview(ids.buffers()[2] or b"")
        ends = places[split.offsets.to_numpy()].tolist()
        return (b"".join([data[a:b], end]) for a, b in zip(ends, ends[1:]))


def _write_segments(tokenizer, end_id: int):
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = built_once(tokenizer, WordEncoder)
        doc_ids, texts, size, start, part = [], [], 0, 0, 0

        def flush() -> pa.RecordBatch:
            data = encode_segment(doc_ids, [len(t) // 4 for t in texts], np.frombuffer(b"".join(texts), "<u4"))
            return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([start], pa.int64()),
                                               pa.array([size // 4], pa.int64()), pa.array([data], pa.binary())],
                                              ["part", "start", "n_tokens", "data"])

        for piece in pieces(batches, PIECE_BYTES):
            for part, doc_id, ids in zip(piece["part"].to_pylist(), piece["doc_id"].to_pylist(), encoder.texts(piece["text"], end)):
                doc_ids.append(doc_id)
                texts.append(ids)
                size += len(texts[-1])
                if size >= 4 * SEGMENT_TOKENS:
                    yield flush()
                    doc_ids, texts, size, start = [], [], 0, start + size // 4
        if doc_ids:
            yield flush()

    return run


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, doc_id: str = "doc_id",
                 text: str = "text") -> None:
    """Encode every text, append ``end_id``, and write segments in ascending order of id to a new folder.

    Null texts are empty and hold the end id alone; rows without an id come
    first; repeated rows are written repeatedly.  The tokenizer must separate
    words at white space and mark word ends.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = spark.sparkContext.broadcast({"data": file.read()})
    (docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
     .repartitionByRange(shuffle_partitions(spark), "doc_id").sortWithinPartitions("doc_id")
     .select(F.spark_partition_id().alias("part"), "doc_id", "text")
     .mapInArrow(_write_segments(tokenizer, end_id), SEGMENT)
     .write.option("compression", "none").parquet(path))


def _read_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, start, data in zip(batch["part"], batch["start"], batch["data"]):
            doc_ids, counts, ids = decode_segment(data.as_py())
            ends = np.cumsum(counts, dtype=np.int64)
            raw = ids.tobytes()
            yield pa.RecordBatch.from_arrays(
                [pa.array([part.as_py()] * len(doc_ids), pa.int32()), pa.array(doc_ids, pa.int64()),
                 pa.array(ends - counts + start.as_py()), pa.array(counts.astype(np.int64)),
                 pa.array([raw[4 * (b - n):4 * b] for b, n in zip(ends.tolist(), counts.tolist())], pa.binary())],
                ["part", "doc_id", "first", "n_tokens", "ids"])


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids``: a document's ids as little-endian unsigned 32-bit integers.

    ``start`` is the number of token ids before the document in the whole corpus.
    """
    segments = spark.read.schema(SEGMENT).parquet(path)
    before = Window.orderBy("p").rowsBetween(Window.unboundedPreceding, -1)
    parts = (segments.groupBy(F.col("part").alias("p")).agg(F.sum("n_tokens").alias("n"))  # one row per written partition
             .select("p", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")))
    placed = segments.join(F.broadcast(parts), F.col("part") == F.col("p"))
    return (placed.select("part", (F.col("start") + F.col("offset")).alias("start"), "data").mapInArrow(_read_segments, TOKENS)
            .select("doc_id", F.col("first").alias("start"), "n_tokens", "ids"))
