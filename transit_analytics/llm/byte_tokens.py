"""Byte-level BPE: token ids of texts, and the bytes that ids stand for.

A text is split into pre-tokens.  A minimal perfect hash over the vocabulary
finds those that are tokens as a whole, for all distinct pre-tokens of a batch
at once.  The others are merged from single bytes: a heap holds the possible
merges over a linked list of parts, and the one of lowest rank comes first.
"""

from __future__ import annotations

import base64
import heapq
import re
from collections.abc import Iterator
from dataclasses import dataclass
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from .text import built_once, text_bytes

# How the vocabulary's texts are split before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BATCH_CHARS = 1 << 21
REMEMBERED = 800_000
BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
BEYOND_16_BITS = re.compile("[\U00010000-\U0010ffff]+").findall
ODD = np.uint64(0x9E3779B97F4A7C15)


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * ODD
    return h ^ (h >> np.uint64(29))


def string_hashes(words: pa.LargeBinaryArray) -> np.ndarray:
    """A 64-bit hash of each string: the value at an odd number of the polynomial of its bytes, mixed."""
    offsets = np.frombuffer(words.buffers()[1], np.int64)[words.offset:words.offset + len(words) + 1]
    data = np.frombuffer(words.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    sizes = np.diff(offsets)
    place = np.arange(len(data)) - np.repeat(offsets[:-1] - offsets[0], sizes)
    powers = np.full(int(sizes.max(initial=0)) + 1, ODD, np.uint64).cumprod()
    sums = np.concatenate([np.zeros(1, np.uint64), ((data + np.uint64(1)) * powers[place]).cumsum(dtype=np.uint64)])
    ends = offsets - offsets[0]
    return _mix(sums[ends[1:]] - sums[ends[:-1]])


@dataclass
class PerfectHash:
    """Numbers ``n`` distinct hashes from 0 to n - 1 without gaps; any other hash gets one of these numbers too.

    Hashes fall into buckets.  A bucket's entry in ``moves`` is either a seed
    that sends its members to numbers of their own or, for a single member,
    that member's number as ``-1 - number``.
    """

    n: int
    moves: np.ndarray

    @staticmethod
    def _places(hashes: np.ndarray, seeds: np.ndarray, n: int) -> np.ndarray:
        return (_mix(hashes + seeds.astype(np.uint64) * ODD) % np.uint64(n)).astype(np.int64)

    @classmethod
    def over(cls, hashes: np.ndarray) -> PerfectHash:
        n = len(hashes)
        if len(np.unique(hashes)) < n:
            raise ValueError("two keys share a hash")
        moves = np.zeros(n // 2 + 1, np.int64)
        bucket = (hashes % np.uint64(len(moves))).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        members = np.split(hashes[order], np.flatnonzero(np.diff(bucket[order])) + 1) if n else []
        taken, single = np.zeros(n, bool), []
        for group in sorted(members, key=len, reverse=True):
            at = int(group[0] % np.uint64(len(moves)))
            if len(group) == 1:
                single.append(at)
                continue
            seeds = np.arange(64)
            while True:
                places = cls._places(group[:, None], seeds[None, :], n)
                free = ~taken[places].any(axis=0) & (np.diff(np.sort(places, axis=0), axis=0) > 0).all(axis=0)
                if free.any():
                    moves[at] = seeds[free.argmax()]
                    taken[places[:, free.argmax()]] = True
                    break
                seeds += len(seeds)
        moves[single] = -1 - np.flatnonzero(~taken)
        return cls(n, moves)

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        move = self.moves[(hashes % np.uint64(len(self.moves))).astype(np.int64)]
        return np.where(move < 0, -1 - move, self._places(hashes, move, self.n))


class Vocabulary:
    """Tokens by rank, which is also their id, with the tables that encoding needs."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = pa.array(tokens, pa.large_binary())
        hashes = string_hashes(self.tokens)
        self.numbers = PerfectHash.over(hashes)
        self.ranks = np.empty(len(tokens), np.int64)
        self.ranks[self.numbers(hashes)] = np.arange(len(tokens))
        self.bytes = self.find(pa.array([bytes([b]) for b in range(256)], pa.large_binary()))
        if (self.bytes < 0).any():
            raise ValueError("the vocabulary lacks single bytes")
        # Every way to make a token of two others.
        cuts = [(t[:i], t[i:]) for t in tokens for i in range(1, len(t))]
        made = np.repeat(np.arange(len(tokens)), [max(len(t) - 1, 0) for t in tokens])
        left, right = (self.find(pa.array(part, pa.large_binary())) for part in (zip(*cuts) if cuts else ([], [])))
        both = (left >= 0) & (right >= 0)
        self.pairs = np.stack([left[both] << 32 | right[both], made[both]])

    def find(self, words: pa.LargeBinaryArray) -> np.ndarray:
        """The rank of each word that is a token, otherwise -1."""
        ranks = self.ranks[self.numbers(string_hashes(words))]
        return np.where(pc.equal(self.tokens.take(pa.array(ranks)), words).to_numpy(zero_copy_only=False), ranks, -1)


class Encoder:
    """Encodes texts with a vocabulary; remembers a bounded number of merged pre-tokens."""

    def __init__(self, shared: tuple[Vocabulary, str]):
        self.vocabulary, (quick, full, wide) = shared
        self.split_quick, self.split_full = re.compile(quick).findall, re.compile(full).findall
        self.is_wide = re.compile(wide).search
        self.pairs = dict(zip(*self.vocabulary.pairs.tolist()))
        one = self.vocabulary.bytes
        self.byte_pairs = np.array([[self.pairs.get(a << 32 | b, -1) for b in one.tolist()] for a in one.tolist()])
        self.merged: dict[bytes, bytes] = {}

    def merge(self, words: list[bytes]) -> Iterator[bytes]:
        """Packed ids of pre-tokens, merging the neighbours of lowest rank first, the leftmost among equals.

        A heap entry is the rank of a merge, then the place of its left part;
        it is out of date once that part has another merge ahead or none.
        """
        pairs, push, pop = self.pairs.get, heapq.heappush, heapq.heappop
        data = np.frombuffer(b"".join(words), np.uint8)
        ends = np.cumsum([len(w) for w in words], dtype=np.int64)
        starts = np.append(0, ends[:-1])
        merges = np.append(self.byte_pairs[data[:-1], data[1:]], -1)
        merges[ends - 1] = -1
        at = np.flatnonzero(merges >= 0)
        entries = (merges[at] << 32 | at - starts[np.searchsorted(ends, at, side="right")]).tolist()
        cuts = np.searchsorted(at, np.append(starts, len(data))).tolist()
        tokens, merges = self.vocabulary.bytes[data].tolist(), merges.tolist()
        for first, end, a, b in zip(starts.tolist(), ends.tolist(), cuts, cuts[1:]):
            ids, ahead, heap, n = tokens[first:end], merges[first:end], entries[a:b], end - first
            before, after = list(range(-1, n - 1)), list(range(1, n + 1))
            heap.sort()
            while heap:
                entry = pop(heap)
                i, rank = entry & 0xFFFFFFFF, entry >> 32
                if ahead[i] != rank:
                    continue
                j = after[i]
                k = after[i] = after[j]
                ids[i], ids[j], ahead[i], ahead[j] = rank, -1, -1, -1
                if k < n:
                    before[k] = i
                    if (then := pairs(rank << 32 | ids[k])) is not None:
                        ahead[i] = then
                        push(heap, then << 32 | i)
                k = before[i]
                if k >= 0:
                    if (then := pairs(ids[k] << 32 | rank)) is None:
                        ahead[k] = -1
                    else:
                        ahead[k] = then
                        push(heap, then << 32 | k)
            ids = [t for t in ids if t >= 0]
            yield pack(f"<{len(ids)}I", *ids)

    def _merged(self, words: list[bytes]) -> list[bytes]:
        """Ids of pre-tokens that are no tokens themselves."""
        known = self.merged
        new = [w for w in words if w not in known]
        found = dict(zip(new, self.merge(new))) if new else {}
        merged = [known[w] if w in known else found[w] for w in words]
        if len(known) + len(found) > REMEMBERED:
            known.clear()
        known.update(found)
        return merged

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        words, counts = [], []
        for text in texts:
            found = (self.split_full if self.is_wide("".join(BEYOND_16_BITS(text))) else self.split_quick)(text)
            words += found
            counts.append(len(found))
        coded = pa.array(words, pa.large_string()).dictionary_encode()
        index, distinct = coded.indices.to_numpy(), coded.dictionary.cast(pa.large_binary())
        ranks = self.vocabulary.find(distinct)
        missed = ranks < 0
        merged = self._merged(distinct.filter(pa.array(missed)).to_pylist())
        sizes = np.ones(len(ranks), np.int64)
        sizes[missed] = [len(m) // 4 for m in merged]
        ids = np.repeat(ranks, sizes).astype("<u4")
        ids[np.repeat(missed, sizes)] = np.frombuffer(b"".join(merged), "<u4")
        taken = sizes[index]
        ends = np.concatenate([[0], taken.cumsum()])
        first = (sizes.cumsum() - sizes)[index]
        data = ids[np.repeat(first - ends[:-1], taken) + np.arange(ends[-1])].tobytes()
        cuts = (4 * ends[np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])]).tolist()
        return [data[a:b] for a, b in zip(cuts, cuts[1:])]


def _parts(text: str) -> Iterator[str]:
    """A long text in parts that split as the whole does: each starts with a single blank between words."""
    start = 0
    while cut := BETWEEN_WORDS.search(text, start + BATCH_CHARS):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def _encode_all(encoder: Encoder, texts: pa.Array) -> Iterator[bytes]:
    waiting, chars = [], 0
    for raw in text_bytes(texts):
        text = raw.decode(errors="replace")
        if chars + len(text) > BATCH_CHARS:
            yield from encoder.encode(waiting)
            waiting, chars = [], 0
        if len(text) > BATCH_CHARS:
            yield b"".join(encoder.encode([part])[0] for part in _parts(text))
        else:
            waiting.append(text)
            chars += len(text)
    yield from encoder.encode(waiting)


def _ranges(characters: list[str]) -> str:
    """Characters in ascending order as ranges for use within brackets."""
    codes = np.array([ord(c) for c in characters])
    return "".join(f"{re.escape(chr(part[0]))}-{re.escape(chr(part[-1]))}" for part in np.split(codes, np.flatnonzero(np.diff(codes) > 1) + 1))


def split_patterns() -> tuple[str, str, str]:
    """``PATTERN`` with spelt-out classes of characters, for the standard library.

    The first pattern is quick, and right unless the third one finds a letter or
    digit beyond 16 bits; the second is always right.  Letters and digits are
    those in the tokenizer library's Unicode tables, which are older than
    others: it shows them by merging them with a letter or digit before.
    """
    ranks = {bytes([b]): b for b in range(256)}
    ranks |= {lead + bytes([b]): len(ranks) + 256 * i + b for i, lead in enumerate((b"a", b"1")) for b in range(256)}
    probe = tiktoken.Encoding("probe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    characters = "".join(chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000)
    letters, digits = ([c for c in regex.findall(kind, characters) if probe.encode_ordinary(lead + c)[0] >= 256]
                       for kind, lead in ((r"\p{L}", "a"), (r"\p{N}", "1")))
    blank = _ranges(regex.findall(r"\s", characters))

    def spelt_out(letter: str, digit: str) -> str:
        return (PATTERN.replace(r"[^\s\p{L}\p{N}]", f"[^{blank}{letter}{digit}]").replace(r"\p{L}", f"[{letter}]")
                .replace(r"\p{N}", f"[{digit}]").replace(r"\s", f"[{blank}]").replace(r"\S", f"[^{blank}]"))

    short = lambda found: _ranges([c for c in found if c < "\U00010000"])
    wide = sorted(c for c in letters + digits if c >= "\U00010000")
    return spelt_out(short(letters), short(digits)), spelt_out(_ranges(letters), _ranges(digits)), f"[{_ranges(wide)}]"


def load_vocabulary(spark: SparkSession, rank_file: str) -> Broadcast:
    """A vocabulary for ``encode_texts`` and ``decode_ids``, from a file of base64 tokens and their ranks from 0 on."""
    with open(rank_file, "rb") as file:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, file)}
    return spark.sparkContext.broadcast({"data": (Vocabulary([ranks[i] for i in range(len(ranks))]), split_patterns())})


def encode_texts(text: Column | str, vocabulary: Broadcast) -> Column:
    """Token ids of a text as little-endian unsigned 32-bit integers; null and empty texts give no ids.

    Strings of special tokens are ordinary text.  Bytes that are not UTF-8 are
    read as replacement characters.
    """
    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        return pa.array(_encode_all(built_once(vocabulary, Encoder), texts), pa.binary())

    return encode(text)


def decode_ids(ids: Column | str, vocabulary: Broadcast) -> Column:
    """The bytes that token ids stand for; null gives none, and ids outside the vocabulary are an error."""
    @F.arrow_udf("binary")
    def decode(column: pa.Array) -> pa.Array:
        tokens = built_once(vocabulary, Encoder).vocabulary.tokens

        def spell(raw: bytes) -> bytes:
            found = tokens.take(pa.array(np.frombuffer(raw, "<u4")))
            return found.buffers()[2].to_pybytes() if len(found) else b""

        return pa.array(map(spell, text_bytes(column)), pa.binary())

    return decode(ids)
