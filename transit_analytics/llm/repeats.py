"""Runs: stretches of a text that repeat the same words over and over.

A run of period ``q`` holds at least three periods, so each of its words occurs
at least three times in it.  A word that is rarer within a segment of text can
be in no run and splits the segment; the parts are looked at again until no
word is rare.  Only what is left is scanned for words that recur at a fixed lag.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import text_bytes

MIN_WORDS = 24
MIN_PERIODS = 3
BATCH_BYTES = 4 << 20
# Splitting only saves work for the scan, so text built to split one word at a time is not followed to its end.
SPLITS = 100
RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _segments(place: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places that lie in stretches of at least ``MIN_WORDS`` neighbours of one text, and the stretch of each."""
    segment = ((np.diff(place, prepend=-2) != 1) | (np.diff(text[place], prepend=-1) != 0)).cumsum()
    long = np.bincount(segment, minlength=1)[segment] >= MIN_WORDS
    return place[long], segment[long]


def split_at_rare_words(words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words that may be in runs, and these words numbered anew per segment.

    ``words`` are word numbers, and ``text`` the number of the text that holds
    each, in order.
    """
    distinct = int(words.max(initial=0)) + 1
    place, segment = _segments(np.arange(len(words)), text)
    settled = []
    for _ in range(SPLITS):
        if not len(place):
            break
        word = pd.factorize(segment * distinct + words[place])[0]
        rare = np.bincount(word)[word] < MIN_PERIODS
        splits = np.bincount(segment, rare)[segment] > 0
        settled.append(place[~splits])
        place, segment = _segments(place[splits & ~rare], text)
    place, segment = _segments(np.sort(np.concatenate([*settled, place])), text)
    return place, pd.factorize(segment * distinct + words[place])[0]


def scan_lags(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and period of every run in an array in which each segment has word numbers of its own.

    Groups of 2, 4, 8, ... words get numbers from those of their halves.  Within
    a run of period ``q``, a group longer than ``q`` and at most ``2q`` words long
    last occurred exactly ``q`` words before, so each size of group shows the
    runs of periods from half its size on, and no other lag needs a test.
    """
    number, alive = words.astype(np.int64), np.arange(len(words))
    half, found = 1, []
    while len(alive):
        at = alive[alive + half < len(words)]
        at = at[number[at + half] >= 0]
        group = pd.factorize(number[at] * (number.max(initial=0) + 1) + number[at + half])[0]
        repeated = np.bincount(group, minlength=1)[group] > 1
        number[alive] = -1
        alive, group = at[repeated], group[repeated]
        number[alive] = group
        order = np.argsort(group, kind="stable")
        lag = np.zeros(len(alive), np.int64)
        lag[order[1:]] = np.where(np.diff(group[order]) == 0, np.diff(alive[order]), 0)
        steady = (lag >= half) & (lag < 2 * half)
        place, lag = alive[steady], lag[steady]
        first = np.flatnonzero((np.diff(place, prepend=-2) != 1) | (np.diff(lag, prepend=-1) != 0))
        last = np.append(first[1:], len(place))[:len(first)] - 1
        start, end, period = place[first] - lag[first], place[last] + 2 * half, lag[first]
        run = end - start >= np.maximum(MIN_WORDS, MIN_PERIODS * period)
        found.append((start[run], end[run], period[run]))
        half *= 2
    return tuple(np.concatenate(part) for part in zip(*found)) if found else (np.zeros(0, np.int64),) * 3


def _runs(texts: list[list[bytes]]) -> tuple[np.ndarray, ...]:
    """Text number, first word, length and period of every run, by text, start and period."""
    sizes = np.array([len(t) for t in texts], np.int64)
    words = pa.array([w for t in texts for w in t], pa.large_binary()).dictionary_encode().indices.to_numpy().astype(np.int64)
    text = np.repeat(np.arange(len(texts)), sizes)
    place, names = split_at_rare_words(words, text)
    start, end, period = scan_lags(names)
    order = np.lexsort((period, start))
    first = place[start[order]]
    return text[first], first - (sizes.cumsum() - sizes)[text[first]], (end - start)[order], period[order]


def _collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by blanks, each run shortened to its first period."""
    if runs:
        keep = bytearray(b"\1") * len(words)
        for start, length, period in runs:
            keep[start + period:start + length] = bytes(length - period)
        words = compress(words, keep)
    return b" ".join(words)


def _scan(texts: list[bytes]) -> tuple[pa.Array, list[int], list[bytes]]:
    words = [t.split() for t in texts]
    text, *columns = _runs(words)
    bounds = np.searchsorted(text, np.arange(len(texts) + 1))
    runs = list(zip(*(c.tolist() for c in columns)))
    found = pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], ["start", "length", "period"])
    return (pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), found), [len(w) for w in words],
            [_collapse(w, runs[a:b]) for w, a, b in zip(words, bounds.tolist(), bounds[1:].tolist())])


def _batches(texts: pa.Array) -> Iterator[list[bytes]]:
    batch, size = [], 0
    for text in text_bytes(texts):
        if batch and size + len(text) > BATCH_BYTES:
            yield batch
            batch, size = [], 0
        batch.append(text)
        size += len(text)
    yield batch


def word_runs(text: Column | str) -> Column:
    """``runs, n_words, collapsed`` of a text.

    Words are separated by ASCII white space and numbered from 0; ``runs`` lists
    ``start, length, period`` in words, by start and then period.  A run is a
    stretch with the smallest period that it has, at least 24 words and three
    periods long, that no neighbouring word extends.  ``collapsed`` is the text
    with single blanks and only the first period of every run.  Null and empty
    texts have no words, no runs and an empty collapsed text.
    """
    @F.arrow_udf("struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, n_words: bigint, collapsed: binary>")
    def scan(texts: pa.Array) -> pa.Array:
        runs, sizes, collapsed = zip(*map(_scan, _batches(texts)))
        return pa.StructArray.from_arrays(
            [pa.concat_arrays(runs).cast(RUNS), pa.array([n for part in sizes for n in part], pa.int64()),
             pa.array([c for part in collapsed for c in part], pa.binary())], ["runs", "n_words", "collapsed"])

    return scan(text)
