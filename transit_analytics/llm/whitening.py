"""Whitening: vectors along their leading principal components, each scaled to unit variance.

Sums and second moments are added up by Spark over the distinct vectors, in
whole numbers around the rounded mean, so they do not depend on how rows are
dealt out.  The driver only sees the covariance, whose size is that of one
vector squared.  Its leading eigenvalues are isolated by spectrum slicing: the
signs of D in the LDL' factors of the shifted covariance tell how many
eigenvalues lie above the shift.  Rayleigh quotient iteration then refines each
one, and the counts at the ends of its slice certify its number.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import work_dir

EPS = np.finfo(float).eps
# Bound of growth in the factors when a single pivot is taken instead of a pair.
SINGLE_PIVOT = (1 + 17 ** 0.5) / 8


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``shift``, from an LDL' factorisation with pivots of one or two rows."""
    a, at, above = matrix - shift * np.eye(len(matrix)), 0, 0

    def swap(i: int, j: int) -> None:
        rest[[i, j]] = rest[[j, i]]
        rest[:, [i, j]] = rest[:, [j, i]]

    while at < len(a):
        rest, step = a[at:, at:], 1
        column = np.abs(rest[1:, 0])
        largest = column.max(initial=0.0)
        if abs(rest[0, 0]) < SINGLE_PIVOT * largest:
            r = 1 + int(column.argmax())
            across = np.abs(np.delete(rest[r], r)).max()
            if abs(rest[0, 0]) * across < SINGLE_PIVOT * largest ** 2:
                if abs(rest[r, r]) >= SINGLE_PIVOT * across:
                    swap(0, r)
                else:
                    swap(1, r)
                    step = 2
        if step == 2:
            above += 1  # such a pair has one positive and one negative eigenvalue
            rest[2:, 2:] -= rest[2:, :2] @ np.linalg.solve(rest[:2, :2], rest[:2, 2:])
        elif rest[0, 0] != 0:
            above += rest[0, 0] > 0
            rest[1:, 1:] -= np.outer(rest[1:, 0] / rest[0, 0], rest[0, 1:])
        at += step
    return int(above)


def _refine(matrix: np.ndarray, low: float, high: float, found: list[np.ndarray], norm: float) -> tuple[float, np.ndarray]:
    """An eigenvalue near the middle of a slice and its vector, at right angles to those found before."""
    shift, value = (low + high) / 2, None
    vector = np.random.default_rng(len(found)).standard_normal(len(matrix))
    earlier = np.array(found).reshape(len(found), len(matrix))
    best = (np.inf, shift, vector)
    for step in range(40):
        try:
            vector = np.linalg.solve(matrix - shift * np.eye(len(matrix)), vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last digit
            vector = np.linalg.solve(matrix - (shift + 4 * EPS * norm) * np.eye(len(matrix)), vector)
        for _ in range(2):
            vector = vector / np.linalg.norm(vector)
            vector = vector - earlier.T @ (earlier @ vector)
        vector /= np.linalg.norm(vector)
        value = float(vector @ matrix @ vector)
        error = float(np.linalg.norm(matrix @ vector - value * vector))
        if error >= best[0] / 2 and best[0] < 1e-12 * norm:
            break
        if error < best[0]:
            best = (error, value, vector)
        if step > 1 and low < value <= high:
            shift = value
    return best[1], best[2]


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``count`` largest eigenvalues of a covariance, falling, and their unit vectors as columns.

    Eigenvalues that rounding cannot tell from zero are left out.
    """
    norm = float(np.abs(matrix).sum(axis=1).max(initial=0.0))
    floor = 16 * len(matrix) * EPS * norm
    slices = [(floor, eigenvalues_above(matrix, floor), norm * (1 + 1e-9), 0)] if norm else []
    values, vectors = [], []
    while slices and len(values) < count:
        low, upto, high, before = slices.pop()  # eigenvalues before + 1 to upto lie between low and high
        close = high - low <= 1e-13 * norm
        if upto - before == 1 or close:
            for _ in range(upto - before):
                value, vector = _refine(matrix, low, high, vectors, norm)
                if close or low < value <= high:
                    values.append(value)
                    vectors.append(vector)
            if len(values) == upto:
                continue
        if upto > before:
            middle = (low + high) / 2
            above = eigenvalues_above(matrix, middle)
            slices += [(low, upto, middle, above), (middle, above, high, before)]
    return np.array(values[:count]), np.array(vectors[:count]).reshape(-1, len(matrix)).T


@dataclass
class Whitening:
    """A fit over ``n`` distinct vectors with sums ``sums`` per dimension; ``axes`` project onto unit variance."""

    n: int
    sums: np.ndarray
    axes: np.ndarray
    explained: np.ndarray
    identity_error: float


def _rows(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _add_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    n, sums = 0, 0
    for batch in batches:
        if batch.num_rows:
            n, sums = n + batch.num_rows, sums + _rows(batch["vector"]).sum(axis=0)
    if n:
        yield pa.RecordBatch.from_arrays([pa.array([n]), pa.array([sums], pa.list_(pa.int64()))], ["n", "sums"])


def _add_products(centre: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                around = (_rows(batch["vector"]) - centre).astype(float)
                total = around.T @ around if total is None else total + around.T @ around
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)),
                                              pa.array([row.tobytes() for row in total], pa.binary())], ["line", "products"])

    return run


def _add_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for line, products in zip(batch["line"].to_pylist(), batch["products"]):
            totals[line] = totals.get(line, 0.0) + np.frombuffer(products.as_buffer())
    yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int32()), pa.array([t.tobytes() for t in totals.values()], pa.binary())],
                                     ["line", "products"])


def fit_whitening(vectors: DataFrame, vector: str = "vector", components: int = 16) -> Whitening:
    """Fit on each distinct vector of whole numbers once.

    Vectors that are null, or of another length than most, do not count.
    Without vectors or variance the fit has no components.
    """
    path = work_dir(vectors.sparkSession, "whitening")
    vectors.select(F.col(vector).cast("array<bigint>").alias("vector")).where(F.size("vector") > 0).distinct().write.parquet(path)
    distinct = vectors.sparkSession.read.parquet(path)
    lengths = distinct.groupBy(F.size("vector").alias("d")).count()
    common = lengths.orderBy(F.desc("count"), F.desc("d")).first()
    if common is None:
        return Whitening(0, np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0), 0.0)
    distinct = distinct.where(F.size("vector") == common["d"])
    parts = distinct.mapInArrow(_add_sums, "n bigint, sums array<bigint>").select("n", F.posexplode("sums"))
    totals = parts.groupBy("pos").agg(F.sum("n").alias("n"), F.sum("col").alias("total")).orderBy("pos").collect()
    n, sums = totals[0]["n"], np.array([t["total"] for t in totals])
    centre = (2 * sums + n) // (2 * n)
    form = "line int, products binary"
    lines = (distinct.mapInArrow(_add_products(centre), form).repartition("line").mapInArrow(_add_lines, form)
             .orderBy("line").collect())
    rest = (sums - n * centre) / n
    covariance = np.array([np.frombuffer(line["products"]) for line in lines]) / n - np.outer(rest, rest)
    values, directions = leading_eigenpairs(covariance, components)
    axes = directions / np.sqrt(values)
    error = np.abs(axes.T @ covariance @ axes - np.eye(len(values))).max(initial=0.0)
    return Whitening(n, sums, axes, values / np.trace(covariance) if len(values) else values, float(error))


def _deviations(around: np.ndarray, fit: Whitening, rest: np.ndarray) -> list[int | None]:
    largest = fit.n * float(np.abs(around).max(initial=0)) + float(np.abs(rest).max(initial=0))
    if largest ** 2 * max(len(rest), 1) < 2 ** 62:
        return ((fit.n * around - rest) ** 2).sum(axis=1).tolist()
    exact = ((fit.n * around.astype(object) - rest) ** 2).sum(axis=1)
    return [int(d) if d < 2 ** 63 else None for d in exact]


def whiten(vector: Column | str, fit: Whitening) -> Column:
    """``deviation, whitened`` of a vector of whole numbers.

    ``whitened`` holds one number per component.  ``deviation`` is the exact
    squared distance from the mean, times the square of the fit's ``n``; null
    where that exceeds a long.  Null vectors, and those of another length than
    the fit's, give null.
    """
    centre = (2 * fit.sums + fit.n) // (2 * max(fit.n, 1))
    rest = fit.sums - fit.n * centre

    @F.arrow_udf("struct<deviation: bigint, whitened: array<double>>")
    def project(vectors: pa.Array) -> pa.Array:
        around = _rows(vectors) - centre if len(vectors) else np.zeros((0, len(centre)), np.int64)
        whitened = (around - rest / max(fit.n, 1)) @ fit.axes
        offsets = np.arange(len(vectors) + 1, dtype=np.int32) * whitened.shape[1]
        return pa.StructArray.from_arrays([pa.array(_deviations(around, fit, rest), pa.int64()),
                                           pa.ListArray.from_arrays(pa.array(offsets), pa.array(whitened.reshape(-1)))],
                                          ["deviation", "whitened"])

    vector = F.col(vector) if isinstance(vector, str) else vector
    fits = F.size(vector) == len(fit.sums)
    blank = F.array_repeat(F.lit(0).cast("bigint"), len(fit.sums))
    return F.when(fits, project(F.when(fits, vector.cast("array<bigint>")).otherwise(blank)))
