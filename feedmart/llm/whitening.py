"""Whiten vectors: turn them so that their components are uncorrelated and vary alike.

Each task keeps the eigenvectors and eigenvalues of the scatter of the vectors it has seen,
and updates them by one centred vector at a time. Such an update moves the eigenvalues to the
roots of a secular equation; directions that the vector doesn't touch, and equal eigenvalues,
are set aside first (deflation). The spectra of the tasks are combined a few at a time by the same
updates, each eigenvector of one being a vector for the other. So nothing grows with
the number of vectors. A last pass over the vectors measures their scatter in the basis found
and diagonalises that small matrix (Rayleigh-Ritz), which removes what rounding has left.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.llm.common import stored

BLOCK = 4096
COMBINED = 16  # spectra or matrices that one task adds up
_PARTIAL = "n double, sums array<double>, matrix array<double>, values array<double>"
_TINY = np.finfo(float).eps


class Spectrum:
    """Count, sums, and eigen-decomposition of the centred scatter of some vectors."""

    def __init__(self, size: int):
        self.n, self.sums = 0.0, np.zeros(size)
        self.values, self.vectors = np.zeros(size), np.eye(size)

    def add_block(self, rows: np.ndarray) -> None:
        """Take in some vectors. Their own scatter is that of the few rows of a triangular factor."""
        sums = rows.sum(axis=0)
        centred = rows - sums / len(rows)
        self._merge(len(rows), sums, np.linalg.qr(centred, mode="r") if len(rows) > rows.shape[1] else centred)

    def add(self, other: Spectrum) -> None:
        self._merge(other.n, other.sums, other.vectors.T * np.sqrt(np.maximum(other.values, 0))[:, None])

    def _merge(self, n: float, sums: np.ndarray, rows: np.ndarray) -> None:
        if self.n and n:
            apart = sums / n - self.sums / self.n
            self._update(apart * np.sqrt(self.n * n / (self.n + n)))
        for row in rows:
            self._update(row)
        self.n, self.sums = self.n + n, self.sums + sums

    def _update(self, row: np.ndarray) -> None:
        self.values, turned = rank_one_update(self.values, self.vectors.T @ row)
        self.vectors = self.vectors @ turned


def rank_one_update(values: np.ndarray, z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (ascending) and eigenvectors of diag(``values``) + z zᵀ; ``values`` ascend."""
    size, z, turned = len(values), z.copy(), np.eye(len(values))
    length = np.sqrt(z @ z)
    scale = max(np.abs(values).max(initial=0), length * length)
    if not scale:
        return values, turned
    close = 8 * _TINY * scale
    touched = np.abs(z) * length > close
    last = -1
    for i in np.flatnonzero(touched):
        if last >= 0 and values[i] - values[last] <= close:  # turn equal ones so that one is not touched
            r = np.hypot(z[i], z[last])
            c, s = z[i] / r, z[last] / r
            turned[:, [last, i]] = turned[:, [last, i]] @ np.array([[c, s], [-s, c]])
            z[i], z[last], touched[last] = r, 0.0, False
        last = i
    at = np.flatnonzero(touched)
    new = values.copy()
    if len(at):
        new[at], inner = _secular(values[at], z[at])
        turned[:, at] = turned[:, at] @ inner
    order = np.argsort(new, kind="stable")
    return new[order], turned[:, order]


def _secular(d: np.ndarray, z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The roots of 1 + sum(z² / (d - x)) = 0 and their eigenvectors; ``d`` ascend and differ, z has no zero.

    Each root lies between two of ``d``, or above the last. It is sought as a distance to the
    nearer one, so that it stays exact where it is very close.
    """
    z2, upper = z * z, np.append(d[1:], d[-1] + z @ z)
    gap = upper - d
    apart = d[None, :] - d[:, None]
    middle = 1 + (z2 / (apart - gap[:, None] / 2)).sum(axis=1)
    near = np.arange(len(d)) + ((middle < 0) & (np.arange(len(d)) < len(d) - 1))
    from_near = d[None, :] - d[near][:, None]
    above = near == np.arange(len(d))
    low, high = np.where(above, 0, -gap / 2), np.where(above, np.where(middle < 0, gap, gap / 2), 0)
    for _ in range(80):
        x = (low + high) / 2
        with np.errstate(divide="ignore"):
            value = 1 + (z2 / (from_near - x[:, None])).sum(axis=1)
        low, high = np.where(value < 0, x, low), np.where(value < 0, high, x)
    x = np.where(above, high, low)
    to_root = from_near - x[:, None]  # row i: d - root i
    # the z for which these roots are exact; with it the eigenvectors are orthogonal
    ratio = -to_root.copy()
    np.fill_diagonal(apart, 1)
    exact = np.ones(len(d))
    for i in range(len(d)):
        exact *= ratio[i] / np.where(np.arange(len(d)) == i, 1, -apart[:, i])
    z = np.sqrt(np.abs(exact)) * np.sign(z)
    vectors = z[None, :] / to_root
    return d[near] + x, (vectors / np.sqrt((vectors * vectors).sum(axis=1))[:, None]).T


@dataclass
class Whitening:
    """What whitens a vector: ``(vector - sums / n) @ basis / sqrt(values)``, columns by falling variance.

    ``explained`` is each column's share of the whole variance. ``identity_error`` is the largest
    difference between the covariance of the whitened vectors and the identity.
    """

    n: int
    sums: np.ndarray
    basis: np.ndarray
    values: np.ndarray
    explained: np.ndarray
    identity_error: float

    def apply(self, rows: np.ndarray) -> np.ndarray:
        return (rows - self.sums / max(self.n, 1)) @ self.basis / np.sqrt(self.values)


def usable(vector: Column) -> Column:
    """Not null, not empty, and without null, NaN and infinite entries."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (F.size(vector) > 0), F.lit(False))


def fit(vectors: DataFrame, components: int) -> Whitening:
    """Learn from the different usable vectors of the only column, array<double>.

    Fewer than ``components`` columns come out where the vectors vary in fewer directions, and
    none for fewer than two vectors. Vectors of another length than most are left out.
    """
    vector = vectors.columns[0]
    different = stored(vectors.where(usable(F.col(vector))).distinct().select(F.col(vector).alias("vector")), "different-vectors")
    lengths = different.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if lengths is None:
        return Whitening(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), np.zeros(0), 0.0)
    size = lengths["size"]
    different = different.where(F.size("vector") == size)

    def spectrum(blocks: Iterator[np.ndarray]) -> tuple:
        found = Spectrum(size)
        for rows in blocks:
            found.add_block(rows)
        return found.n, found.sums, found.vectors, found.values

    def joined(parts: Iterator[tuple]) -> tuple:
        found = Spectrum(size)
        for n, sums, matrix, values in parts:
            other = Spectrum(size)
            other.n, other.sums, other.vectors, other.values = n, sums, matrix.reshape(size, size), values
            found.add(other)
        return found.n, found.sums, found.vectors, found.values

    n, sums, basis, _ = _gathered(different, spectrum, joined)
    basis = basis.reshape(size, size)
    scatter = _scatter(different, sums / n, basis) / n
    values, turned = np.linalg.eigh((scatter + scatter.T) / 2)
    values, basis = values[::-1], (basis @ turned)[:, ::-1]
    kept = int((values[:components] > values[0] * size * 4 * _TINY).sum())
    total = values.clip(0).sum()
    values, basis = values[:kept], basis[:, :kept]
    error = np.abs(_scatter(different, sums / n, basis / np.sqrt(values)) / n - np.eye(kept)).max(initial=0) if kept else 0.0
    return Whitening(int(n), sums, basis, values, values / total if kept else values, float(error))


def whitened(vector: Column, model: Whitening) -> Column:
    """The whitened components of an array<double>; null for vectors that are not usable or have another length."""

    @F.arrow_udf("array<double>")
    def run(vectors: pa.Array) -> pa.Array:
        fits = np.array([v.is_valid and len(v) == len(model.sums) for v in vectors], dtype=bool)
        rows = vectors.filter(pa.array(fits)).flatten().to_numpy(zero_copy_only=False).reshape(-1, max(len(model.sums), 1))
        found = iter(model.apply(rows).tolist() if len(rows) else ())
        return pa.array([next(found) if fit else None for fit in fits], pa.list_(pa.float64()))

    return run(F.when(usable(vector), vector))


def _scatter(vectors: DataFrame, mean: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """The scatter of the centred vectors, seen in a basis."""
    width = basis.shape[1]

    def measure(blocks: Iterator[np.ndarray]) -> tuple:
        total = np.zeros((width, width))
        for rows in blocks:
            seen = (rows - mean) @ basis
            total += seen.T @ seen
        return 0.0, np.zeros(0), total, np.zeros(0)

    def add(parts: Iterator[tuple]) -> tuple:
        return 0.0, np.zeros(0), sum(matrix for _, _, matrix, _ in parts), np.zeros(0)

    return _gathered(vectors, measure, add)[2].reshape(width, width)


def _gathered(vectors: DataFrame, measure: Callable, add: Callable) -> tuple:
    """``measure`` of every partition's vectors, in blocks, put together by ``add`` a few at a time."""

    def row(parts: tuple) -> pa.RecordBatch:
        n, *arrays = parts
        return pa.RecordBatch.from_arrays([pa.array([n], pa.float64()), *[pa.array([np.ravel(a)], pa.list_(pa.float64())) for a in arrays]],
                                          ["n", "sums", "matrix", "values"])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            for begin in range(0, batch.num_rows, BLOCK):
                some = batch.column("vector").slice(begin, BLOCK)
                yield some.flatten().to_numpy(zero_copy_only=False).reshape(len(some), -1)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = blocks(batches)
        first = next(found, None)
        if first is not None:
            yield row(measure(_with_first(first, found)))

    def together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (tuple(np.asarray(c[i].as_py()) for c in batch.columns) for batch in batches for i in range(batch.num_rows))
        first = next(parts, None)
        if first is not None:
            yield row(add(_with_first(first, parts)))

    partial = stored(vectors.mapInArrow(each, _PARTIAL), "partial-matrices")
    count = partial.count()
    while count > COMBINED:
        tasks = -(-count // COMBINED)
        partial = stored(partial.repartition(tasks).mapInArrow(together, _PARTIAL), "partial-matrices")
        count = partial.count()
    parts = partial.coalesce(1).mapInArrow(together, _PARTIAL).first()
    return tuple(np.asarray(x) for x in parts)


def _with_first(first, rest: Iterator) -> Iterator:
    yield first
    yield from rest
