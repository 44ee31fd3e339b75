"""Whitening of embeddings from an eigendecomposition that is kept up to date as vectors arrive.

Each task holds the eigenvalues and eigenvectors of the scatter of the vectors
it has seen so far. A new vector, with the mean taken off, is a rank-one change
of that scatter: its new eigenvalues are the roots of a secular equation. Two
tasks' results are combined the same way, since a scatter is the sum of
rank-one terms along its eigenvectors. What the tasks agree on serves as the
basis of one last pass (Rayleigh-Ritz), which gives the components to full
precision, free of the rounding that many small changes leave behind.

Vectors are whole numbers (see :func:`to_grid`), so counts, sums and equality
are exact whatever the order they are added in.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.session import run_folder

# Vectors folded into at most as many rows as they have dimensions, with the same scatter, before these are applied.
FOLDED_VECTORS = 8192
# Results combined by one task.
FAN_IN = 8
# Entries larger than this can't be put on the grid exactly.
LARGEST_ENTRY = 2.0**40

_EPS = np.finfo(float).eps


def _roots(d: np.ndarray, z: np.ndarray) -> np.ndarray:
    """Differences ``d[i] - root[j]`` for all roots of ``1 + sum(z**2 / (d - x)) = 0``, for ascending distinct ``d``."""
    z2, k = z * z, len(d)
    width = np.diff(np.r_[d, d[-1] + z2.sum()])
    half = (d[:, None] - d) - width / 2
    upper = 1 + (z2[:, None] / half).sum(axis=0) < 0
    upper[-1] = False
    # Each root is measured from the nearer of the two values it lies between, so that no digits are lost.
    nearest = np.arange(k) + upper
    gap = d[:, None] - d[nearest]
    low = np.where(upper, -width / 2, 0.0)
    high = np.where(upper, 0.0, np.r_[width[:-1] / 2, width[-1]])
    x = (low + high) / 2
    below = np.tri(k, dtype=bool).T  # poles up to the root's own
    after = np.minimum(np.arange(k) + 1, k - 1)
    for _ in range(80):
        delta = gap - x
        terms = z2[:, None] / delta
        slopes = terms / delta
        f = 1 + terms.sum(axis=0)
        done = np.abs(f) <= 4 * _EPS * k * (1 + np.abs(terms).sum(axis=0))
        low, high = np.where(f < 0, x, low), np.where(f > 0, x, high)
        if (done | (high - low <= 2 * _EPS * np.maximum(np.abs(low), np.abs(high)))).all():
            break
        # Replace the sums over either side by one pole each, and step to the root of that.
        left, right = delta[np.arange(k), np.arange(k)], delta[after, np.arange(k)]
        slope_left = np.where(below, slopes, 0).sum(axis=0)
        slope_right = slopes.sum(axis=0) - slope_left
        c = f - left * slope_left - right * slope_right
        a = (left + right) * f - left * right * (slope_left + slope_right)
        b = left * right * f
        with np.errstate(all="ignore"):
            root = np.sqrt(np.maximum(a * a - 4 * b * c, 0))
            step = np.where(a <= 0, (a - root) / (2 * c), 2 * b / (a + root))
            step[-1] = left[-1] * f[-1] / (f[-1] - left[-1] * slope_left[-1])
        new = x + step
        x = np.where(done, x, np.where((new > low) & (new < high), new, (low + high) / 2))
    return gap - x


def _rank_one(d: np.ndarray, z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (ascending) and eigenvectors of ``diag(d) + z z'`` for ascending ``d``."""
    k, z = len(d), z.copy()
    turn = np.eye(k)
    size = np.sqrt(z @ z)
    least = 8 * _EPS * max(abs(d[-1]), size * size)
    # Deflation: a direction that the change hardly touches keeps its eigenvalue, and of two
    # directions with equal eigenvalues one can be turned so that it isn't touched.
    live = np.abs(z) * size > least
    at = np.flatnonzero(live)
    if len(at) > 1 and (np.diff(d[at]) * np.abs(z[at[1:]] * z[at[:-1]]) <= least * (z[at[1:]]**2 + z[at[:-1]]**2)).any():
        before = at[0]
        for i in at[1:]:
            r = np.hypot(z[before], z[i])
            c, s = z[i] / r, z[before] / r
            if (d[i] - d[before]) * abs(c * s) <= least:
                turn[:, [before, i]] = turn[:, [before, i]] @ np.array([[c, s], [-s, c]])
                z[before], z[i], live[before] = 0.0, r, False
            before = i
        at = np.flatnonzero(live)
    if not len(at):
        return d, turn
    values, vectors = d.copy(), np.eye(k)
    delta = _roots(d[at], z[at])
    values[at] = d[at] - np.diag(delta)
    # The change for which these roots are exact: eigenvectors made from it are orthogonal.
    ratio = -delta
    apart = d[at] - d[at][:, None]
    np.fill_diagonal(apart, 1.0)
    exact = np.sqrt(np.abs(np.prod(ratio / apart, axis=1))) * np.sign(z[at])
    columns = exact[:, None] / delta
    vectors[np.ix_(at, at)] = columns / np.sqrt((columns * columns).sum(axis=0))
    order = np.argsort(values, kind="stable")
    return values[order], (turn @ vectors)[:, order]


class Spectrum:
    """Eigenvalues (ascending) and eigenvectors (columns) of a growing scatter matrix."""

    def __init__(self, dimensions: int):
        self.values = np.zeros(dimensions)
        self.vectors = np.eye(dimensions)

    def add(self, row: np.ndarray) -> None:
        """Add the scatter of one centred vector."""
        self.values, turn = _rank_one(self.values, self.vectors.T @ row)
        self.vectors = self.vectors @ turn

    def add_all(self, rows: np.ndarray) -> None:
        for row in np.linalg.qr(rows, mode="r") if len(rows) > rows.shape[1] else rows:
            self.add(row)


class Whitening(NamedTuple):
    """Components of ``n`` distinct vectors with the given ``sums`` per dimension."""

    n: int
    sums: np.ndarray
    components: np.ndarray   # one per column, by falling eigenvalue
    eigenvalues: np.ndarray
    trace: float
    identity_error: float    # largest entry of the whitened vectors' covariance minus the identity

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors without their mean. The whole part is taken off first, so that no digits are lost."""
        whole = self.sums // max(self.n, 1)
        return (vectors - whole) - (self.sums - whole * self.n) / max(self.n, 1)

    def project(self, vectors: np.ndarray) -> np.ndarray:
        return self.centred(vectors) @ self.components / np.sqrt(self.eigenvalues)


def to_grid(vectors: DataFrame, steps: int = 64, shift: int = 1_000_000,
            id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Columns ``vec_id`` and ``x``, each entry c as the whole number ``floor(steps * c) + shift``.

    Rows are left out whose vector is null or empty, or holds an entry that is null, not finite or beyond 2**40.
    """
    entry = F.col("v")
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<double>").alias("v"))
    fit = F.forall(entry, lambda c: F.coalesce(F.abs(c) < LARGEST_ENTRY, F.lit(False)))
    return rows.where(fit & (F.size("v") > 0)).select(
        "vec_id", F.transform("v", lambda c: F.floor(c * steps).cast("long") + F.lit(shift).cast("long")).alias("x"))


def _matrices(batches: Iterator[pa.RecordBatch], rows: int = FOLDED_VECTORS) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            part = batch.slice(at, rows)
            yield part, part.column("x").flatten().to_numpy().reshape(part.num_rows, -1)


def _summed(vectors: DataFrame, work: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum of ``work`` over all vectors. Only as many numbers as ``work`` returns reach Spark's driver."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for _, x in _matrices(batches):
            part = work(x)
            total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.ravel()])], ["parts"])
    rows = (vectors.select("x").mapInArrow(run, f"parts array<{kind}>").select(F.posexplode("parts"))
            .groupBy("pos").agg(F.sum("col").alias("total")).toPandas())
    return rows.sort_values("pos")["total"].to_numpy()


def _basis(vectors: DataFrame, model: Whitening) -> np.ndarray:
    """Eigenvectors of the vectors' scatter, put together from those of every task."""
    dimensions = len(model.sums)

    def packed(spectrum: Spectrum) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([spectrum.values]), pa.array([spectrum.vectors.ravel()])],
                                          ["eigenvalues", "eigenvectors"])

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spectrum, seen = Spectrum(dimensions), False
        for _, x in _matrices(batches):
            spectrum.add_all(model.centred(x))
            seen = True
        if seen:
            yield packed(spectrum)

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = None
        for batch in batches:
            for values, columns in zip(batch.column("eigenvalues"), batch.column("eigenvectors")):
                part = Spectrum(dimensions)
                part.values = values.values.to_numpy().copy()
                part.vectors = columns.values.to_numpy().reshape(dimensions, -1).copy()
                if whole is None:
                    whole = part
                    continue
                for size, direction in zip(np.sqrt(np.maximum(part.values, 0)), part.vectors.T):
                    whole.add(size * direction)
        if whole is not None:
            yield packed(whole)
    schema = "eigenvalues array<double>, eigenvectors array<double>"
    spectra = vectors.select("x").mapInArrow(follow, schema)
    while True:
        path = run_folder(vectors.sparkSession, "whitening-spectra")
        spectra.write.parquet(path)
        spectra = vectors.sparkSession.read.parquet(path)
        parts = spectra.count()
        if parts == 1:
            # Many changes leave the columns slightly off the right angle.
            return np.linalg.qr(np.reshape(spectra.first().eigenvectors, (dimensions, dimensions)))[0]
        spectra = spectra.repartition(-(-parts // FAN_IN)).mapInArrow(combine, schema)


def fit(grid: DataFrame, most: int = 16) -> Whitening:
    """The ``most`` largest components of the distinct vectors of ``grid`` (from :func:`to_grid`).

    Every distinct vector counts once, however often it occurs. Vectors of
    another length than most have are left out. Directions in which the vectors
    don't differ are no components, so a few or equal vectors have fewer; an
    empty table has none.
    """
    path = run_folder(grid.sparkSession, "whitening-vectors")
    grid.select("x").distinct().write.parquet(path)
    distinct = grid.sparkSession.read.parquet(path)
    lengths = distinct.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    if lengths is None:
        return Whitening(0, np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0), 0.0, 0.0)
    distinct = distinct.where(F.size("x") == lengths["length"])
    n = lengths["count"]
    sums = _summed(distinct, lambda x: x.sum(axis=0), "long")
    model = Whitening(n, sums, np.zeros((len(sums), 0)), np.zeros(0), 0.0, 0.0)
    basis = _basis(distinct, model)

    def projected(x: np.ndarray) -> np.ndarray:
        y = model.centred(x) @ basis
        return y.T @ y
    covariance = _summed(distinct, projected, "double").reshape(basis.shape) / n
    eigenvalues, turn = np.linalg.eigh((covariance + covariance.T) / 2)
    trace = float(eigenvalues.sum())
    kept = np.flatnonzero(eigenvalues > len(sums) * _EPS * max(trace, 0.0))[::-1][:most]
    model = model._replace(components=basis @ turn[:, kept], eigenvalues=eigenvalues[kept], trace=trace)
    if not len(kept):
        return model

    def moments(x: np.ndarray) -> np.ndarray:
        y = model.project(x)
        return np.vstack([y.T @ y, y.sum(axis=0)])
    products = _summed(distinct, moments, "double").reshape(len(kept) + 1, -1) / n
    error = products[:-1] - np.outer(products[-1], products[-1]) - np.eye(len(kept))
    return model._replace(identity_error=float(np.abs(error).max()))


def whiten(grid: DataFrame, model: Whitening) -> DataFrame:
    """One row per vector and component: ``vec_id``, ``component`` (from 1), ``n``, ``deviation``, ``whitened``,
    ``explained`` and ``identity_error``.

    ``deviation`` is the sum over dimensions of ``(n * x - sum of x)**2``, null where it doesn't fit a long.
    ``explained`` is the component's share of the variance. Vectors of another length than the
    model's are left out; repeated rows give repeated rows.
    """
    count = len(model.eigenvalues)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = model.sums // max(model.n, 1)
        for part, x in _matrices(batches, 4096):
            apart = (x - whole) * model.n - (model.sums - whole * model.n)
            fits = (((x - whole).astype(float) * model.n)**2).sum(axis=1) < 2.0**62
            deviation = pa.array((apart * apart).sum(axis=1), mask=~fits)
            rows = pa.array(np.repeat(np.arange(len(x)), count))
            every = len(rows)
            yield pa.RecordBatch.from_arrays(
                [part.column("vec_id").take(rows), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                 pa.array(np.full(every, model.n)), deviation.take(rows), pa.array(model.project(x).ravel()),
                 pa.array(np.tile(model.eigenvalues / model.trace, len(x))), pa.array(np.full(every, model.identity_error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])
    kind = grid.schema["vec_id"].dataType.simpleString()
    fitting = grid.where(F.size("x") == len(model.sums)) if count else grid.limit(0)
    return fitting.mapInArrow(work, f"vec_id {kind}, component int, n long, deviation long, whitened double, "
                                    "explained double, identity_error double")
