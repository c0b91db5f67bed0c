"""Whitening vectors onto their main components.

The covariance of all vectors is summed by Spark; it is as large as one vector squared,
so the components are found in one place, by spectral divide and conquer: the polar
factor of the shifted covariance tells the components above the shift from those below,
and both parts are split again.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructType

#: Entries become whole numbers ``floor(SCALE * entry) + SHIFT``, whose sums are exact in any order.
SCALE, SHIFT = 1024, 100_000
#: Larger whole numbers are held here, so that sums stay within 64 bits.
LARGEST = 2.0**40
EPS = np.finfo(float).eps


def polar(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix, by dynamically weighted Halley steps (QDWH)."""
    x, low, eye = a / np.linalg.norm(a, 1), 1e-15, np.eye(len(a))
    for _ in range(30):
        s = low * low
        g = np.cbrt(4 * (1 - s) / s**2)
        root = math.sqrt(1 + g)
        h = root + 0.5 * math.sqrt(max(0.0, 8 - 4 * g + 8 * (2 - s) / (s * root)))
        b = (h - 1) ** 2 / 4
        c = h + b - 1
        q, _ = np.linalg.qr(np.vstack([math.sqrt(c) * x, eye]))
        new = b / c * x + (h - b / c) / math.sqrt(c) * q[: len(a)] @ q[len(a) :].T
        new = (new + new.T) / 2
        done = low > 1 - 1e-12 and np.linalg.norm(new - x) < np.cbrt(EPS)
        x, low = new, min(1.0, low * (h + b * s) / (1 + c * s))
        if done:
            break
    return x


def _halves(a: np.ndarray, shift: float) -> tuple[np.ndarray, int, float]:
    """A basis of the components above ``shift``, then those below; how many are above; what still couples them."""
    d = len(a)
    above = (polar(a - shift * np.eye(d)) + np.eye(d)) / 2
    k = round(float(np.trace(above)))
    if not 0 < k < d:
        return np.eye(d), k, np.inf
    basis = np.random.default_rng(0).standard_normal((d, d))
    for _ in range(3):
        basis, _ = np.linalg.qr(np.hstack([above @ basis[:, :k], basis[:, k:] - above @ basis[:, k:]]))
    return basis, k, float(np.linalg.norm(basis[:, k:].T @ a @ basis[:, :k]))


def main_components(a: np.ndarray, wanted: int, size: float | None = None) -> np.ndarray:
    """Unit eigenvectors of the ``wanted`` largest eigenvalues of a symmetric matrix, largest first, as columns.

    Equal eigenvalues have any basis of their space. ``size`` is the norm that rounding is judged by.
    """
    d = len(a)
    size = np.linalg.norm(a) if size is None else size
    mean = np.trace(a) / d
    spread = np.linalg.norm(a - mean * np.eye(d))
    if d == 1 or spread <= 4 * EPS * size:
        return np.eye(d)[:, :wanted]
    # The mean parts the eigenvalues unless one of them equals it; steps this short still part them.
    step = spread / d
    tries = (_halves(a, mean + step * t) for t in (0, 0.5, -0.5, 0.25, -0.25, 0.75, -0.75))
    best = None
    for found in tries:
        best = found if best is None or found[2] < best[2] else best
        if best[2] <= 16 * EPS * size:
            break
    basis, k, left = best
    if not math.isfinite(left):
        return np.eye(d)[:, :wanted]
    parts = [(basis[:, :k], min(wanted, k)), (basis[:, k:], wanted - min(wanted, k))]
    return np.hstack([part @ main_components(part.T @ a @ part, n, size) for part, n in parts if n])


def _entries(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The usable vectors of ``width`` entries as rows of whole numbers, and which rows of ``column`` they are."""
    rows = np.flatnonzero(column.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False) == width)
    values = column.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(rows), width)
    good = np.isfinite(values).all(1)
    return np.clip(np.floor(SCALE * values[good]), -LARGEST, LARGEST).astype(np.int64) + SHIFT, rows[good]


@dataclass(frozen=True)
class Whitening:
    """What the vectors have in common: how many there are, their sums, and their main components."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float

    def deviations(self, x: np.ndarray) -> np.ndarray:
        """``n`` times what each entry differs from its mean, exactly."""
        return self.n * x - self.sums

    def project(self, x: np.ndarray) -> np.ndarray:
        return self.deviations(x) / self.n @ (self.components / np.sqrt(self.variances))


def _sums(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """How many usable vectors have the commonest length, and their sums by entry."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, list] = defaultdict(lambda: [0, 0])
        for batch in batches:
            for width in batch.column(0).value_lengths().drop_null().unique().to_pylist():
                x, _ = _entries(batch.column(0), width)
                found[width][0] += len(x)
                found[width][1] += x.sum(0)
        rows = [(w, n, i, int(s)) for w, (n, sums) in found.items() if n for i, s in enumerate(sums)]
        kinds = (pa.int32(), pa.int64(), pa.int32(), pa.int64())
        columns = zip(*rows) if rows else [[]] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["width", "n", "i", "total"])

    parts = vectors.mapInArrow(run, "width int, n bigint, i int, total bigint")
    entries = parts.groupBy("width", "i").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    widths = entries.groupBy("width").agg(F.max("n").alias("n"), F.sort_array(F.collect_list(F.struct("i", "total"))).alias("sums"))
    top = widths.orderBy(F.desc("n"), F.desc("width")).first()
    return (top["n"], np.array([s["total"] for s in top["sums"]], np.int64)) if top else (0, np.zeros(0, np.int64))


def _covariance(vectors: DataFrame, fit: Whitening, project: bool) -> np.ndarray:
    """The covariance of all usable vectors, or of their whitened forms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            x, _ = _entries(batch.column(0), len(fit.sums))
            centred = fit.project(x) if project else fit.deviations(x) / fit.n
            total = total + centred.T @ centred
        if isinstance(total, np.ndarray):
            i, j = np.indices(total.shape)
            yield pa.RecordBatch.from_arrays([pa.array(i.ravel(), pa.int32()), pa.array(j.ravel(), pa.int32()), pa.array(total.ravel())], ["i", "j", "v"])

    rows = vectors.mapInArrow(run, "i int, j int, v double").groupBy("i", "j").agg(F.sum("v").alias("v")).toArrow()
    size = len(fit.variances) if project else len(fit.sums)
    found = np.zeros((size, size))
    found[rows["i"].to_numpy(), rows["j"].to_numpy()] = rows["v"].to_numpy()
    return (found + found.T) / (2 * fit.n)


def fit_whitening(vectors: DataFrame, column: str = "embedding", components: int = 8) -> Whitening:
    """Learn the ``components`` main components of all usable vectors; see :func:`whiten`.

    Directions in which the vectors do not differ cannot be whitened and are left out,
    so there may be fewer components.
    """
    vectors = vectors.select(column)
    n, sums = _sums(vectors)
    d = len(sums)
    fit = Whitening(n, sums, np.zeros((d, 0)), np.zeros(0), np.zeros(0), 0.0)
    if not d:
        return fit
    v = _covariance(vectors, fit, False)
    found = main_components(v, min(components, d))
    found = found * np.sign(found[np.abs(found).argmax(0), np.arange(found.shape[1])])
    variances = np.einsum("ij,ik,kj->j", found, v, found)
    real = variances > d * EPS * np.trace(v)
    if not real.any():
        return fit
    fit = Whitening(n, sums, found[:, real], variances[real], variances[real] / np.trace(v), 0.0)
    error = np.abs(_covariance(vectors, fit, True) - np.eye(int(real.sum()))).max()
    return Whitening(n, sums, fit.components, fit.variances, fit.explained, float(error))


def whiten(vectors: DataFrame, fit: Whitening, key: str = "vec_id", column: str = "embedding") -> DataFrame:
    """Every usable vector in whitened form: ``key, deviation, whitened``.

    ``whitened`` has one number for each component of ``fit``; over the fitted vectors these
    have mean 0, variance 1 and no correlation. ``deviation`` is the squared distance to
    the mean, times ``fit.n`` squared, in whole numbers; null where it exceeds 64 bits.

    Left out are vectors that are null, empty, hold null or non-finite entries, or
    have another length than most. Repeated rows count as often as they occur. An empty
    table gives no rows. Other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, rows = _entries(batch.column(1), len(fit.sums))
            away = fit.deviations(x)
            fits = (away.astype(float) ** 2).sum(1) < 2.0**63
            # Whole numbers wrap around, so a sum that fits is right even where a rough one would not be.
            exact = pa.array((away * away).sum(1), mask=~fits)
            spaced = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * len(fit.variances), fit.project(x).ravel())
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), exact, spaced], [key, "deviation", "whitened"])

    schema = StructType([vectors.schema[key]]).add("deviation", LongType()).add("whitened", ArrayType(DoubleType()))
    picked = vectors.select(key, column)
    return picked.mapInArrow(run, schema) if len(fit.sums) else picked.limit(0).select(key, F.lit(0).cast("long").alias("deviation"), F.array().cast("array<double>").alias("whitened"))
