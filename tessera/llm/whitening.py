"""Whitening of embeddings: principal components of all vectors, scaled to unit variance.

The components come from an eigendecomposition that grows row by row. Every
partition keeps the spectrum of the vectors it has read. A further vector changes
their scatter matrix by one centred rank-one term; the new eigenvalues are the
roots of a secular equation between the old ones, after directions that the
vector does not touch, or that share an eigenvalue, are set aside (deflation).
Two spectra are combined by adding the axes of one to the other, one rank-one
term each, and so pairs, dozens and finally all partitions meet.

What has gathered in rounding is removed at the end: all vectors are projected on
the axes found, and the small matrix of their products gives the final axes
(Rayleigh-Ritz). Vectors are rounded to whole numbers first, so counts, sums and
distances from the mean are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.staging import read_table, staged

_EPS = np.finfo(float).eps
#: Relative change below which a root counts as found. The last digits come from the final refinement.
_SETTLED = 1e-11
#: Spectra that one task combines.
_FAN_IN = 32
_SPECTRUM = "n bigint, sums array<bigint>, mean array<double>, variances array<double>, axes binary"


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Roots of 1 + sum(weights / (poles - x)), one above each pole, and their distances (root, pole).

    ``poles`` rise strictly and ``weights`` are positive. Roots are measured from
    the nearer pole, so that their distances keep their digits.
    """
    width = np.append(np.diff(poles), weights.sum())
    middle = poles + width / 2
    with np.errstate(divide="ignore"):
        left = 1 + (weights / (poles - middle[:, None])).sum(axis=1) >= 0
    left[-1] = True
    nearest = np.where(left, np.arange(len(poles)), np.minimum(np.arange(len(poles)) + 1, len(poles) - 1))
    from_nearest = poles - poles[nearest][:, None]
    low, high = np.where(left, 0.0, -width / 2), np.where(left, width / 2, 0.0)
    high[-1] = width[-1]
    with np.errstate(divide="ignore"):
        others = np.where(from_nearest == 0, 0.0, 1 / from_nearest)
    at, moved = weights[nearest] / (1 + others @ weights), True  # the root if no other pole came closer
    at = np.where((at > low) & (at < high), at, (low + high) / 2)
    while moved:
        share = 1 / (from_nearest - at[:, None])
        value, slope = 1 + share @ weights, np.square(share) @ weights
        low, high = np.where(value < 0, at, low), np.where(value < 0, high, at)
        # Newton's step for the equation times the distance, which has no pole here; halving where it leaves the range.
        step = at - at * value / (value + at * slope)
        step = np.where((step >= low) & (step <= high), step, (low + high) / 2)
        moved = bool((np.abs(step - at) > _SETTLED * np.abs(at)).any())
        at = step
    return poles[nearest] + at, at[:, None] - from_nearest


def add_rank_one(values: np.ndarray, axes: np.ndarray, step: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (rising) and axes (columns) of a matrix after adding the product of ``step`` with itself."""
    z = axes.T @ step
    length = float(np.sqrt(z @ z))
    small = 8 * _EPS * max(float(values[-1]), length * length)
    if length * length <= small:
        return values, axes
    axes = axes.copy()
    z[np.abs(z) * length <= small] = 0
    # Of the axes that share an eigenvalue, one is turned towards the step and the others away from it.
    touched = np.flatnonzero(z)
    group = [0]
    for at in range(1, len(touched) + 1):
        if at < len(touched) and values[touched[at]] - values[touched[group[0]]] <= small:
            group.append(at)
            continue
        if len(group) > 1:
            same = touched[group]
            mirror = z[same].copy()
            size = np.sqrt(mirror @ mirror)
            mirror[-1] += np.copysign(size, mirror[-1])
            axes[:, same] -= np.outer(axes[:, same] @ mirror, mirror * (2 / (mirror @ mirror)))
            last = -np.copysign(size, z[same[-1]])
            z[same] = 0
            z[same[-1]] = last
        group = [at]
    kept = np.flatnonzero(z)
    poles = values[kept]
    roots, apart = secular_roots(poles, np.square(z[kept]))
    # The weights for which these roots are exact make the new axes orthogonal.
    between = poles[:, None] - poles
    np.fill_diagonal(between, 1.0)
    exact = np.copysign(np.sqrt(np.abs((apart / between).prod(axis=0))), z[kept])
    turn = (exact / apart).T
    axes[:, kept] = axes[:, kept] @ (turn / np.sqrt(np.square(turn).sum(axis=0)))
    values = values.copy()
    values[kept] = roots
    order = np.argsort(values, kind="stable")
    return values[order], axes[:, order]


@dataclass
class Spectrum:
    """Count, exact sums, mean and scatter matrix (as eigenvalues and axes) of some vectors."""

    n: int
    sums: np.ndarray
    mean: np.ndarray
    values: np.ndarray
    axes: np.ndarray

    @classmethod
    def of(cls, vector: np.ndarray) -> Spectrum:
        return cls(1, vector.copy(), vector.astype(float), np.zeros(len(vector)), np.eye(len(vector)))

    def add(self, vector: np.ndarray) -> None:
        self._meet(1, vector, vector - self.mean)

    def combine(self, other: Spectrum) -> None:
        for value, axis in zip(other.values, other.axes.T):
            if value > 0:
                self.values, self.axes = add_rank_one(self.values, self.axes, axis * np.sqrt(value))
        self._meet(other.n, other.sums, other.mean - self.mean)

    def _meet(self, n: int, sums: np.ndarray, away: np.ndarray) -> None:
        total = self.n + n
        self.values, self.axes = add_rank_one(self.values, self.axes, away * np.sqrt(self.n * n / total))
        self.mean = self.mean + away * (n / total)
        self.n, self.sums = total, self.sums + sums

    def row(self) -> pd.DataFrame:
        return pd.DataFrame([(self.n, self.sums, self.mean, self.values, self.axes.tobytes())], columns=["n", "sums", "mean", "variances", "axes"])


def _spectra(frame: pd.DataFrame) -> Iterator[Spectrum]:
    for n, sums, mean, values, axes in frame[["n", "sums", "mean", "variances", "axes"]].itertuples(index=False):
        yield Spectrum(n, np.array(sums), np.array(mean), np.array(values), np.frombuffer(axes).reshape(len(sums), -1))


def fit_spectrum(rows: DataFrame) -> Spectrum | None:
    """Spectrum of the whole-number vectors in the column ``x``, all of one length; None without rows."""

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = None
        for frame in frames:
            for vector in frame["x"]:
                if found is None:
                    found = Spectrum.of(vector)
                else:
                    found.add(vector)
        if found is not None:
            yield found.row()

    def combine(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = None
        for frame in frames:
            for spectrum in _spectra(frame):
                if found is None:
                    found = spectrum
                else:
                    found.combine(spectrum)
        yield found.row()

    spectra = staged(rows.select("x").mapInPandas(read, _SPECTRUM), "spectra")
    while (left := spectra.count()) > 1:
        group = F.pmod(F.xxhash64("n", "sums"), F.lit(-(-left // _FAN_IN)))
        spectra = staged(spectra.groupBy(group).applyInPandas(combine, _SPECTRUM), "spectra")
    return next(_spectra(spectra.toPandas())) if left else None


def _centred(vectors: pd.Series, n: int, sums: np.ndarray) -> np.ndarray:
    """Distances from the mean, times ``n``: exact whole numbers."""
    return np.stack(vectors) * n - sums


def projected_covariance(rows: DataFrame, fit: Spectrum, axes: np.ndarray) -> np.ndarray:
    """Covariance of all vectors after projection on the columns of ``axes``."""
    shared = rows.sparkSession.sparkContext.broadcast((fit.n, fit.sums, axes))

    def products(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n, sums, onto = shared.value
        total = np.zeros((onto.shape[1] + 1, onto.shape[1] + 1))
        for frame in frames:
            if len(frame):
                projected = _centred(frame["x"], n, sums) / n @ onto
                projected = np.column_stack([projected, np.ones(len(projected))])
                total += projected.T @ projected
        a, b = np.indices(total.shape)
        yield pd.DataFrame({"a": a.ravel(), "b": b.ravel(), "product": total.ravel()})

    summed = rows.select("x").mapInPandas(products, "a int, b int, product double").groupBy("a", "b").agg(F.sum("product"))
    size = axes.shape[1] + 1
    total = np.zeros((size, size))
    for a, b, product in summed.collect():  # as many rows as the matrix has entries
        total[a, b] = product
    mean = total[-1, :-1] / fit.n
    return total[:-1, :-1] / fit.n - np.outer(mean, mean)


def whiten(
    vectors: DataFrame,
    components: int = 32,
    scale: int = 64,
    offset: int = 1_000_000,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """One row per vector and component: id, component, n, deviation, whitened, explained, identity_error.

    Vectors are first turned into whole numbers: components times ``scale``,
    rounded down, plus ``offset``. Components are numbered from 1 by falling
    variance; each has the same sign for all vectors. ``whitened`` is the
    distance from the mean along the component in standard deviations,
    ``explained`` the component's share of all variance, and ``identity_error``
    the largest difference between the covariance of the whitened vectors and the
    identity. ``deviation`` is the squared distance of n times the vector from the
    sum of all ``n`` vectors; it is null where it exceeds 64 bits.

    Rows take no part if the vector is null, has a component that is null, not
    finite or beyond 2^52 as a whole number, or has another length than the
    vector of the least usable id. Repeated rows count each time. Directions
    without variance have no component, so equal vectors give no rows.
    """
    numbers = F.transform(vector_col, lambda c: F.floor(c.cast("double") * scale) + offset)
    usable = F.forall(vector_col, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c.cast("double") * scale) < float(1 << 52)))
    kind = vectors.schema[id_col].dataType.simpleString()
    rows = staged(vectors.filter(usable & (F.size(vector_col) > 0)).select(F.col(id_col).alias("id"), numbers.alias("x")), "whole-vectors")
    width = rows.agg(F.min_by(F.size("x"), F.struct(F.col("id").isNull(), "id", F.size("x")))).first()[0]
    rows = rows.filter(F.size("x") == F.lit(width))
    schema = f"`{id_col}` {kind}, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    fit = fit_spectrum(rows)
    if fit is None:
        return vectors.sparkSession.createDataFrame([], schema)
    axes, _ = np.linalg.qr(fit.axes)
    variances, turn = np.linalg.eigh(projected_covariance(rows, fit, axes))
    total = variances.sum()
    found = [i for i in np.argsort(-variances) if variances[i] > len(variances) * 16 * _EPS * variances.max()][:components]
    if not found:
        return vectors.sparkSession.createDataFrame([], schema)
    onto = (axes @ turn[:, found]) / np.sqrt(variances[found])
    error = float(np.abs(projected_covariance(rows, fit, onto) - np.eye(len(found))).max())
    shared = vectors.sparkSession.sparkContext.broadcast((fit.n, fit.sums, onto, variances[found] / total))

    def project(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n, sums, onto, explained = shared.value
        for frame in frames:
            if not len(frame):
                continue
            away = _centred(frame["x"], n, sums)
            fits = np.square(away.astype(float)).sum(axis=1) < 2.0**63 * (1 - 1e-9)
            deviation = pd.Series(np.square(away).sum(axis=1), dtype="Int64").where(fits)
            size = len(explained)
            yield pd.DataFrame(
                {
                    id_col: frame["id"].repeat(size).to_numpy(),
                    "component": np.tile(np.arange(1, size + 1), len(frame)),
                    "n": n,
                    "deviation": deviation.repeat(size).to_numpy(),
                    "whitened": (away / n @ onto).ravel(),
                    "explained": np.tile(explained, len(frame)),
                    "identity_error": error,
                }
            )

    return rows.mapInPandas(project, schema)


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """All embeddings along their 32 strongest whitened components."""
    return whiten(read_table(spark, tables, "embeddings"))
