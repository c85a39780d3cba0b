"""Whitening of embeddings by incremental eigendecomposition.

Each task keeps the spectrum of the vectors it has read: their number, mean
and the eigenvalues and eigenvectors of their scatter.  A new vector changes
the scatter by a matrix of rank one, whose effect on the spectrum comes from
the roots of a secular equation.  Spectra of different tasks are combined by
adding one to the other eigenvector by eigenvector, which are changes of rank
one as well.  The basis found is refined once: the covariance of all vectors,
projected on it in a distributed pass, has a small eigenproblem whose
solution turns the basis into the components (Rayleigh-Ritz).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.llm.blocks import comparable
from retailstar.llm.scratch import saved

#: Vectors whose spectrum one task finds, about, and spectra combined at a time.
TASK_VECTORS, COMBINED = 4_096, 16
#: Components whose variance is below this part of the largest have none.
NO_SPREAD = 1e-12
_EPS = np.finfo(np.float64).eps
_SPECTRUM = "part bigint, n bigint, sums array<bigint>, mean array<double>, values array<double>, basis array<double>"


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """``poles[i] - root[j]`` for the roots of 1 + sum(weights / (poles - t)).

    ``poles`` ascend and ``weights`` are positive, so there is one root
    behind each pole.  Each is found as its distance from the nearer of the
    two poles beside it, which keeps differences to poles accurate.
    """
    k = len(poles)
    right = np.r_[poles[1:], poles[-1] + weights.sum()]
    middle = (poles + right) / 2
    above = 1 + (weights[:, None] / (poles[:, None] - middle)).sum(axis=0) < 0
    above[-1] = False  # there is no pole behind the last root
    origin = np.where(above, right, poles)
    low, high = np.where(above, middle - right, 0.0), np.where(above, 0.0, right - poles)
    high = np.where(above | (np.arange(k) == k - 1), high, middle - poles)
    gaps, left = poles[:, None] - origin, np.tri(k).T
    at = (low + high) / 2
    for _ in range(60):
        apart = gaps - at
        inverse = 1 / apart
        f, slopes = 1 + weights @ inverse, weights[:, None] * inverse * inverse
        low, high = np.where(f < 0, at, low), np.where(f < 0, high, at)
        before = np.einsum("ij,ij->j", slopes, left)
        after = slopes.sum(axis=0) - before
        # The function is modelled by the two poles beside the root.
        d1, d2 = poles - origin - at, right - origin - at
        a, b = (d1 + d2) * f - d1 * d2 * (before + after), d1 * d2 * f
        c = f - d1 * before - d2 * after
        with np.errstate(all="ignore"):
            square = np.sqrt(np.maximum(a * a - 4 * b * c, 0))
            new = at + np.where(a <= 0, (a - square) / (2 * c), 2 * b / (a + square))
        done = np.abs(new - at) <= 1e-9 * np.abs(at)  # the next step would be its square
        at = np.where(done | ((new > low) & (new < high)), new, (low + high) / 2)
        if done.all():
            break
    return gaps - at


def rank_one(values: np.ndarray, basis: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (ascending) and eigenvectors of a symmetric matrix with
    the given ones after ``change`` times its transpose is added."""
    z = change @ basis
    tiny = 8 * _EPS * max(values[-1], z @ z)
    # Deflation: of equal eigenvalues one direction takes all of the change...
    starts = np.flatnonzero(np.r_[True, np.diff(values) > tiny])
    if len(starts) < len(values):
        basis = basis.copy()
        for a, b in zip(starts, np.r_[starts[1:], len(values)], strict=True):
            size = np.linalg.norm(z[a:b])
            if b - a > 1 and size > 0:
                mirror = z[a:b].copy()
                mirror[-1] += size if mirror[-1] >= 0 else -size
                mirror /= np.linalg.norm(mirror)
                basis[:, a:b] -= 2 * np.outer(basis[:, a:b] @ mirror, mirror)
                z[a:b] -= 2 * (z[a:b] @ mirror) * mirror
    # ... and those that it hardly touches stay as they are.
    moved = np.abs(z) * np.linalg.norm(z) > tiny
    if not moved.any():
        return values, basis
    poles = values[moved]
    apart = secular_roots(poles, z[moved] ** 2)
    # The change for which these roots are exact gives orthogonal eigenvectors.
    between = poles[:, None] - poles
    np.fill_diagonal(between, 1.0)
    exact = np.sqrt(np.abs(np.prod(apart / between, axis=1))) * np.sign(z[moved])
    turn = exact[:, None] / apart
    turn /= np.linalg.norm(turn, axis=0)
    new = values.copy()
    new[moved] = poles - np.diag(apart)
    out = basis.copy()
    out[:, moved] = basis[:, moved] @ turn
    order = np.argsort(new, kind="stable")
    return new[order], out[:, order]


@dataclass
class Spectrum:
    """Number, exact sums, mean and scatter of some integer vectors."""

    n: int
    sums: np.ndarray
    mean: np.ndarray
    values: np.ndarray
    basis: np.ndarray

    @classmethod
    def empty(cls, size: int) -> Spectrum:
        return cls(0, np.zeros(size, np.int64), np.zeros(size), np.zeros(size), np.eye(size))

    def add(self, vector: np.ndarray) -> None:
        """Take in one more vector."""
        off = vector - self.mean
        if self.n:
            self.values, self.basis = rank_one(self.values, self.basis, off * np.sqrt(self.n / (self.n + 1)))
        self.n += 1
        self.sums = self.sums + vector
        self.mean = self.mean + off / self.n

    def combine(self, other: Spectrum) -> None:
        """Take in all vectors of another spectrum."""
        n = self.n + other.n
        changes = [*(np.sqrt(np.maximum(other.values, 0)) * other.basis).T]
        changes.append((other.mean - self.mean) * np.sqrt(self.n * other.n / n))
        for change in changes:
            if change.any():
                self.values, self.basis = rank_one(self.values, self.basis, change)
        self.mean = self.mean + (other.mean - self.mean) * (other.n / n)
        self.n, self.sums = n, self.sums + other.sums

    def row(self, part: int) -> dict:
        return {
            "part": part, "n": self.n, "sums": self.sums, "mean": self.mean, "values": self.values,
            "basis": self.basis.ravel(),
        }

    @classmethod
    def from_row(cls, row) -> Spectrum:
        sums, mean, values, basis = (np.array(row[c]) for c in ("sums", "mean", "values", "basis"))
        return cls(int(row["n"]), sums, mean, values, basis.reshape(len(mean), -1))


def _rows(batch: pa.RecordBatch, column: str = "x") -> np.ndarray:
    """A list column of equally long vectors as a matrix."""
    return batch.column(column).flatten().to_numpy().reshape(batch.num_rows, -1)


def spectrum_of(distinct: DataFrame, size: int) -> Spectrum:
    """The spectrum of all vectors ``x`` (array<bigint> of ``size``)."""
    parts = -(-distinct.count() // TASK_VECTORS) or 1

    def folded(rows: pd.DataFrame) -> pd.DataFrame:
        own = Spectrum.empty(size)
        for vector in rows["x"]:
            own.add(vector)
        return pd.DataFrame([own.row(rows["part"].iloc[0])])

    def combined(rows: pd.DataFrame) -> pd.DataFrame:
        spectra = [Spectrum.from_row(r) for _, r in rows.sort_values("part").iterrows()]
        for other in spectra[1:]:
            spectra[0].combine(other)
        return pd.DataFrame([spectra[0].row(rows["part"].min() // COMBINED)])

    dealt = distinct.select("x", F.pmod(F.xxhash64("x"), F.lit(parts)).alias("part"))
    spectra = saved(dealt.groupBy("part").applyInPandas(folded, _SPECTRUM), "spectra")
    while parts > 1:
        parts = -(-parts // COMBINED)
        groups = spectra.groupBy(F.floor(F.col("part") / COMBINED))
        spectra = saved(groups.applyInPandas(combined, _SPECTRUM), "spectra")
    row = spectra.first()
    return Spectrum.from_row(row.asDict()) if row else Spectrum.empty(size)


def _second_moments(distinct: DataFrame, s: Spectrum, basis: np.ndarray) -> np.ndarray:
    """The covariance of the vectors ``x`` projected on ``basis``."""
    n, sums = s.n, s.sums

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((basis.shape[1],) * 2)
        for batch in batches:
            if batch.num_rows:
                projected = (n * _rows(batch) - sums) / n @ basis
                total += projected.T @ projected
        i, j = np.triu_indices(len(total))
        yield pa.RecordBatch.from_pydict({"i": i.astype(np.int32), "j": j.astype(np.int32), "v": total[i, j]})

    summed = distinct.select("x").mapInArrow(products, "i int, j int, v double").groupBy("i", "j").agg(F.sum("v"))
    out = np.zeros((basis.shape[1],) * 2)
    for i, j, v in summed.collect():  # as many values as the projection has pairs of dimensions
        out[i, j] = out[j, i] = v / n
    return out


def whitened(vectors: DataFrame, components: int = 16) -> DataFrame:
    """``vec_id``, ``component``, ``n``, ``deviation``, ``whitened``,
    ``explained`` and ``identity_error`` for every vector and each of the
    first ``components`` components.

    ``vectors`` has ``vec_id`` and ``x``, equally long arrays of whole
    numbers.  The covariance is that of the ``n`` distinct vectors, so copies
    don't pull the components towards them.  ``whitened`` is the vector's
    centred projection on the component, scaled to variance one;
    ``explained`` the component's part of the variance; ``deviation`` the
    exact squared distance of n times the vector from the sum of all, which
    must fit a bigint.  ``identity_error`` is the largest entry by which the
    whitened vectors' covariance differs from the identity.

    Repeated rows are whitened alike.  Components without variance are left
    out: one distinct vector, like an empty table, gives an empty result.
    """
    distinct = saved(vectors.select("x").distinct(), "distinct-vectors")
    first = distinct.first()
    s = spectrum_of(distinct, len(first["x"]) if first else 0)
    if s.n:
        values, turn = np.linalg.eigh(_second_moments(distinct, s, s.basis))
        trace, order = max(values.sum(), 0.0), np.argsort(-values)[:components]
        order = order[values[order] > NO_SPREAD * max(values.max(), 0.0)]
        values, basis = values[order], (s.basis @ turn)[:, order] / np.sqrt(values[order])
    k = len(values) if s.n else 0
    error = float(np.abs(_second_moments(distinct, s, basis) - np.eye(k)).max()) if k else 0.0
    n, sums = s.n, s.sums

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not k or not batch.num_rows:
                continue
            off = n * _rows(batch) - sums
            if float(np.abs(off).max()) ** 2 * off.shape[1] >= 2.0**63:
                raise OverflowError("the deviation of a vector does not fit a bigint")
            rows = batch.num_rows
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch.column("vec_id").take(pa.array(np.repeat(np.arange(rows), k))),
                "component": np.tile(np.arange(1, k + 1, dtype=np.int32), rows),
                "n": np.full(rows * k, n),
                "deviation": np.repeat((off * off).sum(axis=1), k),
                "whitened": (off / n @ basis).ravel(),
                "explained": np.tile(values / trace, rows),
                "identity_error": np.full(rows * k, error),
            })

    return vectors.select("vec_id", "x").mapInArrow(
        project,
        "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double",
    )


def fixed_point(vectors: DataFrame, scale: int = 64, offset: int = 1_000_000) -> DataFrame:
    """``vec_id`` and ``x``, the components c of ``embedding`` as the whole
    numbers floor(``scale`` * c) + ``offset``.

    Vectors that are NULL, of another length than most, or hold NULL or
    non-finite components are left out.
    """
    whole = F.transform("embedding", lambda c: F.floor(F.lit(float(scale)) * c.cast("double")) + F.lit(offset))
    return comparable(vectors).select("vec_id", whole.alias("x"))
