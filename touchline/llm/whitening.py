"""Whitened embeddings: uncorrelated components of equal spread.

Tasks sum up the covariance of the distinct vectors, centred before they are multiplied.  The
matrix that comes out is small, whatever the number of rows, so its leading eigenvectors are
found in one place: Householder reflections make it tridiagonal, counting sign changes
(Sturm) closes in on the eigenvalues by bisection, and inverse iteration gives the vectors.
Those of eigenvalues close together are kept at right angles.  Every row is then projected on
the broadcast components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.tables import stored

# Entries are counted in steps of 1/64, from an offset that keeps usual ones positive.
STEPS, OFFSET = 64, 1_000_000
# An entry beyond this has no place on the integer grid and counts as not finite.
LARGEST = 2.0**40
# Directions with less of the largest variance than this are rounding noise.
LEAST_VARIANCE = 1e-10
# Eigenvalues closer than this share of the largest form a cluster.
CLUSTER = 1e-3


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, off-diagonal and basis ``q`` with ``matrix = q @ t @ q.T``, by Householder."""
    a, q = matrix.astype(np.float64), np.eye(len(matrix))
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        length = np.linalg.norm(v)
        if length == 0:
            continue
        v /= length
        a[k + 1 :] -= 2 * np.outer(v, v @ a[k + 1 :])
        a[:, k + 1 :] -= 2 * np.outer(a[:, k + 1 :] @ v, v)
        q[:, k + 1 :] -= 2 * np.outer(q[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), q


def count_below(diagonal: np.ndarray, beside: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many eigenvalues lie under each value of ``at``: the negative Sturm quotients."""
    smallest = np.finfo(float).tiny / np.finfo(float).eps
    squares = np.concatenate([[0.0], beside**2])
    quotient, below = np.ones(len(at)), np.zeros(len(at), int)
    for d, e in zip(diagonal, squares):
        quotient = d - at - e / quotient
        quotient = np.where(np.abs(quotient) < smallest, -smallest, quotient)
        below += quotient < 0
    return below


def leading_eigenvalues(diagonal: np.ndarray, beside: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues, falling, all bisected at the same time."""
    reach = np.abs(np.concatenate([[0.0], beside])) + np.abs(np.concatenate([beside, [0.0]]))
    low = np.full(count, (diagonal - reach).min())
    high = np.full(count, (diagonal + reach).max())
    wanted = len(diagonal) - 1 - np.arange(count)
    while True:
        middle = (low + high) / 2
        if ((middle <= low) | (middle >= high)).all():
            return middle
        above = count_below(diagonal, beside, middle) <= wanted
        low, high = np.where(above, middle, low), np.where(above, high, middle)


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric matrix, falling, and their unit vectors as rows."""
    diagonal, beside, basis = tridiagonal(matrix)
    values = leading_eigenvalues(diagonal, beside, min(count, len(diagonal)))
    size = np.abs(values).max(initial=0.0)
    if size == 0:
        return np.zeros(0), np.zeros((0, len(matrix)))
    values = values[values > LEAST_VARIANCE * size]
    form = np.diag(diagonal) + np.diag(beside, 1) + np.diag(beside, -1)
    start, vectors = np.random.default_rng(0), np.zeros((len(values), len(diagonal)))
    for i, value in enumerate(values):
        near = vectors[:i][values[:i] - value < CLUSTER * size]
        # Just beside the eigenvalue the equations can be solved, and the solution is its vector.
        shifted = form - (value + 4 * np.finfo(float).eps * size * (1 + len(near))) * np.eye(len(form))
        v = start.standard_normal(len(form))
        for _ in range(4):
            for _ in range(2):
                v -= near.T @ (near @ v)
            v = np.linalg.solve(shifted, v / np.linalg.norm(v))
        for _ in range(2):
            v -= near.T @ (near @ v)
            v /= np.linalg.norm(v)
        vectors[i] = v
    return values, vectors @ basis.T


@dataclass(frozen=True)
class Whitening:
    """``n`` distinct vectors with sums ``sums`` per dimension, and their components."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    components: np.ndarray
    trace: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``x`` less the mean, rounded once."""
        return (self.n * x - self.sums) / self.n

    def project(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.components.T / np.sqrt(self.values)


def _matrix(batch: pa.RecordBatch, width: int) -> np.ndarray:
    return batch["x"].flatten().to_numpy().reshape(len(batch), width)


def _summed(vectors: DataFrame, width: int, per_batch: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all rows of ``per_batch``, a flat array of fixed length."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            part = per_batch(_matrix(batch, width))
            total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["at", "value"])

    parts = vectors.select("x").mapInArrow(add, f"at long, value {kind}")
    rows = parts.groupBy("at").agg(F.sum("value").alias("value")).toArrow()
    out = np.zeros(len(rows), rows["value"].to_numpy().dtype)
    out[rows["at"].to_numpy()] = rows["value"].to_numpy()
    return out


def _covariance(vectors: DataFrame, width: int, n: int, centred: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    def products(x: np.ndarray) -> np.ndarray:
        c = centred(x)
        return (c.T @ c).ravel()

    flat = _summed(vectors, width, products, "double") / n
    return flat.reshape(round(len(flat) ** 0.5), -1)


def fit_whitening(vectors: DataFrame, width: int, components: int) -> Whitening | None:
    """Fit to the distinct vectors ``x`` of ``vectors``; None without any."""
    totals = _summed(vectors, width, lambda x: np.append(x.sum(axis=0), len(x)), "long")
    if not len(totals):
        return None
    sums, n = totals[:-1], int(totals[-1])
    whole = Whitening(n, sums, np.zeros(0), np.zeros((0, width)), 0.0)
    covariance = _covariance(vectors, width, n, whole.centred)
    values, found = leading_components(covariance, components)
    return Whitening(n, sums, values, found, float(np.trace(covariance)))


def _square_sums(rows: np.ndarray) -> list[int]:
    """The exact sum of squares of every row, in wider integers where 64 bits could overflow."""
    if float(np.abs(rows).max(initial=0)) ** 2 * rows.shape[1] >= 2.0**63:
        rows = rows.astype(object)
    return (rows * rows).sum(axis=1).tolist()


def whiten_embeddings(
    embeddings: DataFrame, components: int = 16, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Every vector's whitened components, the leading ones first.

    Vectors are put on a grid of 1/64 and each distinct one counts once in the fit.  Returns
    ``vec_id``, ``component`` from 1, ``n`` (distinct vectors), ``deviation`` (squared distance
    from the mean, times n squared, exact), ``whitened``, ``explained`` (the component's share
    of all variance) and ``identity_error``: how far the covariance of the whitened vectors is
    from the identity.

    Null vectors and those with null, non-finite or astronomic (over 2**40) entries are left
    out, and so are vectors whose length isn't the most common one.  Vectors that vary in
    fewer than ``components`` directions have only as many components; a single distinct
    vector, like an empty table, gives an empty result.  Null and repeated ids are kept.
    """
    entry = F.transform(F.col(vector_col), lambda c: c.cast("double"))
    usable = F.forall("entry", lambda c: F.coalesce(F.abs(c) <= LARGEST, F.lit(False)))
    rows = embeddings.select(F.col(id_col).alias("vec_id"), entry.alias("entry")).filter(
        F.col("entry").isNotNull() & usable & (F.size("entry") > 0)
    )
    x = F.transform("entry", lambda c: F.floor(c * STEPS).cast("long") + OFFSET)
    widths = rows.groupBy(F.size("entry").alias("width")).count().orderBy(F.desc("count"), F.desc("width"))
    width = (widths.first() or {"width": 1})["width"]
    rows = rows.filter(F.size("entry") == width).select("vec_id", x.alias("x"))
    distinct = stored(rows.select("x").distinct(), "vectors")
    fit = fit_whitening(distinct, width, components)
    id_type = rows.schema["vec_id"].dataType.simpleString()
    schema = (
        f"vec_id {id_type}, component int, n long, deviation decimal(38,0), whitened double, "
        "explained double, identity_error double"
    )
    if fit is None or not len(fit.values):
        return embeddings.sparkSession.createDataFrame([], schema)
    spread = _covariance(distinct, width, fit.n, fit.project)
    error = float(np.abs(spread - np.eye(len(spread))).max())
    count = len(fit.values)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch, width)
            each = np.repeat(np.arange(len(batch)), count)
            deviation = pa.array(_square_sums(fit.n * vectors - fit.sums), pa.decimal128(38, 0))
            columns = {
                "vec_id": batch["vec_id"].take(pa.array(each)),
                "component": pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(batch))),
                "n": pa.array(np.full(len(each), fit.n)),
                "deviation": deviation.take(pa.array(each)),
                "whitened": pa.array(fit.project(vectors).ravel()),
                "explained": pa.array(np.tile(fit.values / fit.trace, len(batch))),
                "identity_error": pa.array(np.full(len(each), error)),
            }
            yield pa.RecordBatch.from_pydict(columns)

    return rows.mapInArrow(project, schema)
