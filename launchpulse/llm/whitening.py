"""Whitening of vectors: uncorrelated components of variance one, the most telling first.

The covariance isn't decomposed itself, as that would lose half of the digits.
Shifted CholeskyQR makes the centred vectors orthogonal instead: each pass over
them adds up the Gram matrix of what the passes so far leave, and its Cholesky
factor is the next triangular system to solve for every vector. A small shift
keeps the first factor defined, however close the vectors are to a plane. The
product of the factors is the R of a QR decomposition, and its singular values
and vectors are the components' deviations and directions.

A pass sends one matrix of sums from each task, as wide as the vectors are long.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PASSES = 3


class Whitening(NamedTuple):
    """What a fit gives: number of vectors, their sums, and for each component a column of ``weights`` and its share of the variance."""

    n: int
    sums: np.ndarray
    weights: np.ndarray
    explained: np.ndarray

    def apply(self, column: str) -> Column:
        """The whitened components of each vector, as an array of doubles; NULL for vectors of another length."""
        n, sums, weights = self.n, self.sums, self.weights

        @F.arrow_udf("array<double>")
        def project(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for vectors in batches:
                found = centred(vectors, n, sums) @ weights
                ends = np.arange(len(found) + 1, dtype=np.int32) * found.shape[1]
                yield pa.ListArray.from_arrays(pa.array(ends), pa.array(found.ravel()))

        fits, zeros = F.size(column) == len(sums), F.array_repeat(F.lit(0), len(sums))
        return F.when(fits, project(F.when(fits, F.col(column)).otherwise(zeros)))


def centred(vectors: pa.Array, n: int, sums: np.ndarray) -> np.ndarray:
    """The vectors less their mean; whole numbers lose no digit before the difference is taken."""
    x = vectors.flatten().to_numpy().reshape(-1, len(sums))
    whole = sums // n
    return (x - whole).astype(float) - (sums - whole * n) / n


def solved(q: np.ndarray, r: np.ndarray) -> np.ndarray:
    """The solution X of X r = q for an upper triangular ``r``."""
    x = np.empty_like(q)
    for j in range(len(r)):
        x[:, j] = (q[:, j] - x[:, :j] @ r[:j, j]) / r[j, j]
    return x


def _summed(rows: DataFrame, column: str, width: int, part: Callable, kind: str) -> np.ndarray:
    """The sum of ``part(vectors)``, ``width`` numbers, over all batches of rows."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(part(batch.column(0)) for batch in batches if batch.num_rows)
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(width)), pa.array(total)], ["at", "value"])

    sums = rows.select(column).mapInArrow(partial, f"at long, value {kind}").groupBy("at").agg(F.sum("value").alias("value"))
    return np.array([r.value for r in sums.orderBy("at").collect()])


def totals(rows: DataFrame, column: str, d: int) -> np.ndarray:
    """The sum of each dimension, exact for whole numbers."""
    kind = "double" if "double" in dict(rows.dtypes)[column] else "long"
    return _summed(rows, column, d, lambda v: v.flatten().to_numpy().reshape(-1, d).sum(0), kind)


def gram(rows: DataFrame, column: str, n: int, sums: np.ndarray, factors: list[np.ndarray]) -> np.ndarray:
    """The products of all pairs of dimensions, summed over the centred rows that ``factors`` have been solved for."""
    def part(vectors: pa.Array) -> np.ndarray:
        q = centred(vectors, n, sums)
        for r in factors:
            q = solved(q, r)
        return (q.T @ q).ravel()

    return _summed(rows, column, len(sums) ** 2, part, "double").reshape(len(sums), -1)


def factor(g: np.ndarray, shifted: bool) -> np.ndarray:
    """The upper triangular R with R'R = ``g``, plus a shift in the size of its rounding errors if asked or needed."""
    d = len(g)
    shift = 11 * d * (d + 1) * np.finfo(float).eps / 2 * np.trace(g)
    try:
        return np.linalg.cholesky(g + shift * shifted * np.eye(d)).T
    except np.linalg.LinAlgError:
        return np.linalg.cholesky(g + max(shift, np.finfo(float).tiny) * np.eye(d)).T


def fit_whitening(rows: DataFrame, column: str, components: int = 8) -> Whitening | None:
    """Whitening fitted to all of ``rows``.

    ``column`` is an array of whole numbers or doubles without NULL or non-finite
    entries. Vectors of another length than most are left out (of equally common
    lengths, the longer counts). Components without variance are left out too, so
    there may be fewer than asked for. None if no component is left: no
    vectors, or all equal.
    """
    lengths = rows.groupBy(F.size(column).alias("d")).agg(F.count("*").alias("n")).where("d > 0")
    most = lengths.orderBy(F.desc("n"), F.desc("d")).first()
    if most is None:
        return None
    d, n = most
    rows = rows.where(F.size(column) == d)
    sums, factors = totals(rows, column, d), []
    for i in range(PASSES):
        g = gram(rows, column, n, sums, factors)
        if not np.trace(g) > 0:
            return None
        factors.append(factor(g, shifted=i == 0))
    r = np.linalg.multi_dot(factors[::-1])
    _, s, directions = np.linalg.svd(r)
    kept = min(components, int((s > 8 * d * np.finfo(float).eps * s[0]).sum()))
    return Whitening(n, sums, directions[:kept].T * (np.sqrt(n) / s[:kept]), (s ** 2 / (s ** 2).sum())[:kept])


def identity_error(rows: DataFrame, column: str, n: int, components: int) -> float:
    """The largest difference between the covariance of ``n`` whitened rows and the identity."""
    covariance = gram(rows, column, n, totals(rows, column, components), []) / n
    return float(np.abs(covariance - np.eye(components)).max())
