"""Whiten vectors: uncorrelated components of variance one, by the eigenvectors of their covariance.

Vectors hold whole numbers, so that sums over any number of rows are exact and don't depend on how
the rows lie. Spark adds up the means first, then the products of the centred vectors. Only the
covariance matrix, whose size is set by the vectors' length, goes to the driver. Its eigenvectors are
computed in single precision and then refined by the matrix-multiplication iterations of Ogita and
Aishima in extended precision, with sub-solves for eigenvalues too close for them to tell apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The precision of the refinement: more digits than a double has, where the machine offers them.
EXTENDED = np.longdouble
#: Rows whose products are summed at once; sums of centred 20-bit numbers stay exact.
BLOCK_ROWS = 4096
#: Eigenvalues below this share of the largest are taken for 0.
LEAST_VARIANCE = 1e-12
#: Eigenvalues closer than this share of the matrix's norm are always solved as a cluster.
LEAST_GAP = 1e-10


def is_finite(vector: Column) -> Column:
    """Whether a vector is there, not empty, and all its entries are finite numbers."""
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.coalesce((F.size(vector) > 0) & ~F.exists(vector, odd), F.lit(False))


def to_grid(vector: Column, steps: int, origin: int = 0) -> Column:
    """A vector as whole numbers: its entries rounded down to ``1 / steps``, counted from ``origin``.

    Entries more than 2^31 steps from 0 count as that many.
    """
    most = float(1 << 31)
    return F.transform(vector, lambda x: F.floor(F.greatest(F.lit(-most), F.least(F.lit(most), steps * x.cast("double")))) + F.lit(origin).cast("long"))


def matrix(column: pa.Array, length: int) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, length)


@dataclass
class Whitening:
    """What whitens vectors: their number, sums and exact centre, and the weights of the components."""

    n: int
    sums: np.ndarray
    weights: np.ndarray
    explained: np.ndarray
    identity_error: float


def separated(values: np.ndarray, gap: float) -> list[slice]:
    """Runs of rising eigenvalues in which each is within ``gap`` of the next."""
    cuts = [0, *(np.flatnonzero(np.diff(values) > gap) + 1).tolist(), len(values)]
    return [slice(a, b) for a, b in zip(cuts, cuts[1:])]


def orthonormal(x: np.ndarray) -> np.ndarray:
    """Nearly orthonormal columns with twice as many correct digits."""
    return x + x @ (np.eye(x.shape[1], dtype=EXTENDED) - x.T @ x) / 2


def refine_once(a: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """One correction of approximate eigenvectors: (values, vectors, the least gap it can resolve).

    Vectors whose eigenvalues are closer than the gap would turn by more than a small angle, so they
    are only made orthogonal.
    """
    r = np.eye(len(a), dtype=x.dtype) - x.T @ x
    s = x.T @ a @ x
    r, s = (r + r.T) / 2, (s + s.T) / 2
    values = np.diag(s) / (1 - np.diag(r))
    off = s - np.diag(values)
    norm = np.sqrt((a * a).sum())
    gap = max(LEAST_GAP * norm, 64 * (np.sqrt((off * off).sum()) + norm * np.sqrt((r * r).sum())))
    apart = values[None, :] - values[:, None]
    far = np.abs(apart) > gap
    step = np.where(far, (s + values[None, :] * r) / np.where(far, apart, 1), r / 2)
    return values, x + x @ step, float(gap)


def eigenvectors(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and its unit eigenvectors as columns.

    Each iteration about doubles the correct digits of the eigenvectors that it can tell apart. A
    cluster of closer eigenvalues is solved by itself, in the small space that its vectors span,
    less its middle value, so that its differences count in full. Equal eigenvalues have any
    orthogonal vectors of their space.
    """
    a = np.asarray(a, EXTENDED)
    scale = np.abs(a).max() or EXTENDED(1)
    a = a / scale
    x = np.linalg.eigh(a.astype(np.float32))[1]
    for precision in (np.float64, EXTENDED, EXTENDED, EXTENDED):
        values, x, gap = refine_once(a.astype(precision), x.astype(precision))
        order = np.argsort(values)
        values, x = values[order], x[:, order]
        for near in separated(values, gap):
            if near.stop - near.start > 1:
                part = orthonormal(x[:, near].astype(EXTENDED))
                middle = values[near].mean()
                inner = part.T @ (a @ part - middle * part)
                spread = np.abs(inner).max()
                if spread > 0:
                    found, turn = np.linalg.eigh(((inner + inner.T) / 2 / spread).astype(np.float64))
                    part, values[near] = part @ orthonormal(turn.astype(EXTENDED)), middle + spread * found
                x[:, near] = part
    return values[::-1] * scale, x[:, ::-1].astype(EXTENDED)


def common_length(vectors: DataFrame, column: str) -> int:
    """The length that most vectors have, the greater one on a tie; 0 without vectors."""
    lengths = vectors.groupBy(F.size(column).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return lengths["length"] if lengths else 0


def sums_of(vectors: DataFrame, column: str, length: int) -> tuple[int, np.ndarray]:
    """The number of vectors and the exact sum of each dimension."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, np.zeros(length, np.int64)
        for batch in batches:
            n, total = n + len(batch), total + matrix(batch.column(0), length).sum(0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(length)), pa.array(np.full(length, n)), pa.array(total)], ["i", "n", "total"])

    rows = vectors.select(column).mapInArrow(add, "i long, n long, total long")
    found = rows.groupBy("i").agg(F.sum("n"), F.sum("total")).orderBy("i").collect()
    return (found[0][1], np.array([r[2] for r in found], np.int64)) if found else (0, np.zeros(length, np.int64))


def covariance(vectors: DataFrame, column: str, n: int, sums: np.ndarray) -> np.ndarray:
    """The covariance matrix, with ``n`` as divisor, from vectors centred on their rounded mean."""
    length, centre = len(sums), (2 * sums + n) // (2 * n)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((length, length))
        for batch in batches:
            for start in range(0, len(batch), BLOCK_ROWS):
                x = (matrix(batch.column(0).slice(start, BLOCK_ROWS), length) - centre).astype(np.float64)
                products += x.T @ x
        i, j = np.indices(products.shape)
        yield pa.RecordBatch.from_arrays([pa.array(v.ravel()) for v in (i, j, products)], ["i", "j", "product"])

    rows = vectors.select(column).mapInArrow(multiply, "i long, j long, product double")
    found = rows.groupBy("i", "j").agg(F.sum("product").alias("product")).toPandas()
    products = np.zeros((length, length), EXTENDED)
    products[found["i"], found["j"]] = found["product"]
    rest = (sums - n * centre).astype(EXTENDED) / n  # what rounding the mean left, under 1
    return products / n - np.outer(rest, rest)


def learn_whitening(vectors: DataFrame, column: str, components: int = 8) -> Whitening:
    """The whitening of a column of arrays of whole numbers, without null entries.

    All vectors of the most common length count, null ones and others don't. Only components in
    which the vectors vary are returned, so there may be fewer than ``components``, and none for
    equal vectors or without any.
    """
    vectors = vectors.where(F.size(column) > 0)
    length = common_length(vectors, column)
    vectors = vectors.where(F.size(column) == length)
    n, sums = sums_of(vectors, column, length)
    if not n:
        return Whitening(0, sums, np.zeros((length, 0)), np.zeros(0), 0.0)
    spread = covariance(vectors, column, n, sums)
    values, x = eigenvectors(spread)
    kept = int((values[:components] > LEAST_VARIANCE * values[0]).sum()) if values[0] > 0 else 0
    weights = (x[:, :kept] / np.sqrt(values[:kept])).astype(np.float64)
    exact = weights.astype(EXTENDED)
    error = np.abs(exact.T @ spread @ exact - np.eye(kept, dtype=EXTENDED)).max(initial=0)
    return Whitening(n, sums, weights, (values[:kept] / np.trace(spread)).astype(np.float64) if kept else np.zeros(0), float(error))


def whiten(vectors: DataFrame, column: str, model: Whitening) -> DataFrame:
    """Add ``whitened``, each vector's components, and ``deviation``, how far it lies from the mean.

    ``deviation`` is the exact sum over dimensions of (n * x - sum) squared, null beyond 64 bits.
    Both replace columns of the input with these names. They are null for a null vector and for one
    of another length than those learned from.
    """
    n, sums, weights = model.n, model.sums, model.weights
    length, centre = len(sums), (2 * sums + n) // max(1, 2 * n)
    rest = (sums - n * centre) / max(1, n)

    @F.arrow_udf("struct<whitened: array<double>, deviation: long>")
    def project(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            there = batch.is_valid().to_numpy(zero_copy_only=False)
            x = matrix(batch.drop_null(), length) if length else np.zeros((there.sum(), 0), np.int64)
            components = ((x - centre) - rest) @ weights
            off = n * x - sums
            far = (off.astype(np.float64) ** 2).sum(1) >= 2.0**63
            ends = np.concatenate([[0], np.cumsum(there * weights.shape[1])]).astype(np.int32)
            deviation, missing = np.zeros(len(there), np.int64), ~there
            deviation[there], missing[there] = (off * off).sum(1), far
            yield pa.StructArray.from_arrays([
                pa.ListArray.from_arrays(pa.array(ends), pa.array(components.ravel()), mask=pa.array(~there)),
                pa.array(deviation, mask=missing),
            ], ["whitened", "deviation"])

    found = vectors.withColumn("_white", project(F.when(F.size(column) == length, F.col(column))))
    return found.withColumns({"whitened": F.col("_white.whitened"), "deviation": F.col("_white.deviation")}).drop("_white")
