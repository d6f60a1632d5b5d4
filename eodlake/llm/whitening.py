"""Whitens vectors of integers: their components become uncorrelated, each of variance one.

The scatter of the centred vectors is summed exactly. Its pivoted Cholesky factor is then turned by one-sided Jacobi
rotations until its columns are orthogonal: their squared norms are the eigenvalues of the covariance, and the
columns scaled to length one its eigenvectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

COMPONENTS = 32
ROWS = 4_096
#: Products of two numbers of so many bits, summed over ROWS vectors, fit a double exactly.
BITS = 20
EPSILON = np.finfo(float).eps
MOST_SWEEPS = 40


@dataclass(frozen=True)
class Whitening:
    """What fit() learns: number and exact sums of the vectors, eigenvalues, and components as columns."""

    count: int
    sums: tuple[int, ...]
    eigenvalues: np.ndarray
    components: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        return self.eigenvalues / self.total_variance

    @property
    def centre(self) -> np.ndarray:
        """Mean of the vectors, rounded to integers."""
        return np.array([_rounded(total, self.count) for total in self.sums], np.int64)

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """The vectors without their mean."""
        rest = [(total - self.count * int(middle)) / self.count for total, middle in zip(self.sums, self.centre)]
        return (vectors - self.centre).astype(float) - np.array(rest)

    def whitened(self, vectors: np.ndarray) -> np.ndarray:
        return self.centred(vectors) @ (self.components / np.sqrt(self.eigenvalues))

    def deviations(self, vectors: np.ndarray) -> list[int | None]:
        """Squared distance of each vector from the mean, times the square of the number of vectors; exact.

        What doesn't fit a long is null.
        """
        rest = np.array([total - self.count * int(middle) for total, middle in zip(self.sums, self.centre)], object)
        parts = vectors - self.centre
        largest = self.count * (int(np.abs(parts).max(initial=0)) + 1)
        if largest**2 * max(len(self.sums), 1) < 2**63:
            return ((parts * self.count - rest.astype(np.int64))**2).sum(axis=1).tolist()
        exact = ((parts.astype(object) * self.count - rest)**2).sum(axis=1)
        return [value if value < 2**63 else None for value in exact]


def _rounded(total: int, count: int) -> int:
    return (2 * total + count) // (2 * count)


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Blocks of rows, and the vectors of their last column."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            part = batch.slice(start, ROWS)
            yield part, part.column(part.num_columns - 1).flatten().to_numpy().reshape(part.num_rows, -1)


def _products(vectors: np.ndarray) -> np.ndarray:
    """Exact sums of the products of all pairs of columns, as Python integers."""
    parts = []
    while np.abs(vectors).max(initial=0) >= 1 << BITS:
        parts.append((vectors & ((1 << BITS) - 1)).astype(float))
        vectors = vectors >> BITS
    parts.append(vectors.astype(float))
    total = np.zeros((vectors.shape[1],) * 2, object)
    for i, left in enumerate(parts):
        for j, right in enumerate(parts):
            total += (left.T @ right).astype(np.int64).astype(object) * (1 << BITS * (i + j))
    return total


def _totals(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> list:
    """Sums over all vectors of what measure gives for a block of them; tasks send one row a number."""
    to_arrow = (lambda total: pa.array([Decimal(int(x)) for x in total], pa.decimal128(38, 0))) if kind != "double" else pa.array

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for _, matrix in _matrices(batches):
            found = measure(matrix).ravel()
            total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), to_arrow(total)], ["at", "value"])

    sums = vectors.select("vector").mapInArrow(task, f"at int, value {kind}").groupBy("at").agg(F.sum("value").alias("value"))
    return [row.value for row in sums.orderBy("at").collect()]


def cholesky(matrix: np.ndarray) -> np.ndarray:
    """A factor L with L @ L.T = matrix, taking the row of the largest remaining variance next.

    It has as many columns as the matrix has independent ones. Rows stay in place, so L is triangular but for their order.
    """
    rest, columns = matrix.copy(), []
    least = np.trace(matrix) * len(matrix) * EPSILON
    while len(columns) < len(matrix):
        pivot = int(np.argmax(np.diag(rest)))
        if rest[pivot, pivot] <= least:
            break
        column = rest[:, pivot] / np.sqrt(rest[pivot, pivot])
        rest -= np.outer(column, column)
        rest[pivot, :] = rest[:, pivot] = 0
        columns.append(column)
    return np.stack(columns, axis=1) if columns else np.zeros((len(matrix), 0))


def orthogonal(factor: np.ndarray) -> np.ndarray:
    """The factor turned by Jacobi rotations of two columns each, until all columns are orthogonal.

    In each round every column has another partner, and all pairs turn at once.
    """
    columns = factor.copy()
    count = columns.shape[1]
    order = np.arange(count + count % 2)
    for _ in range(MOST_SWEEPS):
        turned = False
        for _ in range(len(order) - 1):
            left, right = order[:len(order) // 2], order[len(order) // 2:][::-1]
            real = (left < count) & (right < count)
            left, right = left[real], right[real]
            a, b = columns[:, left], columns[:, right]
            norm_a, norm_b, both = (a * a).sum(0), (b * b).sum(0), (a * b).sum(0)
            turn = np.abs(both) > 4 * EPSILON * np.sqrt(norm_a * norm_b)
            if turn.any():
                turned = True
                half = (norm_b - norm_a) / np.where(turn, 2 * both, 1)
                tangent = np.where(turn, np.where(half < 0, -1, 1) / (np.abs(half) + np.sqrt(1 + half * half)), 0)
                cosine = 1 / np.sqrt(1 + tangent * tangent)
                columns[:, left] = cosine * (a - tangent * b)
                columns[:, right] = cosine * (b + tangent * a)
            order = np.concatenate([order[:1], order[-1:], order[1:-1]])
        if not turned:
            break
    return columns


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening:
    """Learns the whitening of all vectors: at most so many components, those of the largest variance first.

    vectors has a column vector, an array of longs without nulls. Arrays of different lengths are an error. Without
    vectors, or if all are equal, there are no components.
    """
    sizes = vectors.agg(F.count("*").alias("count"), F.min(F.size("vector")).alias("least"), F.max(F.size("vector")).alias("most")).first()
    if sizes["least"] != sizes["most"]:
        raise ValueError(f"vectors have {sizes['least']} to {sizes['most']} components, not the same number")
    count, width = sizes["count"], sizes["least"] or 0
    if not width:
        return Whitening(count, (), np.zeros(0), np.zeros((0, 0)), 0.0)
    sums = [int(x) for x in _totals(vectors, lambda matrix: matrix.astype(object).sum(axis=0), "decimal(38,0)")]
    centre = np.array([_rounded(total, count) for total in sums], np.int64)
    rest = np.array([total - count * int(middle) for total, middle in zip(sums, centre)], object)
    upper = np.triu_indices(width)
    products = _totals(vectors, lambda matrix: _products(matrix - centre)[upper], "decimal(38,0)")
    covariance = np.zeros((width, width))
    # The centre is rounded; what it leaves of the mean is taken off exactly, before anything becomes a double.
    covariance[upper] = [(count * int(value) - rest[i] * rest[j]) / count**2 for value, i, j in zip(products, *upper)]
    covariance = np.triu(covariance) + np.triu(covariance, 1).T
    turned = orthogonal(cholesky(covariance))
    eigenvalues = (turned * turned).sum(axis=0)
    first = np.argsort(-eigenvalues, kind="stable")[:components]
    return Whitening(count, tuple(sums), eigenvalues[first], turned[:, first] / np.sqrt(eigenvalues[first]), float(np.trace(covariance)))


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """Largest difference between the covariance of the whitened vectors and the identity."""
    width = len(model.eigenvalues)
    if not width:
        return 0.0

    def moments(matrix: np.ndarray) -> np.ndarray:
        found = model.whitened(matrix)
        return np.concatenate([found.sum(axis=0), (found.T @ found).ravel()])

    totals = np.array(_totals(vectors, moments, "double")) / model.count
    mean, products = totals[:width], totals[width:].reshape(width, width)
    return float(np.abs(products - np.outer(mean, mean) - np.eye(width)).max())


def whiten(vectors: DataFrame, model: Whitening, *more: Column) -> DataFrame:
    """Whitened vectors, with the columns `more` before them.

    Adds deviation (the squared distance from the mean, times the square of the number of vectors, exact; null if it
    doesn't fit a long) and whitened (an array of doubles, one a component).
    """
    free_name = max(["vector", *vectors.select(*more).columns], key=len) + "_"
    chosen = vectors.select(*more, F.col("vector").alias(free_name))
    schema = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in chosen.schema[:-1])

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, matrix in _matrices(batches):
            found = model.whitened(matrix)
            starts = np.arange(len(found) + 1, dtype=np.int32) * found.shape[1]
            yield pa.RecordBatch.from_arrays(
                [*part.columns[:-1], pa.array(model.deviations(matrix), pa.int64()),
                 pa.ListArray.from_arrays(pa.array(starts), pa.array(found.ravel()))],
                [*part.schema.names[:-1], "deviation", "whitened"])

    return chosen.mapInArrow(task, f"{schema}{', ' if schema else ''}deviation long, whitened array<double>")
