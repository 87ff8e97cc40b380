"""Whitening of embeddings: directions of greatest variance, each scaled to variance one.

The vectors are put on a grid of whole numbers and each distinct one counts once, so copies do
not bend the directions, and sums are exact. Every task reduces its centred rows to one
triangular factor, block by block; factors are reduced in the same way until a few are left.
The covariance matrix is never formed, which would square the rounding errors. Singular
values and vectors of the last factor give the directions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventkeel.llm.bidiagonal import EPS, right_vectors
from eventkeel.llm.tables import stored

GRID = 256
FACTORS_AT_ONCE = 16
BLOCK_ROWS = 4096
LONG_LIMIT = 9.2e18


@dataclass(frozen=True)
class Whitening:
    """What :func:`fit_whitening` learned: ``n`` distinct vectors, their sums, and for each direction its unit vector and variance."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float

    def centred(self, grid: np.ndarray) -> np.ndarray:
        """Grid vectors minus their mean; whole parts are subtracted first, exactly."""
        whole, rest = np.divmod(self.sums, self.n)
        return (grid - whole) - rest / self.n

    def project(self, grid: np.ndarray) -> np.ndarray:
        return self.centred(grid) @ self.directions.T / np.sqrt(self.variances)


def on_grid(vector: Column) -> Column:
    """The vector as whole numbers, GRID steps to a unit; null if it is null or holds a null or non-finite entry."""
    fine = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(fine, F.transform(vector, lambda c: F.floor(c.cast("double") * GRID)))


def _rows(column: pa.ListArray, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _reducer(width: int, rows_of: Callable[[pa.RecordBatch], np.ndarray]) -> Callable:
    """One triangular factor for all rows of a task, taken in block by block."""
    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factor = np.zeros((0, width))
        for batch in batches:
            rows = rows_of(batch)
            for at in range(0, len(rows), BLOCK_ROWS):
                factor = np.linalg.qr(np.vstack([factor, rows[at: at + BLOCK_ROWS]]), mode="r")
        if len(factor):
            yield pa.record_batch([pa.array([factor.ravel()], pa.list_(pa.float64()))], ["factor"])
    return reduce


def triangular_factor(grid: DataFrame, model: Whitening) -> np.ndarray:
    """The triangular factor R of all centred rows; it has their covariance: R'R / n."""
    width = len(model.sums)
    factors = stored(grid.mapInArrow(_reducer(width, lambda b: model.centred(_rows(b.column("x"), width))), "factor array<double>"), "factors")
    stacked = _reducer(width, lambda b: _rows(b.column("factor"), width))
    while (count := factors.count()) > FACTORS_AT_ONCE:
        factors = stored(factors.repartition(-(-count // FACTORS_AT_ONCE)).mapInArrow(stacked, "factor array<double>"), "factors")
    parts = [np.array(row.factor).reshape(-1, width) for row in factors.collect()]
    square = np.zeros((width, width))
    found = np.linalg.qr(np.vstack(parts), mode="r")
    square[: len(found)] = found
    return square


def _identity_error(grid: DataFrame, model: Whitening) -> float:
    """Largest difference between the whitened vectors' covariance and the identity, from one summary per task."""
    width, k = len(model.sums), len(model.directions)

    def merged(a: tuple, b: tuple) -> tuple:
        n, shift = a[0] + b[0], b[1] - a[1]
        return n, a[1] + shift * (b[0] / n), a[2] + b[2] + np.outer(shift, shift) * (a[0] * b[0] / n)

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = 0, np.zeros(k), np.zeros((k, k))
        for batch in batches:
            if batch.num_rows:
                white = model.project(_rows(batch.column("x"), width))
                apart = white - white.mean(axis=0)
                state = merged(state, (len(white), white.mean(axis=0), apart.T @ apart))
        if state[0]:
            yield pa.record_batch([pa.array([state[0]]), pa.array([state[1]], pa.list_(pa.float64())),
                                   pa.array([state[2].ravel()], pa.list_(pa.float64()))], ["n", "mean", "apart"])

    state = 0, np.zeros(k), np.zeros((k, k))
    for row in grid.mapInArrow(summarise, "n bigint, mean array<double>, apart array<double>").collect():
        state = merged(state, (row.n, np.array(row.mean), np.array(row.apart).reshape(k, k)))
    return float(np.abs(state[2] / state[0] - np.eye(k)).max())


def fit_whitening(vectors: DataFrame, vector_col: str = "embedding", count: int = 4) -> Whitening | None:
    """Learn the ``count`` directions of greatest variance from each distinct vector once.

    Vectors that are null or empty, or hold a null or non-finite entry, take no part, nor do
    vectors of another length than the most frequent one. Directions without variance cannot be
    scaled and are left out, so few distinct vectors give fewer directions. Without any vector
    the result is None. Other columns are not read.
    """
    grid = stored(vectors.select(on_grid(F.col(vector_col)).alias("x")).where(F.size("x") > 0).distinct(), "grid-vectors")
    common = grid.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if not common:
        return None
    width, n = common["width"], common["count"]
    grid = grid.where(F.size("x") == width)
    sums = {r["pos"]: r["total"] for r in grid.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col").alias("total")).collect()}
    model = Whitening(n, np.array([sums[i] for i in range(width)], np.int64), np.zeros((0, width)), np.zeros(0), 0.0, 0.0)
    squares, directions = right_vectors(triangular_factor(grid, model), count)
    real = squares[:count] > squares[0] * (EPS * max(width, n)) ** 2
    if not real.any():
        return model
    model = Whitening(n, model.sums, directions[real], squares[:count][real] / n, float(squares.sum()) / n, 0.0)
    return Whitening(n, model.sums, model.directions, model.variances, model.total_variance, _identity_error(grid, model))


def whiten(vectors: DataFrame, model: Whitening | None, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Project every usable vector on the model's directions: ``id``, ``whitened`` and ``deviation``.

    ``deviation`` is the squared distance to the mean, times n squared, as an exact number; null
    where it does not fit 64 bits. Vectors that the fit would leave out are left out. Copies and
    repeated ids each have their row.
    """
    schema = "id bigint, whitened array<double>, deviation bigint"
    if model is None:
        return vectors.sparkSession.createDataFrame([], schema)
    width = len(model.sums)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grid = _rows(batch.column("x"), width)
            apart = model.n * grid - model.sums
            rough = ((model.n * grid.astype(float) - model.sums) ** 2).sum(axis=1)
            white = model.project(grid)
            yield pa.record_batch([batch.column("id"), pa.array(list(white), pa.list_(pa.float64())),
                                   pa.array((apart ** 2).sum(axis=1), mask=rough >= LONG_LIMIT)], ["id", "whitened", "deviation"])

    grid = vectors.select(F.col(id_col).cast("bigint").alias("id"), on_grid(F.col(vector_col)).alias("x")).where(F.size("x") == width)
    return grid.mapInArrow(project, schema)
