"""Least squares on tables of any size: one pass of sums, a small system to solve, a column to predict with."""

from __future__ import annotations

from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_linear(rows: DataFrame, target: Column, predictors: list[Column]) -> list[float]:
    """Weights of the predictors for the target, with least squared error over the rows where all are known.

    There is no constant term: pass centred columns. Predictors that repeat each other share
    their weight, and without rows all weights are 0.
    """
    columns = [*predictors, target]
    known = reduce(lambda a, b: a & b, [c.isNotNull() for c in columns])
    products = [F.sum(a * b) for i, a in enumerate(columns) for b in columns[i:]]
    sums = iter(rows.where(known).agg(*products).first())
    table = np.zeros((len(columns), len(columns)))
    for i in range(len(columns)):
        for j in range(i, len(columns)):
            table[i, j] = table[j, i] = next(sums) or 0.0
    return np.linalg.lstsq(table[:-1, :-1], table[:-1, -1], rcond=None)[0].tolist()


def predict_linear(predictors: list[Column], weights: list[float]) -> Column:
    """The fitted value; an unknown predictor counts as its mean, 0."""
    return reduce(add, [F.coalesce(column, F.lit(0.0)) * F.lit(weight) for column, weight in zip(predictors, weights)])
