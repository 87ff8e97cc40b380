"""Counts per arrival interval, right wherever the stream's micro-batches are cut.

A micro-batch may hold only part of an interval. Each one therefore stores its own partial
counts under its write id, and readers add them up. A retried micro-batch has the same write
id and replaces its earlier parts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def interval_totals(parts: DataFrame, amount: str, *keys: str) -> DataFrame:
    """``amount`` per interval and key, over all micro-batches that held part of the interval."""
    return parts.groupBy("batch_start", *keys).agg(F.sum(amount).alias(amount))


def last_totals(parts: DataFrame, amount: str, key: str) -> DataFrame:
    """Each key's total in the last interval that contains it."""
    last = F.max(F.struct("batch_start", amount))[amount].alias(amount)
    return interval_totals(parts, amount, key).groupBy(key).agg(last)
