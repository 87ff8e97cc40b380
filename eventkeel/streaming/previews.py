"""Previews of a stream: the first rows of each arrival interval, kept in a table and printed."""

from __future__ import annotations

import sys
from collections.abc import Iterable
from typing import TextIO

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from eventkeel.operators import keyed

PREVIEW_ROWS = 10
SHOWN_CHARACTERS = 100


def first_rows(rows: DataFrame, order: list[str]) -> DataFrame:
    """Up to PREVIEW_ROWS rows of each interval; each task drops the others before the shuffle."""
    place = F.row_number().over(Window.partitionBy("batch_start").orderBy(*order))
    return rows.withColumn("_place", place).where(F.col("_place") <= PREVIEW_ROWS).drop("_place")


def print_rows(rows: Iterable[Row], file: TextIO | None = None) -> None:
    """Print one line per row, to standard error unless ``file`` is given."""
    for row in rows:
        print(*(str(value)[:SHOWN_CHARACTERS] for value in row), sep=" | ", file=file or sys.stderr)


def keep_preview(spark: SparkSession, table: keyed.KeyedTable, rows: DataFrame, order: list[str], write_id: int, show: bool) -> None:
    """Store the first rows of each interval of a micro-batch and, with ``show``, print them to standard error.

    A micro-batch may hold any number of intervals, so the tasks print them: on a cluster they
    are in the executors' logs, and none passes through the driver.
    """
    keyed.upsert(spark, table, first_rows(rows, order).select(*table.columns), write_id=write_id, unique=True)
    if show:
        kept = spark.table(table.log).where(F.col(keyed.WRITE) == write_id).select(*table.columns)
        kept.sortWithinPartitions("batch_start", *order).foreachPartition(print_rows)


def preview_sizes(spark: SparkSession, table: keyed.KeyedTable, order: list[str]) -> DataFrame:
    """How many rows each interval's preview has; an interval cut by micro-batches keeps the first rows of all of them."""
    shown = keyed.read_keyed(spark, table).select("batch_start", *order).distinct()
    return first_rows(shown, order).groupBy("batch_start").agg(F.count(F.lit(1)).cast("int").alias("preview_rows"))
