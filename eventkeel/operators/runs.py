"""Runs of ordered rows within groups: the row before, and numbered stretches between breaks.

A window over a whole group would sort a group with a third of all rows in one task. Here rows
are range-partitioned by group and order together, which spreads such a group over many tasks.
Each task then looks at its own rows only. What it misses is the end of the task before it, and
that is one row per task, so a table no longer than the number of partitions joins the pieces.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventkeel.session import shared_dir

TASK, ROW = "_task", "_row"


def _in_order(spark: SparkSession, rows: DataFrame, groups: list[str], order: list[str], partitions: int | None) -> DataFrame:
    """The rows in order over all tasks, with the number of each row's task and a rising row number."""
    shared_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = rows.repartitionByRange(n, *groups, *order).sortWithinPartitions(*groups, *order)
    return ranged.select("*", F.spark_partition_id().alias(TASK), F.monotonically_increasing_id().alias(ROW)).checkpoint(eager=True)


def _with_last_of_earlier_task(rows: DataFrame, groups: list[str], value: Column) -> DataFrame:
    """Add ``_edge``: the groups and ``value`` of the last row before each row's task (one row per task is joined)."""
    ends = rows.groupBy(TASK).agg(F.max_by(F.struct(*groups, value.alias("_value")), ROW).alias("_edge"))
    earlier = ends.select(TASK, F.lag("_edge").over(Window.orderBy(TASK)).alias("_edge"))
    return rows.join(F.broadcast(earlier), TASK)


def _continues(groups: list[str]) -> Column:
    """Whether the earlier task ended in this row's group."""
    same = reduce(and_, [F.col(g).eqNullSafe(F.col(f"_edge.{g}")) for g in groups])
    return F.col("_edge").isNotNull() & same


def _piece(groups: list[str]) -> Window:
    """The rows of one group inside one task."""
    return Window.partitionBy(TASK, *groups).orderBy(ROW)


def _with_previous(rows: DataFrame, groups: list[str], columns: list[str], name: str) -> DataFrame:
    here = F.struct(*columns)
    edged = _with_last_of_earlier_task(rows, groups, here)
    before = F.coalesce(F.lag(here).over(_piece(groups)), F.when(_continues(groups), F.col("_edge._value")))
    return edged.select(*rows.columns, before.alias(name))


def with_previous(spark: SparkSession, rows: DataFrame, groups: list[str], order: list[str], columns: list[str],
                  name: str = "previous", partitions: int | None = None) -> DataFrame:
    """Add a struct of ``columns`` of the row before, by ``order`` within ``groups``; null for a group's first row.

    Nulls in ``groups`` are a group of their own. Rows that tie in ``order`` follow each other in no stated order.
    """
    ordered = _in_order(spark, rows, groups, order, partitions)
    return _with_previous(ordered, groups, columns, name).drop(TASK, ROW)


def number_runs(spark: SparkSession, rows: DataFrame, groups: list[str], order: list[str], columns: list[str],
                breaks: Callable[[Column], Column], name: str = "run", partitions: int | None = None) -> DataFrame:
    """Number the runs of each group from 1; a run ends before each row for which ``breaks`` holds.

    ``breaks`` is given the struct of ``columns`` of the row before and says whether the current
    row starts a new run; a group's first row always does, and null counts as no.
    """
    ordered = _in_order(spark, rows, groups, order, partitions)
    previous = _with_previous(ordered, groups, columns, "_previous")
    starts = F.col("_previous").isNull() | F.coalesce(breaks(F.col("_previous")), F.lit(False))
    counted = previous.select(*ordered.columns, F.sum(starts.cast("bigint")).over(_piece(groups)).alias("_starts")).checkpoint(eager=True)
    # A group's runs in earlier tasks: those tasks all end in this group, so their last rows hold the counts.
    ends = counted.groupBy(TASK).agg(F.max_by(F.struct(*groups, "_starts"), ROW).alias("_edge"))
    so_far = F.sum("_edge._starts").over(Window.partitionBy(*[F.col(f"_edge.{g}") for g in groups]).orderBy(TASK))
    totals = ends.select(TASK, F.struct(*[F.col(f"_edge.{g}").alias(g) for g in groups], so_far.alias("_value")).alias("_edge"))
    earlier = totals.select(TASK, F.lag("_edge").over(Window.orderBy(TASK)).alias("_edge"))
    joined = counted.join(F.broadcast(earlier), TASK)
    before = F.when(_continues(groups), F.col("_edge._value")).otherwise(F.lit(0))
    return joined.select(*rows.columns, (F.col("_starts") + before).alias(name))
