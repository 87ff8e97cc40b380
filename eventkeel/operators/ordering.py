"""Ordering: first rows, n rows, and positions within groups without one-task groups.

A window ``row_number() OVER (PARTITION BY g ORDER BY ...)`` sorts each group inside one
task, so a group holding a third of the rows would land in a single task.
:func:`position_within_groups` instead range-partitions on the whole sort key, which splits
a large group over many tasks, numbers rows inside each task, and adds per-task offsets
from a small table of counts.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from eventkeel.session import shared_dir


def first_row(df: DataFrame, order: list[str]) -> DataFrame:
    """One row; which is open, so the smallest by ``order`` is returned to make it repeat."""
    return df.orderBy(*order).limit(1)


def take_n(df: DataFrame, n: int, order: list[str]) -> DataFrame:
    """``n`` rows (not the largest n); ordered by ``order`` so the answer repeats (a top-n, no full sort)."""
    return df.orderBy(*order).limit(n)


def position_within_groups(
    spark: SparkSession,
    df: DataFrame,
    groups: list[str],
    order: list[Column],
    name: str = "position",
    partitions: int | None = None,
) -> DataFrame:
    """Add a 1-based position per group by ``order`` (which must make rows distinct).

    Steps: range-partition and sort by (groups, order); checkpoint so the partition index
    and row number are fixed; count rows per (task, group), a table no larger than the
    number of groups plus tasks; prefix-sum those counts per group; join back.
    """
    shared_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g) for g in groups] + list(order)
    ranged = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    tagged = ranged.select(
        "*", F.spark_partition_id().alias("_task"), F.monotonically_increasing_id().alias("_row")
    ).checkpoint(eager=True)
    per_task = tagged.groupBy("_task", *groups).agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    before = Window.partitionBy(*groups).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_task.select(
        "_task", *groups, "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    ).checkpoint(eager=True)
    offsets = offsets.select("_first", "_offset", *[F.col(c).alias(f"_key_{c}") for c in ("_task", *groups)])
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_key_{c}")) for c in ("_task", *groups)])
    joined = tagged.join(offsets, same)
    position = (F.col("_offset") + F.col("_row") - F.col("_first") + F.lit(1)).cast("bigint")
    return joined.select(*df.columns, position.alias(name))
