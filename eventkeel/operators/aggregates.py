"""Aggregations: counts, arg-max rows, grouped counts, summary statistics and sketches.

Every aggregate here is a built-in that Spark splits into a partial (map-side) and a final
step, so a key holding a large share of the rows is combined before the shuffle, and
nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventkeel.functions.text import java_split, words


def agg_count(df: DataFrame, name: str = "row_count") -> DataFrame:
    """One row: the number of rows, nulls included."""
    return df.agg(F.count(F.lit(1)).alias(name))


def agg_max_row(df: DataFrame, value: str, tie_break: list[str] | None = None) -> DataFrame:
    """The whole row with the largest non-null ``value`` (no row if all are null).

    Ties go to the smallest ``tie_break`` columns so the answer repeats. Planned as a
    top-1 (``TakeOrderedAndProject``): each task keeps one row, no full sort.
    """
    order = [F.col(value).desc()] + [F.col(c).asc() for c in (tie_break or [])]
    return df.where(F.col(value).isNotNull()).orderBy(*order).limit(1)


def count_by_key(df: DataFrame, key: str, name: str = "count") -> DataFrame:
    """Occurrences of each key value."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def group_count(df: DataFrame, groups: list[str], counted: str, name: str) -> DataFrame:
    """Per group (nulls form their own groups), the number of non-null ``counted`` values."""
    return df.groupBy(*groups).agg(F.count(F.col(counted)).alias(name))


def summary_stats(df: DataFrame, value: str, groups: list[str] | None = None) -> DataFrame:
    """Count, mean, population standard deviation, maximum and minimum of ``value``.

    Nulls are skipped; with no values ``n`` is 0 and the rest null. ``stddev_pop`` merges
    partial moments, so the result does not depend on partitioning.
    """
    stats = [
        F.count(F.col(value)).alias("n"),
        F.avg(value).alias("mean"),
        F.stddev_pop(value).alias("stdev"),
        F.max(value).alias("max"),
        F.min(value).alias("min"),
    ]
    return df.groupBy(*groups).agg(*stats) if groups else df.agg(*stats)


def java_tokens(df: DataFrame, line: str = "value", keep: list[str] | None = None) -> DataFrame:
    """One row per token with Java split rules: ``position`` (1-based) and ``token``."""
    cols = [F.col(c) for c in (keep or [])]
    return df.select(*cols, F.posexplode(java_split(line)).alias("position", "token")).withColumn(
        "position", F.col("position") + 1
    )


def word_rows(df: DataFrame, line: str = "value", name: str = "word") -> DataFrame:
    """One row per non-empty token of every line."""
    return df.select(F.explode(words(line)).alias(name))


def word_counts(df: DataFrame, line: str = "value", name: str = "word", count: str = "count") -> DataFrame:
    """Occurrences of each non-empty token over all lines."""
    return count_by_key(word_rows(df, line, name), name, count)


def approx_distinct(df: DataFrame, column: str, groups: list[str] | None = None, rsd: float = 0.01,
                    name: str = "distinct") -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null values, as a double (fixed-size state per group)."""
    estimate = F.approx_count_distinct(column, rsd).cast("double").alias(name)
    return df.groupBy(*groups).agg(estimate) if groups else df.agg(estimate)


def approx_quantiles(df: DataFrame, value: str, groups: list[str], probabilities: dict[str, float],
                     accuracy: int = 10_000) -> DataFrame:
    """Greenwald-Khanna quantiles per group; each answer is a value present in the group.

    The rank error is at most ``1/accuracy`` of the group size, with bounded memory per group.
    """
    names = list(probabilities)
    packed = F.percentile_approx(value, [probabilities[n] for n in names], accuracy).alias("_q")
    return df.where(F.col(value).isNotNull()).groupBy(*groups).agg(packed).select(
        *groups, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)]
    )


def frequent_items(counts: DataFrame, item: str, count: str, support: float, name: str = "count_estimate") -> DataFrame:
    """Items whose count is at least ``support`` times the total of all counts.

    The total comes from a one-row aggregate joined back as a scalar (a broadcast of one
    row), so no value is brought to the driver.
    """
    total = counts.agg(F.sum(count).alias("_total"))
    return (
        counts.crossJoin(F.broadcast(total))
        .where(F.col(count) >= F.lit(support) * F.col("_total"))
        .select(F.col(item), F.col(count).cast("bigint").alias(name))
    )
