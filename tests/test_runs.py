"""Runs of ordered rows against plain windows, with one group that holds a third of all rows."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from eventkeel.operators.runs import TASK, _in_order, number_runs, with_previous


def rows(spark):
    group = F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 50 == 1, None).otherwise(F.concat(F.lit("g"), F.col("id") % 20))
    return spark.range(4000).select(group.alias("g"), ((F.col("id") * 7919) % 4001).alias("t"), ((F.col("id") * 31) % 4).alias("v"))


def as_rows(frame):
    return sorted(map(str, frame.collect()))


def test_previous_row_and_runs_match_plain_windows(spark):
    window = Window.partitionBy("g").orderBy("t")
    before = F.lag("v").over(window)
    expected = rows(spark).withColumn("before", before)
    got = with_previous(spark, rows(spark), ["g"], ["t"], ["v"], partitions=16)
    assert as_rows(got.select("g", "t", "v", F.col("previous.v").alias("before"))) == as_rows(expected)

    starts = F.when(F.lag("t").over(window).isNull() | (F.col("v") != before), 1).otherwise(0)
    expected = rows(spark).withColumn("_s", starts).withColumn("run", F.sum("_s").over(window)).drop("_s")
    runs = number_runs(spark, rows(spark), ["g"], ["t"], ["v"], lambda last: F.col("v") != last["v"], partitions=16)
    assert as_rows(runs) == as_rows(expected)


def test_a_run_may_cover_many_tasks(spark):
    one = number_runs(spark, rows(spark), ["g"], ["t"], ["v"], lambda last: F.lit(False), partitions=16)
    assert [r.run for r in one.select("run").distinct().collect()] == [1]


def test_a_hot_group_is_spread_over_tasks(spark):
    sizes = _in_order(spark, rows(spark), ["g"], ["t"], 16).groupBy(TASK).agg(F.count("*").alias("n"), F.count_if(F.col("g") == "hot").alias("hot"))
    found = sizes.collect()
    assert sum(r.hot > 0 for r in found) >= 4 and max(r.n for r in found) < 4000 / 6


def test_no_rows(spark):
    assert number_runs(spark, rows(spark).limit(0), ["g"], ["t"], ["v"], lambda last: F.lit(True)).count() == 0
