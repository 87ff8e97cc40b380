"""Temperature estimates: how good they are, that held-out days stay unseen, and sparse stations."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from eventkeel.operators.regression import fit_linear
from eventkeel.plans import weather

SCHEMA = ("wsid string, year int, month int, day int, hour int, temperature double, dewpoint double, pressure double, "
          "wind_speed double")


def test_estimates_beat_the_monthly_mean_on_held_out_days(spark, sf001):
    got = weather.job_fill_missing_temperatures(spark, sf001)
    readings = weather.weather(spark, sf001).where("temperature <> 999.9 AND day <> 15")
    plain = readings.groupBy("wsid", "year", "month").agg(F.avg("temperature").alias("plain"))
    judged = got.where("kind = 'held_out'").join(plain, ["wsid", "year", "month"])
    ours, theirs, n = judged.agg(F.avg(F.abs(F.col("estimate") - F.col("actual"))), F.avg(F.abs(F.col("plain") - F.col("actual"))), F.count("*")).first()
    assert n >= 100 and ours <= 0.8 * theirs
    assert got.where("estimate IS NULL OR isnan(estimate)").count() == 0
    hours = weather.weather(spark, sf001).groupBy(*weather.HOUR).agg(F.max(F.col("temperature") != 999.9).alias("known"))
    assert got.where("kind = 'missing'").count() == hours.where("known IS NOT TRUE").count()


def test_held_out_temperatures_change_no_estimate(spark, sf001):
    readings = weather.weather(spark, sf001)
    other = readings.withColumn("temperature", F.when((F.col("day") == 15) & (F.col("temperature") != 999.9), F.lit(-80.0)).otherwise(F.col("temperature")))
    one, two = (weather.estimate_temperatures(spark, r).select(*weather.HOUR, F.round("estimate", 6)) for r in (readings, other))
    assert one.exceptAll(two).count() == 0


def test_stations_without_temperatures_get_the_best_known_mean(spark):
    rows = [("a", 2025, 1, 1, 0, 10.0, None, None, None), ("a", 2025, 2, 1, 0, None, None, None, None), ("b", 2025, 1, 15, 0, 99.0, 1.0, 1.0, 1.0)]
    got = {r.wsid + str(r.month): r.estimate for r in weather.estimate_temperatures(spark, spark.createDataFrame(rows, SCHEMA)).collect()}
    assert all(math.isclose(v, 10.0) for v in got.values()) and len(got) == 3
    assert weather.estimate_temperatures(spark, spark.createDataFrame([], SCHEMA)).count() == 0


def test_weights_match_numpy(spark):
    draw = np.random.default_rng(3)
    x = draw.standard_normal((200, 3))
    y = x @ [1.5, -2.0, 0.0] + draw.standard_normal(200) * 0.1
    rows = spark.createDataFrame([(*map(float, a), float(b)) for a, b in zip(x, y)] + [(None, 1.0, 1.0, 1.0)], "a double, b double, c double, y double")
    got = fit_linear(rows, F.col("y"), [F.col("a"), F.col("b"), F.col("c")])
    assert np.allclose(got, np.linalg.lstsq(x, y, rcond=None)[0])
