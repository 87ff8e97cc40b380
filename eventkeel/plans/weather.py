"""Jobs over hourly weather readings (``raw_weather_data``): temperature statistics.

Statistics skip null temperatures and keep every other value, repeated readings and the
999.9 missing-value marker included, as the stored table holds them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventkeel.operators import aggregates, filters
from eventkeel.operators.regression import fit_linear, predict_linear
from eventkeel.operators.runs import with_previous
from eventkeel.plans.common import load
from eventkeel.session import shared_dir

# A reading of this temperature means that the sensor gave none.
MISSING_TEMPERATURE = 999.9
# Temperatures of this day of each month are kept from the model and judge its estimates.
HELD_OUT_DAY = 15
HOUR = ["wsid", "year", "month", "day", "hour"]

STATS_SQL = "count(temperature) AS n, avg(temperature) AS mean, stddev_pop(temperature) AS stdev, " \
            "max(temperature) AS max, min(temperature) AS min"
SUMMARY_ORACLE_SQL = f"SELECT {STATS_SQL} FROM raw_weather_data"
BY_STATION_ORACLE_SQL = f"SELECT wsid, {STATS_SQL} FROM raw_weather_data GROUP BY wsid"
MONTHLY_ORACLE_SQL = f"SELECT wsid, year, month, {STATS_SQL} FROM raw_weather_data GROUP BY wsid, year, month"
DAILY_ORACLE_SQL = f"SELECT wsid, year, month, day, {STATS_SQL} FROM raw_weather_data GROUP BY wsid, year, month, day"
TYPED_ORACLE_SQL = "SELECT CAST(temperature AS DOUBLE) AS temperature FROM raw_weather_data"
BUSIEST_STATION_SQL = "(SELECT wsid FROM raw_weather_data GROUP BY wsid ORDER BY count(*) DESC, wsid LIMIT 1)"
STATION_ROWS_ORACLE_SQL = f"SELECT * FROM raw_weather_data WHERE wsid = {BUSIEST_STATION_SQL}"
STATION_STATS_ORACLE_SQL = f"""
SELECT 'all' AS scope, {STATS_SQL} FROM raw_weather_data
UNION ALL
SELECT {BUSIEST_STATION_SQL} AS scope, {STATS_SQL} FROM raw_weather_data WHERE wsid = {BUSIEST_STATION_SQL}
"""


def weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "raw_weather_data")


def busiest_station(readings: DataFrame) -> str | None:
    """The station with the most readings (smallest id on ties), the default station."""
    row = readings.groupBy("wsid").count().orderBy(F.col("count").desc(), F.col("wsid")).first()
    return row["wsid"] if row else None


def agg_summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, population deviation, max and min of every temperature."""
    return aggregates.summary_stats(weather(spark, data_dir), "temperature")


def project_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature alone, as a double column."""
    return filters.project_typed(weather(spark, data_dir), "temperature", "double")


def filter_key_equals(spark: SparkSession, data_dir: str, station: str | None = None) -> DataFrame:
    """Readings of one station (exact match); the busiest station when none is given."""
    readings = weather(spark, data_dir)
    return filters.filter_key_equals(readings, "wsid", station if station is not None else busiest_station(readings))


def station_stats(readings: DataFrame, station: str) -> DataFrame:
    """Two rows, scope ``all`` and scope ``station``, from one pass over the readings.

    The station's statistics are conditional aggregates (values outside the station become
    null and are skipped), so the table is scanned once.
    """
    here = F.when(F.col("wsid") == F.lit(station), F.col("temperature"))
    t = F.col("temperature")
    both = readings.agg(
        F.struct(F.lit("all").alias("scope"), F.count(t).alias("n"), F.avg(t).alias("mean"),
                 F.stddev_pop(t).alias("stdev"), F.max(t).alias("max"), F.min(t).alias("min")).alias("a"),
        F.struct(F.lit(station).alias("scope"), F.count(here).alias("n"), F.avg(here).alias("mean"),
                 F.stddev_pop(here).alias("stdev"), F.max(here).alias("max"), F.min(here).alias("min")).alias("s"),
    )
    return both.select(F.inline(F.array("a", "s")))


def job_station_stats(spark: SparkSession, data_dir: str, station: str | None = None) -> DataFrame:
    """Temperature statistics overall and for one station (the busiest when none is given)."""
    readings = weather(spark, data_dir)
    return station_stats(readings, station if station is not None else busiest_station(readings))


def station_stats_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature statistics per station."""
    return aggregates.summary_stats(weather(spark, data_dir), "temperature", ["wsid"])


def station_monthly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature statistics per station and calendar month."""
    return aggregates.summary_stats(weather(spark, data_dir), "temperature", ["wsid", "year", "month"])


def station_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature statistics per station and calendar day."""
    return aggregates.summary_stats(weather(spark, data_dir), "temperature", ["wsid", "year", "month", "day"])


def approx_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile per station (values present in the data)."""
    return aggregates.approx_quantiles(weather(spark, data_dir), "temperature", ["wsid"], {"p50": 0.5, "p95": 0.95})


def station_reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unbroken stretches of hours without a reading, between two readings of a station.

    A row counts as a reading even if all its measurements are null; rows whose date or hour
    does not exist are ignored.
    """
    start = F.try_make_timestamp(*[F.col(c) for c in ("year", "month", "day", "hour")], F.lit(0), F.lit(0), F.lit("UTC"))
    hours = weather(spark, data_dir).select("wsid", F.floor(F.unix_seconds(start) / 3600).alias("hour")).where("hour IS NOT NULL").distinct()
    paired = with_previous(spark, hours, ["wsid"], ["hour"], ["hour"])
    missing = F.col("hour") - F.col("previous.hour") - 1
    return paired.where(missing > 0).select(
        "wsid", F.timestamp_seconds((F.col("previous.hour") + 1) * 3600).alias("gap_start"),
        F.timestamp_seconds((F.col("hour") - 1) * 3600).alias("gap_end"), missing.alias("missing_hours"))


READING_GAPS_ORACLE_SQL = """
WITH dated AS (
  SELECT DISTINCT wsid, try_strptime(printf('%04d-%02d-%02d %02d', year, month, day, hour), '%Y-%m-%d %H') AS h
  FROM raw_weather_data WHERE hour BETWEEN 0 AND 23),
paired AS (SELECT wsid, h, lag(h) OVER (PARTITION BY wsid ORDER BY h) AS before FROM dated WHERE h IS NOT NULL)
SELECT wsid, (before + INTERVAL 1 HOUR)::TIMESTAMPTZ AS gap_start, (h - INTERVAL 1 HOUR)::TIMESTAMPTZ AS gap_end,
       date_diff('hour', before, h) - 1 AS missing_hours
FROM paired WHERE date_diff('hour', before, h) > 1
"""


def estimate_temperatures(spark: SparkSession, readings: DataFrame) -> DataFrame:
    """Estimate the temperature of every hour from its station's month and from what else was measured in that hour.

    An hour differs from its month's mean temperature about as its dew point, pressure and wind
    differ from theirs; the weights are fitted over all stations. Returns one row per hour with
    ``actual``, the mean usable temperature, and ``estimate``. No temperature of HELD_OUT_DAY has
    an influence on an estimate. A month without temperatures takes the station's mean, and a station without any
    takes that of all stations (0 if there is none).
    """
    shared_dir(spark)
    measured = ["dewpoint", "pressure", "wind_speed"]
    usable = F.when(F.col("temperature") != MISSING_TEMPERATURE, F.col("temperature"))
    hours = readings.groupBy(*HOUR).agg(F.avg(usable).alias("actual"), *[F.avg(c).alias(c) for c in measured])
    learned = F.when(F.col("day") != HELD_OUT_DAY, F.col("actual"))
    # A station's month has at most 744 hours.
    month = Window.partitionBy("wsid", "year", "month")
    apart = [(F.col(c) - F.avg(c).over(month)).alias(c) for c in measured]
    hours = hours.select(*HOUR, "actual", learned.alias("learned"), F.avg(learned).over(month).alias("month_mean"), *apart).checkpoint(eager=True)
    station = hours.groupBy("wsid").agg(F.avg("learned").alias("station_mean"))
    overall = hours.agg(F.avg("learned")).first()[0] or 0.0
    turn = F.col("hour") * F.lit(3.141592653589793 / 12)
    predictors = [*[F.coalesce(F.col(c), F.lit(0.0)) for c in measured], F.sin(turn), F.cos(turn)]
    weights = fit_linear(hours, F.col("learned") - F.col("month_mean"), predictors)
    level = F.coalesce("month_mean", "station_mean", F.lit(overall))
    return hours.join(station, "wsid").select(*HOUR, "actual", (level + predict_linear(predictors, weights)).alias("estimate"))


def job_fill_missing_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimates for all hours without a usable temperature, and for the held-out hours to show how good they are."""
    hours = estimate_temperatures(spark, weather(spark, data_dir))
    kind = F.when(F.col("actual").isNull(), "missing").when(F.col("day") == HELD_OUT_DAY, "held_out")
    return hours.select(*HOUR, kind.alias("kind"), "actual", "estimate").where("kind IS NOT NULL")


def job_precipitation_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precipitation per station and day and over the year so far; an hour reported several times counts once, at its highest."""
    hours = weather(spark, data_dir).groupBy(*HOUR).agg(F.max("one_hour_precip").alias("rain"))
    days = hours.groupBy("wsid", "year", "month", "day").agg(
        F.count("rain").alias("hours"), F.coalesce(F.sum("rain"), F.lit(0.0)).alias("precipitation"))
    so_far = Window.partitionBy("wsid", "year").orderBy("month", "day").rowsBetween(Window.unboundedPreceding, 0)
    return days.withColumn("year_to_date", F.sum("precipitation").over(so_far))


PRECIPITATION_ORACLE_SQL = """
WITH hours AS (SELECT wsid, year, month, day, hour, max(one_hour_precip) AS rain FROM raw_weather_data GROUP BY ALL),
days AS (SELECT wsid, year, month, day, count(rain) AS hours, coalesce(sum(rain), 0) AS precipitation FROM hours GROUP BY ALL)
SELECT *, sum(precipitation) OVER (PARTITION BY wsid, year ORDER BY month, day) AS year_to_date FROM days
"""
