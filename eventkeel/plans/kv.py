"""Jobs over key/value writes (``kv_writes``): the keyed table ``kv(key, value)``.

Write order is ``(written_at, write_id)``; that pair is each row's version, so the stored
value of a key is its last write whatever order or grouping the writes arrive in, and a
write of null replaces an older value.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventkeel.operators import aggregates, keyed, ordering
from eventkeel.operators.keyed import micros
from eventkeel.plans.common import fresh_namespace, load

# The day whose load is taken back unless another is given.
FAULTY_DAY = dt.date(2026, 3, 15)
KV_SCHEMA = "key string, value int"

KV_ORACLE_SQL = """
SELECT key, value FROM (
  SELECT key, value, row_number() OVER (PARTITION BY key ORDER BY written_at DESC, write_id DESC) AS rn
  FROM kv_writes) WHERE rn = 1
"""
LAST_WRITES_ORACLE_SQL = """
SELECT key, value, write_id FROM (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY written_at DESC, write_id DESC) AS rn
  FROM kv_writes) WHERE rn = 1
"""
MAX_ROW_ORACLE_SQL = f"SELECT key, value FROM ({KV_ORACLE_SQL}) WHERE value IS NOT NULL ORDER BY value DESC, key LIMIT 1"
FIRST_ROW_ORACLE_SQL = f"SELECT key, value FROM ({KV_ORACLE_SQL}) ORDER BY key LIMIT 1"
PROFILE_ORACLE_SQL = f"""
WITH kv AS ({KV_ORACLE_SQL})
SELECT (SELECT count(*) FROM kv) AS row_count,
       (SELECT key FROM kv ORDER BY key LIMIT 1) AS first_key,
       (SELECT value FROM kv ORDER BY key LIMIT 1) AS first_value,
       (SELECT key FROM kv WHERE value IS NOT NULL ORDER BY value DESC, key LIMIT 1) AS max_key,
       (SELECT max(value) FROM kv) AS max_value
"""


def write_version() -> list:
    return [micros("written_at"), F.col("write_id")]


def kv_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "kv_writes")


def create_kv(spark: SparkSession, namespace: str, schema: str = KV_SCHEMA) -> keyed.KeyedTable:
    return keyed.create_keyed_table(spark, namespace, "kv", schema, ["key"], versioned=True)


def load_kv(spark: SparkSession, writes: DataFrame, times: int = 1) -> DataFrame:
    """Upsert the writes into a fresh ``kv`` table ``times`` times; returns the stored table."""
    namespace, _ = fresh_namespace(spark, "test")
    kv = create_kv(spark, namespace)
    for _ in range(times):
        keyed.upsert(spark, kv, writes, version=write_version())
    return keyed.read_keyed(spark, kv)


def upsert_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the writes by key, columns bound by name; the highest version wins whole."""
    return load_kv(spark, kv_writes(spark, data_dir))


def table_insert_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every write as an insert, in order, then the whole sequence again (a no-op)."""
    return load_kv(spark, kv_writes(spark, data_dir), times=2)


def upsert_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes as unnamed tuples bound by position to the column list [key, value]."""
    namespace, _ = fresh_namespace(spark, "test")
    kv = create_kv(spark, namespace)
    tuples = kv_writes(spark, data_dir).select("key", "value", "written_at", "write_id").toDF("_1", "_2", "_3", "_4")
    keyed.upsert_by_position(spark, kv, tuples, ["key", "value"], version=[micros("_3"), F.col("_4")])
    return keyed.read_keyed(spark, kv)


def agg_max_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored row with the largest non-null value (smallest key on ties)."""
    return aggregates.agg_max_row(load_kv(spark, kv_writes(spark, data_dir)), "value", tie_break=["key"])


def first_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """One stored row (the smallest key, so the answer repeats)."""
    return ordering.first_row(load_kv(spark, kv_writes(spark, data_dir)), ["key"])


def table_profile(kv: DataFrame) -> DataFrame:
    """Row count, one row and the max-value row of a stored kv table, in one aggregation pass."""
    largest_first = F.when(F.col("value").isNotNull(), F.struct(-F.col("value").cast("bigint"), F.col("key")))
    return kv.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min_by(F.struct("key", "value"), F.col("key")).alias("_first"),
        F.min_by(F.struct("key", "value"), largest_first).alias("_max"),
    ).select(
        "row_count",
        F.col("_first.key").alias("first_key"), F.col("_first.value").alias("first_value"),
        F.col("_max.key").alias("max_key"), F.col("_max.value").alias("max_value"),
    )


def job_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the writes into keyed table kv, then report count, a row and the max row."""
    return table_profile(load_kv(spark, kv_writes(spark, data_dir)))


def concurrent_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two jobs write to one kv table at the same time, one the even writes and one the odd ones; no write is lost.

    Many keys are written by both; each keeps its last write over both jobs, with that write's id.
    """
    namespace, _ = fresh_namespace(spark, "test")
    kv = create_kv(spark, namespace, f"{KV_SCHEMA}, write_id bigint")
    writes = kv_writes(spark, data_dir)
    with ThreadPoolExecutor(2) as jobs:
        halves = [writes.where(F.pmod("write_id", F.lit(2)) == half) for half in (0, 1)]
        list(jobs.map(lambda half: keyed.upsert(spark, kv, half, version=write_version()), halves))
    return keyed.read_keyed(spark, kv)


def upsert_by_day(spark: SparkSession, kv: keyed.KeyedTable, writes: DataFrame) -> dict[dt.date, int]:
    """Store the writes of each UTC day as one write, earliest day first; returns each day's write id.

    Each day's filter is a plain range of ``written_at``, which skips the other days' files.
    """
    day = 86_400_000_000
    days = sorted(r[0] for r in writes.select(F.floor(micros("written_at") / day)).distinct().collect())
    now, stored = F.col("written_at"), {}
    for start in days:
        of_day = writes.where((now >= F.timestamp_micros(F.lit(start * day))) & (now < F.timestamp_micros(F.lit((start + 1) * day))))
        stored[dt.date(1970, 1, 1) + dt.timedelta(days=start)] = keyed.upsert(spark, kv, of_day, version=write_version())
    return stored


def table_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the writes day by day, merge the stored writes into one, and return all rows that are then stored."""
    namespace, _ = fresh_namespace(spark, "test")
    kv = create_kv(spark, namespace)
    upsert_by_day(spark, kv, kv_writes(spark, data_dir))
    keyed.compact(spark, kv)
    return spark.table(kv.log).select(*kv.columns)


def job_undo_load(spark: SparkSession, data_dir: str, day: dt.date = FAULTY_DAY) -> DataFrame:
    """Load the writes day by day, then take back one day's load; earlier values return and later ones stay."""
    namespace, _ = fresh_namespace(spark, "test")
    kv = create_kv(spark, namespace, f"{KV_SCHEMA}, write_id bigint")
    loads = upsert_by_day(spark, kv, kv_writes(spark, data_dir))
    keyed.take_back(spark, kv, [loads[day]] if day in loads else [])
    return keyed.read_keyed(spark, kv)


UNDO_LOAD_ORACLE_SQL = """
SELECT key, value, write_id FROM (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY written_at DESC, write_id DESC) AS rn
  FROM kv_writes WHERE (written_at AT TIME ZONE 'UTC')::DATE <> DATE '2026-03-15') WHERE rn = 1
"""
