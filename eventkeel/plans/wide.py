"""Jobs over the wide customer-keyed event table (``events_by_customer``)."""

from __future__ import annotations

import sys
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventkeel.functions.events import encode_json
from eventkeel.operators import aggregates, filters, keyed
from eventkeel.operators.ordering import position_within_groups
from eventkeel.operators.runs import number_runs, with_previous
from eventkeel.plans.common import WIDE_COLUMNS, WIDE_SCHEMA, fresh_namespace, load, log
from eventkeel.sources.topic import publish_to_topic, read_topic

# The store-activity query: event counts per store and type, nulls as their own groups.
STORE_ACTIVITY_SQL = "SELECT store_name, event_type, count(store_name) FROM customer_events GROUP BY store_name, event_type"

# A customer's visit ends when nothing happens for this long.
SESSION_PAUSE_MINUTES = 30

STORE_ACTIVITY_ORACLE_SQL = """
SELECT store_name, event_type, count(store_name) AS events
FROM events_by_customer GROUP BY store_name, event_type
"""
ROW_COUNT_ORACLE_SQL = "SELECT count(*) AS row_count FROM events_by_customer"
NULL_STAFF_ORACLE_SQL = "SELECT * FROM events_by_customer WHERE staff_name IS NULL"
TABLE_SCAN_ORACLE_SQL = "SELECT * FROM events_by_customer"
TRUNCATE_RELOAD_ORACLE_SQL = "SELECT * FROM events_by_customer WHERE event_type = 'BUY'"
REKEY_ORACLE_SQL = """
SELECT staff_name, time, id, customer_id, event_type, store_name, store_type, store_location, staff_title
FROM (SELECT *, row_number() OVER (
          PARTITION BY staff_name, time, id
          ORDER BY customer_id NULLS FIRST, event_type NULLS FIRST, store_name NULLS FIRST,
                   store_type NULLS FIRST, store_location NULLS FIRST, staff_title NULLS FIRST) AS rn
      FROM events_by_customer WHERE staff_name IS NOT NULL)
WHERE rn = 1
"""
STAFF_ACTIVITY_ORACLE_SQL = f"SELECT staff_name, store_name, count(*) AS events FROM ({REKEY_ORACLE_SQL}) GROUP BY ALL"
CLUSTERING_ORDER_ORACLE_SQL = """
SELECT staff_name,
       row_number() OVER (PARTITION BY staff_name ORDER BY time, lower(id), id) AS position,
       time, id
FROM (SELECT DISTINCT staff_name, time, id FROM events_by_customer WHERE staff_name IS NOT NULL)
"""
DISTINCT_CUSTOMERS_ORACLE_SQL = """
SELECT store_name, count(DISTINCT customer_id)::DOUBLE AS customers FROM events_by_customer GROUP BY store_name
"""


def wide_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "events_by_customer").select(*WIDE_COLUMNS)


def create_event_tables(spark: SparkSession, namespace: str) -> tuple[keyed.KeyedTable, keyed.KeyedTable]:
    """``customer_events`` keyed (customer_id; time, id) and ``customer_events_by_staff``
    keyed (staff_name; time, id), each created only if absent."""
    by_customer = keyed.create_keyed_table(spark, namespace, "customer_events", WIDE_SCHEMA, ["customer_id"], ["time", "id"])
    by_staff = keyed.create_keyed_table(spark, namespace, "customer_events_by_staff", WIDE_SCHEMA, ["staff_name"], ["time", "id"])
    return by_customer, by_staff


def agg_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of the wide event table (every row, whatever its nulls)."""
    return aggregates.agg_count(load(spark, data_dir, "events_by_customer"))


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored wide table read whole: one row per primary key, values untouched."""
    return wide_events(spark, data_dir)


def table_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the namespace and both wide tables, load the events, create again (a no-op)."""
    namespace, _ = fresh_namespace(spark, "test")
    by_customer, _ = create_event_tables(spark, namespace)
    keyed.upsert(spark, by_customer, wide_events(spark, data_dir))
    by_customer, by_staff = create_event_tables(spark, namespace)
    log.info("keys of %s: %s; of %s: %s", by_customer.qualified, keyed.table_keys(spark, by_customer),
             by_staff.qualified, keyed.table_keys(spark, by_staff))
    return keyed.read_keyed(spark, by_customer)


def table_truncate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all events, truncate, reload only the BUY events; no earlier row survives."""
    namespace, _ = fresh_namespace(spark, "test")
    by_customer, _ = create_event_tables(spark, namespace)
    events = wide_events(spark, data_dir)
    keyed.upsert(spark, by_customer, events)
    keyed.truncate(spark, by_customer)
    keyed.upsert(spark, by_customer, filters.filter_key_equals(events, "event_type", "BUY"))
    return keyed.read_keyed(spark, by_customer)


@dataclass
class RekeyResult:
    """The staff-keyed table, the table of rejected rows, and how many rows were rejected or merged."""

    table: keyed.KeyedTable
    rejects: DataFrame
    rejected_rows: int
    merged_rows: int


def key_time() -> Column:
    """An event's time as a key column holds it, in whole milliseconds."""
    return F.date_trunc("millisecond", "time").cast("timestamp")


def rekey(spark: SparkSession, events: DataFrame, namespace: str) -> RekeyResult:
    """Copy customer-keyed events into ``customer_events_by_staff`` keyed (staff_name; time, id).

    The target is created if absent and emptied first. A row with a null staff member cannot
    be keyed, so it goes to the table ``customer_events_without_staff``. Rows sharing the new key
    merge into the one with the smallest customer, whole; key times are cut to milliseconds before comparing.
    """
    _, by_staff = create_event_tables(spark, namespace)
    keyed.truncate(spark, by_staff)
    rows = events.select(*WIDE_COLUMNS).withColumn("time", key_time())
    keyable = filters.filter_is_null(rows, "staff_name", keep_null=False)
    keyed.upsert(spark, by_staff, first_by_staff(keyable, by_staff.key), unique=True)
    rejects = f"`{namespace}`.customer_events_without_staff"
    filters.filter_is_null(rows, "staff_name").write.mode("overwrite").saveAsTable(rejects)
    found = rows.agg(F.count("staff_name").alias("keyable"), F.count_if(F.col("staff_name").isNull()).alias("rejected")).first()
    merged = found["keyable"] - keyed.read_distinct(spark, by_staff).count()
    return RekeyResult(by_staff, spark.table(rejects), found["rejected"], merged)


REKEY_COLUMNS = ("staff_name", "time", "id", "customer_id", "event_type", "store_name", "store_type",
                 "store_location", "staff_title")


def job_rekey_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-key the wide table by staff member; print how many rows were rejected or merged."""
    namespace, _ = fresh_namespace(spark, "test")
    result = rekey(spark, wide_events(spark, data_dir), namespace)
    print(f"{result.rejected_rows} rows without staff, {result.merged_rows} rows merged on the new key", file=sys.stderr)
    return keyed.read_keyed(spark, result.table).select(*REKEY_COLUMNS)


def staff_activity_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per staff member and store, read from the staff-keyed table; a null store is a group of its own."""
    namespace, _ = fresh_namespace(spark, "test")
    by_staff = rekey(spark, wide_events(spark, data_dir), namespace).table
    stored = keyed.read_distinct(spark, by_staff)
    return stored.groupBy("staff_name", "store_name").agg(F.count(F.lit(1)).alias("events"))


def clustering_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each staff member's stored rows in clustering order: position by time, then id."""
    rows = filters.filter_is_null(wide_events(spark, data_dir), "staff_name", keep_null=False)
    stored = rows.select("staff_name", F.date_trunc("millisecond", "time").cast("timestamp").alias("time"), "id").distinct()
    ranked = position_within_groups(spark, stored, ["staff_name"], [F.col("time"), F.lower("id"), F.col("id")])
    return ranked.select("staff_name", "position", "time", "id")


def filter_is_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide events whose staff member is null: the rows a staff-keyed table cannot hold."""
    return filters.filter_is_null(wide_events(spark, data_dir), "staff_name")


def run_sql_in_namespace(spark: SparkSession, namespace: str, sql_text: str) -> DataFrame:
    """Run SQL text with ``namespace`` as the default; the session's default is restored."""
    previous = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(namespace)
    try:
        return spark.sql(sql_text)
    finally:
        spark.catalog.setCurrentDatabase(previous)


def register_table(spark: SparkSession, namespace: str, name: str, location: str) -> None:
    """Register stored Parquet data as a table of a namespace, without copying it."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS `{namespace}`.`{name}` USING parquet LOCATION '{location}'")


def sql_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store-activity SQL text over ``customer_events`` in the default namespace."""
    from eventkeel.sources.tables import table_path

    namespace, _ = fresh_namespace(spark, "test")
    register_table(spark, namespace, "customer_events", table_path(data_dir, "events_by_customer"))
    result = run_sql_in_namespace(spark, namespace, STORE_ACTIVITY_SQL)
    return result.toDF("store_name", "event_type", "events")


def job_store_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per store and event type, as SQL text in the wide table's namespace."""
    return sql_query(spark, data_dir)


def approx_distinct_customers_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customers per store (HyperLogLog++, about 1% error)."""
    return aggregates.approx_distinct(wide_events(spark, data_dir), "customer_id", ["store_name"], name="customers")


def topic_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each wide event as a keyed JSON message, then read the topic back."""
    from eventkeel.session import run_folder

    events = wide_events(spark, data_dir)
    messages = events.select(F.col("customer_id").alias("key"), encode_json(*WIDE_COLUMNS).alias("value"))
    topic = f"{run_folder(spark, 'topic')}/customer_events"
    publish_to_topic(messages, topic)
    return read_topic(spark, topic).select("key", "value")


def customer_sessions(spark: SparkSession, events: DataFrame, pause_minutes: int = SESSION_PAUSE_MINUTES) -> DataFrame:
    """Each customer's visits: runs of events with no pause of over ``pause_minutes`` between them."""
    pause = pause_minutes * 60_000_000
    runs = number_runs(spark, events.select("customer_id", "time", "id", "event_type", "store_name"), ["customer_id"], ["time", "id"], ["time"],
                       lambda before: F.unix_micros("time") - F.unix_micros(before["time"]) > pause, "session")
    place = F.struct("time", "id")
    return runs.groupBy("customer_id", "session").agg(
        F.min("time").alias("session_start"), F.max("time").alias("session_end"), F.count(F.lit(1)).alias("events"),
        F.count_distinct("store_name").alias("stores"), F.min_by("event_type", place).alias("first_event_type"),
        F.max_by("event_type", place).alias("last_event_type")).drop("session")


def job_customer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save every customer's visits, split by pauses of over 30 minutes, in a table keyed by customer and start."""
    namespace, _ = fresh_namespace(spark, "test")
    sessions = keyed.create_keyed_table(spark, namespace, "customer_sessions", SESSION_SCHEMA, ["customer_id"], ["session_start"])
    keyed.upsert(spark, sessions, customer_sessions(spark, load(spark, data_dir, "events_by_customer")), unique=True)
    return keyed.read_keyed(spark, sessions)


SESSION_SCHEMA = ("customer_id string, session_start timestamp, session_end timestamp, events bigint, stores bigint, "
                  "first_event_type string, last_event_type string")
SESSIONS_ORACLE_SQL = """
WITH paired AS (
  SELECT *, lag(time) OVER (PARTITION BY customer_id ORDER BY time, id) AS before FROM events_by_customer),
numbered AS (
  SELECT *, sum(CASE WHEN before IS NULL OR time - before > INTERVAL 30 MINUTE THEN 1 ELSE 0 END) OVER (
    PARTITION BY customer_id ORDER BY time, id ROWS UNBOUNDED PRECEDING) AS session FROM paired)
SELECT customer_id, min(time) AS session_start, max(time) AS session_end, count(*) AS events,
       count(DISTINCT store_name) AS stores, first(event_type ORDER BY time, id) AS first_event_type,
       last(event_type ORDER BY time, id) AS last_event_type
FROM numbered GROUP BY customer_id, session
"""


def first_by_staff(events: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Of the events sharing a staff-keyed table's key, the one with the smallest customer, whole."""
    first = F.min(F.struct(*[c for c in REKEY_COLUMNS if c not in key])).alias("first")
    return events.groupBy(*key).agg(first).select(*key, "first.*")


def erase_customer(spark: SparkSession, by_customer: keyed.KeyedTable, by_staff: keyed.KeyedTable, customer: str) -> dict[str, int]:
    """Erase one customer's events from both event tables; returns the number of rows erased from each.

    Events of other customers that had lost their place in the staff-keyed table to an erased
    one come back. The erased rows are gone from the stored files too.
    """
    stored = keyed.read_keyed(spark, by_staff)
    freed = stored.where(F.col("customer_id") == customer).select(*by_staff.key)
    others = keyed.read_keyed(spark, by_customer).where(F.col("customer_id") != customer).withColumn("time", key_time())
    # Written before anything is erased, so that an interrupted job can be run again from the start.
    returning = first_by_staff(others.join(freed, list(by_staff.key), "left_semi"), by_staff.key)
    keyed.upsert(spark, by_staff, returning, unique=True)
    return {by_customer.name: keyed.erase(spark, by_customer, F.col("customer_id") == customer),
            by_staff.name: keyed.erase(spark, by_staff, F.col("customer_id") == customer)}


def job_erase_customer(spark: SparkSession, data_dir: str, customer: str = "velkaro") -> DataFrame:
    """Store both event tables, erase one customer from them, and return the rows that remain in either."""
    namespace, _ = fresh_namespace(spark, "test")
    by_customer, _ = create_event_tables(spark, namespace)
    keyed.upsert(spark, by_customer, load(spark, data_dir, "events_by_customer"))
    by_staff = rekey(spark, keyed.read_keyed(spark, by_customer), namespace).table
    for name, rows in erase_customer(spark, by_customer, by_staff, customer).items():
        print(f"{rows} rows of {customer} erased from {name}", file=sys.stderr)
    remaining = [keyed.read_keyed(spark, table).select(F.lit(table.name).alias("table_name"), "customer_id", "time", "id", "staff_name")
                 for table in (by_customer, by_staff)]
    return remaining[0].union(remaining[1])


ERASE_ORACLE_SQL = """
WITH kept AS (SELECT * FROM events_by_customer WHERE customer_id <> 'velkaro')
SELECT 'customer_events' AS table_name, customer_id, time, id, staff_name FROM kept
UNION ALL
SELECT 'customer_events_by_staff', min(customer_id), time, id, staff_name
FROM kept WHERE staff_name IS NOT NULL GROUP BY time, id, staff_name
"""


def job_customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """What share of the customers new in a week comes back in each later week; weeks begin on Monday, 00:00 UTC."""
    days = F.floor(F.unix_micros("time") / 86_400_000_000)
    week = F.floor((days + 3) / 7)  # 1970-01-01 was a Thursday
    weeks = load(spark, data_dir, "events_by_customer").select("customer_id", week.alias("week")).distinct()
    # A customer has at most one row per week here.
    first = F.min("week").over(Window.partitionBy("customer_id"))
    back = weeks.select(first.alias("first"), (F.col("week") - first).cast("int").alias("weeks_later")).groupBy("first", "weeks_later").agg(
        F.count(F.lit(1)).alias("customers"))
    new = F.max(F.when(F.col("weeks_later") == 0, F.col("customers"))).over(Window.partitionBy("first"))
    monday = F.date_from_unix_date((F.col("first") * 7 - 3).cast("int"))
    return back.select(monday.alias("first_week"), "weeks_later", "customers", (F.col("customers") / new).alias("share"))


RETENTION_ORACLE_SQL = """
WITH weeks AS (SELECT DISTINCT customer_id, date_trunc('week', time AT TIME ZONE 'UTC')::DATE AS week FROM events_by_customer),
firsts AS (SELECT *, min(week) OVER (PARTITION BY customer_id) AS first_week FROM weeks),
back AS (SELECT first_week, ((week - first_week) // 7)::INTEGER AS weeks_later, count(*) AS customers FROM firsts GROUP BY ALL)
SELECT *, customers / max(customers) OVER (PARTITION BY first_week) AS share FROM back
"""


def with_present_details(events: DataFrame, store: DataFrame, staff: DataFrame) -> DataFrame:
    """Wide events with the store and staff details that the two tables hold now, nulls included.

    An event whose store or staff member is null or not in the table keeps the details it has.
    """
    stores = store.select(F.col("store_name").alias("_store"), F.struct("store_type", F.col("location").alias("store_location")).alias("_of_store"))
    people = staff.select(F.col("name").alias("_staff"), F.struct(F.col("job_title").alias("staff_title")).alias("_of_staff"))
    joined = events.join(stores, F.col("store_name") == F.col("_store"), "left").join(people, F.col("staff_name") == F.col("_staff"), "left")
    details = {"store_type": "_of_store", "store_location": "_of_store", "staff_title": "_of_staff"}
    return joined.select(*[
        F.when(F.col(details[c]).isNull(), F.col(c)).otherwise(F.col(details[c])[c]).alias(c) if c in details else F.col(c)
        for c in events.columns])


def refresh_event_details(spark: SparkSession, events: keyed.KeyedTable, store: DataFrame, staff: DataFrame) -> int:
    """Bring the store and staff details copied into an event table up to date; returns the write's id.

    Only rows whose details differ are written, so a second run writes none.
    """
    details = ("store_type", "store_location", "staff_title")
    stored = keyed.read_keyed(spark, events).withColumn("_before", F.struct(*details))
    present = with_present_details(stored, store, staff)
    return keyed.upsert(spark, events, present.where(~F.struct(*details).eqNullSafe(F.col("_before"))), unique=True)


def peak_logins(spark: SparkSession, events: DataFrame) -> DataFrame:
    """Per UTC hour with a LOGIN or LOGOUT, the most customers logged in at one instant and the number at its end.

    Only a change of a customer's state counts, so a repeated login or logout has no effect. Changes
    are first added up per instant: an hour has at most 3.6 million of them, as event times
    are in whole milliseconds, and the hours before it are known by one row each.
    """
    counted = events.where(F.col("event_type").isin("LOGIN", "LOGOUT"))
    states = counted.groupBy("customer_id", "time").agg((F.max_by("event_type", "id") == "LOGIN").cast("int").alias("on"))
    steps = with_previous(spark, states, ["customer_id"], ["time"], ["on"])
    hour = F.timestamp_seconds(F.floor(F.unix_micros("time") / 3_600_000_000) * 3600)
    instants = steps.groupBy("time").agg(F.sum(F.col("on") - F.coalesce("previous.on", F.lit(0))).alias("step")).withColumn("hour_start", hour)
    so_far = F.sum("step").over(Window.partitionBy("hour_start").orderBy("time"))
    hours = instants.withColumn("so_far", so_far).groupBy("hour_start").agg(
        F.max("so_far").alias("most"), F.sum("step").alias("change"), F.min("time").alias("first"))
    earlier = F.coalesce(F.sum("change").over(Window.orderBy("hour_start").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # Those logged in from before are there at the hour's start, unless something happens at that very instant.
    return hours.withColumn("earlier", earlier).select(
        "hour_start", F.greatest(F.col("earlier") + F.col("most"), F.when(F.col("first") > F.col("hour_start"), F.col("earlier"))).alias("peak"),
        (F.col("earlier") + F.col("change")).alias("at_end"))


def job_peak_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers are logged in at the same time, hour by hour, to plan capacity."""
    return peak_logins(spark, load(spark, data_dir, "events_by_customer"))


PEAK_LOGINS_ORACLE_SQL = """
WITH states AS (
  SELECT customer_id, time, (arg_max(event_type, id) = 'LOGIN')::INTEGER AS logged_in
  FROM events_by_customer WHERE event_type IN ('LOGIN', 'LOGOUT') GROUP BY 1, 2),
steps AS (
  SELECT time, logged_in - lag(logged_in, 1, 0) OVER (PARTITION BY customer_id ORDER BY time) AS step FROM states),
totals AS (SELECT time, sum(sum(step)) OVER (ORDER BY time) AS n FROM steps GROUP BY time),
placed AS (SELECT *, lag(n, 1, 0) OVER (ORDER BY time) AS before, to_timestamp((epoch_ms(time) // 3600000) * 3600) AS hour_start FROM totals)
SELECT hour_start, greatest(max(n), max(before) FILTER (epoch_ms(time) % 3600000 <> 0))::BIGINT AS peak, arg_max(n, time)::BIGINT AS at_end
FROM placed GROUP BY hour_start
"""
