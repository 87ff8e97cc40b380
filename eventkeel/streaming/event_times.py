"""Events per hour in which they happened, however late or often their messages arrive.

A micro-batch stores, for each event it holds a message of, the event's last message and first
arrival so far. Reading puts the parts of all micro-batches together before it counts, so a late
message corrects the hour it belongs to and a resent one changes no count. Nothing is dropped
and no state is kept in memory; a retried micro-batch replaces its own parts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventkeel.functions import events as ev
from eventkeel.functions.uuids import time_uuid_instant
from eventkeel.operators import keyed
from eventkeel.operators.partitioning import spread
from eventkeel.streaming.runner import arrival_interval, run_batches

HOUR_SECONDS = 3600
PARTS_SCHEMA = ("customer_id string, event string, write_id bigint, happened_at timestamp, first_arrival timestamp, "
                "last struct<timestamp:timestamp,partition:int,offset:bigint,event_type:string>")


def event_parts(messages: DataFrame) -> DataFrame:
    """One row per event: customer and time UUID name it; a message without a time is an event of its own."""
    accepted = ev.accepted_events(ev.decode_events(spread(messages)))
    own_name = F.concat_ws("-", "partition", "offset")
    last = F.struct("timestamp", "partition", "offset", F.coalesce("event_type", F.lit(ev.DEFAULT_EVENT_TYPE)).alias("event_type"))
    return accepted.groupBy("customer_id", F.coalesce("time", own_name).alias("event")).agg(
        F.min(F.coalesce(time_uuid_instant("time"), F.col("timestamp"))).alias("happened_at"),
        F.min("timestamp").alias("first_arrival"), F.max(last).alias("last"))


def event_time_stream(spark: SparkSession, messages: DataFrame, namespace: str, checkpoint: str) -> keyed.KeyedTable:
    """Store the event parts of a streaming topic until its input is exhausted; resumes from ``checkpoint``."""
    parts = keyed.create_keyed_table(spark, namespace, "event_time_parts", PARTS_SCHEMA, ["customer_id"], ["event", "write_id"])

    def handle(batch: DataFrame, write_id: int) -> None:
        rows = event_parts(batch).withColumn("write_id", F.lit(write_id).cast("bigint"))
        keyed.upsert(spark, parts, rows, write_id=write_id, unique=True)

    run_batches(spark, messages, handle, checkpoint)
    return parts


def events_by_hour(spark: SparkSession, parts: keyed.KeyedTable) -> DataFrame:
    """Events per hour of their own time and per type, and how many of them first arrived after that hour."""
    events = keyed.read_keyed(spark, parts).groupBy("customer_id", "event").agg(
        F.min("happened_at").alias("happened_at"), F.min("first_arrival").alias("first_arrival"), F.max("last")["event_type"].alias("event_type"))
    hour = arrival_interval("happened_at", HOUR_SECONDS).alias("hour_start")
    late = F.unix_micros("first_arrival") >= F.unix_micros("hour_start") + HOUR_SECONDS * 1_000_000
    return events.select(hour, "event_type", "first_arrival").groupBy("hour_start", "event_type").agg(
        F.count(F.lit(1)).alias("events"), F.count_if(late).alias("late_events"))
