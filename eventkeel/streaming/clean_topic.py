"""A clean topic: every valid event of a message stream once, for applications that know no bad or resent messages.

Messages with one customer and time UUID are one event. A streaming aggregation keeps the first
message of each event, and the micro-batch in which the event was first seen, in the checkpointed
state store; so a message resent months later is still known, and after a stop the stream goes on
where it was. An event is forwarded by the micro-batch that first sees it. Messages that can't be
decoded pass in the same way to a topic of their own, with the reason.

What is sent can't be called back: if micro-batches bring a resent message before the original,
the resent one is forwarded. Inside a micro-batch, arrival order decides.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventkeel.functions import events as ev
from eventkeel.operators import keyed
from eventkeel.operators.partitioning import spread
from eventkeel.streaming.runner import run_batches

MESSAGE_FIELDS = ("staff_id", "store_type", "group", "content", "time", "event_type")


@dataclass(frozen=True)
class CleanTopics:
    """``clean`` has the forwarded events as messages, ``rejected`` the others unchanged with their reason."""

    clean: keyed.KeyedTable
    rejected: keyed.KeyedTable


def first_messages(messages: DataFrame) -> DataFrame:
    """The first message of each event, with the time of the micro-batch that first saw the event.

    A message without a time, or one that is rejected, is an event of its own.
    """
    decoded = ev.decode_events(spread(messages))
    own_name = F.concat_ws("-", "topic", "partition", "offset")
    accepted = F.col("reject_reason").isNull()
    body = decoded.withColumn("event_type", F.coalesce("event_type", F.lit(ev.DEFAULT_EVENT_TYPE)))
    sent = body.select(
        F.when(accepted, F.col("customer_id")).alias("customer"),
        F.coalesce(F.when(accepted, F.col("time")), own_name).alias("event"),
        F.current_timestamp().alias("seen"),
        F.struct("timestamp", "partition", "offset", "topic", F.col("reject_reason").alias("reason"),
                 F.when(accepted, F.col("customer_id")).otherwise(F.col("key")).alias("key"),
                 F.when(accepted, ev.encode_json("customer_id", *MESSAGE_FIELDS)).otherwise(F.col("value")).alias("value")).alias("message"))
    return sent.groupBy("customer", "event").agg(F.min("message").alias("message"), F.min("seen").alias("first_seen"))


def clean_topic_stream(spark: SparkSession, messages: DataFrame, namespace: str, checkpoint: str) -> CleanTopics:
    """Forward a streaming topic until its input is exhausted; resumes from ``checkpoint``.

    The topics are keyed tables. A micro-batch that is tried again has the same time and write
    id, so it forwards the same events and replaces its first attempt.
    """
    schema = "topic string, partition int, offset bigint, timestamp timestamp, key string, value string"
    identity = (["topic", "partition"], ["offset"])
    topics = CleanTopics(keyed.create_keyed_table(spark, namespace, "clean_events", schema, *identity),
                         keyed.create_keyed_table(spark, namespace, "rejected_events", f"{schema}, reason string", *identity))
    new = first_messages(messages).withColumn("is_new", F.col("first_seen") == F.current_timestamp())

    def handle(batch: DataFrame, write_id: int) -> None:
        sent = batch.where("is_new").select("message.*").persist()
        try:
            keyed.upsert(spark, topics.clean, sent.where("reason is null").drop("reason"), write_id=write_id, unique=True)
            keyed.upsert(spark, topics.rejected, sent.where("reason is not null"), write_id=write_id, unique=True)
        finally:
            sent.unpersist()

    run_batches(spark, new, handle, checkpoint, output_mode="update")
    return topics


def read_clean_events(spark: SparkSession, topics: CleanTopics) -> DataFrame:
    """The clean topic as an application reads it: where each message came from, its key and its event's fields."""
    fields = F.from_json("value", ", ".join(f"`{name}` string" for name in MESSAGE_FIELDS))
    return keyed.read_keyed(spark, topics.clean).select("partition", "offset", "key", fields.alias("event")).select(
        "partition", "offset", "key", "event.*")
