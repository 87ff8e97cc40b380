"""Jobs over the event topic (``event_messages``): decoding, rejects, defaults, keys, JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventkeel.functions import events as ev
from eventkeel.functions.uuids import time_uuid as time_uuid_column, time_uuid_instant
from eventkeel.operators import keyed
from eventkeel.operators.keyed import micros
from eventkeel.operators.runs import number_runs
from eventkeel.plans.common import fresh_namespace, load

# Arrival order of messages: timestamp, then partition, then offset.
ARRIVAL = ("timestamp", "partition", "offset")

UUID_RE = "'^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-1[0-9a-fA-F]{3}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$'"
DECODED_CTE = f"""
parsed AS (
  SELECT *, regexp_replace(value, '^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$', '') AS body FROM event_messages),
typed AS (
  SELECT *, CASE WHEN json_valid(body) AND json_type(body::JSON) = 'OBJECT' THEN body::JSON END AS doc FROM parsed),
decoded AS (
  SELECT *,
    CASE WHEN doc IS NULL THEN 'malformed'
         WHEN coalesce(json_type(doc, '$.customer_id'), '') <> 'VARCHAR'
           OR coalesce(json_type(doc, '$.staff_id'), '') NOT IN ('VARCHAR', 'NULL')
           OR coalesce(json_type(doc, '$.store_type'), '') NOT IN ('VARCHAR', 'NULL')
           OR coalesce(json_type(doc, '$.group'), '') NOT IN ('VARCHAR', 'NULL')
           OR coalesce(json_type(doc, '$.content'), '') NOT IN ('VARCHAR', 'NULL') THEN 'missing_field'
         WHEN json_type(doc, '$.time') IS NOT NULL AND json_type(doc, '$.time') <> 'NULL'
           AND (json_type(doc, '$.time') <> 'VARCHAR' OR NOT regexp_matches(doc ->> '$.time', {UUID_RE}))
           THEN 'bad_time' END AS reason,
    doc ->> '$.customer_id' AS customer_id, doc ->> '$.staff_id' AS staff_id, doc ->> '$.store_type' AS store_type,
    doc ->> '$.group' AS "group", doc ->> '$.content' AS content, lower(doc ->> '$.time') AS time,
    doc ->> '$.event_type' AS event_type
  FROM typed),
accepted AS (SELECT * FROM decoded WHERE reason IS NULL)
"""
JSON_DECODE_ORACLE_SQL = f"""WITH {DECODED_CTE}
SELECT "partition", "offset", customer_id, staff_id, store_type, "group", content, time, event_type FROM accepted"""
REJECTS_ORACLE_SQL = f"""WITH {DECODED_CTE}
SELECT "partition", "offset", value, reason FROM decoded WHERE reason IS NOT NULL"""
REJECT_COUNTS_ORACLE_SQL = f"""WITH {DECODED_CTE}
SELECT reason, count(*) AS messages,
       count(*) / (SELECT count(*) FROM event_messages)::DOUBLE AS share
FROM decoded WHERE reason IS NOT NULL GROUP BY reason"""
COMPOSITE_KEY_ORACLE_SQL = f"""WITH {DECODED_CTE}
SELECT "partition", "offset", customer_id || '-' || coalesce(event_type, 'BUY') AS name_and_type FROM accepted"""
STATIC_GROUP_ORACLE_SQL = f"""WITH {DECODED_CTE}
SELECT customer_id, "group" FROM (
  SELECT customer_id, "group", row_number() OVER (
    PARTITION BY customer_id ORDER BY timestamp DESC, "partition" DESC, "offset" DESC) AS rn FROM accepted)
WHERE rn = 1"""


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "event_messages")


def decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.decode_events(messages(spark, data_dir))


def json_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted messages decoded into event fields, as given (no defaults); keys play no part."""
    return ev.accepted_events(decoded(spark, data_dir)).select("partition", "offset", *ev.EVENT_FIELDS)


def json_decode_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`json_decode`, but the query fails on the first undecodable message."""
    return ev.strict(decoded(spark, data_dir)).select("partition", "offset", *ev.EVENT_FIELDS)


def message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that cannot be decoded, each with the first reason that applies."""
    return ev.rejected_messages(decoded(spark, data_dir)).select(
        "partition", "offset", "value", F.col("reject_reason").alias("reason")
    )


def message_reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected messages per reason and their share of all messages: the topic's data quality.

    The total needs no decoding: its pass reads no message text.
    """
    decoded_messages = decoded(spark, data_dir)
    per_reason = ev.rejected_messages(decoded_messages).groupBy(F.col("reject_reason").alias("reason")).agg(
        F.count(F.lit(1)).alias("messages")
    )
    total = messages(spark, data_dir).agg(F.count(F.lit(1)).alias("_all"))
    return per_reason.crossJoin(F.broadcast(total)).select(
        "reason", "messages", (F.col("messages") / F.col("_all")).alias("share")
    )


def defaulted_events(frame: DataFrame) -> DataFrame:
    """Accepted events with defaults; a defaulted time embeds the processing time and the
    message's partition and offset, so it is distinct from every other time."""
    accepted = ev.accepted_events(ev.decode_events(frame))
    return ev.with_event_defaults(accepted, F.current_timestamp(), "partition", "offset")


def event_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted events with a missing time and event type filled in."""
    return defaulted_events(messages(spark, data_dir)).select("partition", "offset", "time", "event_type",
                                                              "time_defaulted")


def composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The count key ``customer_id-event_type`` of each accepted message."""
    events = defaulted_events(messages(spark, data_dir))
    return events.select("partition", "offset", ev.composite_key("customer_id", "event_type").alias("name_and_type"))


def json_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each accepted event (event type defaulted, time as given) encoded as JSON text."""
    accepted = ev.accepted_events(decoded(spark, data_dir)).withColumn(
        "event_type", F.coalesce("event_type", F.lit(ev.DEFAULT_EVENT_TYPE))
    )
    return accepted.select("partition", "offset", ev.encode_json(*ev.EVENT_FIELDS).alias("json"))


def time_uuid(spark: SparkSession, data_dir: str) -> DataFrame:
    """A version-1 UUID per message embedding its arrival time; partition and offset make it unique."""
    stamped = messages(spark, data_dir).select(
        "partition", "offset", time_uuid_column("timestamp", "partition", "offset").alias("time_uuid")
    )
    return stamped.withColumn("embedded_time", time_uuid_instant("time_uuid"))


def upsert_static_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """One group per customer: the group of the customer's last accepted message in arrival order."""
    events = ev.accepted_events(decoded(spark, data_dir))
    namespace, _ = fresh_namespace(spark, "streaming")
    groups = keyed.create_keyed_table(spark, namespace, "customer_groups", "customer_id string, group string",
                                      ["customer_id"], versioned=True)
    keyed.upsert(spark, groups, events, version=[micros("timestamp"), F.col("partition"), F.col("offset")])
    return keyed.read_keyed(spark, groups)


def job_customer_group_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's periods of an unchanged group, in order of arrival; a null group is a group too.

    The event table shows only the last group of a customer; this keeps the earlier ones.
    """
    events = ev.accepted_events(decoded(spark, data_dir)).select("customer_id", "group", *ARRIVAL)
    periods = number_runs(spark, events, ["customer_id"], list(ARRIVAL), ["group"],
                          lambda before: ~F.col("group").eqNullSafe(before["group"]), "period")
    history = periods.groupBy("customer_id", "period").agg(
        F.max("group").alias("group"), F.min("timestamp").alias("valid_from"), F.count(F.lit(1)).alias("messages"))
    following = history.select("customer_id", (F.col("period") - 1).alias("period"), F.col("valid_from").alias("valid_to"))
    return history.join(following, ["customer_id", "period"], "left").select(
        "customer_id", "period", "group", "valid_from", "valid_to", "messages")


GROUP_HISTORY_ORACLE_SQL = f"""WITH {DECODED_CTE},
ordered AS (
  SELECT *, row_number() OVER w AS n, lag("group") OVER w AS before FROM accepted
  WINDOW w AS (PARTITION BY customer_id ORDER BY timestamp, "partition", "offset")),
numbered AS (
  SELECT *, sum(CASE WHEN n = 1 OR "group" IS DISTINCT FROM before THEN 1 ELSE 0 END) OVER (
    PARTITION BY customer_id ORDER BY n) AS period FROM ordered),
periods AS (
  SELECT customer_id, period::BIGINT AS period, max("group") AS "group", min(timestamp) AS valid_from, count(*) AS messages
  FROM numbered GROUP BY 1, 2)
SELECT customer_id, period, "group", valid_from,
       lead(valid_from) OVER (PARTITION BY customer_id ORDER BY period) AS valid_to, messages
FROM periods"""


def message_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fields that messages really carry, by JSON type, with how many messages and when they were first and last seen.

    Shows new, missing or retyped fields before the ingest ignores or rejects them.
    """
    fields = messages(spark, data_dir).select("timestamp", F.explode(ev.field_types("value")).alias("f"))
    return fields.groupBy("f.field", "f.type").agg(
        F.count(F.lit(1)).alias("messages"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"))


FIELD_PROFILE_ORACLE_SQL = f"""WITH {DECODED_CTE},
fields AS (SELECT timestamp, doc, unnest(list_distinct(json_keys(doc))) AS field FROM typed WHERE doc IS NOT NULL),
kinds AS (SELECT timestamp, field, json_type(doc, '$."' || field || '"') AS kind FROM fields)
SELECT field, CASE kind WHEN 'VARCHAR' THEN 'string' WHEN 'NULL' THEN 'null' WHEN 'BOOLEAN' THEN 'boolean'
                        WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS type,
       count(*) AS messages, min(timestamp) AS first_seen, max(timestamp) AS last_seen
FROM kinds GROUP BY 1, 2"""
