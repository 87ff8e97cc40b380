"""Stream jobs over the stored topic (``event_messages``) and line table (``text_lines``).

The stored tables' own files are streamed, a limited number of bytes per micro-batch. No result
depends on where micro-batches are cut or in which order files come. Every job runs until all
files are read and returns what it stored. Live sources (Kafka, a socket) plug into the same
stream functions in :mod:`eventkeel.streaming`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventkeel.functions.uuids import time_uuid_ticks
from eventkeel.operators import keyed
from eventkeel.operators.ordering import position_within_groups
from eventkeel.plans.common import fresh_namespace
from eventkeel.plans.messages import DECODED_CTE
from eventkeel.sources.lines import read_line_stream
from eventkeel.sources.topic import read_topic_stream
from eventkeel.streaming import clean_topic, event_times, events as stream_events
from eventkeel.streaming import words as stream_words

# A micro-batch takes files of up to this size in all, so that it fits the cluster's disks.
BATCH_BYTES = 64 << 30
TIMELINE_CUSTOMER = "velkaro"

MICRO_BATCH_ORACLE_SQL = """
SELECT to_timestamp((epoch_ms(timestamp) // 10000) * 10) AS batch_start, count(*) AS messages
FROM event_messages GROUP BY 1
"""
PREVIEW_ORACLE_SQL = """
SELECT to_timestamp((epoch_ms(timestamp) // 10000) * 10) AS batch_start, count(*) AS batch_rows,
       least(count(*), 10)::INTEGER AS preview_rows
FROM event_messages GROUP BY 1
"""
TOPIC_SOURCE_ORACLE_SQL = 'SELECT key, value, topic, "partition", "offset", timestamp FROM event_messages'
LINE_SOURCE_ORACLE_SQL = "SELECT value, received_at FROM text_lines"


def _stored_stream(data_dir: str, name: str) -> str:
    """A stored table as a file stream's source: a pattern, since a stream takes no single file by its plain name."""
    return f"{data_dir.rstrip('/')}/{name}[.]parquet"


def _replayed_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_topic_stream(spark, _stored_stream(data_dir, "event_messages"), max_bytes_per_trigger=BATCH_BYTES)


def _replayed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_line_stream(spark, _stored_stream(data_dir, "text_lines"), max_bytes_per_trigger=BATCH_BYTES)


def ingest(spark: SparkSession, data_dir: str, outputs: frozenset[str], wanted: Column | None = None) -> stream_events.IngestTables:
    namespace, folder = fresh_namespace(spark, "streaming")
    return stream_events.ingest_stream(spark, _replayed_topic(spark, data_dir), namespace,
                                       f"{folder}/checkpoint", outputs, wanted=wanted)


def count_words(spark: SparkSession, data_dir: str, outputs: frozenset[str]) -> stream_words.WordTables:
    namespace, folder = fresh_namespace(spark, "test")
    return stream_words.word_count_stream(spark, _replayed_lines(spark, data_dir), namespace,
                                          f"{folder}/checkpoint", outputs)


def _sink_and_read(spark: SparkSession, stream: DataFrame, folder: str) -> DataFrame:
    """Run a stream into an exactly-once Parquet sink and read what it committed."""
    out, checkpoint = f"{folder}/received", f"{folder}/sink-checkpoint"
    query = stream.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
    query.trigger(availableNow=True).start().awaitTermination()
    return spark.read.parquet(out)


def stream_topic_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic from the earliest offset; every message once, unchanged."""
    _, folder = fresh_namespace(spark, "streaming")
    received = _sink_and_read(spark, _replayed_topic(spark, data_dir), folder)
    return received.select("key", "value", "topic", "partition", "offset", "timestamp")


def stream_line_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receive the lines as a replayable stream; every line once, with its arrival time."""
    _, folder = fresh_namespace(spark, "test")
    return _sink_and_read(spark, _replayed_lines(spark, data_dir), folder).select("value", "received_at")


def stream_micro_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per 10-second arrival batch, processed batch by batch."""
    tables = ingest(spark, data_dir, frozenset({"sizes"}))
    return stream_events.batch_sizes(spark, tables)


def stream_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch: its size and how many rows its preview kept and printed (at most ten)."""
    tables = ingest(spark, data_dir, frozenset({"sizes", "preview"}))
    return stream_events.batch_previews(spark, tables)


def stream_batch_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted messages per batch and ``customer-event_type`` key; nothing carries over."""
    tables = ingest(spark, data_dir, frozenset({"counts"}))
    return stream_events.event_counts(spark, tables)


def stream_event_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each key's count from the last batch containing it."""
    tables = ingest(spark, data_dir, frozenset({"counts"}))
    return stream_events.last_event_counts(spark, tables)


def stream_rejects_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected messages per arrival batch and reason, to watch the ingest's data quality over time."""
    tables = ingest(spark, data_dir, frozenset({"reject_counts"}))
    return stream_events.reject_counts(spark, tables)


def stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded events upserted batch by batch by (customer_id, time); last arrival wins whole."""
    tables = ingest(spark, data_dir, frozenset({"events"}))
    return keyed.read_keyed(spark, tables["events"]).select(*stream_events.EVENT_COLUMNS)


def job_stream_event_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full ingest; returns the customer event table with each customer's static group."""
    tables = ingest(spark, data_dir, stream_events.ALL_OUTPUTS)
    return stream_events.read_events_with_static_group(spark, tables)


def customer_event_timeline(spark: SparkSession, data_dir: str, customer: str = TIMELINE_CUSTOMER) -> DataFrame:
    """One customer's ingested events, oldest embedded time first (then by UUID text)."""
    tables = ingest(spark, data_dir, frozenset({"events"}), wanted=F.col("customer_id") == customer)
    events = keyed.read_keyed(spark, tables["events"])
    ranked = position_within_groups(spark, events, [], [time_uuid_ticks("time"), F.col("time")])
    return ranked.select("position", "time", "event_type", "content")


def stream_running_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals of accepted events per key over the whole stream (state carried across batches)."""
    namespace, folder = fresh_namespace(spark, "streaming")
    totals = stream_events.running_event_totals(spark, _replayed_topic(spark, data_dir), namespace,
                                                f"{folder}/checkpoint")
    return keyed.read_keyed(spark, totals)


def stream_raw_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every streamed line archived under a fresh time UUID."""
    tables = count_words(spark, data_dir, frozenset({"archive"}))
    return keyed.read_keyed(spark, tables["archive"])


def stream_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive, word counts and preview fed from one stream; per-batch figures."""
    tables = count_words(spark, data_dir, stream_words.ALL_OUTPUTS)
    return stream_words.interval_figures(spark, tables)


def job_stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each word's count from the last 5-second batch that contained it."""
    tables = count_words(spark, data_dir, stream_words.ALL_OUTPUTS)
    return stream_words.last_word_counts(spark, tables)


def stream_running_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running totals of every word over the whole line stream."""
    namespace, folder = fresh_namespace(spark, "test")
    totals = stream_words.running_word_totals(spark, _replayed_lines(spark, data_dir), namespace,
                                              f"{folder}/checkpoint")
    return keyed.read_keyed(spark, totals)


def job_stream_event_time_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per hour in which they happened and per type; late messages still count, resent ones count once."""
    namespace, folder = fresh_namespace(spark, "streaming")
    parts = event_times.event_time_stream(spark, _replayed_topic(spark, data_dir), namespace, f"{folder}/checkpoint")
    return event_times.events_by_hour(spark, parts)


def job_stream_clean_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid event forwarded once to a clean topic, read back; bad messages go to a topic of their own."""
    namespace, folder = fresh_namespace(spark, "streaming")
    topics = clean_topic.clean_topic_stream(spark, _replayed_topic(spark, data_dir), namespace, f"{folder}/checkpoint")
    return clean_topic.read_clean_events(spark, topics)


_EVENT_BATCH = "to_timestamp((epoch_ms(timestamp) // 10000) * 10)"
_LINE_BATCH = "to_timestamp((epoch_ms(received_at) // 5000) * 5)"
EVENT_BATCH_COUNTS_ORACLE_SQL = f"""WITH {DECODED_CTE}
SELECT {_EVENT_BATCH} AS batch_start, customer_id || '-' || coalesce(event_type, 'BUY') AS name_and_type,
       count(*) AS number
FROM accepted GROUP BY 1, 2"""
BATCH_REJECTS_ORACLE_SQL = f"""WITH {DECODED_CTE}
SELECT {_EVENT_BATCH} AS batch_start, reason, count(*) AS rejects FROM decoded WHERE reason IS NOT NULL GROUP BY 1, 2"""
LAST_BATCH_COUNTS_ORACLE_SQL = f"""
SELECT name_and_type, number FROM (
  SELECT *, row_number() OVER (PARTITION BY name_and_type ORDER BY batch_start DESC) AS rn
  FROM ({EVENT_BATCH_COUNTS_ORACLE_SQL}))
WHERE rn = 1"""
RUNNING_EVENT_COUNTS_ORACLE_SQL = f"""WITH {DECODED_CTE}
SELECT customer_id || '-' || coalesce(event_type, 'BUY') AS name_and_type, count(*) AS total FROM accepted GROUP BY 1"""
LINE_WORDS_CTE = f"""
batched AS (SELECT {_LINE_BATCH} AS batch_start, value FROM text_lines),
line_words AS (
  SELECT batch_start, w AS word
  FROM (SELECT batch_start, unnest(regexp_split_to_array(value, '[ \\t\\n\\x0B\\f\\r]+')) AS w FROM batched)
  WHERE w <> '')
"""
STREAM_WORD_COUNT_ORACLE_SQL = f"""WITH {LINE_WORDS_CTE},
counts AS (SELECT batch_start, word, count(*) AS number FROM line_words GROUP BY 1, 2)
SELECT word, number FROM (
  SELECT *, row_number() OVER (PARTITION BY word ORDER BY batch_start DESC) AS rn FROM counts)
WHERE rn = 1"""
RUNNING_WORD_COUNTS_ORACLE_SQL = f"WITH {LINE_WORDS_CTE} SELECT word, count(*) AS total FROM line_words GROUP BY word"
FAN_OUT_ORACLE_SQL = f"""WITH {LINE_WORDS_CTE}
SELECT l.batch_start, l.lines_archived, coalesce(d.distinct_words, 0) AS distinct_words,
       least(coalesce(d.distinct_words, 0), 10)::INTEGER AS preview_rows
FROM (SELECT batch_start, count(*) AS lines_archived FROM batched GROUP BY 1) l
LEFT JOIN (SELECT batch_start, count(DISTINCT word) AS distinct_words FROM line_words GROUP BY 1) d
USING (batch_start)"""
EVENT_HOURS_ORACLE_SQL = f"""WITH {DECODED_CTE},
messages AS (
  SELECT *, coalesce(time, "partition" || '-' || "offset") AS event,
         coalesce(make_timestamptz((('0x' || time[16:18] || time[10:13] || time[1:8])::BIGINT - 122192928000000000) // 10), timestamp) AS happened_at
  FROM accepted),
events AS (
  SELECT customer_id, event, min(timestamp) AS first_arrival, min(happened_at) AS happened_at,
         arg_max(coalesce(event_type, 'BUY'), (timestamp, "partition", "offset")) AS event_type
  FROM messages GROUP BY ALL)
SELECT date_trunc('hour', happened_at) AS hour_start, event_type, count(*) AS events,
       count(*) FILTER (first_arrival >= date_trunc('hour', happened_at) + INTERVAL 1 HOUR) AS late_events
FROM events GROUP BY ALL"""
CLEAN_TOPIC_ORACLE_SQL = f"""WITH {DECODED_CTE},
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY customer_id, coalesce(time, "partition" || '-' || "offset") ORDER BY timestamp, "partition", "offset") AS place
  FROM accepted)
SELECT "partition", "offset", customer_id AS key, staff_id, store_type, "group", content, time, coalesce(event_type, 'BUY') AS event_type
FROM ranked WHERE place = 1"""
