"""Event ingest from a message stream: events, a static group per customer, counts, rejects.

Per micro-batch (decoded once, then persisted):

* ``customer_events`` keyed (customer_id; time): accepted events with defaults, versioned
  by arrival ``(timestamp, partition, offset)`` so the last message of a key wins whole.
* ``customer_groups`` keyed (customer_id): the static ``group`` column, last write wins.
* ``batch_count_parts``, ``batch_size_parts`` and ``reject_count_parts``: this micro-batch's share of each arrival
  interval's events per ``customer-event_type``, of its messages and of its rejects per reason.
  ``event_counts``, ``last_event_counts``, ``batch_sizes`` and ``reject_counts`` add them up.
* ``rejects`` keyed (topic, partition, offset): undecodable messages with their reason.
* ``message_previews`` keyed (batch_start; topic, partition, offset): the first messages of each interval.

Messages are decoded only if an output needs their fields, and only the columns that the outputs read are persisted.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventkeel.functions import events as ev
from eventkeel.operators import keyed
from eventkeel.operators.keyed import micros
from eventkeel.operators.partitioning import spread, spread_text
from eventkeel.streaming.intervals import interval_totals, last_totals
from eventkeel.streaming.previews import keep_preview, preview_sizes
from eventkeel.streaming.runner import arrival_interval, run_batches

# Event streams are cut into batches of 10 seconds of arrival time.
EVENT_INTERVAL_SECONDS = 10
ARRIVAL = ["timestamp", "partition", "offset"]
# A task decodes and persists messages of about this many bytes, however large the micro-batch or the files it comes in.
TASK_BYTES = 8 << 20

EVENT_SCHEMA = (
    "customer_id string, time string, staff_id string, store_type string, group string, content string, "
    "event_type string"
)
EVENT_COLUMNS = ("customer_id", "time", "staff_id", "store_type", "group", "content", "event_type")
VERSIONED_OUTPUTS = frozenset({"events", "groups", "rejects"})
ALL_OUTPUTS = frozenset({"events", "groups", "counts", "sizes", "rejects", "reject_counts", "preview"})
UNDECODED_OUTPUTS = frozenset({"sizes", "preview"})
# What the other outputs read of a decoded message, besides its interval and its reject reason.
COLUMNS_READ = {
    "events": (*ARRIVAL, *EVENT_COLUMNS),
    "groups": (*ARRIVAL, "customer_id", "group"),
    "counts": ("customer_id", "event_type"),
    "rejects": (*ARRIVAL, "topic", "value"),
    "reject_counts": (),
}


@dataclass
class IngestTables:
    namespace: str
    tables: dict[str, keyed.KeyedTable] = field(default_factory=dict)

    def __getitem__(self, name: str) -> keyed.KeyedTable:
        return self.tables[name]


def create_ingest_tables(spark: SparkSession, namespace: str, outputs: frozenset[str] = ALL_OUTPUTS) -> IngestTables:
    """Create the ingest tables (each only if absent) in ``namespace``."""
    specs = {
        "events": ("customer_events", EVENT_SCHEMA, ["customer_id"], ["time"]),
        "groups": ("customer_groups", "customer_id string, group string", ["customer_id"], []),
        "counts": ("batch_count_parts", "batch_start timestamp, name_and_type string, write_id bigint, number bigint",
                   ["batch_start", "name_and_type", "write_id"], []),
        "sizes": ("batch_size_parts", "batch_start timestamp, write_id bigint, messages bigint",
                  ["batch_start", "write_id"], []),
        "reject_counts": ("reject_count_parts", "batch_start timestamp, reason string, write_id bigint, rejects bigint",
                          ["batch_start", "reason", "write_id"], []),
        "rejects": ("rejects", "topic string, partition int, offset bigint, value string, reason string",
                    ["topic", "partition", "offset"], []),
        "preview": ("message_previews", "batch_start timestamp, topic string, partition int, offset bigint, timestamp timestamp, value string",
                    ["batch_start"], ["topic", "partition", "offset"]),
    }
    tables = IngestTables(namespace)
    for output in outputs:
        name, schema, partition_key, clustering = specs[output]
        tables.tables[output] = keyed.create_keyed_table(spark, namespace, name, schema, partition_key, clustering,
                                                            versioned=output in VERSIONED_OUTPUTS)
    return tables


def arrival_version() -> list:
    return [micros("timestamp"), F.col("partition"), F.col("offset")]


def decode_for(outputs: set[str], arrived: DataFrame, wanted: Column | None = None) -> DataFrame:
    """Decoded messages with the columns that ``outputs`` read, and whether an event is ``_wanted``.

    An accepted message's text is left out, since its fields hold all that is read of it.
    """
    decoded = ev.with_event_defaults(ev.decode_events(arrived), F.current_timestamp(), "partition", "offset")
    read = dict.fromkeys(column for output in sorted(outputs - UNDECODED_OUTPUTS) for column in COLUMNS_READ[output])
    rejected_text = F.when(F.col("reject_reason").isNotNull(), F.col("value")).alias("value")
    return decoded.select("batch_start", "reject_reason", (F.lit(True) if wanted is None else wanted).alias("_wanted"),
                          *[rejected_text if column == "value" else column for column in read])


def ingest_batch(
    spark: SparkSession,
    tables: IngestTables,
    batch: DataFrame,
    write_id: int,
    interval_seconds: int = EVENT_INTERVAL_SECONDS,
    show_preview: bool = True,
    wanted: Column | None = None,
) -> None:
    """Write one micro-batch of topic messages to every ingest table present in ``tables``.

    ``wanted`` limits which accepted events are stored, for a job that needs only some of them.
    """
    outputs = set(tables.tables)
    part = F.lit(write_id).cast("bigint").alias("write_id")
    arrived = batch.withColumn("batch_start", arrival_interval("timestamp", interval_seconds))
    if "sizes" in outputs:
        sizes = arrived.groupBy("batch_start", part).agg(F.count(F.lit(1)).alias("messages"))
        keyed.upsert(spark, tables["sizes"], sizes, write_id=write_id, unique=True)
    if "preview" in outputs:
        keep_preview(spark, tables["preview"], arrived, ARRIVAL, write_id, show_preview)
    if not outputs - UNDECODED_OUTPUTS:
        return
    decoded = decode_for(outputs, spread_text(arrived, "value", TASK_BYTES), wanted).persist()
    try:
        accepted = decoded.where(F.col("reject_reason").isNull() & F.col("_wanted"))
        if "rejects" in outputs:
            rejects = decoded.where(F.col("reject_reason").isNotNull()).select(
                "topic", "partition", "offset", "timestamp", "value", F.col("reject_reason").alias("reason")
            )
            keyed.upsert(spark, tables["rejects"], rejects, version=arrival_version(), write_id=write_id)
        if "events" in outputs:
            keyed.upsert(spark, tables["events"], accepted, version=arrival_version(), write_id=write_id)
        if "groups" in outputs:
            keyed.upsert(spark, tables["groups"], accepted, version=arrival_version(), write_id=write_id)
        if "counts" in outputs:
            key = ev.composite_key("customer_id", "event_type").alias("name_and_type")
            counts = accepted.groupBy("batch_start", key, part).agg(F.count(F.lit(1)).alias("number"))
            keyed.upsert(spark, tables["counts"], counts, write_id=write_id, unique=True)
        if "reject_counts" in outputs:
            rejected = decoded.where(F.col("reject_reason").isNotNull())
            reasons = rejected.groupBy("batch_start", F.col("reject_reason").alias("reason"), part).agg(
                F.count(F.lit(1)).alias("rejects"))
            keyed.upsert(spark, tables["reject_counts"], reasons, write_id=write_id, unique=True)
    finally:
        decoded.unpersist()


def ingest_stream(
    spark: SparkSession,
    messages: DataFrame,
    namespace: str,
    checkpoint: str,
    outputs: frozenset[str] = ALL_OUTPUTS,
    interval_seconds: int = EVENT_INTERVAL_SECONDS,
    processing_time: str | None = None,
    timeout_seconds: float | None = None,
    show_preview: bool = True,
    wanted: Column | None = None,
) -> IngestTables:
    """Run the ingest over a streaming topic DataFrame until its input is exhausted."""
    tables = create_ingest_tables(spark, namespace, outputs)

    def handle(batch: DataFrame, write_id: int) -> None:
        ingest_batch(spark, tables, batch, write_id, interval_seconds, show_preview, wanted)

    run_batches(spark, messages, handle, checkpoint, processing_time=processing_time, timeout_seconds=timeout_seconds)
    return tables


def event_counts(spark: SparkSession, tables: IngestTables) -> DataFrame:
    """Accepted events per arrival interval and ``customer-event_type``."""
    return interval_totals(keyed.read_keyed(spark, tables["counts"]), "number", "name_and_type")


def last_event_counts(spark: SparkSession, tables: IngestTables) -> DataFrame:
    """Each ``customer-event_type``'s count in the last interval holding it; earlier ones do not add up."""
    return last_totals(keyed.read_keyed(spark, tables["counts"]), "number", "name_and_type")


def reject_counts(spark: SparkSession, tables: IngestTables) -> DataFrame:
    """Rejected messages per arrival interval and reason."""
    return interval_totals(keyed.read_keyed(spark, tables["reject_counts"]), "rejects", "reason")


def batch_sizes(spark: SparkSession, tables: IngestTables) -> DataFrame:
    """Messages per arrival interval, rejected ones included."""
    return interval_totals(keyed.read_keyed(spark, tables["sizes"]), "messages")


def batch_previews(spark: SparkSession, tables: IngestTables) -> DataFrame:
    """Messages per arrival interval and how many of them its preview kept."""
    shown = preview_sizes(spark, tables["preview"], ARRIVAL)
    return batch_sizes(spark, tables).join(shown, "batch_start").select(
        "batch_start", F.col("messages").alias("batch_rows"), "preview_rows")


def read_events_with_static_group(spark: SparkSession, tables: IngestTables) -> DataFrame:
    """The customer event table as its readers see it: each row shows its customer's static group.

    The group table has one row per customer. Spark broadcasts it if its size allows, and
    otherwise splits a hot customer's partition of the shuffle.
    """
    events = keyed.read_keyed(spark, tables["events"]).drop("group")
    groups = keyed.read_keyed(spark, tables["groups"])
    return events.join(groups, "customer_id", "left").select(*EVENT_COLUMNS)


def running_event_totals(
    spark: SparkSession, messages: DataFrame, namespace: str, checkpoint: str
) -> keyed.KeyedTable:
    """Totals of accepted events per ``customer-event_type`` over the whole stream.

    A streaming aggregation keeps the totals in the checkpointed state store, so they carry
    across batches and restarts; each batch upserts the totals that changed.
    """
    totals = keyed.create_keyed_table(spark, namespace, "event_totals", "name_and_type string, total bigint",
                                      ["name_and_type"])
    accepted = ev.accepted_events(ev.decode_events(spread(messages)))
    keys = accepted.select(
        ev.composite_key("customer_id", F.coalesce("event_type", F.lit(ev.DEFAULT_EVENT_TYPE))).alias("name_and_type")
    )
    counts = keys.groupBy("name_and_type").agg(F.count(F.lit(1)).alias("total"))

    def handle(batch: DataFrame, write_id: int) -> None:
        keyed.upsert(spark, totals, batch, write_id=write_id, unique=True)

    run_batches(spark, counts, handle, checkpoint, output_mode="update")
    return totals
