"""Streams: per-batch counts, static groups, restarts from a checkpoint, replayed sources."""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import functions as F

from eventkeel.functions.uuids import time_uuid
from eventkeel.operators import keyed
from eventkeel.plans.common import fresh_namespace
from eventkeel.sources.lines import read_line_stream
from eventkeel.sources.topic import TOPIC_COLUMNS, TOPIC_SCHEMA, read_topic_stream
from eventkeel.streaming import events as stream_events
from eventkeel.streaming import previews
from eventkeel.streaming import words as stream_words
from eventkeel.streaming.replay import stage_stream_files

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def write_lines(spark, path, lines, seconds):
    rows = [(line, T0 + dt.timedelta(seconds=seconds, milliseconds=i)) for i, line in enumerate(lines)]
    spark.createDataFrame(rows, "value string, received_at timestamp").coalesce(1).write.mode("append").parquet(path)


def test_word_counts_keep_last_batch_and_survive_restart(spark):
    namespace, folder = fresh_namespace(spark, "test")
    source, checkpoint = f"{folder}/lines", f"{folder}/checkpoint"
    write_lines(spark, source, ["a a b", ""], seconds=0)
    tables = stream_words.word_count_stream(spark, read_line_stream(spark, source, 1), namespace, checkpoint,
                                            show_preview=False)
    write_lines(spark, source, ["a c", "a c"], seconds=10)
    tables = stream_words.word_count_stream(spark, read_line_stream(spark, source, 1), namespace, checkpoint,
                                            show_preview=False)
    counts = {r["word"]: r["number"] for r in stream_words.last_word_counts(spark, tables).collect()}
    assert counts == {"a": 2, "b": 1, "c": 2}
    archive = keyed.read_keyed(spark, tables["archive"]).collect()
    assert sorted(r["raw"] for r in archive) == ["", "a a b", "a c", "a c"]
    assert all(uuid.UUID(r["time"]).version == 1 for r in archive) and len({r["time"] for r in archive}) == 4
    stats = sorted(tuple(r)[1:] for r in stream_words.interval_figures(spark, tables).collect())
    assert stats == [(2, 2, 2), (2, 2, 2)]


def test_an_interval_split_over_micro_batches_is_counted_whole(spark):
    namespace, folder = fresh_namespace(spark, "test")
    source = f"{folder}/lines"
    write_lines(spark, source, ["a a b"], seconds=0)
    write_lines(spark, source, ["a c a"], seconds=1)
    tables = stream_words.word_count_stream(spark, read_line_stream(spark, source, 1), namespace, f"{folder}/checkpoint",
                                            show_preview=False)
    assert {tuple(r) for r in stream_words.last_word_counts(spark, tables).collect()} == {("a", 4), ("b", 1), ("c", 1)}
    assert [tuple(r)[1:] for r in stream_words.interval_figures(spark, tables).collect()] == [(2, 3, 3)]


def test_replayed_files_arrive_in_time_order(spark):
    _, folder = fresh_namespace(spark, "test")
    rows = spark.range(1000).selectExpr("id", "timestamp_seconds((id * 7919) % 1000) AS at").repartition(3)
    files = stage_stream_files(rows.unionByName(spark.sql("SELECT -1L AS id, CAST(NULL AS TIMESTAMP) AS at")), f"{folder}/rows", "at", 4)
    staged = spark.read.parquet(f"{folder}/rows").groupBy("_metadata.file_path", "_metadata.file_modification_time").agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.count("id").alias("n")).where("n > 0").collect()
    assert sum(r["n"] for r in staged) == 1001 and files >= 3
    for a in staged:
        for b in staged:
            assert a["file_modification_time"] >= b["file_modification_time"] or None in (a["first"], b["last"]) or a["first"] <= b["last"]


def test_running_word_totals_carry_over_restarts(spark):
    namespace, folder = fresh_namespace(spark, "test")
    source, checkpoint = f"{folder}/lines", f"{folder}/checkpoint"
    write_lines(spark, source, ["a a b"], seconds=0)
    stream_words.running_word_totals(spark, read_line_stream(spark, source, 1), namespace, checkpoint)
    write_lines(spark, source, ["a c"], seconds=10)
    totals = stream_words.running_word_totals(spark, read_line_stream(spark, source, 1), namespace, checkpoint)
    assert {r["word"]: r["total"] for r in keyed.read_keyed(spark, totals).collect()} == {"a": 3, "b": 1, "c": 1}


def event(customer, event_type, group="NEW_CUSTOMER"):
    return json.dumps({"customer_id": customer, "staff_id": "chris", "store_type": "WEB", "group": group,
                       "content": "lots of fancy content", "event_type": event_type})


def publish(spark, path, values, seconds, first_offset):
    rows = [(None, v, "Events", 0, first_offset + i, T0 + dt.timedelta(seconds=seconds, milliseconds=i), 0)
            for i, v in enumerate(values)]
    frame = spark.createDataFrame(rows, TOPIC_SCHEMA)
    # Each message carries its own time UUID, as the producer would set it.
    with_time = frame.withColumn("time", time_uuid("timestamp", "partition", "offset")).withColumn(
        "value", F.regexp_replace("value", "}$", F.concat(F.lit(', "time": "'), F.col("time"), F.lit('"}')))
    )
    with_time.select(*TOPIC_COLUMNS).coalesce(1).write.mode("append").parquet(path)


def test_event_ingest_counts_and_static_group(spark):
    namespace, folder = fresh_namespace(spark, "streaming")
    topic, checkpoint = f"{folder}/topic", f"{folder}/checkpoint"
    publish(spark, topic, [event("joe", "BUY"), event("joe", "BUY"), event("joe", "SELL"), event("chris", "BUY")],
            seconds=0, first_offset=0)
    publish(spark, topic, [event("joe", "BUY", group="VIP"), "{bad"], seconds=20, first_offset=4)
    tables = stream_events.ingest_stream(spark, read_topic_stream(spark, topic, max_files_per_trigger=1), namespace,
                                         checkpoint, show_preview=False)
    counts = {r["name_and_type"]: r["number"] for r in stream_events.last_event_counts(spark, tables).collect()}
    assert counts == {"joe-BUY": 1, "joe-SELL": 1, "chris-BUY": 1}
    events = stream_events.read_events_with_static_group(spark, tables).collect()
    assert len(events) == 5
    assert {r["group"] for r in events if r["customer_id"] == "joe"} == {"VIP"}
    rejects = keyed.read_keyed(spark, tables["rejects"]).collect()
    assert [(r["value"], r["reason"]) for r in rejects] == [("{bad", "malformed")]
    batches = sorted(r["messages"] for r in stream_events.batch_sizes(spark, tables).collect())
    assert batches == [2, 4]
    again = stream_events.ingest_stream(spark, read_topic_stream(spark, topic, max_files_per_trigger=1), namespace,
                                        checkpoint, show_preview=False)
    assert keyed.read_keyed(spark, again["events"]).count() == 5


def test_a_micro_batch_persists_only_what_its_outputs_read(spark, monkeypatch):
    frame, persisted = type(spark.range(0)), []
    monkeypatch.setattr(frame, "persist", lambda rows, *level, persist=frame.persist: persisted.append(rows) or persist(rows, *level))
    namespace, folder = fresh_namespace(spark, "streaming")
    long = event("joe", "BUY").replace("lots of fancy content", "x" * 10_000)
    publish(spark, f"{folder}/topic", [long] * 3, seconds=0, first_offset=0)
    for outputs, most in (({"counts"}, 200), ({"reject_counts"}, 200), ({"events"}, 11_000), (stream_events.ALL_OUTPUTS, 11_000)):
        tables = stream_events.create_ingest_tables(spark, namespace, frozenset(outputs))
        stream_events.ingest_batch(spark, tables, spark.read.parquet(f"{folder}/topic"), 1, show_preview=False)
        size = F.octet_length(F.to_json(F.struct("*")))
        assert persisted.pop().agg(F.max(size)).first()[0] < most


def test_a_larger_micro_batch_gives_more_tasks_not_larger_ones(spark, monkeypatch):
    frame, persisted = type(spark.range(0)), []
    monkeypatch.setattr(frame, "persist", lambda rows, *level, persist=frame.persist: persisted.append(rows) or persist(rows, *level))
    monkeypatch.setattr(stream_events, "TASK_BYTES", 20 * len(event("joe", "BUY")))
    namespace, folder = fresh_namespace(spark, "streaming")
    publish(spark, f"{folder}/topic", [event("joe", "BUY")] * 400, seconds=0, first_offset=0)
    tables = stream_events.create_ingest_tables(spark, namespace, frozenset({"events"}))
    uneven = spark.read.parquet(f"{folder}/topic").repartition(16, F.lit(1))  # as from a file that cannot be split
    stream_events.ingest_batch(spark, tables, uneven, 1)
    tasks = persisted.pop().groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in tasks) == 400 and max(r["count"] for r in tasks) <= 30


def test_previews_keep_ten_rows_of_each_interval_over_all_micro_batches(spark, capsys, monkeypatch, tmp_path):
    def print_to_file(rows, print_rows=previews.print_rows):  # the tasks' standard error is not this process's
        with open(tmp_path / uuid.uuid4().hex, "w") as file:
            print_rows(rows, file)

    monkeypatch.setattr(previews, "print_rows", print_to_file)
    namespace, folder = fresh_namespace(spark, "streaming")
    topic = f"{folder}/topic"
    publish(spark, topic, [event("joe", "BUY")] * 7, seconds=0, first_offset=0)
    publish(spark, topic, ["{bad"] * 6, seconds=1, first_offset=7)
    publish(spark, topic, [event("joe", "BUY")] * 3, seconds=30, first_offset=13)
    tables = stream_events.ingest_stream(spark, read_topic_stream(spark, topic, max_files_per_trigger=1), namespace,
                                         f"{folder}/checkpoint", frozenset({"sizes", "preview"}))
    shown = sorted(tuple(r)[1:] for r in stream_events.batch_previews(spark, tables).collect())
    assert shown == [(3, 3), (13, 10)]
    kept = keyed.read_keyed(spark, tables["preview"])
    printed = "".join(file.read_text() for file in tmp_path.iterdir())
    assert kept.count() == printed.count(" | Events | ") == 16
    assert " | Events | " not in capsys.readouterr().err  # no row passes through the driver


def test_late_and_resent_messages_correct_their_hour_after_a_restart(spark):
    from eventkeel.streaming.event_times import event_time_stream, events_by_hour

    namespace, folder = fresh_namespace(spark, "streaming")
    topic, checkpoint = f"{folder}/topic", f"{folder}/checkpoint"
    publish(spark, topic, [event("joe", "BUY"), event("ann", "BUY")], seconds=0, first_offset=0)
    event_time_stream(spark, read_topic_stream(spark, topic), namespace, checkpoint)
    sent = spark.read.parquet(topic).where("offset = 0")
    later = F.col("timestamp") + F.expr("INTERVAL 3 HOURS")
    resent = sent.withColumn("value", F.regexp_replace("value", "BUY", "SELL")).withColumn("offset", F.lit(2).cast("bigint"))
    late = sent.withColumn("value", F.regexp_replace("value", "joe", "zoe")).withColumn("offset", F.lit(3).cast("bigint"))
    untimed = sent.withColumn("value", F.lit(event("joe", "BUY"))).withColumn("offset", F.lit(4).cast("bigint"))
    resent.union(late).union(untimed).withColumn("timestamp", later).coalesce(1).write.mode("append").parquet(topic)
    for _ in range(2):
        parts = event_time_stream(spark, read_topic_stream(spark, topic), namespace, checkpoint)
        got = {(r.hour_start.hour, r.event_type, r.events, r.late_events) for r in events_by_hour(spark, parts).collect()}
        assert got == {(12, "SELL", 1, 0), (12, "BUY", 2, 1), (15, "BUY", 1, 0)}


def test_each_event_is_forwarded_once_also_after_a_restart(spark):
    from eventkeel.streaming.clean_topic import clean_topic_stream, read_clean_events

    namespace, folder = fresh_namespace(spark, "streaming")
    topic, checkpoint = f"{folder}/topic", f"{folder}/checkpoint"
    publish(spark, topic, [event("joe", "BUY"), "not an event", event("ann", None)], seconds=0, first_offset=0)
    clean_topic_stream(spark, read_topic_stream(spark, topic), namespace, checkpoint)
    sent = spark.read.parquet(topic)
    resent = sent.where("offset = 0").withColumn("value", F.regexp_replace("value", "BUY", "SELL")).withColumn("offset", F.lit(3).cast("bigint"))
    new = sent.where("offset = 0").withColumn("value", F.regexp_replace("value", "joe", "zoe")).withColumn("offset", F.lit(4).cast("bigint"))
    resent.union(new).union(new.withColumn("offset", F.lit(5).cast("bigint"))).coalesce(1).write.mode("append").parquet(topic)
    for _ in range(2):
        topics = clean_topic_stream(spark, read_topic_stream(spark, topic), namespace, checkpoint)
        got = {(r.offset, r.key, r.event_type) for r in read_clean_events(spark, topics).collect()}
        assert got == {(0, "joe", "BUY"), (2, "ann", "BUY"), (4, "zoe", "BUY")}
        assert [(r.offset, r.value, r.reason) for r in keyed.read_keyed(spark, topics.rejected).collect()] == [(1, "not an event", "malformed")]
