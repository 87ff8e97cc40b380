"""Word counts over a line stream: a raw-line archive, per-interval counts and running totals.

Per micro-batch (lines read once, then persisted):

* ``network_word_count_raw`` keyed (time): every line under a fresh version-1 time UUID.
* ``word_count_parts`` and ``line_count_parts``: this micro-batch's share of each arrival
  interval's word counts and lines. ``last_word_counts`` and ``interval_figures`` add them up.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventkeel.functions.text import words
from eventkeel.functions.uuids import row_time_uuid
from eventkeel.operators import keyed
from eventkeel.operators.partitioning import spread
from eventkeel.streaming.intervals import interval_totals, last_totals
from eventkeel.streaming.previews import keep_preview, preview_sizes
from eventkeel.streaming.runner import arrival_interval, run_batches

# Line streams are cut into batches of 5 seconds of arrival time.
LINE_INTERVAL_SECONDS = 5
ALL_OUTPUTS = frozenset({"archive", "counts", "lines", "preview"})


@dataclass
class WordTables:
    namespace: str
    tables: dict[str, keyed.KeyedTable] = field(default_factory=dict)

    def __getitem__(self, name: str) -> keyed.KeyedTable:
        return self.tables[name]


def create_word_tables(spark: SparkSession, namespace: str, outputs: frozenset[str] = ALL_OUTPUTS) -> WordTables:
    specs = {
        "archive": ("network_word_count_raw", "time string, raw string", ["time"]),
        "counts": ("word_count_parts", "batch_start timestamp, word string, write_id bigint, number bigint",
                   ["batch_start", "word", "write_id"]),
        "lines": ("line_count_parts", "batch_start timestamp, write_id bigint, lines_archived bigint",
                  ["batch_start", "write_id"]),
        "preview": ("word_count_previews", "batch_start timestamp, word string, write_id bigint, number bigint",
                    ["batch_start", "word", "write_id"]),
    }
    tables = WordTables(namespace)
    for output in outputs:
        name, schema, key = specs[output]
        tables.tables[output] = keyed.create_keyed_table(spark, namespace, name, schema, key)
    return tables


def word_batch(
    spark: SparkSession,
    tables: WordTables,
    batch: DataFrame,
    write_id: int,
    interval_seconds: int = LINE_INTERVAL_SECONDS,
    show_preview: bool = True,
) -> None:
    """Write one micro-batch of lines to every word table present in ``tables``."""
    outputs = set(tables.tables)
    lines = spread(batch).select("value", arrival_interval("received_at", interval_seconds).alias("batch_start")).persist()
    try:
        if "archive" in outputs:
            archived = lines.select(
                row_time_uuid(F.current_timestamp(), F.lit(write_id)).alias("time"), F.col("value").alias("raw")
            )
            keyed.upsert(spark, tables["archive"], archived, write_id=write_id, unique=True)
        part = F.lit(write_id).cast("bigint").alias("write_id")
        if "lines" in outputs:
            sizes = lines.groupBy("batch_start", part).agg(F.count(F.lit(1)).alias("lines_archived"))
            keyed.upsert(spark, tables["lines"], sizes, write_id=write_id, unique=True)
        if outputs & {"counts", "preview"}:
            split = lines.select("batch_start", F.explode(words("value")).alias("word"))
            counts = split.groupBy("batch_start", "word", part).agg(F.count(F.lit(1)).alias("number")).persist()
            try:
                if "counts" in outputs:
                    keyed.upsert(spark, tables["counts"], counts, write_id=write_id, unique=True)
                if "preview" in outputs:
                    keep_preview(spark, tables["preview"], counts, ["word"], write_id, show_preview)
            finally:
                counts.unpersist()
    finally:
        lines.unpersist()


def last_word_counts(spark: SparkSession, tables: WordTables) -> DataFrame:
    """Each word's count in the last interval holding it; earlier ones do not add up."""
    return last_totals(keyed.read_keyed(spark, tables["counts"]), "number", "word")


def interval_figures(spark: SparkSession, tables: WordTables) -> DataFrame:
    """Per arrival interval: lines archived, distinct words and preview size."""
    words_seen = interval_totals(keyed.read_keyed(spark, tables["counts"]), "number", "word")
    distinct = words_seen.groupBy("batch_start").agg(F.count(F.lit(1)).alias("distinct_words"))
    lines = interval_totals(keyed.read_keyed(spark, tables["lines"]), "lines_archived")
    shown = preview_sizes(spark, tables["preview"], ["word"])
    return lines.join(distinct, "batch_start", "left").join(shown, "batch_start", "left").select(
        "batch_start", "lines_archived", F.coalesce("distinct_words", F.lit(0)).alias("distinct_words"),
        F.coalesce("preview_rows", F.lit(0)).alias("preview_rows"))


def word_count_stream(
    spark: SparkSession,
    lines: DataFrame,
    namespace: str,
    checkpoint: str,
    outputs: frozenset[str] = ALL_OUTPUTS,
    interval_seconds: int = LINE_INTERVAL_SECONDS,
    processing_time: str | None = None,
    timeout_seconds: float | None = None,
    show_preview: bool = True,
) -> WordTables:
    """Run the word-count stream over a streaming ``value, received_at`` DataFrame."""
    tables = create_word_tables(spark, namespace, outputs)

    def handle(batch: DataFrame, write_id: int) -> None:
        word_batch(spark, tables, batch, write_id, interval_seconds, show_preview)

    run_batches(spark, lines, handle, checkpoint, processing_time=processing_time, timeout_seconds=timeout_seconds)
    return tables


def running_word_totals(spark: SparkSession, lines: DataFrame, namespace: str, checkpoint: str) -> keyed.KeyedTable:
    """Totals of every word over the whole stream, kept in the checkpointed state store."""
    totals = keyed.create_keyed_table(spark, namespace, "word_totals", "word string, total bigint", ["word"])
    counts = lines.select(F.explode(words("value")).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("total"))

    def handle(batch: DataFrame, write_id: int) -> None:
        keyed.upsert(spark, totals, batch, write_id=write_id, unique=True)

    run_batches(spark, counts, handle, checkpoint, output_mode="update")
    return totals
