"""Jobs over text lines (``text_lines``): tokens, word counts and word sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventkeel.functions.text import words as split_words
from eventkeel.operators import aggregates, keyed, ordering
from eventkeel.operators.partitioning import spread, spread_text
from eventkeel.plans.common import fresh_namespace, load, preview
from eventkeel.session import run_folder
from eventkeel.sources.text import read_lines, write_lines

# Share of all tokens at which a word counts as a heavy hitter.
FREQUENT_WORD_SUPPORT = 0.001
TAKE_N = 10
TRENDING_WORDS = 10
DAY_MICROS = 86_400_000_000

WS = r"'[ \t\n\x0B\f\r]+'"
WORDS_CTE = f"""
words AS (SELECT w AS word FROM (SELECT unnest(regexp_split_to_array(value, {WS})) AS w FROM text_lines) WHERE w <> '')
"""
WORD_COUNT_ORACLE_SQL = f"WITH {WORDS_CTE} SELECT word, count(*) AS count FROM words GROUP BY word"
DISTINCT_WORDS_ORACLE_SQL = f"WITH {WORDS_CTE} SELECT count(DISTINCT word)::DOUBLE AS distinct_words FROM words"
TOKEN_COUNT_ORACLE_SQL = f"""
WITH lines AS (SELECT value, regexp_replace(value, '[ \\t\\n\\x0B\\f\\r]+$', '') AS stripped FROM text_lines),
tokens AS (SELECT unnest(regexp_split_to_array(stripped, {WS})) AS word FROM lines WHERE stripped <> '' OR value = '')
SELECT word, count(*) AS count FROM tokens GROUP BY word
"""
FREQUENT_WORDS_ORACLE_SQL = f"""
WITH {WORDS_CTE}, counts AS (SELECT word, count(*) AS c FROM words GROUP BY word)
SELECT word, c AS count_estimate FROM counts WHERE c >= {FREQUENT_WORD_SUPPORT} * (SELECT count(*) FROM words)
"""
TEXT_SCAN_ORACLE_SQL = "SELECT value FROM text_lines"


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(load(spark, data_dir, "text_lines"))


def tokenize_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per token with Java split rules, with its line and 1-based position."""
    parts = spread_text(load(spark, data_dir, "text_lines"), "value")
    return aggregates.java_tokens(parts, "value", keep=["received_at", "value"]).select(
        "received_at", "value", F.col("position").cast("int"), "token"
    )


def agg_count_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each token, the empty token (from empty or indented lines) included."""
    tokens = aggregates.java_tokens(lines(spark, data_dir), "value").select(F.col("token").alias("word"))
    return aggregates.count_by_key(tokens, "word")


def text_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the lines as a UTF-8 text file and read it back, one row per line."""
    path = f"{run_folder(spark, 'text')}/lines"
    write_lines(lines(spark, data_dir), path)
    return read_lines(spark, path)


def job_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words of a text file and save each count into the keyed table ``words``."""
    path = f"{run_folder(spark, 'text')}/lines"
    write_lines(lines(spark, data_dir), path)
    counts = aggregates.word_counts(read_lines(spark, path))
    namespace, _ = fresh_namespace(spark, "test")
    table = keyed.create_keyed_table(spark, namespace, "words", "word string, count bigint", ["word"])
    keyed.upsert(spark, table, counts, unique=True)
    stored = keyed.read_keyed(spark, table)
    preview(stored, "word counts")
    return stored


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.word_counts(lines(spark, data_dir))


def take_n(spark: SparkSession, data_dir: str, n: int = TAKE_N) -> DataFrame:
    """``n`` word counts (by word order, not the most frequent ``n``)."""
    return ordering.take_n(word_counts(spark, data_dir), n, ["word"])


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct words."""
    return aggregates.approx_distinct(aggregates.word_rows(lines(spark, data_dir)), "word", name="distinct_words")


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words making up at least 0.1% of all tokens, with their counts.

    Counts are combined map-side before the shuffle, so the shuffle carries one row per
    distinct word per task; the counts returned are exact, inside any error allowance.
    """
    return aggregates.frequent_items(word_counts(spark, data_dir), "word", "count", FREQUENT_WORD_SUPPORT)


def job_trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day, the ten words whose share of all words grew most since the last earlier day with words."""
    day = F.date_from_unix_date(F.floor(F.unix_micros("received_at") / DAY_MICROS).cast("int"))
    found = lines(spark, data_dir).select(day.alias("day"), F.explode(split_words("value")).alias("word"))
    counts = found.groupBy("day", "word").agg(F.count(F.lit(1)).alias("count"))
    # One row per day.
    totals = counts.groupBy("day").agg(F.sum("count").alias("total"))
    in_order = Window.orderBy("day")
    days = totals.select("day", "total", F.lag("day").over(in_order).alias("day_before"), F.lag("total").over(in_order).alias("total_before"))
    # A word has at most one row per day, so its window stays small however common it is.
    last = F.lag(F.struct("day", "count")).over(Window.partitionBy("word").orderBy("day"))
    paired = counts.withColumn("last", last).join(days, "day").where("day_before IS NOT NULL")
    count_before = F.when(F.col("last.day") == F.col("day_before"), F.col("last.count")).otherwise(0)
    gains = paired.withColumn("gain", F.col("count") / F.col("total") - count_before / F.col("total_before")).where("gain > 0")
    rank = F.row_number().over(Window.partitionBy("day").orderBy(F.desc("gain"), "word"))
    return gains.withColumn("rank", rank).where(F.col("rank") <= TRENDING_WORDS).select("day", "rank", "word", "count", "gain")


TRENDING_ORACLE_SQL = f"""
WITH split AS (SELECT (received_at AT TIME ZONE 'UTC')::DATE AS day, unnest(regexp_split_to_array(value, {WS})) AS word FROM text_lines),
counts AS (SELECT day, word, count(*) AS count FROM split WHERE word <> '' GROUP BY ALL),
days AS (SELECT day, sum(count) AS total, lag(day) OVER (ORDER BY day) AS before FROM counts GROUP BY day),
gains AS (
  SELECT c.day, c.word, c.count, c.count / d.total - coalesce(b.count, 0) / e.total AS gain
  FROM counts c JOIN days d USING (day) JOIN days e ON e.day = d.before
  LEFT JOIN counts b ON b.day = d.before AND b.word = c.word)
SELECT day, rank::INTEGER AS rank, word, count, gain FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY gain DESC, word) AS rank FROM gains WHERE gain > 0) WHERE rank <= {TRENDING_WORDS}
"""
