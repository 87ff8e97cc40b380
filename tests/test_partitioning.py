"""How rows are dealt out over tasks."""

from __future__ import annotations

from pyspark.sql import functions as F

from eventkeel.operators.partitioning import spread
from eventkeel.plans.text import tokenize_whitespace


def rows_by_task(frame):
    return [r["count"] for r in frame.groupBy(F.spark_partition_id()).count().collect()]


def test_no_task_gets_more_rows_when_there_are_more_partitions(spark):
    one, five = (spread(spark.range(0, 800 * parts, 1, parts), 8) for parts in (1, 5))
    assert sum(rows_by_task(five)) == 4_000
    assert max(rows_by_task(one)) <= 110 and max(rows_by_task(five)) <= 110


def test_tokens_of_long_lines_are_stored_with_each_line_once(spark, tmp_path):
    """Made-up lines of 38 kB in 100 words each: every token's row has its whole line, 1.5 GB in all."""
    word = "array_join(transform(sequence(1, 6), i -> sha2(concat_ws('-', id, n, i), 256)), '')"
    lines = spark.range(400).selectExpr(f"array_join(transform(sequence(1, 100), n -> {word}), ' ') AS value", "timestamp_seconds(id) AS received_at")
    lines.coalesce(1).write.parquet(f"{tmp_path}/text_lines.parquet")
    tokenize_whitespace(spark, str(tmp_path)).write.parquet(f"{tmp_path}/tokens")
    assert spark.read.parquet(f"{tmp_path}/tokens").count() == 40_000
    assert sum(file.stat().st_size for file in (tmp_path / "tokens").iterdir()) < 60e6
