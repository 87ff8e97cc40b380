"""Running foreachBatch streams with restart-safe write ids, and arrival intervals."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def arrival_interval(arrival: str | Column, seconds: int) -> Column:
    """Start of the fixed interval holding an arrival time: epoch milliseconds floored to
    a multiple of ``seconds * 1000`` (integer arithmetic only)."""
    millis = F.unix_millis(F.col(arrival) if isinstance(arrival, str) else arrival)
    return F.timestamp_millis(millis - F.pmod(millis, F.lit(seconds * 1000)))


def stream_write_base(spark: SparkSession, checkpoint: str) -> int:
    """A write-id base fixed for the life of a checkpoint.

    Stream writes use ``base + batch_id``: a retried batch gets the same id and replaces its
    earlier attempt, and a new checkpoint (whose batch ids restart at 0) gets a new base.
    The base is stored beside the checkpoint through Spark, so any shared file system works.
    """
    path = f"{checkpoint.rstrip('/')}-write-base"
    try:
        return int(spark.read.json(path).first()["base"])
    except AnalysisException:
        base = time.time_ns()
        spark.createDataFrame([(base,)], "base bigint").coalesce(1).write.mode("errorifexists").json(path)
        return base


def run_batches(
    spark: SparkSession,
    stream: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
    processing_time: str | None = None,
    timeout_seconds: float | None = None,
) -> None:
    """Run ``handle(batch, write_id)`` for every micro-batch until the input is exhausted.

    With ``processing_time`` (for example ``"10 seconds"``) the stream runs on that
    trigger until stopped or until ``timeout_seconds`` pass; otherwise it processes all
    available input (``availableNow``) and returns. Progress is in ``checkpoint``.
    """
    base = stream_write_base(spark, checkpoint)

    def each(batch: DataFrame, batch_id: int) -> None:
        handle(batch, base + batch_id)

    writer = stream.writeStream.foreachBatch(each).outputMode(output_mode).option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    query = writer.start()
    if processing_time and timeout_seconds is not None:
        query.awaitTermination(timeout_seconds)
        query.stop()
    else:
        query.awaitTermination()
    if query.exception():
        raise RuntimeError(f"stream failed: {query.exception()}")
