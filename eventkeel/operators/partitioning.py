"""Partitioning helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Parquet keeps a long text that many rows repeat once per file, as long as a file's different texts stay well below 1 MiB.
TEXT_BYTES = 1 << 18


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a frame over all cores before CPU-heavy row work, if it has fewer partitions.

    A small file (one Parquet row group) or a small stream batch arrives as one or two
    partitions, which would leave the other cores idle while JSON is parsed or text is
    tokenized. Large inputs already have at least as many partitions and pass unchanged,
    so no shuffle is added where it would not pay. Each partition is dealt out over all
    cores, so that no task gets more rows when there are more partitions. A streaming frame is left as it is;
    its micro-batches are spread inside ``foreachBatch``.
    """
    if df.isStreaming:
        return df
    want = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    found = df.rdd.getNumPartitions()
    return df.repartition(want * max(found, 1)) if found < want else df


def spread_text(df: DataFrame, text: str, part_bytes: int = TEXT_BYTES) -> DataFrame:
    """Deal rows out so that a partition holds about ``part_bytes`` bytes of text, however many rows there are.

    For rows that are persisted once decoded, and for work that repeats each text in many rows:
    written as Parquet, a partition's few texts fit the dictionary and are stored once each
    instead of once per row.
    """
    total = df.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return df.repartition(max(df.sparkSession.sparkContext.defaultParallelism, -(-total // part_bytes)))
