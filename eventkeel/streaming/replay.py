"""Replay a stored table as a file stream, for backfills and restartable offline runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stage_stream_files(rows: DataFrame, path: str, arrival: str, slices: int) -> int:
    """Write ``rows`` as files that a file stream replays in order of arrival.

    The rows are cut into ``slices`` of about equal size by arrival time and written one slice
    after another, each by as many tasks as the scan has, so later arrivals are in newer files.
    Returns the number of files that make up about one slice.
    """
    time = F.unix_micros(arrival)
    cuts = rows.agg(F.percentile_approx(time, [i / slices for i in range(1, slices)])).first()[0] or []
    place = sum((F.coalesce((time > cut).cast("int"), F.lit(0)) for cut in cuts), F.lit(0))
    for i in range(len(cuts) + 1):
        rows.where(place == i).write.mode("append").parquet(path)
    return -(-len(rows.sparkSession.read.schema(rows.schema).parquet(path).inputFiles()) // slices) or 1
