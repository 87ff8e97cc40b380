"""Clock columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def now_millis() -> Column:
    """The query's current time cut to whole milliseconds (the epoch-millisecond clock).

    ``current_timestamp()`` is fixed once per query, so every row of one query shares it.
    """
    return F.date_trunc("millisecond", F.current_timestamp()).cast("timestamp")


def from_epoch_millis(millis: str | Column) -> Column:
    """A supplied epoch-millisecond clock value as a timestamp."""
    return F.timestamp_millis(F.col(millis) if isinstance(millis, str) else millis)
