"""Named Parquet tables in a data folder (one ``<name>.parquet`` per table)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a data folder; filters and projections push into the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def in_id_slices(rows: DataFrame, column: str, lower: int, upper: int, slices: int) -> DataFrame:
    """Rows with ``lower <= column <= upper``, read in ``slices`` id ranges of equal width at the same time.

    Each slice is a scan of its own with its range pushed down, so it reads only the files and
    row groups that hold its ids.
    """
    cuts = [lower + (upper + 1 - lower) * i // slices for i in range(slices + 1)]
    ranges = [rows.where(F.col(column).between(a, b - 1)) for a, b in zip(cuts, cuts[1:]) if a < b]
    return reduce(DataFrame.union, ranges) if ranges else rows.limit(0)
