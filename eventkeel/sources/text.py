"""Text files: one row per line, with ``\\n`` as the only line separator.

Values keep every other character (tabs, vertical tabs, form feeds, carriage returns,
non-ASCII), so lines written and read back are equal as a multiset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LINE_SEPARATOR = "\n"


def write_lines(lines: DataFrame, path: str, column: str = "value") -> None:
    """Write one string column as UTF-8 text files, one line per row."""
    lines.select(column).write.option("lineSep", LINE_SEPARATOR).mode("errorifexists").text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``value: string``, one row per line (empty lines included)."""
    return spark.read.option("lineSep", LINE_SEPARATOR).text(path)
