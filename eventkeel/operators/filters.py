"""Projections and filters; all stay declarative so Catalyst pushes them into the scan."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def project_typed(df: DataFrame, column: str, type_name: str = "double") -> DataFrame:
    """One column read as the given type."""
    return df.select(F.col(column).cast(type_name).alias(column))


def project_remap(df: DataFrame, mapping: dict[str, object]) -> DataFrame:
    """Pick, rename and reorder columns by a target-to-source mapping (names or Columns)."""
    return df.select(*[(F.col(src) if isinstance(src, str) else src).alias(target) for target, src in mapping.items()])


def filter_key_equals(df: DataFrame, column: str, value: object) -> DataFrame:
    """Rows whose column equals a bound value exactly (a literal, never spliced into SQL)."""
    return df.where(F.col(column) == F.lit(value))


def filter_range(df: DataFrame, column: str, lo: object, hi: object) -> DataFrame:
    """Rows with ``lo <= column <= hi``, both ends included."""
    return df.where(F.col(column).between(lo, hi))


def filter_is_null(df: DataFrame, column: str, keep_null: bool = True) -> DataFrame:
    """Rows whose column is null (or, with ``keep_null=False``, the complement)."""
    return df.where(F.col(column).isNull() if keep_null else F.col(column).isNotNull())
