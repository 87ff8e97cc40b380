"""Helpers shared by the jobs: table loading, per-run namespaces and logging."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from eventkeel.operators.keyed import create_namespace
from eventkeel.session import run_folder, run_namespace
from eventkeel.sources.tables import read_table

log = logging.getLogger("eventkeel")

# The wide customer-keyed event table: partition key customer_id, clustering time and id.
WIDE_SCHEMA = (
    "customer_id string, time timestamp, id string, event_type string, store_name string, "
    "store_type string, store_location string, staff_name string, staff_title string"
)
WIDE_COLUMNS = tuple(part.split()[0] for part in WIDE_SCHEMA.split(", "))


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def fresh_namespace(spark: SparkSession, base: str) -> tuple[str, str]:
    """A new namespace (``<base>_<run id>``) stored in a new folder under the shared folder.

    Jobs run in their own namespace so that repeated runs in one session, or runs over
    different data folders, never read each other's rows.
    """
    namespace = run_namespace(base)
    folder = run_folder(spark, namespace)
    create_namespace(spark, namespace, f"{folder}/{namespace}.db")
    return namespace, folder


def preview(rows: DataFrame, label: str, n: int = 10) -> list:
    """Print up to ``n`` rows to standard error (a bounded ``limit``, never the whole frame)."""
    import sys

    shown = rows.limit(n).collect()
    print(f"-- {label}: {len(shown)} row(s)", file=sys.stderr)
    for row in shown:
        print(f"   {tuple(row)}", file=sys.stderr)
    return shown
