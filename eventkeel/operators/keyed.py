"""Keyed tables: primary-key upserts on Parquet catalog tables.

Parquet tables keep every row they are given, so a keyed table is two catalog objects in a
namespace:

* ``<name>__writes``: a Parquet table partitioned by ``_write``, one partition per write.
  Each row also carries ``_version`` (``array<bigint>``), which orders the rows of one key:
  the caller's version (for example write time and write id) or, by default, the write id.
* ``<name>``: a view with the latest row per primary key, so SQL over the namespace sees
  keyed semantics.

A write first keeps the newest row per key of its own input (a partial-then-final
aggregation, so a hot key is combined map-side). It puts its files into a folder that no other
write uses and then adds the folder to the table as a partition, one step in the catalog. Jobs
that write at the same time therefore cannot disturb each other, and a write that fails leaves
nothing to see. A retried write with the same id replaces its earlier attempt. Reading takes,
per key, the row with the largest ``(_version, _write)``; :func:`compact` does the same to the
stored writes, so that reads stay fast.
"""

from __future__ import annotations

import random
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

VERSION = "_version"
WRITE = "_write"
PROP_PARTITION_KEY = "eventkeel.partition_key"
PROP_CLUSTERING = "eventkeel.clustering"
PROP_VERSIONED = "eventkeel.versioned"


@dataclass(frozen=True)
class KeyedTable:
    """A keyed table: partition key, clustering columns and data columns in table order."""

    namespace: str
    name: str
    partition_key: tuple[str, ...]
    clustering: tuple[str, ...]
    columns: tuple[str, ...]
    types: tuple[str, ...]
    versioned: bool
    location: str

    @property
    def key(self) -> tuple[str, ...]:
        return self.partition_key + self.clustering

    @property
    def values(self) -> tuple[str, ...]:
        return tuple(c for c in self.columns if c not in self.key)

    @property
    def qualified(self) -> str:
        return f"`{self.namespace}`.`{self.name}`"

    @property
    def log(self) -> str:
        return _log_name(self.namespace, self.name)


def _q(name: str) -> str:
    return f"`{name}`"


def _schema(spark: SparkSession, schema: str | StructType) -> StructType:
    if isinstance(schema, StructType):
        return schema
    return spark.createDataFrame([], schema).schema


def create_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> None:
    """``CREATE DATABASE IF NOT EXISTS``; an existing namespace is left as it is."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_q(namespace)}{where}")


def create_keyed_table(
    spark: SparkSession,
    namespace: str,
    name: str,
    schema: str | StructType,
    partition_key: list[str] | tuple[str, ...],
    clustering: list[str] | tuple[str, ...] = (),
    versioned: bool = False,
) -> KeyedTable:
    """Create a keyed table unless it exists; an existing table keeps its rows and keys.

    The key columns are recorded in the table properties, since Parquet tables have no
    primary-key constraint. So is ``versioned``: whether every write brings its own version
    (for example the time of an event) or writes count in the order in which they are made.
    """
    struct = _schema(spark, schema)
    names = [f.name for f in struct.fields]
    for column in list(partition_key) + list(clustering):
        if column not in names:
            raise ValueError(f"key column {column!r} is not in the schema")
    ddl = ", ".join(f"{_q(f.name)} {f.dataType.simpleString()}" for f in struct.fields)
    props = {
        PROP_PARTITION_KEY: ",".join(partition_key),
        PROP_CLUSTERING: ",".join(clustering),
        PROP_VERSIONED: str(versioned).lower(),
    }
    prop_sql = ", ".join(f"'{k}'='{v}'" for k, v in props.items())
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {_log_name(namespace, name)} ({ddl}, {VERSION} ARRAY<BIGINT>, {WRITE} BIGINT) "
        f"USING parquet PARTITIONED BY ({WRITE}) TBLPROPERTIES ({prop_sql})"
    )
    table = keyed_table(spark, namespace, name)
    spark.sql(f"CREATE VIEW IF NOT EXISTS {table.qualified} AS {_view_sql(table)}")
    return table


def _log_name(namespace: str, name: str) -> str:
    return f"`{namespace}`.`{name}__writes`"


def _properties(spark: SparkSession, log: str) -> dict[str, str]:
    return {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {log}").collect()}


def keyed_table(spark: SparkSession, namespace: str, name: str) -> KeyedTable:
    """Look up a keyed table created by :func:`create_keyed_table`."""
    log = _log_name(namespace, name)
    props = _properties(spark, log)
    partition_key = tuple(c for c in props[PROP_PARTITION_KEY].split(",") if c)
    clustering = tuple(c for c in props.get(PROP_CLUSTERING, "").split(",") if c)
    fields = [f for f in spark.table(log).schema.fields if f.name not in (VERSION, WRITE)]
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {log}").where("col_name = 'Location'").first()
    return KeyedTable(namespace, name, partition_key, clustering, tuple(f.name for f in fields),
                      tuple(f.dataType.simpleString() for f in fields), props[PROP_VERSIONED] == "true",
                      described["data_type"].rstrip("/"))


def _view_sql(table: KeyedTable) -> str:
    keys = ", ".join(_q(c) for c in table.key)
    packed = ", ".join([VERSION, WRITE] + [_q(c) for c in table.values])
    picked = ", ".join(_q(c) if c in table.key else f"_r.{_q(c)} AS {_q(c)}" for c in table.columns)
    return (
        f"SELECT {picked} FROM (SELECT {keys}, max(struct({packed})) AS _r "
        f"FROM {table.log} GROUP BY {keys})"
    )


def micros(column: str | Column) -> Column:
    """A timestamp as epoch microseconds, for use in a version."""
    return F.unix_micros(F.col(column) if isinstance(column, str) else column)


def _checked_key(column: str) -> Column:
    return (
        F.when(F.col(column).isNull(), F.raise_error(F.lit(f"null value in primary key column {column}")))
        .otherwise(F.col(column))
        .alias(column)
    )


def latest_per_key(rows: DataFrame, key: list[str] | tuple[str, ...], order: list[str]) -> DataFrame:
    """Keep, per key, the row with the largest ``order`` columns (ties: largest values).

    ``max(struct(order..., values...))`` aggregates partially before the shuffle, so a key
    holding a large share of the rows is reduced map-side instead of landing whole in one task.
    """
    rest = [c for c in rows.columns if c not in key and c not in order]
    packed = F.max(F.struct(*order, *rest)).alias("_r")
    picked = [F.col(c) if c in key else F.col("_r")[c].alias(c) for c in rows.columns]
    return rows.groupBy(*key).agg(packed).select(*picked)


def new_write_id() -> int:
    """An id that rises with time and that jobs writing at once do not share."""
    return time.time_ns() + random.randint(1, 1_000_000)


def stored_writes(spark: SparkSession, table: KeyedTable) -> list[int]:
    """Ids of the writes that are stored for the table, oldest first."""
    rows = spark.sql(f"SHOW PARTITIONS {table.log}").collect()
    return sorted(int(r["partition"].split("=")[1]) for r in rows)


def _publish(table: KeyedTable, rows: DataFrame, write: int) -> None:
    """Write rows (table columns and VERSION) to a folder of their own and add it to the table as one write."""
    # Inside foreachBatch the rows belong to the stream's session; the catalog is shared.
    session = rows.sparkSession
    typed = [F.col(c).cast(t).alias(c) for c, t in zip(table.columns, table.types)]
    folder = f"{table.location}/{WRITE}={write}-{uuid.uuid4().hex}"
    rows.select(*typed, VERSION).write.parquet(folder)
    session.sql(f"ALTER TABLE {table.log} DROP IF EXISTS PARTITION ({WRITE}={write})")
    session.sql(f"ALTER TABLE {table.log} ADD PARTITION ({WRITE}={write}) LOCATION '{folder}'")


def _drop_writes(spark: SparkSession, table: KeyedTable, writes: list[int]) -> None:
    """Remove stored writes from the table, their files included."""
    if writes:
        parts = ", ".join(f"PARTITION ({WRITE}={write})" for write in writes)
        spark.sql(f"ALTER TABLE {table.log} DROP IF EXISTS {parts}")


def upsert(
    spark: SparkSession,
    table: KeyedTable,
    rows: DataFrame,
    version: list[Column] | None = None,
    write_id: int | None = None,
    unique: bool = False,
    within: Column | None = None,
) -> int:
    """Merge ``rows`` into ``table`` by primary key, binding columns by name.

    ``version`` orders the writes of one key (bigint expressions, compared left to right). A
    table created as versioned needs it in every write, and any other table takes none: there
    later writes win, and ``within`` orders the rows of this write. ``write_id`` names the write:
    a stream passes one derived from its batch id, so a retried batch replaces itself.
    ``unique=True`` skips the per-write de-duplication when the caller guarantees one row per
    key. A null key column fails the write. Several jobs may write at once. Returns the write id.
    """
    missing = [c for c in table.columns if c not in rows.columns]
    if missing:
        raise ValueError(f"rows lack columns {missing} of {table.qualified}")
    if table.versioned != bool(version):
        raise ValueError(f"{table.qualified} {'needs a version in' if table.versioned else 'takes no version with'} every write")
    write = new_write_id() if write_id is None else int(write_id)
    order = version or [F.lit(write), *([] if within is None else [within])]
    stamp = F.array(*[v.cast("bigint") for v in order])
    prepared = rows.select(
        *[_checked_key(c) if c in table.key else F.col(c) for c in table.columns],
        stamp.alias(VERSION),
    )
    if not unique:
        prepared = latest_per_key(prepared, table.key, [VERSION])
    _publish(table, prepared, write)
    return write


def _merge(spark: SparkSession, table: KeyedTable, writes: list[int], rows: DataFrame) -> int:
    """Store the newest of ``rows`` per key as one write in place of ``writes``."""
    newest = latest_per_key(rows, table.key, [VERSION, WRITE])
    merged = new_write_id()
    _publish(table, newest.drop(WRITE), merged)
    _drop_writes(spark, table, writes)
    return merged


def compact(spark: SparkSession, table: KeyedTable) -> int | None:
    """Merge all stored writes into one that holds each key's newest row, and delete them.

    Rows keep their versions, so writes made meanwhile are judged as before, and stay. If the
    merge stops before its write is added, nothing has changed; if it stops after that, some
    rows are stored twice, which reads merge and the next call cleans up. Reads that began
    before the old files were deleted may have to be repeated. Do not merge writes of a stream
    batch that may still be retried. Returns the new write's id, or None if there was nothing
    to merge.
    """
    writes = stored_writes(spark, table)
    if len(writes) < 2:
        return None
    return _merge(spark, table, writes, spark.table(table.log).where(F.col(WRITE).isin(writes)))


def take_back(spark: SparkSession, table: KeyedTable, writes: list[int]) -> None:
    """Undo whole writes: what they had replaced counts again, and what replaced them stays.

    Writes that have been merged by :func:`compact` can no longer be told apart; their ids are ignored.
    """
    _drop_writes(spark, table, writes)


def erase(spark: SparkSession, table: KeyedTable, condition: Column) -> int:
    """Delete every stored row for which ``condition`` holds, replaced versions included.

    Only the writes that hold such rows are stored anew, merged and without them; their old
    files are deleted. If the condition is not about the key, an older version of a key that
    does not meet it counts again. Rows that other jobs write meanwhile stay. Returns the number
    of keys that had such rows.
    """
    log, found = spark.table(table.log), F.coalesce(condition, F.lit(False))
    writes = [r[0] for r in log.where(found).select(WRITE).distinct().collect()]
    if not writes:
        return 0
    touched = log.where(F.col(WRITE).isin(writes))
    erased = touched.where(found).select(*table.key).distinct().count()
    _merge(spark, table, writes, touched.where(~found))
    return erased


def erase_keys(spark: SparkSession, table: KeyedTable, keys: DataFrame) -> None:
    """Delete the rows with the given keys, replaced versions included; as :func:`erase`, for any number of keys."""
    log, key = spark.table(table.log), list(table.key)
    writes = [r[0] for r in log.join(keys, key, "left_semi").select(WRITE).distinct().collect()]
    if writes:
        _merge(spark, table, writes, log.where(F.col(WRITE).isin(writes)).join(keys, key, "left_anti"))


def upsert_by_position(
    spark: SparkSession,
    table: KeyedTable,
    rows: DataFrame,
    columns: list[str] | None = None,
    version: list[Column] | None = None,
) -> int:
    """Bind unnamed tuple slots to ``columns`` (or the table's own order), then upsert.

    Version expressions may name the tuple's extra trailing slots by their original names.
    """
    names = list(columns or table.columns)
    slots = rows.columns[: len(names)]
    if len(slots) < len(names):
        raise ValueError(f"tuples have {len(slots)} slots, the column list {len(names)}")
    extra = rows.columns[len(names):]
    bound = rows.select(*[F.col(s).alias(n) for s, n in zip(slots, names)], *extra)
    return upsert(spark, table, bound, version=version)


def insert_values(spark: SparkSession, table: KeyedTable, values: list[tuple]) -> int:
    """Insert literal rows, one statement each in order; a repeated key keeps the last one.

    Meant for a handful of literal rows (seed data); tables go through :func:`upsert`.
    """
    schema = spark.table(table.log).select(*table.columns).schema
    frame = spark.createDataFrame([tuple(v) + (i,) for i, v in enumerate(values)], schema.add("_statement", LongType()))
    return upsert(spark, table, frame, within=F.col("_statement"))


def truncate(spark: SparkSession, table: KeyedTable) -> None:
    """Empty the table: all writes stored so far go, with their files."""
    _drop_writes(spark, table, stored_writes(spark, table))


def read_keyed(spark: SparkSession, table: KeyedTable) -> DataFrame:
    """The latest row per primary key, in table column order."""
    log = spark.table(table.log)
    return latest_per_key(log.select(*table.columns, VERSION, WRITE), table.key, [VERSION, WRITE]).select(
        *table.columns
    )


def read_marking(spark: SparkSession, table: KeyedTable, write: int, name: str = "changed") -> DataFrame:
    """As :func:`read_keyed`, with a column that says whether a row comes from the given write."""
    newest = latest_per_key(spark.table(table.log), table.key, [VERSION, WRITE])
    return newest.select(*table.columns, (F.col(WRITE) == write).alias(name))


def read_distinct(spark: SparkSession, table: KeyedTable) -> DataFrame:
    """All stored rows as a plain scan, without merging.

    For a table that only the calling job writes, never repeating a key, and that nobody compacts meanwhile.
    """
    return spark.table(table.log).select(*table.columns)


def table_keys(spark: SparkSession, table: KeyedTable) -> dict[str, list[str]]:
    """The key columns recorded for a table."""
    props = _properties(spark, table.log)
    return {
        "partition_key": [c for c in props.get(PROP_PARTITION_KEY, "").split(",") if c],
        "clustering": [c for c in props.get(PROP_CLUSTERING, "").split(",") if c],
    }
