"""Keyed tables: upsert semantics, truncation, static columns, re-keying and positions."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from eventkeel.operators import keyed
from eventkeel.operators.ordering import position_within_groups
from eventkeel.plans import kv as kv_plans
from eventkeel.plans import wide
from eventkeel.plans.common import fresh_namespace


def kv_table(spark, versioned=False):
    namespace, _ = fresh_namespace(spark, "test")
    return keyed.create_keyed_table(spark, namespace, "kv", "key string, value int", ["key"], versioned=versioned)


def rows_of(spark, table):
    return sorted(tuple(r) for r in keyed.read_keyed(spark, table).collect())


def test_insert_values_seed_and_profile(spark):
    table = kv_table(spark)
    seed = [("chris", 10), ("dan", 1), ("charlieS", 2)]
    keyed.insert_values(spark, table, seed)
    keyed.insert_values(spark, table, seed)
    stored = keyed.read_keyed(spark, table)
    profile = kv_plans.table_profile(stored).first()
    assert profile["row_count"] == 3
    assert (profile["max_key"], profile["max_value"]) == ("chris", 10)
    assert (profile["first_key"], profile["first_value"]) == ("charlieS", 2)


def test_repeated_key_in_one_statement_list_keeps_last(spark):
    table = kv_table(spark)
    keyed.insert_values(spark, table, [("k", 1), ("k", 5), ("k", 3)])
    assert rows_of(spark, table) == [("k", 3)]


def test_null_write_replaces_value(spark):
    table = kv_table(spark)
    keyed.upsert(spark, table, spark.createDataFrame([("k", 1), ("j", 2)], "key string, value int"))
    keyed.upsert(spark, table, spark.createDataFrame([("k", None)], "key string, value int"))
    assert rows_of(spark, table) == [("j", 2), ("k", None)]
    view = spark.sql(f"SELECT * FROM {table.qualified} ORDER BY key").collect()
    assert [tuple(r) for r in view] == [("j", 2), ("k", None)]


def test_versions_decide_whatever_the_write_order(spark):
    writes = spark.createDataFrame(
        [("k", 1, 10), ("k", 2, 30), ("j", 7, 5), ("k", 3, 20), ("j", None, 6)], "key string, value int, v bigint"
    )
    version = [F.col("v")]
    in_one = kv_table(spark, versioned=True)
    keyed.upsert(spark, in_one, writes, version=version)
    newest_first = kv_table(spark, versioned=True)
    keyed.upsert(spark, newest_first, writes.where("v >= 20"), version=version)
    keyed.upsert(spark, newest_first, writes.where("v < 20"), version=version)
    assert rows_of(spark, in_one) == rows_of(spark, newest_first) == [("j", None), ("k", 2)]
    keyed.upsert(spark, in_one, writes, version=version)
    assert rows_of(spark, in_one) == [("j", None), ("k", 2)]


def test_retried_write_id_replaces_itself(spark):
    table = kv_table(spark)
    keyed.upsert(spark, table, spark.createDataFrame([("a", 1)], "key string, value int"), write_id=7)
    keyed.upsert(spark, table, spark.createDataFrame([("b", 2)], "key string, value int"), write_id=7)
    assert rows_of(spark, table) == [("b", 2)]


def test_truncate_then_reload(spark):
    table = kv_table(spark)
    keyed.upsert(spark, table, spark.createDataFrame([("a", 1), ("b", 2)], "key string, value int"))
    keyed.truncate(spark, table)
    assert rows_of(spark, table) == []
    keyed.upsert(spark, table, spark.createDataFrame([("c", 3)], "key string, value int"))
    assert rows_of(spark, table) == [("c", 3)]


def test_create_again_keeps_rows_and_keys(spark):
    namespace, _ = fresh_namespace(spark, "test")
    first = keyed.create_keyed_table(spark, namespace, "t", "a string, b string, c int", ["a"], ["b"])
    keyed.upsert(spark, first, spark.createDataFrame([("x", "y", 1)], "a string, b string, c int"))
    again = keyed.create_keyed_table(spark, namespace, "t", "a string, b string, c int", ["a"], ["b"])
    assert keyed.table_keys(spark, again) == {"partition_key": ["a"], "clustering": ["b"]}
    assert rows_of(spark, again) == [("x", "y", 1)]


def test_null_key_fails_the_write(spark):
    table = kv_table(spark)
    with pytest.raises(Exception, match="null value in primary key column key"):
        keyed.upsert(spark, table, spark.createDataFrame([(None, 1)], "key string, value int"))


def test_upsert_by_position_uses_table_order(spark):
    table = kv_table(spark)
    tuples = spark.createDataFrame([("a", 1), ("b", 2)], "_1 string, _2 int")
    keyed.upsert_by_position(spark, table, tuples)
    assert rows_of(spark, table) == [("a", 1), ("b", 2)]


def seed_events(spark):
    """Made-up events: one pair of store and type twice, one type in two stores, and one event without a store."""
    import datetime as dt

    kinds = [("Lamp Shop", "BUY"), ("Lamp Shop", "BUY"), ("Tea Room", "BUY"), (None, "LOGIN")]
    rows = [("customer-1", dt.datetime(2026, 1, 1, 12, i), f"00000000-0000-4000-8000-{i:012d}", kind, store, "SHOP", "UK",
             f"clerk-{i % 2}", "Clerk") for i, (store, kind) in enumerate(kinds)]
    return spark.createDataFrame(rows, wide.WIDE_SCHEMA)


def test_store_activity_counts_events_per_store_and_type(spark):
    namespace, _ = fresh_namespace(spark, "test")
    table, _ = wide.create_event_tables(spark, namespace)
    keyed.upsert(spark, table, seed_events(spark))
    result = wide.run_sql_in_namespace(spark, namespace, wide.STORE_ACTIVITY_SQL).collect()
    assert {(r[0], r[1]): r[2] for r in result} == {("Lamp Shop", "BUY"): 2, ("Tea Room", "BUY"): 1, (None, "LOGIN"): 0}


def test_later_inserts_win_and_reads_never_repeat_a_key(spark):
    table = kv_table(spark)
    keyed.insert_values(spark, table, [("a", 1), ("b", 2), ("c", 3)])
    read = keyed.read_keyed(spark, table)
    keyed.insert_values(spark, table, [("c", 99)])
    assert rows_of(spark, table) == [("a", 1), ("b", 2), ("c", 99)]
    spark.catalog.refreshTable(table.log)
    assert read.count() == 3


def test_rekey_rejects_null_staff_and_merges(spark):
    namespace, _ = fresh_namespace(spark, "test")
    events = seed_events(spark)
    first = events.limit(1)
    duplicate = first.withColumn("customer_id", F.lit("someone-else"))
    no_staff = first.withColumn("staff_name", F.lit(None).cast("string")).withColumn("id", F.lit("x"))
    result = wide.rekey(spark, events.unionByName(duplicate).unionByName(no_staff), namespace)
    assert result.rejects.count() == result.rejected_rows == 1
    assert result.merged_rows == 1
    stored = keyed.read_keyed(spark, result.table)
    assert stored.count() == 4
    assert keyed.table_keys(spark, result.table)["partition_key"] == ["staff_name"]


def test_positions_match_a_window_with_a_hot_group(spark):
    # A third of the rows belong to one group; positions must equal a plain window's.
    rows = spark.range(0, 3000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("g"), (F.col("id") % 50).cast("string")))
        .alias("g"),
        ((F.col("id") * 7919) % 3001).alias("t"),
        F.col("id").cast("string").alias("id"),
    )
    ours = position_within_groups(spark, rows, ["g"], [F.col("t"), F.col("id")], partitions=8)
    window = Window.partitionBy("g").orderBy("t", "id")
    expected = rows.withColumn("position", F.row_number().over(window).cast("bigint"))
    assert sorted(map(tuple, ours.collect())) == sorted(map(tuple, expected.select(*ours.columns).collect()))


def halves_written_at_once(spark, table, writes):
    """Run two jobs that each hold their rows back until the other has begun to write."""
    from concurrent.futures import ThreadPoolExecutor
    from threading import Barrier

    begun = Barrier(2, timeout=60)
    publish = keyed._publish

    def together(*args):
        begun.wait()
        publish(*args)
        begun.wait()

    keyed._publish = together
    try:
        with ThreadPoolExecutor(2) as jobs:
            list(jobs.map(lambda half: keyed.upsert(spark, table, writes.where(F.col("v") % 2 == half), version=[F.col("v")]), (0, 1)))
    finally:
        keyed._publish = publish


def test_jobs_that_write_at_once_lose_no_row(spark):
    writes = spark.range(60_000).select((F.col("id") % 40_000).cast("string").alias("key"), F.col("id").cast("int").alias("value"), F.col("id").alias("v"))
    for _ in range(3):
        table = kv_table(spark, versioned=True)
        halves_written_at_once(spark, table, writes)
        found = keyed.read_keyed(spark, table).agg(F.count("*"), F.sum("value")).first()
        assert tuple(found) == (40_000, sum(range(20_000, 60_000)))


def test_writes_with_and_without_versions_do_not_mix(spark):
    row = spark.createDataFrame([("a", 1)], "key string, value int")
    with pytest.raises(ValueError, match="needs a version"):
        keyed.upsert(spark, kv_table(spark, versioned=True), row)
    with pytest.raises(ValueError, match="takes no version"):
        keyed.upsert(spark, kv_table(spark), row, version=[F.lit(1)])


def stored_files(spark, table):
    return {f for f in spark.read.option("recursiveFileLookup", "true").parquet(table.location).inputFiles()}


def test_compaction_keeps_newest_rows_and_later_writes(spark, monkeypatch):
    table = kv_table(spark)
    for rows in ([("a", 1), ("b", 1)], [("a", 2)], [("b", None), ("c", 3)]):
        keyed.upsert(spark, table, spark.createDataFrame(rows, "key string, value int"))
    expected, merge = [("a", 2), ("b", None), ("c", 3)], keyed._publish
    old_files = stored_files(spark, table)

    def write_meanwhile(*args):
        monkeypatch.setattr(keyed, "_publish", merge)
        keyed.upsert(spark, table, spark.createDataFrame([("d", 4), ("a", 9)], "key string, value int"))
        merge(*args)

    monkeypatch.setattr(keyed, "_publish", write_meanwhile)
    keyed.compact(spark, table)
    expected = [("a", 9), *expected[1:], ("d", 4)]
    assert rows_of(spark, table) == expected and len(keyed.stored_writes(spark, table)) == 2
    keyed.compact(spark, table)
    assert spark.table(table.log).count() == 4 and rows_of(spark, table) == expected
    assert not old_files & stored_files(spark, table)
    assert keyed.compact(spark, table) is None


@pytest.mark.parametrize("step", ["_publish", "_drop_writes"])
def test_a_compaction_that_stops_halfway_changes_nothing_to_read(spark, monkeypatch, step):
    table = kv_table(spark)
    for value in (1, 2):
        keyed.upsert(spark, table, spark.createDataFrame([("a", value), (f"b{value}", 0)], "key string, value int"))
    before = rows_of(spark, table)

    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(keyed, step, stop)
        with pytest.raises(RuntimeError, match="stopped"):
            keyed.compact(spark, table)
    assert rows_of(spark, table) == before
    keyed.compact(spark, table)
    assert rows_of(spark, table) == before and spark.table(table.log).count() == 3


def test_erased_customers_leave_no_trace_in_files(spark):
    namespace, _ = fresh_namespace(spark, "test")
    events = seed_events(spark)
    shared = events.limit(1).withColumn("customer_id", F.lit("customer-2"))
    by_customer, _ = wide.create_event_tables(spark, namespace)
    for part in (events, events.limit(2), shared):
        keyed.upsert(spark, by_customer, part)
    by_staff = wide.rekey(spark, keyed.read_keyed(spark, by_customer), namespace).table
    assert keyed.read_keyed(spark, by_staff).where("customer_id = 'customer-2'").count() == 0
    for rows in (4, 0):
        assert wide.erase_customer(spark, by_customer, by_staff, "customer-1") == {by_customer.name: rows, by_staff.name: rows}
        assert [r.customer_id for t in (by_customer, by_staff) for r in keyed.read_keyed(spark, t).collect()] == ["customer-2"] * 2
        for table in (by_customer, by_staff):
            left = spark.read.option("recursiveFileLookup", "true").parquet(table.location)
            assert left.where("customer_id = 'customer-1'").count() == 0
