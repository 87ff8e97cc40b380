"""Column functions against hand-worked answers and brute-force Python versions."""

from __future__ import annotations

import datetime as dt
import hashlib
import re
import uuid

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventkeel.functions import events as ev
from eventkeel.functions.text import java_split, words
from eventkeel.functions.uuids import (
    TIME_UUID_PATTERN,
    is_time_uuid, md5_uuid, random_uuid, time_uuid, time_uuid_instant, time_uuid_ticks,
)
from eventkeel.operators.aggregates import summary_stats

JAVA_WS = re.compile(r"[ \t\n\x0b\f\r]+")


def java_split_brute_force(line: str) -> list[str]:
    """Java's String.split("\\s+"): trailing empty strings removed, "" gives [""]."""
    if line == "":
        return [""]
    parts = JAVA_WS.split(line)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def split_all(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, v string")
    rows = df.select("i", java_split("v").alias("t"), words("v").alias("w")).collect()
    return {r["i"]: (list(r["t"]), list(r["w"])) for r in rows}


def test_java_split_fixed_cases(spark):
    lines = ["a b", "a\tb", "a\x0bb", "  a b", "a b  ", "", "   ", "a\xa0b", "a b", "\f\r"]
    got = split_all(spark, lines)
    assert got[0][0] == got[1][0] == got[2][0] == ["a", "b"]
    assert got[3][0] == ["", "a", "b"]
    assert got[4][0] == ["a", "b"]
    assert got[5][0] == [""]
    assert got[6][0] == []
    assert got[7][0] == ["a\xa0b"]
    assert got[8][0] == ["a b"]
    assert got[9][0] == []
    assert got[3][1] == ["a", "b"] and got[5][1] == [] and got[6][1] == []


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet="ab \t\n\x0b\f\r\xa0 .", max_size=12), min_size=1, max_size=20))
def test_java_split_matches_brute_force(spark, lines):
    got = split_all(spark, lines)
    for i, line in enumerate(lines):
        assert got[i][0] == java_split_brute_force(line), repr(line)
        assert got[i][1] == [t for t in java_split_brute_force(line) if t], repr(line)


def test_time_uuid_round_trip(spark):
    instants = [dt.datetime(2026, 3, 1, 0, 9, 40, 892000), dt.datetime(1999, 12, 31, 23, 59, 59, 999999),
                dt.datetime(2026, 3, 1, 0, 9, 40, 892000)]
    df = spark.createDataFrame([(t, 3, i) for i, t in enumerate(instants)], "ts timestamp, p int, o bigint")
    rows = df.select(
        "ts", time_uuid("ts", "p", "o").alias("u")
    ).select("ts", "u", time_uuid_instant("u").alias("back"), time_uuid_ticks("u").alias("ticks"),
             is_time_uuid("u").alias("ok")).collect()
    assert len({r["u"] for r in rows}) == 3
    for r in rows:
        parsed = uuid.UUID(r["u"])
        assert parsed.version == 1 and r["ok"] and r["u"] == r["u"].lower()
        assert r["back"] == r["ts"]
        assert parsed.time == r["ticks"]


def test_md5_and_random_uuids(spark):
    df = spark.range(0, 50).select(F.col("id"), md5_uuid("id").alias("m"), random_uuid().alias("r"))
    rows = df.collect()
    for r in rows:
        assert r["m"] == str(uuid.UUID(hashlib.md5(str(r["id"]).encode()).hexdigest()))
        assert uuid.UUID(r["r"]).version == 4
    assert len({r["r"] for r in rows}) == 50


def decode(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "offset int, value string")
    return {r["offset"]: r for r in ev.decode_events(df).collect()}


def test_decode_reasons(spark):
    # Made-up messages for the test, one per reject reason and edge.
    good = '{"customer_id":"joe","staff_id":"chris","store_type":"WEB","group":"NEW_CUSTOMER","content":"x"}'
    values = [
        "{bad", "", "[1, 2]",
        '{"staff_id":"s","store_type":"WEB","group":"G","content":"c"}',
        '{"customer_id":null,"staff_id":"s","store_type":"WEB","group":"G","content":"c"}',
        '{"customer_id":"a","store_type":"WEB","group":"G","content":"c"}',
        '{"customer_id":"a","staff_id":"s","store_type":"WEB","group":"G","content":"c","time":"not-a-uuid"}',
        '{"customer_id":"a","staff_id":"s","store_type":"WEB","group":"G","content":"c","time":""}',
        "  \n" + good + "\n ",
        '{"customer_id":"a","staff_id":"s","store_type":"WEB","group":null,"content":"c","extra":1,'
        '"time":"5D2DB080-17E9-11F1-A66F-49A8ECC187BC","event_type":"buy"}',
        '{"customer_id":"a","staff_id":"s","store_type":"WEB","group":"G","content":"c",'
        '"time":"29e38fab-fa4b-4869-afd5-aa17de26d12b"}',
    ]
    got = decode(spark, values)
    reasons = [got[i]["reject_reason"] for i in range(len(values))]
    assert reasons == ["malformed", "malformed", "malformed", "missing_field", "missing_field", "missing_field",
                       "bad_time", "bad_time", None, None, "bad_time"]
    assert got[8]["customer_id"] == "joe" and got[8]["time"] is None and got[8]["event_type"] is None
    assert got[9]["group"] is None and got[9]["time"] == "5d2db080-17e9-11f1-a66f-49a8ecc187bc"
    assert got[9]["event_type"] == "buy"


def test_defaults_and_composite_key(spark):
    # Made-up events: one with only the five required fields, two whose keys collide.
    values = [
        '{"customer_id":"joe","staff_id":"chris","store_type":"WEB","group":"NEW_CUSTOMER","content":"lots"}',
        '{"customer_id":"a-b","staff_id":"s","store_type":"W","group":"g","content":"c","event_type":"c"}',
        '{"customer_id":"a","staff_id":"s","store_type":"W","group":"g","content":"c","event_type":"b-c"}',
    ]
    df = spark.createDataFrame([(0, i, v) for i, v in enumerate(values)], "partition int, offset bigint, value string")
    accepted = ev.accepted_events(ev.decode_events(df))
    out = ev.with_event_defaults(accepted, F.current_timestamp(), "partition", "offset").select(
        "offset", "time", "event_type", "time_defaulted", ev.composite_key("customer_id", "event_type").alias("k")
    ).collect()
    rows = {r["offset"]: r for r in out}
    assert rows[0]["event_type"] == "BUY" and rows[0]["time_defaulted"]
    assert uuid.UUID(rows[0]["time"]).version == 1
    assert rows[1]["k"] == rows[2]["k"] == "a-b-c"
    nulls = spark.createDataFrame([("x", None)], "a string, b string").select(ev.composite_key("a", "b")).first()[0]
    assert nulls == "x-null"


def test_encode_json_keeps_nulls(spark):
    df = spark.createDataFrame([("joe", None)], "customer_id string, group string")
    assert df.select(ev.encode_json("customer_id", "group")).first()[0] == '{"customer_id":"joe","group":null}'


def test_summary_stats_golden(spark):
    df = spark.createDataFrame([(float(v),) for v in [2, 4, 4, 4, 5, 5, 7, 9]] + [(None,)], "t double")
    row = summary_stats(df, "t").first()
    assert (row["n"], row["mean"], row["max"], row["min"]) == (8, 5.0, 9.0, 2.0)
    assert row["stdev"] == pytest.approx(2.0, rel=1e-12)
    empty = summary_stats(df.where("t > 100"), "t").first()
    assert (empty["n"], empty["mean"], empty["stdev"], empty["max"], empty["min"]) == (0, None, None, None, None)


def test_line_separators_do_not_end_a_line(spark):
    line = spark.createDataFrame([("a \u2028",)], "line string")
    assert line.select(java_split("line")).first()[0] == ["a", "\u2028"]


def test_time_uuid_pattern_covers_the_whole_text(spark):
    good = "c7aaba40-15f4-11f1-8000-000000000000"
    texts = spark.createDataFrame([(good,), (good + "\n",)], "text string")
    assert [r[0] for r in texts.select(F.col("text").rlike(TIME_UUID_PATTERN)).collect()] == [True, False]


def test_text_after_the_object_is_malformed_and_repeated_keys_are_not(spark):
    """Made-up messages around one valid event."""
    good = '{"customer_id": "c", "staff_id": null, "store_type": "WEB", "group": "g", "content": "x"'
    cases = {
        good + "}": None,
        " \n" + good + "}\t": None,
        good + ', "other": 1, "other": {"a": [2]}}': None,
        good + ', "content": "y"}': None,
        good + ', "other": "}{]["}': None,
        good + "} " + good + "}": "malformed",
        good + "}," + good + "}": "malformed",
        good + "}]": "malformed",
        good + "}] {}": "malformed",
        good + "},0] {}": "malformed",
        good + "} x": "malformed",
        "[" + good + "}]": "malformed",
        good + ", 'other': 1}": "malformed",
        good + ', "other": NaN}': "malformed",
        good + ', "other": }': "malformed",
        good: "malformed",
        "{}": "missing_field",
        "null": "malformed",
    }
    frame = spark.createDataFrame([(value,) for value in cases], "value string")
    got = {r["value"]: (r["reject_reason"], r["content"]) for r in ev.decode_events(frame).collect()}
    assert {value: reason for value, (reason, _) in got.items()} == cases
    assert got[good + ', "content": "y"}'][1] == "y"
