"""Queries whose results may vary: estimates within their allowed error, clocks, samples, topics and timelines."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from eventkeel.functions.uuids import time_uuid_ticks
from eventkeel.plans import messages, streams, text, weather, wide
from eventkeel.plans.common import WIDE_COLUMNS
from tests.compare import duck


def test_distinct_words_and_customers_are_within_five_percent(spark, sf001):
    con = duck(sf001)
    exact = con.execute(text.DISTINCT_WORDS_ORACLE_SQL).fetchone()[0]
    assert abs(text.approx_distinct_words(spark, sf001).first()[0] - exact) <= 0.05 * exact
    exact = dict(con.execute(wide.DISTINCT_CUSTOMERS_ORACLE_SQL).fetchall())
    got = {r.store_name: r.customers for r in wide.approx_distinct_customers_by_store(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[s] - n) <= (0.05 * n if n >= 20 else 1) for s, n in exact.items())


def test_frequent_words_are_complete_and_close(spark, sf001):
    counts = dict(duck(sf001).execute(text.WORD_COUNT_ORACLE_SQL).fetchall())
    total = sum(counts.values())
    got = {r.word: r.count_estimate for r in text.approx_frequent_words(spark, sf001).collect()}
    assert {w for w, n in counts.items() if n >= 0.001 * total} <= got.keys()
    assert all(counts[w] >= 0.0005 * total and abs(n - counts[w]) <= 0.0005 * total for w, n in got.items())


def test_quantiles_are_within_one_percent_of_their_rank(spark, sf001):
    readings = {}
    for station, value in duck(sf001).execute("SELECT wsid, temperature FROM raw_weather_data WHERE temperature IS NOT NULL").fetchall():
        readings.setdefault(station, []).append(value)
    got = {r.wsid: r for r in weather.approx_temperature_quantiles(spark, sf001).collect()}
    assert got.keys() == readings.keys()
    for station, values in readings.items():
        values.sort()
        slack = max(1, len(values) // 100)
        for share, value in ((0.5, got[station].p50), (0.95, got[station].p95)):
            rank = -(-len(values) * share // 1)
            near = values[max(int(rank) - slack - 1, 0): int(rank) + slack]
            assert value in values and near[0] <= value <= near[-1]


def test_taken_rows_are_word_counts(spark, sf001):
    counts = dict(duck(sf001).execute(text.WORD_COUNT_ORACLE_SQL).fetchall())
    got = [tuple(r) for r in text.take_n(spark, sf001).collect()]
    assert len(got) == len(set(got)) == 10 and all(counts[word] == n for word, n in got)


def test_published_messages_hold_whole_events(spark, tiny):
    events = {(r.customer_id, r.id, r.event_type, r.staff_name) for r in wide.wide_events(spark, tiny).collect()}
    published = wide.topic_publish(spark, tiny).collect()
    fields = [json.loads(r.value) for r in published]
    assert len(published) == len(events) and all(set(f) == set(WIDE_COLUMNS) and f["customer_id"] == r.key for f, r in zip(fields, published))
    assert {(f["customer_id"], f["id"], f["event_type"], f["staff_name"]) for f in fields} == events


def test_strict_decoding_fails_on_the_first_reject(spark, odd):
    with pytest.raises(Exception, match="undecodable message"):
        messages.json_decode_strict(spark, odd).collect()


def test_a_timeline_numbers_one_customers_events_by_their_own_time(spark, odd):
    accepted = messages.json_decode(spark, odd).where("customer_id = 'velkaro'")
    untimed, timed = accepted.where("time IS NULL").count(), {r.time for r in accepted.where("time IS NOT NULL").collect()}
    got = streams.customer_event_timeline(spark, odd).select("position", "time", time_uuid_ticks("time").alias("ticks")).orderBy("position").collect()
    assert [r.position for r in got] == list(range(1, len(timed) + untimed + 1)) and timed <= {r.time for r in got}
    assert [(r.ticks, r.time) for r in got] == sorted((r.ticks, r.time) for r in got)
