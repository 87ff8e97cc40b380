"""Tables kept in line with sources that change, and counts of customers logged in, on small made-up rows."""

from __future__ import annotations

import datetime as dt

from eventkeel.operators import keyed
from eventkeel.plans import wide
from eventkeel.plans.common import WIDE_SCHEMA, fresh_namespace

NOON = dt.datetime(2026, 3, 1, 12)
STORE, STAFF, EVENTS = ("store_name string, location string, store_type string", "name string, job_title string",
                        "id bigint, customer string, time timestamp, event_type string, store string, staff string")


def test_refresh_takes_nulls_and_keeps_details_of_unknown_names(spark):
    namespace, _ = fresh_namespace(spark, "test")
    table, _ = wide.create_event_tables(spark, namespace)
    rows = [("kim", NOON, str(i), "BUY", shop, "WEB", "US", name, "Clerk") for i, (shop, name) in enumerate(
        [("shop", "Ann"), ("shop ", "Ann"), (None, None), ("still", "Bob")])]
    keyed.upsert(spark, table, spark.createDataFrame(rows, WIDE_SCHEMA))
    store = spark.createDataFrame([("shop", "NZ", None), ("still", "US", "WEB")], STORE)
    staff = spark.createDataFrame([("Ann", "Clerk"), ("Bob", None)], STAFF)
    marked = keyed.read_marking(spark, table, wide.refresh_event_details(spark, table, store, staff))
    assert {r.id: (r.store_type, r.store_location, r.staff_title, r.changed) for r in marked.collect()} == {
        "0": (None, "NZ", "Clerk", True), "1": ("WEB", "US", "Clerk", False), "2": ("WEB", "US", "Clerk", False), "3": ("WEB", "US", None, True)}
    again = wide.refresh_event_details(spark, table, store, staff)
    assert keyed.read_marking(spark, table, again).where("changed").count() == 0


def test_peaks_count_those_who_stay_and_leave_out_what_changes_nothing(spark):
    at = lambda minutes: NOON + dt.timedelta(minutes=minutes)
    rows = [("a", at(0), "1", "LOGIN"), ("a", at(5), "2", "LOGIN"), ("b", at(10), "3", "LOGIN"), ("b", at(10), "4", "LOGOUT"), ("c", at(20), "5", "LOGIN"),
            ("c", at(60), "6", "LOGOUT"), ("a", at(190), "7", "LOGOUT"), ("d", at(200), "8", "logout"), ("d", at(250), "9", "LOGOUT")]
    events = spark.createDataFrame(rows, "customer_id string, time timestamp, id string, event_type string")
    # At 13:00 sharp one of two leaves, so 13:00 never sees both; at 15:00 one is still there.
    assert [(r.hour_start, r.peak, r.at_end) for r in wide.peak_logins(spark, events).orderBy("hour_start").collect()] == [
        (at(0), 2, 2), (at(60), 1, 1), (at(180), 1, 0), (at(240), 0, 0)]
    assert wide.peak_logins(spark, events.limit(0)).count() == 0
