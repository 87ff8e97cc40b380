"""Joins of events to their store and staff tables; Spark broadcasts a side whose size allows it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def join_denormalize(events: DataFrame, store: DataFrame, staff: DataFrame) -> DataFrame:
    """Inner-join each relational event to its store and staff member into one wide row.

    Joins are exact and case-sensitive: ``store = store_name`` and ``staff = name``. An
    event with a null or unmatched store or staff member drops out. Dimensions
    that fit ``spark.sql.autoBroadcastJoinThreshold`` are broadcast; larger ones are shuffled,
    with hot stores split at run time.
    """
    stores = store.select("store_name", "location", "store_type")
    people = staff.select("name", "job_title")
    joined = events.join(stores, events["store"] == stores["store_name"], "inner").join(
        people, events["staff"] == people["name"], "inner"
    )
    return joined.select(
        events["id"], events["customer"], events["time"], events["event_type"],
        stores["store_name"], stores["location"], stores["store_type"], events["staff"], people["job_title"],
    )


# Reasons a relational event is left out of the migration, in the order they are tested.
UNMATCHED_REASONS = ("null_customer", "null_time", "null_store", "unknown_store", "null_staff", "unknown_staff")


def unmatched_rows(events: DataFrame, store: DataFrame, staff: DataFrame) -> DataFrame:
    """The events the migration leaves out, each with the first reason that applies."""
    stores = store.select(F.col("store_name").alias("_store"), F.lit(True).alias("_has_store"))
    people = staff.select(F.col("name").alias("_staff"), F.lit(True).alias("_has_staff"))
    flagged = events.join(stores, events["store"] == stores["_store"], "left").join(
        people, events["staff"] == people["_staff"], "left"
    )
    reason = (
        F.when(F.col("customer").isNull(), F.lit("null_customer"))
        .when(F.col("time").isNull(), F.lit("null_time"))
        .when(F.col("store").isNull(), F.lit("null_store"))
        .when(F.col("_has_store").isNull(), F.lit("unknown_store"))
        .when(F.col("staff").isNull(), F.lit("null_staff"))
        .when(F.col("_has_staff").isNull(), F.lit("unknown_staff"))
    )
    return flagged.select(events["id"], reason.alias("reason")).where(F.col("reason").isNotNull())
