"""Visits of shoppers: runs of events without a long pause."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PAUSE_MINUTES = 30


def shopper_visits(events: DataFrame, pause_minutes: int = PAUSE_MINUTES) -> DataFrame:
    """One row for each visit: its number by time for the user, first and last event, events, items and purchases.

    ``events`` has ``user_id, item_id, event_type, event_ts``. An event more than the pause after the one before
    starts a visit. Equal rows count once; rows without user or time are left out. Pauses are found within each
    day of a user, and the days of a user are then put together, so that no task sorts all events of a busy account.
    """
    pause = F.expr(f"INTERVAL {int(pause_minutes)} MINUTES")
    kept = events.where("user_id != '' AND event_ts IS NOT NULL").select("user_id", "item_id", "event_type", "event_ts").distinct()
    in_day = Window.partitionBy("user_id", "day").orderBy("event_ts")
    stepped = (
        kept.withColumn("day", F.to_date("event_ts"))
        .withColumn("_new", (F.col("event_ts") > F.lag("event_ts").over(in_day) + pause).cast("int"))
        .withColumn("_step", F.coalesce(F.sum("_new").over(in_day), F.lit(0)))
    )
    by_day = Window.partitionBy("user_id").orderBy("day")
    before = F.lag("_last").over(by_day)
    days = (
        stepped.groupBy("user_id", "day")
        .agg(F.min("event_ts").alias("_first"), F.max("event_ts").alias("_last"), F.max("_step").alias("_steps"))
        .withColumn("_opens", F.when(before.isNull() | (F.col("_first") > before + pause), 1).otherwise(0))
        .select("user_id", "day", (F.sum(F.col("_opens") + F.col("_steps")).over(by_day) - F.col("_steps")).alias("_visit"))
    )
    return (
        stepped.join(days, ["user_id", "day"])
        .groupBy("user_id", (F.col("_visit") + F.col("_step")).alias("visit"))
        .agg(
            F.min("event_ts").alias("started_at"), F.max("event_ts").alias("ended_at"), F.count(F.lit(1)).alias("events"),
            F.count_distinct("item_id").alias("items"), F.count_if(F.col("event_type") == "purchase").alias("purchases"),
        )
    )
