"""Shoppers' visits: runs of one user's interactions without a long pause.

A user's interactions are first cut into pieces within each day, and the few
pieces are then joined across midnight. No task sorts all interactions of a very busy user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PAUSE_SECONDS = 30 * 60  # the longest pause within a visit


def _starts(order, start: str, end: str):
    """Whether a row begins more than the allowed pause after the row before it ends."""
    pause = F.unix_micros(start) - F.unix_micros(F.lag(end).over(order))
    return F.coalesce(pause > PAUSE_SECONDS * 1_000_000, F.lit(True))


def visits(interactions: DataFrame) -> DataFrame:
    """``(user_id, started_at, ended_at, interactions, listings)``, one row per visit.

    ``interactions`` holds each event once. Rows without a user or a time belong to no visit; a null ``listing_id`` counts as an
    interaction, not as a listing.
    """
    events = interactions.select("user_id", "happened_at", "listing_id", F.to_date("happened_at").alias("day")).dropna(subset=["user_id", "happened_at"])
    in_day = Window.partitionBy("user_id", "day").orderBy("happened_at")
    cut = events.withColumn("new", _starts(in_day, "happened_at", "happened_at").cast("int"))
    cut = cut.withColumn("piece", F.sum("new").over(in_day.rangeBetween(Window.unboundedPreceding, 0)))
    pieces = cut.groupBy("user_id", "day", "piece").agg(F.min("happened_at").alias("first"), F.max("happened_at").alias("last"))
    in_order = Window.partitionBy("user_id").orderBy("first")
    visit = F.last(F.when(F.col("new"), F.col("first")), ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    joined = pieces.withColumn("new", _starts(in_order, "first", "last")).select("user_id", "day", "piece", visit.alias("started_at"))
    return cut.join(joined, ["user_id", "day", "piece"]).groupBy("user_id", "started_at").agg(
        F.max("happened_at").alias("ended_at"), F.count("*").alias("interactions"), F.count_distinct("listing_id").alias("listings"))
