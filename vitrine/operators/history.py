"""The history of listings across successive exports: which details and price each had, and from when to when."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.operators.listings import REQUIRED_COLUMNS

DETAILS = tuple(c for c in REQUIRED_COLUMNS if c != "id")


def observed(records: DataFrame, present: str) -> DataFrame:
    """What each export says about each listing: ``(id, exported_at, source, details)``.

    ``records`` are clean export rows with ``exported_at``, ``file_name``,
    ``position`` (ascending within a file) and the array ``present`` of the columns that their file has. The last record
    of an export counts. A detail is a struct, which is null where the file lacks the column.
    """
    detail = lambda c: F.when(F.array_contains(present, c), F.struct(F.col(c).alias("value"))).alias(c)
    return latest(records.filter("id is not null").select(
        "id", "exported_at", F.struct("file_name", "position").alias("source"), F.struct(*map(detail, DETAILS)).alias("details")))


def latest(observations: DataFrame) -> DataFrame:
    """One observation for each listing and export time, whatever arrived twice or in parts."""
    return (observations.groupBy("id", "exported_at")
            .agg(F.max("source").alias("source"), F.max_by("details", "source").alias("details")))


def versions(observations: DataFrame) -> DataFrame:
    """``(id, product_name, category, product_description, price, location, valid_from, valid_to)``.

    A version begins where any detail differs from the one before. A column that an export
    lacks keeps its value. ``valid_to`` is null for the current version.
    """
    in_time = Window.partitionBy("id").orderBy("exported_at")
    known = lambda c: F.last(F.col("details")[c], ignorenulls=True).over(in_time.rowsBetween(Window.unboundedPreceding, 0))["value"].alias(c)
    filled = observations.select("id", "exported_at", *map(known, DETAILS))
    state = F.struct(*DETAILS)
    changed = filled.withColumn("before", F.lag(state).over(in_time)).filter(F.col("before").isNull() | ~state.eqNullSafe(F.col("before")))
    return changed.select("id", *DETAILS, F.col("exported_at").alias("valid_from"), F.lead("exported_at").over(in_time).alias("valid_to"))


def update_history(history: DataFrame | None, observations: DataFrame, touched: DataFrame) -> DataFrame:
    """``history`` with the versions of the listings in ``touched`` worked out anew from all ``observations``."""
    ids = touched.select("id").distinct()
    renewed = versions(observations.join(ids, "id", "left_semi"))
    return renewed if history is None else history.join(ids, "id", "left_anti").select(renewed.columns).unionByName(renewed)
