"""Dense row numbers in a global order, computed without a single-task window.

A window with no partition key pulls every row into one task. Instead the rows
are range-partitioned on the order keys (Spark samples the keys to balance the
ranges), sorted within each range, and numbered locally; each range's offset is
the number of rows in the ranges before it, a table with one row per partition.

Spark draws a fresh sample, and so fresh range bounds, every time a range
exchange is computed. The ranged rows are therefore checkpointed once to the
shared folder, so the partition sizes and the local numbers come from the same
partitions, also when a lost executor forces a recomputation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.session import shared_root

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the in-partition row number in its low 33 bits


def with_ordinal(df: DataFrame, order_by: list[Column | str], name: str = "ordinal",
                 num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... following ``order_by`` across the whole frame.

    Rows that tie on every order key receive consecutive numbers in an arbitrary
    order, so the keys should be total unless tied rows are interchangeable. To
    keep ranges balanced when one key value is very frequent, end the keys with
    a tie-breaker column that differs between rows.
    """
    spark = df.sparkSession
    keys = [F.col(c) if isinstance(c, str) else c for c in order_by]
    shared_root(spark)
    # Without an explicit count, adaptive execution may merge adjacent ranges,
    # which keeps partition order equal to key order.
    by_range = df.repartitionByRange(num_partitions, *keys) if num_partitions else df.repartitionByRange(*keys)
    ranged = (
        by_range
        .sortWithinPartitions(*keys)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_mid", _LOCAL_BITS))
        .withColumn("_local", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
        .checkpoint(eager=True)
    )
    # One row per range partition: a bounded table, safe to number in one task
    # and to broadcast.
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    return (
        ranged.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + F.col("_local"))
        .drop("_mid", "_part", "_local", "_offset")
    )
