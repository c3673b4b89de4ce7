"""Splits, batches, samples and dense ordinals: exact sizes, seeded, partition-independent."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import functions as F

from tests.helpers import data_dir
from vitrine.operators.ordinals import with_ordinal
from vitrine.plans import listings as P


def _rows(spark, n, labels=3, copies=0):
    data = [(f"img{i}", i % labels) for i in range(n)] + [("dup", 0)] * copies
    return spark.createDataFrame(data, "Image string, labels int")


def test_ordinal_is_dense_and_ordered(spark):
    df = spark.range(0, 5000).withColumn("k", (F.col("id") * 7919) % 5003).repartition(13)
    got = with_ordinal(df, ["k"], "ord", num_partitions=7)
    rows = sorted(got.select("k", "ord").collect(), key=lambda r: r.k)
    assert [r.ord for r in rows] == list(range(5000))


def test_ordinal_survives_a_hot_key(spark):
    df = spark.range(0, 3000).withColumn("k", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")))
    got = with_ordinal(df.withColumn("_tie", F.col("id")), ["k", "_tie"], "ord", num_partitions=6)
    assert sorted(r.ord for r in got.collect()) == list(range(3000))


def test_training_plan_splits_have_exact_sizes(spark):
    split = P.stratified_split(spark, data_dir("sf0.01")).collect()
    total = Counter(r.labels for r in split)
    per = Counter((r.labels, r.split) for r in split)
    for label, n in total.items():
        assert per[(label, "train")] == 3 * n // 5


def test_ordinal_plan_has_no_full_window(spark):
    df = spark.range(0, 1000).withColumn("k", F.col("id") % 97)
    plan = with_ordinal(df, ["k", "id"], "ord")._jdf.queryExecution().executedPlan().toString()
    # The only window numbers the per-partition size table, keyed by partition.
    assert plan.count("Window [") == 1 and "_part" in plan
