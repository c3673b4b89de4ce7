"""Training metrics from the per-batch training log.

The log arrives with repeats and late rows, and a run stopped mid-epoch redoes
that epoch as a new attempt. Cleaning keeps one row per batch and only each
epoch's highest attempt; everything below is aggregation, so a run that logs
far more batches than others is reduced on the map side.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.session import ship_package

BATCH_KEY = ["run_id", "attempt", "epoch", "split", "batch_idx"]
BLOCK = 10


def distinct_batches(events: DataFrame) -> DataFrame:
    """One row per logged batch: repeats of the batch key are copies."""
    return events.dropDuplicates(BATCH_KEY)


def clean_events(events: DataFrame) -> DataFrame:
    """Distinct batches of each (run_id, epoch)'s highest attempt."""
    batches = distinct_batches(events)
    top = batches.groupBy("run_id", "epoch").agg(F.max("attempt").alias("attempt"))
    return batches.join(top, ["run_id", "epoch", "attempt"], "left_semi")


def metric_aggregates() -> list[F.Column]:
    """Batches, samples, both losses and accuracy of a group of logged batches."""
    loss, rows, correct = F.col("loss"), F.col("batch_rows"), F.col("correct")
    return [
        F.count(F.lit(1)).alias("batches"),
        F.sum(rows).cast("long").alias("samples"),
        F.avg(loss).alias("loss_batch_weighted"),
        F.try_divide(F.sum(loss * rows), F.sum(F.when(loss.isNotNull(), rows)).cast("double"))
        .alias("loss_row_weighted"),
        F.try_divide(F.sum(correct).cast("double"), F.sum(F.when(correct.isNotNull(), rows)).cast("double"))
        .alias("accuracy"),
    ]


def epoch_metrics(events: DataFrame) -> DataFrame:
    """Per run, epoch and split: batches, samples, both losses and accuracy.

    Aggregates per attempt first, then keeps each epoch's highest attempt on the
    small aggregated table, so the raw log is shuffled once.
    """
    per_attempt = distinct_batches(events).groupBy("run_id", "epoch", "split", "attempt").agg(*metric_aggregates())
    return (_highest_attempt(per_attempt)
            .select("run_id", "epoch", "split", "batches", "samples", "loss_batch_weighted",
                    "loss_row_weighted", "accuracy"))


def _highest_attempt(per_attempt: DataFrame) -> DataFrame:
    """Rows of each (run_id, epoch)'s highest attempt, on an already aggregated table."""
    top = F.max("attempt").over(Window.partitionBy("run_id", "epoch"))
    return per_attempt.withColumn("_top", top).filter(F.col("attempt") == F.col("_top")).drop("_top")


def running_loss(events: DataFrame, block: int = BLOCK) -> DataFrame:
    """Mean training loss of every complete block of ``block`` batches.

    Block j covers batch_idx block*j .. block*j + block - 1 and is kept only if
    all of them are present with a loss; step = (epoch - 1) * n + block*j +
    block - 1, n being the epoch's number of training batches. The log is
    aggregated per attempt and block in one pass; choosing each epoch's
    highest attempt then runs on the small block table.
    """
    loss = F.col("loss")
    blocks = (distinct_batches(events)
              .withColumn("_j", F.when(F.col("split") == "train", F.floor(F.col("batch_idx") / block)))
              .groupBy("run_id", "epoch", "attempt", "_j")
              .agg(F.count_distinct("batch_idx").alias("_count"),
                   F.count_distinct(F.when(loss.isNotNull(), F.col("batch_idx"))).alias("_full"),
                   F.avg(loss).alias("running_loss")))
    train = _highest_attempt(blocks).filter(F.col("_j").isNotNull())
    n = F.sum("_count").over(Window.partitionBy("run_id", "epoch"))
    step = (F.col("epoch") - 1).cast("long") * F.col("_n") + F.col("_j") * block + (block - 1)
    return (train.withColumn("_n", n).filter(F.col("_full") == block)
            .select("run_id", "epoch", step.cast("long").alias("step"), "running_loss"))


def best_epoch_per_run(metrics: DataFrame) -> DataFrame:
    """Each run's epoch with the best validation accuracy.

    Ties go to the lower batch-weighted loss (NaN and NULL last), then the
    earlier epoch. Runs without a usable validation row are absent.
    """
    val = metrics.filter((F.col("split") == "val") & F.col("accuracy").isNotNull() & ~F.isnan("accuracy"))
    bad_loss = F.col("loss_batch_weighted").isNull() | F.isnan("loss_batch_weighted")
    order = Window.partitionBy("run_id").orderBy(
        F.col("accuracy").desc(), bad_loss.asc(), F.col("loss_batch_weighted").asc(), F.col("epoch").asc())
    return (val.withColumn("_rank", F.row_number().over(order))
            .filter(F.col("_rank") == 1)
            .select("run_id", "epoch", F.col("accuracy").alias("val_accuracy"),
                    F.col("loss_batch_weighted").alias("val_loss")))


def diverged_runs(events: DataFrame) -> DataFrame:
    """Runs with a NaN loss: the first such epoch and the number of NaN batches."""
    per_attempt = (distinct_batches(events)
                   .groupBy("run_id", "epoch", "attempt")
                   .agg(F.count(F.when(F.isnan("loss"), 1)).alias("_nan")))
    return (_highest_attempt(per_attempt).filter(F.col("_nan") > 0)
            .groupBy("run_id")
            .agg(F.min("epoch").alias("first_epoch"), F.sum("_nan").cast("long").alias("nan_batches")))


EPOCH_TAGS = {
    "train": (("avg training loss", "loss_batch_weighted"), ("train accuracy", "accuracy")),
    "val": (("validation loss", "loss_batch_weighted"), ("validation accuracy", "accuracy")),
}


def scalar_log(running: DataFrame, metrics: DataFrame) -> DataFrame:
    """Tagged scalar series ``(run_id, tag, step, value)`` as a trainer logs them."""
    per_batch = running.select("run_id", F.lit("training loss").alias("tag"), "step",
                               F.col("running_loss").alias("value"))
    per_split = F.when(F.col("split") == "train", F.array(*[
        F.struct(F.lit(tag).alias("tag"), F.col(col).cast("double").alias("value"))
        for tag, col in EPOCH_TAGS["train"]])).when(F.col("split") == "val", F.array(*[
            F.struct(F.lit(tag).alias("tag"), F.col(col).cast("double").alias("value"))
            for tag, col in EPOCH_TAGS["val"]]))
    per_epoch = (metrics.filter(F.col("split").isin("train", "val"))
                 .select("run_id", (F.col("epoch") - 1).cast("long").alias("step"),
                         F.explode(per_split).alias("_s"))
                 .select("run_id", "_s.tag", "step", "_s.value"))
    return per_batch.unionByName(per_epoch)


@F.pandas_udf(T.StringType())
def _fixed4(values: pd.Series) -> pd.Series:
    # Correctly rounded from the binary value, ties to even; NaN prints 'nan'.
    # Only non-null values reach it, so every NaN here is a real NaN.
    return values.map(lambda v: format(float(v), ".4f"))


def metrics_text_lines(metrics: DataFrame) -> DataFrame:
    """One summary line per run and epoch that has both splits and four values."""
    ship_package(metrics.sparkSession)

    def pick(split: str, col: str) -> F.Column:
        return F.max(F.when(F.col("split") == split, F.struct(F.col(col).alias("v"))))["v"]

    wide = metrics.groupBy("run_id", "epoch").agg(
        F.max((F.col("split") == "train").cast("int")).alias("_has_train"),
        F.max((F.col("split") == "val").cast("int")).alias("_has_val"),
        pick("train", "loss_batch_weighted").alias("a"), pick("train", "accuracy").alias("b"),
        pick("val", "loss_batch_weighted").alias("c"), pick("val", "accuracy").alias("d"),
    )
    complete = wide.filter((F.col("_has_train") == 1) & (F.col("_has_val") == 1)
                           & F.col("a").isNotNull() & F.col("b").isNotNull()
                           & F.col("c").isNotNull() & F.col("d").isNotNull())
    line = F.concat(
        F.lit("Epoch "), F.col("epoch").cast("string"),
        F.lit(", Avg Train Loss: "), _fixed4("a"),
        F.lit(", Train Accuracy: "), _fixed4("b"),
        F.lit(", Validation Loss: "), _fixed4("c"),
        F.lit(", Validation Accuracy: "), _fixed4("d"),
    )
    return complete.select("run_id", "epoch", line.alias("line"))
