"""Scoring stored vectors with saved classifier heads, and evaluating them.

A head maps an image vector x to one score per class: W . relu(x) + b. Heads
are model weights: their table has one row per (run, epoch, label) and does
not grow with the catalogue. When it is small enough (checked, see
``broadcast_limit``), the weights are broadcast once and every corpus
partition scores its vectors with one matrix product; otherwise heads and
vectors meet in bounded blocks through a cogroup.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.session import default_parallelism, ship_package

DEFAULT_BROADCAST_LIMIT = 256 << 20  # bytes of float64 weights sent to every executor
SCORED_ROWS = 512  # vectors that a task scores at a time

LOGITS_SCHEMA = T.StructType([
    T.StructField("image_id", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("epoch", T.IntegerType()),
    T.StructField("logits", T.ArrayType(T.DoubleType())),
])


def latest_checkpoints(heads: DataFrame) -> DataFrame:
    """All rows of each run's greatest epoch, unchanged."""
    last = heads.groupBy("run_id").agg(F.max("epoch").alias("epoch"))
    return heads.join(last, ["run_id", "epoch"], "left_semi")


def checkpoint_labels(heads: DataFrame) -> DataFrame:
    """``(run_id, epoch, label, root_category)`` of every saved head."""
    return heads.select("run_id", "epoch", "label", "root_category")


def _pack_heads(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, list[tuple[str, int, np.ndarray]]]:
    """Stack head rows into W (heads x width), b, and per-checkpoint label layouts."""
    rows = rows.sort_values(["run_id", "epoch", "label"]).reset_index(drop=True)
    weights = np.stack([np.asarray(w, dtype=np.float64) for w in rows["weights"]])
    bias = rows["bias"].to_numpy(dtype=np.float64)
    layouts = []
    for (run_id, epoch), grp in rows.groupby(["run_id", "epoch"], sort=True):
        labels = grp["label"].to_numpy()
        slots = np.full(int(labels.max()) + 1, -1, dtype=np.int64)
        slots[labels] = grp.index.to_numpy()
        layouts.append((run_id, int(epoch), slots))
    return weights, bias, layouts


def _score(vectors: np.ndarray, weights: np.ndarray, bias: np.ndarray,
           layouts, image_ids) -> pd.DataFrame:
    """Logits of every vector under every checkpoint in ``layouts``."""
    if vectors.shape[1] != weights.shape[1]:
        raise ValueError(f"vector width {vectors.shape[1]} does not match head width {weights.shape[1]}")
    z = np.maximum(vectors, 0.0) @ weights.T + bias
    ids, runs, epochs, logits = [], [], [], []
    for run_id, epoch, slots in layouts:
        block = np.where(slots >= 0, z[:, np.maximum(slots, 0)], np.nan)
        ids.extend(image_ids)
        runs.extend([run_id] * len(image_ids))
        epochs.extend([epoch] * len(image_ids))
        logits.extend(list(block))
    return pd.DataFrame({"image_id": ids, "run_id": runs, "epoch": epochs, "logits": logits})


def score_batches(batches: Iterable[pd.DataFrame], weights: np.ndarray, bias: np.ndarray, layouts) -> Iterator[pd.DataFrame]:
    """Logits of batches of ``(image_id, embedding)``, ``SCORED_ROWS`` vectors at a time however large the batches are."""
    for pdf in batches:
        for start in range(0, len(pdf), SCORED_ROWS):
            part = pdf.iloc[start:start + SCORED_ROWS]
            yield _score(_stack(part["embedding"]), weights, bias, layouts, part["image_id"].tolist())


def _stack(values) -> np.ndarray:
    return np.stack([np.asarray(v, dtype=np.float64) for v in values])


def head_logits(corpus: DataFrame, heads: DataFrame,
                broadcast_limit: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """``(image_id, run_id, epoch, logits)`` for every corpus vector and checkpoint.

    ``logits[label] = sum_i weights[i] * max(embedding[i], 0) + bias``, in
    double precision, indexed by the checkpoint's labels from 0.
    """
    spark = corpus.sparkSession
    ship_package(spark)
    stats = heads.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("weights")).alias("w")).first()
    n_rows, width = int(stats["n"]), int(stats["w"] or 0)
    if n_rows == 0:
        return spark.createDataFrame([], LOGITS_SCHEMA)
    weight_bytes = n_rows * width * 8
    if weight_bytes <= broadcast_limit:
        return logits_with(corpus, _pack_heads(heads.toPandas()))

    # Too large to broadcast: cut the checkpoints into groups of bounded size and
    # send every corpus block to every group.
    groups = math.ceil(weight_bytes / broadcast_limit)
    # Corpus blocks are bounded by bytes as well, so they become more as the corpus grows, not larger.
    chunks = max(default_parallelism(spark), math.ceil(corpus.count() * width * 8 / broadcast_limit))
    h = heads.withColumn("_g", F.pmod(F.xxhash64("run_id", "epoch"), F.lit(groups)).cast("int")) \
        .withColumn("_c", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))))
    c = corpus.select("image_id", "embedding") \
        .withColumn("_c", F.pmod(F.xxhash64("image_id"), F.lit(chunks)).cast("int")) \
        .withColumn("_g", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))

    def score_block(vecs: pd.DataFrame, hs: pd.DataFrame) -> pd.DataFrame:
        if vecs.empty or hs.empty:
            return pd.DataFrame({f.name: pd.Series([], dtype=object) for f in LOGITS_SCHEMA.fields})
        weights, bias, layouts = _pack_heads(hs)
        return _score(_stack(vecs["embedding"]), weights, bias, layouts, vecs["image_id"].tolist())

    return c.groupBy("_g", "_c").cogroup(h.groupBy("_g", "_c")).applyInPandas(score_block, LOGITS_SCHEMA)


def logits_with(corpus: DataFrame, packed) -> DataFrame:
    """Logits of corpus vectors under heads already packed on the driver.

    ``packed`` is (weights, bias, layouts) as built from saved head rows or
    from a model being trained; it is broadcast once to the executors.
    """
    spark = corpus.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(packed)

    return corpus.select("image_id", "embedding").mapInPandas(lambda batches: score_batches(batches, *shared.value), LOGITS_SCHEMA)


def predicted_label(logits: str = "logits") -> F.Column:
    """Position of the largest logit; the lowest label wins a tie."""
    return (F.array_position(F.col(logits), F.array_max(F.col(logits))) - 1).cast("int")


def cross_entropy(logits: str = "logits", label: str = "label") -> F.Column:
    """ln(sum exp(logits)) - logits[label], stable for logits in the thousands."""
    z = F.col(logits)
    top = F.array_max(z)
    total = F.aggregate(z, F.lit(0.0).cast("double"), lambda acc, x: acc + F.exp(x - top))
    # The two large terms cancel first, so no digits of the small one are lost.
    return F.log(total) + (top - F.element_at(z, F.col(label) + 1))


def labelled_scores(corpus: DataFrame, heads: DataFrame, labelled: DataFrame) -> DataFrame:
    """Score labelled images under every checkpoint whose run knows their root.

    ``labelled`` is ``(image_id, root_category)``. Returns ``(image_id, run_id,
    epoch, label, predicted, loss)`` where ``label`` is the true label in that
    checkpoint's numbering.
    """
    vectors = corpus.join(labelled.select("image_id"), "image_id", "left_semi")
    truth = labelled.join(checkpoint_labels(heads), "root_category").select("image_id", "run_id", "epoch", "label")
    scored = head_logits(vectors, heads).join(truth, ["image_id", "run_id", "epoch"])
    return scored.select("image_id", "run_id", "epoch", "label",
                         predicted_label().alias("predicted"), cross_entropy().alias("loss"))


def evaluate(scores: DataFrame, heads: DataFrame) -> DataFrame:
    """Per checkpoint: samples, mean loss and accuracy; 0 / NULL without samples."""
    per_checkpoint = scores.groupBy("run_id", "epoch").agg(
        F.count(F.lit(1)).alias("samples"),
        F.avg("loss").alias("loss"),
        F.avg((F.col("predicted") == F.col("label")).cast("double")).alias("accuracy"),
    )
    return (heads.select("run_id", "epoch").distinct()
            .join(per_checkpoint, ["run_id", "epoch"], "left")
            .select("run_id", "epoch", F.coalesce("samples", F.lit(0)).cast("long").alias("samples"),
                    "loss", "accuracy"))


def per_class_accuracy(scores: DataFrame, heads: DataFrame) -> DataFrame:
    """Accuracy by run and true label, with the label's root category."""
    per_class = scores.groupBy("run_id", "epoch", "label").agg(
        F.count(F.lit(1)).alias("samples"),
        F.avg((F.col("predicted") == F.col("label")).cast("double")).alias("accuracy"),
    )
    return (per_class.join(checkpoint_labels(heads), ["run_id", "epoch", "label"])
            .select("run_id", "label", "root_category", F.col("samples").cast("long"), "accuracy"))


def confusion_matrix(scores: DataFrame) -> DataFrame:
    """Images per run, true label and predicted label."""
    return scores.groupBy("run_id", F.col("label").alias("true_label"),
                          F.col("predicted").alias("predicted_label")).agg(
        F.count(F.lit(1)).alias("images"))


def decode_predictions(logits: DataFrame, heads: DataFrame) -> DataFrame:
    """``(image_id, run_id, epoch, label, root_category)`` from logits."""
    predicted = logits.select("image_id", "run_id", "epoch", predicted_label().alias("label"))
    return predicted.join(checkpoint_labels(heads), ["run_id", "epoch", "label"], "left").select(
        "image_id", "run_id", "epoch", "label", "root_category")
