"""Training the category head on stored vectors with MLlib.

The head is a linear layer on relu(embedding) with softmax cross-entropy,
fitted by MLlib's multilayer perceptron with no hidden layer. The solver's
gradient passes are distributed tree aggregations, so training scales with
the executors; only the weights (classes x width) come back to the driver.
An epoch is one warm-started fit of ``iterations_per_epoch`` L-BFGS steps, and
after each epoch the head is saved and scored on the train and validation
splits with the same code that evaluates stored checkpoints.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.operators.heads import cross_entropy, logits_with, predicted_label
from vitrine.operators.sampling import stratified_split
from vitrine.session import shared_root, ship_package
from vitrine.sources.sinks import saved_rows

CHECKPOINT_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("epoch", T.IntegerType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("root_category", T.StringType()),
    T.StructField("weights", T.ArrayType(T.FloatType())),
    T.StructField("bias", T.FloatType()),
])

METRICS_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("epoch", T.IntegerType()),
    T.StructField("train_loss", T.DoubleType()),
    T.StructField("train_accuracy", T.DoubleType()),
    T.StructField("val_loss", T.DoubleType()),
    T.StructField("val_accuracy", T.DoubleType()),
])


@dataclass
class HeadConfig:
    """Training settings: ``solver`` is 'l-bfgs' or 'gd' (gradient descent with ``step_size``)."""

    epochs: int = 10
    iterations_per_epoch: int = 10
    seed: int = 42
    block_size: int = 128
    solver: str = "l-bfgs"
    step_size: float = 0.03


def new_run_id(now: dt.datetime | None = None) -> str:
    """A run name from its start time: run-YYYYMMDD-HHMMSS (UTC)."""
    now = now or dt.datetime.now(dt.timezone.utc)
    return now.strftime("run-%Y%m%d-%H%M%S")


def pack_weights(weights: np.ndarray, bias: np.ndarray) -> np.ndarray:
    """W (classes x width) and b as MLlib's flat layout: W transposed row by row, then b."""
    return np.concatenate([weights.T.reshape(-1), bias])


def unpack_weights(flat: np.ndarray, width: int, classes: int) -> tuple[np.ndarray, np.ndarray]:
    """MLlib's flat layout back to W (classes x width) and b."""
    return flat[: width * classes].reshape(width, classes).T, flat[width * classes:]


def checkpoint_rows(spark: SparkSession, run_id: str, epoch: int, weights: np.ndarray, bias: np.ndarray,
                    names: dict[int, str]) -> DataFrame:
    """A saved head as rows (run_id, epoch, label, root_category, weights, bias)."""
    rows = [(run_id, int(epoch), int(k), names.get(int(k)), [float(v) for v in weights[k]], float(bias[k]))
            for k in range(weights.shape[0])]
    return spark.createDataFrame(rows, CHECKPOINT_SCHEMA)


def split_metrics(examples: DataFrame, weights: np.ndarray, bias: np.ndarray) -> dict[str, tuple[float, float]]:
    """Mean cross-entropy and accuracy per split of ``examples`` (image_id, embedding, label, split)."""
    layout = [("head", 0, np.arange(weights.shape[0]))]
    logits = logits_with(examples.select("image_id", "embedding"), (weights, bias, layout))
    scored = logits.join(examples.select("image_id", "label", "split"), "image_id")
    rows = scored.groupBy("split").agg(
        F.avg(cross_entropy()).alias("loss"),
        F.avg((predicted_label() == F.col("label")).cast("double")).alias("accuracy"),
    ).collect()
    return {r["split"]: (r["loss"], r["accuracy"]) for r in rows}


def save_metrics(examples: DataFrame, run_id: str, epoch: int, weights: np.ndarray, bias: np.ndarray, path: str) -> tuple:
    """Score a head on the train and validation splits, append the row to the table at ``path`` and return it."""
    scores = split_metrics(examples, weights, bias)
    row = (run_id, epoch, *scores.get("train", (None, None)), *scores.get("val", (None, None)))
    examples.sparkSession.createDataFrame([row], METRICS_SCHEMA).write.mode("append").parquet(path)
    return row


def head_features(examples: DataFrame) -> DataFrame:
    """What the solver reads: the head's inputs max(embedding, 0) as ``features``, and ``label``."""
    from pyspark.ml.functions import array_to_vector

    return examples.select(array_to_vector(F.transform("embedding", lambda x: F.greatest(x, F.lit(0.0)))).alias("features"),
                           F.col("label").cast("double").alias("label"))


def fit_epoch(train: DataFrame, layers: list[int], weights: np.ndarray | None, config: HeadConfig) -> np.ndarray:
    """One epoch of ``config.iterations_per_epoch`` solver steps from ``weights`` (None: a seeded start); the new weights."""
    from pyspark.ml.classification import MultilayerPerceptronClassifier
    from pyspark.ml.linalg import Vectors

    mlp = MultilayerPerceptronClassifier(layers=layers, maxIter=config.iterations_per_epoch, seed=config.seed,
                                         blockSize=config.block_size, solver=config.solver, stepSize=config.step_size)
    if weights is not None:
        mlp.setInitialWeights(Vectors.dense(weights))
    return mlp.fit(train).weights.toArray()


def train_head(examples: DataFrame, classes: int, names: dict[int, str], out_dir: str,
               config: HeadConfig | None = None, run_id: str | None = None,
               start: tuple[int, np.ndarray, np.ndarray] | None = None) -> DataFrame:
    """Fit the head on the 'train' rows of ``examples`` and save every epoch.

    ``examples`` has ``image_id``, ``embedding``, ``label`` (0 .. classes-1)
    and ``split``. Checkpoints are appended to ``<out_dir>/checkpoints``,
    per-epoch metrics to ``<out_dir>/metrics`` and the label names to
    ``<out_dir>/dictionary``. ``start`` = (epoch, weights, bias) resumes a
    stopped run after that epoch. Returns the metrics of the epochs trained.
    """
    config = config or HeadConfig()
    spark = examples.sparkSession
    run_id = run_id or new_run_id()
    run_dir = f"{out_dir.rstrip('/')}/{run_id}"
    # Cut the lineage once: every solver pass re-reads this saved table.
    shared_root(spark)
    examples = examples.checkpoint()
    width = int(examples.select(F.size("embedding")).first()[0])
    train = head_features(examples.filter(F.col("split") == "train"))
    (spark.createDataFrame(sorted(names.items()), "labels int, root_category string")
     .write.mode("overwrite").parquet(f"{run_dir}/dictionary"))

    first_epoch, weights = 1, None
    if start is not None:
        first_epoch = start[0] + 1
        weights = pack_weights(start[1], start[2])
    history = []
    for epoch in range(first_epoch, config.epochs + 1):
        weights = fit_epoch(train, [width, classes], weights, config)
        w, b = unpack_weights(weights, width, classes)
        heads = checkpoint_rows(spark, run_id, epoch, w, b, names)
        heads.write.mode("append").partitionBy("epoch").parquet(f"{run_dir}/checkpoints")
        history.append(save_metrics(examples, run_id, epoch, w, b, f"{run_dir}/metrics"))
    return spark.createDataFrame(history, METRICS_SCHEMA)


def labelled_examples(labelled: DataFrame, corpus: DataFrame, dictionary: DataFrame,
                      seed: int = 42) -> DataFrame:
    """Labelled corpus vectors split 60/20/20 within each label.

    ``labelled`` is ``(image_id, root_category)``, ``dictionary`` is
    ``(root_category, labels)``. Returns ``(image_id, embedding, label, split)``.
    """
    rows = (labelled.join(dictionary, "root_category")
            .select("image_id", F.col("labels").alias("label"))
            .join(corpus.select("image_id"), "image_id", "left_semi"))
    # Only ids go through the sort that the split needs; the vectors join them afterwards.
    split = stratified_split(rows, "label", seed, key_cols=["image_id"])
    return split.join(corpus, "image_id").select("image_id", "embedding", "label", "split")


def split_scores(examples: DataFrame, weights: np.ndarray, bias: np.ndarray) -> DataFrame:
    """``(split, images, loss, accuracy)`` of a head: mean cross-entropy and share of right labels.

    Each task adds up its own rows, so labels and splits travel with the vectors and nothing is joined.
    """
    ship_package(examples.sparkSession)
    shared = examples.sparkSession.sparkContext.broadcast((weights.T.copy(), bias))

    def add_up(batches):
        w, b = shared.value
        for rows in batches:
            if rows.empty:
                continue
            label = rows["label"].to_numpy()
            z = np.maximum(np.stack(rows["embedding"]).astype(np.float64), 0.0) @ w + b
            top = z.max(axis=1)
            loss = np.log(np.exp(z - top[:, None]).sum(axis=1)) + (top - z[np.arange(len(z)), label])
            yield (pd.DataFrame({"split": rows["split"], "images": 1, "loss": loss, "correct": (z.argmax(axis=1) == label).astype(np.int64)})
                   .groupby("split", as_index=False).sum())
    sums = examples.select("split", "label", "embedding").mapInPandas(add_up, "split string, images long, loss double, correct long")
    total = lambda c: F.sum(c) / F.sum("images")
    return sums.groupBy("split").agg(F.sum("images").alias("images"), total("loss").alias("loss"), total("correct").alias("accuracy"))


RUN_METRICS = "epoch int, split string, images long, loss double, accuracy double, head string"


def continue_run(run_dir: str, examples: DataFrame, classes: int, epochs: int, until: int | None = None,
                 config: HeadConfig | None = None) -> DataFrame:
    """Train a run up to epoch ``until`` (default: all ``epochs``) from wherever it stands, and return its metrics.

    Each epoch saves its head in a folder of its own below ``run_dir/heads``
    and then adds its rows to ``run_dir/metrics`` in one file, naming that folder. The file
    makes the epoch count: a run that stopped earlier trains that epoch again, one
    that has the file never does. The last epoch's head is also scored on the test split, which
    training does not see. A split without images has null figures.
    """
    config = config or HeadConfig()
    spark = examples.sparkSession
    saved = [r for r in saved_rows(spark, f"{run_dir}/metrics", RUN_METRICS, ["epoch", "head"])]
    done, head = max(saved, default=(0, None))
    last = min(until or epochs, epochs)
    if done < last:
        width = int((examples.select(F.size("embedding")).first() or [0])[0])
        train = head_features(examples.filter(F.col("split") == "train"))
        learns = not train.isEmpty()
        weights = None
        if head:
            rows = spark.read.parquet(f"{run_dir}/heads/{head}").orderBy("label").collect()
            weights = pack_weights(np.array([r["weights"] for r in rows]), np.array([r["bias"] for r in rows]))
    for epoch in range(done + 1, last + 1):
        weights = fit_epoch(train, [width, classes], weights, config) if learns else np.zeros((width + 1) * classes)
        w, b = unpack_weights(weights, width, classes)
        head = f"epoch-{epoch:03d}-{uuid.uuid4().hex[:8]}"
        (spark.createDataFrame([(k, w[k].tolist(), float(b[k])) for k in range(classes)], "label int, weights array<double>, bias double")
         .write.parquet(f"{run_dir}/heads/{head}"))
        scored = {r["split"]: r for r in split_scores(examples, w, b).collect()}
        splits = ["train", "val"] + ["test"] * (epoch == epochs)
        rows = [(epoch, s, *(scored[s][c] if s in scored else none for c, none in (("images", 0), ("loss", None), ("accuracy", None))), head)
                for s in splits]
        spark.createDataFrame(rows, RUN_METRICS).coalesce(1).write.mode("append").parquet(f"{run_dir}/metrics")
    return spark.read.schema(RUN_METRICS).parquet(f"{run_dir}/metrics")
