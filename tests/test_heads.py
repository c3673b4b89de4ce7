"""Classifier heads: logits, predictions, losses and evaluation."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from tests.helpers import assert_matches_sql
from vitrine.operators import heads as H
from vitrine.plans import heads as P

SQL_JOBS = [
    (P.head_logits, P.HEAD_LOGITS_SQL),
    (P.latest_checkpoint_per_run, P.LATEST_CHECKPOINT_PER_RUN_SQL),
    (P.predict_categories, P.PREDICT_CATEGORIES_SQL),
    (P.cross_entropy_per_image, P.CROSS_ENTROPY_PER_IMAGE_SQL),
    (P.evaluate_checkpoint, P.EVALUATE_CHECKPOINT_SQL),
    (P.per_class_accuracy, P.PER_CLASS_ACCURACY_SQL),
    (P.confusion_matrix, P.CONFUSION_MATRIX_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", SQL_JOBS, ids=[j.__name__ for j, _ in SQL_JOBS])
def test_matches_reference_sql(spark, job, sql, scale):
    assert_matches_sql(spark, job, sql, scale)


def test_prediction_and_loss_edge_cases(spark):
    rows = [([0.0, 0.0, 0.0], 1), ([1000.0, 0.0, 0.0], 0), ([1.0, 3.0, 3.0], 2), ([5000.0, 4000.0], 1)]
    df = spark.createDataFrame(rows, "logits array<double>, label int")
    got = df.select(H.predicted_label().alias("p"), H.cross_entropy().alias("loss")).collect()
    assert [r.p for r in got] == [0, 0, 1, 0]
    assert [round(r.loss, 6) for r in got] == [round(math.log(3), 6), 0.0, 0.758624, 1000.0]


def _heads(spark, rows):
    return spark.createDataFrame(rows, "run_id string, epoch int, label int, root_category string, "
                                       "weights array<float>, bias float")


def test_logits_use_relu_and_bias(spark):
    heads = _heads(spark, [("r", 1, 0, "a", [1.0, 1.0], 0.5), ("r", 1, 1, "b", [2.0, -1.0], 0.0)])
    corpus = spark.createDataFrame([("x", [3.0, -4.0])], "image_id string, embedding array<float>")
    row = H.head_logits(corpus, heads).collect()[0]
    assert row.logits == [3.5, 6.0]


def test_large_heads_use_blocked_scoring(spark):
    heads = _heads(spark, [("r", e, k, f"c{k}", [float(k + e), 1.0], float(k)) for e in (1, 2) for k in range(3)])
    corpus = spark.createDataFrame([(f"x{i}", [float(i), -1.0]) for i in range(5)], "image_id string, embedding array<float>")
    small = {(r.image_id, r.epoch): r.logits for r in H.head_logits(corpus, heads).collect()}
    blocked = {(r.image_id, r.epoch): r.logits for r in H.head_logits(corpus, heads, broadcast_limit=8).collect()}
    assert small == blocked and len(small) == 10


def test_latest_checkpoints(spark):
    heads = _heads(spark, [("r", 1, 0, "a", [1.0], 0.0), ("r", 3, 0, "a", [1.0], 0.0), ("s", 2, 0, "a", [1.0], 0.0)])
    assert sorted((r.run_id, r.epoch) for r in H.latest_checkpoints(heads).collect()) == [("r", 3), ("s", 2)]


def test_large_batches_are_scored_a_few_vectors_at_a_time():
    n = 2 * H.SCORED_ROWS + 1
    batch = pd.DataFrame({"image_id": [str(i) for i in range(n)], "embedding": [np.array([i, -1.0], dtype=np.float32) for i in range(n)]})
    scored = list(H.score_batches([batch, batch[:0]], np.array([[2.0, 5.0]]), np.array([1.0]), [("run", 1, np.array([0]))]))
    assert [len(part) for part in scored] == [H.SCORED_ROWS, H.SCORED_ROWS, 1]
    assert [z[0] for part in scored for z in part["logits"]] == [2.0 * i + 1 for i in range(n)]
