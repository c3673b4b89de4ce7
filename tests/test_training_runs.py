"""Restartable training runs: each epoch once, one history, the test split scored at the end."""

import os

import numpy as np
from vitrine.operators import training as TR


def _files(folder):
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(folder) for f in names}


def _examples(spark, rows):
    return spark.createDataFrame(rows, "image_id string, embedding array<float>, label int, split string")


def test_an_epoch_without_metrics_is_trained_again(spark, workdir):
    rng = np.random.default_rng(4)
    rows = [(str(i), [float(x) for x in rng.normal(size=3) + (i % 2) * 3], i % 2, ("train", "train", "val", "test")[i // 2 % 4]) for i in range(40)]
    examples = _examples(spark, rows)
    # A made-up leftover: the head of an epoch that stopped before its metrics were saved.
    os.makedirs(f"{workdir}/heads/epoch-001-stopped")
    found = TR.continue_run(workdir, examples, 2, 2).collect()
    assert len(found) == 5 and all(r.head != "epoch-001-stopped" for r in found)


def test_scores_match_plain_numpy_and_empty_splits_are_null(spark, workdir):
    rng = np.random.default_rng(5)
    w, b = rng.normal(size=(3, 4)), rng.normal(size=3)
    x = rng.normal(size=(20, 4)).astype(np.float32)
    examples = _examples(spark, [(str(i), v.tolist(), i % 3, "train") for i, v in enumerate(x)])
    z = np.maximum(x.astype(float), 0) @ w.T + b
    loss = [np.log(np.exp(r).sum()) - r[i % 3] for i, r in enumerate(z)]
    got = TR.split_scores(examples, w, b).first()
    assert got.images == 20 and np.isclose(got.loss, np.mean(loss)) and np.isclose(got.accuracy, np.mean(z.argmax(1) == np.arange(20) % 3))
    rows = {r.split: r for r in TR.continue_run(f"{workdir}/a", examples, 3, 1).collect()}
    assert rows["val"].images == 0 and rows["val"].loss is None and rows["test"].accuracy is None and rows["train"].images == 20
    nothing = TR.continue_run(f"{workdir}/b", examples.limit(0), 3, 1).collect()
    assert len(nothing) == 3 and all(r.images == 0 and r.loss is None for r in nothing)
