"""Training-log metrics."""

from __future__ import annotations

import pytest

from tests.helpers import assert_matches_sql
from vitrine.operators import metrics as M
from vitrine.plans import training_log as P
from vitrine.sources.tables import TRAIN_EVENTS

SQL_JOBS = [
    (P.epoch_metrics, P.EPOCH_METRICS_SQL),
    (P.running_loss, P.RUNNING_LOSS_SQL),
    (P.best_epoch_per_run, P.BEST_EPOCH_PER_RUN_SQL),
    (P.diverged_runs, P.DIVERGED_RUNS_SQL),
    (P.scalar_log, P.SCALAR_LOG_SQL),
    (P.metrics_text_lines, P.METRICS_TEXT_LINES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", SQL_JOBS, ids=[j.__name__ for j, _ in SQL_JOBS])
def test_matches_reference_sql(spark, job, sql, scale):
    assert_matches_sql(spark, job, sql, scale)


def _events(spark, rows):
    full = [(r[0], r[1], r[2], r[3], r[4], r[5], r[6], r[7], None) for r in rows]
    return spark.createDataFrame(full, TRAIN_EVENTS)


def test_batch_and_row_weighted_loss(spark):
    # 33 rows: 32 with loss 1 and a last batch of one row with loss 3.
    rows = [("r", 0, 1, "train", 0, 32, 1.0, 16), ("r", 0, 1, "train", 1, 1, 3.0, 1)]
    m = M.epoch_metrics(_events(spark, rows)).collect()[0]
    assert (m.batches, m.samples) == (2, 33)
    assert m.loss_batch_weighted == 2.0
    assert m.loss_row_weighted == pytest.approx(35 / 33)
    assert m.accuracy == pytest.approx(17 / 33)


def test_highest_attempt_and_repeats(spark):
    rows = [("r", 0, 1, "train", 0, 32, 5.0, 0), ("r", 0, 1, "train", 1, 32, 5.0, 0),
            ("r", 1, 1, "train", 0, 32, 1.0, 32), ("r", 1, 1, "train", 0, 32, 1.0, 32)]
    m = M.epoch_metrics(_events(spark, rows)).collect()
    assert [(r.batches, r.loss_batch_weighted) for r in m] == [(1, 1.0)]


def test_running_loss_blocks(spark):
    rows = [("r", 0, 1, "train", i, 32, float(i), 1) for i in range(25)]
    got = sorted((r.step, r.running_loss) for r in M.running_loss(_events(spark, rows)).collect())
    assert got == [(9, 4.5), (19, 14.5)]


def test_nan_and_null_losses(spark):
    rows = [("r", 0, 1, "train", 0, 32, float("nan"), 1), ("r", 0, 1, "train", 1, 32, None, None),
            ("s", 0, 2, "val", 0, 32, None, None)]
    m = {r.run_id: r for r in M.epoch_metrics(_events(spark, rows)).collect()}
    assert str(m["r"].loss_batch_weighted) == "nan" and m["r"].accuracy == pytest.approx(1 / 32)
    assert m["s"].loss_batch_weighted is None and m["s"].accuracy is None
    assert [(r.run_id, r.first_epoch, r.nan_batches) for r in M.diverged_runs(_events(spark, rows)).collect()] == [
        ("r", 1, 1)]


def test_text_line_rounding(spark):
    rows = [("r", 1, "train", 1, 32, 0.03125, 0.03125, 0.00005), ("r", 1, "val", 1, 32, float("nan"), 0.0, 0.12345)]
    metrics = spark.createDataFrame(rows, "run_id string, epoch int, split string, batches long, samples long, "
                                          "loss_batch_weighted double, loss_row_weighted double, accuracy double")
    line = M.metrics_text_lines(metrics).collect()[0].line
    assert line == ("Epoch 1, Avg Train Loss: 0.0312, Train Accuracy: 0.0001, "
                    "Validation Loss: nan, Validation Accuracy: 0.1235")
