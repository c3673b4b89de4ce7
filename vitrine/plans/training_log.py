"""Jobs over the per-batch training log, with their reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.operators import metrics as M
from vitrine.session import scratch_path
from vitrine.sources import sinks
from vitrine.sources.tables import read_table

METRIC_COLUMNS = ["run_id", "epoch", "split", "batches", "samples", "loss_batch_weighted",
                  "loss_row_weighted", "accuracy"]


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return f"{(out_dir or scratch_path(spark, name)).rstrip('/')}/{name}"


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-batch training log."""
    return read_table(spark, data_dir, "train_events")


CLEAN_EVENTS_SQL = """
SELECT * FROM (SELECT DISTINCT ON (run_id, attempt, epoch, split, batch_idx) * FROM train_events)
QUALIFY attempt = max(attempt) OVER (PARTITION BY run_id, epoch)
"""

EPOCH_METRICS_SQL = f"""
SELECT run_id, epoch, split, CAST(count(*) AS BIGINT) AS batches, CAST(sum(batch_rows) AS BIGINT) AS samples,
       avg(loss) AS loss_batch_weighted,
       sum(loss * batch_rows) / sum(CASE WHEN loss IS NOT NULL THEN batch_rows END)::DOUBLE AS loss_row_weighted,
       sum(correct)::DOUBLE / sum(CASE WHEN correct IS NOT NULL THEN batch_rows END)::DOUBLE AS accuracy
FROM ({CLEAN_EVENTS_SQL}) GROUP BY run_id, epoch, split
"""


def epoch_metrics(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Loss and accuracy per run, epoch and split from the cleaned training log.

    The rows are appended to a metrics table partitioned by run_id under
    ``out_dir``.
    """
    metrics = M.epoch_metrics(events(spark, data_dir))
    sinks.append_table(metrics, _out(spark, out_dir, "epoch_metrics"), ["run_id"])
    return metrics


RUNNING_LOSS_SQL = f"""
WITH t AS (SELECT * FROM ({CLEAN_EVENTS_SQL}) WHERE split = 'train'),
n AS (SELECT run_id, epoch, count(DISTINCT batch_idx) AS n FROM t GROUP BY run_id, epoch),
b AS (SELECT run_id, epoch, batch_idx // 10 AS j, avg(loss) AS running_loss,
             count(DISTINCT CASE WHEN loss IS NOT NULL THEN batch_idx END) AS full_
      FROM t GROUP BY run_id, epoch, batch_idx // 10)
SELECT b.run_id, b.epoch, CAST((b.epoch - 1) * n.n + 10 * b.j + 9 AS BIGINT) AS step, b.running_loss
FROM b JOIN n USING (run_id, epoch) WHERE full_ = 10
"""


def running_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean training loss over each complete block of ten batches."""
    return M.running_loss(events(spark, data_dir))


BEST_EPOCH_PER_RUN_SQL = f"""
SELECT run_id, epoch, accuracy AS val_accuracy, loss_batch_weighted AS val_loss FROM ({EPOCH_METRICS_SQL})
WHERE split = 'val' AND accuracy IS NOT NULL AND NOT isnan(accuracy)
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY accuracy DESC,
    (loss_batch_weighted IS NULL OR isnan(loss_batch_weighted)), loss_batch_weighted, epoch) = 1
"""


def best_epoch_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's epoch with the best validation accuracy."""
    return M.best_epoch_per_run(M.epoch_metrics(events(spark, data_dir)))


DIVERGED_RUNS_SQL = f"""
SELECT run_id, min(epoch) AS first_epoch, CAST(count(*) AS BIGINT) AS nan_batches
FROM ({CLEAN_EVENTS_SQL}) WHERE isnan(loss) GROUP BY run_id
"""


def diverged_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs whose loss became NaN, with the first such epoch."""
    return M.diverged_runs(events(spark, data_dir))


SCALAR_LOG_SQL = f"""
SELECT run_id, 'training loss' AS tag, step, running_loss AS value FROM ({RUNNING_LOSS_SQL})
UNION ALL
SELECT run_id, CASE split WHEN 'train' THEN 'avg training loss' ELSE 'validation loss' END,
       CAST(epoch - 1 AS BIGINT), loss_batch_weighted FROM ({EPOCH_METRICS_SQL}) WHERE split IN ('train', 'val')
UNION ALL
SELECT run_id, CASE split WHEN 'train' THEN 'train accuracy' ELSE 'validation accuracy' END,
       CAST(epoch - 1 AS BIGINT), accuracy FROM ({EPOCH_METRICS_SQL}) WHERE split IN ('train', 'val')
"""


def scalar_log(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The tagged scalar series of each run, appended to a table partitioned by run_id."""
    log = events(spark, data_dir)
    series = M.scalar_log(M.running_loss(log), M.epoch_metrics(log))
    sinks.append_table(series, _out(spark, out_dir, "scalar_log"), ["run_id"])
    return series


METRICS_TEXT_LINES_SQL = f"""
WITH m AS ({EPOCH_METRICS_SQL}),
w AS (SELECT t.run_id, t.epoch, t.loss_batch_weighted AS a, t.accuracy AS b, v.loss_batch_weighted AS c,
             v.accuracy AS d
      FROM m t JOIN m v ON t.run_id = v.run_id AND t.epoch = v.epoch AND t.split = 'train' AND v.split = 'val')
SELECT run_id, epoch, 'Epoch ' || epoch || ', Avg Train Loss: ' || format('{{:.4f}}', a)
       || ', Train Accuracy: ' || format('{{:.4f}}', b) || ', Validation Loss: ' || format('{{:.4f}}', c)
       || ', Validation Accuracy: ' || format('{{:.4f}}', d) AS line
FROM w WHERE a IS NOT NULL AND b IS NOT NULL AND c IS NOT NULL AND d IS NOT NULL
"""


def metrics_text_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The one-line-per-epoch text summary of each run, appended to a text file per run."""
    lines = M.metrics_text_lines(M.epoch_metrics(events(spark, data_dir)))
    path = _out(spark, out_dir, "metrics_text")
    written = sinks.replace_table(lines, path + "_table")
    sinks.append_text_per_run(written, path)
    return written.select("run_id", "epoch", "line")
