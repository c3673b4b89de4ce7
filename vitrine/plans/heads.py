"""Classifier-head jobs: scoring stored vectors, predictions and evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.operators import embeddings as E
from vitrine.operators import heads as H
from vitrine.plans.vectors import CATALOG_SQL, CORPUS_SQL, catalog, corpus
from vitrine.sources.tables import read_table


def checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved classifier heads."""
    return read_table(spark, data_dir, "head_checkpoints")


def _logit(h: str, c: str) -> str:
    return (f"list_sum(list_transform(range(1, len({h}.weights) + 1), lambda i: "
            f"{h}.weights[i]::DOUBLE * greatest({c}.embedding[i]::DOUBLE, 0))) + {h}.bias::DOUBLE")


LOGITS_SQL = f"""
SELECT c.image_id, h.run_id, h.epoch, list({_logit('h', 'c')} ORDER BY h.label) AS logits
FROM ({CORPUS_SQL}) c, head_checkpoints h GROUP BY c.image_id, h.run_id, h.epoch
"""
FINAL_SQL = """
SELECT * FROM head_checkpoints QUALIFY epoch = max(epoch) OVER (PARTITION BY run_id)
"""
LABELLED_SQL = f"""
SELECT image_id, min(root_category) AS root_category FROM ({CATALOG_SQL})
GROUP BY image_id HAVING count(DISTINCT root_category) = 1
"""
SCORES_SQL = f"""
WITH s AS (
  SELECT l.image_id, h.run_id, h.epoch, h.label, lg.logits
  FROM ({LABELLED_SQL}) l
  JOIN head_checkpoints h ON h.root_category = l.root_category
  JOIN ({LOGITS_SQL}) lg ON lg.image_id = l.image_id AND lg.run_id = h.run_id AND lg.epoch = h.epoch)
SELECT image_id, run_id, epoch, label,
       CAST(list_position(logits, list_max(logits)) - 1 AS INTEGER) AS predicted,
       list_max(logits) + ln(list_sum(list_transform(logits, lambda x: exp(x - list_max(logits)))))
         - logits[label + 1] AS loss
FROM s
"""
FINAL_SCORES_SQL = f"""
SELECT * FROM ({SCORES_SQL}) QUALIFY epoch = max(epoch) OVER (PARTITION BY run_id)
"""


HEAD_LOGITS_SQL = LOGITS_SQL


def head_logits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logits of every corpus vector under every saved head."""
    return H.head_logits(corpus(spark, data_dir), checkpoints(spark, data_dir))


LATEST_CHECKPOINT_PER_RUN_SQL = FINAL_SQL


def latest_checkpoint_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's final saved head, every label row unchanged."""
    return H.latest_checkpoints(checkpoints(spark, data_dir))


PREDICT_CATEGORIES_SQL = f"""
WITH p AS (
  SELECT image_id, run_id, epoch, CAST(list_position(logits, list_max(logits)) - 1 AS INTEGER) AS label
  FROM ({LOGITS_SQL}) WHERE (run_id, epoch) IN (SELECT run_id, max(epoch) FROM head_checkpoints GROUP BY run_id))
SELECT p.image_id, p.run_id, p.epoch, p.label, h.root_category
FROM p LEFT JOIN head_checkpoints h ON h.run_id = p.run_id AND h.epoch = p.epoch AND h.label = p.label
"""


def predict_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each corpus image's category under each run's final head."""
    final = H.latest_checkpoints(checkpoints(spark, data_dir))
    return H.decode_predictions(H.head_logits(corpus(spark, data_dir), final), final)


def _final_scores(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    final = H.latest_checkpoints(checkpoints(spark, data_dir))
    labelled = E.single_root_images(catalog(spark, data_dir))
    return H.labelled_scores(corpus(spark, data_dir), final, labelled), final


CROSS_ENTROPY_PER_IMAGE_SQL = f"SELECT image_id, run_id, label, loss FROM ({FINAL_SCORES_SQL})"


def cross_entropy_per_image(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each labelled image's loss under each run's final head."""
    scores, _ = _final_scores(spark, data_dir)
    return scores.select("image_id", "run_id", "label", "loss")


EVALUATE_CHECKPOINT_SQL = f"""
SELECT k.run_id, k.epoch, CAST(coalesce(s.samples, 0) AS BIGINT) AS samples, s.loss, s.accuracy
FROM (SELECT DISTINCT run_id, epoch FROM head_checkpoints) k
LEFT JOIN (SELECT run_id, epoch, count(*) AS samples, avg(loss) AS loss,
                  avg(CASE WHEN predicted = label THEN 1.0 ELSE 0.0 END) AS accuracy
           FROM ({SCORES_SQL}) GROUP BY run_id, epoch) s USING (run_id, epoch)
"""


def evaluate_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean loss and accuracy of every saved head on the labelled stored images."""
    heads = checkpoints(spark, data_dir)
    labelled = E.single_root_images(catalog(spark, data_dir))
    return H.evaluate(H.labelled_scores(corpus(spark, data_dir), heads, labelled), heads)


PER_CLASS_ACCURACY_SQL = f"""
SELECT s.run_id, s.label, h.root_category, CAST(count(*) AS BIGINT) AS samples,
       avg(CASE WHEN s.predicted = s.label THEN 1.0 ELSE 0.0 END) AS accuracy
FROM ({FINAL_SCORES_SQL}) s
JOIN head_checkpoints h ON h.run_id = s.run_id AND h.epoch = s.epoch AND h.label = s.label
GROUP BY s.run_id, s.label, h.root_category
"""


def per_class_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final-head accuracy per run and true category."""
    scores, final = _final_scores(spark, data_dir)
    return H.per_class_accuracy(scores, final)


CONFUSION_MATRIX_SQL = f"""
SELECT run_id, label AS true_label, predicted AS predicted_label, CAST(count(*) AS BIGINT) AS images
FROM ({FINAL_SCORES_SQL}) GROUP BY run_id, label, predicted
"""


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """True against predicted category counts for each run's final head."""
    scores, _ = _final_scores(spark, data_dir)
    return H.confusion_matrix(scores)
