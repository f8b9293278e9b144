"""Holdout evaluation of logged runs: every run's metrics in one job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabcycle.context import load
from tabcycle.operators import metrics


def _scores(spark: SparkSession, root: str, task: str) -> DataFrame:
    return load(spark, root, "holdout_scores").where(F.col("task") == task)


def eval_accuracy_f1(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy, macro F-score and class-1 F-score per classification run."""
    return metrics.classification_summary(_scores(spark, root, "classification"), ["run_id"])


def eval_confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Each classification run's confusion matrix over its full class grid."""
    return metrics.confusion_matrix(_scores(spark, root, "classification"), ["run_id"])


def eval_classification_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-class precision, recall, F-score and support plus summary rows."""
    return metrics.classification_report(_scores(spark, root, "classification"), ["run_id"])


def eval_regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    """RMSE, MAE and R squared per regression run."""
    return metrics.regression_metrics(_scores(spark, root, "regression"), ["run_id"])


_CELLS = """
WITH s AS (SELECT * FROM holdout_scores WHERE task = 'classification' AND label IS NOT NULL AND prediction IS NOT NULL),
cls AS (SELECT DISTINCT run_id, label AS c FROM s UNION SELECT DISTINCT run_id, prediction FROM s),
st AS (
  SELECT cls.run_id, cls.c,
    (SELECT count(*) FROM s WHERE s.run_id = cls.run_id AND s.label = cls.c AND s.prediction = cls.c) AS tp,
    (SELECT count(*) FROM s WHERE s.run_id = cls.run_id AND s.prediction = cls.c AND s.label <> cls.c) AS fp,
    (SELECT count(*) FROM s WHERE s.run_id = cls.run_id AND s.label = cls.c AND s.prediction <> cls.c) AS fn,
    (SELECT count(*) FROM s WHERE s.run_id = cls.run_id AND s.label = cls.c) AS support
  FROM cls
)"""

EVAL_ACCURACY_F1_SQL = _CELLS + """
SELECT run_id, sum(support) AS n, sum(tp) / sum(support) AS accuracy,
  avg(CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0 END) AS f1_macro,
  coalesce(max(CASE WHEN c = 1 THEN CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0 END END), 0) AS f1_binary
FROM st GROUP BY run_id
"""

EVAL_CONFUSION_MATRIX_SQL = """
WITH s AS (SELECT * FROM holdout_scores WHERE task = 'classification' AND label IS NOT NULL AND prediction IS NOT NULL),
cls AS (SELECT DISTINCT run_id, label AS c FROM s UNION SELECT DISTINCT run_id, prediction FROM s)
SELECT a.run_id, a.c AS label, b.c AS prediction,
  (SELECT count(*) FROM s WHERE s.run_id = a.run_id AND s.label = a.c AND s.prediction = b.c) AS rows
FROM cls a JOIN cls b USING (run_id)
"""

EVAL_CLASSIFICATION_REPORT_SQL = _CELLS + """,
m AS (
  SELECT run_id, regexp_replace(CAST(c AS VARCHAR), '\\.0$', '') AS "row",
    CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision,
    CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall,
    CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0 END AS f1,
    support, tp
  FROM st
)
SELECT run_id, "row", precision, recall, f1, support FROM m
UNION ALL
SELECT run_id, 'accuracy', sum(tp) / sum(support), sum(tp) / sum(support), sum(tp) / sum(support), sum(support) FROM m GROUP BY run_id
UNION ALL
SELECT run_id, 'macro avg', avg(precision), avg(recall), avg(f1), sum(support) FROM m GROUP BY run_id
UNION ALL
SELECT run_id, 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
  sum(f1 * support) / sum(support), sum(support) FROM m GROUP BY run_id
"""

EVAL_REGRESSION_METRICS_SQL = """
SELECT run_id, count(*) AS n, sqrt(avg((prediction - label) ^ 2)) AS rmse, avg(abs(prediction - label)) AS mae,
  CASE WHEN var_pop(label) > 0 THEN 1 - avg((prediction - label) ^ 2) / var_pop(label)
       WHEN avg((prediction - label) ^ 2) = 0 THEN 1.0 ELSE 0.0 END AS r2
FROM holdout_scores WHERE task = 'regression' AND label IS NOT NULL AND prediction IS NOT NULL
GROUP BY run_id
"""
