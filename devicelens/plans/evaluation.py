"""Evaluation jobs over the predictions table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from devicelens.operators import labels, metrics
from devicelens.sources.tables import PacketTables


def softmax_argmax(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted class and positive-class probability per prediction."""
    return metrics.softmax_argmax(PacketTables(spark, base_dir).predictions)


def accuracy_by_epoch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy per classification run, epoch and split."""
    return metrics.accuracy_by_epoch(PacketTables(spark, base_dir).predictions)


def select_best_epoch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Best validation epoch per multiclass run."""
    return metrics.select_best_epoch(PacketTables(spark, base_dir).predictions)


def roc_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """AUC per binary run, epoch and split."""
    return metrics.roc_auc_by_epoch(PacketTables(spark, base_dir).predictions)


def rmse(spark: SparkSession, base_dir: str) -> DataFrame:
    """RMSE per regression run and split."""
    return metrics.rmse(PacketTables(spark, base_dir).predictions)


def cross_entropy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean cross-entropy per classification run, epoch and split."""
    return metrics.cross_entropy(PacketTables(spark, base_dir).predictions)


def compare_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Output differences of the base and neighbour-attention runs."""
    return metrics.compare_predictions(PacketTables(spark, base_dir).predictions)


def class_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Precision, recall and F1 of every class; the confusion table is written beside it."""
    t = PacketTables(spark, base_dir)
    report, _ = metrics.class_quality(t.predictions, labels.encode_label(t.device_labels))
    return report


# ---------------------------------------------------------------- reference SQL (DuckDB)

SCORED_CTE = """
p AS (SELECT DISTINCT ON (pred_id) * FROM predictions),
c AS (
    SELECT *, outputs::DOUBLE[] AS z FROM p WHERE task IN ('multiclass', 'binary')
),
s AS (
    SELECT *, (list_position(z, list_max(z)) - 1)::INT AS predicted,
           CASE WHEN task = 'binary' THEN
               exp(z[len(z)] - (list_max(z) + ln(list_sum(list_transform(z, lambda x: exp(x - list_max(z)))))))
           END AS positive
    FROM c
)"""

SOFTMAX_ARGMAX_SQL = f"WITH {SCORED_CTE} SELECT pred_id, predicted, positive FROM s"

ACCURACY_BY_EPOCH_SQL = f"""
WITH {SCORED_CTE}
SELECT run, epoch, split, count(*) AS rows, count(*) FILTER (WHERE predicted = true_class) AS correct,
       100.0 * count(*) FILTER (WHERE predicted = true_class) / count(*) AS accuracy
FROM s GROUP BY run, epoch, split
"""

SELECT_BEST_EPOCH_SQL = f"""
WITH {SCORED_CTE},
acc AS (
    SELECT run, epoch, 100.0 * count(*) FILTER (WHERE predicted = true_class) / count(*) AS accuracy
    FROM s WHERE task = 'multiclass' AND split = 'val' GROUP BY run, epoch
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY run ORDER BY accuracy DESC, epoch) AS r FROM acc)
SELECT run, epoch AS best_epoch, accuracy AS val_accuracy,
       (SELECT max(epoch) FROM acc a WHERE a.run = ranked.run) AS last_epoch
FROM ranked WHERE r = 1
"""

RMSE_SQL = """
WITH p AS (SELECT DISTINCT ON (pred_id) * FROM predictions),
r AS (SELECT run, epoch, split, target, outputs[1]::DOUBLE AS y FROM p WHERE task = 'regression')
SELECT run, epoch, split, count(*) AS rows, sqrt(avg((y - target) * (y - target))) AS rmse
FROM r WHERE target IS NOT NULL AND y IS NOT NULL AND NOT isnan(y)
GROUP BY run, epoch, split
"""

CROSS_ENTROPY_SQL = f"""
WITH {SCORED_CTE},
l AS (
    SELECT run, epoch, split, len(list_filter(z, lambda x: isnan(x))) > 0 AS has_nan,
           list_max(z) + ln(list_sum(list_transform(z, lambda x: exp(x - list_max(z))))) - z[true_class + 1] AS loss
    FROM c
)
SELECT run, epoch, split, count(*) FILTER (WHERE NOT has_nan) AS rows,
       count(*) FILTER (WHERE has_nan) AS nan_rows, avg(loss) FILTER (WHERE NOT has_nan) AS loss
FROM l GROUP BY run, epoch, split
"""

ROC_AUC_SQL = f"""
WITH {SCORED_CTE},
groups AS (SELECT DISTINCT run, epoch, split FROM p),
b AS (SELECT run, epoch, split, positive, true_class FROM s WHERE task = 'binary' AND NOT isnan(positive)),
pairs AS (
    SELECT a.run, a.epoch, a.split,
           sum(CASE WHEN a.positive > n.positive THEN 1.0 WHEN a.positive = n.positive THEN 0.5 ELSE 0.0 END) AS num,
           count(*) AS cnt
    FROM b a JOIN b n ON a.run = n.run AND a.epoch = n.epoch AND a.split = n.split
    WHERE a.true_class = 1 AND n.true_class = 0
    GROUP BY a.run, a.epoch, a.split
)
SELECT g.run, g.epoch, g.split, pairs.num / pairs.cnt AS auc
FROM groups g LEFT JOIN pairs USING (run, epoch, split)
"""

COMPARE_PREDICTIONS_SQL = """
WITH p AS (SELECT DISTINCT ON (pred_id) * FROM predictions WHERE task = 'multiclass'),
a AS (SELECT packet_id, epoch, split, outputs FROM p WHERE run = 'base'),
b AS (SELECT packet_id, epoch, split, outputs FROM p WHERE run = 'knn'),
pairs AS (
    SELECT a.epoch, a.split, unnest(a.outputs)::DOUBLE AS x, unnest(b.outputs)::DOUBLE AS y
    FROM a JOIN b USING (packet_id, epoch, split)
),
v AS (SELECT * FROM pairs WHERE x IS NOT NULL AND y IS NOT NULL AND NOT isnan(x) AND NOT isnan(y))
SELECT epoch, split, count(*) AS pairs, avg(abs(x - y)) AS mean_abs_diff,
       avg(x) AS base_mean, stddev_samp(x) AS base_std, min(x) AS base_min, max(x) AS base_max,
       avg(y) AS knn_mean, stddev_samp(y) AS knn_std, min(y) AS knn_min, max(y) AS knn_max
FROM v GROUP BY epoch, split
"""
