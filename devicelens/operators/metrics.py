"""Scoring and evaluation over a predictions table.

Rows: ``(pred_id, packet_id, run, task, epoch, split, true_class, target, outputs)``
with one logit per class code. All metrics are grouped aggregates; array math runs
in higher-order functions (JVM-side), never in Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from devicelens.operators.joins import small_side
from devicelens.sources.workspace import work_table

GROUP = ("run", "epoch", "split")
CLASSIFICATION = ("multiclass", "binary")


def distinct_predictions(predictions: DataFrame) -> DataFrame:
    """One row per prediction id (a re-scored batch repeats identical rows)."""
    return predictions.dropDuplicates(["pred_id"])


def has_nan(z: Column) -> Column:
    return F.exists(z, lambda v: F.isnan(v))


def argmax_expr(z: Column) -> Column:
    """0-based index of the first largest entry; NaN ranks above every number."""
    return (F.array_position(z, F.array_max(z)) - 1).cast("int")


def logsumexp_expr(z: Column) -> Column:
    m = F.array_max(z)
    return m + F.log(F.aggregate(z, F.lit(0.0), lambda acc, v: acc + F.exp(v - m)))


def last_softmax_expr(z: Column) -> Column:
    """Softmax probability of the last class (the positive class of a binary run)."""
    return F.exp(F.element_at(z, -1) - logsumexp_expr(z))


def with_scores(predictions: DataFrame) -> DataFrame:
    """Classification rows with ``predicted`` and, for binary rows, ``positive``."""
    z = F.col("outputs").cast("array<double>")
    return (
        distinct_predictions(predictions)
        .filter(F.col("task").isin(*CLASSIFICATION))
        .withColumn("_z", z)
        .withColumn("predicted", argmax_expr(F.col("_z")))
        .withColumn(
            "positive", F.when(F.col("task") == "binary", last_softmax_expr(F.col("_z")))
        )
    )


def softmax_argmax(predictions: DataFrame) -> DataFrame:
    return with_scores(predictions).select("pred_id", "predicted", "positive")


def accuracy_by_epoch(predictions: DataFrame) -> DataFrame:
    """Rows, correct predictions and accuracy in percent per (run, epoch, split)."""
    scored = with_scores(predictions)
    correct = F.count_if(F.col("predicted") == F.col("true_class"))
    return scored.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("rows"), correct.alias("correct")
    ).withColumn("accuracy", F.lit(100.0) * F.col("correct") / F.col("rows"))


def select_best_epoch(predictions: DataFrame, split: str = "val") -> DataFrame:
    """Per multiclass run: the candidate epoch of highest accuracy, earliest on ties."""
    acc = accuracy_by_epoch(
        distinct_predictions(predictions).filter(F.col("task") == "multiclass")
    ).filter(F.col("split") == split)
    return acc.groupBy("run").agg(
        F.max_by("epoch", F.struct(F.col("accuracy"), -F.col("epoch"))).alias("best_epoch"),
        F.max("accuracy").alias("val_accuracy"),
        F.max("epoch").alias("last_epoch"),
    )


def roc_auc(scored: DataFrame, group: tuple[str, ...], score_col: str, label_col: str) -> DataFrame:
    """AUC per group: share of (positive, negative) pairs ordered correctly, ties half.

    Rows are first counted per (group, score) with map-side combine. The distinct scores
    are dealt out by ranges; each range is summed on its own, and the negatives of the
    ranges below it are added afterwards, so no task sorts all scores of a group.
    """
    valid = scored.filter(F.col(score_col).isNotNull() & ~F.isnan(F.col(score_col)))
    per_score = valid.groupBy(*group, score_col).agg(
        F.count_if(F.col(label_col) == 1).alias("_pos"),
        F.count_if(F.col(label_col) == 0).alias("_neg"),
    )
    per_score = per_score.repartitionByRange(*group, score_col).withColumn("_range", F.spark_partition_id())
    per_score = work_table(per_score, "scores")
    lower = Window.partitionBy(*group, "_range").orderBy(score_col).rowsBetween(Window.unboundedPreceding, -1)
    ranges = per_score.withColumn("_below", F.coalesce(F.sum("_neg").over(lower), F.lit(0))).groupBy(*group, "_range").agg(
        F.sum(F.col("_pos") * (F.col("_below") + F.col("_neg") / 2.0)).alias("_num"),
        F.sum("_pos").alias("_pos"),
        F.sum("_neg").alias("_neg"),
    )
    earlier = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("_below", F.coalesce(F.sum("_neg").over(earlier), F.lit(0)))
    return ranges.groupBy(*group).agg(
        F.sum(F.col("_num") + F.col("_pos") * F.col("_below")).alias("_num"),
        F.sum("_pos").alias("_p"),
        F.sum("_neg").alias("_n"),
    ).select(
        *group,
        F.when((F.col("_p") > 0) & (F.col("_n") > 0), F.col("_num") / (F.col("_p") * F.col("_n"))).alias("auc"),
    )


def roc_auc_by_epoch(predictions: DataFrame) -> DataFrame:
    """AUC of binary runs per (run, epoch, split); null for other tasks."""
    rows = distinct_predictions(predictions)
    groups = rows.select(*GROUP).distinct()
    binary = with_scores(rows.filter(F.col("task") == "binary"))
    auc = roc_auc(binary, GROUP, "positive", "true_class")
    return groups.join(auc, list(GROUP), "left")


def rmse(predictions: DataFrame) -> DataFrame:
    """Root mean squared error of regression runs; null targets and NaN predictions left out."""
    pred = F.element_at(F.col("outputs"), 1).cast("double")
    rows = (
        distinct_predictions(predictions)
        .filter(F.col("task") == "regression")
        .withColumn("_p", pred)
        .filter(F.col("target").isNotNull() & F.col("_p").isNotNull() & ~F.isnan("_p"))
    )
    return rows.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sqrt(F.avg(F.pow(F.col("_p") - F.col("target"), 2))).alias("rmse"),
    )


def cross_entropy(predictions: DataFrame) -> DataFrame:
    """Mean -log softmax at the true class per (run, epoch, split); NaN rows counted apart."""
    z = F.col("outputs").cast("array<double>")
    rows = (
        distinct_predictions(predictions)
        .filter(F.col("task").isin(*CLASSIFICATION))
        .withColumn("_z", z)
        .withColumn("_nan", has_nan(F.col("_z")))
    )
    loss = logsumexp_expr(F.col("_z")) - F.element_at(F.col("_z"), F.col("true_class") + 1)
    return rows.groupBy(*GROUP).agg(
        F.count_if(~F.col("_nan")).alias("rows"),
        F.count_if(F.col("_nan")).alias("nan_rows"),
        F.avg(F.when(~F.col("_nan"), loss)).alias("loss"),
    )


def compare_predictions(predictions: DataFrame, first: str = "base", second: str = "knn") -> DataFrame:
    """Mean absolute difference of two runs' outputs and each run's output statistics."""
    rows = distinct_predictions(predictions).filter(F.col("task") == "multiclass")
    key = ["packet_id", "epoch", "split"]
    a = rows.filter(F.col("run") == first).select(*key, F.col("outputs").alias("_a"))
    b = rows.filter(F.col("run") == second).select(*key, F.col("outputs").alias("_b"))
    pairs = a.join(b, key).select(
        "epoch", "split", F.explode(F.arrays_zip("_a", "_b")).alias("_p")
    ).select(
        "epoch",
        "split",
        F.col("_p._a").cast("double").alias("x"),
        F.col("_p._b").cast("double").alias("y"),
    ).filter(F.col("x").isNotNull() & F.col("y").isNotNull() & ~F.isnan("x") & ~F.isnan("y"))
    x, y = F.col("x"), F.col("y")
    return pairs.groupBy("epoch", "split").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.avg(F.abs(x - y)).alias("mean_abs_diff"),
        F.avg(x).alias(f"{first}_mean"),
        F.stddev_samp(x).alias(f"{first}_std"),
        F.min(x).alias(f"{first}_min"),
        F.max(x).alias(f"{first}_max"),
        F.avg(y).alias(f"{second}_mean"),
        F.stddev_samp(y).alias(f"{second}_std"),
        F.min(y).alias(f"{second}_min"),
        F.max(y).alias(f"{second}_max"),
    )


def _confusion(predictions: DataFrame) -> DataFrame:
    """Rows per run, epoch, split, true and predicted class of multiclass predictions."""
    scored = with_scores(predictions.filter(F.col("task") == "multiclass"))
    scored = scored.filter(F.col("true_class").isNotNull() & (F.size("outputs") > 0))
    return scored.groupBy(*GROUP, "true_class", "predicted").agg(F.count(F.lit(1)).alias("rows"))


def class_quality(predictions: DataFrame, label_codes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Precision, recall and F1 per class, and the confusion table that they come from."""
    confusion = work_table(_confusion(predictions), "confusion")
    hit = F.when(F.col("true_class") == F.col("predicted"), F.col("rows")).otherwise(0)
    none = F.lit(0).cast("long")
    sides = confusion.select(*GROUP, F.col("true_class").alias("class_code"), F.col("rows").alias("support"), none.alias("predicted"), hit.alias("correct"))
    sides = sides.unionAll(confusion.select(*GROUP, "predicted", none, "rows", none))
    totals = sides.groupBy(*GROUP, "class_code").agg(*[F.sum(c).alias(c) for c in ("support", "predicted", "correct")])
    names = small_side(label_codes.withColumnRenamed("code", "class_code"))
    correct, support, predicted = F.col("correct"), F.col("support"), F.col("predicted")
    report = totals.join(names, "class_code", "left").select(
        *GROUP,
        "class_code",
        "device_class",
        "support",
        "predicted",
        "correct",
        F.when(predicted > 0, correct / predicted).alias("precision"),
        F.when(support > 0, correct / support).alias("recall"),
        (2 * correct / (predicted + support)).alias("f1"),
    )
    return report, confusion
