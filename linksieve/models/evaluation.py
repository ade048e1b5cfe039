"""Evaluate classifiers from a DataFrame with a ``label`` and one ``<model>_prob`` column per model.

Scores may come from any model. Each model is evaluated on the rows with label 0 or 1 and a valid
score (between 0 and 1). Label 1 is the positive class, and ratios with a zero denominator are 0.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linksieve.functions.text import to_flag, safe_ratio
from linksieve.operators.columns import constant_array, stack_rows

BASE_MODELS = ("forest", "svm", "boosted")
MODELS = (*BASE_MODELS, "ensemble")

DEFAULT_THRESHOLD = 0.5
# Decision thresholds per model: untuned, after the first tuning round, and the final selection.
THRESHOLD_PRESETS = {
    "default": dict.fromkeys(MODELS, DEFAULT_THRESHOLD),
    "tuned": {"forest": 0.43, "svm": 0.59, "boosted": 0.45, "ensemble": 0.55},
    "final": {"forest": 0.44, "svm": 0.65, "boosted": 0.47, "ensemble": 0.61},
}

CONFUSION_COLUMNS = ("tn", "fp", "fn", "tp")
METRIC_COLUMNS = ("accuracy", "precision", "recall", "f1", "positive_rate")


def usable_score(model: str) -> Column:
    """Return the model's score, or null if it is missing, NaN or outside [0, 1]."""
    score = F.col(f"{model}_prob")
    return F.when(score.between(0.0, 1.0), score)


def soft_vote(scored: DataFrame) -> DataFrame:
    """Add ``ensemble_prob``, the unweighted mean of the base model scores; null if any of them is invalid."""
    return scored.withColumn(
        "ensemble_prob",
        reduce(operator.add, map(usable_score, BASE_MODELS)) / len(BASE_MODELS),
    )


def apply_thresholds(scored: DataFrame, thresholds: Mapping[str, float]) -> DataFrame:
    """Add ``<model>_pred``: 1 at or above the model's threshold, 0 below it, and null if the score is invalid."""
    return scored.withColumns(
        {
            f"{model}_pred": (usable_score(model) >= threshold).cast("int")
            for model, threshold in thresholds.items()
        }
    )


def prob_and_pred(model: str) -> tuple[Column, Column]:
    """Return the model's score as ``prob`` and its prediction at the default threshold as ``pred``."""
    prob = F.col(f"{model}_prob")
    return prob.alias("prob"), (prob >= DEFAULT_THRESHOLD).cast("int").alias("pred")


def classification_metrics(
    scored: DataFrame,
    presets: Mapping[str, Mapping[str, float]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute :data:`CONFUSION_COLUMNS` and :data:`METRIC_COLUMNS` per model and threshold preset in a single pass."""
    is_label = {label: F.col("label") == label for label in (0, 1)}
    models = {model for thresholds in presets.values() for model in thresholds}
    scores = {
        (model, label): F.when(is_label[label], usable_score(model))
        for model in models
        for label in is_label
    }

    def build_confusion_struct(preset: str, model: str, threshold: float) -> Column:
        negative_score = scores[model, 0]
        positive_score = scores[model, 1]
        return F.struct(
            *map(F.lit, (model, preset, threshold)),
            F.count_if(negative_score < threshold),
            F.count_if(negative_score >= threshold),
            F.count_if(positive_score < threshold),
            F.count_if(positive_score >= threshold),
        )

    cases = [
        build_confusion_struct(preset, *case)
        for preset, thresholds in presets.items()
        for case in thresholds.items()
    ]
    counts = scored.groupBy(*by).agg(F.array(*cases).alias("cases"))
    return _with_metrics(
        counts.select(
            *by,
            F.inline("cases").alias("model", "preset", "threshold", *CONFUSION_COLUMNS),
        )
    )


def roc_auc(
    scored: DataFrame, models: Sequence[str] = MODELS, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``positives``, ``negatives`` and the exact ``auc`` per model, with ties counting as half.

    Labels are aggregated by distinct score and then range-partitioned. Concordant pairs are counted within each
    partition, and across partitions from the partition totals, so no single task sorts all of a model's scores.
    """
    group_keys = [*by, "model"]
    positives = F.col("positives")
    negatives = F.col("negatives")
    pair_count = positives.cast("double") * negatives

    def count_concordant_pairs(
        counts: DataFrame, keys: Sequence[str], order_col: str
    ) -> DataFrame:
        negatives_below = (
            F.sum(negatives).over(Window.partitionBy(*keys).orderBy(order_col))
            - negatives
        )
        with_wins = counts.withColumn(
            "wins", F.col("wins") + positives.cast("double") * negatives_below
        )
        return with_wins.groupBy(*keys).agg(
            *(F.sum(name).alias(name) for name in ("positives", "negatives", "wins"))
        )

    counts_by_score = _count_labels(
        _unpivot_scores(scored, models, by), *group_keys, "score"
    )
    partitioned = (
        counts_by_score.repartitionByRange(*group_keys, "score")
        .withColumn("range", F.spark_partition_id())
        .withColumn("wins", pair_count / 2)
    )
    totals = count_concordant_pairs(
        count_concordant_pairs(partitioned, [*group_keys, "range"], "score"),
        group_keys,
        "range",
    )
    return totals.select(
        *group_keys, positives, negatives, F.try_divide("wins", pair_count).alias("auc")
    )


def evaluate(
    scored: DataFrame, thresholds: Mapping[str, float], by: Sequence[str] = ()
) -> DataFrame:
    """Compute each model's :func:`classification_metrics` at its threshold, together with its ``auc``."""
    metrics = classification_metrics(scored, {"given": thresholds}, by).drop("preset")
    auc_df = roc_auc(scored, list(thresholds), by).drop("positives", "negatives")
    return metrics.join(auc_df, [*by, "model"], "left")


def threshold_sweep(scored: DataFrame, models: Sequence[str] = MODELS) -> DataFrame:
    """Compute confusion counts and metrics per model for each ``threshold_percent`` from 1 to 99.

    ``is_best`` flags the threshold with the highest F1. Each score is binned once, at the highest threshold it meets,
    and the confusion counts are derived from cumulative sums.
    """
    score = F.col("score")
    percent = F.col("threshold_percent")
    rounded_percent = F.rint(score * 100).cast("int")
    score_bin = rounded_percent - to_flag(score < rounded_percent / 100)
    threshold_grid = _model_names(scored, models).selectExpr(
        "model", "explode(sequence(1, 99)) AS threshold_percent"
    )
    binned = _unpivot_scores(scored, models).withColumn("threshold_percent", score_bin)
    counts = _count_labels(
        binned.unionByName(threshold_grid, allowMissingColumns=True),
        "model",
        "threshold_percent",
    )

    model_window = Window.partitionBy("model")
    fp, tp = (
        F.sum(name).over(model_window.orderBy(percent.desc()))
        for name in ("negatives", "positives")
    )
    tn = F.sum("negatives").over(model_window) - fp
    fn = F.sum("positives").over(model_window) - tp
    confusion = counts.withColumns({"tn": tn, "fp": fp, "fn": fn, "tp": tp})
    metrics = _with_metrics(confusion.filter(percent.between(1, 99)))
    is_best = to_flag(
        F.row_number().over(model_window.orderBy(F.desc("f1"), percent)) == 1
    )
    return metrics.select(
        "model",
        percent,
        *CONFUSION_COLUMNS,
        "precision",
        "recall",
        "f1",
        is_best.alias("is_best"),
    )


def fold_metric_summary(
    scored: DataFrame, thresholds: Mapping[str, float]
) -> DataFrame:
    """Summarise each model across ``fold`` values: metric means, standard deviations and summed confusion counts."""
    per_fold = evaluate(
        scored.filter(F.col("fold").isNotNull()), thresholds, by=["fold"]
    ).filter("tn + fp + fn + tp > 0")
    metric_names = ("accuracy", "precision", "recall", "f1", "auc", "positive_rate")
    return per_fold.groupBy("model").agg(
        F.count("*").cast("int").alias("folds"),
        *(F.avg(name).alias(f"mean_{name}") for name in metric_names),
        *(F.stddev_pop(name).alias(f"std_{name}") for name in ("accuracy", "f1")),
        *(F.sum(name).alias(name) for name in CONFUSION_COLUMNS),
    )


def _with_metrics(confusion: DataFrame) -> DataFrame:
    tn, fp, fn, tp = map(F.col, CONFUSION_COLUMNS)
    total = tn + fp + fn + tp
    return confusion.withColumns(
        {
            "accuracy": safe_ratio(tp + tn, total),
            "precision": safe_ratio(tp, tp + fp),
            "recall": safe_ratio(tp, tp + fn),
            "f1": safe_ratio(2 * tp, 2 * tp + fp + fn),
            "positive_rate": safe_ratio(tp + fp, total),
        }
    )


def _model_names(scored: DataFrame, models: Sequence[str]) -> DataFrame:
    one_row = scored.sparkSession.range(1, numPartitions=1)
    return one_row.select(F.explode(constant_array(models, "string")).alias("model"))


def _unpivot_scores(
    scored: DataFrame, models: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per valid score, plus one unlabelled row per model so models without scores still appear."""
    stacked_scores = stack_rows([F.lit(model), usable_score(model)] for model in models)
    scores = scored.select(*by, "label", stacked_scores.alias("model", "score"))
    return scores.filter("score IS NOT NULL").unionByName(
        _model_names(scored, models), allowMissingColumns=True
    )


def _count_labels(scores: DataFrame, *keys: str) -> DataFrame:
    positives, negatives = (F.count_if(F.col("label") == label) for label in (1, 0))
    return scores.groupBy(*keys).agg(
        positives.alias("positives"), negatives.alias("negatives")
    )
