"""Holdout and cross-validation experiments for evaluating classifiers."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linksieve.models.ensemble import Classifiers, ModelSettings
from linksieve.models.evaluation import (
    CONFUSION_COLUMNS,
    DEFAULT_THRESHOLD,
    METRIC_COLUMNS,
    THRESHOLD_PRESETS,
    BASE_MODELS,
    evaluate,
    fold_metric_summary,
    prob_and_pred,
    threshold_sweep,
)
from linksieve.models.splits import holdout_split, stratified_folds
from linksieve.models.training_set import ROWS_PER_TASK
from linksieve.operators.columns import map_lookup
from linksieve.scratch import materialize, store
from linksieve.session import run_concurrently, compute_task_count

FINAL_THRESHOLDS = THRESHOLD_PRESETS["final"]
_EXPLAINED_ROWS_PER_TASK = range(250, 20_000)


@dataclass(frozen=True)
class Holdout:
    """A labelled dataset with a ``split`` column, plus the names of its feature and ID columns."""

    rows: DataFrame
    features: Sequence[str]
    ids: Sequence[str]

    @classmethod
    def of(
        cls, df: DataFrame, features: Sequence[str], id_columns: Sequence[str]
    ) -> Holdout:
        """Create and store a 30/70 train/test split."""
        return cls.stored(
            holdout_split(store(df, "model-rows"), id_columns), features, id_columns
        )

    @classmethod
    def stored(
        cls, df: DataFrame, features: Sequence[str], id_columns: Sequence[str]
    ) -> Holdout:
        """Store the data partitioned by ``split``, so repeated scans benefit from partition and column pruning."""
        return cls(
            store(df, "holdout", partition_by="split"),
            tuple(features),
            tuple(id_columns),
        )

    @property
    def train(self) -> DataFrame:
        return self.rows.filter(F.col("split") == "train")

    @property
    def test(self) -> DataFrame:
        return self.rows.filter(F.col("split") == "test")

    @cached_property
    def sizes(self) -> Counter[str]:
        """The number of rows in each split."""
        return Counter(dict(self.rows.groupBy("split").count().collect()))

    def rows_to_explain(self) -> DataFrame:
        """Return all test rows in deterministic order, in partitions sized for work taking milliseconds per row."""
        num_partitions = compute_task_count(
            self.rows.sparkSession, self.sizes["test"], _EXPLAINED_ROWS_PER_TASK
        )
        return self.test.repartition(num_partitions, *self.ids).sortWithinPartitions(
            *self.ids
        )

    def fit(
        self,
        model_names: Sequence[str] = BASE_MODELS,
        settings: ModelSettings = ModelSettings(),
        features: Sequence[str] | None = None,
    ) -> Classifiers:
        """Fit the named models on the training set, using all features unless a subset is given."""
        return Classifiers.fit(
            self.train, features or self.features, self.ids, model_names, settings
        )


def score_all_rows(
    holdout: Holdout, model_name: str, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Fit one model and return ``prob`` and ``pred`` (threshold 0.5) for both training and test rows."""
    scored_df = holdout.fit([model_name], settings).score(holdout.rows)
    return scored_df.select(*holdout.ids, "label", "split", *prob_and_pred(model_name))


def evaluate_holdout(
    holdout: Holdout,
    classifiers: Classifiers,
    thresholds: Mapping[str, float] = FINAL_THRESHOLDS,
) -> DataFrame:
    """Return each model's confusion matrix, metrics and AUC on the test set, along with the split sizes."""
    metrics_df = _evaluate_with_split_sizes(
        holdout, classifiers.score(holdout.test), thresholds
    )
    return metrics_df.select(
        "model",
        "threshold",
        "train_rows",
        "test_rows",
        *CONFUSION_COLUMNS,
        *METRIC_COLUMNS,
        "auc",
    )


def find_best_thresholds(scored_df: DataFrame) -> dict[str, float]:
    """Return the threshold from 0.01 to 0.99 that maximises each model's F1. Ties go to the lowest threshold."""
    best_rows = threshold_sweep(scored_df).filter("is_best = 1").collect()
    return {row.model: row.threshold_percent / 100 for row in best_rows}


def compare_feature_sets(
    holdout: Holdout,
    feature_sets: Mapping[str, Sequence[str]],
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Train a random forest on each named feature set and evaluate it on the test set."""
    fit_jobs = [
        partial(holdout.fit, ["forest"], settings, features)
        for features in feature_sets.values()
    ]
    scored_df = holdout.test
    for name, forest in zip(
        feature_sets, run_concurrently(scored_df.sparkSession, fit_jobs)
    ):
        scored_df = forest.score(scored_df).withColumnRenamed(
            "forest_prob", f"{name}_prob"
        )
    feature_counts = {name: len(features) for name, features in feature_sets.items()}
    return _evaluate_with_split_sizes(
        holdout, scored_df, dict.fromkeys(feature_sets, DEFAULT_THRESHOLD)
    ).select(
        F.col("model").alias("feature_set"),
        map_lookup(feature_counts, F.col("model")).alias("feature_count"),
        *("train_rows", "test_rows", "auc", "accuracy", "f1"),
    )


def out_of_fold_scores(
    holdout: Holdout, num_folds: int = 10, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Assign each training row a ``fold`` and score it with models and scalers fitted on the other folds."""
    spark = holdout.rows.sparkSession
    folds_df = materialize(stratified_folds(holdout.train, holdout.ids, num_folds))
    # Run folds concurrently unless a single fold saturates the cluster.
    cores = spark.sparkContext.defaultParallelism
    concurrency = min(
        num_folds,
        math.ceil(cores * ROWS_PER_TASK.stop / max(holdout.sizes["train"], 1)),
    )
    fit = partial(
        Classifiers.fit, settings=settings, cores=math.ceil(cores / concurrency)
    )

    def score_fold(fold: int) -> DataFrame:
        in_fold = F.col("fold") == fold
        classifiers = fit(folds_df.filter(~in_fold), holdout.features, holdout.ids)
        return materialize(
            classifiers.score(folds_df.filter(in_fold)).drop(*holdout.features)
        )

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, [partial(score_fold, fold) for fold in range(num_folds)], concurrency
        ),
    )


def cross_validate(
    holdout: Holdout,
    thresholds: Mapping[str, float] = FINAL_THRESHOLDS,
    num_folds: int = 10,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Run stratified cross-validation on the training set and summarise it per model. The test set is not used."""
    summary_df = fold_metric_summary(
        out_of_fold_scores(holdout, num_folds, settings), thresholds
    ).drop("folds")
    return summary_df.select(
        "model",
        map_lookup(thresholds, F.col("model")).alias("threshold"),
        F.expr(" + ".join(CONFUSION_COLUMNS)).alias("train_rows"),
        *summary_df.columns[1:],
    )


def _evaluate_with_split_sizes(
    holdout: Holdout, scored_df: DataFrame, thresholds: Mapping[str, float]
) -> DataFrame:
    probs_df = materialize(
        scored_df.select("label", *(f"{model}_prob" for model in thresholds))
    )
    split_sizes = {
        "train_rows": F.lit(holdout.sizes["train"]).cast("bigint"),
        "test_rows": F.expr(" + ".join(CONFUSION_COLUMNS)),
    }
    return evaluate(probs_df, thresholds).withColumns(split_sizes)
