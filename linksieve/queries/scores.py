"""Queries over an evaluation set with precomputed scores and attributions from external models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linksieve.models import evaluation, explanations
from linksieve.models.evaluation import MODELS, THRESHOLD_PRESETS
from linksieve.plans.models import write_predictions
from linksieve.queries.common import create_temp_output
from linksieve.scratch import materialize
from linksieve.sources.tables import Tables


def soft_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample's ensemble score and every model's prediction at its tuned threshold."""
    predictions = evaluation.apply_thresholds(
        _scores(spark, data_dir), THRESHOLD_PRESETS["tuned"]
    )
    return predictions.select(
        "sample_id", "ensemble_prob", *(f"{model}_pred" for model in MODELS)
    )


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix and metrics for the three threshold presets."""
    return evaluation.classification_metrics(
        _scores(spark, data_dir), THRESHOLD_PRESETS
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact area under the ROC curve."""
    return evaluation.roc_auc(_scores(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's metrics at every threshold from 0.01 to 0.99 and flag the best threshold."""
    return evaluation.threshold_sweep(_scores(spark, data_dir))


def fold_metric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's mean metrics across the validation folds at its final threshold."""
    return evaluation.fold_metric_summary(
        _scores(spark, data_dir), THRESHOLD_PRESETS["final"]
    )


def top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's 20 most important features."""
    return explanations.top_features(_read_attributions(spark, data_dir))


def explain_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each prediction's top three feature contributions as readable text."""
    return explanations.explain_rows(_read_attributions(spark, data_dir))


def dependence_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (feature value, contribution) pairs for each model's top five features."""
    return explanations.dependence_table(_read_attributions(spark, data_dir))


def export_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each sample with every model's probability, prediction and explanation, and return the exported rows."""
    scores = _scores(spark, data_dir)
    attributions = _read_attributions(spark, data_dir)
    predictions = materialize(
        explanations.export_predictions(
            scores, attributions, ["sample_id", "domain", "label"]
        )
    )
    write_predictions(predictions, ["sample_id"], create_temp_output(spark, "csv"))
    return predictions


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.soft_vote(Tables(spark, data_dir).read("scored_samples"))


def _read_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).read("sample_attributions")
