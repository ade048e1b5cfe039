"""Queries that split the cleaned feeds and train, evaluate and explain classifiers on them."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from linksieve.models import attributions, experiments, splits
from linksieve.models.attributions import TREE_MODELS, Attributor, long_attributions
from linksieve.models.correlations import pairwise_correlations
from linksieve.models.experiments import Holdout
from linksieve.models.kernel_shap import EXPLAINED_MODELS
from linksieve.models.scaling import Scaler
from linksieve.operators import datasets
from linksieve.operators.datasets import FEATURE_SETS, MODEL_FEATURES, ROW_ID
from linksieve.operators.status import classify_liveness
from linksieve.plans import models as jobs
from linksieve.plans.inputs import DataFolder
from linksieve.plans.scoring import run_scoring
from linksieve.queries.common import create_temp_output
from linksieve.scratch import materialize, store


def model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model dataset: the active cleaned URLs with label 0 or 1 and their 70 features."""
    data = DataFolder(spark, data_dir)
    return datasets.build_model_dataset(
        data.cleaned, data.responses, data.suffixes, data.watchlists
    ).drop("url")


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the label and the 124 features for the rows of the model dataset."""
    data = DataFolder(spark, data_dir)
    columns = ("label", *FEATURE_SETS["all"])
    features = datasets.feature_dataset(
        data.cleaned, data.observations, data.suffixes, data.watchlists
    )
    return pairwise_correlations(
        store(datasets.filter_active(features).selectExpr(*columns), "variables"),
        columns,
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the cleaned URLs 70/15/15, stratified by label."""
    cleaned_urls = DataFolder(spark, data_dir).cleaned.select(*ROW_ID, "label")
    return splits.stratified_split(materialize(cleaned_urls), ROW_ID)


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the model dataset into 30% training and 70% test rows, as every model job does."""
    data = DataFolder(spark, data_dir)
    active_urls = datasets.select_active_urls(
        data.cleaned, classify_liveness(data.responses)
    ).select(*ROW_ID, "label")
    return splits.holdout_split(materialize(active_urls), ROW_ID)


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the model dataset's features to z-scores using the training set's mean and standard deviation."""
    holdout = _build_holdout(spark, data_dir)
    scaled_df = Scaler.fit(holdout.train, holdout.features).standardize(holdout.rows)
    return scaled_df.selectExpr(*ROW_ID, "label", "split", *holdout.features)


def background_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 training rows that Kernel SHAP uses as background data for masked features."""
    train_df = holdout_split(spark, data_dir).filter("split = 'train'").drop("split")
    return attributions.background_sample(train_df, ROW_ID)


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random forest on the training set and score the full model dataset."""
    return experiments.score_all_rows(_build_holdout(spark, data_dir), "forest")


def train_kernel_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an RBF-kernel SVM on the training set and score the full model dataset."""
    return experiments.score_all_rows(_build_holdout(spark, data_dir), "svm")


def train_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit gradient-boosted trees on the training set and score the full model dataset."""
    return experiments.score_all_rows(_build_holdout(spark, data_dir), "boosted")


def train_and_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training job and return test set metrics for the three classifiers and their ensemble."""
    return jobs.run_training(
        _build_holdout(spark, data_dir), create_temp_output(spark)
    ).read()


def score_with_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the four models, run the scoring job with them and return every listed URL, with scores if it is active."""
    data = DataFolder(spark, data_dir)
    output = create_temp_output(spark)
    classifiers = replace(
        _build_holdout(spark, data_dir).fit(), thresholds=experiments.FINAL_THRESHOLDS
    )
    classifiers.save(spark, f"{output.folder}/models")
    scores = run_scoring(
        f"{output.folder}/models", data.location("url_lists"), data, output
    )
    return scores.read().drop("file_path", "modified_at", "label", "listed_status")


def cross_validate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the performance and stability of the four models with stratified 10-fold cross-validation."""
    return experiments.cross_validate(_build_holdout(spark, data_dir))


def compare_feature_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute random forest metrics per feature set to test whether network features improve on URL text alone."""
    holdout = jobs.holdout_from_feeds(DataFolder(spark, data_dir), with_network=True)
    return experiments.compare_feature_sets(holdout, FEATURE_SETS)


def tree_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact per-feature Shapley values for each held-out prediction of the two tree models."""
    holdout = _build_holdout(spark, data_dir)
    shap_df = Attributor.of(spark, holdout.fit(TREE_MODELS)).with_tree_attributions(
        holdout.rows_to_explain()
    )
    return long_attributions(shap_df, ROW_ID, TREE_MODELS, holdout.features)


def kernel_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-feature Shapley values for each held-out prediction of the SVM and the ensemble."""
    holdout = _build_holdout(spark, data_dir)
    classifiers = holdout.fit()
    background_df = attributions.background_sample(holdout.train, ROW_ID)
    scored_df = classifiers.score(holdout.rows_to_explain())
    shap_df = Attributor.of(spark, classifiers).with_kernel_attributions(
        scored_df, background_df
    )
    return long_attributions(shap_df, ROW_ID, EXPLAINED_MODELS, holdout.features)


def train_and_explain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the explanation job and return each held-out URL with the four models' predictions and top contributions."""
    return (
        jobs.run_explanation(_build_holdout(spark, data_dir), create_temp_output(spark))
        .read()
        .drop(*MODEL_FEATURES)
    )


def _build_holdout(spark: SparkSession, data_dir: str) -> Holdout:
    return jobs.holdout_from_feeds(DataFolder(spark, data_dir))
