"""Jobs that train, evaluate and explain the classifiers, and export their predictions."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linksieve.models.attributions import (
    Attributor,
    background_sample,
    long_attributions,
)
from linksieve.models.ensemble import ModelSettings
from linksieve.models.evaluation import (
    MODELS,
    THRESHOLD_PRESETS,
    apply_thresholds,
    evaluate,
)
from linksieve.models.experiments import (
    FINAL_THRESHOLDS,
    Holdout,
    find_best_thresholds,
    cross_validate,
    evaluate_holdout,
)
from linksieve.models.explanations import (
    explain_array,
    prediction_columns,
    rank_features,
)
from linksieve.models.scaling import select_features, with_numeric_text
from linksieve.models.splits import holdout_split, stratified_split
from linksieve.operators import datasets
from linksieve.operators.columns import name_at, stack_rows
from linksieve.operators.lexical import lexical_features
from linksieve.operators.network import network_features
from linksieve.operators.one_hot import TLD_COLUMN
from linksieve.plans.features import read_vocabulary
from linksieve.plans.inputs import DataFolder
from linksieve.scratch import store
from linksieve.session import run_concurrently
from linksieve.sources.outputs import OutputFolder, StoredTable
from linksieve.sources.tables import LIST_COLUMN_TYPES, scan_url_table

log = logging.getLogger(__name__)

SAMPLE_ROWS = 20

# Decision threshold overrides by model. Omitted models use the job's defaults.
Thresholds = Mapping[str, float] | None


def holdout_from_feeds(data: DataFolder, with_network: bool = False) -> Holdout:
    """Clean the feeds, split the active URLs and add the 70 model features (124 if ``with_network`` is set).

    The split runs before feature extraction, while the rows are still narrow.
    """
    active_df = store(
        datasets.select_model_urls(data.cleaned, data.responses, data.suffixes),
        "active-urls",
    )
    df = holdout_split(active_df, datasets.ROW_ID)
    feature_cols = datasets.MODEL_FEATURES
    if with_network:
        df = network_features(df, data.observations, data.suffixes)
        feature_cols = datasets.FEATURE_SETS["all"]
    return Holdout.stored(
        lexical_features(df, data.suffixes, data.watchlists),
        feature_cols,
        datasets.ROW_ID,
    )


def read_feature_table(
    spark: SparkSession, location: str, id_cols: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Read a feature table from an upstream stage and return it with its feature column names.

    Features are all numeric columns except the label and identifiers, inferred from values rather than names.
    Rows are deduplicated on ``id_cols`` to prevent train/test leakage. For sparse suffix encoding, ``tld_index`` is
    replaced with ``tld_column``, which yields the same features as the dense encoding.
    """
    raw_df = scan_url_table(
        spark,
        location,
        (*id_cols, "label", "is_active"),
        LIST_COLUMN_TYPES | {"is_active": "int"},
    )
    df = with_numeric_text(
        store(raw_df.dropDuplicates(list(id_cols)), "feature-table"), exclude=id_cols
    )
    feature_cols = [name for name in select_features(df) if name not in id_cols]
    if "tld_index" in df.columns:
        one_hot_cols = read_vocabulary(spark, location).names()
        df = df.withColumn(
            TLD_COLUMN, name_at(one_hot_cols, F.col("tld_index").cast("int"))
        ).drop("tld_index")
        feature_cols += one_hot_cols
    excluded_cols = [
        name
        for name, is_feature in _classify_feature_columns(df, feature_cols).items()
        if not is_feature
    ]
    log.info(
        "Using the %d features %s; leaving out %s",
        len(feature_cols),
        ", ".join(feature_cols),
        ", ".join(excluded_cols),
    )
    return df, feature_cols


def holdout_from_table(
    spark: SparkSession, location: str, id_cols: Sequence[str] = ("url", "label")
) -> Holdout:
    """Load a table with :func:`read_feature_table` and split its active rows 30/70."""
    df, feature_cols = read_feature_table(spark, location, id_cols)
    return Holdout.of(datasets.filter_active(df), feature_cols, id_cols)


def run_training(
    holdout: Holdout,
    output: OutputFolder,
    settings: ModelSettings = ModelSettings(),
    thresholds: Thresholds = None,
) -> StoredTable:
    """Fit the three classifiers, save them to ``models`` and write their test metrics to ``evaluation``."""
    spark = holdout.rows.sparkSession
    resolved_thresholds = FINAL_THRESHOLDS | (thresholds or {})
    classifiers = replace(
        holdout.fit(settings=settings), thresholds=resolved_thresholds
    )

    def write_metrics() -> StoredTable:
        return output.write(
            evaluate_holdout(holdout, classifiers, resolved_thresholds), "evaluation"
        )

    return run_concurrently(
        spark,
        [write_metrics, partial(classifiers.save, spark, f"{output.folder}/models")],
    )[0]


def run_tuning(
    spark: SparkSession,
    location: str,
    output: OutputFolder,
    id_cols: Sequence[str] = ("url", "label"),
    settings: ModelSettings = ModelSettings(),
    thresholds: Thresholds = None,
) -> StoredTable:
    """Train on 70% of a feature table, tune thresholds on 15% and evaluate on the remaining 15%.

    The split is stratified by label and runs before filtering to active rows. Writes ``columns`` (whether each column
    is a feature), ``models``, ``evaluation`` (test metrics) and ``predictions`` (one row per input row and model).
    """
    df, feature_cols = read_feature_table(spark, location, id_cols)
    column_roles = [
        (name, int(is_feature))
        for name, is_feature in _classify_feature_columns(df, feature_cols).items()
    ]
    output.write(
        spark.createDataFrame(column_roles, "name string, is_feature int").repartition(
            1
        ),
        "columns",
    )
    holdout = Holdout.stored(
        datasets.filter_active(stratified_split(df, id_cols)), feature_cols, id_cols
    )
    classifiers = holdout.fit(settings=settings)

    passthrough_cols = list(dict.fromkeys((*id_cols, "label", "split")))
    scores = classifiers.score(holdout.rows).select(
        *passthrough_cols, *(f"{model}_prob" for model in MODELS)
    )
    scores = store(scores, "scores", partition_by="split")
    resolved_thresholds = find_best_thresholds(
        scores.filter("split = 'validation'")
    ) | (thresholds or {})
    replace(classifiers, thresholds=resolved_thresholds).save(
        spark, f"{output.folder}/models"
    )
    output.write(
        evaluate(scores.filter("split = 'test'"), resolved_thresholds), "evaluation"
    )

    model_rows = (
        [
            F.lit(model),
            F.lit(len(feature_cols)),
            f"{model}_prob",
            F.lit(float(resolved_thresholds[model])),
        ]
        for model in MODELS
    )
    unpivoted_df = scores.select(
        *passthrough_cols,
        stack_rows(model_rows).alias("model", "feature_count", "prob", "threshold"),
    )
    return output.write(
        unpivoted_df.withColumn("pred", F.expr("int(prob >= threshold)")), "predictions"
    )


def run_cross_validation(
    holdout: Holdout,
    output: OutputFolder,
    num_folds: int = 10,
    settings: ModelSettings = ModelSettings(),
    thresholds: Thresholds = None,
) -> StoredTable:
    """Cross-validate the four models and write the summary to ``cross_validation``."""
    summary = cross_validate(
        holdout, FINAL_THRESHOLDS | (thresholds or {}), num_folds, settings
    )
    return output.write(summary, "cross_validation")


def run_explanation(
    holdout: Holdout,
    output: OutputFolder,
    settings: ModelSettings = ModelSettings(),
    thresholds: Thresholds = None,
) -> StoredTable:
    """Write every test row with the four models' probabilities, predictions and top three feature attributions.

    Produces the outputs of :func:`write_predictions`, plus each model's ``top_features``.
    """
    spark = holdout.rows.sparkSession
    classifiers = holdout.fit(settings=settings)
    attributor = Attributor.of(spark, classifiers)
    attributions = attributor.with_tree_attributions(
        classifiers.score(holdout.rows_to_explain())
    )
    attributions = attributor.with_kernel_attributions(
        attributions, background_sample(holdout.train, holdout.ids)
    )
    attributions = store(attributions, "attributions")

    explanation_cols = {
        f"{model}_explanation": explain_array(holdout.features, F.col(f"{model}_phi"))
        for model in MODELS
    }
    predictions = prediction_columns(
        attributions.withColumns(explanation_cols), holdout.rows.drop("split").columns
    )
    predictions = apply_thresholds(
        predictions, THRESHOLD_PRESETS["default"] | (thresholds or {})
    )
    output.write(
        rank_features(
            long_attributions(attributions, holdout.ids, MODELS, holdout.features)
        ),
        "top_features",
    )
    return write_predictions(predictions, holdout.ids, output)


def write_predictions(
    predictions: DataFrame, id_cols: Sequence[str], output: OutputFolder
) -> StoredTable:
    """Write all rows to ``predictions`` and the first 20, ordered by ``id_cols``, to ``predictions_sample``."""
    table = output.write(predictions, "predictions")
    output.write(
        table.read().orderBy(*id_cols).limit(SAMPLE_ROWS), "predictions_sample"
    )
    return table


def _classify_feature_columns(
    df: DataFrame, feature_cols: Sequence[str]
) -> dict[str, bool]:
    """Map each column name to whether it is a feature or encodes the sparse one-hot features."""
    used_cols = (
        {*feature_cols, TLD_COLUMN}
        if set(feature_cols) - set(df.columns)
        else set(feature_cols)
    )
    return {name: name in used_cols for name in df.columns}
