"""Score new URL lists with saved classifiers, as a job or as a ``pyspark.ml.Pipeline``."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.ml import Estimator, PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linksieve.errors import require_columns
from linksieve.models.ensemble import Classifiers, ModelSettings
from linksieve.models.evaluation import BASE_MODELS
from linksieve.models.experiments import FINAL_THRESHOLDS
from linksieve.models.stages import Stage
from linksieve.operators.columns import append_features, quoted
from linksieve.operators.datasets import MODEL_FEATURES, filter_active
from linksieve.operators.joins import join_lookup
from linksieve.operators.lexical import LEXICAL_FEATURES, lexical_features
from linksieve.operators.network import NETWORK_FEATURES, network_features
from linksieve.operators.one_hot import TLD_COLUMN, is_suffix_flag, with_tld_column
from linksieve.operators.status import STATUS_COLUMNS, attach_status, classify_status
from linksieve.plans.inputs import DataFolder
from linksieve.sources import files
from linksieve.sources.outputs import OutputFolder, StoredTable
from linksieve.sources.tables import scan_url_table


@dataclass(eq=False)
class UrlFeatures(Stage):
    """Transformer that adds ``is_active`` and ``features`` to rows with a non-null ``url``, using ``data_folder``."""

    data_folder: str
    features: Sequence[str] = MODEL_FEATURES

    def _transform(self, df: DataFrame) -> DataFrame:
        return with_features(
            df,
            ["is_active", *self.features],
            DataFolder(df.sparkSession, self.data_folder),
        )


@dataclass(eq=False)
class UrlClassifier(Estimator):
    """Estimator that fits the named models on active rows with label 0 or 1. ``ids`` are the row key columns."""

    features: Sequence[str] = MODEL_FEATURES
    ids: Sequence[str] = ("url", "label")
    names: Sequence[str] = BASE_MODELS
    settings: ModelSettings = ModelSettings()
    thresholds: Mapping[str, float] = field(default_factory=FINAL_THRESHOLDS.copy)

    def __post_init__(self) -> None:
        Estimator.__init__(self)

    def _fit(self, df: DataFrame) -> PipelineModel:
        classifiers = Classifiers.fit(
            filter_active(df), self.features, self.ids, self.names, self.settings
        )
        return replace(classifiers, thresholds=self.thresholds).pipeline_model()


def run_scoring(
    models_folder: str,
    location: str,
    data: DataFolder,
    output: OutputFolder,
    thresholds: Mapping[str, float] | None = None,
) -> StoredTable:
    """Score a URL list with :func:`score_urls` and write the result as ``scores_<input name>``.

    ``thresholds`` overrides the thresholds saved with the models.
    """
    classifiers = Classifiers.load(data.spark, models_folder)
    classifiers = replace(
        classifiers, thresholds={**classifiers.thresholds, **(thresholds or {})}
    )
    scored_df = score_urls(scan_url_table(data.spark, location), classifiers, data)
    return output.write(scored_df, f"scores_{files.stem(location)}")


def score_urls(df: DataFrame, classifiers: Classifiers, data: DataFolder) -> DataFrame:
    """Append ``is_active`` and each model's probability and prediction to every row with a non-null URL.

    The models are trained on active URLs only, so other URLs get null scores. Feature columns already in ``df`` are
    reused, and missing ones are computed by :func:`with_features`. Rows are deduplicated on the URL and the supplied
    model inputs, so each distinct combination is scored once.
    """
    urls_df = df.filter(F.col("url").isNotNull())
    required_cols = ["is_active", *classifiers.scaler.inputs]
    dtypes = {name: "double" for name in required_cols} | {
        "is_active": "int",
        TLD_COLUMN: "string",
    }
    input_cols = (
        F.col(quoted(name)).try_cast(dtypes[name]).alias(name)
        for name in required_cols
        if name in urls_df.columns
    )
    keyed_df = urls_df.withColumn("_seen", F.struct("url", *input_cols))

    distinct_df = keyed_df.select("_seen").distinct().select("_seen", "_seen.*")
    predictions_df = classifiers.pipeline_model().transform(
        with_features(distinct_df, required_cols, data, hot=())
    )
    score_names = [
        f"{model}_{suffix}"
        for model in classifiers.outputs
        for suffix in ("prob", "pred")
    ]
    score_cols = (
        F.when(F.col("is_active") == 1, F.col(name)).alias(name) for name in score_names
    )
    scores_df = predictions_df.select("_seen", "is_active", *score_cols)
    return join_lookup(
        keyed_df.drop("is_active", *score_names), scores_df, ["_seen"]
    ).drop("_seen")


def with_features(
    df: DataFrame,
    feature_names: Sequence[str],
    data: DataFolder,
    hot: Sequence[int] | None = None,
) -> DataFrame:
    """Drop rows with a null URL and append the columns in ``feature_names`` that are missing from ``df``.

    Supports status, lexical and network features, the TLD column and one-hot suffix flags. Only the tables required
    for the missing columns are read. ``hot`` is passed to the status join for hot key handling. Raises
    :class:`InputError` if a missing column cannot be computed.
    """
    input_cols = df.columns
    computable_cols = {
        *STATUS_COLUMNS,
        *NETWORK_FEATURES,
        *LEXICAL_FEATURES,
        TLD_COLUMN,
    }
    missing_cols = [name for name in feature_names if name not in input_cols]
    suffix_flags = {
        name: F.col(TLD_COLUMN).eqNullSafe(name).cast("int")
        for name in missing_cols
        if is_suffix_flag(name)
    }
    require_columns(
        input_cols,
        [
            name
            for name in missing_cols
            if name not in computable_cols and name not in suffix_flags
        ],
        "The list",
    )

    def is_any_missing(*names: str) -> bool:
        return not set(names).isdisjoint(missing_cols)

    # Pack the input columns into a struct so that computed columns cannot overwrite them.
    features_df = df.filter(F.col("url").isNotNull()).select(
        "url", F.struct(*map(quoted, input_cols)).alias("_row")
    )
    if is_any_missing(*NETWORK_FEATURES):
        features_df = network_features(features_df, data.observations, data.suffixes)
    if is_any_missing(*STATUS_COLUMNS):
        features_df = attach_status(
            features_df, classify_status(data.responses, data.suffixes), hot
        )
    if is_any_missing(*LEXICAL_FEATURES):
        features_df = lexical_features(features_df, data.suffixes, data.watchlists)
    if is_any_missing(TLD_COLUMN, *suffix_flags):
        tld_df = with_tld_column(features_df, data.suffixes)
        features_df = append_features(tld_df, suffix_flags, tld_df.columns)
    return features_df.select("_row.*", *map(quoted, missing_cols))
