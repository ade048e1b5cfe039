"""Build the input datasets for reports and models by joining cleaned URLs with their status and features."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linksieve.operators.domains import SuffixList
from linksieve.operators.lexical import LEXICAL_FEATURES, lexical_features
from linksieve.operators.network import (
    NETWORK_FEATURES,
    ObservationLogs,
    ObservedFeatures,
    join_network_features,
)
from linksieve.operators.responses import FETCH_FEATURES, with_fetch_features
from linksieve.operators.status import NOT_PROCESSED, STATUS_COLUMNS, classify_status
from linksieve.operators.watchlists import Watchlists
from linksieve.scratch import store

ROW_ID = ("source", "line_no")
STATUS_FEATURES = ("http_status", "has_redirect")
MODEL_FEATURES = (*STATUS_FEATURES, *LEXICAL_FEATURES)
FEATURE_SETS = {
    "lexical": LEXICAL_FEATURES,
    "network": NETWORK_FEATURES,
    "all": (*MODEL_FEATURES, *NETWORK_FEATURES),
}


def feature_dataset(
    cleaned_df: DataFrame,
    logs: ObservationLogs,
    suffixes: SuffixList,
    watchlists: Watchlists,
) -> DataFrame:
    """Enrich every cleaned URL with its status, 68 lexical features and 54 network features."""
    fetches = classify_status(
        with_fetch_features(logs.http_responses), suffixes, FETCH_FEATURES
    )
    observed_features = replace(
        ObservedFeatures.summarize(logs), urls=fetches.drop("fetch_id", "observed_at")
    )
    # Store the input first: the network join samples it for hot keys, which would otherwise recompute the cleaning.
    joined_df = join_network_features(
        store(cleaned_df, "cleaned"),
        observed_features,
        suffixes,
        (*STATUS_COLUMNS, *NETWORK_FEATURES),
    )
    # Lexical features need no shuffle, so they are added after the joins rather than carried through them.
    features_df = lexical_features(
        joined_df.fillna({"error": NOT_PROCESSED}), suffixes, watchlists
    )
    return features_df.selectExpr(
        *cleaned_df.columns, *STATUS_COLUMNS, *LEXICAL_FEATURES, *NETWORK_FEATURES
    )


def filter_active(df: DataFrame) -> DataFrame:
    """Keep the rows eligible for training: active URLs with label 0 or 1."""
    return df.filter((F.col("is_active") == 1) & F.col("label").isin(0, 1))


def select_active_urls(cleaned_df: DataFrame, statuses: DataFrame) -> DataFrame:
    """Join cleaned URLs with their status and keep those that pass :func:`filter_active`."""
    return filter_active(cleaned_df.join(statuses, "url"))


def select_model_urls(
    cleaned_df: DataFrame, responses: DataFrame, suffixes: SuffixList
) -> DataFrame:
    """Return the active cleaned URLs labelled 0 or 1, with their :data:`STATUS_FEATURES`."""
    return select_active_urls(cleaned_df, classify_status(responses, suffixes)).select(
        *cleaned_df.columns, *STATUS_FEATURES
    )


def build_model_dataset(
    cleaned_df: DataFrame,
    responses: DataFrame,
    suffixes: SuffixList,
    watchlists: Watchlists,
) -> DataFrame:
    """Return the rows of :func:`select_model_urls` with all 70 :data:`MODEL_FEATURES`."""
    return lexical_features(
        select_model_urls(cleaned_df, responses, suffixes), suffixes, watchlists
    )
