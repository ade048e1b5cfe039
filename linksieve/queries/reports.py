"""Reporting queries for analysis and for planning a collection run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linksieve.operators import datasets, drift, estimates, redirect_graph, reports
from linksieve.operators.lexical import LEXICAL_FEATURES, lexical_features
from linksieve.operators.network import NETWORK_FEATURES
from linksieve.plans.inputs import DataFolder
from linksieve.queries.common import read_listed_urls


def host_suspicion_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the labels and suspicion indicators of the cleaned URLs per host."""
    return reports.host_suspicion_profile(DataFolder(spark, data_dir).cleaned)


def domain_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize labels, pages, certificate failures, age and email configuration per domain."""
    data = DataFolder(spark, data_dir)
    return reports.domain_risk_profile(data.cleaned, data.observations, data.suffixes)


def liveness_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize fetch outcomes by source and label to show what the active URL filter removes."""
    data = DataFolder(spark, data_dir)
    return reports.liveness_by_label(data.cleaned, data.responses)


def feature_profile_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile all 122 features per label to find constant, extreme or class-separating features before training."""
    data = DataFolder(spark, data_dir)
    features_df = datasets.feature_dataset(
        data.cleaned, data.observations, data.suffixes, data.watchlists
    )
    return reports.feature_profile_by_label(
        features_df, (*LEXICAL_FEATURES, *NETWORK_FEATURES)
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure lexical feature drift between each list file and the cleaned feeds used for training."""
    data = DataFolder(spark, data_dir)
    input_dfs = data.cleaned.select("url"), data.read("url_lists").select(
        "file_path", "url"
    )
    baseline_df, lists_df = (
        lexical_features(df, data.suffixes, data.watchlists) for df in input_dfs
    )
    column_renames = {
        "baseline_rows": "baseline_urls",
        "rows": "file_urls",
        "mean": "file_mean",
    }
    return drift.feature_drift(
        baseline_df, lists_df, ["file_path"], LEXICAL_FEATURES
    ).withColumnsRenamed(column_renames)


def shortener_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the destination domains of shortened URLs per shortener, with their labels."""
    data = DataFolder(spark, data_dir)
    return reports.shortener_destinations(
        data.cleaned, data.responses, data.suffixes, data.watchlists
    )


def redirect_domain_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components in the domain redirect graph to identify campaigns that share infrastructure."""
    data = DataFolder(spark, data_dir)
    return redirect_graph.domain_groups(
        redirect_graph.build_redirect_edges(data.responses, data.suffixes)
    )


def redirect_risk_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each domain's distance in redirect hops to a malicious domain, to identify doorway domains."""
    data = DataFolder(spark, data_dir)
    edges_df = redirect_graph.build_redirect_edges(data.responses, data.suffixes)
    return redirect_graph.risk_distances(
        edges_df, redirect_graph.find_malicious_domains(data.cleaned, data.suffixes)
    )


def approx_suffix_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct URLs and domains per public suffix in the feeds."""
    data = DataFolder(spark, data_dir)
    return estimates.estimate_suffix_cardinality(data.reports, data.suffixes)


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail latency per HTTP status, for tuning timeouts."""
    return estimates.estimate_latency_quantiles(DataFolder(spark, data_dir).responses)


def approx_heavy_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter domains, which account for at least 0.1% of list rows and would hit per-host limits."""
    data = DataFolder(spark, data_dir)
    return estimates.find_heavy_hitter_domains(read_listed_urls(data), data.suffixes)
