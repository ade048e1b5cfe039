"""Queries that enrich listed or cleaned URLs by joining them to the observation logs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linksieve.collection import targets
from linksieve.models import scaling
from linksieve.operators import datasets, legacy_network, network, status
from linksieve.operators.network import NETWORK_FEATURES, OPTIONAL_FEATURES
from linksieve.plans import features as feature_jobs
from linksieve.plans import status as status_jobs
from linksieve.plans.domain_store import open_domain_store, read_domain_features
from linksieve.plans.domain_store import upsert_domain_features as upsert_run
from linksieve.plans.inputs import DataFolder
from linksieve.queries.common import (
    INCREMENT_START,
    create_temp_output,
    read_listed_urls,
)
from linksieve.scratch import materialize
from linksieve.sources.lists import ListTable

DATASET_PATTERNS = {"mail": "*_mail.csv", "proxy": "*_proxy.csv"}


def url_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the status job and return one row per distinct URL and label."""
    data = DataFolder(spark, data_dir)
    return status_jobs.run_status(
        data.location("url_lists"), data, create_temp_output(spark)
    ).read()


def url_status_per_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the status job without labels and return one row per distinct URL."""
    data = DataFolder(spark, data_dir)
    return status_jobs.run_status(
        data.location("url_lists"), data, create_temp_output(spark), keys=("url",)
    ).read()


def url_status_per_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the status job that preserves every input row and column."""
    data = DataFolder(spark, data_dir)
    return status_jobs.run_status_per_row(
        data.location("url_lists"), data, create_temp_output(spark)
    ).read()


def url_status_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the legacy status job, which stops at a cross-domain first redirect and reports its target."""
    data = DataFolder(spark, data_dir)
    table = status_jobs.run_legacy_status(
        data.location("url_lists"), data, create_temp_output(spark)
    )
    return table.read().select("entry_id", "url", *status.LEGACY_STATUS_COLUMNS)


def network_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the network job and return each listed URL with its 54 DNS, TLS, WHOIS, response and page features."""
    data = DataFolder(spark, data_dir)
    table = feature_jobs.run_network(
        data.location("url_lists"), data, create_temp_output(spark)
    )
    return table.read().selectExpr("entry_id", "url", "label", *NETWORK_FEATURES)


def network_features_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the legacy network job, which uses fetches only for rows listed with status 200 and keeps unknowns null."""
    data = DataFolder(spark, data_dir)
    table = feature_jobs.run_network(
        data.location("url_lists"),
        data,
        create_temp_output(spark),
        "legacy",
        "listed_status",
    )
    return table.read().selectExpr("entry_id", "url", "http_status", *NETWORK_FEATURES)


def newest_file_network_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scheduled network job and return the features for each dataset's latest list file."""
    data = DataFolder(spark, data_dir)
    lists_df = data.read("url_lists")
    tables = feature_jobs.run_network_on_latest(
        ListTable(lists_df), DATASET_PATTERNS, data, create_temp_output(spark)
    )
    dataset_dfs = {dataset: table.read() for dataset, table in tables.items()}
    if not dataset_dfs:
        dataset_dfs[""] = network.network_features(
            lists_df.limit(0), data.observations, data.suffixes
        )
    combined_df = reduce(
        DataFrame.union,
        (
            df.withColumn("dataset", F.lit(dataset))
            for dataset, df in dataset_dfs.items()
        ),
    )
    return combined_df.selectExpr(
        "dataset", "file_path", "entry_id", "url", "label", *NETWORK_FEATURES
    )


def v0_domain_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the v0 DNS, WHOIS and TLS features for each listed URL, using its host as the lookup key."""
    data = DataFolder(spark, data_dir)
    log_dfs = map(data.read, ("dns_records", "tls_handshakes", "whois_records"))
    return legacy_network.v0_domain_features(
        read_listed_urls(data), *log_dfs, data.suffixes
    ).drop("url")


def v0_full_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the v0 feature job and return each listed URL with its 79 features.

    The job also writes the one-hot encoded suffixes. Its default output format, CSV, cannot distinguish '' from null,
    so this returns the DataFrame that was written instead of reading the files back.
    """
    data = DataFolder(spark, data_dir)
    result = feature_jobs.run_full_features(
        data.location("url_lists"), data, create_temp_output(spark, "csv")
    )
    return result.indexed.selectExpr("entry_id", "url", *legacy_network.V0_ALL_FEATURES)


def build_feature_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleaned URL with its status and all 122 lexical and network features."""
    data = DataFolder(spark, data_dir)
    return datasets.feature_dataset(
        data.cleaned, data.observations, data.suffixes, data.watchlists
    )


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active list rows, with missing TLS, WHOIS and response values imputed with the column mean."""
    data = DataFolder(spark, data_dir)
    log_dfs = map(data.read, ("http_responses", "tls_handshakes", "whois_records"))
    features_df = network.active_optional_features(
        read_listed_urls(data), *log_dfs, data.suffixes
    ).drop("url")
    return scaling.impute_mean(materialize(features_df), OPTIONAL_FEATURES)


def pending_probes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the URLs, domains and hosts required by the lists that are missing from the observation logs."""
    data = DataFolder(spark, data_dir)
    return targets.find_pending_probes(
        read_listed_urls(data), data.observations, data.suffixes
    )


def upsert_domain_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store domain features for the initial observations, upsert the incremental batch and return the table."""
    data = DataFolder(spark, data_dir)
    dns_df = data.read("dns_records")
    whois_df = data.read("whois_records")
    is_new = F.col("observed_at") >= INCREMENT_START
    store = open_domain_store(spark, create_temp_output(spark).folder)
    upsert_run(store, dns_df.filter(~is_new), whois_df.filter(~is_new), run=1)
    upsert_run(store, dns_df.filter(is_new), whois_df.filter(is_new), run=2)
    return read_domain_features(store, since_run=2)
