"""Queries that parse the listed URLs and compute their lexical features."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linksieve.errors import ListNotFoundError
from linksieve.operators import domains, legacy_lexical, lexical, one_hot, watchlists
from linksieve.operators.columns import filter_computed
from linksieve.plans import features as jobs
from linksieve.plans.inputs import DataFolder
from linksieve.queries.common import create_temp_output, read_listed_urls
from linksieve.scratch import materialize
from linksieve.sources.lists import ListTable

log = logging.getLogger(__name__)


def url_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each URL into scheme, network location, host, path, query and fragment."""
    return lexical.with_url_parts(
        read_listed_urls(DataFolder(spark, data_dir)), prefix=""
    ).drop("url")


def split_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each URL's host into subdomain, domain and public suffix."""
    data = DataFolder(spark, data_dir)
    parts_df = lexical.with_domain_parts(
        read_listed_urls(data), data.suffixes, prefix=""
    )
    return parts_df.select(
        "entry_id", "subdomain", "domain", "suffix", "registered_domain"
    )


def route_probes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each URL's lookup keys and which of the DNS, WHOIS and TLS probes apply to it."""
    data = DataFolder(spark, data_dir)
    return domains.with_probe_keys(
        read_listed_urls(data).dropna(subset="url"), data.suffixes
    ).drop("url")


def url_size_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute length, structure count and character position features for each URL."""
    data = DataFolder(spark, data_dir)
    return lexical.size_features(read_listed_urls(data), data.suffixes).drop("url")


def url_character_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts and ratios of punctuation, digits, letters and escapes for each URL."""
    return lexical.character_features(
        read_listed_urls(DataFolder(spark, data_dir))
    ).drop("url")


def url_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute risk flags for each URL, including watchlisted suffixes and URL shorteners."""
    data = DataFolder(spark, data_dir)
    return lexical.url_flags(
        read_listed_urls(data), data.suffixes, data.watchlists
    ).drop("url")


def url_entropy_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute entropy features for each URL and its components."""
    data = DataFolder(spark, data_dir)
    return lexical.entropy_features(read_listed_urls(data), data.suffixes).drop("url")


def url_token_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute token counts and lengths for each URL's path, domain and hostname."""
    data = DataFolder(spark, data_dir)
    return lexical.token_features(read_listed_urls(data), data.suffixes).drop("url")


def lexical_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listed URL with its label and all 68 lexical features."""
    data = DataFolder(spark, data_dir)
    urls_df = data.read("url_lists").select("entry_id", "url", "label")
    return lexical.lexical_features(urls_df, data.suffixes, data.watchlists)


def one_hot_tld(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the one-hot encoded public suffixes and return the column name and index for each parsable URL."""
    data = DataFolder(spark, data_dir)
    tld_df = materialize(
        one_hot.with_tld_column(read_listed_urls(data), data.suffixes).drop("url")
    ).dropna()
    vocabulary = one_hot.TldVocabulary.fit(tld_df)
    indexed_df = vocabulary.index(tld_df)
    jobs.write_one_hot(
        indexed_df, vocabulary, create_temp_output(spark, "csv"), "one_hot_tld"
    )
    return indexed_df.withColumn("vocabulary_size", F.lit(vocabulary.size))


def shortener_substring_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listed host with the shortener watchlist entries that are substrings of it."""
    data = DataFolder(spark, data_dir)
    host_col = F.col("_lower_host")
    hosts_df = filter_computed(
        legacy_lexical.with_host(read_listed_urls(data)), host_col != ""
    )
    host_counts_df = hosts_df.groupBy(host_col.alias("host")).agg(
        F.count("*").alias("list_rows")
    )
    return watchlists.match_shorteners(host_counts_df, data.watchlists)


def v1_structure_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 17 host and structure features of the v1 profile for each URL."""
    data = DataFolder(spark, data_dir)
    return legacy_lexical.v1_structure_features(
        read_listed_urls(data), data.suffixes, data.watchlists
    ).drop("url")


def v1_pattern_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14 suspicious-pattern flags of the v1 profile for each URL."""
    data = DataFolder(spark, data_dir)
    return legacy_lexical.v1_pattern_features(
        read_listed_urls(data), data.suffixes
    ).drop("url")


def v1_character_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 19 character counts and ratios of the v1 profile for each URL."""
    return legacy_lexical.v1_character_features(
        read_listed_urls(DataFolder(spark, data_dir))
    ).drop("url")


def lexical_features_v1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the v1 lexical job on the latest list file and return its URLs with their 50 features."""
    data = DataFolder(spark, data_dir)
    lists_df = data.read("url_lists")
    try:
        features_df = jobs.run_lexical_on_latest(
            ListTable(lists_df), data, create_temp_output(spark)
        ).read()
    except ListNotFoundError as error:
        log.warning("%s, so the result has no rows", error)
        features_df = legacy_lexical.v1_features(
            lists_df.limit(0), data.suffixes, data.watchlists
        )
    return features_df.selectExpr(
        "entry_id", "url", "label", *legacy_lexical.V1_FEATURES
    )


def v0_lexical_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 38 lexical features of the v0 profile for each URL."""
    data = DataFolder(spark, data_dir)
    return legacy_lexical.v0_lexical_features(
        read_listed_urls(data), data.suffixes, data.watchlists
    ).drop("url")
