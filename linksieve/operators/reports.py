"""Analyst reports that aggregate the cleaned dataset by host, domain, label and shortener."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linksieve.functions import text
from linksieve.operators import lexical
from linksieve.operators.columns import as_double_array, filter_computed, name_at
from linksieve.operators.domain_records import (
    dns_features,
    tls_features,
    whois_features,
)
from linksieve.operators.domains import SuffixList, with_probe_keys, with_address_domain
from linksieve.operators.joins import join_lookup
from linksieve.operators.network import ObservationLogs
from linksieve.operators.responses import latest_fetches, with_page_features
from linksieve.operators.status import classify_status, classify_liveness
from linksieve.operators.watchlists import SHORTENER, Watchlists, flag_watchlist_match
from linksieve.scratch import store


def host_suspicion_profile(cleaned_df: DataFrame) -> DataFrame:
    """Aggregate total and malicious URL counts and lexical risk indicators per hostname."""
    flags = lexical.flag_columns()
    with_host_df = filter_computed(
        lexical.with_url_parts(cleaned_df), F.col("_hostname") != ""
    )
    return with_host_df.groupBy(F.col("_hostname").alias("hostname")).agg(
        F.count("*").alias("urls"),
        _count_malicious_urls(),
        F.avg(text.entropy(F.col("_full_url"))).alias("mean_entropy"),
        F.avg(flags["has_https"]).alias("https_share"),
        F.avg(flags["has_sensitive_words"]).alias("sensitive_share"),
        F.max(F.length("_full_url")).alias("max_url_length"),
    )


def domain_risk_profile(
    cleaned_df: DataFrame, logs: ObservationLogs, suffixes: SuffixList
) -> DataFrame:
    """Count malicious, active, redirecting, password-form and TLS-error URLs per domain; add age and MX/DMARC flags."""
    probed_df = filter_computed(
        with_probe_keys(cleaned_df, suffixes), F.col("probe_domain") == 1
    )
    keyed_df = store(
        probed_df.select("url", "label", "domain_key", "tls_host", "tls_port"), "routed"
    )
    hosts_df = tls_features(logs.tls_handshakes).selectExpr(
        "host AS tls_host", "port AS tls_port", "has_ssl_errors"
    )
    form_features = ["has_password_input"]
    statuses_df = classify_status(
        with_page_features(logs.http_responses, form_features), suffixes, form_features
    )
    flag_by_metric = {
        "malicious_urls": "label",
        "active_urls": "is_active",
        "redirecting_urls": "has_redirect",
        "password_urls": "has_password_input",
        "tls_error_urls": "has_ssl_errors",
    }
    count_exprs = [
        F.count_if(F.col(flag) == 1).alias(metric)
        for metric, flag in flag_by_metric.items()
    ]
    domains_df = (
        join_lookup(keyed_df, hosts_df, ["tls_host", "tls_port"])
        .join(statuses_df, "url", "left")
        .groupBy("domain_key")
        .agg(F.count("*").alias("urls"), *count_exprs)
    )
    mail_flags = ["dns_mx_presence", "dns_dmarc_presence"]
    ages_df = whois_features(logs.whois_records).selectExpr(
        "domain AS domain_key", "domain_age_days"
    )
    mail_df = dns_features(logs.dns_records).selectExpr(
        "domain AS domain_key", *mail_flags
    )
    return (
        domains_df.join(ages_df, "domain_key", "left")
        .join(mail_df, "domain_key", "left")
        .fillna(0, mail_flags)
    )


def liveness_by_label(cleaned_df: DataFrame, responses_df: DataFrame) -> DataFrame:
    """Compute the count and share of cleaned URLs with each fetch ``outcome``, per source and label."""
    status = F.col("http_status")
    outcome = (
        F.when(F.col("is_active").isNull(), "not_processed")
        .when(F.col("is_active") == 0, "inactive")
        .when(
            status.between(200, 599),
            F.concat(F.substring(status.cast("string"), 1, 1), F.lit("xx")),
        )
        .otherwise("other")
    )
    counts_df = (
        cleaned_df.join(classify_liveness(responses_df), "url", "left")
        .groupBy("source", "label", outcome.alias("outcome"))
        .agg(F.count("*").alias("urls"))
    )
    return counts_df.withColumn(
        "share",
        F.col("urls") / F.sum("urls").over(Window.partitionBy("source", "label")),
    )


def feature_profile_by_label(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute counts, mean, population standard deviation, min and max per feature and label (0 or 1)."""
    value = F.col("value")
    profile_df = (
        df.filter(F.col("label").isin(0, 1))
        .select(
            "label", F.posexplode(as_double_array(features)).alias("feature", "value")
        )
        .groupBy("feature", "label")
        .agg(
            F.count("*").alias("urls"),
            F.count_if(value != 0).alias("nonzero_urls"),
            F.avg(value).alias("mean_value"),
            F.stddev_pop(value).alias("std_value"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )
    )
    return profile_df.withColumn("feature", name_at(features, F.col("feature")))


def shortener_destinations(
    cleaned_df: DataFrame,
    responses_df: DataFrame,
    suffixes: SuffixList,
    watchlists: Watchlists,
) -> DataFrame:
    """Count total and malicious URLs per shortener and destination domain. Unknown destinations are ''."""
    parsed_df = lexical.with_domain_parts(cleaned_df, suffixes)
    shortened_df = flag_watchlist_match(
        parsed_df, "_registered_domain", watchlists, SHORTENER, "is_listed"
    ).filter("is_listed = 1")
    final_urls_df = latest_fetches(
        responses_df,
        F.when(F.col("error_kind").isNull(), F.col("final_url")).alias("final_url"),
    )
    resolved_df = shortened_df.selectExpr(
        "url", "label", "_registered_domain AS shortener"
    ).join(final_urls_df, "url", "left")
    return (
        with_address_domain(resolved_df, F.col("final_url"), suffixes, "final_domain")
        .groupBy(
            "shortener",
            text.null_to_empty(F.lower("final_domain")).alias("destination"),
        )
        .agg(F.count("*").alias("urls"), _count_malicious_urls())
    )


def _count_malicious_urls() -> Column:
    return F.count_if(F.col("label") == 1).alias("malicious_urls")
