"""The 54 network features of a URL list, joined from the four observation logs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linksieve.operators.columns import quoted, select_columns
from linksieve.operators.domain_records import (
    DNS_FEATURES,
    TLS_FEATURES,
    WHOIS_FEATURES,
    dns_features,
    tls_features,
    whois_features,
)
from linksieve.operators.domains import DEFAULT_TLS_PORT, SuffixList, with_probe_keys
from linksieve.operators.joins import join_lookups
from linksieve.operators.responses import (
    HEADER_FEATURES,
    RESPONSE_FEATURES,
    PageRules,
    fetch_features,
    with_response_features,
)
from linksieve.operators.status import classify_liveness
from linksieve.scratch import store
from linksieve.session import run_concurrently

# Feature columns in output order.
NETWORK_FEATURES = (
    *DNS_FEATURES,
    *TLS_FEATURES,
    *WHOIS_FEATURES,
    *RESPONSE_FEATURES,
    *"""
    has_title title_length has_iframe num_iframes has_text_input has_password_input has_button has_image
    has_submit has_link num_links num_images num_scripts has_javascript has_favicon num_a_tags
    """.split(),
    *HEADER_FEATURES,
)

# Features for which 0 is a valid measurement, so filling nulls with 0 masks missing values.
OPTIONAL_FEATURES = (
    "ssl_expiry_days",
    "domain_age_days",
    "time_to_expiration",
    "response_time",
    "content_length",
)


@dataclass(frozen=True)
class ObservationLogs:
    """The four logs written by the collection step."""

    http_responses: DataFrame
    dns_records: DataFrame
    tls_handshakes: DataFrame
    whois_records: DataFrame


@dataclass(frozen=True)
class NetworkProfile:
    """Options that control how features are derived from observations."""

    pages: PageRules = PageRules()
    cookies_ignore_case: bool = True
    counts_cname: bool = True
    only_default_tls_port: bool = False
    only_verification_errors: bool = False
    negative_ages: bool = False
    only_listed_200: bool = False
    fill_unknown: bool = True


PROFILES = {
    "current": NetworkProfile(),
    "only-200": NetworkProfile(pages=PageRules(statuses=range(200, 201))),
    "legacy": NetworkProfile(
        pages=PageRules(statuses=range(200, 201), links_need_href=False),
        cookies_ignore_case=False,
        counts_cname=False,
        only_default_tls_port=True,
        only_verification_errors=True,
        negative_ages=True,
        only_listed_200=True,
        fill_unknown=False,
    ),
}


@dataclass(frozen=True)
class ObservedFeatures:
    """Feature lookup tables from the latest observations, keyed by ``(host, port)``, ``domain`` and ``url``."""

    hosts: DataFrame
    domains: DataFrame
    urls: DataFrame

    @classmethod
    def summarize(
        cls, logs: ObservationLogs, profile: NetworkProfile = NetworkProfile()
    ) -> ObservedFeatures:
        """Aggregate each log to one feature row per key ahead of any joins."""
        hosts_df = tls_features(logs.tls_handshakes, profile.only_verification_errors)
        if profile.only_default_tls_port:
            hosts_df = hosts_df.filter(F.col("port") == DEFAULT_TLS_PORT)
        dns_df = dns_features(logs.dns_records).drop("observed_at")
        if not profile.counts_cname:
            dns_df = dns_df.withColumns(
                {"dns_cname_presence": F.lit(0), "dns_cname_count": F.lit(0)}
            )
        whois_df = whois_features(logs.whois_records, profile.negative_ages).select(
            "domain", *WHOIS_FEATURES
        )
        urls_df = fetch_features(
            logs.http_responses, profile.pages, profile.cookies_ignore_case
        )
        return cls(hosts_df, dns_df.join(whois_df, "domain", "full"), urls_df)

    def stored(self) -> ObservedFeatures:
        """Materialize the lookup tables so they can be joined to several URL lists without recomputation."""
        write_tasks = [
            partial(store, df, "observed")
            for df in (self.hosts, self.domains, self.urls)
        ]
        return ObservedFeatures(*run_concurrently(self.urls.sparkSession, write_tasks))


def network_features(
    df: DataFrame,
    logs: ObservationLogs,
    suffixes: SuffixList,
    profile: NetworkProfile = NetworkProfile(),
    fetch_gate: Column | None = None,
) -> DataFrame:
    """Append all :data:`NETWORK_FEATURES` to the rows with a non-null URL."""
    observed = ObservedFeatures.summarize(logs, profile)
    return join_network_features(
        df, observed, suffixes, fill_unknown=profile.fill_unknown, fetch_gate=fetch_gate
    )


def join_network_features(
    df: DataFrame,
    observed: ObservedFeatures,
    suffixes: SuffixList,
    features: Sequence[str] = NETWORK_FEATURES,
    fill_unknown: bool = True,
    fetch_gate: Column | None = None,
) -> DataFrame:
    """Join observed features to the rows with a non-null URL, preserving duplicate URLs.

    Inapplicable or unobserved features default to 0. If ``fill_unknown`` is false, the
    :data:`OPTIONAL_FEATURES` stay null instead. If ``fetch_gate`` is given, fetch features are joined
    only to the rows that satisfy that predicate.
    """
    urls_df = df.filter(F.col("url").isNotNull()).drop(*features)

    def add_join_keys(input_df: DataFrame) -> DataFrame:
        return with_probe_keys(input_df, suffixes, "_").select(
            *map(quoted, urls_df.columns),
            "_tls_host",
            "_tls_port",
            F.when(F.col("_probe_domain") == 1, F.col("_domain_key")).alias("_domain"),
            (
                F.col("url") if fetch_gate is None else F.when(fetch_gate, F.col("url"))
            ).alias("_url"),
        )

    # Join the widest lookup table last so its columns are not shuffled again.
    lookups = {
        ("_tls_host", "_tls_port"): observed.hosts,
        ("_domain",): observed.domains,
        ("_url",): observed.urls,
    }
    joined_df = select_columns(
        join_lookups(urls_df, add_join_keys, lookups), [*urls_df.columns, *features]
    )
    return fill_network_defaults(joined_df, features, fill_unknown)


def active_optional_features(
    df: DataFrame,
    responses_df: DataFrame,
    tls_df: DataFrame,
    whois_df: DataFrame,
    suffixes: SuffixList,
) -> DataFrame:
    """Filter to active URLs and append only the :data:`OPTIONAL_FEATURES`, leaving unknown values null."""
    observed = ObservedFeatures(
        hosts=tls_features(tls_df),
        domains=whois_features(whois_df).select("domain", *WHOIS_FEATURES),
        urls=classify_liveness(
            with_response_features(responses_df), RESPONSE_FEATURES
        ).drop("http_status"),
    )
    features_df = join_network_features(
        df, observed, suffixes, (*OPTIONAL_FEATURES, "is_active"), fill_unknown=False
    )
    return features_df.filter(F.col("is_active") == 1).drop("is_active")


def fill_network_defaults(
    df: DataFrame, features: Sequence[str], fill_unknown: bool = True
) -> DataFrame:
    """Fill null and NaN features with 0. If ``fill_unknown`` is false, missing :data:`OPTIONAL_FEATURES` are null."""
    if fill_unknown:
        return df.fillna(0, list(features))
    if "response_time" in features:
        df = df.withColumn("response_time", F.nanvl("response_time", F.lit(None)))
    return df.fillna(0, [name for name in features if name not in OPTIONAL_FEATURES])
