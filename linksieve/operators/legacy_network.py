"""Profile v0, the oldest feature set: lexical, host lookup, HTTP status and page features in one table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linksieve.functions import text, urls
from linksieve.operators.columns import select_columns
from linksieve.operators.domain_records import (
    DNS_FEATURES,
    V0_DNS_COUNT_RULES,
    WHOIS_FEATURES,
    dns_features,
    tls_features,
    whois_features,
)
from linksieve.operators.domains import (
    DEFAULT_TLS_PORT,
    SuffixList,
    with_probe_keys,
    with_netloc,
)
from linksieve.operators.joins import hot_keys, join_lookup, join_lookups
from linksieve.operators.legacy_lexical import V0_FEATURES, v0_lexical_features
from linksieve.operators.network import ObservationLogs, fill_network_defaults
from linksieve.operators.responses import PageRules, with_page_features
from linksieve.operators.status import classify_status_legacy
from linksieve.operators.watchlists import Watchlists

# Feature names in output column order.
V0_DOMAIN_FEATURES = (*WHOIS_FEATURES, "has_ssl", "ssl_expiry_days", *DNS_FEATURES)
V0_PAGE_FEATURES = tuple("""
    has_title title_length has_iframe has_text_input has_password_input has_button has_image has_submit has_link
    has_error num_links num_images num_scripts num_iframes has_javascript has_favicon num_a_tags
    """.split())
V0_ALL_FEATURES = (
    *V0_FEATURES,
    *WHOIS_FEATURES,
    *("http_status", "server_responded", "has_redirect", "has_ssl", "ssl_expiry_days"),
    *DNS_FEATURES,
    *V0_PAGE_FEATURES,
    "is_active",
)

V0_PAGE_RULES = PageRules(
    statuses=None,
    content_type_ignores_case=False,
    links_need_href=False,
    submit_tags=("input",),
)


def v0_domain_features(
    rows: DataFrame,
    dns_records: DataFrame,
    tls_handshakes: DataFrame,
    whois_records: DataFrame,
    suffixes: SuffixList,
) -> DataFrame:
    """Drop null URLs and append the :data:`V0_DOMAIN_FEATURES`.

    DNS records are joined on the URL's host without ``www.``. TLS features use only error-free
    handshakes on port 443, regardless of the URL's scheme. Unknown ages and lifetimes stay null.
    """
    urls_df = rows.filter(F.col("url").isNotNull()).drop(*V0_DOMAIN_FEATURES)
    join_keys = {
        "_host": F.lower(text.substring_before(F.col("_netloc"), ":")),
        "_dns_name": F.lower(
            text.strip(
                text.substring_before(urls.strip_scheme_and_www(F.col("url")), "/")
            )
        ),
    }

    def add_join_keys(df: DataFrame) -> DataFrame:
        parsed_df = with_netloc(
            with_probe_keys(df, suffixes, "_"), F.col("url"), "_netloc"
        )
        return select_columns(
            parsed_df.withColumns(join_keys),
            [*urls_df.columns, "_domain_key", *join_keys],
        )

    is_valid_handshake = (F.col("has_ssl_errors") == 0) & F.col(
        "ssl_expiry_days"
    ).isNotNull()
    tls_df = tls_features(
        tls_handshakes.filter(F.col("port") == DEFAULT_TLS_PORT)
    ).filter(is_valid_handshake)
    whois_df = whois_features(whois_records, negative_ages=True, first_listed=True)
    lookups = {
        ("_host",): tls_df.select("host", "has_ssl", "ssl_expiry_days"),
        ("_domain_key",): whois_df.select("domain", *WHOIS_FEATURES),
        ("_dns_name",): dns_features(dns_records, V0_DNS_COUNT_RULES).drop(
            "observed_at"
        ),
    }
    features_df = select_columns(
        join_lookups(urls_df, add_join_keys, lookups),
        [*urls_df.columns, *V0_DOMAIN_FEATURES],
    )
    return fill_network_defaults(features_df, V0_DOMAIN_FEATURES, fill_unknown=False)


def full_features(
    rows: DataFrame, logs: ObservationLogs, suffixes: SuffixList, watchlists: Watchlists
) -> DataFrame:
    """Drop null URLs and append all 79 :data:`V0_ALL_FEATURES`."""
    urls_df = rows.drop(*V0_ALL_FEATURES)
    pages_df = with_page_features(logs.http_responses, V0_PAGE_FEATURES, V0_PAGE_RULES)
    statuses_df = classify_status_legacy(pages_df, suffixes, V0_PAGE_FEATURES).drop(
        "final_url"
    )
    fetches_df = statuses_df.withColumn("server_responded", F.col("is_active"))

    domain_features_df = v0_domain_features(
        urls_df, logs.dns_records, logs.tls_handshakes, logs.whois_records, suffixes
    )
    joined_df = join_lookup(
        domain_features_df, fetches_df, ["url"], hot=hot_keys(urls_df, ["url"])
    )
    filled_df = joined_df.fillna(0, fetches_df.drop("url").columns)
    return select_columns(
        v0_lexical_features(filled_df, suffixes, watchlists),
        [*urls_df.columns, *V0_ALL_FEATURES],
    )
