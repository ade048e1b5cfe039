"""Queries over a single observation log or crawl."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linksieve.operators import domain_records, domains, pages, responses, status
from linksieve.operators.sizing import repartition_if_small
from linksieve.plans.inputs import DataFolder


def classify_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest status, active flag, redirect flag and error message for each fetched URL."""
    data = DataFolder(spark, data_dir)
    return status.classify_status(data.responses, data.suffixes).select(
        "url", *status.STATUS_COLUMNS
    )


def cross_domain_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the redirect hops outside the original registered domain in each URL's latest fetch."""
    data = DataFolder(spark, data_dir)
    redirects_df = status.cross_domain_redirects(data.responses, data.suffixes)
    return redirects_df.select("url", "origin_domain", "outside_hops", "has_redirect")


def same_domain_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the requested and final URLs of each fetch have the same registered domain."""
    data = DataFolder(spark, data_dir)
    fetches_df = data.responses.select("fetch_id", "url", "final_url").filter(
        F.col("final_url").isNotNull()
    )
    pairs_df = domains.compare_registered_domains(
        fetches_df, "url", "final_url", data.suffixes
    )
    renamed_df = pairs_df.selectExpr(
        "fetch_id",
        "left_domain AS url_domain",
        "right_domain AS final_domain",
        "same_domain",
    )
    return renamed_df.distinct()


def response_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each URL's redirect count, final URL mismatch flag, response time and ``Content-Length``."""
    return responses.response_features(DataFolder(spark, data_dir).responses)


def header_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute security header and cookie attribute flags for each URL."""
    return responses.header_features(DataFolder(spark, data_dir).responses)


def page_element_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute title, link, image, script and frame features for each URL's page."""
    return responses.fetched_page_features(
        DataFolder(spark, data_dir).responses, pages.ELEMENT_FEATURES
    )


def page_form_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute text field, password field, button and submit control features for each URL's page."""
    return responses.fetched_page_features(
        DataFolder(spark, data_dir).responses, pages.FORM_FEATURES
    )


def page_error_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag URLs whose content indicates an error page, regardless of HTTP status."""
    fetches_df = DataFolder(spark, data_dir).responses
    return responses.fetched_page_features(
        fetches_df, ["has_error"], responses.ANY_STATUS_PAGE_RULES
    )


def crawl_page_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute element, form and error features from an existing crawl that contains only URLs and HTML."""
    html_col = F.col("html")
    features_df = pages.page_features(
        repartition_if_small(DataFolder(spark, data_dir).read("pages")), html_col
    )
    return features_df.withColumn("has_error", pages.page_error_flag(html_col)).drop(
        "html"
    )


def dns_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 16 DNS record and email policy features from each domain's latest lookup."""
    return domain_records.dns_features(
        DataFolder(spark, data_dir).read("dns_records")
    ).drop("observed_at")


def tls_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the certificate lifetime and failure flags for each host and port."""
    return domain_records.tls_features(
        DataFolder(spark, data_dir).read("tls_handshakes")
    )


def whois_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each domain's age and time to expiration."""
    features_df = domain_records.whois_features(
        DataFolder(spark, data_dir).read("whois_records")
    )
    return features_df.select("domain", *domain_records.WHOIS_FEATURES)
