"""Features of each URL's latest fetch in the ``http_responses`` log.

Features are computed before deduplicating to the latest fetch. This wastes work on superseded fetches, but
bodies and headers are read once, in the scan stage, and are never shuffled or sorted.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linksieve.functions import pairs, text, urls
from linksieve.functions.text import to_flag
from linksieve.operators import pages
from linksieve.operators.ranking import latest_per_key
from linksieve.operators.sizing import repartition_if_small

RESPONSE_FEATURES = (
    "redirect_count",
    "final_url_diff",
    "response_time",
    "content_length",
)

# Maps each flag to the header whose presence sets it.
FLAGGED_HEADERS = {
    "has_xss_protection": "x-xss-protection",
    "has_csp": "content-security-policy",
    "has_hsts": "strict-transport-security",
    "has_x_frame_options": "x-frame-options",
    "has_x_content_type_options": "x-content-type-options",
    "has_referrer_policy": "referrer-policy",
    "has_feature_policy": "feature-policy",
    "has_cookie": "set-cookie",
}
# Maps each flag to the substring that sets it. Matches anywhere in a cookie, including its name or value.
COOKIE_MARKERS = {"has_http_only_cookie": "HttpOnly", "has_secure_cookie": "Secure"}
HEADER_FEATURES = (*FLAGGED_HEADERS, *COOKIE_MARKERS)
PAGE_FEATURES = (*pages.ELEMENT_FEATURES, *pages.FORM_FEATURES)
FETCH_FEATURES = (*RESPONSE_FEATURES, *HEADER_FEATURES, *PAGE_FEATURES)


@dataclass(frozen=True)
class PageRules:
    """Options for which response bodies are parsed as HTML, and how. ``statuses=None`` accepts any status."""

    statuses: range | None = range(200, 300)
    content_type_ignores_case: bool = True
    links_need_href: bool = True
    submit_tags: tuple[str, ...] = ("input", "button")


ANY_STATUS_PAGE_RULES = PageRules(statuses=None, content_type_ignores_case=False)


def latest_fetches(responses_df: DataFrame, *columns: str | Column) -> DataFrame:
    """Return ``url``, ``fetch_id``, ``observed_at`` and ``columns`` for each URL's latest fetch."""
    fetches_df = responses_df.select("url", "fetch_id", "observed_at", *columns)
    return latest_per_key(fetches_df, ["url"], ["observed_at", "fetch_id"])


def response_features(responses_df: DataFrame) -> DataFrame:
    """Return the redirect count, URL change flag, latency and Content-Length per URL; 0 or null for failed fetches."""
    return _select_latest_features(
        with_response_features(responses_df), RESPONSE_FEATURES
    )


def header_features(
    responses_df: DataFrame, cookies_ignore_case: bool = True
) -> DataFrame:
    """Return 0/1 flags for security headers and cookie attributes per URL."""
    return _select_latest_features(
        _with_header_names(responses_df).withColumns(
            _header_columns(cookies_ignore_case)
        ),
        HEADER_FEATURES,
    )


def fetched_page_features(
    responses_df: DataFrame,
    features: Sequence[str] = PAGE_FEATURES,
    rules: PageRules = PageRules(),
) -> DataFrame:
    """Return the requested page features per URL, optionally with ``has_error``; 0 if the body isn't parsed as HTML."""
    return _select_latest_features(
        with_page_features(responses_df, features, rules), features
    )


def fetch_features(
    responses_df: DataFrame,
    rules: PageRules = PageRules(),
    cookies_ignore_case: bool = True,
) -> DataFrame:
    """Return the response, header and page features per URL, using one scan and one shuffle."""
    return _select_latest_features(
        with_fetch_features(responses_df, rules, cookies_ignore_case), FETCH_FEATURES
    )


def with_response_features(responses_df: DataFrame) -> DataFrame:
    """Add the :func:`response_features` columns to every fetch, leaving deduplication to the caller."""
    return _with_header_names(responses_df).withColumns(_response_columns())


def with_page_features(
    responses_df: DataFrame, features: Sequence[str], rules: PageRules = PageRules()
) -> DataFrame:
    """Add the :func:`fetched_page_features` columns to every fetch."""
    features_df = _with_parsed_page_features(
        _with_header_names(repartition_if_small(responses_df)), rules
    )
    if "has_error" in features:
        features_df = features_df.withColumn(
            "has_error", pages.page_error_flag(F.col("_page"))
        )
    return features_df


def with_fetch_features(
    responses_df: DataFrame,
    rules: PageRules = PageRules(),
    cookies_ignore_case: bool = True,
) -> DataFrame:
    """Add the :data:`FETCH_FEATURES` to every fetch."""
    columns = _response_columns() | _header_columns(cookies_ignore_case)
    return _with_parsed_page_features(
        _with_header_names(repartition_if_small(responses_df)).withColumns(columns),
        rules,
    )


def _select_latest_features(
    features_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    return latest_fetches(features_df, *features).drop("fetch_id", "observed_at")


def _with_header_names(responses_df: DataFrame) -> DataFrame:
    """Add ``_header_names``. It is null for failed fetches, so header lookups never match them."""
    header_names = F.when(
        F.col("error_kind").isNull(), pairs.get_header_names(F.col("headers"))
    )
    return responses_df.withColumn("_header_names", header_names)


def _first_header(name: str) -> Column:
    return pairs.get_first_header(F.col("headers"), F.col("_header_names"), name)


def _response_columns() -> dict[str, Column]:
    has_response = F.col("error_kind").isNull()
    content_length = F.regexp_substr(
        text.strip(_first_header("content-length")), F.lit(r"\A[+-]?\d++\z")
    )
    return {
        "redirect_count": F.coalesce(
            F.when(has_response, F.array_size("hops.status")), F.lit(0)
        ),
        "final_url_diff": to_flag(
            has_response & (F.col("final_url") != urls.add_default_scheme(F.col("url")))
        ),
        "response_time": F.when(has_response, F.col("elapsed_s")),
        "content_length": content_length.try_cast("bigint"),
    }


def _header_columns(cookies_ignore_case: bool) -> dict[str, Column]:
    header_names = F.col("_header_names")
    cookies = F.array_join(
        pairs.get_header_values(F.col("headers"), header_names, "set-cookie"), "\n"
    )
    case_flag = "(?i)" if cookies_ignore_case else ""
    return {
        **{
            feature: to_flag(F.array_contains(header_names, header))
            for feature, header in FLAGGED_HEADERS.items()
        },
        **{
            feature: to_flag(cookies.rlike(case_flag + marker))
            for feature, marker in COOKIE_MARKERS.items()
        },
    }


def _with_parsed_page_features(responses_df: DataFrame, rules: PageRules) -> DataFrame:
    content_type = _first_header("content-type")
    is_page = (
        F.lower(content_type) if rules.content_type_ignores_case else content_type
    ).contains("text/html")
    if rules.statuses is not None:
        is_page &= F.col("status").between(rules.statuses[0], rules.statuses[-1])
    with_page_df = responses_df.withColumn("_page", F.when(is_page, F.col("body")))
    return pages.page_features(
        with_page_df, F.col("_page"), rules.links_need_href, rules.submit_tags
    )
