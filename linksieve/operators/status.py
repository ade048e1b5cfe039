"""Classify URLs by liveness, HTTP status and cross-domain redirects."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linksieve.functions import text, urls
from linksieve.functions.text import to_flag
from linksieve.operators.columns import append_features
from linksieve.operators.domains import SuffixList, with_address_domain
from linksieve.operators.joins import join_lookup
from linksieve.operators.responses import latest_fetches

STATUS_COLUMNS = ("http_status", "is_active", "has_redirect", "error")
LEGACY_STATUS_COLUMNS = ("http_status", "is_active", "has_redirect", "final_url")

INVALID_URL = "Invalid URL format"
NOT_PROCESSED = "Not processed"
LEGACY_REDIRECT_STATUSES = (301, 302, 303, 307, 308)


def classify_liveness(
    responses: DataFrame, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Return ``http_status`` and ``is_active`` for each URL's latest fetch, without analysing redirects."""
    cols_by_name = _outcome_columns()
    outcome_cols = (
        cols_by_name[name].alias(name) for name in ("http_status", "is_active")
    )
    return latest_fetches(responses, *outcome_cols, *passthrough_cols).drop(
        "fetch_id", "observed_at"
    )


def classify_status(
    responses: DataFrame, suffixes: SuffixList, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Return ``fetch_id``, ``observed_at`` and the :data:`STATUS_COLUMNS` for each URL's latest fetch.

    Any HTTP response marks a URL as active, including an error status or a redirect loop. The fetch's
    ``passthrough_cols`` are appended so that callers can avoid a second scan of the log.
    """
    outcome_cols = (column.alias(name) for name, column in _outcome_columns().items())
    fetches = latest_fetches(
        responses, _redirect_targets(), *outcome_cols, *passthrough_cols
    )
    # Most fetches have no redirects, so skip the origin domain lookup for them.
    origin_url = F.when(F.size("targets") > 0, text.strip(F.col("url")))
    hop_counts = _count_cross_domain_hops(fetches, origin_url, suffixes)
    return hop_counts.select(
        "url", "fetch_id", "observed_at", *STATUS_COLUMNS, *passthrough_cols
    )


def cross_domain_redirects(responses: DataFrame, suffixes: SuffixList) -> DataFrame:
    """Return ``origin_domain``, ``outside_hops`` and ``has_redirect`` for each URL's latest fetch.

    ``outside_hops`` counts redirects to another registered domain, even if the chain returns to the origin.
    A location without a host, which includes '//host/path', resolves to the host that issued the redirect.
    """
    hop_counts = _count_cross_domain_hops(
        latest_fetches(responses, _redirect_targets()),
        text.strip(F.col("url")),
        suffixes,
    )
    return hop_counts.select("url", "origin_domain", "outside_hops", "has_redirect")


def classify_status_legacy(
    responses: DataFrame, suffixes: SuffixList, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the :data:`LEGACY_STATUS_COLUMNS` and any ``passthrough_cols`` for each URL's latest fetch.

    If the first response is a cross-domain redirect, its status and location are reported and the rest
    of the fetch is ignored. A relative location has no domain, so it counts as cross-domain.
    """

    def get_target_url(hop: Column) -> Column:
        # Non-redirect hops fall back to the original URL, so they never count as cross-domain.
        return F.coalesce(
            F.when(hop["status"].isin(*LEGACY_REDIRECT_STATUSES), hop["location"]),
            "url",
        )

    def is_cross_domain(domain: Column) -> Column:
        return ~domain.eqNullSafe(F.col("origin_domain"))

    columns = (
        F.transform("hops", get_target_url).alias("targets"),
        F.get("hops", 0).alias("first_hop"),
        "status",
        "error_kind",
    )
    origin_url = F.when(F.size("targets") > 0, F.col("url"))
    fetches = _with_domains(
        latest_fetches(responses, *columns, *passthrough_cols), origin_url, suffixes
    )
    succeeded = F.col("error_kind").isNull()
    first_hop_is_external = F.exists(F.slice("target_domains", 1, 1), is_cross_domain)
    status = F.when(first_hop_is_external, F.col("first_hop.status")).when(
        succeeded, F.col("status")
    )
    return fetches.select(
        "url",
        F.coalesce(status, F.lit(0)).alias("http_status"),
        to_flag(
            first_hop_is_external | succeeded | (F.col("error_kind") == "http")
        ).alias("is_active"),
        to_flag(
            first_hop_is_external
            | (succeeded & F.exists("target_domains", is_cross_domain))
        ).alias("has_redirect"),
        F.when(first_hop_is_external, F.col("first_hop.location")).alias("final_url"),
        *passthrough_cols,
    )


def distinct_non_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct key combinations, excluding any that contain a null."""
    return df.select(*keys).dropna().distinct()


def attach_status(
    df: DataFrame, statuses: DataFrame, hot: Sequence[int] | None = None
) -> DataFrame:
    """Append the :data:`STATUS_COLUMNS` to every row, joining on the exact URL. See ``join_lookup`` for ``hot``."""
    df = df.drop(*STATUS_COLUMNS)
    joined = join_lookup(df, statuses.select("url", *STATUS_COLUMNS), ["url"], hot=hot)
    default_error = F.when(text.is_blank(F.col("url")), INVALID_URL).otherwise(
        NOT_PROCESSED
    )
    filled_cols = {
        name: F.coalesce(name, default_error if name == "error" else F.lit(0))
        for name in STATUS_COLUMNS
    }
    return append_features(joined, filled_cols, df.columns)


def attach_legacy_status(
    df: DataFrame, statuses: DataFrame, hot: Sequence[int] | None = None
) -> DataFrame:
    """Drop rows with a null URL and append the :data:`LEGACY_STATUS_COLUMNS`. Unfetched URLs are marked inactive."""
    non_null_df = df.filter(F.col("url").isNotNull()).drop(*LEGACY_STATUS_COLUMNS)
    return join_lookup(non_null_df, statuses, ["url"], hot=hot).fillna(
        0, ["http_status", "is_active", "has_redirect"]
    )


def coerce_status(status: Column) -> Column:
    """Cast an HTTP status to int, truncating any fraction. Nulls, unparseable values and 32-bit overflows become 0."""
    return F.coalesce(
        text.parse_double(status.cast("string")).try_cast("int"), F.lit(0)
    )


def _outcome_columns() -> dict[str, Column]:
    error_kind = F.col("error_kind")
    error_detail = text.null_to_empty(F.col("error_detail"))
    status = F.coalesce("status", F.lit(0))
    has_url = ~text.is_blank(F.col("url"))
    has_status = error_kind.isNull() | (error_kind == "http")
    error_message = (
        F.when(~has_url, INVALID_URL)
        .when(error_kind.isNull(), "")
        .when(
            error_kind == "http",
            F.concat_ws(" ", F.lit("HTTP Error:"), status, error_detail),
        )
        .when(error_kind == "too_many_redirects", "Too Many Redirects")
        .when(error_kind == "timeout", "Timeout")
        .when(
            error_kind == "certificate",
            F.concat(F.lit("SSL Certificate Error: "), error_detail),
        )
        .when(
            error_kind == "connection",
            F.concat(F.lit("Connection Error: "), error_detail),
        )
        .otherwise(F.concat(F.lit("Unexpected Error: "), error_detail))
    )
    return {
        "http_status": F.when(has_url & has_status, status).otherwise(0),
        "is_active": to_flag(
            has_url & (has_status | (error_kind == "too_many_redirects"))
        ),
        "error": error_message,
    }


def _redirect_targets() -> Column:
    """Build the ``targets`` array column: the target URL of each redirect in a successful fetch."""

    def is_redirect(hop: Column) -> Column:
        return (
            F.col("error_kind").isNull()
            & hop["status"].between(300, 399)
            & (hop["location"] != "")
        )

    def get_target_url(hop: Column) -> Column:
        location = text.strip(hop["location"])
        return F.when(
            urls.has_empty_netloc(location), text.strip(hop["url"])
        ).otherwise(location)

    return F.transform(F.filter("hops", is_redirect), get_target_url).alias("targets")


def _count_cross_domain_hops(
    fetches: DataFrame, origin_url: Column, suffixes: SuffixList
) -> DataFrame:
    cross_domain_count = F.size(
        F.filter("target_domains", lambda domain: domain != F.col("origin_domain"))
    )
    hop_counts = _with_domains(fetches, origin_url, suffixes).withColumn(
        "outside_hops", cross_domain_count
    )
    return hop_counts.withColumn("has_redirect", to_flag(F.col("outside_hops") > 0))


def _with_domains(
    fetches: DataFrame, origin_url: Column, suffixes: SuffixList
) -> DataFrame:
    """Replace ``targets`` with ``origin_domain`` and ``target_domains``. Expects one fetch per URL.

    The addresses are exploded for the suffix lookup and regrouped by URL. The fetches are already
    partitioned by URL, so this adds no shuffle.
    """
    group_cols = [name for name in fetches.columns if name != "targets"]
    addresses = F.array_prepend(F.coalesce("targets", F.array()), origin_url)
    exploded = fetches.select(
        *group_cols, F.posexplode(addresses).alias("position", "address")
    )
    resolved = with_address_domain(exploded, F.col("address"), suffixes, "domain")
    domains = F.sort_array(F.collect_list(F.struct("position", "domain")))["domain"]
    return resolved.groupBy(*group_cols).agg(
        domains[0].alias("origin_domain"),
        F.slice(domains, 2, F.size(domains)).alias("target_domains"),
    )
