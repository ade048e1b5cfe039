"""Derive the request targets for a URL list and find those missing from the logs."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linksieve.functions import text, urls
from linksieve.operators.columns import stack_rows
from linksieve.operators.domains import SuffixList, with_probe_keys, with_netloc
from linksieve.operators.network import ObservationLogs

REQUEST_KINDS = ("http", "dns", "whois", "tls")
TARGET_KEYS = ("kind", "target")


def build_request_url(url: Column) -> Column:
    """Build the URL to request by trimming whitespace and adding a default scheme if needed."""
    return urls.add_default_scheme(text.strip(url))


def with_requested_host(urls_df: DataFrame) -> DataFrame:
    """Add ``request_url`` and ``host`` columns derived from ``url``. The host is null if the URL cannot be parsed."""
    parsed = with_netloc(
        urls_df.withColumn("request_url", build_request_url(F.col("url"))),
        F.col("request_url"),
        "host",
    )
    return parsed.withColumn("host", urls.hostname(F.col("host")))


def get_required_targets(
    urls_df: DataFrame, suffixes: SuffixList, kinds: tuple[str, ...] = REQUEST_KINDS
) -> DataFrame:
    """Return each required ``kind`` and ``target`` with ``waiting_rows``, the number of input rows that need it.

    The target is the exact URL for 'http', the domain for 'dns' and 'whois', and 'host:port' for 'tls'.
    """
    url = F.col("url")
    domain = F.when(F.col("_probe_domain") == 1, F.col("_domain_key"))
    targets_by_kind = {
        "http": F.when(~text.is_blank(url), url),
        "dns": domain,
        "whois": domain,
        "tls": format_tls_target(F.col("_tls_host"), F.col("_tls_port")),
    }
    return (
        with_probe_keys(urls_df.select(url), suffixes, "_")
        .select(
            stack_rows([F.lit(kind), targets_by_kind[kind]] for kind in kinds).alias(
                "kind", "target"
            )
        )
        .filter(F.col("target").isNotNull())
        .groupBy("kind", "target")
        .agg(F.count("*").alias("waiting_rows"))
    )


def find_pending_probes(
    urls_df: DataFrame,
    logs: ObservationLogs,
    suffixes: SuffixList,
    kinds: tuple[str, ...] = REQUEST_KINDS,
) -> DataFrame:
    """Return the targets from :func:`get_required_targets` that have no log row, not even a failed or empty one."""
    return filter_unobserved(
        get_required_targets(urls_df, suffixes, kinds), get_logs_by_kind(logs, kinds)
    )


def filter_unobserved(targets: DataFrame, logs: Mapping[str, DataFrame]) -> DataFrame:
    """Return the rows whose ``target`` is not in the log for their ``kind``."""
    observed = reduce(
        DataFrame.union,
        (
            log.select(F.lit(kind), extract_log_target(kind))
            for kind, log in logs.items()
        ),
    )
    return targets.join(
        observed.toDF(*TARGET_KEYS).distinct(), list(TARGET_KEYS), "left_anti"
    )


def get_logs_by_kind(
    logs: ObservationLogs, kinds: tuple[str, ...] = REQUEST_KINDS
) -> dict[str, DataFrame]:
    """Map each request kind to its log."""
    all_logs = dict(
        http=logs.http_responses,
        dns=logs.dns_records,
        whois=logs.whois_records,
        tls=logs.tls_handshakes,
    )
    return {kind: all_logs[kind] for kind in kinds}


def extract_log_target(kind: str) -> Column:
    """Return the target of a log row of the given kind, in the format used by :func:`get_required_targets`."""
    if kind == "tls":
        return format_tls_target(F.lower("host"), F.col("port"))
    return F.col("url") if kind == "http" else F.lower("domain")


def format_tls_target(host: Column, port: Column) -> Column:
    """Format a TLS handshake target as 'host:port'."""
    return F.concat(host, F.lit(":"), port.cast("string"))
