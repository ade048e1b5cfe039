"""Compare reports, graph queries and approximate aggregates with brute-force reference implementations."""

import math
from collections import Counter
from itertools import pairwise
from statistics import fmean, pstdev

import pytest

from linksieve.queries import cleaning_sql, reports
from tests.brute_force import graphs, urls
from tests.brute_force.dataset import grouped
from tests.helpers import assert_rows, collect_rows, run_query


def label_counts(rows):
    return {"urls": len(rows), "malicious_urls": sum(row["label"] == 1 for row in rows)}


def test_host_suspicion_profile(spark, dataset):
    feature_rows = [
        row | urls.components(row["url"]) | dataset.rules.v2(row["url"])
        for row in dataset.cleaned
    ]
    expected = [
        {
            "hostname": hostname,
            **label_counts(rows),
            "mean_entropy": fmean(row["entropy_url"] for row in rows),
            "https_share": fmean(row["has_https"] for row in rows),
            "sensitive_share": fmean(row["has_sensitive_words"] for row in rows),
            "max_url_length": max(row["url_length"] for row in rows),
        }
        for hostname, rows in grouped(feature_rows, lambda row: row["hostname"]).items()
        if hostname
    ]
    assert_rows(
        run_query(reports.host_suspicion_profile, spark, dataset.folder), expected
    )


def test_domain_risk_profile(spark, dataset):
    feature_rows = [
        row
        | dataset.rules.route(row["url"])
        | dataset.status(row["url"])
        | dataset.network(row["url"], fill_unknown=False)
        for row in dataset.cleaned
    ]
    flag_columns = {
        "active": "is_active",
        "redirecting": "has_redirect",
        "password": "has_password_input",
        "tls_error": "has_ssl_errors",
    }
    expected = [
        rows[0]
        | label_counts(rows)
        | {
            f"{name}_urls": sum(row[flag] for row in rows)
            for name, flag in flag_columns.items()
        }
        for rows in grouped(feature_rows, lambda row: row["domain_key"]).values()
        if rows[0]["probe_domain"]
    ]
    assert_rows(run_query(reports.domain_risk_profile, spark, dataset.folder), expected)


def test_liveness_by_label(spark, dataset):
    def classify_outcome(url):
        status = dataset.status(url)
        if not status["is_active"]:
            return "inactive" if url in dataset.fetches else "not_processed"
        return (
            f"{status['http_status'] // 100}xx"
            if 200 <= status["http_status"] <= 599
            else "other"
        )

    expected = [
        {
            "source": source,
            "label": label,
            "outcome": outcome,
            "urls": count,
            "share": count / len(rows),
        }
        for (source, label), rows in grouped(
            dataset.cleaned, lambda row: (row["source"], row["label"])
        ).items()
        for outcome, count in Counter(
            classify_outcome(row["url"]) for row in rows
        ).items()
    ]
    assert_rows(run_query(reports.liveness_by_label, spark, dataset.folder), expected)


def test_feature_profile_by_label(spark, dataset):
    unpivoted_rows = [
        (feature, row["label"], value)
        for row in dataset.cleaned
        if row["label"] in (0, 1)
        for feature, value in (
            dataset.rules.v2(row["url"]) | dataset.network(row["url"])
        ).items()
    ]
    expected = []
    for (feature, label), group in grouped(unpivoted_rows, lambda row: row[:2]).items():
        values = [value for _, _, value in group]
        stats = {
            "mean_value": fmean(values),
            "std_value": pstdev(values),
            "min_value": min(values),
            "max_value": max(values),
        }
        expected.append(
            {
                "feature": feature,
                "label": label,
                "urls": len(values),
                "nonzero_urls": sum(map(bool, values)),
            }
            | stats
        )
    assert_rows(
        run_query(reports.feature_profile_by_label, spark, dataset.folder), expected
    )


def test_shortener_destinations(spark, dataset):
    def get_domain_pair(row):
        fetch = dataset.fetches.get(row["url"])
        final_url = (
            fetch["final_url"] if fetch and fetch["error_kind"] is None else None
        )
        origin_domain = dataset.rules.split(urls.components(row["url"])["netloc"])[
            "registered_domain"
        ]
        return origin_domain, (dataset.rules.address_domain(final_url) or "").lower()

    expected = [
        {"shortener": shortener, "destination": destination} | label_counts(rows)
        for (shortener, destination), rows in grouped(
            dataset.cleaned, get_domain_pair
        ).items()
        if shortener in dataset.rules.lists["shortener"]
    ]
    assert_rows(
        run_query(reports.shortener_destinations, spark, dataset.folder), expected
    )


def redirect_links(dataset):
    edges = set()
    for fetch in dataset.table("http_responses"):
        if fetch["error_kind"] is None:
            redirect_chain = [hop and hop["url"] for hop in fetch["hops"] or []] + [
                fetch["final_url"]
            ]
            domains = [
                (dataset.rules.address_domain(url) or "").lower()
                for url in redirect_chain
            ]
            edges |= {
                (origin, target)
                for origin, target in pairwise(domains)
                if origin and target and origin != target
            }
    return edges


@pytest.mark.also_on("odd", "empty")
def test_redirect_domain_groups(spark, dataset):
    expected = graphs.connected_components(redirect_links(dataset))
    assert_rows(
        run_query(reports.redirect_domain_groups, spark, dataset.folder), expected
    )


@pytest.mark.also_on("odd", "empty")
def test_redirect_risk_distance(spark, dataset):
    by_domain = grouped(
        dataset.cleaned, lambda row: dataset.rules.route(row["url"])["domain_key"]
    )
    malicious_domains = {
        domain
        for domain, rows in by_domain.items()
        if all(row["label"] == 1 for row in rows)
    }
    expected = graphs.distances_to_malicious(redirect_links(dataset), malicious_domains)
    assert_rows(
        run_query(reports.redirect_risk_distance, spark, dataset.folder), expected
    )


@pytest.mark.also_on("odd", "empty")
def test_approx_suffix_cardinality_is_within_tolerance(spark, dataset):
    valid_rows = [
        row for row in dataset.sql(cleaning_sql.HARMONIZE_SOURCES) if row["is_valid"]
    ]
    parsed_rows = [
        row | dataset.rules.split(urls.components(row["url"])["netloc"])
        for row in valid_rows
    ]
    by_suffix = grouped(parsed_rows, lambda row: (row["suffix"] or "").lower())
    estimates = collect_rows(
        run_query(reports.approx_suffix_cardinality, spark, dataset.folder)
    )
    assert sorted(row["suffix"] for row in estimates) == sorted(by_suffix)
    for estimate in estimates:
        rows = by_suffix[estimate["suffix"]]
        assert estimate["feed_rows"] == len(rows)
        for name, column in (
            ("approx_urls", "normalized_url"),
            ("approx_domains", "registered_domain"),
        ):
            exact_count = len({row[column].lower() for row in rows if row[column]})
            assert abs(estimate[name] - exact_count) <= (
                max(0.05 * exact_count, 2) if exact_count else 0
            )


@pytest.mark.also_on("odd", "empty")
def test_approx_latency_quantiles_are_within_rank_tolerance(spark, dataset):
    fetches = dataset.sql(
        "SELECT DISTINCT fetch_id, status, elapsed_s FROM http_responses"
        " WHERE error_kind IS NULL AND isfinite(elapsed_s)"
    )
    by_status = grouped(fetches, lambda fetch: fetch["status"] or 0)
    estimates = collect_rows(
        run_query(reports.approx_latency_quantiles, spark, dataset.folder)
    )
    assert sorted(row["http_status"] for row in estimates) == sorted(by_status)
    for estimate in estimates:
        latencies = sorted(
            fetch["elapsed_s"] for fetch in by_status[estimate["http_status"]]
        )
        assert (estimate["fetches"], estimate["max_s"]) == (
            len(latencies),
            latencies[-1],
        )
        for name, quantile in (("p50_s", 0.5), ("p90_s", 0.9), ("p99_s", 0.99)):
            low = math.floor((quantile - 0.005) * len(latencies))
            high = math.ceil((quantile + 0.005) * len(latencies))
            assert estimate[name] in latencies[max(low - 1, 0) : high]


@pytest.mark.also_on("odd", "empty")
def test_approx_heavy_domains_finds_all_heavy_hitters(spark, dataset):
    counts = Counter(
        filter(
            None,
            (dataset.rules.route(row["url"])["domain_key"] for row in dataset.listed),
        )
    )
    total = counts.total()
    estimates = collect_rows(
        run_query(reports.approx_heavy_domains, spark, dataset.folder)
    )
    assert {row["domain_key"] for row in estimates} >= {
        domain for domain, count in counts.items() if count >= total / 1000
    }
    for row in estimates:
        assert counts[row["domain_key"]] >= total / 2000
        assert abs(row["approx_rows"] - counts[row["domain_key"]]) <= total / 2000
        assert row["total_rows"] == total
