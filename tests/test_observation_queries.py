"""Queries over individual observation logs match a row-by-row reference using ``html.parser`` and ``datetime``."""

import pytest

from linksieve.queries import observations as queries
from tests.brute_force import observations
from tests.helpers import assert_rows, run_query

PER_FETCH_CASES = {
    queries.classify_status: lambda fetch, rules: observations.status(
        fetch["url"], fetch, rules
    ),
    queries.cross_domain_redirects: observations.redirects,
    queries.page_element_features: lambda fetch, rules: observations.fetch_features(
        fetch
    ),
    queries.page_form_features: lambda fetch, rules: observations.fetch_features(fetch),
    queries.page_error_flag: lambda fetch, rules: observations.page(
        observations.any_status_body(fetch)
    ),
}


@pytest.mark.parametrize("query", PER_FETCH_CASES, ids=lambda query: query.__name__)
def test_features_for_latest_fetch_per_url(spark, dataset, query):
    expected = [
        {"url": url} | PER_FETCH_CASES[query](fetch, dataset.rules)
        for url, fetch in dataset.fetches.items()
    ]
    assert_rows(run_query(query, spark, dataset.folder), expected)


def test_crawl_page_features_do_not_require_status_or_content_type(spark, dataset):
    expected = [row | observations.page(row["html"]) for row in dataset.table("pages")]
    assert_rows(run_query(queries.crawl_page_features, spark, dataset.folder), expected)


def test_compares_requested_and_final_domain_per_fetch(spark, dataset):
    expected = {}
    for fetch in dataset.table("http_responses"):
        if fetch["final_url"] is not None:
            url_domain, final_domain = (
                dataset.rules.address_domain(fetch[name])
                for name in ("url", "final_url")
            )
            expected[fetch["fetch_id"]] = fetch | {
                "url_domain": url_domain,
                "final_domain": final_domain,
                "same_domain": int(url_domain == final_domain),
            }
    assert_rows(
        run_query(queries.same_domain_pairs, spark, dataset.folder), expected.values()
    )


def test_tls_features_for_latest_handshake_per_endpoint(spark, dataset):
    expected = [
        {"host": host, "port": port} | observations.tls(row)
        for (host, port), row in dataset.handshakes.items()
    ]
    assert_rows(run_query(queries.tls_features, spark, dataset.folder), expected)
