"""Lexical URL queries match a reference implementation using ``urllib`` and plain string methods."""

from collections import Counter

import pytest

from linksieve.queries import lexical
from tests.brute_force import urls
from tests.helpers import assert_rows, run_query

PER_URL_CASES = {
    lexical.url_components: lambda rules, url: urls.components(url),
    lexical.split_domains: lambda rules, url: rules.split(
        urls.components(url)["netloc"]
    ),
    lexical.route_probes: urls.UrlRules.route,
    lexical.url_size_features: urls.UrlRules.v2,
    lexical.url_character_features: urls.UrlRules.v2,
    lexical.url_flags: urls.UrlRules.v2,
    lexical.url_entropy_features: urls.UrlRules.v2,
    lexical.url_token_features: urls.UrlRules.v2,
    lexical.lexical_features: urls.UrlRules.v2,
    lexical.v1_structure_features: urls.UrlRules.v1,
    lexical.v1_pattern_features: urls.UrlRules.v1,
    lexical.v1_character_features: lambda rules, url: urls.v1_character_features(url),
    lexical.v0_lexical_features: urls.UrlRules.v0,
}


@pytest.mark.parametrize("query", PER_URL_CASES, ids=lambda query: query.__name__)
@pytest.mark.also_on("odd", "empty")
def test_features_per_url(spark, dataset, query):
    expected = [
        row | PER_URL_CASES[query](dataset.rules, row["url"]) for row in dataset.listed
    ]
    assert_rows(run_query(query, spark, dataset.folder), expected)


@pytest.mark.also_on("odd", "empty")
def test_v1_job_reads_latest_list(spark, dataset):
    expected = [
        row | dataset.rules.v1(row["url"]) for row in dataset.newest_list(".csv")
    ]
    assert_rows(run_query(lexical.lexical_features_v1, spark, dataset.folder), expected)


@pytest.mark.also_on("odd", "empty")
def test_one_hot_indexes_match_sorted_vocabulary(spark, dataset):
    suffixes = {
        row["entry_id"]: dataset.rules.split(urls.host_without_port(row["url"]))[
            "suffix"
        ]
        for row in dataset.listed
    }
    tld_columns = {
        entry_id: f"tld_{suffix.lower()}"
        for entry_id, suffix in suffixes.items()
        if suffix is not None
    }
    vocabulary = sorted(set(tld_columns.values()))
    expected = [
        {
            "entry_id": entry_id,
            "tld_column": name,
            "tld_index": vocabulary.index(name),
            "vocabulary_size": len(vocabulary),
        }
        for entry_id, name in tld_columns.items()
    ]
    assert_rows(run_query(lexical.one_hot_tld, spark, dataset.folder), expected)


def test_shorteners_match_as_host_substrings(spark, dataset):
    host_counts = Counter(
        (urls.host_without_port(row["url"]) or "").lower() for row in dataset.listed
    )
    expected = []
    for host in host_counts.keys() - {""}:
        matches = dataset.rules.shorteners_in(host)
        match_summary = {
            "matched_entries": len(matches),
            "first_entry": min(matches, default=None),
            "shortened": int(bool(matches)),
        }
        expected.append({"host": host, "list_rows": host_counts[host]} | match_summary)
    assert_rows(
        run_query(lexical.shortener_substring_hosts, spark, dataset.folder), expected
    )
