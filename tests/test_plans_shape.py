"""Check physical plans for the shuffle, scan and join properties needed to scale to large inputs."""

import re

import pytest
from linksieve.operators import legacy_network, network
from linksieve.queries import enrichment, lexical, observations, reports, scores
from tests.helpers import physical_plan


@pytest.fixture(autouse=True)
def large_inputs(monkeypatch):
    monkeypatch.setattr("linksieve.operators.sizing.SMALLEST_SPLIT_BYTES", 0)


def count_shuffles(df):
    return len(re.findall(r"(?<!Broadcast)Exchange ", physical_plan(df)))


@pytest.mark.parametrize(
    "query",
    [
        lexical.lexical_features,
        lexical.route_probes,
        lexical.v1_structure_features,
        observations.crawl_page_features,
    ],
    ids=lambda query: query.__name__,
)
def test_per_row_features_avoid_shuffles_and_python_udfs(spark, built, query):
    features_df = query(spark, built.folder)
    assert count_shuffles(features_df) == 0 and "Python" not in physical_plan(
        features_df
    )


def test_cleaning_uses_one_shuffle_with_partial_aggregation(built):
    assert count_shuffles(built.cleaned) == 1 and "partial_min" in physical_plan(
        built.cleaned
    )


def test_status_uses_one_shuffle_and_prunes_body_column(spark, built):
    status_df = observations.classify_status(spark, built.folder)
    assert count_shuffles(status_df) == 1 and "body" not in physical_plan(status_df)


def test_bodies_are_parsed_before_any_shuffle(built):
    plan = physical_plan(network.ObservedFeatures.summarize(built.observations).urls)
    post_shuffle, _, pre_shuffle = plan.partition("Exchange ")
    assert (
        "body" not in post_shuffle
        and "body" in pre_shuffle
        and "Exchange " not in pre_shuffle
    )


@pytest.mark.parametrize(
    "query",
    [
        lexical.shortener_substring_hosts,
        reports.domain_risk_profile,
        scores.roc_auc,
        scores.threshold_sweep,
    ],
    ids=lambda query: query.__name__,
)
def test_queries_avoid_cross_joins_and_single_partition_shuffles(spark, built, query):
    assert not re.search(
        "NestedLoop|Cartesian|Exchange SinglePartition",
        physical_plan(query(spark, built.folder)),
    )


def test_status_and_page_features_share_one_scan(spark, built):
    urls_df = built.read("url_lists")
    logs = built.observations
    optional_feature_logs = logs.http_responses, logs.tls_handshakes, logs.whois_records
    for result_df in (
        reports.domain_risk_profile(spark, built.folder),
        enrichment.build_feature_dataset(spark, built.folder),
        legacy_network.full_features(urls_df, logs, built.suffixes, built.watchlists),
        network.active_optional_features(
            urls_df, *optional_feature_logs, built.suffixes
        ),
    ):
        assert (
            len(re.findall(r"FileScan parquet \[fetch_id", physical_plan(result_df)))
            == 1
        )
