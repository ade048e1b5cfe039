"""Queries that join URL lists to observations match a reference implementation using dictionary lookups."""

import re
from collections import Counter
from statistics import fmean

import pytest

from linksieve.operators.columns import select_columns
from linksieve.operators.network import OPTIONAL_FEATURES
from linksieve.operators.one_hot import with_tld_column
from linksieve.queries import common, enrichment
from linksieve.sources.tables import CSV_DIALECT
from tests.brute_force import observations, urls
from tests.helpers import assert_rows, run_query


def test_status_per_labelled_url(spark, dataset):
    pairs = {
        (row["url"], row["label"]) for row in dataset.listed if row["label"] is not None
    }
    expected = [
        {"url": url, "label": label} | dataset.status(url) for url, label in pairs
    ]
    assert_rows(run_query(enrichment.url_status, spark, dataset.folder), expected)


def test_status_per_url(spark, dataset):
    expected = [
        {"url": url} | dataset.status(url)
        for url in {row["url"] for row in dataset.listed}
    ]
    assert_rows(
        run_query(enrichment.url_status_per_url, spark, dataset.folder), expected
    )


def test_status_per_row(spark, dataset):
    expected = [row | dataset.status(row["url"]) for row in dataset.table("url_lists")]
    assert_rows(
        run_query(enrichment.url_status_per_row, spark, dataset.folder), expected
    )


def test_legacy_status(spark, dataset):
    expected = [
        row | observations.legacy_status(dataset.fetches.get(row["url"]), dataset.rules)
        for row in dataset.listed
    ]
    assert_rows(
        run_query(enrichment.url_status_legacy, spark, dataset.folder), expected
    )


def test_network_features(spark, dataset):
    expected = [row | dataset.network(row["url"]) for row in dataset.listed]
    assert_rows(run_query(enrichment.network_features, spark, dataset.folder), expected)


def test_legacy_network_features(spark, dataset):
    expected = []
    for row in dataset.listed:
        raw_status = (row["listed_status"] or "").strip()
        status = (
            int(float(raw_status)) if re.fullmatch(r"[\d.e]{1,9}", raw_status) else 0
        )
        features = dataset.network(
            row["url"], fill_unknown=False, legacy=True, use_fetch=status == 200
        )
        expected.append(row | features | {"http_status": status})
    assert_rows(
        run_query(enrichment.network_features_legacy, spark, dataset.folder), expected
    )


@pytest.mark.also_on("odd", "empty")
def test_network_features_for_latest_list_per_dataset(spark, dataset):
    expected = [
        row | dataset.network(row["url"]) | {"dataset": name}
        for name in ("mail", "proxy")
        for row in dataset.newest_list(f"_{name}.csv")
    ]
    assert_rows(
        run_query(enrichment.newest_file_network_features, spark, dataset.folder),
        expected,
    )


def expected_v0_lookup_features(dataset, url):
    dns_name = (
        re.sub(r"(?i)^(https?://)?(www\.)?", "", url).split("/")[0].strip().lower()
    )
    features = dataset.dns(dns_name, own_policies=True) | {"has_ssl": 0}
    if whois_record := dataset.registrations.get(
        dataset.rules.route(url)["domain_key"]
    ):
        features |= observations.whois(
            whois_record, negative_ages=True, first_listed=True
        )
    host = urls.host_without_port(url)
    handshake = dataset.handshakes.get((host and host.lower(), 443))
    if handshake and handshake["error_kind"] is None:
        expiry_days = observations.tls(handshake)["ssl_expiry_days"]
        features |= {
            "has_ssl": int(expiry_days is not None),
            "ssl_expiry_days": expiry_days,
        }
    return features


def test_v0_domain_features(spark, dataset):
    expected = [
        row | expected_v0_lookup_features(dataset, row["url"]) for row in dataset.listed
    ]
    assert_rows(
        run_query(enrichment.v0_domain_features, spark, dataset.folder), expected
    )


@pytest.mark.also_on("odd", "empty")
def test_v0_full_features(spark, dataset):
    expected = []
    for row in dataset.listed:
        fetch = dataset.fetches.get(row["url"])
        status = observations.legacy_status(fetch, dataset.rules)
        page_features = observations.page(
            fetch and observations.any_status_body(fetch),
            links_need_href=False,
            submit_tags=["input"],
        )
        lookup_features = expected_v0_lookup_features(dataset, row["url"])
        expected.append(
            row
            | dataset.rules.v0(row["url"])
            | lookup_features
            | status
            | page_features
            | {"server_responded": status["is_active"]}
        )
    result = run_query(enrichment.v0_full_features, spark, dataset.folder)
    assert len(result.columns) == 2 + 79 and result.columns[-1] == "is_active"
    assert_rows(result, expected)


def test_feature_dataset(spark, dataset):
    expected = [
        row
        | dataset.status(row["url"])
        | dataset.rules.v2(row["url"])
        | dataset.network(row["url"])
        for row in dataset.cleaned
    ]
    result = run_query(enrichment.build_feature_dataset, spark, dataset.folder)
    assert len(result.columns) == 4 + 4 + 68 + 54
    assert_rows(result, expected)


@pytest.mark.also_on("odd", "empty")
def test_imputes_missing_values_with_mean(spark, dataset):
    active_rows = [
        row for row in dataset.listed if dataset.status(row["url"])["is_active"]
    ]
    expected = [
        row | dataset.network(row["url"], fill_unknown=False) | {"missing_values": 0}
        for row in active_rows
    ]
    for name in OPTIONAL_FEATURES:
        non_null_values = [row[name] for row in expected if row[name] is not None]
        mean = fmean(non_null_values) if non_null_values else None
        for row in expected:
            if row[name] is None:
                row |= {name: mean, "missing_values": row["missing_values"] + 1}
    assert_rows(run_query(enrichment.impute_mean, spark, dataset.folder), expected)


def test_pending_probes(spark, dataset):
    pending_counts = Counter()
    for row in dataset.listed:
        probe_keys = dataset.rules.route(row["url"])
        domain = probe_keys["domain_key"]
        host = probe_keys["tls_host"]
        port = probe_keys["tls_port"]
        pending_counts["http", row["url"]] += (
            bool(row["url"].strip()) and row["url"] not in dataset.fetches
        )
        pending_counts["dns", domain] += (
            probe_keys["probe_domain"] and domain not in dataset.dns_records
        )
        pending_counts["whois", domain] += (
            probe_keys["probe_domain"] and domain not in dataset.registrations
        )
        pending_counts["tls", f"{host}:{port}"] += (
            host is not None and (host, port) not in dataset.handshakes
        )
    expected = [
        {"kind": kind, "target": target, "waiting_rows": count}
        for (kind, target), count in (+pending_counts).items()
    ]
    assert_rows(run_query(enrichment.pending_probes, spark, dataset.folder), expected)


def test_v0_query_writes_all_one_hot_columns_without_reading_them_back(
    spark, built, tmp_path, monkeypatch
):
    monkeypatch.setattr(common, "new_folder", lambda spark, purpose: str(tmp_path))
    result = enrichment.v0_full_features(spark, built.folder)
    (output_path,) = tmp_path.iterdir()
    assert output_path.suffix == ".csv" and not any(
        output_path.name in name for name in result.inputFiles()
    )
    tld_df = with_tld_column(
        built.read("url_lists").filter("url IS NOT NULL"), built.suffixes
    )
    tld_by_entry = dict(tld_df.select("entry_id", "tld_column").collect())
    one_hot_columns = sorted(set(tld_by_entry.values()) - {None})
    written_df = spark.read.options(**CSV_DIALECT).csv(str(output_path))
    assert written_df.columns[-79 - len(one_hot_columns) :] == [
        *result.columns[2:],
        *one_hot_columns,
    ]
    expected = [
        {"entry_id": str(entry_id)}
        | {name: str(int(name == tld_column)) for name in one_hot_columns}
        for entry_id, tld_column in tld_by_entry.items()
    ]
    assert_rows(select_columns(written_df, ["entry_id", *one_hot_columns]), expected)
