"""Incrementally aggregated logs match the batch job's output while reading each log file only once."""

import os
import random
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from linksieve.operators import sizing
from linksieve.operators.domain_records import DNS_FEATURES, dns_features
from linksieve.operators.lexical import lexical_features
from linksieve.operators.network import join_network_features
from linksieve.plans.inputs import DataFolder
from linksieve.plans.observed_store import ObservedStore
from linksieve.scratch import workspace
from linksieve.sources.keyed_table import KeyedTable
from linksieve.streaming import lists
from linksieve.streaming.runner import StreamRun
from tests.brute_force.dataset import Dataset
from tests.helpers import assert_rows, physical_plan, collect_rows

LOG_TABLES = ("http_responses", "dns_records", "tls_handshakes", "whois_records")


@pytest.fixture
def data(spark, built, tmp_path):
    (tmp_path / "data").mkdir()
    for name in ("suffix_rules", "watchlists"):
        (tmp_path / f"data/{name}.parquet").symlink_to(built.location(name))
    return DataFolder(spark, str(tmp_path / "data"))


@pytest.fixture
def deliver(built, data):
    """Return a function that writes the given splits (0-2) of each log table.

    Rows are shuffled so that records from one lookup span several files and observations arrive out of order.
    """

    def write_splits(*splits):
        for name in LOG_TABLES:
            table = pq.read_table(built.location(name))
            folder = Path(data.location(name))
            indices = random.Random(0).sample(range(len(table)), len(table))
            folder.mkdir(exist_ok=True)
            for split in splits:
                pq.write_table(
                    table.take(indices[split::3]),
                    folder / f"part [{split}] 100%.parquet",
                )

    return write_splits


@pytest.fixture
def expected(built):
    dataset = Dataset(built.folder)
    return [
        row | dataset.rules.v2(row["url"]) | dataset.network(row["url"])
        for row in dataset.listed
    ]


def corrupt_log_files(data):
    """Overwrite the log files with zeros, preserving their sizes and timestamps."""
    for path in (
        path for name in LOG_TABLES for path in Path(data.location(name)).iterdir()
    ):
        original_stat = path.stat()
        path.write_bytes(bytes(original_stat.st_size))
        os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def test_micro_batch_reads_only_new_logs_and_matches_batch_job(
    spark, built, data, deliver, expected, tmp_path
):
    run = StreamRun(spark, str(tmp_path / "run"))
    urls_df = built.read("url_lists").select("entry_id", "url")
    for batch_id, splits in enumerate([(0,), (1, 2)]):
        deliver(*splits)
        urls_df.write.parquet(str(tmp_path / f"lists/{batch_id}"))
        lists.featurize_new_files(run, str(tmp_path / "lists"), data)
        corrupt_log_files(data)
    first_df, second_df = (
        lists.read_features(run).filter(f"batch = {batch_id}").drop("batch")
        for batch_id in (0, 1)
    )
    assert_rows(second_df, expected)
    assert not first_df.subtract(second_df).isEmpty()


def test_interrupted_update_is_completed_on_retry(
    built, data, deliver, expected, tmp_path, monkeypatch
):
    store = ObservedStore(data, str(tmp_path / "store"), files_per_commit=2)
    original_upsert = KeyedTable.upsert

    def fail_on_file_tracking_upsert(table, df):
        if table.folder.endswith("_files"):
            raise OSError("stopped")
        original_upsert(table, df)

    deliver(0, 1, 2)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(KeyedTable, "upsert", fail_on_file_tracking_upsert)
        store.update()
    assert [store.update(), store.update()] == [
        dict.fromkeys(LOG_TABLES, 3),
        dict.fromkeys(LOG_TABLES, 0),
    ]

    urls_df = built.read("url_lists").select("entry_id", "url")
    suffixes = data.suffixes
    with workspace(data.spark, "targets") as scratch:
        assert store.features_for(urls_df.limit(1), suffixes, scratch).urls.count() <= 1
        monkeypatch.setattr(sizing, "MAX_BROADCAST_BYTES", 0)
        assert_rows(
            join_network_features(
                urls_df, store.features_for(urls_df, suffixes, scratch), suffixes
            ),
            expected,
        )


def test_dns_counts_are_recomputed_only_for_updated_domains(
    spark, built, data, deliver, tmp_path, monkeypatch
):
    store = ObservedStore(data, str(tmp_path / "store"))
    counts_dir = tmp_path / "store/dns_counts"
    suffixes = data.suffixes
    dns_df = built.read("dns_records")
    latest_df = (
        dns_df.filter("rtype = 'A' AND qname = domain")
        .orderBy("observed_at", "domain", ascending=False)
        .limit(1)
    )
    monkeypatch.setattr(sizing, "MAX_BROADCAST_BYTES", 0)

    def ingest_a_record(ip_address):
        record_df = latest_df.selectExpr(
            "domain", "qname", "rtype", f"'{ip_address}' AS rdata", "observed_at"
        )
        record_df.write.mode("append").parquet(data.location("dns_records"))
        store.update()

    def verify_counts_and_get_plan():
        with workspace(spark, "targets") as scratch:
            domains_df = store.features_for(
                built.read("url_lists"), suffixes, scratch
            ).domains
            counts_df = domains_df.filter("dns_a_count IS NOT NULL").select(
                "domain", *DNS_FEATURES
            )
            assert_rows(
                counts_df,
                collect_rows(
                    dns_features(data.read("dns_records")).drop("observed_at")
                ),
            )
            return physical_plan(domains_df)

    deliver(0, 1, 2)
    store.update()
    # These IP addresses are synthetic test data.
    ingest_a_record("192.0.2.201")
    assert "rdata" not in verify_counts_and_get_plan()
    assert [len(pq.read_table(commit)) for commit in sorted(counts_dir.iterdir())] == [
        dns_features(dns_df).count(),
        1,
    ]

    # Without the counts table, the store computes all counts from the records and persists them on its next update.
    shutil.rmtree(counts_dir)
    assert "rdata" in verify_counts_and_get_plan()
    ingest_a_record("192.0.2.202")
    assert "rdata" not in verify_counts_and_get_plan()


def test_single_row_group_file_is_featurized_on_all_cores(
    spark, built, expected, tmp_path, monkeypatch
):
    run = StreamRun(spark, str(tmp_path / "run"))
    partition_counts = []

    def spy_lexical_features(df, *lookup_lists):
        partition_counts.append(
            df.selectExpr("spark_partition_id()").distinct().count()
        )
        return lexical_features(df, *lookup_lists)

    (tmp_path / "lists").mkdir()
    url_table = pq.read_table(built.location("url_lists"), columns=["entry_id", "url"])
    pq.write_table(url_table, tmp_path / "lists/one.parquet")
    monkeypatch.setattr(lists, "lexical_features", spy_lexical_features)
    monkeypatch.setattr(sizing, "SMALLEST_SPLIT_BYTES", 0)
    monkeypatch.setattr(sizing, "_MIN_SPREAD_BYTES", 1)
    lists.featurize_new_files(run, str(tmp_path / "lists"), built)
    assert partition_counts == [
        min(spark.sparkContext.defaultParallelism, len(url_table))
    ]
    assert_rows(lists.read_features(run).drop("batch"), expected)
