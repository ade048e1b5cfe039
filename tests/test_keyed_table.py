"""Upserts into keyed tables are atomic and idempotent."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from linksieve.plans.domain_store import (
    open_domain_store,
    read_domain_features,
    upsert_domain_features,
)
from linksieve.sources.keyed_table import KeyedTable
from tests.helpers import assert_rows, collect_rows
from tests.odd_tables import NOON

SCHEMA = "key string, value int"


def test_last_write_wins_across_compactions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], max_commits=2)
    assert table.read().count() == 0
    for i in range(5):
        table.upsert(spark.createDataFrame([("shared", -i), (f"own{i}", i)], SCHEMA))
    assert dict(table.read().collect()) == {"shared": -4} | {
        f"own{i}": i for i in range(5)
    }
    assert len({Path(file).parent for file in table.read().inputFiles()}) <= 3


def test_small_upserts_do_not_read_or_rewrite_base_files(spark, tmp_path):
    min_value = F.min("value").alias("value")
    table = KeyedTable(
        spark,
        str(tmp_path),
        SCHEMA,
        ["key"],
        merge=lambda df: df.groupBy("key").agg(min_value),
    )
    table.upsert(
        spark.range(50_000).selectExpr("md5(string(id)) AS key", "int(id) AS value")
    )
    base_files = {part: part.read_bytes() for part in tmp_path.glob("*/part-*")}
    # Temporarily corrupt the base files so that any upsert that reads them fails.
    for part, content in base_files.items():
        part.write_bytes(bytes(len(content)))
    for i in range(20):
        table.upsert(
            spark.range(1, numPartitions=1).selectExpr("'new' AS key", f"{i} AS value")
        )
    for part, content in base_files.items():
        part.write_bytes(content)
    assert len({Path(file).parent for file in table.read().inputFiles()}) < 10
    assert (
        table.read().count() == 50_001
        and table.read().filter("key = 'new'").first().value == 0
    )


def test_precedence_overrides_write_order(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], precedence=["value"])
    for value in (2, 3, 1):
        table.upsert(spark.createDataFrame([("key", value)], SCHEMA))
    assert dict(table.read().collect()) == {"key": 3}


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.upsert(spark.createDataFrame([("key", 1)], SCHEMA))
    with pytest.raises(Exception, match="stopped"):
        table.upsert(
            spark.range(1).select(
                F.lit("key").alias("key"),
                F.raise_error("stopped").cast("int").alias("value"),
            )
        )
    writer_without_success_marker = spark.createDataFrame(
        [("key", 2)], SCHEMA
    ).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    writer_without_success_marker.parquet(str(tmp_path / "0000000002-changes-ff"))
    assert dict(table.read().collect()) == {"key": 1}
    table.upsert(spark.createDataFrame([("key", 3)], SCHEMA))
    assert dict(table.read().collect()) == {"key": 3}


def test_duplicate_or_stale_observations_leave_domain_features_unchanged(
    spark, built, tmp_path
):
    store = open_domain_store(spark, str(tmp_path))
    dns_df = built.read("dns_records")
    whois_df = built.read("whois_records")
    upsert_domain_features(store, dns_df, whois_df, run=1)
    initial_rows = collect_rows(read_domain_features(store, since_run=1))
    upsert_domain_features(store, dns_df, whois_df, run=2)
    upsert_domain_features(
        store, dns_df.filter(F.col("observed_at") <= NOON), whois_df.limit(0), run=3
    )
    assert_rows(read_domain_features(store, since_run=1), initial_rows)
