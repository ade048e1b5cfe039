"""Distributed code paths return the same results for skewed keys, large lookup lists and long redirect chains."""

import random
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from linksieve.operators import estimates, joins, redirect_graph, sizing, watchlists
from linksieve.operators.ranking import number_in_groups, number_rows
from linksieve.queries import cleaning, cleaning_sql, enrichment, lexical
from linksieve.scratch import SHARED_FOLDER_SETTING, materialize, new_folder, workspace
from linksieve.sources import files
from tests.brute_force import graphs
from tests.brute_force.dataset import Dataset
from tests.helpers import assert_rows, physical_plan, collect_rows


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Simulate large tables: force hot-key sampling and disable auto-broadcast joins and AQE partition coalescing."""
    monkeypatch.setattr(sizing, "SMALLEST_SPLIT_BYTES", 0)
    monkeypatch.setattr(joins, "_SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(joins, "_MIN_HOT_ROWS", 20)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.mark.parametrize("hot_key", ["hot", None])
def test_skewed_join_key_is_spread_across_partitions(spark, as_if_large, hot_key):
    join_key = F.when(F.col("id") % 3 == 0, hot_key).otherwise(
        F.col("id").cast("string")
    )
    df = spark.range(9000).withColumn("key", join_key)
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("1", 2), ("absent", 3)], "key string, value int"
    )
    joined_rows = collect_rows(
        joins.join_lookup(df, lookup_df, ["key"]).withColumn(
            "task", F.spark_partition_id()
        )
    )
    assert_rows(df.join(lookup_df, "key", "left"), joined_rows)
    assert len({row["task"] for row in joined_rows if row["key"] == hot_key}) >= 4


def test_duplicate_rows_are_spread_across_partitions(spark, as_if_large):
    duplicates_df = spark.range(4000, numPartitions=32).select(
        F.when(F.col("id") >= 0, "hot").alias("key")
    )
    lookup_df = spark.createDataFrame([("hot", 1)], "key string, value int")
    rows = collect_rows(
        joins.join_lookup(duplicates_df, lookup_df, ["key"]).select(
            F.spark_partition_id().alias("task")
        )
    )
    assert len(rows) == 4000 and len({row["task"] for row in rows}) >= 4


def test_salted_network_join_preserves_all_rows(spark, built, as_if_large):
    dataset = Dataset(built.folder)
    expected = [row | dataset.network(row["url"]) for row in dataset.listed]
    assert_rows(enrichment.network_features(spark, built.folder), expected)


def test_salted_cleaning_matches_reference_sql(spark, built, as_if_large):
    dataset = Dataset(built.folder)
    assert_rows(
        cleaning.conflict_report(spark, built.folder),
        dataset.sql(cleaning_sql.CONFLICT_REPORT),
    )
    assert_rows(
        cleaning.clean_combined(spark, built.folder),
        dataset.sql(cleaning_sql.CLEAN_COMBINED),
    )


def test_lookup_lists_too_large_to_broadcast_use_shuffle_join(
    spark, built, as_if_large, monkeypatch
):
    monkeypatch.setattr(sizing, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(watchlists, "MAX_PATTERN_BYTES", 0)
    dataset = Dataset(built.folder)
    features_df = lexical.v1_structure_features(spark, built.folder)
    assert "Broadcast" not in physical_plan(features_df)
    assert_rows(
        features_df, [row | dataset.rules.v1(row["url"]) for row in dataset.listed]
    )


def test_row_numbers_are_consecutive_across_range_partitions(spark, as_if_large):
    df = spark.range(5000).select(
        (F.col("id") % 3 == 0).alias("group"), F.xxhash64("id").alias("order")
    )
    numbered_rows = sorted(
        collect_rows(number_rows(df, ["group", "order"], "position")),
        key=lambda row: (row["group"], row["order"]),
    )
    assert [row["position"] for row in numbered_rows] == list(range(5000))


def test_graph_algorithms_handle_long_chain_hub_and_cycles(spark, as_if_large):
    rng = random.Random(3)
    domains = [f"d{i}" for i in rng.sample(range(10_000), 700)]
    chain = domains[:300]
    star = domains[300:500]
    random_nodes = domains[500:690]
    cycle = domains[690:]
    edges = {*zip(chain, chain[1:]), *zip(cycle, cycle[1:] + cycle[:1])}
    edges |= {*zip(chain[1:150], chain)}
    edges |= {(leaf, star[0]) for leaf in star[1:]} | {(star[0], random_nodes[0])}
    edges |= {tuple(rng.sample(random_nodes, 2)) for _ in range(280)}
    malicious_domains = {chain[-1], *random_nodes[:12], "unlinked"}
    edges_df = spark.createDataFrame(sorted(edges), "origin string, target string")
    assert_rows(
        redirect_graph.domain_groups(edges_df), graphs.connected_components(edges)
    )
    distances_df = redirect_graph.risk_distances(
        edges_df,
        spark.createDataFrame(
            [(domain,) for domain in malicious_domains], "domain string"
        ),
    )
    assert_rows(distances_df, graphs.distances_to_malicious(edges, malicious_domains))


def test_each_iteration_traverses_only_edges_into_updated_domains(spark, monkeypatch):
    levels = [[f"d{depth}{side}" for side in "ab"] for depth in range(8)]
    edges = {
        (origin, target)
        for targets, origins in pairwise(levels)
        for origin in origins
        for target in targets
    }
    original_improvements = redirect_graph._improvements
    traversed_edge_counts = []

    def spy_improvements(traversed_df, known_distances):
        traversed_edge_counts.append(traversed_df.count())
        return original_improvements(traversed_df, known_distances)

    monkeypatch.setattr(redirect_graph, "_improvements", spy_improvements)
    monkeypatch.setattr(redirect_graph, "_PASSES_PER_FOLD", 3)
    monkeypatch.setattr(sizing, "MAX_BROADCAST_BYTES", 0)
    edges_df = spark.createDataFrame(sorted(edges), "origin string, target string")
    seeds_df = spark.createDataFrame(zip(levels[0]), "domain string")
    assert_rows(
        redirect_graph.risk_distances(edges_df, seeds_df),
        graphs.distances_to_malicious(edges, set(levels[0])),
    )
    assert traversed_edge_counts == [4] * 7 + [0]


def test_salted_shortener_join_matches_short_and_empty_entries(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(sizing, "MAX_BROADCAST_BYTES", 0)
    entries = ["", "t", "t.c", "bit.ly", "bit.do"]
    hosts = ["", "x", "bit.ly.bit.ly", *(f"{n}t.com" for n in range(50))]
    watchlist_df = spark.createDataFrame(
        [("shortener", entry) for entry in entries], "kind string, entry string"
    )
    matches_df = watchlists.match_shorteners(
        spark.createDataFrame(zip(hosts), "host string"),
        watchlists.Watchlists.from_entries(watchlist_df),
    )
    assert "_salt" in physical_plan(matches_df)
    expected_counts = {host: sum(entry in host for entry in entries) for host in hosts}
    assert (
        dict(matches_df.select("host", "matched_entries").collect()) == expected_counts
    )


def test_workspace_deletes_intermediate_data_and_keeps_result(spark):
    with workspace(spark, "test") as scratch:
        result_df = scratch.result(scratch.step(spark.range(3)))
    assert result_df.count() == 3 and not files.exists(spark, scratch.folder)


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(
    spark, built, as_if_large
):
    domain_id = F.expr(
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 999 = 1 THEN -2 WHEN id % 2100 = 2 THEN -3 ELSE id END"
    )
    df = spark.range(300_000, numPartitions=6).select(
        F.concat(F.lit("s"), domain_id, F.lit(".test")).alias("url")
    )
    counts = {
        row["domain_key"]: row["approx_rows"]
        for row in collect_rows(estimates.find_heavy_hitter_domains(df, built.suffixes))
    }
    assert counts == pytest.approx({"s-1.test": 100_000, "s-2.test": 301}, abs=150)


def test_scratch_directory_uses_session_config(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(SHARED_FOLDER_SETTING, str(tmp_path))
    assert new_folder(session, "test").startswith(str(tmp_path))
    assert materialize(session.range(3)).count() == 3


def test_skewed_group_is_numbered_with_range_partitioning(spark, as_if_large):
    df = spark.range(900).selectExpr(
        "if(id % 3 = 0, -1, id div 6) AS owner", "-id AS value"
    )
    numbered_df = number_in_groups(df, ["owner"], ["value"], "place")
    assert numbered_df.columns == [
        "owner",
        "value",
        "place",
    ] and "_range" in physical_plan(numbered_df)
    assert_rows(
        numbered_df,
        collect_rows(number_in_groups(df, ["owner"], ["value"], "place", hot=())),
    )
    assert [
        row.place for row in numbered_df.filter("owner = -1").orderBy("value").collect()
    ] == list(range(1, 301))
