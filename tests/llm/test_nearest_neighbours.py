import math
import uuid

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from linksieve.llm import queries
from linksieve.llm.hnsw import NO_NODE, HnswGraph
from linksieve.llm.nearest_neighbours import VectorIndex
from linksieve.llm.vector_shards import (
    Shards,
    as_matrix,
    deduplicate_vectors,
    hash_shard_id,
)
from linksieve.session import overridden
from tests.llm.brute_force import top_k_inner_products
from tests.llm.support import data_folder, read_fixture_rows, table

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def results_by_query(df):
    results = {}
    for row in df.orderBy("query_id", "rank").collect():
        results.setdefault(row.query_id, []).append(
            (row.vec_id, pytest.approx(row.score, rel=1e-12))
        )
        assert row.rank == len(results[row.query_id])
    return results


@pytest.mark.parametrize("kind", ["uniform", "clustered", "unequal norms"])
def test_hnsw_recall_is_at_least_90_percent(kind):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(4000, 32))
    if kind == "clustered":
        vectors = 0.1 * vectors + rng.normal(size=(20, 32))[rng.integers(20, size=4000)]
    if kind == "unequal norms":
        vectors *= rng.lognormal(sigma=0.7, size=(4000, 1))
    vectors = vectors.astype(np.float32)
    graph = HnswGraph.build(vectors, degree=16, beam=64)
    assert graph.layer_sizes.tolist() == [4000, 250, 16] and graph.neighbours.shape == (
        4000 * 32 + 266 * 16,
    )
    assert all(
        NO_NODE <= graph.layer(level).max() < size
        for level, size in enumerate(graph.layer_sizes)
    )
    ground_truth = np.argsort(-vectors[-200:] @ vectors.T)[:, :20]
    assert (
        np.mean(
            [
                np.isin(expected, actual).mean()
                for expected, actual in zip(
                    ground_truth, graph.search(vectors[-200:], 64)
                )
            ]
        )
        >= 0.9
    )


def test_edge_case_rows(spark, tmp_path):
    valid_vectors = {
        1: [1.0, 0.0],
        2: [3.0, 1.0],
        3: [3.0, 1.0],
        4: [-1.0, 2.0],
        5: [3.0, -7.0],
        -6: [1e60, 1e-60],
    }
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [
        *valid_vectors.items(),
        (2, valid_vectors[2]),
        (None, [9.0, 9.0]),
        *enumerate(invalid_vectors, 10),
        (20, [1.0, 2.0, 3.0]),
    ]
    rows = table(spark, rows, VECTORS_SCHEMA).withColumns(
        {"shard": F.lit("mine"), "vector": F.lit(None)}
    )
    VectorIndex.build(rows).save(str(tmp_path / "index"))
    result_df = VectorIndex.load(spark, str(tmp_path / "index")).search(rows)
    assert results_by_query(result_df) == top_k_inner_products(
        valid_vectors, valid_vectors, 20
    )


def test_shard_is_opened_once_across_query_batches(spark):
    vectors_df = deduplicate_vectors(
        table(spark, [(n, [float(n)] * 100) for n in range(800)], VECTORS_SCHEMA)
    )

    def open_shard(arrays):
        shard_columns = {"opening": [uuid.uuid4().hex], "total": [arrays["all"].sum()]}
        return lambda batch: [
            pa.record_batch(shard_columns | {"queries": [len(batch)]})
        ]

    def build_index(shard_rows):
        return {"all": as_matrix(shard_rows["vector"], float).ravel()}

    shards = Shards.build(
        vectors_df.withColumn("shard", hash_shard_id(8)),
        8,
        build_index,
        "all array<double>",
    )
    routed_queries_df = vectors_df.selectExpr("*", "explode(sequence(0, 7)) AS shard")
    with overridden(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "50"):
        batch_stats = shards.visit(
            routed_queries_df,
            open_shard,
            "opening string, total double, queries bigint",
        ).collect()
    assert shards.parts.count() > 8 and max(row.queries for row in batch_stats) == 50
    totals = {row.opening: row.total for row in batch_stats}
    assert (len(totals), sum(totals.values())) == (8, 100 * sum(range(800)))
    assert sum(row.queries for row in batch_stats) == 8 * 800


def test_heavily_duplicated_vector_does_not_skew_shards(spark):
    points = np.random.default_rng(1).normal(size=(1500, 8))
    points[::3] = 2 * points[0]
    vectors = dict(enumerate(points.tolist()))
    vectors_df = table(spark, list(vectors.items()), VECTORS_SCHEMA)
    index = VectorIndex.build(vectors_df, shard_values=9000)
    shard_sizes = [
        len(shard.vec_ids) for shard in index.shards.parts.filter("part = 0").collect()
    ]
    # The vectors need 11 shards, but each of the two regions rounds its shard count up.
    assert (
        len(shard_sizes) == 12 and sum(shard_sizes) == 1500 and max(shard_sizes) < 200
    )
    with overridden(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "15"):
        results = results_by_query(index.search(vectors_df.filter("vec_id < 40")))
    assert results == top_k_inner_products(vectors, range(40), 20)


@pytest.mark.parametrize("spread, needed", [(0.1, range(1, 3)), (100, range(4, 7))])
def test_probe_count_is_tuned_to_target_recall(spark, tmp_path, spread, needed):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(12, 24))[
        rng.integers(12, size=2400)
    ] + spread * rng.normal(size=(2400, 24))
    vectors = dict(enumerate(points.tolist()))
    vectors_df = table(
        spark, [*vectors.items(), (-20, [2.0]), (-1, [3.0])], VECTORS_SCHEMA
    )
    VectorIndex.build(vectors_df, shard_values=3300).save(str(tmp_path / "index"))
    index = VectorIndex.load(spark, str(tmp_path / "index"))
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    assert (
        len(index.region_shards) == 6
        and (probes := index.needed_probes(queries_df, sample_queries=40)) in needed
    )
    results = results_by_query(index.search(queries_df, probes=probes))
    ground_truth = top_k_inner_products(vectors, range(0, 2400, 20), 20)
    assert results.pop(-20) == [(-1, 6.0)] and {
        len(results[query_id]) for query_id in ground_truth
    } == {20}
    assert (
        np.mean(
            [
                hit in ground_truth[query_id]
                for query_id, hits in results.items()
                for hit in hits
            ]
        )
        >= 0.97
    )


def test_recall_is_measured_against_brute_force(spark):
    vectors = dict(enumerate(np.random.default_rng(2).normal(size=(3000, 32)).tolist()))
    vectors_df = table(spark, list(vectors.items()), VECTORS_SCHEMA)
    low_recall_index = VectorIndex.build(vectors_df, degree=2, beam=4)
    queries_df = vectors_df.filter("vec_id < 50")
    ground_truth = top_k_inner_products(vectors, range(50), 2)
    results = results_by_query(low_recall_index.search(queries_df, 2, effort=0))
    expected = np.mean(
        [
            hit in ground_truth[query_id]
            for query_id, hits in results.items()
            for hit in hits
        ]
    )
    assert (
        low_recall_index.recall(queries_df, 2, effort=0) == pytest.approx(expected)
        and expected < 0.9
    )


def test_empty_tables(spark):
    empty_df = table(spark, [], VECTORS_SCHEMA)
    single_row_df = table(spark, [(1, [2.0])], VECTORS_SCHEMA)
    index = VectorIndex.build(single_row_df)
    assert (
        VectorIndex.build(empty_df).search(single_row_df).count()
        == index.search(empty_df).count()
        == index.search(single_row_df).count()
        == 0
    )
    assert [
        tuple(row) for row in index.search(single_row_df, exclude_own=False).collect()
    ] == [(1, 1, 1, 4.0)]


def test_nearest_neighbours_query(spark):
    folder = data_folder("sf0.1")
    result_df = queries.nearest_neighbours(spark, folder)
    assert (
        result_df.schema.simpleString()
        == "struct<query_id:bigint,rank:int,vec_id:bigint,score:double>"
    )
    vectors = dict(
        read_fixture_rows("embeddings", "vec_id", "embedding", folder=folder)
    )
    results = results_by_query(result_df)
    ground_truth = top_k_inner_products(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    assert {query_id: len(hits) for query_id, hits in results.items()} == dict.fromkeys(
        ground_truth, 20
    )
    assert (
        np.mean(
            [
                hit in ground_truth[query_id]
                for query_id, hits in results.items()
                for hit in hits
            ]
        )
        >= 0.95
    )
