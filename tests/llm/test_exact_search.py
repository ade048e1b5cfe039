import math

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from linksieve.errors import InputError
from linksieve.llm import queries, queries_sql
from linksieve.llm.exact_search import KdIndex
from linksieve.llm.kd_tree import MEASURES, NO_ID, NO_SCORE, TopK, KdTree
from linksieve.llm.vector_shards import Shards, quantise
from tests.llm.brute_force import exact_top_k
from tests.llm.support import data_folder, read_fixture_rows, table

VECTORS_SCHEMA = "vec_id bigint, embedding array<bigint>"


def search_tree(
    tree, vectors, query_ids, k, measure="inner_product", kth=(NO_SCORE, NO_ID)
):
    """Return the sorted top-k rows for the given query ids and the mean number of leaves read per query."""
    query_ids = np.array(query_ids)
    top_k = TopK(k, *(np.full(len(query_ids), value) for value in kth), query_ids)
    leaves_read = tree.search(vectors[query_ids], top_k, MEASURES[measure])
    query_indices, ids, scores = top_k.found()
    ranks = (
        np.arange(len(query_indices))
        - np.searchsorted(query_indices, query_indices)
        + 1
    )
    return sorted(
        zip(
            *(
                column.tolist()
                for column in (query_ids[query_indices], ranks, ids, scores)
            )
        )
    ), leaves_read / len(query_ids)


def collect_sorted_tuples(df):
    return sorted(map(tuple, df.collect()))


def test_nodes_split_at_median_with_tight_bounding_boxes():
    vectors = np.random.default_rng(0).integers(-50, 50, (1001, 5)) * [1, 1, 9, 1, 1]
    tree = KdTree.build(vectors, np.arange(1001), leaf_size=16)
    assert (
        set(np.diff(tree.leaf_edges)) == {15, 16}
        and (vectors[tree.ids] == tree.vectors).all()
    )
    assert tree.highs[1][2] <= np.median(vectors[:, 2]) <= tree.lows[2][2]
    for node in range(127):
        num_leaves = 64 >> (level := (node + 1).bit_length() - 1)
        node_slice = slice(
            *tree.leaf_edges[(node + 1 - 2**level) * num_leaves :: num_leaves][:2]
        )
        assert (tree.lows[node] == tree.vectors[node_slice].min(axis=0)).all()
        assert (tree.highs[node] == tree.vectors[node_slice].max(axis=0)).all()
        assert tree.least_ids[node] == tree.ids[node_slice].min()


@pytest.mark.parametrize("measure", MEASURES)
@pytest.mark.parametrize(
    "dimension, largest", [(1, 3), (3, 2), (20, 60), (4, 10**5), (2, 10**9)]
)
def test_tree_search_matches_brute_force(measure, dimension, largest):
    vectors = np.random.default_rng(1).integers(-largest, largest, (400, dimension))
    for leaf_size, k in ((1, 1), (7, 20), (1000, 500)):
        actual, _ = search_tree(
            KdTree.build(vectors, np.arange(400), leaf_size),
            vectors,
            range(0, 400, 13),
            k,
            measure,
        )
        assert actual == exact_top_k(
            dict(enumerate(vectors.tolist())), range(0, 400, 13), k, measure
        )


@pytest.mark.parametrize("measure", MEASURES)
def test_search_prunes_leaves_using_local_and_cross_shard_bounds(measure):
    vectors = np.random.default_rng(2).integers(-1000, 1000, (16_000, 3))
    tree = KdTree.build(vectors, np.arange(16_000), leaf_size=16)
    assert search_tree(tree, vectors, range(200), 5, measure)[1] < 1024 / 100
    assert search_tree(tree, vectors, range(200), 5, measure, kth=(10**7, 0)) == ([], 0)


def test_search_prunes_leaves_of_duplicate_vectors():
    vectors = np.ones((4096, 8), np.int64)
    actual, leaves_read = search_tree(
        KdTree.build(vectors, np.arange(4096), leaf_size=16), vectors, [1], 3
    )
    assert actual == [(1, 1, 0, 8), (1, 2, 2, 8), (1, 3, 3, 8)] and leaves_read == 1


def test_edge_case_rows(spark, tmp_path):
    valid_vectors = {
        1: [1, 0],
        2: [3, 1],
        3: [3, 1],
        4: [-1, 2],
        5: [0, 0],
        -6: [2**40 + 1, 1],
        7: [2**20 + 1, 5],
        20: [1],
    }
    invalid_vectors = [None, [], [1.0, None], [math.nan, 1.0], [-math.inf, 1.0]]
    rows = [
        (vec_id, [value + 0.5 for value in vector])
        for vec_id, vector in valid_vectors.items()
    ]
    rows += [
        rows[1],
        (3, [2.0, 9.0]),
        (None, [9.0, 9.0]),
        *enumerate(invalid_vectors, 10),
    ]
    rows = table(spark, rows, "vec_id bigint, embedding array<double>")
    with pytest.raises(InputError, match="whole numbers"):
        KdIndex.build(rows)
    rows = rows.withColumns(
        {
            "embedding": quantise("embedding", 1),
            "shard": F.lit("mine"),
            "score": F.lit(None),
        }
    )
    KdIndex.build(rows).save(str(tmp_path / "index"))
    assert collect_sorted_tuples(
        KdIndex.load(spark, str(tmp_path / "index")).search(rows)
    ) == exact_top_k(valid_vectors, valid_vectors, 20)


def test_later_rounds_prune_results_by_kth_best_score(spark, monkeypatch):
    points = np.random.default_rng(3).integers(-40, 40, (3000, 6))
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    rows_per_query = []
    original_visit = Shards.visit

    def spy_visit(*args):
        candidates_df = original_visit(*args).checkpoint()
        rows_per_query.append(candidates_df.count() / 60)
        return candidates_df

    monkeypatch.setattr(Shards, "visit", spy_visit)
    vectors_df = table(spark, list(vectors.items()), VECTORS_SCHEMA)
    index = KdIndex.build(vectors_df, leaf_size=8, shard_values=64 * 3000 // 24)
    assert max(index.shards.parts.select(F.size("ids")).collect())[0] < 1.3 * 3000 / 24
    result_df = index.search(vectors_df.filter("vec_id < 60"), k=5, measure="euclidean")
    assert collect_sorted_tuples(result_df) == exact_top_k(
        vectors, range(60), 5, "euclidean"
    )
    # Without the k-th best bound, the 16 shards searched in the third round would return 80 rows per query.
    assert len(rows_per_query) == 3 and rows_per_query[2] < 20


def test_empty_tables(spark):
    empty_df = table(spark, [], VECTORS_SCHEMA)
    single_row_df = table(spark, [(1, [2])], VECTORS_SCHEMA)
    index = KdIndex.build(single_row_df)
    assert (
        collect_sorted_tuples(KdIndex.build(empty_df).search(single_row_df))
        == collect_sorted_tuples(index.search(empty_df))
        == []
    )
    assert collect_sorted_tuples(index.search(single_row_df, exclude_own=False)) == [
        (1, 1, 1, 4)
    ]


def test_exact_neighbours_query(spark):
    result_df = queries.exact_neighbours(spark, data_folder())
    assert (
        result_df.schema.simpleString()
        == "struct<query_id:bigint,rank:int,vec_id:bigint,score:bigint>"
    )
    rows = read_fixture_rows("embeddings", "vec_id", "embedding")
    vectors = {
        vec_id: [math.floor(64 * value) for value in vector] for vec_id, vector in rows
    }
    assert collect_sorted_tuples(result_df) == exact_top_k(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    embeddings = duckdb.read_parquet(f"{data_folder()}/embeddings.parquet")
    assert collect_sorted_tuples(result_df) == sorted(
        embeddings.query("embeddings", queries_sql.EXACT_NEIGHBOURS_SQL).fetchall()
    )
