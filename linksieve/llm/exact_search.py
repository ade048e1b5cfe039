"""Exact top-k search over vectors of whole numbers, with one KD-tree per shard.

Queries visit the shards in waves, each seven times as large as all before it. A query takes its kth best so far along,
and a tree skips every box that cannot beat it. As shards are random samples of the table, a wave then returns about
7k rows per query however many shards it has, and the index is read once per wave however many queries there are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, fields
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linksieve.llm.kd_tree import MEASURES, NO_ID, NO_SCORE, TopK, KdTree
from linksieve.llm.vector_shards import (
    MIN_SHARDS,
    Arrays,
    SearchFunction,
    Shards,
    as_matrix,
    deduplicate_vectors,
    hash_shard_id,
    rank_top_k,
    require_integer_embeddings,
    count_vector_values,
)
from linksieve.scratch import workspace

_TREE_SCHEMA = ", ".join(f"{field.name} array<bigint>" for field in fields(KdTree))
_RESULT_COLUMNS = ("query_id", "vec_id", "score")
_ROUND_GROWTH_FACTOR = 8
_MAX_QUEUE_ENTRIES = 2**20


@dataclass(frozen=True)
class KdIndex:
    """A sharded KD-tree index, stored as a table of flat arrays."""

    shards: Shards

    @classmethod
    def build(
        cls, embeddings: DataFrame, leaf_size: int = 512, shard_values: int = 2**23
    ) -> KdIndex:
        """Index every row's ``vec_id`` and ``embedding``, a list of whole numbers such as ``quantised`` makes.

        A shard holds about ``shard_values`` numbers at most. Rows without an id, and vectors that are null, empty or
        have a null component, take no part; zero vectors do. Rows that share an id count once, with the greatest of
        their vectors. Other columns are ignored, and the table may be empty.
        """
        require_integer_embeddings(embeddings)
        with workspace(embeddings.sparkSession, "kd-index") as ws:
            vectors = ws.step(deduplicate_vectors(embeddings))
            num_shards = max(
                math.ceil(vectors.agg(count_vector_values()).first()[0] / shard_values),
                MIN_SHARDS,
            )
            sharded = vectors.withColumn("shard", hash_shard_id(num_shards))
            return cls(
                Shards.build(
                    sharded,
                    num_shards,
                    partial(_build_tree, leaf_size=leaf_size),
                    _TREE_SCHEMA,
                )
            )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> KdIndex:
        """Load an index written by :meth:`save`."""
        return cls(Shards(spark.read.parquet(path)))

    def save(self, path: str) -> None:
        """Write the index as Parquet."""
        self.shards.parts.write.parquet(path)

    def search(
        self,
        queries: DataFrame,
        k: int = 20,
        measure: str = "inner_product",
        exclude_own: bool = True,
    ) -> DataFrame:
        """Return up to ``k`` nearest neighbours per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

        ``score`` is the inner product, or the negative squared distance for the 'euclidean' measure, and saturates on
        64-bit overflow. Ties are broken by smallest ID. Queries follow the same schema, filtering and deduplication
        rules as indexed rows, and only match vectors of the same dimension. ``exclude_own`` excludes results with the
        query's own ID.
        """
        if k < 1 or measure not in MEASURES:
            raise ValueError(
                f"k must be at least 1, and the measure one of {', '.join(MEASURES)}"
            )
        require_integer_embeddings(queries)
        load_searcher = partial(
            _load_tree_searcher, k=k, measure=measure, exclude_own=exclude_own
        )
        schema = ", ".join(f"{name} bigint" for name in _RESULT_COLUMNS)
        num_shards = self.shards.count
        with workspace(queries.sparkSession, "exact-search") as ws:
            query_vectors = ws.step(deduplicate_vectors(queries))
            top_k = rank_top_k(
                queries.sparkSession.createDataFrame([], schema).limit(0), k
            )
            for offsets in _plan_search_rounds(num_shards):
                kth_best = (
                    top_k.filter(F.col("rank") == k)
                    .select(*_RESULT_COLUMNS)
                    .toDF("vec_id", "kth_id", "kth_score")
                )
                offset = F.explode(F.sequence(F.lit(offsets[0]), F.lit(offsets[-1])))
                probes = query_vectors.join(kth_best, "vec_id", "left").withColumn(
                    "shard", offset
                )
                probes = probes.withColumn(
                    "shard", (hash_shard_id(num_shards) + F.col("shard")) % num_shards
                )
                candidates = self.shards.visit(probes, load_searcher, schema)
                materialise = ws.result if offsets.stop == num_shards else ws.step
                top_k = materialise(
                    rank_top_k(candidates.union(top_k.select(*_RESULT_COLUMNS)), k)
                )
        return top_k


def _plan_search_rounds(num_shards: int) -> Iterator[range]:
    """Yield the shard offsets to search in each round, relative to the shard the query hashes to."""
    offsets = range(1)
    while offsets:
        yield offsets
        offsets = range(
            offsets.stop, min(offsets.stop * _ROUND_GROWTH_FACTOR, num_shards)
        )


def _build_tree(rows: pa.Table, leaf_size: int) -> Arrays:
    tree = KdTree.build(
        as_matrix(rows["vector"], np.int64), rows["vec_id"].to_numpy(), leaf_size
    )
    return {name: values.ravel() for name, values in vars(tree).items()}


def _load_tree_searcher(
    arrays: Arrays, k: int, measure: str, exclude_own: bool
) -> SearchFunction:
    dimension = len(arrays["vectors"]) // len(arrays["ids"])
    tree = KdTree(
        **{
            **arrays,
            **{
                name: arrays[name].reshape(-1, dimension)
                for name in ("vectors", "lows", "highs")
            },
        }
    )
    chunk_size = max(
        _MAX_QUEUE_ENTRIES
        // max(len(tree.leaf_edges), int(np.diff(tree.leaf_edges).max()), k),
        1,
    )

    def search(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for start in range(0, len(batch), chunk_size):
            chunk = batch.slice(start, chunk_size)
            query_ids = chunk["vec_id"].to_numpy()
            kth_best = (
                chunk["kth_score"].fill_null(NO_SCORE).to_numpy(),
                chunk["kth_id"].fill_null(NO_ID).to_numpy(),
            )
            top_k = TopK(k, *kth_best, query_ids if exclude_own else None)
            tree.search(as_matrix(chunk["vector"], np.int64), top_k, MEASURES[measure])
            query_idx, ids, scores = top_k.found()
            yield pa.record_batch([query_ids[query_idx], ids, scores], _RESULT_COLUMNS)

    return search
