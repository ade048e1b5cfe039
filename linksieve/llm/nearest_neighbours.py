"""Approximate maximum inner product search with one HNSW graph per shard.

Vectors are clustered into regions by direction, and each region is hash-partitioned by id into shards of bounded size.
A query probes only its nearest regions; the number of probes is estimated by searching all regions with a sample of
the queries. One task loads a shard's graph and streams all of that shard's queries through it, and the per-shard top-k
results are then merged for each query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linksieve.llm.arrays import mix64, lengths_to_offsets, concat_ranges, find_runs
from linksieve.llm.hnsw import NO_NODE, HnswGraph
from linksieve.llm.regions import Regions
from linksieve.llm.vector_shards import (
    MIN_SHARDS,
    Arrays,
    SearchFunction,
    Shards,
    as_matrix,
    deduplicate_vectors,
    hash_shard_id,
    rank_top_k,
    count_vector_values,
)
from linksieve.models.matrices import row_blocks, to_lists
from linksieve.models.splits import sample_rows
from linksieve.operators.columns import constant_array
from linksieve.scratch import workspace

_GRAPH_SCHEMA = (
    "degree array<bigint>, layer_sizes array<bigint>, neighbours array<int>, vectors array<double>,"
    " copies array<bigint>, vec_ids array<bigint>"
)
_RESULT_SCHEMA = "query_id bigint, vec_id bigint, score double, probe int"
_MAX_VALUES_PER_BATCH = 2**21


@dataclass(frozen=True)
class VectorIndex:
    """A sharded vector index. Each shard stores its graph, distinct vectors and their ids as flat arrays.

    Shard ids are contiguous within a region, and ``region_shards`` holds the number of shards in each region.
    """

    shards: Shards
    regions: Regions
    region_shards: Sequence[int]

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        degree: int = 16,
        beam: int = 64,
        shard_values: int = 2**24,
        sample_size: int = 30_000,
    ) -> VectorIndex:
        """Build an index from the ``vec_id`` and ``embedding`` columns; other columns are ignored.

        A shard holds at most roughly ``shard_values`` vector components, and a region has eight shards on average.
        Regions are fitted on at most ``sample_size`` rows. Rows with a null id are dropped, as are vectors that are
        null, empty, all zero or contain a null or non-finite component. Rows are deduplicated by id, keeping the
        greatest vector. The input may be empty.
        """
        with workspace(embeddings.sparkSession, "vector-index") as scratch:
            vectors_df = scratch.step(
                deduplicate_vectors(_drop_zero_vectors(embeddings))
            )
            total_values = max(vectors_df.agg(count_vector_values()).first()[0], 1)
            regions = Regions.fit(
                vectors_df,
                math.ceil(total_values / (MIN_SHARDS * shard_values)),
                sample_size,
            )
            assigned_df = regions.visited(vectors_df, probes=1)
            max_shard_size = min(shard_values, total_values / MIN_SHARDS)
            region_sizes = dict(
                assigned_df.groupBy("region").agg(count_vector_values()).collect()
            )
            shard_counts = [
                math.ceil(region_sizes.get(region, 1) / max_shard_size)
                for region in range(len(regions.centres))
            ]
            first_shard, num_shards = _get_region_shard_range(shard_counts)
            sharded_df = assigned_df.withColumn(
                "shard", first_shard + hash_shard_id(num_shards)
            )
            build_graph = partial(_build_graph, degree=degree, beam=beam)
            return cls(
                Shards.build(sharded_df, sum(shard_counts), build_graph, _GRAPH_SCHEMA),
                regions,
                shard_counts,
            )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> VectorIndex:
        """Load an index written by :meth:`save`."""
        regions_table = (
            spark.read.parquet(f"{path}/regions").toArrow().sort_by("region")
        )
        shards = Shards(spark.read.parquet(f"{path}/shards"))
        return cls(
            shards,
            Regions(as_matrix(regions_table["centre"], np.float64)),
            regions_table["shards"].to_pylist(),
        )

    def save(self, path: str) -> None:
        """Write the index as Parquet. Regions are written last, so a partially written index cannot be loaded."""
        shards_df = self.shards.parts
        centroids = self.regions.centres
        shards_df.write.parquet(f"{path}/shards")
        region_columns = {
            "region": np.arange(len(centroids)),
            "centre": to_lists(centroids),
            "shards": self.region_shards,
        }
        shards_df.sparkSession.createDataFrame(pa.table(region_columns)).write.parquet(
            f"{path}/regions"
        )

    def search(
        self,
        queries: DataFrame,
        k: int = 20,
        effort: float = 1.75,
        exclude_own: bool = True,
        probes: int | None = None,
    ) -> DataFrame:
        """Return up to ``k`` nearest neighbours per query, as ``query_id``, ``rank``, ``vec_id`` and ``score``.

        ``score`` is the inner product of the original vectors in double precision, with ties broken by the smaller id.
        Each query searches its ``probes`` nearest regions, by default estimated by :meth:`needed_probes`. A shard of n
        vectors is searched with a beam width of ``effort`` * sqrt(n), which keeps recall roughly constant as shards
        grow; infinite effort uses brute force instead. Queries have the same schema as the indexed rows, are filtered
        and deduplicated in the same way, and are compared only with vectors of the same dimension. With
        ``exclude_own``, a query's own id is excluded from its results.
        """
        probes = probes or self.needed_probes(queries, k, effort)
        return self._found(
            deduplicate_vectors(_drop_zero_vectors(queries)),
            probes,
            k,
            effort,
            exclude_own,
        ).drop("probe")

    def needed_probes(
        self,
        queries: DataFrame,
        k: int = 20,
        effort: float = 1.75,
        coverage: float = 0.99,
        sample_queries: int = 500,
    ) -> int:
        """Estimate from a query sample how many probes retrieve a ``coverage`` fraction of the all-region results."""
        if len(self.region_shards) == 1:
            return 1
        sample_df = sample_rows(
            deduplicate_vectors(_drop_zero_vectors(queries)),
            ["vec_id"],
            sample_queries,
            "probes",
        )
        results_df = self._found(
            sample_df, len(self.region_shards), k, effort, exclude_own=True
        )
        return (
            math.ceil(results_df.agg(F.percentile("probe", coverage)).first()[0] or 0)
            + 1
        )

    def recall(
        self,
        queries: DataFrame,
        k: int = 20,
        effort: float = 1.75,
        probes: int | None = None,
    ) -> float | None:
        """Return the recall@k of :meth:`search`, measured against an exact brute-force search."""
        approx_df = self.search(queries, k, effort, probes=probes).select(
            "query_id", "vec_id", F.lit(1).alias("is_found")
        )
        exact_df = self.search(queries, k, math.inf, probes=len(self.region_shards))
        return (
            exact_df.join(approx_df, ["query_id", "vec_id"], "left")
            .agg(F.avg(F.coalesce("is_found", F.lit(0))))
            .first()[0]
        )

    def _found(
        self, queries: DataFrame, probes: int, k: int, effort: float, exclude_own: bool
    ) -> DataFrame:
        first_shard, num_shards = _get_region_shard_range(self.region_shards)
        routed_df = self.regions.visited(queries, min(probes, len(self.region_shards)))
        routed_df = routed_df.withColumn(
            "shard", F.explode(F.sequence(first_shard, first_shard + num_shards - 1))
        )
        load_searcher = partial(
            _load_graph_searcher, k=k, effort=effort, exclude_own=exclude_own
        )
        return rank_top_k(
            self.shards.visit(routed_df, load_searcher, _RESULT_SCHEMA), k
        )


def _get_region_shard_range(shard_counts: Sequence[int]) -> tuple[Column, Column]:
    """Return the first shard id and the number of shards for each row's ``region``."""
    offsets = lengths_to_offsets(shard_counts).tolist()
    return F.get(constant_array(offsets, "int"), "region"), F.get(
        constant_array(shard_counts, "int"), "region"
    )


def _drop_zero_vectors(embeddings: DataFrame) -> DataFrame:
    return embeddings.filter(F.exists("embedding", lambda value: value != 0))


def _to_scaled_float32(vectors: np.ndarray, axis: int | None = None) -> np.ndarray:
    """Scale vectors for graph traversal so that float32 products cannot overflow. Scaling preserves rankings."""
    return (vectors / np.abs(vectors).max(axis, keepdims=True)).astype(np.float32)


def _build_graph(rows: pa.Table, degree: int, beam: int) -> Arrays:
    """Build a shard's HNSW graph. Duplicate vectors share one node, as they would saturate nearby neighbour lists."""
    vectors, node_ids = np.unique(
        as_matrix(rows["vector"], np.float64), axis=0, return_inverse=True
    )
    permutation = np.argsort(mix64(np.arange(len(vectors)) + 1))
    vectors = vectors[permutation]
    node_ids = np.argsort(permutation)[node_ids]
    node_ids, vec_ids = np.unique(
        np.column_stack((node_ids, rows["vec_id"].to_numpy())), axis=0
    ).T
    graph = HnswGraph.build(_to_scaled_float32(vectors), degree, beam)
    return {
        "degree": np.array([degree]),
        "layer_sizes": graph.layer_sizes,
        "neighbours": graph.neighbours,
        "vectors": vectors.ravel(),
        "copies": np.bincount(node_ids),
        "vec_ids": vec_ids.copy(),
    }


def _load_graph_searcher(
    arrays: Arrays, k: int, effort: float, exclude_own: bool
) -> SearchFunction:
    id_counts = arrays["copies"]
    vec_ids = arrays["vec_ids"]
    vectors = arrays["vectors"].reshape(len(id_counts), -1)
    id_offsets = lengths_to_offsets(id_counts)
    graph = HnswGraph(
        _to_scaled_float32(vectors),
        int(arrays["degree"][0]),
        arrays["layer_sizes"],
        arrays["neighbours"],
    )

    def search_graph(queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        candidates = graph.search(
            _to_scaled_float32(queries, axis=1),
            max(round(effort * math.sqrt(len(vectors))), 3 * k),
        )
        for block in row_blocks(
            candidates,
            _MAX_VALUES_PER_BATCH // (candidates.shape[1] * max(vectors.shape[1], k))
            + 1,
        ):
            row_idx, col_idx = np.nonzero(candidates[block] != NO_NODE)
            yield block.start + row_idx, candidates[block][row_idx, col_idx]

    def search_brute_force(
        queries: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        # Matrix multiplication rounds differently from the final scoring; the tolerance bounds that difference.
        tolerance = 1e-9 * np.abs(queries) @ np.abs(vectors).max(axis=0)
        num_candidates = min(k + 1, len(vectors))
        for block in row_blocks(queries, _MAX_VALUES_PER_BATCH // len(vectors) + 1):
            scores = queries[block] @ vectors.T
            row_idx, node_ids = np.nonzero(
                scores
                >= (
                    np.partition(scores, -num_candidates)[:, -num_candidates]
                    - tolerance[block]
                )[:, None]
            )
            yield block.start + row_idx, node_ids

    def search(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        queries = as_matrix(batch["vector"], np.float64)
        query_ids = batch["vec_id"].to_numpy()
        for query_idx, node_ids in (
            search_brute_force if math.isinf(effort) else search_graph
        )(queries):
            # Sum left to right so that scores do not depend on the batch shape.
            scores = np.cumsum(queries[query_idx] * vectors[node_ids], axis=1)[:, -1]
            # Only the first k + 1 ids of a duplicated vector can reach the top k.
            num_ids = np.minimum(id_counts[node_ids], k + 1)
            query_idx = query_idx.repeat(num_ids)
            scores = scores.repeat(num_ids)
            hit_ids = vec_ids[concat_ranges(id_offsets[node_ids], num_ids)]
            sort_idx = np.lexsort((hit_ids, -scores, query_idx))
            if exclude_own:
                sort_idx = sort_idx[query_ids[query_idx[sort_idx]] != hit_ids[sort_idx]]
            top_idx = sort_idx[concat_ranges(0, find_runs(query_idx[sort_idx])[1]) < k]
            hits = {
                "query_id": query_ids[query_idx[top_idx]],
                "vec_id": hit_ids[top_idx],
                "score": scores[top_idx],
            }
            yield pa.record_batch(
                hits | {"probe": batch["probe"].take(query_idx[top_idx])}
            )

    return search
