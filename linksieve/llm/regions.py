"""Cluster vectors into regions by cosine similarity, so that a query does not have to scan every shard."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linksieve.llm.arrays import to_struct_array
from linksieve.llm.batches import append_computed_columns
from linksieve.llm.vector_shards import as_matrix
from linksieve.models.matrices import row_blocks, to_lists

# Maximum number of scalar values in the sample, which also bounds the centroids sent to every task.
MAX_SAMPLED_VALUES = 2**24
_VECTORS_PER_CENTROID = 8
_ITERATIONS = 10
_SIMILARITIES_PER_BLOCK = 2**21


@dataclass(frozen=True)
class Regions:
    """One unit-norm centroid per region, as the rows of ``centres``. Vectors of any other dimension go to region 0."""

    centres: np.ndarray

    @classmethod
    def fit(cls, vectors: DataFrame, max_regions: int, sample_vectors: int) -> Regions:
        """Fit up to ``max_regions`` regions by spherical k-means on sampled vectors of the most common dimension."""
        if max_regions == 1:
            return cls(np.empty((1, 0)))
        row_count, dimension = (
            vectors.groupBy("dimension")
            .count()
            .agg(F.max(F.struct("count", "dimension")))
            .first()[0]
        )
        sample_size = max(min(sample_vectors, MAX_SAMPLED_VALUES // dimension), 1)
        sample_hash = F.xxhash64(F.lit("draw"), "vec_id")
        candidates = vectors.filter(
            (F.col("dimension") == dimension)
            & (F.pmod(sample_hash, F.lit(row_count)) < 2 * sample_size + 20)
        )
        points = _normalize_vectors(
            candidates.orderBy(sample_hash)
            .limit(sample_size)
            .select("vector")
            .toArrow()[0]
        )

        unique_indices = np.sort(np.unique(points, axis=0, return_index=True)[1])
        regions = cls(
            points[
                unique_indices[
                    : min(max_regions, math.ceil(len(points) / _VECTORS_PER_CENTROID))
                ]
            ]
        )
        for _ in range(_ITERATIONS):
            sums = np.zeros_like(regions.centres)
            np.add.at(sums, regions._nearest(points, 1)[:, 0], points)
            norms = np.linalg.norm(sums, axis=1, keepdims=True)
            regions = cls(
                np.divide(sums, norms, out=regions.centres.copy(), where=norms > 0)
            )
        return regions

    def visited(self, vectors: DataFrame, probes: int) -> DataFrame:
        """Explode each row over its ``probes`` nearest regions, adding ``region`` and its 0-based ``probe`` rank."""

        def find_nearest_regions(batch: pa.Array) -> pa.StructArray:
            regions = np.tile(np.arange(probes, dtype=np.int32), (len(batch), 1))
            if (
                matches_dimension := pc.list_value_length(batch).to_numpy()
                == self.centres.shape[1]
            ).any():
                regions[matches_dimension] = self._nearest(
                    _normalize_vectors(batch.filter(matches_dimension)), probes
                )
            return to_struct_array(regions=to_lists(regions))

        if len(self.centres) == 1:
            return vectors.withColumns({"probe": F.lit(0), "region": F.lit(0)})
        with_regions = append_computed_columns(
            vectors, find_nearest_regions, ["vector"], "regions array<int>"
        )
        return with_regions.select(
            *vectors.columns, F.posexplode("regions").alias("probe", "region")
        )

    def _nearest(self, points: np.ndarray, k: int) -> np.ndarray:
        blocks = row_blocks(points, _SIMILARITIES_PER_BLOCK // len(self.centres) + 1)
        return np.vstack(
            [
                np.argsort(points[block] @ -self.centres.T)[:, :k].copy()
                for block in blocks
            ]
        )


def _normalize_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """L2-normalise non-zero vectors. Each is first divided by its maximum absolute value to avoid overflow."""
    matrix = as_matrix(vectors, np.float64)
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
