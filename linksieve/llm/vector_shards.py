"""Shared utilities for vector indexes: partitioning vectors into shards, storing shards and querying them.

A shard consists of a few flat arrays, stored as rows of bounded size. A search sorts these rows before the queries
routed to the shard, so one task loads the shard once and holds only one batch of queries in memory at a time.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from linksieve.errors import InputError
from linksieve.llm.arrays import lists, find_runs
from linksieve.llm.batches import limit_arrow_batch_size
from linksieve.scratch import store

Arrays = Mapping[str, np.ndarray]
SearchFunction = Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]]

MIN_SHARDS = 8
_VALUES_PER_ROW = 2**12
_SHARD_KEY_COLUMNS = ("shard", "dimension", "part")
# Sentinel part id that sorts queries after every part of their shard.
_QUERY_PART_ID = 2**31 - 1


def is_finite(vector: Column | str) -> Column:
    """Return true if the vector is non-empty and has no null, infinite or NaN components; otherwise false or null."""
    return (F.size(vector) > 0) & F.forall(
        vector, lambda value: F.abs(value.cast("double")) < math.inf
    )


def quantise(vector: Column | str, steps: int) -> Column:
    """Map each component x to the integer ``floor(steps * x)``. Return null unless the vector :func:`is_finite`."""
    return F.when(
        is_finite(vector),
        F.transform(vector, lambda value: F.floor(value.cast("double") * steps)),
    )


def require_integer_embeddings(embeddings: DataFrame) -> None:
    """Raise :class:`InputError` unless ``embedding`` is a list of whole numbers."""
    if not isinstance(
        getattr(embeddings.select("embedding").schema[0].dataType, "elementType", None),
        IntegralType,
    ):
        raise InputError(
            "Exact arithmetic needs an embedding of whole numbers; quantised() makes one"
        )


def deduplicate_vectors(embeddings: DataFrame) -> DataFrame:
    """Keep the greatest finite ``embedding`` per non-null ``vec_id``, returned as ``vector`` with its ``dimension``."""
    rows = embeddings.select(F.col("vec_id").cast("bigint"), "embedding")
    valid_rows = rows.filter(F.col("vec_id").isNotNull() & is_finite("embedding"))
    return (
        valid_rows.groupBy("vec_id")
        .agg(F.max("embedding").alias("vector"))
        .withColumn("dimension", F.size("vector"))
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Convert one or more equal-length vectors to a matrix with one row per vector."""
    return np.asarray(pc.list_flatten(vectors), dtype).reshape(len(vectors), -1)


def rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    """Return each query's top ``k`` rows by score, with their ``rank``. Spark pushes the limit below the shuffle."""
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select(
        "query_id", rank.alias("rank"), *candidates.columns[1:]
    ).filter(F.col("rank") <= k)


def count_vector_values() -> Column:
    """Return an aggregate that counts vector components, with a minimum of 64 per vector to account for overhead."""
    return F.coalesce(F.sum(F.greatest("dimension", F.lit(64))), F.lit(0))


def hash_shard_id(shards: Column | int) -> Column:
    """Hash ``vec_id`` to a shard, so that heavily duplicated vectors and dense clusters do not cause skew."""
    return F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")


@dataclass(frozen=True)
class Shards:
    """A sharded index table keyed by ``shard``, ``dimension`` and ``part``, with one column of chunks per array."""

    parts: DataFrame

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        num_shards: int,
        build_index: Callable[[pa.Table], Arrays],
        schema: str,
    ) -> Shards:
        """Build and store an index per ``shard`` and ``dimension``. Shard ids must be less than ``num_shards``."""

        def build_parts(rows: pa.Table) -> pa.Table:
            arrays = build_index(rows)
            part_ids = np.arange(
                math.ceil(max(map(len, arrays.values())) / _VALUES_PER_ROW),
                dtype=np.int32,
            )
            columns = {
                name: pa.repeat(rows[name][0], len(part_ids))
                for name in ("shard", "dimension")
            } | {"part": part_ids}
            for name, values in arrays.items():
                columns[name] = lists(
                    np.clip(
                        len(values) - part_ids * np.int64(_VALUES_PER_ROW),
                        0,
                        _VALUES_PER_ROW,
                    ),
                    values,
                )
            return pa.table(columns)

        partitioned = vectors.repartitionById(num_shards, "shard")
        parts_schema = f"shard int, dimension int, part int, {schema}"
        return cls(
            store(
                partitioned.groupBy("shard", "dimension").applyInArrow(
                    build_parts, parts_schema
                ),
                "vector-index",
            )
        )

    @cached_property
    def count(self) -> int:
        """The number of shards."""
        return (self.parts.agg(F.max("shard")).first()[0] or 0) + 1

    def visit(
        self,
        queries: DataFrame,
        open_shard: Callable[[Arrays], SearchFunction],
        schema: str,
    ) -> DataFrame:
        """Route each query row to its ``shard`` and return the search results.

        ``open_shard`` is called once per shard and returns a function that searches it for a batch of queries.
        """
        array_columns = [
            name for name in self.parts.columns if name not in _SHARD_KEY_COLUMNS
        ]

        def search_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            loaded_key, search = None, None
            for (*shard_key, is_query), keyed_batches in groupby(
                _split_batches_by_shard(batches), key=lambda item: item[0]
            ):
                if not is_query:
                    index_table = pa.Table.from_batches(
                        rows.select(array_columns) for _, rows in keyed_batches
                    )
                    arrays = {
                        name: np.asarray(pc.list_flatten(index_table[name]))
                        for name in array_columns
                    }
                    loaded_key, search = shard_key, open_shard(arrays)
                elif shard_key == loaded_key:
                    for _, query_batch in keyed_batches:
                        yield from search(query_batch)

        tagged_queries = queries.withColumn("part", F.lit(_QUERY_PART_ID))
        combined = self.parts.unionByName(
            tagged_queries, allowMissingColumns=True
        ).repartitionById(self.count, "shard")
        limit_arrow_batch_size(queries.sparkSession)
        return combined.sortWithinPartitions(*_SHARD_KEY_COLUMNS).mapInArrow(
            search_shards, schema
        )


def _split_batches_by_shard(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Split batches wherever the shard or dimension changes, or the query rows begin."""
    for batch in batches:
        shard, dimension, part = (batch[name].to_numpy() for name in _SHARD_KEY_COLUMNS)
        for start, length in zip(*find_runs(shard, dimension, part == _QUERY_PART_ID)):
            yield (
                shard[start],
                dimension[start],
                part[start] == _QUERY_PART_ID,
            ), batch.slice(start, length)
