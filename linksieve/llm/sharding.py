"""Assign documents to shards balanced by bytes, tokens and rows, using vector bin packing (Panigrahy et al. 2011).

Identical texts form a group, whose demand is its fraction of the total bytes, tokens and rows. In descending order
of size, each group is assigned to the shard whose residual capacity has the highest dot product with that demand.

The few groups that are large relative to a shard are assigned first. The rest are hash-partitioned into lanes of
bounded size. Each lane runs in its own task and packs its groups into its share of the remaining shard capacity.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linksieve.llm.batches import unique_column_name, with_columns
from linksieve.operators.columns import constant_array, quoted
from linksieve.operators.joins import join_lookup
from linksieve.operators.ranking import number_rows
from linksieve.scratch import workspace

_LOAD_COLUMNS = ("bytes", "tokens", "rows")
# A group is large if it fills this fraction of a shard in any dimension, so there are at most 48 per shard.
_LARGE_GROUP_FRACTION = 1 / 16
MAX_SHARDS = 20_000
# Ridge regularisation that keeps the weights finite when all demands are collinear.
_RIDGE = 1e-3
# Dot products this close, relative to their terms, count as a tie, because rounding differs between processors.
_TIE_TOLERANCE = 1e-9


def assign_shards(
    documents: DataFrame,
    shards: int,
    tokens: Column | None = None,
    groups_per_lane: int = 20_000,
    cut_heavy_groups: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``text_key``, ``text_crc32``, ``size``, ``tokens``, ``shard`` and ``slot`` per input row.

    ``size`` is the text's UTF-8 length plus 8. ``tokens`` is the word count unless an expression is given. Slots
    are contiguous from 0 within each shard and shuffled by a hash of the id. Bytes take priority: a group exceeds a
    shard's byte capacity only if it fits nowhere. Identical texts are co-located. A group larger than a shard gets a
    dedicated one, and the other shards are balanced. With ``cut_heavy_groups`` it is instead split by id into pieces
    that are assigned like groups.

    Null text is treated as empty, and null tokens as 0. Duplicate rows and rows with a null id each get a slot.
    Ties go to the lower shard, a text larger than a shard is not split, other columns are ignored, and empty input
    returns empty output. The result does not depend on how the input is partitioned.
    """
    if not 1 <= shards <= MAX_SHARDS:
        raise ValueError(f"There must be between 1 and {MAX_SHARDS} shards")
    text = F.coalesce("text", F.lit(""))
    tokens = F.regexp_count(text, F.lit(r"\S+")) if tokens is None else tokens
    doc_stats = documents.select(
        "doc_id",
        _text_key(text).alias("text_key"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        (F.octet_length(text).cast("bigint") + 8).alias("size"),
        F.coalesce(tokens.cast("bigint"), F.lit(0)).alias("tokens"),
    )
    with workspace(documents.sparkSession, "shards") as scratch:
        rows = scratch.step(doc_stats)
        groups = scratch.step(_aggregate_loads(rows, "text_key"))
        group_count, *totals = groups.agg(
            F.count("*"), *map(F.sum, _LOAD_COLUMNS)
        ).first()
        totals = np.array([total or 1 for total in totals], float)

        rows = rows.withColumn(
            "piece",
            (
                _group_split_index(groups, totals, shards)
                if cut_heavy_groups
                else F.lit(0).cast("bigint")
            ),
        )
        groups = scratch.step(_aggregate_loads(rows, "text_key", "piece"))
        # Each lane needs many groups per shard to fill its share of the capacity evenly.
        num_lanes = max(math.ceil(group_count / max(groups_per_lane, 50 * shards)), 1)
        assigned = join_lookup(
            rows,
            _assign_groups_to_shards(groups, totals, shards, num_lanes),
            ["text_key", "piece"],
        ).drop("piece")
        return scratch.result(_with_slots(scratch.step(assigned), shards))


def write_shards(documents: DataFrame, assignment: DataFrame, location: str) -> None:
    """Write the documents with their ``slot`` as Parquet, partitioned into ``shard=<n>`` and sorted by slot.

    Multiple tasks may write files for the same shard. Rows with the same id and text are matched to their slots in
    order of a hash of their other columns.
    """
    key_col, occurrence_col, position_col = (
        unique_column_name(documents, name) for name in ("row_key", "copy", "place")
    )
    text_key = _text_key(F.coalesce("text", F.lit(""))).alias("text_key")
    tiebreaker = F.xxhash64(
        F.to_json(
            F.struct(*(quoted(name) for name in documents.columns if name != "text"))
        )
    )
    keyed = documents.withColumn(key_col, F.struct("doc_id", text_key))
    keyed = keyed.withColumn(
        occurrence_col,
        F.row_number().over(Window.partitionBy(key_col).orderBy(tiebreaker)),
    )
    positions = assignment.select(
        F.struct("doc_id", "text_key").alias(key_col),
        F.struct("shard", "slot").alias(position_col),
    )
    positions = positions.withColumn(
        occurrence_col,
        F.row_number().over(Window.partitionBy(key_col).orderBy(position_col)),
    )
    rows = with_columns(
        keyed.join(positions, [key_col, occurrence_col]),
        {name: F.col(position_col)[name] for name in ("shard", "slot")},
    )
    ordered = (
        rows.drop(key_col, occurrence_col, position_col)
        .repartitionByRange("shard", "slot")
        .sortWithinPartitions("shard", "slot")
    )
    ordered.write.partitionBy("shard").parquet(location)


def pack(demands: np.ndarray, capacity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Assign each row of ``demands`` to a bin, and return the bin indices and the residual ``capacity``.

    A bin is eligible if it has room for the demand's column 0. If none does, those with the most room are eligible.
    The dot product is weighted by the inverse second moments of the remaining demands. This penalises imbalances
    that they are least able to correct, and balances row counts about ten times better than equal weights.
    """
    order = np.argsort(-demands.sum(axis=1), kind="stable")
    demands = demands[order]
    remaining_moments = np.cumsum(
        (demands[:, :, None] * demands[:, None, :])[::-1], axis=0
    )[::-1]
    remaining_moments += (
        _RIDGE
        * np.trace(remaining_moments, axis1=1, axis2=2)[:, None, None]
        * np.eye(demands.shape[1])
    )
    weighted = np.linalg.solve(remaining_moments, demands[:, :, None])[:, :, 0]

    residual = capacity.copy()
    bins = np.empty(len(demands), np.int32)
    primary_residual = residual[:, 0]
    for item, demand, direction in zip(order, demands, weighted):
        fits = primary_residual >= min(demand[0], primary_residual.max())
        products = np.where(fits, residual @ direction, -np.inf)
        best = products.argmax()
        bins[item] = np.argmax(
            products
            >= products[best]
            - _TIE_TOLERANCE * np.abs(residual[best] * direction).sum()
        )
        residual[bins[item]] -= demand
    return bins, residual


def _text_key(text: Column) -> Column:
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def _aggregate_loads(rows: DataFrame, *keys: str) -> DataFrame:
    return (
        rows.groupBy(*keys)
        .agg(F.sum("size"), F.sum("tokens"), F.count("*"))
        .toDF(*keys, *_LOAD_COLUMNS)
    )


def _group_split_index(groups: DataFrame, totals: np.ndarray, shards: int) -> Column:
    """Return each row's split index within its group. The collected oversized groups number fewer than ``shards``."""
    oversized = groups.filter(F.col("bytes") > totals[0] / shards)
    keys = [row.text_key for row in oversized.collect()]
    num_splits = round(shards / _LARGE_GROUP_FRACTION)
    return F.when(
        F.col("text_key").isin(keys), F.pmod(F.xxhash64("doc_id"), F.lit(num_splits))
    ).otherwise(0)


def _assign_groups_to_shards(
    groups: DataFrame, totals: np.ndarray, shards: int, num_lanes: int
) -> DataFrame:
    """Return ``text_key``, ``piece`` and the assigned ``shard`` for every group."""
    schema = "text_key binary, piece bigint, shard int"

    def get_keys_and_demands(table: pa.Table) -> tuple[pa.Table, np.ndarray]:
        table = table.sort_by([("text_key", "ascending"), ("piece", "ascending")])
        return (
            table.select(["text_key", "piece"]),
            np.column_stack([table[name] for name in _LOAD_COLUMNS]) / totals,
        )

    largest_share = F.greatest(
        *(F.col(name) / total for name, total in zip(_LOAD_COLUMNS, totals))
    )
    is_large = largest_share >= _LARGE_GROUP_FRACTION / shards
    large_keys, demands = get_keys_and_demands(groups.filter(is_large).toArrow())
    bins, residual = pack(demands, np.full((shards, len(_LOAD_COLUMNS)), 1 / shards))
    fill_fractions = _compute_fill_fractions(1 / shards - residual)

    def pack_lane(lane: pa.Table) -> pa.Table:
        keys, lane_demands = get_keys_and_demands(lane)
        return keys.append_column(
            "shard",
            pa.array(pack(lane_demands, fill_fractions * lane_demands.sum(axis=0))[0]),
        )

    small_groups = groups.filter(~is_large).withColumn(
        "lane", F.pmod(F.xxhash64("text_key", "piece"), F.lit(num_lanes))
    )
    large_assignments = groups.sparkSession.createDataFrame(
        large_keys.append_column("shard", pa.array(bins)), schema
    )
    return (
        small_groups.groupBy("lane")
        .applyInArrow(pack_lane, schema)
        .union(large_assignments)
    )


def _compute_fill_fractions(loads: np.ndarray) -> np.ndarray:
    """Return each shard's fraction of the unassigned load, using water-filling to balance the least-loaded shards.

    A shard that needs no more bytes gets no load in the other dimensions either.
    """

    def water_fill(shard_loads: np.ndarray, amount: float) -> np.ndarray:
        level = (
            (np.sort(shard_loads).cumsum() + amount)
            / np.arange(1, len(shard_loads) + 1)
        ).min()
        return np.maximum(level - shard_loads, 0)

    # The lower bound avoids division by zero when a dimension has no unassigned load.
    remaining = np.maximum(1 - loads.sum(axis=0), 1e-9)
    allocations = np.zeros_like(loads)
    needs_bytes = water_fill(loads[:, 0], remaining[0]) > 0
    allocations[needs_bytes] = np.column_stack(
        [
            water_fill(shard_loads, amount)
            for shard_loads, amount in zip(loads[needs_bytes].T, remaining)
        ]
    )
    return allocations / allocations.sum(axis=0)


def _with_slots(assigned: DataFrame, shards: int) -> DataFrame:
    counts = dict(assigned.groupBy("shard").count().collect())
    shard_offsets = np.cumsum(
        [0, *(counts.get(shard, 0) for shard in range(shards))]
    ).tolist()
    hashed = assigned.withColumn("draw", F.xxhash64("doc_id", "text_key"))
    numbered = number_rows(hashed, ["shard", "draw", "doc_id"], "slot").drop("draw")
    return numbered.withColumn(
        "slot", F.col("slot") - F.get(constant_array(shard_offsets, "bigint"), "shard")
    )
