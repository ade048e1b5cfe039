"""Size estimates for broadcast and repartitioning decisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linksieve.session import compute_task_count

MAX_BROADCAST_BYTES = 32 * 1024 * 1024
_ROW_OVERHEAD_BYTES = 64

# Spark's default minimum file split size.
SMALLEST_SPLIT_BYTES = 4 * 1024 * 1024
_MIN_SPREAD_BYTES = 256 * 1024
_MAX_PARTITION_BYTES = 32 * 1024 * 1024


def text_bytes(text: Column | str) -> Column:
    """Return an aggregate expression estimating the size in bytes of a hash table keyed by ``text``."""
    return F.coalesce(F.sum(F.octet_length(text) + _ROW_OVERHEAD_BYTES), F.lit(0))


def text_bytes_by_group(rows: DataFrame, group_col: Column | str, text: str) -> dict:
    """Collect the :func:`text_bytes` estimate per group. ``group_col`` should have low cardinality."""
    return dict(
        (rows.coalesce(1) if fits_single_partition(rows) else rows)
        .groupBy(group_col)
        .agg(text_bytes(text))
        .collect()
    )


def fits_broadcast(size_bytes: int) -> bool:
    """Return whether a size estimated with :func:`text_bytes` is within the broadcast threshold."""
    return size_bytes <= MAX_BROADCAST_BYTES


def fits_single_partition(rows: DataFrame) -> bool:
    """Return whether the DataFrame's total input is small enough for Spark to read as a single split."""
    return _input_bytes(rows) < SMALLEST_SPLIT_BYTES


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a DataFrame that has too few splits to use all cores, ahead of expensive per-row work.

    Large and streaming inputs are returned unchanged, as are inputs too small to justify the extra shuffle.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    should_repartition = (
        not rows.isStreaming
        and _MIN_SPREAD_BYTES
        <= _input_bytes(rows)
        < SMALLEST_SPLIT_BYTES * parallelism / 2
    )
    return rows.repartition(parallelism) if should_repartition else rows


def repartition_by_size(rows: DataFrame) -> DataFrame:
    """Repartition data read from non-splittable files, choosing the partition count from the input size."""
    num_partitions = compute_task_count(
        rows.sparkSession,
        _input_bytes(rows),
        range(_MIN_SPREAD_BYTES, _MAX_PARTITION_BYTES),
    )
    return rows.repartition(num_partitions) if num_partitions > 1 else rows


def _input_bytes(rows: DataFrame) -> int:
    """Return the total size of the DataFrame's sources from logical plan statistics, without running a job."""
    leaf_nodes = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaf_nodes.apply(i).stats().sizeInBytes()))
        for i in range(leaf_nodes.size())
    )
