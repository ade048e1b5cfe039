"""Exact row numbering, running totals and deduplication without moving a table or large group to one partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linksieve.operators.columns import constant_array, quoted, select_columns
from linksieve.operators.joins import hot_keys, join_lookup
from linksieve.operators.sizing import fits_broadcast, text_bytes
from linksieve.scratch import materialize, store


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the greatest ``order_by`` values.

    Uses an aggregate instead of a window, so each task shuffles at most one row per hot key.
    """
    values = F.struct(*(quoted(name) for name in df.columns if name not in keys))
    latest_df = df.groupBy(*keys).agg(
        F.max_by(values, F.struct(*order_by)).alias("_winner")
    )
    return select_columns(latest_df.select(*keys, "_winner.*"), df.columns)


def number_rows(df: DataFrame, order_by: Sequence[str], output_col: str) -> DataFrame:
    """Add a zero-based global row number. ``order_by`` must define a total order.

    Rows are range-partitioned, then sorted and numbered within each partition. Per-partition row
    counts give the global offsets. The sorted rows are checkpointed so that row numbers are stable
    across task retries.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    sorted_df = materialize(
        sorted_df.withColumns(
            {
                "_range": F.spark_partition_id(),
                output_col: F.monotonically_increasing_id(),
            }
        )
    )
    stats = sorted(
        sorted_df.groupBy("_range")
        .agg(F.count("*").alias("size"), F.min(output_col).alias("first"))
        .collect()
    )
    offsets = [0] * (stats[-1]["_range"] + 1 if stats else 1)
    for partition, start in zip(
        stats, accumulate((row["size"] for row in stats), initial=0)
    ):
        offsets[partition["_range"]] = start - partition["first"]
    offset = F.get(constant_array(offsets, "bigint"), "_range")
    return sorted_df.withColumn(output_col, F.col(output_col) + offset).drop("_range")


def with_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    sum_cols: Sequence[str],
) -> DataFrame:
    """Add a per-group running total (``<col>_so_far``) and group total (``<col>_in_all``) for each of ``sum_cols``.

    Rows are range-partitioned and summed within each partition, then offset by per-partition group subtotals, so
    groups can be arbitrarily large. Null values count as 0. The ``group_by`` columns must be non-null.
    """
    ranged_df = materialize(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    ranged_df = ranged_df.fillna(0, list(sum_cols))
    range_keys = [*group_by, "_range"]
    group_window = Window.partitionBy(*group_by)
    offsets, running_totals = {}, {}
    for name in sum_cols:
        offsets[f"{name}_so_far"] = F.sum(name).over(
            group_window.orderBy("_range")
        ) - F.col(name)
        offsets[f"{name}_in_all"] = F.sum(name).over(group_window)
        running_window = (
            Window.partitionBy(*range_keys)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        running_totals[f"{name}_so_far"] = F.col(f"{name}_so_far") + F.sum(name).over(
            running_window
        )
    subtotals_df = ranged_df.groupBy(*range_keys).agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )
    return (
        ranged_df.join(subtotals_df.withColumns(offsets).drop(*sum_cols), range_keys)
        .withColumns(running_totals)
        .drop("_range")
    )


def number_in_groups(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
    hot: Sequence[int] | None = None,
) -> DataFrame:
    """Add a one-based row number within each group. The ``group_by`` columns must be non-null.

    Skewed groups are range-partitioned across tasks; the rest use a plain window. ``hot`` holds the skewed key
    hashes from :func:`hot_keys` and is computed if omitted. It affects only load balancing, not the result.
    """
    hot = hot_keys(df, group_by) if hot is None else hot
    row_number = (
        F.row_number()
        .over(Window.partitionBy(*group_by).orderBy(*order_by))
        .cast("bigint")
    )
    if not hot:
        return df.withColumn(output_col, row_number)
    is_hot = F.xxhash64(*group_by).isin(list(hot))
    running_counts_df = with_running_totals(
        df.filter(is_hot).withColumn("_row", F.lit(1)), group_by, order_by, ["_row"]
    )
    hot_df = select_columns(
        running_counts_df.withColumn(output_col, F.col("_row_so_far")),
        [*df.columns, output_col],
    )
    return df.filter(~is_hot).withColumn(output_col, row_number).union(hot_df)


def number_in_file_order(
    scan_df: DataFrame, columns: Sequence[Column], output_col: str
) -> DataFrame:
    """Select a one-based row number, ordered by file path and position in the file, followed by ``columns``.

    Rows within a file split are already ordered, so they need no sort or shuffle: per-split row counts give the
    offsets. The rows are materialized first so that row numbers are stable across task retries.
    """
    split = F.struct("_metadata.file_path", "_metadata.file_block_start").alias(
        "_split"
    )
    df = store(
        scan_df.select(
            split, F.monotonically_increasing_id().alias(output_col), *columns
        ),
        "numbered",
    )
    splits_df = df.groupBy("_split").agg(
        F.count("*").alias("size"), F.max(output_col).alias("last")
    )
    cumulative_count = F.sum("size").over(
        Window.partitionBy(F.lit(0)).orderBy("_split")
    )
    offsets_df = splits_df.select(
        "_split", (cumulative_count - F.col("last")).alias("_shift")
    )
    if fits_broadcast(splits_df.agg(text_bytes("_split.file_path")).first()[0]):
        joined_df = join_lookup(df, F.broadcast(offsets_df), ["_split"], hot=())
    else:
        joined_df = join_lookup(df, offsets_df, ["_split"])
    return joined_df.withColumn(output_col, F.col(output_col) + F.col("_shift")).drop(
        "_split", "_shift"
    )
