"""Salted joins that handle data skew when one URL, host or domain accounts for a large share of the rows."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linksieve.operators.columns import quoted, select_columns
from linksieve.operators.sizing import fits_single_partition, repartition_if_small
from linksieve.session import get_shuffle_partitions

# Any key outside the 1,000 most frequent accounts for less than 0.1% of the rows and is joined
# without salting.
_MIN_HOT_ROWS = 2000
_MAX_HOT_KEYS = 1000
_SAMPLE_FRACTION = 0.01

AddKeys = Callable[[DataFrame], DataFrame]


def hot_keys(
    rows: DataFrame, *key_sets: Sequence[str], add_keys: AddKeys | None = None
) -> list[int]:
    """Return hashes of the most frequent values of each set of key columns, estimated from one sample.

    ``add_keys`` derives key columns on the sample only. Null keys are counted too, since they also
    shuffle to a single task. The result is empty for streaming input, which cannot be sampled, and
    for input that fits in a single partition.
    """
    if rows.isStreaming or fits_single_partition(rows):
        return []
    sample_df = rows.sample(_SAMPLE_FRACTION, seed=0)
    key_hashes = F.explode(F.array(*(F.xxhash64(*keys) for keys in key_sets))).alias(
        "key_hash"
    )
    counts_df = (
        (add_keys(sample_df) if add_keys else sample_df)
        .select(key_hashes)
        .groupBy("key_hash")
        .count()
    )
    return _collect_hot_key_hashes(
        counts_df, F.col("key_hash"), F.col("count") / _SAMPLE_FRACTION
    )


def hot_keys_from_counts(
    counts_df: DataFrame, keys: Sequence[str], rows: Column
) -> list[int]:
    """Return hot key hashes like :func:`hot_keys`, using the precomputed per-key counts in ``rows``."""
    return _collect_hot_key_hashes(counts_df, F.xxhash64(*keys), rows)


def join_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    hot: Sequence[int] | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup table with one row per key, salting hot keys to avoid skew.

    The lookup row of each hot key is replicated once per salt value. ``hot`` is the result of
    :func:`hot_keys` and is computed here if omitted; pass ``()`` to skip salting when the keys of
    ``rows`` rarely repeat. It affects only partitioning, never the result. The join keys must have
    the same types on both sides. The column order of ``rows`` is preserved.
    """
    on = list(on)
    hot = hot_keys(rows, on) if hot is None else hot
    if hot:
        num_salts = get_shuffle_partitions(rows.sparkSession)
        is_hot = F.xxhash64(*on).isin(list(hot))
        salt = F.when(
            is_hot, F.pmod(_retry_safe_salt(rows), F.lit(num_salts)).cast("int")
        ).otherwise(0)
        lookup_salts = F.explode(
            F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
        )
        joined_df = rows.withColumn("_salt", salt).join(
            lookup_df.withColumn("_salt", lookup_salts), [*on, "_salt"], how
        )
    else:
        joined_df = rows.join(lookup_df, on, how)
    added_columns = [
        name
        for name in joined_df.columns
        if name not in rows.columns and name != "_salt"
    ]
    return select_columns(joined_df, [*rows.columns, *added_columns])


def join_lookups(
    rows: DataFrame, add_keys: AddKeys, lookups: Mapping[tuple[str, ...], DataFrame]
) -> DataFrame:
    """Derive join keys and left-join several lookup tables in order, sampling once for all hot keys.

    ``lookups`` maps join key columns to a table whose leading columns match them by position. The
    key columns are dropped after their join.
    """
    hot = hot_keys(rows, *lookups, add_keys=add_keys)
    joined_df = add_keys(repartition_if_small(rows))
    for on, lookup_df in lookups.items():
        joined_df = join_lookup(
            joined_df, lookup_df.toDF(*on, *lookup_df.columns[len(on) :]), on, hot=hot
        ).drop(*on)
    return joined_df


def _collect_hot_key_hashes(
    counts_df: DataFrame, key_hash: Column, rows: Column
) -> list[int]:
    hot_df = counts_df.select(key_hash.alias("key_hash"), rows.alias("rows")).filter(
        F.col("rows") >= _MIN_HOT_ROWS
    )
    return sorted(
        row.key_hash
        for row in hot_df.orderBy(F.desc("rows")).limit(_MAX_HOT_KEYS).collect()
    )


def _retry_safe_salt(rows: DataFrame) -> Column:
    """Return a salt that is stable across task retries and also spreads duplicates from different partitions."""
    hashable_columns = [
        quoted(name)
        for name, dtype in rows.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    return F.xxhash64(F.spark_partition_id(), *hashable_columns)
