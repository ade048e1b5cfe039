"""Reproducible dataset splits with exact sizes.

Rows are ordered by a seeded hash of their ID, so the assignment is independent of input order,
file layout and partition count. The ID columns must uniquely identify a row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linksieve.operators.columns import append_features
from linksieve.session import get_shuffle_partitions

SEED = 42


def stratified_split(
    df: DataFrame, id_columns: Sequence[str], train_percent: int = 70, seed: int = SEED
) -> DataFrame:
    """Add ``split``: 'train' for ``train_percent`` of each label, then 'validation' and 'test' for half of the rest each."""
    position = F.col("_position")
    stratum_size = F.col("_stratum_size")
    train_size = _floor_div(stratum_size * train_percent, 100)
    validation_size = _floor_div(stratum_size - train_size, 2)
    split = (
        F.when(position < train_size, "train")
        .when(position < train_size + validation_size, "validation")
        .otherwise("test")
    )
    return append_features(
        _with_shuffled_position(df, id_columns, F.col("label"), "stratified", seed),
        {"split": split},
        df.columns,
    )


def holdout_split(
    df: DataFrame, id_columns: Sequence[str], train_percent: int = 30, seed: int = SEED
) -> DataFrame:
    """Add an unstratified ``split``: 'train' for ``train_percent`` of all rows and 'test' for the rest."""
    is_train = F.col("_position") < _floor_div(
        F.col("_stratum_size") * train_percent, 100
    )
    split = F.when(is_train, "train").otherwise("test")
    return append_features(
        _with_shuffled_position(df, id_columns, F.lit(0), "holdout", seed),
        {"split": split},
        df.columns,
    )


def stratified_folds(
    df: DataFrame, id_columns: Sequence[str], num_folds: int, seed: int = SEED
) -> DataFrame:
    """Add ``fold``, assigned round-robin so that fold sizes differ by at most one within each label."""
    fold = (F.col("_position") % num_folds).cast("int")
    return append_features(
        _with_shuffled_position(df, id_columns, F.col("label"), "folds", seed),
        {"fold": fold},
        df.columns,
    )


def sample_rows(
    df: DataFrame,
    id_columns: Sequence[str],
    sample_size: int,
    salt: str,
    seed: int = SEED,
) -> DataFrame:
    """Return a uniform sample of at most ``sample_size`` rows. Different salts give independent samples."""
    return df.orderBy(seeded_hash(id_columns, salt, seed), *id_columns).limit(
        sample_size
    )


def seeded_hash(id_columns: Sequence[str], salt: str, seed: int = SEED) -> Column:
    """Return a deterministic 64-bit hash of the seed, salt and ID columns."""
    return F.xxhash64(F.lit(seed), F.lit(salt), *id_columns)


def _with_shuffled_position(
    df: DataFrame, id_columns: Sequence[str], stratum: Column, salt: str, seed: int
) -> DataFrame:
    """Add ``_position``, each row's zero-based rank by hash within its stratum, and ``_stratum_size``.

    A window over a whole stratum would run in a single task. Instead, rows are bucketed evenly by the
    hash's leading bits and ranked within each bucket, then offset by the cumulative bucket counts.
    """
    row_hash = seeded_hash(id_columns, salt, seed)
    bucket_bits = get_shuffle_partitions(df.sparkSession).bit_length() + 2
    bucketed_df = df.withColumns(
        {
            "_stratum": F.array(stratum),
            "_bucket": F.shiftright(row_hash, 64 - bucket_bits),
        }
    )
    bucket_size = F.col("count")
    stratum_window = Window.partitionBy("_stratum")
    bucket_sizes_df = bucketed_df.groupBy("_stratum", "_bucket").count()
    offsets_df = bucket_sizes_df.select(
        "_stratum",
        "_bucket",
        (
            F.sum(bucket_size).over(stratum_window.orderBy("_bucket")) - bucket_size
        ).alias("_offset"),
        F.sum(bucket_size).over(stratum_window).alias("_stratum_size"),
    )
    rank = F.row_number().over(
        Window.partitionBy("_stratum", "_bucket").orderBy(row_hash, *id_columns)
    )
    return bucketed_df.join(offsets_df, ["_stratum", "_bucket"]).withColumn(
        "_position", F.col("_offset") + rank - 1
    )


def _floor_div(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))
