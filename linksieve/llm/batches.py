"""Helpers for running Python functions on executors over size-limited Arrow batches."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linksieve.operators.columns import quoted
from linksieve.session import compute_task_count

# A batch's word arrays use about 30 times its size in memory, so Spark's default of 64 MiB is too large.
BATCH_BYTES = 4 * 1024 * 1024
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to :data:`BATCH_BYTES` unless the session already sets a limit. Does not affect results."""
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, str(BATCH_BYTES))


def coalesce_by_size(df: DataFrame, total_bytes: float) -> DataFrame:
    """Coalesce the small partitions left by a filter, without a shuffle. Python tasks are expensive to start."""
    return df.coalesce(
        compute_task_count(
            df.sparkSession, math.ceil(total_bytes), range(1, 4 * BATCH_BYTES)
        )
    )


def encode_utf8(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Return each text as UTF-8 bytes. Nulls become empty bytes."""
    return (
        texts.cast(pa.large_binary())
        .fill_null(b"")
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def map_batches(
    df: DataFrame, func: Callable[..., Iterable[pa.RecordBatch]], schema: str
) -> DataFrame:
    """Call ``func`` with the columns of each Arrow batch of ``df`` and return the batches it yields as a DataFrame."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches, BATCH_BYTES // 2):
            yield from func(*batch.columns)

    limit_arrow_batch_size(df.sparkSession)
    return df.toDF(*(f"input_{index}" for index in range(len(df.columns)))).mapInArrow(
        process_partition, schema
    )


def append_computed_columns(
    df: DataFrame,
    func: Callable[..., pa.StructArray],
    inputs: Iterable[Column | str],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to ``inputs`` as an Arrow UDF and append the resulting struct fields as columns.

    All other columns stay in the JVM. Each field replaces any existing column with the same name.
    """
    limit_arrow_batch_size(df.sparkSession)
    struct_type = StructType.fromDDL(schema)
    # Mark the UDF as nondeterministic, or Spark would re-evaluate it for every filter on its result.
    udf_result = F.arrow_udf(
        lambda *columns: func(*columns), struct_type
    ).asNondeterministic()(*inputs)
    temp_column = unique_column_name(df, "computed")
    new_columns = {name: F.col(temp_column)[name] for name in struct_type.names}
    return with_columns(df.withColumn(temp_column, udf_result), new_columns).drop(
        temp_column
    )


def with_columns(df: DataFrame, new_columns: Mapping[str, Column]) -> DataFrame:
    """Append ``new_columns``, dropping existing columns whose lowercased name matches one of them."""
    retained_columns = [
        quoted(name) for name in df.columns if name.lower() not in new_columns
    ]
    return df.select(
        *retained_columns, *(column.alias(name) for name, column in new_columns.items())
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def coalesce_batches(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate batches until they reach ``min_bytes``. Spark's row limit makes batches of narrow rows small."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(buffered.nbytes for buffered in buffer) >= min_bytes:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)
