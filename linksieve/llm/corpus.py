"""Shared preprocessing for operators that compare documents: ID deduplication, corpus size and hot key detection."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linksieve.llm.batches import map_batches, unique_column_name, encode_utf8
from linksieve.operators.columns import quoted, select_columns
from linksieve.scratch import workspace
from linksieve.session import get_shuffle_partitions

# Any key outside the 2^20 most frequent accounts for less than a millionth of all key occurrences.
MAX_HOT_KEYS = 2**20
_SAMPLING_INTERVAL = 100
_MIN_SAMPLE_COUNT = 3


@dataclass(frozen=True)
class Corpus:
    """Documents deduplicated by ``doc_id``, along with the total size of the input text in bytes."""

    rows: DataFrame
    text_bytes: int

    @classmethod
    def of(cls, documents: DataFrame) -> Corpus:
        """Build a corpus, deduplicating by ``doc_id`` and keeping the row whose text sorts last."""
        id_stats_df = documents.groupBy("doc_id").agg(
            F.count("doc_id").alias("rows"),
            F.sum(F.octet_length("text")).alias("bytes"),
        )
        max_rows_per_id, text_bytes = id_stats_df.agg(
            F.max("rows"), F.sum("bytes")
        ).first()
        return cls(
            _deduplicate_by_id(documents) if (max_rows_per_id or 0) > 1 else documents,
            text_bytes or 0,
        )

    @property
    def texts(self) -> DataFrame:
        """The ``doc_id`` and ``text`` columns of the documents with a non-null ID."""
        return self.rows.where(F.col("doc_id").isNotNull()).select(
            F.col("doc_id").cast("bigint"), "text"
        )

    def buckets(self, text_bytes_per_bucket: float) -> int:
        """Return the bucket count needed to meet the target size, with at least two buckets per shuffle partition."""
        return max(
            math.ceil(self.text_bytes / text_bytes_per_bucket),
            2 * get_shuffle_partitions(self.rows.sparkSession),
        )

    def hot_keys(self, extract_keys: Callable[[list[bytes]], np.ndarray]) -> pd.Index:
        """Return the most frequent keys in a sample of the texts as signed 64-bit integers, most frequent first.

        Operators use these only to mitigate shuffle skew, so the choice of keys does not affect results.
        """

        def count_keys(texts: pa.Array) -> Iterator[pa.RecordBatch]:
            keys, counts = np.unique(
                extract_keys(encode_utf8(texts)), return_counts=True
            )
            yield pa.record_batch({"key": keys.view(np.int64), "sightings": counts})

        sample_df = self.texts.where(
            F.pmod(F.xxhash64("doc_id"), F.lit(_SAMPLING_INTERVAL)) == 0
        ).select("text")
        by_key = map_batches(
            sample_df, count_keys, "key bigint, sightings bigint"
        ).groupBy("key")
        counts_df = by_key.agg(F.sum("sightings").alias("sightings")).where(
            F.col("sightings") >= _MIN_SAMPLE_COUNT
        )
        with workspace(self.rows.sparkSession, "hot-keys") as scratch:
            return get_most_frequent_keys(scratch.step(counts_df), MAX_HOT_KEYS)


def find_count_threshold(counts_df: DataFrame, count_col: str, limit: int) -> float:
    """Return the smallest value of ``count_col`` that at most ``limit`` rows meet or exceed, or infinity if none does.

    Collects a histogram to avoid a single-task sort: counts that sum to n have fewer than sqrt(2n) distinct values.
    """
    histogram = sorted(
        counts_df.groupBy(F.col(count_col).alias("value")).count().collect(),
        reverse=True,
    )
    cumulative_counts = zip(
        histogram, accumulate(num_rows for _, num_rows in histogram)
    )
    return min(
        (value for (value, _), num_rows in cumulative_counts if num_rows <= limit),
        default=math.inf,
    )


def get_most_frequent_keys(counts_df: DataFrame, limit: int) -> pd.Index:
    """Return at most ``limit`` keys from a materialised (key, count) DataFrame, most frequent first."""
    key_col, count_col = counts_df.columns
    top_keys = counts_df.where(
        F.col(count_col) >= find_count_threshold(counts_df, count_col, limit)
    ).toArrow()
    return pd.Index(
        top_keys.sort_by([(count_col, "descending"), (key_col, "ascending")])[
            key_col
        ].to_numpy()
    )


def _deduplicate_by_id(documents: DataFrame) -> DataFrame:
    row_col = unique_column_name(documents, "row")
    max_text_row = F.max_by(
        F.struct(*map(quoted, documents.columns)), F.struct("text")
    ).alias(row_col)
    deduped_df = (
        documents.where(F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(max_text_row)
        .select(f"{row_col}.*")
    )
    return select_columns(deduped_df, documents.columns).union(
        documents.where(F.col("doc_id").isNull())
    )
