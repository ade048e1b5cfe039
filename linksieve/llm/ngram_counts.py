"""Sharded n-gram counting, partitioned so that each shard can be smoothed independently.

N-grams are partitioned by their pivot word. This co-locates each context and suffix of two or more words in one shard,
where it is aggregated without a further shuffle. To handle skew, the n-grams of hot pivots are instead spread across
dedicated shards. Counts that span shards, namely those of hot pivots and unigrams, are summed by key and the totals
are sent back to each shard.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linksieve.llm.arrays import hash_to_bucket, mix64
from linksieve.llm.batches import coalesce_by_size, map_batches, encode_utf8
from linksieve.llm.blocks import BLOCK_SCHEMA, Exchange
from linksieve.llm.bucketed import BucketedTable
from linksieve.llm.corpus import MAX_HOT_KEYS
from linksieve.llm.ngrams import (
    BEGIN,
    KeyGroups,
    NgramLevel,
    assign_key_shards,
    compute_keys_by_length,
    extract_ngrams,
)
from linksieve.llm.words import WHITESPACE_SPLIT_TABLE, WordBatch
from linksieve.scratch import workspace
from linksieve.session import get_shuffle_partitions

_COUNTS_SCHEMA = "bucket int, ngrams binary"
# Smoothing a shard takes about sixty times this much memory.
_SHARD_TEXT_BYTES = 2 * 1024 * 1024
_MIN_PASS_TEXT_BYTES = 32 * 1024 * 1024
_SAMPLE_FRACTION = 0.01
_MIN_SAMPLE_COUNT = 3
# Maximum number of sums stored per context or suffix.
_NUM_SUM_FIELDS = 5


@dataclass(frozen=True)
class Sharding:
    """A skew-aware partitioning of n-grams into ``count`` shards.

    The first ``whole`` shards are partitioned by pivot, and the rest hold the n-grams of the ``hot`` pivots.
    """

    order: int
    min_count: int
    whole: int
    count: int
    hot: np.ndarray

    @classmethod
    def plan(
        cls, texts: DataFrame, order: int, min_count: int, shards: int
    ) -> Sharding:
        """Plan the shards, treating a pivot as hot if it would fill over half a shard based on a sample of the texts.

        The choice of hot pivots does not affect the resulting counts.
        """

        def count_pivots(batch: pa.Array) -> Iterator[pa.RecordBatch]:
            pivots, counts = np.unique(
                _get_pivots(_extract_predicted_ngrams(batch, order)), return_counts=True
            )
            yield pa.record_batch({"pivot": pivots, "n": counts})

        partial_counts_df = map_batches(
            texts.sample(_SAMPLE_FRACTION, seed=0),
            count_pivots,
            "pivot bigint, n bigint",
        )
        # The first row of the sorted rollup is the grand total.
        pivot_counts_df = (
            partial_counts_df.rollup("pivot")
            .agg(F.sum("n").alias("n"))
            .orderBy(F.desc("n"), "pivot")
        )
        pivots, counts = (
            pivot_counts_df.limit(min(2 * shards, MAX_HOT_KEYS) + 1).toArrow().columns
        )
        fractions = counts.to_numpy()[1:] / counts.to_numpy()[:1]
        is_hot = (fractions > 0.5 / shards) & (
            counts.to_numpy()[1:] >= _MIN_SAMPLE_COUNT
        )
        num_hot_shards = math.ceil(fractions[is_hot].sum() * shards)
        num_regular_shards = max(shards - num_hot_shards, math.ceil(shards / 2))
        return cls(
            order,
            min_count,
            num_regular_shards,
            num_regular_shards + num_hot_shards,
            pivots[1:].to_numpy()[is_hot],
        )

    def shards_of(self, words: list[np.ndarray], keys: np.ndarray) -> np.ndarray:
        """Return the shard id of each n-gram."""
        shard_ids = assign_key_shards(_get_pivots(words), self.whole)
        is_hot = pd.Index(self.hot).get_indexer(_get_pivots(words)) >= 0
        shard_ids[is_hot] = self.whole + hash_to_bucket(
            mix64(keys[is_hot]), self.count - self.whole
        )
        return shard_ids

    def shared(self, shard: int, level: NgramLevel) -> list[KeyGroups]:
        """Return the key groups that may also occur in other shards, for a level of two or more words."""
        if shard >= self.whole:
            return [level.suffixes, level.contexts]
        return [level.suffixes] if len(level.words) == 2 else []

    def levels(
        self, shard_counts: pa.Table, totals: pa.Table, min_length: int
    ) -> list[NgramLevel]:
        """Build a shard's levels from the highest order down to ``min_length``.

        Cross-shard totals are applied to every level above ``min_length``.
        """
        counts, *words = np.frombuffer(
            shard_counts["ngrams"][0].as_buffer(), "<i8"
        ).reshape(1 + self.order, -1)
        levels = [
            NgramLevel(
                words, counts, counts, np.ones(len(counts), bool), self.min_count
            )
        ]
        for length in range(self.order, min_length, -1):
            positions, *total_columns = self.totals.numbers(
                totals.filter(totals["length"].to_numpy() == length)
            )
            sorted_totals = np.empty((len(total_columns), len(positions)), np.int64)
            sorted_totals[:, positions] = total_columns
            for groups in self.shared(shard_counts["bucket"][0].as_py(), levels[-1]):
                group_totals, sorted_totals = np.hsplit(
                    sorted_totals, [len(groups.keys)]
                )
                sort_idx = np.argsort(groups.keys)
                groups.is_owned[sort_idx], groups.sums[:, sort_idx] = (
                    group_totals[0],
                    group_totals[1 : 1 + len(groups.sums)],
                )
            levels.append(levels[-1].shorter())
        return levels

    @property
    def sightings(self) -> Exchange:
        """The exchange that shuffles each n-gram's partial count and words to its shard."""
        return Exchange.to(self.count, 1 + self.order)

    @property
    def parts(self) -> Exchange:
        """The exchange that shuffles each shared key, source shard, position and partial sums for aggregation."""
        return Exchange.to(self.count, 3 + _NUM_SUM_FIELDS)

    @property
    def totals(self) -> Exchange:
        """The exchange that returns each shared key's position, ownership flag and global sums to its source shard."""
        return Exchange.to(self.count, 2 + _NUM_SUM_FIELDS)


class NgramCounts(ExitStack):
    """Sharded n-gram counts of a corpus, persisted for the duration of a ``with`` block.

    Counting takes up to ``passes`` passes over the texts. Each counts a subset of the shards, limiting shuffle size.
    """

    def __init__(
        self, texts: DataFrame, order: int, min_count: int, passes: int
    ) -> None:
        super().__init__()
        text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        self._texts = coalesce_by_size(texts.select("text"), text_bytes)
        self._spark = texts.sparkSession
        num_shards = max(
            math.ceil(text_bytes / _SHARD_TEXT_BYTES),
            get_shuffle_partitions(self._spark),
        )
        self.sharding = Sharding.plan(self._texts, order, min_count, num_shards)
        self._passes = max(min(math.ceil(text_bytes / _MIN_PASS_TEXT_BYTES), passes), 1)
        self._stored: list[tuple[DataFrame, ExitStack]] = []
        self._totals = self._spark.createDataFrame(
            [], f"{BLOCK_SCHEMA}, length int"
        ).limit(0)

    def count(self) -> None:
        """Count the highest-order n-grams, then aggregate the cross-shard sums for each n-gram length."""
        sharding = self.sharding
        scratch = self.enter_context(workspace(self._spark, "ngram-totals"))
        for pass_idx in range(self._passes):
            pass_stack = self.enter_context(ExitStack())
            counts_dir = pass_stack.enter_context(
                workspace(self._spark, "ngram-counts")
            ).folder
            table = BucketedTable(
                self._spark,
                counts_dir,
                _COUNTS_SCHEMA,
                math.ceil(sharding.count / self._passes),
            )
            partial_counts_df = map_batches(
                self._texts,
                partial(_count_batch_ngrams, sharding, self._passes, pass_idx),
                BLOCK_SCHEMA,
            )
            by_shard = sharding.sightings.grouped(partial_counts_df)
            table.append(
                by_shard.applyInArrow(
                    lambda blocks: _count_shard(sharding, blocks), _COUNTS_SCHEMA
                )
            )
            self._stored.append((table.read(), pass_stack))

        for length in range(sharding.order, 1, -1):
            first_shard = sharding.whole if length > 2 else 0
            if first_shard < sharding.count:
                partial_sum_dfs = self._mapped(
                    partial(_emit_partial_sums, sharding),
                    BLOCK_SCHEMA,
                    length,
                    first_shard,
                )
                by_key = sharding.parts.grouped(
                    reduce(DataFrame.union, partial_sum_dfs)
                )
                totals_df = by_key.applyInArrow(
                    lambda blocks: _merge_partial_sums(sharding, blocks), BLOCK_SCHEMA
                )
                self._totals = self._totals.union(
                    scratch.step(totals_df).withColumn("length", F.lit(length))
                )

    def map(
        self, func: Callable[[list[NgramLevel]], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each shard's levels, ordered from the highest order to unigrams, and union the results."""
        return reduce(
            DataFrame.union, self._mapped(lambda _, levels: func(levels), schema)
        )

    def drain(
        self, func: Callable[[list[NgramLevel]], pa.Table], schema: str
    ) -> Iterator[DataFrame]:
        """Like :meth:`map`, but yield one DataFrame per pass. Advancing deletes the previous pass's counts."""
        for df, (_, pass_stack) in zip(
            self._mapped(lambda _, levels: func(levels), schema), self._stored
        ):
            yield df
            pass_stack.close()

    def _mapped(
        self, func: Callable, schema: str, min_length: int = 1, first_shard: int = 0
    ) -> Iterator[DataFrame]:
        sharding = self.sharding
        shard_col = F.col("bucket")

        def process_shard(shard_counts: pa.Table, totals: pa.Table) -> pa.Table:
            return func(
                shard_counts["bucket"][0].as_py(),
                sharding.levels(shard_counts, totals, min_length),
            )

        for pass_idx, (counts_df, _) in enumerate(self._stored):
            grouped_totals = self._totals.where(
                shard_col % self._passes == pass_idx
            ).groupBy(shard_col)
            yield counts_df.where(shard_col >= first_shard).groupBy(shard_col).cogroup(
                grouped_totals
            ).applyInArrow(process_shard, schema)


def _extract_predicted_ngrams(texts: pa.Array, order: int) -> list[np.ndarray]:
    """Return the n-grams whose last token is a word or ``END``."""
    _, words = extract_ngrams(
        WordBatch.split(encode_utf8(texts), WHITESPACE_SPLIT_TABLE), order
    )
    is_predicted = words[0] != BEGIN
    return [column[is_predicted] for column in words]


def _get_pivots(words: list[np.ndarray]) -> np.ndarray:
    return words[:2][-1]


def _count_batch_ngrams(
    sharding: Sharding, passes: int, number: int, texts: pa.Array
) -> Iterator[pa.RecordBatch]:
    """Yield one batch's partial counts for the n-grams assigned to pass ``number``."""
    words = _extract_predicted_ngrams(texts, sharding.order)
    keys = compute_keys_by_length(words)[-1]
    shard_ids = sharding.shards_of(words, keys)
    selected_idx = np.flatnonzero(shard_ids % passes == number)
    groups = KeyGroups.summing(keys[selected_idx], np.ones_like(selected_idx))
    distinct_idx = selected_idx[groups.member]
    yield sharding.sightings.pack(
        shard_ids[distinct_idx],
        [groups.sums[0], *(column[distinct_idx] for column in words)],
    )


def _count_shard(sharding: Sharding, blocks: pa.Table) -> pa.Table:
    """Aggregate a shard's partial counts into a single row holding the serialised matrix of counts and words."""
    counts, *words = sharding.sightings.numbers(blocks)
    groups = KeyGroups.summing(compute_keys_by_length(words)[-1], counts)
    # Sorting equal pivots and contexts together compresses the stored words to less than half the size.
    sort_idx = np.argsort(
        (_get_pivots(words) >> 31 << 31 | words[-1] >> 32)[groups.member]
    )
    matrix = np.array(
        [
            groups.sums[0, sort_idx],
            *(column[groups.member[sort_idx]] for column in words),
        ],
        "<i8",
    )
    return pa.table({"bucket": blocks["bucket"][:1], "ngrams": [matrix.tobytes()]})


def _emit_partial_sums(
    sharding: Sharding, shard: int, levels: list[NgramLevel]
) -> pa.Table:
    batches, offset = [], 0
    for group_type, groups in enumerate(sharding.shared(shard, levels[-1])):
        sort_idx, positions = np.argsort(groups.keys), np.arange(
            offset, offset := offset + len(groups.keys)
        )
        keys = groups.keys[sort_idx]
        sums = np.pad(
            groups.sums[:, sort_idx], ((0, _NUM_SUM_FIELDS - len(groups.sums)), (0, 0))
        )
        # Tag the key with the group type, because the same words can be both a suffix and a context.
        columns = [
            keys << 1 | group_type,
            np.full_like(positions, shard),
            positions,
            *sums,
        ]
        batches.append(
            sharding.parts.pack(assign_key_shards(keys, sharding.count), columns)
        )
    return pa.Table.from_batches(batches)


def _merge_partial_sums(sharding: Sharding, blocks: pa.Table) -> pa.Table:
    """Aggregate the partial sums by key. Each key is owned by the lowest-numbered shard that contains it."""
    keys, shard_ids, positions, *sums = sharding.parts.numbers(blocks)
    groups = KeyGroups.summing(keys, *sums)
    sort_idx = np.argsort(shard_ids << 32 | positions)
    owners = np.full(len(groups.keys), sharding.count)
    np.minimum.at(owners, groups.of, shard_ids)
    group_ids = groups.of[sort_idx]
    shard_ids = shard_ids[sort_idx]
    return pa.table(
        sharding.totals.pack(
            shard_ids,
            [
                positions[sort_idx],
                shard_ids == owners[group_ids],
                *groups.sums[:, group_ids],
            ],
        )
    )
