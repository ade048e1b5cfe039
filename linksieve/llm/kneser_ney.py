"""An interpolated modified Kneser-Ney language model (Chen and Goodman 1998), smoothed per shard.

The fitted model stores one weight per n-gram: the log of its contribution to the probability of its last word, plus
the log of its backoff as a context (Heafield et al. 2012). The log-probability of a text is then the sum of its n-gram
weights, which can be looked up in any order and on any executor.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linksieve.llm.arrays import find_runs
from linksieve.llm.batches import map_batches
from linksieve.llm.blocks import BLOCK_SCHEMA, Exchange
from linksieve.llm.bucketed import BucketedTable
from linksieve.llm.ngram_counts import NgramCounts
from linksieve.llm.ngrams import (
    BEGIN,
    END,
    KeyGroups,
    NgramLevel,
    assign_key_shards,
    compute_keys_by_length,
)
from linksieve.scratch import new_folder
from linksieve.session import get_shuffle_partitions

# Fixed-point unit in nats. Weights are stored as integers so that sums do not depend on summation order.
WEIGHT_UNIT = 2.0**-24

_NGRAMS_PER_SHARD = 1_000_000
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
# Discounts are estimated from the counts of counts below this cap.
_COUNT_CAP = 5
# Decodes the stored blocks of keys and weights.
_WEIGHTS_EXCHANGE = Exchange.to(1, columns=2)


@dataclass(frozen=True)
class NgramModel:
    """An n-gram model whose ``weights`` are sharded by key, with a few blocks of sorted keys and weights per shard.

    Every predicted token also adds ``token_weight``, which is the only weight an out-of-vocabulary word receives.
    """

    order: int
    weights: BucketedTable
    token_weight: int

    @classmethod
    def fit(
        cls, training_df: DataFrame, order: int = 3, min_count: int = 1, passes: int = 6
    ) -> NgramModel:
        """Fit the model, treating each ``text`` as one case-sensitive sequence of whitespace-separated words.

        By default the model includes every observed word and n-gram. Higher-order n-grams below ``min_count`` still
        contribute to all statistics, but are then pruned and their probability mass goes to the backoff. More
        ``passes`` reduce disk usage on a large corpus without changing the model. Null and blank texts and other
        columns are ignored, and duplicate texts are counted each time. Empty input yields a uniform distribution.
        """
        spark = training_df.sparkSession
        with NgramCounts(training_df, order, min_count, passes) as counts:
            counts.count()
            smoothing = _SmoothingParams.estimate(counts)
            num_shards = max(
                math.ceil(smoothing.ngrams / _NGRAMS_PER_SHARD),
                get_shuffle_partitions(spark),
            )
            weights = BucketedTable(
                spark, new_folder(spark, "language-model"), BLOCK_SCHEMA, num_shards
            )
            for blocks in counts.drain(
                lambda levels: _partition_weights(
                    *smoothing.weights(levels), num_shards
                ),
                BLOCK_SCHEMA,
            ):
                weights.append(_merged(blocks, num_shards))
        return cls(order, weights, smoothing.token_weight())

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> NgramModel:
        """Load a model written by :meth:`save`."""
        metadata = spark.read.parquet(f"{location}/head").first().asDict()
        if "shards" not in metadata:
            raise ValueError(
                f"The model in {location} was saved in an older layout; fit it again"
            )
        return cls(
            weights=BucketedTable(
                spark, f"{location}/weights", BLOCK_SCHEMA, metadata.pop("shards")
            ),
            **metadata,
        )

    def save(self, location: str) -> None:
        """Write the model as Parquet to a new location. Metadata is written last, so a partial save cannot load."""
        spark = self.weights.spark
        weights = self.weights.read()
        replace(self.weights, location=f"{location}/weights").create(weights)
        metadata = {
            "order": [self.order],
            "shards": [self.weights.shards],
            "token_weight": [self.token_weight],
        }
        spark.createDataFrame(pa.table(metadata)).write.parquet(f"{location}/head")

    def resharded(self, num_shards: int, location: str) -> NgramModel:
        """Return a copy of the model repartitioned into ``num_shards`` shards and stored at a new location."""

        def repartition_blocks(blocks: pa.Array) -> Iterator[pa.RecordBatch]:
            return _partition_weights(
                *_WEIGHTS_EXCHANGE.numbers(pa.table({"numbers": blocks})), num_shards
            ).to_batches()

        weights = replace(self.weights, location=location, shards=num_shards)
        weights.create(
            _merged(
                map_batches(
                    self.weights.read().select("numbers"),
                    repartition_blocks,
                    BLOCK_SCHEMA,
                ),
                num_shards,
            )
        )
        return replace(self, weights=weights)


def lookup_weights(blocks: pa.Table, keys: np.ndarray) -> np.ndarray:
    """Look up the sorted ``keys`` in the given rows of :attr:`NgramModel.weights`, returning 0 for missing keys."""
    run_starts, run_lengths = find_runs(keys)
    # Keys are non-negative, so the trailing -1 sentinel never matches.
    unique_keys = np.append(keys[run_starts], -1)
    totals = np.zeros(len(run_starts), np.int64)
    for row in range(len(blocks)):
        block_keys, weights = _WEIGHTS_EXCHANGE.numbers(blocks.slice(row, 1))
        positions = np.searchsorted(unique_keys[:-1], block_keys)
        matches = np.flatnonzero(unique_keys[positions] == block_keys)
        totals[positions[matches]] += weights[matches]
    return np.repeat(totals, run_lengths)


def estimate_discounts(ngrams_by_count: Mapping[int, int]) -> tuple[float, ...]:
    """Estimate the discounts for counts of 1, 2 and 3+, falling back to defaults if the data is too sparse."""
    num_ngrams = [ngrams_by_count.get(count, 0) for count in range(_COUNT_CAP)]
    if not all(num_ngrams[1:]):
        return _FALLBACK_DISCOUNTS
    ratio = num_ngrams[1] / (num_ngrams[1] + 2 * num_ngrams[2])
    discounts = tuple(
        count - (count + 1) * ratio * num_ngrams[count + 1] / num_ngrams[count]
        for count in (1, 2, 3)
    )
    return discounts if min(discounts) > 0 else _FALLBACK_DISCOUNTS


@dataclass(frozen=True)
class _SmoothingParams:
    """Parameters shared by all shards: discount ``amounts`` by n-gram length (from 1) and the unigram totals."""

    amounts: np.ndarray
    word_sums: np.ndarray
    tokens: int
    ngrams: int

    @classmethod
    def estimate(cls, counts: NgramCounts) -> _SmoothingParams:
        shard_stats = counts.map(
            _compute_counts_of_counts,
            "length bigint, count bigint, ngrams bigint, total bigint",
        )
        ngrams, totals = np.zeros((2, counts.sharding.order, _COUNT_CAP + 1), np.int64)
        for length, count, *sums in (
            shard_stats.groupBy("length", "count")
            .agg(F.sum("ngrams"), F.sum("total"))
            .collect()
        ):
            ngrams[length - 1, count], totals[length - 1, count] = sums
        word_sums = [
            totals[0].sum(),
            totals[0].sum(),
            ngrams[0, 1],
            ngrams[0, 2],
            ngrams[0, 3:].sum(),
        ]
        # The unigrams already include the end token unless the corpus is empty. Add one for the unknown token.
        vocab_size = max(int(ngrams[0].sum()), 1) + 1
        discounts = [
            estimate_discounts(dict(enumerate(histogram)))
            for histogram in ngrams.tolist()
        ]
        return cls(
            np.array(discounts),
            np.array(word_sums)[:, None],
            vocab_size,
            int(ngrams.sum()),
        )

    def token_weight(self) -> int:
        backoff = self._backoffs(self.word_sums, 1)[0] if self.word_sums.any() else 1
        return round(math.log(backoff / self.tokens) / WEIGHT_UNIT)

    def weights(self, levels: Sequence[NgramLevel]) -> tuple[np.ndarray, np.ndarray]:
        """Compute the keys and weights owned by a shard, interpolating each order with the next lower one."""
        keys = []
        weights = []
        lower_order_probs = 1 / self.tokens
        for length, level in enumerate(reversed(levels), start=1):
            contexts = level.contexts
            sums = contexts.sums if length > 1 else self.word_sums
            backoffs = self._backoffs(sums, length)
            discounted_counts = (
                level.counts - self.amounts[length - 1, np.minimum(level.counts, 3) - 1]
            )
            discounted_probs = level.stays * discounted_counts / sums[0, contexts.of]
            backoff_probs = backoffs[contexts.of] * (
                lower_order_probs[level.suffixes.of]
                if length > 1
                else lower_order_probs
            )
            lower_order_probs = discounted_probs + backoff_probs

            # An n-gram acts as a context in another shard. Add the default backoff here; that shard adds the delta.
            context_weight = (level.words[0] != END) * self._usual_backoff(
                length + 1, level.min_count
            )
            keys.append(compute_keys_by_length(level.words)[-1][level.is_owned])
            weights.append(
                (
                    _quantize_weights(np.log1p(discounted_probs / backoff_probs))
                    + context_weight
                )[level.is_owned]
            )
            if length > 1:
                applied_backoff = (
                    level.words[1][contexts.member] != BEGIN
                ) * self._usual_backoff(length, level.min_count)
                keys.append(contexts.keys[contexts.is_owned])
                weights.append(
                    (_quantize_weights(np.log(backoffs)) - applied_backoff)[
                        contexts.is_owned
                    ]
                )
        return np.concatenate(keys), np.concatenate(weights)

    def _backoffs(self, sums: np.ndarray, length: int) -> np.ndarray:
        return (sums[0] - sums[1] + self.amounts[length - 1] @ sums[2:]) / sums[0]

    def _usual_backoff(self, length: int, min_count: int) -> int:
        """Return the default backoff weight: that of a context whose n-grams of this length all occur once."""
        keeps_singletons = length <= len(self.amounts) and min_count == 1
        return (
            int(_quantize_weights(np.log(self.amounts[length - 1, 0])))
            if keeps_singletons
            else 0
        )


def _quantize_weights(nats: np.ndarray) -> np.ndarray:
    return np.rint(nats / WEIGHT_UNIT).astype(np.int64)


def _compute_counts_of_counts(levels: Sequence[NgramLevel]) -> pa.Table:
    tables = []
    for level in levels:
        counts = level.counts[level.is_owned]
        groups = KeyGroups.summing(
            np.minimum(counts, _COUNT_CAP), np.ones_like(counts), counts
        )
        columns = np.full_like(groups.keys, len(level.words)), groups.keys, *groups.sums
        tables.append(pa.table(columns, ["length", "count", "ngrams", "total"]))
    return pa.concat_tables(tables)


def _partition_weights(
    keys: np.ndarray, weights: np.ndarray, num_shards: int
) -> pa.Table:
    """Pack the nonzero weights into blocks partitioned by key."""
    order = np.flatnonzero(weights)
    order = order[np.argsort(keys[order])]
    return pa.table(
        Exchange.to(num_shards, 2).pack(
            assign_key_shards(keys[order], num_shards), (keys[order], weights[order])
        )
    )


def _merged(blocks: DataFrame, num_shards: int) -> DataFrame:
    """Merge each shard's blocks into one sorted block, summing the weights of duplicate keys."""

    def merge_blocks(shard_blocks: pa.Table) -> pa.Table:
        keys, weights = _WEIGHTS_EXCHANGE.numbers(shard_blocks)
        order = np.argsort(keys)
        run_starts, _ = find_runs(keys[order])
        merged = keys[order[run_starts]], np.add.reduceat(weights[order], run_starts)
        return pa.table(
            _WEIGHTS_EXCHANGE.pack(
                np.full(len(run_starts), shard_blocks["bucket"][0].as_py()), merged
            )
        )

    return (
        Exchange.to(num_shards, 2)
        .grouped(blocks)
        .applyInArrow(merge_blocks, BLOCK_SCHEMA)
    )
