"""Classify document quality by perplexity under a language model trained on trusted text (Wenzek et al. 2020).

The model grows with its training data, so it is never broadcast in full. It stays sharded, and the documents' n-grams
are shuffled to the shards and joined there. To avoid skew, the weights of a bounded number of the corpus's most
frequent n-grams are broadcast to every task. Unigrams are handled like any other n-gram.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linksieve.llm.arrays import hash_to_bucket, mix64
from linksieve.llm.batches import coalesce_by_size, map_batches, encode_utf8
from linksieve.llm.blocks import BLOCK_SCHEMA, Exchange
from linksieve.llm.corpus import Corpus
from linksieve.llm.kneser_ney import WEIGHT_UNIT, NgramModel, lookup_weights
from linksieve.llm.ngrams import (
    KeyGroups,
    assign_key_shards,
    compute_keys_by_length,
    extract_ngrams,
)
from linksieve.llm.words import WHITESPACE_SPLIT_TABLE, WordBatch
from linksieve.operators.joins import join_lookup
from linksieve.operators.ranking import with_running_totals
from linksieve.operators.sizing import fits_broadcast, text_bytes
from linksieve.scratch import workspace

_SHARD_TEXT_BYTES = 4 * 1024 * 1024
_MIN_PASS_TEXT_BYTES = 64 * 1024 * 1024
# Quantiles are computed over all documents, with perplexities binned at this relative precision.
_QUANTILE_STEP = 1e-4


def filter_trusted_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the documents marked as good and not toxic in ``labels`` (``doc_id``, ``quality``, ``toxic``).

    A null ``quality`` counts as not good, and a null ``toxic`` as not toxic. One qualifying label is enough, regardless
    of the document's other labels, and duplicate labels do not duplicate the document. Null ids never match.
    """
    trusted_ids = labels.where(
        (F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1)
    ).select("doc_id")
    can_broadcast = fits_broadcast(
        trusted_ids.agg(text_bytes(F.col("doc_id").cast("string"))).first()[0]
    )
    return documents.join(
        F.broadcast(trusted_ids) if can_broadcast else trusted_ids,
        "doc_id",
        "left_semi",
    )


def classify_quality(
    documents: DataFrame,
    model: NgramModel,
    keep_quantile: float = 0.9,
    trained_on: DataFrame | None = None,
) -> DataFrame:
    """Score each document by perplexity and flag whether to keep it.

    Returns one row per document with ``doc_id``, ``lang``, ``n_words``, ``perplexity``, ``threshold``, ``keep`` and
    ``is_trusted``.

    A document is trusted if its text appears in ``trained_on``. The model has memorised those texts, so they are kept
    and excluded from the quantiles. ``threshold`` is the ``keep_quantile`` of the remaining perplexities in the
    document's language, or null if there are none. Documents at or below the threshold are kept, including all ties.

    A null ``lang`` forms its own group. A null or blank text has a null perplexity, is excluded from the quantiles and
    is not kept. Rows with the same id count as one document (see :meth:`Corpus.of`), rows with a null id are dropped,
    and other columns are ignored. Memory use grows only with the longest text. Empty input produces empty output.
    """
    corpus = Corpus.of(documents)
    perplexity = F.col("perplexity")
    text_key = F.xxhash64("text").alias("text_key")
    with workspace(documents.sparkSession, "quality") as scratch:
        metadata = scratch.step(
            corpus.rows.select("doc_id", F.struct("lang").alias("language"), text_key)
        )
        trusted_keys = (
            (documents.limit(0) if trained_on is None else trained_on)
            .select(text_key)
            .distinct()
        )
        metadata = join_lookup(
            metadata, trusted_keys.withColumn("is_trusted", F.lit(True)), ["text_key"]
        )
        scored = scratch.step(
            perplexities(corpus, model).join(
                metadata.fillna(False, "is_trusted"), "doc_id"
            )
        )

        thresholds = scratch.step(
            _compute_language_thresholds(
                scored.where(~F.col("is_trusted") & perplexity.isNotNull()),
                keep_quantile,
            )
        )
        if fits_broadcast(
            thresholds.agg(text_bytes(F.col("language.lang").cast("string"))).first()[0]
        ):
            with_thresholds = join_lookup(
                scored, F.broadcast(thresholds), ["language"], hot=()
            )
        else:
            with_thresholds = join_lookup(scored, thresholds, ["language"])
        keep = (
            perplexity.isNotNull()
            & (F.col("is_trusted") | (perplexity <= F.col("threshold")))
        ).alias("keep")
        columns = (
            "doc_id",
            "language.lang",
            "n_words",
            perplexity,
            "threshold",
            keep,
            "is_trusted",
        )
        return scratch.result(with_thresholds.select(*columns))


def perplexities(
    corpus: Corpus, model: NgramModel, resident_ngrams: int = 2**20, passes: int = 10
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the per-token ``perplexity``, counting each word and the end-of-text token.

    A text's n-grams take twice as much space as the text itself, so a large corpus is scored in up to ``passes``
    sequential passes. ``passes`` and ``resident_ngrams`` affect only performance, not the results.
    """
    passes = max(min(math.ceil(corpus.text_bytes / _MIN_PASS_TEXT_BYTES), passes), 1)
    pass_bytes = corpus.text_bytes / passes
    with workspace(corpus.rows.sparkSession, "perplexities") as scratch:
        if (shards := math.ceil(pass_bytes / _SHARD_TEXT_BYTES)) > model.weights.shards:
            model = model.resharded(shards, f"{scratch.folder}/model")
        hot_weights = _broadcast_hot_weights(corpus, model, resident_ngrams)
        pass_id = F.pmod(F.xxhash64(F.lit("pass"), "doc_id"), F.lit(passes))
        texts_by_pass = (
            coalesce_by_size(corpus.texts.where(pass_id == index), pass_bytes)
            for index in range(passes)
        )
        sums_by_pass = [
            scratch.step(_sum_ngram_weights(texts, model, hot_weights))
            for texts in texts_by_pass
        ]
        sums = scratch.result(reduce(DataFrame.union, sums_by_pass))
    perplexity = F.when(
        F.col("n_words") > 0,
        F.exp(-F.col("weight") * WEIGHT_UNIT / (F.col("n_words") + 1)),
    )
    return sums.select("doc_id", "n_words", perplexity.alias("perplexity"))


class _BroadcastWeights(NamedTuple):
    """The subset of a model that is broadcast to every task. ``weights`` ends with a sentinel 0 for missing keys."""

    order: int
    token_weight: int
    keys: pd.Index
    weights: np.ndarray

    def requests(
        self, ids: np.ndarray, words: WordBatch, shards: int
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the target shards and the columns of the lookup requests to shuffle.

        Emits one (0, doc_id, locally resolved weight, word count) row per text, and one (key, doc_id, 0, 0) row per
        n-gram that is missing from the broadcast.
        """
        text_indices, ngrams = extract_ngrams(words, self.order)
        weights = np.zeros(len(text_indices), np.int64)
        missing_keys = []
        missing_text_indices = []
        for keys in compute_keys_by_length(ngrams):
            positions = self.keys.get_indexer(keys)
            weights += self.weights[positions]
            missing_keys.append(keys[positions < 0])
            missing_text_indices.append(text_indices[positions < 0])
        keys = np.concatenate(missing_keys)
        sort_order = np.argsort(keys)
        keys = np.append(np.zeros_like(ids), keys[sort_order])
        doc_ids = np.append(ids, ids[np.concatenate(missing_text_indices)[sort_order]])
        (sums, counts), buckets, doc_rows = (
            np.zeros((2, len(keys)), np.int64),
            assign_key_shards(keys, shards),
            slice(len(ids)),
        )
        np.add.at(sums, text_indices, weights)
        sums[doc_rows] += (
            np.where(words.counts > 0, words.counts + 1, 0) * self.token_weight
        )
        counts[doc_rows], buckets[doc_rows] = words.counts, hash_to_bucket(
            mix64(ids), shards
        )
        return buckets, [keys, doc_ids, sums, counts]


def _broadcast_hot_weights(corpus: Corpus, model: NgramModel, limit: int) -> Broadcast:
    """Broadcast the weights of at most ``limit`` of the corpus's most frequent n-grams."""
    sc = corpus.rows.sparkSession.sparkContext
    order = model.order

    def extract_keys(texts: list[bytes]) -> np.ndarray:
        return np.concatenate(
            compute_keys_by_length(
                extract_ngrams(WordBatch.split(texts, WHITESPACE_SPLIT_TABLE), order)[1]
            )
        )

    hot_keys = sc.broadcast(np.sort(corpus.hot_keys(extract_keys)[:limit]))

    def lookup_hot_weights(model_shard: pa.Table) -> pa.Table:
        shard_weights = lookup_weights(model_shard, hot_keys.value)
        return pa.table(
            {
                "place": np.flatnonzero(shard_weights),
                "weight": shard_weights[shard_weights != 0],
            }
        )

    matches = (
        model.weights.read()
        .groupBy("bucket")
        .applyInArrow(lookup_hot_weights, "place bigint, weight bigint")
        .toArrow()
    )
    weights = np.zeros(len(hot_keys.value) + 1, np.int64)
    weights[matches["place"].to_numpy()] = matches["weight"].to_numpy()
    return sc.broadcast(
        tuple(
            _BroadcastWeights(
                order, model.token_weight, pd.Index(hot_keys.value), weights
            )
        )
    )


def _sum_ngram_weights(
    texts: DataFrame, model: NgramModel, hot_weights: Broadcast
) -> DataFrame:
    """Return the total n-gram ``weight`` and ``n_words`` for each ``doc_id``."""
    shards = model.weights.shards
    request_exchange = Exchange.to(shards, 4)
    response_exchange = Exchange.to(shards, 3)

    def build_requests(ids: pa.Array, batch: pa.Array) -> Iterator[pa.RecordBatch]:
        words = WordBatch.split(encode_utf8(batch), WHITESPACE_SPLIT_TABLE)
        yield request_exchange.pack(
            *_BroadcastWeights(*hot_weights.value).requests(
                ids.to_numpy(), words, shards
            )
        )

    def resolve_requests(requests: pa.Table, model_shard: pa.Table) -> pa.Table:
        keys, ids, weights, word_counts = request_exchange.numbers(requests)
        sort_order = np.argsort(keys)
        weights[sort_order] += lookup_weights(model_shard, keys[sort_order])
        per_document = KeyGroups.summing(ids, weights, word_counts)
        sort_order = np.argsort(per_document.keys)
        columns = [per_document.keys[sort_order], *per_document.sums[:, sort_order]]
        return pa.table(
            response_exchange.pack(hash_to_bucket(mix64(columns[0]), shards), columns)
        )

    def sum_by_document(responses: pa.Table) -> pa.Table:
        per_document = KeyGroups.summing(*response_exchange.numbers(responses))
        return pa.table(
            [per_document.keys, *per_document.sums], ["doc_id", "weight", "n_words"]
        )

    grouped_requests = request_exchange.grouped(
        map_batches(texts, build_requests, BLOCK_SCHEMA)
    )
    response_blocks = grouped_requests.cogroup(
        model.weights.read().groupBy("bucket")
    ).applyInArrow(resolve_requests, BLOCK_SCHEMA)
    return response_exchange.grouped(response_blocks).applyInArrow(
        sum_by_document, "doc_id bigint, weight bigint, n_words bigint"
    )


def _compute_language_thresholds(scored: DataFrame, quantile: float) -> DataFrame:
    """Compute the ``threshold`` for each ``language`` from a histogram whose size does not grow with the corpus."""
    histogram = scored.groupBy("language", F.ceil(F.log("perplexity") / _QUANTILE_STEP))
    histogram = histogram.agg(
        F.count("*").alias("documents"), F.max("perplexity").alias("top")
    )
    cumulative = with_running_totals(histogram, ["language"], ["top"], ["documents"])
    upper_bins = cumulative.where(
        F.col("documents_so_far") / F.col("documents_in_all") >= quantile
    )
    return upper_bins.groupBy("language").agg(F.min("top").alias("threshold"))
