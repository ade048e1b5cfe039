"""Detect benchmark contamination in training text using winnowing (Schleimer, Wilkerson and Aiken 2003).

The minimum k-gram hash in each sliding window is selected as a fingerprint. Identical windows select the same hash,
so any shared span of at least one window shares a fingerprint. Training and benchmark fingerprints are joined, then
each hit is expanded to the benchmark windows that selected the fingerprint and verified byte by byte.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linksieve.llm.arrays import (
    slice_by_weight,
    lists,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    find_runs,
    sliding_min,
    to_struct_array,
)
from linksieve.llm.batches import (
    append_computed_columns,
    map_batches,
    unique_column_name,
    encode_utf8,
    with_columns,
)
from linksieve.llm.words import LOWERCASE_PUNCTUATION_SPLIT_TABLE, WordBatch
from linksieve.operators.joins import hot_keys_from_counts, join_lookup
from linksieve.scratch import workspace

_MATCH_SCHEMA = "n_words bigint, hit_words array<int>, item_ids array<string>"
_HIT_BATCH_SIZE = 200_000
_PARTITION_BYTES = 4 * 1024 * 1024


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_hit_percent: int = 5,
    max_broadcast_bytes: int = 8 * 1024 * 1024,
) -> DataFrame:
    """Annotate each document with the words that match a window of a benchmark item (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A non-empty item shorter
    than ``window_words`` is treated as a single window. Adds or overwrites the columns ``n_words``, ``hit_words``
    (word positions), ``item_ids`` (distinct, sorted strings), ``n_hit`` and ``contaminated``. A document is
    contaminated if at least one word matches and the matched share is at least ``min_hit_percent`` (inclusive).

    A benchmark of up to ``max_broadcast_bytes`` is broadcast as an index about seven times its size, which avoids a
    shuffle. Larger benchmarks use a shuffle join and produce the same result.

    A null text has zero words, and a null ``item_id`` is reported as ''. Matching depends only on ``text``, so
    duplicate rows and nulls in other columns are preserved. Memory usage scales only with the longest text. Either
    DataFrame may be empty.
    """
    items = benchmark.select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text"
    )
    item_bytes = (
        items.agg(F.sum(F.octet_length("text") + F.octet_length("item_id"))).first()[0]
        or 0
    )
    items = items.where(F.col("text") != "")
    if item_bytes <= max_broadcast_bytes:
        index = documents.sparkSession.sparkContext.broadcast(
            tuple(_BenchmarkIndex.of(items.toArrow(), window_words))
        )
        matched = append_computed_columns(
            documents,
            lambda texts: _BenchmarkIndex(*index.value).match(texts),
            ["text"],
            _MATCH_SCHEMA,
        )
    else:
        matched = _match_by_shuffle(
            documents, items, window_words, math.ceil(item_bytes / _PARTITION_BYTES)
        )
    hit_count = F.size("hit_words").cast("bigint")
    is_contaminated = (hit_count > 0) & (
        100 * hit_count >= min_hit_percent * F.col("n_words")
    )
    return with_columns(matched, {"n_hit": hit_count, "contaminated": is_contaminated})


def winnow(words: WordBatch, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start positions and hashes of the k-grams with the minimum hash in any window of ``span`` words."""
    kgram_size = _kgram_size(span)
    width = span - kgram_size + 1
    hashes = words.gram_hashes(kgram_size)
    # A hash is a window minimum if and only if it equals the largest minimum among the windows containing it.
    minima = np.pad(sliding_min(hashes, width), width - 1)
    selected = np.flatnonzero(hashes == ~sliding_min(~minima, width)[: len(hashes)])
    return selected, hashes[selected]


def _kgram_size(span: int) -> int:
    return span // 2 + 1


def _guaranteed_span(sizes: np.ndarray, window_words: int) -> np.ndarray:
    """Return the winnowing guarantee threshold for each window size.

    Short items need a threshold no larger than their length. Rounding down to a power of two limits the pass count.
    """
    return np.where(sizes == window_words, sizes, 2 ** np.log2(sizes).astype(int))


def _tokenize(texts: pa.Array | pa.ChunkedArray) -> WordBatch:
    return WordBatch.split(encode_utf8(texts), LOWERCASE_PUNCTUATION_SPLIT_TABLE)


def _get_text_index(words: WordBatch, word_idx: np.ndarray) -> np.ndarray:
    return np.searchsorted(words.bounds, word_idx, "right") - 1


class _BenchmarkIndex(NamedTuple):
    """Inverted index from fingerprints to the distinct windows of each benchmark item.

    The windows for ``fingerprints[i]`` are columns ``offsets[i]`` to ``offsets[i + 1]`` of ``windows``. Its rows hold
    the item index, start position, window size and the fingerprint's offset within the window (the last three in words).
    """

    item_ids: pa.Array
    data: bytes
    starts: np.ndarray
    spans: list[int]
    fingerprints: pd.Index
    offsets: np.ndarray
    windows: np.ndarray

    @classmethod
    def of(cls, items: pa.Table | pa.RecordBatch, window_words: int) -> _BenchmarkIndex:
        words = _tokenize(items["text"])
        unique_ids, items_by_row = np.unique(
            np.array(encode_utf8(items["item_id"]), object), return_inverse=True
        )
        window_counts = np.maximum(words.counts - window_words + 1, words.counts > 0)
        row_idx = lengths_to_segment_ids(window_counts)
        start = concat_ranges(words.bounds[:-1], window_counts)
        item_idx = items_by_row[row_idx]
        size = np.minimum(words.counts, window_words)[row_idx]
        is_first = (
            ~pd.DataFrame({"item": item_idx, "words": words.phrases(start, size)})
            .duplicated()
            .to_numpy()
        )
        item_idx = item_idx[is_first]
        start = start[is_first]
        size = size[is_first]

        window_spans = _guaranteed_span(size, window_words)
        spans = np.unique(window_spans).tolist()
        fingerprint = np.empty(len(start), np.uint64)
        kgram_offset = np.empty(len(start), np.int64)
        for span in spans:
            mask = window_spans == span
            hashes = words.gram_hashes(_kgram_size(span))
            window_hashes = hashes[
                start[mask, None] + np.arange(span - _kgram_size(span) + 1)
            ]
            fingerprint[mask], kgram_offset[mask] = window_hashes.min(
                axis=1
            ), window_hashes.argmin(axis=1)

        order = np.argsort(fingerprint)
        run_starts, run_lengths = find_runs(fingerprint[order])
        windows = np.stack((item_idx, start, size, kgram_offset))[:, order].astype(
            np.int32
        )
        item_ids = pa.array(unique_ids, pa.binary()).view(pa.string())
        fingerprints = pd.Index(fingerprint[order[run_starts]])
        return cls(
            item_ids,
            words.data,
            words.starts,
            spans,
            fingerprints,
            lengths_to_offsets(run_lengths),
            windows,
        )

    @property
    def words(self) -> WordBatch:
        """The concatenated words of all benchmark items."""
        return WordBatch(self.data, self.starts, np.array([0, len(self.starts) - 1]))

    def match(self, texts: pa.Array) -> pa.StructArray:
        """Return the word count, matched word positions and matching item IDs for each text."""
        words = _tokenize(texts)
        num_items = max(len(self.item_ids), 1)
        is_hit = np.zeros(len(words), bool)
        pairs = np.empty(0, np.int64)
        for text_idx, start, size, item_idx in self._occurrences(words):
            is_hit[concat_ranges(start, size)] = True
            pairs = np.union1d(pairs, text_idx * num_items + item_idx)
        hit_idx = np.flatnonzero(is_hit)
        text_idx = _get_text_index(words, hit_idx)
        return to_struct_array(
            n_words=words.counts,
            hit_words=lists(
                np.bincount(text_idx, minlength=len(texts)),
                (hit_idx - words.bounds[text_idx]).astype(np.int32),
            ),
            item_ids=lists(
                np.bincount(pairs // num_items, minlength=len(texts)),
                self.item_ids.take(pairs % num_items),
            ),
        )

    def _occurrences(self, words: WordBatch) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the text index, start position, size and item index of every window match, in bounded batches."""
        for span in self.spans:
            seeds, fingerprints = winnow(words, span)
            indices = self.fingerprints.get_indexer(fingerprints)
            seeds = seeds[indices >= 0]
            indices = indices[indices >= 0]
            counts = self.offsets[indices + 1] - self.offsets[indices]
            for batch in slice_by_weight(counts, _HIT_BATCH_SIZE):
                item_idx, item_start, size, kgram_offset = self.windows[
                    :, concat_ranges(self.offsets[indices[batch]], counts[batch])
                ]
                seed = np.repeat(seeds[batch], counts[batch])
                text_idx = _get_text_index(words, seed)
                start = seed - kgram_offset
                valid = np.flatnonzero(
                    (start >= words.bounds[text_idx])
                    & (start + size <= words.bounds[text_idx + 1])
                )
                text_phrases = words.phrases(start[valid], size[valid])
                item_phrases = self.words.phrases(item_start[valid], size[valid])
                verified = valid[
                    np.fromiter(map(bytes.__eq__, text_phrases, item_phrases), bool)
                ]
                yield text_idx[verified], start[verified], size[verified], item_idx[
                    verified
                ]


def _match_by_shuffle(
    documents: DataFrame, items: DataFrame, window_words: int, num_buckets: int
) -> DataFrame:
    """Shuffle-join on fingerprint, expand each hit to a candidate phrase, and verify it with a join on phrase.

    Each hit is expanded once per distinct (offset, size) pair for its fingerprint, and there are few such pairs. A
    template shared by many items therefore costs no more per text than a single item, until the item IDs are
    collected. Those posting lists are split into ``num_buckets`` hash buckets to bound their size.
    """
    key_col = unique_column_name(documents, "text_key")
    match_col = unique_column_name(documents, "found")

    def extract_item_windows(
        ids: pa.Array, texts: pa.Array
    ) -> Iterator[pa.RecordBatch]:
        index = _BenchmarkIndex.of(
            pa.record_batch({"item_id": ids, "text": texts}), window_words
        )
        item_idx, start, size, kgram_offset = np.ascontiguousarray(index.windows)
        fingerprints = np.repeat(
            index.fingerprints.to_numpy().view(np.int64), np.diff(index.offsets)
        )
        content = {
            "phrase": pa.array(index.words.phrases(start, size), "binary"),
            "item_id": index.item_ids.take(item_idx),
        }
        yield pa.record_batch(
            {"fingerprint": fingerprints, "lead": kgram_offset, "size": size} | content
        )

    def fingerprint_texts(keys: pa.Array, texts: pa.Array) -> Iterator[pa.RecordBatch]:
        words = _tokenize(texts)
        for span in spans:
            seeds, fingerprints = winnow(words, span)
            text_idx = _get_text_index(words, seeds)
            location = {
                "key": keys.take(text_idx),
                "seed": (seeds - words.bounds[text_idx]).astype(np.int32),
            }
            yield pa.record_batch(
                {"fingerprint": fingerprints.view(np.int64)} | location
            )

    def extract_candidates(
        keys: pa.Array, texts: pa.Array, ranges: pa.ListArray
    ) -> Iterator[pa.RecordBatch]:
        words = _tokenize(texts)
        text_idx = lengths_to_segment_ids(ranges.value_lengths().to_numpy())
        start, size = (field.to_numpy() for field in ranges.flatten().flatten())
        in_bounds = (start >= 0) & (start + size <= words.counts[text_idx])
        text_idx = text_idx[in_bounds]
        start = start[in_bounds]
        size = size[in_bounds]
        phrases = pa.array(
            words.phrases(words.bounds[text_idx] + start, size), "binary"
        )
        yield pa.record_batch(
            {
                "key": keys.take(text_idx),
                "first": start,
                "size": size,
                "phrase": phrases,
            }
        )

    def merge_arrays(name: str) -> Column:
        return F.sort_array(F.array_distinct(F.flatten(F.collect_set(name)))).alias(
            name
        )

    with workspace(documents.sparkSession, "contamination") as ws:
        window_schema = (
            "fingerprint bigint, lead int, size int, phrase binary, item_id string"
        )
        windows = ws.step(map_batches(items, extract_item_windows, window_schema))
        sizes = windows.select("size").distinct().toArrow()["size"].to_numpy()
        spans = np.unique(_guaranteed_span(sizes, window_words)).tolist()
        texts = ws.step(
            documents.select(
                F.unhex(F.sha2("text", 256)).alias("key"), "text"
            ).distinct()
        )

        seeds = ws.step(
            map_batches(
                texts, fingerprint_texts, "fingerprint bigint, key binary, seed int"
            )
        )
        hits = join_lookup(
            seeds,
            windows.select("fingerprint", "lead", "size").distinct(),
            ["fingerprint"],
            "inner",
        )
        ranges = hits.groupBy("key").agg(
            F.expr("collect_set(struct(seed - lead AS first, size))")
        )
        candidates = map_batches(
            texts.join(ranges, "key"),
            extract_candidates,
            "key binary, first int, size int, phrase binary",
        )

        postings = windows.groupBy(
            "phrase", F.pmod(F.xxhash64("item_id"), F.lit(num_buckets))
        )
        postings = postings.agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids")
        )
        postings = ws.step(
            postings.select(
                "phrase",
                "item_ids",
                F.sha2(F.to_json("item_ids"), 256).alias("holders"),
            )
        )
        verified = ws.step(
            join_lookup(
                ws.step(candidates), postings.drop("item_ids"), ["phrase"], "inner"
            )
        )
        hit_items = verified.select("key", "holders").distinct()
        hit_items = join_lookup(
            hit_items, postings.drop("phrase").distinct(), ["holders"], "inner"
        )
        hit_words = verified.selectExpr(
            "key", "sequence(first, first + size - 1) AS hit_words"
        )
        matches = hit_words.unionByName(hit_items, allowMissingColumns=True).groupBy(
            F.lower(F.hex("key")).alias(key_col)
        )
        matches = ws.result(
            matches.agg(
                F.struct(merge_arrays("hit_words"), merge_arrays("item_ids")).alias(
                    match_col
                )
            )
        )

    keyed = documents.withColumn(key_col, F.sha2("text", 256))
    joined = join_lookup(
        keyed,
        matches,
        [key_col],
        hot=hot_keys_from_counts(
            keyed.groupBy(key_col).count(), [key_col], F.col("count")
        ),
    )
    joined = append_computed_columns(
        joined,
        lambda texts: to_struct_array(n_words=_tokenize(texts).counts),
        ["text"],
        "n_words bigint",
    )
    new_columns = {
        name: F.coalesce(F.col(match_col)[name], F.array())
        for name in ("hit_words", "item_ids")
    }
    return with_columns(joined, new_columns).drop(key_col, match_col)
