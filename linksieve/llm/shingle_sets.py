"""Build each document's set of word shingles, sorted by ascending document frequency.

Shingles are represented by 64-bit hashes. For two documents of a million words each, the probability of any hash
collision between their shingles is about one in ten million.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from linksieve.llm.arrays import (
    hash_to_bucket,
    lists,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    find_runs,
)
from linksieve.llm.batches import map_batches, encode_utf8
from linksieve.llm.blocks import BLOCK_SCHEMA, Exchange
from linksieve.llm.corpus import Corpus
from linksieve.llm.words import LOWERCASE_WHITESPACE_SPLIT_TABLE, WordBatch

_BUCKET_TEXT_BYTES = 4 * 1024 * 1024
# Hot shingles are not counted. They get a synthetic frequency above any real count, offset by their hot-key rank.
_HOT_FREQUENCY = 2**40


def compute_shingle_sets(
    texts: list[bytes], shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the size of each text's shingle set, and the sorted sets concatenated into one array.

    A non-empty text with fewer than ``shingle_words`` words produces a single shingle of all its words.
    """
    words = WordBatch.split(texts, LOWERCASE_WHITESPACE_SPLIT_TABLE)
    hashes = words.gram_hashes(shingle_words)
    is_short = (words.counts > 0) & (words.counts < shingle_words)
    short_starts = words.bounds[:-1][is_short]
    hashes[short_starts] = words.sequence_hashes(short_starts, words.counts[is_short])

    counts = np.maximum(words.counts - shingle_words + 1, is_short)
    hashes_per_text = [
        np.sort(hashes[start : start + count])
        for start, count in zip(words.bounds.tolist(), counts.tolist())
    ]
    text_idx = lengths_to_segment_ids(counts)
    shingles = np.concatenate(hashes_per_text)
    distinct_idx, _ = find_runs(text_idx, shingles)
    return (
        np.bincount(text_idx[distinct_idx], minlength=len(texts)),
        shingles[distinct_idx],
    )


def compute_set_digests(corpus: Corpus, shingle_words: int) -> DataFrame:
    """Return each ``doc_id`` with the ``size`` and 128-bit ``digest`` of its shingle set. Equal sets share a digest."""

    def digest_batch(ids: pa.Array, texts: pa.Array) -> Iterator[pa.RecordBatch]:
        sizes, shingles = compute_shingle_sets(encode_utf8(texts), shingle_words)
        offsets = lengths_to_offsets(sizes).tolist()
        digests = [
            hashlib.sha256(shingles[start:end]).digest()[:16]
            for start, end in zip(offsets, offsets[1:])
        ]
        yield pa.record_batch({"doc_id": ids, "size": sizes, "digest": digests})

    return map_batches(
        corpus.texts, digest_batch, "doc_id bigint, size bigint, digest binary"
    )


def build_frequency_ordered_sets(
    corpus: Corpus, candidates: DataFrame, shingle_words: int, min_shared: Fraction
) -> DataFrame:
    """Return ``doc_id``, ``size`` and ``shared``: the shingles that also occur in another document, rarest first.

    Frequencies cover the whole corpus. Rows are returned only for ``candidates`` (``doc_id`` and ``size``) that share
    at least ``min_shared`` of their set. Shingles are bucketed by hash for counting, and the shared ones are then
    rebucketed by document. Hot shingles are salted by document to avoid skew.
    """
    num_buckets = corpus.buckets(_BUCKET_TEXT_BYTES)
    exchange = Exchange.to(num_buckets, columns=3)
    hot_keys = corpus.hot_keys(
        lambda texts: compute_shingle_sets(texts, shingle_words)[1]
    )
    hot_keys_broadcast = corpus.rows.sparkSession.sparkContext.broadcast(hot_keys[::-1])

    def emit_postings(ids: pa.Array, texts: pa.Array) -> Iterator[pa.RecordBatch]:
        sizes, shingles = compute_shingle_sets(encode_utf8(texts), shingle_words)
        order = np.argsort(shingles)
        shingles = shingles[order]
        doc_ids = np.repeat(ids.to_numpy(), sizes)[order]
        hot_rank = hot_keys_broadcast.value.get_indexer(shingles.view(np.int64))
        keys = np.where(hot_rank < 0, shingles, mix64(doc_ids))
        yield exchange.pack(
            hash_to_bucket(keys, num_buckets), (shingles, doc_ids, hot_rank + 1)
        )

    def count_frequencies(bucket: pa.Table) -> pa.Table:
        entries = exchange.numbers(bucket)
        order = np.argsort(entries[0])
        _, counts = find_runs(entries[0, order])
        hot_rank = entries[2, order]
        frequencies = np.where(
            hot_rank > 0, _HOT_FREQUENCY + hot_rank, np.repeat(counts, counts)
        )
        shingles, doc_ids = entries[:2, order[frequencies > 1]]
        columns = (shingles, doc_ids, frequencies[frequencies > 1])
        return pa.table(
            exchange.pack(hash_to_bucket(mix64(doc_ids), num_buckets), columns)
        )

    def assign_buckets(ids: pa.Array, sizes: pa.Array) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {
                "bucket": hash_to_bucket(mix64(ids.to_numpy()), num_buckets),
                "doc_id": ids,
                "size": sizes,
            }
        )

    def assemble_sets(bucket: pa.Table, bucket_candidates: pa.Table) -> pa.Table:
        return _assemble_shingle_sets(
            exchange.numbers(bucket), bucket_candidates.sort_by("doc_id"), min_shared
        )

    postings = map_batches(corpus.texts, emit_postings, BLOCK_SCHEMA)
    shared_postings = exchange.grouped(postings).applyInArrow(
        count_frequencies, BLOCK_SCHEMA
    )
    bucketed_candidates = map_batches(
        candidates.select("doc_id", "size"),
        assign_buckets,
        "bucket int, doc_id bigint, size bigint",
    )
    cogrouped = exchange.grouped(shared_postings).cogroup(
        bucketed_candidates.groupBy("bucket")
    )
    return cogrouped.applyInArrow(
        assemble_sets, "doc_id bigint, size bigint, shared array<bigint>"
    )


def _assemble_shingle_sets(
    entries: np.ndarray, candidates: pa.Table, min_shared: Fraction
) -> pa.Table:
    ids = candidates["doc_id"].to_numpy()
    sizes = candidates["size"].to_numpy()
    posting_doc_ids = np.sort(entries[1])
    counts = np.searchsorted(posting_doc_ids, ids, "right") - np.searchsorted(
        posting_doc_ids, ids
    )
    meets_threshold = counts * min_shared.denominator >= sizes * min_shared.numerator
    shingles, doc_ids, frequencies = entries[
        :, np.isin(entries[1], ids[meets_threshold])
    ]
    shared = lists(
        counts[meets_threshold], shingles[np.lexsort((shingles, frequencies, doc_ids))]
    )
    return pa.table(
        {
            "doc_id": ids[meets_threshold],
            "size": sizes[meets_threshold],
            "shared": shared,
        }
    )
