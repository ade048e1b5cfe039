"""Remove passages that already occur in an earlier document, using super-k-mer partitioning.

Every window of k words has a minimiser: the smallest hash among its shorter n-grams. Equal windows have equal
minimisers, so the minimiser serves as the partition key. Consecutive windows usually share a minimiser, and each
such run, a super-k-mer, is shuffled as one packed string. This shuffles about 3 times the text instead of k times.
Each bucket then sorts its windows and compares them exactly (Deorowicz et al. 2015, "KMC 2").

Buckets stay balanced even when a third of the corpus shares a passage. Frequent n-grams are never used as minimisers
(Chikhi et al. 2014). A window found to be a duplicate within its batch is shuffled without its text and salted by
document. Each bucket is processed in chunks, and strings found to be duplicates are evicted after each chunk.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linksieve.llm.arrays import (
    slice_by_weight,
    hash_to_bucket,
    lists,
    mix64,
    find_runs,
    sliding_min,
    to_struct_array,
)
from linksieve.llm.batches import (
    append_computed_columns,
    coalesce_batches,
    map_batches,
    unique_column_name,
    encode_utf8,
)
from linksieve.llm.blocks import BLOCK_SCHEMA, Exchange
from linksieve.llm.corpus import Corpus
from linksieve.llm.words import SPACE, WHITESPACE_SPLIT_TABLE, WordBatch
from linksieve.scratch import workspace

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"

_NO_MINIMISER = np.uint64(2**64 - 1)
_WINDOW_COMPARISON_BATCH_SIZE = 100_000


def remove_repeated_passages(
    documents: DataFrame,
    window_words: int = 13,
    minimiser_words: int = 4,
    bucket_bytes: int = 6 * 1024 * 1024,
) -> DataFrame:
    """Remove every word covered by a window that also occurs in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalisation. Windows are matched against the original
    input. Returns the documents with ``kept_text``, ``n_words``, ``n_removed`` and ``removed_spans`` (half-open word
    index ranges), replacing any columns of those names. Whitespace in the remaining text is preserved.
    ``minimiser_words`` and ``bucket_bytes`` (the packed text a task sorts at once) affect only performance.

    Null text stays null and has no words. Texts shorter than a window and repeats within one document are not
    removed. Rows are deduplicated by id (see :meth:`Corpus.of`), and rows with a null id are excluded from matching
    and keep their full text. Memory grows only with the longest text. Empty input returns empty output.
    """
    corpus = Corpus.of(documents)
    spans = _find_duplicate_spans(
        corpus, window_words, min(minimiser_words, window_words), bucket_bytes
    )
    spans_col = unique_column_name(documents, "stretches")
    spans_by_doc = spans.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "end")).alias(spans_col)
    )
    # Materialise the spans to release the super-k-mer shuffle data before the texts are shuffled.
    with workspace(documents.sparkSession, "passages") as scratch:
        rows = corpus.rows.join(scratch.result(spans_by_doc), "doc_id", "left")
    schema = f"kept_text string, n_words bigint, n_removed bigint, removed_spans {SPANS_TYPE}"
    return append_computed_columns(
        rows, _remove_spans_batch, ["text", spans_col], schema
    ).drop(spans_col)


def _find_duplicate_spans(
    corpus: Corpus, window_words: int, minimiser_words: int, bucket_bytes: int
) -> DataFrame:
    """Return ``doc_id``, ``start`` and ``end`` of the word spans covered by duplicate windows. Spans may overlap."""
    windows_per_string = (window_words - minimiser_words + 2) / 2
    num_buckets = corpus.buckets(
        bucket_bytes * windows_per_string / (windows_per_string + window_words - 1)
    )
    exchange = Exchange.to(num_buckets, columns=4)

    def get_minimiser_candidates(texts: list[bytes]) -> np.ndarray:
        words = WordBatch.split(texts, WHITESPACE_SPLIT_TABLE)
        return words.gram_hashes(minimiser_words)[words.windows(minimiser_words)[1]]

    hot_keys_broadcast = corpus.rows.sparkSession.sparkContext.broadcast(
        corpus.hot_keys(get_minimiser_candidates)
    )

    def emit_super_k_mers(ids: pa.Array, texts: pa.Array) -> Iterator[pa.RecordBatch]:
        words = WordBatch.split(encode_utf8(texts), WHITESPACE_SPLIT_TABLE)
        partition_keys, columns, strings = _build_super_k_mers(
            words,
            ids.to_numpy(),
            window_words,
            minimiser_words,
            hot_keys_broadcast.value,
        )
        yield exchange.pack(
            hash_to_bucket(mix64(partition_keys), num_buckets), columns, strings
        )

    def find_duplicates(bucket: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = coalesce_batches(bucket, bucket_bytes // 2)
        return _find_bucket_duplicates(
            (
                (exchange.numbers(blocks), exchange.payloads(blocks))
                for blocks in chunks
            ),
            window_words,
        )

    # Sort so that a retried task sees the same batches and produces the same output for every bucket.
    packed = map_batches(
        corpus.texts.sortWithinPartitions("doc_id"), emit_super_k_mers, BLOCK_SCHEMA
    )
    return exchange.grouped(packed).applyInArrow(
        find_duplicates, "doc_id bigint, start bigint, end bigint"
    )


def _build_super_k_mers(
    words: WordBatch,
    ids: np.ndarray,
    window_words: int,
    minimiser_words: int,
    hot_keys: pd.Index,
) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Return the partition key, metadata and text of each super-k-mer. The text is empty for known duplicates.

    The metadata holds the ``doc_id``, the index of the first word, the window count and the duplicate flag.
    """
    text_idx, starts = words.windows(window_words)
    hashes = words.gram_hashes(window_words)[starts]
    candidates = words.gram_hashes(minimiser_words)
    candidates[hot_keys.get_indexer(candidates.view(np.int64)) >= 0] = _NO_MINIMISER
    minimisers = sliding_min(candidates, window_words - minimiser_words + 1)[starts]
    minimisers = np.where(minimisers == _NO_MINIMISER, hashes, minimisers)
    is_duplicate = _flag_duplicate_windows(
        words, starts, window_words, hashes, ids[text_idx]
    )

    partition_keys = np.where(is_duplicate, ids[text_idx].view(np.uint64), minimisers)
    run_starts, window_counts = find_runs(text_idx, partition_keys, is_duplicate)
    text_idx = text_idx[run_starts]
    starts = starts[run_starts]
    is_duplicate = is_duplicate[run_starts]
    strings = words.phrases(
        starts, np.where(is_duplicate, 0, window_counts + window_words - 1)
    )
    return (
        partition_keys[run_starts],
        np.stack(
            (
                ids[text_idx],
                starts - words.bounds[text_idx],
                window_counts,
                is_duplicate,
            )
        ),
        strings,
    )


def _find_bucket_duplicates(
    chunks: Iterable[tuple[np.ndarray, bytes]], window_words: int
) -> Iterator[pa.RecordBatch]:
    """Unpack a bucket's super-k-mers into windows, and yield the spans covered by duplicate windows."""

    def to_span_batch(
        ids: np.ndarray, starts: np.ndarray, window_counts: np.ndarray
    ) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "doc_id": ids,
                "start": starts,
                "end": starts + window_counts + window_words - 1,
            }
        )

    retained = np.empty((3, 0), np.int64)
    strings = b""
    for entries, new_strings in chunks:
        yield to_span_batch(*entries[:3, entries[3] == 1])

        ids, starts, window_counts = retained = np.hstack(
            (retained, entries[:3, entries[3] == 0])
        )
        words = WordBatch.from_packed(
            strings + new_strings, window_counts + window_words - 1
        )
        string_idx, window_starts = words.windows(window_words)
        is_duplicate = _flag_duplicate_windows(
            words,
            window_starts,
            window_words,
            words.gram_hashes(window_words)[window_starts],
            ids[string_idx],
        )
        run_starts, run_lengths = find_runs(string_idx, is_duplicate)
        string_idx = string_idx[run_starts]
        window_starts = window_starts[run_starts]
        is_duplicate = is_duplicate[run_starts]
        yield to_span_batch(
            ids[string_idx],
            starts[string_idx] + window_starts - words.bounds[string_idx],
            run_lengths,
        ).filter(is_duplicate)

        retained_idx = np.unique(string_idx[~is_duplicate])
        retained = retained[:, retained_idx]
        strings = b"".join(
            words.phrases(words.bounds[retained_idx], words.counts[retained_idx])
        )


def _flag_duplicate_windows(
    words: WordBatch,
    starts: np.ndarray,
    window_words: int,
    hashes: np.ndarray,
    ids: np.ndarray,
) -> np.ndarray:
    """Flag windows that also occur with a smaller id. Candidates are found by hash and verified byte for byte."""
    order = np.argsort(hashes)
    _, counts = find_runs(hashes[order])
    candidates = order[np.repeat(counts > 1, counts)]
    counts = counts[counts > 1]
    is_duplicate = np.zeros(len(starts), bool)
    offset = 0
    for batch_slice in slice_by_weight(counts, _WINDOW_COMPARISON_BATCH_SIZE):
        windows = candidates[offset : (offset := offset + counts[batch_slice].sum())]
        phrase_codes = (
            pa.array(words.phrases(starts[windows], window_words), pa.large_binary())
            .dictionary_encode()
            .indices.to_numpy()
        )
        min_ids = np.full(len(windows), np.iinfo(np.int64).max)
        np.minimum.at(min_ids, phrase_codes, ids[windows])
        is_duplicate[windows] = ids[windows] > min_ids[phrase_codes]
    return is_duplicate


def _remove_spans_batch(texts: pa.Array, stretches: pa.ListArray) -> pa.StructArray:
    starts, ends = (field.to_numpy() for field in stretches.values.flatten())
    offsets = stretches.offsets.to_pylist()
    originals = encode_utf8(texts)
    spans = [
        _merge_intervals(starts[low:high], ends[low:high])
        for low, high in zip(offsets, offsets[1:])
    ]
    kept_texts = [
        _remove_word_spans(text, doc_spans) if len(doc_spans) else text
        for text, doc_spans in zip(originals, spans)
    ]
    flat_spans = np.concatenate(spans)
    return to_struct_array(
        kept_text=pa.array(
            kept_texts, pa.binary(), mask=np.array(texts.is_null())
        ).view(pa.string()),
        n_words=np.array([len(text.split()) for text in originals], np.int64),
        n_removed=np.array(
            [np.diff(doc_spans).sum() if len(doc_spans) else 0 for doc_spans in spans],
            np.int64,
        ),
        removed_spans=lists(
            [len(doc_spans) for doc_spans in spans],
            to_struct_array(start=flat_spans[:, 0], end=flat_spans[:, 1]),
        ),
    )


def _merge_intervals(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent half-open intervals into sorted (start, end) rows."""
    if not len(starts):
        return np.empty((0, 2), np.int64)
    starts, ends = np.sort(starts), np.sort(ends)
    has_gap = starts[1:] > ends[:-1]
    return np.column_stack(
        (starts[np.append(True, has_gap)], ends[np.append(has_gap, True)])
    )


def _remove_word_spans(text: bytes, spans: np.ndarray) -> bytes:
    """Remove each span's words and trailing whitespace. A span that ends the text also drops its leading whitespace."""
    in_word = np.frombuffer(text.translate(WHITESPACE_SPLIT_TABLE), np.uint8) != SPACE
    word_starts = np.append(
        np.flatnonzero(np.diff(in_word, prepend=False))[::2], len(text)
    )
    boundaries = [0, *word_starts[spans].ravel().tolist(), len(text)]
    kept_text = b"".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
    return kept_text.rstrip() if boundaries[-2] == len(text) else kept_text
