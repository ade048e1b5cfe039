"""Vectorised word tokenisation and hashing for batches of texts, backed by flat arrays."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from linksieve.llm.arrays import (
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)

SPACE = ord(" ")

# A split table is a ``bytes.translate`` table that maps every separator to a space.
WHITESPACE_SPLIT_TABLE = bytes(
    SPACE if 0x09 <= code <= 0x0D else code for code in range(256)
)
LOWERCASE_WHITESPACE_SPLIT_TABLE = WHITESPACE_SPLIT_TABLE.lower()
LOWERCASE_PUNCTUATION_SPLIT_TABLE = bytes(
    code if code >= 0x80 or chr(code).isalnum() else SPACE for code in range(256)
).lower()

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class WordBatch:
    """A batch of tokenised texts. ``data`` holds each word followed by one space; word indices span the whole batch.

    Word ``i`` begins at byte offset ``starts[i]``, and text ``t`` contains words ``bounds[t]:bounds[t + 1]``.
    """

    data: bytes
    starts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: Sequence[bytes], split_table: bytes) -> WordBatch:
        """Split UTF-8 texts into words using the given split table."""
        codes = np.frombuffer(b" ".join([*texts, b""]).translate(split_table), np.uint8)
        in_word = codes != SPACE
        is_word_end = ~in_word & np.roll(in_word, 1)
        text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
        bounds = np.searchsorted(np.flatnonzero(is_word_end), text_starts)
        return cls.from_packed(codes[in_word | is_word_end].tobytes(), np.diff(bounds))

    @classmethod
    def from_packed(cls, data: bytes, counts: np.ndarray) -> WordBatch:
        """Build a batch from words that are each followed by one space, given the word count of each text."""
        starts = np.concatenate(
            ([0], np.flatnonzero(np.frombuffer(data, np.uint8) == SPACE) + 1)
        )
        return cls(data, starts, lengths_to_offsets(counts))

    def __len__(self) -> int:
        return len(self.starts) - 1

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed in 8-byte chunks."""
        starts = self.starts[:-1]
        lengths = np.diff(self.starts) - 1
        chunks = np.ndarray(len(self.data), "<u8", self.data + bytes(8), strides=(1,))

        def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            return mix64(
                (chunks[positions] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
                + mix64(remaining)
            )

        hashes = hash_chunks(starts, lengths)
        long_word_ids = np.flatnonzero(lengths > 8)
        extra_chunks = (lengths[long_word_ids] - 1) // 8
        word_ids = np.repeat(long_word_ids, extra_chunks)
        offsets = 8 * concat_ranges(1, extra_chunks)
        np.add.at(
            hashes,
            word_ids,
            hash_chunks(starts[word_ids] + offsets, lengths[word_ids] - offsets),
        )
        return hashes

    def gram_hashes(self, size: int) -> np.ndarray:
        """Hash the n-gram of ``size`` words starting at each word. Hashes that cross a text boundary are invalid."""
        hashes = self.hashes.copy()
        for shift in range(1, size):
            hashes *= _HASH_MULTIPLIER
            hashes[:-shift] += self.hashes[shift:]
        return mix64(hashes)

    def sequence_hashes(self, start_ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Hash variable-length word spans, each given by its first word index and size."""
        terms = mix64(
            self.hashes[concat_ranges(start_ids, sizes)]
            + _HASH_MULTIPLIER * concat_ranges(1, sizes).astype(np.uint64)
        )
        sums = np.zeros(len(sizes), np.uint64)
        np.add.at(sums, lengths_to_segment_ids(sizes), terms)
        return sums

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of every sliding window of ``size`` words within one text."""
        counts = np.maximum(self.counts - size + 1, 0)
        return lengths_to_segment_ids(counts), concat_ranges(self.bounds[:-1], counts)

    def phrases(self, start_ids: np.ndarray, sizes: np.ndarray | int) -> list[bytes]:
        """Return the bytes of each word span. Two results are equal if and only if their words are."""
        data = self.data
        starts = self.starts[start_ids].tolist()
        ends = self.starts[start_ids + sizes].tolist()
        return [data[start:end] for start, end in zip(starts, ends)]
