"""Hashed word n-grams and the per-shard count statistics needed for Kneser-Ney smoothing.

Words are represented by 63-bit hashes, so no vocabulary is stored and its size is unbounded. N-grams are stored as
columns of hashes in reverse order, last word first. The *context* of an n-gram is all but its last word, its *suffix*
is all but its first word, and its *pivot* is the second-to-last word, which the context and suffix share.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pandas as pd

from linksieve.llm.arrays import (
    hash_to_bucket,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from linksieve.llm.words import WordBatch

# Arbitrary sentinel values used as the hashes of the begin-of-text and end-of-text tokens.
BEGIN = 0x6A09E667F3BCC908
END = 0x510E527FADE682D1


def extract_ngrams(words: WordBatch, order: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the text index of each token and the n-gram ending at that token.

    A text with at least one word is tokenised as ``BEGIN``, its words and ``END``. N-grams are left-padded with
    ``BEGIN``.
    """
    token_counts = np.where(words.counts > 0, words.counts + 2, 0)
    starts = lengths_to_offsets(token_counts + order)[:-1] + order
    tokens = np.full(token_counts.sum() + order * len(token_counts), BEGIN)
    tokens[concat_ranges(starts + 1, words.counts)] = (
        words.hashes >> np.uint64(1)
    ).view(np.int64)
    tokens[(starts + token_counts - 1)[token_counts > 0]] = END
    ngram_ends = concat_ranges(starts, token_counts)
    return lengths_to_segment_ids(token_counts), [
        tokens[ngram_ends - lag] for lag in range(order)
    ]


def compute_keys_by_length(words: Sequence[np.ndarray]) -> list[np.ndarray]:
    """Return the hash keys of the last word, the last two words, and so on.

    Each hash is shifted by its position so that keys depend on word order.
    """
    return list(
        accumulate((column >> lag for lag, column in enumerate(words)), operator.xor)
    )


def assign_key_shards(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard id of each 63-bit key. The mapping is monotonic, so sorted keys give sorted shard ids."""
    return hash_to_bucket(keys.view(np.uint64) << np.uint64(1), num_shards)


@dataclass
class KeyGroups:
    """The result of grouping rows by key and summing their values.

    For each of the distinct ``keys``, ``member`` holds a representative row index and ``sums`` a column of totals.
    ``of`` maps each input row to its group. If a key occurs in several shards, its sums are later replaced by the
    global totals, and ``is_owned`` is true in only one of those shards.
    """

    keys: np.ndarray
    member: np.ndarray
    of: np.ndarray
    sums: np.ndarray
    is_owned: np.ndarray

    @classmethod
    def summing(cls, keys: np.ndarray, *value_columns: np.ndarray) -> KeyGroups:
        """Sum each value column by key. Groups are ordered by first occurrence."""
        group_ids, distinct_keys = pd.factorize(keys)
        member_idx = np.empty(len(distinct_keys), np.int64)
        sums = np.zeros((len(value_columns), len(distinct_keys)), np.int64)
        member_idx[group_ids] = np.arange(len(keys))
        for totals, values in zip(sums, value_columns):
            np.add.at(totals, group_ids, values.astype(np.int64, copy=False))
        return cls(
            distinct_keys,
            member_idx,
            group_ids,
            sums,
            np.ones(len(distinct_keys), bool),
        )


@dataclass
class NgramLevel:
    """A shard's distinct n-grams of one length.

    At the highest order, ``counts`` equals ``occurrences``. At lower orders it holds continuation counts: the number
    of distinct words that precede each n-gram.
    """

    words: Sequence[np.ndarray]
    counts: np.ndarray
    occurrences: np.ndarray
    is_owned: np.ndarray
    min_count: int

    @cached_property
    def stays(self) -> np.ndarray:
        """A mask of the n-grams retained after ``min_count`` pruning. Unigrams are never pruned."""
        return self.occurrences >= (self.min_count if len(self.words) > 1 else 0)

    @cached_property
    def contexts(self) -> KeyGroups:
        """The n-grams grouped by context.

        The sums are the total count, the retained count, and the numbers of retained n-grams with a count of 1, 2,
        and 3 or more.
        """
        keys = (
            compute_keys_by_length(self.words[1:])[-1]
            if len(self.words) > 1
            else np.zeros_like(self.counts)
        )
        owned_counts = self.counts * self.is_owned
        retained_counts = owned_counts * self.stays
        return KeyGroups.summing(
            keys,
            owned_counts,
            retained_counts,
            retained_counts == 1,
            retained_counts == 2,
            retained_counts >= 3,
        )

    @cached_property
    def suffixes(self) -> KeyGroups:
        """The n-grams grouped by suffix.

        The sums are the next lower level's ``counts`` and ``occurrences``; the latter are zero for unigrams.
        """
        occurrences = self.occurrences * (self.is_owned & (len(self.words) > 2))
        return KeyGroups.summing(
            compute_keys_by_length(self.words[:-1])[-1], self.is_owned, occurrences
        )

    def shorter(self) -> NgramLevel:
        """Return the next lower-order level, built from this level's suffixes."""
        words = [column[self.suffixes.member] for column in self.words[:-1]]
        return NgramLevel(
            words, *self.suffixes.sums, self.suffixes.is_owned, self.min_count
        )
