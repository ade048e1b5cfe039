"""Streaming encoding and decoding of documents with a byte-level BPE tokenizer.

Both directions are map-only: the tokenizer is broadcast, and each task streams its texts through a transducer in
chunks. Apart from the row itself, memory use depends on the tokenizer and not on the length of a text or a word.
"""

from __future__ import annotations

import codecs
import json
import re
import sys
from array import array
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from linksieve.errors import InputError
from linksieve.llm.arrays import (
    lists,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    to_struct_array,
)
from linksieve.llm.batches import append_computed_columns, encode_utf8
from linksieve.llm.bpe_stream import MergeRules, StreamingMerger

MAX_TOKENIZER_BYTES = 64 * 1024 * 1024

# Byte-level pre-tokenization regex, with placeholders for the letter, number and whitespace character classes.
_WORD_PATTERN = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
_WHITE_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_NON_BMP_PATTERN = re.compile("[^\x00-\uffff]")
# Buffered suffix of an incomplete word: long enough to determine its character class and rule out a contraction.
_LOOKAHEAD_CHARS = 4

_CHUNK_SIZE = 65536
_MAX_CACHED_WORDS = 400_000
_MAX_CACHED_WORD_LENGTH = 32


class Tokenizer(NamedTuple):
    """A byte-level BPE tokenizer stored as plain values, so that any executor can deserialise it.

    ``merges`` holds the fields of a :class:`MergeRules` and ``symbol_ids`` maps its symbols to token ids. The bytes
    of id ``i`` are ``token_bytes[token_offsets[i]:token_offsets[i + 1]]``.
    """

    merges: tuple
    symbol_ids: Sequence[int]
    added_ids: Mapping[str, int]
    word_patterns: tuple[str, str]
    token_bytes: np.ndarray
    token_offsets: np.ndarray

    @classmethod
    def from_file(cls, path: str | Path) -> Tokenizer:
        """Load a JSON file in the Hugging Face tokenizers format on the driver.

        Truncation, padding and post-processing are not applied. Unsupported settings that change the ids are rejected.
        """
        if Path(path).stat().st_size > MAX_TOKENIZER_BYTES:
            raise InputError(f"{path} is too large to broadcast")
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_plain_byte_level(spec):
            raise InputError(f"{path} is not a plain byte-level BPE tokenizer")

        printable = [
            code for code in range(256) if chr(code).isprintable() and code != ord(" ")
        ]
        unicode_to_byte = dict(
            enumerate((code for code in range(256) if code not in printable), start=256)
        )

        def to_bytes(token: str) -> bytes:
            return token.translate(unicode_to_byte).encode("latin-1")

        added_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}
        token_to_id = {
            to_bytes(token): token_id
            for token, token_id in spec["model"]["vocab"].items()
        }
        rules = (
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in spec["model"]["merges"]
        )
        merges = MergeRules.of(
            [(to_bytes(left), to_bytes(right)) for left, right in rules]
        )
        id_to_token = {token_id: token for token, token_id in token_to_id.items()}
        id_to_token |= {
            token_id: content.encode() for content, token_id in added_ids.items()
        }
        tokens = [
            id_to_token.get(token_id, b"") for token_id in range(max(id_to_token) + 1)
        ]
        return cls(
            tuple(merges),
            [token_to_id[symbol_bytes] for symbol_bytes in merges.spellings],
            added_ids,
            (_build_word_pattern(0xFFFF), _build_word_pattern(sys.maxunicode)),
            np.frombuffer(b"".join(tokens), np.uint8),
            lengths_to_offsets([len(token) for token in tokens]),
        )


def encode(documents: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Encode the full ``text`` into a ``token_ids`` column, replacing any column of that name.

    Added tokens in the text map to their ids, and no others are inserted. Null or empty text has no tokens. Rows are
    encoded independently, so duplicates and nulls in other columns pass through, and empty input returns empty output.
    """
    return _encode(documents, tokenizer, and_decode=False)


def decode(encoded: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded_text`` column, replacing any column of that name.

    Added tokens are included in the output. Null and unknown ids are skipped, invalid UTF-8 becomes U+FFFD, and a null
    or empty list decodes to ''.
    """
    vocab_broadcast = encoded.sparkSession.sparkContext.broadcast(
        (tokenizer.token_bytes, tokenizer.token_offsets)
    )

    def decode_batch(token_ids: pa.ListArray) -> pa.StructArray:
        return to_struct_array(
            decoded_text=_decode_lists(token_ids, *vocab_broadcast.value)
        )

    return append_computed_columns(
        encoded, decode_batch, ["token_ids"], "decoded_text string"
    )


def round_trip(documents: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Apply :func:`encode` and then :func:`decode`, using one Python worker per task rather than two."""
    return _encode(documents, tokenizer, and_decode=True)


def decode_stream(
    chunks: Iterable[np.ndarray], token_bytes: np.ndarray, offsets: np.ndarray
) -> Iterator[str]:
    """Incrementally decode chunks of token ids. The only state between chunks is an incomplete UTF-8 sequence."""
    decoder = codecs.getincrementaldecoder("utf-8")(errors="replace")
    for ids in chunks:
        ids = ids[(ids >= 0) & (ids < len(offsets) - 1)]
        starts = offsets[ids]
        yield decoder.decode(
            token_bytes[concat_ranges(starts, offsets[ids + 1] - starts)].tobytes()
        )
    yield decoder.decode(b"", final=True)


class StreamEncoder:
    """Incrementally encodes text chunks into 32-bit token ids, emitting each once later input cannot change it."""

    def __init__(
        self, tokenizer: Tokenizer, word_cache: dict[str, bytes] | None = None
    ) -> None:
        self._tokenizer = tokenizer
        self._known_words = {} if word_cache is None else word_cache
        self._basic_words, self._any_words = (
            re.compile(pattern).findall for pattern in tokenizer.word_patterns
        )
        added_tokens = sorted(tokenizer.added_ids, key=len, reverse=True)
        self._added = re.compile("|".join(map(re.escape, added_tokens)) or "(?!)")
        self._longest_added = max(map(len, added_tokens), default=1)
        self._open_word = StreamingMerger(MergeRules(*tokenizer.merges))
        self._held = ""

    def encode(self, chunks: Iterable[str]) -> Iterator[bytes]:
        """Yield the token ids of one text as packed arrays."""
        chunks = iter(chunks)
        text = next(chunks, "")
        for chunk in chunks:
            text = (
                yield from self._advance(text, len(text) - self._longest_added + 1)
            ) + chunk
        yield from self._advance(text, None)

    def _advance(self, text: str, safe_end: int | None) -> Iterator[bytes]:
        """Encode up to ``safe_end`` (all if None), past which an added token may be truncated, and return the rest."""
        offset = 0
        for match in self._added.finditer(text):
            if safe_end is not None and match.start() >= safe_end:
                break
            yield self._words(text[offset : match.start()], is_last=True)
            yield array("i", [self._tokenizer.added_ids[match[0]]]).tobytes()
            offset = match.end()
        end = len(text) if safe_end is None else max(safe_end, offset)
        yield self._words(text[offset:end], is_last=safe_end is None)
        return text[end:]

    def _words(self, text: str, is_last: bool) -> bytes:
        text = self._held + text
        words = (
            self._any_words(text)
            if _NON_BMP_PATTERN.search(text)
            else self._basic_words(text)
        )
        partial_word = "" if is_last or not words else words.pop()
        if len(partial_word) == 1 and words[-1:] == ["'"]:
            partial_word = words.pop() + partial_word

        flushed_ids = (
            self._ids(self._open_word.finish(words.pop(0).encode()))
            if words and self._open_word.pending
            else b""
        )
        get_cached = self._known_words.get
        word_ids = b"".join(
            [get_cached(word) or self._new_word(word) for word in words]
        )
        self._held = partial_word[-_LOOKAHEAD_CHARS:]
        return (
            flushed_ids
            + word_ids
            + self._ids(self._open_word.push(partial_word[:-_LOOKAHEAD_CHARS].encode()))
        )

    def _new_word(self, word: str) -> bytes:
        ids = self._ids(self._open_word.finish(word.encode()))
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            if len(self._known_words) >= _MAX_CACHED_WORDS:
                self._known_words.clear()
            self._known_words[word] = ids
        return ids

    def _ids(self, symbols: list[int]) -> bytes:
        symbol_ids = self._tokenizer.symbol_ids
        return array("i", [symbol_ids[symbol] for symbol in symbols]).tobytes()


def _encode(documents: DataFrame, tokenizer: Tokenizer, and_decode: bool) -> DataFrame:
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(
        tuple(tokenizer)
    )
    # Each task gets its own copy of the cache and reuses it across batches.
    word_cache: dict[str, bytes] = {}

    def encode_batch(texts: pa.Array) -> pa.StructArray:
        local_tokenizer = Tokenizer(*tokenizer_broadcast.value)
        encoder = StreamEncoder(local_tokenizer, word_cache)
        encoded = [
            b"".join(encoder.encode(_iter_chunks(text.decode(errors="replace"))))
            for text in encode_utf8(texts)
        ]
        flat_ids = np.frombuffer(b"".join(encoded), np.int32)
        ids = lists(
            [len(packed_ids) // flat_ids.itemsize for packed_ids in encoded], flat_ids
        )
        if not and_decode:
            return to_struct_array(token_ids=ids)
        return to_struct_array(
            token_ids=ids,
            decoded_text=_decode_lists(
                ids, local_tokenizer.token_bytes, local_tokenizer.token_offsets
            ),
        )

    schema = "token_ids array<int>" + (", decoded_text string" if and_decode else "")
    return append_computed_columns(documents, encode_batch, ["text"], schema)


def _decode_lists(
    token_ids: pa.ListArray, token_bytes: np.ndarray, token_offsets: np.ndarray
) -> pa.Array:
    ids = token_ids.values.fill_null(-1).to_numpy()
    bounds = pairwise(token_ids.offsets.to_pylist())
    streams = (
        decode_stream(_iter_chunks(ids[start:end]), token_bytes, token_offsets)
        for start, end in bounds
    )
    return pa.array(map("".join, streams), pa.string())


def _iter_chunks(sequence: Sequence) -> Iterator[Sequence]:
    return (
        sequence[start : start + _CHUNK_SIZE]
        for start in range(0, len(sequence), _CHUNK_SIZE)
    )


def _build_word_pattern(max_code_point: int) -> str:
    """Build the pre-tokenization regex up to ``max_code_point``. A BMP-only pattern is several times faster."""
    code_points = np.concatenate(
        (np.arange(0xD800), np.arange(0xE000, max_code_point + 1))
    )
    characters = pa.array(code_points.astype(np.uint32).view("U1"))

    def build_character_class(is_member: pa.Array) -> str:
        members = code_points[np.array(is_member)]
        starts, lengths = find_runs(members - np.arange(len(members)))
        return "".join(
            f"{chr(first)}-{chr(first + count - 1)}"
            for first, count in zip(members[starts], lengths)
        )

    letters = build_character_class(pc.utf8_is_alpha(characters))
    numbers = build_character_class(pc.utf8_is_numeric(characters))
    return _WORD_PATTERN.format(L=letters, N=numbers, S=_WHITE_SPACE)


def _is_plain_byte_level(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        (model["type"], pre_tokenizer.get("type"), spec["normalizer"])
        == ("BPE", "ByteLevel", None)
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(model.get(option) for option in unsupported_options)
        and not any(
            token[flag]
            for token in spec["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        )
    )
