"""Byte-pair encoding (BPE) as a streaming transducer with bounded lookahead (Berglund and van der Merwe 2023).

Future input can change earlier tokens only through a chain of merges of increasing rank, each extending one token
further left. The longest such chain depends only on the merge list. A token that ends at least that far before the
end of the buffered input is final, so a word of any length can be encoded in constant memory.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping, Sequence
from typing import NamedTuple

_NO_MERGE_RANK = 2**31
# Up to this length, a linear scan of all pairs for each merge is faster than maintaining a heap.
_SHORT_WORD_BYTES = 48


class MergeRules(NamedTuple):
    """BPE merge rules. Symbols 0 to 255 are raw bytes, and the rule with rank ``r`` produces symbol ``256 + r``."""

    results: Mapping[int, int]
    spellings: Sequence[bytes]
    lookahead: int

    @classmethod
    def of(cls, rules: Sequence[tuple[bytes, bytes]]) -> MergeRules:
        """Assign symbol IDs to the rules and compute a sufficient lookahead in bytes."""
        symbol_ids = {bytes([byte]): byte for byte in range(256)}
        # Per symbol: how far before the end of the buffered input it can start while being the first non-final symbol.
        lookaheads, pair_to_symbol = [0] * 256, {}
        for left, right in rules:
            if (
                left not in symbol_ids
                or right not in symbol_ids
                or left + right in symbol_ids
            ):
                raise ValueError(
                    f"The merge of {left!r} and {right!r} does not join earlier tokens into a new one"
                )
            left_id = symbol_ids[left]
            right_id = symbol_ids[right]
            pair_to_symbol[left_id << 32 | right_id] = symbol_ids[left + right] = len(
                symbol_ids
            )
            lookaheads[left_id] = max(
                lookaheads[left_id], lookaheads[right_id] + len(left)
            )
            lookaheads.append(lookaheads[left_id])
        return cls(pair_to_symbol, list(symbol_ids), max(lookaheads))

    def merge(self, word: bytes) -> list[int]:
        """Apply the rules to a complete word, lowest rank first, breaking ties by leftmost position."""
        if len(word) > _SHORT_WORD_BYTES:
            return self._merge_by_heap(word)
        lookup_merge = self.results.get
        symbols = list(word)
        candidates = [
            lookup_merge(left_id << 32 | right_id, _NO_MERGE_RANK)
            for left_id, right_id in zip(word, word[1:])
        ]
        while candidates and (symbol := min(candidates)) != _NO_MERGE_RANK:
            pos = candidates.index(symbol)
            symbols[pos] = symbol
            del symbols[pos + 1], candidates[pos]
            if pos:
                candidates[pos - 1] = lookup_merge(
                    symbols[pos - 1] << 32 | symbol, _NO_MERGE_RANK
                )
            if pos < len(candidates):
                candidates[pos] = lookup_merge(
                    symbol << 32 | symbols[pos + 1], _NO_MERGE_RANK
                )
        return symbols

    def _merge_by_heap(self, word: bytes) -> list[int]:
        """Merge using a min-heap. Each symbol is stored at the position of its first byte; its other positions hold -1."""
        symbols = [*word, -1]
        prev_pos = list(range(-1, len(word)))
        heap = []

        def lookup_merge_at(pos: int) -> int | None:
            left_id = symbols[pos]
            return (
                None
                if left_id < 0
                else self.results.get(
                    left_id << 32 | symbols[pos + len(self.spellings[left_id])]
                )
            )

        def push_candidate(pos: int) -> None:
            if symbol := lookup_merge_at(pos):
                heapq.heappush(heap, (symbol, pos))

        for pos in range(len(word)):
            push_candidate(pos)
        while heap:
            symbol, pos = heapq.heappop(heap)
            if lookup_merge_at(pos) == symbol:
                symbols[pos + len(self.spellings[symbols[pos]])] = -1
                symbols[pos] = symbol
                prev_pos[pos + len(self.spellings[symbol])] = pos
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return [symbol for symbol in symbols if symbol >= 0]


class StreamingMerger:
    """Encodes a word from arbitrary chunks of bytes, emitting each symbol once later input can no longer change it."""

    def __init__(self, merges: MergeRules) -> None:
        self.merges = merges
        self.pending = b""
        # Bytes within the lookahead are merged again with the next chunk, so the step should be much larger than it.
        self._step = 8 * merges.lookahead + 1

    def push(self, data: bytes) -> list[int]:
        """Consume a chunk of bytes and return the newly finalised symbols."""
        finalised = []
        for start in range(0, len(data), self._step):
            self.pending += data[start : start + self._step]
            remaining_bytes = len(self.pending)
            for symbol in (
                self.merges.merge(self.pending)
                if remaining_bytes > self.merges.lookahead
                else ()
            ):
                if (
                    remaining_bytes - len(self.merges.spellings[symbol])
                    < self.merges.lookahead
                ):
                    break
                remaining_bytes -= len(self.merges.spellings[symbol])
                finalised.append(symbol)
            self.pending = self.pending[len(self.pending) - remaining_bytes :]
        return finalised

    def finish(self, data: bytes = b"") -> list[int]:
        """Consume the last bytes of the word, flush the buffer and return the remaining symbols."""
        if not self.pending and len(data) <= self._step:
            return self.merges.merge(data)
        finalised = self.push(data)
        remainder, self.pending = self.pending, b""
        return finalised + self.merges.merge(remainder)
