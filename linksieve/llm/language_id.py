"""Language identification by cross-parsing entropy (Ziv and Merhav 1993).

Each language is represented by the suffix automaton of a labelled reference text. A document is parsed greedily,
from left to right, into the longest phrases that occur in the reference. The bits per byte needed to encode those
phrases estimate the document's cross entropy with the language, and the language with the lowest value is predicted.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linksieve.errors import InputError
from linksieve.llm.arrays import (
    slice_by_weight,
    lists,
    lengths_to_offsets,
    to_struct_array,
)
from linksieve.llm.batches import BATCH_BYTES, append_computed_columns, encode_utf8
from linksieve.llm.words import SPACE, WordBatch
from linksieve.operators.columns import map_lookup
from linksieve.scratch import workspace

UNDETERMINED = "und"
MAX_LANGUAGES = 2000
MAX_MODEL_BYTES = 256 * 1024 * 1024

_AUTOMATA_SCHEMA = "lang string, reference_bytes bigint, sources array<int>, symbols binary, targets array<int>"
_BYTES_PER_TRANSITION = 9
_LETTERS_ONLY_TABLE = bytes(
    code if code >= 0x80 or chr(code).isalpha() else SPACE for code in range(256)
)

# Texts are split into fixed-size lanes that are parsed in lockstep, each after a warm-up on the end of the previous
# lane. Both sizes only affect performance.
_LANE_BYTES = 256
_WARMUP_BYTES = 64
_PADDING = 0
_PHRASE_LENGTH_BITS = 8
# Typical phrase length for text in the same script as the reference but in a different language.
_RANDOM_MATCH_BYTES = 2


@dataclass(frozen=True)
class LanguageModel:
    """A language identification model that stores one row of suffix automaton transitions per language."""

    automata: pa.Table

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        sample_documents: int = 1000,
        reference_bytes: int = 65536,
    ) -> LanguageModel:
        """Fit the model on ``text`` and ``lang``, ignoring rows with a null label or no letters.

        The two parameters are the only limits: each language's reference has at most ``reference_bytes``, taken
        evenly from the middle of up to ``sample_documents`` rows sampled by hash. Duplicates count once.
        """
        valid_df = labelled_df.filter(
            F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
        )
        valid_df = valid_df.select("doc_id", "text", F.col("lang").cast("string"))
        sample_df = _sample_per_language(valid_df, sample_documents, reference_bytes)

        def build_automaton_row(rows: pa.Table) -> pa.Table:
            texts = rows.sort_by("place")["text"]
            batches = slice_by_weight(pc.binary_length(texts).to_numpy(), BATCH_BYTES)
            reference = _build_reference_text(
                [text for batch in batches for text in normalize(texts[batch])],
                reference_bytes,
            )
            sources, symbols, targets = build_suffix_automaton(reference)
            return pa.table(
                {
                    "lang": rows["lang"][:1],
                    "reference_bytes": [len(reference)],
                    "sources": lists([len(sources)], sources),
                    "symbols": [symbols.astype(np.uint8).tobytes()],
                    "targets": lists([len(targets)], targets),
                }
            )

        with workspace(labelled_df.sparkSession, "languages") as space:
            return cls._from_rows(
                space.step(
                    sample_df.groupBy("lang").applyInArrow(
                        build_automaton_row, _AUTOMATA_SCHEMA
                    )
                )
            )

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> LanguageModel:
        """Load a model written by :meth:`save`."""
        return cls._from_rows(spark.read.schema(_AUTOMATA_SCHEMA).parquet(location))

    @classmethod
    def _from_rows(cls, automata: DataFrame) -> LanguageModel:
        num_transitions = automata.agg(F.sum(F.octet_length("symbols"))).first()[0] or 0
        if num_transitions * _BYTES_PER_TRANSITION > MAX_MODEL_BYTES:
            raise InputError(
                "The language model is too large to broadcast; use fewer labels or reference bytes"
            )
        return cls(automata.toArrow().sort_by("lang"))

    def save(self, spark: SparkSession, location: str) -> None:
        """Write the model as Parquet."""
        spark.createDataFrame(self.automata, _AUTOMATA_SCHEMA).write.parquet(location)

    def identify(self, documents: DataFrame) -> DataFrame:
        """Add ``lang_pred``, ``score`` and ``bits_per_byte``, computed only from the full ``text``.

        ``score`` is the fraction of bits the predicted language saves over the runner-up, or over the random baseline
        if that is better. It is near 0 for gibberish and evenly mixed languages, and 0 for ties, which go to the first
        label in sort order. Null text, text with no letters, and any text under an empty model get 'und', score 0 and
        null bits. Rows are scored independently, so duplicates and nulls in other columns pass through, and memory
        usage grows only with the longest text. Existing columns with the same names are overwritten.
        """
        automata = documents.sparkSession.sparkContext.broadcast(self.automata)
        valid_text = F.when(F.col("text").rlike(r"\p{L}"), F.make_valid_utf8("text"))
        schema = "lang_pred string, score double, bits_per_byte double"
        return append_computed_columns(
            documents,
            lambda texts: _predict_languages(texts, automata.value),
            [valid_text],
            schema,
        )


def normalize(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Convert to lowercase UTF-8 with one space after each word. ASCII digits and punctuation separate words."""
    words = WordBatch.split(encode_utf8(pc.utf8_lower(texts)), _LETTERS_ONLY_TABLE)
    return words.phrases(words.bounds[:-1], words.counts)


def build_suffix_automaton(text: bytes) -> np.ndarray:
    """Return the sources, symbols and targets of the minimal automaton whose paths from state 0 are the substrings."""
    transitions: list[dict[int, int]] = [{}]
    suffix_links, lengths, last = [-1], [0], 0
    for symbol in text:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        lengths.append(lengths[state] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = transitions[state][symbol]
        if lengths[target] == lengths[state] + 1:
            suffix_links[last] = target
            continue
        clone = len(transitions)
        transitions.append(dict(transitions[target]))
        suffix_links.append(suffix_links[target])
        lengths.append(lengths[state] + 1)
        suffix_links[target] = suffix_links[last] = clone
        while state >= 0 and transitions[state][symbol] == target:
            transitions[state][symbol] = clone
            state = suffix_links[state]
    edges = [
        (state, *edge)
        for state, outgoing in enumerate(transitions)
        for edge in outgoing.items()
    ]
    return np.array(edges, np.int32).reshape(-1, 3).T.copy()


def count_phrases(
    texts: Sequence[bytes], automata: Sequence[Sequence[np.ndarray]]
) -> np.ndarray:
    """Count the phrases in the greedy longest-match parse of each normalized text, for each automaton.

    A byte missing from the reference counts as its own phrase, and a phrase can be as long as the reference.
    """
    # Every text ends in padding, which terminates its last phrase, so all lanes can be parsed as one sequence.
    lanes_per_text = [len(text) // _LANE_BYTES + 1 for text in texts]
    padded = b"".join(
        text.ljust(num_lanes * _LANE_BYTES, bytes([_PADDING]))
        for text, num_lanes in zip(texts, lanes_per_text)
    )
    lane_symbols = np.frombuffer(padded, np.uint8).reshape(-1, _LANE_BYTES).T.copy()
    lane_counts = (
        _count_phrases_per_lane(lane_symbols, *_build_transition_table(*automaton))
        for automaton in automata
    )
    return np.array(
        [
            np.diff(lengths_to_offsets(counts)[lengths_to_offsets(lanes_per_text)])
            for counts in lane_counts
        ]
    )


def _count_phrases_per_lane(
    lane_symbols: np.ndarray, table: np.ndarray, columns: np.ndarray, reset_state: int
) -> np.ndarray:
    """Count the phrases that start in each lane, with each lane resuming from the previous lane's end state.

    Parses from different offsets converge quickly, so a short warm-up almost always predicts that state. Mispredicted
    lanes are reparsed sequentially, each at most once.
    """

    def advance(states: np.ndarray, chunk: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        counts = np.zeros(len(states), np.int32)
        for symbols in chunk:
            entries = table.take(states + columns.take(symbols))
            counts += entries & 1
            states = entries >> 1
        return states, counts

    num_lanes = lane_symbols.shape[1]
    table_view = memoryview(table)
    start_states = np.roll(
        advance(np.full(num_lanes, reset_state), lane_symbols[-_WARMUP_BYTES:])[0], 1
    )
    end_states, phrase_counts = advance(start_states, lane_symbols)
    for lane in np.flatnonzero(start_states != np.roll(end_states, 1)).tolist():
        while lane < num_lanes and start_states[lane] != end_states[lane - 1]:
            state, count = int(end_states[lane - 1]), 0
            for column in columns.take(lane_symbols[:, lane]).tolist():
                entry = table_view[state + column]
                state, count = entry >> 1, count + (entry & 1)
            start_states[lane], end_states[lane], phrase_counts[lane] = (
                end_states[lane - 1],
                state,
                count,
            )
            lane += 1
    return phrase_counts


def _build_transition_table(
    sources: np.ndarray, symbols: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return a flat table with one row per state, the byte-to-column mapping, and the reset state's row offset.

    No phrase is in progress in the reset state. Each entry packs the next state's row offset with a low bit that is
    set when the byte starts a new phrase.
    """
    alphabet = np.unique(symbols)
    width = len(alphabet) + 2
    unknown_column = len(alphabet)
    padding_column = len(alphabet) + 1
    columns = np.full(256, unknown_column)
    columns[alphabet], columns[_PADDING] = np.arange(len(alphabet)), padding_column
    reset_state = int(targets.max()) + 1

    restart_states = np.full(width, reset_state, np.int32)
    restart_states[columns[symbols[sources == 0]]] = targets[sources == 0]
    table = np.tile(2 * width * restart_states + 1, (reset_state + 1, 1))
    table[sources, columns[symbols]] = 2 * width * targets
    table[:, padding_column] = 2 * width * reset_state
    return table.ravel(), columns, width * reset_state


def _sample_per_language(
    labelled_df: DataFrame, sample_size: int, reference_bytes: int
) -> DataFrame:
    """Sample up to ``sample_size`` rows per ``lang``, ranked by ``place``, with ``text`` cut to the reference size.

    Rows are downsampled to about twice that many before the shuffle, so a whole language never lands in one partition.
    """
    row_hash = F.xxhash64("doc_id", "text")
    counts = dict(
        labelled_df.groupBy("lang")
        .agg(F.approx_count_distinct(row_hash))
        .take(MAX_LANGUAGES + 1)
    )
    if len(counts) > MAX_LANGUAGES:
        raise InputError(
            f"There are more than {MAX_LANGUAGES} different language labels"
        )
    hash_bucket = F.pmod(row_hash, map_lookup(counts or {"": 1}, F.col("lang")))
    cleaned_text = F.regexp_replace(
        F.make_valid_utf8("text"), r"[\p{ASCII}&&\P{Alpha}]++", " "
    )
    sample_df = labelled_df.select(
        "lang", hash_bucket.alias("draw"), cleaned_text.alias("text")
    ).filter(F.col("draw") < 2 * sample_size + 20)
    start = F.greatest(F.lit(1), ((F.length("text") - reference_bytes) / 2).cast("int"))
    sample_df = sample_df.withColumn(
        "text", F.substr("text", start, F.lit(reference_bytes + 1))
    )
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "text"))
    return sample_df.withColumn("place", row_number).filter(
        F.col("place") <= sample_size
    )


def _build_reference_text(excerpts: Sequence[bytes], max_bytes: int) -> bytes:
    """Concatenate up to ``max_bytes``, split evenly across the distinct excerpts. Unused quota goes to longer ones."""
    parts = sorted(dict.fromkeys(excerpts), key=len)
    for index, part in enumerate(parts):
        quota = math.ceil(max_bytes / (len(parts) - index))
        # The middle of a document is the least likely to be boilerplate.
        parts[index] = part[max(len(part) - quota, 0) // 2 :][:quota]
        max_bytes -= len(parts[index])
    return b"".join(parts) or b" "


def _predict_languages(texts: pa.Array, automata: pa.Table) -> pa.StructArray:
    if not len(automata):
        languages = pa.repeat(UNDETERMINED, len(texts))
        return to_struct_array(
            lang_pred=languages,
            score=np.zeros(len(texts)),
            bits_per_byte=pa.nulls(len(texts), "float64"),
        )

    normalized = normalize(texts)
    sizes = np.array([len(text) for text in normalized])
    transitions = [
        (
            sources.values.to_numpy(),
            np.frombuffer(symbols.as_buffer(), np.uint8),
            targets.values.to_numpy(),
        )
        for sources, symbols, targets in zip(
            automata["sources"], automata["symbols"], automata["targets"]
        )
    ]
    # A phrase is encoded as its offset in the reference plus its length, which corrects for unequal reference sizes.
    phrase_bits = (
        np.log2(automata["reference_bytes"].to_numpy())[:, None] + _PHRASE_LENGTH_BITS
    )
    entropies = (
        np.maximum(count_phrases(normalized, transitions), 1)
        * phrase_bits
        / np.maximum(sizes, 1)
    )
    best, *others = np.sort(entropies, axis=0)
    runner_up = np.minimum(
        others[0] if others else np.inf, phrase_bits.max() / _RANDOM_MATCH_BYTES
    )
    predictions = automata["lang"].combine_chunks().take(entropies.argmin(axis=0))
    return to_struct_array(
        lang_pred=pc.if_else(pa.array(sizes > 0), predictions, UNDETERMINED),
        score=np.where(sizes > 0, np.maximum(1 - best / runner_up, 0), 0),
        bits_per_byte=pa.array(best, mask=sizes == 0),
    )
