"""Recognising licences sentence by sentence (German, Manabe and Inoue 2010), with built-in expressions only.

A text is cut into sentences, and those with a legal term or a cue are normalised and mapped to the identifiers of known
licence sentences, or of their clauses. Ordered rules then match the sequence of identifiers. So line wrapping, comment
marks, quotes and holders' names do not matter, while a missing or added clause does. Nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linksieve.functions.text import contains_any
from linksieve.llm.batches import unique_column_name, with_columns
from linksieve.llm.licence_rules import (
    CATEGORIES,
    CLAUSE_PATTERNS,
    CUE_WORDS,
    FALLBACK_RULES,
    LEGAL_TERMS,
    RULES,
    SENTENCE_PATTERNS,
    UNKNOWN,
    ClausePattern,
    LicenceRule,
    SentencePattern,
)
from linksieve.operators.columns import name_at

_LEGAL_TERM_PATTERN = "(?i)" + "|".join(
    term.replace(" ", r"\s++") for term in LEGAL_TERMS
)
_CUE_WORD_PATTERN = f"(?<![a-z])(?:{'|'.join(CUE_WORDS)})"
_COMMENT_PREFIX_PATTERN = r"(?m)^[ \t]*+(?:[/*#;%>]++|--)"
# Such lines often have no full stop, and would run into the next sentence.
_ONE_LINE_STATEMENT_PATTERN = r"(?m)^[ \t]*+(?:(?i:copyright)[ \t]++(?:\([cC]\)|©|\d)|©).*+|SPDX-License-Identifier:.*+"
_SENTENCE_END_PATTERN = r"(?<=[.!?])(?<!\b[vV]\.|\bInc\.|\bLtd\.)\s++|[:;\n][ \t\r]*+\n"
_SPDX_TAG_PATTERN = r"SPDX-License-Identifier:[ \t]*+([\w(][\w.+() -]*[\w+)])"
_LICENCE_MARKER_PATTERN = "<([^>]++)>"


def scan_licences(
    documents: DataFrame,
    sentences: Sequence[SentencePattern] = SENTENCE_PATTERNS,
    rules: Sequence[LicenceRule] = RULES,
    clauses: Sequence[ClausePattern] = CLAUSE_PATTERNS,
) -> DataFrame:
    """Add ``sentence_ids``, ``licences`` and ``licence_category`` for the whole ``text``, replacing any such columns.

    ``sentence_ids`` lists the legal sentences or their clauses in order, with 'unknown' for those not recognised.
    ``licences`` holds the distinct SPDX names, sorted. The category is the most restrictive of theirs. In an SPDX tag
    'A OR B' counts as the more lenient, and a name that is not known never as permissive. The category is also
    'unknown' if there are legal sentences but no licence, and 'none' otherwise, as for a null or empty text.

    Where several patterns or rules fit the same words, the first listed wins. Rows are judged one by one, in time
    linear in their length, so repeats and nulls in other columns pass through, and an empty table stays empty.
    The cues cover only the built-in patterns; with any others, every sentence of every text is read.
    """
    lowered = unique_column_name(documents, "lowered")
    has_own_patterns = not {*sentences, *clauses} <= {
        *SENTENCE_PATTERNS,
        *CLAUSE_PATTERNS,
    }

    def has_cue(text: Column) -> Column:
        return F.lit(True) if has_own_patterns else text.rlike(_CUE_WORD_PATTERN)

    legal = F.filter(
        _split_sentences(F.col("text")),
        lambda one: one.rlike(_LEGAL_TERM_PATTERN) | has_cue(F.lower(one)),
    )
    readings = F.transform(
        legal,
        lambda sentence: F.struct(
            sentence.alias("raw"), _normalize_sentence(sentence).alias("plain")
        ),
    )
    identifiers = F.transform(
        readings,
        lambda one: _match_sentence_ids(one["raw"], one["plain"], sentences, clauses),
    )
    # A term of two words may be wrapped, so a text is passed over only if it lacks even their longest word.
    hints = sorted(
        {max(term.split(), key=len) if len(term) > 5 else term for term in LEGAL_TERMS}
    )
    is_worth_reading = contains_any(F.col(lowered), hints) | has_cue(F.col(lowered))
    found = F.when(is_worth_reading, F.flatten(identifiers)).otherwise(F.array())
    rows = with_columns(
        documents.withColumn(lowered, F.lower("text")), {"sentence_ids": found}
    ).drop(lowered)

    proven = _apply_rules(rules, F.col("sentence_ids"))
    has_sentences = F.size("sentence_ids") > 0
    licences = F.coalesce(
        F.nullif(proven, F.array()), _apply_rules(FALLBACK_RULES, F.col("sentence_ids"))
    )
    rows = with_columns(
        rows, {"licences": F.when(has_sentences, licences).otherwise(F.array())}
    )

    strictest = name_at(
        list(CATEGORIES), F.array_min(F.transform("licences", _permissiveness_rank))
    )
    category = F.coalesce(strictest, F.when(has_sentences, UNKNOWN), F.lit("none"))
    return with_columns(rows, {"licence_category": category})


def _permissiveness_rank(licence: Column) -> Column:
    """The place of a licence's category: the most lenient of a plain choice, and otherwise the strictest part's."""

    def place(name: Column) -> Column:
        known = (
            F.when(name.rlike(pattern), number)
            for number, pattern in enumerate(CATEGORIES.values())
            if pattern
        )
        return F.coalesce(*known, F.lit(list(CATEGORIES).index(UNKNOWN)))

    places = F.transform(
        F.split(F.regexp_replace(licence, r"\( *| *\)", ""), "(?i) +(?:AND|OR) +"),
        place,
    )
    return F.when(licence.rlike("(?i) AND "), F.array_min(places)).otherwise(
        F.array_max(places)
    )


def _split_sentences(text: Column) -> Column:
    prose = F.regexp_replace(
        F.regexp_replace(text, _COMMENT_PREFIX_PATTERN, ""),
        _ONE_LINE_STATEMENT_PATTERN,
        "\n\n$0\n\n",
    )
    return F.split(prose, _SENTENCE_END_PATTERN)


def _normalize_sentence(sentence: Column) -> Column:
    spelled = F.regexp_replace(
        F.regexp_replace(F.lower(sentence), "licence", "license"), "©", " copyright "
    )
    return F.trim(F.regexp_replace(spelled, r"(?!(?<=\d)\.\d)[^\p{L}\d]++", " "))


def _match_sentence_ids(
    raw: Column,
    normalized: Column,
    sentences: Sequence[SentencePattern],
    clauses: Sequence[ClausePattern],
) -> Column:
    """A sentence's identifiers, none for plain prose. An SPDX tag's carries its expression, with '_' for spaces."""
    expression = F.translate(F.regexp_extract(raw, _SPDX_TAG_PATTERN, 1), " ", "_")
    tag = F.when(
        raw.rlike(_SPDX_TAG_PATTERN), F.concat(F.lit("<spdx:"), expression, F.lit(">"))
    )
    known = (
        F.when(
            normalized.rlike(rf"\b{pattern}"),
            F.regexp_replace(normalized, rf"\A.*?\b{pattern}.*+", f"<{name}>"),
        )
        for name, pattern in sentences
    )
    marked = normalized
    for name, pattern, context in clauses:
        # In upper case, a mark is out of reach of the later patterns.
        mark = F.lit(f"<{name.upper()}>")
        in_context = (
            F.when(normalized.rlike(rf"\b{context}"), mark).otherwise("$0")
            if context
            else mark
        )
        marked = F.regexp_replace(marked, F.lit(rf"\b{pattern}"), in_context)
    unmarked = F.when(raw.rlike(_LEGAL_TERM_PATTERN), f"<{UNKNOWN}>").otherwise("")
    by_clause = F.regexp_replace(F.lower(marked), F.lit(r"\A[^<]*+\z"), unmarked)
    return F.array_distinct(
        F.regexp_extract_all(
            F.coalesce(tag, *known, by_clause), F.lit(_LICENCE_MARKER_PATTERN)
        )
    )


def _apply_rules(rules: Sequence[LicenceRule], identifiers: Column) -> Column:
    """Let each rule in turn replace what it matches by a mark with its licence, and gather the marks."""
    sequence = F.concat(F.array_join(identifiers, " "), F.lit(" "))
    for licence, pattern in rules:
        sequence = F.regexp_replace(sequence, rf"(?<!\S){pattern}", f"<{licence}> ")
    return F.sort_array(
        F.array_distinct(
            F.regexp_extract_all(
                F.translate(sequence, "_", " "), F.lit(_LICENCE_MARKER_PATTERN)
            )
        )
    )
