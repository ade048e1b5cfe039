"""Column expressions for text metrics and cleanup. Lengths and positions are in Unicode code points."""

from __future__ import annotations

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHITE_SPACE = r"\p{IsWhite_Space}\x1c-\x1f"

# Superscripts, circled numbers and similar characters are digits, but not decimal digits.
_NON_DECIMAL_DIGITS = "".join(
    char for char in map(chr, range(0x20000)) if char.isdigit() and not char.isdecimal()
)

# Patterns that match runs of non-digits and non-letters. Java scans a run of a single Unicode category
# several times faster than it evaluates a compound character class at each position.
NON_DIGITS = rf"\P{{N}}+|(?!\p{{Nd}})[^{_NON_DECIMAL_DIGITS}]"
NON_LETTERS = r"\P{L}+"

_DECIMAL_NUMBER = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"

# Well-formed UTF-8 byte sequences (RFC 3629), matched against text decoded as one character per byte.
_UTF8_SEQUENCES = (
    r"(?:[\x00-\x7f]|[\xc2-\xdf][\x80-\xbf]"
    r"|(?:\xe0[\xa0-\xbf]|\xed[\x80-\x9f]|[\xe1-\xec\xee\xef][\x80-\xbf])[\x80-\xbf]"
    r"|(?:\xf0[\x90-\xbf]|\xf4[\x80-\x8f]|[\xf1-\xf3][\x80-\xbf])[\x80-\xbf]{2})++"
)


def to_flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return the ratio of a count to its total, or 0 if both are 0."""
    return numerator / F.greatest(denominator, F.lit(1))


def null_to_empty(text: Column) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def empty_to_null(text: Column) -> Column:
    """Replace an empty string with null."""
    return F.when(text != "", text)


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace. Spark's ``trim`` removes only U+0020."""
    return F.regexp_extract(text, rf"(?s)\A[{_WHITE_SPACE}]*+(.*[^{_WHITE_SPACE}])?", 1)


def is_blank(text: Column) -> Column:
    """Check whether the text is empty or contains only whitespace."""
    return text.rlike(rf"\A[{_WHITE_SPACE}]*+\z")


def substring_before(text: Column, separator: str) -> Column:
    """Return the text before the first separator, or the whole text if there is none."""
    return F.substring_index(text, separator, 1)


def substring_after(text: Column, separator: str) -> Column:
    """Return the text after the first separator, or '' if there is none."""
    return F.substr(
        text, F.length(substring_before(text, separator)) + (len(separator) + 1)
    )


def substring_after_last(text: Column, separator: str) -> Column:
    """Return the text after the last separator, or the whole text if there is none."""
    return F.substring_index(text, separator, -1)


def contains_any(text: Column, substrings: Iterable[str]) -> Column:
    """Check whether the text contains any of the substrings."""
    return reduce(
        operator.or_, (F.contains(text, F.lit(substring)) for substring in substrings)
    )


def count_char(text: Column, char: str) -> Column:
    """Count the occurrences of an ASCII character. Uses byte lengths because they do not require a scan."""
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(char)))


def count_segments(text: Column, separator: str) -> Column:
    """Count the segments delimited by an ASCII separator, including empty ones. Returns 0 for empty text."""
    return F.when(text == "", 0).otherwise(count_char(text, separator) + 1)


def count_substring(text: Column, substring: str) -> Column:
    """Count the non-overlapping occurrences of ``substring``."""
    removed_bytes = F.octet_length(text) - F.octet_length(
        F.replace(text, F.lit(substring))
    )
    return (removed_bytes / len(substring.encode())).cast("int")


def count_digits(text: Column) -> Column:
    """Count the digits in any Unicode script."""
    return F.length(F.regexp_replace(text, NON_DIGITS, ""))


def count_letters(text: Column) -> Column:
    """Count the letters in any Unicode script."""
    return F.length(text) - F.length(F.regexp_replace(text, r"\p{L}+", ""))


def first_index(text: Column, char: str) -> Column:
    """Return the zero-based index of the first ``char``, or -1 if not found."""
    return F.instr(text, char) - 1


def last_index(text: Column, char: str) -> Column:
    """Return the zero-based index of the last ``char``, or -1 if not found."""
    return F.length(text) - F.length(substring_after_last(text, char)) - 1


def first_index_not_matching(text: Column, skip_pattern: str) -> Column:
    """Return the zero-based index of the first character not matched by a pattern such as :data:`NON_DIGITS`, or -1.

    Measures the prefix ending at that character, because ``regexp_instr`` counts UTF-16 code units.
    """
    return F.length(F.regexp_extract(text, rf"(?s)\A(?:{skip_pattern})*+.", 0)) - 1


def entropy(text: Column) -> Column:
    """Compute the base-2 Shannon entropy of the characters. Returns 0 for null or empty text.

    For n characters with counts c, the entropy is ``(n log n - sum(c log c)) / n``. Characters that occur
    once contribute nothing to the sum, so only runs of two or more in the sorted text are aggregated.
    """

    def n_log_n(count: Column) -> Column:
        return count * F.ln(count)

    runs = F.regexp_extract_all(
        F.array_join(F.sort_array(F.split(text, "")), ""), F.lit(r"(?s)(.)\1++"), 0
    )
    run_sum = F.aggregate(
        runs, F.lit(0.0), lambda acc, run: acc + n_log_n(F.length(run))
    )
    length = F.length(text)
    return F.when(
        length > 1, (n_log_n(length) - run_sum) / length / math.log(2)
    ).otherwise(0.0)


def parse_double(text: Column) -> Column:
    """Parse trimmed text as a double, or return null. A plain cast would also accept '1d', '0x1p0' and 'NaN'."""
    return F.regexp_substr(strip(text), F.lit(_DECIMAL_NUMBER)).try_cast("double")


def is_finite(number: Column) -> Column:
    """Check whether a double is neither NaN nor infinite. Spark orders NaN above infinity."""
    return F.abs(number) < float("inf")


def decode_utf8(raw: Column) -> Column:
    """Decode bytes as UTF-8, dropping any bytes that are not part of a well-formed sequence."""
    text = raw.cast("string")
    valid_runs = F.regexp_extract_all(
        F.decode(raw, "ISO-8859-1"), F.lit(_UTF8_SEQUENCES), 0
    )
    repaired = F.encode(F.array_join(valid_runs, ""), "ISO-8859-1").cast("string")
    return F.when(F.is_valid_utf8(text), text).otherwise(repaired)
