"""Expressions for ``array<struct<name, value>>`` columns, such as HTTP headers and certificate names.

These are arrays rather than maps because names may repeat and any element or field may be null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def get_header_names(headers: Column) -> Column:
    """Return the lowercased header names in their original order."""
    return F.transform(headers["name"], lambda name: F.lower(name))


def get_first_header(headers: Column, names: Column, name: str) -> Column:
    """Return the value of the first header called ``name``. ``names`` is the result of :func:`get_header_names`."""
    return F.get(headers, (F.array_position(names, name) - 1).cast("int"))["value"]


def get_header_values(headers: Column, names: Column, name: str) -> Column:
    """Return the values of all headers called ``name``. ``names`` is the result of :func:`get_header_names`."""
    return F.filter(headers["value"], lambda _, index: F.get(names, index) == name)


def mappings_equal(left: Column, right: Column) -> Column:
    """Check whether two arrays are equal as mappings, using each name's last value and treating null as empty."""
    left, right = (F.coalesce(pairs, F.array()) for pairs in (left, right))
    # Checking the last pair first rules out most mismatches without the expensive full comparison.
    last_pair = F.try_element_at(left, F.lit(-1))
    return (last_pair.isNull() | F.array_contains(right, last_pair)) & (
        _to_sorted_mapping(left) == _to_sorted_mapping(right)
    )


def _to_sorted_mapping(pairs: Column) -> Column:
    def is_last_occurrence(pair: Column, index: Column) -> Column:
        later_pairs = F.array_compact(F.slice(pairs, index + 2, F.size(pairs)))
        return pair.isNotNull() & ~F.exists(
            later_pairs, lambda other: other["name"].eqNullSafe(pair["name"])
        )

    return F.sort_array(F.filter(pairs, is_last_occurrence))
