"""Helpers for selecting and adding columns on DataFrames with arbitrary column names."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name with backticks so Spark does not treat dots as nested field access."""
    return "`" + name.replace("`", "``") + "`"


def select_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select the named columns in the given order."""
    return df.selectExpr(*map(quoted, names))


def append_features(
    df: DataFrame, features: Mapping[str, Column], keep_columns: Sequence[str]
) -> DataFrame:
    """Select ``keep_columns`` followed by the features. A feature replaces a column of the same name."""
    passthrough_columns = [
        quoted(name) for name in keep_columns if name not in features
    ]
    return df.select(
        *passthrough_columns,
        *(feature.alias(name) for name, feature in features.items()),
    )


def filter_computed(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on expensive computed columns without triggering predicate pushdown.

    Spark pushes a plain filter below the projection and inlines a column's expression once per
    reference. Exploding zero or one element filters the same rows but is not pushed down.
    """
    return df.withColumn(
        "_kept", F.explode(F.when(condition, F.array(F.lit(True))))
    ).drop("_kept")


def stack_rows(output_rows: Iterable[Sequence[Column | str]]) -> Column:
    """Build a ``stack`` expression that expands each input row into the given output rows."""
    output_rows = list(output_rows)
    return F.stack(
        F.lit(len(output_rows)), *(value for row in output_rows for value in row)
    )


def as_double_array(names: Sequence[str]) -> Column:
    """Combine the named numeric columns into one ``array<double>``."""
    return F.expr(f"array({', '.join(f'double({quoted(name)})' for name in names)})")


def constant_array(values: Sequence, element_type: str) -> Column:
    """Build an array literal from a single JSON string, since ``lit`` would make one JVM call per element."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def name_at(names: Sequence[str], position: Column) -> Column:
    """Return the name at a zero-based position, to recover column names after exploding :func:`as_double_array`."""
    return F.get(constant_array(names, "string"), position)


def map_lookup(mapping: Mapping, key: Column) -> Column:
    """Look up the key in a small literal map; null if it is not found."""
    return F.try_element_at(
        F.create_map(*(F.lit(item) for pair in mapping.items() for item in pair)), key
    )
