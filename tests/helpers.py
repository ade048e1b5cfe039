"""Helpers for comparing Spark results with expected rows."""

import math
import tomllib
from bisect import bisect_left, bisect_right
from datetime import datetime
from pathlib import Path

RESULT_COLUMNS = tomllib.loads(
    Path(__file__).with_name("result_columns.toml").read_text()
)


def run_query(query, spark, folder):
    """Run a query, assert that its column names, order and types match the declared schema, and return the result."""
    expected_schema = RESULT_COLUMNS["queries"][query.__name__].format(
        **RESULT_COLUMNS["groups"]
    )
    result_df = query(spark, folder)
    assert result_df.dtypes == [
        tuple(column.split()) for column in expected_schema.split(",")
    ]
    return result_df


def collect_rows(df):
    return df.toArrow().to_pylist()


def assert_rows(df, expected):
    """Assert that ``df`` has the expected rows in any order, comparing only its columns. Missing keys count as null."""
    columns = df.columns

    def normalize_and_sort(rows):
        return sorted(
            ([_normalize_value(row.get(name)) for name in columns] for row in rows),
            key=_order,
        )

    actual_rows = normalize_and_sort(collect_rows(df))
    expected_rows = normalize_and_sort(expected)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        differences = {
            name: pair
            for name, pair in zip(columns, zip(actual_row, expected_row))
            if not _values_match(*pair)
        }
        assert (
            not differences
        ), f"(got, wanted) {differences} in the row that starts with {actual_row[:3]}"


def auc(rows, score_col):
    negatives = sorted(row[score_col] for row in rows if row["label"] == 0)
    positives = [row[score_col] for row in rows if row["label"] == 1]
    u_statistic = (
        sum(
            bisect_left(negatives, value) + bisect_right(negatives, value)
            for value in positives
        )
        / 2
    )
    return u_statistic / (len(positives) * len(negatives))


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _normalize_value(value):
    return f"{value.timestamp():.6f}" if isinstance(value, datetime) else value


def _order(row):
    return [
        f"{value + 0.0:+030.6f}" if isinstance(value, int | float) else repr(value)
        for value in row
    ]


def _values_match(actual, expected):
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected
