"""Parsing of uploaded CSV files ingested as raw records ``(line_id, file_name, raw_line)``.

Every file has its own header, so column indexes are resolved per file into a lookup table that is
joined to the records on ``file_name``. No file is ever collected onto a single node.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linksieve.functions.text import decode_utf8, empty_to_null
from linksieve.operators.joins import hot_keys, join_lookup
from linksieve.sources.outputs import OutputFolder, StoredTable
from linksieve.sources.tables import NULL_TOKENS

log = logging.getLogger(__name__)

# URL and label column names in each source's exports. A file is assigned to the first matching source.
SOURCE_COLUMNS = {1: ("URL", "label"), 2: ("url", "type")}

_FIELD_PATTERN = r',((?:"(?:[^"]++|"")*+")?+[^,]*+)'


def parse_upload_headers(lines: DataFrame) -> DataFrame:
    """Parse each CSV file's first non-empty line into ``header_line_id`` and ``header``; both are null if none."""
    first_line = F.min(
        F.when(F.col("line").isNotNull(), F.struct("line_id", "line"))
    ).alias("first")
    header = F.transform(
        _split_fields(F.regexp_replace("first.line", "\\A\ufeff", "")), _unquote
    )
    return (
        _decode_csv_lines(lines)
        .groupBy("file_name")
        .agg(first_line)
        .select(
            "file_name",
            F.col("first.line_id").alias("header_line_id"),
            header.alias("header"),
        )
    )


def detect_source_layouts(
    headers: DataFrame, source_columns: Mapping[int, tuple[str, str]] = SOURCE_COLUMNS
) -> DataFrame:
    """Return each file's ``source`` and column indexes ``url_at`` and ``label_at``, or nulls if no source matches."""
    candidates = []
    for source, (url_column, label_column) in source_columns.items():
        url_index = _header_index(url_column)
        label_index = _header_index(label_column)
        layout = F.struct(
            F.lit(source).alias("source"),
            url_index.alias("url_at"),
            label_index.alias("label_at"),
        )
        candidates.append(F.when((url_index >= 0) & (label_index >= 0), layout))
    return headers.withColumn("layout", F.coalesce(*candidates)).select(
        "file_name", "header_line_id", "layout.*"
    )


def report_unusable_files(
    layouts: DataFrame, output: OutputFolder
) -> StoredTable | None:
    """Write any files that :func:`detect_source_layouts` left unmatched to ``unusable_uploads`` and log a warning."""
    unmatched_df = layouts.filter(F.col("source").isNull()).select("file_name")
    unmatched_count = unmatched_df.count()
    report = output.write_side_output(
        unmatched_df, "unusable_uploads", has_rows=unmatched_count > 0
    )
    if report:
        log.warning(
            "%d uploads lack a URL or label column and are skipped; see %s",
            unmatched_count,
            report.location,
        )
    return report


def parse_labeled_records(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Extract the untrimmed ``url`` and ``raw_label`` from every record in the files that match a source."""
    records = _select_data_records(
        lines, layouts.filter(F.col("source").isNotNull())
    ).withColumn("fields", _split_fields(F.col("line")))
    return records.select(
        "line_id",
        "file_name",
        "source",
        _parse_field(F.get("fields", "url_at")).alias("url"),
        _parse_field(F.get("fields", "label_at")).alias("raw_label"),
    )


def validate_url_files(lines: DataFrame, url_column: str = "url") -> DataFrame:
    """Return the column, record and non-null URL counts of each CSV file, with a validation ``verdict``."""
    headers = parse_upload_headers(lines).select(
        "file_name",
        "header_line_id",
        F.coalesce(F.array_size("header"), F.lit(0)).alias("column_count"),
        F.coalesce(_header_index(url_column), F.lit(-1)).alias("url_at"),
    )
    is_record = F.col("line").isNotNull() & (F.col("line_id") > F.col("header_line_id"))
    url = F.when(
        is_record & (F.col("url_at") >= 0),
        _parse_field(F.get(_split_fields(F.col("line")), "url_at")),
    )
    verdict = (
        F.when(F.col("url_at") < 0, "missing_url_column")
        .when(F.col("url_rows") == 0, "no_urls")
        .otherwise("ok")
    )
    return (
        _join_file_metadata(lines, headers)
        .groupBy("file_name", "column_count", "url_at")
        .agg(F.count_if(is_record).alias("data_rows"), F.count(url).alias("url_rows"))
        .select(
            "file_name",
            "column_count",
            "data_rows",
            "url_rows",
            verdict.alias("verdict"),
        )
    )


def _decode_csv_lines(lines: DataFrame) -> DataFrame:
    """Filter to CSV files and decode each raw record into ``line``, which is null if the result is empty."""
    line = empty_to_null(decode_utf8(F.col("raw_line")))
    return lines.filter(F.col("file_name").endswith(".csv")).select(
        "line_id", "file_name", line.alias("line")
    )


def _join_file_metadata(lines: DataFrame, file_metadata: DataFrame) -> DataFrame:
    return join_lookup(
        _decode_csv_lines(lines),
        file_metadata,
        ["file_name"],
        "inner",
        hot_keys(lines, ["file_name"]),
    )


def _select_data_records(lines: DataFrame, file_metadata: DataFrame) -> DataFrame:
    joined_df = _join_file_metadata(lines, file_metadata)
    return joined_df.filter(
        F.col("line").isNotNull() & (F.col("line_id") > F.col("header_line_id"))
    )


def _header_index(column_name: str) -> Column:
    """Return the zero-based index of the first header field with the given name, or -1 if there is none."""
    return (F.array_position("header", column_name) - 1).cast("int")


def _split_fields(line: Column) -> Column:
    """Split a CSV record into an array of fields, preserving quotes."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD_PATTERN), 1)


def _unquote(field: Column) -> Column:
    stripped = F.regexp_replace(field, r'\A"|"\z', "")
    return F.when(
        field.startswith('"'), F.replace(stripped, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def _parse_field(field: Column) -> Column:
    null_values = [
        variant for token in ("", *NULL_TOKENS) for variant in (token, f'"{token}"')
    ]
    return F.when(~field.isin(null_values), _unquote(field))
