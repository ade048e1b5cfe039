"""Queries that read uploaded CSV files or export a table as CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linksieve.queries.common import create_temp_output
from linksieve.scratch import store
from linksieve.sources import uploads
from linksieve.sources.tables import Tables


def scan_labeled_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the URL and raw label from each uploaded record, and report files that are missing either column."""
    lines_df = Tables(spark, data_dir).read("upload_lines")
    layouts_df = store(
        uploads.detect_source_layouts(uploads.parse_upload_headers(lines_df)), "layouts"
    )
    uploads.report_unusable_files(layouts_df, create_temp_output(spark, "csv"))
    return uploads.parse_labeled_records(lines_df, layouts_df)


def validate_url_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each uploaded CSV file has a ``url`` column and usable rows."""
    return uploads.validate_url_files(Tables(spark, data_dir).read("upload_lines"))


def stage_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the URL lists as CSV and read them back as a downstream stage would."""
    lists_df = Tables(spark, data_dir).read("url_lists")
    return (
        create_temp_output(spark, "csv")
        .write_stage(lists_df, "handover", "url_lists")
        .read()
    )
