"""Shared constants and helpers for the query modules."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from linksieve.plans.inputs import DataFolder
from linksieve.scratch import new_folder
from linksieve.sources.outputs import OutputFolder

# Cutoff for incremental queries: earlier records form the initial load, and the rest form the incremental batch.
INCREMENT_START = datetime(2025, 6, 1, tzinfo=UTC)


def create_temp_output(
    spark: SparkSession, file_format: str = "parquet"
) -> OutputFolder:
    """Create a temporary output folder in the shared scratch folder, for queries that run a full job."""
    return OutputFolder(new_folder(spark, "output"), file_format)


def read_listed_urls(data: DataFolder) -> DataFrame:
    """Read the ``entry_id`` and ``url`` columns of the ``url_lists`` table."""
    return data.read("url_lists").select("entry_id", "url")
