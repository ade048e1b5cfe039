"""Incremental updates to the cleaned dataset from streaming feeds."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linksieve.operators import cleaning
from linksieve.operators.cleaning import KEY_COLUMN
from linksieve.plans.inputs import build_feed_configs
from linksieve.sources.keyed_table import KeyedTable
from linksieve.sources.schemas import TABLE_SCHEMAS
from linksieve.streaming.runner import StreamRun


def stream_clean_sources(
    run: StreamRun,
    primary_folder: str,
    secondary_folder: str,
    label_mapping: Mapping[str, int] | None = None,
) -> None:
    """Aggregate reports by URL key across all micro-batches and upsert the summaries that each batch updates.

    No watermark is set, so a conflicting label invalidates a key no matter how late it arrives.
    """
    reports = cleaning.union_sources(
        cleaning.harmonize_source(
            run.read(folder, TABLE_SCHEMAS[table_name]), feed_config
        )
        for folder, (table_name, feed_config) in zip(
            (primary_folder, secondary_folder),
            build_feed_configs(label_mapping).items(),
        )
    )
    summaries = cleaning.summarize_keys(
        cleaning.filter_valid_reports(reports), F.count("*").alias("reports")
    )
    run.for_each_batch(
        summaries, lambda updates_df, _: _open_summary_table(run).upsert(updates_df)
    )


def read_address_states(run: StreamRun) -> DataFrame:
    """Return the current ``key_state`` ('kept' or 'conflict'), report count and retained report for each URL key."""
    has_conflict = cleaning.has_conflict()
    key_state = F.when(has_conflict, "conflict").otherwise("kept").alias("key_state")
    summaries = (
        _open_summary_table(run)
        .read()
        .withColumn("kept", F.when(~has_conflict, F.col("first_report")))
    )
    return summaries.select(KEY_COLUMN, key_state, "reports", "kept.*")


def _open_summary_table(run: StreamRun) -> KeyedTable:
    return KeyedTable(
        run.spark,
        run.result,
        f"{cleaning.SUMMARY_SCHEMA}, reports bigint",
        [KEY_COLUMN],
    )
