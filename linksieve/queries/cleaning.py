"""Queries over the two labelled feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linksieve.operators import cleaning
from linksieve.plans import cleaning as jobs
from linksieve.plans.inputs import DataFolder
from linksieve.queries.common import INCREMENT_START, create_temp_output


def harmonize_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both feeds in a common schema, with integer labels, a normalized URL key and a validity flag."""
    return DataFolder(spark, data_dir).reports


def clean_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job and return one row per normalized URL, excluding URLs with conflicting labels."""
    return jobs.run_cleaning(
        spark, _feeds_by_location(spark, data_dir), create_temp_output(spark, "csv")
    ).rows


def clean_combined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the combined cleaning job and return every feed row marked as kept, duplicate or conflict."""
    return jobs.run_combined_cleaning(
        spark, _feeds_by_location(spark, data_dir), create_temp_output(spark, "csv")
    ).rows


def clean_combined_annotated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like :func:`clean_combined`, but treat null as a distinct label and annotate conflicts with their labels."""
    return jobs.run_combined_cleaning(
        spark,
        _feeds_by_location(spark, data_dir),
        create_temp_output(spark, "csv"),
        annotate=True,
    ).rows


def conflict_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed rows of URLs with conflicting labels, numbered in review order."""
    return jobs.write_conflict_report(
        DataFolder(spark, data_dir).reports, create_temp_output(spark, "csv")
    )


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows remaining per source after each cleaning step."""
    data = DataFolder(spark, data_dir)
    sources = [feed.source for feed in data.feeds.values()]
    return cleaning.cleaning_funnel(
        cleaning.summarize_keys_with_counts(data.reports, sources), sources
    )


def shared_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized URLs that appear in both feeds with the same label."""
    return cleaning.find_shared_urls(DataFolder(spark, data_dir).reports)


def source_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the feeds' labels per URL to detect inverted label conventions, which cleaning would hide."""
    return cleaning.source_label_agreement(DataFolder(spark, data_dir).reports)


def merge_feed_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and store the initial feed rows, merge the incremental batch and return the change type per URL."""
    data = DataFolder(spark, data_dir)

    def read_reports(condition: Column) -> DataFrame:
        feed_dfs = (
            cleaning.harmonize_source(data.read(name).filter(condition), feed)
            for name, feed in data.feeds.items()
        )
        return cleaning.union_sources(feed_dfs)

    is_new = F.col("reported_at").isNotNull() & (
        F.col("reported_at") >= INCREMENT_START
    )
    store = jobs.open_cleaned_store(spark, create_temp_output(spark).folder)
    jobs.merge_feed_increment(store, read_reports(~is_new))
    previous_df = store.read()
    jobs.merge_feed_increment(store, read_reports(is_new))
    return cleaning.compare_cleaned(previous_df, store.read())


def _feeds_by_location(spark: SparkSession, data_dir: str) -> dict[str, cleaning.Feed]:
    data = DataFolder(spark, data_dir)
    return {data.location(name): feed for name, feed in data.feeds.items()}
