"""Jobs that turn raw labelled feeds into cleaned datasets."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linksieve.operators import cleaning
from linksieve.operators.cleaning import Feed
from linksieve.scratch import materialize
from linksieve.session import run_concurrently
from linksieve.sources.keyed_table import KeyedTable
from linksieve.sources.outputs import OutputFolder
from linksieve.sources.tables import has_line_numbers, scan_labeled_source

log = logging.getLogger(__name__)

OUTPUT_COLUMNS = ("url", "label", "source")

_INCREMENTS_SCHEMA = (
    "source int, fingerprint bigint, line_offset bigint, last_line_no bigint"
)


@dataclass(frozen=True)
class CleaningResult:
    """The output rows of a cleaning job, including line numbers, and its reported row counts."""

    rows: DataFrame
    counts: Mapping


def read_feeds(spark: SparkSession, feeds: Mapping[str, Feed]) -> DataFrame:
    """Read, harmonise and union the feeds. ``feeds`` maps each location to its feed config."""
    return cleaning.union_sources(
        cleaning.harmonize_source(
            scan_labeled_source(spark, location, feed.url_column, feed.label_column),
            feed,
        )
        for location, feed in feeds.items()
    )


def run_cleaning(
    spark: SparkSession, feeds: Mapping[str, Feed], output: OutputFolder
) -> CleaningResult:
    """Write ``cleaned_source_<n>`` for each feed, plus ``conflicts`` if there are any.

    URLs are deduplicated within and across the cleaned outputs, and those with conflicting labels are excluded.
    The result includes the row count of each source after each cleaning step.
    """
    sources = sorted({feed.source for feed in feeds.values()})
    reports = read_feeds(spark, feeds)
    summaries = materialize(cleaning.summarize_keys_with_counts(reports, sources))
    cleaned_df = cleaning.select_consistent_reports(summaries)

    def write_conflicts() -> None:
        conflicts = cleaning.find_conflicting_reports(reports, summaries).orderBy(
            *cleaning.CONFLICT_ORDER
        )
        has_rows = not summaries.filter(cleaning.has_conflict()).isEmpty()
        output.write_side_output(
            conflicts.select(*OUTPUT_COLUMNS), "conflicts", has_rows
        )

    def collect_step_counts() -> dict[int, dict[str, int]]:
        return {
            row.source: row.asDict()
            for row in cleaning.cleaning_funnel(summaries, sources).collect()
        }

    funnel, *_ = run_concurrently(
        spark,
        [
            collect_step_counts,
            write_conflicts,
            partial(write_cleaned, cleaned_df, sources, output),
        ],
    )
    for counts in funnel.values():
        log.info("Rows after each cleaning step: %s", counts)
    return CleaningResult(cleaned_df, funnel)


def write_cleaned(
    kept: DataFrame, sources: Sequence[int], output: OutputFolder
) -> None:
    """Write the cleaned rows of each source to ``cleaned_source_<n>``."""

    def write_source(source: int) -> None:
        output.write(
            kept.filter(F.col("source") == source).select(*OUTPUT_COLUMNS),
            f"cleaned_source_{source}",
        )

    run_concurrently(
        kept.sparkSession, [partial(write_source, source) for source in sources]
    )


def run_combined_cleaning(
    spark: SparkSession,
    feeds: Mapping[str, Feed],
    output: OutputFolder,
    annotate: bool = False,
) -> CleaningResult:
    """Write all feeds as one ``combined`` dataset, with the side outputs ``duplicates`` and ``conflicts``.

    With ``annotate``, a missing label counts as a conflicting label, each conflict lists the labels found,
    and empty side outputs are skipped.
    """
    reports = read_feeds(spark, feeds)
    classified_df = materialize(
        cleaning.annotate_conflicts(reports)
        if annotate
        else cleaning.clean_combined(reports)
    )
    counts = {"kept": 0, "duplicate": 0, "conflict": 0} | dict(
        classified_df.groupBy("disposition").count().collect()
    )
    counts["total"] = sum(counts.values())
    log.info("Rows by disposition: %s", counts)

    def write_disposition(disposition: str, name: str) -> None:
        extra_cols = ["conflict_info"] if annotate and disposition == "conflict" else []
        df = classified_df.filter(F.col("disposition") == disposition).select(
            *OUTPUT_COLUMNS, *extra_cols
        )
        if annotate and disposition != "kept":
            output.write_side_output(df, name, has_rows=counts[disposition] > 0)
        else:
            output.write(df, name)

    output_names = {
        "kept": "combined",
        "duplicate": "duplicates",
        "conflict": "conflicts",
    }
    run_concurrently(
        spark,
        [
            partial(write_disposition, disposition, name)
            for disposition, name in output_names.items()
        ],
    )
    return CleaningResult(classified_df, counts)


def write_conflict_report(reports: DataFrame, output: OutputFolder) -> DataFrame:
    """Build and return the numbered, sorted ``conflict_report``, writing it unless it is empty."""
    report = cleaning.conflict_report(reports)
    output.write_side_output(report, "conflict_report", has_rows=not report.isEmpty())
    return report


def open_cleaned_store(spark: SparkSession, folder: str) -> KeyedTable:
    """Open the table of per-key summaries. Conflicting keys are retained so that later merges still exclude them.

    Use ``cleaning.select_consistent_reports`` to derive the cleaned rows from the summaries.
    """
    return KeyedTable(
        spark,
        folder,
        cleaning.SUMMARY_SCHEMA,
        [cleaning.KEY_COLUMN],
        merge=cleaning.merge_summaries,
    )


def merge_feed_increment(store: KeyedTable, reports: DataFrame) -> None:
    """Upsert harmonised rows into a store from :func:`open_cleaned_store`, with the same result as a full recompute.

    The merge is idempotent, does not read the store and writes only the incoming keys. The lowest ``line_no``
    determines which URL variant is kept, so incoming rows must continue their feed's line numbering.
    """
    store.upsert(cleaning.summarize_keys(cleaning.filter_valid_reports(reports)))


def run_merge(store: KeyedTable, feeds: Mapping[str, Feed]) -> None:
    """Merge the feeds at the given locations into a store from :func:`open_cleaned_store`.

    A feed without ``line_no`` continues the numbering of its source's previous increments. Its offset is recorded
    under a fingerprint of its rows before the merge, so reprocessing the same rows assigns the same line numbers.
    """
    spark, feed_dfs = store.spark, []
    increments = KeyedTable(
        spark,
        f"{store.folder}/increments",
        _INCREMENTS_SCHEMA,
        ["source", "fingerprint"],
    )
    for location, feed in feeds.items():
        reports = read_feeds(spark, {location: feed})
        last_line_no, fingerprint = reports.agg(
            F.max("line_no"), F.bit_xor(F.xxhash64(*reports.columns))
        ).first()
        recorded_offset = F.when(
            F.col("fingerprint") == fingerprint, F.col("line_offset")
        )
        previous_increments = increments.read().filter(F.col("source") == feed.source)
        offset = previous_increments.agg(
            F.coalesce(F.max(recorded_offset), F.max("last_line_no"), F.lit(0))
        ).first()[0]
        offset = 0 if has_line_numbers(spark, location) else offset
        if last_line_no is not None:
            record = feed.source, fingerprint, offset, offset + last_line_no
            increments.upsert(spark.createDataFrame([record], _INCREMENTS_SCHEMA))
        feed_dfs.append(reports.withColumn("line_no", F.col("line_no") + offset))
    merge_feed_increment(store, cleaning.union_sources(feed_dfs))
