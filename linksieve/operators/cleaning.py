"""Merge labelled URL feeds into a common schema, deduplicate URLs and drop those with conflicting labels.

Conflict detection, deduplication and source priority are all derived from one summary per match
key, so cleaning needs a single shuffle with partial aggregation, however often a URL is reported.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linksieve.functions import text, urls
from linksieve.operators.columns import filter_computed, map_lookup
from linksieve.operators.joins import hot_keys_from_counts, join_lookup
from linksieve.operators.ranking import number_rows
from linksieve.scratch import store

KEY_COLUMN = "normalized_url"
REPORT_COLUMNS = ("source", "line_no", "url", "label")
CONFLICT_ORDER = (KEY_COLUMN, "source", "line_no")
SUMMARY_SCHEMA = (
    f"{KEY_COLUMN} string, min_label int, max_label int,"
    " first_report struct<source: int, line_no: bigint, url: string, label: int>"
)


@dataclass(frozen=True)
class Feed:
    """Column and label mapping for one feed. A lower ``source`` has higher priority.

    Labels are parsed as numbers unless ``label_words`` maps lower-case strings to them. A feed with
    inverted labels needs ``{"0": 1, "1": 0}``; labels are never inverted automatically.
    """

    source: int
    url_column: str = "url"
    label_column: str = "label"
    label_words: Mapping[str, int] | None = None


def coerce_labels(label: Column) -> Column:
    """Parse a label such as '1.0' or '+1' as an integer; null unless it is a whole 32-bit number."""
    number = text.parse_double(label)
    return F.when(number == F.rint(number), number.try_cast("int"))


def map_labels(label: Column, label_mapping: Mapping[str, int]) -> Column:
    """Map a label string to its integer, ignoring case and surrounding whitespace; null if unmapped."""
    return map_lookup(label_mapping, F.lower(text.strip(label)))


def harmonize_source(df: DataFrame, feed: Feed) -> DataFrame:
    """Conform a feed to ``source, line_no, url, label, normalized_url, is_valid``, leaving ``url`` unchanged."""
    url = df[feed.url_column]
    raw_label = df[feed.label_column]
    label = (
        map_labels(raw_label, feed.label_words)
        if feed.label_words
        else coerce_labels(raw_label)
    )
    match_key = text.null_to_empty(urls.build_match_key(text.strip(url)))
    reports = df.select(
        F.lit(feed.source).alias("source"),
        "line_no",
        url.alias("url"),
        label.alias("label"),
        match_key.alias(KEY_COLUMN),
    )
    return reports.withColumn(
        "is_valid", text.to_flag(F.col("label").isNotNull() & (F.col(KEY_COLUMN) != ""))
    )


def union_sources(source_dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the harmonised feeds by column name."""
    return reduce(DataFrame.unionByName, source_dfs)


def filter_valid_reports(reports: DataFrame) -> DataFrame:
    """Keep the harmonised rows that have a label and a non-empty key."""
    return filter_computed(reports, F.col("is_valid") == 1)


def summarize_keys(reports: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate each key's min and max label, its first report by source and line, and any extra aggregates."""
    return reports.groupBy(KEY_COLUMN).agg(
        F.min("label").alias("min_label"),
        F.max("label").alias("max_label"),
        F.min(F.struct(*REPORT_COLUMNS)).alias("first_report"),
        *extra_aggs,
    )


def merge_summaries(summaries: DataFrame) -> DataFrame:
    """Merge summaries that share a key. The merge is order-independent and idempotent."""
    return summaries.groupBy(KEY_COLUMN).agg(
        F.min("min_label").alias("min_label"),
        F.max("max_label").alias("max_label"),
        F.min("first_report").alias("first_report"),
    )


def has_conflict() -> Column:
    """Return whether a key's summary has more than one distinct label; null if it has no labels."""
    return F.col("min_label") != F.col("max_label")


def select_consistent_reports(summaries: DataFrame, *columns: str) -> DataFrame:
    """Select the given summary ``columns`` and the first report of each key with no label conflict."""
    return summaries.filter(~has_conflict()).select(*columns, "first_report.*")


def clean_sources(reports: DataFrame) -> DataFrame:
    """Deduplicate valid reports by normalised URL, keeping the first by source, then line.

    A URL with conflicting labels is dropped entirely; there is no majority vote.
    """
    return select_consistent_reports(summarize_keys(filter_valid_reports(reports)))


def find_conflicting_reports(reports: DataFrame, summaries: DataFrame) -> DataFrame:
    """Return all valid reports, including duplicates, of URLs with conflicting labels.

    ``summaries`` must have a ``reports`` column with the row count for each key.
    """
    conflicts = summaries.filter(has_conflict())
    skewed_keys = hot_keys_from_counts(conflicts, [KEY_COLUMN], F.col("reports"))
    valid_reports = filter_valid_reports(reports).select(KEY_COLUMN, *REPORT_COLUMNS)
    return join_lookup(
        valid_reports,
        conflicts.select(KEY_COLUMN),
        [KEY_COLUMN],
        "left_semi",
        skewed_keys,
    )


def conflict_report(reports: DataFrame) -> DataFrame:
    """Return :func:`find_conflicting_reports` with a one-based ``report_position`` ordered by key, source and line."""
    summaries = summarize_keys(
        filter_valid_reports(reports), F.count("*").alias("reports")
    ).drop("first_report")
    conflicts = store(summaries.filter(has_conflict()), "conflicts")
    numbered_df = number_rows(
        find_conflicting_reports(reports, conflicts), CONFLICT_ORDER, "report_position"
    )
    return numbered_df.select(
        (F.col("report_position") + 1).alias("report_position"), *REPORT_COLUMNS
    )


def summarize_keys_with_counts(reports: DataFrame, sources: Sequence[int]) -> DataFrame:
    """Summarise all rows by key, adding the per-source row counts that :func:`cleaning_funnel` needs.

    Invalid rows are grouped under the empty key, whose summary has null labels.
    """
    is_valid = F.col("is_valid") == 1
    flagged_df = reports.withColumns(
        {
            "is_loaded": F.col("url").isNotNull() & F.col("label").isNotNull(),
            "label": F.when(is_valid, F.col("label")),
            KEY_COLUMN: F.when(is_valid, F.col(KEY_COLUMN)).otherwise(""),
        }
    )
    count_aggs = [F.count("*").alias("reports")]
    for source in sources:
        in_source = F.col("source") == source
        count_aggs.append(F.count_if(in_source).alias(f"rows_{source}"))
        count_aggs.append(
            F.count_if(in_source & F.col("is_loaded")).alias(f"loaded_{source}")
        )
    return summarize_keys(flagged_df, *count_aggs)


def cleaning_funnel(summaries: DataFrame, sources: Sequence[int]) -> DataFrame:
    """Count each source's remaining rows after each cleaning step, given :func:`summarize_keys_with_counts` output."""

    def sum_or_zero(column: Column) -> Column:
        return F.coalesce(F.sum(column), F.lit(0))

    is_consistent = ~has_conflict()
    source_count = sum(text.to_flag(F.col(f"rows_{source}") > 0) for source in sources)
    funnels = []
    for source in sources:
        row_count = F.col(f"rows_{source}")
        funnel = F.struct(
            F.lit(source).alias("source"),
            sum_or_zero(row_count).alias("raw_rows"),
            sum_or_zero(F.col(f"loaded_{source}")).alias("loaded_rows"),
            sum_or_zero(F.when(F.col(KEY_COLUMN) != "", row_count)).alias("keyed_rows"),
            sum_or_zero(F.when(is_consistent, row_count)).alias("conflict_free_rows"),
            F.count_if(is_consistent & (row_count > 0)).alias("deduplicated_rows"),
            F.count_if(is_consistent & (F.col("first_report.source") == source)).alias(
                "final_rows"
            ),
            F.count_if(has_conflict()).alias("conflict_keys"),
            F.count_if(is_consistent & (source_count > 1)).alias("shared_keys"),
        )
        funnels.append(funnel)
    return summaries.agg(F.array(*funnels).alias("funnels")).select(F.inline("funnels"))


def find_shared_urls(
    reports: DataFrame, primary: int = 1, secondary: int = 2
) -> DataFrame:
    """Return the keys that appear in both sources with no label conflict, with each source's first raw URL."""

    def first_url(source: int) -> Column:
        return F.min_by("url", F.when(F.col("source") == source, F.col("line_no")))

    first_urls = first_url(primary).alias("primary_url"), first_url(secondary).alias(
        "secondary_url"
    )
    return (
        summarize_keys(filter_valid_reports(reports), *first_urls)
        .filter(
            ~has_conflict()
            & F.col("primary_url").isNotNull()
            & F.col("secondary_url").isNotNull()
        )
        .select(
            KEY_COLUMN,
            F.col("min_label").alias("label"),
            "primary_url",
            "secondary_url",
        )
    )


def source_label_agreement(
    reports: DataFrame, primary: int = 1, secondary: int = 2
) -> DataFrame:
    """Cross-tabulate the two sources' verdicts for each URL, where a verdict is a label, 'mixed' or 'absent'."""

    def source_verdict(source: int) -> Column:
        label = F.when(F.col("source") == source, F.col("label"))
        min_label, max_label = F.min(label), F.max(label)
        return (
            F.when(min_label.isNull(), "absent")
            .when(min_label != max_label, "mixed")
            .otherwise(min_label.cast("string"))
        )

    verdicts = source_verdict(primary).alias("primary_verdict"), source_verdict(
        secondary
    ).alias("secondary_verdict")
    return (
        filter_valid_reports(reports)
        .groupBy(KEY_COLUMN)
        .agg(*verdicts, F.count("*").alias("reports"))
        .groupBy("primary_verdict", "secondary_verdict")
        .agg(F.count("*").alias("url_keys"), F.sum("reports").alias("feed_rows"))
    )


def compare_cleaned(old_summaries: DataFrame, new_summaries: DataFrame) -> DataFrame:
    """Diff the conflict-free keys of two snapshots of key summaries.

    ``change_kind`` is 'inserted', 'deleted', 'updated' or 'unchanged'. The report columns come from
    the new snapshot, or from the old one for a deleted key.
    """
    old, new = F.col("old"), F.col("new")
    old_reports = old_summaries.filter(~has_conflict()).select(
        KEY_COLUMN, F.col("first_report").alias("old")
    )
    new_reports = new_summaries.filter(~has_conflict()).select(
        KEY_COLUMN, F.col("first_report").alias("new")
    )
    change_kind = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "deleted")
        .when(
            (old["source"] == new["source"]) & (old["line_no"] == new["line_no"]),
            "unchanged",
        )
        .otherwise("updated")
    )
    return (
        old_reports.join(new_reports, KEY_COLUMN, "full")
        .select(
            KEY_COLUMN,
            change_kind.alias("change_kind"),
            F.coalesce(new, old).alias("report"),
        )
        .select(KEY_COLUMN, "change_kind", "report.*")
    )


def clean_combined(reports: DataFrame) -> DataFrame:
    """Tag every row, valid or not, with a ``disposition``: 'kept', 'duplicate' or 'conflict'.

    URLs are matched without trimming, and null labels are ignored when detecting conflicts.
    """
    keyed_df = _with_untrimmed_key(reports)
    summaries = keyed_df.groupBy(KEY_COLUMN).agg(
        F.min(_report_position()).alias("first_position"),
        (F.min("label") != F.max("label")).alias("conflicts"),
    )
    return _with_disposition(keyed_df, summaries).select(*REPORT_COLUMNS, "disposition")


def annotate_conflicts(reports: DataFrame) -> DataFrame:
    """Tag rows like :func:`clean_combined`, but treat a null label as a distinct value that can conflict.

    For conflicting rows, ``conflict_info`` lists the key's labels in order of first appearance.
    """
    keyed_df = _with_untrimmed_key(reports)
    label_text = F.coalesce(F.col("label").cast("string"), F.lit("nan")).alias("label")
    labels = F.col("labels")
    conflict_message = F.concat(
        F.lit("Conflicting labels found: ["),
        F.array_join(labels["label"], ", "),
        F.lit("]"),
    )
    summaries = (
        keyed_df.groupBy(KEY_COLUMN, label_text)
        .agg(F.min(_report_position()).alias("position"))
        .groupBy(KEY_COLUMN)
        .agg(
            F.sort_array(F.collect_list(F.struct("position", "label"))).alias("labels")
        )
        .select(
            KEY_COLUMN,
            labels[0]["position"].alias("first_position"),
            (F.size(labels) > 1).alias("conflicts"),
            F.when(F.size(labels) > 1, conflict_message).alias("conflict_info"),
        )
    )
    return _with_disposition(keyed_df, summaries).select(
        *REPORT_COLUMNS, "disposition", "conflict_info"
    )


def _report_position() -> Column:
    return F.struct("source", "line_no")


def _with_untrimmed_key(reports: DataFrame) -> DataFrame:
    # Real keys are lower-case, so they cannot collide with the upper-case sentinel for null URLs.
    return reports.select(
        *REPORT_COLUMNS,
        F.coalesce(urls.build_match_key(F.col("url")), F.lit("MISSING")).alias(
            KEY_COLUMN
        ),
    )


def _with_disposition(keyed_df: DataFrame, summaries: DataFrame) -> DataFrame:
    is_first = _report_position() == F.col("first_position")
    disposition = (
        F.when(F.col("conflicts"), "conflict")
        .when(is_first, "kept")
        .otherwise("duplicate")
    )
    return join_lookup(keyed_df, summaries, [KEY_COLUMN]).withColumn(
        "disposition", disposition
    )
