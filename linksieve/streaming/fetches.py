"""Streaming jobs that monitor a running crawl: the latest status of each URL and hourly progress metrics."""

from __future__ import annotations

from pyspark.sql import functions as F

from linksieve.functions.instants import SECONDS_PER_HOUR, truncate_to_utc_hour
from linksieve.functions.text import is_finite
from linksieve.operators.domains import SuffixList
from linksieve.operators.status import classify_status
from linksieve.sources.keyed_table import KeyedTable
from linksieve.sources.schemas import TABLE_SCHEMAS
from linksieve.streaming.runner import StreamRun

_STATUS_SCHEMA = "url string, fetch_id bigint, observed_at timestamp, http_status int, is_active int, has_redirect int, error string"
_PROGRESS_SCHEMA = (
    "hour_start timestamp, fetches bigint, failures bigint, timeouts bigint, mean_elapsed_s double,"
    " fetches_per_second double"
)


def open_status_table(run: StreamRun) -> KeyedTable:
    """Open the table of each URL's latest fetch status, maintained by :func:`stream_status_upsert`."""
    return KeyedTable(
        run.spark,
        run.result,
        _STATUS_SCHEMA,
        ["url"],
        precedence=["observed_at", "fetch_id"],
    )


def stream_status_upsert(
    run: StreamRun, responses_folder: str, suffixes: SuffixList
) -> None:
    """Classify each micro-batch of fetches and upsert it into the status table (see :func:`open_status_table`).

    The stream is stateless: the upsert keeps the latest fetch, so stale or duplicate records have no effect.
    """
    responses = run.read(responses_folder, TABLE_SCHEMAS["http_responses"]).drop(
        "body", "headers"
    )
    run.for_each_batch(
        responses,
        lambda batch_df, _: open_status_table(run).upsert(
            classify_status(batch_df, suffixes)
        ),
    )


def open_progress_table(run: StreamRun) -> KeyedTable:
    """Open the table of fetch metrics per UTC hour, maintained by :func:`stream_fetch_progress`."""
    return KeyedTable(run.spark, run.result, _PROGRESS_SCHEMA, ["hour_start"])


def stream_fetch_progress(run: StreamRun, responses_folder: str) -> None:
    """Deduplicate fetches, aggregate them by event-time hour, and upsert the hours that each micro-batch updates.

    No watermark is set, so late rows and late duplicates are always handled, but the state store retains every
    fetch ID in the crawl.
    """
    error_kind = F.col("error_kind")
    elapsed = F.col("elapsed_s")
    hourly_metrics = (
        run.read(responses_folder, TABLE_SCHEMAS["http_responses"])
        .select(
            "fetch_id",
            truncate_to_utc_hour(F.col("observed_at")).alias("hour_start"),
            error_kind,
            elapsed,
        )
        .dropDuplicates(["fetch_id"])
        .groupBy("hour_start")
        .agg(
            F.count("*").alias("fetches"),
            F.count(error_kind).alias("failures"),
            F.count_if(error_kind == "timeout").alias("timeouts"),
            F.avg(F.when(error_kind.isNull() & is_finite(elapsed), elapsed)).alias(
                "mean_elapsed_s"
            ),
        )
        .withColumn("fetches_per_second", F.col("fetches") / SECONDS_PER_HOUR)
    )
    run.for_each_batch(
        hourly_metrics,
        lambda updates_df, _: open_progress_table(run).upsert(updates_df),
    )
