"""Summarize each target's request history and select the targets due for a retry or refresh.

A logged timeout makes a URL look dead, and responses become stale. Revisiting a target only appends to a log. Features
use each target's latest observation, so they pick up new results automatically.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linksieve.collection.clients import TRANSIENT_FAILURES
from linksieve.collection.targets import (
    TARGET_KEYS,
    extract_log_target,
    filter_unobserved,
)
from linksieve.operators.joins import hot_keys_from_counts, join_lookup
from linksieve.scratch import store

_EPOCH = datetime.fromtimestamp(0, UTC)
_MICROSECOND = timedelta(microseconds=1)


@dataclass(frozen=True)
class Revisits:
    """Retry and refresh policy for targets already in the logs. An interval of None means never.

    Transient failures are retried with exponential backoff, starting at ``retry_after`` and doubling, until
    ``max_attempts`` consecutive attempts have failed. Any attempt is repeated after ``refresh_after``, regardless
    of its outcome. Elapsed time is measured up to ``as_of``, which defaults to the time the run is planned.
    """

    retry_after: timedelta | None = timedelta(hours=1)
    max_attempts: int = 4
    refresh_after: timedelta | None = None
    as_of: datetime | None = None

    def reason(self) -> Column:
        """Return why a :func:`summarize_probe_history` row is due: 'retry', else 'refresh', or null if not due."""
        elapsed_micros = F.unix_micros(
            F.lit(self.as_of or datetime.now(UTC))
        ) - F.unix_micros("last_observed_at")
        failures = F.col("failures_in_a_row")

        def has_elapsed(interval: timedelta | None, multiplier: Column) -> Column:
            return (
                F.lit(False)
                if interval is None
                else elapsed_micros >= multiplier * (interval // _MICROSECOND)
            )

        is_retry_due = failures.between(1, self.max_attempts - 1) & has_elapsed(
            self.retry_after, F.pow(2, failures - 1)
        )
        return F.when(is_retry_due, "retry").when(
            has_elapsed(self.refresh_after, F.lit(1)), "refresh"
        )


def summarize_probe_history(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Aggregate logs, keyed by kind, into one row per ``kind`` and ``target``.

    An attempt is all rows of a target with the same ``observed_at``, so multiple DNS answers and duplicate rows
    count once. An attempt has failed if any of its rows has a transient error or status, and is settled otherwise.
    The output columns are ``attempts``, ``failed_attempts``, ``last_observed_at``, ``last_settled_at`` (null if all
    failed) and ``failures_in_a_row``, the number of attempts since the last settled one.

    Attempts are never sorted or collected per target: they are counted, and the failures are joined to the counts.
    """
    outcomes = reduce(
        DataFrame.union, (_extract_outcomes(kind, log) for kind, log in logs.items())
    )
    attempts = outcomes.groupBy(*TARGET_KEYS, "observed_at").agg(
        F.max("failed").alias("failed")
    )
    totals = attempts.groupBy(*TARGET_KEYS).agg(
        F.count("*").alias("attempts"),
        F.count_if("failed").alias("failed_attempts"),
        F.max("observed_at").alias("last_observed_at"),
        F.max(F.when(~F.col("failed"), F.col("observed_at"))).alias("last_settled_at"),
    )
    totals = store(totals, "probe-history")

    failing_targets = totals.filter("last_settled_at < last_observed_at")
    hot_keys = hot_keys_from_counts(totals, TARGET_KEYS, F.col("failed_attempts"))
    last_settled = failing_targets.select(*TARGET_KEYS, "last_settled_at")
    failures = join_lookup(
        outcomes.filter("failed"), last_settled, TARGET_KEYS, "inner", hot_keys
    )
    recent_failures = failures.filter("observed_at > last_settled_at").groupBy(
        *TARGET_KEYS
    )
    history = totals.join(
        recent_failures.agg(F.count_distinct("observed_at").alias("since")),
        list(TARGET_KEYS),
        "left",
    )
    consecutive_failures = F.expr(
        "if(last_settled_at IS NULL, failed_attempts, coalesce(since, 0))"
    )
    return history.select(
        *totals.columns, consecutive_failures.alias("failures_in_a_row")
    )


def find_due_probes(
    targets: DataFrame, logs: Mapping[str, DataFrame], revisits: Revisits
) -> DataFrame:
    """Filter ``targets`` (one row per ``kind`` and ``target``) to those due for a request and add the ``reason``.

    The reason is 'new' for a target with no attempts. ``failures_in_a_row`` and ``last_observed_at`` are also added.
    """
    with_history = targets.join(
        summarize_probe_history(logs), list(TARGET_KEYS), "left"
    ).fillna(0, "failures_in_a_row")
    reason = (
        F.when(F.col("attempts").isNull(), "new")
        .otherwise(revisits.reason())
        .alias("reason")
    )
    return with_history.select(
        *targets.columns, reason, "failures_in_a_row", "last_observed_at"
    ).filter("reason IS NOT NULL")


def select_targets_to_request(
    targets: DataFrame, logs: Mapping[str, DataFrame], revisits: Revisits | None
) -> DataFrame:
    """Return each ``kind`` and ``target`` to request. Without ``revisits``, any target already logged is skipped."""
    return (
        find_due_probes(targets, logs, revisits)
        if revisits
        else filter_unobserved(targets, logs)
    ).select(*TARGET_KEYS)


def get_latest_observation_time(logs: Mapping[str, DataFrame]) -> datetime:
    """Return the latest ``observed_at`` across the logs, or the Unix epoch if they are empty."""
    timestamps = reduce(
        DataFrame.union, (log.select("observed_at") for log in logs.values())
    )
    return (
        _EPOCH
        + (timestamps.agg(F.unix_micros(F.max("observed_at"))).first()[0] or 0)
        * _MICROSECOND
    )


def _extract_outcomes(kind: str, log: DataFrame) -> DataFrame:
    """Return each row's target, timestamp and ``failed`` flag, which is false if the log has no failure columns."""
    failure_conditions = (
        F.col(name).isin(*values)
        for name, values in TRANSIENT_FAILURES.items()
        if name in log.columns
    )
    failed = F.coalesce(
        reduce(
            lambda acc, condition: acc | condition, failure_conditions, F.lit(False)
        ),
        F.lit(False),
    )
    outcomes = log.select(F.lit(kind), extract_log_target(kind), "observed_at", failed)
    return outcomes.toDF(*TARGET_KEYS, "observed_at", "failed")
