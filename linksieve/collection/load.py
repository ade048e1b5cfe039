"""Per-host load metrics computed from the fetch log.

A single run respects its per-host limit, but overlapping runs, retried tasks and other crawlers' logs may exceed it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linksieve.collection.targets import with_requested_host
from linksieve.operators.columns import stack_rows
from linksieve.operators.ranking import with_running_totals
from linksieve.scratch import workspace

_MICROS_PER_SECOND = 1_000_000
# Larger ``elapsed_s`` values are invalid and could overflow when added to a timestamp.
_MAX_ELAPSED_S = 10**9


def compute_host_load(responses: DataFrame) -> DataFrame:
    """Compute ``fetches``, ``timeouts`` and concurrency metrics for each requested ``host``.

    A fetch is in flight over the half-open interval [``observed_at``, ``observed_at + elapsed_s``), at microsecond
    precision. ``peak_open`` is the exact peak concurrency, first reached at ``peak_at``, and ``busy_s`` is the total
    time with at least one fetch in flight. A fetch without a positive duration is counted but never in flight, so a
    host with only such fetches has a peak of 0 and a null ``peak_at``. Duplicate rows for a ``fetch_id`` count once,
    and URLs without a parsable host are grouped under the host ''.

    Uses a sweep line: each fetch emits a +1 and a -1 event, and the running sum is computed over equal-sized range
    partitions by time. This spreads even a heavily skewed host across all tasks.
    """
    fetches = responses.select(
        "fetch_id", "url", "observed_at", "elapsed_s", "error_kind"
    ).distinct()
    elapsed_s = F.col("elapsed_s")
    start_micros = F.unix_micros("observed_at")
    end_micros = start_micros + F.when(
        elapsed_s.between(0, _MAX_ELAPSED_S), F.floor(elapsed_s * _MICROS_PER_SECOND)
    ).otherwise(0)
    timed_out = F.col("error_kind").eqNullSafe("timeout").cast("int")
    sum_columns = ("step", "fetches", "timeouts")
    event_rows = stack_rows(
        [
            [start_micros, F.lit(1), F.lit(1), timed_out],
            [end_micros, F.lit(-1), F.lit(0), F.lit(0)],
        ]
    )
    events = (
        with_requested_host(fetches)
        .select("host", event_rows.alias("instant", *sum_columns))
        .fillna("", "host")
    )
    deltas = events.groupBy("host", "instant").agg(
        *(F.sum(name).alias(name) for name in sum_columns)
    )

    concurrency = F.col("step_so_far")
    # Busy time is the sum of busy-to-idle (+1) timestamps minus the sum of idle-to-busy (-1) timestamps.
    transition_sign = (concurrency - F.col("step") > 0).cast("int") - (
        concurrency > 0
    ).cast("int")
    busy_micros = F.sum(F.col("instant").cast("decimal(20, 0)") * transition_sign).cast(
        "bigint"
    )
    first_peak_micros = F.max_by("instant", F.struct(concurrency, -F.col("instant")))
    with workspace(responses.sparkSession, "host-load") as scratch:
        running_totals = with_running_totals(
            scratch.step(deltas), ["host"], ["instant"], ["step"]
        )
        return scratch.result(
            running_totals.groupBy("host").agg(
                F.sum("fetches").alias("fetches"),
                F.sum("timeouts").alias("timeouts"),
                F.max(concurrency).alias("peak_open"),
                F.when(
                    F.max(concurrency) > 0, F.timestamp_micros(first_peak_micros)
                ).alias("peak_at"),
                (busy_micros / _MICROS_PER_SECOND).alias("busy_s"),
            )
        )
