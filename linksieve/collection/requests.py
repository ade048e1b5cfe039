"""Execute one request per DataFrame row and append the outcomes to a log."""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import closing
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linksieve.collection.caller import CallSpec, CallOutcome
from linksieve.collection.clients import TRANSIENT_FAILURES, Limits
from linksieve.collection.pool import execute_requests
from linksieve.operators.joins import hot_keys_from_counts, join_lookup
from linksieve.scratch import workspace
from linksieve.session import get_shuffle_partitions
from linksieve.sources import files
from linksieve.sources.schemas import TABLE_SCHEMAS
from linksieve.sources.tables import Tables

log = logging.getLogger(__name__)

_FAILURE_COLUMNS = "error_kind string, error_detail string"
_IDS_PER_TASK = 2**33
_BATCH_REQUESTS = 256
_BATCH_CHARACTERS = 8 * 1024 * 1024

CompletedRequest = tuple[dict, list[dict]]


@dataclass(frozen=True)
class Probe:
    """A request type. ``ask`` sends a request through the client, and ``record`` converts the outcome to log rows.

    ``dealt_by`` is the partition key. It must keep all requests with the same lane or target in the same task.
    """

    table: str
    id_column: str | None
    ask: Callable[[dict], Any]
    record: Callable[[dict, CallOutcome], list[dict]]
    dealt_by: str = "lane"


def get_log_schema(table: str) -> str:
    """Return a log's declared schema, appending the failure columns if they are missing."""
    schema = TABLE_SCHEMAS[table]
    return schema if _FAILURE_COLUMNS in schema else f"{schema}, {_FAILURE_COLUMNS}"


def read_log(logs: Tables, table: str) -> DataFrame:
    """Read a log, including failed requests. Return an empty DataFrame if it does not exist yet."""
    if not files.exists(logs.spark, logs.location(table)):
        return logs.spark.createDataFrame([], get_log_schema(table)).limit(0)
    return logs.spark.read.schema(get_log_schema(table)).parquet(logs.location(table))


def run_requests(
    requests: DataFrame, probe: Probe, logs: Tables, limits: Limits
) -> int:
    """Execute each request once, append the outcomes to the probe's log and return the number executed.

    Requests with the same ``lane`` run sequentially. Requests with the same ``target`` are committed together
    and share one ``observed_at``, the time at which one of them was sent. A retried task resends its requests,
    but its outcomes are written only once. No call outlives its task, so the limits hold across commits.
    """
    spark = requests.sparkSession
    num_tasks = get_shuffle_partitions(requests.sparkSession)
    if spark.conf.get("spark.speculation", "false") == "true":
        log.warning("spark.speculation is on, so slow tasks will repeat their requests")
    log_schema = StructType.fromDDL(get_log_schema(probe.table))
    result_schema = StructType(
        [field for field in log_schema if field.name != probe.id_column]
    )
    execute_partition = partial(
        _execute_partition_requests, probe, limits, to_arrow_schema(result_schema)
    )

    with workspace(spark, "requests") as scratch:
        requests, num_requests, num_commits = _assign_commits(
            scratch.step(requests), probe.dealt_by, num_tasks, limits
        )
        if num_commits > 1:
            requests = scratch.step(requests, partition_by="commit")
        last_id = (
            num_commits
            and probe.id_column
            and read_log(logs, probe.table).agg(F.max(probe.id_column)).first()[0]
        )
        for commit in range(num_commits):
            commit_requests = requests.where(F.col("commit") == commit)
            rows = commit_requests.repartition(num_tasks, probe.dealt_by).mapInArrow(
                execute_partition, result_schema
            )
            if probe.id_column:
                first_id = (last_id or 0) + 1 + commit * num_tasks * _IDS_PER_TASK
                rows = rows.withColumn(
                    probe.id_column, F.monotonically_increasing_id() + first_id
                )
            rows.select(*log_schema.names).write.mode("append").parquet(
                logs.location(probe.table)
            )
            log.info(
                "Stored part %d of %d of %d requests in %s",
                commit + 1,
                num_commits,
                num_requests,
                probe.table,
            )
    if not (num_commits and limits.give_up_after and probe.id_column):
        return num_requests
    # Count from the log rather than in the tasks, since a retried task may give up at a different point.
    num_executed = (
        read_log(logs, probe.table)
        .where(F.col(probe.id_column) > (last_id or 0))
        .count()
    )
    if num_executed < num_requests:
        log.warning(
            "Left %d requests for %s to a later run, as their servers kept failing",
            num_requests - num_executed,
            probe.table,
        )
    return num_executed


def _assign_commits(
    requests: DataFrame, partition_key: str, num_tasks: int, limits: Limits
) -> tuple[DataFrame, int, int]:
    """Return the requests with a ``commit`` column added, the request count and the commit count.

    All lanes share the first commits, whose number follows from the per-task request limit. Oversized lanes are spread
    over additional commits, so no task holds a large host's entire lane and other hosts are written without waiting for it.
    """
    key_counts = requests.groupBy(partition_key).count()
    key_count = F.col("count")
    num_requests, max_key_count = (
        value or 0
        for value in key_counts.agg(F.sum(key_count), F.max(key_count)).first()
    )
    num_shared_commits = math.ceil(
        num_requests / (num_tasks * limits.requests_per_task)
    )
    num_commits = max(
        num_shared_commits, math.ceil(max_key_count / limits.requests_per_lane)
    )
    commits_per_key = F.lit(num_shared_commits or 1)
    if num_commits > num_shared_commits:
        skewed_keys = key_counts.where(
            key_count > num_shared_commits * limits.requests_per_lane
        )
        requests = join_lookup(
            requests,
            skewed_keys,
            [partition_key],
            hot=hot_keys_from_counts(skewed_keys, [partition_key], key_count),
        )
        commits_per_key = F.coalesce(
            F.ceil(key_count / limits.requests_per_lane), commits_per_key
        )
    commit = F.pmod(F.xxhash64(F.lit("commit"), "target"), commits_per_key)
    return (
        requests.withColumn("commit", commit).drop("count"),
        num_requests,
        num_commits,
    )


def _execute_partition_requests(
    probe: Probe, limits: Limits, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Execute one partition's requests and yield their log rows as Arrow batches."""
    requests = [request for batch in batches for request in batch.to_pylist()]

    def to_log_rows(request: dict, outcome: CallOutcome) -> list[dict]:
        return [
            row | {"observed_at": outcome.asked_at}
            for row in probe.record(request, outcome)
        ]

    call_spec = CallSpec(
        requests, probe.ask, to_log_rows, limits.timeout_s, _is_transient_failure
    )
    observed_at_by_target = {}
    with closing(
        execute_requests(
            call_spec, limits.in_flight, limits.pause_s, limits.give_up_after
        )
    ) as results:
        for completed in _batch_results(results):
            yield _to_record_batch(probe, completed, observed_at_by_target, schema)


def _is_transient_failure(rows: list[dict]) -> bool:
    return any(
        row.get(name) in values
        for row in rows
        for name, values in TRANSIENT_FAILURES.items()
    )


def _batch_results(
    results: Iterable[CompletedRequest],
) -> Iterator[list[CompletedRequest]]:
    """Group completed requests into batches, flushing at the request or character limit."""
    batch, num_chars = [], 0
    for request, rows in results:
        batch.append((request, rows))
        num_chars += sum(
            len(value)
            for row in rows
            for value in row.values()
            if isinstance(value, str)
        )
        if len(batch) == _BATCH_REQUESTS or num_chars >= _BATCH_CHARACTERS:
            yield batch
            batch, num_chars = [], 0
    if batch:
        yield batch


def _to_record_batch(
    probe: Probe,
    completed: list[CompletedRequest],
    observed_at_by_target: dict[str, datetime],
    schema: pa.Schema,
) -> pa.RecordBatch:
    """Convert completed requests to an Arrow batch. A response that violates the schema fails only its own request."""
    timestamped_rows = [
        row
        | {
            "observed_at": observed_at_by_target.setdefault(
                request["target"], row["observed_at"]
            )
        }
        for request, rows in completed
        for row in rows
    ]
    try:
        return pa.RecordBatch.from_pylist(timestamped_rows, schema)
    except (ValueError, TypeError, AttributeError, OverflowError) as error:
        if len(completed) > 1:
            return pa.concat_batches(
                [
                    _to_record_batch(probe, [result], observed_at_by_target, schema)
                    for result in completed
                ]
            )
        request = completed[0][0]
        observed_at = timestamped_rows[0]["observed_at"]
        rows = probe.record(
            request,
            CallOutcome(
                None, ValueError(f"unusable answer: {error!a}"), None, observed_at
            ),
        )
        return pa.RecordBatch.from_pylist(
            [row | {"observed_at": observed_at} for row in rows], schema
        )
