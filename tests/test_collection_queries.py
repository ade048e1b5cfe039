"""Test collection planning and monitoring queries against pure-Python reference implementations and hand-built logs."""

import math
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from linksieve.collection.load import compute_host_load
from linksieve.collection.revisits import (
    Revisits,
    find_due_probes,
    summarize_probe_history,
)
from linksieve.queries import collection, collection_sql
from tests.brute_force import urls
from tests.helpers import assert_rows, run_query

START = datetime(2025, 5, 1, tzinfo=UTC)
FETCHES_SCHEMA = "url string, observed_at timestamp, status int, error_kind string"


def timestamp_at_hour(hour):
    return START + timedelta(hours=hour)


@pytest.mark.also_on("odd", "empty")
def test_due_probes_matches_reference(spark, dataset):
    waiting_counts = Counter()
    for row in dataset.listed:
        route = dataset.rules.route(row["url"])
        waiting_counts["http", row["url"]] += bool(row["url"].strip())
        waiting_counts["dns", route["domain_key"]] += route["probe_domain"]
        waiting_counts["whois", route["domain_key"]] += route["probe_domain"]
        waiting_counts["tls", f"{route['tls_host']}:{route['tls_port']}"] += (
            route["tls_host"] is not None
        )
    history = {
        (row["kind"], row["target"]): row
        for row in dataset.sql(collection_sql.PROBE_HISTORY)
    }
    as_of = max((row["last_observed_at"] for row in history.values()), default=None)

    def get_due_reason(history_row):
        failures = history_row["failures_in_a_row"]
        elapsed = as_of - history_row["last_observed_at"]
        if failures in (1, 2, 3) and elapsed >= timedelta(hours=2 ** (failures - 1)):
            return "retry"
        return "refresh" if elapsed >= timedelta(days=14) else None

    expected = []
    for (kind, target), row_count in (+waiting_counts).items():
        history_row = history.get((kind, target))
        state = (
            history_row | {"reason": get_due_reason(history_row)}
            if history_row
            else {"reason": "new", "failures_in_a_row": 0}
        )
        expected += [
            state | {"kind": kind, "target": target, "waiting_rows": row_count}
        ] * bool(state["reason"])
    assert_rows(run_query(collection.due_probes, spark, dataset.folder), expected)


def test_backoff_doubles_with_each_consecutive_failure(spark):
    failure_hours = {
        "once": [99],
        "early": [99.5],
        "twice": [90, 98],
        "twice early": [90, 98.5],
        "spent": [60, 61, 62],
    }
    failure_hours |= {
        "recovered": [60, 61],
        "relapsed": [60, 61, 62, 99],
        "delivered twice": [99, 99],
        "old": [1, 2, 3],
    }
    rows = [
        (url, timestamp_at_hour(hour), None, "timeout")
        for url, hours in failure_hours.items()
        for hour in hours
    ]
    rows += [
        ("recovered", timestamp_at_hour(70), 200, None),
        ("relapsed", timestamp_at_hour(70), 200, None),
        ("stale", timestamp_at_hour(50), 200, None),
    ]
    rows += [
        ("tied", timestamp_at_hour(70), 200, None),
        ("tied", timestamp_at_hour(70), 429, None),
        ("forged", timestamp_at_hour(70), None, "certificate"),
    ]
    targets_df = spark.createDataFrame(
        [("http", url) for url in {"unseen", *(row[0] for row in rows)}],
        ["kind", "target"],
    )
    policy = Revisits(
        max_attempts=3, refresh_after=timedelta(hours=50), as_of=timestamp_at_hour(100)
    )
    due_df = find_due_probes(
        targets_df, {"http": spark.createDataFrame(rows, FETCHES_SCHEMA)}, policy
    )
    expected = dict.fromkeys(
        ("once", "twice", "relapsed", "delivered twice", "tied"), "retry"
    )
    expected |= {"old": "refresh", "stale": "refresh", "unseen": "new"}
    assert dict(due_df.select("target", "reason").collect()) == expected


def test_probe_history_handles_skewed_target(spark):
    log_df = spark.range(30_000).select(
        F.expr("if(id % 3 = 0, string(id), 'hot') AS url"),
        F.timestamp_seconds("id").alias("observed_at"),
        F.expr("if(id = 15001, NULL, 'connection') AS error_kind"),
    )
    counts_df = (
        summarize_probe_history({"http": log_df})
        .groupBy("attempts", "failed_attempts", "failures_in_a_row")
        .count()
    )
    assert sorted(map(tuple, counts_df.collect())) == [
        (1, 1, 1, 10_000),
        (20_000, 19_999, 9_999, 1),
    ]


@pytest.mark.also_on("odd", "empty")
def test_host_load_matches_reference(spark, dataset):
    fetches_by_host, expected = defaultdict(list), []
    for fetch in {
        row["fetch_id"]: row for row in dataset.table("http_responses")
    }.values():
        parsed = urls.parse(urls.fetch_url(fetch["url"].strip()))
        fetches_by_host[(parsed and parsed.hostname) or ""].append(fetch)
    for host, fetches in fetches_by_host.items():
        deltas = Counter()
        for fetch in fetches:
            if 0 < (fetch["elapsed_s"] or 0) < math.inf:
                deltas[fetch["observed_at"]] += 1
                deltas[
                    fetch["observed_at"]
                    + timedelta(microseconds=int(fetch["elapsed_s"] * 1e6))
                ] -= 1
        load = {"host": host, "fetches": len(fetches), "peak_open": 0, "busy_s": 0.0}
        concurrency, prev_timestamp = 0, None
        for timestamp, delta in sorted(deltas.items()):
            load["busy_s"] += (
                (timestamp - prev_timestamp).total_seconds() if concurrency else 0
            )
            concurrency = concurrency + delta
            prev_timestamp = timestamp
            if concurrency > load["peak_open"]:
                load |= {"peak_open": concurrency, "peak_at": timestamp}
        expected.append(
            load
            | {"timeouts": sum(fetch["error_kind"] == "timeout" for fetch in fetches)}
        )
    assert_rows(run_query(collection.host_load, spark, dataset.folder), expected)


def test_adjacent_fetches_and_invalid_durations_do_not_increase_concurrency(spark):
    intervals = [
        ("a.test/1", 0, 10.0),
        ("HTTP://A.test:81/2", 10, 10.0),
        (" a.test", 15, 1.0),
        ("a.test", 17, 1.0),
    ]
    intervals += [("a.test", 30, 0.5), ("http://[", 0, 2.0)]
    intervals += [
        ("b.test", 0, elapsed) for elapsed in (None, math.nan, math.inf, -1.0, 0.0)
    ]
    rows = [
        (n, url, START + timedelta(seconds=start), elapsed, None)
        for n, (url, start, elapsed) in enumerate(intervals)
    ]
    schema = "fetch_id bigint, url string, observed_at timestamp, elapsed_s double, error_kind string"
    expected = [
        {
            "host": "a.test",
            "fetches": 5,
            "peak_open": 2,
            "peak_at": START + timedelta(seconds=15),
            "busy_s": 20.5,
        },
        {"host": "b.test", "fetches": 5, "peak_open": 0, "busy_s": 0},
        {"host": "", "fetches": 1, "peak_open": 1, "peak_at": START, "busy_s": 2},
    ]
    assert_rows(
        compute_host_load(spark.createDataFrame(rows * 2, schema)),
        [row | {"timeouts": 0} for row in expected],
    )
