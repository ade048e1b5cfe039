"""Test collection with fake clients: each target is requested once, limits are enforced, and failures are stored."""

import asyncio
import fcntl
import multiprocessing
import os
import re
import signal
import ssl
import sys
import threading
import time
from collections import Counter
from contextlib import suppress
from datetime import UTC, datetime, timedelta
from itertools import accumulate, count, pairwise
from pathlib import Path

import pyarrow as pa
import pytest

from linksieve.collection.caller import CallSpec
from linksieve.collection.clients import (
    Certificate,
    HttpResponse,
    Limits,
    WhoisRecord,
    RequestFailed,
)
from linksieve.collection.load import compute_host_load
from linksieve.collection.lookups import (
    LookupClients,
    collect_domain_records,
    get_lookup_outcomes,
    read_observations,
)
from linksieve.collection.pages import collect_responses
from linksieve.collection.pool import execute_requests
from linksieve.collection.requests import Probe, _execute_partition_requests
from linksieve.collection.revisits import Revisits
from linksieve.errors import InputError
from linksieve.operators.domain_records import dns_features
from linksieve.operators.network import network_features
from linksieve.operators.status import classify_status
from linksieve.sources.tables import Tables
from tests.helpers import physical_plan, collect_rows


@pytest.fixture
def logs(spark, tmp_path):
    return Tables(spark, str(tmp_path / "logs"))


@pytest.fixture
def journal(tmp_path):
    """Return two functions: one appends an entry to a shared file from any worker process, one reads all entries."""
    path = tmp_path / "journal"
    path.touch()

    def write_entry(line):
        with open(path, "a") as file:
            file.write(f"{line}\n")

    return write_entry, lambda: path.read_text().splitlines()


def make_url_df(spark, urls):
    return spark.createDataFrame([(url,) for url in urls], "url string")


def test_responses_and_failures_are_stored_as_rows(spark, logs):
    def client(url, timeout_s, max_body_bytes):
        behaviours = {
            "slow": TimeoutError(),
            "down": ConnectionRefusedError("refused"),
            "forged": ssl.SSLCertVerificationError(1, "bad certificate"),
            "loop": RequestFailed(
                "too_many_redirects",
                partial_answer=HttpResponse(None, hops=[(url, 302, url)]),
            ),
            "odd": KeyError("x"),
            "junk": HttpResponse("not a status"),
            "nothing": None,
            "long": HttpResponse(
                200, "aé".encode() * 10, [("Content-Type", "text/html")]
            ),
        }
        behaviour = behaviours[url.removeprefix("http://")]
        if isinstance(behaviour, Exception):
            raise behaviour
        return behaviour

    expected_errors = {
        "slow": "timeout",
        "down": "connection",
        "forged": "certificate",
        "loop": "too_many_redirects",
        " long\t": None,
    }
    expected_errors |= dict.fromkeys(("odd", "junk", "nothing"), "unexpected")
    assert collect_responses(
        make_url_df(spark, [*expected_errors, None, "", " "]),
        client,
        logs,
        Limits(max_body_bytes=5),
    ) == len(expected_errors)
    stored = {row["url"]: row for row in collect_rows(logs.read("http_responses"))}
    assert {url: row["error_kind"] for url, row in stored.items()} == expected_errors
    assert (stored[" long\t"]["body"], stored[" long\t"]["final_url"]) == (
        "aéa",
        "http://long",
    )
    assert stored["loop"]["hops"] == [
        {"url": "http://loop", "status": 302, "location": "http://loop"}
    ]
    assert stored["odd"]["error_detail"] == "KeyError - 'x'"


def test_rerun_fetches_only_missing_urls(spark, logs, journal):
    write_entry, read_entries = journal

    def client(url, timeout_s, max_body_bytes):
        write_entry(url)
        return HttpResponse(200)

    urls = [f"http://site{i % 3}.test/{i}" for i in range(40)]
    assert (
        collect_responses(
            make_url_df(spark, urls[:25] * 2), client, logs, Limits(requests_per_task=2)
        )
        == 25
    )
    assert collect_responses(make_url_df(spark, urls), client, logs) == 15
    assert collect_responses(make_url_df(spark, urls), client, logs) == 0
    assert (
        len({row["fetch_id"] for row in collect_rows(logs.read("http_responses"))})
        == 40
    )
    assert sorted(read_entries()) == sorted(urls)


def test_each_commit_reads_only_its_own_partition(spark, logs, monkeypatch):
    urls_df = make_url_df(spark, [f"site.test/{i}" for i in range(20)])
    plans = []
    original_map_in_arrow = type(urls_df).mapInArrow

    def spy_map_in_arrow(requests_df, *args):
        plans.append(physical_plan(requests_df))
        return original_map_in_arrow(requests_df, *args)

    monkeypatch.setattr(type(urls_df), "mapInArrow", spy_map_in_arrow)
    collect_responses(
        urls_df, lambda *_: HttpResponse(200), logs, Limits(requests_per_task=2)
    )
    assert [
        re.search(r"PartitionFilters: .*commit#\w+ = (\d)", plan)[1] for plan in plans
    ] == ["0", "1"]


def test_per_host_concurrency_limit_holds_across_tasks(spark, logs, journal):
    write_entry, read_entries = journal

    def client(url, timeout_s, max_body_bytes):
        write_entry(1)
        time.sleep(0.05)
        write_entry(-1)
        return HttpResponse(200)

    collect_responses(
        make_url_df(spark, [f"one.test/{i}" for i in range(90)]),
        client,
        logs,
        Limits(per_host=3),
    )
    deltas = [int(line) for line in read_entries()]
    assert (
        max(sum(deltas[:end]) for end in range(len(deltas))) in (1, 2, 3)
        and len(deltas) == 180
    )
    [load] = collect_rows(compute_host_load(logs.read("http_responses")))
    assert (load["host"], load["fetches"]) == ("one.test", 90) and 1 <= load[
        "peak_open"
    ] <= 3


def test_skewed_host_spans_multiple_commits_without_blocking_others(
    spark, logs, journal
):
    write_entry, read_entries = journal

    def client(url, timeout_s, max_body_bytes):
        write_entry(url)
        return HttpResponse(200)

    skewed_urls = [f"http://large.test/{n}" for n in range(400)]
    other_urls = [f"http://site{n}.test/" for n in range(50)]
    limits = Limits(per_host=1, requests_per_lane=100)
    assert (
        collect_responses(
            make_url_df(spark, skewed_urls + other_urls), client, logs, limits
        )
        == 450
    )
    assert sorted(read_entries()) == sorted(skewed_urls + other_urls) and set(
        other_urls
    ) <= set(read_entries()[:190])
    stored_df = logs.read("http_responses")
    file_counts_df = (
        stored_df.filter("url LIKE '%large%'").groupBy("_metadata.file_path").count()
    )
    assert [60 < row["count"] < 140 for row in file_counts_df.collect()] == [True] * 4
    assert stored_df.select("fetch_id").distinct().count() == 450


def test_host_is_rate_limited_across_tasks_and_commits(spark, logs, journal):
    write_entry, read_entries = journal

    def client(url, timeout_s, max_body_bytes):
        write_entry(time.time())
        return HttpResponse(200)

    limits = Limits(per_host=2, pause_s=0.5, requests_per_lane=4)
    assert (
        collect_responses(
            make_url_df(spark, [f"one.test/{n}" for n in range(12)]),
            client,
            logs,
            limits,
        )
        == 12
    )
    timestamps = sorted(map(float, read_entries()))
    assert min(third - first for first, third in zip(timestamps, timestamps[2:])) >= 0.5


def test_failing_host_is_deferred_to_next_run(spark, logs, journal, tmp_path):
    (write_entry, read_entries), recovery_marker = journal, tmp_path / "recovered"

    def client(url, timeout_s, max_body_bytes):
        write_entry(url)
        if "hung" in url and not recovery_marker.exists():
            threading.Event().wait()
        return HttpResponse(
            429 if "busy" in url and not recovery_marker.exists() else 404
        )

    urls = [
        f"http://{host}.test/{i}"
        for host in ("hung", "busy", "gone")
        for i in range(300)
    ]
    urls_df = make_url_df(spark, urls)
    limits = Limits(per_host=2, timeout_s=1, give_up_after=2)
    assert collect_responses(urls_df, client, logs, limits) == 308
    assert Counter(url.split("/")[2] for url in read_entries()) == {
        "hung.test": 4,
        "busy.test": 4,
        "gone.test": 300,
    }
    assert sorted(
        row["url"] for row in collect_rows(logs.read("http_responses"))
    ) == sorted(read_entries())
    recovery_marker.touch()
    assert collect_responses(urls_df, client, logs, limits) == 592 and sorted(
        read_entries()
    ) == sorted(urls)


def test_only_consecutive_failures_abort_a_lane():
    failures = {"flaky": [True, False] * 5, "dead": [True] * 10}
    requests = [
        {"lane": lane, "fails": fails}
        for lane, pattern in failures.items()
        for fails in pattern
    ]
    spec = CallSpec(
        requests,
        lambda request: request["fails"],
        lambda _, outcome: outcome.answer,
        10,
        has_failed=bool,
    )
    assert Counter(
        request["lane"] for request, _ in execute_requests(spec, 1, give_up_after=2)
    ) == {"flaky": 10, "dead": 2}


def test_registry_and_host_limits_hold_across_tasks_and_ports(
    spark, built, logs, journal
):
    write_entry, read_entries = journal

    def simulate_request(server):
        write_entry(f"{server} 1")
        time.sleep(0.05)
        write_entry(f"{server} -1")

    urls = [f"shop{i}.{suffix}" for i in range(20) for suffix in ("test", "example")]
    urls += [f"https://shop0.test:{port}" for port in range(8000, 8030)]
    clients = LookupClients(
        lambda *_: [],
        lambda domain, _: simulate_request(domain.split(".")[-1]),
        lambda host, *_: simulate_request(host),
    )
    limits = Limits(per_host=3, per_registry=2)
    request_counts = collect_domain_records(
        make_url_df(spark, urls), built.suffixes, clients, logs, limits
    )
    assert request_counts == {"dns": 280, "whois": 40, "tls": 30}
    for server, limit in {"test": 2, "example": 2, "shop0.test": 3}.items():
        deltas = [
            int(delta)
            for name, delta in map(str.split, read_entries())
            if name == server
        ]
        assert 1 <= max(accumulate(deltas)) <= limit


@pytest.mark.parametrize(
    "limit", [{"in_flight": 0}, {"per_host": 0}, {"pause_s": -1}, {"give_up_after": 0}]
)
def test_rejects_invalid_limits(limit):
    with pytest.raises(InputError, match=next(iter(limit))):
        Limits(**limit)


def test_transient_failures_are_retried_up_to_max_attempts(spark, built, logs, journal):
    write_entry, read_entries = journal

    def client(url, timeout_s, max_body_bytes):
        name = url.removeprefix("http://")
        write_entry(name)
        if name == "dead" or (name == "flaky" and read_entries().count(name) == 1):
            raise TimeoutError
        return HttpResponse({"gone": 404, "busy": 503}.get(name, 200))

    urls_df = make_url_df(spark, ["fine", "gone", "busy", "flaky", "dead"])
    no_backoff = Revisits(timedelta(0), max_attempts=3)
    refresh_next_week = Revisits(
        None,
        refresh_after=timedelta(days=6),
        as_of=datetime.now(UTC) + timedelta(days=7),
    )
    policies = [
        no_backoff,
        Revisits(),
        no_backoff,
        no_backoff,
        no_backoff,
        refresh_next_week,
    ]
    assert [
        collect_responses(urls_df, client, logs, revisits=policy) for policy in policies
    ] == [5, 0, 3, 2, 0, 5]
    assert Counter(read_entries()) == {
        "fine": 2,
        "gone": 2,
        "flaky": 3,
        "busy": 4,
        "dead": 4,
    }
    active_df = classify_status(logs.read("http_responses"), built.suffixes).filter(
        "is_active = 1"
    )
    assert dict(active_df.select("url", "http_status").collect()) == {
        "fine": 200,
        "flaky": 200,
        "gone": 404,
        "busy": 503,
    }


def test_one_failed_dns_query_retries_all_queries_for_the_domain(
    spark, built, logs, journal
):
    write_entry, read_entries = journal

    def dns(qname, rtype, timeout_s):
        write_entry(query := f"{rtype} {qname}")
        if query == "MX flaky.test" and read_entries().count(query) == 1:
            raise TimeoutError
        return ["answer"]

    urls_df = make_url_df(spark, ["flaky.test", "fine.test"])
    clients = LookupClients(
        dns, lambda *_: WhoisRecord([], []), lambda *_: Certificate(None, None, None)
    )
    request_counts = [
        collect_domain_records(
            urls_df, built.suffixes, clients, logs, revisits=Revisits(timedelta(0))
        )
        for _ in "12"
    ]
    assert request_counts == [
        {"dns": 14, "whois": 2, "tls": 0},
        {"dns": 7, "whois": 0, "tls": 0},
    ]
    features_df = dns_features(read_observations(logs).dns_records)
    assert [(row.dns_a_count, row.dns_mx_count) for row in features_df.collect()] == [
        (1, 1)
    ] * 2


def collect_outcomes(requests, send_request, in_flight, timeout_s=10):
    return list(
        execute_requests(
            CallSpec(requests, send_request, lambda _, outcome: outcome, timeout_s),
            in_flight,
        )
    )


def is_running(pid):
    try:
        return Path(f"/proc/{pid}/stat").read_text().rpartition(") ")[2][0] != "Z"
    except (FileNotFoundError, ProcessLookupError):
        return False


@pytest.fixture
def take_slot(tmp_path):
    """Return a function that locks the first free slot for a name until its process exits and returns the slot number.

    The operating system releases the file locks, so the slots count the calls that are actually in flight.
    """

    def take_slot(name):
        for slot_number in count(1):
            fd = os.open(
                tmp_path / f"slot-{name}-{slot_number}", os.O_CREAT | os.O_WRONLY
            )
            try:
                fcntl.flock(fd, fcntl.LOCK_EX | fcntl.LOCK_NB)
                return slot_number
            except BlockingIOError:
                os.close(fd)

    return take_slot


def test_task_respects_in_flight_limit():
    lock, in_flight = threading.Lock(), Counter()

    def send_request(request):
        with lock:
            in_flight.update(["all", request["lane"]])
            concurrency = in_flight["all"], in_flight[request["lane"]]
        time.sleep(0.01)
        with lock:
            in_flight.subtract(["all", request["lane"]])
        return concurrency

    results = collect_outcomes(
        [{"lane": i % 25, "number": i} for i in range(300)], send_request, in_flight=10
    )
    assert sorted(request["number"] for request, _ in results) == list(range(300))
    total_concurrency, lane_concurrency = zip(
        *(outcome.answer for _, outcome in results)
    )
    assert 1 < max(total_concurrency) <= 10 and set(lane_concurrency) == {1}


def test_hung_client_stays_within_concurrency_limits(spark, logs, journal, take_slot):
    write_entry, read_entries = journal

    def client(url, timeout_s, max_body_bytes):
        write_entry(
            f"{url} {take_slot(url.split('/')[2])} {take_slot(os.getppid())} {os.getpid()}"
        )
        threading.Event().wait()

    urls = [f"http://hot.test/{i}" for i in range(80)] + [
        f"http://site{n}.test/" for n in range(1900)
    ]
    # The requests span two commits, so the limits must hold across consecutive tasks.
    collect_responses(
        make_url_df(spark, urls),
        client,
        logs,
        Limits(timeout_s=1, requests_per_task=130),
    )
    requested_urls, host_slots, worker_slots, pids = zip(
        *map(str.split, read_entries())
    )
    assert max(map(int, host_slots)) <= 20 < max(
        map(int, worker_slots)
    ) <= 100 and not any(map(is_running, set(pids)))
    stored = collect_rows(logs.read("http_responses"))
    assert (
        sorted(requested_urls) == sorted(row["url"] for row in stored) == sorted(urls)
    )
    assert {row["error_kind"] for row in stored} == {"timeout"}


def test_hung_call_is_terminated_without_affecting_concurrent_or_queued_calls(journal):
    write_entry, read_entries = journal

    def send_request(request):
        write_entry(request["number"])
        time.sleep(request["seconds"])
        return os.getpid()

    lane_delays = [
        ("stuck", 0),
        ("stuck", 0),
        ("stuck", 600),
        ("late", 1.1),
        *[("slow", 0.6)] * 4,
    ]
    requests = [
        {"number": i, "lane": lane, "seconds": delay_s}
        for i, (lane, delay_s) in enumerate(lane_delays)
    ]
    outcomes = {
        request["number"]: outcome
        for request, outcome in collect_outcomes(requests, send_request, 3, timeout_s=1)
    }
    assert sorted(map(int, read_entries())) == sorted(outcomes) == list(range(8))
    assert [i for i in range(8) if outcomes[i].error] == [2, 3] and outcomes[
        2
    ].elapsed_s < 3
    assert not any(is_running(outcome.answer) for outcome in outcomes.values())


def test_writer_backpressure_does_not_count_towards_timeout():
    def send_request(request):
        return bytes(request["size"])

    # Large responses fill the pipe to the task, so new calls start while other calls are blocked sending results.
    requests = [{"lane": lane, "size": 2**20} for lane in range(12)]
    outcomes = []
    for _, outcome in execute_requests(
        CallSpec(requests, send_request, lambda _, outcome: outcome, timeout_s=0.5), 4
    ):
        outcomes.append(outcome)
        time.sleep(1 if len(outcomes) == 2 else 0)
    assert [outcome.error for outcome in outcomes] == [None] * 12


def test_large_bodies_are_yielded_in_small_batches():
    probe = Probe(
        "pages",
        None,
        lambda _: "x" * 2**20,
        lambda _, outcome: [{"body": outcome.answer}],
    )
    requests = pa.record_batch(
        {"target": list(map(str, range(40))), "lane": list(range(40))}
    )
    batches = list(
        _execute_partition_requests(
            probe, Limits(), pa.schema({"body": pa.string()}), iter([requests])
        )
    )
    assert (
        sum(map(len, batches)) == 40
        and max(batch.nbytes for batch in batches) < 10 * 2**20
    )


def test_async_call_is_cancelled_on_timeout(journal):
    write_entry, read_entries = journal

    async def send_request(request):
        try:
            await asyncio.sleep(request["seconds"])
        finally:
            write_entry(os.getpid())
        return "answered"

    results = collect_outcomes(
        [{"lane": 0, "seconds": seconds} for seconds in (0, 600, 0)],
        send_request,
        1,
        timeout_s=0.3,
    )
    assert [(outcome.answer, type(outcome.error)) for _, outcome in results][:2] == [
        ("answered", type(None)),
        (None, TimeoutError),
    ]
    assert len(read_entries()) == 3 and len(set(read_entries())) == 1


def test_call_that_ignores_cancellation_or_holds_the_gil_is_terminated():
    async def ignore_cancellation(request):
        while True:
            with suppress(asyncio.CancelledError):
                await asyncio.sleep(600)

    for send_request in (ignore_cancellation, lambda _: sum(range(10**13))):
        results = collect_outcomes(
            [{"lane": lane} for lane in range(3)], send_request, 3, timeout_s=0.2
        )
        assert [type(outcome.error) for _, outcome in results] == [TimeoutError] * 3


def test_call_that_blocks_the_event_loop_fails_only_its_own_request():
    async def send_request(request):
        await asyncio.sleep(0.3 * request["lane"])
        time.sleep(0 if request["lane"] else 600)

    results = collect_outcomes(
        [{"lane": lane} for lane in range(3)], send_request, in_flight=3, timeout_s=2.5
    )
    assert {request["lane"]: bool(outcome.error) for request, outcome in results} == {
        0: True,
        1: False,
        2: False,
    }


def test_client_that_exits_its_process_fails_only_its_own_request():
    def send_request(request):
        time.sleep(0.1)
        return {0: lambda: os._exit(1), 1: sys.exit, 2: threading.Lock}.get(
            request["lane"], str
        )()

    results = collect_outcomes(
        [{"lane": lane} for lane in range(9)], send_request, in_flight=5
    )
    failures = {
        request["lane"]: type(outcome.error)
        for request, outcome in results
        if outcome.error
    }
    assert len(results) == 9 and failures == {
        0: RuntimeError,
        1: SystemExit,
        2: ValueError,
    }


def test_stopped_or_killed_task_leaves_no_orphan_processes(journal):
    write_entry, read_entries = journal

    def send_request(request):
        write_entry(os.getpid())
        time.sleep(request["lane"])

    spec = CallSpec(
        [{"lane": 0}, {"lane": 600}], send_request, lambda *_: None, timeout_s=600
    )
    next(results := execute_requests(spec, 2))
    results.close()
    assert not is_running(read_entries()[0])

    def run_and_kill_task():
        for _ in execute_requests(spec, 2):
            os.kill(os.getpid(), signal.SIGKILL)

    (
        task := multiprocessing.get_context("fork").Process(target=run_and_kill_task)
    ).start()
    task.join()
    time.sleep(1)
    assert read_entries()[-1] != read_entries()[0] and not is_running(
        read_entries()[-1]
    )


def test_hung_lookups_respect_in_flight_limit_and_skip_no_queries(
    spark, built, logs, journal, take_slot
):
    write_entry, read_entries = journal

    def hang(query):
        write_entry(f"{take_slot(os.getppid())} {query}")
        threading.Event().wait()

    def dns(qname, rtype, timeout_s):
        return (
            hang(f"{rtype} {qname}")
            if rtype in ("NS", "MX")
            else write_entry(f"0 {rtype} {qname}")
        )

    async def tls(host, port, timeout_s):
        write_entry(f"0 tls {host}")
        return Certificate(None, None, None)

    urls_df = make_url_df(spark, [f"https://shop{i}.test" for i in range(40)])
    clients = LookupClients(dns, lambda domain, _: hang(f"whois {domain}"), tls)
    limits = Limits(in_flight=4, timeout_s=0.5, requests_per_task=20)
    collect_domain_records(urls_df, built.suffixes, clients, logs, limits)
    worker_slots, queries = zip(*(line.split(maxsplit=1) for line in read_entries()))
    assert (
        len(queries) == len(set(queries)) == 40 * 9 and max(map(int, worker_slots)) == 4
    )
    assert dict(get_lookup_outcomes(logs).groupBy("outcome").count().collect()) == {
        "timeout": 40 * 3,
        "answered": 40 * 6,
    }
    assert (
        read_observations(logs)
        .dns_records.select("domain", "observed_at")
        .distinct()
        .count()
        == 40
    )


def test_each_fetch_has_its_own_timestamp(spark, logs):
    def client(url, timeout_s, max_body_bytes):
        time.sleep(0.1)
        return HttpResponse(200)

    collect_responses(
        make_url_df(spark, [f"one.test/{i}" for i in range(4)]),
        client,
        logs,
        Limits(per_host=1),
    )
    timestamps = sorted(
        row["observed_at"].timestamp()
        for row in collect_rows(logs.read("http_responses"))
    )
    assert (
        all(later - earlier >= 0.1 for earlier, later in pairwise(timestamps))
        and 0 < time.time() - timestamps[0] < 120
    )


def test_lookups_run_once_per_target_and_populate_features(spark, built, logs, journal):
    write_entry, read_entries = journal

    def dns(qname, rtype, timeout_s):
        write_entry(f"{rtype} {qname}")
        if rtype == "NS":
            raise TimeoutError
        return {"A": ["192.0.2.1", "192.0.2.2"], "TXT": ["v=spf1", "v=DMARC1"]}.get(
            rtype, []
        )

    def whois(domain, timeout_s):
        write_entry(f"whois {domain}")
        return WhoisRecord([datetime(2001, 1, 1)], [])

    def tls(host, port, timeout_s):
        write_entry(f"tls {host}:{port}")
        if port != 443:
            raise ssl.SSLCertVerificationError(1, "Hostname mismatch")
        return Certificate("Jan  1 00:00:00 2020 GMT", [("cn", "ca")], [("cn", host)])

    urls = [
        "https://a.shop.test/1",
        "https://A.shop.test/2",
        "https://shop.test:8443",
        "shop.test",
        "https://10.0.0.1",
        None,
    ]
    urls_df = make_url_df(spark, urls)
    clients = LookupClients(dns, whois, tls)
    assert collect_domain_records(urls_df, built.suffixes, clients, logs) == {
        "dns": 7,
        "whois": 1,
        "tls": 2,
    }
    assert collect_domain_records(urls_df, built.suffixes, clients, logs) == {
        "dns": 0,
        "whois": 0,
        "tls": 0,
    }
    failed_lookups = {
        (row["kind"], row["target"], row["outcome"])
        for row in collect_rows(
            get_lookup_outcomes(logs).filter("outcome != 'answered'")
        )
    }
    assert failed_lookups == {
        ("ns", "shop.test", "timeout"),
        ("tls", "shop.test:8443", "verification"),
    }

    features = {
        row["url"]: row
        for row in collect_rows(
            network_features(urls_df, read_observations(logs), built.suffixes)
        )
    }
    first_row = features[urls[0]]
    assert (
        first_row["dns_a_count"],
        first_row["dns_ns_count"],
        first_row["dns_dkim_count"],
        first_row["dns_dmarc_count"],
    ) == (2, 0, 2, 1)
    assert (
        first_row["domain_age_days"] > 8000
        and first_row["has_expired_ssl"] == features[urls[2]]["has_mismatched_ssl"] == 1
    )
    assert len(read_entries()) == len(set(read_entries())) == 10
