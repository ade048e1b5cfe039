"""Fetch the URLs in a list and append the responses to the ``http_responses`` log."""

from __future__ import annotations

import codecs

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linksieve.collection.caller import CallOutcome
from linksieve.collection.clients import (
    MaybeAwaitable,
    HttpResponse,
    HttpClient,
    Limits,
    describe_failure,
)
from linksieve.collection.lanes import assign_lane
from linksieve.collection.requests import Probe, read_log, run_requests
from linksieve.collection.revisits import Revisits, select_targets_to_request
from linksieve.collection.targets import with_requested_host
from linksieve.functions import text
from linksieve.sources.tables import Tables


def collect_responses(
    urls_df: DataFrame,
    client: HttpClient,
    logs: Tables,
    limits: Limits = Limits(),
    revisits: Revisits | None = None,
) -> int:
    """Fetch each distinct, non-blank ``url`` missing from the log or due under ``revisits``; return the request count.

    Each host's URLs are distributed across ``limits.per_host`` lanes, each with one request in flight. This
    enforces the limit cluster-wide while still spreading a large host over that many tasks.
    """
    url = F.col("url")
    targets = (
        urls_df.filter(~text.is_blank(url))
        .select(F.lit("http").alias("kind"), url.alias("target"))
        .distinct()
    )
    pending = select_targets_to_request(
        targets, {"http": read_log(logs, "http_responses")}, revisits
    )
    with_host = with_requested_host(pending.select(F.col("target").alias("url")))
    requests = with_host.select(
        url.alias("target"),
        "request_url",
        assign_lane("host", url, limits.per_host).alias("lane"),
    )

    def send_request(request: dict) -> MaybeAwaitable[HttpResponse]:
        return client(request["request_url"], limits.timeout_s, limits.max_body_bytes)

    def to_log_rows(request: dict, outcome: CallOutcome) -> list[dict]:
        row = {
            "url": request["target"],
            "elapsed_s": outcome.elapsed_s,
            **describe_failure(outcome.error),
        }
        if outcome.error is None or outcome.answer is not None:
            response = outcome.answer
            row |= {
                "final_url": response.final_url
                or (None if outcome.error else request["request_url"]),
                "status": response.status,
                "hops": response.hops,
                "headers": response.headers,
                "body": _decode_body(response.body, limits.max_body_bytes),
                "elapsed_s": (
                    outcome.elapsed_s
                    if response.elapsed_s is None
                    else response.elapsed_s
                ),
            }
        return [row]

    return run_requests(
        requests,
        Probe("http_responses", "fetch_id", send_request, to_log_rows),
        logs,
        limits,
    )


def _decode_body(body: bytes | str | None, max_bytes: int) -> str | None:
    """Decode the body as UTF-8, truncating it to ``max_bytes`` without splitting a character."""
    if body is None:
        return None
    raw = body.encode(errors="replace") if isinstance(body, str) else body
    return codecs.getincrementaldecoder("utf-8")("replace").decode(
        raw[:max_bytes], final=len(raw) <= max_bytes
    )
