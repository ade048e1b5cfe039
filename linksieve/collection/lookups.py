"""Collect DNS, WHOIS and TLS records for the domains and hosts in a URL list."""

from __future__ import annotations

from dataclasses import dataclass, fields
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linksieve.collection.caller import CallOutcome
from linksieve.collection.clients import (
    DnsClient,
    Limits,
    TlsClient,
    WhoisClient,
    describe_failure,
)
from linksieve.collection.lanes import assign_lane
from linksieve.collection.requests import Probe, read_log, run_requests
from linksieve.collection.revisits import Revisits, select_targets_to_request
from linksieve.collection.targets import (
    get_logs_by_kind,
    get_required_targets,
    format_tls_target,
)
from linksieve.operators.columns import stack_rows
from linksieve.operators.domain_records import DNS_QUERIES, dns_query_name
from linksieve.operators.domains import SuffixList
from linksieve.operators.network import ObservationLogs
from linksieve.scratch import materialize
from linksieve.session import run_concurrently
from linksieve.sources.tables import Tables


@dataclass(frozen=True)
class LookupClients:
    """The DNS, WHOIS and TLS clients used for domain lookups."""

    dns: DnsClient
    whois: WhoisClient
    tls: TlsClient


def collect_domain_records(
    urls_df: DataFrame,
    suffixes: SuffixList,
    clients: LookupClients,
    logs: Tables,
    limits: Limits = Limits(),
    revisits: Revisits | None = None,
) -> dict[str, int]:
    """Look up domains and hosts missing from the logs or due under ``revisits``; return request counts by kind.

    Each domain gets one WHOIS lookup and one set of DNS queries, regardless of how many of its URLs are
    listed. Each query is a separate request, so one failure does not affect the others. Revisiting a domain
    repeats all of its queries, because only its latest DNS lookup is used.

    TLS handshakes on all ports of a host share its ``limits.per_host`` lanes. If ``limits.per_registry`` is set,
    WHOIS lookups under the same top-level domain share that many lanes.
    """
    kinds = ("dns", "whois", "tls")
    logs_by_kind = get_logs_by_kind(read_observations(logs), kinds)
    pending = select_targets_to_request(
        get_required_targets(urls_df, suffixes, kinds), logs_by_kind, revisits
    )
    pending = materialize(
        pending.select("kind", "target", _assign_lookup_lane(limits).alias("lane"))
    )
    dns_queries = stack_rows(
        [F.lit(prefix), F.lit(rtype)] for prefix, rtype in DNS_QUERIES.values()
    )
    dns_requests = (
        pending.filter("kind = 'dns'")
        .select("target", dns_queries.alias("prefix", "rtype"))
        .selectExpr(
            "target",
            "prefix || target AS qname",
            "rtype",
            "xxhash64(target, prefix, rtype) AS lane",
        )
    )
    lookups_by_kind = {
        "dns": (dns_requests, _build_dns_probe(clients.dns, limits)),
        "whois": (
            pending.filter("kind = 'whois'"),
            _build_whois_probe(clients.whois, limits),
        ),
        "tls": (pending.filter("kind = 'tls'"), _build_tls_probe(clients.tls, limits)),
    }
    jobs = [
        partial(run_requests, requests, probe, logs, limits)
        for requests, probe in lookups_by_kind.values()
    ]
    return dict(zip(lookups_by_kind, run_concurrently(urls_df.sparkSession, jobs)))


def read_observations(logs: Tables) -> ObservationLogs:
    """Read the current contents of the four observation logs."""
    return ObservationLogs(
        *(read_log(logs, field.name) for field in fields(ObservationLogs))
    )


def get_lookup_outcomes(logs: Tables) -> DataFrame:
    """Return the distinct ``kind``, ``target`` and ``outcome`` ('answered' or the error kind) of logged lookups."""
    observations = read_observations(logs)
    outcome = F.coalesce("error_kind", F.lit("answered"))
    outcome_dfs = [
        observations.dns_records.select(dns_query_name(), "qname", outcome),
        observations.whois_records.select(F.lit("whois"), "domain", outcome),
        observations.tls_handshakes.select(
            F.lit("tls"), format_tls_target(F.col("host"), F.col("port")), outcome
        ),
    ]
    return (
        reduce(DataFrame.union, outcome_dfs)
        .toDF("kind", "target", "outcome")
        .distinct()
    )


def _assign_lookup_lane(limits: Limits) -> Column:
    """Return the lane for a TLS handshake or WHOIS lookup."""
    host = F.regexp_replace("target", r":\d+$", "")
    registry = F.substring_index("target", ".", -1)
    whois_lane = (
        assign_lane(registry, "target", limits.per_registry)
        if limits.per_registry
        else F.xxhash64("target")
    )
    return F.when(
        F.col("kind") == "tls", assign_lane(host, "target", limits.per_host)
    ).otherwise(whois_lane)


def _build_dns_probe(client: DnsClient, limits: Limits) -> Probe:
    def send_request(request: dict):
        return client(request["qname"], request["rtype"], limits.timeout_s)

    def to_log_rows(request: dict, outcome: CallOutcome) -> list[dict]:
        query = {
            "domain": request["target"],
            "qname": request["qname"],
            "rtype": request["rtype"],
        }
        answers = list(outcome.answer or ()) or [None]
        return [
            {**query, "rdata": rdata, **describe_failure(outcome.error)}
            for rdata in answers
        ]

    return Probe("dns_records", None, send_request, to_log_rows, dealt_by="target")


def _build_whois_probe(client: WhoisClient, limits: Limits) -> Probe:
    def send_request(request: dict):
        return client(request["target"], limits.timeout_s)

    def to_log_rows(request: dict, outcome: CallOutcome) -> list[dict]:
        dates = outcome.answer._asdict() if outcome.answer else {}
        return [
            {"domain": request["target"], **dates, **describe_failure(outcome.error)}
        ]

    return Probe("whois_records", "lookup_id", send_request, to_log_rows)


def _build_tls_probe(client: TlsClient, limits: Limits) -> Probe:
    def parse_host_port(request: dict) -> tuple[str, int]:
        host, _, port = request["target"].rpartition(":")
        return host, int(port)

    def send_request(request: dict):
        return client(*parse_host_port(request), limits.timeout_s)

    def to_log_rows(request: dict, outcome: CallOutcome) -> list[dict]:
        host, port = parse_host_port(request)
        certificate = outcome.answer._asdict() if outcome.answer else {}
        return [
            {
                "host": host,
                "port": port,
                **certificate,
                **describe_failure(outcome.error, handshake=True),
            }
        ]

    return Probe("tls_handshakes", "handshake_id", send_request, to_log_rows)
