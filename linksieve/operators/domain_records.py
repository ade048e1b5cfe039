"""Extract features from the latest DNS lookup, TLS handshake and WHOIS lookup of each target.

Ages and times to expiry are relative to the observation timestamp, never the current time.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linksieve.functions import instants, pairs
from linksieve.functions.text import to_flag
from linksieve.operators.ranking import latest_per_key


class DnsQuery(NamedTuple):
    """A DNS query for record type ``rtype`` at the name formed by prepending ``prefix`` to the domain."""

    prefix: str
    rtype: str


class DnsCountRule(NamedTuple):
    """A rule for counting a query's distinct answers, optionally only those containing ``marker`` (ignoring case)."""

    question: str
    marker: str | None = None


DNS_QUERIES = {
    "a": DnsQuery("", "A"),
    "mx": DnsQuery("", "MX"),
    "txt": DnsQuery("", "TXT"),
    "ns": DnsQuery("", "NS"),
    "cname": DnsQuery("", "CNAME"),
    "dkim": DnsQuery("default._domainkey.", "TXT"),
    "dmarc": DnsQuery("_dmarc.", "TXT"),
}
DNS_COUNT_RULES = {
    "a": DnsCountRule("a"),
    "mx": DnsCountRule("mx"),
    "txt": DnsCountRule("txt"),
    "ns": DnsCountRule("ns"),
    "spf": DnsCountRule("txt", "v=spf1"),
    "dkim": DnsCountRule("dkim"),
    "dmarc": DnsCountRule("dmarc", "v=dmarc1"),
    "cname": DnsCountRule("cname"),
}
# Profile v0 looks for SPF, DKIM and DMARC in the domain's own TXT records.
V0_DNS_COUNT_RULES = DNS_COUNT_RULES | {
    "dkim": DnsCountRule("txt", "v=dkim1"),
    "dmarc": DnsCountRule("txt", "v=dmarc1"),
}

DNS_FEATURES = tuple(
    f"dns_{name}_{measure}"
    for name in DNS_COUNT_RULES
    for measure in ("presence", "count")
)
TLS_FEATURES = (
    "has_ssl",
    "ssl_expiry_days",
    "has_ssl_errors",
    "has_mismatched_ssl",
    "has_expired_ssl",
    "has_self_signed_ssl",
)
WHOIS_FEATURES = ("domain_age_days", "time_to_expiration")


def dns_query_name() -> Column:
    """Return the :data:`DNS_QUERIES` key that a ``dns_records`` row matches; null for an unmatched record."""
    domain = F.lower("domain")
    qname = F.lower("qname")
    rtype = F.lower("rtype")
    matches = (
        F.when(
            (rtype == query.rtype.lower())
            & (qname == F.concat(F.lit(query.prefix), domain)),
            name,
        )
        for name, query in DNS_QUERIES.items()
    )
    return F.coalesce(*matches)


def dns_features(
    records: DataFrame, count_rules: Mapping[str, DnsCountRule] = DNS_COUNT_RULES
) -> DataFrame:
    """Return ``observed_at`` and :data:`DNS_FEATURES` for the latest lookup of each lower-cased ``domain``.

    Answers are deduplicated, counted per lookup and reduced per domain in three aggregations, which
    avoids skew from frequently queried domains and from lookups with very many answers.
    """
    answers = records.select(
        F.lower("domain").alias("domain"),
        "observed_at",
        dns_query_name().alias("question"),
        "rdata",
    ).distinct()

    def count_answers(name: str) -> Column:
        query_name, marker = count_rules[name]
        is_answer = (
            F.lower("rdata").contains(marker) if marker else F.col("rdata").isNotNull()
        )
        return (
            F.count_if((F.col("question") == query_name) & is_answer)
            .cast("int")
            .alias(f"dns_{name}_count")
        )

    lookups = answers.groupBy("domain", "observed_at").agg(
        *map(count_answers, count_rules)
    )
    presence_flags = {
        f"dns_{name}_presence": F.least(f"dns_{name}_count", F.lit(1))
        for name in count_rules
    }
    latest_lookups = latest_per_key(lookups, ["domain"], ["observed_at"])
    return latest_lookups.withColumns(presence_flags).select(
        "domain", "observed_at", *DNS_FEATURES
    )


def latest_dns_records(records: DataFrame) -> DataFrame:
    """Keep only the distinct records of each domain's latest lookup. This does not change :func:`dns_features`."""
    distinct_records = records.select(
        F.lower("domain").alias("domain"), "observed_at", "qname", "rtype", "rdata"
    ).distinct()
    latest_lookups = distinct_records.groupBy("domain").agg(
        F.max("observed_at").alias("observed_at")
    )
    return distinct_records.join(latest_lookups, ["domain", "observed_at"], "left_semi")


def tls_features(
    handshakes: DataFrame, only_verification_errors: bool = False
) -> DataFrame:
    """Return :data:`TLS_FEATURES` for the latest handshake of each lower-cased ``host`` and ``port``."""
    return latest_handshakes(handshakes, only_verification_errors).drop(
        "observed_at", "handshake_id"
    )


def latest_handshakes(
    handshakes: DataFrame, only_verification_errors: bool = False
) -> DataFrame:
    """Return :func:`tls_features` plus each handshake's ``observed_at`` and ``handshake_id``.

    A verification error implies that a certificate exists, and the error message identifies the
    problem. For any other error, features derived from the certificate fields are preserved.
    """
    verification_failed = F.col("error_kind").eqNullSafe("verification")
    error_message = F.when(verification_failed, F.lower("error_detail"))
    issuer = F.col("issuer")
    subject = F.col("subject")
    has_certificate = ~verification_failed & (
        F.col("not_after").isNotNull() | issuer.isNotNull() | subject.isNotNull()
    )
    is_self_signed = pairs.mappings_equal(issuer, subject)
    expiry_days = instants.whole_days_between(F.col("observed_at"), F.col("expires_at"))
    features = {
        "has_ssl": to_flag(verification_failed | has_certificate),
        "ssl_expiry_days": expiry_days,
        "has_ssl_errors": to_flag(
            verification_failed
            if only_verification_errors
            else F.col("error_kind").isNotNull()
        ),
        "has_mismatched_ssl": to_flag(error_message.contains("hostname mismatch")),
        "has_expired_ssl": to_flag(
            error_message.contains("certificate has expired") | (expiry_days < 0)
        ),
        "has_self_signed_ssl": to_flag(
            error_message.contains("self-signed") | (has_certificate & is_self_signed)
        ),
    }
    expires_at = F.when(
        has_certificate, instants.parse_certificate_time(F.col("not_after"))
    )
    features_df = (
        handshakes.withColumns({"host": F.lower("host"), "expires_at": expires_at})
        .withColumns(features)
        .select("host", "port", "observed_at", "handshake_id", *TLS_FEATURES)
    )
    return latest_per_key(
        features_df, ["host", "port"], ["observed_at", "handshake_id"]
    )


def whois_features(
    records: DataFrame, negative_ages: bool = False, first_listed: bool = False
) -> DataFrame:
    """Return ``observed_at``, ``lookup_id`` and WHOIS features for the latest lookup of each lower-cased ``domain``.

    Uses the earliest date in each array, or the first element if ``first_listed`` is set. A creation date
    after the observation gives a null age unless ``negative_ages`` is set.
    """
    observed_at = F.col("observed_at")
    created_at, expires_at = (
        F.get(dates, 0) if first_listed else F.array_min(dates)
        for dates in ("creation_dates", "expiration_dates")
    )
    age_days = instants.whole_days_between(created_at, observed_at)
    features_df = records.select(
        F.lower("domain").alias("domain"),
        "observed_at",
        "lookup_id",
        (age_days if negative_ages else F.when(age_days >= 0, age_days)).alias(
            "domain_age_days"
        ),
        instants.whole_days_between(observed_at, expires_at).alias(
            "time_to_expiration"
        ),
    )
    return latest_per_key(features_df, ["domain"], ["observed_at", "lookup_id"])
