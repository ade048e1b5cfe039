"""A table of per-domain DNS and WHOIS features, updated incrementally by each collection run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linksieve.operators.domain_records import (
    DNS_FEATURES,
    WHOIS_FEATURES,
    dns_features,
    whois_features,
)
from linksieve.sources.keyed_table import KeyedTable

# observed_at is the first field of both structs, so max() selects the latest observation.
_SCHEMA = (
    f"domain string, dns struct<observed_at: timestamp, {', '.join(f'{name}: int' for name in DNS_FEATURES)}>,"
    f" whois struct<observed_at: timestamp, lookup_id: bigint, {', '.join(f'{name}: int' for name in WHOIS_FEATURES)}>,"
    " first_run bigint, last_run bigint"
)


def open_domain_store(spark: SparkSession, folder: str) -> KeyedTable:
    """Open the table of each domain's latest DNS and WHOIS features and the first and last run that observed it."""
    return KeyedTable(spark, folder, _SCHEMA, ["domain"], merge=_merge_by_domain)


def upsert_domain_features(
    store: KeyedTable, dns_records: DataFrame, whois_records: DataFrame, run: int
) -> None:
    """Upsert the observations from collection run number ``run``, which must contain complete DNS lookups.

    DNS and WHOIS are updated independently: a newer observation replaces all features of its own type.
    Stale or replayed observations leave the features unchanged.
    """
    dns_df = dns_features(dns_records).select(
        "domain", F.struct("observed_at", *DNS_FEATURES).alias("dns")
    )
    whois_struct = F.struct("observed_at", "lookup_id", *WHOIS_FEATURES)
    whois_df = whois_features(whois_records).select(
        "domain", whois_struct.alias("whois")
    )
    run_col = F.lit(run).cast("bigint")
    updates = dns_df.unionByName(whois_df, allowMissingColumns=True).withColumns(
        {"first_run": run_col, "last_run": run_col}
    )
    store.upsert(_merge_by_domain(updates))


def read_domain_features(store: KeyedTable, since_run: int) -> DataFrame:
    """Read the stored features with ``last_observed_at`` and the ``change_kind`` since ``since_run`` (inclusive)."""
    change_kind = (
        F.when(F.col("first_run") >= since_run, "inserted")
        .when(F.col("last_run") >= since_run, "updated")
        .otherwise("unchanged")
    )
    flattened_df = store.read().select(
        "domain",
        *(f"dns.{name}" for name in DNS_FEATURES),
        *(f"whois.{name}" for name in WHOIS_FEATURES),
        F.greatest("dns.observed_at", "whois.observed_at").alias("last_observed_at"),
        change_kind.alias("change_kind"),
    )
    return flattened_df.fillna(0, list(DNS_FEATURES))


def _merge_by_domain(rows: DataFrame) -> DataFrame:
    return rows.groupBy("domain").agg(
        F.max("dns").alias("dns"),
        F.max("whois").alias("whois"),
        F.min("first_run").alias("first_run"),
        F.max("last_run").alias("last_run"),
    )
