"""A feature store of each target's latest observation, updated incrementally as log files arrive."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linksieve.operators.domain_records import (
    dns_features,
    latest_dns_records,
    latest_handshakes,
    whois_features,
)
from linksieve.operators.domains import SuffixList, with_probe_keys
from linksieve.operators.network import ObservedFeatures
from linksieve.operators.responses import (
    FETCH_FEATURES,
    latest_fetches,
    with_fetch_features,
)
from linksieve.operators.sizing import fits_broadcast, text_bytes
from linksieve.scratch import Workspace
from linksieve.session import run_concurrently
from linksieve.sources import files
from linksieve.sources.keyed_table import KeyedTable
from linksieve.sources.schemas import TABLE_SCHEMAS
from linksieve.sources.tables import Tables

log = logging.getLogger(__name__)

_FILE_SCHEMA = "path string, length bigint, modificationTime timestamp"
_FILE_COLUMNS = ("path", "length", "modificationTime")


class _LogAggregation(NamedTuple):
    """Aggregation spec for a log. Among rows with the same ``keys``, the highest ``precedence`` is the latest.

    Without ``precedence``, ``reduce`` is also used as the merge function, so it must accept its own output.
    """

    reduce: Callable[[DataFrame], DataFrame]
    keys: Sequence[str]
    precedence: Sequence[str] = ()


def _latest_fetch_features(responses: DataFrame) -> DataFrame:
    return latest_fetches(with_fetch_features(responses), *FETCH_FEATURES)


# The answers to one DNS lookup may span several files, so individual records are stored as well as their counts.
_LOG_AGGREGATIONS = {
    "http_responses": _LogAggregation(
        _latest_fetch_features, ["url"], ["observed_at", "fetch_id"]
    ),
    "dns_records": _LogAggregation(
        latest_dns_records, ["domain", "qname", "rtype", "rdata"]
    ),
    "tls_handshakes": _LogAggregation(
        latest_handshakes, ["host", "port"], ["observed_at", "handshake_id"]
    ),
    "whois_records": _LogAggregation(
        whois_features, ["domain"], ["observed_at", "lookup_id"]
    ),
}


@dataclass(frozen=True)
class ObservedStore:
    """A folder with an aggregated table and a manifest of ingested files for each of the four logs.

    A file is added to the manifest only after its rows are stored, and upserts are idempotent. Updates are therefore
    safe to interrupt, files may arrive out of order, and logs can be compacted or pruned without losing stored rows.
    """

    logs: Tables
    folder: str
    files_per_commit: int = 10_000

    def update(self) -> dict[str, int]:
        """Ingest new or modified log files without opening any others, and return the file count per log."""
        tasks = [
            partial(self._update, name, self._tables[name])
            for name in _LOG_AGGREGATIONS
        ]
        return dict(zip(_LOG_AGGREGATIONS, run_concurrently(self.logs.spark, tasks)))

    def features_for(
        self, df: DataFrame, suffixes: SuffixList, workspace: Workspace
    ) -> ObservedFeatures:
        """Return the stored features needed for a URL list, possibly including rows for other targets.

        If the list's lookup keys are small enough to broadcast, other rows are filtered out before any shuffle.
        """
        urls, lookup_keys = df.select("url").distinct(), None
        if fits_broadcast(urls.agg(text_bytes("url")).first()[0]):
            keyed_urls = with_probe_keys(urls, suffixes, "_")
            lookup_keys = workspace.step(
                keyed_urls.selectExpr(
                    "url", "_domain_key AS domain", "_tls_host AS host"
                )
            )

        def read_table(name: str) -> DataFrame:
            table = self._tables[name]
            return table.read(
                None
                if lookup_keys is None
                else F.broadcast(lookup_keys.select(table.keys[0]))
            )

        # Older stores have no dns_counts table until it is backfilled when the next DNS file is ingested.
        dns_df = (
            read_table("dns_counts")
            if self._tables["dns_counts"].is_written()
            else dns_features(read_table("dns_records"))
        )
        whois_df = read_table("whois_records").drop("observed_at", "lookup_id")
        return ObservedFeatures(
            hosts=read_table("tls_handshakes").drop("observed_at", "handshake_id"),
            domains=dns_df.drop("observed_at").join(whois_df, "domain", "full"),
            urls=read_table("http_responses").drop("observed_at", "fetch_id"),
        )

    @cached_property
    def _tables(self) -> dict[str, KeyedTable]:
        spark, tables = self.logs.spark, {}
        for name, (reduce_fn, keys, precedence) in _LOG_AGGREGATIONS.items():
            schema = (
                reduce_fn(spark.createDataFrame([], TABLE_SCHEMAS[name]))
                .schema.toNullable()
                .toDDL()
            )
            merge_fn = None if precedence else reduce_fn
            tables[name] = KeyedTable(
                spark, f"{self.folder}/{name}", schema, keys, precedence, merge_fn
            )
        schema = (
            dns_features(spark.createDataFrame([], TABLE_SCHEMAS["dns_records"]))
            .schema.toNullable()
            .toDDL()
        )
        return tables | {
            "dns_counts": KeyedTable(
                spark, f"{self.folder}/dns_counts", schema, ["domain"]
            )
        }

    def _update(self, name: str, table: KeyedTable) -> int:
        spark = self.logs.spark
        location = self.logs.location(name)
        files.require_exists(spark, location)
        manifest = KeyedTable(
            spark, f"{table.folder}_files", _FILE_SCHEMA, _FILE_COLUMNS
        )
        source_files = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(location)
        )
        file_count, is_done = 0, False
        while not is_done:
            pending_files = source_files.select(*_FILE_COLUMNS).join(
                manifest.read(), list(_FILE_COLUMNS), "left_anti"
            )
            if len(batch := pending_files.limit(self.files_per_commit).toArrow()):
                df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(
                    *map(files.literal, batch["path"].to_pylist())
                )
                table.upsert(_LOG_AGGREGATIONS[name].reduce(df))
                if name == "dns_records":
                    self._recount_answers(df)
                manifest.upsert(spark.createDataFrame(batch, _FILE_SCHEMA).coalesce(1))
                log.info("Reduced %d new files of %s", len(batch), name)
            file_count = file_count + len(batch)
            is_done = len(batch) < self.files_per_commit
        return file_count

    def _recount_answers(self, new_records: DataFrame) -> None:
        """Recompute DNS answer counts for domains with new records, so that reads do not have to aggregate them."""
        records = self._tables["dns_records"]
        counts = self._tables["dns_counts"]
        changed_domains = (
            new_records.select(F.lower("domain").alias("domain")).distinct()
            if counts.is_written()
            else None
        )
        counts.upsert(dns_features(records.read(changed_domains)))
