"""Input tables loaded from a folder into Python lists and dictionaries."""

import math
from collections import defaultdict
from functools import cache, cached_property

import duckdb
import pyarrow.parquet as pq

from linksieve.operators.network import NETWORK_FEATURES, OPTIONAL_FEATURES
from linksieve.queries import cleaning_sql
from linksieve.sources.schemas import TABLE_SCHEMAS
from tests.brute_force import observations
from tests.brute_force.urls import UrlRules


def grouped(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(groups)


def latest_by_key(rows, key, id_column):
    return {
        key(row): row
        for row in sorted(rows, key=lambda row: (row["observed_at"], row[id_column]))
    }


class Dataset:
    def __init__(self, folder):
        self.folder = str(folder)
        self._duckdb = duckdb.connect()
        for name in TABLE_SCHEMAS:
            self._duckdb.execute(
                f"CREATE VIEW {name} AS FROM '{self.folder}/{name}.parquet'"
            )

    def table(self, name):
        return pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()

    def sql(self, statement):
        result = self._duckdb.execute(statement)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row)) for row in result.fetchall()]

    @cached_property
    def rules(self):
        return UrlRules(self.table("suffix_rules"), self.table("watchlists"))

    @cached_property
    def listed(self):
        return [row for row in self.table("url_lists") if row["url"] is not None]

    @cached_property
    def cleaned(self):
        return self.sql(cleaning_sql.CLEAN_SOURCES)

    @cached_property
    def fetches(self):
        return latest_by_key(
            self.table("http_responses"), lambda row: row["url"], "fetch_id"
        )

    @cached_property
    def handshakes(self):
        return latest_by_key(
            self.table("tls_handshakes"),
            lambda row: (row["host"].lower(), row["port"]),
            "handshake_id",
        )

    @cached_property
    def registrations(self):
        return latest_by_key(
            self.table("whois_records"), lambda row: row["domain"].lower(), "lookup_id"
        )

    @cached_property
    def dns_records(self):
        return grouped(self.table("dns_records"), lambda row: row["domain"].lower())

    def newest_list(self, suffix):
        list_files = {
            (row["modified_at"], row["file_path"]) for row in self.table("url_lists")
        }
        _, latest_path = max(
            (
                entry
                for entry in list_files
                if "/" not in entry[1] and entry[1].endswith(suffix)
            ),
            default=(None, None),
        )
        return [row for row in self.listed if row["file_path"] == latest_path]

    def status(self, url):
        return observations.status(url, self.fetches.get(url), self.rules)

    @cache
    def dns(self, domain, own_policies=False):
        return observations.dns(domain, self.dns_records.get(domain, []), own_policies)

    def network(self, url, fill_unknown=True, legacy=False, use_fetch=True):
        route, features = self.rules.route(url), {}
        if route["probe_domain"]:
            features |= self.dns(route["domain_key"]) | (
                {"dns_cname_presence": 0, "dns_cname_count": 0} if legacy else {}
            )
            if whois_record := self.registrations.get(route["domain_key"]):
                features |= observations.whois(whois_record, negative_ages=legacy)
        handshake = self.handshakes.get((route["tls_host"], route["tls_port"]))
        if handshake and (route["tls_port"] == 443 or not legacy):
            features |= observations.tls(handshake, legacy)
        if use_fetch and url in self.fetches:
            features |= observations.fetch_features(self.fetches[url], legacy)
        valid_features = {
            name: value
            for name, value in features.items()
            if value is not None and not math.isnan(value)
        }
        nullable_features = () if fill_unknown else OPTIONAL_FEATURES
        return {
            name: valid_features.get(name, None if name in nullable_features else 0)
            for name in NETWORK_FEATURES
        }
