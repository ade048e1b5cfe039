"""Match suffixes and hosts against curated watchlists of suspicious TLDs and URL shorteners."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linksieve.functions import text
from linksieve.operators.joins import join_lookup
from linksieve.operators.sizing import fits_broadcast, text_bytes_by_group

SUSPICIOUS_TLD = "tld"
LEGACY_TLD = "legacy_tld"
SHORTENER = "shortener"

# Watchlists up to this size (roughly 10,000 hosts) are matched with a single regex, which avoids a shuffle.
MAX_PATTERN_BYTES = 1024 * 1024
_ANCHOR_LENGTH = 4


@dataclass(frozen=True)
class Watchlists:
    """Watchlist ``(kind, entry)`` rows and the estimated size in bytes of each kind."""

    entries: DataFrame
    sizes: Mapping[str, int]

    @classmethod
    def from_entries(cls, entries: DataFrame) -> Watchlists:
        """Build the watchlists and estimate their sizes, which determine whether each is broadcast."""
        known_entries = entries.filter(
            F.col("kind").isin(SUSPICIOUS_TLD, LEGACY_TLD, SHORTENER)
        )
        return cls(entries, text_bytes_by_group(known_entries, "kind", "entry"))

    def size(self, kind: str) -> int:
        """Return the estimated in-memory size of a watchlist in bytes."""
        return self.sizes.get(kind, 0)

    def distinct_entries(self, kind: str) -> DataFrame:
        """Return the distinct ``entry`` values of a watchlist."""
        entries = self.entries.filter(F.col("kind") == kind).select("entry")
        return (
            F.broadcast(entries.coalesce(1).distinct())
            if fits_broadcast(self.size(kind))
            else entries.distinct()
        )


def flag_watchlist_match(
    rows: DataFrame, value: str, watchlists: Watchlists, kind: str, name: str
) -> DataFrame:
    """Add a 0/1 column ``name`` that flags case-sensitive exact matches of column ``value`` against a watchlist."""
    lookup = watchlists.distinct_entries(kind).select(
        F.col("entry").alias(value), F.lit(1).alias(name)
    )
    hot = () if fits_broadcast(watchlists.size(kind)) else None
    return join_lookup(rows, lookup, [value], hot=hot).withColumn(
        name, F.coalesce(name, F.lit(0))
    )


def flag_shortener_substring(
    rows: DataFrame, host: Column, watchlists: Watchlists, name: str
) -> DataFrame:
    """Add a 0/1 column ``name`` that flags hosts containing a shortener entry as a literal substring."""
    if watchlists.size(SHORTENER) <= MAX_PATTERN_BYTES:
        entries = sorted(
            row.entry for row in watchlists.distinct_entries(SHORTENER).collect()
        )
        return rows.withColumn(
            name,
            (
                text.to_flag(host.rlike(_build_trie_regex(entries)))
                if entries
                else F.lit(0)
            ),
        )

    keyed_df = rows.withColumn("_searched_host", host)
    hosts = keyed_df.select(F.col("_searched_host").alias("host")).distinct()
    host_flags = match_shorteners(hosts, watchlists).selectExpr(
        "host AS _searched_host", f"shortened AS {name}"
    )
    joined = join_lookup(keyed_df, host_flags, ["_searched_host"]).drop(
        "_searched_host"
    )
    return joined.withColumn(name, F.coalesce(name, F.lit(0)))


def match_shorteners(hosts: DataFrame, watchlists: Watchlists) -> DataFrame:
    """Add ``matched_entries``, ``first_entry`` and ``shortened`` to a DataFrame with one row per ``host``.

    Host n-grams are equi-joined to each entry's anchor: its fixed-length prefix, or the whole entry if shorter.
    This avoids a cross join with the watchlist, and short entries do not make the other anchors less selective.
    """
    entries = watchlists.distinct_entries(SHORTENER).withColumn(
        "_anchor", F.substring("entry", 1, _ANCHOR_LENGTH)
    )
    anchor_lengths = [
        length for (length,) in entries.select(F.length("_anchor")).distinct().collect()
    ] or [_ANCHOR_LENGTH]

    def build_ngrams(length: int) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.length("host") - length + 1, F.lit(1))
        )
        return F.transform(starts, lambda start: F.substr("host", start, F.lit(length)))

    host_ngrams = hosts.withColumn(
        "_anchor",
        F.explode(F.array_distinct(F.concat(*map(build_ngrams, anchor_lengths)))),
    )
    matched_entry = F.when(F.col("host").contains(F.col("entry")), F.col("entry"))
    return (
        join_lookup(
            host_ngrams,
            entries,
            ["_anchor"],
            hot=() if fits_broadcast(watchlists.size(SHORTENER)) else None,
        )
        .groupBy(*hosts.columns)
        .agg(
            F.count(matched_entry).cast("int").alias("matched_entries"),
            F.min(matched_entry).alias("first_entry"),
        )
        .withColumn("shortened", text.to_flag(F.col("matched_entries") > 0))
    )


def _build_trie_regex(words: Sequence[str], max_depth: int = 2) -> str:
    """Build a regex matching any of the sorted words, factoring out common prefixes to avoid trying each in turn."""
    if max_depth == 0 or len(words) == 1 or "" in words:
        return "(?:" + "|".join(map(re.escape, words)) + ")"
    branches = (
        re.escape(first_char)
        + _build_trie_regex([word[1:] for word in group], max_depth - 1)
        for first_char, group in groupby(words, key=lambda word: word[0])
    )
    return "(?:" + "|".join(branches) + ")"
