"""Job inputs other than the URL list: lookup tables, observation logs and feeds."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, fields
from functools import cached_property

from pyspark.sql import DataFrame

from linksieve.operators import cleaning
from linksieve.operators.cleaning import Feed
from linksieve.operators.domains import SuffixList
from linksieve.operators.network import ObservationLogs
from linksieve.operators.watchlists import Watchlists
from linksieve.settings import read_label_words
from linksieve.sources.tables import Tables


def build_feed_configs(
    label_mapping: Mapping[str, int] | None = None,
) -> dict[str, Feed]:
    """Build each feed table's config. The secondary feed's ``label_mapping`` defaults to the packaged setting."""
    secondary = Feed(
        2, label_column="url_type", label_words=label_mapping or read_label_words()
    )
    return {"primary_feed": Feed(1), "secondary_feed": secondary}


@dataclass(frozen=True)
class DataFolder(Tables):
    """A folder of lazily loaded input tables. Tables that a job does not use may be absent."""

    label_words: Mapping[str, int] | None = None

    @cached_property
    def feeds(self) -> dict[str, Feed]:
        return build_feed_configs(self.label_words)

    @cached_property
    def suffixes(self) -> SuffixList:
        return SuffixList.from_rules(self.read("suffix_rules"))

    @cached_property
    def watchlists(self) -> Watchlists:
        return Watchlists.from_entries(self.read("watchlists"))

    @cached_property
    def observations(self) -> ObservationLogs:
        return ObservationLogs(
            *(self.read(field.name) for field in fields(ObservationLogs))
        )

    @cached_property
    def responses(self) -> DataFrame:
        return self.read("http_responses")

    @cached_property
    def reports(self) -> DataFrame:
        """The harmonised rows of both feeds."""
        feed_dfs = (
            cleaning.harmonize_source(self.read(name), feed)
            for name, feed in self.feeds.items()
        )
        return cleaning.union_sources(feed_dfs)

    @cached_property
    def cleaned(self) -> DataFrame:
        """The cleaned rows of both feeds."""
        return cleaning.clean_sources(self.reports)
