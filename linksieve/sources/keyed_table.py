"""A Parquet table that supports upserts and exposes one current row per key."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linksieve.operators.ranking import latest_per_key
from linksieve.sources import files

# A commit is a single delta, a compaction of all commits since a given version, or a full snapshot.
_COMMIT_NAME = re.compile(r"(\d{10})-(changes|since(\d+)|snapshot)-[0-9a-f]+")


class _Commit(NamedTuple):
    since: int
    version: int
    location: str


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table: each upsert writes only its own rows to a new folder, and reads merge rows by key.

    ``merge`` reduces rows to one per key and must be insensitive to row order and duplicates. By default, the row
    with the greatest ``precedence`` values is kept, with ties resolved by the latest write. Upserts are therefore
    idempotent.

    A commit folder becomes visible once Spark writes its ``_SUCCESS`` marker and is immutable afterwards, so a crash
    at any point leaves the old or the new table readable. Above ``max_commits`` commits, the newest are compacted
    into one. An older commit is included only if the newer ones together are at least as large, so each row is
    rewritten a logarithmic number of times. Concurrent writers are not supported.
    """

    spark: SparkSession
    folder: str
    schema: str
    keys: Sequence[str]
    precedence: Sequence[str] = ()
    merge: Callable[[DataFrame], DataFrame] | None = None
    max_commits: int = 16

    def is_written(self) -> bool:
        """Return whether any upsert has been committed."""
        return bool(self._commits())

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally filtered before merging by ``keys_df``, a table of some key columns."""
        return self._merged(self._commits(), keys_df)

    def upsert(self, df: DataFrame) -> None:
        """Insert rows or merge them with existing rows by key. ``df`` must have at most one row per key."""
        commits = self._commits()
        version = commits[-1].version + 1 if commits else 1
        commits.append(_Commit(version, version, self._write(df, version, "changes")))
        if len(commits) > self.max_commits:
            sizes = [
                files.size_in_bytes(self.spark, commit.location) for commit in commits
            ]
            compaction_candidates = [
                i for i in range(len(sizes) - 1) if sizes[i] <= sum(sizes[i + 1 :])
            ]
            for start in compaction_candidates[:1]:
                self._write(
                    self._merged(commits[start:]),
                    version + 1,
                    f"since{commits[start].since}",
                )

    def _merged(
        self, commits: Sequence[_Commit], keys_df: DataFrame | None = None
    ) -> DataFrame:
        commit_dfs = [
            self.spark.read.schema(self.schema).parquet(commit.location)
            for commit in commits
        ]
        if keys_df is not None:
            commit_dfs = [
                df.join(keys_df, keys_df.columns, "left_semi").select(df.columns)
                for df in commit_dfs
            ]
        if len(commit_dfs) < 2:
            return (
                commit_dfs[0]
                if commit_dfs
                else self.spark.createDataFrame([], self.schema).limit(0)
            )
        if self.merge:
            return self.merge(reduce(DataFrame.union, commit_dfs))
        union_df = reduce(
            DataFrame.union,
            (df.withColumn("_order", F.lit(i)) for i, df in enumerate(commit_dfs)),
        )
        return latest_per_key(union_df, self.keys, [*self.precedence, "_order"]).drop(
            "_order"
        )

    def _write(self, df: DataFrame, version: int, commit_type: str) -> str:
        location = f"{self.folder}/{version:010d}-{commit_type}-{uuid.uuid4().hex}"
        df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(location)
        return location

    def _commits(self) -> list[_Commit]:
        """List the completed commits that no later compaction has superseded, oldest first."""
        commits = []
        matches = map(
            _COMMIT_NAME.fullmatch,
            sorted(files.list_folder(self.spark, self.folder), reverse=True),
        )
        for match in filter(None, matches):
            version = int(match[1])
            location = f"{self.folder}/{match[0]}"
            if (not commits or version < commits[-1].since) and files.exists(
                self.spark, f"{location}/_SUCCESS"
            ):
                commits.append(
                    _Commit(
                        version if match[2] == "changes" else int(match[3] or 0),
                        version,
                        location,
                    )
                )
        return commits[::-1]
