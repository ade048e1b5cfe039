"""Find the latest URL list in a folder of files or in a table of list rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linksieve.errors import require_columns
from linksieve.sources import files
from linksieve.sources.tables import scan_url_table


class ListFiles(Protocol):
    """A collection of URL list files."""

    def listing(self) -> DataFrame:
        """Return ``file_path`` and ``modified_at`` for each file. A file may appear in multiple rows."""

    def read(self, file_path: str) -> DataFrame:
        """Read the rows of one file, which must have a ``url`` column."""


@dataclass(frozen=True)
class ListFolder:
    """URL lists stored in a folder, each as a single file or a folder of part files."""

    spark: SparkSession
    folder: str

    def listing(self) -> DataFrame:
        files.require_exists(self.spark, self.folder)
        files_df = (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(self.folder)
        )
        entry_name = files.top_level_entry_name(self.spark, self.folder, F.col("path"))
        return files_df.select(
            entry_name.alias("file_path"),
            F.col("modificationTime").alias("modified_at"),
        )

    def read(self, file_path: str) -> DataFrame:
        return scan_url_table(self.spark, f"{self.folder.rstrip('/')}/{file_path}")


@dataclass(frozen=True)
class ListTable:
    """URL lists loaded into a single table, where each row has its source ``file_path`` and ``modified_at``."""

    rows: DataFrame

    def listing(self) -> DataFrame:
        return self.rows.select("file_path", "modified_at")

    def read(self, file_path: str) -> DataFrame:
        require_columns(self.rows.columns, ["url"], file_path)
        return self.rows.filter(F.col("file_path") == file_path)


def find_latest_files(source: ListFiles, patterns: Sequence[str]) -> list[str | None]:
    """Return the most recently modified file for each glob pattern, or None if no file matches.

    In a pattern, ``*`` matches any text and ``?`` matches one character. Files in subfolders never
    match, and ties are resolved by the lexicographically greatest path.
    """
    path = F.col("file_path")
    sort_key = F.struct("modified_at", "file_path")
    latest = [
        F.max(F.when(path.like(_glob_to_like_pattern(pattern)), sort_key))["file_path"]
        for pattern in patterns
    ]
    return list(source.listing().filter(~path.contains("/")).agg(*latest).first())


def _glob_to_like_pattern(pattern: str) -> str:
    return pattern.translate(
        str.maketrans({"\\": "\\\\", "%": "\\%", "_": "\\_", "*": "%", "?": "_"})
    )
