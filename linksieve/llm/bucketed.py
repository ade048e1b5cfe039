"""Bucketed Parquet tables that can be joined repeatedly without being shuffled."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from linksieve.scratch import eager_shuffle_cleanup
from linksieve.sources import files

# Each bucket is read by one task, so it holds several shards to amortise the task startup cost.
_SHARDS_PER_BUCKET = 5
_MIN_BUCKETS, _MAX_BUCKETS = 8, 100_000


@dataclass(frozen=True)
class BucketedTable:
    """A table with about ``shards`` distinct ``bucket`` values, registered in the catalog only during each call."""

    spark: SparkSession
    location: str
    schema: str
    shards: int

    def create(self, df: DataFrame) -> None:
        """Create the table from ``df``. The location must not already exist."""
        if files.exists(self.spark, self.location):
            raise FileExistsError(self.location)
        self.append(df)

    def append(self, df: DataFrame) -> None:
        """Append ``df`` to the table and clean up the shuffle files used to compute it."""
        with self._named() as table_name, eager_shuffle_cleanup(self.spark):
            df.write.insertInto(table_name)

    def read(self) -> DataFrame:
        """Return the current contents of the table."""
        with self._named() as table_name:
            return self.spark.table(table_name)

    @contextmanager
    def _named(self) -> Iterator[str]:
        """Register an external table and yield its name. Dropping it on exit leaves the data files intact."""
        table_name, (file_system, path) = (
            f"bucketed_{uuid.uuid4().hex}",
            files.hadoop_path(self.spark, self.location),
        )
        escaped_location = (
            file_system.makeQualified(path)
            .toString()
            .replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        num_buckets = min(
            max(self.shards // _SHARDS_PER_BUCKET, _MIN_BUCKETS), _MAX_BUCKETS
        )
        self.spark.sql(
            f"CREATE TABLE {table_name} ({self.schema}) USING parquet OPTIONS (compression 'zstd')"
            f" CLUSTERED BY (bucket) INTO {num_buckets} BUCKETS LOCATION '{escaped_location}'"
        )
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE {table_name}")
