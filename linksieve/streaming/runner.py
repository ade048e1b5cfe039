"""Helpers for reading folders as streams and running a query until it catches up or is stopped."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from linksieve.sources import files

_FILES_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_MAX_FILES_PER_BATCH = 256


@dataclass(frozen=True)
class StreamRun:
    """Run configuration for a streaming job. Its output and checkpoint are both stored under ``folder``.

    Without a trigger ``interval`` such as '1 minute', the job processes all available files and returns.
    Rerunning it with the same folder resumes after the last committed micro-batch.
    """

    spark: SparkSession
    folder: str
    files_per_batch: int | None = None
    interval: str | None = None

    @property
    def result(self) -> str:
        """The job's output path."""
        return f"{self.folder}/result"

    def read(self, location: str, schema: str) -> DataFrame:
        """Read a folder of Parquet files as a streaming DataFrame."""
        files.require_exists(self.spark, location)
        reader = self.spark.readStream.schema(schema)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(location)

    def arrivals(self, location: str) -> DataFrame:
        """Stream the ``path`` of each new file under a folder, with the ``name`` of its top-level file or subfolder.

        File contents are never read, and the number of rows per micro-batch is bounded.
        """
        files.require_exists(self.spark, location)
        reader = (
            self.spark.readStream.format("binaryFile")
            .schema(_FILES_SCHEMA)
            .option("recursiveFileLookup", True)
        )
        new_files_df = reader.option(
            "maxFilesPerTrigger", self.files_per_batch or _MAX_FILES_PER_BATCH
        ).load(location)
        return new_files_df.select(
            files.top_level_entry_name(self.spark, location, F.col("path")).alias(
                "name"
            ),
            "path",
        )

    def for_each_batch(
        self, stream: DataFrame, batch_handler: Callable[[DataFrame, int], None]
    ) -> None:
        """Call ``batch_handler`` on each micro-batch's new or updated rows. A restart may replay a batch."""
        self._run(stream.writeStream.outputMode("update").foreachBatch(batch_handler))

    def append(self, stream: DataFrame) -> None:
        """Append each row to the Parquet output exactly once."""
        self._run(stream.writeStream.format("parquet").option("path", self.result))

    def _run(self, writer: DataStreamWriter) -> None:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        query = (
            writer.option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**trigger)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
