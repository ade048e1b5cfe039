"""Write a job's results as named tables in an output folder."""

from __future__ import annotations

import csv
import io
import logging
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linksieve.operators.columns import quoted
from linksieve.sources import files
from linksieve.sources.tables import CSV_DIALECT, is_csv

log = logging.getLogger(__name__)

FILE_FORMATS = ("csv", "parquet")


def to_csv_line(columns: Sequence[str]) -> Column:
    """Serialize the given columns as one line in the output CSV dialect."""
    return F.to_csv(F.struct(*map(quoted, columns)), CSV_DIALECT)


@dataclass(frozen=True)
class StoredTable:
    """A reference to a table written by a job."""

    spark: SparkSession = field(repr=False)
    location: str
    schema: StructType = field(repr=False)

    def read(self) -> DataFrame:
        """Read the table back with the schema it was written with. Empty strings in CSV are read as null."""
        reader = self.spark.read.schema(self.schema)
        if is_csv(self.location):
            return reader.options(**CSV_DIALECT, lineSep="\n", mode="FAILFAST").csv(
                self.location
            )
        return reader.parquet(self.location)


@dataclass(frozen=True)
class OutputFolder:
    """The output folder of one job run. Each table is a ``<name>.<format>`` folder of part files."""

    folder: str
    file_format: str = "csv"
    run_time: datetime = field(default_factory=lambda: datetime.now(UTC))

    def __post_init__(self) -> None:
        if self.file_format not in FILE_FORMATS:
            raise ValueError(
                f"Unknown file format {self.file_format!r}; choose one of {FILE_FORMATS}"
            )

    def location(self, name: str) -> str:
        """Return the output path for the named table."""
        return f"{self.folder.rstrip('/')}/{name}.{self.file_format}"

    def stage_name(self, stage: str, input_name: str | None = None) -> str:
        """Build a table name of the form ``<stage>_<yyyyMMdd_HHmmss>[_<input name>]``."""
        return "_".join(
            part
            for part in (stage, f"{self.run_time:%Y%m%d_%H%M%S}", input_name)
            if part
        )

    def write(self, df: DataFrame, name: str, mode: str = "overwrite") -> StoredTable:
        """Write a table, overwriting existing output by default. An empty DataFrame produces header-only output."""
        location = self.location(name)
        options = CSV_DIALECT if self.file_format == "csv" else {}
        df.write.format(self.file_format).options(**options).mode(mode).save(location)
        log.info("Wrote %s", location)
        return StoredTable(df.sparkSession, location, df.schema)

    def write_stage(
        self, df: DataFrame, stage: str, input_name: str | None = None
    ) -> StoredTable:
        """Write a table under its :meth:`stage_name`, failing if it already exists."""
        return self.write(df, self.stage_name(stage, input_name), mode="errorifexists")

    def write_csv_lines(
        self, schema: StructType, lines_df: DataFrame, name: str
    ) -> StoredTable:
        """Write a ``line`` column of preformatted CSV as gzip-compressed part files, each with a header."""
        location = self.location(name)
        header_buffer = io.StringIO()
        csv.writer(header_buffer, lineterminator="\n").writerow(schema.names)
        # The low 33 bits of this ID are the row index within a partition, and each partition becomes one file.
        is_first_row = F.monotonically_increasing_id().bitwiseAND(2**33 - 1) == 0
        output_df = lines_df.select(
            F.concat(
                F.when(is_first_row, header_buffer.getvalue()).otherwise(""), "line"
            )
        )
        output_df.write.options(maxRecordsPerFile=0, compression="gzip").text(location)
        log.info("Wrote %s", location)
        return StoredTable(lines_df.sparkSession, location, schema)

    def write_side_output(
        self, df: DataFrame, name: str, has_rows: bool
    ) -> StoredTable | None:
        """Write a table only if it has rows. Otherwise, truncate any stale output from an earlier run."""
        if has_rows:
            return self.write(df, name)
        if files.exists(df.sparkSession, self.location(name)):
            self.write(df.limit(0), name)
        return None
