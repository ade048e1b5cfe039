"""Readers for input tables. Locations ending in ``.csv`` are read as CSV with a header, all others as Parquet."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linksieve.errors import InputError, require_columns
from linksieve.operators.columns import quoted
from linksieve.operators.ranking import number_in_file_order
from linksieve.operators.sizing import repartition_by_size, repartition_if_small
from linksieve.sources import files
from linksieve.sources.schemas import TABLE_SCHEMAS

log = logging.getLogger(__name__)

# RFC 4180: quotes are escaped by doubling, backslashes are literal, and quoted fields may span lines.
CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# Set to true to skip the scan for multiline records. Only safe if no field in any CSV input contains a line break.
ONE_RECORD_PER_LINE_SETTING = "spark.linksieve.csv.oneRecordPerLine"

# Strings that spreadsheets and DataFrame libraries write for null values.
NULL_TOKENS = ("NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan")

# Data types of the known columns; all other CSV columns pass through as strings.
LIST_COLUMN_TYPES = {
    "entry_id": "bigint",
    "line_no": "bigint",
    "source": "int",
    "url": "string",
    "label": "int",
    "modified_at": "timestamp",
}

# Match a line with no unterminated quoted field. A quote inside an unquoted field is treated as a literal.
_FIELD_PATTERN = r'(?:"(?:[^"\r]++|"")*+"|[^",\r][^,\r]*+)?+'
_COMPLETE_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\r?\z"
# Spark's CSV reader would skip these lines with multiLine=False.
_BLANK_LINE_PATTERN = r"\A(?!\r\z)[\x00-\x20]++\z"
_UNSPLITTABLE_CODECS = (".gz", ".deflate", ".lz4", ".snappy", ".zst")
# Trailing bytes of a complete Parquet file, for plaintext and encrypted footers.
_PARQUET_MAGIC_BYTES = (b"PAR1", b"PARE")

_WEB_SCHEMES = ("http://", "https://", "ftp://", "sftp://")


@dataclass(frozen=True)
class Tables:
    """A folder of input tables, each stored as a file or directory named ``<name>.parquet``."""

    spark: SparkSession
    folder: str

    def location(self, name: str) -> str:
        """Return the storage path of a table."""
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        files.require_exists(self.spark, self.location(name))
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self.location(name))


def is_csv(location: str) -> bool:
    """Return whether a location refers to CSV, either a single file or a folder of part files."""
    return location.rstrip("/").endswith(".csv")


def scan_url_table(
    spark: SparkSession,
    location: str,
    required_columns: Iterable[str] = ("url",),
    column_types: Mapping[str, str] = LIST_COLUMN_TYPES,
) -> DataFrame:
    """Read all columns of a table, raising a descriptive error if the table or a required column is missing.

    Types are not inferred: columns in ``column_types`` are cast to the given type, and values that
    fail the cast become null. Invalid UTF-8 in a CSV file is replaced and never fails the read.
    Each CSV file is parsed in parallel unless :func:`has_multiline_records` is true.
    """
    return _cast_and_repartition(
        *_scan(spark, location, required_columns), column_types
    )


def scan_parts(
    spark: SparkSession,
    name: str,
    paths: Sequence[str],
    column_types: Mapping[str, str],
) -> DataFrame:
    """Read the given part files of the URL list ``name``, with the same behavior as :func:`scan_url_table`.

    Also raises :class:`InputError` if a file is missing, or if an expected Parquet file is truncated or not Parquet.
    """
    for path in paths:
        files.require_exists(spark, path)
        if (
            not is_csv(name)
            and files.read_last_bytes(spark, path, 4) not in _PARQUET_MAGIC_BYTES
        ):
            raise InputError(f"{path} is not a complete Parquet file")
    literal_paths = [files.literal(path) for path in paths]
    # Spark can only read the header of a file with glob characters in its name when multiLine=False.
    csv_schema = (
        spark.read.options(**CSV_DIALECT).csv(literal_paths, multiLine=False).schema
        if is_csv(name)
        else None
    )
    df, is_splittable = _read_files(spark, literal_paths, is_csv(name), csv_schema)
    require_columns(df.columns, ["url"], name)
    return _cast_and_repartition(df, is_splittable, column_types)


def has_multiline_records(spark: SparkSession, paths: Sequence[str]) -> bool:
    """Return whether any CSV line is not one complete record, e.g. because a quoted field contains a line break.

    Such files are not splittable, because a task that starts mid-file cannot find the record boundaries. Lines are
    checked independently, so the check runs in parallel like any text scan and short-circuits on the first failure.
    """
    if spark.conf.get(ONE_RECORD_PER_LINE_SETTING, "false").lower() == "true":
        return False
    lines = spark.read.text(list(paths), lineSep="\n")
    return not lines.filter(
        ~lines.value.rlike(_COMPLETE_RECORD_PATTERN)
        | lines.value.rlike(_BLANK_LINE_PATTERN)
    ).isEmpty()


def has_line_numbers(spark: SparkSession, location: str) -> bool:
    """Return whether a feed already has a ``line_no`` column."""
    files.require_exists(spark, location)
    df = (
        spark.read.options(**CSV_DIALECT).csv(location)
        if is_csv(location)
        else spark.read.parquet(location)
    )
    return "line_no" in df.columns


def scan_labeled_source(
    spark: SparkSession, location: str, url_column: str, label_column: str
) -> DataFrame:
    """Read a raw feed, returning ``line_no`` plus the URL and label columns cast to strings.

    If the feed has no ``line_no`` column, rows are numbered from 1 in file order. For CSV input,
    :data:`NULL_TOKENS` are converted to null.
    """
    df, is_splittable = _scan(spark, location, (url_column, label_column))
    columns = []
    for name in (url_column, label_column):
        column = F.col(quoted(name)).cast("string")
        columns.append(
            (
                F.when(~column.isin(*NULL_TOKENS), column)
                if is_csv(location)
                else column
            ).alias(name)
        )
    if "line_no" in df.columns:
        return _cast_and_repartition(
            df.select("line_no", *columns), is_splittable, {"line_no": "bigint"}
        )
    return repartition_if_small(number_in_file_order(df, columns, "line_no"))


def scan_mixed_inputs(
    spark: SparkSession, items: Sequence[str]
) -> dict[str, DataFrame]:
    """Read a mix of table paths and literal URLs into DataFrames keyed by input name.

    Existing paths that end in ``.csv`` or ``.parquet`` are read as tables; all other items are treated as URLs
    and combined into the 'urls' table. Invalid tables are logged and skipped.
    """
    locations = [item for item in items if _is_table(spark, item)]
    inputs = {}
    if literal_urls := [(item,) for item in items if item not in locations]:
        inputs["urls"] = spark.createDataFrame(literal_urls, "url string")
    for index, location in enumerate(locations, start=1):
        name = files.stem(location)
        try:
            inputs[f"{name}_{index}" if name in inputs else name] = scan_url_table(
                spark, location
            )
        except InputError as error:
            log.warning("Skipping an input: %s", error)
    return inputs


def _is_table(spark: SparkSession, item: str) -> bool:
    if not item.rstrip("/").endswith((".csv", ".parquet")) or item.lower().startswith(
        _WEB_SCHEMES
    ):
        return False
    try:
        if files.exists(spark, item):
            return True
    except (Py4JJavaError, PySparkException):
        # Re-raise storage errors so the path is not mistaken for a URL. An item without a scheme, such as
        # 'host:80/a.csv', only fails because it is not a valid path.
        if "://" in item:
            raise
    log.warning("There is no table %s, so it is taken as a URL", item)
    return False


def _scan(
    spark: SparkSession, location: str, required_columns: Iterable[str]
) -> tuple[DataFrame, bool]:
    files.require_exists(spark, location)
    df, is_splittable = _read_files(spark, [location], is_csv(location))
    require_columns(df.columns, required_columns, location)
    return df, is_splittable


def _read_files(
    spark: SparkSession,
    paths: list[str],
    as_csv: bool,
    csv_schema: StructType | None = None,
) -> tuple[DataFrame, bool]:
    """Read the files and return the DataFrame with a flag indicating whether every file is splittable."""
    if not as_csv:
        return spark.read.parquet(*paths), True
    is_multiline = has_multiline_records(spark, paths)
    df = spark.read.options(**CSV_DIALECT).csv(
        paths, csv_schema, multiLine=is_multiline
    )
    return df, not (
        is_multiline
        or any(path.endswith(_UNSPLITTABLE_CODECS) for path in df.inputFiles())
    )


def _cast_and_repartition(
    df: DataFrame, is_splittable: bool, column_types: Mapping[str, str]
) -> DataFrame:
    """Cast columns, repartitioning unsplittable input first so that only the read is limited to one task per file."""
    if not is_splittable:
        df = repartition_by_size(df)
    casts = {
        name: _cast_column(name, column_types[name])
        for name, dtype in df.dtypes
        if dtype != column_types.get(name, dtype)
    }
    return df.withColumns(casts) if casts else df


def _cast_column(name: str, dtype: str):
    column = F.col(quoted(name))
    if dtype in ("int", "bigint"):
        # Tools that store nullable integers as floats write them as '1.0'.
        column = F.regexp_replace(column.cast("string"), r"\.0*\z", "")
    return column.try_cast(dtype)
