"""Read and write WARC files (ISO 28500) as DataFrames of records.

A record consists of its ``headers`` (ordered, with duplicates preserved) and its ``block``. I/O uses Spark's built-in
readers and writers, so any file system is supported and task retries do not duplicate output. Because Spark loads each
binary file fully into memory, callers can opt to stream files through Arrow instead.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linksieve.errors import InputError
from linksieve.functions.pairs import get_first_header, get_header_names
from linksieve.llm.batches import BATCH_BYTES, map_batches
from linksieve.session import run_concurrently
from linksieve.sources.files import hadoop_path, require_exists
from linksieve.sources.schemas import NAME_VALUE_PAIRS_TYPE

Headers = list[tuple[str, str]]
Record = tuple[Headers, bytes, str | None]

RECORD_SCHEMA = f"headers {NAME_VALUE_PAIRS_TYPE}, block binary, error string"
_RECORD_TYPE = pa.struct(
    {
        "headers": pa.list_(pa.struct({"name": pa.string(), "value": pa.string()})),
        "block": "binary",
        "error": "string",
    }
)
_MEMBER_SCHEMA = "kind string, member binary"
_MEMBER_TYPE = pa.struct({"kind": "string", "member": "binary"})
_VERSION_LINE = re.compile(rb"WARC/\d+\.\d+\r?\n")
_HEADER_CONTINUATION = re.compile(r"\n[ \t]+")
_READ_BYTES = 1024 * 1024
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
# Maps Hadoop URI schemes to their Arrow equivalents, for the file systems Arrow supports.
_ARROW_SCHEMES = {
    "file": "file",
    "hdfs": "hdfs",
    "s3": "s3",
    "s3a": "s3",
    "gs": "gs",
    "abfs": "abfs",
    "abfss": "abfss",
}
RECORDS_PER_FILE = 10_000


def read_warc(spark: SparkSession, location: str, streamed: bool = False) -> DataFrame:
    """Read the ``headers``, ``block`` and ``error`` of every record in a file or directory tree, plain or gzipped.

    Truncated records, records without a valid length and bytes outside any record set ``error``, and parsing resumes
    at the next record. A corrupt gzip member produces an error row, and parsing resumes at the next member.

    By default each file is loaded into memory as stored, and Spark fails on files over 2 GB. With ``streamed``, files
    of any size are read through Arrow using the executor's credentials. Both modes return the same records.
    """
    return _map_files(spark, location, record_batches, RECORD_SCHEMA, streamed)


def write_warc(
    records: DataFrame,
    location: str,
    folder: Column | None = None,
    records_per_file: int = RECORDS_PER_FILE,
) -> None:
    """Write ``headers`` and ``block`` to ``*.warc.gz`` files, with one gzip member per record.

    ``folder`` partitions the output into ``kind=<value>`` directories. Content-Length is always computed from the
    block. Null headers and blocks are written as empty, and line breaks in a header are replaced with spaces.
    """

    def serialize(
        kinds: pa.Array, headers: pa.Array, blocks: pa.Array
    ) -> Iterator[pa.RecordBatch]:
        members = map(
            _to_gzip_member, to_header_lists(headers), blocks.fill_null(b"").to_pylist()
        )
        yield pa.record_batch(
            {
                "kind": kinds,
                "member": pa.array((member[:-1] for member in members), pa.binary()),
            }
        )

    kind = F.lit("") if folder is None else folder
    members = map_batches(
        records.select(kind, "headers", "block"), serialize, _MEMBER_SCHEMA
    )
    _write_members(members, location, folder is not None, records_per_file)


def convert_warc(
    spark: SparkSession,
    source: str,
    target: str,
    convert: Callable[[Headers, bytes, str | None], Iterable[Record]],
    streamed: bool = False,
) -> None:
    """Apply ``convert`` to each record and write the results, partitioned into ``kind=<WARC-Type>`` directories.

    Equivalent to a flat map between :func:`read_warc` and :func:`write_warc`, but uses one Python worker per task
    instead of three.
    """

    def convert_records(records: Iterable[Record]) -> Iterator[pa.RecordBatch]:
        converted = (output for record in records for output in convert(*record))
        members = (
            (
                first_header_values(headers).get("warc-type"),
                _to_gzip_member(headers, block)[:-1],
            )
            for headers, block, _ in converted
        )
        return _batch_rows(members, _MEMBER_TYPE, lambda row: len(row[1]))

    _write_members(
        _map_files(spark, source, convert_records, _MEMBER_SCHEMA, streamed),
        target,
        by_kind=True,
    )


def _map_files(
    spark: SparkSession,
    location: str,
    to_batches: Callable[[Iterable[Record]], Iterator[pa.RecordBatch]],
    schema: str,
    streamed: bool,
) -> DataFrame:
    """Apply ``to_batches`` to the records of each file and return the batches as a DataFrame."""

    def map_in_memory(contents: pa.Array) -> Iterator[pa.RecordBatch]:
        for content in contents:
            yield from to_batches(
                parse_records(open_decompressed(pa.BufferReader(content.as_buffer())))
            )

    def map_streamed(paths: pa.Array) -> Iterator[pa.RecordBatch]:
        for path in paths.to_pylist():
            file_system, file_path = FileSystem.from_uri(
                f"{scheme}:{quote(path.partition(':')[2], safe='/:@')}"
            )
            with file_system.open_input_stream(
                file_path, compression=None, buffer_size=_READ_BYTES
            ) as raw_stream:
                yield from to_batches(parse_records(open_decompressed(raw_stream)))

    require_exists(spark, location)
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(location)
    )
    scheme = _ARROW_SCHEMES.get(hadoop_path(spark, location)[0].getUri().getScheme())
    if not streamed:
        return map_batches(files.select("content"), map_in_memory, schema)
    if scheme is None:
        raise InputError(
            f"Arrow cannot stream {location}; it knows {', '.join(_ARROW_SCHEMES)}"
        )
    return map_batches(files.select("path"), map_streamed, schema)


def _write_members(
    members: DataFrame,
    location: str,
    by_kind: bool,
    records_per_file: int = RECORDS_PER_FILE,
) -> None:
    """Write gzip members with Spark's text writer, which passes arbitrary bytes through unchanged.

    The line separator restores the trailing zero byte that was stripped from each member.
    """
    lines = members.select(
        F.col("member").cast("string"), *(["kind"] if by_kind else [])
    )
    writer = lines.write.partitionBy(lines.columns[1:]).option(
        "maxRecordsPerFile", records_per_file
    )
    writer.text(location, compression="none", lineSep="\0")
    _add_warc_extensions(
        members.sparkSession, f"{location}/{'kind=*/' if by_kind else ''}part-*.txt"
    )


def _add_warc_extensions(spark: SparkSession, path_glob: str) -> None:
    """Rename the matching files to ``*.warc.gz``, concurrently because each rename is a round trip to storage."""
    file_system, pattern = hadoop_path(spark, path_glob)

    def rename(path) -> None:
        _, new_path = hadoop_path(
            spark, path.toString().removesuffix(".txt") + ".warc.gz"
        )
        if not file_system.rename(path, new_path):
            raise OSError(f"Could not rename {path} to {new_path}")

    run_concurrently(
        spark,
        [
            partial(rename, status.getPath())
            for status in file_system.globStatus(pattern)
        ],
    )


def header_value(name: str) -> Column:
    """Return the value of a record's first header with the given name, matched case-insensitively."""
    return get_first_header(
        F.col("headers"), get_header_names(F.col("headers")), name.lower()
    )


def digest(content: bytes) -> str:
    """Return the SHA-1 digest in the conventional WARC format, ``sha1:<base32>``."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def digest_matches(expected: str | None, content: bytes) -> bool | None:
    """Check content against a labelled base32 or hex digest. Return None if the digest is missing or unsupported."""
    algorithm, _, value = (expected or "").lower().replace("-", "").partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    actual = hashlib.new(algorithm, content).digest()
    return value == actual.hex() or value.rstrip("=") == base64.b32encode(
        actual
    ).decode().lower().rstrip("=")


def parse_fields(lines: Iterable[bytes]) -> Headers:
    """Parse header lines into (name, value) pairs. An indented line continues the previous one."""
    text = _HEADER_CONTINUATION.sub(" ", b"\n".join(lines).decode(errors="replace"))
    fields = [line.partition(":") for line in text.split("\n") if line]
    return [(name.strip(), value.strip()) for name, _, value in fields]


def first_header_values(headers: Headers) -> dict[str, str]:
    """Return the first value of each header, keyed by lowercase name."""
    return {name.lower(): value for name, value in reversed(headers)}


def to_header_lists(column: pa.ListArray) -> list[Headers]:
    """Convert an Arrow column to one header list per row, dropping headers with a null name or value."""
    pairs = list(
        zip(
            *(field.to_numpy(zero_copy_only=False) for field in column.values.flatten())
        )
    )
    offsets = column.offsets.to_pylist()
    return [
        [pair for pair in pairs[start:end] if None not in pair]
        for start, end in zip(offsets, offsets[1:])
    ]


def record_batches(records: Iterable[Record]) -> Iterator[pa.RecordBatch]:
    """Group (headers, block, error) tuples into Arrow batches of bounded size."""
    return _batch_rows(
        records, _RECORD_TYPE, lambda record: len(record[1]) + 64 * (len(record[0]) + 1)
    )


def _batch_rows(
    rows: Iterable[tuple], row_type: pa.StructType, size_of: Callable[[tuple], int]
) -> Iterator[pa.RecordBatch]:
    buffer, size = [], 0
    for row in rows:
        buffer.append(row)
        size += size_of(row)
        if size >= BATCH_BYTES:
            yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))
            buffer, size = [], 0
    yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))


def open_decompressed(raw_stream: BinaryIO) -> BinaryIO:
    """Return a buffered stream that decompresses on read if a gzip member starts before any plain record."""
    stream = io.BufferedReader(raw_stream, _READ_BYTES)
    is_gzipped = _GZIP_MAGIC in _VERSION_LINE.split(stream.peek(), maxsplit=1)[0]
    return io.BufferedReader(_GzipMemberReader(stream)) if is_gzipped else stream


class _GzipMemberReader(io.RawIOBase):
    """Multi-member gzip reader that isolates corrupt members and is twice as fast as ``gzip.GzipFile`` on small ones.

    A read that hits corrupt data raises ``zlib.error``, and the next read resumes at the following member.
    """

    def __init__(self, compressed: BinaryIO) -> None:
        self._packed = compressed
        self._rest = b""
        self._member = None
        self._taken = bytearray()

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = b""
        while not data and (
            (chunk := self._rest or self._packed.read(len(buffer))) or self._member
        ):
            if not self._member:
                self._member, self._taken = zlib.decompressobj(_GZIP_WBITS), bytearray(
                    chunk
                )
            elif not self._rest:
                del self._taken[:-_READ_BYTES]
                self._taken += chunk
            decompressor = self._member
            try:
                data = decompressor.decompress(chunk, len(buffer))
                if not (data or chunk or decompressor.eof):
                    raise zlib.error("the last member is cut short")
            except zlib.error:
                self._skip_member()
                raise
            self._rest, self._member = (
                (decompressor.unused_data, None)
                if decompressor.eof
                else (decompressor.unconsumed_tail, decompressor)
            )
        buffer[: len(data)] = data
        return len(data)

    def _skip_member(self) -> None:
        """Advance to the next gzip header.

        Corruption may be detected only after the next member has begun, so the search starts in the consumed bytes.
        """
        search_buffer = bytes(self._taken[1:])
        while _GZIP_MAGIC not in search_buffer and (
            chunk := self._packed.read(io.DEFAULT_BUFFER_SIZE)
        ):
            search_buffer = search_buffer[1 - len(_GZIP_MAGIC) :] + chunk
        self._rest, self._member = (
            b"".join(search_buffer.partition(_GZIP_MAGIC)[1:]),
            None,
        )


def parse_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield (headers, block, error) for each record in a stream. Each corrupt region is reported once."""
    is_recovering, line = False, True
    while line:
        try:
            if _VERSION_LINE.fullmatch(line := stream.readline(_READ_BYTES)):
                record = _parse_record(stream)
                is_recovering = record[2] is not None
                yield record
            elif line.strip() and not is_recovering:
                is_recovering = True
                yield [], b"", "bytes outside any record"
        except zlib.error:
            if not is_recovering:
                is_recovering = True
                yield [], b"", "broken gzip stream"


def _parse_record(stream: BinaryIO) -> Record:
    headers = parse_fields(
        iter(lambda: stream.readline(_READ_BYTES).rstrip(b"\r\n"), b"")
    )
    length = first_header_values(headers).get("content-length", "")
    if not re.fullmatch("[0-9]{1,18}", length):
        return headers, b"", "no usable Content-Length"
    chunks, remaining = [], int(length)
    while remaining and (chunk := stream.read(min(remaining, _READ_BYTES))):
        chunks.append(chunk)
        remaining -= len(chunk)
    return headers, b"".join(chunks), "block cut short" if remaining else None


def _to_gzip_member(headers: Sequence[tuple[str, str]], block: bytes) -> bytes:
    """Serialize a record as gzip data that always ends in a zero byte.

    The trailer's length field guarantees this below 16 MiB; for larger records an empty member is appended if needed.
    """
    fields = [
        f"{name}: {value}"
        for name, value in headers
        if name.lower() != "content-length"
    ]
    fields = [
        field if field.isprintable() else re.sub(r"[\r\n]+", " ", field)
        for field in fields
    ]
    header_text = "\r\n".join(
        ["WARC/1.1", *fields, f"Content-Length: {len(block)}", "", ""]
    )
    member = zlib.compress(
        b"".join((header_text.encode(), block, b"\r\n\r\n")), level=1, wbits=_GZIP_WBITS
    )
    return (
        member
        if member.endswith(b"\0")
        else member + zlib.compress(b"", wbits=_GZIP_WBITS)
    )
