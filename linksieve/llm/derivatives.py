"""Derive metadata (WAT) and plain-text (WET) records from WARC response records.

Each derived record references its response via WARC-Refers-To and copies the response's URI, date and digests. The
metadata record also contains all WARC and HTTP headers of the response and links to the text record via
WARC-Concurrent-To. Record IDs are derived from the response, so task retries are idempotent. No shuffle is required.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linksieve.functions.pairs import get_first_header, get_header_names
from linksieve.llm import warc
from linksieve.llm.batches import map_batches
from linksieve.llm.warc import Headers, Record
from linksieve.llm.web_pages import MAX_DECOMPRESSED_BYTES, Page, Response, decode_body

_HTML_TYPES = ("text/html", "application/xhtml+xml")
_UNKNOWN_DATE = "1970-01-01T00:00:00Z"


def build_derivatives(
    spark: SparkSession,
    archives: str,
    output: str,
    streamed: bool = False,
    max_unpacked_bytes: int | None = MAX_DECOMPRESSED_BYTES,
) -> None:
    """Convert WARC files as in :func:`derive_records`, writing ``kind=metadata`` and ``kind=conversion`` files."""
    warc.convert_warc(
        spark,
        archives,
        output,
        partial(_derive_from_record, max_unpacked_bytes),
        streamed,
    )


def derive_records(
    records: DataFrame,
    error_column: str | None = None,
    max_unpacked_bytes: int | None = MAX_DECOMPRESSED_BYTES,
) -> DataFrame:
    """Return a metadata record per response (``headers``, ``block``), plus a conversion record for text responses.

    Other record types and rows with null headers are skipped, unless ``error_column`` contains a read error, which
    is reported in a metadata record. A body that fails to decompress or would exceed ``max_unpacked_bytes`` is
    reported the same way and produces no conversion record; pass None to disable the limit. An incorrect declared
    digest is passed through unchanged and flagged in the metadata.

    A null block is treated as empty. A response without a record ID is assigned one based on its content, and
    duplicate rows produce duplicate records. Distinct responses that share a record ID produce records with distinct
    IDs, all referring to the shared ID. Other columns are ignored, memory usage scales only with the largest record,
    and empty input produces empty output.
    """

    def derive_batch(
        headers: pa.Array, blocks: pa.Array, errors: pa.Array
    ) -> Iterator[pa.RecordBatch]:
        rows = zip(
            warc.to_header_lists(headers),
            blocks.fill_null(b"").to_pylist(),
            errors.to_pylist(),
        )
        return warc.record_batches(
            record
            for row in rows
            for record in _derive_from_record(max_unpacked_bytes, *row)
        )

    errors = F.col(error_column) if error_column else F.lit(None).cast("string")
    return map_batches(
        records.select("headers", "block", errors), derive_batch, warc.RECORD_SCHEMA
    )


def flatten_derived_records(derived: DataFrame) -> DataFrame:
    """Flatten derived records into one column per selected header, with the JSON or text body in ``content``."""
    column_to_header = {
        "warc_type": "WARC-Type",
        "record_id": "WARC-Record-ID",
        "refers_to": "WARC-Refers-To",
        "concurrent_to": "WARC-Concurrent-To",
        "target_uri": "WARC-Target-URI",
        "warc_date": "WARC-Date",
        "block_digest": "WARC-Block-Digest",
        "source_block_digest": "WARC-Source-Block-Digest",
        "source_payload_digest": "WARC-Source-Payload-Digest",
    }
    headers = F.col("headers")
    with_header_names = derived.select(
        headers, get_header_names(headers).alias("names"), "block"
    )
    fields = (
        get_first_header(headers, F.col("names"), name.lower()).alias(column)
        for column, name in column_to_header.items()
    )
    return with_header_names.select(
        *fields, F.col("block").cast("string").alias("content")
    )


def _derive_from_record(
    max_unpacked_bytes: int | None, headers: Headers, block: bytes, error: str | None
) -> Iterator[Record]:
    source_headers = warc.first_header_values(headers)
    is_response = source_headers.get("warc-type", "").lower() == "response"
    if not is_response and not error:
        return
    response, page = Response.parse(block), None
    try:
        page = (
            _extract_page(
                response, source_headers.get("content-type", ""), max_unpacked_bytes
            )
            if is_response
            else None
        )
    except ValueError as exc:
        error = error or str(exc)

    block_digest = source_headers.get("warc-block-digest") or warc.digest(block)
    source_id = source_headers.get("warc-record-id") or _make_record_id(
        repr(headers), block_digest
    )
    common_headers = {
        "WARC-Target-URI": source_headers.get("warc-target-uri"),
        "WARC-Date": source_headers.get("warc-date", _UNKNOWN_DATE),
        "WARC-Refers-To": source_id,
        "WARC-Truncated": source_headers.get("warc-truncated"),
        "WARC-Source-Block-Digest": block_digest,
        "WARC-Source-Payload-Digest": source_headers.get("warc-payload-digest")
        or warc.digest(response.entity()),
    }
    ids = {
        kind: _make_record_id(source_id, block_digest, kind)
        for kind in ("metadata", "conversion")
    }

    def build_record(
        kind: str, content_type: str, content: str, concurrent_kind: str | None = None
    ) -> Record:
        data = content.encode(errors="replace")
        fields = {
            "WARC-Type": kind,
            "WARC-Record-ID": ids[kind],
            **common_headers,
            "WARC-Concurrent-To": ids.get(concurrent_kind),
        }
        fields["WARC-Block-Digest"] = warc.digest(data)
        fields |= {"Content-Type": content_type, "Content-Length": str(len(data))}
        return (
            [(name, value) for name, value in fields.items() if value is not None],
            data,
            error,
        )

    envelope = json.dumps(
        {"Envelope": _build_envelope(headers, block, response, page, error)},
        ensure_ascii=False,
    )
    yield build_record(
        "metadata", "application/json", envelope, "conversion" if page else None
    )
    if page:
        yield build_record("conversion", "text/plain; charset=utf-8", page.text)


def _extract_page(
    response: Response, warc_content_type: str, max_unpacked_bytes: int | None
) -> Page | None:
    """Parse the response body into a page, or return None for non-text content."""
    content_type = (
        warc.first_header_values(response.headers).get("content-type", "")
        if response.status
        else warc_content_type
    )
    media_type = content_type.partition(";")[0].strip().lower()
    if (
        media_type
        and media_type not in _HTML_TYPES
        and not media_type.startswith("text/")
    ):
        return None
    text = decode_body(response.body(max_unpacked_bytes), content_type)
    if media_type in _HTML_TYPES or (not media_type and text.lstrip().startswith("<")):
        return Page.parse(text)
    return Page(text) if media_type else None


def _build_envelope(
    headers: Headers,
    block: bytes,
    response: Response,
    page: Page | None,
    error: str | None,
) -> dict:
    """Build the WAT envelope. Headers are stored as lists of pairs to preserve order and duplicates."""
    source_headers = warc.first_header_values(headers)
    # Crawlers differ on whether the payload digest is computed before or after decoding chunked transfer encoding.
    declared_digest = source_headers.get("warc-payload-digest")
    payload_digest_matches = warc.digest_matches(
        declared_digest, response.payload
    ) or warc.digest_matches(declared_digest, response.entity())
    return {
        "Format": "WARC",
        "Error": error,
        "WARC-Header-Metadata": headers,
        "Payload-Metadata": {
            "Actual-Content-Length": len(block),
            "Block-Digest-Matches": warc.digest_matches(
                source_headers.get("warc-block-digest"), block
            ),
            "Payload-Digest-Matches": payload_digest_matches,
            "HTTP-Response-Metadata": {
                "Response-Message": {
                    "Version": response.version,
                    "Status": response.status,
                    "Reason": response.reason,
                },
                "Headers": response.headers,
                "Entity-Length": len(response.payload),
                "HTML-Metadata": page
                and {
                    "Head": {"Title": page.title, "Metas": page.metas},
                    "Links": page.links,
                },
            },
        },
    }


def _make_record_id(*parts: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(parts))}>"
