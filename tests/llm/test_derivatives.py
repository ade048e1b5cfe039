"""Tests for WARC I/O and derived records. All archives, pages and corrupt inputs are synthetic."""

import base64
import email
import gzip
import hashlib
import io
import json
import random
import time

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from linksieve.llm import warc
from linksieve.llm.derivatives import (
    build_derivatives,
    derive_records,
    flatten_derived_records,
)
from linksieve.llm.web_pages import Page, Response
from linksieve.session import overridden
from tests.helpers import assert_rows, collect_rows
from tests.llm.support import table

PAGE = (
    '<title>Caf&eacute;</title><meta name="a" content="b>c"><script>var x="</p>";</script><!-- <a href=no> -->'
    "<h1>Big  <b>news</b></h1><p>1 < 2, ol\xe9<br><A HREF='/x?a=1&amp;b=2'>next</a>"
)
CODECS = {"gzip": "gzip", "br": "brotli", "zstd": "zstd"}


def record(record_id, block, warc_type="response", extra=""):
    header = (
        f"WARC/1.0\r\nWARC-Type: {warc_type}\r\nWARC-Record-ID: <urn:test:{record_id}>\r\nWARC-Date: 2025-01-02T03:04:05Z\r\n"
        f"WARC-Target-URI: http://a.test/{record_id}\r\n{extra}Content-Length: {len(block)}\r\n\r\n"
    )
    return header.encode() + block + b"\r\n\r\n"


def build_http_response(body, *headers):
    return "\r\n".join(["HTTP/1.1 200 OK", *headers, "", ""]).encode() + body


def test_derives_linked_metadata_and_text_records_from_responses(spark, tmp_path):
    compressed = gzip.compress(PAGE.encode("latin-1"))
    chunked = b"5\r\n%s\r\n%x;note\r\n%s\r\n0\r\n\r\n" % (
        compressed[:5],
        len(compressed) - 5,
        compressed[5:],
    )
    http_headers = (
        "Transfer-Encoding: chunked",
        "Content-Encoding: gzip",
        "Set-Cookie: a",
        "Set-Cookie: b",
    )
    response = build_http_response(
        chunked, "Content-Type: text/html; charset=ISO-8859-1", *http_headers
    )
    digest_headers = f"WARC-Block-Digest: {warc.digest(response)}\r\nWARC-Payload-Digest: {warc.digest(compressed)}\r\n"
    records = [
        record(0, b"GET / HTTP/1.1\r\n\r\n", "request"),
        record(1, response, extra=digest_headers + "X-Note: folded\r\n  line\r\n"),
        record(
            2,
            build_http_response(b"\x89PNG\r\nWARC/1.0\r\n", "Content-Type: image/png"),
            extra="WARC-Block-Digest: sha1:BAD\r\n",
        ),
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    (tmp_path / "in/b.warc").write_bytes(
        record(3, build_http_response(b"a <b>\n", "Content-Type: text/plain"))
    )
    build_derivatives(spark, str(tmp_path / "in"), str(tmp_path / "out"))

    rows = collect_rows(
        flatten_derived_records(warc.read_warc(spark, str(tmp_path / "out")))
    )
    warc.write_warc(
        derive_records(warc.read_warc(spark, str(tmp_path / "in"))),
        str(tmp_path / "steps"),
        F.lit("any"),
    )
    assert_rows(
        flatten_derived_records(
            warc.read_warc(spark, str(tmp_path / "steps/kind=any"))
        ),
        rows,
    )
    rows_by_key = {
        (row["warc_type"], int(row["refers_to"][10:-1])): row for row in rows
    }
    assert sorted(rows_by_key) == [
        ("conversion", 1),
        ("conversion", 3),
        ("metadata", 1),
        ("metadata", 2),
        ("metadata", 3),
    ]
    assert len({row["record_id"] for row in rows}) == 5
    assert all(
        row["block_digest"] == warc.digest(row["content"].encode()) for row in rows
    )
    text = rows_by_key["conversion", 1]
    metadata = rows_by_key["metadata", 1]
    assert (
        text["content"] == "Café\nBig news\n1 < 2, olé\nnext"
        and rows_by_key["conversion", 3]["content"] == "a <b>\n"
    )
    assert (
        metadata["concurrent_to"] == text["record_id"]
        and rows_by_key["metadata", 2]["concurrent_to"] is None
    )
    for row in (text, metadata):
        assert (row["source_block_digest"], row["source_payload_digest"]) == (
            warc.digest(response),
            warc.digest(compressed),
        )
        assert (row["target_uri"], row["warc_date"]) == (
            "http://a.test/1",
            "2025-01-02T03:04:05Z",
        )

    envelope = json.loads(metadata["content"])["Envelope"]
    payload = envelope["Payload-Metadata"]
    assert ["X-Note", "folded line"] in envelope["WARC-Header-Metadata"]
    assert payload["Block-Digest-Matches"] and payload["Payload-Digest-Matches"]
    assert payload["HTTP-Response-Metadata"]["Headers"][-2:] == [
        ["Set-Cookie", "a"],
        ["Set-Cookie", "b"],
    ]
    assert payload["HTTP-Response-Metadata"]["HTML-Metadata"] == {
        "Head": {"Title": "Café", "Metas": [{"name": "a", "content": "b>c"}]},
        "Links": [{"path": "A@/href", "url": "/x?a=1&b=2"}],
    }
    image_metadata = rows_by_key["metadata", 2]
    assert (
        image_metadata["source_block_digest"] == "sha1:BAD"
        and '"Block-Digest-Matches": false' in image_metadata["content"]
    )

    output_bytes = b"".join(
        gzip.decompress(part.read_bytes())
        for part in tmp_path.glob("out/kind=conversion/*.warc.gz")
    )
    assert (
        output_bytes.startswith(b"WARC/1.1\r\n")
        and b"Content-Length: 6\r\n\r\na <b>\n\r\n\r\n" in output_bytes
    )


def test_round_trip_preserves_arbitrary_blocks(spark, tmp_path):
    contents = [
        b"",
        bytes(range(256)),
        b"\r\n\r\nWARC/1.1\r\n",
        bytes(17 * 1024 * 1024),
    ]
    rows = [
        ([("Content-Length", "1"), ("X", "a\r\nb")], content, None)
        for content in contents
    ]
    warc.write_warc(
        table(spark, [*rows, (None, None, None)], warc.RECORD_SCHEMA),
        str(tmp_path / "out"),
    )
    result_df = warc.read_warc(spark, str(tmp_path / "out")).select(
        warc.header_value("x").alias("x"), "block", "error"
    )
    assert_rows(
        result_df,
        [{"x": "a b", "block": content} for content in contents] + [{"block": b""}],
    )


def test_parser_reports_corrupt_records_and_continues():
    def get_parse_errors(stream):
        return [error for _, _, error in warc.parse_records(stream)]

    valid = record(1, b"abc")
    corrupt = (
        b"junk\nmore\n"
        + valid
        + valid.replace(b"Length: 3", b"Length: x")
        + valid
        + valid[:-6]
    )
    expected = [
        "bytes outside any record",
        None,
        "no usable Content-Length",
        None,
        "block cut short",
    ]
    assert get_parse_errors(io.BytesIO(corrupt)) == expected
    truncated = gzip.compress(valid) + gzip.compress(valid)[:30]
    assert get_parse_errors(warc.open_decompressed(io.BytesIO(truncated))) == [
        None,
        "broken gzip stream",
    ]


@pytest.mark.parametrize("streamed", [False, True])
def test_preserves_records_around_truncated_gzip_member(spark, tmp_path, streamed):
    members = [gzip.compress(record(i, b"%d" % i)) for i in range(100)]
    (tmp_path / "a.warc.gz").write_bytes(
        b"".join([members[0], members[1][:30], *members[2:]])
    )
    result_df = warc.read_warc(spark, str(tmp_path), streamed).select("block", "error")
    valid_rows = [{"block": b"%d" % i} for i in range(100) if i != 1]
    assert_rows(result_df, [*valid_rows, {"block": b"", "error": "broken gzip stream"}])


def test_corruption_is_isolated_to_one_gzip_member():
    rng = random.Random(0)
    # Random bytes are stored uncompressed, so the embedded gzip magic bytes look like member boundaries.
    blocks = [
        (rng.randbytes(size) + b"\x1f\x8b\x08") * 2
        for size in (5, 30_000, 0, 900, 12_000, 70)
    ]
    members = [
        gzip.compress(record(index, block)) for index, block in enumerate(blocks)
    ]
    for _ in range(500):
        corrupt = members[index := rng.randrange(len(members))]
        offset = rng.choice([0, *range(10, len(corrupt), 7)])
        corrupt = corrupt[:offset] + rng.choice(
            [b"?", bytes([corrupt[offset] ^ 0xFF]) + corrupt[offset + 1 :]]
        )
        stream = warc.open_decompressed(
            io.BytesIO(b"".join([*members[:index], corrupt, *members[index + 1 :]]))
        )
        records = list(warc.parse_records(stream))
        assert [block for _, block, error in records if not error] == blocks[
            :index
        ] + blocks[index + 1 :]
        assert len(records) == len(blocks)


def test_independent_parser_validates_output_references_and_digests(spark, tmp_path):
    def read_records(folder):
        remaining = b"".join(
            gzip.decompress(part.read_bytes()) for part in folder.glob("*.warc.gz")
        )
        while remaining:
            raw_headers, _, remaining = remaining.partition(b"\r\n\r\n")
            headers = email.message_from_bytes(
                raw_headers.removeprefix(b"WARC/1.1\r\n")
            )
            block = remaining[: int(headers["Content-Length"])]
            remaining = remaining[int(headers["Content-Length"]) :]
            assert remaining.startswith(b"\r\n\r\n") and headers[
                "WARC-Block-Digest"
            ] == sha1(block)
            remaining = remaining[4:]
            yield headers, block

    def sha1(content):
        return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()

    # Each record ID is shared by two responses.
    responses = {
        f"text {i}": (i // 2, build_http_response(b"<p>text %d" % i)) for i in range(40)
    }
    (tmp_path / "in.warc").write_bytes(
        b"".join(record(*response) for response in responses.values())
    )
    build_derivatives(spark, str(tmp_path / "in.warc"), str(tmp_path / "out"))
    metadata = {
        headers["WARC-Concurrent-To"]: headers
        for headers, _ in read_records(tmp_path / "out/kind=metadata")
    }
    for headers, text in read_records(tmp_path / "out/kind=conversion"):
        source_id, block = responses.pop(text.decode())
        for derived_headers in (headers, metadata.pop(headers["WARC-Record-ID"])):
            assert (
                derived_headers["WARC-Refers-To"],
                derived_headers["WARC-Source-Block-Digest"],
            ) == (f"<urn:test:{source_id}>", sha1(block))
            assert derived_headers["WARC-Source-Payload-Digest"] == sha1(b"<p>" + text)
    assert not responses and not metadata


def test_decompression_size_limit_is_configurable(spark):
    block = build_http_response(
        gzip.compress(b"word " * 1000),
        "Content-Type: text/plain",
        "Content-Encoding: gzip",
    )
    records_df = table(
        spark, [([("WARC-Type", "response")], block, None)], warc.RECORD_SCHEMA
    )
    assert [
        row.error for row in derive_records(records_df, max_unpacked_bytes=99).collect()
    ] == ["body too large to unpack"]
    assert (
        derive_records(records_df, max_unpacked_bytes=None).collect()[1].block
        == b"word " * 1000
    )


def test_streams_files_larger_than_binary_file_limit(spark, tmp_path):
    blocks = [random.Random(seed).randbytes(40_000) for seed in range(100)]
    records = [record(i, block) for i, block in enumerate(blocks)]
    (tmp_path / "small.warc").write_bytes(records[0])
    (tmp_path / "plain é 100%.warc").write_bytes(b"".join(records[1:50]))
    (tmp_path / "packed.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records[50:]))
    )
    with overridden(spark, "spark.sql.sources.binaryFile.maxLength", "50000"):
        rows = warc.read_warc(spark, str(tmp_path), streamed=True).collect()
    assert sorted(row.block for row in rows) == sorted(blocks) and {
        row.error for row in rows
    } == {None}


def test_edge_case_rows(spark):
    headers = [("WARC-Type", "response"), None, ("WARC-Target-URI", None)]
    blocks = [
        None,
        build_http_response(b"x", "Content-Encoding: gzip"),
        build_http_response(b"<p>word " * 100_000),
        build_http_response(b"<p>a"),
        build_http_response(b"<p>a"),
    ]
    records_df = table(
        spark,
        [(None, b"x", None), *((headers, block, "mine") for block in blocks)],
        warc.RECORD_SCHEMA,
    )
    derived_df = derive_records(records_df)
    assert [row.error for row in derived_df.collect()] == [
        None,
        "broken content coding gzip",
    ] + [None] * 6
    rows = flatten_derived_records(derived_df).collect()
    assert rows[3].content == "\n".join(["word"] * 100_000) and rows[4:6] == rows[6:]
    assert len({row.refers_to for row in rows}) == 4


def test_empty_archive(spark, tmp_path):
    warc.write_warc(table(spark, [], warc.RECORD_SCHEMA), str(tmp_path / "in"))
    build_derivatives(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert warc.read_warc(spark, str(tmp_path / "out")).collect() == []


@pytest.mark.parametrize("coding", CODECS)
def test_content_encodings(coding):
    def decode_body(compressed, max_bytes=None):
        return Response.parse(
            build_http_response(compressed, f"Content-Encoding: {coding}")
        ).body(max_bytes)

    content = PAGE.encode() * 5000
    compressed = pa.compress(content, CODECS[coding], asbytes=True)
    assert decode_body(compressed) == content
    with pytest.raises(ValueError, match=f"broken content coding {coding}"):
        decode_body(b"\xff" * 40)
    with pytest.raises(ValueError, match="too large"):
        decode_body(compressed, 1000)


def test_decodes_multiple_content_encodings_in_reverse_order():
    compressed = gzip.compress(
        pa.compress(pa.compress(b"text", "zstd"), "brotli", asbytes=True)
    )
    assert (
        Response.parse(
            build_http_response(
                compressed, "Content-Encoding: zstd, BR", "content-encoding: gzip"
            )
        ).body()
        == b"text"
    )
    with pytest.raises(ValueError, match="unsupported content coding other"):
        Response.parse(
            build_http_response(compressed, "Content-Encoding: other")
        ).body()


@pytest.mark.parametrize(
    "piece",
    ["<", "<a ", "<a x='", "<!--", "<script>", "<title", "&#", "1", "<meta a= "],
)
def test_parses_long_repetitive_pages_in_linear_time(piece):
    start_time = time.monotonic()
    Page.parse("&#" + piece * 200_000)
    assert time.monotonic() - start_time < 10
