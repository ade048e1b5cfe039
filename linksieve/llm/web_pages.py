"""Parse a raw HTTP response and extract its visible text, title and links."""

from __future__ import annotations

import codecs
import html
import re
import sys
import zlib
from dataclasses import dataclass, field
from typing import BinaryIO

import pyarrow as pa
import zstandard

from linksieve.llm.warc import Headers, first_header_values, parse_fields

# Default limit on the decompressed body size, to guard against decompression bombs.
MAX_DECOMPRESSED_BYTES = 128 * 1024 * 1024
_READ_BYTES = 64 * 1024

_STATUS_LINE = re.compile(rb"(HTTP/[\d.]+) +(\d{3})\b *([^\r\n]*)")
_END_OF_HEADERS = re.compile(rb"\r?\n\r?\n")
_CHUNK_SIZE = re.compile(rb"(?:\r?\n)?([0-9a-fA-F]{1,15})(?:[ \t;][^\r\n]*)?\r?\n")
_CHARSET = re.compile(rb"""(?i)charset\s*=\s*["']?([\w.:-]+)""")
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}

# Matching takes linear time: no token is rescanned, and an unclosed token extends to the end of the page.
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?+)*+"""
_MARKUP = re.compile(
    r"(?is)<(?:!--.*?(?:-->|\Z)"
    rf"|(script|style|noscript|template|title)(?=[\s/>]){_ATTRIBUTES}>?(.*?)(?:</\1[^>]*+>?|\Z)"
    rf"|/?([a-z][^\s/>]*+)({_ATTRIBUTES})>?|[!?/][^>]*+>?)"
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
_OVERLONG_REFERENCE = re.compile(r"&#\d{20,}+;?")
_LINK_ATTRIBUTES = {
    "a": "href",
    "link": "href",
    "area": "href",
    "img": "src",
    "iframe": "src",
    "form": "action",
}
_CELL_TAGS = frozenset(("td", "th"))
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption dd details div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section summary table tr ul".split()
)


@dataclass(frozen=True)
class Response:
    """A parsed HTTP response. Input without a status line is treated entirely as ``payload``."""

    version: str | None
    status: int | None
    reason: str | None
    headers: Headers
    payload: bytes

    @classmethod
    def parse(cls, block: bytes) -> Response:
        """Split a message into status line, headers and payload, without decoding the payload."""
        status_match = _STATUS_LINE.match(block)
        if not status_match:
            return cls(None, None, None, [], block)
        head, *rest = _END_OF_HEADERS.split(block, maxsplit=1)
        reason = status_match[3].decode(errors="replace")
        headers = parse_fields(head.splitlines()[1:])
        return cls(
            status_match[1].decode(),
            int(status_match[2]),
            reason,
            headers,
            b"".join(rest),
        )

    def entity(self) -> bytes:
        """Return the payload with chunked transfer encoding removed."""
        is_chunked = (
            "chunked"
            in first_header_values(self.headers).get("transfer-encoding", "").lower()
        )
        chunks, offset = [], 0
        while is_chunked and (size_match := _CHUNK_SIZE.match(self.payload, offset)):
            offset = size_match.end() + int(size_match[1], 16)
            chunks.append(self.payload[size_match.end() : offset])
        return b"".join(chunks) if chunks else self.payload

    def body(self, max_bytes: int | None = MAX_DECOMPRESSED_BYTES) -> bytes:
        """Return the decompressed entity. Raise ValueError if decompression fails or exceeds ``max_bytes``, if set."""
        encodings = ",".join(
            value for name, value in self.headers if name.lower() == "content-encoding"
        )
        body = self.entity()
        for encoding in map(str.strip, reversed(encodings.lower().split(","))):
            if body and encoding not in ("", "identity", "none"):
                body = _decompress(
                    body, encoding, sys.maxsize - 1 if max_bytes is None else max_bytes
                )
        return body


@dataclass
class Page:
    """The visible text of an HTML page, one line per text block, with its title, meta tags and links."""

    text: str = ""
    title: str | None = None
    metas: list[dict[str, str]] = field(default_factory=list)
    links: list[dict[str, str]] = field(default_factory=list)

    @classmethod
    def parse(cls, source: str) -> Page:
        """Parse HTML in a single pass, skipping comments, scripts and styles. The title is the first line of text."""
        page, lines, line_parts = cls(), [], []
        tokens = _MARKUP.split(source)
        for text, raw_tag, raw_text, tag, attributes in zip(
            *(tokens[start::5] for start in range(5))
        ):
            if text:
                line_parts.append(text)
            tag = (tag or raw_tag or "").lower()
            if tag in _BLOCK_TAGS:
                if line_parts:
                    lines.append("".join(line_parts))
                    line_parts.clear()
            elif tag in _CELL_TAGS:
                line_parts.append(" ")
            elif tag == "title" and raw_tag and page.title is None:
                page.title = _normalize_whitespace(raw_text)
            elif tag == "meta" and attributes:
                page.metas.append(_parse_attributes(attributes))
            elif tag in _LINK_ATTRIBUTES and attributes:
                if url := _parse_attributes(attributes).get(_LINK_ATTRIBUTES[tag]):
                    page.links.append(
                        {"path": f"{tag.upper()}@/{_LINK_ATTRIBUTES[tag]}", "url": url}
                    )
        lines.append("".join([*line_parts, tokens[-1]]))
        page.text = "\n".join(
            filter(None, [page.title, *map(_normalize_whitespace, lines)])
        )
        return page


def decode_body(body: bytes, content_type: str) -> str:
    """Decode a body using the first valid charset of: byte-order mark, Content-Type, in-page declaration, UTF-8."""
    bom_charsets = [
        charset for bom, charset in _BYTE_ORDER_MARKS.items() if body.startswith(bom)
    ]
    charset_matches = filter(
        None, map(_CHARSET.search, (content_type.encode(), body[:1024]))
    )
    for charset in (*bom_charsets, *(match[1].decode() for match in charset_matches)):
        try:
            # Browsers decode ASCII and ISO-8859-1 as their superset, Windows-1252.
            use_cp1252 = codecs.lookup(charset).name in ("ascii", "iso8859-1")
            return body.decode("cp1252" if use_cp1252 else charset, errors="replace")
        except (LookupError, ValueError):
            continue
    return body.decode(errors="replace")


def _decompress(compressed: bytes, encoding: str, max_bytes: int) -> bytes:
    try:
        if encoding == "zstd":
            body = _read_bounded(
                zstandard.ZstdDecompressor().stream_reader(
                    compressed, read_across_frames=True
                ),
                max_bytes,
            )
        elif encoding == "br":
            body = _read_bounded(
                pa.CompressedInputStream(pa.BufferReader(compressed), "brotli"),
                max_bytes,
            )
        elif encoding in ("gzip", "x-gzip", "deflate"):
            is_raw_deflate = (
                encoding == "deflate" and int.from_bytes(compressed[:2]) % 31 != 0
            )
            decompressor = zlib.decompressobj(-15 if is_raw_deflate else 47)
            body = decompressor.decompress(compressed, max_bytes + 1)
            # Crawlers truncate long bodies, so accept an unterminated stream as long as it produced output.
            if not body and not decompressor.eof:
                raise zlib.error
        else:
            raise ValueError(f"unsupported content coding {encoding}")
    except (OSError, zlib.error, zstandard.ZstdError) as error:
        raise ValueError(f"broken content coding {encoding}") from error
    if len(body) > max_bytes:
        raise ValueError("body too large to unpack")
    return body


def _read_bounded(stream: BinaryIO, max_bytes: int) -> bytes:
    """Read until EOF or until more than ``max_bytes`` have been read."""
    body = bytearray()
    while len(body) <= max_bytes and (chunk := stream.read(_READ_BYTES)):
        body += chunk
    return bytes(body)


def _unescape(text: str) -> str:
    return (
        html.unescape(_OVERLONG_REFERENCE.sub("\ufffd", text)) if "&" in text else text
    )


def _normalize_whitespace(text: str) -> str:
    text = _unescape(text)
    # Fast path: the ASCII space is the only printable whitespace character, so most lines need no splitting.
    return (
        text.strip()
        if text.isprintable() and "  " not in text
        else " ".join(text.split())
    )


def _parse_attributes(source: str) -> dict[str, str]:
    return {
        name.lower(): _unescape("".join(value))
        for name, *value in reversed(_ATTRIBUTE.findall(source))
    }
