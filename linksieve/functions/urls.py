"""Column expressions for parsing URLs.

Spark's ``parse_url`` rejects spaces, underscores and non-ASCII hosts, which are exactly the URLs of
interest here, so components are extracted by position instead. Nothing is percent-decoded.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from linksieve.functions.text import (
    substring_after,
    substring_after_last,
    substring_before,
    strip,
)

DOTTED_DIGITS = r"\p{Nd}{1,3}(?:\.\p{Nd}{1,3}){3}"
PERCENT_ESCAPE = r"%[0-9a-fA-F]{2}"

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_IPV4 = rf"{_OCTET}(?:\.{_OCTET}){{3}}"


def _build_ipv6_pattern() -> str:
    """Build a regex for RFC 4291 addresses: eight groups, or fewer with one '::'. IPv4 may replace the last two."""
    group = r"\p{XDigit}{1,4}"
    alternatives = [rf"(?:{group}:){{6}}(?:{group}:{group}|{_IPV4})"]
    for num_leading in range(8):
        max_trailing = 7 - num_leading
        suffixes = [""]
        if max_trailing >= 1:
            suffixes.append(rf"(?:{group}:){{0,{max_trailing - 1}}}{group}")
        if max_trailing >= 2:
            suffixes.append(rf"(?:{group}:){{0,{max_trailing - 2}}}{_IPV4}")
        prefix = rf"(?:{group}:){{{num_leading}}}:" if num_leading else "::"
        alternatives.append(f"{prefix}(?:{'|'.join(suffixes)})")
    return f"(?:{'|'.join(alternatives)})"


_BRACKETED_IPV6 = rf"\A[^\[]*+\[{_build_ipv6_pattern()}(?:%[^%\]]+)?\]"


def add_default_scheme(url: Column, any_case: bool = True) -> Column:
    """Prepend ``http://`` unless the URL already starts with ``http://`` or ``https://``."""
    pattern = r"(?i)\Ahttps?://" if any_case else r"\Ahttps?://"
    return F.when(url.rlike(pattern), url).otherwise(F.concat(F.lit("http://"), url))


def strip_scheme_and_www(url: Column) -> Column:
    """Remove one leading ``http(s)://`` and then one leading ``www.``, ignoring case."""
    return F.regexp_replace(url, r"(?i)\A(?:https?://)?(?:www\.)?", "")


def build_match_key(url: Column) -> Column:
    """Normalise a URL for matching: remove the scheme, ``www.`` and trailing slashes, then lowercase it."""
    return F.lower(F.rtrim(strip_scheme_and_www(url), F.lit("/")))


def strip_scheme(full_url: Column) -> Column:
    """Return the text after ``://``, removing the tabs and line breaks that URL parsers ignore."""
    schemeless_url = substring_after(full_url, "://")
    for ignored_char in "\t\r\n":
        schemeless_url = F.replace(schemeless_url, F.lit(ignored_char))
    return schemeless_url


def netloc(schemeless_url: Column) -> Column:
    """Extract the user info, host and port from the result of :func:`strip_scheme`."""
    return substring_before(
        substring_before(substring_before(schemeless_url, "/"), "?"), "#"
    )


def has_empty_netloc(url: Column) -> Column:
    """Check whether a URL parses to an empty netloc, as '/login', '?page=2' and '//host/path' do."""
    return url.rlike(r"(?i)\A(?:https?://)?+[\t\r\n]*(?:[/?#]|\z)")


def path(schemeless_url: Column) -> Column:
    """Extract the path from the result of :func:`strip_scheme`, excluding the last segment's ``;parameters``."""
    return F.regexp_extract(schemeless_url, r"\A[^/?#]*((?:[^?#]*/)?[^;?#]*)", 1)


def query(schemeless_url: Column) -> Column:
    """Extract the query string from the result of :func:`strip_scheme`."""
    return substring_after(substring_before(schemeless_url, "#"), "?")


def fragment(schemeless_url: Column) -> Column:
    """Extract the fragment from the result of :func:`strip_scheme`."""
    return substring_after(schemeless_url, "#")


def has_percent_escape(url: Column) -> Column:
    """Check whether the URL contains a '%' followed by two hex digits."""
    return url.contains("%") & url.rlike(PERCENT_ESCAPE)


def is_parsable(location: Column) -> Column:
    """Check whether a netloc can be parsed. Square brackets are allowed only around an IPv6 address."""
    return ~(location.contains("[") | location.contains("]")) | location.rlike(
        _BRACKETED_IPV6
    )


def hostname(location: Column) -> Column:
    """Extract the host from a netloc, without brackets and lowercased except for an IPv6 zone ID."""
    host_and_port = substring_after_last(location, "@")
    bracketed_host = F.regexp_extract(host_and_port, r"\[([^\]]*)", 1)
    host = F.when(host_and_port.contains("["), bracketed_host).otherwise(
        substring_before(host_and_port, ":")
    )
    host_without_zone = substring_before(host, "%")
    return F.concat(
        F.lower(host_without_zone), F.substr(host, F.length(host_without_zone) + 1)
    )


def extract_raw_host(location: Column) -> Column:
    """Extract the host from a netloc, preserving case and brackets but trimming whitespace and trailing dots."""
    host_and_port = substring_after_last(location, "@")
    bracketed_host = F.regexp_extract(host_and_port, r"\A(?:\[[^\]]*+\]|[^:])*+", 0)
    host = F.when(host_and_port.contains("["), bracketed_host).otherwise(
        substring_before(host_and_port, ":")
    )
    return F.rtrim(strip(host), F.lit("."))


def is_ip_address(host: Column) -> Column:
    """Check whether a host is a bracketed address or a valid dotted IPv4 address."""
    return host.rlike(rf"(?s)\A(?:\[.*\]|{_IPV4})\z")


def is_dotted_digits(host: Column) -> Column:
    """Check whether a host looks like an IPv4 address, without validating octet ranges."""
    return host.rlike(rf"\A{DOTTED_DIGITS}\z")
