"""Build the ``suffix_rules`` and ``watchlists`` lookup tables from their source files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linksieve.errors import InputError
from linksieve.functions import text
from linksieve.operators.watchlists import LEGACY_TLD, SHORTENER, SUSPICIOUS_TLD
from linksieve.sources import files
from linksieve.sources.schemas import TABLE_SCHEMAS

# Suffixes flagged as suspicious, plus the shorter legacy list used by profile v0.
SUSPICIOUS_SUFFIXES = {
    SUSPICIOUS_TLD: "biz buzz cf club cn com ga gq host icu info live ml name net online org ru tk top us wang ws xyz",
    LEGACY_TLD: "xyz club top info tk ru biz ws name online",
}

# The published Public Suffix List is about a tenth of this size.
_MAX_SUFFIX_LIST_BYTES = 4 * 1024 * 1024
_PRIVATE_SECTION_MARKER = "===BEGIN PRIVATE DOMAINS==="


def read_public_suffix_list(spark: SparkSession, location: str) -> DataFrame:
    """Parse the rules in a Public Suffix List file, adding the Punycode equivalent of each Unicode rule."""
    files.require_exists(spark, location)
    file = (
        spark.read.format("binaryFile")
        .load(location)
        .filter(F.col("length") <= _MAX_SUFFIX_LIST_BYTES)
        .first()
    )
    if file is None:
        raise InputError(f"{location} is empty or too large to be a public suffix list")
    section_by_rule = {}
    for section, section_text in zip(
        ("icann", "private"), file.content.decode().split(_PRIVATE_SECTION_MARKER)
    ):
        for line in map(str.strip, section_text.splitlines()):
            if line and not line.startswith("//"):
                rule = line.split()[0].lower()
                section_by_rule.setdefault(rule, section)
                section_by_rule.setdefault(
                    ".".join(map(_to_punycode, rule.split("."))), section
                )
    return spark.createDataFrame(
        list(section_by_rule.items()), TABLE_SCHEMAS["suffix_rules"]
    )


def suffix_watchlists(spark: SparkSession) -> DataFrame:
    """Return :data:`SUSPICIOUS_SUFFIXES` as rows of the ``watchlists`` table."""
    entries = [
        (kind, suffix)
        for kind, suffixes in SUSPICIOUS_SUFFIXES.items()
        for suffix in suffixes.split()
    ]
    return spark.createDataFrame(entries, TABLE_SCHEMAS["watchlists"])


def read_watchlists(spark: SparkSession, shorteners_location: str) -> DataFrame:
    """Union :func:`suffix_watchlists` with the URL shorteners read from a text file with one host per line."""
    files.require_exists(spark, shorteners_location)
    hosts = spark.read.text(shorteners_location).select(
        F.lit(SHORTENER), text.strip(F.col("value")).alias("entry")
    )
    return suffix_watchlists(spark).union(hosts.filter("entry != ''"))


def _to_punycode(label: str) -> str:
    return label if label.isascii() else "xn--" + label.encode("punycode").decode()
