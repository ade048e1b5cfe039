"""URL parsing, public-suffix splitting and host lookup keys.

Operators that add several columns take a ``prefix`` so that callers can avoid name collisions
with the input columns.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linksieve.functions import text, urls
from linksieve.operators.joins import join_lookup
from linksieve.operators.sizing import fits_broadcast, text_bytes_by_group

DEFAULT_TLS_PORT = 443


@dataclass(frozen=True)
class SuffixList:
    """A public-suffix lookup table for equi-joins on the trailing labels of a host.

    ``endings`` has one row per host suffix, with the suffix label counts from its plain, wildcard
    and exception rules. ``shapes`` lists the distinct label patterns, longest first, with 'x' for
    a literal label: 'co.uk' has the pattern 'x.x'. Matching a host takes one join per pattern.
    """

    endings: DataFrame
    shapes: tuple[str, ...]
    is_broadcast: bool

    @classmethod
    def from_rules(
        cls, rules: DataFrame, sections: Sequence[str] = ("icann",)
    ) -> SuffixList:
        """Build the lookup table from ``(rule_text, section)`` rows, broadcasting it if it is small enough."""
        rule = F.col("rule_text")
        is_wildcard = rule.startswith("*.")
        is_exception = rule.startswith("!")
        label_count = text.count_char(rule, ".") + 1
        parsed_df = rules.filter(F.col("section").isin(list(sections))).select(
            F.lower(F.regexp_replace(rule, r"\A(?:!|\*\.)", "")).alias("ending"),
            F.when(~is_wildcard & ~is_exception, label_count).alias("plain"),
            F.when(is_wildcard, label_count).alias("wildcard"),
            F.when(is_exception, label_count - 1).alias("exception"),
        )
        label_pattern = F.regexp_replace(
            "ending", r"(?<![^.])(?!\*(?![^.]))[^.]*+", "x"
        )
        bytes_by_pattern = text_bytes_by_group(parsed_df, label_pattern, "ending")
        is_small = fits_broadcast(sum(bytes_by_pattern.values()))
        lookup_df = (
            (parsed_df.coalesce(1) if is_small else parsed_df)
            .groupBy("ending")
            .max("plain", "wildcard", "exception")
        )
        patterns = sorted(
            bytes_by_pattern or ["x"], key=lambda pattern: (-len(pattern), pattern)
        )
        return cls(
            F.broadcast(lookup_df) if is_small else lookup_df, tuple(patterns), is_small
        )


def with_url_components(
    rows: DataFrame, full_url: Column, prefix: str = ""
) -> DataFrame:
    """Add ``full_url`` and its ``scheme``, ``netloc``, ``hostname``, ``path``, ``query`` and ``fragment``.

    ``full_url`` must have a scheme. Missing components are '', and all six are null if the URL is
    unparsable.
    """
    after_scheme = F.col("_after_scheme")
    netloc = F.col("_location")
    staged_df = (
        rows.withColumn(f"{prefix}full_url", full_url)
        .withColumn("_after_scheme", urls.strip_scheme(F.col(f"{prefix}full_url")))
        .withColumn("_location", urls.netloc(after_scheme))
        .withColumn("_location", F.when(urls.is_parsable(netloc), netloc))
    )
    is_parsable = netloc.isNotNull()
    components = {
        "scheme": F.when(
            is_parsable, text.substring_before(F.col(f"{prefix}full_url"), "://")
        ),
        "netloc": netloc,
        "hostname": urls.hostname(netloc),
        "path": F.when(is_parsable, urls.path(after_scheme)),
        "query": F.when(is_parsable, urls.query(after_scheme)),
        "fragment": F.when(is_parsable, urls.fragment(after_scheme)),
    }
    prefixed_components = {
        prefix + name: component for name, component in components.items()
    }
    return staged_df.withColumns(prefixed_components).drop("_after_scheme", "_location")


def with_netloc(rows: DataFrame, address: Column, name: str) -> DataFrame:
    """Add the netloc of a URL that may lack a scheme, or null if the URL is unparsable."""
    netloc = F.col(name)
    staged_df = rows.withColumn(
        name, urls.netloc(urls.strip_scheme(urls.add_default_scheme(address)))
    )
    return staged_df.withColumn(name, F.when(urls.is_parsable(netloc), netloc))


def split_domains(
    rows: DataFrame, netloc: Column, suffixes: SuffixList, prefix: str = ""
) -> DataFrame:
    """Add the ``subdomain``, ``domain``, ``suffix`` and ``registered_domain`` of a netloc's host.

    Exception rules take precedence; otherwise the longest match applies. ``domain`` is the whole
    host for an IP address, and the last label if no suffix matches. Case is preserved, and all four
    columns are null for a null netloc.
    """
    host = F.col("_split_host")
    label_count = F.col("_host_labels")
    suffix_label_count = F.col("_suffix_labels")
    staged_df = rows.withColumn(
        "_split_host", urls.extract_raw_host(netloc)
    ).withColumns(
        {
            "_folded_host": F.when(~urls.is_ip_address(host), F.lower(host)),
            "_host_labels": text.count_char(host, ".") + 1,
        }
    )
    staged_df = _with_suffix_labels(
        staged_df, F.col("_folded_host"), label_count, suffixes
    )

    def take_labels(count: Column) -> Column:
        """Return the first ``count`` labels of the host, or the last ``-count`` if it is negative."""
        return F.call_function("substring_index", host, F.lit("."), count)

    is_domain_name = F.col("_folded_host").isNotNull()
    non_suffix_count = label_count - suffix_label_count
    domain = F.when(
        is_domain_name, text.substring_after_last(take_labels(non_suffix_count), ".")
    ).otherwise(host)
    subdomain = take_labels(
        F.when(is_domain_name & (non_suffix_count > 0), non_suffix_count - 1).otherwise(
            0
        )
    )
    staged_df = staged_df.withColumns(
        {
            f"{prefix}subdomain": subdomain,
            f"{prefix}domain": domain,
            f"{prefix}suffix": take_labels(-suffix_label_count),
        }
    )
    domain = F.col(f"{prefix}domain")
    suffix = F.col(f"{prefix}suffix")
    registered_domain = F.when(
        (domain != "") & (suffix != ""), F.concat_ws(".", domain, suffix)
    )
    staged_df = staged_df.withColumn(f"{prefix}registered_domain", registered_domain)
    return staged_df.drop(
        "_split_host", "_folded_host", "_host_labels", "_suffix_labels"
    )


def _with_suffix_labels(
    rows: DataFrame, host: Column, label_count: Column, suffixes: SuffixList
) -> DataFrame:
    """Add ``_suffix_labels``, the number of labels in the public suffix of the lower-cased host."""
    matches = [F.lit(0)]
    exceptions = []
    temp_columns = []
    for index, pattern in enumerate(suffixes.shapes):
        lookup_columns = [
            f"_{column}_{index}"
            for column in ("ending", "plain", "wildcard", "exception")
        ]
        lookup_key, plain, wildcard, exception = map(F.col, lookup_columns)
        lookup_df = suffixes.endings.toDF(*lookup_columns)
        join_key = _host_suffix_key(host, pattern)
        if suffixes.is_broadcast:
            rows = rows.join(lookup_df, join_key == lookup_key, "left")
        else:
            rows = join_lookup(
                rows.withColumn(lookup_columns[0], join_key),
                lookup_df,
                lookup_columns[:1],
            )
        matches += [plain, F.when(wildcard <= label_count, wildcard)]
        exceptions.append(exception)
        temp_columns += lookup_columns
    return rows.withColumn(
        "_suffix_labels", F.coalesce(*exceptions, F.greatest(*matches))
    ).drop(*temp_columns)


def _host_suffix_key(host: Column, pattern: str) -> Column:
    """Build the join key from the host's trailing labels, with '*' wherever the pattern has a wildcard."""
    labels = pattern.split(".")
    join_key = F.substring_index(host, ".", -len(labels))
    for position, label in enumerate(labels):
        if label == "*":
            join_key = F.regexp_replace(
                join_key, rf"\A((?:[^.]*+\.){{{position}}})[^.]*+", "$1*"
            )
    return join_key


def with_registered_domain(
    rows: DataFrame, netloc: Column, suffixes: SuffixList, name: str
) -> DataFrame:
    """Add only the registered domain of a netloc's host, or null if it has none."""
    split_df = split_domains(rows, netloc, suffixes, "_part_").drop(
        "_part_subdomain", "_part_domain", "_part_suffix"
    )
    return split_df.withColumnRenamed("_part_registered_domain", name)


def with_address_domain(
    rows: DataFrame, address: Column, suffixes: SuffixList, name: str
) -> DataFrame:
    """Add the registered domain used to compare redirects, taken from the netloc up to its first ':'."""
    netloc_df = with_netloc(rows, address, "_address_netloc")
    host = text.substring_before(F.col("_address_netloc"), ":")
    return with_registered_domain(netloc_df, host, suffixes, name).drop(
        "_address_netloc"
    )


def compare_registered_domains(
    rows: DataFrame, left: str, right: str, suffixes: SuffixList
) -> DataFrame:
    """Add ``left_domain``, ``right_domain`` and ``same_domain`` for two URL columns.

    The comparison is case-sensitive and null-safe: two URLs without a registered domain match.
    """
    rows = with_address_domain(rows, F.col(left), suffixes, "left_domain")
    rows = with_address_domain(rows, F.col(right), suffixes, "right_domain")
    return rows.withColumn(
        "same_domain",
        text.to_flag(F.col("left_domain").eqNullSafe(F.col("right_domain"))),
    )


def with_probe_keys(
    rows: DataFrame, suffixes: SuffixList, prefix: str = ""
) -> DataFrame:
    """Add the fetch and lookup keys for each ``url``.

    ``fetch_url`` has a scheme. ``domain_key`` is the lower-cased registered domain, falling back to
    the host. ``probe_domain`` is 1 where DNS and WHOIS lookups apply, which excludes IPv4 hosts.
    ``tls_host`` and ``tls_port`` are set where ``probe_domain`` is 1 and the URL is https.
    """
    url, netloc = F.col("url"), F.col("_route_netloc")
    fetch_url = F.col(f"{prefix}fetch_url")
    domain_key = F.col(f"{prefix}domain_key")
    host = F.lower(text.substring_before(netloc, ":"))
    port = F.when(
        netloc.rlike(r":\d++\z"), text.substring_after_last(netloc, ":")
    ).try_cast("int")
    uses_tls = (F.col(f"{prefix}probe_domain") == 1) & fetch_url.rlike(r"(?i)\Ahttps")

    staged_df = with_netloc(rows, F.when(~text.is_blank(url), url), "_route_netloc")
    staged_df = with_registered_domain(staged_df, netloc, suffixes, "_route_domain")
    return (
        staged_df.withColumn(f"{prefix}fetch_url", urls.add_default_scheme(url))
        .withColumn(
            f"{prefix}domain_key",
            F.coalesce(F.lower("_route_domain"), text.empty_to_null(host)),
        )
        .withColumn(
            f"{prefix}probe_domain", text.to_flag(~urls.is_dotted_digits(domain_key))
        )
        .withColumns(
            {
                f"{prefix}tls_host": F.when(uses_tls, host),
                f"{prefix}tls_port": F.when(
                    uses_tls,
                    F.when(port.between(1, 65535), port).otherwise(DEFAULT_TLS_PORT),
                ),
            }
        )
        .drop("_route_netloc", "_route_domain")
    )
