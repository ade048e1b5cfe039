"""The 68 lexical URL features (profile v2).

Features are computed after prepending ``http://`` to URLs that do not start with a lower-case scheme.
Components of an unparsable URL are treated as empty. Every operator drops rows with a null URL,
preserves the other input columns and needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linksieve.functions import text, urls
from linksieve.functions.text import (
    count_char,
    count_digits,
    count_letters,
    to_flag,
    safe_ratio,
)
from linksieve.operators.columns import append_features
from linksieve.operators.domains import SuffixList, split_domains, with_url_components
from linksieve.operators.sizing import repartition_if_small
from linksieve.operators.watchlists import (
    SHORTENER,
    SUSPICIOUS_TLD,
    Watchlists,
    flag_watchlist_match,
)

# Feature names in output column order.
LEXICAL_FEATURES = tuple("""
    url_length hostname_length path_length query_length domain_length subdomain_length tld_length
    count_dot count_hyphen count_underline count_slash count_question count_equal count_at count_and
    count_exclamation count_space count_tilde count_comma count_plus count_asterisk count_hashtag count_dollar
    count_percent count_digits count_letters count_special_chars count_encoded_chars
    count_subdomains count_path_levels count_query_params
    has_ip_address has_https has_suspicious_tld is_shortened has_at_symbol has_double_slash_in_path
    has_sensitive_words has_hex_encoding has_port_in_url has_query has_fragment
    ratio_digits_url ratio_letters_url ratio_special_chars_url ratio_digits_hostname ratio_digits_path
    ratio_digits_query
    entropy_url entropy_hostname entropy_path entropy_query entropy_domain
    num_path_tokens avg_path_token_length max_path_token_length
    num_domain_tokens avg_domain_token_length max_domain_token_length
    num_hostname_tokens avg_hostname_token_length max_hostname_token_length
    first_digit_index first_letter_index first_slash_index last_slash_index first_dot_index last_dot_index
    """.split())

# Punctuation characters to count, keyed by their name in ``count_<name>``.
PUNCTUATION = {
    "dot": ".",
    "hyphen": "-",
    "underline": "_",
    "slash": "/",
    "question": "?",
    "equal": "=",
    "at": "@",
    "and": "&",
    "exclamation": "!",
    "space": " ",
    "tilde": "~",
    "comma": ",",
    "plus": "+",
    "asterisk": "*",
    "hashtag": "#",
    "dollar": "$",
    "percent": "%",
}

# Keywords for ``has_sensitive_words``, matched as case-insensitive substrings.
SENSITIVE_WORDS = tuple(
    "login signin password account update secure verify banking ebay paypal admin cmd shell script".split()
)

# Token regex for each tokenised URL component.
_TOKEN_PATTERNS = {"path": "[^-_./]+", "domain": "[^-_.]+", "hostname": "[^-_.]+"}


def lexical_features(
    rows: DataFrame, suffixes: SuffixList, watchlists: Watchlists
) -> DataFrame:
    """Append all :data:`LEXICAL_FEATURES`."""
    parsed_df = _with_token_lengths(
        with_watchlist_flags(
            with_domain_parts(repartition_if_small(rows), suffixes), watchlists
        )
    )
    return append_features(parsed_df, _all_columns(), rows.columns)


def size_features(rows: DataFrame, suffixes: SuffixList) -> DataFrame:
    """Append the lengths, structure counts and character positions."""
    return append_features(
        with_domain_parts(rows, suffixes), size_columns(), rows.columns
    )


def character_features(rows: DataFrame) -> DataFrame:
    """Append the counts of punctuation, digits, letters and percent-escapes, with their ratios."""
    return append_features(
        with_url_parts(repartition_if_small(rows)), character_columns(), rows.columns
    )


def url_flags(
    rows: DataFrame, suffixes: SuffixList, watchlists: Watchlists
) -> DataFrame:
    """Append the 0/1 risk indicator flags."""
    parsed_df = with_watchlist_flags(with_domain_parts(rows, suffixes), watchlists)
    return append_features(parsed_df, flag_columns(), rows.columns)


def entropy_features(rows: DataFrame, suffixes: SuffixList) -> DataFrame:
    """Append the character entropy of the URL and its hostname, path, query and domain."""
    return append_features(
        with_domain_parts(repartition_if_small(rows), suffixes),
        entropy_columns(),
        rows.columns,
    )


def token_features(rows: DataFrame, suffixes: SuffixList) -> DataFrame:
    """Append the token count and the mean and maximum token length for the path, domain and hostname."""
    return append_features(
        _with_token_lengths(with_domain_parts(rows, suffixes)),
        _token_columns(),
        rows.columns,
    )


def with_url_parts(rows: DataFrame, prefix: str = "_") -> DataFrame:
    """Drop null URLs and add the URL components, parsed according to profile v2."""
    url = F.col("url")
    return with_url_components(
        rows.filter(url.isNotNull()),
        urls.add_default_scheme(url, any_case=False),
        prefix,
    )


def with_domain_parts(
    rows: DataFrame, suffixes: SuffixList, prefix: str = "_"
) -> DataFrame:
    """Apply :func:`with_url_parts` and split the host into subdomain, domain and suffix."""
    return split_domains(
        with_url_parts(rows, prefix), F.col(f"{prefix}netloc"), suffixes, prefix
    )


def with_watchlist_flags(parsed_df: DataFrame, watchlists: Watchlists) -> DataFrame:
    """Add ``_listed_suffix`` and ``_listed_shortener`` to the output of :func:`with_domain_parts`."""
    parsed_df = flag_watchlist_match(
        parsed_df, "_suffix", watchlists, SUSPICIOUS_TLD, "_listed_suffix"
    )
    return flag_watchlist_match(
        parsed_df, "_registered_domain", watchlists, SHORTENER, "_listed_shortener"
    )


def size_columns() -> dict[str, Column]:
    """Return the size feature expressions for the output of :func:`with_domain_parts`."""
    url = F.col("_full_url")
    path = _url_component("path")
    query = _url_component("query")
    subdomain = _url_component("subdomain")
    return {
        "url_length": F.length(url),
        "hostname_length": F.length(_url_component("hostname")),
        "path_length": F.length(path),
        "query_length": F.length(query),
        "domain_length": F.length(_url_component("domain")),
        "subdomain_length": F.length(subdomain),
        "tld_length": F.length(_url_component("suffix")),
        "count_subdomains": text.count_segments(subdomain, "."),
        "count_path_levels": count_char(path, "/") - to_flag(path.startswith("/")),
        "count_query_params": text.count_segments(query, "&"),
        "first_digit_index": text.first_index_not_matching(url, text.NON_DIGITS),
        "first_letter_index": text.first_index_not_matching(url, text.NON_LETTERS),
        "first_slash_index": text.first_index(url, "/"),
        "last_slash_index": text.last_index(url, "/"),
        "first_dot_index": text.first_index(url, "."),
        "last_dot_index": text.last_index(url, "."),
    }


def character_columns() -> dict[str, Column]:
    """Return the character feature expressions for the output of :func:`with_url_parts`."""
    url = F.col("_full_url")
    url_length = F.length(url)
    digit_count = count_digits(url)
    letter_count = count_letters(url)
    special_count = url_length - digit_count - letter_count
    components = {name: _url_component(name) for name in ("hostname", "path", "query")}
    return {
        **{
            f"count_{name}": count_char(url, char) for name, char in PUNCTUATION.items()
        },
        "count_digits": digit_count,
        "count_letters": letter_count,
        "count_special_chars": special_count,
        "count_encoded_chars": F.regexp_count(url, F.lit(urls.PERCENT_ESCAPE)),
        "ratio_digits_url": safe_ratio(digit_count, url_length),
        "ratio_letters_url": safe_ratio(letter_count, url_length),
        "ratio_special_chars_url": safe_ratio(special_count, url_length),
        **{
            f"ratio_digits_{name}": safe_ratio(count_digits(part), F.length(part))
            for name, part in components.items()
        },
    }


def flag_columns() -> dict[str, Column]:
    """Return the flag expressions for the output of :func:`with_watchlist_flags`."""
    url, netloc = F.col("_full_url"), F.col("_netloc")
    return {
        "has_ip_address": to_flag(urls.is_dotted_digits(F.col("_hostname"))),
        "has_https": to_flag(F.col("_scheme") == "https"),
        "has_suspicious_tld": F.col("_listed_suffix"),
        "is_shortened": F.col("_listed_shortener"),
        "has_at_symbol": to_flag(url.contains("@")),
        "has_double_slash_in_path": to_flag(F.col("_path").contains("//")),
        "has_sensitive_words": to_flag(
            text.contains_any(F.lower(url), SENSITIVE_WORDS)
        ),
        "has_hex_encoding": to_flag(urls.has_percent_escape(url)),
        # Any colon matches, so credentials and IPv6 hosts also set this flag.
        "has_port_in_url": to_flag(
            netloc.contains(":") & ~netloc.rlike(r":(?:80|443)\z")
        ),
        "has_query": to_flag(F.col("_query") != ""),
        "has_fragment": to_flag(F.col("_fragment") != ""),
    }


def entropy_columns() -> dict[str, Column]:
    """Return the entropy feature expressions for the output of :func:`with_domain_parts`."""
    source_columns = {
        "url": "_full_url",
        "hostname": "_hostname",
        "path": "_path",
        "query": "_query",
        "domain": "_domain",
    }
    return {
        f"entropy_{name}": text.entropy(F.col(column))
        for name, column in source_columns.items()
    }


@cache
def _all_columns() -> Mapping[str, Column]:
    """Return all feature expressions in output order. Cached because building them takes thousands of JVM calls."""
    features = (
        size_columns()
        | character_columns()
        | flag_columns()
        | entropy_columns()
        | _token_columns()
    )
    return {name: features[name] for name in LEXICAL_FEATURES}


def _with_token_lengths(parsed_df: DataFrame) -> DataFrame:
    def get_token_lengths(name: str) -> Column:
        return F.transform(
            F.regexp_extract_all(_url_component(name), F.lit(_TOKEN_PATTERNS[name]), 0),
            F.length,
        )

    return parsed_df.withColumns(
        {f"_{name}_token_lengths": get_token_lengths(name) for name in _TOKEN_PATTERNS}
    )


def _token_columns() -> dict[str, Column]:
    features = {}
    for name in _TOKEN_PATTERNS:
        lengths = F.col(f"_{name}_token_lengths")
        total_length = F.aggregate(lengths, F.lit(0), lambda acc, length: acc + length)
        features[f"num_{name}_tokens"] = F.size(lengths)
        features[f"avg_{name}_token_length"] = safe_ratio(total_length, F.size(lengths))
        features[f"max_{name}_token_length"] = F.coalesce(
            F.array_max(lengths), F.lit(0)
        )
    return features


def _url_component(name: str) -> Column:
    return text.null_to_empty(F.col(f"_{name}"))
