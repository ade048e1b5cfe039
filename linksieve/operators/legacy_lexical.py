"""Legacy lexical URL profiles v1 (50 features) and v0 (38), kept for models trained on them.

Unlike profile v2, these use the raw URL and take the host to be the netloc up to its first ':'.
Rows with a null URL are dropped, and unparsable URLs get null features.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linksieve.functions import text, urls
from linksieve.functions.text import contains_any, count_char, safe_ratio
from linksieve.operators.columns import append_features
from linksieve.operators.domains import SuffixList, split_domains, with_url_components
from linksieve.operators.sizing import repartition_if_small
from linksieve.operators.watchlists import (
    LEGACY_TLD,
    SUSPICIOUS_TLD,
    Watchlists,
    flag_watchlist_match,
    flag_shortener_substring,
)

# Feature names for each profile, in output column order.
V1_FEATURES = tuple("""
    full_url_length domain_length subdomain_count num_subdomains has_subdomain has_www is_ip contains_ip_address
    suspicious_tld shortened has_login has_register has_http has_https has_port path_length query_length
    has_double_slash_redirect starts_with_https_token has_unicode_characters is_url_encoded long_url
    long_domain_name has_multiple_tlds hyphen_in_domain contains_keyword_mismatch contains_suspicious_words
    num_at num_tilde num_underscore num_percent num_hash num_dollar num_colon num_dot num_hyphen num_slash
    num_question num_equal num_ampersand num_digits num_letters num_vowels num_consonants digit_ratio letter_ratio
    has_hex has_repeated_chars has_number_sequence has_sensitive_keywords
    """.split())
V0_FEATURES = tuple("""
    domain_length has_subdomain has_www is_ip num_dots num_hyphens num_slash num_question num_equal num_ampersand
    has_http has_port has_at suspicious_tld has_login has_register shortened full_url_length
    num_at num_tilde has_tilde num_underscore has_underscore num_percent has_percent num_hash has_hash
    num_dollar has_dollar num_colon has_colon num_digits has_digits num_letters has_letters
    num_vowels num_consonants digit_ratio
    """.split())

# Punctuation characters to count, keyed by their name in ``num_<name>``.
PUNCTUATION = {
    "at": "@",
    "tilde": "~",
    "underscore": "_",
    "percent": "%",
    "hash": "#",
    "dollar": "$",
    "colon": ":",
    "dot": ".",
    "hyphen": "-",
    "slash": "/",
    "question": "?",
    "equal": "=",
    "ampersand": "&",
}

# Keywords for the flag features, matched anywhere in the lower-cased URL.
LOGIN_WORDS = ("login", "signin", "auth")
REGISTER_WORDS = ("register", "signup")
BRAND_WORDS = ("paypal", "apple", "bank", "amazon")
LURE_WORDS = ("free", "bonus", "urgent", "win", "click", "confirm")
SENSITIVE_WORDS = (
    "password",
    "account",
    "secure",
    "verify",
    "bank",
    "payment",
    "login",
    "signin",
    "update",
)
V0_SHORTENER_WORDS = ("bit.ly", "goo.gl", "tinyurl", "t.co")

# URLs and domain names above these lengths are flagged as long.
LONG_URL_THRESHOLD = 75
LONG_DOMAIN_THRESHOLD = 20


def v1_features(
    rows: DataFrame, suffixes: SuffixList, watchlists: Watchlists
) -> DataFrame:
    """Append all :data:`V1_FEATURES`."""
    features = (
        _structure_columns()
        | _pattern_columns()
        | _character_columns(F.col("_parsable_url"))
    )
    parsed_df = _with_v1_lookups(with_host_parts(rows, suffixes), watchlists)
    return append_features(
        parsed_df, {name: features[name] for name in V1_FEATURES}, rows.columns
    )


def v1_structure_features(
    rows: DataFrame, suffixes: SuffixList, watchlists: Watchlists
) -> DataFrame:
    """Append the 17 host and structure features of profile v1."""
    parsed_df = _with_v1_lookups(with_host_parts(rows, suffixes), watchlists)
    return append_features(parsed_df, _structure_columns(), rows.columns)


def v1_pattern_features(rows: DataFrame, suffixes: SuffixList) -> DataFrame:
    """Append the 14 suspicious-pattern flags of profile v1."""
    return append_features(
        with_host_parts(rows, suffixes), _pattern_columns(), rows.columns
    )


def v1_character_features(rows: DataFrame) -> DataFrame:
    """Append the 19 character counts and ratios of profile v1 without parsing the URL."""
    url = F.col("url")
    return append_features(
        rows.filter(url.isNotNull()), _character_columns(url), rows.columns
    )


def v0_lexical_features(
    rows: DataFrame, suffixes: SuffixList, watchlists: Watchlists
) -> DataFrame:
    """Append all :data:`V0_FEATURES`."""
    url = F.col("_parsable_url")
    counts = _character_columns(url)
    flag_names = (
        "at",
        "tilde",
        "underscore",
        "percent",
        "hash",
        "dollar",
        "colon",
        "digits",
        "letters",
    )
    conditions = {
        **{f"has_{name}": counts[f"num_{name}"] > 0 for name in flag_names},
        "has_subdomain": ~F.lower("_subdomain").isin("", "www"),
        "has_www": F.col("_lower_host").contains("www"),
        "shortened": contains_any(F.col("_lower_url"), V0_SHORTENER_WORDS),
    }
    features = _structure_columns() | counts | _as_flags(conditions)
    features |= {
        "full_url_length": F.length(url),
        "num_dots": counts["num_dot"],
        "num_hyphens": counts["num_hyphen"],
    }
    parsed_df = flag_watchlist_match(
        with_host_parts(rows, suffixes),
        "_suffix",
        watchlists,
        LEGACY_TLD,
        "_listed_suffix",
    )
    return append_features(
        parsed_df, {name: features[name] for name in V0_FEATURES}, rows.columns
    )


def with_host(rows: DataFrame) -> DataFrame:
    """Drop null URLs and add the URL components, ``_parsable_url``, ``_lower_url`` and ``_lower_host``.

    These columns, and every feature derived from them, are null for an unparsable URL.
    """
    url, netloc = F.col("url"), F.col("_netloc")
    parsable_url = F.when(netloc.isNotNull(), url)
    host = text.substring_before(netloc, ":")
    return with_url_components(
        rows.filter(url.isNotNull()), urls.add_default_scheme(url), "_"
    ).withColumns(
        {
            "_parsable_url": parsable_url,
            "_lower_url": F.lower(parsable_url),
            "_lower_host": F.lower(host),
        }
    )


def with_host_parts(rows: DataFrame, suffixes: SuffixList) -> DataFrame:
    """Apply :func:`with_host` and split the host into subdomain, domain and suffix."""
    return split_domains(
        with_host(repartition_if_small(rows)),
        text.substring_before(F.col("_netloc"), ":"),
        suffixes,
        "_",
    )


def _with_v1_lookups(parsed_df: DataFrame, watchlists: Watchlists) -> DataFrame:
    parsed_df = flag_watchlist_match(
        parsed_df, "_suffix", watchlists, SUSPICIOUS_TLD, "_listed_suffix"
    )
    return flag_shortener_substring(
        parsed_df, F.col("_lower_host"), watchlists, "_holds_shortener"
    )


def _as_flags(conditions: Mapping[str, Column]) -> dict[str, Column]:
    return {name: condition.cast("int") for name, condition in conditions.items()}


def _structure_columns() -> dict[str, Column]:
    url = F.col("_parsable_url")
    lower_url = F.col("_lower_url")
    subdomain = F.col("_subdomain")
    conditions = {
        "has_subdomain": subdomain != "",
        "has_www": F.lower(subdomain).contains("www"),
        "is_ip": urls.is_dotted_digits(F.col("_domain")),
        "contains_ip_address": url.rlike(f"https?://{urls.DOTTED_DIGITS}"),
        "suspicious_tld": F.when(url.isNotNull(), F.col("_listed_suffix")),
        "shortened": F.when(url.isNotNull(), F.col("_holds_shortener")),
        "has_login": contains_any(lower_url, LOGIN_WORDS),
        "has_register": contains_any(lower_url, REGISTER_WORDS),
        "has_http": lower_url.startswith("http://"),
        "has_https": lower_url.startswith("https://"),
        "has_port": F.col("_netloc").contains(":"),
    }
    return {
        "full_url_length": F.length("url"),
        "domain_length": F.length("_domain"),
        "subdomain_count": text.count_segments(subdomain, "."),
        "num_subdomains": F.array_size(
            F.filter(F.split(subdomain, r"\."), lambda label: ~label.isin("", "www"))
        ),
        **_as_flags(conditions),
        "path_length": F.length("_path"),
        "query_length": F.length("_query"),
    }


def _pattern_columns() -> dict[str, Column]:
    url = F.col("_parsable_url")
    lower_url = F.col("_lower_url")
    domain = F.col("_domain")
    has_percent_escape = urls.has_percent_escape(url)
    conditions = {
        "has_double_slash_redirect": url.rlike(r"//[^\n]*//"),
        "starts_with_https_token": contains_any(
            F.col("_lower_host"), ("http-", "https-")
        ),
        "has_unicode_characters": F.octet_length(url) > F.length(url),
        "is_url_encoded": has_percent_escape,
        "long_url": F.length(url) > LONG_URL_THRESHOLD,
        "long_domain_name": F.length(domain) > LONG_DOMAIN_THRESHOLD,
        "has_multiple_tlds": F.col("_suffix").contains("."),
        "hyphen_in_domain": domain.contains("-"),
        "contains_keyword_mismatch": lower_url.rlike(
            f"(?:{'|'.join(BRAND_WORDS)})[^-./]*+-"
        ),
        "contains_suspicious_words": contains_any(lower_url, LURE_WORDS),
        "has_hex": has_percent_escape,
        "has_repeated_chars": url.rlike(r"(\p{Alnum})\1\1"),
        "has_number_sequence": url.rlike(r"\p{Nd}{4}"),
        "has_sensitive_keywords": contains_any(lower_url, SENSITIVE_WORDS),
    }
    return _as_flags(conditions)


def _character_columns(url: Column) -> dict[str, Column]:
    digit_count = text.count_digits(url)
    letter_count = text.count_letters(url)
    vowel_count = sum(count_char(F.lower(url), vowel) for vowel in "aeiou")
    return {
        **{f"num_{name}": count_char(url, char) for name, char in PUNCTUATION.items()},
        "num_digits": digit_count,
        "num_letters": letter_count,
        "num_vowels": vowel_count,
        "num_consonants": letter_count - vowel_count,
        "digit_ratio": safe_ratio(digit_count, F.length(url)),
        "letter_ratio": safe_ratio(letter_count, F.length(url)),
    }
