"""Test column expressions on hand-computed and adversarial inputs. The malformed markup and bytes are synthetic."""

import html
import math
import random
import time

import pytest
from pyspark.sql import functions as F

from linksieve.functions import markup, text, urls
from linksieve.operators import pages
from linksieve.operators.domains import SuffixList
from linksieve.operators.lexical import LEXICAL_FEATURES, lexical_features
from linksieve.operators.watchlists import Watchlists
from linksieve.sources.lookup_lists import suffix_watchlists
from tests.brute_force import urls as plain_urls
from tests.helpers import collect_rows

WORKED_EXAMPLES = {
    "https://www.google.com": {
        "url_length": 22,
        "count_letters": 17,
        "entropy_url": 3.663533,
        "has_suspicious_tld": 1,
    },
    "https://www.some-shop.co.uk": {
        "tld_length": 5,
        "domain_length": 9,
        "num_domain_tokens": 2,
        "count_subdomains": 1,
    },
    "example.com": {"url_length": 18, "first_digit_index": -1, "count_path_levels": 0},
    "HTTP://Example.com/a": {
        "hostname_length": 4,
        "path_length": 15,
        "has_port_in_url": 1,
    },
    "http://a.com/x;y/b;p=1?q=1#f": {
        "path_length": 6,
        "count_path_levels": 1,
        "has_query": 1,
        "has_fragment": 1,
    },
    "http://a.com/?a=1&&b=%2F%zz": {
        "count_query_params": 3,
        "count_percent": 2,
        "count_encoded_chars": 1,
    },
    "http://a.com:443/": {"has_port_in_url": 0},
    "http://10.0.0.1:8080/": {
        "has_ip_address": 1,
        "tld_length": 0,
        "has_port_in_url": 1,
    },
    "https://[bad/x": {"url_length": 14, "hostname_length": 0, "has_https": 0},
    "http://a_b.com/a b": {"hostname_length": 7, "count_space": 1},
    "http://a.com/😀²1": {"count_digits": 2, "first_digit_index": 14},
    "http://a.com/½Ⅷ": {"count_digits": 0, "first_digit_index": -1},
    "https://bit.ly/LOGIN": {"is_shortened": 1, "has_sensitive_words": 1},
}


def evaluate_expression(spark, expression, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(expression(F.col("value"))).collect()]


def test_lexical_features_match_worked_examples(spark):
    watchlists_df = suffix_watchlists(spark).union(
        spark.createDataFrame([("shortener", "bit.ly")])
    )
    rules_df = spark.createDataFrame(
        [(rule, "icann") for rule in ("com", "ly", "uk", "co.uk")],
        "rule_text string, section string",
    )
    lookups = SuffixList.from_rules(rules_df), Watchlists.from_entries(watchlists_df)
    urls_df = spark.createDataFrame(
        [(url, "kept", -1) for url in WORKED_EXAMPLES],
        "url string, `a.b` string, url_length int",
    )
    features_df = lexical_features(urls_df, *lookups)
    assert (
        features_df.columns == ["url", "a.b", *LEXICAL_FEATURES]
        and len(LEXICAL_FEATURES) == 68
    )
    for row in collect_rows(features_df):
        expected = WORKED_EXAMPLES[row["url"]]
        assert {name: row[name] for name in expected} == pytest.approx(expected), row[
            "url"
        ]


def test_entropy_of_uniform_text_is_positive_zero(spark):
    for value in evaluate_expression(
        spark, text.entropy, [None, "", "q", "qq", "😀" * 7, "x" * 5000]
    ):
        assert value == 0 and math.copysign(1, value) == 1


def test_strip_matches_python_whitespace_handling(spark):
    padded = [f"{char}a {char}" for char in map(chr, range(0x3100))]
    assert evaluate_expression(spark, text.strip, padded) == [
        value.strip() for value in padded
    ]


def test_decode_utf8_drops_invalid_bytes_like_python(spark):
    rng = random.Random(1)
    byte_strings = [
        bytes(
            rng.choices(b"a\x80\x90\xa0\xbd\xbf\xc0\xc3\xe0\xed\xef\xf0\xf4\xff", k=8)
        )
        for _ in range(3000)
    ]
    assert evaluate_expression(spark, text.decode_utf8, byte_strings, "binary") == [
        raw.decode(errors="ignore") for raw in byte_strings
    ]


def test_bracketed_host_validation_matches_urllib(spark):
    rng = random.Random(2)
    groups = ["", "1", "1", "1", "ab", "FFFF", "12345", "g", "1.2.3.4"]
    netlocs = [
        f"[{':'.join(rng.choices(groups, k=rng.randint(2, 9)))}]" for _ in range(20_000)
    ]
    expected = [plain_urls.parse(f"http://{netloc}") is not None for netloc in netlocs]
    assert (
        evaluate_expression(spark, urls.is_parsable, netlocs) == expected
        and sum(expected) > 500
    )


def test_decodes_all_named_entities(spark):
    inputs = [f"a&{name}x" for name in html.entities.html5] + [
        "&",
        "&#",
        "&#x;",
        "&#65279;",
        "&#xD800;",
        "&#0065",
        "&amp;lt;",
    ]
    assert evaluate_expression(spark, markup.decode_entities, inputs) == [
        html.unescape(value) for value in inputs
    ]


def test_error_phrases_are_matched_after_entity_decoding(spark):
    expected_flags = {
        "&not found": 0,
        "&frac1404": 0,
        "&amp;404": 1,
        "&#101;rror": 1,
        "<script>&not found</script>": 1,
    }
    assert evaluate_expression(
        spark, pages.page_error_flag, list(expected_flags)
    ) == list(expected_flags.values())


def test_markup_after_unterminated_token_is_ignored(spark):
    endings = [
        "<!-- <img>",
        "<script><img>",
        "<style><img>",
        '<p title="<img>',
        "<img src=x",
        "<",
    ]
    outlines = evaluate_expression(
        spark, markup.tag_outline, [f"<img>{ending}" for ending in endings]
    )
    assert [outline.count("<img ") for outline in outlines] == [1] * len(endings)


@pytest.mark.parametrize(
    "piece",
    [
        "<a ",
        "<a x=1 ",
        "<",
        "<!--",
        "<script>",
        "<title>",
        "&#",
        "<p>",
        "-",
        " ",
        "<link rel='",
    ],
)
def test_long_repetitive_pages_take_linear_time(spark, piece):
    page_df = spark.range(1).select(
        F.concat(
            F.lit("<title>"), F.repeat(F.lit(piece), F.col("id").cast("int") + 200_000)
        ).alias("html")
    )
    start_time = time.monotonic()
    features_df = pages.page_features(page_df, F.col("html")).withColumn(
        "has_error", pages.page_error_flag(F.col("html"))
    )
    assert (
        features_df.drop("html").first().has_error == 0
        and time.monotonic() - start_time < 30
    )
