"""Column expressions that parse HTML without building a DOM.

The patterns scan a page token by token, like an HTML tokenizer, so markup inside comments,
scripts, styles and quoted attribute values is never mistaken for a tag. No token is matched
twice, and an unclosed token extends to the end of the page. Matching therefore takes linear time
and constant stack depth, however long or malformed the page is.
"""

from __future__ import annotations

import html
import json
import re
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

from linksieve.functions.text import contains_any

_ATTRIBUTE_VALUE = r"""(?>"[^"]*"?|'[^']*'?|[^\s>]*)"""
_TAG_REST = rf"(?:[^>=]+|=\s*{_ATTRIBUTE_VALUE})*+"
_ATTRIBUTE = rf"[^\s/>][^\s/>=]*(?:\s*+=\s*{_ATTRIBUTE_VALUE})?"
_COMMENT_TEXT = r"(?:(?!-?>)(?:[^-]+|-(?!-!?>))*+)?+"
_COMMENT_END = r"(?:-*+!?>)?"


def _tag_name_pattern(names: str) -> str:
    return rf"(?:{names})(?=[\s/>])"


def _element_content_pattern(name: str) -> str:
    """Build a pattern that matches everything up to an element's end tag."""
    return rf"(?:[^<]+|<(?!/{_tag_name_pattern(name)}))*+"


def _raw_element_pattern(name: str) -> str:
    return rf"{_tag_name_pattern(name)}{_TAG_REST}>{_element_content_pattern(name)}"


def _before_attribute_pattern(name: str) -> str:
    """Build a pattern that matches the part of a start tag before its first attribute called ``name``."""
    return rf"(?:[\s/]+|(?!{name}[\s/>=]){_ATTRIBUTE})*+"


# Matches what follows the '<' of an end tag, comment, declaration, script, style or other start tag.
_MARKUP = (
    rf"(?>/[^>]*>?|!--{_COMMENT_TEXT}{_COMMENT_END}|[!?][^>]*>?"
    rf"|{_raw_element_pattern('script')}|{_raw_element_pattern('style')}|[a-z]{_TAG_REST}>?)"
)


def _skip_to_pattern(target: str) -> str:
    """Build a pattern that skips whole tokens up to the first one starting with ``<`` followed by ``target``."""
    return rf"(?:[^<]+|</[^>]*>?|<(?!{target}){_MARKUP}?)*+"


# One pattern per kind of start tag in an outline. The first group captures the tag name, and the
# second, if present, captures the attribute or attribute value used by features.
_OUTLINED_TAGS = (
    rf"({_tag_name_pattern('a')}){_before_attribute_pattern('href')}(href)?+{_TAG_REST}>",
    rf"({_tag_name_pattern('img|iframe')}){_TAG_REST}>",
    rf"({_tag_name_pattern('script')}){_TAG_REST}>{_element_content_pattern('script')}",
    rf"""({_tag_name_pattern('link')}){_before_attribute_pattern('rel')}"""
    rf"""(?=(?:rel\s*+=\s*+(?:"[^"]*?|'[^']*?|(?!["'])[^\s>]*?)(icon))?){_TAG_REST}>""",
    rf"""({_tag_name_pattern('input|button')}){_before_attribute_pattern('type')}"""
    rf"""(?=(?:type\s*+=\s*+(?="\w++"|'\w++'|\w++[\s>])["']?((?-i:text|password|submit)\b))?){_TAG_REST}>""",
)
_OUTLINE_PATTERN = rf"(?is)\G{_skip_to_pattern(_tag_name_pattern('a|img|iframe|script|link|input|button'))}(?:<(?:{'|'.join(_OUTLINED_TAGS)})|.*)"
_OUTLINE_REPLACEMENT = "<$1$3$4$5$7 $2$6$8>"
_TITLE_PATTERN = rf"(?is)\A{_skip_to_pattern(_tag_name_pattern('title'))}(?:<title{_TAG_REST}>({_element_content_pattern('title')}))?"
_RAW_TEXT_PATTERN = (
    rf"(?is)\G{_skip_to_pattern('!--|' + _tag_name_pattern('script|style'))}(?:<!--({_COMMENT_TEXT}){_COMMENT_END}"
    rf"|<script{_TAG_REST}>({_element_content_pattern('script')})|<style{_TAG_REST}>({_element_content_pattern('style')})|.*)"
)
_TEXT_THEN_MARKUP = rf"(?is)\G((?:[^<]+|<(?![a-z!?/]))*+)(?:<{_MARKUP})*+"

# Named entities, shortest first because map lookups are linear, plus the numeric entities HTML treats as Windows-1252.
_ENTITIES = {name: html5[name] for name in sorted(html5, key=len)}
_ENTITIES.update(
    {f"#{code}": html.unescape(f"&#{code};") for code in range(0x80, 0xA0)}
)
_NAMES_WITHOUT_SEMICOLON = "|".join(
    sorted((name for name in html5 if name[-1] != ";"), key=len, reverse=True)
)
_NUMERIC_ENTITY = r"#(?:\d++|[xX]\p{XDigit}++);?+"


def tag_outline(page: Column) -> Column:
    """Extract and normalize the start tags counted by features, in a single pass.

    Each tag becomes ``<name detail>``, such as ``<a href>``, ``<a >``, ``<img >``, ``<link icon>`` or
    ``<input password>``, so counting only requires substring searches in a short string.
    """
    return F.lower(F.regexp_replace(page, _OUTLINE_PATTERN, _OUTLINE_REPLACEMENT))


def extract_raw_title(page: Column) -> Column:
    """Return the text of the first title element without decoding entities, or '' if there is no title."""
    return F.regexp_replace(
        F.regexp_extract(page, _TITLE_PATTERN, 1), _TEXT_THEN_MARKUP, "$1"
    )


def contains_any_phrase(page: Column, phrases: tuple[str, ...]) -> Column:
    """Check whether any single text node contains one of the lowercase ASCII phrases, ignoring case.

    Comments, scripts and styles count as text nodes and are matched verbatim. Entities in other text are decoded first.
    """
    page_text = F.regexp_replace(page, _TEXT_THEN_MARKUP, "$1<")
    raw_text = F.regexp_replace(page, _RAW_TEXT_PATTERN, "$1$2$3<")
    text_nodes = F.concat_ws("<", decode_entities(page_text), raw_text)
    passes_prefilter = contains_any(F.lower(page), (*phrases, "&#"))
    return passes_prefilter & text_nodes.rlike(
        "(?i)" + "|".join(map(re.escape, phrases))
    )


def decode_entities(text: Column) -> Column:
    """Decode named and numeric HTML entities."""
    entity_map = F.from_json(F.lit(json.dumps(_ENTITIES)), "map<string,string>")

    def decode_segment(segment: Column) -> Column:
        def decode_named(pattern: str) -> Column:
            name = F.regexp_extract(segment, rf"\A&({pattern})", 1)
            return F.when(
                name != "",
                F.concat(
                    F.try_element_at(entity_map, name),
                    F.substr(segment, F.length(name) + 2),
                ),
            )

        return F.coalesce(
            _decode_numeric_entity(segment, entity_map),
            decode_named(r"\w++;"),
            decode_named(_NAMES_WITHOUT_SEMICOLON),
        )

    segments = F.transform(
        F.split(text, "(?=&)"),
        lambda segment: F.coalesce(decode_segment(segment), segment),
    )
    return F.when(text.contains("&"), F.array_join(segments, "")).otherwise(text)


def _decode_numeric_entity(segment: Column, entity_map: Column) -> Column:
    """Return the segment with its leading numeric entity decoded, or null if it does not start with one."""
    entity = F.regexp_substr(segment, F.lit(rf"\A&{_NUMERIC_ENTITY}"))
    digits = F.regexp_extract(entity, r"\A&#[xX]?+0*(\p{XDigit}{1,7});?\z", 1)
    code_point = (
        F.when(entity.rlike("[xX]"), F.conv(digits, 16, 10))
        .otherwise(digits)
        .try_cast("int")
    )
    is_valid_code_point = code_point.between(1, 0x10FFFF) & ~code_point.between(
        0xD800, 0xDFFF
    )
    byte_order_mark = F.lit("0000FEFF")
    utf32 = F.unhex(F.concat(byte_order_mark, F.lpad(F.hex(code_point), 8, "0")))
    character = F.when(is_valid_code_point, F.decode(utf32, "UTF-32")).otherwise(
        "\ufffd"
    )
    windows_1252 = F.try_element_at(
        entity_map, F.concat(F.lit("#"), code_point.cast("string"))
    )
    character = F.when(code_point.between(0x80, 0x9F), windows_1252).otherwise(
        character
    )
    return F.when(
        entity.isNotNull(), F.concat(character, F.substr(segment, F.length(entity) + 1))
    )
