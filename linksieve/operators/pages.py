"""Features extracted from a page's HTML: title, elements, form controls and error text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linksieve.functions import markup, text
from linksieve.functions.text import to_flag
from linksieve.operators.columns import append_features

ELEMENT_FEATURES = tuple("""
    has_title title_length has_iframe num_iframes has_image has_link num_links num_images num_scripts
    has_javascript has_favicon num_a_tags
    """.split())
FORM_FEATURES = ("has_text_input", "has_password_input", "has_button", "has_submit")

# Phrases that suggest an error page.
ERROR_PHRASES = ("error", "not found", "404")


def page_features(
    df: DataFrame,
    page: Column,
    links_need_href: bool = True,
    submit_tags: Sequence[str] = ("input", "button"),
) -> DataFrame:
    """Append the :data:`ELEMENT_FEATURES` and :data:`FORM_FEATURES`. All are 0 when ``page`` is null.

    Elements are counted by start tag, whether or not they are closed. Input types must be explicit and lowercase.
    """
    outline = F.col("_outline")
    title = F.col("_title")
    page = text.null_to_empty(page)
    parsed_df = df.withColumns(
        {"_outline": markup.tag_outline(page), "_title": markup.extract_raw_title(page)}
    )
    link_tag = "<a href>" if links_need_href else "<a "
    features = {
        "has_title": to_flag(title != ""),
        "title_length": F.length(text.strip(markup.decode_entities(title))),
        "has_iframe": to_flag(outline.contains("<iframe ")),
        "num_iframes": text.count_substring(outline, "<iframe "),
        "has_image": to_flag(outline.contains("<img ")),
        "has_link": to_flag(outline.contains(link_tag)),
        "num_links": text.count_substring(outline, link_tag),
        "num_images": text.count_substring(outline, "<img "),
        "num_scripts": text.count_substring(outline, "<script "),
        "has_javascript": to_flag(outline.contains("<script ")),
        "has_favicon": to_flag(outline.contains("<link icon>")),
        "num_a_tags": text.count_substring(outline, "<a "),
        "has_text_input": to_flag(outline.contains("<input text>")),
        "has_password_input": to_flag(outline.contains("<input password>")),
        "has_button": to_flag(outline.contains("<button ")),
        "has_submit": to_flag(
            text.contains_any(outline, [f"<{tag} submit>" for tag in submit_tags])
        ),
    }
    return append_features(parsed_df, features, df.columns)


def page_error_flag(page: Column) -> Column:
    """Return 1 if a single text node, comment or script contains any of the :data:`ERROR_PHRASES`, else 0."""
    return to_flag(markup.contains_any_phrase(page, ERROR_PHRASES))
