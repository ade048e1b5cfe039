"""Operators that convert a web crawl into training data for language models.

Most take a DataFrame with integer ``doc_id`` and string ``text`` columns. Nothing else in linksieve depends on them.
"""
