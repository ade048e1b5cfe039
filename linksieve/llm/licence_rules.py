"""Patterns for known licence sentences and notices, and the rules that map sequences of them to licences."""

from __future__ import annotations

from typing import NamedTuple


class SentencePattern(NamedTuple):
    """A regex to search for in a normalised sentence, and its identifier, where ``$1`` is the first capture group.

    A normalised sentence consists of lower-case words and version numbers separated by single spaces, with 'licence'
    spelled 'license'.
    """

    identifier: str
    pattern: str


class ClausePattern(NamedTuple):
    """Like :class:`SentencePattern`, but labels only the matched span, so one sentence can match several clauses.

    For ambiguous licence names, set ``context``: the clause then applies only if the sentence also matches that regex.
    """

    identifier: str
    pattern: str
    context: str = ""


class LicenceRule(NamedTuple):
    """A regex over space-terminated sentence identifiers, and the SPDX identifier of the licence it detects."""

    licence: str
    pattern: str


# A sentence containing any of these terms is treated as a legal sentence, even if no pattern matches it.
LEGAL_TERMS = (
    "licen",
    "copyright",
    "©",
    "rights reserved",
    "permission",
    "redistribut",
    "warrant",
    "liable",
    "public domain",
    "creative commons",
    "creativecommons",
    "advertising materials",
    "released under",
    "distributed under",
    "available under",
    "cc by",
    "cc-by",
    "cc0",
)

_GRANT_VERBS = (
    "licensed",
    "released",
    "distributed",
    "available",
    "published",
    "provided",
    "covered",
    "governed",
)

# Every match of SENTENCE_PATTERNS or CLAUSE_PATTERNS contains a legal term or a word starting with one of these.
# They also occur in ordinary prose, so they serve only as a prefilter for the patterns.
CUE_WORDS = (
    *_GRANT_VERBS,
    *(
        "apache",
        "bsd",
        "gnu",
        "gpl",
        "agpl",
        "lgpl",
        "gfdl",
        "mpl",
        "epl",
        "eupl",
        "cddl",
        "odbl",
        "cc",
    ),
    *("advertising", "commons", "domain", "endorse", "foundation", "mmc", "reserved"),
)

_GRANT = rf"(?:(?:{'|'.join(_GRANT_VERBS)}) (?:\w+ ){{0,3}}?under|(?:covered|governed) (?:\w+ ){{0,3}}?by)"
_GRANTING = rf"(?:{_GRANT}|licenses?)\b"
_NEGATION = r"(?:not|never|no longer|cannot|[a-z]+n t)"
# The scope of a negation extends to the next word that starts a new clause.
_REST_OF_CLAUSE = (
    r"(?: (?!(?:but|instead|rather|except|while|whereas|however|is|are)\b)[\w.]+)*+"
)
# A matched clause is replaced by a marker starting with '<', and later patterns must not match across it.
_OR_LATER_LOOKAHEAD = r"(?=[^<]{0,120}(?:or later|any later version))"

_GNU_FAMILIES = {
    "agpl": r"(?:affero general public license|agpl)",
    "lgpl": r"(?:(?:lesser|library) general public license|lgpl)",
    "gpl": r"(?:general public license|gpl)",
    "gfdl": r"(?:free documentation license|gfdl)",
}

# Phrases in which the full text of one licence mentions another without granting it.
_CROSS_REFERENCES = (
    "ordinary (?:gnu )?general public license",
    "some other free software foundation software",
    "link or combine any covered work",
    "means either the gnu general public license",
    "cc by sa means",
    "operator of an mmc site",
    "gpl compatible licenses",
    "material that was previously distributed under",
)

# SPDX identifier prefix to title regex, for licences that are detected by title and version.
_LICENCE_TITLES = {
    "MPL": "mozilla public license|mpl",
    "EPL": "eclipse public license|epl",
    "EUPL": "european union public license|eupl",
    "CDDL": "common development and distribution license|cddl",
    "ODbL": "open database license|odbl",
    "OFL": "open font license",
    "Artistic": "artistic license",
    "BSL": "boost software license",
    "BUSL": "business source license",
}

_CC_ELEMENTS = {
    "by": r"(?:by|attribution)",
    "nc": r"(?:nc|non ?commercial)",
    "sa": r"(?:sa|share ?alike)",
    "nd": r"(?:nd|no ?deriv\w*(?: works)?)",
}
_CC_KINDS = ("by-nc-sa", "by-nc-nd", "by-nc", "by-sa", "by-nd", "by")
_CC_SPELLED_OUT = "(?:creative commons|creativecommons org licenses)"
_CC_PREFIX = f"(?:cc|{_CC_SPELLED_OUT})"
_APACHE = "apache (?:software )?(?:license )?(?:version |v ?)?"


def _build_gnu_clauses(family: str, title: str) -> list[ClausePattern]:
    version_pattern = rf"{title}(?: ?v ?| |[^<]{{0,120}}? version )([123](?:\.\d)?)\b"
    return [
        ClausePattern(f"{family}-later:$1", version_pattern + _OR_LATER_LOOKAHEAD),
        ClausePattern(f"{family}-only:$1", version_pattern),
        ClausePattern(
            f"{family}-any",
            rf"{title}\b",
            rf"(?:{_GRANT}|(?:is|are) under|terms of) .{{0,40}}\b{title}\b",
        ),
    ]


def _build_gnu_rules(family: str) -> list[LicenceRule]:
    """Build the rules for one GNU licence family.

    The full-text rules come first so that they consume the trailing sample notice, which is not a licence grant.
    """
    spdx_prefix = family.upper()
    disclaimers = "(?:gnu-warranty |gnu-details |gnu-copy )*+"
    terms = rf"(?:(?:unknown|copyright|denial|cross-reference|{family}-any|{family}-only:\1) )*+"
    full_text = rf"(?:copyright |unknown )*+gnu-verbatim {terms}(?:gnu-sample {terms}{family}-later:\1 )?"
    variants = (
        ("only", "only", full_text),
        ("later", "or-later", disclaimers),
        ("only", "only", disclaimers),
    )
    versioned_rules = [
        LicenceRule(
            f"{spdx_prefix}-{spdx_version}-{suffix}",
            f"{family}-{scope}:({version_pattern}) {tail_pattern}",
        )
        for scope, suffix, tail_pattern in variants
        for spdx_version, version_pattern in (("$1", r"\d\.\d"), ("$1.0", r"\d"))
    ]
    return [*versioned_rules, LicenceRule(spdx_prefix, f"{family}-any {disclaimers}")]


def _build_cc_clause(
    kind: str, prefix: str = _CC_PREFIX, context: str = ""
) -> ClausePattern:
    elements = " ".join(_CC_ELEMENTS[element] for element in kind.split("-"))
    return ClausePattern(
        f"cc-{kind}:$1",
        rf"{prefix} {elements}\b(?: license)?(?: version)?(?: v?(\d\.\d))?",
        context,
    )


# The first matching pattern determines a sentence's identifier.
SENTENCE_PATTERNS = (
    SentencePattern("cross-reference", f"(?:{'|'.join(_CROSS_REFERENCES)})"),
    SentencePattern(
        "mit-grant",
        r"permission is hereby granted free of charge to any person obtaining a copy",
    ),
    SentencePattern(
        "mit-condition",
        r"above copyright notice and this permission notice .{0,40}shall be included",
    ),
    SentencePattern(
        "mit-warranty", r"software is provided as is without warranty of any kind"
    ),
    SentencePattern(
        "isc-grant",
        r"permission to use copy modify and (?:or )?distribute this software .{0,120}provided that",
    ),
    SentencePattern(
        "zero-bsd-grant",
        r"permission to use copy modify and (?:or )?distribute this software for any purpose",
    ),
    SentencePattern(
        "isc-warranty",
        r"software is provided as is and .{0,60}disclaims? all warranties",
    ),
    SentencePattern("bsd-grant", r"redistribution and use in source and binary forms"),
    SentencePattern("bsd-source", r"redistributions of source code must retain"),
    SentencePattern("bsd-binary", r"redistributions in binary form must reproduce"),
    SentencePattern(
        "bsd-advertising", r"all advertising materials mentioning features"
    ),
    SentencePattern("bsd-endorsement", r"be used to endorse or promote products"),
    SentencePattern(
        "bsd-warranty", r"software is provided by .{0,120}as is and any express"
    ),
    SentencePattern(
        "zlib-warranty",
        r"software is provided as is without any express or implied warranty",
    ),
    SentencePattern(
        "zlib-grant",
        r"permission is granted to anyone to use this software for any purpose",
    ),
    SentencePattern("no-liability", r"in no event (?:shall|will) .{0,120}liable"),
    SentencePattern(
        "unlicense-grant",
        r"free and unencumbered software released into the public domain",
    ),
    SentencePattern(
        "apache-compliance",
        r"may not use this file except in compliance with the license",
    ),
    SentencePattern("apache-copy", r"may obtain a copy of the license"),
    SentencePattern(
        "apache-warranty",
        r"distributed under the license is distributed on an as is basis",
    ),
    SentencePattern(
        "apache-details", r"see the license for the specific language governing"
    ),
    SentencePattern(
        "gnu-verbatim",
        r"everyone is permitted to copy and distribute verbatim copies of this license",
    ),
    SentencePattern(
        "gnu-sample",
        r"(?:at least the copyright line and a pointer|license notices just after the title page)",
    ),
    SentencePattern(
        "gnu-warranty", r"in the hope that it will be useful but without any warranty"
    ),
    SentencePattern("gnu-details", r"see the gnu .{0,40}license for more details"),
    SentencePattern("gnu-copy", r"should have received a copy of the gnu"),
    SentencePattern(
        "artistic:1.0",
        r"such that the copyright holder maintains some semblance of artistic control",
    ),
    SentencePattern(
        "psf-title", r"python software foundation license (?:version |v ?)?2\b"
    ),
)

# Applied in order to sentences that match no sentence pattern. Each clause consumes the text it matches.
CLAUSE_PATTERNS = (
    ClausePattern("denial", rf"{_NEGATION} (?:be |been )?{_GRANT}{_REST_OF_CLAUSE}"),
    ClausePattern("denial", rf"{_NEGATION} under{_REST_OF_CLAUSE}", _GRANTING),
    # Any other version number refers to the Apache web server, not the licence.
    ClausePattern("apache:$1", rf"{_APACHE}(1\.[01]|2\.0)\b(?!\.[1-9])", _GRANTING),
    ClausePattern("apache:2.0", rf"{_APACHE}2\b(?!\.\d)", _GRANTING),
    *(
        ClausePattern(
            f"{name.lower()}:$1", rf"(?:{title}) (?:version |v ?)?([12]\.\d)\b"
        )
        for name, title in _LICENCE_TITLES.items()
    ),
    *map(_build_cc_clause, _CC_KINDS[:-1]),
    _build_cc_clause("by", _CC_SPELLED_OUT),
    _build_cc_clause("by", "cc", rf"(?:{_GRANTING}|cc by v?[1-4]\.[05]\b)"),
    ClausePattern(
        "cc-zero",
        r"(?:cc0|creative commons zero|creativecommons org publicdomain zero)\b",
    ),
    ClausePattern("mit-notice", r"(?:mit licensed?|license mit)\b"),
    ClausePattern(
        "mit-notice", r"under (?:the terms of )?(?:the |an )?mit\b", _GRANTING
    ),
    ClausePattern("isc-notice", r"(?:isc licensed?|license isc)\b"),
    ClausePattern("bsd-notice:$1", r"bsd ([234]) clause"),
    ClausePattern("bsd-notice:$1", r"([234]) clause bsd"),
    ClausePattern(
        "bsd-any", r"(?:under|by) (?:the terms of )?(?:the |a )?bsd\b", _GRANTING
    ),
    *(
        clause
        for family, title in _GNU_FAMILIES.items()
        for clause in _build_gnu_clauses(family, title)
    ),
    ClausePattern(
        "public-domain",
        r"(?:is in|released into|dedicated to|placed in) the public domain",
    ),
    ClausePattern("rights-reserved", r"all rights reserved"),
    ClausePattern("copyright", r"copyright (?:c |copyright )?\d{4}"),
)

# Rules are applied in order, and each consumes the sentence identifiers it matches.
RULES = (
    LicenceRule("$1", r"spdx:(\S+) "),
    LicenceRule(
        "BSD-4-Clause",
        "bsd-grant bsd-source bsd-binary bsd-advertising bsd-endorsement ",
    ),
    LicenceRule("BSD-3-Clause", "bsd-grant bsd-source bsd-binary bsd-endorsement "),
    LicenceRule("BSD-2-Clause", "bsd-grant bsd-source bsd-binary "),
    LicenceRule("BSD-$1-Clause", r"bsd-notice:(\d) "),
    LicenceRule("BSD", "bsd-any "),
    LicenceRule("MIT", "mit-grant mit-condition (?:mit-warranty )?"),
    LicenceRule("MIT-0", "mit-grant mit-warranty "),
    LicenceRule("MIT", "mit-notice "),
    LicenceRule("ISC", "(?:isc-grant isc-warranty |isc-notice )"),
    LicenceRule("0BSD", "zero-bsd-grant isc-warranty "),
    LicenceRule("Zlib", "zlib-warranty (?:no-liability )?zlib-grant "),
    LicenceRule("Unlicense", "unlicense-grant "),
    LicenceRule(
        "Apache-$1",
        r"apache:(\S+) (?:apache-compliance |apache-copy |apache-warranty |apache-details )*+",
    ),
    *(rule for family in _GNU_FAMILIES for rule in _build_gnu_rules(family)),
    *(LicenceRule(f"{name}-$1", rf"{name.lower()}:(\S+) ") for name in _LICENCE_TITLES),
    LicenceRule("PSF-2.0", "psf-title "),
    *(LicenceRule(f"CC-{kind.upper()}-$1", rf"cc-{kind}:(\S+) ") for kind in _CC_KINDS),
    *(LicenceRule(f"CC-{kind.upper()}", f"cc-{kind}: ") for kind in _CC_KINDS),
    LicenceRule("CC0-1.0", "cc-zero "),
    LicenceRule("LicenseRef-Public-Domain", "public-domain "),
)

# Many licences begin with 'All rights reserved', so it is reported only when no other rule matches.
FALLBACK_RULES = (LicenceRule("LicenseRef-All-Rights-Reserved", "rights-reserved "),)

UNKNOWN = "unknown"

# Category to regex over SPDX identifiers, from most to least restrictive. Unmatched identifiers are unknown.
CATEGORIES = {
    "proprietary": r"All-Rights-Reserved|BUSL|(?i:proprietary)",
    "non_commercial": r"CC-BY-NC",
    "no_derivatives": r"CC-BY-ND",
    "copyleft": r"GPL|GFDL|MPL|EPL|EUPL|CDDL|ODbL|OFL|CC-BY-SA",
    UNKNOWN: None,
    "permissive": r"^(?:MIT|0?BSD|ISC|Zlib|Apache|Artistic|BSL|PSF|CC-BY)\b",
    "public_domain": r"^(?:CC0|Unlicense|LicenseRef-Public-Domain)\b",
}
