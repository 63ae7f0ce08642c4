"""Sentence patterns for license detection, and the ordered rules that map them to licenses.

Patterns apply to normalized sentences: lowercase, single spaces between words, no punctuation except the dots in
version numbers, and "licence" spelled "license". Phrases come from the license texts and their standard notices.
"""

from typing import NamedTuple

# Ordered from least to most restrictive.
CATEGORIES = (
    "public-domain",
    "permissive",
    "copyleft",
    "unknown",
    "restricted",
    "proprietary",
)

_GRANT = (
    r"(?:\b(?:licensed|released|distributed|available|published|provided|offered|shared|covered|governed) "
    r"(?:\w+ ){0,3}?(?:under|by)|\bsubject to|\bunder the terms|^license|\bspdx license identifier)\b.{0,80}?\b"
)
_VERSION = (
    r"(?: as published by the free software foundation)?(?: either)? ?(?:version |v ?)?"
)
_GPL = r"(?:gnu general public license|gpl)" + _VERSION
_LGPL = r"(?:(?:lesser|library) general public license|lgpl)" + _VERSION
_CC_BY = r"(?:cc by|creative commons attribution)"
_NC = r" (?:nc|non ?commercial)"
_SA = r" (?:sa|share ?alike)"
_ND = r" (?:nd|no ?deriv\w*)"

# Licenses that a single sentence can grant by name, mapped to (name pattern, category).
NAMED_LICENSES = {
    "MIT": (r"(?:mit|expat)(?: style)?(?= license| or | and |$)", "permissive"),
    "ISC": (r"isc(?= license| or | and |$)", "permissive"),
    "Apache-2.0": (
        r"apache(?: software)?(?: license)? (?:version |v ?)?2",
        "permissive",
    ),
    "BSD-2-Clause": (r"(?:bsd 2 clause|(?:2 clause|simplified) bsd)", "permissive"),
    "BSD-3-Clause": (
        r"(?:bsd 3 clause|(?:3 clause|new|modified|revised) bsd)",
        "permissive",
    ),
    "BSL-1.0": (r"(?:boost software license|bsl 1)", "permissive"),
    "Zlib": (r"zlib(?= license|$)", "permissive"),
    "GPL-2.0": (_GPL + "2", "copyleft"),
    "GPL-3.0": (_GPL + "3", "copyleft"),
    "LGPL-2.1": (_LGPL + r"2\.1", "copyleft"),
    "LGPL-3.0": (_LGPL + "3", "copyleft"),
    "AGPL-3.0": (r"(?:affero general public license|agpl)", "copyleft"),
    "GFDL": (r"(?:gnu free documentation license|gfdl)", "copyleft"),
    "MPL-2.0": (r"(?:mozilla public license|mpl) (?:version |v ?)?2", "copyleft"),
    "EPL": (r"(?:eclipse public license|epl\b)", "copyleft"),
    "CC0-1.0": (r"(?:cc0|creative commons zero)", "public-domain"),
    "Unlicense": (r"unlicense\b", "public-domain"),
    "CC-BY": (rf"{_CC_BY}\b(?!(?:{_NC}|{_SA}|{_ND})\b)", "permissive"),
    "CC-BY-SA": (rf"{_CC_BY}{_SA}\b", "copyleft"),
    "CC-BY-ND": (rf"{_CC_BY}{_ND}\b", "restricted"),
    "CC-BY-NC": (rf"{_CC_BY}{_NC}\b(?!(?:{_SA}|{_ND})\b)", "restricted"),
    "CC-BY-NC-SA": (rf"{_CC_BY}{_NC}{_SA}\b", "restricted"),
    "CC-BY-NC-ND": (rf"{_CC_BY}{_NC}{_ND}\b", "restricted"),
}

_CLAUSE_PATTERNS = {
    "copyright": r"^copyright (?:c )?[0-9]{4}",
    "all-rights": r"\ball rights reserved\b",
    "mit-grant": r"permission is hereby granted free of charge to any person obtaining a copy",
    "mit-notice": r"copyright notice and this permission notice (?:.{0,40} )?shall be included in all copies",
    "isc-grant": r"permission to use copy modify and(?: or)? distribute this software for any purpose with or without",
    "bsd-grant": r"redistribution and use in source and binary forms with or without modification are permitted",
    "bsd-source": r"redistributions of source code must retain the (?:above )?copyright notice",
    "bsd-binary": r"redistributions in binary form must reproduce the (?:above )?copyright notice",
    "bsd-advertising": r"all advertising materials mentioning features or use of this software must display",
    "bsd-endorsement": r"be used to endorse or promote products derived from this software",
    "zlib-grant": r"permission is granted to anyone to use this software for any purpose including commercial",
    "zlib-origin": r"the origin of this software must not be misrepresented",
    "unlicense-release": r"this is free and unencumbered software released into the public domain",
    "unlicense-grant": r"anyone is free to copy modify publish use compile sell or distribute this software",
    "apache-title": r"apache license version 2\.0 january 2004",
    "apache-terms": r"terms and conditions for use reproduction and distribution",
    "gpl2-title": r"gnu general public license version 2 june 1991",
    "gpl3-title": r"gnu general public license version 3 29 june 2007",
    "gpl-verbatim": r"everyone is permitted to copy and distribute verbatim copies of this license document",
    "as-is": r"software is provided (?:by .{0,80} )?as is\b",
}
# A sentence that matches several patterns gets its IDs in this order.
SENTENCE_PATTERNS = _CLAUSE_PATTERNS | {
    f"grants-{name}": _GRANT + pattern for name, (pattern, _) in NAMED_LICENSES.items()
}

# A negated sentence is not a grant, even if it names a license.
NEGATED_GRANT = r"\b(?:not|never|no longer|n t) (?:be |been )?(?:licensed|released|distributed|available|published|covered)\b"
# Generic licensing language. A sentence that matches this but no known pattern needs manual review.
OTHER_TERMS = r"\blicensed under\b|\b(?:released|distributed|available) under .{0,60}\blicense\b|\bspdx license\b"
# ANY_TERMS combines SENTENCE_PATTERNS and OTHER_TERMS into one regex that is only tried at the start of a word.
_ANY_NAME = "|".join(pattern for pattern, _ in NAMED_LICENSES.values())
ANY_TERMS = (
    "(?<![^ ])(?:"
    + "|".join([*_CLAUSE_PATTERNS.values(), f"{_GRANT}(?:{_ANY_NAME})", OTHER_TERMS])
    + ")"
)
# Prefilter on raw text: without one of these word prefixes, nothing above can match, so sentence splitting is skipped.
KEYWORDS = (
    r"(?i)(?<![a-z])(?:(?:un)?licen[sc]|reserved|permi|unencumbered|[al]?gpl|gfdl|[em]pl|bs[dl]|apache|commons|cc"
    r"|copyright|software|reproduction|(?:mit|expat|isc|zlib)(?![a-z]))"
)


class LicenseRule(NamedTuple):
    """Matches a license when ``sentences`` appear in order, with at most ``slack`` other sentences in each gap."""

    license: str
    category: str
    sentences: tuple[str, ...]
    slack: int = 1


_BSD = ("bsd-grant", "bsd-source", "bsd-binary")

# Each rule consumes the sentences it matches, so more specific rules must come first.
RULES = (
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        (*_BSD, "bsd-advertising", "bsd-endorsement"),
        slack=2,
    ),
    LicenseRule("BSD-3-Clause", "permissive", (*_BSD, "bsd-endorsement")),
    LicenseRule("BSD-2-Clause", "permissive", _BSD),
    LicenseRule("MIT", "permissive", ("mit-grant", "mit-notice")),
    LicenseRule("MIT-0", "permissive", ("mit-grant", "as-is"), slack=0),
    LicenseRule("ISC", "permissive", ("isc-grant", "as-is")),
    LicenseRule("Zlib", "permissive", ("zlib-grant", "zlib-origin")),
    LicenseRule("Unlicense", "public-domain", ("unlicense-release", "unlicense-grant")),
    LicenseRule("Apache-2.0", "permissive", ("apache-title", "apache-terms")),
    LicenseRule("GPL-2.0", "copyleft", ("gpl2-title", "gpl-verbatim"), slack=3),
    LicenseRule("GPL-3.0", "copyleft", ("gpl3-title", "gpl-verbatim"), slack=3),
    *[
        LicenseRule(name, category, (f"grants-{name}",))
        for name, (_, category) in NAMED_LICENSES.items()
    ],
)
