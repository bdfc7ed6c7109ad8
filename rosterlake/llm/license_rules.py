"""Known licence sentence patterns, and the rules that identify a licence from a sequence of them.

Sentence patterns are matched against normalised text: lowercased, with British "licence" replaced
by "license" and all punctuation collapsed to single spaces, except for dots in version numbers.
"""

from typing import NamedTuple

# Ordered from least to most restrictive. Unknown licences rank high because they need review.
CATEGORIES = (
    "none",
    "public_domain",
    "permissive",
    "weak_copyleft",
    "copyleft",
    "unknown",
    "restricted",
    "proprietary",
)


class LicenseRule(NamedTuple):
    """Maps ``sentences``, an ordered, space-separated sequence of sentence IDs, to a licence.

    A ``?`` suffix makes an ID optional, and a ``*`` suffix matches it zero or more times.
    """

    license: str
    category: str
    sentences: str


def _version_pattern(version: str) -> str:
    """Build a regex for the version after a licence name, e.g. "v3", "version 3.0" or "3"."""
    major, minor = version.split(".")
    minor_pattern = r"(?:\.0)?" if minor == "0" else rf"\.{minor}"
    return rf"(?: licenses?)*(?: version| v)? ?v?{major}{minor_pattern}(?![.\d])"


def _gnu_pattern(acronym: str, variant: str, version: str = "") -> str:
    name = f"(?:gnu )?(?:{acronym}|{variant}general public license(?: {acronym})?)"
    published_by = "(?: as published by the free software foundation)?(?: either)?"
    return name + (published_by + _version_pattern(version) if version else "")


def _creative_commons_pattern(*elements: str) -> str:
    long_forms = {
        "nc": "non ?commercial",
        "sa": "share ?alike",
        "nd": "no ?deriv[a-z]*",
    }
    required_elements = "".join(
        f" (?:{element}|{long_forms[element]})" for element in elements
    )
    any_element = "|".join([*long_forms, *long_forms.values()])
    family = "(?:cc|creative ?commons(?: org licenses)?) (?:by|attribution)"
    return rf"{family}{required_elements}(?! (?:{any_element})\b)"


# (SPDX identifier, category, name pattern) for each licence. Unversioned names come after their
# versioned variants.
_LICENSE_NAME_PATTERNS = (
    (
        "AGPL-3.0",
        "copyleft",
        _gnu_pattern("agpl", "affero ") + f"(?:{_version_pattern('3.0')})?",
    ),
    ("LGPL-3.0", "weak_copyleft", _gnu_pattern("lgpl", "lesser ", "3.0")),
    ("LGPL-2.1", "weak_copyleft", _gnu_pattern("lgpl", "lesser ", "2.1")),
    ("LGPL", "weak_copyleft", _gnu_pattern("lgpl", "(?:lesser|library) ")),
    ("GPL-3.0", "copyleft", _gnu_pattern("gpl", "", "3.0")),
    ("GPL-2.0", "copyleft", _gnu_pattern("gpl", "", "2.0")),
    ("GPL", "copyleft", _gnu_pattern("gpl", "")),
    ("GFDL", "copyleft", "gnu free documentation license|gfdl"),
    ("MPL-2.0", "weak_copyleft", "(?:mozilla public|mpl)" + _version_pattern("2.0")),
    ("EPL-2.0", "weak_copyleft", "(?:eclipse public|epl)" + _version_pattern("2.0")),
    ("EPL-1.0", "weak_copyleft", "(?:eclipse public|epl)" + _version_pattern("1.0")),
    ("Apache-2.0", "permissive", "apache(?: software)?" + _version_pattern("2.0")),
    ("MIT", "permissive", "mit|expat license"),
    (
        "BSD-3-Clause",
        "permissive",
        "bsd 3 clause|(?:3 clause|new|modified|revised) bsd",
    ),
    ("BSD-2-Clause", "permissive", "bsd 2 clause|(?:2 clause|simplified) bsd"),
    ("ISC", "permissive", "isc"),
    ("Zlib", "permissive", "zlib"),
    ("BSL-1.0", "permissive", "boost software license|bsl" + _version_pattern("1.0")),
    ("CC-BY-NC-ND", "restricted", _creative_commons_pattern("nc", "nd")),
    ("CC-BY-NC-SA", "restricted", _creative_commons_pattern("nc", "sa")),
    (
        "CC-BY-NC-4.0",
        "restricted",
        _creative_commons_pattern("nc") + _version_pattern("4.0"),
    ),
    ("CC-BY-NC", "restricted", _creative_commons_pattern("nc")),
    ("CC-BY-ND", "restricted", _creative_commons_pattern("nd")),
    (
        "CC-BY-SA-4.0",
        "copyleft",
        _creative_commons_pattern("sa") + _version_pattern("4.0"),
    ),
    ("CC-BY-SA", "copyleft", _creative_commons_pattern("sa")),
    ("CC-BY-4.0", "permissive", _creative_commons_pattern() + _version_pattern("4.0")),
    ("CC-BY", "permissive", _creative_commons_pattern()),
    ("CC0-1.0", "public_domain", "cc0|creative commons zero"),
    ("Unlicense", "public_domain", "unlicense"),
)

# The wording that precedes the first or second licence name in a licence grant.
_GRANT_PREFIX = (
    "(?:(?:licensed|released|distributed|published|available|provided|modify it|modify this"
    " document) under|subject to|governed by|spdx license identifier|^license)"
    "(?: the terms(?: and conditions)? of)?(?: either)?(?: [a-z0-9. ]{1,60} (?:or|and))??"
    "(?: the| an?)? "
)
GRANT_PATTERNS = {
    name: f"{_GRANT_PREFIX}(?:{pattern})" for name, _, pattern in _LICENSE_NAME_PATTERNS
}

# Negated statements such as "not licensed under" must not count as grants.
NEGATED_GRANT_PATTERN = (
    r"\b(?:not|never|no longer|isn t) (?:licensed|released|distributed|available) under"
)

# The opening phrases of sentences in the standard licence texts, keyed by sentence ID.
CLAUSE_PATTERNS = {
    "apache-title": r"apache license version 2\.0 january 2004",
    "apache-definition": "license shall mean the terms and conditions for use reproduction",
    "agpl3-title": "gnu affero general public license version 3 19 november 2007",
    "gpl3-title": "gnu general public license version 3 29 june 2007",
    "gpl2-title": "gnu general public license version 2 june 1991",
    "lgpl3-title": "gnu lesser general public license version 3 29 june 2007",
    "lgpl21-title": r"gnu lesser general public license version 2\.1 february 1999",
    "lgpl2-title": "gnu library general public license version 2 june 1991",
    "gfdl-title": r"^gnu free documentation license version 1\.\d",
    "gnu-verbatim": "everyone is permitted to copy and distribute verbatim copies of this license",
    "mpl-title": r"^mozilla public license version 2\.0",
    "mpl-definition": "contributes to the creation of or owns covered software",
    "cc0-title": r"^(?:creative commons legal code )?cc0 1\.0 universal",
    "all-rights-reserved": "all rights reserved|alle rechte vorbehalten"
    "|tous droits r[eé]serv[eé]s|todos los derechos reservados",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit-notice": "the above copyright notice and this permission notice shall be included",
    "isc-grant": "permission to use copy modify and(?: or)? distribute this software for any"
    " purpose with or without fee",
    "isc-notice": "the above copyright notice and this permission notice appear in all copies",
    "boost-grant": "permission is hereby granted free of charge to any person or organization",
    "boost-notice": "the copyright notices in the software and this entire statement",
    "zlib-grant": "permission is granted to anyone to use this software for any purpose",
    "zlib-origin": "the origin of this software must not be misrepresented",
    "zlib-altered": "altered source versions must be plainly marked as such",
    "bsd-grant": "redistribution and use in source and binary forms",
    "bsd-source": "redistributions of source code must retain",
    "bsd-binary": "redistributions in binary form must reproduce",
    "bsd-advertising": "all advertising materials mentioning features",
    "bsd-endorsement": "be used to endorse or promote products derived from this software",
    "unlicense-grant": "free and unencumbered software released into the public domain",
    "public-domain": "(?:is|are|placed|dedicated) (?:in|into|to) the public domain",
    "as-is": "software is provided(?: by [a-z ]{1,80})? as is",
}

# Keyword prefilter: sentences without any of these stems cannot be about licensing and are skipped.
LEGAL_TERMS = (
    "licens licenc gpl gfdl mpl- epl- bsd apache cc0 cc-by copyright reserv réserv vorbehalten"
    " permission redistribut software commons domain released"
).split() + ["cc by", "under mit"]

# An unrecognised legal sentence with this wording is reported as an unknown notice. A bare "the
# License" is excluded because it only refers back to a licence named earlier.
_UNDER = r"under(?! (?:the|this) license\b)"
UNKNOWN_NOTICE_PATTERN = (
    rf"\b(?:licensed {_UNDER}|spdx license identifier|(?:released|distributed|available) {_UNDER}"
    r"(?: [a-z0-9.]+){1,10}? license)\b"
)

_RESERVED = "all-rights-reserved?"
_BSD = f"{_RESERVED} bsd-grant bsd-source bsd-binary"


def _build_grant_rule(name: str, category: str) -> LicenseRule:
    """Build a grant rule. For a versioned name, it also consumes the redundant unversioned ID."""
    family = name.rpartition("-")[0] if name[-1].isdigit() else None
    return LicenseRule(
        name,
        category,
        f"{_RESERVED} {name}" + (f" {family}?" if family in GRANT_PATTERNS else ""),
    )


# Rules are applied in order, and each consumes the sentences it matches. Full licence texts mention
# works licensed under them, so "unknown*" keeps those from being reported as another licence.
RULES = (
    LicenseRule(
        "Apache-2.0",
        "permissive",
        f"{_RESERVED} apache-title apache-definition unknown*",
    ),
    LicenseRule("AGPL-3.0", "copyleft", "agpl3-title gnu-verbatim unknown*"),
    LicenseRule("GPL-3.0", "copyleft", "gpl3-title gnu-verbatim unknown*"),
    LicenseRule("GPL-2.0", "copyleft", "gpl2-title gnu-verbatim unknown*"),
    LicenseRule("LGPL-3.0", "weak_copyleft", "lgpl3-title gnu-verbatim unknown*"),
    LicenseRule("LGPL-2.1", "weak_copyleft", "lgpl21-title gnu-verbatim unknown*"),
    LicenseRule("LGPL-2.0", "weak_copyleft", "lgpl2-title gnu-verbatim unknown* LGPL?"),
    LicenseRule("GFDL", "copyleft", "gfdl-title gnu-verbatim unknown*"),
    LicenseRule("MPL-2.0", "weak_copyleft", "mpl-title mpl-definition unknown*"),
    LicenseRule("CC0-1.0", "public_domain", "cc0-title"),
    LicenseRule(
        "BSD-4-Clause", "permissive", f"{_BSD} bsd-advertising bsd-endorsement as-is?"
    ),
    LicenseRule("BSD-3-Clause", "permissive", f"{_BSD} bsd-endorsement as-is?"),
    LicenseRule("BSD-2-Clause", "permissive", f"{_BSD} as-is?"),
    LicenseRule("MIT", "permissive", f"{_RESERVED} mit-grant mit-notice as-is?"),
    LicenseRule("MIT-0", "permissive", f"{_RESERVED} mit-grant as-is"),
    LicenseRule("ISC", "permissive", f"{_RESERVED} isc-grant isc-notice as-is?"),
    LicenseRule("0BSD", "permissive", f"{_RESERVED} isc-grant as-is?"),
    LicenseRule(
        "BSL-1.0", "permissive", f"{_RESERVED} boost-grant boost-notice as-is?"
    ),
    LicenseRule(
        "Zlib", "permissive", f"{_RESERVED} as-is? zlib-grant zlib-origin zlib-altered"
    ),
    LicenseRule("Unlicense", "public_domain", "unlicense-grant"),
    *(
        _build_grant_rule(name, category)
        for name, category, _ in _LICENSE_NAME_PATTERNS
    ),
    LicenseRule("Public-Domain", "public_domain", "public-domain"),
    LicenseRule("All-Rights-Reserved", "proprietary", "all-rights-reserved"),
    *(
        LicenseRule("Unknown", "unknown", unmatched_id)
        for unmatched_id in ("unknown", "mit-grant", "bsd-grant")
    ),
)
