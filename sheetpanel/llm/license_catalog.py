"""Sentence patterns for license notices, and rules that map sentence sequences to licenses."""

from typing import NamedTuple


class LicenseRule(NamedTuple):
    """A license matching rule. `sentences` lists sentence IDs in order; a trailing `?` marks an ID as optional."""

    license: str
    terms: str
    sentences: str


# License categories, from least to most restrictive.
TERMS = (
    "public-domain",
    "permissive",
    "copyleft",
    "no-derivatives",
    "non-commercial",
    "proprietary",
)

# A lowercased sentence must contain one of these keywords to count as part of a notice.
LEGAL_KEYWORDS = (
    "licen",
    "copyright",
    "©",
    "rights",
    "warrant",
    "is provided",
    "redistribut",
    "permission",
    "public domain",
    "free software",
    "creative commons",
    "creativecommons",
    "cc by",
    "cc-by",
    "cc0",
    "gpl",
)

# Spelling normalizations, applied in order after a sentence is reduced to lowercase words and numbers.
SPELLING_REPLACEMENTS = {
    r"licenc(e|ing)": r"licens$1",
    r"\b(gnu )?affero (general public license|gpl)": "agpl",
    r"\b(gnu )?(lesser|library) (general public license|gpl)": "lgpl",
    r"\b(gnu )?general public license|\bgnu gpl": "gpl",
    r"\bmozilla public license": "mpl",
    r"\beclipse public license": "epl",
    r"\bcreative ?commons( org licenses)?": "cc",
    r"\battribution\b": "by",
    r"\bnon ?commercial\b": "nc",
    r"\bshare ?alike\b": "sa",
    r"\bno ?deriv(s|atives|ative works)\b": "nd",
    r"(?:\b|(?<=gpl))(?:version|v) ?([0-9])": " $1",
    " +": " ",
}

_LICENSED_UNDER_PATTERN = (
    r"(?:(?<!not |never |no longer )\b(?:licensed|released|distributed|available|published|provided|modify it) under"
    r"|\b(?:governed by|subject to)|^license|\bspdx license identifier)(?: the terms of)?(?: the| an?)?(?: gnu)? "
)
_PUBLISHED_BY_PATTERN = (
    "(?: [al]?gpl)?(?: as published by the free software foundation)?(?: either)?"
)

# Licenses that a single sentence can grant by name: (SPDX ID, category, regex for the normalized name).
# When names share a prefix, the more specific one must come first.
_NAMED_LICENSES = (
    ("Apache-2.0", "permissive", "apache(?: software)?(?: license)? 2"),
    ("MIT", "permissive", "(?:mit|expat)"),
    ("ISC", "permissive", "isc"),
    (
        "BSD-3-Clause",
        "permissive",
        "(?:bsd 3 clause|(?:3 clause|new|modified|revised) bsd)",
    ),
    ("BSD-2-Clause", "permissive", "(?:bsd 2 clause|(?:2 clause|simplified) bsd)"),
    ("BSL-1.0", "permissive", "(?:boost software license|bsl) 1"),
    ("AGPL-3.0", "copyleft", f"agpl{_PUBLISHED_BY_PATTERN} 3"),
    ("LGPL-3.0", "copyleft", f"lgpl{_PUBLISHED_BY_PATTERN} 3"),
    ("LGPL-2.1", "copyleft", f"lgpl{_PUBLISHED_BY_PATTERN} 2 1"),
    ("GPL-3.0", "copyleft", f"gpl{_PUBLISHED_BY_PATTERN} 3"),
    ("GPL-2.0", "copyleft", f"gpl{_PUBLISHED_BY_PATTERN} 2"),
    ("GPL-1.0-or-later", "copyleft", "gpl"),
    ("MPL-2.0", "copyleft", "mpl 2"),
    ("EPL-2.0", "copyleft", "epl 2"),
    *(
        (
            f"CC-{variant}-{version}.0",
            terms,
            f"cc {variant.lower().replace('-', ' ')}(?: license)? {version} 0",
        )
        for variant, terms in (
            ("BY", "permissive"),
            ("BY-SA", "copyleft"),
            ("BY-ND", "no-derivatives"),
            ("BY-NC", "non-commercial"),
            ("BY-NC-SA", "non-commercial"),
            ("BY-NC-ND", "non-commercial"),
        )
        for version in (3, 4)
    ),
    ("CC0-1.0", "public-domain", "(?:cc )?(?:cc0|cc zero)"),
    ("Unlicense", "public-domain", "unlicense"),
)

# Sentence IDs and their regexes, matched against normalized text. The first match takes precedence.
SENTENCE_PATTERNS = {
    **{
        f"under:{name}": rf"{_LICENSED_UNDER_PATTERN}{pattern}\b"
        for name, _, pattern in _NAMED_LICENSES
    },
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit-notice": "the above copyright notice and this permission notice shall be included",
    "isc-grant": "permission to use copy modify and(?: or)? distribute this software for any purpose with or without",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted",
    "bsd-source": "redistributions of source code must retain",
    "bsd-binary": "redistributions in binary form must reproduce",
    "bsd-no-endorsement": "used to endorse or promote products derived from this software",
    "as-is": r"\bis provided(?: by .{1,120})? as is\b",
    "unlicense-grant": "this is free and unencumbered software released into the public domain",
    "public-domain": r"(?<!not )\b(?:is|are|placed|dedicated|released) (?:in|into|to) the public domain",
    "rights-reserved": r"\ball rights reserved\b",
    "copyright": r"^copyright (?:c |copyright )?[0-9]{4}\b",
}

# Rules are applied in order, and each consumes the sentences it matches.
RULES = (
    LicenseRule(
        "BSD-3-Clause",
        "permissive",
        "rights-reserved? bsd-grant bsd-source bsd-binary bsd-no-endorsement as-is?",
    ),
    LicenseRule(
        "BSD-2-Clause",
        "permissive",
        "rights-reserved? bsd-grant bsd-source bsd-binary as-is?",
    ),
    LicenseRule("MIT", "permissive", "rights-reserved? mit-grant mit-notice as-is?"),
    LicenseRule("ISC", "permissive", "rights-reserved? isc-grant as-is?"),
    LicenseRule("Unlicense", "public-domain", "unlicense-grant"),
    *(
        LicenseRule(name, terms, f"copyright rights-reserved under:{name}")
        for name, terms, _ in _NAMED_LICENSES
    ),
    *(LicenseRule(name, terms, f"under:{name}") for name, terms, _ in _NAMED_LICENSES),
    LicenseRule("LicenseRef-Public-Domain", "public-domain", "public-domain"),
    LicenseRule("LicenseRef-All-Rights-Reserved", "proprietary", "rights-reserved"),
)
