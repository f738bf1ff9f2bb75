"""Sentence patterns and matching rules for the licence scanner.

Patterns are Java regular expressions applied to a normalised sentence: lowercase words and version
numbers, each surrounded by single spaces, with "licence" spelled "license". The phrases come from
the licences' public texts and notices, and licences are named by their SPDX identifiers.
"""

from typing import NamedTuple

# Ordered from least to most restrictive.
CATEGORIES = (
    "public-domain",
    "permissive",
    "copyleft",
    "no-derivatives",
    "non-commercial",
    "unknown",
    "proprietary",
)

# Prefilter: a sentence with none of these keywords is treated as unrelated to licensing.
KEYWORDS = (
    "licen",
    "copyright",
    "reserved",
    "permission",
    "distribut",
    "warrant",
    "software",
    "domain",
    "commons",
    "under",
)


class Rule(NamedTuple):
    """Maps a sequence of consecutive sentences to a licence.

    ``sentences`` holds space-separated sentence ids. A ``fallback`` rule applies only to documents
    that no earlier rule has matched.
    """

    licence: str
    category: str
    sentences: str
    fallback: bool = False


class Rulebook(NamedTuple):
    """Sentence patterns keyed by id, ordered rules and prefilter keywords.

    A sentence that matches several patterns gets all of their ids, in definition order.
    """

    sentences: dict[str, str]
    rules: list[Rule]
    keywords: tuple[str, ...] = KEYWORDS


_NOT_NEGATED = "(?<! not)(?<! not be)(?<! never)(?<! no longer)(?<!n t)"
_GRANT = (
    f"(?:{_NOT_NEGATED} (?:(?:licensed|released|distributed|available|published|provided|offered)"
    "(?: to you)? under|governed by|subject to the terms of|modify it under"
    "|licenses this file to you under)| spdx license identifier|^ license)"
)
_VERSION = "(?:version |v ?)?"
_OR_LATER = r"(?:\+| .{0,50}?later )"

_CLAUSES = {
    "Copyright": r" copyright (?:c )?\d{4} ",
    "AllRightsReserved": " all rights reserved ",
    "MitGrant": " permission is hereby granted free of charge to any person obtaining a copy ",
    "MitNotice": " above copyright notice and this permission notice .{0,40}shall be included ",
    "BoostGrant": " permission is hereby granted free of charge to any person or organization ",
    "BoostNotice": " the copyright notices in the software and this entire statement ",
    "IscGrant": " permission to use copy modify and (?:or )?distribute this software for any ",
    "IscNotice": " provided that the above copyright notice and this permission notice appear ",
    "BsdGrant": " redistribution and use in source and binary forms with or without modification ",
    "BsdSource": " redistributions of source code must retain the above copyright notice ",
    "BsdBinary": " redistributions in binary form must reproduce the above copyright notice ",
    "BsdAdvertising": " all advertising materials mentioning features or use of this software ",
    "BsdEndorsement": " be used to endorse or promote products derived from this software ",
    "ZlibGrant": " permission is granted to anyone to use this software for any purpose ",
    "ZlibOrigin": " the origin of this software must not be misrepresented ",
    "UnlicenseRelease": " free and unencumbered software released into the public domain ",
    "UnlicenseGrant": " anyone is free to copy modify publish use compile sell or distribute ",
    "PublicDomain": f"{_NOT_NEGATED}(?<! unencumbered software) "
    "(?:released into|dedicated to|placed in|is in) the public domain ",
    "AsIs": " (?:software|program|work) is provided .{0,60}as is ",
}

# Longer sequences come before their prefixes.
_FULL_TEXT_RULES = [
    Rule(
        "BSD-4-Clause",
        "permissive",
        "BsdGrant BsdSource BsdBinary BsdAdvertising BsdEndorsement",
    ),
    Rule("BSD-3-Clause", "permissive", "BsdGrant BsdSource BsdBinary BsdEndorsement"),
    Rule("BSD-2-Clause", "permissive", "BsdGrant BsdSource BsdBinary AsIs"),
    Rule("MIT", "permissive", "MitGrant MitNotice"),
    Rule("MIT-0", "permissive", "MitGrant AsIs"),
    Rule("BSL-1.0", "permissive", "BoostGrant BoostNotice"),
    Rule("ISC", "permissive", "IscGrant IscNotice"),
    Rule("0BSD", "permissive", "IscGrant AsIs"),
    Rule("Zlib", "permissive", "ZlibGrant ZlibOrigin"),
    Rule("Unlicense", "public-domain", "UnlicenseRelease UnlicenseGrant"),
]

_FALLBACK_RULES = [
    *(
        Rule("LicenseRef-Unknown", "unknown", sentence_id, fallback=True)
        for sentence_id in (
            "SomeGrant",
            *(rule.sentences.split()[0] for rule in _FULL_TEXT_RULES),
        )
    ),
    Rule("LicenseRef-Proprietary", "proprietary", "AllRightsReserved", fallback=True),
    Rule("LicenseRef-PublicDomain", "public-domain", "PublicDomain", fallback=True),
]


def _build_gnu_names() -> list[tuple[str, str, str]]:
    families = {
        "GPL": ("(?<!lesser )(?<!library )(?<!affero )", ("2.0", "3.0")),
        "LGPL": ("(?:lesser|library) ", ("2.0", "2.1", "3.0")),
        "AGPL": ("affero ", ("3.0",)),
    }
    publisher = "(?:as published by the free software foundation )?(?:either )?"
    entries = []
    for family, (prefix, versions) in families.items():
        for version in versions:
            version_pattern = version.replace(".", r"\.").replace(r"\.0", r"(?:\.0)?")
            title = f"(?:{prefix}general public license {publisher}|{family.lower()} ?)"
            pattern = f"{title}{_VERSION}{version_pattern}"
            entries.append(
                (
                    f"{family}-{version}-or-later",
                    "copyleft",
                    f"{pattern}(?={_OR_LATER})",
                )
            )
            entries.append(
                (f"{family}-{version}-only", "copyleft", f"{pattern}(?!{_OR_LATER})")
            )
    return entries


def _build_creative_commons_names() -> list[tuple[str, str, str]]:
    term_patterns = {
        "BY": "(?:by|attribution)",
        "NC": "(?:nc|non ?commercial)",
        "SA": "(?:sa|share ?alike)",
        "ND": "(?:nd|no ?deriv(?:s|atives))",
    }
    variants = {
        "BY": "permissive",
        "BY-SA": "copyleft",
        "BY-ND": "no-derivatives",
        "BY-NC": "non-commercial",
        "BY-NC-SA": "non-commercial",
        "BY-NC-ND": "non-commercial",
    }
    entries = []
    for variant, category in variants.items():
        title = " ".join(
            ["(?:cc|creative commons)", *map(term_patterns.get, variant.split("-"))]
        )
        for major in (3, 4):
            pattern = rf"{title} (?:license )?{_VERSION}{major}\.0"
            entries.append((f"CC-{variant}-{major}.0", category, pattern))
    return entries


# Licences that a single sentence can grant by name, as (SPDX id, category, name pattern).
_LICENCE_NAMES = [
    ("MIT", "permissive", "mit(?= license| or | and | $)"),
    ("ISC", "permissive", "isc"),
    ("Zlib", "permissive", "zlib"),
    (
        "Apache-2.0",
        "permissive",
        rf"apache (?:software )?(?:license )?{_VERSION}2(?:\.0)?",
    ),
    ("BSD-2-Clause", "permissive", "(?:bsd 2 clause|2 clause bsd|simplified bsd)"),
    (
        "BSD-3-Clause",
        "permissive",
        "(?:bsd 3 clause|3 clause bsd|(?:new|modified|revised) bsd)",
    ),
    ("BSL-1.0", "permissive", rf"(?:boost software license|bsl) {_VERSION}1\.0"),
    ("MPL-2.0", "copyleft", rf"(?:mozilla public license|mpl) {_VERSION}2(?:\.0)?"),
    ("EPL-2.0", "copyleft", rf"(?:eclipse public license|epl) {_VERSION}2(?:\.0)?"),
    ("CC0-1.0", "public-domain", "(?:cc0|creative commons zero)"),
    ("Unlicense", "public-domain", "unlicense"),
    *_build_gnu_names(),
    *_build_creative_commons_names(),
]

RULEBOOK = Rulebook(
    sentences={
        **_CLAUSES,
        "SomeGrant": f"{_NOT_NEGATED} licensed under |{_GRANT} .{{0,80}}?license | spdx license ",
        **{
            f"Names-{licence}": f"{_GRANT}(?: .{{0,100}}?)? {pattern}[ +]"
            for licence, _, pattern in _LICENCE_NAMES
        },
    },
    rules=[
        *_FULL_TEXT_RULES,
        *(
            Rule(licence, category, f"Names-{licence}")
            for licence, category, _ in _LICENCE_NAMES
        ),
        *dict.fromkeys(_FALLBACK_RULES),
    ],
)
