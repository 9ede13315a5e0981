"""Signatures of licences in texts that are reduced to lower-case words with single spaces.

A rule has a label, a rank, the word it starts with, which decides where it is
tried, and a regular expression for the words from there on. Ranks say how much
a rule states: 0 a licence with its version, 1 a licence, 2 a hint. Rules for
versions and for the forms in which a licence is named are made from lists.
Names that mean a licence only after an SPDX tag, such as MIT, have the tag as ``before``.
"""

from __future__ import annotations

import re
from typing import NamedTuple


class Rule(NamedTuple):
    label: str
    rank: int
    word: str
    pattern: str
    before: str = ""  #: what must stand before the statement, from ``word`` on


#: Phrases that are always reported, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Licences with versions: label, first word, the rest of the name, versions.
VERSIONED = [
    ("gpl", "gnu", "general public licen[cs]e", ["1", "2", "3"]),
    ("gpl", "gpl", "", ["1", "2", "3"]),
    ("lgpl", "gnu", "lesser general public licen[cs]e", ["2 1", "3"]),
    ("lgpl", "gnu", "library general public licen[cs]e", ["2"]),
    ("lgpl", "lgpl", "", ["2", "2 1", "3"]),
    ("agpl", "gnu", "affero general public licen[cs]e", ["1", "3"]),
    ("agpl", "agpl", "", ["1", "3"]),
    ("gfdl", "gnu", "free documentation licen[cs]e", ["1 1", "1 2", "1 3"]),
    ("gfdl", "gfdl", "", ["1 1", "1 2", "1 3"]),
    ("apache", "apache", "(?:software )?licen[cs]e", ["1 0", "1 1", "2 0"]),
    ("mpl", "mozilla", "public licen[cs]e", ["1 0", "1 1", "2 0"]),
    ("mpl", "mpl", "", ["1 0", "1 1", "2 0"]),
    ("epl", "eclipse", "public licen[cs]e", ["1 0", "2 0"]),
    ("epl", "epl", "", ["1 0", "2 0"]),
    ("cddl", "common", "development and distribution licen[cs]e", ["1 0", "1 1"]),
    ("cddl", "cddl", "", ["1 0", "1 1"]),
    ("eupl", "european", "union public licen[cs]e", ["1 0", "1 1", "1 2"]),
    ("eupl", "eupl", "", ["1 0", "1 1", "1 2"]),
    ("boost", "boost", "software licen[cs]e", ["1 0"]),
    ("artistic", "artistic", "licen[cs]e", ["1 0", "2 0"]),
    ("afl", "academic", "free licen[cs]e", ["2 1", "3 0"]),
    ("osl", "open", "software licen[cs]e", ["2 1", "3 0"]),
    ("ofl", "sil", "open font licen[cs]e", ["1 0", "1 1"]),
    ("zpl", "zope", "public licen[cs]e", ["1 1", "2 0", "2 1"]),
    ("php", "php", "licen[cs]e", ["3 0", "3 01"]),
    ("psf", "python", "software foundation licen[cs]e", ["2"]),
    ("lppl", "latex", "project public licen[cs]e", ["1 0", "1 1", "1 2", "1 3"]),
    ("lppl", "lppl", "", ["1 0", "1 1", "1 2", "1 3"]),
]
PUBLISHED = "(?: as published by the free software foundation)?"
#: How a version may follow the name, and what may follow a version.
VERSION_FORMS = [PUBLISHED + "(?: the| either)? version {}(?: of the licen[cs]e)?" + PUBLISHED, " v ?{}", " {}"]
LATER = " or (?:any )?later|(?: or)?(?: at your option)? any later version"

CREATIVE_COMMONS = ["by", "by sa", "by nd", "by nc", "by nc sa", "by nc nd"]
CREATIVE_COMMONS_VERSIONS = ["1 0", "2 0", "2 5", "3 0", "4 0"]

#: Words of licences, grants and notices.
TEXTS = [
    ("mit", 1, "mit", "licen[cs]e"),
    ("mit", 1, "permission", "is hereby granted free of charge to any person obtaining a copy"),
    ("mit", 1, "expat", "licen[cs]e"),
    ("isc", 1, "isc", "licen[cs]e"),
    ("isc", 1, "permission", "to use copy modify and (?:or )?distribute this software for any purpose"),
    ("bsd", 1, "bsd", "licen[cs]ed?"),
    ("bsd", 1, "bsd", "style licen[cs]e"),
    ("bsd-2-clause", 0, "bsd", "2 clause(?: licen[cs]e)?"),
    ("bsd-3-clause", 0, "bsd", "3 clause(?: licen[cs]e)?"),
    ("bsd-4-clause", 0, "bsd", "4 clause(?: licen[cs]e)?"),
    ("bsd", 1, "redistribution", "and use in source and binary forms with or without modification"),
    ("bsd-3-clause", 0, "neither", "the name of (?:the )?[^ ]+(?: [^ ]+){0,6} nor the names of its contributors"),
    ("zlib", 1, "zlib", "licen[cs]e"),
    ("zlib", 1, "this", "software is provided as is without any express or implied warranty"),
    ("unlicense", 1, "this", "is free and unencumbered software released into the public domain"),
    ("wtfpl", 1, "do", "what the fuck you want to public licen[cs]e"),
    ("unlicense", 1, "unlicense", ""),
    ("wtfpl", 1, "wtfpl", ""),
    ("mit", 1, "released", "under (?:the )?mit"),
    ("mit", 1, "distributed", "under (?:the )?mit"),
    ("mit", 1, "available", "under (?:the )?mit"),
    ("apache-2.0", 0, "licensed", "under the apache licen[cs]e version 2 0"),
    ("apache", 1, "licensed", "under the apache licen[cs]e"),
    ("mit", 1, "licensed", "under (?:the )?mit(?: licen[cs]e)?"),
    ("bsd", 1, "licensed", "under the (?:new |modified |simplified )?bsd licen[cs]e"),
    ("gpl", 1, "licensed", "under the (?:gnu )?(?:gpl|general public licen[cs]e)"),
    ("gpl", 1, "gpl", ""),
    ("lgpl", 1, "lgpl", ""),
    ("agpl", 1, "agpl", ""),
    # A third number would make it a version of the web server.
    ("apache-1.0", 0, "apache", "(?:version |v ?)?1 0(?! [0-9])"),
    ("apache-1.1", 0, "apache", "(?:version |v ?)?1 1(?! [0-9])"),
    ("apache-2.0", 0, "apache", "(?:version |v ?)?2 0(?! [0-9])"),
    ("apache-2.0", 0, "apache", "(?:v ?2|2 licen[cs]e)(?! [0-9])"),
    ("apache-2.0", 0, "apachev2", ""),
    ("apache-2.0", 0, "apachev2", "0"),
    ("cc0", 1, "cc0", ""),
    ("cc0", 1, "cc0", "(?:v ?)?1 0(?: universal)?"),
    ("public-domain", 1, "public", "domain dedication"),
    ("public-domain", 1, "dedicated", "to the public domain"),
    ("public-domain", 2, "in", "the public domain"),
    ("spdx", 2, "spdx", "licen[cs]e identifier [^ ]+"),
    ("copyright", 2, "copyright", "(?:c )?(?:19|20)[0-9]{2}"),
    ("reserved", 2, "all", "rights reserved"),
    ("reserved", 2, "alle", "rechte vorbehalten"),
    ("reserved", 2, "tous", "droits r[ée]serv[ée]s"),
    ("reserved", 2, "todos", "los derechos reservados"),
    ("proprietary", 1, "proprietary", "and confidential"),
    ("proprietary", 1, "unauthorized", "copying of this file"),
    ("no-redistribution", 2, "may", "not be (?:reproduced|redistributed|copied)"),
]

#: SPDX identifiers that no other rule knows, with their labels where these differ.
SPDX = """
0BSD AFL-2.1 AFL-3.0 Artistic-1.0 Artistic-2.0 Beerware BlueOak-1.0.0 BSL-1.0=boost-1.0 BUSL-1.1 CECILL-2.1 CPL-1.0 curl
ECL-2.0 Elastic-2.0 FTL HPND ICU IJG IPL-1.0 ISC JSON Libpng MIT MIT-0 MS-PL MS-RL MulanPSL-2.0 NCSA NTP OFL-1.0 OFL-1.1
OpenSSL OSL-2.1 OSL-3.0 PHP-3.0 PHP-3.01 PostgreSQL PSF-2.0=psf-2 Python-2.0 Ruby SSPL-1.0 TCL Unlicense UPL-1.0 Vim W3C
WTFPL X11 Zlib ZPL-1.1 ZPL-2.0 ZPL-2.1
""".split()
SPDX_TAG = "spdx licen[cs]e identifier "


def version_pattern(version: str) -> str:
    """A pattern for ``version`` with or without a last zero; 2 isn't 2.0 where another number follows."""
    if " " not in version:
        return f"{version}(?: 0)?"
    return f"{version[:-2]}(?: 0|(?! [0-9]))" if version.endswith(" 0") else version


def license_rules() -> list[Rule]:
    """All rules; each pattern must match from its first word to the end of a word."""
    rules = [Rule(label, rank, word, f"{word} {rest}".strip()) for label, rank, word, rest in TEXTS]
    for name in SPDX:
        name, _, label = name.lower().partition("=")
        rules.append(Rule(label or name, 0 if re.search(r"-[0-9]+\.", name) else 1, "spdx", re.sub("[-.]", " ", name), SPDX_TAG))
    for label, word, rest, versions in VERSIONED:
        name = f"{word} {rest}".strip()
        if rest:
            rules.append(Rule(label, 1, word, name))
        for version in versions:
            exact = f"{label}-{version.replace(' ', '.')}"
            forms = [(word, name + form.format(version_pattern(version))) for form in VERSION_FORMS]
            if not rest:  # GPLv3 and GPL3 are one word
                forms += [(f"{word}{v}{version.split()[0]}", f"{word}{v}{version_pattern(version)}") for v in ("v", "")]
            forms.append(("version", f"version {version_pattern(version)} of the (?:gnu )?{name}"))
            for first, pattern in forms:
                rules += [Rule(exact, 0, first, pattern), Rule(f"{exact}-or-later", 0, first, f"{pattern}(?:{LATER})")]
    for kind in CREATIVE_COMMONS:
        label = f"cc-{kind.replace(' ', '-')}"
        long = {"by": "attribution", "sa": "share ?alike", "nd": "no ?deriv(?:ative)?s?", "nc": "non ?commercial"}
        spelled = " ".join(long[x] for x in kind.split())
        rules += [Rule(label, 1, "cc", f"cc {kind}"), Rule(label, 1, "creative", f"creative commons {spelled}")]
        for version in CREATIVE_COMMONS_VERSIONS:
            exact = f"{label}-{version.replace(' ', '.')}"
            rules += [Rule(exact, 0, "cc", f"cc {kind} {version}"), Rule(exact, 0, "creative", f"creative commons {spelled} {version}")]
    return rules
