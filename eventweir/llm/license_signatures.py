"""Regex signatures for published licences, matched against text normalized to lowercase words.

Words are separated by single spaces, so "Apache-2.0" becomes `apache 2 0`. The one uppercase word
in each pattern is its keyword: the regex runs only on texts that contain that word. `license` also
matches `licence`, and `~` expands to an optional "version" or "v" before a number.
"""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

# Match priorities, also used as confidence scores out of 100.
TAG_PRIORITY = 100
TEXT_PRIORITY = 95
URL_PRIORITY = 90
NAME_PRIORITY = 85
FAMILY_PRIORITY = 60
HINT_PRIORITY = 30


@dataclass(frozen=True)
class Signature:
    """A pattern and the licence it identifies. Unlabelled signatures only suppress others."""

    label: str | None
    priority: int
    wording: str
    base: bool = False

    @property
    def keyword(self) -> str:
        match = re.search(r"\b[0-9]*[A-Z][A-Z0-9]*(?= |$|\( )", self.wording)
        prefix = self.wording[: match.start()] if match else ""
        if not match or prefix.count("(") != prefix.count(")"):
            raise ValueError(f"no word outside brackets is in capitals: {self.wording}")
        return match[0].lower()

    @property
    def regex(self) -> str:
        if self.base:
            return self.wording.lower()
        regex = re.sub(r"\blicense", "licen[cs]e", self.wording).lower()
        return regex.replace("~", "(version |ver |v ?)?")


# Exact phrases that are always reported, even when nested in a longer match.
_BASE_PATTERNS = {
    "mit": "under the MIT license",
    "apache-2": "APACHE license version 2",
    "cc-by-nc": "cc by NC",
}

# Excerpts from licence texts and standard notices.
_TEXT_PATTERNS = {
    "mit": (
        "permission is HEREBY granted free of charge to any person obtaining a copy",
        "shall be included in all copies or SUBSTANTIAL portions of the software",
    ),
    "x11": ("the name of the x CONSORTIUM shall not be used in advertising",),
    "apache-2": (
        "licensed to the APACHE software foundation asf under one or more contributor license",
        "terms and conditions for use REPRODUCTION and distribution",
        "APACHE license version 2 0 january 2004",
    ),
    "apache-1.1": (
        "this product includes software developed by the APACHE software foundation",
    ),
    "bsd": (
        "REDISTRIBUTION and use in source and binary forms with or without modification",
        "REDISTRIBUTIONS of source code must retain the above copyright notice",
    ),
    "bsd-3-clause": (
        "may be used to ENDORSE or promote products derived from this software",
    ),
    "bsd-4-clause": (
        "all ADVERTISING materials mentioning features or use of this software",
    ),
    "isc": (
        "for any purpose with or without fee is HEREBY granted provided that the above",
    ),
    "0bsd": (
        "for any purpose with or without fee is HEREBY granted the software is provided",
    ),
    "zlib": (
        "the origin of this software must not be MISREPRESENTED",
        "altered source versions must be PLAINLY marked as such",
    ),
    "bsl-1": (
        "to any person or organization obtaining a copy of the software and ACCOMPANYING",
    ),
    "unlicense": (
        "this is free and UNENCUMBERED software released into the public domain",
    ),
    "beerware": ("you can buy me a BEER in return",),
    "json": ("the software shall be used for good not EVIL",),
    "postgresql": ("without fee and without a written agreement is HEREBY granted",),
    "hpnd": ("and this permission notice appear in SUPPORTING documentation",),
    "fsfap": (
        "are permitted in any medium without ROYALTY provided the copyright notice",
    ),
    "blessing": ("in place of a legal notice here is a BLESSING",),
    "gpl-2": ("GNU general public license version 2 june 1991",),
    "gpl-3": (
        "GNU general public license version 3 29 june 2007",
        "the gnu general public license is a free COPYLEFT license for software",
    ),
    "lgpl-2.1": ("GNU lesser general public license version 2 1 february 1999",),
    "lgpl-3": (
        "this version of the GNU lesser general public license incorporates the terms",
    ),
    "agpl-3": ("the gnu AFFERO general public license is a free copyleft license",),
    "gfdl": ("with no INVARIANT sections no front cover texts",),
    "mpl-2": (
        "this source code form is subject to the terms of the MOZILLA public license v 2 0",
    ),
    "epl-1": ("program is provided under the terms of this ECLIPSE public license",),
    "ofl-1.1": ("to any person obtaining a copy of the FONT software",),
    "cc0-1": ("has WAIVED all copyright and related or neighbou?ring rights",),
    "commons-clause": (
        "the license does not grant to you the right to SELL the software",
    ),
    "elastic-2": (
        "you may not provide the software to third parties as a HOSTED or managed",
    ),
    "unicode": ("to any person obtaining a copy of the UNICODE data files",),
}

# URLs where the licences are published.
_URL_PATTERNS = {
    "mit": ("OPENSOURCE org licenses? mit", "MIT license org"),
    "apache-2": (
        "APACHE org licenses license 2 0",
        "OPENSOURCE org licenses? apache 2 0",
    ),
    "bsd-2-clause": ("OPENSOURCE org licenses? bsd 2 clause",),
    "bsd-3-clause": ("OPENSOURCE org licenses? bsd 3 clause",),
    "isc": ("OPENSOURCE org licenses? isc",),
    "mpl-2": ("MOZILLA org( en us)? mpl 2 0",),
    "epl-1": ("ECLIPSE org legal epl v10",),
    "epl-2": ("ECLIPSE org legal epl (2 0|v20)",),
    "bsl-1": ("BOOST org license 1 0",),
    "unlicense": ("UNLICENSE org",),
    "wtfpl": ("WTFPL net",),
    "ofl-1.1": ("scripts SIL org ofl",),
    "odbl-1": ("OPENDATACOMMONS org licenses odbl",),
    "odc-by-1": ("OPENDATACOMMONS org licenses by",),
    "pddl-1": ("OPENDATACOMMONS org licenses pddl",),
    "cc0-1": ("CREATIVECOMMONS org publicdomain zero",),
    "public-domain": ("CREATIVECOMMONS org publicdomain mark",),
}

# Names and abbreviations that identify a specific licence.
_NAME_PATTERNS = {
    "mit": (
        "MIT( x11| expat)? licensed?",
        "license( is)?( the)? MIT",
        "(licensed|released|distributed|available|published) under( the terms of)?( the)? MIT",
        "EXPAT license",
        "MIT lizenz",
        "licencia MIT",
    ),
    "mit-0": ("MIT no attribution( license)?", "MIT 0 license"),
    "x11": ("X11 license",),
    "apache-1": ("APACHE( software)? license ~1 0",),
    "apache-1.1": ("APACHE( software)? license ~1 1",),
    "apache-2": (
        "APACHE( software| public)? license ~2( 0)?",
        "APACHE ~2( 0)? licensed?",
        "(license|under|under the) APACHE ~2( 0)?",
        "APACHE lizenz ~2( 0)?",
        "ASL ~2 0",
    ),
    "0bsd": ("0BSD", "(zero|0) clause BSD( license)?", "BSD zero clause( license)?"),
    "bsd-2-clause": (
        "BSD (2|two) clause( license)?",
        "(2|two) clause BSD( license)?",
        "simplified BSD license",
        "FREEBSD license",
    ),
    "bsd-3-clause": (
        "BSD (3|three) clause( license)?",
        "(3|three) clause BSD( license)?",
        "(new|modified|revised) BSD license",
    ),
    "bsd-3-clause-clear": ("BSD 3 clause clear( license)?", "clear BSD license"),
    "bsd-4-clause": (
        "BSD (4|four) clause( license)?",
        "(original|old|4 clause) BSD license",
    ),
    "isc": ("ISC licensed?", "license ISC"),
    "zlib": ("ZLIB( libpng)? license",),
    "libpng": ("LIBPNG license",),
    "bsl-1": ("BOOST software license", "BSL 1 0"),
    "unlicense": ("(the|license) UNLICENSE",),
    "wtfpl": ("WTFPL",),
    "beerware": ("BEERWARE", "BEER ware license"),
    "json": ("the JSON license",),
    "curl": ("the CURL license",),
    "vim": ("the VIM license",),
    "ruby": ("the RUBY license",),
    "php-3": ("PHP license ~3( 01?)?",),
    "psf-2": ("PYTHON software foundation license", "PSF license( agreement)?"),
    "postgresql": ("POSTGRESQL license",),
    "openssl": ("OPENSSL license", "SSLEAY license"),
    "openldap": ("OPENLDAP public license",),
    "sleepycat": ("SLEEPYCAT( public)? license",),
    "ncsa": ("NCSA( open source)? license",),
    "icu": ("ICU license",),
    "unicode": ("UNICODE( inc)? license( agreement)?",),
    "w3c": ("W3C (software|document)( notice and| and document)? license",),
    "hpnd": ("HISTORICAL permission notice and disclaimer",),
    "upl-1": ("universal PERMISSIVE license", "UPL 1 0"),
    "blueoak-1": ("blue OAK model license",),
    "mulanpsl-2": ("MULAN (psl|permissive software license) ~2",),
    "zpl": ("ZOPE public license",),
    "afl-3": ("ACADEMIC free license ~3( 0)?", "AFL 3 0"),
    "osl-3": ("open SOFTWARE license ~3( 0)?", "OSL 3 0"),
    "ecl-2": ("EDUCATIONAL community license ~2( 0)?",),
    "artistic-1": (
        "ARTISTIC license ~1( 0)?",
        "under the same terms as PERL( 5)? itself",
    ),
    "artistic-2": ("ARTISTIC license ~2( 0)?",),
    "mpl-1.1": ("MOZILLA public license ~1 1", "MPL ~1 1"),
    "mpl-2": ("MOZILLA public license ~2( 0)?", "MPL ~2( 0)?"),
    "npl": ("NETSCAPE public license",),
    "epl-1": ("ECLIPSE public license ~1( 0)?", "EPL ~1 0"),
    "epl-2": ("ECLIPSE public license ~2( 0)?", "EPL ~2 0"),
    "edl-1": ("ECLIPSE distribution license",),
    "cpl-1": ("COMMON public license",),
    "cpal-1": ("common public ATTRIBUTION license",),
    "ipl-1": ("IBM public license",),
    "cddl": ("common development and DISTRIBUTION license", "CDDL ~1( [01])?"),
    "apsl": ("APPLE public source license",),
    "qpl-1": ("the Q public license",),
    "ms-pl": ("MICROSOFT public license", "ms PL license"),
    "ms-rl": ("MICROSOFT reciprocal license",),
    "eupl-1.1": ("EUROPEAN union public license ~1 1", "EUPL ~1 1"),
    "eupl-1.2": ("EUROPEAN union public license ~1 2", "EUPL ~1 2"),
    "cecill-2": ("CECILL( license)? ~2( [01])?",),
    "cecill-b": ("CECILL b",),
    "cecill-c": ("CECILL c",),
    "lppl": ("LATEX project public license", "LPPL"),
    "ofl-1.1": ("open FONT license", "OFL ~1 1"),
    "classpath-exception": ("CLASSPATH exception",),
    "gcc-exception": ("GCC runtime library exception",),
    "llvm-exception": ("with LLVM exceptions?",),
    "sspl-1": ("SERVER side public license", "SSPL"),
    "busl-1.1": ("BUSINESS source license", "BUSL 1 1"),
    "elastic-2": ("ELASTIC license ~2( 0)?", "ELV2"),
    "commons-clause": ("COMMONS clause",),
    "polyform-noncommercial": ("POLYFORM noncommercial",),
    "polyform-small-business": ("POLYFORM small business",),
    "hippocratic": ("HIPPOCRATIC license",),
    "openrail": ("OPENRAIL", "open RAIL( m)? license"),
    "odbl-1": ("open DATABASE license", "ODBL"),
    "odc-by-1": ("open data COMMONS attribution license", "ODC by"),
    "pddl-1": ("public domain DEDICATION and license",),
    "cdla-permissive": (
        "community data license agreement PERMISSIVE",
        "CDLA permissive",
    ),
    "cdla-sharing": ("community data license AGREEMENT sharing", "CDLA sharing"),
    "ogl": ("open GOVERNMENT license",),
    "etalab-2": ("license OUVERTE",),
    "dl-de": ("DATENLIZENZ deutschland",),
    "free-art": ("free ART license", "license art LIBRE"),
    "opl": ("open PUBLICATION license",),
    "cern-ohl": ("CERN (ohl|open hardware license)",),
    "cc0-1": (
        "CC0( 1 0)?( universal)?( public domain dedication)?",
        "creative COMMONS zero",
    ),
}

# Patterns that do not specify a version or exact terms.
_FAMILY_PATTERNS = {
    "apache": ("APACHE( software)? license",),
    "bsd": ("BSD( style| like)? licensed?",),
    "mit": ("MIT (style|like) license",),
    "mpl": ("MOZILLA public license",),
    "epl": ("ECLIPSE public license",),
    "eupl": ("EUROPEAN union public license", "EUPL"),
    "cecill": ("CECILL",),
    "afl": ("ACADEMIC free license",),
    "artistic": ("under( the terms of)? the( perl)? ARTISTIC license",),
    "creative-commons": ("creative COMMONS( license)?",),
    "public-domain": (
        "(released|placed|dedicated|is|are) (in|into|to) the public DOMAIN",
    ),
    "all-rights-reserved": (
        "all rights RESERVED",
        "alle rechte VORBEHALTEN",
        "tous DROITS r[eé]serv[eé]s",
        "todos los derechos RESERVADOS",
        "todos os direitos RESERVADOS",
        "tutti i diritti RISERVATI",
        "alle rechten VOORBEHOUDEN",
    ),
    "proprietary": (
        "PROPRIETARY and confidential",
        "confidential and PROPRIETARY",
        "end user license AGREEMENT",
        "unauthori[sz]ed (copying|reproduction|distribution)( [^ ]+){0,8} PROHIBITED",
        "no part of this [^ ]+ may be REPRODUCED",
    ),
    "non-commercial": (
        "for( personal)? non COMMERCIAL (use|purposes) only",
        "not for COMMERCIAL use",
    ),
    "no-model-training": (
        "not be used (for|in)( the)? TRAINING( of)? (ai|machine learning|language models)",
    ),
}

# Generic hints that an unidentified licence applies.
_HINT_PATTERNS = {
    "unidentified": (
        "LICENSED under( the)?( terms of the)? [^ ]+",
        "SPDX license identifier [^ ]+",
        "see( the)? (license|copying) FILE",
        "some rights RESERVED",
    ),
}

# Negated licence statements, matched to suppress false positives.
_NEGATION_PATTERNS = {
    None: (
        "(not|never|no longer) LICENSED under( the)?( terms of the)? [^ ]+",
        "(not|never|no longer) RELEASED under( the)?( terms of the)? [^ ]+",
        "(not|never) (released|placed|dedicated) (in|into|to) the public DOMAIN",
    ),
}

# Full-name pattern and versions for each GNU licence.
_GNU_LICENSES = {
    "gpl": ("GENERAL public license", ("1", "2", "3")),
    "lgpl": ("(lesser|library) GENERAL public license", ("2", "2.1", "3")),
    "agpl": ("AFFERO (general public license|gpl)", ("1", "3")),
    "gfdl": ("free DOCUMENTATION license", ("1.1", "1.2", "1.3")),
}

# Creative Commons licence conditions and their valid combinations.
_CC_CONDITIONS = {
    "nc": "non ?commercial",
    "sa": "share ?alike",
    "nd": "no ?deriv(s|atives?)( works)?",
}
_CC_COMBINATIONS = ((), ("sa",), ("nd",), ("nc",), ("nc", "sa"), ("nc", "nd"))


def _build_signatures(
    priority: int, patterns_by_label: Mapping[str | None, tuple[str, ...]]
) -> Iterator[Signature]:
    for label, patterns in patterns_by_label.items():
        for pattern in patterns:
            yield Signature(label, priority, pattern)


def _build_gnu_signatures() -> Iterator[Signature]:
    for short_name, (name, versions) in _GNU_LICENSES.items():
        full_name = f"(gnu )?{name}"
        for version in versions:
            label = f"{short_name}-{version}"
            version_pattern = (
                version.replace(".", " ") if "." in version else f"{version}( 0)?"
            )
            publisher = "as published by the free software foundation( either)?"
            yield Signature(
                label,
                TEXT_PRIORITY,
                f"{full_name} {publisher} version {version_pattern}",
            )
            yield Signature(
                label,
                URL_PRIORITY,
                f"GNU org licenses( old licenses)? {short_name} {version_pattern}",
            )
            yield Signature(
                label, NAME_PRIORITY, f"{full_name}( {short_name})? ~{version_pattern}"
            )
            yield Signature(
                label,
                NAME_PRIORITY,
                f"version {version_pattern}( or later)? of the {full_name}",
            )
            yield Signature(
                label, NAME_PRIORITY, f"(gnu )?{short_name.upper()} ~{version_pattern}"
            )
            yield Signature(
                label, NAME_PRIORITY, f"(gnu )?{short_name.upper()}V{version_pattern}"
            )
        yield Signature(short_name, FAMILY_PRIORITY, full_name)
        yield Signature(
            short_name,
            FAMILY_PRIORITY,
            f"(gnu|under|under the|license) {short_name.upper()}",
        )
        yield Signature(short_name, FAMILY_PRIORITY, f"{short_name.upper()} licensed?")


def _build_cc_signatures() -> Iterator[Signature]:
    for conditions in _CC_COMBINATIONS:
        short_name = " ".join(("by", *conditions))
        full_name = " ".join(("attribution", *map(_CC_CONDITIONS.get, conditions)))
        label = f"cc-{short_name.replace(' ', '-')}"
        yield Signature(
            label, URL_PRIORITY, f"CREATIVECOMMONS org licenses {short_name}"
        )
        yield Signature(label, NAME_PRIORITY, f"CC {short_name}")
        yield Signature(
            label,
            NAME_PRIORITY,
            f"creative COMMONS( license)? ({short_name}|{full_name})",
        )


def _build_spdx_signatures(name_signatures: list[Signature]) -> Iterator[Signature]:
    """Yield an SPDX tag signature for each distinct licence label."""
    for label in dict.fromkeys(signature.label for signature in name_signatures):
        identifier = re.sub("[-.]", " ", label)
        yield Signature(label, TAG_PRIORITY, f"SPDX license identifier {identifier}")


def _build_all_signatures() -> tuple[Signature, ...]:
    signatures = [
        *(
            Signature(label, NAME_PRIORITY, pattern, base=True)
            for label, pattern in _BASE_PATTERNS.items()
        ),
        *_build_signatures(TAG_PRIORITY, _NEGATION_PATTERNS),
        *_build_signatures(TEXT_PRIORITY, _TEXT_PATTERNS),
        *_build_signatures(URL_PRIORITY, _URL_PATTERNS),
        *_build_signatures(NAME_PRIORITY, _NAME_PATTERNS),
        *_build_gnu_signatures(),
        *_build_cc_signatures(),
        *_build_signatures(FAMILY_PRIORITY, _FAMILY_PATTERNS),
        *_build_signatures(HINT_PRIORITY, _HINT_PATTERNS),
    ]
    spdx_signatures = _build_spdx_signatures(
        [signature for signature in signatures if signature.priority == NAME_PRIORITY]
    )
    return tuple(
        sorted(
            [*signatures, *spdx_signatures], key=lambda signature: -signature.priority
        )
    )


SIGNATURES = _build_all_signatures()
