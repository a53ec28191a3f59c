"""Regex signatures for license detection.

Patterns are matched against text normalized to lowercase words separated by single spaces, so
"GPL-2.0-only" becomes "gpl 2 0 only". Literal words outside any regex group act as prefilter
keywords: a pattern runs only on texts that contain all of them. Each pattern needs at least one.
"""

from __future__ import annotations

import re
from typing import NamedTuple

_GROUP_PATTERN = re.compile(r"\([^()]*\)")
# In a pattern, "@" is shorthand for an optional version prefix.
_VERSION_PREFIX_PATTERN = "(?:version |ver |v ?)?"


class Signature(NamedTuple):
    """A pattern that identifies a license. ``base`` phrases are reported even when suppressed."""

    label: str
    pattern: str
    confidence: float
    base: bool = False

    @property
    def regex(self) -> str:
        """The pattern with the ``@`` shorthand expanded."""
        return self.pattern.replace("@", _VERSION_PREFIX_PATTERN)

    @property
    def keywords(self) -> list[str]:
        """The literal words required in every match, sorted longest first."""
        masked = self.regex.replace(" ?", "#")
        while _GROUP_PATTERN.search(masked):
            masked = _GROUP_PATTERN.sub("#", masked)
        words = {
            word for word in masked.split(" ") if word.isalnum() and "|" not in masked
        }
        if not words:
            raise ValueError(f"The pattern {self.pattern!r} has no keyword.")
        return sorted(words, key=lambda word: (-len(word), word))


_BASE_PHRASES = """
gpl                 gnu general public license
apache              apache license
cc-by               cc by
mit                 mit license
"""

# Phrases from license texts and standard notices.
_LICENSE_TEXT_PHRASES = """
0bsd                for any purpose with or without fee is hereby granted the software is provided
agpl-3.0            ensure cooperation with the community in the case of network
apache-1.1          this product includes software developed by the apache software foundation
apache-2.0          terms and conditions for use reproduction and distribution
apache-2.0          licensed to the apache software foundation asf under one or more contributor
artistic-1.0        maintains some semblance of artistic control
artistic-2.0        copyright holder maintains some artistic control
beerware            you think this stuff is worth it you can buy me a beer
blessing            in place of a legal notice here is a blessing
bsd                 redistribution and use in source and binary forms with or without modification
bsd-3-clause        used to endorse or promote products derived from this software without specific
bsd-3-clause-clear  no express or implied licenses to any party s patent rights are granted
bsd-4-clause        all advertising materials mentioning features or use of this software
bsl-1.0             any person or organization obtaining a copy of the software and accompanying
busl-1.1            licensor may make an additional use grant
cc0-1.0             has waived all copyright and related or neighbou?ring rights
cc0-1.0             person who associated a work with this deed has dedicated the work
cddl                cddl header start
elastic-2.0         may not provide the software to third parties as a hosted or managed service
epl                 accompanying program is provided under the terms of this eclipse
fsfap               copying and distribution of this file with or without modification are permitted
fsful               free software foundation gives unlimited permission to copy
gfdl                with no invariant sections no front cover texts and no back cover texts
gpl-2.0             licenses for most software are designed to take away your freedom
gpl-3.0             free copyleft license for software and other kinds of works the licenses
hpnd                its documentation for any purpose and without fee is hereby granted
ijg                 based in part on the work of the independent jpeg group
isc                 for any purpose with or without fee is hereby granted provided that
json                the software shall be used for good not evil
lgpl-3.0            incorporates the terms and conditions of version 3 of the gnu
lppl                this work has the lppl maintenance status
mit                 permission is hereby granted free of charge to any person obtaining a copy
mpl-2.0             if a copy of the mpl was not distributed with this file
ms-pl               this license governs use of the accompanying software
ncsa                to deal with the software without restriction
ofl-1.1             neither the font software nor any of its individual components
openssl             developed by the openssl project for use in the openssl toolkit
php                 this product includes php software freely available from
postgresql          without fee and without a written agreement is hereby granted
proprietary         unauthori[sz]ed copying of this file via any medium is strictly prohibited
proprietary         no part of this (?:publication|book|document|work) may be reproduced
unlicense           this is free and unencumbered software released into the public domain
x11                 name of the x consortium shall not be used in advertising
zlib                the origin of this software must not be misrepresented
"""

# License URLs.
_LICENSE_URLS = """
agpl                gnu org licenses agpl
agpl-3.0            gnu org licenses agpl 3 0
apache-1.1          apache org licenses license 1 1
apache-2.0          apache org licenses license 2 0
bsd-2-clause        opensource org licenses? bsd 2 clause
bsd-3-clause        opensource org licenses? bsd 3 clause
bsl-1.0             boost org license 1 0 txt
cc0-1.0             creativecommons org publicdomain zero 1 0
cecill              cecill info
epl-1.0             eclipse org legal epl v10
epl-2.0             eclipse org legal epl (?:2 0|v20)
gfdl                gnu org (?:licenses|copyleft) fdl
gpl                 gnu org (?:licenses|copyleft) gpl
gpl-2.0             gnu org licenses (?:old licenses )?gpl 2 0
gpl-3.0             gnu org licenses gpl 3 0
lgpl                gnu org (?:licenses lgpl|copyleft lesser)
lgpl-2.1            gnu org licenses (?:old licenses )?lgpl 2 1
lgpl-3.0            gnu org licenses lgpl 3 0
lppl                latex project org lppl
mit                 opensource org licenses? mit
mpl-2.0             mozilla org mpl 2 0
odbl-1.0            opendatacommons org licenses odbl
odc-by-1.0          opendatacommons org licenses by
ofl-1.1             scripts sil org ofl
ogl-uk              nationalarchives gov uk doc open government licence
pddl-1.0            opendatacommons org licenses pddl
public-domain       creativecommons org publicdomain mark 1 0
unlicense           unlicense org
w3c                 w3 org consortium legal
wtfpl               wtfpl net
"""

# Versioned license names and short identifiers.
_VERSIONED_NAMES = """
afl-2.1             academic free licen[sc]e @2 1
afl-3.0             academic free licen[sc]e @3 0
afl-3.0             afl @3 0
apache-1.0          apache (?:software )?licen[sc]e @1 0
apache-1.1          apache (?:(?:software )?licen[sc]e )?@1 1
apache-2.0          apache (?:software )?licen[sc]e @2(?: 0)?
apache-2.0          apache @2 0(?: licen[sc]e)?(?! [0-9])
apache-2.0          asl @2 0
apsl-2.0            apple public source licen[sc]e @2 0
artistic-1.0        artistic (?:licen[sc]e )?@1 0
artistic-2.0        artistic (?:licen[sc]e )?@2 0
blueoak-1.0.0       blue oak model licen[sc]e
bsd-1-clause        bsd 1 clause
bsd-2-clause        bsd 2 clause
bsd-2-clause        (?:2|two) clause bsd
bsd-2-clause        simplified bsd licen[sc]e
bsd-2-clause        freebsd licen[sc]e
bsd-2-clause-patent bsd 2 clause (?:plus )?patent
bsd-3-clause        bsd 3 clause
bsd-3-clause        (?:3|three) clause bsd
bsd-3-clause        (?:new|modified|revised) bsd licen[sc]e
bsd-3-clause-clear  bsd 3 clause clear
bsd-4-clause        bsd 4 clause
bsd-4-clause        original bsd licen[sc]e
bsl-1.0             boost software licen[sc]e(?: @1 0)?
busl-1.1            business source licen[sc]e(?: @1 1)?
cc0-1.0             cc0
cc0-1.0             creative commons zero
cddl-1.0            cddl @1 0
cddl-1.1            cddl @1 1
cdla-permissive     cdla permissive
cdla-permissive     community data licen[sc]e agreement permissive
cdla-sharing        cdla sharing
cdla-sharing        community data licen[sc]e agreement sharing
cecill-2.1          cecill @2 1
cecill-b            cecill b
cecill-c            cecill c
cpal-1.0            common public attribution licen[sc]e
cpl-1.0             common public licen[sc]e(?: @1 0)?
ecl-2.0             educational community licen[sc]e @2 0
elastic-2.0         elastic licen[sc]e @2(?: 0)?
epl-1.0             eclipse public licen[sc]e @1 0
epl-1.0             epl @1 0
epl-2.0             eclipse public licen[sc]e @2 0
epl-2.0             epl @2 0
eupl-1.1            eupl @1 1
eupl-1.2            eupl @1 2
eupl-1.2            european union public licen[sc]e @1 2
lppl-1.3c           lppl @1 3c
mit-0               mit no attribution
mit-0               mit 0 licen[sc]e
mpl-1.0             mozilla public licen[sc]e @1 0
mpl-1.1             mozilla public licen[sc]e @1 1
mpl-1.1             mpl @1 1
mpl-2.0             mozilla public licen[sc]e @2 0
mpl-2.0             mpl @2 0
mulanpsl-2.0        mulan psl @2
odbl-1.0            odbl
odbl-1.0            open database licen[sc]e
odc-by-1.0          odc by
odc-by-1.0          open data commons attribution licen[sc]e
ofl-1.1             ofl @1 1
ofl-1.1             sil open font licen[sc]e @1 1
osl-2.1             open software licen[sc]e @2 1
osl-3.0             open software licen[sc]e @3 0
pddl-1.0            public domain dedication and licen[sc]e
php-3.01            php licen[sc]e @3 01
sspl-1.0            server side public licen[sc]e
upl-1.0             universal permissive licen[sc]e
zpl-2.1             zope public licen[sc]e (?:zpl )?@2 1
0bsd                0bsd
0bsd                bsd zero clause
isc                 spdx license identifier isc
mit                 spdx license identifier mit
mit-0               spdx license identifier mit 0
unlicense           spdx license identifier unlicense
zlib                spdx license identifier zlib
"""

# Unversioned license names.
_NAMES = """
afl                 academic free licen[sc]e
agpl                affero general public licen[sc]e
agpl                agpl
apache              apache (?:software licen[sc]e|licence)
apache              (?:licence|licencia|licenza) apache
apache              apache lizenz
apsl                apple public source licen[sc]e
artistic            (?:perl|the) artistic license
artistic            same terms as perl itself
beerware            beer ware licen[sc]e
bsd                 bsd (?:style )?licen[sc]e
cddl                common development and distribution licen[sc]e
cecill              cecill licen[sc]e
cecill              licence cecill
cern-ohl            cern open hardware licen[sc]e
commons-clause      commons clause licen[sc]e condition
cpol                code project open licen[sc]e
dl-de               datenlizenz deutschland
epl                 eclipse public licen[sc]e
etalab              licence ouverte
eupl                european union public licen[sc]e
fal                 free art licen[sc]e
fal                 licence art libre
ftl                 freetype (?:project )?licen[sc]e
gfdl                gnu free documentation licen[sc]e
gfdl                gnu lizenz für freie dokumentation
gfdl                gfdl
gpl                 gnu (?:general public licence|public licen[sc]e|gpl)
gpl                 under (?:the )?(?:terms of the )?gpl
gpl                 licence publique générale gnu
gpl                 licencia pública general (?:de )?gnu
hippocratic         hippocratic licen[sc]e
icu                 icu licen[sc]e
imagemagick         imagemagick licen[sc]e
ipl                 ibm public licen[sc]e
isc                 isc licen[sc]e
lgpl                gnu (?:lesser|library) general public licen[sc]e
lgpl                lesser (?:gnu )?general public licen[sc]e
lgpl                lgpl
libpng              libpng licen[sc]e
lppl                latex project public licen[sc]e
miros               miros licen[sc]e
mit                 mit (?:licence|licensed|style licen[sc]e|x11 licen[sc]e)
mit                 (?:licen[sc]e|licencia|licenza) mit
mit                 expat licen[sc]e
mit                 unter der mit lizenz
mpl                 mozilla public licen[sc]e
ms-pl               microsoft public licen[sc]e
ms-rl               microsoft reciprocal licen[sc]e
nasa                nasa open source agreement
ncsa                ncsa open source licen[sc]e
npl                 netscape public licen[sc]e
ofl                 open font licen[sc]e
ogl-canada          open government licen[sc]e canada
ogl-uk              open government licen[sc]e
oldap               openldap public licen[sc]e
openrail            openrail
openrail            responsible ai licen[sc]e
openssl             openssl licen[sc]e
opl                 open publication licen[sc]e
osl                 open software licen[sc]e
php                 php licen[sc]e
polyform            polyform (?:noncommercial|small business|shield|strict|perimeter) licen[sc]e
postgresql          postgresql licen[sc]e
psf                 python software foundation licen[sc]e
psf                 psf licen[sc]e
qpl                 q public licen[sc]e
ruby                same terms as ruby
ruby                ruby licen[sc]e
sleepycat           sleepycat licen[sc]e
spl                 sun public licen[sc]e
unicode             unicode (?:inc )?licen[sc]e
unlicense           the unlicense
vim                 vim licen[sc]e
w3c                 w3c software (?:and document )?(?:notice and )?licen[sc]e
wtfpl               wtfpl
x11                 x11 licen[sc]e
zlib                zlib (?:libpng )?licen[sc]e
zpl                 zope public licen[sc]e
"""

# Low-confidence phrases that suggest licensing terms without naming a specific license.
_HINTS = """
all-rights-reserved all rights reserved
all-rights-reserved alle rechte vorbehalten
all-rights-reserved alle rechten voorbehouden
all-rights-reserved todos los derechos reservados
all-rights-reserved todos os direitos reservados
all-rights-reserved tous droits réservés
all-rights-reserved tutti i diritti riservati
creative-commons    creative commons
creative-commons    some rights reserved
non-commercial      for (?:non commercial|noncommercial) (?:use|purposes) only
non-commercial      not for commercial use
proprietary         confidential and proprietary
proprietary         proprietary and confidential
proprietary         end user licen[sc]e agreement
public-domain       (?:released|placed|dedicated) (?:into|in|to) the public domain
public-domain       is in the public domain
public-domain       no rights reserved
research-only       for (?:academic|research) (?:use|purposes) only
"""

_GNU_FAMILIES = {
    "agpl": ("affero general public", ("3.0",)),
    "gfdl": ("free documentation", ("1.1", "1.2", "1.3")),
    "gpl": ("general public", ("1.0", "2.0", "3.0")),
    "lgpl": ("(?:lesser|library) general public", ("2.0", "2.1", "3.0")),
}
_OR_LATER_PATTERN = "(?:of the licen[sc]e )?or (?:at your option )?(?:any )?(?:later|newer|higher)(?: version)?"
_CC_TERMS = {
    "by": "attribution",
    "nc": "non ?commercial",
    "nd": "no ?deriv(?:s|atives|ative works)",
    "sa": "share ?alike",
}
_CC_LICENSES = ("by", "by-nc", "by-nc-nd", "by-nc-sa", "by-nd", "by-sa")
_CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")


def _parse_signature_table(
    table: str, confidence: float, base: bool = False
) -> list[Signature]:
    return [
        Signature(*row.split(None, 1), confidence, base)
        for row in table.strip().splitlines()
    ]


def _build_gnu_signatures(confidence: float) -> list[Signature]:
    signatures = []
    for family, (name, versions) in _GNU_FAMILIES.items():
        for version in versions:
            major, minor = version.split(".")
            version_pattern = f"{major}(?: 0)?" if minor == "0" else f"{major} {minor}"
            publisher_pattern = (
                "(?:as published by the free software foundation )?(?:either )?"
            )
            patterns = (
                f"gnu {name} licen[sc]e {publisher_pattern}@{version_pattern}",
                f"{family} @{version_pattern}",
                f"{family}v{major}" if minor == "0" else f"{family}v{version_pattern}",
            )
            for pattern in patterns:
                label = f"{family}-{version}"
                signatures.append(
                    Signature(
                        f"{label}-or-later",
                        f"{pattern} {_OR_LATER_PATTERN}",
                        confidence,
                    )
                )
                signatures.append(Signature(label, pattern, confidence))
    return signatures


def _build_cc_signatures(
    versions: tuple[str, ...], confidence: float
) -> list[Signature]:
    signatures = []
    for code in _CC_LICENSES:
        short_name = code.replace("-", " ")
        full_name = " ".join(map(_CC_TERMS.get, code.split("-")))
        patterns = (
            f"cc {short_name}",
            f"creative commons {full_name}",
            f"creativecommons org licenses {short_name}",
        )
        for version in versions:
            label, version_pattern = f"cc-{code}-{version}".rstrip(
                "-"
            ), version.replace(".", " ")
            suffix = f" (?:licen[sc]e )?@{version_pattern}" if version else ""
            signatures += [
                Signature(label, pattern + suffix, confidence) for pattern in patterns
            ]
    return signatures


# In order of priority.
SIGNATURES = (
    *_parse_signature_table(_LICENSE_TEXT_PHRASES, 0.99),
    *_parse_signature_table(_LICENSE_URLS, 0.97),
    *_build_gnu_signatures(0.95),
    *_build_cc_signatures(_CC_VERSIONS, 0.95),
    *_parse_signature_table(_VERSIONED_NAMES, 0.9),
    *_parse_signature_table(_BASE_PHRASES, 0.8, base=True),
    *_build_cc_signatures(("",), 0.8),
    *_parse_signature_table(_NAMES, 0.75),
    *_parse_signature_table(_HINTS, 0.5),
)
