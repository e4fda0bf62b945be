"""Rules that recognise licenses by their names, links, tags and texts.

Patterns are matched against a text's words, joined by single spaces and without regard to case:
"Apache-2.0" reads ``apache 2 0``. A version in angle brackets, such as ``<2.0>``, also matches
``version 2``, ``v2`` and ``v 2.0``. They use no nested groups.
"""

from __future__ import annotations

import re
from typing import NamedTuple

#: SPDX label | name | link. The link is optional.
LICENSES = r"""
0bsd | zero clause bsd licen[sc]e | opensource org licenses 0bsd
afl-3.0 | academic free licen[sc]e <3.0> | opensource org licenses afl 3 0
agpl-3.0 | gnu affero general public licen[sc]e <3.0> | gnu org licenses agpl(?: 3 0)?
agpl | gnu affero general public licen[sc]e | gnu org licenses agpl html
apache-1.1 | apache (?:software )?licen[sc]e <1.1> | apache org licenses license 1 1
apache-2.0 | apache (?:software )?licen[sc]e <2.0> | apache org licenses license 2 0
apache | apache (?:software )?licen[sc]e | apache org licenses
apsl-2.0 | apple public source licen[sc]e <2.0> | opensource apple com apsl
artistic-1.0 | artistic licen[sc]e <1.0> | opensource org licenses artistic 1 0
artistic-2.0 | artistic licen[sc]e <2.0> | perlfoundation org artistic licen[sc]e 2 0
beerware | beer ?ware licen[sc]e
blueoak-1.0.0 | blue oak model licen[sc]e(?: 1 0 0)? | blueoakcouncil org license 1 0 0
bsd-2-clause | (?:simplified|2 clause|freebsd) bsd licen[sc]e | opensource org licenses bsd 2 clause
bsd-3-clause | (?:revised|new|modified|3 clause) bsd licen[sc]e | opensource org licenses bsd 3 clause
bsd-4-clause | (?:original|4 clause) bsd licen[sc]e | spdx org licenses bsd 4 clause
bsd | bsd (?:style )?licen[sc]e | opensource org licenses bsd license
bsl-1.0 | boost software licen[sc]e <1.0> | boost org license 1 0
busl-1.1 | business source licen[sc]e <1.1> | mariadb com bsl11
cc0-1.0 | cc0 1 0(?: universal)? | creativecommons org publicdomain zero 1 0
cc0 | creative commons zero | creativecommons org publicdomain zero
cc-pdm-1.0 | public domain mark 1 0 | creativecommons org publicdomain mark 1 0
cc-by-2.0 | cc by 2 0 | creativecommons org licenses by 2 0
cc-by-2.5 | cc by 2 5 | creativecommons org licenses by 2 5
cc-by-3.0 | cc by 3 0 | creativecommons org licenses by 3 0
cc-by-4.0 | cc by 4 0 | creativecommons org licenses by 4 0
cc-by-sa-2.0 | cc by sa 2 0 | creativecommons org licenses by sa 2 0
cc-by-sa-2.5 | cc by sa 2 5 | creativecommons org licenses by sa 2 5
cc-by-sa-3.0 | cc by sa 3 0 | creativecommons org licenses by sa 3 0
cc-by-sa-4.0 | cc by sa 4 0 | creativecommons org licenses by sa 4 0
cc-by-sa | creative commons attribution share ?alike | creativecommons org licenses by sa
cc-by-nd-3.0 | cc by nd 3 0 | creativecommons org licenses by nd 3 0
cc-by-nd-4.0 | cc by nd 4 0 | creativecommons org licenses by nd 4 0
cc-by-nd | creative commons attribution no ?deriv(?:ative)?s | creativecommons org licenses by nd
cc-by-nc-2.0 | cc by nc 2 0 | creativecommons org licenses by nc 2 0
cc-by-nc-3.0 | cc by nc 3 0 | creativecommons org licenses by nc 3 0
cc-by-nc-4.0 | cc by nc 4 0 | creativecommons org licenses by nc 4 0
cc-by-nc | creative commons attribution non ?commercial | creativecommons org licenses by nc
cc-by-nc-sa-3.0 | cc by nc sa 3 0 | creativecommons org licenses by nc sa 3 0
cc-by-nc-sa-4.0 | cc by nc sa 4 0 | creativecommons org licenses by nc sa 4 0
cc-by-nc-sa | creative commons attribution non ?commercial share ?alike | creativecommons org licenses by nc sa
cc-by-nc-nd-3.0 | cc by nc nd 3 0 | creativecommons org licenses by nc nd 3 0
cc-by-nc-nd-4.0 | cc by nc nd 4 0 | creativecommons org licenses by nc nd 4 0
cc-by-nc-nd | creative commons attribution non ?commercial no ?deriv(?:ative)?s | creativecommons org licenses by nc nd
cddl-1.0 | common development and distribution licen[sc]e <1.0> | opensource org licenses cddl 1 0
cddl | common development and distribution licen[sc]e | opensource org licenses cddl
cecill-2.1 | cecill (?:free software )?licen[sc]e <2.1> | cecill info licences licence cecill v2 1
cecill | cecill (?:free software )?licen[sc]e | cecill info licences
cpal-1.0 | common public attribution licen[sc]e <1.0> | opensource org licenses cpal 1 0
cpl-1.0 | common public licen[sc]e <1.0> | opensource org licenses cpl 1 0
ecl-2.0 | educational community licen[sc]e <2.0> | opensource org licenses ecl 2 0
elastic-2.0 | elastic licen[sc]e <2.0> | elastic co licensing elastic license
epl-1.0 | eclipse public licen[sc]e <1.0> | eclipse org legal epl v10
epl-2.0 | eclipse public licen[sc]e <2.0> | eclipse org legal epl 2 0
epl | eclipse public licen[sc]e | eclipse org legal
eupl-1.2 | european union public licen[sc]e <1.2> | joinup ec europa eu collection eupl
eupl | european union public licen[sc]e
gfdl-1.2 | gnu free documentation licen[sc]e <1.2> | gnu org licenses old licenses fdl 1 2
gfdl-1.3 | gnu free documentation licen[sc]e <1.3> | gnu org licenses fdl 1 3
gfdl | gnu free documentation licen[sc]e | gnu org licenses fdl
gpl-2.0 | gnu general public licen[sc]e <2.0> | gnu org licenses old licenses gpl 2 0
gpl-3.0 | gnu general public licen[sc]e <3.0> | gnu org licenses gpl 3 0
gpl-2.0 | gnu gpl <2.0> | opensource org licenses gpl 2 0
gpl-3.0 | gnu gpl <3.0> | opensource org licenses gpl 3 0
gpl | gnu general public licen[sc]e | gnu org licenses gpl
hpnd | historical permission notice and disclaimer | opensource org licenses hpnd
isc | isc licen[sc]e | opensource org licenses isc
lgpl-2.1 | gnu (?:lesser|library) general public licen[sc]e <2.1> | gnu org licenses old licenses lgpl 2 1
lgpl-3.0 | gnu lesser general public licen[sc]e <3.0> | gnu org licenses lgpl 3 0
lgpl | gnu (?:lesser|library) general public licen[sc]e | gnu org licenses lgpl
lppl-1.3c | latex project public licen[sc]e(?: version 1 3c)? | latex project org lppl
mit-0 | mit no attribution licen[sc]e | opensource org licenses mit 0
mit | mit licen[sc]e | opensource org licenses mit
mpl-1.1 | mozilla public licen[sc]e <1.1> | mozilla org mpl 1 1
mpl-2.0 | mozilla public licen[sc]e <2.0> | mozilla org mpl 2 0
mpl | mozilla public licen[sc]e | mozilla org mpl
ms-pl | microsoft public licen[sc]e | opensource org licenses ms pl
ms-rl | microsoft reciprocal licen[sc]e | opensource org licenses ms rl
mulanpsl-2.0 | mulan permissive software licen[sc]e <2.0> | license coscl org cn mulanpsl2
ncsa | university of illinois ncsa open source licen[sc]e | opensource org licenses ncsa
odbl-1.0 | open (?:data commons )?database licen[sc]e <1.0> | opendatacommons org licenses odbl
odc-by-1.0 | open data commons attribution licen[sc]e <1.0> | opendatacommons org licenses by
ofl-1.1 | sil open font licen[sc]e <1.1> | scripts sil org ofl
ogl-uk-3.0 | open government licen[sc]e <3.0> | nationalarchives gov uk doc open government licence version 3
ogl-uk | open government licen[sc]e | nationalarchives gov uk doc open government licence
openssl | openssl licen[sc]e | openssl org source license
osl-3.0 | open software licen[sc]e <3.0> | opensource org licenses osl 3 0
pddl-1.0 | public domain dedication and licen[sc]e | opendatacommons org licenses pddl
php-3.01 | php licen[sc]e <3.01> | php net license 3 01
postgresql | postgresql licen[sc]e | postgresql org about licence
psf-2.0 | python software foundation licen[sc]e(?: version 2)? | docs python org 3 license
ruby | ruby licen[sc]e | ruby lang org en about license
sspl-1.0 | server side public licen[sc]e(?: version 1)? | mongodb com licensing server side public license
unlicense | the unlicense | unlicense org
upl-1.0 | universal permissive licen[sc]e <1.0> | opensource org licenses upl
vim | vim licen[sc]e | vimhelp org uganda
w3c | w3c software notice and licen[sc]e | w3 org consortium legal copyright software
wtfpl | wtfpl(?: version 2)? | wtfpl net
x11 | x11 licen[sc]e | spdx org licenses x11
zlib | zlib(?: libpng)? licen[sc]e | zlib net zlib license
zpl-2.1 | zope public licen[sc]e <2.1> | opensource org licenses zpl 2 1
"""

#: Label | words that only the license's own text or its standard notice has.
TEXTS = r"""
apache-2.0 | unless required by applicable law or agreed to in writing software distributed under the license
artistic-2.0 | everyone is permitted to copy and distribute verbatim copies of this license document but changing it is not allowed preamble this license establishes
beerware | if we meet some day and you think this stuff is worth it you can buy me a beer
bsd | redistribution and use in source and binary forms with or without modification are permitted
bsd-3-clause | may be used to endorse or promote products derived from this software without specific prior written permission
bsd-4-clause | all advertising materials mentioning features or use of this software must display
bsl-1.0 | permission is hereby granted free of charge to any person or organization obtaining a copy
cc0-1.0 | to the extent possible under law .{1,80} has waived all copyright and related or neighboring rights
cddl | the contents of this file are subject to the terms of the common development and distribution
gfdl | permission is granted to copy distribute and or modify this document
gpl | you can redistribute it and or modify it under the terms of the gnu general public
lgpl | you can redistribute it and or modify it under the terms of the gnu lesser general public
agpl | you can redistribute it and or modify it under the terms of the gnu affero general public
isc | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
mit | permission is hereby granted free of charge to any person obtaining a copy of this software
mpl-2.0 | this source code form is subject to the terms of the mozilla public
ofl-1.1 | this font software is licensed under the sil open font
unlicense | this is free and unencumbered software released into the public domain
public-domain | (?:released|placed|dedicated) (?:in|into|to) the public domain
zlib | this software is provided as is without any express or implied warranty in no event will the authors be held liable
proprietary | this software is (?:the )?confidential and proprietary information
proprietary | unauthori[sz]ed (?:copying|reproduction|distribution) of this .{1,40} is (?:strictly )?prohibited
proprietary | (?:may not|must not) be (?:reproduced|copied|distributed|republished) without (?:the )?(?:prior )?(?:written )?permission
reserved | no part of this (?:publication|book|work|document) may be reproduced
"""

#: Label | phrase of which every place is reported, whatever else covers it.
PHRASES = """
cc-by | cc by
gpl | general public license
reserved | all rights reserved
"""


#: Words of which nearly every rule's keyword has one; a text without them needs no further look.
CUES = ["licen", "permission", "cc by", "cc0", "creative", "public", "gnu", "software", "reserved",
        "copyright", "source", "apache", "cecill", "prohibited", "proprietary", "reproduced",
        "under", " org ", "eupl", "wtfpl", "beer", "terms"]


class Rule(NamedTuple):
    """``priority`` is smaller for surer rules; ``keyword`` is in every text they match."""

    label: str
    priority: int
    confidence: float
    keyword: str
    pattern: str


TAG, TEXT, NOTICE, LINK, NAME, PHRASE = range(6)

#: How sure a match of each kind is that the license applies to the text it stands in.
CONFIDENCE = [1.0, 0.95, 0.9, 0.8, 0.6, 0.3]

_UNDER = (r"(?:licen[sc]ed|released|distributed|published|provided|available) under "
          r"(?:the )?(?:terms of )?(?:the |an |a )?")


def _rule(label: str, kind: int, pattern: str) -> Rule:
    """The longest run of letters that no match can lack is the keyword."""
    pattern = re.sub(r"<(\d+)\.(\d+)>", lambda v: rf"(?:version |v ?)?{v[1]}" + (
        r"(?: 0)?" if v[2] == "0" else f" {v[2]}"), pattern)
    fixed = re.sub(r"\(\?:[^()]*\)\??|\[[^]]*\]|.\?|\.\{[0-9,]*\}", "|", pattern)
    keyword = max(re.findall(r"[a-z0-9 ]+", fixed), key=len).strip()
    return Rule(label, kind, CONFIDENCE[kind], keyword, pattern)


def _lines(table: str) -> list[list[str]]:
    return [[cell.strip() for cell in re.split(r" \| ", line)]
            for line in table.strip().splitlines()]


def by_cue(rules: list[Rule]) -> dict[str, list[Rule]]:
    """Rules by the cue in their keyword, or by the keyword where it has none."""
    groups = {}
    for rule in rules:
        cue = next((cue for cue in CUES if cue in rule.keyword), rule.keyword)
        groups.setdefault(cue, []).append(rule)
    return groups


def license_rules() -> list[Rule]:
    """All rules, in order of priority."""
    rules = []
    for label, name, *link in _lines(LICENSES):
        tag = re.sub("[^a-z0-9]+", " ", label)
        rules += [_rule(label, TAG, f"spdx license identifier {tag}(?: only| or later)?"),
                  _rule(label, NOTICE, _UNDER + name), _rule(label, NAME, name)]
        rules += [_rule(label, LINK, pattern) for pattern in link]
    rules += [_rule(label, TEXT, pattern) for label, pattern in _lines(TEXTS)]
    rules += [_rule(label, PHRASE, pattern) for label, pattern in _lines(PHRASES)]
    return sorted(set(rules), key=lambda rule: rule[1])
