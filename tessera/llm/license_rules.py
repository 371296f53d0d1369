"""Signatures of software, content and data licences, as regular expressions over plain words.

A text is compared as its words in lower case with one space between them, punctuation left out: "BSD-3-Clause"
is ``bsd 3 clause``. Every name gives three rules: the name after words that grant a licence, its identifier in a
machine-readable tag, and the bare name.
"""

from __future__ import annotations

import re
from typing import NamedTuple

#: Label, a word in every match, and the licence's name. ``{v}`` is an optional "version" or "v".
NAMES = r"""
gpl | gnu | gnu (?:general public licen[cs]e|gpl)
gpl | gpl | gpl(?: licen[cs]ed?)?
gpl-1.0 | general | gnu general public licen[cs]e {v}1(?: 0)?
gpl-1.0 | gpl | (?:gnu )?gpl {v}1(?: 0)?
gpl-2.0 | general | gnu general public licen[cs]e(?: as published by the free software foundation)?(?: either)? {v}2(?: 0)?(?: only)?
gpl-2.0 | gpl | (?:gnu )?gpl {v}2(?: 0)?(?: only)?
gpl-2.0 | gplv2 | (?:gnu )?gplv2(?: 0)?(?: only)?
gpl-2.0-or-later | general | gnu general public licen[cs]e(?: as published by the free software foundation)?(?: either)? {v}2(?: 0)?(?: of the licen[cs]e)? or(?: at your option)? (?:any )?later(?: version)?
gpl-2.0-or-later | gpl | (?:gnu )?gpl {v}2(?: 0)? or (?:any )?later(?: version)?
gpl-3.0 | general | gnu general public licen[cs]e(?: as published by the free software foundation)?(?: either)? {v}3(?: 0)?(?: only)?
gpl-3.0 | gpl | (?:gnu )?gpl {v}3(?: 0)?(?: only)?
gpl-3.0 | gplv3 | (?:gnu )?gplv3(?: 0)?(?: only)?
gpl-3.0-or-later | general | gnu general public licen[cs]e(?: as published by the free software foundation)?(?: either)? {v}3(?: 0)?(?: of the licen[cs]e)? or(?: at your option)? (?:any )?later(?: version)?
gpl-3.0-or-later | gpl | (?:gnu )?gpl {v}3(?: 0)? or (?:any )?later(?: version)?
lgpl | public | gnu (?:lesser|library) general public licen[cs]e
lgpl | lgpl | (?:gnu )?lgpl(?: licen[cs]ed?)?
lgpl-2.0 | library | gnu library general public licen[cs]e {v}2(?: 0)?
lgpl-2.1 | lesser | gnu lesser general public licen[cs]e(?: as published by the free software foundation)?(?: either)? {v}2 1
lgpl-2.1 | lgpl | (?:gnu )?lgpl {v}2 1
lgpl-3.0 | lesser | gnu lesser general public licen[cs]e(?: as published by the free software foundation)?(?: either)? {v}3(?: 0)?
lgpl-3.0 | lgpl | (?:gnu )?lgpl {v}3(?: 0)?
agpl-3.0 | affero | gnu affero general public licen[cs]e(?: {v}3(?: 0)?)?
agpl-3.0 | agpl | (?:gnu )?agpl(?: {v}3(?: 0)?)?
gfdl | documentation | gnu free documentation licen[cs]e(?: {v}1 [0-3])?
gfdl | gfdl | (?:gnu )?gfdl(?: {v}1 [0-3])?
mit | mit | mit(?: x11)? licen[cs]ed?
mit | expat | expat licen[cs]e
mit-0 | mit | mit(?: licen[cs]e)? (?:0|no attribution)(?: licen[cs]e)?
x11 | x11 | x11 licen[cs]e
apache-1.0 | apache | apache(?: software)?(?: licen[cs]e)? {v}1 0
apache-1.1 | apache | apache(?: software)?(?: licen[cs]e)? {v}1 1
apache-2.0 | apache | apache(?: software)?(?: licen[cs]e)? {v}2(?: 0)?(?: licen[cs]e)?
apache | apache | apache(?: software)? licen[cs]ed?
bsd | bsd | (?:modified |simplified |new |original )?bsd(?: style)? licen[cs]ed?
bsd-1-clause | bsd | bsd 1 clause(?: licen[cs]e)?
bsd-2-clause | bsd | (?:bsd (?:2|two) clause|(?:2|two) clause bsd|simplified bsd|freebsd)(?: licen[cs]e)?
bsd-2-clause-patent | patent | bsd 2 clause plus patent(?: licen[cs]e)?
bsd-3-clause | bsd | (?:bsd (?:3|three) clause|(?:3|three) clause bsd|new bsd|modified bsd|revised bsd)(?: licen[cs]e)?
bsd-3-clause-clear | clear | (?:bsd 3 clause clear|clear bsd)(?: licen[cs]e)?
bsd-4-clause | bsd | (?:bsd (?:4|four) clause|(?:4|four) clause bsd|original bsd)(?: licen[cs]e)?
0bsd | bsd | (?:zero clause bsd|bsd zero clause|bsd 0 clause)(?: licen[cs]e)?
0bsd | 0bsd | 0bsd(?: licen[cs]e)?
isc | isc | isc licen[cs]ed?
mpl-1.0 | mozilla | mozilla public licen[cs]e {v}1 0
mpl-1.1 | mozilla | mozilla public licen[cs]e {v}1 1
mpl-1.1 | mpl | mpl {v}1 1
mpl-2.0 | mozilla | mozilla public licen[cs]e {v}2(?: 0)?
mpl-2.0 | mpl | mpl {v}2(?: 0)?
mpl | mozilla | mozilla public licen[cs]e
epl-1.0 | eclipse | eclipse public licen[cs]e {v}1(?: 0)?
epl-1.0 | epl | epl {v}1 0
epl-2.0 | eclipse | eclipse public licen[cs]e {v}2(?: 0)?
epl-2.0 | epl | epl {v}2 0
epl | eclipse | eclipse public licen[cs]e
edl-1.0 | eclipse | eclipse distribution licen[cs]e(?: {v}1 0)?
eupl-1.1 | european | european union public licen[cs]e {v}1 1
eupl-1.1 | eupl | eupl {v}1 1
eupl-1.2 | european | european union public licen[cs]e {v}1 2
eupl-1.2 | eupl | eupl {v}1 2
cddl-1.0 | distribution | common development and distribution licen[cs]e(?: {v}1(?: 0)?)?
cddl-1.0 | cddl | cddl(?: {v}1 0)?
cddl-1.1 | cddl | cddl {v}1 1
cpl-1.0 | common | common public licen[cs]e(?: {v}1(?: 0)?)?
cpal-1.0 | attribution | common public attribution licen[cs]e(?: {v}1 0)?
ms-pl | microsoft | microsoft public licen[cs]e
ms-rl | microsoft | microsoft reciprocal licen[cs]e
artistic-1.0 | artistic | artistic licen[cs]e(?: {v}1(?: 0)?)?
artistic-2.0 | artistic | artistic licen[cs]e {v}2(?: 0)?
artistic-perl | perl | (?:same terms as perl(?: itself)?|perl artistic licen[cs]e)
bsl-1.0 | boost | boost software licen[cs]e(?: {v}1 0)?
busl-1.1 | business | business source licen[cs]e(?: {v}1 1)?
sspl-1.0 | side | server side public licen[cs]e(?: {v}1)?
elastic-2.0 | elastic | elastic licen[cs]e(?: {v}2(?: 0)?)?
zlib | zlib | zlib(?: libpng)? licen[cs]e
libpng | libpng | libpng licen[cs]e
unlicense | unlicense | (?:the )?unlicense
wtfpl | wtfpl | wtfpl(?: {v}2)?
psf-2.0 | python | python(?: software foundation)? licen[cs]e(?: {v}2(?: 0)?)?
php-3.01 | php | php licen[cs]e(?: {v}3(?: 01)?)?
ruby | ruby | ruby licen[cs]e
openssl | openssl | openssl licen[cs]e
postgresql | postgresql | postgresql licen[cs]e
ofl-1.1 | sil | sil open font licen[cs]e(?: {v}1 1)?
ofl-1.1 | ofl | (?:sil )?ofl(?: {v}1 1)?
ncsa | ncsa | (?:university of illinois )?ncsa(?: open source)? licen[cs]e
afl-3.0 | academic | academic free licen[cs]e(?: {v}3(?: 0)?)?
osl-3.0 | open | open software licen[cs]e(?: {v}3(?: 0)?)?
ecl-2.0 | educational | educational community licen[cs]e(?: {v}2(?: 0)?)?
lppl-1.3c | latex | latex project public licen[cs]e(?: {v}1 3c?)?
upl-1.0 | universal | universal permissive licen[cs]e(?: {v}1 0)?
ijg | jpeg | independent jpeg group licen[cs]e
w3c | w3c | w3c(?: software)?(?: notice and)? licen[cs]e
cecill-2.1 | cecill | cecill(?: free software)?(?: licen[cs]e)?(?: {v}2(?: 1)?)?
mulanpsl-2.0 | mulan | mulan permissive software licen[cs]e(?: {v}2)?
cc0-1.0 | cc0 | (?:creative commons )?cc0(?: {v}?1 0)?(?: universal)?
cc0-1.0 | zero | creative commons zero(?: {v}1 0)?(?: universal)?
cc-by | cc | cc by(?: [1-4] [05])?
cc-by | attribution | creative commons attribution(?: [1-4] [05])?(?: international| unported| generic)?(?: licen[cs]e)?
cc-by-sa | cc | cc by sa(?: [1-4] [05])?
cc-by-sa | alike | creative commons attribution share ?alike(?: [1-4] [05])?(?: international| unported| generic)?(?: licen[cs]e)?
cc-by-sa | sharealike | creative commons attribution sharealike(?: [1-4] [05])?(?: international| unported| generic)?(?: licen[cs]e)?
cc-by-nd | cc | cc by nd(?: [1-4] [05])?
cc-by-nd | attribution | creative commons attribution no ?deriv(?:ative)?s?(?: works)?(?: [1-4] [05])?(?: international| unported| generic)?(?: licen[cs]e)?
cc-by-nc | cc | cc by nc(?: [1-4] [05])?
cc-by-nc | attribution | creative commons attribution non ?commercial(?: [1-4] [05])?(?: international| unported| generic)?(?: licen[cs]e)?
cc-by-nc-sa | cc | cc by nc sa(?: [1-4] [05])?
cc-by-nc-sa | attribution | creative commons attribution non ?commercial share ?alike(?: [1-4] [05])?(?: international| unported| generic)?(?: licen[cs]e)?
cc-by-nc-nd | cc | cc by nc nd(?: [1-4] [05])?
cc-by-nc-nd | attribution | creative commons attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?(?: [1-4] [05])?(?: international| unported| generic)?(?: licen[cs]e)?
cc | commons | creative commons(?: licen[cs]ed?)?
odbl-1.0 | database | open (?:data commons open )?database licen[cs]e(?: {v}1 0)?
odbl-1.0 | odbl | odbl(?: {v}1 0)?
odc-by-1.0 | commons | open data commons attribution licen[cs]e(?: {v}1 0)?
pddl-1.0 | dedication | (?:open data commons )?public domain dedication and licen[cs]e
cdla-permissive-2.0 | community | community data licen[cs]e agreement permissive(?: {v}2 0)?
cdla-sharing-1.0 | community | community data licen[cs]e agreement sharing(?: {v}1 0)?
ogl-uk-3.0 | government | open government licen[cs]e(?: {v}3(?: 0)?)?
etalab-2.0 | etalab | (?:etalab )?licence ouverte(?: etalab)?(?: {v}2 0)?
openrail | openrail | (?:creativeml |bigscience )?openrail(?: m)?(?: licen[cs]e)?
public-domain | domain | (?:in|into|to) the public domain
"""

#: Label, a word in every match, and a passage that only this licence's own text or notice has.
PASSAGES = r"""
mit | sublicense | to use copy modify merge publish distribute sublicense and or sell copies of the software
mit | granted | permission is hereby granted free of charge to any person obtaining a copy of this software
isc | purpose | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
bsd | redistribution | redistribution and use in source and binary forms with or without modification are permitted
bsd-3-clause | endorse | may be used to endorse or promote products derived from this software without specific prior written permission
bsd-4-clause | advertising | all advertising materials mentioning features or use of this software must display the following acknowledge?ment
apache-2.0 | compliance | you may not use this file except in compliance with the licen[cs]e
gpl | redistribute | this program is free software you can redistribute it and or modify it under the terms of the gnu general public licen[cs]e
lgpl | redistribute | this library is free software you can redistribute it and or modify it under the terms of the gnu (?:lesser|library) general public licen[cs]e
gpl | fitness | without even the implied warranty of merchantability or fitness for a particular purpose see the gnu general public licen[cs]e
mpl-2.0 | mozilla | this source code form is subject to the terms of the mozilla public licen[cs]e v ?2 0
unlicense | unencumbered | this is free and unencumbered software released into the public domain
zlib | misrepresented | altered source versions must be plainly marked as such and must not be misrepresented as being the original software
bsl-1.0 | boost | distributed under the boost software licen[cs]e version 1 0
cc0-1.0 | waived | has waived all copyright and related or neighboring rights to this work
ofl-1.1 | reserved | with reserved font name
wtfpl | fuck | do what the fuck you want to public licen[cs]e
proprietary | reserved | all rights reserved
proprietary | confidential | (?:proprietary and confidential|confidential and proprietary)
proprietary | prohibited | unauthori[sz]ed (?:copying|reproduction|distribution)(?: of this file)?(?: via any medium)? is strictly prohibited
"""

GRANT = (r"(?:licen[cs]ed|released|distributed|published|available|provided|made available|covered|redistributed)?(?: ?only)? ?"
         r"(?:under|subject to|according to|in accordance with)(?: the)?(?: terms(?: and conditions)? of)?(?: the| an?)? ")


class Rule(NamedTuple):
    """``level`` orders rules by how much they say: 0 a passage or phrase, 1 a tag, 2 a grant, 3 a bare name."""

    label: str
    keyword: str
    level: int
    pattern: str


def _table(text: str) -> list[list[str]]:
    return [line.split(" | ") for line in text.replace("{v}?", "{v}").replace("{v}", "(?:version |v ?)?").strip().splitlines()]


def license_rules() -> list[Rule]:
    """All rules, the more telling first."""
    names = _table(NAMES)
    tags = sorted({label for label, _, _ in names})
    return ([Rule(label, keyword, 0, pattern) for label, keyword, pattern in _table(PASSAGES)]
            + [Rule(label, "spdx", 1, "spdx licen[cs]e identifier " + re.sub("[^a-z0-9]+", " ", label)) for label in tags]
            + [Rule(label, keyword, 2, GRANT + pattern) for label, keyword, pattern in names]
            + [Rule(label, keyword, 3, pattern) for label, keyword, pattern in names])
