"""Hand-written signatures of license statements, in order of priority.

Patterns match whole words in normalized text: lowercase, with single spaces and no punctuation, so "CC BY-NC 4.0"
becomes ``cc by nc 4 0``. Each line is ``label | keywords | pattern``. Every match must contain one of the keywords as
a word, or the prefilter would miss it. The word ``license`` also matches ``licence``, and ``~`` expands to an optional
"version" or "v". A label of ``-`` marks a suppression rule, which reports nothing and suppresses the matches it covers.
"""

from __future__ import annotations

import re
from typing import NamedTuple


class Signature(NamedTuple):
    """A regular expression over normalized text, with its label, prefilter keywords and confidence."""

    label: str | None
    keywords: tuple[str, ...]
    pattern: str
    confidence: float


_FALSE_POSITIVES = """
- | mit | (?:not|no longer) (?:licensed|released|available|distributed) under the mit license
- | gpl gplv2 gplv3 | (?:not|no longer) (?:licensed|released|available|distributed) under the (?:gnu )?gpl(?:v[23])?
- | apache | (?:not|no longer) (?:licensed|released|available|distributed) under the apache license(?: ~2(?: 0)?)?
- | commons | not (?:covered by|licensed under|included in) (?:a|the) creative commons license
- | domain | (?:not|no longer|never) (?:yet )?in the public domain
- | gpl lgpl agpl | (?:in)?compatible with the (?:gnu )?[al]?gpl
- | gpl lgpl agpl | [al]?gpl (?:in)?compatible
- | domain | public domain names?
"""

_SPDX_TAGS = """
mit-0 | spdx | spdx license identifier mit 0
mit | spdx | spdx license identifier mit
apache-2 | spdx | spdx license identifier apache 2 0
apache-1.1 | spdx | spdx license identifier apache 1 1
gpl-2 | spdx | spdx license identifier gpl 2 0(?: only| or later)?
gpl-3 | spdx | spdx license identifier gpl 3 0(?: only| or later)?
lgpl-2 | spdx | spdx license identifier lgpl 2 0(?: only| or later)?
lgpl-2.1 | spdx | spdx license identifier lgpl 2 1(?: only| or later)?
lgpl-3 | spdx | spdx license identifier lgpl 3 0(?: only| or later)?
agpl-3 | spdx | spdx license identifier agpl 3 0(?: only| or later)?
gfdl | spdx | spdx license identifier gfdl 1 [123](?: only| or later)?
bsd-0-clause | spdx | spdx license identifier 0bsd
bsd-2-clause | spdx | spdx license identifier bsd 2 clause
bsd-3-clause | spdx | spdx license identifier bsd 3 clause
bsd-4-clause | spdx | spdx license identifier bsd 4 clause
mpl-1.1 | spdx | spdx license identifier mpl 1 1
mpl-2 | spdx | spdx license identifier mpl 2 0
epl-1 | spdx | spdx license identifier epl 1 0
epl-2 | spdx | spdx license identifier epl 2 0
isc | spdx | spdx license identifier isc
zlib | spdx | spdx license identifier zlib
boost | spdx | spdx license identifier bsl 1 0
business-source | spdx | spdx license identifier busl 1 1
unlicense | spdx | spdx license identifier unlicense
cc0 | spdx | spdx license identifier cc0 1 0
artistic-2 | spdx | spdx license identifier artistic 2 0
"""

_LICENSE_TEXTS = """
boost | organization | permission is hereby granted free of charge to any person or organization obtaining a copy
ofl | font | permission is hereby granted free of charge to any person obtaining a copy of the font software
unicode | unicode | permission is hereby granted free of charge to any person obtaining a copy of the unicode data
mit | hereby | permission is hereby granted free of charge to any person obtaining a copy(?: of this software)?
mit | substantial | this permission notice shall be included in all copies or substantial portions of the software
isc | hereby | distribute this software for any purpose with or without fee is hereby granted
postgresql | hereby | for any purpose without fee and without a written agreement is hereby granted
hpnd | hereby | this software and its documentation for any purpose and without fee is hereby granted
bsd-4-clause | advertising | all advertising materials mentioning features or use of this software must display
bsd-3-clause | endorse | be used to endorse or promote products derived from this software
bsd | redistribution | redistribution and use in source and binary forms with or without modification are permitted
zlib | misrepresented | the origin of this software must not be misrepresented
zlib | plainly | altered source versions must be plainly marked as such
unlicense | unencumbered | this is free and unencumbered software released into the public domain
apache-2 | asf | licensed to the apache software foundation asf under one or more contributor license agreements
apache-2 | apache | apache license version 2 0 january 2004
apache-1.1 | apache | this product includes software developed by the apache software foundation
mpl-2 | mpl | if a copy of the mpl was not distributed with this file
mpl-2 | secondary | this source code form is incompatible with secondary licenses
agpl-3 | affero | gnu affero general public license as published by the free software foundation (?:either )?version 3
lgpl-3 | lesser | gnu lesser general public license as published by the free software foundation (?:either )?version 3
lgpl-2.1 | lesser | lesser general public license as published by the free software foundation (?:either )?version 2 1
lgpl-2 | gnu | gnu library general public license as published by the free software foundation (?:either )?version 2
gpl-3 | gnu | gnu general public license as published by the free software foundation (?:either )?version 3
gpl-2 | gnu | gnu general public license as published by the free software foundation (?:either )?version 2
gfdl | invariant | with no invariant sections no front cover texts and no back cover texts
fsf-all-permissive | royalty | with or without modification are permitted in any medium without royalty
cc0 | waived | has waived all copyright and related or neighbou?ring rights
beerware | beer | you can buy me a beer in return
json | evil | the software shall be used for good not evil
sqlite-blessing | blessing | in place of a legal notice here is a blessing
perl | perl | under the same terms as (?:perl itself|the perl 5 programming language system itself)
ruby | ruby | under the same terms as ruby(?: itself)?
lppl | latex | may be distributed and or modified under the conditions of the latex project public license
ms-pl | governs | this license governs use of the accompanying software
commons-clause | sell | the license does not grant to you the right to sell the software
"""

_LICENSE_URLS = """
cc-by-nc-nd | creativecommons | creativecommons org licenses by (?:nc nd|nd nc)(?: [1-4] [05])?
cc-by-nc-sa | creativecommons | creativecommons org licenses by nc sa(?: [1-4] [05])?
cc-by-nc | creativecommons | creativecommons org licenses by nc(?: [1-4] [05])?
cc-by-nd | creativecommons | creativecommons org licenses by nd(?: [1-4] [05])?
cc-by-sa | creativecommons | creativecommons org licenses by sa(?: [1-4] [05])?
cc-by | creativecommons | creativecommons org licenses by(?: [1-4] [05])?
cc0 | creativecommons | creativecommons org publicdomain zero(?: 1 0)?
public-domain | creativecommons | creativecommons org (?:publicdomain mark|licenses publicdomain)
apache-2 | apache | apache org licenses license 2 0
mit | opensource | opensource org licenses? mit(?: license)?
bsd-2-clause | opensource | opensource org licenses? bsd 2 clause
bsd-3-clause | opensource | opensource org licenses? bsd 3 clause
isc | opensource | opensource org licenses? isc
agpl-3 | gnu | gnu org licenses agpl(?: 3 0)?
lgpl-2.1 | gnu | gnu org licenses (?:old licenses )?lgpl 2 1
lgpl-3 | gnu | gnu org licenses lgpl(?: 3 0)?
gpl-2 | gnu | gnu org licenses (?:old licenses )?gpl 2 0
gpl-3 | gnu | gnu org licenses gpl(?: 3 0)?
gfdl | gnu | gnu org (?:licenses|copyleft) fdl
mpl-2 | mozilla | mozilla org (?:en us )?mpl 2 0
epl-1 | eclipse | eclipse org legal epl v10
epl-2 | eclipse | eclipse org legal epl (?:2 0|v20)
boost | boost | boost org license 1 0
unlicense | unlicense | unlicense org
odbl | opendatacommons | opendatacommons org licenses odbl
odc-by | opendatacommons | opendatacommons org licenses by
pddl | opendatacommons | opendatacommons org licenses pddl
ofl | sil | scripts sil org ofl
ogl-uk | nationalarchives | nationalarchives gov uk doc open government license
"""

_FULL_NAMES = """
cc-by-nc-nd | attribution | (?:creative commons )?attribution non ?commercial no ?deriv(?:s|atives|ative works)
cc-by-nc-sa | attribution | (?:creative commons )?attribution non ?commercial share ?alike
cc-by-nc | attribution | (?:creative commons )?attribution non ?commercial
cc-by-nd | attribution | (?:creative commons )?attribution no ?deriv(?:s|atives|ative works)
cc-by-sa | attribution | (?:creative commons )?attribution share ?alike
cc-by-nc-nd | namensnennung | namensnennung nicht ?kommerziell keine ?bearbeitung(?:en)?
cc-by-nc-sa | namensnennung | namensnennung nicht ?kommerziell weitergabe unter gleichen bedingungen
cc-by-nc | namensnennung | namensnennung nicht ?kommerziell
cc-by-nd | namensnennung | namensnennung keine ?bearbeitung(?:en)?
cc-by-sa | namensnennung | namensnennung weitergabe unter gleichen bedingungen
cc-by | namensnennung | creative commons namensnennung
cc-by-nc-nd | commerciale | attribution pas d[ ’]utilisation commerciale pas de modifications?
cc-by-nc-sa | commerciale | attribution pas d[ ’]utilisation commerciale partage dans les mêmes conditions
cc-by-nc | commerciale | attribution pas d[ ’]utilisation commerciale
cc-by-nd | attribution | attribution pas de modifications?
cc-by-sa | attribution | attribution partage dans les mêmes conditions
cc-by-nc-nd | atribución reconocimiento | (?:atribución|reconocimiento) no ?comercial sin ?(?:derivadas|obra ?derivada)
cc-by-nc-sa | atribución reconocimiento | (?:atribución|reconocimiento) no ?comercial compartir ?igual
cc-by-nc | atribución reconocimiento | (?:atribución|reconocimiento) no ?comercial
cc-by-nd | atribución reconocimiento | (?:atribución|reconocimiento) sin ?(?:derivadas|obra ?derivada)
cc-by-sa | atribución reconocimiento | (?:atribución|reconocimiento) compartir ?igual
cc-by | commons | creative commons (?:atribución|reconocimiento)
cc-by | commons | creative commons attribution
cc0 | commons | creative commons (?:zero|cc0)(?: ~1 0)?(?: universal)?
cc0 | cc0 | cc0 (?:1 0 )?(?:universal )?public domain dedication
pddl | dedication | public domain dedication and license
public-domain | domain | public domain mark(?: 1 0)?
agpl-3 | affero | (?:gnu )?affero general public license ~3(?: 0)?
agpl | affero | (?:gnu )?affero (?:general public license|gpl)
lgpl-3 | lesser | (?:gnu )?lesser general public license ~3(?: 0)?
lgpl-2.1 | lesser | (?:gnu )?lesser general public license ~2 1
lgpl-2 | license | (?:gnu )?library general public license(?: ~2(?: 0)?)?
lgpl | lesser | (?:gnu )?lesser (?:general public license|gpl)
gpl-3 | license | (?:gnu )?general public license (?:gpl )?~3(?: 0)?
gpl-2 | license | (?:gnu )?general public license (?:gpl )?~2(?: 0)?
gpl-1 | license | (?:gnu )?general public license (?:version |v ?)1(?: 0)?
gpl-3 | gnu | version 3 of the gnu general public license
gpl-2 | gnu | version 2 of the gnu general public license
gpl | gnu | gnu (?:general )?public license
gpl | gnu | license publique générale gnu
gpl | gnu | licencia pública general (?:de )?gnu
gfdl | gnu | gnu free documentation license(?: ~1 [123])?
gfdl | gnu | gnu lizenz für freie dokumentation
gfdl | gnu | license de documentation libre gnu
gfdl | gnu | licencia de documentación libre de gnu
apache-2 | apache | apache (?:software )?license ~2(?: 0)?
apache-1.1 | apache | apache (?:software )?license ~1 1
apache-2 | apache | apache ~2(?: 0)? license
apache-2 | apache | (?:license apache|licencia apache|apache lizenz) ~2(?: 0)?
mit-0 | mit | mit no attribution(?: license)?
mit | mit | (?:under )?(?:the terms of )?(?:the )?mit (?:open source |x11 |expat )?license
mit | expat | expat license
mit | mit | (?:sous (?:la )?license|bajo (?:la )?licencia) mit
mit | lizenz | unter der mit lizenz
x11 | x11 | x11 license
bsd-0-clause | bsd | (?:bsd zero clause|zero clause bsd)(?: license)?
bsd-2-clause | bsd | (?:bsd (?:2|two) clause|(?:2|two) clause bsd)(?: license)?
bsd-2-clause | bsd freebsd | (?:simplified bsd|freebsd) license
bsd-3-clause-clear | bsd | (?:clear bsd|bsd 3 clause clear) license
bsd-3-clause | bsd | (?:bsd (?:3|three) clause|(?:3|three) clause bsd)(?: license)?
bsd-3-clause | bsd | (?:new|modified|revised) bsd license
bsd-4-clause | bsd | (?:bsd (?:4|four) clause|(?:4|four) clause bsd|original bsd) license
isc | isc | isc license
mpl-2 | mozilla | mozilla public license ~2(?: 0)?
mpl-1.1 | mozilla | mozilla public license ~1 1
mpl | mozilla | mozilla public license
npl | netscape | netscape public license
epl-2 | eclipse | eclipse public license ~2(?: 0)?
epl-1 | eclipse | eclipse public license ~1(?: 0)?
epl | eclipse | eclipse public license
edl | eclipse | eclipse distribution license
cpl | license | common public license(?: ~1 0)?
cpal | attribution | common public attribution license
ipl | ibm | ibm public license
cddl | license | common development and distribution license
eupl | european | european union public license(?: ~1 [012])?
cecill-b | cecill | cecill b(?: license)?
cecill-c | cecill | cecill c(?: license)?
cecill | cecill | cecill (?:free software )?license
artistic-2 | artistic | artistic license ~2(?: 0)?
artistic-1 | artistic | (?:perl artistic license|artistic license ~1 0)
boost | boost | boost software license(?: ~1 0)?
zlib | zlib | zlib (?:libpng )?license
python | python | python software foundation license
php | php | php license ~3 01?
postgresql | postgresql | postgresql license
openssl | openssl | openssl license
openldap | openldap | openldap public license
ncsa | ncsa | (?:university of illinois )?ncsa open source license
afl | academic | academic free license
osl | license | open software license ~[123](?: [01])?
ecl | educational | educational community license
upl | permissive | universal permissive license
ms-pl | microsoft | microsoft public license
ms-rl | microsoft | microsoft reciprocal license
apsl | apple | apple public source license
lppl | latex | latex project public license
ofl | font | (?:sil )?open font license(?: ~1 1)?
ubuntu-font | ubuntu | ubuntu font license
zpl | zope | zope public license
w3c | w3c | w3c (?:software |document |software and document )(?:notice and )?license
unicode | unicode | unicode (?:data files and software )?license
nasa | nasa | nasa open source agreement
mulan | mulan | mulan (?:permissive software license|psl)(?: ~2)?
blue-oak | oak | blue oak model license
sleepycat | sleepycat | sleepycat (?:public )?license
vim | vim | vim license
cern-ohl | cern | cern (?:open hardware license|ohl)
sspl | license | server side public license
business-source | license | business source license(?: ~1 1)?
elastic | elastic | elastic license(?: ~2(?: 0)?)?
functional-source | functional | functional source license
polyform-noncommercial | polyform | polyform noncommercial(?: license)?
polyform-shield | polyform | polyform shield(?: license)?
prosperity | prosperity | prosperity public license
hippocratic | hippocratic | hippocratic license
commons-clause | commons | commons clause license condition
openrail | license | (?:open )?responsible ai license
odbl | license | open database license
odc-by | commons | open data commons attribution(?: license)?
cdla-permissive | permissive | community data license agreement permissive
cdla-sharing | sharing | community data license agreement sharing
ogl-canada | canada | open government license canada
ogl-uk | government | open government license(?: ~[123] 0)?
etalab | ouverte | license ouverte(?: etalab| open license)?
dl-de | datenlizenz | datenlizenz deutschland
free-art | license | (?:free art license|license art libre)
open-publication | publication | open publication license
open-game | license | open gam(?:e|ing) license
beerware | beerware ware | beer ?ware license
"""

_SHORT_NAMES = """
cc-by-nc-nd | cc | cc by nc nd(?: [1-4] [05])?
cc-by-nc-sa | cc | cc by nc sa(?: [1-4] [05])?
cc-by-nc | cc | cc by nc(?: [1-4] [05])?
cc-by-nd | cc | cc by nd(?: [1-4] [05])?
cc-by-sa | cc | cc by sa(?: [1-4] [05])?
cc-by | cc | cc by (?:[1-4] [05]|license)
cc0 | cc0 | cc0(?: 1 0)?
agpl-3 | agpl agplv3 agpl3 | agpl(?: ~|v?)3(?: 0)?
lgpl-3 | lgpl lgplv3 lgpl3 | lgpl(?: ~|v?)3(?: 0)?
lgpl-2.1 | lgpl lgplv2 lgpl2 | lgpl(?: ~|v?)2 1
gpl-3 | gpl gplv3 gpl3 | (?:gnu )?gpl(?: ~|v?)3(?: 0)?
gpl-2 | gpl gplv2 gpl2 | (?:gnu )?gpl(?: ~|v?)2(?: 0)?
agpl | agpl | (?:gnu|under the) agpl
lgpl | lgpl | (?:gnu|under the) lgpl
gpl | gpl | (?:gnu|under the) gpl
gfdl | gfdl fdl | (?:gfdl|gnu fdl)
apache-2 | apache | (?:under|license) apache 2(?: 0)?
apache | apache | apache (?:software )?license
mit | mit | (?:license mit|mit licensed)
bsd | bsd | bsd (?:style |like )?licensed?
mpl-2 | mpl | mpl ~2(?: 0)?
epl-2 | epl | epl ~2 0
epl-1 | epl | epl ~1 0
cddl | cddl | cddl(?: ~1 [01])?
eupl | eupl | eupl(?: ~1 [012])?
odbl | odbl | odbl(?: ~1 0)?
sspl | sspl | sspl(?: ~1(?: 0)?)?
wtfpl | wtfpl | wtfpl
unlicense | unlicense | the unlicense
openrail | openrail | (?:creativeml |bigscience )?openrail(?: m)?
"""

_RIGHTS_RESERVATIONS = """
no-ai-training | train training | not be used (?:to train|for training) (?:ai|artificial intelligence|machine learning)
no-ai-training | mining | rights (?:are )?reserved including (?:those |rights )?for text and data mining
all-rights-reserved | reserved | all rights (?:are )?reserved
all-rights-reserved | vorbehalten | alle rechte (?:sind )?vorbehalten
all-rights-reserved | droits | tous (?:les )?droits (?:sont )?r[ée]serv[ée]s
all-rights-reserved | reservados | (?:todos los derechos reservados|reservados todos los derechos)
all-rights-reserved | reservados | todos os direitos reservados
all-rights-reserved | riservati | tutti i diritti (?:sono )?riservati
all-rights-reserved | voorbehouden | alle rechten voorbehouden
some-rights-reserved | reserved | some rights reserved
proprietary | proprietary | (?:proprietary and confidential|confidential and proprietary)
proprietary | prohibited | unauthori[sz]ed (?:copying|reproduction|distribution)(?: [a-z]+){0,8} prohibited
proprietary | reproduced | no part of this (?:publication|book|work|document|website) may be reproduced
proprietary | rewritten | may not be published broadcast rewritten or redistributed
eula | license | end user license agreement
non-commercial | commercial noncommercial | for (?:personal (?:and )?)?non ?commercial (?:use|purposes) only
research-only | purposes | for (?:academic|research)(?: and educational)? purposes only
public-domain | domain | (?:released|placed|dedicated) (?:in|into|to) the public domain
public-domain | domain | (?:work|file|image|code|text|book) is in the public domain
public-domain | gemeinfrei | (?:werk|datei|text) ist gemeinfrei
public-domain | domaine | est dans le domaine public
public-domain | dominio | (?:es de|está en el) dominio público
creative-commons | commons | creative commons (?:license|lizenz)
"""


def _parse_signatures(table: str, confidence: float) -> list[Signature]:
    rules = []
    for line in table.strip().splitlines():
        label, keywords, pattern = line.split(" | ")
        keyword_variants = (
            *keywords.split(),
            *(["licence"] if "license" in keywords.split() else []),
        )
        pattern = re.sub(r"\blicense", "licen[cs]e", pattern).replace(
            "~", "(?:version |ver |v ?)?"
        )
        rules.append(
            Signature(
                None if label == "-" else label, keyword_variants, pattern, confidence
            )
        )
    return rules


SIGNATURES = (
    *_parse_signatures(_FALSE_POSITIVES, 0.0),
    *_parse_signatures(_SPDX_TAGS, 1.0),
    *_parse_signatures(_LICENSE_TEXTS, 0.95),
    *_parse_signatures(_LICENSE_URLS, 0.9),
    *_parse_signatures(_FULL_NAMES, 0.85),
    *_parse_signatures(_SHORT_NAMES, 0.7),
    *_parse_signatures(_RIGHTS_RESERVATIONS, 0.5),
)
