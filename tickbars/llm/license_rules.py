"""Signatures of software, data and content licenses.

One rule a line: label, rank, keyword, pattern.  Rules are applied to texts of
lower-case words with single spaces and no punctuation ("version 2 0" for
"Version 2.0").  A rule is only tried on texts that hold its keyword, so every
match of its pattern must hold that too.  Rank 1 is a statement that names one
license exactly, rank 2 a sentence of its text or a name with a version, rank 3
a bare name.  Among rules of one rank, the first comes first.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from tickbars.llm.expressions import NO_ALNUM


class Rule(NamedTuple):
    label: str
    rank: int
    keyword: str
    pattern: str


_RULES = """
mit | 1 | identifier mit | spdx license identifier mit
mit | 1 | mit license | (?:released|licensed|distributed|available) under (?:the )?(?:terms of the )?mit license
mit | 2 | free of charge | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
mit | 2 | as is without | the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement
mit | 3 | mit licen | (?:the )?mit licen[sc]ed?
mit | 3 | expat licen | expat licen[sc]e
mit-0 | 1 | identifier mit | spdx license identifier mit 0
mit-0 | 3 | no attribution | mit no attribution(?: license)?
x11 | 1 | identifier x11 | spdx license identifier x11
x11 | 2 | x consortium | except as contained in this notice the name of the x consortium shall not be used
x11 | 3 | x11 licen | x11 licen[sc]e
isc | 1 | identifier isc | spdx license identifier isc
isc | 2 | with or without fee | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that
isc | 3 | isc licen | (?:the )?isc licen[sc]e
0bsd | 1 | identifier 0bsd | spdx license identifier 0bsd
0bsd | 2 | with or without fee | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted(?! provided)
0bsd | 3 | bsd | (?:zero clause bsd|bsd zero clause|0bsd)(?: license)?
bsd-1-clause | 1 | identifier bsd | spdx license identifier bsd 1 clause
bsd-2-clause | 1 | identifier bsd | spdx license identifier bsd 2 clause
bsd-2-clause | 2 | bsd | (?:simplified bsd|bsd 2 clause|2 clause bsd|two clause bsd|freebsd) licen[sc]e
bsd-3-clause | 1 | identifier bsd | spdx license identifier bsd 3 clause
bsd-3-clause | 2 | endorse or promote | neither the name of (?:the )?[^ ]+(?: [^ ]+){0,8} nor the names of its contributors may be used to endorse or promote products
bsd-3-clause | 2 | bsd | (?:new bsd|modified bsd|revised bsd|bsd 3 clause|3 clause bsd|three clause bsd) licen[sc]e
bsd-4-clause | 1 | identifier bsd | spdx license identifier bsd 4 clause
bsd-4-clause | 2 | advertising materials mentioning | all advertising materials mentioning features or use of this software must display the following acknowledgement
bsd-4-clause | 2 | bsd | (?:original bsd|old bsd|bsd 4 clause|4 clause bsd) licen[sc]e
bsd | 2 | redistribution and use | redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met
bsd | 3 | bsd | (?:bsd licen[sc]ed?|bsd style licen[sc]e)
bsd | 3 | berkeley software distribution | berkeley software distribution licen[sc]e
apache-1.0 | 1 | identifier apache | spdx license identifier apache 1 0
apache-1.0 | 2 | apache | apache (?:software )?license version 1 0
apache-1.1 | 1 | identifier apache | spdx license identifier apache 1 1
apache-1.1 | 2 | apache | apache (?:software )?license version 1 1
apache-2.0 | 1 | identifier apache | spdx license identifier apache 2 0
apache-2.0 | 1 | apache license version | licensed under the apache license version 2 0
apache-2.0 | 2 | apache | apache (?:software )?(?:license|licence)(?: version| v)? ?2(?: 0)?
apache-2.0 | 2 | apache org licenses | http[s]? www apache org licenses license 2 0
apache-2.0 | 2 | asf under one | licensed to the apache software foundation asf under one or more contributor license agreements
apache | 3 | apache | (?:the )?apache (?:software )?licen[sc]e
gpl-1.0 | 1 | identifier gpl | spdx license identifier gpl 1 0(?: only| or later)?
gpl-1.0 | 2 | general public license | gnu general public license version 1(?: 0)?
gpl-2.0-only | 1 | identifier gpl | spdx license identifier gpl 2 0(?: only)?(?! or later)
gpl-2.0-or-later | 1 | identifier gpl | spdx license identifier gpl 2 0 or later
gpl-2.0-or-later | 1 | general public license | general public license as published by the free software foundation either version 2 of the license or at your option any later version
gpl-2.0 | 2 | general public license | gnu general public license (?:as published by the free software foundation )?(?:version|v) ?2(?: 0)?
gpl-2.0 | 2 | gpl | gpl ?(?:version |v)?2(?: 0)?
gpl-2.0-classpath | 2 | classpath | gpl(?: [^ ]+){0,4} with (?:the )?classpath exception
gpl-3.0-only | 1 | identifier gpl | spdx license identifier gpl 3 0(?: only)?(?! or later)
gpl-3.0-or-later | 1 | identifier gpl | spdx license identifier gpl 3 0 or later
gpl-3.0-or-later | 1 | general public license | general public license as published by the free software foundation either version 3 of the license or at your option any later version
gpl-3.0 | 1 | general public license | licensed under the gnu general public license version 3(?: 0)?
gpl-3.0 | 2 | general public license | gnu general public license (?:as published by the free software foundation )?(?:version|v) ?3(?: 0)?
gpl-3.0 | 2 | gpl | gpl ?(?:version |v)?3(?: 0)?
gpl | 3 | general public license | (?:gnu )?general public license
gpl | 3 | gnu gpl | gnu gpl
lgpl-2.0 | 1 | identifier lgpl | spdx license identifier lgpl 2 0(?: only| or later)?
lgpl-2.0 | 2 | library general public license | gnu library general public license(?: version 2(?: 0)?)?
lgpl-2.1 | 1 | identifier lgpl | spdx license identifier lgpl 2 1(?: only| or later)?
lgpl-2.1 | 2 | lesser general public license | gnu lesser general public license (?:as published by the free software foundation )?(?:either )?version 2 1
lgpl-2.1 | 2 | lgpl | lgpl ?(?:version |v)?2 1
lgpl-3.0 | 1 | identifier lgpl | spdx license identifier lgpl 3 0(?: only| or later)?
lgpl-3.0 | 2 | lesser general public license | gnu lesser general public license (?:as published by the free software foundation )?(?:either )?version 3(?: 0)?
lgpl-3.0 | 2 | lgpl | lgpl ?(?:version |v)?3(?: 0)?
lgpl | 3 | lesser general public license | (?:gnu )?lesser general public license
agpl-1.0 | 2 | affero general public | affero general public license version 1(?: 0)?
agpl-3.0 | 1 | identifier agpl | spdx license identifier agpl 3 0(?: only| or later)?
agpl-3.0 | 2 | affero general public | (?:gnu )?affero general public license (?:as published by the free software foundation )?(?:either )?version 3(?: 0)?
agpl | 3 | affero general public | (?:gnu )?affero general public license
agpl | 3 | agpl | (?:gnu )?agpl(?: ?v?3(?: 0)?)?
gfdl-1.1 | 2 | free documentation license | gnu free documentation license version 1 1
gfdl-1.2 | 2 | free documentation license | gnu free documentation license version 1 2
gfdl-1.3 | 2 | free documentation license | gnu free documentation license version 1 3
gfdl | 3 | free documentation license | (?:gnu )?free documentation license
mpl-1.0 | 2 | mozilla public license | mozilla public license version 1 0
mpl-1.1 | 1 | identifier mpl | spdx license identifier mpl 1 1
mpl-1.1 | 2 | mozilla public license | mozilla public license version 1 1
mpl-2.0 | 1 | identifier mpl | spdx license identifier mpl 2 0
mpl-2.0 | 1 | mozilla public license | this source code form is subject to the terms of the mozilla public license v 2 0
mpl-2.0 | 2 | mozilla public license | mozilla public license (?:version |v ?)?2(?: 0)?
mpl | 3 | mozilla public licen | mozilla public licen[sc]e
npl-1.1 | 2 | netscape public license | netscape public license(?: version 1 [01])?
epl-1.0 | 1 | identifier epl | spdx license identifier epl 1 0
epl-1.0 | 2 | eclipse public license | eclipse public license (?:version |v ?)?1(?: 0)?
epl-2.0 | 1 | identifier epl | spdx license identifier epl 2 0
epl-2.0 | 2 | eclipse public license | eclipse public license (?:version |v ?)?2(?: 0)?
epl | 3 | eclipse public licen | eclipse public licen[sc]e
edl-1.0 | 2 | eclipse distribution license | eclipse distribution license(?: version 1 0| v ?1 0)?
cddl-1.0 | 1 | identifier cddl | spdx license identifier cddl 1 0
cddl-1.0 | 2 | common development | common development and distribution license (?:cddl )?version 1 0
cddl-1.1 | 2 | common development | common development and distribution license (?:cddl )?version 1 1
cddl | 3 | common development | common development and distribution license
cpl-1.0 | 2 | common public | common public license(?: version 1 0| v ?1 0)?
ipl-1.0 | 2 | ibm public | ibm public license(?: version 1 0| v ?1 0)?
eupl-1.1 | 2 | european union public | european union public licen[sc]e (?:version |v ?)1 1
eupl-1.2 | 1 | identifier eupl | spdx license identifier eupl 1 2
eupl-1.2 | 2 | european union public | european union public licen[sc]e (?:version |v ?)1 2
eupl | 3 | european union public | european union public licen[sc]e
osl-3.0 | 2 | open software license | open software license (?:version |v ?)3(?: 0)?
osl | 3 | open software license | open software license
afl-3.0 | 2 | academic free | academic free license (?:version |v ?)3(?: 0)?
afl | 3 | academic free | academic free license
artistic-1.0 | 2 | artistic license | artistic license (?:version )?1(?: 0)?
artistic-2.0 | 1 | identifier artistic | spdx license identifier artistic 2 0
artistic-2.0 | 2 | artistic license | artistic license (?:version )?2(?: 0)?
artistic | 3 | artistic license | (?:perl )?artistic license
perl | 2 | as perl itself | under the same terms as perl itself
zlib | 1 | identifier zlib | spdx license identifier zlib
zlib | 2 | misrepresented | the origin of this software must not be misrepresented you must not claim that you wrote the original software
zlib | 3 | zlib | zlib(?: libpng)? licen[sc]e
libpng | 3 | libpng licen | (?:the )?libpng licen[sc]e
bsl-1.0 | 1 | identifier bsl | spdx license identifier bsl 1 0
bsl-1.0 | 2 | boost software license | (?:distributed under the )?boost software license(?: version 1 0| v ?1 0)?
unlicense | 1 | identifier unlicense | spdx license identifier unlicense
unlicense | 2 | public domain | this is free and unencumbered software released into the public domain
unlicense | 3 | unlicense | the unlicense
wtfpl | 1 | identifier wtfpl | spdx license identifier wtfpl
wtfpl | 2 | public license | do what the f[^ ]* you want to public license
beerware | 2 | beer in return | you can buy me a beer in return
beerware | 3 | beer | beer ?ware licen[sc]e
cc0-1.0 | 1 | identifier cc0 | spdx license identifier cc0 1 0
cc0-1.0 | 2 | cc0 | cc0(?: 1 0)?(?: universal)?
cc0-1.0 | 2 | creative commons | creative commons (?:zero|public domain dedication)
cc-by-1.0 | 2 | by 1 0 | (?:licensed under )?(?:cc|creative commons) by 1 0
cc-by-2.0 | 2 | by 2 0 | (?:licensed under )?(?:cc|creative commons) by 2 0
cc-by-2.5 | 2 | by 2 5 | (?:licensed under )?(?:cc|creative commons) by 2 5
cc-by-3.0 | 2 | by 3 0 | (?:licensed under )?(?:cc|creative commons) by 3 0
cc-by-4.0 | 1 | identifier cc | spdx license identifier cc by 4 0
cc-by-4.0 | 2 | by 4 0 | (?:licensed under )?(?:cc|creative commons) by 4 0
cc-by-4.0 | 2 | attribution 4 0 | creative commons attribution 4 0(?: international)?(?: license)?
cc-by-3.0 | 2 | attribution 3 0 | creative commons attribution 3 0(?: unported)?(?: license)?
cc-by-sa-2.0 | 2 | by sa 2 | (?:licensed under )?(?:cc|creative commons) by sa 2 0
cc-by-sa-2.5 | 2 | by sa 2 | (?:licensed under )?(?:cc|creative commons) by sa 2 5
cc-by-sa-3.0 | 2 | by sa 3 | (?:licensed under )?(?:cc|creative commons) by sa 3 0
cc-by-sa-3.0 | 2 | creative commons attribution | creative commons attribution share ?alike 3 0(?: unported)?(?: license)?
cc-by-sa-4.0 | 1 | identifier cc | spdx license identifier cc by sa 4 0
cc-by-sa-4.0 | 2 | by sa 4 | (?:licensed under )?(?:cc|creative commons) by sa 4 0
cc-by-sa-4.0 | 2 | creative commons attribution | creative commons attribution share ?alike 4 0(?: international)?(?: license)?
cc-by-nd-3.0 | 2 | by nd 3 | (?:licensed under )?(?:cc|creative commons) by nd 3 0
cc-by-nd-4.0 | 2 | by nd 4 | (?:licensed under )?(?:cc|creative commons) by nd 4 0
cc-by-nd | 2 | creative commons attribution | creative commons attribution no ?deriv(?:ative)?s(?: [34] 0)?(?: international| unported)?(?: license)?
cc-by-nc-2.0 | 2 | by nc 2 | (?:licensed under )?(?:cc|creative commons) by nc 2 0
cc-by-nc-3.0 | 2 | by nc 3 | (?:licensed under )?(?:cc|creative commons) by nc 3 0
cc-by-nc-4.0 | 1 | identifier cc | spdx license identifier cc by nc 4 0
cc-by-nc-4.0 | 2 | by nc 4 | (?:licensed under )?(?:cc|creative commons) by nc 4 0
cc-by-nc-4.0 | 2 | creative commons attribution | creative commons attribution non ?commercial 4 0(?: international)?(?: license)?
cc-by-nc-sa-3.0 | 2 | by nc sa | (?:licensed under )?(?:cc|creative commons) by nc sa 3 0
cc-by-nc-sa-4.0 | 2 | by nc sa | (?:licensed under )?(?:cc|creative commons) by nc sa 4 0
cc-by-nc-nd-3.0 | 2 | by nc nd | (?:licensed under )?(?:cc|creative commons) by nc nd 3 0
cc-by-nc-nd-4.0 | 2 | by nc nd | (?:licensed under )?(?:cc|creative commons) by nc nd 4 0
cc | 3 | creative commons | creative commons(?: public)?(?: attribution)?(?: [^ ]+){0,3} licen[sc]e
odbl-1.0 | 2 | open database | open (?:data commons open )?database licen[sc]e(?: odbl)?(?: v?1 0)?
odc-by-1.0 | 2 | open data commons | open data commons attribution licen[sc]e(?: v?1 0)?
pddl-1.0 | 2 | public domain dedication | (?:open data commons )?public domain dedication and licen[sc]e
cdla-permissive | 2 | community data | community data license agreement permissive(?: version)?(?: [12] 0)?
cdla-sharing | 2 | community data | community data license agreement sharing(?: version)?(?: 1 0)?
ogl-uk-3.0 | 2 | open government | open government licen[sc]e (?:version |v ?)3(?: 0)?
ogl | 3 | open government | open government licen[sc]e
etalab-2.0 | 2 | etalab | (?:etalab licence ouverte|licence ouverte etalab)(?: 2 0)?
dl-de-by-2.0 | 2 | datenlizenz | datenlizenz deutschland namensnennung(?: version)? 2 0
ofl-1.1 | 1 | identifier ofl | spdx license identifier ofl 1 1
ofl-1.1 | 2 | open font | (?:sil )?open font licen[sc]e(?: version)?(?: 1 1)?
ufl-1.0 | 2 | ubuntu font | ubuntu font licen[sc]e(?: version)?(?: 1 0)?
psf-2.0 | 2 | python software foundation | python software foundation license(?: version 2)?
python-2.0 | 2 | python license | python license (?:version )?2(?: 0)?
ruby | 3 | ruby license | (?:the )?ruby license
php-3.01 | 2 | php license version | (?:the )?php license version 3 01
php | 3 | php license | (?:the )?php license
openssl | 3 | openssl license | (?:the )?openssl license
ssleay | 2 | eric young | this package is an ssl implementation written by eric young
ncsa | 2 | illinois ncsa open | university of illinois ncsa open source license
postgresql | 2 | postgresql | (?:the )?postgresql licen[sc]e
unicode-3.0 | 2 | unicode license | unicode license (?:version |v ?)3(?: 0)?
unicode-dfs | 2 | unicode inc license | unicode inc license agreement data files and software
icu | 3 | icu license | (?:the )?icu license
w3c | 2 | w3c | w3c (?:software notice and license|software and document notice and license|software license)
json | 2 | not evil | the software shall be used for good not evil
curl | 3 | curl license | (?:the )?curl license
vim | 3 | vim license | (?:the )?vim license
tcl | 3 | tcl tk license | tcl tk license
ftl | 2 | freetype | freetype (?:project )?license
ijg | 2 | independent jpeg | this software is based in part on the work of the independent jpeg group
hpnd | 2 | historical permission | historical permission notice and disclaimer
ms-pl | 2 | microsoft public license | microsoft public license(?: ms pl)?
ms-rl | 2 | microsoft reciprocal license | microsoft reciprocal license(?: ms rl)?
apsl-2.0 | 2 | apple public | apple public source license(?: version)?(?: 2 0)?
sleepycat | 3 | sleepycat | (?:the )?sleepycat license
qpl-1.0 | 2 | q public license | (?:the )?q public license(?: version 1 0)?
zpl-2.1 | 2 | zope public license | zope public license(?: zpl)?(?: version)?(?: 2 [01])?
lppl-1.3c | 2 | latex project public | latex project public license(?: version)?(?: 1 3c?)?
cecill-2.1 | 2 | cecill | cecill (?:free software license agreement )?(?:version |v ?)?2 1
cecill-b | 2 | cecill b | cecill b(?: license)?
cecill-c | 2 | cecill c | cecill c(?: license)?
cecill | 3 | cecill licen | cecill licen[sc]e
mulanpsl-2.0 | 2 | mulan | mulan (?:permissive software license|psl) ?(?:version |v)?2
ecl-2.0 | 2 | educational community | educational community license(?: version)?(?: 2 0)?
upl-1.0 | 2 | universal permissive | universal permissive license(?: upl)?(?: version 1 0| v ?1 0)?
blueoak-1.0.0 | 2 | blue oak model | blue oak model license(?: 1 0 0)?
sspl-1.0 | 2 | server side public | server side public license(?: version 1| v ?1)?
busl-1.1 | 2 | business source | business source license(?: version)?(?: 1 1)?
elastic-2.0 | 2 | elastic license | elastic license (?:version |v)?2(?: 0)?
confluent-1.0 | 2 | confluent | confluent community license(?: agreement)?(?: version 1 0)?
polyform-nc-1.0.0 | 2 | polyform noncommercial license | polyform noncommercial license(?: 1 0 0)?
polyform-sb-1.0.0 | 2 | polyform small business | polyform small business license(?: 1 0 0)?
commons-clause | 2 | commons clause | commons clause license condition(?: v1 0)?
openrail | 2 | rail | (?:creativeml |bigscience |bigcode )?open ?rail ?(?:m )?(?:license)?
hippocratic | 3 | hippocratic | hippocratic license(?: [0-9]+ [0-9]+)?
parity-7.0.0 | 2 | parity public | parity public license(?: 7 0 0)?
rpl-1.5 | 2 | reciprocal public | reciprocal public license(?: version)?(?: 1 5)?
rpsl-1.0 | 2 | realnetworks | realnetworks public source license(?: version)?(?: 1 0)?
sissl | 2 | sun industry | sun industry standards source license
watcom-1.0 | 2 | watcom public license | sybase open watcom public license(?: version)?(?: 1 0)?
cpal-1.0 | 2 | common public attribution | common public attribution license(?: version)?(?: 1 0)?
cal-1.0 | 2 | cryptographic autonomy | cryptographic autonomy license(?: version)?(?: 1 0)?
eudatagrid | 2 | datagrid software license | eu datagrid software license
fair | 2 | fair license | fair license(?: [^ ]+){0,3} usage of the works is permitted
ntp | 2 | ntp license | ntp license
naumen | 2 | naumen public license | naumen public license
nasa-1.3 | 2 | nasa open source | nasa open source agreement(?: version)?(?: 1 3)?
sgi-b-2.0 | 2 | sgi free software | sgi free software license b(?: version)?(?: 2 0)?
public-domain | 2 | public domain | (?:released|placed|dedicated) (?:in|into|to) the public domain
public-domain | 3 | public domain | this (?:work|file|code|software) is (?:in the )?public domain
proprietary | 2 | all rights reserved | (?:proprietary and confidential(?: [^ ]+){0,6} )?all rights reserved
proprietary | 2 | unauthorized copying | unauthorized copying of this file via any medium is strictly prohibited
proprietary | 3 | proprietary license | proprietary license
"""


def rules() -> tuple[Rule, ...]:
    """All rules in their order."""
    found = []
    for line in _RULES.strip().splitlines():
        label, rank, keyword, pattern = line.split(" | ", 3)
        re.compile(pattern)
        found.append(Rule(label, int(rank), keyword, pattern))
    return tuple(found)


#: Phrases that always count, whatever stands around them, and their labels.
PHRASES = (("mit license", "mit"), ("apache license", "apache"), ("general public license", "gpl"))


def _gate() -> str:
    """A pattern of raw text that any rule's or phrase's match holds, whatever separates its words.

    Most rules always hold the start of "license", which takes less time than their keywords.
    """
    always = [(re.sub(r"\([^()]*\)\??", "", r.pattern), r.keyword) for r in rules()]
    every = {"licen" if "licen" in needed else keyword for needed, keyword in [*always, *((phrase, phrase) for phrase, _ in PHRASES)]}
    by_letter: dict[str, list[str]] = {}
    for keyword in sorted(k for k in every if not any(o in k for o in every - {k})):
        by_letter.setdefault(keyword[0], []).append(keyword[1:].replace(" ", NO_ALNUM))
    return "(?i)(?:" + "|".join(f"{letter}(?:{'|'.join(rest)})" for letter, rest in by_letter.items()) + ")"


#: A text without a match has no signature.
GATE = _gate()
