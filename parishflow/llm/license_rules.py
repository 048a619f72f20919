"""Signatures of software and content licenses.

Every line has a label, the words that a match can begin with, and a pattern.  Patterns see
the text's words in lower case, joined by single spaces: ``GPL-3.0+`` reads ``gpl 3 0``.
They match whole words, and are only tried where one of the words stands.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Rule:
    """``pattern`` finds ``label``.  Of detections within each other, that of the highest ``priority`` counts."""

    label: str
    keywords: tuple[str, ...]
    pattern: str
    priority: int
    confidence: float


# Families without a version: what remains if nothing more precise is there.
FAMILIES = r"""
gpl | gnu gpl | gpl|gnu gpl|gnu general public licen[sc]e
lgpl | gnu lgpl | lgpl|gnu lgpl|gnu (?:lesser|library) general public licen[sc]e
agpl | affero agpl gnu | agpl|gnu agpl|(?:gnu )?affero general public licen[sc]e
gfdl | gfdl gnu | gfdl|gnu free documentation licen[sc]e
apache | apache | apache (?:software )?licen[sc]e
bsd | bsd | bsd (?:style )?licen[sc]e
mit | expat mit | mit licen[sc]e|expat licen[sc]e
mpl | mozilla mpl | mozilla public licen[sc]e|mpl licen[sc]ed?
epl | eclipse | eclipse public licen[sc]e
eupl | eupl | eupl
cddl | cddl | cddl
cc-by | cc creative | cc by|creative commons attribution
cc-by-sa | cc creative | cc by sa|creative commons attribution share ?alike
cc-by-nc | cc creative | cc by nc|creative commons attribution non ?commercial
cc-by-nd | cc creative | cc by nd|creative commons attribution no ?deriv(?:ative)?s
cc-by-nc-sa | cc creative | cc by nc sa|creative commons attribution non ?commercial share ?alike
cc-by-nc-nd | cc creative | cc by nc nd|creative commons attribution non ?commercial no ?deriv(?:ative)?s
artistic | artistic perl | (?:perl )?artistic licen[sc]e
ofl | ofl sil | ofl|sil open font licen[sc]e
python | psf python | psf licen[sc]e|python (?:software foundation )?licen[sc]e
openrail | bigcode bigscience creativeml open openrail | (?:creativeml |bigscience |bigcode )?open ?rail(?: m)?(?: licen[sc]e)?
"""

# Names with a version, or of licenses that have only one.
NAMES = r"""
gpl-1.0 | gnu gpl gpl1 gplv1 | gpl ?v?1(?: 0)?|gnu general public licen[sc]e v(?:ersion )?1(?: 0)?
gpl-2.0 | gnu gpl gpl2 gplv2 | gpl ?v?2(?: 0)?|gnu general public licen[sc]e v(?:ersion )?2(?: 0)?
gpl-3.0 | gnu gpl gpl3 gplv3 | gpl ?v?3(?: 0)?|gnu general public licen[sc]e v(?:ersion )?3(?: 0)?
gpl-2.0-or-later | gnu gpl gpl2 gplv2 | gpl ?v?2(?: 0)? or (?:later|newer)|gnu general public licen[sc]e v(?:ersion )?2(?: 0)? or (?:at your option )?any later version
gpl-3.0-or-later | gnu gpl gpl3 gplv3 | gpl ?v?3(?: 0)? or (?:later|newer)|gnu general public licen[sc]e v(?:ersion )?3(?: 0)? or (?:at your option )?any later version
lgpl-2.0 | gnu lgpl lgpl2 lgplv2 | lgpl ?v?2(?: 0)?|gnu library general public licen[sc]e v(?:ersion )?2(?: 0)?
lgpl-2.1 | gnu lgpl lgpl2 lgplv2 | lgpl ?v?2 1|gnu lesser general public licen[sc]e v(?:ersion )?2 1
lgpl-3.0 | gnu lgpl lgpl3 lgplv3 | lgpl ?v?3(?: 0)?|gnu lesser general public licen[sc]e v(?:ersion )?3(?: 0)?
agpl-1.0 | affero agpl agpl1 agplv1 | agpl ?v?1(?: 0)?|affero general public licen[sc]e v(?:ersion )?1(?: 0)?
agpl-3.0 | affero agpl agpl3 agplv3 | agpl ?v?3(?: 0)?|affero general public licen[sc]e v(?:ersion )?3(?: 0)?
gfdl-1.1 | gfdl gnu | (?:gfdl|gnu free documentation licen[sc]e)(?: version)? 1 1
gfdl-1.2 | gfdl gnu | (?:gfdl|gnu free documentation licen[sc]e)(?: version)? 1 2
gfdl-1.3 | gfdl gnu | (?:gfdl|gnu free documentation licen[sc]e)(?: version)? 1 3
apache-1.0 | apache | apache (?:software )?licen[sc]e(?: version| v)? 1 0
apache-1.1 | apache | apache (?:software )?licen[sc]e(?: version| v)? 1 1
apache-2.0 | apache asl | apache (?:software )?licen[sc]e(?: version)? v?2(?: 0)?|apache 2(?: 0)? licen[sc]e|asl 2 0
bsd-1-clause | 1 bsd one | bsd (?:1|one) clause|(?:1|one) clause bsd
bsd-2-clause | 2 bsd freebsd simplified two | bsd (?:2|two) clause|(?:2|two) clause bsd|simplified bsd licen[sc]e|freebsd licen[sc]e
bsd-3-clause | 3 bsd modified new revised three | bsd (?:3|three) clause|(?:3|three) clause bsd|(?:new|modified|revised) bsd licen[sc]e
bsd-4-clause | 4 bsd four original | bsd (?:4|four) clause|(?:4|four) clause bsd|original bsd licen[sc]e
0bsd | 0 0bsd zero | 0bsd|(?:0|zero) clause bsd
mit-0 | mit | mit 0|mit no attribution
x11 | x11 | x11 licen[sc]e
isc | isc | isc licen[sc]e
zlib | zlib | zlib(?: libpng)? licen[sc]e
libpng | libpng png | libpng licen[sc]e(?: version 2)?|png reference library licen[sc]e
bsl-1.0 | boost | boost software licen[sc]e(?: version)?(?: 1 0)?
mpl-1.0 | mozilla mpl | mozilla public licen[sc]e(?: version| v)? 1 0|mpl 1 0
mpl-1.1 | mozilla mpl | mozilla public licen[sc]e(?: version| v)? 1 1|mpl 1 1
mpl-2.0 | mozilla mpl mpl2 mplv2 | mozilla public licen[sc]e(?: version)? v?2(?: 0)?|mpl ?v?2(?: 0)?
epl-1.0 | eclipse epl | eclipse public licen[sc]e(?: version| v)? 1 0|epl 1 0
epl-2.0 | eclipse epl | eclipse public licen[sc]e(?: version| v)? 2 0|epl 2 0
edl-1.0 | eclipse | eclipse distribution licen[sc]e(?: v?1 0)?
eupl-1.1 | eupl european | (?:eupl|european union public licen[sc]e)(?: version| v)? 1 1
eupl-1.2 | eupl european | (?:eupl|european union public licen[sc]e)(?: version| v)? 1 2
cddl-1.0 | cddl common | (?:cddl|common development and distribution licen[sc]e)(?: version| v)? 1 0
cddl-1.1 | cddl common | (?:cddl|common development and distribution licen[sc]e)(?: version| v)? 1 1
cpl-1.0 | common cpl | common public licen[sc]e(?: version)? 1 0|cpl 1 0
ipl-1.0 | ibm | ibm public licen[sc]e(?: version)?(?: 1 0)?
ms-pl | microsoft ms | microsoft public licen[sc]e|ms pl
ms-rl | microsoft ms | microsoft reciprocal licen[sc]e|ms rl
cc0-1.0 | cc0 creative | cc0(?: 1 0)?(?: universal)?|creative commons zero
cc-by-1.0 | cc creative | (?:cc by|creative commons attribution) 1 0
cc-by-2.0 | cc creative | (?:cc by|creative commons attribution) 2 0
cc-by-2.5 | cc creative | (?:cc by|creative commons attribution) 2 5
cc-by-3.0 | cc creative | (?:cc by|creative commons attribution) 3 0
cc-by-4.0 | cc creative | (?:cc by|creative commons attribution) 4 0
cc-by-sa-2.0 | cc creative | (?:cc by sa|creative commons attribution share ?alike) 2 0
cc-by-sa-2.5 | cc creative | (?:cc by sa|creative commons attribution share ?alike) 2 5
cc-by-sa-3.0 | cc creative | (?:cc by sa|creative commons attribution share ?alike) 3 0
cc-by-sa-4.0 | cc creative | (?:cc by sa|creative commons attribution share ?alike) 4 0
cc-by-nc-3.0 | cc creative | (?:cc by nc|creative commons attribution non ?commercial) 3 0
cc-by-nc-4.0 | cc creative | (?:cc by nc|creative commons attribution non ?commercial) 4 0
cc-by-nd-3.0 | cc creative | (?:cc by nd|creative commons attribution no ?deriv(?:ative)?s) 3 0
cc-by-nd-4.0 | cc creative | (?:cc by nd|creative commons attribution no ?deriv(?:ative)?s) 4 0
cc-by-nc-sa-3.0 | cc creative | (?:cc by nc sa|creative commons attribution non ?commercial share ?alike) 3 0
cc-by-nc-sa-4.0 | cc creative | (?:cc by nc sa|creative commons attribution non ?commercial share ?alike) 4 0
cc-by-nc-nd-3.0 | cc creative | (?:cc by nc nd|creative commons attribution non ?commercial no ?deriv(?:ative)?s) 3 0
cc-by-nc-nd-4.0 | cc creative | (?:cc by nc nd|creative commons attribution non ?commercial no ?deriv(?:ative)?s) 4 0
artistic-1.0 | artistic | artistic licen[sc]e(?: version)? 1 0
artistic-2.0 | artistic | artistic licen[sc]e(?: version)? 2(?: 0)?
ofl-1.1 | ofl sil | (?:ofl|sil open font licen[sc]e)(?: version| v)? 1 1
psf-2.0 | psf python | (?:psf|python software foundation) licen[sc]e(?: agreement)?(?: version)? 2
unlicense | unlicense | unlicense
wtfpl | what wtfpl | wtfpl|what the fuck you want to public licen[sc]e
beerware | beer beerware | beer ?ware licen[sc]e
postgresql | postgresql | postgresql licen[sc]e
openssl | openssl | openssl licen[sc]e
ssleay | original ssleay | (?:original )?ssleay licen[sc]e
php-3.0 | php | php licen[sc]e(?: version)? 3 0
php-3.01 | php | php licen[sc]e(?: version)? 3 01
ruby | ruby | ruby licen[sc]e
vim | vim | vim licen[sc]e
w3c | w3c | w3c (?:software (?:notice and )?)?licen[sc]e
ncsa | ncsa university | (?:university of illinois )?ncsa(?: open source)? licen[sc]e
icu | icu | icu licen[sc]e
unicode | unicode | unicode (?:terms of use|licen[sc]e)
curl | curl | curl licen[sc]e
tcl | tcl | tcl tk licen[sc]e
zpl-2.1 | zope zpl | (?:zope public licen[sc]e|zpl)(?: version)? 2 1
qpl-1.0 | q qpl | q public licen[sc]e|qpl 1 0
osl-3.0 | open osl | (?:open software licen[sc]e|osl)(?: version| v)? 3 0
afl-3.0 | academic afl | (?:academic free licen[sc]e|afl)(?: version| v)? 3 0
ecl-2.0 | ecl educational | (?:educational community licen[sc]e|ecl)(?: version)? 2 0
cecill-2.1 | cecill | cecill(?: version)? 2 1
cecill-b | cecill | cecill b
cecill-c | cecill | cecill c
mulan-2.0 | mulan | mulan (?:psl|permissive software licen[sc]e)(?: v2| version 2)?
upl-1.0 | universal upl | upl 1 0|universal permissive licen[sc]e
blueoak-1.0.0 | blue | blue oak model licen[sc]e(?: 1 0 0)?
hippocratic-2.1 | hippocratic | hippocratic licen[sc]e(?: 2 1)?
busl-1.1 | business busl | business source licen[sc]e(?: 1 1)?|busl 1 1
sspl-1.0 | server sspl | sspl|server side public licen[sc]e
elastic-2.0 | elastic | elastic licen[sc]e(?: v?2(?: 0)?)?
commons-clause | commons | commons clause(?: licen[sc]e condition)?
polyform-nc-1.0.0 | polyform | polyform noncommercial licen[sc]e
polyform-small-1.0.0 | polyform | polyform small business licen[sc]e
odbl-1.0 | odbl open | odbl|open (?:data commons open )?database licen[sc]e
odc-by-1.0 | odc open | odc by|open data commons attribution licen[sc]e
pddl-1.0 | open pddl | pddl|open data commons public domain dedication
cdla-permissive-2.0 | cdla community | (?:cdla|community data licen[sc]e agreement) permissive(?: version)? 2 0
cdla-sharing-1.0 | cdla community | (?:cdla|community data licen[sc]e agreement) sharing(?: version)?(?: 1 0)?
ogl-uk-3.0 | open | open government licen[sc]e(?: v| version )?3 0
llama-community | llama | llama [23](?: [123])? community licen[sc]e(?: agreement)?
openrail-m | bigcode bigscience creativeml | (?:bigscience|bigcode|creativeml) open ?rail m(?: v1)?
gemma | gemma | gemma terms of use
"""

# Sentences of license texts and notices.
SENTENCES = r"""
mit | permission | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
mit | above | above copyright notice and this permission notice shall be included in all copies or substantial portions of the software
isc | permission | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
bsd-2-clause | redistribution | redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met 1 redistributions of source code must retain
bsd-3-clause | neither | neither the name of (?:[^ ]+ ){1,12}nor the names of its contributors may be used to endorse or promote products
bsd-4-clause | advertising | advertising materials mentioning features or use of this software must display the following acknowledge?ment
apache-2.0 | licensed | licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license
apache-2.0 | apache | apache org licenses license 2 0
apache-1.1 | product | product includes software developed by the apache software foundation
gpl-2.0-or-later | redistribute | redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 2 of the license or at your option any later version
gpl-3.0-or-later | redistribute | redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version
lgpl-2.1-or-later | redistribute | redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation either version 2 1 of the license or at your option any later version
lgpl-3.0-or-later | redistribute | redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation either version 3 of the license or at your option any later version
agpl-3.0-or-later | redistribute | redistribute it and or modify it under the terms of the gnu affero general public license as published by the free software foundation either version 3 of the license or at your option any later version
gpl | received | received a copy of the gnu general public license along with
lgpl | received | received a copy of the gnu lesser general public license along with
agpl | received | received a copy of the gnu affero general public license along with
gpl | gnu | gnu org licenses gpl(?: html| txt)?
lgpl | gnu | gnu org licenses lgpl(?: html| txt)?
agpl | gnu | gnu org licenses agpl(?: html| txt)?
gfdl | permission | permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license
mpl-2.0 | source | source code form is subject to the terms of the mozilla public license v 2 0
mpl-1.1 | contents | contents of this file are subject to the mozilla public license version 1 1
mpl-2.0 | mozilla | mozilla org mpl 2 0
epl-2.0 | made | made available under the terms of the eclipse public license 2 0
epl-1.0 | made | made available under the terms of the eclipse public license v1 0
cddl | contents | contents of this file are subject to the terms of the common development and distribution license
bsl-1.0 | distributed | distributed under the boost software license version 1 0
bsl-1.0 | boost | boost org license 1 0 txt
zlib | origin | origin of this software must not be misrepresented you must not claim that you wrote the original software
unlicense | unencumbered | unencumbered software released into the public domain
wtfpl | just | just do what the fuck you want to
beerware | buy | buy me a beer in return
ofl-1.1 | font | font software is licensed under the sil open font license version 1 1
artistic-2.0 | package | package is free software you can redistribute it and or modify it under the terms of the artistic license 2 0
psf-2.0 | psf | psf hereby grants licensee a nonexclusive royalty free world wide license
openssl | product | product includes software developed by the openssl project for use in the openssl toolkit
ssleay | product | product includes cryptographic software written by eric young
postgresql | permission | permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted
php-3.01 | source | source file is subject to version 3 01 of the php license
w3c | w3c | w3c org consortium legal
ncsa | neither | neither the names of (?:[^ ]+ ){1,12}university of illinois
unicode | unicode | unicode org copyright html
curl | permission | permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice
cc0-1.0 | creativecommons | creativecommons org publicdomain zero 1 0
public-domain | dedicated placed released | (?:released|placed|dedicated) (?:in|into|to) the public domain
public-domain | creativecommons no | creativecommons org publicdomain mark 1 0|no known copyright restrictions
cc-by | creativecommons | creativecommons org licenses by
cc-by-2.0 | creativecommons | creativecommons org licenses by 2 0
cc-by-3.0 | creativecommons | creativecommons org licenses by 3 0
cc-by-4.0 | creativecommons | creativecommons org licenses by 4 0
cc-by-sa-2.0 | creativecommons | creativecommons org licenses by sa 2 0
cc-by-sa-2.5 | creativecommons | creativecommons org licenses by sa 2 5
cc-by-sa-3.0 | creativecommons | creativecommons org licenses by sa 3 0
cc-by-sa-4.0 | creativecommons | creativecommons org licenses by sa 4 0
cc-by-nc-2.0 | creativecommons | creativecommons org licenses by nc 2 0
cc-by-nc-3.0 | creativecommons | creativecommons org licenses by nc 3 0
cc-by-nc-4.0 | creativecommons | creativecommons org licenses by nc 4 0
cc-by-nd-3.0 | creativecommons | creativecommons org licenses by nd 3 0
cc-by-nd-4.0 | creativecommons | creativecommons org licenses by nd 4 0
cc-by-nc-sa-3.0 | creativecommons | creativecommons org licenses by nc sa 3 0
cc-by-nc-sa-4.0 | creativecommons | creativecommons org licenses by nc sa 4 0
cc-by-nc-nd-3.0 | creativecommons | creativecommons org licenses by nc nd 3 0
cc-by-nc-nd-4.0 | creativecommons | creativecommons org licenses by nc nd 4 0
cc-by-sa | remix | remix transform or build upon the material you must distribute your contributions under the same license
cc-by-nc | material | material for commercial purposes
mit | opensource | opensource org licenses? mit(?: license(?: php)?)?
bsd-2-clause | opensource | opensource org licenses? bsd 2 clause
bsd-3-clause | opensource | opensource org licenses? bsd 3 clause
apache-2.0 | opensource | opensource org licenses? apache 2 0
isc | opensource | opensource org licenses? isc
artistic-2.0 | opensource | opensource org licenses? artistic 2 0
odbl-1.0 | opendatacommons | opendatacommons org licenses odbl
odc-by-1.0 | opendatacommons | opendatacommons org licenses by
pddl-1.0 | opendatacommons | opendatacommons org licenses pddl
busl-1.1 | licensor | licensor hereby grants you the right to copy modify create derivative works redistribute and make non production use of the licensed work
sspl-1.0 | functionality | functionality of the program or a modified version available to third parties as a service
elastic-2.0 | provide | provide the software to third parties as a hosted or managed service
commons-clause | grant | grant of rights under the license will not include and the license does not grant to you the right to sell the software
proprietary | copyright | copyright (?:[^ ]+ ){1,8}all rights reserved
proprietary | proprietary | proprietary and confidential
proprietary | unauthorized | unauthorized (?:copying|use|reproduction)(?: or distribution)? of this (?:file|document|software|program)(?: [^ ]+){0,6} is strictly prohibited
proprietary | part | part of this (?:publication|book|work|document) may be reproduced
"""


def _lines(table: str) -> list[tuple[str, tuple[str, ...], str]]:
    rows = (line.split(" | ", 2) for line in table.strip().splitlines())
    return [(label, tuple(keywords.split()), pattern) for label, keywords, pattern in rows]


def _tag(label: str) -> str:
    return label.replace("-", " ").replace(".", " ")


def license_rules() -> list[Rule]:
    """All signatures: families, names with versions, sentences, and an SPDX tag for every label."""
    rules = [Rule(label, keywords, pattern, 1, 0.5) for label, keywords, pattern in _lines(FAMILIES)]
    rules += [Rule(label, keywords, pattern, 2, 0.7) for label, keywords, pattern in _lines(NAMES)]
    rules += [Rule(label, keywords, pattern, 3, 0.9) for label, keywords, pattern in _lines(SENTENCES)]
    labels = dict.fromkeys(rule.label for rule in rules)
    return rules + [Rule(label, ("spdx",), f"spdx license identifier {_tag(label)}", 4, 1.0) for label in labels]
