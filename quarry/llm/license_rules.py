"""License signatures: one entry per license, three or four rules each.

Each entry names the license's label, its SPDX identifiers (as a pattern),
keywords of which every text naming it holds at least one, a pattern for its
name or notice, and a pattern for its address on the web (empty where it has
none).  All
patterns are matched on text with A-Z lower-cased.  Entries stand from the
most specific to the most general; of two detections of the same interval
the earlier entry wins.
"""

from __future__ import annotations

from dataclasses import dataclass

# label | SPDX identifiers | keywords | name or notice | address
LICENSES = r"""
agpl-3.0 | agpl-3\.0(-only|-or-later)? | affero | (gnu )?affero general public licen[cs]e,?( version| v)? ?3(\.0)? | gnu\.org/licenses/agpl(-3\.0)?
agpl-1.0 | agpl-1\.0(-only|-or-later)? | affero | affero general public licen[cs]e,?( version| v)? ?1(\.0)? | affero\.org/oagpl
lgpl-3.0 | lgpl-3\.0(-only|-or-later)? | lesser | (gnu )?lesser general public licen[cs]e,?( version| v)? ?3(\.0)? | gnu\.org/licenses/lgpl-3\.0
lgpl-2.1 | lgpl-2\.1(-only|-or-later)? | lesser | (gnu )?lesser general public licen[cs]e,?( version| v)? ?2\.1 | gnu\.org/licenses/(old-licenses/)?lgpl-2\.1
lgpl-2.0 | lgpl-2\.0(-only|-or-later)? | library | (gnu )?library general public licen[cs]e(,? version| v)? ?2? | gnu\.org/licenses/old-licenses/lgpl-2\.0
gpl-3.0 | gpl-3\.0(-only|-or-later)? | general public | (gnu )?general public licen[cs]e,?( version| v)? ?3(\.0)? | gnu\.org/licenses/gpl(-3\.0)?
gpl-2.0 | gpl-2\.0(-only|-or-later)? | general public | (gnu )?general public licen[cs]e,?( version| v)? ?2(\.0)? | gnu\.org/licenses/(old-licenses/)?gpl-2\.0
gpl-1.0 | gpl-1\.0(-only|-or-later)? | general public | (gnu )?general public licen[cs]e,?( version| v)? ?1(\.0)? | gnu\.org/licenses/old-licenses/gpl-1\.0
gfdl | gfdl-1\.[1-3](-only|-or-later)? | free documentation | (gnu )?free documentation licen[cs]e | gnu\.org/licenses/fdl
apache-2.0 | apache-2\.0 | apache | apache( software)? licen[cs]e,?( version| v)? ?2(\.0)? | apache\.org/licenses/license-2\.0
apache-1.1 | apache-1\.1 | apache | apache( software)? licen[cs]e,?( version| v)? ?1\.1 | apache\.org/licenses/license-1\.1
mit-0 | mit-0 | mit no attribution | mit no attribution | opensource\.org/licenses/mit-0
mit | mit | mit | (the )?mit licen[cs]e|licen[cs]ed under( the)? mit\b | opensource\.org/licenses/mit
x11 | x11 | x11 | x11 licen[cs]e |
isc | isc | isc | isc licen[cs]e | opensource\.org/licenses/isc
bsd-4-clause | bsd-4-clause | bsd | (4|four)[- ]clause bsd|bsd (4|four)[- ]clause|original bsd licen[cs]e |
bsd-3-clause | bsd-3-clause | bsd | (3|three)[- ]clause bsd|bsd (3|three)[- ]clause|(new|modified|revised) bsd licen[cs]e | opensource\.org/licenses/bsd-3-clause
bsd-2-clause | bsd-2-clause | bsd | (2|two)[- ]clause bsd|bsd (2|two)[- ]clause|simplified bsd licen[cs]e|freebsd licen[cs]e | opensource\.org/licenses/bsd-2-clause
0bsd | 0bsd | zero-clause | zero-clause bsd | opensource\.org/licenses/0bsd
bsd | bsd | bsd | bsd(-style)? licen[cs]e |
mpl-2.0 | mpl-2\.0 | mozilla | mozilla public licen[cs]e,?( version| v)? ?2(\.0)? | mozilla\.org/(en-us/)?mpl/2\.0
mpl-1.1 | mpl-1\.1 | mozilla | mozilla public licen[cs]e,?( version| v)? ?1\.1 | mozilla\.org/mpl/mpl-1\.1
epl-2.0 | epl-2\.0 | eclipse | eclipse public licen[cs]e( -)?,?( version| v)? ?2(\.0)? | eclipse\.org/legal/epl-2\.0
epl-1.0 | epl-1\.0 | eclipse | eclipse public licen[cs]e( -)?,?( version| v)? ?1(\.0)? | eclipse\.org/legal/epl-v10
edl-1.0 | edl-1\.0 | eclipse | eclipse distribution licen[cs]e | eclipse\.org/org/documents/edl-v10
cddl-1.1 | cddl-1\.1 | common development | common development and distribution licen[cs]e,?( version| v)? ?1\.1 |
cddl-1.0 | cddl-1\.0 | common development | common development and distribution licen[cs]e | opensource\.org/licenses/cddl-?1
eupl-1.2 | eupl-1\.2 | european union | european union public licen[cs]e,?( version| v)? ?(1\.2)? | joinup\.ec\.europa\.eu/.{0,40}eupl
cecill | cecill-[\d.]+|cecill-[bc] | cecill | cecill(-[bc])?( free software)? licen[cs]e | cecill\.info
artistic-2.0 | artistic-2\.0 | artistic | artistic licen[cs]e,?( version| v)? ?2(\.0)? | perlfoundation\.org/artistic
artistic-1.0 | artistic-1\.0(-perl)? | artistic | artistic licen[cs]e | opensource\.org/licenses/artistic
bsl-1.0 | bsl-1\.0 | boost | boost software licen[cs]e | boost\.org/license_1_0
busl-1.1 | busl-1\.1 | business source | business source licen[cs]e | mariadb\.com/bsl11
sspl-1.0 | sspl-1\.0 | server side | server side public licen[cs]e | mongodb\.com/licensing/server-side
elastic-2.0 | elastic-2\.0 | elastic | elastic licen[cs]e | elastic\.co/licensing
zlib | zlib | zlib | zlib(/libpng)? licen[cs]e | zlib\.net/zlib_license
libpng | libpng(-2\.0)? | libpng | libpng licen[cs]e | libpng\.org/pub/png/src/libpng-license
unlicense | unlicense | unlicen | the unlicen[cs]e|released under( the)? unlicen[cs]e | unlicense\.org
wtfpl | wtfpl | do what the | do what the \w+ you want to public licen[cs]e | wtfpl\.net
ms-pl | ms-pl | microsoft | microsoft public licen[cs]e | opensource\.org/licenses/ms-pl
ms-rl | ms-rl | microsoft | microsoft reciprocal licen[cs]e | opensource\.org/licenses/ms-rl
cpal-1.0 | cpal-1\.0 | common public | common public attribution licen[cs]e |
cpl-1.0 | cpl-1\.0 | common public | common public licen[cs]e | eclipse\.org/legal/cpl-v10
osl-3.0 | osl-3\.0 | open software | open software licen[cs]e | opensource\.org/licenses/osl-3\.0
afl-3.0 | afl-3\.0 | academic free | academic free licen[cs]e | opensource\.org/licenses/afl-3\.0
ncsa | ncsa | illinois, ncsa | (university of illinois|ncsa) open source licen[cs]e | opensource\.org/licenses/ncsa
psf-2.0 | psf-2\.0|python-2\.0 | python | python software foundation licen[cs]e | python\.org/psf/license
php-3.01 | php-3\.01 | php | php licen[cs]e | php\.net/license/3_01
ruby | ruby | ruby | ruby('s)? licen[cs]e | ruby-lang\.org/en/about/license
postgresql | postgresql | postgresql | postgresql licen[cs]e | postgresql\.org/about/licen[cs]e
openssl | openssl | openssl | openssl licen[cs]e | openssl\.org/source/license
ofl-1.1 | ofl-1\.1 | open font | (sil )?open font licen[cs]e | scripts\.sil\.org/ofl
upl-1.0 | upl-1\.0 | universal permissive | universal permissive licen[cs]e | opensource\.org/licenses/upl
odbl-1.0 | odbl-1\.0 | open database | open database licen[cs]e | opendatacommons\.org/licenses/odbl
odc-by-1.0 | odc-by-1\.0 | open data commons | open data commons attribution licen[cs]e | opendatacommons\.org/licenses/by
pddl-1.0 | pddl-1\.0 | public domain dedication | (open data commons )?public domain dedication and licen[cs]e | opendatacommons\.org/licenses/pddl
cc0-1.0 | cc0-1\.0 | cc0 | cc0( 1\.0)?( universal)? | creativecommons\.org/publicdomain/zero
cc-by-nc-nd | cc-by-nc-nd-[1-4]\.[05] | cc, creative commons | (cc|creative commons) (by-nc-nd|attribution-noncommercial-noderiv\w*)( [1-4]\.[05])? | creativecommons\.org/licenses/by-nc-nd
cc-by-nc-sa | cc-by-nc-sa-[1-4]\.[05] | cc, creative commons | (cc|creative commons) (by-nc-sa|attribution-noncommercial-sharealike)( [1-4]\.[05])? | creativecommons\.org/licenses/by-nc-sa
cc-by-nc | cc-by-nc-[1-4]\.[05] | cc, creative commons | (cc|creative commons) (by-nc|attribution-noncommercial)( [1-4]\.[05])? | creativecommons\.org/licenses/by-nc
cc-by-nd | cc-by-nd-[1-4]\.[05] | cc, creative commons | (cc|creative commons) (by-nd|attribution-noderiv\w*)( [1-4]\.[05])? | creativecommons\.org/licenses/by-nd
cc-by-sa | cc-by-sa-[1-4]\.[05] | cc, creative commons | (cc|creative commons) (by-sa|attribution-sharealike)( [1-4]\.[05])? | creativecommons\.org/licenses/by-sa
cc-by | cc-by-[1-4]\.[05] | cc, creative commons | (cc|creative commons) (by|attribution)( [1-4]\.[05])? | creativecommons\.org/licenses/by
public-domain | | public domain | (released|placed|dedicated|is) (in|into|to) the public domain | creativecommons\.org/publicdomain/mark
proprietary | | proprietary, commercial licen | proprietary and confidential|confidential and proprietary|commercial licen[cs]e (agreement|required) |
reserved | | reserved, droits, vorbehalten, derechos | all rights reserved|tous droits r[éÉ]serv[éÉ]s|alle rechte vorbehalten|todos los derechos reservados |
copyright-notice | | copyright | copyright (\(c\)|©)? ?(19|20)\d\d |
"""


@dataclass(frozen=True)
class Rule:
    """One signature: ``pattern`` is tried only on texts that hold one of ``keywords``."""

    label: str
    keywords: tuple[str, ...]
    pattern: str
    weight: float  # how sure a detection is, 0 to 1


def rules() -> list[Rule]:
    """All rules in order of priority: declared tags, addresses, then names."""
    tags, addresses, names = [], [], []
    for line in LICENSES.strip().splitlines():
        label, spdx, rest = (p.strip() for p in line.split(" | ", 2)) if " | | " not in line else (
            line.split(" | | ")[0].strip(), "", line.split(" | | ")[1])
        keywords, rest = rest.split(" | ", 1)
        name, _, address = rest.rpartition(" |")
        name, address = name.strip(), address.strip()
        if spdx:
            tags.append(Rule(label, ("spdx",), rf"spdx-license-identifier: *({spdx})(?![\w.+-])", 1.0))
            tags.append(Rule(label, ("license",), rf"\"?license\"? *[:=] *\"?({spdx})(?![\w.+-])", 0.95))
        if address:
            addresses.append(Rule(label, (address.split("\\")[0],), address, 0.9))
        names.append(Rule(label, tuple(k.strip() for k in keywords.split(",")), rf"(?<!\w)({name})(?!\w)", 0.8))
    return tags + addresses + names
