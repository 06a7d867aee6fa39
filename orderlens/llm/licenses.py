"""License scan: ordered signature rules over a text's words.

A rule is a regular expression over the text's lower-cased words, joined by single
spaces. It runs only on texts that hold one of its keywords. Where detections overlap, one that
lies inside another of the same or a higher priority is dropped.
"""

from __future__ import annotations

import re
from functools import cache
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from orderlens.llm.rows import map_texts, utf8
from orderlens.sources.tables import read_table

#: Bytes to lower-case word bytes or a space. Words are digits, a-z and all non-ASCII characters.
WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256)
)

#: Phrases that are always reported, even inside a longer detection: label, phrase.
PHRASES = [
    ("gpl", "gnu general public license"),
    ("apache", "apache license"),
    ("cc-by", "cc by"),
    ("mit", "mit license"),
]

#: label | keywords | name as written in prose | SPDX identifier | address, all as words.
LICENSES = """
gpl-1.0 | gpl gplv1 gpl1 | (?:gnu )?gpl ?(?:version |v ?)?1(?: 0)? | gpl 1 0(?: only| or later)? | gnu org licenses old licenses gpl 1 0
gpl-2.0 | gpl gplv2 gpl2 | (?:gnu )?gpl ?(?:version |v ?)?2(?: 0)? | gpl 2 0(?: only| or later)? | gnu org licenses old licenses gpl 2 0
gpl-3.0 | gpl gplv3 gpl3 | (?:gnu )?gpl ?(?:version |v ?)?3(?: 0)? | gpl 3 0(?: only| or later)? | gnu org licenses gpl 3 0
gpl | gpl | (?:gnu )?gpl | gpl | gnu org licenses gpl
gpl-1.0 | general | gnu general public license (?:version |v ?)1(?: 0)? | gnu gpl 1 0 | opensource org licenses gpl 1 0
gpl-2.0 | general | gnu general public license (?:version |v ?)2(?: 0)? | gnu gpl 2 0 | opensource org licenses gpl 2 0
gpl-3.0 | general | gnu general public license (?:version |v ?)3(?: 0)? | gnu gpl 3 0 | opensource org licenses gpl 3 0
lgpl-2.0 | library | gnu library general public license(?: version 2)? | lgpl 2 0(?: only| or later)? | gnu org licenses old licenses lgpl 2 0
lgpl-2.1 | lesser | gnu lesser general public license (?:version |v ?)2 1 | lgpl 2 1(?: only| or later)? | gnu org licenses old licenses lgpl 2 1
lgpl-3.0 | lesser | gnu lesser general public license (?:version |v ?)3(?: 0)? | lgpl 3 0(?: only| or later)? | gnu org licenses lgpl 3 0
lgpl | lgpl lgplv2 lgplv3 lgpl2 lgpl3 | (?:gnu )?lgpl(?: ?(?:version |v ?)?[23](?: [01])?)? | lgpl | gnu org licenses lgpl
agpl-3.0 | affero | gnu affero general public license(?: version 3| v3)? | agpl 3 0(?: only| or later)? | gnu org licenses agpl 3 0
agpl | agpl agplv3 agpl3 | (?:gnu )?agpl(?: ?(?:version |v ?)?3(?: 0)?)? | agpl | gnu org licenses agpl
gfdl | documentation | gnu free documentation license(?: version 1 [123])? | gfdl 1 [123](?: only| or later)? | gnu org licenses fdl
apache-1.1 | apache | apache (?:software )?license (?:version |v ?)?1 1 | apache 1 1 | apache org licenses license 1 1
apache-2.0 | apache | apache (?:software )?license (?:version |v ?)?2(?: 0)? | apache 2 0 | apache org licenses license 2 0
mit | mit | mit license | mit | opensource org licenses mit
mit-0 | mit | mit no attribution(?: license)? | mit 0 | opensource org licenses mit 0
x11 | x11 | (?:mit )?x11 license | x11 | spdx org licenses x11
expat | expat | expat license | expat | directory fsf org wiki license expat
isc | isc | isc license | isc | opensource org licenses isc
0bsd | 0bsd | 0bsd license | 0bsd | opensource org licenses 0bsd
bsd-2-clause | bsd | (?:simplified|freebsd|2 clause|two clause) bsd license | bsd 2 clause | opensource org licenses bsd 2 clause
bsd-3-clause | bsd | (?:modified|new|revised|3 clause|three clause) bsd license | bsd 3 clause | opensource org licenses bsd 3 clause
bsd-4-clause | bsd | (?:original|old|4 clause|four clause) bsd license | bsd 4 clause | spdx org licenses bsd 4 clause
bsd | bsd | bsd (?:style )?license | bsd | opensource org licenses bsd license
mpl-1.1 | mozilla | mozilla public license (?:version |v ?)?1 1 | mpl 1 1 | mozilla org mpl 1 1
mpl-2.0 | mozilla | mozilla public license (?:version |v ?)?2(?: 0)? | mpl 2 0 | mozilla org mpl 2 0
epl-1.0 | eclipse | eclipse public license (?:version |v ?)?1(?: 0)? | epl 1 0 | eclipse org legal epl v10
epl-2.0 | eclipse | eclipse public license (?:version |v ?)?2(?: 0)? | epl 2 0 | eclipse org legal epl 2 0
cddl-1.0 | cddl | common development and distribution license cddl | cddl 1 [01] | opensource org licenses cddl 1 0
cddl-1.0 | development | common development and distribution license | sun cddl 1 0 | oss oracle com licenses cddl
cpl-1.0 | common | common public license(?: version)?(?: 1 0)? | cpl 1 0 | opensource org licenses cpl 1 0
ms-pl | microsoft | microsoft public license | ms pl | opensource org licenses ms pl
ms-rl | microsoft | microsoft reciprocal license | ms rl | opensource org licenses ms rl
artistic-1.0 | artistic | artistic license(?: version)?(?: 1 0)? | artistic 1 0 | opensource org licenses artistic 1 0
artistic-2.0 | artistic | artistic license (?:version |v ?)?2(?: 0)? | artistic 2 0 | opensource org licenses artistic 2 0
bsl-1.0 | boost | boost software license(?: version)?(?: 1 0)? | bsl 1 0 | boost org license 1 0
busl-1.1 | business | business source license(?: 1 1)? | busl 1 1 | mariadb com bsl11
zlib | zlib | zlib (?:libpng )?license | zlib | opensource org licenses zlib
libpng | libpng | libpng license | libpng(?: 2 0)? | libpng org pub png src libpng license
openssl | openssl | openssl license | openssl | openssl org source license
python-2.0 | python | python software foundation license(?: version 2)? | (?:psf|python) 2 0 | docs python org license
php-3.01 | php | php license(?: version)?(?: 3 01)? | php 3 0 ?1 | php net license 3 01
ruby | ruby | ruby license | ruby | ruby lang org en about license
perl | perl | same terms as perl(?: itself)? | artistic 1 0 perl | dev perl org licenses
postgresql | postgresql | postgresql license | postgresql | opensource org licenses postgresql
unlicense | unlicense | (?:the )?unlicense | unlicense | unlicense org
wtfpl | wtfpl | wtfpl(?: version 2)? | wtfpl | wtfpl net
eupl-1.2 | european | european union public licen[cs]e(?: (?:version |v ?)?1 [12])? | eupl 1 [12] | joinup ec europa eu eupl
osl-3.0 | open | open software license(?: (?:version |v ?)?3(?: 0)?)? | osl 3 0 | opensource org licenses osl 3 0
afl-3.0 | academic | academic free license(?: (?:version |v ?)?3(?: 0)?)? | afl 3 0 | opensource org licenses afl 3 0
ofl-1.1 | sil | sil open font license(?: (?:version |v ?)?1 1)? | ofl 1 1 | scripts sil org ofl
ncsa | ncsa | (?:university of illinois )?ncsa(?: open source)? license | ncsa | opensource org licenses ncsa
sspl-1.0 | server | server side public license(?: v?(?:ersion )?1)? | sspl 1 0 | mongodb com licensing server side public license
elastic-2.0 | elastic | elastic license(?: 2 0)? | elastic 2 0 | elastic co licensing elastic license
odbl-1.0 | database | open (?:data commons open )?database license | odbl 1 0 | opendatacommons org licenses odbl
odc-by-1.0 | commons | open data commons attribution license | odc by 1 0 | opendatacommons org licenses by
pddl-1.0 | commons | open data commons public domain dedication(?: and license)? | pddl 1 0 | opendatacommons org licenses pddl
cdla | community | community data license agreement(?: (?:permissive|sharing))? | cdla (?:permissive|sharing) [12] 0 | cdla dev
openrail | openrail | (?:creativeml |bigscience )?openrail(?: m)?(?: license)? | openrail | huggingface co spaces openrail
llama | llama | llama [23](?: [123])? community license(?: agreement)? | llama[23] | ai meta com llama license
cc0-1.0 | cc0 | cc0(?: 1 0)?(?: universal)? | cc0 1 0 | creativecommons org publicdomain zero 1 0
public-domain | domain | (?:dedicated to|released into|in) the public domain | public domain | creativecommons org publicdomain mark 1 0
cc-by | creative | creative commons attribution(?: [1234] 0)?(?: (?:international|unported|generic))?(?: license)? | creative commons by | creativecommons org licenses by [1234] [05]
cc-by-sa | creative | creative commons attribution share ?alike(?: [1234] 0)?(?: (?:international|unported|generic))?(?: license)? | creative commons by sa | creativecommons org licenses by sa [1234] [05]
cc-by-nc | creative | creative commons attribution non ?commercial(?: [1234] 0)?(?: (?:international|unported|generic))?(?: license)? | creative commons by nc | creativecommons org licenses by nc [1234] [05]
cc-by-nd | creative | creative commons attribution no ?deriv(?:ative)?s?(?: [1234] 0)?(?: license)? | creative commons by nd | creativecommons org licenses by nd [1234] [05]
cc-by-sa | cc | cc by sa(?: [1234] [05])? | cc by sa [1234] [05] | cc by sa license
cc-by-nc | cc | cc by nc(?: [1234] [05])? | cc by nc [1234] [05] | cc by nc license
cc-by-nd | cc | cc by nd(?: [1234] [05])? | cc by nd [1234] [05] | cc by nd license
cc-by-nc-sa | cc | cc by nc sa(?: [1234] [05])? | cc by nc sa [1234] [05] | cc by nc sa license
cc-by-nc-nd | cc | cc by nc nd(?: [1234] [05])? | cc by nc nd [1234] [05] | cc by nc nd license
all-rights-reserved | reserved | all rights reserved | noassertion | all rights are reserved
proprietary | proprietary | proprietary and confidential | licenseref proprietary | proprietary license
"""

GRANT = (
    r"(?:licen[cs]ed|released|distributed|published|available|redistribute it|use is governed)"
    r"(?: under| by| subject to)(?: the)?(?: terms of(?: the)?)? {name}"
)


class Rule(NamedTuple):
    label: str
    keywords: frozenset[bytes]
    pattern: re.Pattern[bytes]
    priority: int
    confidence: float
    always: bool


class Detection(NamedTuple):
    label: str
    start: int
    end: int
    priority: int
    confidence: float
    always: bool


def _rule(label: str, keywords: str, pattern: str, priority: int, confidence: float, always: bool = False) -> Rule:
    compiled = re.compile(rf"(?<![^ ])(?:{pattern})(?![^ ])".encode())
    return Rule(label, frozenset(keywords.encode().split()), compiled, priority, confidence, always)


@cache
def rules() -> list[Rule]:
    """All rules, highest priority first: identifiers, grants, addresses, plain names."""
    found = [_rule(label, phrase.split()[0], phrase, 10, 0.6, always=True) for label, phrase in PHRASES]
    for line in LICENSES.strip().splitlines():
        label, keywords, name, spdx, address = (part.strip() for part in line.split(" | "))
        found += [
            _rule(label, "spdx", f"spdx license identifier {spdx}", 40, 0.99),
            _rule(label, keywords, GRANT.format(name=f"(?:{name})"), 30, 0.95),
            _rule(label, address.split()[0], address, 20, 0.9),
            _rule(label, keywords, name, 10, 0.7),
        ]
    return sorted(found, key=lambda r: -r.priority)


def detect(words: list[bytes]) -> list[Detection]:
    """The detections in a text's words that stand after suppression, by start; ends are exclusive."""
    present = _keywords().intersection(words)
    if not present:
        return []
    joined = b" ".join(words)
    found = []
    for rule in rules():
        if not rule.keywords.isdisjoint(present):
            for m in rule.pattern.finditer(joined):
                start = joined.count(b" ", 0, m.start())
                end = start + m[0].count(b" ") + 1
                found.append(Detection(rule.label, start, end, rule.priority, rule.confidence, rule.always))
    kept: list[Detection] = []
    for d in sorted(found, key=lambda d: (-d.priority, d.start - d.end, d.start, d.label)):
        if d.always or not any(
            k.start <= d.start and d.end <= k.end and not (k.always and k.end - k.start == d.end - d.start)
            for k in kept
        ):
            kept.append(d)
    return sorted(kept, key=lambda d: (d.start, d.end, d.label))


@cache
def _keywords() -> frozenset[bytes]:
    return frozenset().union(*(r.keywords for r in rules()))


def scan_licenses(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Detected licenses of every text: id, n_words, detections (label, start, end, confidence, phrase).

    Starts and ends count words from 0, ends exclusive. ``phrase`` marks the fixed phrases.
    One row per input row, in no fixed order; null and empty texts have no words and no
    detections. Other columns are dropped.
    """

    def work(batch):
        n_words, spans = [], []
        for text in batch["__text"]:
            words = utf8(text).translate(WORD_BYTES).split()
            n_words.append(len(words))
            spans.append(
                [
                    {"label": d.label, "start": d.start, "end": d.end, "confidence": d.confidence, "phrase": d.always}
                    for d in detect(words)
                ]
            )
        return {"n_words": n_words, "detections": spans}

    detail = "detections array<struct<label: string, start: bigint, end: bigint, confidence: double, phrase: boolean>>"
    return map_texts(docs, [id_column], f"n_words bigint, {detail}", work)


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses named in each document, with the places of the four fixed phrases and a confidence."""
    return scan_licenses(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_words",
        "cast(size(filter(detections, d -> d.phrase)) as bigint) as n_base",
        "array_min(transform(filter(detections, d -> d.phrase), d -> d.start)) as first_word",
        "array_max(transform(filter(detections, d -> d.phrase), d -> d.start)) as last_word",
        "array_join(array_sort(array_distinct(transform(filter(detections, d -> d.phrase), d -> d.label))), ',')"
        " as base_labels",
        "array_join(array_sort(array_distinct(transform(detections, d -> d.label))), ',') as labels",
        "1 - aggregate(detections, 1D, (left, d) -> left * (1 - d.confidence)) as score",
    )
