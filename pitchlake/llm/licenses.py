"""Licence statements in texts, found by ordered signature rules.

A rule is a regular expression with a label, a priority and a keyword. It is
tried only on texts that hold the keyword, which a plain substring search tells.
The keyword is a single word, as lines may break between any two.
Detections are settled by priority, then by length: one that lies inside a
stronger detection is suppressed, so "GNU Lesser General Public License" is not
also reported as something shorter. The four base phrases are never suppressed.

Texts are read as UTF-8 bytes with A to Z lower-cased. GAP in a rule stands for
the characters between two words. Defined cases: a null text is empty; a text
without a statement has empty labels and score 0.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pitchlake.llm.words import slices, split_words, text_bytes

GAP = r"(?:[\x00-/:-`{-\x7f]+)"
WORD = r"0-9a-z\x80-\xff"

#: Phrases whose every occurrence counts, with their label.
BASE = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

#: Priority 9: names with a version. Label: keywords, then patterns; a pattern has the first keyword that stands in it.
VERSIONED = {
    "gpl-1.0": ("gnu", "gnu general public license,? (as published by the free software foundation; )?(either )?v(ersion )?1(\\.0)?"),
    "gpl-2.0": ("gnu", "gnu general public license,? (as published by the free software foundation; )?(either )?v(ersion )?2(\\.0)?", "gnu general public license \\(gpl\\) v(ersion )?2"),
    "gpl-3.0": ("gnu", "gnu general public license,? (as published by the free software foundation,? )?(either )?v(ersion )?3(\\.0)?", "gnu general public license \\(gpl\\) v(ersion )?3"),
    "lgpl-2.1": ("lesser", "gnu lesser general public license,? (either )?v(ersion )?2\\.1"),
    "lgpl-3.0": ("lesser", "gnu lesser general public license,? (either )?v(ersion )?3(\\.0)?"),
    "agpl-3.0": ("affero", "gnu affero general public license,? (either )?v(ersion )?3(\\.0)?"),
    "gfdl-1.2": ("documentation", "gnu free documentation license,? v(ersion )?1\\.2"),
    "gfdl-1.3": ("documentation", "gnu free documentation license,? v(ersion )?1\\.3"),
    "apache-1.1": ("apache", "apache (software )?license,? v(ersion )?1\\.1"),
    "apache-2.0": ("apache", "apache (software )?license,? (v(ersion )?)?2(\\.0)?", "apache 2(\\.0)? license"),
    "mpl-1.1": ("mozilla", "mozilla public license,? (v(ersion )?)?1\\.1"),
    "mpl-2.0": ("mozilla", "mozilla public license,? (v(ersion )?)?2(\\.0)?"),
    "epl-1.0": ("eclipse", "eclipse public license,? (- )?(v(ersion )?)?1(\\.0)?"),
    "epl-2.0": ("eclipse", "eclipse public license,? (- )?(v(ersion )?)?2(\\.0)?"),
    "cddl-1.0": ("distribution", "common development and distribution license,? (\\(cddl\\) )?v(ersion )?1\\.0"),
    "cddl-1.1": ("distribution", "common development and distribution license,? (\\(cddl\\) )?v(ersion )?1\\.1"),
    "eupl-1.1": ("european", "european union public licen[cs]e,? (\\(eupl\\) )?(v(ersion |\\.)? ?)?1\\.1"),
    "eupl-1.2": ("european", "european union public licen[cs]e,? (\\(eupl\\) )?(v(ersion |\\.)? ?)?1\\.2"),
    "artistic-1.0": ("artistic", "artistic license,? (v(ersion )?)?1\\.0"),
    "artistic-2.0": ("artistic", "artistic license,? (v(ersion )?)?2\\.0"),
    "osl-3.0": ("open", "open software license,? (v(ersion )?|v\\. )?3\\.0"),
    "afl-3.0": ("academic", "academic free license,? (v(ersion )?|v\\. )?3\\.0"),
    "ofl-1.1": ("font", "sil open font license,? (v(ersion )?)?1\\.1"),
    "bsl-1.0": ("boost", "boost software license,? (- )?v(ersion )?1\\.0"),
    "busl-1.1": ("business", "business source license,? (v(ersion )?)?1\\.1"),
    "php-3.01": ("php", "php license,? v(ersion )?3\\.01"),
    "zpl-2.1": ("zope", "zope public license,? (\\(zpl\\) )?v(ersion )?2\\.1"),
    "odbl-1.0": ("database", "open (data commons open )?database license,? (\\(odbl\\) )?v?1\\.0"),
    "ncsa": ("ncsa", "university of illinois/ncsa open source license"),
}

#: Priority 7: names, phrases of the licence texts and addresses. Label: keywords, then patterns.
NAMED = {
    "gpl": ("gnu", "gnu gpl", "gnu\\.org/licenses/gpl", "gnu\\.org/copyleft/gpl"),
    "lgpl": ("gnu", "gnu (lesser|library) general public license", "gnu lgpl", "gnu\\.org/licenses/lgpl"),
    "agpl": ("gnu", "gnu affero general public license", "gnu agpl", "gnu\\.org/licenses/agpl"),
    "gfdl": ("gnu", "gnu free documentation license", "gnu fdl", "gnu\\.org/licenses/fdl"),
    "apache": ("apache", "apache software license", "apache\\.org/licenses/"),
    "mit": ("permission", "permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    "isc": ("isc consortium", "isc license", "internet systems consortium license", "opensource\\.org/licen[cs]es?/isc"),
    "bsd": ("bsd berkeley", "bsd license", "bsd[- ]style license", "berkeley software distribution license"),
    "bsd-2-clause": ("bsd", "(2|two)[- ]clause (\"?(simplified|freebsd)\"? )?bsd", "bsd[- ](2|two)[- ]clause", "simplified bsd license", "freebsd license"),
    "bsd-3-clause": ("bsd", "(3|three)[- ]clause (\"?(new|modified|revised)\"? )?bsd", "bsd[- ](3|three)[- ]clause", "(new|modified|revised) bsd license"),
    "bsd-4-clause": ("bsd", "(4|four)[- ]clause bsd", "bsd[- ](4|four)[- ]clause", "original bsd license"),
    "bsd-text": ("redistribution", "redistribution and use in source and binary forms, with or without modification, are permitted"),
    "0bsd": ("bsd", "zero[- ]clause bsd", "bsd zero clause license"),
    "mpl": ("mozilla", "mozilla public license", "mozilla\\.org/mpl"),
    "epl": ("eclipse", "eclipse public license", "eclipse\\.org/legal/epl"),
    "cddl": ("distribution", "common development and distribution license"),
    "cpl-1.0": ("common", "common public license"),
    "ipl-1.0": ("ibm", "ibm public license"),
    "eupl": ("european", "european union public licen[cs]e"),
    "artistic": ("artistic", "(perl )?artistic license"),
    "unlicense": ("unlicen", "the unlicense", "unlicense\\.org"),
    "wtfpl": ("wtfpl", "wtfpl"),
    "zlib": ("zlib", "zlib(/libpng)? license"),
    "libpng": ("libpng", "libpng license"),
    "openssl": ("openssl", "openssl license"),
    "python": ("python psf", "python software foundation license", "psf license agreement"),
    "ruby": ("ruby", "ruby license", "same terms as ruby itself"),
    "perl": ("perl", "same terms as perl( \\d)? itself"),
    "postgresql": ("postgresql", "postgresql licen[cs]e"),
    "php": ("php", "php license"),
    "vim": ("vim", "vim license"),
    "w3c": ("w3c", "w3c (software|document)( notice and)? license"),
    "x11": ("x11 consortium", "x11 license", "x consortium license"),
    "boost": ("boost", "boost software license", "boost\\.org/license"),
    "ofl": ("font", "sil open font license"),
    "ms-pl": ("microsoft", "microsoft public license"),
    "ms-rl": ("microsoft", "microsoft reciprocal license"),
    "apsl": ("apple", "apple public source license"),
    "sspl": ("server", "server side public license"),
    "elastic": ("elastic", "elastic license( 2\\.0)?"),
    "busl": ("business", "business source license"),
    "commons-clause": ("clause", "commons clause( license condition)?"),
    "polyform": ("polyform", "polyform (noncommercial|small business|shield|strict|perimeter) license"),
    "upl": ("permissive", "universal permissive license"),
    "mulan": ("mulan", "mulan (permissive|public) (software )?license"),
    "cecill": ("cecill", "cecill(-[abc])?( free software)? (license|agreement)"),
    "openrail": ("openrail", "(creativeml |bigscience |bigcode )?openrail(\\+\\+)?(-[ms]+)?"),
    "odc-by": ("commons", "open data commons attribution license", "opendatacommons\\.org/licenses/by"),
    "odbl": ("open", "open database license", "opendatacommons\\.org/licenses/odbl"),
    "pddl": ("domain", "public domain dedication and licen[cs]e"),
    "ogl-uk": ("government", "open government licen[cs]e"),
    "cdla": ("community", "community data license agreement"),
    "cc0": ("cc0", "cc0( 1\\.0)?( universal)?"),
    "cc0-address": ("creativecommons", "creativecommons\\.org/publicdomain/zero"),
    "cc": ("creative", "(under|with) (a|the) creative commons licen[cs]e"),
    "public-domain": ("domain", "(released|dedicated|placed|is|are) (in|in ?to|to) the public domain", "public domain (work|mark)"),
    "proprietary": ("reserved", "all rights reserved"),
    "confidential": ("proprietary", "proprietary and confidential", "confidential and proprietary"),
    "no-redistribution": ("redistribut", "(may|must|do) not (be )?(copy or )?redistributed?", "redistribution (is )?(strictly )?prohibited"),
}

#: Creative Commons elements, each with the words for it; a rule is made of each for the short name, long name and address.
CREATIVE_COMMONS = {
    "by": "attribution",
    "by-sa": "attribution[- ]share ?-?alike",
    "by-nd": "attribution[- ]no ?-?deriv(ative)?s?( works)?",
    "by-nc": "attribution[- ]non-?commercial",
    "by-nc-sa": "attribution[- ]non-?commercial[- ]share ?-?alike",
    "by-nc-nd": "attribution[- ]non-?commercial[- ]no ?-?deriv(ative)?s?( works)?",
}


class Rule(NamedTuple):
    label: str
    priority: int
    keyword: bytes
    pattern: re.Pattern
    strength: float  #: how sure a detection is


def _rule(label: str, priority: int, keywords: str, pattern: str, strength: float) -> Rule:
    keyword = next(k for k in keywords.split(" ") if k in pattern)
    spaced = pattern.replace("[- ]", " ").replace(" ", GAP)
    return Rule(label, priority, keyword.encode(), re.compile(f"(?<![{WORD}])(?:{spaced})(?![{WORD}])".encode("latin-1")), strength)


def signature_rules() -> list[Rule]:
    """All rules, strongest first."""
    rules = [_rule(label, 9, keyword, p, 0.98) for label, (keyword, *patterns) in VERSIONED.items() for p in patterns]
    rules += [_rule(label.removesuffix("-address").removesuffix("-text"), 7, keyword, p, 0.9) for label, (keyword, *patterns) in NAMED.items() for p in patterns]
    for parts, words in CREATIVE_COMMONS.items():
        version = "( \\d\\.\\d)?( (international|unported|generic))?"
        rules.append(_rule(f"cc-{parts}", 8, "cc", f"cc[- ]{parts.replace('-', '[- ]')}(?![- ](nc|sa|nd)){version}", 0.95))
        rules.append(_rule(f"cc-{parts}", 8, "creative", f"creative commons {words}(?![- ](non|share|no))( licen[cs]e)?{version}", 0.95))
        rules.append(_rule(f"cc-{parts}", 8, "creativecommons", f"creativecommons\\.org/licenses/{parts}/\\d\\.\\d", 0.98))
    for label in dict.fromkeys([*VERSIONED, *NAMED, *(f"cc-{x}" for x in CREATIVE_COMMONS)]):
        rules.append(_rule(label, 10, "spdx-license", f"spdx-license-identifier: ?{re.escape(label)}(-only|-or-later)?(?![-.])", 1.0))
    return sorted(rules, key=lambda r: -r.priority)


BASE_RULES = [_rule(label, 11, phrase.split(" ")[0], phrase, 0.9) for phrase, label in BASE.items()]


def detect(text: bytes, rules: list[Rule]) -> list[tuple[int, int, Rule]]:
    """Detections in a lower-cased text that no stronger one contains."""
    there = {k for k in {r.keyword for r in rules} if k in text}
    if not there:
        return []
    found = [(m.start(), m.end(), r) for r in rules if r.keyword in there for m in r.pattern.finditer(text)]
    kept: list[tuple[int, int, Rule]] = []
    reaching: list[tuple[int, int, Rule]] = []  # kept ones that reach past the current start
    for start, end, rule in sorted(found, key=lambda x: (x[0], -x[1], -x[2].priority)):
        reaching = [x for x in reaching if x[1] > start]
        if not any(end <= b and (r.priority >= rule.priority or b - a > end - start) for a, b, r in reaching):
            kept.append((start, end, rule))
            reaching.append(kept[-1])
    return kept


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per text the number and places of base phrases, all labels, and how sure the surest detection is."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rules = signature_rules()
        for batch in batches:
            for part in slices(batch, 1):
                data, offsets = text_bytes(part.column(1))
                words = split_words(data, offsets)
                rows = []
                for doc in range(part.num_rows):
                    text = data[offsets[doc] : offsets[doc + 1]].tobytes().lower()
                    base = detect_base(text)
                    own = detect(text, rules)
                    places = [int(np.searchsorted(words.start, offsets[doc] + a)) - int(words.first[doc]) for a, _ in base]
                    labels = {label for _, label in base}
                    rows.append((
                        int(words.first[doc + 1] - words.first[doc]), len(base), min(places, default=None), max(places, default=None),
                        ",".join(sorted(labels)), ",".join(sorted(labels | {r.label for *_, r in own})),
                        max([0.9 * bool(base), *(r.strength for *_, r in own)]),
                    ))
                kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
                yield pa.RecordBatch.from_arrays([part.column(0), *(pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True))], names=names)

    names = [id_col, "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {kind}, n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, labels string, score double"
    return docs.select(id_col, text_col).mapInArrow(run, schema)


def detect_base(text: bytes) -> list[tuple[int, str]]:
    """Start and label of every place of a base phrase."""
    return [(m.start(), r.label) for r in BASE_RULES if r.keyword in text for m in r.pattern.finditer(text)]
