"""Licences of documents, recognised sentence by sentence.

Texts are split into sentences, which are normalised and searched for known
licence sentences and for statements that name a licence ("released under the
MIT License"). The identifiers found, in order of appearance, are matched
against licence rules from the most to the least specific; a rule names a
licence by a sequence of identifiers and uses them up.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame

from eventide.llm.common import map_batches, texts

#: Known sentences by identifier, as patterns over normalised text (lower case, words only).
#: They leave out what differs between projects, such as the names of organisations.
#: Notices with colons or semicolons inside are known by their parts, as texts are split there.
SENTENCES = {
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions",
    "mit-0-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so",
    "mit-notice": "the above copyright notice and this permission notice(?: including the next paragraph)? shall be included in all copies or substantial portions of the software",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution",
    "bsd-advertising": "all advertising materials mentioning features or use of this software must display the following acknowledge?ment",
    "bsd-names": "may (?:not )?be used to endorse or promote products derived from this software without (?:specific )?prior written permission",
    "isc-grant": "permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "0bsd-grant": "permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted",
    "boost-grant": "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license",
    "zlib-grant": "permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and redistribute it freely subject to the following restrictions",
    "unlicense-grant": "this is free and unencumbered software released into the public domain",
    "apache-compliance": "you may not use this file except in compliance with the license",
    "all-rights": "all rights reserved",
}

#: Licences by the sentences that state them; the first rule that fits wins.
RULES = [
    ("BSD-4-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-names")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("MIT", ("mit-grant", "mit-notice")),
    ("MIT-0", ("mit-0-grant",)),
    ("ISC", ("isc-grant",)),
    ("0BSD", ("0bsd-grant",)),
    ("BSL-1.0", ("boost-grant",)),
    ("Zlib", ("zlib-grant",)),
    ("Unlicense", ("unlicense-grant",)),
    ("Apache-2.0", ("apache-2-named", "apache-compliance")),
    ("proprietary", ("all-rights",)),
]

_LICENCE = "(?: (?:software )?licen[sc]e)?"


def _version(number: str) -> str:
    """The number after a name, as in "version 2.0", "v2" or "2"."""
    whole, part = number.split(".")
    return f" ?(?:version |v ?)?{whole}" + (r"(?: 0)?(?! [0-9]\b)" if part == "0" else f" {part}")


#: Names of licences by identifier, as patterns like those of the sentences; the first one that fits wins.
NAMES: dict[str, str] = {}


def _name(identifier: str, pattern: str, licence: str | None = None) -> None:
    NAMES[identifier] = pattern
    if licence:
        RULES.append((licence, (identifier,)))


def _gnu_names(short: str, words: str, versions: tuple[str, ...]) -> None:
    """A GNU licence in each version, alone or with later ones; without any, its first version or later."""
    name = f"(?:gnu )?(?:{words} licen[sc]e|{short})(?: {short})?(?: as published by the free software foundation)?"
    for v in versions:
        exact = f"(?:{name}(?: either)?{_version(v)}(?: of the licen[sc]e)?|{_version(v)[2:]} of the {name})"
        k = v.removesuffix(".0")
        _name(f"{short}-{k}-later", f"{exact} or (?:at your option )?(?:any )?(?:later|newer|higher)", f"{short.upper()}-{v}-or-later")
        _name(f"{short}-{k}-named", exact, f"{short.upper()}-{v}-only")
        RULES[:0] = [(f"{short.upper()}-{v}-{kind}", (f"{short}-terms", f"version-{k}-{own}")) for kind, own in (("or-later", "later"), ("only", "only"))]
    _name(f"{short}-terms", name, f"{short.upper()}-{versions[0]}-or-later")


_gnu_names("agpl", "affero general public", ("3.0",))
_gnu_names("lgpl", "(?:lesser|library) general public", ("2.0", "2.1", "3.0"))
_gnu_names("gpl", "general public", ("1.0", "2.0", "3.0"))
for _v in ("1.0", "2.0", "2.1", "3.0"):
    _part = f"^(?:either )?{_version(_v)[2:]} of the licen[sc]e"
    SENTENCES[f"version-{_v.removesuffix('.0')}-later"] = f"{_part} or (?:at your option )?any later version"
    SENTENCES[f"version-{_v.removesuffix('.0')}-only"] = f"{_part}$"

_name("mit-0-named", "mit 0|mit no attribution", "MIT-0")
_name("mit-named", "(?:mit|expat)", "MIT")
for _v in ("2.0", "1.1", "1.0"):
    _name(f"apache-{_v.removesuffix('.0')}-named", f"(?:apache|asl){_LICENCE}{_version(_v)}", f"Apache-{_v}")
_name("0bsd-named", "0bsd|(?:bsd )?(?:0|zero) clause(?: bsd)?", "0BSD")
for _n, _words in ((2, "2 clause|two clause|simplified"), (3, "3 clause|three clause|new|modified|revised"), (4, "4 clause|four clause|original")):
    _name(f"bsd-{_n}-named", f"(?:{_words}) bsd|bsd{_LICENCE} (?:{_words})", f"BSD-{_n}-Clause")
for _short, _words, _versions in (("mpl", "mozilla public", ("2.0", "1.1", "1.0")), ("epl", "eclipse public", ("2.0", "1.0")), ("eupl", "european union public", ("1.2", "1.1", "1.0")),
                                  ("cddl", "common development and distribution", ("1.1", "1.0")), ("ofl", "(?:sil )?open font", ("1.1", "1.0"))):
    for _v in _versions:
        _name(f"{_short}-{_v.removesuffix('.0')}-named", f"(?:{_words} licen[sc]e|{_short})(?: {_short})?{_version(_v)}", f"{_short.upper()}-{_v}")
_name("artistic-2-named", f"artistic{_LICENCE}{_version('2.0')}", "Artistic-2.0")
_name("isc-named", "isc", "ISC")
_name("zlib-named", "zlib(?: libpng)?", "Zlib")
_name("boost-named", f"(?:boost{_LICENCE}|bsl)(?:{_version('1.0')})?", "BSL-1.0")
_name("unlicense-named", "unlicense", "Unlicense")
_name("wtfpl-named", "wtfpl|do what the fuck you want to public license", "WTFPL")
_name("cc0-named", "(?:creative commons )?(?:cc0|cc zero|zero)(?: 1 0)?", "CC0-1.0")
_NC, _SA, _ND = "(?:nc|non ?commercial)", "(?:sa|share ?alike)", "(?:nd|no ?deriv(?:ative)?s?(?: works)?)"
for _kind, _words in (("by-nc-sa", f" {_NC} {_SA}"), ("by-nc-nd", f" {_NC} {_ND}"), ("by-nc", f" {_NC}"), ("by-sa", f" {_SA}"), ("by-nd", f" {_ND}"), ("by", "")):
    _cc = f"(?:creative commons|cc)(?: cc)? (?:by|attribution){_words}(?: (?:international|unported))?{_LICENCE}"
    for _v in ("4.0", "3.0", "2.5", "2.0", "1.0"):
        _name(f"cc-{_kind}-named" if _v == "4.0" else f"cc-{_kind}-{_v.removesuffix('.0')}-named", f"{_cc}{_version(_v)}", f"CC-{_kind.upper()}-{_v}")
# Names that leave open which licence is meant: they are reported as sentences only.
_name("bsd-named", "bsd")
_name("apache-named", "apache")
_name("cc-named", "creative commons")

#: Words that put something under the licence named next.
_UNDER = (r"(?<!\bnot )(?<!\bnever )(?<!\blonger )(?:(?:licen[sc]ed|released|(?:re)?distributed|available|published|provided|shared|offered|modify it|redistribute it|used?) under"
          r"|(?:covered|governed) by|subject to)(?: either(?: of)?| both)?(?: the terms(?: and conditions)? of)?")
_KNOWN = re.compile("|".join([*(rf"({p if p[0] == '^' else chr(92) + 'b' + p})\b" for p in SENTENCES.values()), rf"\b({_UNDER})\b"]))
_NAMED = re.compile("(?: (?:the|an?))?(?: (?:gnu|open source|permissive))? (?:" + "|".join(f"({p})" for p in NAMES.values()) + rf")\b{_LICENCE}s?")
_AND = re.compile("(?: version)? (?:or|and)(?= )")
#: A heading that holds nothing but a licence's name, and its date.
_HEADING = re.compile("(?: mit)?(?: (?:[0-9]{1,2} )?[a-z]+ [0-9]{4})?(?: https? .*)?$")

_SENTENCE_IDS, _NAME_IDS = list(SENTENCES), list(NAMES)

_WORD = re.compile(r"[^\W_]+")
#: Ends of sentences and paragraphs; the full stop of "v. 2.0" is none.
_END = re.compile(r"(?<![.;!?:])(?<!\bv(?=\.))[.;!?:]++(?:\s+|$)|\n\s*\n")
#: A field such as "License: MIT", and the plus sign of "GPL-2.0+".
_FIELD, _PLUS = re.compile(r"\blicen[sc]e(?:-identifier)?\s*:\s+"), re.compile(r"(?<=[0-9])\+")
#: Texts without one of these words hold no known sentence.
_HINTS = ("licen", "permission", "redistribut", "copyright", "rights", "under", "unencumbered", "advertising", "covered", "governed", "subject")


def _hinted(text: str) -> bool:
    return any(h in text for h in _HINTS)


def _names_at(words: str, at: int) -> tuple[list[str], int]:
    """Identifiers of the licences named from a position on, joined by "or" or "and", and where they end."""
    out = []
    while named := _NAMED.match(words, at):
        out.append(_NAME_IDS[named.lastindex - 1])
        at = named.end()
        more = _AND.match(words, at)
        if not more:
            break
        at = more.end()
    return out, at


def sentence_ids(text: str) -> list[str]:
    """Identifiers of the known sentences and named licences, in order."""
    text = text.lower()
    if not _hinted(text):
        return []
    out = []
    for part in _END.split(_FIELD.sub("licensed under ", text)):
        if not _hinted(part):
            continue
        words = " ".join(_WORD.findall(_PLUS.sub(" or later", part)))
        heading = _NAMED.match(" " + words)
        if heading and "licen" in words and _HEADING.match(" " + words, heading.end()):
            out.append(_NAME_IDS[heading.lastindex - 1])
            continue
        at = 0
        while known := _KNOWN.search(words, at):
            at = known.end()
            if known.lastindex <= len(_SENTENCE_IDS):
                out.append(_SENTENCE_IDS[known.lastindex - 1])
            else:
                named, at = _names_at(words, at)
                out += named
    return out


def match_rules(ids: list[str]) -> list[str]:
    """Licences stated by the identifiers, each once, in order of appearance."""
    found, left = [], list(ids)
    for licence, rule in RULES:
        at = 0
        while at + len(rule) <= len(left):
            if tuple(left[at: at + len(rule)]) == rule:
                found.append((at, licence))
                left[at: at + len(rule)] = [None] * len(rule)
            at += 1
    return list(dict.fromkeys(x for _, x in sorted(found)))


def scan_licences(docs: DataFrame) -> DataFrame:
    """doc_id, licences and sentences (identifiers) of every document with a known licence sentence.

    licences is empty where the sentences fit no rule.
    """
    def run(part: pa.RecordBatch) -> dict:
        rows = [(d, s) for d, t in zip(part["doc_id"].to_pylist(), part["text"].to_pylist(), strict=True) if (s := sentence_ids(t))]
        return {"doc_id": [d for d, _ in rows], "licences": [match_rules(s) for _, s in rows], "sentences": [s for _, s in rows]}

    return map_batches(texts(docs), run, "doc_id long, licences array<string>, sentences array<string>")
