"""Licences that texts are under, from the sentences of licence notices and their order.

Each sentence is normalised and looked up among known licence sentences, which
gives it an identifier. The identifiers of a text, in order, are then matched against
rules, each a sequence of identifiers that stands for one licence.
"""

from __future__ import annotations

import re

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.words import map_texts

# Identifiers and the normalised sentences they stand for. A group is the licence's version or variant.
SENTENCES = {
    "copyright": r"^(?:copyright|\(c\)|©)",
    "all-rights": r"all rights reserved",
    "spdx": r"spdx-license-identifier: ?([a-z0-9.+-]*[a-z0-9+])",
    "apache-ref": r"licensed under (?:the )?apache license,? ?(?:version )?([0-9.]*[0-9])?",
    "apache-comply": r"you may not use this file except in compliance with the license",
    "apache-copy": r"you may obtain a copy of the license at",
    "as-is-basis": r"distributed on an as is basis, without warranties or conditions of any kind",
    "mit-ref": r"(?:released|licensed|available|distributed) under (?:the )?(?:terms of (?:the )?)?mit license",
    "mit-grant": r"permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    "mit-notice": r"(?:above copyright notice and this permission notice|this permission notice) shall be included",
    "mit-warranty": r"the software is provided as is, without warranty of any kind",
    "isc-grant": r"permission to use, copy, modify, and/?(?:or)? distribute this software for any purpose",
    "isc-warranty": r"the software is provided as is and the author disclaims all warranties",
    "bsd-ref": r"(?:released|licensed|governed|distributed|governed by) (?:under |by )?(?:the |a )?([23])-clause bsd",
    "bsd-grant": r"redistribution and use in source and binary forms, with or without modification, are permitted",
    "bsd-source": r"redistributions of source code must retain the above copyright notice",
    "bsd-binary": r"redistributions in binary form must reproduce the above copyright notice",
    "bsd-endorse": r"neither the names? of .+ may be used to endorse or promote products",
    "gpl-ref": r"licensed under (?:the )?(?:terms of (?:the )?)?gnu general public license,? ?(?:version |v)?([0-9.]*[0-9])?",
    "lgpl-free": r"under the terms of the gnu (?:lesser|library) general public license,? ?(?:version |v)?([0-9.]*[0-9])? ?as published",
    "agpl-free": r"under the terms of the gnu affero general public license,? ?(?:version |v)?([0-9.]*[0-9])? ?as published",
    "gpl-free": r"under the terms of the gnu general public license,? ?(?:version |v)?([0-9.]*[0-9])? ?as published",
    "lgpl-ref": r"gnu (?:lesser|library) general public license(?!.{0,20} as published),? ?(?:version |v)?([0-9.]*[0-9])?",
    "agpl-ref": r"gnu affero general public license(?!.{0,20} as published),? ?(?:version |v)?([0-9.]*[0-9])?",
    "or-later": r"either version ([0-9.]*[0-9]) of the license, or",
    "only": r"^version ([0-9.]*[0-9]) of the license",
    "mpl-ref": r"subject to the terms of the mozilla public license, ?v(?:ersion|\.)? ?([0-9.]*[0-9])",
    "epl-ref": r"under the terms of the eclipse public license,? ?(?:version |v\.? ?)?([0-9.]*[0-9])",
    "zlib-grant": r"permission is granted to anyone to use this software for any purpose, including commercial applications",
    "zlib-origin": r"the origin of this software must not be misrepresented",
    "boost-ref": r"distributed under the boost software license,? ?version ([0-9.]*[0-9])",
    "cc-ref": r"licensed under (?:a |the )?(?:creative commons|cc) ?(by(?:-nc|-sa|-nd)*(?: [0-9.]*[0-9])?)",
    "cc0-ref": r"\b(?:cc0|public domain dedication)\b",
    "unlicense": r"this is free and unencumbered software released into the public domain",
}
# Sequences of identifiers and the licence each stands for, tried in this order. {} is the version or variant
# found, {version} the same with at least two parts, such as 2.0 for 2.
RULES = [
    (("mit-grant", "mit-notice", "mit-warranty"), "MIT"),
    (("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"), "BSD-3-Clause"),
    (("bsd-grant", "bsd-source", "bsd-binary"), "BSD-2-Clause"),
    (("apache-ref", "apache-comply", "apache-copy", "as-is-basis"), "Apache-{version}"),
    (("isc-grant", "isc-warranty"), "ISC"),
    (("gpl-free", "or-later"), "GPL-{version}-or-later"),
    (("lgpl-free", "or-later"), "LGPL-{version}-or-later"),
    (("agpl-free", "or-later"), "AGPL-{version}-or-later"),
    (("gpl-free", "only"), "GPL-{version}-only"),
    (("lgpl-free", "only"), "LGPL-{version}-only"),
    (("agpl-free", "only"), "AGPL-{version}-only"),
    (("zlib-grant", "zlib-origin"), "Zlib"),
    (("spdx",), "{}"),
    (("apache-ref",), "Apache-{version}"),
    (("mit-ref",), "MIT"),
    (("mit-grant",), "MIT-like"),
    (("bsd-ref",), "BSD-{}-Clause"),
    (("bsd-grant",), "BSD-like"),
    (("agpl-free",), "AGPL-{version}"),
    (("lgpl-free",), "LGPL-{version}"),
    (("gpl-free",), "GPL-{version}"),
    (("agpl-ref",), "AGPL-{version}"),
    (("lgpl-ref",), "LGPL-{version}"),
    (("gpl-ref",), "GPL-{version}"),
    (("mpl-ref",), "MPL-{version}"),
    (("epl-ref",), "EPL-{version}"),
    (("boost-ref",), "BSL-{version}"),
    (("cc-ref",), "CC-{}"),
    (("cc0-ref",), "CC0-1.0"),
    (("unlicense",), "Unlicense"),
    (("all-rights",), "All-rights-reserved"),
]
# Every known sentence has one of these; texts without them are passed over.
_TRIGGER = "(?i)licen[cs]e|copyright|permi|warrant|redistribut|rights|bsd|cc0|domain|endorse|misrepresented|©|\\(c\\)"
_SENTENCE_END = re.compile(r"(?<=[.;:!?])(?<!\b[vV]\.)\s+|\n\s*\n")
# Before a licence's name, these say that it does not apply.
_DENIAL = re.compile(r"\b(?:not|never|no longer|neither)(?: \w+){0,2} $")
_QUOTES = re.compile("[\"'“”`]")
_NOISE = re.compile(r"(?:[\s*#]|//)+")
_KNOWN = [(name, re.compile(pattern)) for name, pattern in SENTENCES.items()]


def known_sentences(text: str) -> list[tuple[str, str, int, int]]:
    """(identifier, version, start, end) of each licence sentence in ``text``, in order."""
    found, start = [], 0
    for end, following in [*((m.start(), m.end()) for m in _SENTENCE_END.finditer(text)), (len(text), len(text))]:
        sentence = _NOISE.sub(" ", _QUOTES.sub("", text[start:end].lower())).strip()
        for name, pattern in _KNOWN:
            if (match := pattern.search(sentence)) and not (name.endswith("-ref") and _DENIAL.search(sentence[:match.start()])):
                found.append((name, next((g for g in match.groups() if g), ""), start, end))
        start = following
    return found


def match_rules(sentences: list[tuple[str, str, int, int]]) -> list[tuple[str, list[str], int, int]]:
    """(licence, identifiers, start, end) of each rule's matches; a sentence serves one match only."""
    left = [s for s in sentences if s[0] != "copyright"]
    found = []
    for names, licence in RULES:
        at = 0
        while at + len(names) <= len(left):
            run = left[at:at + len(names)]
            if tuple(s[0] for s in run) == names:
                version = next((s[1] for s in run if s[1]), "")
                version = version.upper().replace(" ", "-")
                name = licence.format(version, version=f"{version}.0" if version.isdigit() else version).replace("--", "-").strip("-")
                found.append((name, list(names), min(s[2] for s in run), max(s[3] for s in run)))
                left[at:at + len(names)] = [("", "", 0, 0)]  # keeps its neighbours apart
            at += 1
    return sorted(found, key=lambda f: (f[2], f[0]))


def licence_notices(docs: DataFrame) -> DataFrame:
    """Columns ``doc_id``, ``licence``, ``sentences``, ``start`` and ``end``: each licence notice in ``docs``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. ``sentences`` lists the identifiers that
    matched; ``start`` and ``end`` bound their sentences, in characters. A text may have several notices. Texts
    without a known one, null and empty texts give no rows; repeated rows give repeated rows.
    """
    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        likely = pc.fill_null(pc.match_substring_regex(batch.column("text"), _TRIGGER), False)
        rows = [(i, *notice) for i in pc.indices_nonzero(likely).to_pylist()
                for notice in match_rules(known_sentences(batch.column("text")[i].as_py()))]
        of, licence, names, start, end = zip(*rows) if rows else ([], [], [], [], [])
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(of, pa.int64())), pa.array(licence, pa.string()),
             pa.array(names, pa.list_(pa.string())), pa.array(start, pa.int64()), pa.array(end, pa.int64())],
            ["doc_id", "licence", "sentences", "start", "end"])
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text")).mapInArrow(
        map_texts(work), f"doc_id {kind}, licence string, sentences array<string>, start long, end long")
