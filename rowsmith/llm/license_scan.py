"""Recognise licences in documents from their sentences.

A text is split into sentences, which are normalised and looked up among known licence sentences.
The identifiers found, in text order, are matched against ordered licence rules; the first rule that
fits at a place takes its sentences, so a full licence wins over a licence that is part of it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.sources.tables import read_table

# Known licence sentences by identifier. {version} stands for a version number.
SENTENCES = {
    "apache-short": "Licensed under the Apache License, Version {version}",
    "apache-header": 'Licensed under the Apache License, Version {version} (the "License")',
    "apache-compliance": "you may not use this file except in compliance with the License",
    "apache-copy": "You may obtain a copy of the License at",
    "apache-warranty": "Unless required by applicable law or agreed to in writing, software distributed under the "
    'License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied',
    "mit-short": "Released under the MIT License",
    "mit-licensed": "Licensed under the MIT License",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    'associated documentation files (the "Software"), to deal in the Software without restriction, including without '
    "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
    "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial "
    "portions of the Software",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
    "that the following conditions are met",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
    "the following disclaimer in the documentation and/or other materials provided with the distribution",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
    "promote products derived from this software without specific prior written permission",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
    "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "isc-grant-and": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is "
    "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "mpl-form": "This Source Code Form is subject to the terms of the Mozilla Public License, v",  # a text is split after "v."
    "gpl-work": "This work is licensed under the GNU General Public License, version {version}",
    "gpl-program": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
    "General Public License as published by the Free Software Foundation, either version {version} of the License, or "
    "(at your option) any later version",
    "gpl-program-old": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU "
    "General Public License as published by the Free Software Foundation; either version {version} of the License, or "
    "(at your option) any later version",
    "lgpl-library": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU "
    "Lesser General Public License as published by the Free Software Foundation; either version {version} of the License, "
    "or (at your option) any later version",
    "lgpl-program": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
    "Lesser General Public License as published by the Free Software Foundation, either version {version} of the License, "
    "or (at your option) any later version",
    "agpl-program": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
    "Affero General Public License as published by the Free Software Foundation, either version {version} of the License, "
    "or (at your option) any later version",
    "cc-by-nc": "Licensed under CC BY-NC {version}",
    "cc-by-sa": "Licensed under CC BY-SA {version}",
    "cc-by": "Licensed under CC BY {version}",
    "cc0": "This work is dedicated to the public domain under CC0 {version}",
}

# Ordered rules: a licence and the sentence identifiers that follow each other in it.
RULES = [
    ("Apache", ("apache-header", "apache-compliance", "apache-copy", "apache-warranty")),
    ("Apache", ("apache-header",)),
    ("Apache", ("apache-short", "apache-compliance", "apache-copy", "apache-warranty")),
    ("Apache", ("apache-short",)),
    ("MIT", ("mit-grant", "mit-notice")),
    ("MIT", ("mit-grant",)),
    ("MIT", ("mit-short",)),
    ("MIT", ("mit-licensed",)),
    ("BSD", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("BSD", ("bsd-grant", "bsd-source")),
    ("ISC", ("isc-grant",)),
    ("ISC", ("isc-grant-and",)),
    ("MPL-2.0", ("mpl-form",)),
    ("LGPL-or-later", ("lgpl-library",)),
    ("LGPL-or-later", ("lgpl-program",)),
    ("AGPL-or-later", ("agpl-program",)),
    ("GPL-or-later", ("gpl-program",)),
    ("GPL-or-later", ("gpl-program-old",)),
    ("GPL", ("gpl-work",)),
    ("CC-BY-NC", ("cc-by-nc",)),
    ("CC-BY-SA", ("cc-by-sa",)),
    ("CC-BY", ("cc-by",)),
    ("CC0", ("cc0",)),
]

SENTENCE_END = re.compile(r"[.!?:;]+(?=\s|$)|\n\s*\n|(?<=[.!?:;])\n")
GAP = re.compile(r"[^0-9A-Za-z.!?:;\n]{2,}")  # white space and signs between words
LINE_END = re.compile(r"\n")
NOT_WORDS = re.compile(r"[^0-9a-z.]+|\.(?!\d)")
VERSION = re.compile(r"\b\d+(?:\.\d+)*\b")


def normalise(sentence: str) -> tuple[str, str]:
    """A sentence in lower case with only words left and versions replaced, and its first version."""
    plain = NOT_WORDS.sub(" ", sentence.lower()).strip()
    version = VERSION.search(plain)
    return VERSION.sub("version#", plain), version[0] if version else ""


def pieces(sentence: str) -> tuple[str, ...]:
    """The normalised parts into which a text's split cuts a known sentence, at its colons for instance."""
    parts = (normalise(part)[0] for part in SENTENCE_END.split(sentence.replace("{version}", "1")))
    return tuple(part for part in parts if part)


PIECES = {name: pieces(text) for name, text in SENTENCES.items()}
KNOWN = {part for parts in PIECES.values() for part in parts}
# Rules in terms of the parts; a rule's place among the others stays.
PART_RULES = [(licence, tuple(part for name in rule for part in PIECES[name])) for licence, rule in RULES]
LONGEST = 3 * max(map(len, SENTENCES.values()))  # a gap takes three characters at most: a blank, a line's end, a blank
STARTS = tuple(sorted({name.split()[0] for name in KNOWN}))
OPENING = re.compile(rf"\W*(?:{'|'.join(STARTS)})\b", re.IGNORECASE)


def licences(text: str) -> list[str]:
    """Licences of a text in order of appearance, each with its version if it states one."""
    found, start, text = [], 0, GAP.sub(" ", text)
    for end in [*(m.end() for m in SENTENCE_END.finditer(text)), len(text)]:
        # A sentence may also start at a line's start, after prose that has no final stop.
        near = max(start, end - LONGEST)
        for begin in [near, *(m.end() for m in LINE_END.finditer(text, near, end))]:
            if OPENING.match(text, begin, end):
                plain, version = normalise(text[begin:end])
                if plain in KNOWN:
                    found.append((plain, version))
                    break
        start = end
    named, at = [], 0
    names = [name for name, _ in found]
    while at < len(found):
        for licence, rule in PART_RULES:
            if tuple(names[at : at + len(rule)]) == rule:
                version = next((v for _, v in found[at : at + len(rule)] if v), "")
                named.append(f"{licence}-{version}" if version else licence)
                at += len(rule)
                break
        else:  # a sentence that only counts inside a longer rule
            at += 1
    return list(dict.fromkeys(named))


def find_licences(docs: DataFrame, into: str = "licences") -> DataFrame:
    """Add column ``into``: the distinct licences of each whole text, in order (none for null or empty).

    A column already named ``into`` is replaced.
    """
    @F.pandas_udf("array<string>")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([licences(t or "") for t in texts], dtype=object)

    return docs.withColumn(into, scan.asNondeterministic()("text"))


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Per document of ``documents``: the licences that its sentences state."""
    docs = find_licences(read_table(spark, root, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "licences", F.size("licences").cast("long").alias("n_licences"))
