"""Licence notices inside documents, by the Dice coefficient over word bigrams.

Each line, each paragraph and the whole text are compared with every template whose
length allows the wanted likeness at all.  So that a notice is also found among other
words, each template is compared with all runs of its own length that start with one of
its bigrams, wherever lines end.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from math import ceil
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermolog.llm.corpus import documents, text_or_empty

#: Notices by which texts name their licence, and headings of licence texts; a version number is written as 0.
TEMPLATES = {
    "Apache": [
        "Licensed under the Apache License, Version 0",
        "Apache License, Version 0",
        "Apache License 0"],
    "MIT": [
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
        "and associated documentation files (the Software), to deal in the Software without restriction, "
        "including without limitation the rights to use, copy, modify, merge, publish, distribute, "
        "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is "
        "furnished to do so, subject to the following conditions:",
        "Licensed under the MIT License"],
    "GPL": [],
    "LGPL": [],
    "AGPL": [],
    "BSD": [
        "Released under the BSD License",
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met:",
        "Licensed under the BSD License",
        "Licensed under the BSD 0-Clause License"],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
        "fee is hereby granted, provided that the above copyright notice and this permission notice appear "
        "in all copies.",
        "Licensed under the ISC License"],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 0",
        "Mozilla Public License, version 0"],
    "CC-BY": ["Licensed under CC BY 0", "Licensed under a Creative Commons Attribution 0 License"],
    "CC-BY-SA": ["Licensed under CC BY-SA 0", "Licensed under a Creative Commons Attribution-ShareAlike 0 License"],
    "CC-BY-NC": ["Licensed under CC BY-NC 0", "Licensed under a Creative Commons Attribution-NonCommercial 0 License"],
    "CC-BY-NC-SA": ["Licensed under CC BY-NC-SA 0"],
    "CC-BY-NC-ND": ["Licensed under CC BY-NC-ND 0"],
    "All rights reserved": ["All rights reserved"],
}
#: Licences that share their wording but for the title.
GNU_TITLES = {
    "GPL": ["GNU General Public License"],
    "LGPL": ["GNU Lesser General Public License", "GNU Library General Public License"],
    "AGPL": ["GNU Affero General Public License"],
}
GNU_NOTICES = [
    "This work is licensed under the {}, version 0",
    "This program is free software: you can redistribute it and/or modify it under the terms of the "
    "{} as published by the Free Software Foundation, either version 0 of the "
    "License, or (at your option) any later version.",
    "Licensed under the {}",
    "{}, version 0",
]
#: Short identifiers, as file headers give them.
SPDX = {
    "Apache": "Apache-0", "MIT": "MIT", "GPL": "GPL-0", "LGPL": "LGPL-0", "AGPL": "AGPL-0", "BSD": "BSD-0-Clause",
    "ISC": "ISC", "MPL": "MPL-0", "CC-BY": "CC-BY-0", "CC-BY-SA": "CC-BY-SA-0", "CC-BY-NC": "CC-BY-NC-0",
    "CC-BY-NC-SA": "CC-BY-NC-SA-0", "CC-BY-NC-ND": "CC-BY-NC-ND-0",
}
for _name, _titles in GNU_TITLES.items():
    TEMPLATES[_name] += [notice.format(title) for title in _titles for notice in GNU_NOTICES]
for _name, _identifier in SPDX.items():
    TEMPLATES[_name].append(f"SPDX-License-Identifier: {_identifier}")

SIMILAR = 0.8
TOKEN = re.compile(r"[^\W_]+")
VERSION = re.compile(r"\d+(?:\.\d+)*")
#: A version's "v", as in "v3" and "v. 2.0", which is read as the word.
SHORT_VERSION = re.compile(r"\bv(?:er)?\.?\s?(?=\d)")


def words_of(text: str) -> list[str]:
    """The words in lower case, with versions as 0."""
    return TOKEN.findall(VERSION.sub("0", SHORT_VERSION.sub("version ", text.lower())))


def pairs_of(text: str) -> list[tuple[str, str]]:
    """Pairs of neighbouring words."""
    words = words_of(text)
    return list(zip(words, words[1:]))


def bigrams(text: str) -> Counter:
    return Counter(pairs_of(text))


class Found(NamedTuple):
    """One notice: how similar it is to its template, and the version it names, if any."""
    license: str
    likeness: float
    version: str | None

    def joined(self, other: Found | None) -> Found:
        """The more similar of two notices of one licence, with the other's version if it names none."""
        first, second = (other, self) if other and other.likeness >= self.likeness else (self, other)
        return first if first.version or not second else first._replace(version=second.version)


class Notices:
    """Templates prepared for comparison."""

    def __init__(self, templates: dict[str, list[str]], similar: float):
        self.similar = similar
        self.known = [(name, pairs, pairs.total()) for name, texts in templates.items()
                      for pairs in map(bigrams, texts)]
        #: The templates that hold a pair of words.
        self.holders: dict[tuple[str, str], list[int]] = defaultdict(list)
        for k, (_, pairs, _) in enumerate(self.known):
            for pair in pairs:
                self.holders[pair].append(k)
        self.holders.default_factory = None
        self.shortest = min(n for *_, n in self.known) * similar / (2 - similar)
        self.longest = max(n for *_, n in self.known) * (2 - similar) / similar

    def version(self, text: str, template: int, start: int = 0, end: int | None = None) -> str | None:
        """The number that stands where the template has its version, between two pairs of a text."""
        words = words_of(text)
        known = self.known[template][1]
        for i, pair in enumerate(zip(words[start:end], words[start + 1:]), start):
            if pair[1] == "0" and pair in known:
                # Each number of the text has become one 0, and no other digit is left.
                at = sum(word.count("0") for word in words[:i + 1])
                return VERSION.findall(text.lower())[at]
        return None

    def best(self, text: str) -> Found | None:
        """The most similar template of one passage, if any is similar enough."""
        pairs = bigrams(text)
        n = pairs.total()
        if not self.shortest <= n <= self.longest:
            return None
        near = {k for pair in pairs for k in self.holders.get(pair, ())}
        found = [(2 * (pairs & known).total() / (n + size), name, k) for k in near for name, known, size in [self.known[k]]
                 if self.similar * (n + size) <= 2 * min(n, size)]
        likeness, name, k = max(found, default=(0.0, "", 0))
        return Found(name, likeness, self.version(text, k)) if likeness >= self.similar else None

    def windows(self, text: str) -> list[Found]:
        """Licences whose templates are similar enough to a run of as many words.

        A run that lies mostly within a more similar one is the same notice, and is left out.
        """
        pairs = pairs_of(text)
        places: dict[int, list[int]] = defaultdict(list)
        for i, pair in enumerate(pairs):
            for k in self.holders.get(pair, ()):
                places[k].append(i)
        hits = []
        for k, own in places.items():
            name, known, size = self.known[k]
            least = ceil(self.similar * size - 1e-9)
            # A run can only match if it holds as many of the template's bigrams as it needs.
            for first, last in zip(own, own[least - 1:]):
                if last - first < size:
                    common = (Counter(pairs[first:first + size]) & known).total()
                    if common >= least:
                        hits.append((2 * common / (size + min(size, len(pairs) - first)), first, first + size, name, k))
        hits.sort(key=lambda hit: (-hit[0], hit[1] - hit[2], hit[3]))
        kept: dict[str, Found] = {}
        taken: dict[int, str] = {}
        for likeness, start, end, name, k in hits:
            over = Counter(taken[i] for i in range(start, end) if i in taken)
            if any(2 * n > end - start and other != name for other, n in over.items()):
                continue
            if name not in kept or not kept[name].version:
                kept[name] = Found(name, likeness, self.version(text, k, start, end)).joined(kept.get(name))
            for i in range(start, end):
                taken.setdefault(i, name)
        return list(kept.values())

    def scan(self, text: str) -> dict[str, Found]:
        """Licences named in a text, each with its highest likeness."""
        lines = text.split("\n")
        passages = dict.fromkeys(lines)
        if len(lines) > 1:
            passages |= dict.fromkeys([text, *re.split(r"\n\s*\n", text)])
        out: dict[str, Found] = {}
        for found in [*map(self.best, passages), *self.windows(text)]:
            if found:
                out[found.license] = found.joined(out.get(found.license))
        return out


def scan_licenses(docs: DataFrame, templates: dict[str, list[str]] | None = None,
                  similar: float = SIMILAR) -> DataFrame:
    """Per document: the best licence with its likeness and version, and all licences found.

    Without a notice, as in NULL and empty texts, ``license`` is NULL, ``likeness`` 0
    and ``licenses`` empty.  ``version`` is NULL where the notice names none.  Of equally similar licences the first by name is best.
    """
    notices = Notices(templates or TEMPLATES, similar)

    @F.pandas_udf("array<struct<likeness double, license string, version string>>")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([[f._asdict() for f in sorted(
                notices.scan(t).values(), key=lambda f: (-f.likeness, f.license))] for t in texts], dtype=object)

    return docs.select("doc_id", scan(text_or_empty()).alias("found")).select(
        "doc_id", F.get("found", F.lit(0))["license"].alias("license"),
        F.coalesce(F.get("found", F.lit(0))["likeness"], F.lit(0.0)).alias("likeness"),
        F.array_sort("found.license").alias("licenses"), F.get("found", F.lit(0))["version"].alias("version"))


def scan_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scan every document of the corpus for licence notices."""
    return scan_licenses(documents(spark, tables_dir))
