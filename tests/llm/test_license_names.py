"""Licences of similar wording are told apart, with their versions."""

from __future__ import annotations

import pytest

from thermolog.llm.licenses import SIMILAR, TEMPLATES, Notices, scan_licenses


# Made-up texts around real notices and headings.
@pytest.mark.parametrize("text, found", [
    ("Licensed under the GNU General Public License v3", {"GPL": "3"}),
    ("This library is licensed under the GNU Lesser General Public License, version 2.1.", {"LGPL": "2.1"}),
    ("Licensed under the GNU Affero General Public License", {"AGPL": None}),
    ("This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU Affero "
     "General Public License as published\nby the Free Software Foundation, either version 3 of the License, or\n"
     "(at your option) any later version.", {"AGPL": "3"}),
    ("# SPDX-License-Identifier: MIT\nimport os", {"MIT": None}),
    ("// SPDX-License-Identifier: LGPL-2.1-or-later", {"LGPL": "2.1"}),
    ("/* SPDX-License-Identifier: GPL-2.0-only */", {"GPL": "2.0"}),
    ("SPDX-License-Identifier: CC-BY-SA-4.0", {"CC-BY-SA": "4.0"}),
    ("                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n\n Copyright", {"GPL": "3"}),
    ("Copyright 1999. Licensed under the Apache License, Version 1.1", {"Apache": "1.1"}),
    ("In 2021 and 2022: licensed under the Apache License, Version 2.0, as of 2004.", {"Apache": "2.0"}),
    ("The general public may license version 3 of the film.", {}),
    ("", {}),
])
def test_names_and_versions(text, found):
    assert {f.license: f.version for f in Notices(TEMPLATES, SIMILAR).scan(text).values()} == found


def test_every_template_names_its_own_licence():
    notices = Notices(TEMPLATES, SIMILAR)
    for name, texts in TEMPLATES.items():
        for text in texts:
            assert set(notices.scan("some words before. " + text + " and after")) == {name}, text


def test_windows_equal_a_search_of_all_runs():
    # Brute force over every run of a template's length; the best run of the text must be found.
    notices = Notices(TEMPLATES, SIMILAR)
    text = "x " * 30 + "licensed under the GNU Lesser General Public License version 3 of all " + "the software is y " * 20
    words = text.split()
    best = {}
    for name, known, size in notices.known:
        for i in range(len(words) - size):
            run = list(zip([w.lower() for w in words[i:i + size + 1]], [w.lower().replace("3", "0") for w in words[i + 1:i + size + 1]]))
            best[name] = max(best.get(name, 0), sum((known & type(known)(run)).values()) / size)
    top = max(best, key=best.get)
    found = notices.windows(text)
    assert [f.license for f in found] == [top] == ["LGPL"] and found[0].likeness == best[top]


def test_result_columns(spark):
    rows = [(1, "Licensed under the Apache License, Version 2.0"), (2, None), (3, "")]
    got = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r.license, r.version, r.likeness, r.licenses) for r in got] == [
        ("Apache", "2.0", 1.0, ["Apache"]), (None, None, 0.0, []), (None, None, 0.0, [])]
