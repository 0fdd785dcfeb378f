"""Licence notices that share their line with other words."""

from __future__ import annotations

import pytest

from thermolog.llm.licenses import SIMILAR, TEMPLATES, Notices

WRAPPED = " *\n * ".join(TEMPLATES["MIT"][1].split(", "))


# Made-up texts around real notices.
@pytest.mark.parametrize("text, names", [
    ("Copyright 2020 Jane Doe. All rights reserved.", {"All rights reserved"}),
    ("Released under the MIT License. All rights reserved.", {"MIT", "All rights reserved"}),
    ("This file is licensed under the Apache License, Version 2.0; see LICENSE for details.", {"Apache"}),
    ("some words " * 500 + "released under the BSD license " + "and more " * 500, {"BSD"}),
    ("/*\n * A tool for many things.\n *\n * " + WRAPPED + "\n *\n * and so on, for long. " + "x y " * 90, {"MIT"}),
    ("This page is licensed under CC BY-NC-SA 4.0 by its authors.", {"CC-BY-NC-SA"}),
    ("This page is licensed under CC BY-SA 4.0 by its authors.", {"CC-BY-SA"}),
    ("The rights of all are reserved under the law, version 2.", set()),
])
def test_notices_among_other_words(text, names):
    assert set(Notices(TEMPLATES, SIMILAR).scan(text)) == names
