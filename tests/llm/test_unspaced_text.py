"""Fingerprints of text that has no spaces, and word hashes against the word pattern."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from thermolog.llm.corpus import WORD
from thermolog.llm.fingerprints import Sampler, agreement, terms_of
from thermolog.llm.near_dedup import word_hashes


def test_an_edit_leaves_the_rest_of_an_unspaced_text_alike():
    r = random.Random(4)
    # Made-up text of random kana.
    text, other = ("".join(chr(r.randrange(0x3041, 0x3097)) for _ in range(3000)) for _ in range(2))
    edited = text[:2000] + other[:1000]
    a, b = Counter(dict(terms_of(text))), Counter(dict(terms_of(edited)))
    exact = (a & b).total() / (a | b).total()
    sampler = Sampler()
    first, second, third = (sampler.signature(t).hex() for t in (text, edited, other))
    assert 0.45 < exact < 0.55 and abs(agreement(first, second) - exact) < 0.25
    assert agreement(first, third) < 0.1 and agreement(first, sampler.signature(text).hex()) == 1


def test_short_words_count_whole():
    assert terms_of("b a  b\ta\u3000a") == [("a", 1), ("a\u3000a", 1), ("b", 2)]
    assert terms_of("") == []


def test_words_split_and_change_case_at_ascii_only():
    for text in ("A b\x0bC\x1cd\u00a0e\x85f", " \u212a \u0130X\r\n\x00y ", "", "\t "):
        words = re.findall(WORD, "".join(c.lower() if c.isascii() else c for c in text))
        one_by_one = [word_hashes(w.encode())[0] for w in words]
        assert np.array_equal(word_hashes(text.encode()), np.array(one_by_one, np.uint64))
