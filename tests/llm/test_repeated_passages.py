"""Removal of repeated passages against brute force, and the order of suffixes."""

from __future__ import annotations

import random

import numpy as np
import pytest

from thermolog.llm import repeated_passages as rp


def made_up(seed):
    """Texts that share passages, lines and whole copies, with odd rows among them."""
    r = random.Random(seed)

    def prose(n):
        return "".join(r.choice("the on é and in. er\n ab 東").strip("\n") or " " for _ in range(n))

    passage, line, base = prose(260), "A common line of some sixty bytes, found in many documents.\n", prose(900)
    texts = [None, "", "short", "a" * 450, "ab" * 200, base, base, base[:400] + "X" + base[400:], passage + prose(50) + passage]
    texts += [prose(r.randrange(300)) + r.choice([passage, line, line, base[100:300], ""]) + prose(r.randrange(300)) for _ in range(60)]
    return {i * 3 - 20: t for i, t in enumerate(texts)}


def brute_force(docs):
    seen, out = set(), {}
    for i in sorted(docs):
        raw = (docs[i] or "").encode()
        gone = np.zeros(len(raw) + 1, bool)
        for at in range(len(raw) - 99):
            window = raw[at:at + 100]
            if window in seen:
                gone[at:at + 100] = True
            seen.add(window)
        edges = np.flatnonzero(np.diff(gone.astype(int), prepend=0))
        out[i] = ([*zip(edges[::2].tolist(), edges[1::2].tolist())], bytes(b for b, g in zip(raw, gone) if not g))
    return out


@pytest.mark.parametrize("crowded", [20_000, 5])
def test_removal_equals_brute_force(spark, monkeypatch, crowded):
    monkeypatch.setattr(rp, "CROWDED", crowded)
    docs = made_up(crowded)
    rows = spark.createDataFrame([(*d, "mine", 1) for d in docs.items()], "doc_id long, text string, doc string, start int")
    got = rp.remove_repeats(rows.repartition(7)).collect()
    assert {r.doc_id: ([tuple(s) for s in r.removed], bytes(r.kept)) for r in got} == brute_force(docs)
    assert {r.doc for r in got} == {"mine"}


def test_rows_that_repeat_an_id(spark):
    text = "".join(chr(97 + (i * i + i // 7) % 26) for i in range(150))
    rows = spark.createDataFrame([(1, text), (1, text), (None, text), (None, text + "!"), (2, "x")], "doc_id long, text string")
    left = sorted((r.doc_id or 9, len(r.kept)) for r in rp.remove_repeats(rows).collect())
    assert left == [(1, 150), (1, 150), (2, 1), (9, 0), (9, 1)]
    assert rp.remove_repeats(rows.limit(0)).count() == 0


@pytest.mark.parametrize("text", [b"", b"a", b"mississippi", b"aaaa" * 9, b"abab" * 20 + b"b", bytes(range(256)) * 2, b"\x00\x00b\x00"])
def test_suffix_order(text):
    got = rp.suffix_order(np.frombuffer(text, np.uint8)).tolist()
    assert sorted(got) == list(range(len(text)))
    keys = [text[i:i + 100].ljust(100, b"\x00") for i in got]
    assert keys == sorted(keys)


def test_long_texts_are_read_in_chunks(spark, monkeypatch):
    monkeypatch.setattr(rp, "CHUNK", 700)
    docs = made_up(3)
    got = rp.remove_repeats(spark.createDataFrame(list(docs.items()), "doc_id long, text string").coalesce(1))
    assert {r.doc_id: bytes(r.kept) for r in got.collect()} == {i: kept for i, (_, kept) in brute_force(docs).items()}
