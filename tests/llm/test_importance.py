"""Importance resampling against a plain version, and the radix sort on odd keys."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter
from math import floor, log

from thermolog.llm import importance


def expected(docs, target):
    def buckets(text):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return [zlib.crc32(w.encode()) % 10_000 for w in re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)]

    s, t = (Counter(b for text in texts for b in buckets(text)) for texts in (docs.values(), target))
    rows = []
    for i, text in docs.items():
        found = buckets(text)
        gains = [floor(1000 * log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000)))) for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        rows.append((i, len(found), weight, weight + floor(-1000 * log(-log((h + 0.5) / 2 ** 32)))))
    able = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[3], r[0]))
    rank = {r[0]: n + 1 for n, r in enumerate(able[:len(able) // 10])}
    return {(*r, rank.get(r[0])) for r in rows}


def test_draw_equals_a_plain_version(spark):
    r = random.Random(5)
    words = "Alpha beta, GAMMA delta-9 Éclair über 12 it's 東京 x_y".split()
    docs = {i - 7: " ".join(r.choices(words, k=r.randrange(60))) for i in range(400)} | {900: None, 901: "", 902: "a " * 3000}
    target = ["beta gamma 東京", None, "über " * 9]
    got = importance.draw_documents(
        spark.createDataFrame([(*d, "clash") for d in docs.items()], "doc_id long, text string, weight string").repartition(5),
        spark.createDataFrame([(t,) for t in target], "text string"))
    assert {tuple(row) for row in got.collect()} == expected(docs, target)


def test_radix_sort_of_odd_keys(spark):
    r = random.Random(6)
    keys = [(r.choice([None, -5, 0, 3, 2 ** 40]), r.choice([None, -2 ** 63, 2 ** 63 - 1, r.randrange(99)])) for _ in range(500)]
    got = importance.ranked(spark.createDataFrame(keys, "a long, b long").repartition(4), ["a", "b"]).collect()
    assert sorted(row["rank"] for row in got) == list(range(1, 501))
    last = 2 ** 63 - 1
    order = [(row.a if row.a is not None else last, row.b if row.b is not None else last) for row in sorted(got, key=lambda row: row["rank"])]
    assert order == sorted(order)


def test_empty_tables_and_missing_ids(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert importance.draw_documents(none, none).count() == 0
    same = spark.createDataFrame([(None, "a " * 30)] * 10 + [(1, "b " * 30)] * 10, "doc_id long, text string")
    ranks = [row["rank"] for row in importance.draw_documents(same, none).collect()]
    assert sorted(x for x in ranks if x) == [1, 2] and len(ranks) == 20
