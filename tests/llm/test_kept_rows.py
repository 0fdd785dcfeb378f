"""Rows whose ids are missing or repeated keep their texts when duplicates are dropped."""

from __future__ import annotations

from thermolog.llm import exact_dedup, near_dedup

# Made-up rows.
ROWS = [(None, "first text"), (None, "second text"), (None, "second text"), (5, "a"), (5, "longer b"), (9, "longer b"),
        (9, "LONGER B"), (7, None)]


def test_missing_and_repeated_ids(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string").repartition(3)
    once = exact_dedup.drop_duplicates(docs)
    got = [(r.doc_id, r.text and r.text.lower()) for r in once.collect()]
    want = [(None, "first text"), (None, "second text"), (5, "a"), (7, None), (9, "longer b")]
    assert sorted(got, key=str) == sorted(want, key=str)
    near = [(r.doc_id, r.text) for r in near_dedup.drop_near_duplicates(
        spark.createDataFrame([(None, "x"), (None, "y"), (5, "a"), (5, "b"), (9, "a"), (9, "c")],
                              "doc_id long, text string")).collect()]
    assert sorted(near, key=str) == sorted([(None, "x"), (None, "y"), (5, "a"), (5, "b"), (9, "c")], key=str)
