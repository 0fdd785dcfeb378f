"""The deduplicating stages give back a column that is named like their own row number."""

from __future__ import annotations

import pytest

from thermolog.llm import exact_dedup, near_dedup


@pytest.mark.parametrize("drop", [exact_dedup.drop_duplicates, near_dedup.drop_near_duplicates])
def test_a_column_named_row_passes_through(spark, drop):
    docs = spark.createDataFrame([(1, "x", "one text"), (2, "y", "another text"), (None, "z", None)],
                                 "doc_id long, _row string, text string")
    got = drop(docs)
    assert got.columns == docs.columns
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, docs.collect()), key=str)
