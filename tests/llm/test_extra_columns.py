"""Documents may have columns named like those that the mix works with."""

from __future__ import annotations

import pytest

from thermolog.llm import source_mix


@pytest.mark.parametrize("name", ["target", "source_size", "epochs", "cut_key", "cut_words", "row"])
def test_extra_columns_pass_through_the_mix(spark, name):
    rows = [(i, f"made up text number {i}", "ab"[i % 2], "mine") for i in range(30)]
    mixed = source_mix.mix_documents(spark.createDataFrame(rows, f"doc_id long, text string, source string, {name} string"))
    assert mixed.columns == ["doc_id", "text", "source", name]
    assert {r[3] for r in mixed.collect()} == {"mine"}
