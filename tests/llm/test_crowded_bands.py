"""Near-duplicates among many short texts that share one frequent passage."""

from __future__ import annotations

from thermolog.llm import near_dedup


def test_groups_in_crowded_bands_equal_brute_force(spark):
    # Made-up texts: a passage that all share, two words that pairs share, nine words of their own.
    passage = [f"p{i}" for i in range(64)]
    texts = [" ".join([*passage, f"a{i // 2}", f"b{i // 2}", *(f"own{i}n{k}" for k in range(9))]) for i in range(700)]
    sets = [{tuple(w[j:j + 5]) for j in range(len(w) - 4)} for w in map(str.split, texts)]
    similar = {(b, a) for a in range(len(sets)) for b in range(a)
               if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])}
    assert similar == {(i, i + 1) for i in range(0, len(sets), 2)}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_dedup.group_near_duplicates(docs).collect()}
    assert got == {i: i // 2 * 2 for i in range(len(texts))}


def test_rarest_shingles_are_chosen_in_one_python_step(spark, monkeypatch):
    # Two Python steps in one task would double the processes that an executor has to hold.
    plans, stored = {}, near_dedup.stored

    def noted(df, name):
        plans[name] = df._jdf.queryExecution().optimizedPlan().toString()
        return stored(df, name)

    monkeypatch.setattr(near_dedup, "stored", noted)
    docs = spark.createDataFrame([(i, f"a b c d e f g h own{i}") for i in range(4)], "doc_id long, text string")
    groups = spark.createDataFrame([], "doc_id long, component long")
    pairs = near_dedup.pairs_by_rarest(docs.select("doc_id"), groups, docs).collect()
    assert {(r.a, r.b) for r in pairs} <= {(a, b) for b in range(4) for a in range(b)}
    assert plans["rarest"].count("MapIn") == 1
