"""Quality scores of texts in forms that the labelled texts never show."""

from __future__ import annotations

from thermolog.llm import quality_votes


def test_unseen_forms_get_the_mean_label_and_keep_their_columns(spark):
    # Texts made up for the test; only the first forty have labels.
    plain = [(i, f"A quiet morning by the river, number {i}.", "mine") for i in range(40)]
    unseen = [(100, "短い文です。", "mine"), (101, "☃☂☁", "mine"), (102, "~^~^ ^~|", "mine"), (103, "=>>{}[]", "mine"),
              (104, None, "mine")]
    docs = spark.createDataFrame(plain + unseen, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, 1) for i in range(40)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in quality_votes.score_quality(docs, labels).collect()}
    assert len(scores) == 45 and all(0 <= s <= 1 for s in scores.values())
    kept = quality_votes.drop_poor(docs, labels)
    assert kept.columns == docs.columns
    assert {tuple(r) for r in kept.collect()} == set(plain + unseen)
