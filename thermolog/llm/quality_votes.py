"""Text quality by a vote of the most similar labelled documents.

Quality shows in the form of a text more than in its topic, so the terms are word
forms (``Aa``, ``a,``, ``A!``), immediate repeats of a word and repeated lines.  Their
weights are reduced to latent dimensions by a singular value decomposition of the
labelled sample.  The sample's vectors go to every task, which computes exact cosines
of its documents with all of them, in blocks.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermolog.llm.corpus import bucket_of, checkpointed, documents, text_or_empty
from thermolog.sources.tables import read_table

TERMS, DIMENSIONS, NEIGHBOURS = 512, 24, 15
#: Longer words, as in texts without spaces, are counted in pieces of this length.
LONGEST_WORD = 64
#: Most labelled documents in the vote; their vectors take 24 floats each.
MAX_LABELLED = 4_000
BLOCK = 256
#: Remainders of an id's hash by HELD_OUT_OF; rows with HELD_OUT are never learnt from.
HELD_OUT_OF, HELD_OUT = 3, 1

LOWER, UPPER, DIGITS = re.compile(r"[^\W\d_A-ZÀ-ÖØ-Þ]+"), re.compile(r"[A-ZÀ-ÖØ-Þ]+"), re.compile(r"\d+")


def form_of(word: str) -> int:
    """Number of the term for a word's form: runs of one kind become one character."""
    form = DIGITS.sub("9", UPPER.sub("A", LOWER.sub("a", word)))
    return zlib.crc32(re.sub(r"(.)\1+", r"\1", form).encode("utf-8", "replace")) % (TERMS - 2) + 2


def term_weights(text: str, known: dict[str, int]) -> np.ndarray:
    """Square roots of the terms' shares in a text; all zero without words."""
    out = np.zeros(TERMS, np.float32)
    words = text.split()
    if not words:
        return out
    if len(text) > LONGEST_WORD and max(map(len, words)) > LONGEST_WORD:
        words = [w[i:i + LONGEST_WORD] for w in words for i in range(0, len(w), LONGEST_WORD)]
    for word, n in Counter(words).items():
        term = known.get(word)
        if term is None:
            term = form_of(word)
            if len(known) < 200_000:
                known[word] = term
        out[term] += n
    out[0] = sum(map(eq, words, words[1:]))
    lines = text.split("\n")
    out[1] = len(words) * (1 - len(set(lines)) / len(lines))
    return np.sqrt(out / len(words))


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def labelled_sample(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Term weights and labels of at most MAX_LABELLED documents, chosen by a hash."""
    chosen = checkpointed(labels.filter(F.col("quality").isNotNull() & F.col("doc_id").isNotNull()).filter(
        bucket_of("doc_id", HELD_OUT_OF) != HELD_OUT).select("doc_id", "quality").dropDuplicates(
        ["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_LABELLED))

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[str, int] = {}
        for b in batches:
            yield pd.DataFrame({"doc_id": b["doc_id"], "quality": b["quality"],
                                "weights": [term_weights(t, known).tobytes() for t in b["text"]]})

    # The chosen ids are at most MAX_LABELLED, so they fit every task.
    rows = docs.select("doc_id", text_or_empty().alias("text")).join(F.broadcast(chosen), "doc_id").select(
        "doc_id", "quality", "text").mapInPandas(weigh, "doc_id long, quality int, weights binary").dropDuplicates(
        ["doc_id"]).orderBy("doc_id").collect()
    weights = np.frombuffer(b"".join(r["weights"] for r in rows), np.float32).reshape(-1, TERMS)
    return weights, np.array([r["quality"] for r in rows], np.float32)


def vote(vectors: np.ndarray, sample: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Share of label 1 among the nearest neighbours, weighted by similarity.

    A vector that is like none of the sample gets the sample's mean label.
    """
    k = min(NEIGHBOURS, len(sample))
    out = np.empty(len(vectors))
    for at in range(0, len(vectors), BLOCK):
        cosines = vectors[at:at + BLOCK] @ sample.T
        near = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(cosines, near, axis=1), 0).astype(np.float64) ** 8
        total = weight.sum(axis=1)
        alike = total > 1e-30
        out[at:at + BLOCK] = np.where(
            alike, (weight * labels[near]).sum(axis=1) / np.where(alike, total, 1), labels.mean(dtype=np.float64))
    return np.clip(out, 0, 1)


def score_quality(docs: DataFrame, labels: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """``docs`` with ``score``, the chance that a text is good.

    The labelled texts come from ``labelled``, which needs ``doc_id`` and ``text``, or from ``docs``.
    A column ``score`` is replaced.

    Texts without words, NULL included, and texts whose forms the sample never shows
    get the mean label of the sample; without any labels every score is 0.5.
    """
    weights, marks = labelled_sample(docs if labelled is None else labelled, labels)
    if not len(marks):
        return docs.withColumn("score", F.lit(0.5))
    scale = np.log1p(len(weights) / (1 + (weights > 0).sum(axis=0))).astype(np.float32)
    basis = np.linalg.svd(weights * scale, full_matrices=False)[2][:DIMENSIONS].T * scale[:, None]
    model = docs.sparkSession.sparkContext.broadcast((basis, _unit(weights @ basis), marks))

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        basis, sample, marks = model.value
        known: dict[str, int] = {}
        for texts in batches:
            scores = np.empty(len(texts))
            for at in range(0, len(texts), BLOCK):
                # Only the texts of one block become Python strings at a time.
                terms = np.stack([term_weights(t, known) for t in texts.slice(at, BLOCK).to_pylist()])
                scores[at:at + BLOCK] = np.where(
                    terms.any(axis=1), vote(_unit(terms @ basis), sample, marks), marks.mean())
            yield pa.array(scores)

    return docs.withColumn("score", score(text_or_empty()))


def drop_poor(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose score is at least one half."""
    scored = score_quality(docs.select(F.struct("*").alias("row"), "text"), labels, docs)
    return scored.filter("score >= 0.5").select("row.*")


def score_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the quality of every document of the corpus."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    return score_quality(docs, read_table(spark, tables_dir, "labels")).select(
        "doc_id", (bucket_of("doc_id", HELD_OUT_OF) == HELD_OUT).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
