"""Toxicity of texts: boosted trees over a few dense features, calibrated.

The features are rates of words and signs: words of a lexicon of insults
(also when spelt with look-alike characters or signs between letters), words whose stem
marks toxic texts among the labelled ones, insults near a second-person word, capitals,
punctuation and signs inside words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import log

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermolog.llm.corpus import bucket_of, checkpointed, documents, stored, text_or_empty
from thermolog.sources.tables import read_table

#: Common English insults and terms of contempt.
INSULTS = (
    "idiot idiots idiotic moron morons moronic stupid dumb dumbass fool imbecile cretin loser losers "
    "trash garbage scum scumbag vermin filth filthy pathetic worthless useless disgusting "
    "despicable clown clowns jerk creep freak coward pig bastard bitch asshole shit bullshit fuck "
    "fucking fucker crap whore slut retard retarded").split()
#: Second-person words of English, German, French and Spanish.
SECOND_PERSON = "you your yours yourself du dein deine dich dir tu toi ton vous votre usted tus".split()
#: Characters that stand for a letter in disguised words.
LOOK_ALIKE = ("013457$@!", "oleastsai")

#: Most labelled documents that the model learns from, chosen by a hash of their id.
MAX_LABELLED = 20_000
#: Lengths of the word beginnings tried as stems, and the most stems that are learnt.
STEM_CHARS = (3, 5, 7)
MAX_STEMS = 200
#: Least share of toxic texts among those with a stem.
LEAST_SHARE = 0.3
#: Rows whose id hashes to remainder 0 of this are never learnt from.
HELD_OUT_OF = 5

#: Distinct words remembered by each Python worker, and those counted together.
REMEMBERED, BLOCK = 100_000, 20_000
#: Longer words are read whole but not remembered, and count as one word for each such length.
LONGEST_WORD = 64
#: An insult is aimed at someone if it is among so many words after a second person.
AIMED_WITHIN = 5
NOT_LETTERS = re.compile("[^a-z]+")
SIGNS = re.compile(r"[!-/:-@\[-`{-~]").findall
OBFUSCATED = re.compile(r"(?<=[^\W\d_])[*$@#0-9]+(?=[^\W\d_])").findall


def toxic_stems(texts: DataFrame) -> list[str]:
    """Word beginnings far more common in toxic texts, from rows of ``text`` and ``toxic``.

    A stem counts if chance would give its share of toxic texts to less than one of all
    stems, by the large-deviation bound on a binomial share.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}{3,}+"), F.lit(0)))
    stems = F.array_distinct(F.flatten(F.transform(words, lambda w: F.array(
        *[F.left(w, F.lit(n)) for n in STEM_CHARS]))))
    counted = checkpointed(texts.select("toxic", F.explode(stems).alias("stem")).groupBy("stem").agg(
        F.count("*").alias("n"), F.sum("toxic").alias("t")).filter("t > 2"))
    base = texts.agg(F.avg("toxic")).first()[0] or 0.0
    if not 0 < base < 1:
        return []
    share = F.col("t") / F.col("n")
    surprise = F.col("t") * F.log(share / base) + F.when(
        share < 1, (F.col("n") - F.col("t")) * F.log((1 - share) / (1 - base))).otherwise(0)
    least = log(counted.count() + 1) + 2
    found = counted.withColumn("surprise", surprise).filter((share > LEAST_SHARE) & (F.col("surprise") > least))
    return [r["stem"] for r in found.orderBy(F.desc("surprise"), "stem").limit(MAX_STEMS).collect()]


class Measurer:
    """Dense features of texts, from counts that are remembered for each distinct word."""

    def __init__(self, stems: list[str]) -> None:
        self.insult = re.compile(rf"\b(?:{'|'.join(INSULTS)})\b").findall
        self.you = re.compile(rf"\b(?:{'|'.join(SECOND_PERSON)})\b").findall
        # Stems are letters only, so they need no quoting in a pattern.
        self.marked = re.compile(rf"(?<![^\W\d_])(?:{'|'.join(stems) or '(?!)'})").findall
        self.plain = str.maketrans(*LOOK_ALIKE)
        self.known: dict[str, int] = {}
        self.counts = np.zeros((REMEMBERED, 8), np.float32)

    def count(self, word: str) -> tuple[int, ...]:
        """Marked stems, insults, hidden insults, second persons, capitals, shouts, signs, obfuscations."""
        lower = word.lower()
        hidden = not lower.isalpha() and NOT_LETTERS.sub("", lower.translate(self.plain)) in INSULTS
        return (len(self.marked(lower)), len(self.insult(lower)), hidden, len(self.you(lower)),
                sum(map(str.isupper, word)), word.count("!") + word.count("?"), len(SIGNS(word)),
                len(OBFUSCATED(word)))

    def rows_of(self, words: list[str]) -> list[int]:
        """Rows of ``counts`` for at most BLOCK words."""
        new = [w for w in words if w not in self.known]
        if len(self.known) + len(new) > REMEMBERED:
            self.known.clear()
            new = words
        for w in new:
            row = self.known.setdefault(w, len(self.known))
            self.counts[row] = self.count(w)
        return [self.known[w] for w in words]

    def aimed(self, words: list[str]) -> int:
        """Insults among the five words that follow a second person."""
        found, last = 0, -AIMED_WITHIN - 1
        for i, word in enumerate(words):
            lower = word.lower()
            if i - last <= AIMED_WITHIN and self.insult(lower):
                found += 1
            if self.you(lower):
                last = i
        return found

    def measure(self, text: str) -> list[float]:
        """The features of a text; all are 0 for one without words."""
        words = text.split()
        times = Counter(words)
        distinct, n, total = list(times), len(words), np.zeros(8)
        if len(text) > LONGEST_WORD and max(map(len, distinct), default=0) > LONGEST_WORD:
            for word in [w for w in distinct if len(w) > LONGEST_WORD]:
                total += np.array(self.count(word), np.float64) * times[word]
                n += times[word] * ((len(word) - 1) // LONGEST_WORD)
            distinct = [w for w in distinct if len(w) <= LONGEST_WORD]
        for at in range(0, len(distinct), BLOCK):
            block = distinct[at:at + BLOCK]
            total += np.array([times[w] for w in block], np.float64) @ self.counts[self.rows_of(block)]
        marked, insults, hidden, you, capitals, shouts, signs, obfuscated = total.tolist()
        n, chars = max(n, 1), max(len(text), 1)
        aimed = self.aimed(words) if insults and you else 0
        return [min(marked, 5.0), marked / n, min(insults, 3.0), insults / n, hidden / n, aimed / n, you / n,
                capitals / chars, shouts / chars, signs / chars, obfuscated / n]


def measures(text: Column, stems: list[str]) -> Column:
    """The dense features of a text column."""
    @F.pandas_udf("array<double>")
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        measurer = Measurer(stems)
        for texts in batches:
            yield pd.Series([measurer.measure(t) for t in texts], dtype=object)

    return measure(text)


def calibrates() -> Column:
    """Whether a row calibrates the scores, as a quarter do.  The others teach stems and trees."""
    return F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(4)) == 0


def training_rows(measured: DataFrame) -> DataFrame:
    """Features, label and part of each row, in two partitions; only these rows move there."""
    return measured.select("features", F.col("toxic").cast("double").alias("label"), calibrates().alias("calibrates")).repartition(2)


def train(measured: DataFrame):
    """A function that adds ``score`` to rows with ``features``; rows need ``toxic`` here.

    Trees learn from three quarters of the rows, and isotonic regression turns their
    margins into chances on the last quarter.  Where either part lacks one of the
    labels, every score is the share of label 1, or 0 without any rows.
    """
    rows = training_rows(measured).cache()
    ones, n, kinds = rows.agg(F.sum("label"), F.count("*"), F.count_distinct("calibrates", "label")).first()
    if kinds < 4:
        return lambda df: df.withColumn("score", F.lit((ones or 0.0) / max(n, 1)))
    trees = GBTClassifier(maxIter=15, maxDepth=3, maxBins=32, seed=7).fit(rows.filter("not calibrates"))

    def margins(df: DataFrame) -> DataFrame:
        return trees.transform(df).withColumn("margin", vector_to_array("rawPrediction")[1])

    isotonic = IsotonicRegression(featuresCol="margin", predictionCol="score").fit(
        margins(rows.filter("calibrates")).select("margin", "label"))
    rows.unpersist()
    return lambda df: isotonic.transform(margins(df))


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: ``held_out``, ``score`` from 0 to 1, and ``predicted``.

    NULL text counts as empty, and empty texts are scored like all others.
    """
    chosen = checkpointed(labels.filter("toxic is not null and doc_id is not null").filter(
        bucket_of("doc_id", HELD_OUT_OF) != 0).select("doc_id", "toxic").dropDuplicates(["doc_id"]).orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(MAX_LABELLED))
    # The chosen ids are at most MAX_LABELLED, so they fit every task.
    stems = toxic_stems(docs.select("doc_id", "text").join(F.broadcast(chosen.filter(~calibrates())), "doc_id"))
    measured = stored(docs.select("doc_id", measures(text_or_empty(), stems).alias("measures")), "toxicity-measures")
    measured = measured.select("doc_id", array_to_vector("measures").alias("features"))
    score = train(measured.join(F.broadcast(chosen), "doc_id"))
    return score(measured).select(
        "doc_id", (bucket_of("doc_id", HELD_OUT_OF) == 0).alias("held_out"),
        F.greatest(F.lit(0.0), F.least(F.lit(1.0), "score")).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def score_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the toxicity of every document of the corpus."""
    return score_toxicity(documents(spark, tables_dir), read_table(spark, tables_dir, "labels"))
