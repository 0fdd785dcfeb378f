"""Fingerprints of texts by consistent weighted sampling.

A text is a bag of words weighted by their counts.  For every sample, gamma and uniform
numbers drawn from a hash of the word decide which word, at which step of its weight, a
text picks.  Two texts pick the same with a chance equal to their generalised Jaccard
similarity: the sum of the lesser weights over the sum of the greater.

Text without spaces, as in Japanese, would be one word that any edit replaces.  Longer
words than LONGEST_WORD therefore count as all their runs of RUN characters.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermolog.llm.corpus import WORD

SAMPLES = 64
#: Distinct pairs of word and count remembered by each Python worker.
REMEMBERED = 40_000
#: Distinct words of a text sampled together.
BLOCK = 4_096
LONGEST_WORD, RUN = 48, 6
FIND_WORDS = re.compile(WORD).findall


def terms_of(text: str) -> list[tuple[str, int]]:
    """The words of a text with their counts, long ones as runs of characters."""
    terms = Counter(FIND_WORDS(text))
    for word in [w for w in terms if len(w) > LONGEST_WORD]:
        times = terms.pop(word)
        for run, n in Counter(word[i:i + RUN] for i in range(len(word) - RUN + 1)).items():
            terms[run] += n * times
    return sorted(terms.items())


def gamma_table(size: int = 2 ** 16) -> np.ndarray:
    """Evenly likely values of a gamma(2, 1) number, from its distribution function."""
    x = np.concatenate([np.geomspace(1e-4, 1, 20_000), np.linspace(1, 30, 80_000)[1:]])
    return np.interp((np.arange(size) + 0.5) / size, 1 - (1 + x) * np.exp(-x), x).astype(np.float32)


GAMMA = gamma_table()
LOG_GAMMA = np.log(GAMMA)


def samples_of(terms: list[tuple[str, int]]) -> tuple[np.ndarray, np.ndarray]:
    """For each weighted word: its rank in every sample, lowest first, and what a pick records.

    One hash for each word and sample gives two gamma numbers and a uniform one.
    """
    seeds = np.array([xxhash.xxh64_intdigest(w.encode("utf-8", "replace")) for w, _ in terms], np.uint64)
    x = seeds[:, None] + np.arange(1, SAMPLES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    parts = x.view(np.uint16).reshape(len(terms), SAMPLES, 4)
    r, log_c = GAMMA[parts[..., 0]], LOG_GAMMA[parts[..., 1]]
    beta = parts[..., 2] * np.float32(2.0 ** -16)
    weight = np.log(np.array([n for _, n in terms], np.float32))[:, None]
    step = np.floor(weight / r + beta)
    rank = log_c - r * (step - beta) - r
    return rank, parts[..., 3] + step.astype(np.int64).astype(np.uint16) * np.uint16(40503)


class Sampler:
    """Signatures of texts, with the samples of frequent words kept."""

    def __init__(self) -> None:
        self.known: dict[tuple[str, int], int] = {}
        self.rank = np.empty((REMEMBERED, SAMPLES), np.float32)
        self.mark = np.empty((REMEMBERED, SAMPLES), np.uint16)

    def signature(self, text: str) -> bytes:
        """The marks picked by a text; nothing for a text without words."""
        best = np.full(SAMPLES, np.inf, np.float32)
        picked = np.zeros(SAMPLES, np.uint16)
        terms = terms_of(text)
        for at in range(0, len(terms), BLOCK):
            block = terms[at:at + BLOCK]
            new = [t for t in block if t not in self.known]
            if len(self.known) + len(new) > REMEMBERED:
                self.known.clear()
                new = block
            if new:
                first = len(self.known)
                self.rank[first:first + len(new)], self.mark[first:first + len(new)] = samples_of(new)
                self.known.update(zip(new, range(first, first + len(new))))
            rows = np.array([self.known[t] for t in block])
            rank = self.rank[rows]
            least = rank.argmin(axis=0)
            value = rank[least, np.arange(SAMPLES)]
            better = value < best
            best = np.where(better, value, best)
            picked = np.where(better, self.mark[rows[least], np.arange(SAMPLES)], picked)
        return picked.astype("<u2").tobytes() if terms else b""


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text as hexadecimal digits; NULL and wordless texts give ''."""
    @F.pandas_udf("string")
    def sign(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        sampler = Sampler()
        for texts in batches:
            yield pd.Series([sampler.signature(t or "").hex() for t in texts], dtype=object)

    return sign(text)


def agreement(a: str | None, b: str | None) -> float:
    """Share of samples on which two fingerprints agree; two empty ones agree fully."""
    if not a or not b:
        return float((a or "") == (b or ""))
    return float(np.mean(np.frombuffer(bytes.fromhex(a), "<u2") == np.frombuffer(bytes.fromhex(b), "<u2")))


def likeness(a: str, b: str) -> Column:
    """Estimated similarity, 0 to 1, of the texts behind two fingerprint columns."""
    @F.pandas_udf("double")
    def compare(x: pd.Series, y: pd.Series) -> pd.Series:
        return pd.Series(list(map(agreement, x, y)), dtype="float64")

    return compare(a, b)


def add_fingerprint(docs: DataFrame, column: str = "text", name: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of one of its text columns."""
    return docs.withColumn(name, fingerprint(F.col(column)))
