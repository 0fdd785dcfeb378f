"""Token counts of whole texts with a byte-level vocabulary, long texts in chunks.

A long text is encoded in overlapping chunks with offsets.  Two neighbours are spliced
where both begin the same word at the same place.  The splitting rule reads from left
to right and looks back at nothing, so from a common word start on, the later chunk
reads the text just as one pass over the whole would.  Words near the end of a chunk
are not trusted, because what follows could change them.  If the overlap has no common
start, the earlier chunk is widened until it has one or reaches the end of the text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Encoding, Tokenizer

from thermolog.llm.corpus import documents, text_or_empty, tokenizer_file

BYTE_BPE_FILE = "byte_bpe_50k.json"
CHUNK_CHARS = 50_000
OVERLAP_CHARS = 500
#: Texts encoded in one call hold about this many characters.
BATCH_CHARS = 500_000


@lru_cache(maxsize=2)
def byte_bpe(path: str) -> Tokenizer:
    """The tokenizer of a file, loaded once in each Python worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def word_starts(encoding: Encoding, base: int) -> tuple[np.ndarray, np.ndarray]:
    """Places in the text where a word begins, and the number of tokens before each."""
    words = np.array(encoding.word_ids, np.int64)
    first = np.flatnonzero(np.diff(words, prepend=-1))
    offsets = encoding.offsets
    return np.array([offsets[i][0] for i in first.tolist()], np.int64) + base, first


def count_long(tokenizer: Tokenizer, text: str, chunk: int = CHUNK_CHARS,
               overlap: int = OVERLAP_CHARS) -> int:
    """Tokens of one text, encoded in overlapping chunks."""
    # No special string and no lookahead of the splitting rule reaches further.
    margin = 4 + max((len(t.content) for t in tokenizer.get_added_tokens_decoder().values()),
                     default=0)
    total, start, counted_from = 0, 0, 0
    end = min(len(text), chunk)
    current = tokenizer.encode(text[start:end], add_special_tokens=False)
    while end < len(text):
        next_start = max(start + 1, end - overlap)
        next_end = min(len(text), next_start + chunk)
        following = tokenizer.encode(text[next_start:next_end], add_special_tokens=False)
        width = end - start
        while True:
            here, tokens_here = word_starts(current, start)
            there, tokens_there = word_starts(following, next_start)
            common, i, j = np.intersect1d(here, there, return_indices=True)
            # The first word of the later chunk may be the rest of a longer one or
            # of a special string, so starts within the margin are not used either.
            good = np.flatnonzero((common >= next_start + margin) & (common <= end - margin)
                                  & (tokens_here[i] >= counted_from))
            if len(good) or end == len(text):
                break
            width *= 2
            end = min(len(text), start + width)
            current = tokenizer.encode(text[start:end], add_special_tokens=False)
            if end > next_end - overlap:
                next_start, next_end = end - overlap, min(len(text), end - overlap + chunk)
                following = tokenizer.encode(text[next_start:next_end], add_special_tokens=False)
        if not len(good):
            break  # the widened chunk holds the rest of the text
        total += int(tokens_here[i[good[-1]]]) - counted_from
        counted_from = int(tokens_there[j[good[-1]]])
        current, start, end = following, next_start, next_end
    return total + len(current) - counted_from


def count_texts(tokenizer: Tokenizer, texts: list[str]) -> list[int]:
    """Tokens of each text; short texts are encoded together."""
    counts, block, chars = [0] * len(texts), [], 0

    def finish() -> None:
        encoded = tokenizer.encode_batch_fast([texts[i] for i in block], add_special_tokens=False)
        for i, e in zip(block, encoded):
            counts[i] = len(e)

    for i, text in enumerate(texts):
        if len(text) > CHUNK_CHARS:
            counts[i] = count_long(tokenizer, text)
            continue
        block.append(i)
        chars += len(text)
        if chars >= BATCH_CHARS:
            finish()
            block, chars = [], 0
    finish()
    return counts


def count_tokens(docs: DataFrame, limit: int = 512, tokenizer: str | None = None) -> DataFrame:
    """Per document: bytes, tokens, and whether the tokens exceed ``limit``.

    NULL and empty text have none.  Every text is counted whole, whatever its length.
    """
    path = tokenizer or tokenizer_file(BYTE_BPE_FILE)

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(count_texts(byte_bpe(path), texts.tolist()), dtype="int64")

    text = text_or_empty()
    return docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"),
                       tokens(text).alias("n_tokens")).withColumn(
        "over_limit", F.col("n_tokens") > limit)


def count_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the tokens of every document of the corpus."""
    return count_tokens(documents(spark, tables_dir))
