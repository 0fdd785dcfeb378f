"""Exact duplicates through a minimal perfect hash over the digests already seen.

The digests of a history are dealt into small buckets.  Each bucket gets a minimal
perfect hash: every digest has a slot of its own, and the slot holds the full digest
and the document that stands for it.  Arriving digests look up their slot and compare
all bytes there.  Members join the group they meet; the rest form groups of their own.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermolog.llm.corpus import (
    bucket_of, checkpointed, documents, keep_rows, lower_ascii, numbered, text_or_empty)

#: Digests in one bucket of the index, on average.
BUCKET_DIGESTS = 5_000
#: Stands for a NULL document id inside the index; lower than any real id.
NO_ID = -(2 ** 63)

INDEX_SCHEMA = ("bucket long, level_sizes array<int>, level_bits binary, digests binary, "
                "winners array<long>, sizes array<long>")
GROUP_SCHEMA = "digest binary, keep_id long, group_size long"


def level_positions(words: np.ndarray, level: int, size: int) -> np.ndarray:
    """Position of each digest, given as four unsigned words, in one level."""
    x = words[:, level % 4] ^ np.uint64(0x9E3779B97F4A7C15 * (level + 1) % 2 ** 64)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return ((x ^ (x >> np.uint64(32))) % np.uint64(size)).astype(np.int64)


def build_levels(words: np.ndarray) -> tuple[list[int], np.ndarray]:
    """Sizes and bits of the levels; each digest owns the one bit it meets alone."""
    sizes, bits = [], []
    while len(words):
        sizes.append(2 * len(words))
        at = level_positions(words, len(sizes) - 1, sizes[-1])
        met = np.bincount(at, minlength=sizes[-1])
        bits.append(met == 1)
        words = words[met[at] > 1]
    return sizes, np.concatenate(bits) if bits else np.zeros(0, bool)


def find_slots(words: np.ndarray, sizes: list[int], bits: np.ndarray) -> np.ndarray:
    """Slot of each digest; -1 where no level has one."""
    slots, rest, base = np.full(len(words), -1, np.int64), np.arange(len(words)), 0
    rank = np.cumsum(bits) - 1
    for level, size in enumerate(sizes):
        at = base + level_positions(words[rest], level, size)
        hit = bits[at]
        slots[rest[hit]] = rank[at[hit]]
        rest, base = rest[~hit], base + size
    return slots


def _words(digests: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(digests), "<u8").reshape(-1, 4)


def _index_bucket(key: tuple, groups: pd.DataFrame) -> pd.DataFrame:
    words = _words(groups["digest"])
    sizes, bits = build_levels(words)
    order = np.argsort(find_slots(words, sizes, bits))
    return pd.DataFrame([{
        "bucket": key[0], "level_sizes": sizes, "level_bits": np.packbits(bits).tobytes(),
        "digests": words[order].tobytes(),
        "winners": groups["keep_id"].to_numpy()[order],
        "sizes": groups["group_size"].to_numpy()[order]}])


def _look_up(index: pd.DataFrame, arrivals: pd.DataFrame) -> pd.DataFrame:
    new = {"digest": arrivals["digest"].tolist(), "keep_id": arrivals["keep_id"].to_numpy(),
           "group_size": arrivals["group_size"].to_numpy()}
    if index.empty:
        return pd.DataFrame(new)
    entry = index.iloc[0]
    held = np.frombuffer(entry["digests"], "<u8").reshape(-1, 4)
    winners, counts = np.array(entry["winners"]), np.array(entry["sizes"])
    member = np.zeros(len(arrivals), bool)
    if len(arrivals):
        words, sizes = _words(arrivals["digest"]), list(entry["level_sizes"])
        bits = np.unpackbits(np.frombuffer(entry["level_bits"], np.uint8), count=sum(sizes))
        slots = find_slots(words, sizes, bits.astype(bool))
        member = (slots >= 0) & (held[slots] == words).all(axis=1)
        met = slots[member]
        winners[met] = np.maximum(winners[met], new["keep_id"][member])
        counts[met] += new["group_size"][member]
    apart = np.flatnonzero(~member)
    return pd.DataFrame({
        "digest": [d.tobytes() for d in held] + [new["digest"][i] for i in apart],
        "keep_id": np.concatenate([winners, new["keep_id"][apart]]).astype(np.int64),
        "group_size": np.concatenate([counts, new["group_size"][apart]]).astype(np.int64)})


def digests_of(docs: DataFrame, *others: str) -> DataFrame:
    """``doc_id``, other columns, and the SHA-256 of each text with A to Z in lower case."""
    return docs.select("doc_id", *others, F.unhex(F.sha2(lower_ascii(text_or_empty()), 256)).alias("digest"))


def _groups(digests: DataFrame, buckets: int) -> DataFrame:
    return digests.groupBy("digest").agg(
        F.max(F.coalesce("doc_id", F.lit(NO_ID))).alias("keep_id"),
        F.count("*").alias("group_size"),
    ).withColumn("bucket", F.pmod(F.xxhash64("digest"), F.lit(buckets)))


def build_index(digests: DataFrame, buckets: int) -> DataFrame:
    """The perfect-hash index of a history, one row for each bucket."""
    return _groups(digests, buckets).groupBy("bucket").applyInPandas(_index_bucket, INDEX_SCHEMA)


def group_arrivals(index: DataFrame, digests: DataFrame, buckets: int) -> DataFrame:
    """All groups after the arrivals: digest, the largest id and the number of rows."""
    return index.groupBy("bucket").cogroup(_groups(digests, buckets).groupBy("bucket")).applyInPandas(
        _look_up, GROUP_SCHEMA)


def mark_duplicates(docs: DataFrame) -> DataFrame:
    """Per row: the document that stays for its text, the group's size, and whether it stays.

    Of equal texts the largest ``doc_id`` stays; NULL text equals empty text, and a
    NULL id loses to any other.  Half of the rows, chosen by a hash of their id, are
    indexed as the history that the other half is looked up in.  Rows that repeat an
    id and its text are all marked as kept.  An empty table gives an empty result.
    """
    digests = checkpointed(digests_of(docs).withColumn("history", bucket_of("doc_id", 2) == 0))
    buckets = digests.count() // BUCKET_DIGESTS + 1
    index = build_index(digests.filter("history"), buckets)
    groups = group_arrivals(index, digests.filter("not history"), buckets)
    keep = F.when(F.col("keep_id") != NO_ID, F.col("keep_id"))
    return digests.join(groups, "digest").select(
        "doc_id", keep.alias("keep_id"), "group_size",
        F.col("doc_id").eqNullSafe(keep).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each text, with all its columns; of rows that repeat an id and its text, the first."""
    rows = numbered(docs)
    winners = mark_duplicates(rows).filter("kept").select(
        F.col("doc_id").alias("keep_id"), F.unhex("text_sha256").alias("digest")).distinct()
    own = digests_of(rows, "_row").join(winners, "digest").filter(F.col("doc_id").eqNullSafe(F.col("keep_id")))
    return keep_rows(rows, own.groupBy("digest").agg(F.min("_row").alias("_row")))


def mark_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mark the exact duplicates among all documents of the corpus."""
    return mark_duplicates(documents(spark, tables_dir))
