"""Which tokens of two tokenizers cover the same text, and how often they do so.

Both tokenizers cut the same bytes.  Where a token of each ends at the same byte, a group
of tokens closes.  Such ends are found by merging the two sorted lists of token ends of
many texts at once.  The merge is cut along diagonals: binary searches find where each
equal share of the work begins in either list, so every piece can be done by itself.
A common end whose two tokens fall into neighbouring pieces is stitched afterwards.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding

from thermolog.llm.corpus import documents, stored, tokenizer_file
from thermolog.llm.word_bpe import byte_characters

BYTE_BPE_FILE, PIECE_BPE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: How the byte-level vocabulary splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Texts that are encoded and aligned together hold about this many bytes.
BLOCK_BYTES = 250_000
#: Token ends that are merged as one piece.
PIECE_ENDS = 65_536
#: Most pairs of ids whose counts are sent to every task, at 17 bytes each.
MOST_PAIRS = 2_000_000

ALIGNED = T.StructType([
    *[T.StructField(name, T.LongType()) for name in ("n_a", "n_b", "n_groups")],
    T.StructField("groups", T.StringType()), T.StructField("pairs", T.BinaryType())])


def diagonals(a: np.ndarray, b: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
    """How many of ``a`` and of ``b`` come before every ``step``-th place of their merge.

    Both are sorted, and of equal ends the one in ``a`` comes first.
    """
    n = len(a) + len(b)
    at = np.append(np.arange(0, n, step), n)
    low, high = np.maximum(at - len(b), 0), np.minimum(at, len(a))
    while len(search := np.flatnonzero(low < high)):
        middle = (low[search] + high[search]) // 2
        before = a[middle] <= b[at[search] - middle - 1]
        low[search] = np.where(before, middle + 1, low[search])
        high[search] = np.where(before, high[search], middle)
    return low, at - low


def common_ends(a: np.ndarray, b: np.ndarray, step: int = PIECE_ENDS) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``a`` and in ``b`` of all ends that both hold, in order."""
    found = []
    in_a, in_b = diagonals(a, b, step)
    for a0, a1, b0, b1 in zip(in_a[:-1], in_a[1:], in_b[:-1], in_b[1:]):
        _, i, j = np.intersect1d(a[a0:a1], b[b0:b1], assume_unique=True, return_indices=True)
        found.append((i + a0, j + b0))
        if a1 > a0 and b1 < len(b) and a[a1 - 1] == b[b1]:
            found.append((np.array([a1 - 1]), np.array([b1])))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(np.concatenate(side) for side in zip(*found))


class Aligner:
    """Encodes texts with both tokenizers and groups their tokens."""

    def __init__(self, path_a: str, path_b: str) -> None:
        with open(path_a, encoding="utf-8") as f:
            spec = json.load(f)
        byte_of = {c: i for i, c in enumerate(byte_characters())}
        special = {t["content"] for t in spec["added_tokens"]}
        vocab = {bytes(map(byte_of.__getitem__, t)): i for t, i in spec["model"]["vocab"].items() if t not in special}
        # Ids follow the order of merges, so they serve as ranks.  Special strings are ordinary text.
        self.a = Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=vocab, special_tokens={})
        self.bytes_a = [b""] * (max(vocab.values()) + 1)
        for token, i in vocab.items():
            self.bytes_a[i] = token
        self.b = SentencePieceProcessor(model_file=path_b)
        self.bytes_b = [bytes([int(self.b.id_to_piece(i)[1:-1], 16)]) if self.b.is_byte(i) else self.b.id_to_piece(
            i).replace("▁", " ").encode() for i in range(self.b.get_piece_size())]
        self.size_a, self.size_b = (np.fromiter(map(len, table), np.int64) for table in (self.bytes_a, self.bytes_b))
        # How each id is written when another token, the other side or a new group follows.
        self.written = [f"{i}{mark}" for i in range(max(len(self.bytes_a), len(self.bytes_b))) for mark in ",|;"]

    def encode(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of both tokenizers; none where either does not give back a space and the text."""
        all_a = [self.a.encode_ordinary(" " + t) for t in texts]
        all_b = self.b.encode(texts, num_threads=1)
        for k, text in enumerate(texts):
            raw = b" " + text.encode()
            if not text or self.a.decode_bytes(all_a[k]) != raw or b"".join(map(self.bytes_b.__getitem__, all_b[k])) != raw:
                all_a[k], all_b[k] = [], []
        return all_a, all_b

    def align(self, texts: list[str]) -> list:
        """The columns of ALIGNED for each text."""
        all_a, all_b = self.encode(texts)
        last_a, last_b = (np.cumsum([0, *map(len, ids)]) for ids in (all_a, all_b))
        a, b = (np.fromiter((i for ids in side for i in ids), np.int64, last[-1]) for side, last in (
            (all_a, last_a), (all_b, last_b)))
        # Both sides of a text have the same bytes, so ends stay comparable across texts.
        at_a, at_b = common_ends(np.cumsum(self.size_a[a]), np.cumsum(self.size_b[b]))
        groups = np.searchsorted(at_a, last_a)
        written = np.empty(len(a) + len(b), np.int64)
        mark_a, mark_b = a * 3, b * 3
        mark_a[at_a] += 1
        mark_b[at_b] += 2
        # A group's tokens of the first side come before those of the second.
        before_a, before_b = np.append(0, at_b + 1), at_a + 1
        written[np.arange(len(a)) + before_a[np.searchsorted(at_a, np.arange(len(a)))]] = mark_a
        written[np.arange(len(b)) + before_b[np.searchsorted(at_b, np.arange(len(b)))]] = mark_b
        pairs = (a[at_a] << 32 | b[at_b]).astype("<u8")
        text_of, both = self.written.__getitem__, last_a + last_b
        return [
            np.diff(last_a), np.diff(last_b), np.diff(groups),
            ["".join(map(text_of, written[i:j].tolist()))[:-1] for i, j in zip(both[:-1], both[1:])],
            [pairs[i:j].tobytes() for i, j in zip(groups[:-1], groups[1:])]]


def align_tokens(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Add the number of tokens of both sides, and the groups where their ends meet.

    ``groups`` lists ids as ``a1,a2|b1;a3|b2,b3``.  ``pairs`` holds the last two ids of each
    group, packed as unsigned 64-bit integers with the first side's id in the upper half.
    NULL and empty texts, and texts that a tokenizer changes, have no tokens.  Columns of
    these names are replaced.
    """
    path_a, path_b = tokenizer_file(BYTE_BPE_FILE, folder), tokenizer_file(PIECE_BPE_FILE, folder)

    docs = docs.drop(*ALIGNED.names)
    schema = T.StructType([*docs.schema, *ALIGNED])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(path_a, path_b)
        added = to_arrow_schema(ALIGNED)
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
            block = np.cumsum(sizes, dtype=np.int64) // BLOCK_BYTES
            cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(sizes)]
            for i, j in zip(cuts[:-1], cuts[1:]):
                # Only the texts of one block become Python strings at a time.
                part = batch.slice(i, j - i)
                aligned = aligner.align([t or "" for t in part.column("text").to_pylist()])
                columns = [pa.array(c, f.type) for c, f in zip(aligned, added)]
                yield pa.RecordBatch.from_arrays([*part.columns, *columns], [*batch.schema.names, *added.names])

    return docs.mapInArrow(align, schema)


def distinct_pairs(aligned: DataFrame, keys: str = "") -> DataFrame:
    """``pair`` and ``times`` for each batch of rows, or for each row if ``keys`` is ``row``."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if keys:
                for row, packed in zip(batch["row"], batch["pairs"]):
                    pair, times = np.unique(np.frombuffer(packed, "<i8"), return_counts=True)
                    yield pd.DataFrame({"row": row, "pair": pair, "times": times})
            else:
                pair, times = np.unique(np.frombuffer(b"".join(batch["pairs"]), "<i8"), return_counts=True)
                yield pd.DataFrame({"pair": pair, "times": times})

    return aligned.select("row", "pairs").mapInPandas(count, ("row long, " if keys else "") + "pair long, times long")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``pair``, its ``count`` in all texts, and whether no pair with the same second id has more (``best``)."""
    counts = stored(distinct_pairs(aligned).groupBy("pair").agg(F.sum("times").alias("count")).withColumn(
        "b", F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF))), "pair-counts")
    most = counts.groupBy("b").agg(F.max("count").alias("most"))
    return stored(counts.join(most, "b").select("pair", "count", (F.col("count") == F.col("most")).alias("best")), "best-pairs")


def with_counts(aligned: DataFrame, counts: DataFrame, most_pairs: int = MOST_PAIRS) -> DataFrame:
    """Add ``n_best``, the pairs of a row that are ``best``, and ``count_sum``, the sum of their counts.

    Up to ``most_pairs`` distinct pairs, their counts go to every task; more are joined.
    """
    if counts.count() > most_pairs:
        sums = distinct_pairs(aligned, "row").join(counts, "pair").groupBy("row").agg(
            F.sum(F.when(F.col("best"), F.col("times"))).alias("n_best"), F.sum(F.col("times") * F.col("count")).alias("count_sum"))
        return aligned.join(sums, "row", "left").fillna(0, ["n_best", "count_sum"])
    table = counts.orderBy("pair").toPandas()
    known = aligned.sparkSession.sparkContext.broadcast(
        (table["pair"].to_numpy(np.int64), table["count"].to_numpy(np.int64), table["best"].to_numpy(bool)))

    @F.pandas_udf("n_best long, count_sum long")
    def look_up(pairs: pd.Series) -> pd.DataFrame:
        pair, count, best = known.value
        at = [np.searchsorted(pair, np.frombuffer(p, "<i8")) for p in pairs]
        return pd.DataFrame({"n_best": [int(best[i].sum()) for i in at], "count_sum": [int(count[i].sum()) for i in at]},
                            dtype="int64")

    return aligned.withColumn("_sums", look_up("pairs")).select("*", "_sums.n_best", "_sums.count_sum").drop("_sums")


def align_documents(docs: DataFrame, folder: str | None = None, most_pairs: int = MOST_PAIRS) -> DataFrame:
    """Per document: tokens, groups and common ends of both tokenizers, with a digest of the groups.

    Every group closes with one common end, so there are as many links as groups.  Rows
    that repeat an id each give a row.
    """
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = align_tokens(docs.select("doc_id", "text"), folder).select(
        "doc_id", "n_a", "n_b", "n_groups", digest.alias("groups_sha256"), "pairs", F.monotonically_increasing_id().alias("row"))
    aligned = stored(aligned, "aligned-tokens")
    return with_counts(aligned, pair_counts(aligned), most_pairs).select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256")


def align_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Align the tokens of every document of the corpus."""
    return align_documents(documents(spark, tables_dir))
