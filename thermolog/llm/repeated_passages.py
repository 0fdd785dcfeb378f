"""Passages of LENGTH bytes or more that repeat, within a document or across documents.

All windows of LENGTH bytes are compared, but few of them travel.  A window's anchor is its
run of ANCHOR bytes with the least hash.  Equal windows have equal anchors at equal
places, so a text is cut into pieces of windows that share an anchor, and only digests of
pieces are shuffled, by the anchor's hash.  A piece that repeats as a whole is settled by
its digest.  The windows of different pieces with one anchor are compared by sorting
suffixes in two stages: those smaller than their successor are sorted directly, and the
others follow from scans over the buckets of first bytes.  Neighbours in the order with a
common prefix of LENGTH bytes are repeats.  Anchors with very many different pieces, as in
a frequent short line, are dealt out again window by window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermolog.llm.corpus import documents, stored, text_or_empty

LENGTH, ANCHOR = 100, 32
#: Window starts that are looked at together.  Their places must fit in PLACE_BITS.
CHUNK, PLACE_BITS = 500_000, 20
#: Most different pieces of one anchor that are sorted together; they take about 3 MB.
CROWDED = 20_000
#: Bytes of the pieces that one task sorts at once, on average.
SORTED_BYTES = 500_000
#: Most spans, at 16 bytes each, that are sent to every task.
MOST_SENT = 1_000_000
#: Stands for a missing id, which comes after all others.
NO_ID = 2 ** 63 - 1

PLACE = ["doc", "copy", "start"]
PIECES = "doc long, copy long, start long, n long, key long, digest long, settled boolean"
RUNS = "doc long, copy long, start long, n long"

_rng = np.random.default_rng(2024)
BYTE_VALUES = _rng.integers(0, 2 ** 64, 256, np.uint64)
BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 2 ** 64)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Cutter:
    """Cuts texts into pieces of windows with a common anchor."""

    def __init__(self) -> None:
        powers = np.full(CHUNK + LENGTH, BASE, np.uint64)
        powers[0] = 1
        self.powers = np.cumprod(powers)
        powers[1:] = INVERSE
        self.inverses = np.cumprod(powers)

    def pieces(self, text: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
        """First window, number of windows, anchor hash and digest of each piece.

        ``text`` holds several texts that end at ``ends``; no window reaches over an end.
        """
        windows = len(text) - LENGTH + 1
        if windows <= 0:
            return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2
        sums = np.concatenate([[np.uint64(0)], np.cumsum(BYTE_VALUES[text] * self.powers[:len(text)])])
        anchors = _mix((sums[ANCHOR:] - sums[:-ANCHOR]) * self.inverses[:len(text) - ANCHOR + 1])
        places = np.uint64((1 << PLACE_BITS) - 1)
        least = (anchors & ~places) | np.arange(len(anchors), dtype=np.uint64)
        width, covered = LENGTH - ANCHOR + 1, 1
        while covered < width:
            step = min(covered, width - covered)
            least = np.minimum(least[:-step], least[step:])
            covered += step
        at = (least & places).astype(np.int64)
        # Windows that start within LENGTH - 1 bytes of an end reach over it.
        edge = np.zeros(windows + 1, np.int64)
        np.add.at(edge, np.clip(ends - LENGTH + 1, 0, windows), 1)
        np.add.at(edge, np.clip(ends, 0, windows), -1)
        inside = np.cumsum(edge[:-1]) == 0
        starts = np.flatnonzero(np.append(True, (at[1:] != at[:-1]) | (inside[1:] != inside[:-1])))
        n = np.diff(np.append(starts, windows))
        starts, n = starts[inside[starts]], n[inside[starts]]
        digest = _mix((sums[starts + n + LENGTH - 1] - sums[starts]) * self.inverses[starts] + n.astype(np.uint64))
        return starts, n, anchors[at[starts]], digest


def first_of_equal(groups: list[np.ndarray], place: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """For each row, whether its place is the first of its group, and whether an earlier row has the same place."""
    order = np.lexsort([*reversed(place), *reversed(groups)])
    new = np.append(True, np.any([g[order][1:] != g[order][:-1] for g in groups], axis=0))[:len(order)]
    other = np.append(True, np.any([p[order][1:] != p[order][:-1] for p in place], axis=0))[:len(order)] | new
    # Rows of a group's first place come before any other place.
    places = np.cumsum(other)
    first, again = np.empty((2, len(order)), bool)
    first[order] = places == places[new][np.cumsum(new) - 1] if len(order) else False
    again[order] = ~other
    return first, again


def runs_of(place: list[np.ndarray], n: np.ndarray) -> pd.DataFrame:
    """Join windows that follow each other in a document; the rows come in any order."""
    order = np.lexsort([*reversed(place)])
    doc, copy, start = (p[order] for p in place)
    n = n[order]
    new = np.append(True, (doc[1:] != doc[:-1]) | (copy[1:] != copy[:-1]) | (start[1:] != start[:-1] + n[:-1]))[:len(n)]
    at = np.flatnonzero(new)
    return pd.DataFrame({"doc": doc[at], "copy": copy[at], "start": start[at],
                         "n": np.add.reduceat(n, at) if len(at) else n})


def cut_pieces(docs: DataFrame) -> DataFrame:
    """The pieces of all texts.  Repeats within the texts read together are ``settled`` at once."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cutter = Cutter()
        for batch in batches:
            texts = [t.encode() for t in batch["text"]]
            bounds = np.cumsum([0, *map(len, texts)])
            flat = np.frombuffer(b"".join(texts), np.uint8)
            for base in range(0, max(len(flat) - LENGTH + 1, 0), CHUNK):
                part = flat[base:base + CHUNK + LENGTH - 1]
                ends = bounds[(bounds > base) & (bounds < base + len(part))] - base
                start, n, key, digest = cutter.pieces(part, ends)
                row = np.searchsorted(bounds, start + base, "right") - 1
                place = [batch["doc"].to_numpy()[row], batch["copy"].to_numpy()[row], start + base - bounds[row]]
                first, again = first_of_equal([key, digest], place)
                kept = first & ~again
                yield pd.DataFrame({**{c: p[kept] for c, p in zip(PLACE, place)}, "n": n[kept], "key": key[kept].view(np.int64),
                                    "digest": digest[kept].view(np.int64), "settled": False})
                later = runs_of([p[~first] for p in place], n[~first])
                yield later.assign(key=later["start"] + later["doc"].to_numpy() * 31, digest=0, settled=True)

    return docs.select("doc", "copy", "text").mapInPandas(cut, PIECES)


def judge(pieces: DataFrame) -> DataFrame:
    """The pieces that repeat or share an anchor with a different piece.

    ``rivals`` is 0 where the same piece occurs earlier; otherwise it is the number of
    different pieces with that anchor.
    """
    same, anchor = Window.partitionBy("key", "digest"), Window.partitionBy("key")
    place = F.struct(*PLACE)
    first = F.col("first") & ~F.col("settled")
    # Dealt by anchor once, which serves both windows.
    return pieces.repartition("key").withColumn("first", place == F.min(place).over(same)).withColumn(
        "rivals", F.sum(first.cast("int")).over(anchor)).withColumn(
        "rivals", F.when(first, F.col("rivals")).otherwise(0)).filter("rivals != 1").drop("first", "settled")


def suffix_order(text: np.ndarray) -> np.ndarray:
    """All places of a text in the order of the LENGTH bytes that start there.

    Suffixes smaller than their successor are sorted directly.  Each of the others is put
    into its bucket when the scan meets its successor.
    """
    n = len(text)
    after = np.append(text[1:].astype(np.int16), -1)
    decided = np.where(after != text, np.arange(n), n)
    decided = np.minimum.accumulate(decided[::-1])[::-1]
    smaller = after[decided] > text[decided]
    direct = np.flatnonzero(smaller)
    words = eight_bytes(text)
    direct = direct[np.lexsort([words[direct + at] for at in range((LENGTH - 1) // 8 * 8, -1, -8)])]
    direct_cuts = np.searchsorted(text[direct], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    if n:
        waiting[text[-1]].append(np.array([n - 1]))
    order = []
    for byte in range(256):
        bucket = waiting[byte]
        wave = np.concatenate(bucket) if bucket else direct[:0]
        while len(wave):  # runs of one byte lead back within the bucket
            wave = wave[wave > 0] - 1
            wave = wave[text[wave] == byte]
            bucket.append(wave)
        bucket.append(direct[direct_cuts[byte]:direct_cuts[byte + 1]])
        scanned = np.concatenate(bucket)
        order.append(scanned)
        before = scanned[scanned > 0] - 1
        before = before[text[before] > byte]
        before = before[np.argsort(text[before], kind="stable")]
        at = np.flatnonzero(np.diff(text[before].astype(np.int16), prepend=-1))
        for led in np.split(before, at[1:]) if len(at) else []:
            waiting[text[led[0]]].append(led)
    return np.concatenate(order)


def eight_bytes(text: np.ndarray) -> np.ndarray:
    """At each place the next eight bytes as a number; zeros follow the end."""
    words = np.concatenate([text, np.zeros(LENGTH + 15, np.uint8)]).astype(np.uint64)
    for step in (1, 2, 4):
        words = words[:-step] << np.uint64(8 * step) | words[step:]
    return words


def repeated_windows(pieces: list[bytes], n: np.ndarray, place: list[np.ndarray]) -> pd.DataFrame:
    """Runs of windows that also start at an earlier place in one of the pieces."""
    text = np.frombuffer(b"".join(pieces), np.uint8)
    sizes = n + LENGTH - 1
    piece = np.repeat(np.arange(len(n)), sizes)
    offset = np.arange(len(text)) - (np.cumsum(sizes) - sizes)[piece]
    order = suffix_order(text)
    order = order[offset[order] < n[piece[order]]]
    words = eight_bytes(text)
    alike = np.ones(max(len(order) - 1, 0), bool)
    for at in (*range(0, LENGTH - 8, 8), LENGTH - 8):
        alike &= words[order[1:] + at] == words[order[:-1] + at]
    group = np.cumsum(np.append(True, ~alike))[:len(order)]
    doc, copy, start = (p[piece[order]] for p in place)
    place = [doc, copy, start + offset[order]]
    first, again = first_of_equal([group], place)
    return runs_of([p[~first & ~again] for p in place], np.ones((~first & ~again).sum(), np.int64))


def compare_rivals(rivals: DataFrame) -> DataFrame:
    """Repeated windows among different pieces with one anchor; anchors are packed into bounded groups."""
    total = rivals.agg(F.sum(F.length("piece"))).first()[0] or 0
    groups = int(total // SORTED_BYTES) + 1

    def sort(batch: pd.DataFrame) -> pd.DataFrame:
        return repeated_windows(batch["piece"].tolist(), batch["n"].to_numpy(), [batch[c].to_numpy() for c in PLACE])

    # Sorting takes long for the bytes it reads, so small partitions are not merged.
    tasks = int(rivals.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rivals.withColumn("group", F.pmod(F.xxhash64("key"), F.lit(groups))).repartition(tasks, "group").groupBy(
        "group").applyInPandas(sort, RUNS)


def repeated_runs(docs: DataFrame) -> DataFrame:
    """``doc``, ``copy``, ``start`` and ``n``: all windows whose bytes also start earlier."""
    judged = stored(judge(cut_pieces(docs)), "judged-pieces")
    open_pieces = judged.filter("rivals > 0").groupBy("doc", "copy").agg(
        F.collect_list(F.struct("start", "n", "key", "rivals")).alias("pieces"))
    text = F.col("text").cast("binary")
    cut = F.transform("pieces", lambda p: F.struct(
        p.start.alias("start"), p.n.alias("n"), p.key.alias("key"), p.rivals.alias("rivals"),
        F.substring(text, (p.start + 1).cast("int"), (p.n + LENGTH - 1).cast("int")).alias("piece")))
    rivals = stored(docs.join(open_pieces.hint("shuffle_merge"), ["doc", "copy"]).select(
        "doc", "copy", F.inline(cut)), "rival-pieces")
    windows = F.transform(F.sequence(F.lit(0).cast("long"), F.col("n") - 1), lambda i: F.substring(
        F.col("piece"), (i + 1).cast("int"), F.lit(LENGTH)))
    single = rivals.filter(F.col("rivals") > CROWDED).select(
        "doc", "copy", "start", F.posexplode(windows).alias("at", "window")).select(
        "doc", "copy", (F.col("start") + F.col("at")).alias("start"), F.lit(1).cast("long").alias("n"),
        F.xxhash64("window").alias("key"), F.xxhash64(F.lit(1), "window").alias("digest"), F.lit(False).alias("settled"))
    # A window has its own key, so it has no rivals and is settled by its digest.
    found = judge(single).filter("rivals = 0").select("doc", "copy", "start", "n")
    return judged.filter("rivals = 0").select("doc", "copy", "start", "n").union(found).union(
        compare_rivals(rivals.filter(F.col("rivals") <= CROWDED)))


def spans(runs: pd.Series) -> pd.Series:
    """The bytes that runs of windows cover, as ``from`` and ``to`` of separate spans."""
    out = []
    for found in runs:
        start, n = (np.array([r[c] for r in found], np.int64) for c in ("start", "n"))
        order = np.argsort(start)
        start, end = start[order], np.maximum.accumulate((start + n + LENGTH - 1)[order])
        new = np.append(True, start[1:] > end[:-1])
        last = np.append(new[1:], True)
        out.append([{"from": a, "to": b} for a, b in zip(start[new].tolist(), end[last].tolist())])
    return pd.Series(out)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with ``removed``, the spans of bytes that repeat earlier text, and ``kept``, the other bytes.

    A byte is removed if a string of LENGTH bytes over it also starts earlier: in a document
    with a smaller id, or before it in the same one.  Overlaps count.  NULL text is
    empty.  Documents without an id come last; different texts with one id follow the order
    of their hashes, and rows that repeat an id and its text count as one document.
    Columns named ``removed`` and ``kept`` are replaced.
    """
    names = [c for c in docs.columns if c not in ("removed", "kept")]
    whole = docs.select(F.struct(*names).alias("row"), F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"),
                        text_or_empty().alias("text")).withColumn("copy", F.xxhash64("text"))
    merge = F.pandas_udf(spans, "array<struct<from:long,to:long>>")
    found = stored(repeated_runs(whole.select("doc", "copy", "text")).groupBy("doc", "copy").agg(
        F.collect_list(F.struct("start", "n")).alias("runs")).select("doc", "copy", merge("runs").alias("removed")), "removed-spans")
    text, removed = F.col("text").cast("binary"), F.col("removed")
    # What is kept lies between one span's end and the next one's start.
    froms = F.concat(F.array(F.lit(0).cast("long")), removed["to"])
    tos = F.concat(removed["from"], F.array(F.octet_length("text").cast("long")))
    rest = F.zip_with(froms, tos, lambda a, b: F.hex(F.substring(text, (a + 1).cast("int"), (b - a).cast("int"))))
    if (found.agg(F.sum(F.size("removed"))).first()[0] or 0) <= MOST_SENT:
        found = F.broadcast(found)
    return whole.join(found, ["doc", "copy"], "left").select(
        "row.*", F.coalesce(removed, F.array().cast("array<struct<from:long,to:long>>")).alias("removed"),
        F.when(removed.isNull(), text).otherwise(F.unhex(F.array_join(rest, ""))).alias("kept"))


def clean_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document of the corpus: its bytes, those that repeat earlier text, and a digest of the others."""
    cleaned = remove_repeats(documents(spark, tables_dir).select("doc_id", "text"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda sum_, s: sum_ + s["to"] - s["from"])
    return cleaned.select(
        "doc_id", F.octet_length(text_or_empty()).cast("long").alias("n_bytes"), removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
