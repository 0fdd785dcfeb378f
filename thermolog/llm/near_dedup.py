"""Near-duplicate groups through compressed MinHash registers.

A document's five-word shingles are hashed once.  The first bits of a hash choose a
bucket, and each bucket keeps its least hash as a leading-zero count and mantissa
bits.  Documents that agree on a band of registers become candidates; an estimate of
their likeness from all registers, corrected for chance collisions, drops most false
ones, and the full shingle sets confirm the rest.

Equal sets are joined first.  Then each document is compared with the leader of most of
its bands, which settles large groups of copies in linear time, and with those leaders
of its other bands that are not in its group yet.  Documents that still stand apart
within a small band are all compared with each other.  Those of larger bands are joined
on their rarest shingles, one of which any two similar sets must share.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermolog.llm.corpus import documents, keep_rows, numbered, small_side, stored, text_or_empty

SHINGLE_WORDS = 5
BUCKETS, BAND = 128, 4
MANTISSA_BITS = 10
EMPTY = 0xFFFF
#: Links need 100 * intersection >= SIMILAR * union.
SIMILAR = 75
#: Least estimate that goes on to the full sets: four standard errors under the threshold.
SLACK = 4.0
#: Most documents of a band that are all compared with each other.
SMALL_BAND = 32
#: Sets whose shingles are counted to tell common ones, and the most that are told apart.
COUNTED_SETS, COMMON = 10_000, 100_000
#: Members of one group that are paired as one row, on average.
PACK = 500

#: Documents whose sets are held by a task at once.
SLICE = 500

SIGNED = "doc_id long, set_digest binary, n_shingles long, registers binary, bands array<long>"
SETS = "doc_id long, set_digest binary, shingles array<long>"
RAREST = "doc_id long, set_digest binary, size long, rarest array<long>"


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: bytes) -> np.ndarray:
    """Hashes of a text's words; bytes split at, and change the case of, ASCII characters only."""
    words = text.lower().split()
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def shingle_set(words: np.ndarray) -> np.ndarray:
    """Sorted distinct hashes of all runs of five words, given the words' hashes."""
    width = min(SHINGLE_WORDS, len(words))
    if not width:
        return words
    n = len(words) - width + 1
    out = np.full(n, width, np.uint64)
    for i in range(width):
        out = _mix(out * np.uint64(0x9E3779B97F4A7C15) + words[i:i + n])
    return np.unique(out)


def registers_of(shingles: np.ndarray) -> np.ndarray:
    """For each bucket, the leading zeros and mantissa of its least hash."""
    out = np.full(BUCKETS, EMPTY, np.uint16)
    bits = BUCKETS.bit_length() - 1
    bucket = (shingles >> np.uint64(64 - bits)).astype(np.int64)
    first = np.flatnonzero(np.diff(bucket, prepend=-1))  # hashes are sorted
    least = (shingles[first] << np.uint64(bits)) | np.uint64(1)
    exponent = np.frexp(least.astype(np.float64))[1]
    zeros = np.maximum(64 - exponent, 0).astype(np.uint64)
    mantissa = (least << zeros << np.uint64(1)) >> np.uint64(64 - MANTISSA_BITS)
    # More leading zeros than five bits hold share the last count.
    packed = (np.minimum(zeros, np.uint64(62)) << np.uint64(MANTISSA_BITS)) | mantissa
    out[bucket[first]] = packed.astype(np.uint16)
    return out


def band_keys(registers: np.ndarray) -> np.ndarray:
    """One key for each band that is not empty."""
    bands = registers.reshape(-1, BAND)
    used = np.flatnonzero((bands != EMPTY).any(axis=1))
    key = np.ascontiguousarray(bands[used]).view(np.uint64).ravel()
    return _mix(_mix(key) + used.astype(np.uint64)).view(np.int64)


def estimated_enough(a: pd.Series, b: pd.Series) -> pd.Series:
    """Whether the registers of each pair allow a likeness of at least the threshold."""
    x, y = (np.frombuffer(b"".join(side), np.uint16).reshape(-1, BUCKETS) for side in (a, b))
    used = np.maximum(((x != EMPTY) | (y != EMPTY)).sum(axis=1), 1)
    chance = 2.0 ** -MANTISSA_BITS / 3  # zeros and mantissa agree by accident
    likeness = (((x == y) & (x != EMPTY)).sum(axis=1) / used - chance) / (1 - chance)
    least = SIMILAR / 100
    return pd.Series(likeness >= least - SLACK * np.sqrt(least * (1 - least) / used))


def _of_sets(docs: DataFrame, columns, schema: str) -> DataFrame:
    """``doc_id``, ``set_digest`` and what ``columns`` makes of each document's shingle set."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                # Only the texts of one slice become Python objects at a time.
                part = batch.slice(at, SLICE)
                sets = [shingle_set(word_hashes(t)) for t in part.column("text").to_pylist()]
                digests = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part.column("doc_id"), "set_digest": digests, **columns(sets)})

    return docs.select(F.col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")).mapInArrow(sign, schema)


def signatures(docs: DataFrame) -> DataFrame:
    """Size and digest of each document's shingle set, its registers and band keys."""
    def columns(sets: list[np.ndarray]) -> dict:
        registers = [registers_of(s) for s in sets]
        return {"n_shingles": [len(s) for s in sets], "registers": [r.tobytes() for r in registers],
                "bands": [band_keys(r) for r in registers]}

    return _of_sets(docs, columns, SIGNED)


def full_sets(docs: DataFrame) -> DataFrame:
    """The whole shingle set of each document."""
    return _of_sets(docs, lambda sets: {"shingles": [s.view(np.int64) for s in sets]}, SETS)


def confirmed(pairs: DataFrame, sets: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` whose full sets are similar enough.

    Full sets are made again from the texts, for likely pairs only.
    """
    enough = F.pandas_udf(estimated_enough, "boolean")

    def attach(pairs: DataFrame, side: str, column: str, table: DataFrame = sets) -> DataFrame:
        return pairs.join(table.select(F.col("doc_id").alias(side),
                                      F.col(column).alias(f"{column}_{side}")), side)

    likely = stored(attach(attach(pairs, "a", "registers"), "b", "registers").filter(
        enough("registers_a", "registers_b")).select("a", "b"), "likely-pairs")
    wanted = stored(likely.select(F.col("a").alias("doc_id")).union(likely.select("b")).distinct(), "likely-ids")
    full = full_sets(docs.join(small_side(wanted, 1_000_000), "doc_id", "left_semi")).join(
        sets.select("doc_id", "set_digest").join(wanted, "doc_id", "left_semi"), ["doc_id", "set_digest"], "left_semi")
    both = F.size(F.array_intersect("shingles_a", "shingles_b"))
    union = F.size("shingles_a") + F.size("shingles_b") - both
    return stored(attach(attach(likely, "b", "shingles", full), "a", "shingles", full).filter(
        100 * both >= SIMILAR * union).select("a", "b"), "links")


def components(links: DataFrame) -> DataFrame:
    """``doc_id`` and ``component``, the least id it reaches, for each linked document."""
    both = stored(links.union(links.select("b", "a")).distinct(), "both-ways")
    labels = stored(both.groupBy(F.col("a").alias("doc_id")).agg(
        F.least(F.min("b"), F.col("a")).alias("component")), "components")
    while True:
        near = both.join(labels.withColumnRenamed("doc_id", "b"), "b").groupBy(
            F.col("a").alias("doc_id")).agg(F.min("component").alias("near"))
        least = labels.join(near, "doc_id").select(
            "doc_id", F.col("component").alias("old"), F.least("component", "near").alias("component"))
        # Follow the component's own label as well, which halves long chains.
        onward = labels.select(F.col("doc_id").alias("component"), F.col("component").alias("onward"))
        moved = stored(least.join(onward, "component", "left").select(
            "doc_id", "old", F.least("component", "onward").alias("component")), "components")
        labels = moved.select("doc_id", "component")
        if moved.filter("component < old").isEmpty():
            return labels


def banded(sets: DataFrame) -> DataFrame:
    """``doc_id``, ``band``, members ``n`` and ``leader`` for each band that several documents share.

    The leader is the member that shares its bands with most others.  Edited copies
    differ more from each other than from their original, which so comes to lead them.
    """
    bands = sets.select("doc_id", F.explode("bands").alias("band"))
    shared = stored(bands.join(bands.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1"), "band"),
                    "shared-bands")
    weights = shared.groupBy("doc_id").agg(F.sum("n").alias("weight"))
    leaders = shared.join(weights, "doc_id").groupBy("band").agg(
        F.max_by("doc_id", F.struct("weight", -F.col("doc_id"))).alias("leader"))
    return stored(shared.join(leaders, "band"), "band-members")


def rarest(shingles: np.ndarray, common: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The rarest shingles of a set, so many that any similar set has one of them as its own rarest.

    All sets follow one order: by the count in ``common``, which is sorted, then by hash.
    Similar sets share at least SIMILAR % of either, so they cannot miss each other in the rest.
    """
    n = len(shingles) - -(-SIMILAR * len(shingles) // 100) + 1
    at = np.minimum(np.searchsorted(common, shingles), max(len(common) - 1, 0))
    times = np.where(common[at] == shingles, counts[at], 0) if len(common) else np.zeros(len(shingles), int)
    return shingles[np.lexsort((shingles, times))[:n]]


def pairs_by_rarest(crowded: DataFrame, groups: DataFrame, docs: DataFrame) -> DataFrame:
    """All pairs ``a``, ``b`` of the ``crowded`` ids that may be similar and are in different groups.

    ``rest`` counts the shingles of a set from one of its rarest on.  The first shingle that
    two similar sets share leaves enough of both for the overlap they need.
    """
    def texts_of(ids: DataFrame) -> DataFrame:
        return docs.join(small_side(ids, 1_000_000), "doc_id", "left_semi")

    counted = stored(crowded.orderBy(F.xxhash64("doc_id")).limit(COUNTED_SETS), "counted-ids")
    common = full_sets(texts_of(counted)).select(F.explode("shingles").alias("shingle")).groupBy("shingle").agg(
        F.count("*").alias("n")).filter("n > 1").orderBy(F.desc("n"), "shingle").limit(COMMON).collect()
    known = np.array(sorted(map(tuple, common)), np.int64).reshape(-1, 2)
    order = docs.sparkSession.sparkContext.broadcast((known[:, 0].copy(), known[:, 1].copy()))

    def columns(sets: list[np.ndarray]) -> dict:
        return {"size": [len(s) for s in sets],
                "rarest": [rarest(np.sort(s.view(np.int64)), *order.value) for s in sets]}

    # Sets are made and reduced in one Python step: a second would keep as many processes again on each executor.
    chosen = with_group(_of_sets(texts_of(crowded), columns, RAREST),
                        groups, "doc_id").withColumnRenamed("group_doc_id", "component")
    chosen = stored(chosen.select("doc_id", "size", "component", F.posexplode("rarest").alias("at", "shingle")).select(
        "doc_id", "size", "component", "shingle", (F.col("size") - F.col("at")).alias("rest")), "rarest")
    # Members of a group share most shingles, but need no comparison among themselves.
    meeting = chosen.groupBy("shingle").agg(F.min("component").alias("c0"), F.max("component").alias("c1")).filter(
        "c0 < c1").select("shingle")
    sizes = groups.groupBy("component").agg(F.count("*").alias("members"))
    part = F.pmod(F.xxhash64("doc_id"), F.ceil(F.coalesce("members", F.lit(1)) / PACK))
    packs = stored(chosen.join(meeting, "shingle", "left_semi").join(sizes, "component", "left").groupBy(
        "shingle", "component", part.alias("part")).agg(F.collect_set(F.struct("doc_id", "size", "rest")).alias("pack"), F.min("size").alias("size"),
        F.max("rest").alias("rest")), "packs")

    def enough(rest: Column, sizes: Column) -> Column:
        return (100 + SIMILAR) * rest >= SIMILAR * sizes

    x, y = packs.alias("x"), packs.alias("y")
    met = x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.component") < F.col("y.component")) & enough(
        F.least("x.rest", "y.rest"), F.col("x.size") + F.col("y.size")))
    return met.select(F.explode("x.pack").alias("x"), F.col("y.pack").alias("pack")).select(
        "x", F.explode("pack").alias("y")).filter(enough(F.least("x.rest", "y.rest"), F.col("x.size") + F.col("y.size"))).select(
        F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b")).distinct()


def with_group(rows: DataFrame, groups: DataFrame, column: str) -> DataFrame:
    """Add ``group_<column>``, the component of the document in ``column``."""
    named = groups.select(F.col("doc_id").alias(column), F.col("component").alias("_group"))
    return rows.join(named, column, "left").withColumn(
        f"group_{column}", F.coalesce("_group", column)).drop("_group")


def group_near_duplicates(docs: DataFrame) -> DataFrame:
    """Per row: shingles, the least ``doc_id`` of its group, and whether it is that one.

    Two documents are linked if their sets of five-word shingles overlap by 75 % of
    their union, and a group is all that links connect.  A text of fewer words is one
    shingle.  Texts without words, NULL included, are linked with nothing.  A row
    without an id stays alone, with a NULL group.
    """
    signed = stored(signatures(docs), "signatures")
    classes = stored(signed.filter("n_shingles > 0 and doc_id is not null").groupBy(
        "set_digest").agg(F.min("doc_id").alias("first_id")), "classes")
    sets = signed.join(classes.withColumnRenamed("first_id", "doc_id"), ["set_digest", "doc_id"], "left_semi")
    sets = stored(sets.dropDuplicates(["doc_id"]), "distinct-sets")

    members = banded(sets)
    led = members.filter("doc_id != leader").select(F.col("leader").alias("a"), F.col("doc_id").alias("b"))
    # The leader of most of a document's bands settles most large groups with one pair each.
    closest = stored(led.groupBy("b").agg(F.mode("a", True).alias("a")).select("a", "b"), "closest-pairs")
    links = confirmed(closest, sets, docs)
    groups = components(links)
    other_leaders = with_group(with_group(led, groups, "a"), groups, "b").filter("group_a != group_b").select(
        "a", "b").distinct().join(closest, ["a", "b"], "left_anti")
    links = links.union(confirmed(other_leaders, sets, docs))

    groups = components(links)
    settled = with_group(members, groups, "doc_id").withColumnRenamed("group_doc_id", "component")
    apart = settled.groupBy("band").agg(F.min("component").alias("c0"), F.max("component").alias("c1")).filter(
        "c0 < c1").select("band")
    open_bands = stored(settled.join(apart, "band").select("band", "n", "doc_id", "component"), "open-bands")
    small = open_bands.filter(F.col("n") <= SMALL_BAND)
    others = small.select("band", F.col("doc_id").alias("b"), F.col("component").alias("other"))
    pairs = small.join(others, "band").filter("component < other").select(
        F.least("doc_id", "b").alias("a"), F.greatest("doc_id", "b").alias("b")).distinct()
    crowded = stored(open_bands.filter(F.col("n") > SMALL_BAND).select("doc_id").distinct(), "crowded-ids")
    if not crowded.isEmpty():
        pairs = pairs.union(pairs_by_rarest(crowded, groups, docs)).distinct()
    groups = components(links.union(confirmed(pairs, sets, docs)))

    by_set = stored(classes.withColumnRenamed("first_id", "doc_id").join(groups, "doc_id", "left").select(
        "set_digest", F.coalesce("component", "doc_id").alias("component")), "groups")
    linked = F.when(F.col("n_shingles") > 0, F.col("component"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce(linked, "doc_id"))
    return signed.select("doc_id", "n_shingles", "set_digest").join(by_set, "set_digest", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.col("doc_id").eqNullSafe(component).alias("kept"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The document with the least id of each group of near-duplicates, with all its columns.

    Rows are told apart by number, so those that repeat an id are grouped by their own
    texts.  Rows without an id all stay.
    """
    rows = numbered(docs)
    named = rows.filter("doc_id is not null")
    groups = group_near_duplicates(named.select(F.col("_row").alias("doc_id"), "text"))
    least = groups.withColumnRenamed("doc_id", "_row").join(named.select("_row", "doc_id"), "_row").groupBy(
        "component_id").agg(F.min(F.struct("doc_id", "_row")).alias("least")).select("least._row")
    return keep_rows(rows, least.union(rows.filter("doc_id is null").select("_row")))


def group_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group the near-duplicates among all documents of the corpus."""
    return group_near_duplicates(documents(spark, tables_dir))
