"""Drawing the documents that a target collection would most likely hold.

Words are counted in hashed buckets, in the corpus and in the target texts.  A bucket's
gain says how much more common it is in the target, and a document weighs the mean gain
of its words.  Adding Gumbel noise to the weights and taking the highest scores draws
documents without replacement, in proportion to their importance.

The order comes from a distributed radix sort.  Each pass counts one digit of the key per
block of rows; running totals of the counts give every row its place for the next pass.
No task ever holds more than a block, whatever the keys, so equal scores do no harm.
"""

from __future__ import annotations

from math import floor, log

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermolog.llm.corpus import documents, lower_ascii, small_side, stored, text_or_empty
from thermolog.sources.tables import read_table

#: Letters, digits and all characters beyond ASCII make words.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BUCKETS = 10_000
#: Gains, weights and scores are whole thousandths.
UNIT = 1000
#: Documents with fewer words are never drawn; of the others, this percentage is.
LEAST_WORDS, PERCENT = 20, 10
SEED = "2024"
#: Bits that one pass sorts by, and rows that share their counts.
DIGIT_BITS, BLOCK_ROWS = 12, 200_000


def feature_buckets(text: Column, longest_run: int = 1) -> Column:
    """The bucket of every run of one to ``longest_run`` words of a text."""
    words = F.regexp_extract_all(lower_ascii(text), F.lit(WORD), F.lit(0))
    features = words
    for n in range(2, longest_run + 1):
        starts = F.sequence(F.lit(1), F.greatest(F.size(words) - n + 1, F.lit(1)))
        runs = F.transform(starts, lambda at: F.array_join(F.slice(words, at, n), " "))
        features = F.concat(features, F.when(F.size(words) >= n, runs).otherwise(F.array().cast("array<string>")))
    return F.transform(features, lambda f: (F.crc32(f.cast("binary")) % BUCKETS).cast("int"))


def bucket_counts(texts: DataFrame, longest_run: int = 1) -> list[int]:
    """Features of all texts per bucket; only BUCKETS numbers reach the driver."""
    rows = texts.select(F.explode(feature_buckets(text_or_empty(), longest_run)).alias("bucket")).groupBy("bucket").count()
    found = {r["bucket"]: r["count"] for r in rows.collect()}
    return [found.get(b, 0) for b in range(BUCKETS)]


def bucket_gains(corpus: list[int], target: list[int]) -> list[int]:
    """How much more common each bucket is in the target: logarithms of smoothed shares."""
    s_all, t_all = sum(corpus) + BUCKETS, sum(target) + BUCKETS
    return [floor(UNIT * log((t + 1) * s_all / ((s + 1) * t_all))) for s, t in zip(corpus, target)]


def _digits(rows: DataFrame, key: str) -> tuple[Column, int]:
    """A column counted from its least value, and the bits it takes; NULL comes last."""
    low, high = rows.agg(F.min(key), F.max(key)).first()
    if low is None:
        return F.lit(0).cast("long"), 0
    if high - low < 2 ** 62:
        return F.coalesce(F.col(key) - low, F.lit(high - low + 1)), (high - low + 1).bit_length()
    return F.coalesce(F.col(key), F.lit(2 ** 63 - 1)).bitwiseXOR(F.lit(-2 ** 63)), 64


def _pass(rows: DataFrame, digit: Column) -> DataFrame:
    """Move rows to where a stable counting sort by ``digit`` puts them."""
    rows = rows.withColumn("_digit", digit.cast("int"))
    counts = stored(rows.groupBy("_digit", "_block").agg(F.count("*").alias("n")), "digit-counts")
    # There are at most 2 ** DIGIT_BITS digits.
    totals = dict(counts.groupBy("_digit").agg(F.sum("n")).collect())
    start, starts = 0, [0] * (1 << DIGIT_BITS)
    for d in sorted(totals):
        starts[d] = start
        start += totals[d]
    earlier = Window.partitionBy("_digit").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_digit", "_block", (
        F.get(_constants(starts), F.col("_digit")) + F.coalesce(F.sum("n").over(earlier), F.lit(0))).alias("_offset"))
    inside = F.row_number().over(Window.partitionBy("_block", "_digit").orderBy("_at")) - 1
    placed = rows.withColumn("_inside", inside).join(small_side(offsets), ["_digit", "_block"])
    return stored(placed.withColumn("_at", F.col("_offset") + F.col("_inside")).withColumn(
        "_block", F.floor(F.col("_at") / BLOCK_ROWS)).drop("_digit", "_offset", "_inside"), "sorted-by-digit")


def _constants(numbers: list[int]) -> Column:
    """A constant array of long numbers."""
    return F.split(F.lit(",".join(map(str, numbers))), ",").cast("array<bigint>")


def ranked(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``rank``, 1 for the row with the least ``keys``; the first key counts most.

    Keys are long columns, and NULL comes last.  Rows with equal keys get different
    ranks.  The rows travel with every pass, so they should be narrow.
    """
    # A block is at most BLOCK_ROWS rows of one partition.
    number = F.monotonically_increasing_id()
    rows = stored(rows.withColumn("_at", number).withColumn("_block", F.floor(F.col("_at") / BLOCK_ROWS)), "unsorted")
    for key in reversed(keys):
        value, bits = _digits(rows, key)
        for shift in range(0, bits, DIGIT_BITS):
            rows = _pass(rows, F.shiftrightunsigned(value, shift).bitwiseAND(F.lit((1 << DIGIT_BITS) - 1)))
    return rows.withColumn("rank", F.col("_at") + 1).drop("_at", "_block")


def score_documents(docs: DataFrame, target: DataFrame, longest_run: int = 1) -> DataFrame:
    """``doc_id``, ``n_features``, ``weight`` and ``score`` of each document, and
    whether it is ``able`` to be drawn: whether it has LEAST_WORDS words.

    Both tables need ``text``; NULL has no words.  Documents without words weigh 0.
    """
    gains = _constants(bucket_gains(bucket_counts(docs, longest_run), bucket_counts(target, longest_run)))
    n, total = F.size("buckets").cast("long"), F.col("total")
    # n words make n + (n - 1) + ... runs of up to longest_run words.
    least = sum(max(LEAST_WORDS - i, 0) for i in range(longest_run))
    measured = docs.select("doc_id", feature_buckets(text_or_empty(), longest_run).alias("buckets")).withColumn(
        "total", F.aggregate("buckets", F.lit(0).cast("long"), lambda sum_, b: sum_ + F.get(gains, b)))
    weight = F.when(n > 0, ((total - F.pmod(total, n)) / n).cast("long")).otherwise(0)
    name = F.concat(F.lit(f"{SEED}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("long")
    noise = F.floor(-UNIT * F.log(-F.log((h + 0.5) / 4294967296.0)))
    return measured.select("doc_id", n.alias("n_features"), (n >= least).alias("able"), weight.alias("weight")).withColumn(
        "score", (F.col("weight") + noise).cast("long"))


def draw_documents(docs: DataFrame, target: DataFrame) -> DataFrame:
    """Every document with its weight and score; those drawn have their ``rank``, from 1 on.

    PERCENT of the documents with at least LEAST_WORDS words are drawn, by the highest
    score and then the least id.  Rows that repeat an id are drawn one by one.
    """
    scored = stored(score_documents(docs, target), "importance")
    able = scored.filter("able")
    drawn = PERCENT * able.count() // 100
    order = ranked(able.withColumn("_falling", -F.col("score")), ["_falling", "doc_id"]).withColumn(
        "rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    columns = ["doc_id", "n_features", "weight", "score"]
    return order.select(*columns, "rank").unionByName(
        scored.filter("not able").select(*columns, F.lit(None).cast("long").alias("rank")))


def draw_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw the documents of the corpus that are most like the benchmark's texts."""
    return draw_documents(documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))
