"""Mixing sources to target weights, in words.

Every document gets a random key from a hash, and each source is read in the order of
its keys until its budget is used up to the word; a source whose budget exceeds its
size is read again from the start.  Equal ranges of keys are summed first, so the
place of the cut comes from running totals over ranges, and only the one range that
holds the cut is sorted by document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermolog.llm.corpus import WORD, checkpointed, documents, small_side, text_or_empty

#: Weights of the sources in the order of their names, repeating; no name comes last.
WEIGHTS = (5, 2, 1)
#: Words of the mix for each word of the corpus, and the most a source is repeated.
MIX_SHARE = 1.5
MOST_EPOCHS = 2
#: Documents in one range of keys, on average.
RANGE_ROWS = 500


def _source() -> Column:
    """A name that is never NULL and keeps the order, with missing names last."""
    name = F.col("source").cast("string")
    return F.when(name.isNull(), "b").otherwise(F.concat(F.lit("a"), name))


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.withColumns({
        "_source": _source(), "_size": F.regexp_count(text_or_empty(), F.lit(WORD)).cast("long"),
        "_key": F.xxhash64("doc_id", "text")})


def source_targets(sizes: DataFrame) -> DataFrame:
    """Per source: rows, words, and the target in words.

    The budget is shared by weight.  What a source cannot take is shared among the
    others again, until no target is above its limit.
    """
    by_name = Window.orderBy("_source")
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)),
                          ((F.row_number().over(by_name) - 1) % len(WEIGHTS) + 1).cast("int"))
    sources = checkpointed(sizes.groupBy("_source").agg(
        F.count("*").alias("rows"), F.sum("_size").alias("source_size"),
    ).withColumn("weight", weight).withColumn("most", F.col("source_size") * MOST_EPOCHS))
    budget = MIX_SHARE * (sources.agg(F.sum("source_size")).first()[0] or 0)
    full, per_weight = 0, 0.0
    while True:
        above = F.col("most") <= per_weight * F.col("weight")
        n, taken, rest = sources.agg(
            F.count_if(above), F.sum(F.when(above, F.col("most"))),
            F.sum(F.when(~above, F.col("weight")))).first()
        if not rest or (per_weight and n == full):
            break
        full, per_weight = n, max(per_weight, (budget - (taken or 0)) / rest)
        if not per_weight:
            break
    return sources.withColumn("target", F.least(
        F.col("most").cast("double"), F.lit(per_weight) * F.col("weight")))


def source_cuts(sizes: DataFrame) -> DataFrame:
    """Per source: full epochs, and the key and words of the document where the last one ends."""
    targets = source_targets(sizes)
    words = F.floor("target")
    targets = checkpointed(targets.withColumns({
        "epochs": F.when(F.col("source_size") > 0, F.floor(words / F.col("source_size"))).otherwise(0),
    }).withColumn("rest", words - F.col("epochs") * F.col("source_size")))
    unit = F.col("_key") / F.lit(2.0 ** 64) + 0.5
    ranged = sizes.join(small_side(targets.select("_source", "rows", "rest")), "_source").withColumn(
        "range", F.floor(unit * F.ceil(F.col("rows") / RANGE_ROWS)))
    before = Window.partitionBy("_source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    cut_ranges = checkpointed(
        ranged.groupBy("_source", "range", "rest").agg(F.sum("_size").alias("words"))
        .withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0)))
        .filter("before <= rest and rest < before + words").select("_source", "range", "before"))
    in_order = Window.partitionBy("_source").orderBy("_key").rowsBetween(Window.unboundedPreceding, -1)
    cuts = ranged.join(small_side(cut_ranges), ["_source", "range"]).groupBy(
        "_source", "_key", "rest", "before").agg(
        F.sum("_size").alias("words"), F.count("*").alias("copies")).withColumn(
        "before", F.col("before") + F.coalesce(F.sum("words").over(in_order), F.lit(0))).filter(
        "before <= rest and rest < before + words").select(
        "_source", F.col("_key").alias("cut_key"),
        F.floor((F.col("rest") - F.col("before")) / F.col("copies")).alias("cut_words"))
    return checkpointed(targets.join(cuts, "_source", "left").select(
        "_source", "source_size", "target", "epochs", "cut_key", "cut_words"))


def _with_cuts(docs: DataFrame, cuts: DataFrame) -> DataFrame:
    last = F.when(F.col("_key") < F.col("cut_key"), F.col("_size")).when(
        F.col("_key") == F.col("cut_key"), F.col("cut_words")).otherwise(0)
    return docs.join(small_side(cuts), "_source").withColumn("last_words", last)


def mix_shares(docs: DataFrame) -> DataFrame:
    """Per document: its words, and how many of them the mix takes, repeats counted.

    A document is taken whole in every epoch, but for the one where a source's budget
    ends.  Rows that repeat an id and its text share the cut evenly.  Documents without
    words are never taken; an empty table gives an empty result.
    """
    sizes = checkpointed(_keyed(docs).select("doc_id", "_source", "_size", "_key"))
    return _with_cuts(sizes, source_cuts(sizes)).select(
        "doc_id", F.col("_size").alias("size"), "source_size", "target",
        (F.col("epochs") * F.col("_size") + F.col("last_words")).cast("long").alias("taken"))


def mix_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: the columns of ``docs``, one row for each time a document is taken.

    The document at the cut comes with its first words only, and ``n_chars`` follows.
    Other columns pass through unchanged, whatever their names.
    """
    keyed = _keyed(docs.select(F.struct("*").alias("row"), "doc_id", "text", "source"))
    cuts = source_cuts(checkpointed(keyed.select("_source", "_size", "_key")))
    times = F.col("epochs") + (F.col("last_words") > 0).cast("long")
    taken = _with_cuts(keyed, cuts).filter((F.col("_size") > 0) & (times > 0)).withColumn(
        "_epoch", F.explode(F.sequence(F.lit(1).cast("long"), times)))
    start = F.regexp_replace("text", r"\A[\x20\x09-\x0D]+", "")
    rest = F.element_at(F.split(start, r"[\x20\x09-\x0D]+", F.col("last_words").cast("int") + 1), -1)
    partial = (F.col("_epoch") > F.col("epochs")) & (F.col("last_words") < F.col("_size"))
    text = F.when(partial, F.substr(start, F.lit(1), F.length(start) - F.length(rest))).otherwise(
        F.col("text"))
    row = F.col("row").withField("text", text)
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.length(text).cast(docs.schema["n_chars"].dataType))
    return taken.select(row.alias("row")).select("row.*")


def mix_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document of the corpus, its part in the mix."""
    return mix_shares(documents(spark, tables_dir))
