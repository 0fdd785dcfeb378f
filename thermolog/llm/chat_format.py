r"""Chat transcripts as one training text each, with a loss mask.

A run of turns by one role shares one block; its texts are parted by ``<sep>``::

    <s>user
    first text<sep>second text</s><s>assistant
    answer</s>

Control strings inside a text get a backslash after their first character, and one
more if they already have some, so that reading back restores every text exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Strings that a model may read as control: those of this format and instruction marks.
CONTROL = r"(/?(?:s|sep|INST)[>\]])"
#: Turns collected in a first step, before the blocks of a conversation meet.
TURNS_PER_BLOCK = 64


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL, r"$1$2$3")


#: Characters that a role may not hold, and what stands for them; "%" comes first.
ROLE_CODES = {"%": "%25", "\n": "%0A", "<": "%3C", "[": "%5B"}


def _escape_role(role: Column) -> Column:
    for character, code in ROLE_CODES.items():
        role = F.replace(role, F.lit(character), F.lit(code))
    return role


def _unescape_role(role: Column) -> Column:
    for character, code in reversed(ROLE_CODES.items()):
        role = F.replace(role, F.lit(code), F.lit(character))
    return role


def format_chats(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per ``conv_id``: ``segments`` of text with their ``loss`` flag, and ``formatted``.

    ``formatted`` is all segments in order; only segments with ``loss`` are trained on.
    Turns are ordered by ``turn`` (NULL first), then role and text.  NULL role and text
    count as empty.  Rows without ``conv_id`` form one conversation.
    """
    turn = F.struct(
        "turn", _escape_role(F.coalesce("role", F.lit(""))).alias("role"),
        escape(F.coalesce("text", F.lit(""))).alias("text"))
    block = F.floor(F.col("turn") / TURNS_PER_BLOCK)
    blocks = turns.groupBy("conv_id", block.alias("block")).agg(
        F.sort_array(F.collect_list(turn)).alias("turns"))
    whole = blocks.groupBy("conv_id").agg(F.flatten(F.transform(
        F.sort_array(F.collect_list(F.struct("block", "turns"))), lambda b: b["turns"])).alias("turns"))

    def segments_of(t: Column, i: Column) -> Column:
        before = F.get(F.col("turns"), i - 1)["role"]
        opening = F.concat(F.lit("<s>"), t["role"], F.lit("\n"))
        mark = F.when(i == 0, opening).when(before == t["role"], F.lit("<sep>")).otherwise(
            F.concat(F.lit("</s>"), opening))
        return F.array(
            F.struct(mark.alias("text"), F.lit(False).alias("loss")),
            F.struct(t["text"].alias("text"), (t["role"] == trained_role).alias("loss")))

    end = F.array(F.struct(F.lit("</s>").alias("text"), F.lit(False).alias("loss")))
    return whole.select("conv_id", F.concat(
        F.flatten(F.transform("turns", segments_of)), end).alias("segments")).withColumn(
        "formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text: an array of ``role`` and ``text``."""
    def turns_of(block: Column) -> Column:
        role = _unescape_role(F.substring_index(block, "\n", 1))
        body = F.regexp_replace(block, r"\A[^\n]*\n|</s>\z", "")
        return F.transform(F.split(body, "<sep>"), lambda text: F.struct(
            role.alias("role"), unescape(text).alias("text")))

    blocks = F.split(formatted, "<s>")
    return F.flatten(F.transform(F.slice(blocks, F.lit(2), F.size(blocks)), turns_of))


def read_back(chats: DataFrame) -> DataFrame:
    """Digests of what the formatted texts and their loss masks hold."""
    trained = F.array_join(F.transform(
        F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
    return chats.select(
        "conv_id", read_turns(F.col("formatted")).alias("turns"), trained.alias("trained"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    ).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(
            t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"), "formatted_chars")
