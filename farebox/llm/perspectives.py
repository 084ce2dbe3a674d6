"""Multi-party dialogues as training texts, one for every speaker's point of view.

For each participant the dialogue is rendered with that speaker as the assistant
and the others as named users. Masks mark what the speaker says: the characters
that a model is trained on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from farebox.sources.tables import read_table

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
SYSTEM = "system"   # role of instructions, which are nobody's turn
PART = 64           # turns in a rendered part; a longer dialogue comes in several


def _rendered(turns: str, speaker: str) -> Column:
    """Every turn with its heading, as a structure of heading, body and whether the speaker says it."""
    def one(turn: Column) -> Column:
        own = turn["role"] == F.col(speaker)
        heading = (F.when(turn["role"] == SYSTEM, SYSTEM).when(own, "assistant")
                   .otherwise(F.concat(F.lit("user name="), turn["role"])))
        return F.struct(F.concat(F.lit(OPEN), heading, F.lit("\n")).alias("head"),
                        F.concat(turn["text"], F.lit(CLOSE)).alias("body"), own.alias("own"))

    return F.transform(turns, one)


def _masks(segments: str) -> Column:
    """Start and end of the speaker's own bodies in the joined text, in characters."""
    begin = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start: int, end: int>>)").alias("masks"))

    def step(done: Column, x: Column) -> Column:
        start = done["at"] + F.length(x["head"])
        end = start + F.length(x["body"])
        mask = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(x["own"], F.concat(done["masks"], mask)).otherwise(done["masks"]).alias("masks"))

    return F.aggregate(segments, begin, step, lambda done: done["masks"])


def perspectives(conversations: DataFrame) -> DataFrame:
    """A row per conversation, participant and part of up to 64 turns: ``text`` and ``masks``.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` (the speaker) and ``text``;
    other columns are ignored. Turn numbers decide the parts, so even a huge
    dialogue is never gathered whole; each part begins with the instructions of the
    parts before it. Turns with the same number are ordered by
    speaker and text, repeated rows stay, a turn without a number comes first, a
    null text is empty and a null role is the speaker "unknown". Marks of the format
    inside texts are broken up by a blank. Rows without a conv_id belong to no
    dialogue and are left out, as are dialogues with nothing but instructions.
    """
    safe = lambda c: F.replace(c, F.lit("<|"), F.lit("< |"))
    turns = conversations.where("conv_id is not null").select(
        "conv_id", F.floor(F.coalesce("turn", F.lit(0)) / PART).alias("part"), "turn",
        safe(F.regexp_replace(F.coalesce("role", F.lit("unknown")), r"\s+", " ")).alias("role"),
        safe(F.coalesce("text", F.lit(""))).alias("text"))
    speakers = turns.where(F.col("role") != SYSTEM).select("conv_id", F.col("role").alias("speaker")).distinct()
    parts = turns.groupBy("conv_id", "part").agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    # Of a dialogue's other turns, only the instructions are gathered.
    instructions = turns.where(F.col("role") == SYSTEM).groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("part", "turn", "role", "text"))).alias("instructions"))
    earlier = F.transform(F.filter("instructions", lambda t: t["part"] < F.col("part")),
                          lambda t: F.struct(t["turn"].alias("turn"), t["role"].alias("role"), t["text"].alias("text")))
    parts = parts.join(instructions, "conv_id", "left").select(
        "conv_id", "part", F.when(F.col("instructions").isNull(), F.col("turns")).otherwise(F.concat(earlier, "turns")).alias("turns"))
    joined = F.array_join(F.transform("segments", lambda x: F.concat(x["head"], x["body"])), "")
    return (parts.join(speakers, "conv_id").select("conv_id", "speaker", "part", _rendered("turns", "speaker").alias("segments"))
            .select("conv_id", "speaker", "part", joined.alias("text"), _masks("segments").alias("masks")))


def conversation_perspectives(spark: SparkSession, root: str) -> DataFrame:
    """The table ``conversations`` from every participant's point of view."""
    return perspectives(read_table(spark, root, "conversations"))
