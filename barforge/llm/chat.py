"""Chat training texts from every speaker's point of view.

Each dialogue is written once for each speaker: that one's turns become the
assistant's, all others are users with their names, and the mask covers what
the assistant says, so a model learns to speak as each of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Turns of one training text, which bounds a row; a longer dialogue goes on in the next part, after the narrator's opening turns.
PART_TURNS = 10_000
END = "<|end|>\n"


def rotate_speakers(turns: DataFrame, narrator: str = "system", part_turns: int = PART_TURNS) -> DataFrame:
    """One row for each part of a dialogue and speaker of the whole dialogue.

    ``turns`` has ``conv_id``, ``turn``, ``role`` (who speaks) and ``text``.
    Returns ``conv_id``, ``part`` (the turn number divided by ``part_turns``),
    ``speaker``, ``n_turns``, ``text`` and ``mask``: spans of the assistant's
    words with their end mark, in code points, end exclusive. The narrator's
    turns stay as they are and get no view of their own; a dialogue without any
    other speaker is in no row. Those before anyone else speaks open every part,
    and count in its ``n_turns``.

    Repeated rows count once, other turns with the same number follow each other
    by role and text, and those without a number come last in a part of their
    own. A null role speaks as ``unknown``, a null text is empty, and turns
    without a ``conv_id`` belong to no dialogue. ``<|`` within a text gets a
    space, as it would look like a mark.
    """
    said = F.regexp_replace(F.coalesce(F.col("text").cast("string"), F.lit("")), r"<\|", "< |")
    rows = turns.where("conv_id is not null").select(
        "conv_id",
        F.coalesce(F.floor(F.col("turn") / part_turns), F.lit(-1)).cast("long").alias("part"),
        F.struct(F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("unknown")).alias("role"), said.alias("said")).alias("t"),
    )
    # Only dialogues of several parts need what lies outside a part: who speaks, and how the narrator opens.
    other, place = F.col("t.role") != narrator, F.struct("t.turn", "t.role")
    several = rows.groupBy("conv_id").agg(
        F.collect_set("part").alias("parts"),
        F.collect_set(F.when(other, F.col("t.role"))).alias("speakers"),
        F.min(F.when(other & F.col("t.turn").isNotNull(), place)).alias("first"),
    )
    several = several.where(F.size("parts") > 1)
    told = rows.where(~other & F.col("t.turn").isNotNull()).join(several.select("conv_id", "first"), "conv_id")
    opening = told.where(F.col("first").isNull() | (place < F.col("first"))).groupBy("conv_id").agg(F.sort_array(F.collect_set("t")).alias("opening"))
    around = several.join(opening, "conv_id", "left").select("conv_id", F.explode("parts").alias("part"), "speakers", "opening")

    dialogues = (
        rows.unionByName(around, allowMissingColumns=True)
        .groupBy("conv_id", "part")
        .agg(F.sort_array(F.collect_set("t")).alias("turns"), *(F.first(c, ignorenulls=True).alias(c) for c in ("speakers", "opening")))
    )
    within = F.array_distinct(F.transform(F.filter("turns", lambda t: t["role"] != narrator), lambda t: t["role"]))
    carried = F.filter("opening", lambda t: ~F.array_contains("turns", t))
    turns = F.when(F.col("opening").isNull(), F.col("turns")).otherwise(F.concat(carried, "turns"))
    views = dialogues.select("conv_id", "part", turns.alias("turns"), F.explode(F.coalesce("speakers", within)).alias("speaker"))

    def written(t):
        who = F.when(t["role"] == F.col("speaker"), "assistant").when(t["role"] == narrator, "system").otherwise(F.concat(F.lit("user:"), t["role"]))
        own = t["role"] == F.col("speaker")
        return F.struct(F.concat(F.lit("<|"), who, F.lit("|>\n")).alias("head"), F.concat(t["said"], F.lit(END)).alias("body"), own.alias("own"))

    views = views.withColumn("written", F.transform("turns", written))
    empty = F.array().cast("array<struct<start:int,end:int>>")

    def add(state, w):
        start = state["at"] + F.char_length(w["head"])
        end = start + F.char_length(w["body"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(w["own"], F.concat(state["mask"], span)).otherwise(state["mask"]).alias("mask"))

    return views.select(
        "conv_id",
        "part",
        "speaker",
        F.size("turns").alias("n_turns"),
        F.array_join(F.transform("written", lambda w: F.concat(w["head"], w["body"])), "").alias("text"),
        F.aggregate("written", F.struct(F.lit(0).alias("at"), empty.alias("mask")), add, lambda s: s["mask"]).alias("mask"),
    )
