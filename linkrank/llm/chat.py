"""Rendering dialogues as chat training texts, once for every speaker.

In each rendering one speaker is the assistant, the others are named users,
and the mask covers what the assistant says.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS = 64


def _escaped(text: Column) -> Column:
    """Text in which ``<|`` cannot occur: one more backslash goes between the
    two, so taking one away restores the text."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def speaker_perspectives(turns: DataFrame, context: tuple[str, ...] = ("system",), part_turns: int = TURNS, silent: bool = True) -> DataFrame:
    """Render each conversation from the perspective of each speaker.

    ``turns`` has ``conv_id``, ``turn``, ``role`` (the speaker) and ``text``.
    Speakers in ``context`` set the scene: they are rendered under their own
    name and get no perspective.  Returns one row for each conversation,
    ``speaker`` and ``part`` with the ``text``, the ``mask`` (start and length,
    in characters, of what the speaker says, end marks included) and the number
    of ``turns``.

    Long conversations continue in further parts of ``part_turns`` turn
    numbers each, so no row grows without bound.  Every part begins with the
    opening context: what ``context`` speakers say in the first part before
    anyone else speaks.  Turns without a number come last, in a part of their
    own (-1).  With ``silent=False``, parts in which the speaker says nothing are left out.  Repeated rows count once; turns of equal
    number go by speaker and text.  A null speaker is called ``unknown``, a
    null text is empty, and rows without ``conv_id`` are left out.
    """
    said = (
        turns.where(F.col("conv_id").isNotNull())
        .select("conv_id", "turn", F.coalesce("role", F.lit("unknown")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
        .distinct()
        .withColumn("part", F.coalesce(F.floor(F.col("turn") / part_turns), F.lit(-1)).cast("long"))
    )
    setting = F.col("role").isin(*context)
    begins = said.where("turn is not null").groupBy("conv_id").agg(F.min("part").alias("first_part"), F.min(F.when(~setting, F.col("turn"))).alias("first_word"))
    opening = (
        said.where(setting).join(begins, "conv_id").where("part = first_part and (first_word is null or turn < first_word)")
        .groupBy("conv_id", "first_part").agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias("opening"))
    )
    speakers = said.where(~F.col("role").isin(*context)).select("conv_id", F.col("role").alias("speaker")).distinct()
    parts = said.groupBy("conv_id", "part").agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias("said"))

    def rendered(turn: Column) -> Column:
        own = turn["role"] == F.col("speaker")
        name = F.when(own, "assistant").when(turn["role"].isin(*context), _escaped(turn["role"]))
        head = F.concat(F.lit("<|"), F.coalesce(name, F.concat(F.lit("user "), _escaped(turn["role"]))), F.lit("|>\n"))
        return F.struct(own.alias("own"), head.alias("head"), F.concat(_escaped(turn["text"]), F.lit("<|end|>\n")).alias("body"))

    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("mask"))

    def measured(done: Column, turn: Column) -> Column:
        start = done["at"] + F.length(turn["head"])
        span = F.array(F.struct(start.alias("start"), F.length(turn["body"]).alias("length")))
        return F.struct((start + F.length(turn["body"])).alias("at"), F.when(turn["own"], F.concat(done["mask"], span)).otherwise(done["mask"]).alias("mask"))

    again = F.when(F.col("part") != F.col("first_part"), F.concat("opening", "said")).otherwise(F.col("said"))
    rows = (
        parts.join(opening, "conv_id", "left").withColumn("said", again).join(speakers, "conv_id")
        .select("conv_id", "speaker", "part", F.transform("said", rendered).alias("said"))
        .select(
            "conv_id", "speaker", "part",
            F.array_join(F.transform("said", lambda t: F.concat(t["head"], t["body"])), "").alias("text"),
            F.aggregate("said", empty, measured)["mask"].alias("mask"),
            F.size("said").alias("turns"),
        )
    )
    return rows if silent else rows.where(F.size("mask") > 0)
