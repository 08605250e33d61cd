"""Render dialogues for training, once from every participant's side.

For each participant, that speaker's turns become the assistant's and everybody
else appears as a named user.  The mask tells which characters to train on: the
assistant's words with their end mark, never the markers before them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.arrays import running_ends

#: Turns of one rendered part.  A dialogue longer than that comes in several
#: parts, so that no task ever has to hold an endless one.
PART_TURNS = 256
END = "<|end|>\n"


def perspectives(turns: DataFrame, narrators: tuple[str, ...] = ("system",), part_turns: int = PART_TURNS) -> DataFrame:
    """One row per dialogue, participant and part with ``text`` and ``mask``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Roles among
    ``narrators`` set the scene: they keep their name in every rendering and are
    nobody's side.  ``part`` is ``turn`` divided by ``part_turns``; ``mask`` holds
    (start, end) in characters of ``text``, end exclusive.  A NULL role is the
    participant ``unknown``, a NULL text is empty, turns without a number come in
    a part of their own, and equal turn numbers follow role and text.
    """
    turns = turns.select(
        "conv_id", "turn", F.floor(F.col("turn") / part_turns).alias("part"),
        F.coalesce("role", F.lit("unknown")).alias("role"), F.coalesce("text", F.lit("")).alias("said"))
    speakers = (turns.where(~F.col("role").isin(*narrators)).select(F.col("conv_id").alias("in_conv"),
                                                                   F.col("role").alias("speaker")).distinct())
    own = F.col("role") == F.col("speaker")
    marker = (F.when(own, F.lit("<|assistant|>\n"))
              .when(F.col("role").isin(*narrators), F.concat(F.lit("<|"), F.col("role"), F.lit("|>\n")))
              .otherwise(F.concat(F.lit("<|user name="), F.col("role"), F.lit("|>\n"))))
    segment = F.struct("turn", "role", "said", marker.alias("marker"), own.alias("own"))
    return (turns.join(speakers, F.col("conv_id").eqNullSafe(F.col("in_conv")))
            .groupBy("conv_id", "speaker", "part").agg(F.array_sort(F.collect_list(segment)).alias("segments"))
            .withColumn("ends", running_ends(F.transform("segments", segment_length)))
            .select("conv_id", "speaker", "part", F.size("segments").alias("n_turns"),
                    F.array_join(F.transform("segments", lambda s: F.concat(s["marker"], s["said"], F.lit(END))),
                                 "").alias("text"),
                    trained_spans(F.col("segments"), F.col("ends")).alias("mask")))


def segment_length(segment: Column) -> Column:
    return (F.length(segment["marker"]) + F.length(segment["said"]) + len(END)).cast("bigint")


def trained_spans(segments: Column, ends: Column) -> Column:
    """What the assistant said in each of its turns, with the end mark."""
    spans = F.zip_with(segments, ends, lambda segment, end: F.when(segment["own"], F.struct(
        (end - F.length(segment["said"]) - len(END)).alias("start"), end.alias("end"))))
    return F.filter(spans, lambda span: span.isNotNull())
