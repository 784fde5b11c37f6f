r"""Rendering a dialogue once from each speaker's side.

For every participant the whole dialogue is written with that speaker as the
assistant and everybody else as a named user; only the speaker's own words are
learnt. System turns stay system turns and are nobody's side.

Marks inside a text or a name cannot pass for a turn: each ``<|`` there gets a backslash
in its middle, ``<\|``, one more if it has some already. Taking one out again restores
the text.

A dialogue is cut into parts of ``part_turns`` turn numbers, so that one endless
dialogue never meets in one row; most have a single part. Exactly repeated rows
count once, null texts are empty, and turns without a role belong to ``unknown``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END = "<|end|>\n"


def escaped(text: Column) -> Column:
    """The text without anything that reads as the beginning of a mark."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def header(role: Column, speaker: Column) -> Column:
    return (F.when(role == speaker, F.lit("<|assistant|>\n"))
            .when(role == "system", F.lit("<|system|>\n"))
            .otherwise(F.concat(F.lit("<|user name="), F.regexp_replace(
                escaped(role), r"\|(\\*)>", r"|\\$1>"), F.lit("|>\n"))))


def perspectives(turns: DataFrame, part_turns: int = 256) -> DataFrame:
    """``conv_id``, ``speaker``, ``part``, ``text`` and ``learn``, the spans to learn.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``. Spans are character
    positions in ``text``, start included and end excluded; they cover the speaker's
    words and the end mark after them.
    """
    clean = turns.select(
        "conv_id", F.coalesce("turn", F.lit(0)).alias("turn"),
        F.coalesce("role", F.lit("unknown")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text")).distinct()
    speakers = (clean.where("role != 'system'")
                .select(F.col("conv_id").alias("of"), F.col("role").alias("speaker")).distinct())
    parts = (clean.groupBy("conv_id", F.floor(F.col("turn") / part_turns).alias("part"))
             .agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns")))
    sides = parts.join(speakers, F.col("conv_id").eqNullSafe(F.col("of")))
    pieces = F.transform("turns", lambda t: F.struct(
        header(t["role"], F.col("speaker")).alias("head"),
        F.concat(escaped(t["text"]), F.lit(END)).alias("body"),
        (t["role"] == F.col("speaker")).alias("own")))
    spans = F.aggregate(
        "pieces", F.struct(F.lit(0).alias("at"),
                           F.array().cast("array<struct<start:int,end:int>>").alias("spans")),
        lambda s, p: F.struct(
            (s["at"] + F.length(p["head"]) + F.length(p["body"])).alias("at"),
            F.when(p["own"], F.concat(s["spans"], F.array(F.struct(
                (s["at"] + F.length(p["head"])).alias("start"),
                (s["at"] + F.length(p["head"]) + F.length(p["body"])).alias("end")))))
            .otherwise(s["spans"]).alias("spans")),
        lambda s: s["spans"])
    return sides.withColumn("pieces", pieces).select(
        "conv_id", "speaker", "part",
        F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"])), "")
        .alias("text"), spans.alias("learn"))
