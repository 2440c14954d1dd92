"""Dialogues rendered from the perspective of every participant.

A model that is to play any speaker needs each dialogue once for every one of
them: that speaker's turns are the assistant's, which the model learns to
write, and all others are users, told apart by their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Speakers who set the scene: nobody's perspective, and the same in all of them.
NARRATORS = ("system",)
#: Turn numbers that one rendered part of a dialogue covers.
PART_TURNS = 64


def _escaped(text):
    """Text that cannot be taken for the marks around a turn."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(?=\|)", "<\\\\\\\\")


def render_perspectives(turns: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """Render ``turns(conv_id, turn, role, text)`` once for each speaker of a conversation.

    Returns ``conv_id, speaker, part, text, masks, n_turns``.  A turn reads
    ``<|assistant|>...<|end|>`` for the speaker, ``<|user name=...|>...<|end|>``
    for others and ``<|system|>...<|end|>`` for narrators.  ``masks`` holds the
    ``start`` and ``end`` (code points, exclusive) of what the speaker says with
    its end mark: the characters to learn.  Each part covers ``part_turns`` turn
    numbers, so that neither a row nor a task holds a long dialogue as a whole.

    Turns are ordered by ``turn``, then speaker and text; a null ``turn`` comes
    first, in part 0.  Exact repeats of a turn count once.  A null role is the speaker
    ``unknown``, a null text an empty one, and turns without ``conv_id`` are
    left out.  A conversation in which only narrators speak has no rows.
    """
    said = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit("unknown")).alias("role"), _escaped(F.col("text")).alias("said")
    ).distinct()
    name = F.regexp_replace("role", r"[|<>]", "_")
    said = said.withColumn("part", F.coalesce(F.floor(F.col("turn") / part_turns), F.lit(0)).cast("int"))
    speakers = said.where(~F.col("role").isin(*NARRATORS)).select("conv_id", F.col("role").alias("speaker")).distinct()
    own = F.col("role") == F.col("speaker")
    header = F.when(own, "<|assistant|>").when(F.col("role").isin(*NARRATORS), F.concat(F.lit("<|"), name, F.lit("|>"))).otherwise(F.concat(F.lit("<|user name="), name, F.lit("|>")))
    rendered = said.join(speakers, "conv_id").select(
        "conv_id", "speaker", "part",
        F.struct("turn", "role", "said", header.alias("header"), own.alias("own")).alias("t"),
    )
    parts = rendered.groupBy("conv_id", "speaker", "part").agg(F.array_sort(F.collect_list("t")).alias("turns"))
    start = F.struct(F.lit("").alias("text"), F.array().cast("array<struct<start:int,end:int>>").alias("masks"))

    def add(done, t):
        text = F.concat(done.text, t.header, t.said, F.lit("<|end|>\n"))
        begin = F.length(done.text) + F.length(t.header)
        mask = F.struct(begin.alias("start"), (F.length(text) - 1).alias("end"))
        return F.struct(text.alias("text"), F.when(t.own, F.concat(done.masks, F.array(mask))).otherwise(done.masks).alias("masks"))

    return parts.withColumn("done", F.aggregate("turns", start, add)).select(
        "conv_id", "speaker", "part", "done.text", "done.masks", F.size("turns").alias("n_turns")
    )
