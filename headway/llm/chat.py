"""Chat formatting: every participant's view of a dialogue, for training.

For each participant of a conversation the whole dialogue is rendered with that
speaker as the assistant, the others as named users and system turns as system
turns.  The mask marks what is learned: the words of the speaker whose view it
is, with the end marker.  All steps are DataFrame expressions.

A conversation of any length is rendered in parts, each covering a fixed range
of turn numbers, so no task or row holds an unbounded dialogue; the parts of a
view in the order of ``part`` are the whole text.

* Turns are ordered by turn number (null last), then speaker, then text.
* Rows that are repeated exactly count once.
* A null text is an empty turn; a null speaker is a user named ``unknown`` who
  gets no view of their own.
* A conversation in which nobody but ``system`` and null speakers talk has no view.
* Marker-like text inside a turn is escaped by doubling, and ``unescaped`` undoes it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

OPEN, CLOSE, END = "<|turn|>", "<|text|>", "<|end|>\n"
TURNS_PER_PART = 256


def escaped(text: Column) -> Column:
    """``text`` with one more bar after each ``<`` that bars follow, so that it holds no marker."""
    return F.regexp_replace(text, r"<\|", "<||")


def unescaped(text: Column) -> Column:
    """Undoes ``escaped``."""
    return F.regexp_replace(text, r"<\|\|", "<|")


def perspectives(turns: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """Views of the conversations in ``turns`` (``conv_id, turn, role, text``).

    Returns ``conv_id, speaker, part, n_turns, text, mask``; the mask is a list of
    runs ``(n_chars, learn)`` whose lengths add up to the length of the text.
    """
    rows = turns.select("conv_id", "turn", "role", F.coalesce("text", F.lit("")).alias("text")).distinct()
    # Null turns come last: in the part after every numbered one.
    part = F.coalesce(F.floor(F.col("turn") / turns_per_part), F.lit((1 << 63) - 1)).cast("long")
    turn = F.struct(F.col("turn").isNull().alias("late"), "turn", "role", "text")
    parts = rows.groupBy("conv_id", part.alias("part")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    speakers = rows.where("role IS NOT NULL AND role <> 'system'").select("conv_id", F.col("role").alias("speaker")).distinct()

    def mine(t):
        return t["role"].eqNullSafe(F.col("speaker"))

    def head(t):
        user = F.concat(F.lit("user "), escaped(F.coalesce(t["role"], F.lit("unknown"))))
        kind = F.when(mine(t), "assistant").when(t["role"] == "system", "system").otherwise(user)
        return F.concat(F.lit(OPEN), kind, F.lit(CLOSE))

    def said(t):
        return F.concat(escaped(t["text"]), F.lit(END))

    def run(text, learn):
        return F.struct(F.length(text).alias("n_chars"), learn.alias("learn"))

    return parts.join(speakers, "conv_id").select(
        "conv_id",
        "speaker",
        "part",
        F.size("turns").alias("n_turns"),
        F.array_join(F.transform("turns", lambda t: F.concat(head(t), said(t))), "").alias("text"),
        F.flatten(F.transform("turns", lambda t: F.array(run(head(t), F.lit(False)), run(said(t), mine(t))))).alias("mask"),
    )


def chat_perspectives(spark: SparkSession, root: str) -> DataFrame:
    """Every participant's view of every conversation."""
    return perspectives(spark.read.parquet(f"{root}/conversations.parquet"))
