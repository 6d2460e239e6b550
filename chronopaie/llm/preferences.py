"""Preference pairs as one shared prompt and two masked completions.

A preferred and a rejected conversation usually begin alike. The turns that
both have in common up to the first difference are rendered once, as the
prompt; what follows on each side is its completion, in segments that say
whether the model learns from them. Only the assistant's words are learnt:
other roles' turns and all turn markers but the closing one are masked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|{role}|>\n", "<|end|>\n"
LEARNT_ROLE = "assistant"

_TURNS = "array<struct<turn:bigint,role:string,text:string>>"


def _opening(turn: Column) -> Column:
    before, after = TURN_START.split("{role}")
    return F.concat(F.lit(before), F.coalesce(turn["role"], F.lit("")), F.lit(after))


def _words(turn: Column) -> Column:
    return F.concat(F.coalesce(turn["text"], F.lit("")), F.lit(TURN_END))


def _segments(turns: Column) -> Column:
    """Two segments a turn: its opening, always masked, and its words."""
    return F.flatten(F.transform(turns, lambda t: F.array(
        F.struct(_opening(t).alias("text"), F.lit(False).alias("learnt")),
        F.struct(_words(t).alias("text"), F.coalesce(t["role"] == LEARNT_ROLE, F.lit(False)).alias("learnt")))))


def format_preferences(turns: DataFrame, pair_column: str = "pair_id") -> DataFrame:
    """One row for each pair: ``prompt``, ``shared_turns`` and the completions ``chosen`` and ``rejected``.

    ``turns`` has a row per turn: the pair, ``chosen`` (which of the two
    conversations it belongs to), ``turn``, ``role`` and ``text``. Turns follow
    their number, then role and text; a null number comes first. Repeated rows
    count once, null roles and texts are rendered as empty, and turns are
    shared if role and text are equal, nulls included. A pair of equal
    conversations has empty completions; a missing side is a conversation
    without turns. Turns without a pair or side are left out.
    """
    turn = F.struct(F.col("turn").cast("bigint").alias("turn"), F.col("role").cast("string").alias("role"),
                    F.col("text").cast("string").alias("text"))
    gathered = turns.filter(F.col(pair_column).isNotNull() & F.col("chosen").isNotNull()).groupBy(pair_column).agg(
        *(F.array_sort(F.collect_set(F.when(side, turn))).cast(_TURNS).alias(name)
          for name, side in (("_chosen", F.col("chosen")), ("_rejected", ~F.col("chosen")))))
    same = F.zip_with("_chosen", "_rejected", lambda a, b: a.isNotNull() & b.isNotNull() & a["role"].eqNullSafe(b["role"])
                      & a["text"].eqNullSafe(b["text"]))
    first_other = F.array_position(same, F.lit(False))
    shared = F.when(first_other == 0, F.size(same)).otherwise(first_other - 1).cast("int")
    rest = lambda name: F.slice(name, F.col("shared_turns") + 1, F.size(name))
    return gathered.withColumn("shared_turns", shared).select(
        pair_column,
        F.array_join(F.transform(F.slice("_chosen", 1, F.col("shared_turns")), lambda t: F.concat(_opening(t), _words(t))), ""
                     ).alias("prompt"),
        "shared_turns", _segments(rest("_chosen")).alias("chosen"), _segments(rest("_rejected")).alias("rejected"))
