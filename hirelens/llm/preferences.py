"""Preference samples from pairs of conversations: one prompt, two completions with their masks.

A preferred and a rejected conversation usually begin with the same turns. The
longest run of equal first turns is rendered once, as the prompt. What follows
is each side's completion, split into segments; only what the assistant says is
marked for training.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|{role}|>\n", "<|end|>\n"


def _opening(turn: Column) -> Column:
    before, after = TURN_START.split("{role}")
    return F.concat(F.lit(before), turn["role"], F.lit(after))


def _rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_opening(t), t["text"], F.lit(TURN_END))), "")


def _segments(turns: Column) -> Column:
    """Each turn's opening, untrained, and its text with the end mark, trained if the assistant speaks."""
    return F.flatten(F.transform(turns, lambda t: F.array(
        F.struct(_opening(t).alias("text"), F.lit(False).alias("trained")),
        F.struct(F.concat(t["text"], F.lit(TURN_END)).alias("text"), (t["role"] == "assistant").alias("trained")),
    )))


def format_preferences(turns: DataFrame) -> DataFrame:
    """One sample for each ``pair_id``: ``prompt``, ``n_prompt_turns``, ``chosen``, ``rejected``, ``usable``.

    ``turns`` has ``pair_id``, ``preferred`` (boolean), ``turn``, ``role`` and
    ``text``; nulls in the last two count as empty, and repeated rows as one.
    A pair without an assistant's turn on both sides after the prompt, one whose
    sides are equal among them, stays in the result with ``usable`` false.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    sides = turns.groupBy("pair_id").agg(*[
        F.array_sort(F.array_distinct(F.collect_list(F.when(F.col("preferred") == wanted, turn)))).alias(name)
        for name, wanted in (("chosen", True), ("rejected", False))
    ])
    same = F.zip_with("chosen", "rejected", lambda a, b: F.coalesce((a["role"] == b["role"]) & (a["text"] == b["text"]), F.lit(False)))
    first_other = F.array_position(same, False)
    shared = F.when(first_other > 0, first_other - 1).otherwise(F.size(same)).cast("int")
    return (
        sides.withColumn("n_prompt_turns", shared)
        .select(
            "pair_id",
            "n_prompt_turns",
            _rendered(F.slice("chosen", F.lit(1), F.col("n_prompt_turns"))).alias("prompt"),
            *[
                _segments(F.slice(side, F.col("n_prompt_turns") + 1, F.size(side))).alias(side)
                for side in ("chosen", "rejected")
            ],
        )
        .withColumn("usable", F.exists("chosen", lambda s: s["trained"]) & F.exists("rejected", lambda s: s["trained"]))
    )
