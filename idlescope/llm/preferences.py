"""Preference pairs formatted for training: one prompt and two completions.

The prompt is the longest run of first turns that the chosen and the rejected
conversation share, rendered once. What follows in each is its completion, cut
into segments that say whether a loss applies: only to what the assistant says.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEADER, FOOTER = "<|{}|>\n", "\n<|end|>\n"


def _turns(conversation: str) -> Column:
    """Turns in order, with a null role or text written as empty."""
    ordered = F.array_sort(F.filter(F.coalesce(conversation, F.array()), lambda t: t.isNotNull()))
    return F.transform(ordered, lambda t: F.struct(F.coalesce(t["role"], F.lit("")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text")))


def _header(turn: Column) -> Column:
    before, after = HEADER.split("{}")
    return F.concat(F.lit(before), turn["role"], F.lit(after))


def _render(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_header(t), t["text"], F.lit(FOOTER))), "")


def _segments(turns: Column) -> Column:
    """(text, trained) in order; the assistant's end mark is trained too, so that it learns to stop."""
    return F.flatten(F.transform(turns, lambda t: F.array(
        F.struct(_header(t).alias("text"), F.lit(False).alias("trained")),
        F.struct(F.concat(t["text"], F.lit(FOOTER)).alias("text"), (t["role"] == "assistant").alias("trained")))))


def format_preferences(pairs: DataFrame) -> DataFrame:
    """One row per pair: pair_id, prompt_turns, prompt, and for chosen and rejected the text and its masked segments.

    `pairs` has pair_id, chosen and rejected; a conversation is an array of
    (turn, role, text). Turns are ordered by their number, then role and text.
    A null conversation counts as empty, a null role or text as an empty one.
    Equal conversations give empty completions, and conversations that differ
    from the start an empty prompt. Repeated rows are each returned, other
    columns are ignored, and an empty table gives no rows.
    """
    turns = pairs.select("pair_id", _turns("chosen").alias("chosen"), _turns("rejected").alias("rejected"))
    places = F.sequence(F.lit(1), F.least(F.size("chosen"), F.size("rejected")) + 1)
    differing = F.filter(places, lambda i: ~F.coalesce(F.get("chosen", i - 1) == F.get("rejected", i - 1), F.lit(False)))
    turns = turns.withColumn("prompt_turns", F.element_at(differing, 1) - 1)

    def rest(side: str) -> Column:
        return F.slice(side, F.col("prompt_turns") + 1, F.greatest(F.size(side) - F.col("prompt_turns"), F.lit(0)))

    return turns.select(
        "pair_id", "prompt_turns", _render(F.slice("chosen", F.lit(1), F.col("prompt_turns"))).alias("prompt"),
        _render(rest("chosen")).alias("chosen"), _segments(rest("chosen")).alias("chosen_segments"),
        _render(rest("rejected")).alias("rejected"), _segments(rest("rejected")).alias("rejected_segments"))
