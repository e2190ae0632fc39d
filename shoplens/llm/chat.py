"""Chat examples from conversation logs in which each save repeats all turns so far.

A conversation saved after every reply appears once per save, each time as a prefix
of the next.  Only the longest is wanted.  Every turn gets a hash of its number, role
and text, and the sum of these up to a turn identifies that prefix in any log.
Conversations whose full sum is an inner prefix of another are dropped by an
anti-join; of equal conversations the smallest id stays.  The rest are rendered turn
by turn.

Sums over ranges of ``turns_per_part`` turn numbers come first, then those inside a
range, and turns are rendered range by range before a conversation's ranges are joined.
So no task sorts all turns of a very long log.

Roles and texts cannot pass for the markers between turns: where they hold the opening
of a marker, a backslash breaks it up.  Taking one backslash out again restores them.

Repeated rows count once.  Turns with equal numbers are sorted by role and text.  A
NULL turn comes first, NULL roles and texts are empty, and a NULL conversation id is
a conversation of its own.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.texts import NO_ID, broadcast_if_small, id_or_none, settled

SUMS = ("p", "q", "n")


def _turns(log: DataFrame, turns_per_part: int) -> DataFrame:
    turn = F.coalesce(F.col("turn").cast("long"), F.lit(-1))
    return log.select(
        F.coalesce(F.col("conv_id").cast("long"), F.lit(NO_ID)).alias("id"),
        turn.alias("turn"),
        F.greatest(F.floor(turn / turns_per_part), F.lit(0)).cast("int").alias("part"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """(id, part, copies) of every part of the conversations that no longer one contains."""
    mark = lambda seed: F.xxhash64(F.lit(seed), "turn", "role", "text")
    rows = turns.select("id", "part", "turn", mark(1).alias("p"), mark(2).alias("q")).distinct()
    sums = [F.sum(F.col(c).cast("decimal(30,0)")).alias(c) for c in ("p", "q")]
    each = settled(rows.groupBy("id", "part", "turn").agg(*sums, F.count("*").alias("n")))
    parts = settled(each.groupBy("id", "part").agg(*(F.sum(c).alias(c) for c in SUMS), F.max("turn").alias("last")))
    earlier = Window.partitionBy("id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.select("id", "part", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}0") for c in SUMS))
    whole = settled(parts.groupBy("id").agg(*(F.sum(c).alias(c) for c in SUMS), F.max("last").alias("last")))
    up_to = Window.partitionBy("id", "part").orderBy("turn")
    prefixes = each.join(before, ["id", "part"]).withColumns({c: F.sum(c).over(up_to) + F.col(f"{c}0") for c in SUMS})
    inner = prefixes.join(whole.select("id", "last"), "id").where("turn < last").select(*SUMS).distinct()
    longest = whole.groupBy(*SUMS).agg(F.min("id").alias("id"), F.count("*").alias("copies")).join(inner, list(SUMS), "left_anti")
    return parts.select("id", "part").join(longest.select("id", "copies"), "id")


def escaped(text: Column, marker: str) -> Column:
    """``text`` with a backslash after the first character of each ``marker``, and one more where some are already."""
    first, rest = (re.escape(part) for part in (marker[:1], marker[1:]))
    return F.regexp_replace(text, rf"{first}(?=\\*+{rest})", r"$0\\") if marker else text


def chat_examples(log: DataFrame, opening: str = "<|{role}|>\n", closing: str = "\n<|end|>\n", marker: str = "<|", turns_per_part: int = 1000) -> DataFrame:
    """(conv_id, n_turns, copies, text): one rendered conversation per row; ``copies`` counts equal logs.

    ``marker`` is how the template's markers open.
    """
    turns = _turns(log, turns_per_part)
    kept = broadcast_if_small(settled(maximal_conversations(turns)), F.lit(32))
    before, after = opening.split("{role}")
    text = F.concat(F.lit(before), escaped(F.col("role"), marker), F.lit(after), escaped(F.col("text"), marker), F.lit(closing))
    rendered = turns.distinct().join(kept, ["id", "part"]).select("id", "copies", "part", "turn", "role", F.col("text").alias("said"), text.alias("text"))
    joined = lambda rows: F.array_join(F.transform(F.sort_array(rows), lambda r: r["text"]), "")
    parts = rendered.groupBy("id", "copies", "part").agg(F.count("*").alias("n"), joined(F.collect_list(F.struct("turn", "role", "said", "text"))).alias("text"))
    whole = parts.groupBy("id", "copies").agg(F.sum("n").cast("int").alias("n_turns"), joined(F.collect_list(F.struct("part", "text"))).alias("text"))
    return whole.select(id_or_none().alias("conv_id"), "n_turns", "copies", "text")
