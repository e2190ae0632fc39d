"""Telling early which rows can match a list of keys.

A list too long to broadcast makes a join shuffle the whole table, even where few of its
rows match.  Here each key of the list sets one bit of a fixed number of them, and only those
bits are broadcast.  A row whose bit is not set has none of the keys.  A set bit proves
nothing, as keys share bits, so the other rows still need the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kept as 64-bit words, at most two million of them. Longer lists only let more rows through.
BITS = 1 << 27


def _word_and_bit(key: Column) -> tuple[Column, Column]:
    place = F.pmod(F.xxhash64(key.cast("string")), F.lit(BITS))
    return F.shiftright(place, 6), (place % 64).cast("int")


def mark_possible_matches(rows: DataFrame, column: str, keys: DataFrame, mark: str) -> DataFrame:
    """``rows`` with the boolean ``mark``: false only where no row of ``keys`` (one column) equals ``column``, NULL matching NULL."""
    word, bit = _word_and_bit(F.col(keys.columns[0]))
    one = F.lit(1).cast("bigint")
    bits = keys.groupBy(word.alias("_word")).agg(F.bit_or(F.call_function("shiftleft", one, bit)).alias("_bits"))
    word, bit = _word_and_bit(F.col(column))
    marked = rows.join(F.broadcast(bits), word == F.col("_word"), "left")
    return marked.withColumn(mark, F.coalesce(F.getbit("_bits", bit) == 1, F.lit(False))).drop("_word", "_bits")
