"""Exact medians from value counts.

Rows are first counted per value, which folds them inside each task.  The median then
follows from running positions over a group's distinct values, so no task ever sorts the
rows of a large group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_positions(counts: DataFrame, keys: list[str], value: str, count: str) -> DataFrame:
    """``counts``, one row per group and value, with ``_upto`` and ``_total``: rows up to this value and in the group."""
    group = Window.partitionBy(*keys)
    upto = F.sum(count).over(group.orderBy(value).rowsBetween(Window.unboundedPreceding, 0))
    return counts.withColumns({"_upto": upto, "_total": F.sum(count).over(group)})


def median_of(value: str, count: str) -> Column:
    """Aggregate over :func:`with_positions`: the middle value, or the mean of the two middle ones; NULL without rows."""
    holds = lambda place: (F.col("_upto") >= place) & (F.col("_upto") - F.col(count) < place)
    middle = [holds(F.floor((F.col("_total") + 1) / 2)), holds(F.floor(F.col("_total") / 2) + 1)]
    return (F.sum(sum(F.when(m, F.col(value)).otherwise(0) for m in middle)) / 2).cast("double")
