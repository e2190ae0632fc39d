"""Clean-up of label columns delivered with Windows line ends.

A value that contains a carriage return loses every ``\\r`` and then its
leading and trailing spaces.  Values without ``\\r`` are left exactly as they
are, so ``' email '`` and ``'Email'`` survive: the rule fixes transport damage,
not spelling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CR = "\r"


def has_carriage_return(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.contains(CR)


def clean_label(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    stripped = F.btrim(F.replace(c, F.lit(CR), F.lit("")), F.lit(" "))
    return F.when(c.contains(CR), stripped).otherwise(c)


def clean_labels(df: DataFrame, columns) -> DataFrame:
    """Apply :func:`clean_label` to ``columns``; all other columns and the row count stay."""
    columns = [c for c in columns if c in df.columns]
    if not columns:
        return df
    return df.withColumns({c: clean_label(c) for c in columns})
