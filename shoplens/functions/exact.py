"""Exact ratios rounded half away from zero.

Every percentage and mean in the reports is a quotient of two exact values,
counts or money sums, rounded once to a fixed number of decimals.  Dividing
doubles, or decimals with a fixed quotient scale, can land on the wrong side
of a rounding boundary, so the quotient here is an integer division
(``div``) on decimal(38, 0) operands:

    round_half_up(N / D, n) = (2 * N * 10^n + D) div (2 * D) / 10^n

for N, D >= 0, with the sign put back afterwards.  The whole expression runs
in the JVM as ordinary Catalyst arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_WHOLE = T.DecimalType(38, 0)


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _unscaled(c: Column, scale: int) -> Column:
    """The value times 10^scale as a whole decimal; exact for values of that scale."""
    if scale == 0:
        return c.cast(_WHOLE)
    return (c.cast(T.DecimalType(38, scale)) * F.lit(10**scale)).cast(_WHOLE)


def _signed_whole(num: Column, den: Column, digits: int, factor: int, num_scale: int, den_scale: int) -> Column:
    n = _unscaled(num, num_scale) * F.lit(factor * 10**den_scale)
    d = _unscaled(den, den_scale) * F.lit(10**num_scale)
    d = F.nullif(d, F.lit(0).cast(_WHOLE))
    an, ad = F.abs(n), F.abs(d)
    whole = _div((an * F.lit(2 * 10**digits) + ad).cast(_WHOLE), (ad * F.lit(2)).cast(_WHOLE))
    return F.when((n < 0) != (d < 0), -whole).otherwise(whole)


def rounded_quotient_decimal(
    num: Column | str,
    den: Column | str,
    digits: int,
    *,
    factor: int = 1,
    num_scale: int = 0,
    den_scale: int = 0,
) -> Column:
    """Like :func:`rounded_quotient` but as ``decimal(38, digits)``, so text shows trailing zeros."""
    whole = _signed_whole(_as_col(num), _as_col(den), digits, factor, num_scale, den_scale)
    return (whole.cast(_WHOLE) / F.lit(10**digits)).cast(T.DecimalType(38, digits))


def rounded_quotient(
    num: Column | str,
    den: Column | str,
    digits: int,
    *,
    factor: int = 1,
    num_scale: int = 0,
    den_scale: int = 0,
) -> Column:
    """``factor * num / den`` rounded half away from zero to ``digits`` decimals, as a double.

    ``num_scale`` and ``den_scale`` are the decimal scales of the inputs (2 for
    money, 0 for counts).  NULL when either side is NULL or ``den`` is 0.
    """
    whole = _signed_whole(_as_col(num), _as_col(den), digits, factor, num_scale, den_scale)
    return whole.cast("double") / F.lit(float(10**digits))


def _div(a: Column, b: Column) -> Column:
    """Integer division of whole decimals (SQL ``div``); result is bigint."""
    return F.call_function("div", a, b)


def pct(num: Column | str, den: Column | str, digits: int, *, num_scale: int = 0, den_scale: int = 0) -> Column:
    """100 × num / den, exact, rounded half away from zero."""
    return rounded_quotient(num, den, digits, factor=100, num_scale=num_scale, den_scale=den_scale)


def mean(total: Column | str, count: Column | str, digits: int = 2, *, total_scale: int = 2) -> Column:
    """total / count, exact, rounded half away from zero (money means by default)."""
    return rounded_quotient(total, count, digits, num_scale=total_scale)


def money(value: Column | str, digits: int = 2) -> Column:
    """A money amount rounded half away from zero to ``digits`` decimals, as a double."""
    return F.round(_as_col(value), digits).cast("double")
