"""Integer arithmetic with the semantics the reports are defined in.

Money and counts are whole numbers.  Integer division truncates toward zero
(``7 / 2 = 3`` and ``-7 / 2 = -3``), a mean of integers is truncated the same
way, and a zero divisor yields NULL instead of failing the whole job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def idiv(numerator: Column | str, denominator: Column | str) -> Column:
    """Integer division truncated toward zero; NULL when the divisor is 0 or NULL."""
    return F.call_function("div", _col(numerator), F.nullif(_col(denominator), F.lit(0))).cast("bigint")


def iavg(values: Column | str) -> Column:
    """Aggregate: mean of the non-null values, truncated toward zero to a bigint.

    Works as a grouped aggregate and over a window (``iavg(c).over(w)`` is not
    possible, so window callers use :func:`idiv` on ``sum`` and ``count``).
    NULL when there is no non-null value.
    """
    v = _col(values)
    return idiv(F.sum(v), F.count(v))


def rounded_ratio(numerator: Column | str, denominator: Column | str, digits: int) -> Column:
    """``numerator / denominator`` rounded half away from zero, scaled by ``10**digits``.

    The result is the exact signed integer ``round(n / d * 10**digits)`` computed
    in 38-digit decimals, so no binary floating point rounding can move a value
    across a .5 boundary.  NULL when either side is NULL or the divisor is 0.
    """
    n = _col(numerator).cast("decimal(38,0)")
    d = _col(denominator).cast("decimal(38,0)")
    scale = F.lit(10**digits).cast("decimal(38,0)")
    two = F.lit(2).cast("decimal(38,0)")
    magnitude = F.call_function("div", two * F.abs(n) * scale + F.abs(d), F.nullif(two * F.abs(d), F.lit(0)))
    negative = (n < 0) != (d < 0)
    return F.when(negative, -magnitude).otherwise(magnitude).cast("bigint")
