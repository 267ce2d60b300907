"""Exact ratios rounded half away from zero.

Reports round ratios to two places. Dividing decimals and rounding the quotient
rounds twice (once at the quotient's scale, once to two places), which can move a
result by a cent. These helpers instead scale numerator and denominator to whole
numbers and do a single integer division, so ``round(a / b, 2)`` is exact for any
counts or money amounts with cents.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHOLE = "decimal(38,2)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_ratio(num, den, times: int = 1, places: int = 2) -> Column:
    """``round(times * num / den, places)`` as a double, half away from zero.

    ``num`` and ``den`` may be integers or decimals with at most two places. The
    result is NULL when ``den`` is 0 or NULL, or when ``num`` is NULL.
    """
    n = _col(num).cast(_WHOLE) * F.lit(100)
    d = _col(den).cast(_WHOLE) * F.lit(100)
    scale = times * 10**places
    # round(|n| * scale / |d|) = floor((2 * |n| * scale + |d|) / (2 * |d|)); the floor is
    # taken exactly by subtracting the remainder before dividing.
    x = F.abs(n) * F.lit(2 * scale) + F.abs(d)
    y = F.abs(d) * F.lit(2)
    q = ((x - x % y) / y).cast("decimal(38,0)")
    magnitude = q.cast("double") / F.lit(float(10**places))
    negative = (n < 0) != (d < 0)
    value = F.when(negative & (q > 0), -magnitude).otherwise(magnitude)
    return F.when((d != 0) & n.isNotNull(), value)


def pct(num, den, places: int = 2) -> Column:
    """``100 * num / den`` rounded half away from zero; NULL on a 0 or NULL divisor."""
    return exact_ratio(num, den, times=100, places=places)
