"""Exact decimal rounding of integer ratios.

Reports publish averages and percentages rounded half away from zero.  Rounding a
double (``round(sum / count, 1)``) disagrees with exact decimal arithmetic on a
few values per thousand, so every ratio is rounded from its integer numerator and
denominator instead::

    round(n / d, k) = sign(n) * ((2 * |n| * 10^k + d) div (2 * d)) / 10^k

The arithmetic runs in ``decimal(38,0)`` so large sums cannot overflow, and
``div`` is exact integer division.  The helpers take and build SQL expression
text: one parsed expression is far cheaper to hand to the JVM than a tree of
Python Column calls, and Catalyst sees the same expression either way.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded_quotient_sql(num: str, den: str, places: int = 0) -> str:
    """SQL text: ``num / den`` rounded half away from zero to ``places``
    decimals, as a bigint count of ``10^-places`` units.  NULL when either side
    is NULL or the denominator is zero; the denominator must not be negative."""
    scale = 10**places
    n = f"CAST(({num}) AS DECIMAL(38,0))"
    d = f"CAST(({den}) AS DECIMAL(38,0))"
    return f"(CASE WHEN {n} < 0 THEN -1 ELSE 1 END * ((abs({n}) * {2 * scale} + {d}) div (nullif({d}, 0) * 2)))"


def round_ratio_sql(num: str, den: str, places: int) -> str:
    """SQL text: ``num / den`` rounded half away from zero to ``places`` decimals, as a double."""
    return f"(CAST({rounded_quotient_sql(num, den, places)} AS DOUBLE) / {float(10**places)})"


def round_ratio(num: str, den: str, places: int) -> Column:
    """``num / den`` (SQL expressions) rounded half away from zero to ``places`` decimals, as a double."""
    return F.expr(round_ratio_sql(num, den, places))


def round_ratio_long(num: str, den: str) -> Column:
    """``num / den`` (SQL expressions) rounded half away from zero to an integer, as a bigint."""
    return F.expr(f"CAST({rounded_quotient_sql(num, den, 0)} AS BIGINT)")
