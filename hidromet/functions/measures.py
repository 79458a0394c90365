"""Exact decimal measures.

Consumption totals and means are decimals, rounded half away from zero to two
places.  Spark's ``round`` on a decimal is exact, so sums need nothing more.
A mean is harder: ``avg`` divides to a fixed scale and rounds, and rounding
that result to cents rounds twice.  ``exact_rounded_mean`` instead decides the
last digit from the exact sum and count with integer-valued decimal
arithmetic, all inside whole-stage codegen.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded_sum(col: Column | str, places: int = 2) -> Column:
    """``round(sum(col), places)``, exact for decimal input (half away from zero)."""
    return F.round(F.sum(col), places)


def exact_rounded_mean(total: Column, count: Column, scale: int, places: int = 2) -> Column:
    """Round ``total / count`` half away from zero to ``places`` digits, exactly.

    ``total`` is a decimal sum with ``scale`` fraction digits and ``count`` the
    number of values it adds up.  With ``q = floor(|total| * 10^places / n)``,
    an exact integral division, the mean rounds up exactly when
    ``2 * |total| * 10^places >= (2q + 1) * n``.  The result is a
    ``decimal(p, places)``; it is NULL when ``count`` is 0 or NULL.

    Sums must keep fewer than 20 integer digits, far beyond any real
    consumption or temperature total; past that ANSI mode raises an overflow
    instead of returning a wrong value.
    """
    unit = 10**places
    mag = F.abs(total).cast(f"decimal({min(38, scale + 20)},{scale})")
    n = count.cast("decimal(20,0)")
    q = F.call_function("div", mag * F.lit(unit), n)
    # Both sides get one explicit type: left to itself, Spark widens a
    # decimal(34,10) against a decimal(38,0) by dropping the fraction.
    exact = f"decimal(38,{scale})"
    twice = (mag * F.lit(2 * unit)).cast(exact)
    bound = ((q.cast("decimal(20,0)") * F.lit(2) + F.lit(1)) * n).cast(exact)
    up = twice >= bound
    digits = q + F.when(up, F.lit(1)).otherwise(F.lit(0))
    magnitude = digits.cast("decimal(20,0)") * F.lit(Decimal(1).scaleb(-places))
    signed = F.when(total < 0, -magnitude).otherwise(magnitude)
    return F.when((count > 0) & total.isNotNull(), signed)


def exact_mean(col: Column | str, scale: int, places: int = 2) -> Column:
    """Aggregate: the exact mean of the non-NULL values of ``col``, rounded."""
    c = F.col(col) if isinstance(col, str) else col
    return exact_rounded_mean(F.sum(c), F.count(c), scale, places)
