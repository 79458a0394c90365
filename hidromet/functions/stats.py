"""Correlation that is NULL where it is undefined, and exact sums for tests of uniqueness."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def cross_moment(a: Column, b: Column, n: Column) -> Column:
    """Aggregate: ``n * sum(ab) - sum(a) * sum(b)``, exact; NULL on overflow."""
    return F.try_subtract(
        F.try_multiply(n, F.try_sum(F.try_multiply(a, b))),
        F.try_multiply(F.try_sum(a), F.try_sum(b)),
    )


def guarded_pearson(y: Column, x: Column) -> Column:
    """Aggregate: Pearson correlation of ``y`` and ``x`` over rows where both are non-NULL.

    NULL for fewer than two pairs or when either side is constant, which its
    least and largest values tell exactly.  Spark's ``corr`` would divide by
    zero on constant input under ANSI mode.  Rounded to 12 digits, since the last
    ones depend on the order in which partial results are merged.
    """
    y, x = y.cast("double"), x.cast("double")
    both = y.isNotNull() & x.isNotNull()
    yy, xx = F.when(both, y), F.when(both, x)
    varying = (F.min(yy) < F.max(yy)) & (F.min(xx) < F.max(xx))
    r = F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))
    return F.when(varying, F.round(r, 12))
