"""Two-month billing periods.

A period is the pair ``(anio, bimestre)``: bimester 1 is January-February and
6 is November-December.  Periods are always derived from a date; the year and
bimester a source writes beside its date are not trusted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bimester(date: Column) -> Column:
    """Bimester 1..6 of a date: ``(month + 1) div 2``."""
    return ((F.month(date) + F.lit(1)) / F.lit(2)).cast("int")


def with_period(df: DataFrame, date_col: str, year: str = "anio", bim: str = "bimestre") -> DataFrame:
    """Add the period of ``date_col`` as ``year`` and ``bim`` integer columns."""
    d = F.col(date_col)
    return df.withColumn(year, F.year(d)).withColumn(bim, bimester(d))


def filter_period(df: DataFrame, b: int | None, bim: str = "bimestre") -> DataFrame:
    """Keep one bimester across all years; ``None`` or ``0`` keeps every period.

    A bimester outside 1..6 simply matches no row.  The predicate is on a
    grouping key, so Catalyst pushes it below the aggregation that made it.
    """
    if not b:
        return df
    return df.where(F.col(bim) == F.lit(int(b)))
