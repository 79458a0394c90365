"""Rankings, top-k lists and leaderboards over aggregated reports.

Every ordering breaks ties by its group keys, ascending, so results never
depend on partitioning.  A descending total puts NULL first, as the
warehouse's SQL does.  Rankings number rows that are already aggregated to one
per borough or class; the numbering window sees that small table only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hidromet.functions.periods import filter_period
from hidromet.operators.reports import filters_of_period, rollup

# Allowed range of the dashboard's top-borough limit.
TOP_LIMIT_MIN = 1
TOP_LIMIT_MAX = 20


def total_order(keys: list[str]) -> list[Column]:
    """``total_agua`` descending with NULL first, then ``keys`` ascending."""
    return [F.col("total_agua").desc_nulls_first()] + [F.col(k).asc() for k in keys]


def numbered(df: DataFrame, name: str, order: list[Column], partition: list[str] | None = None) -> DataFrame:
    """Add ``name``: 1..n in ``order`` (a long), restarting per ``partition``."""
    w = Window.partitionBy(*partition).orderBy(*order) if partition else Window.orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("long"))


def borough_ranking(period_borough: DataFrame, b: int | None = None) -> DataFrame:
    """Boroughs by per-period measures: ``alcaldia, total_agua, consumo_promedio, registros, ranking``."""
    per = rollup(filter_period(period_borough, b), ["alcaldia"])
    ranked = numbered(per, "ranking", total_order(["alcaldia"]))
    return ranked.select("alcaldia", "total_agua", "consumo_promedio", "registros", "ranking").orderBy("ranking")


def borough_ranking_by_filter(period_borough: DataFrame) -> DataFrame:
    """The ranking for filter 0 (all periods) and each bimester 1..6, numbered per filter."""
    per = rollup(filters_of_period(period_borough), ["filtro", "alcaldia"])
    ranked = numbered(per, "ranking", total_order(["alcaldia"]), partition=["filtro"])
    return ranked.select("filtro", "alcaldia", "total_agua", "consumo_promedio", "registros", "ranking")


def clamp_limit(limit: int | None, default: int = 10) -> int:
    value = default if limit is None else int(limit)
    return max(TOP_LIMIT_MIN, min(TOP_LIMIT_MAX, value))


def top_boroughs_rollup(period_borough: DataFrame, limit: int | None = 10, b: int | None = None) -> DataFrame:
    """The first ``limit`` ranked boroughs, limit clamped to 1..20."""
    ranked = borough_ranking(period_borough, b)
    k = clamp_limit(limit)
    return ranked.where(F.col("ranking") <= k).select("alcaldia", "total_agua", "consumo_promedio").orderBy(
        *total_order(["alcaldia"])
    )


def top_n(df: DataFrame, keys: list[str], n: int = 10) -> DataFrame:
    """The first ``n`` rows by total, ties by ``keys``: a top-k, planned as ``TakeOrderedAndProject``."""
    return df.orderBy(*total_order(keys)).limit(n)


def period_leaderboard(view: DataFrame, key: str, limit: int | None = None) -> DataFrame:
    """Rows ordered by period, then total descending (NULL first), then ``key``; numbered ``posicion``.

    The limit, when given, is global, not per period.
    """
    order = [F.col("anio").asc(), F.col("bimestre").asc()] + total_order([key])
    rows = view.orderBy(*order)
    if limit is not None:
        rows = rows.limit(limit)
    ranked = numbered(rows, "posicion", order)
    return ranked.select("posicion", *[c for c in view.columns]).orderBy("posicion")


def borough_extremes(ranking: DataFrame) -> DataFrame:
    """``mayor`` and ``menor`` borough: a NULL total counts as 0; ties to the first rank for the
    highest and the last rank for the lowest.  ``total_agua`` is shown as ranked."""
    row = F.struct("alcaldia", "total_agua", "ranking")
    weight = F.struct(F.coalesce(F.col("total_agua"), F.lit(0)), -F.col("ranking"))
    both = ranking.agg(F.max_by(row, weight).alias("mayor"), F.min_by(row, weight).alias("menor"))
    stacked = both.select(
        F.explode(
            F.array(
                F.struct(F.lit("mayor").alias("extremo"), F.col("mayor").alias("r")),
                F.struct(F.lit("menor").alias("extremo"), F.col("menor").alias("r")),
            )
        ).alias("e")
    )
    return stacked.where(F.col("e.r").isNotNull()).select(
        F.col("e.extremo").alias("extremo"),
        F.col("e.r.alcaldia").alias("alcaldia"),
        F.col("e.r.total_agua").alias("total_agua"),
        F.col("e.r.ranking").alias("ranking"),
    )


def with_share_of_max(ranking: DataFrame) -> DataFrame:
    """Add ``maximo`` = greatest(largest total, 0), as a double, to every ranking row."""
    everything = Window.partitionBy()
    return ranking.withColumn(
        "maximo", F.greatest(F.max(F.col("total_agua").cast("double")).over(everything), F.lit(0.0))
    )


def intensity_class(total: Column, maximo: Column) -> Column:
    """Map class 0..4 of ``total / maximo`` with inclusive lower bounds 0.2, 0.4, 0.6, 0.8.

    NULL for a NULL or zero total or a zero maximum.  Compared as doubles, so a
    share of exactly 0.6 is class 3.
    """
    t = total.cast("double")
    ratio = t / maximo
    valid = t.isNotNull() & (t != 0) & maximo.isNotNull() & (maximo != 0)
    cls = (
        F.when(ratio >= 0.8, 4)
        .when(ratio >= 0.6, 3)
        .when(ratio >= 0.4, 2)
        .when(ratio >= 0.2, 1)
        .otherwise(0)
    )
    return F.when(valid, cls).cast("int")


def intensity_classes(ranking: DataFrame) -> DataFrame:
    """``alcaldia, total_agua, clase, leyenda_min, leyenda_max`` for the map legend."""
    shared = with_share_of_max(ranking)
    return shared.select(
        "alcaldia",
        "total_agua",
        intensity_class(F.col("total_agua"), F.col("maximo")).alias("clase"),
        (F.lit(0.2) * F.col("maximo")).alias("leyenda_min"),
        F.col("maximo").alias("leyenda_max"),
    )


def boroughs_collated(boroughs: DataFrame, locale: str = "es") -> DataFrame:
    """Distinct ``alcaldia`` numbered ``orden`` in the locale's collation order.

    Strings equal under the collation (composed and decomposed accents) follow
    their binary order.
    """
    names = boroughs.select("alcaldia").distinct()
    order = [F.collate(F.col("alcaldia"), locale).asc(), F.col("alcaldia").asc()]
    return numbered(names, "orden", order).select("orden", "alcaldia").orderBy("orden")


__all__ = [
    "borough_extremes",
    "borough_ranking",
    "borough_ranking_by_filter",
    "boroughs_collated",
    "clamp_limit",
    "intensity_class",
    "intensity_classes",
    "period_leaderboard",
    "top_boroughs_rollup",
    "top_n",
    "total_order",
    "with_share_of_max",
]
