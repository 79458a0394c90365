"""Period reports: consumption and weather per two-month period, borough and class.

Two measures recur:

* **per record** (``measures``): ``total_agua = round(sum(consumo_total), 2)``
  and ``consumo_promedio`` = the exact mean of the non-NULL ``consumo_prom``,
  rounded half away from zero to 2 places.
* **per period** (``rollup``): the same two outputs computed from the already
  rounded per-period results: the sum of the period totals and the unweighted
  mean of the period averages.  The dashboard reports this one.

Reports keep decimals until ``as_report`` turns them into doubles, so a
rollup of rounded values adds exact cents.  Every report aggregates before it
joins: consumption and weather meet only as per-period rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hidromet.functions.measures import exact_mean, exact_rounded_mean
from hidromet.functions.periods import filter_period
from hidromet.functions.stats import guarded_pearson

PERIOD = ["anio", "bimestre"]

# Inclusive thresholds of a hot day (daily maximum) and a cold day (daily
# minimum), in degrees Celsius.
HOT_DAY_MIN_C = 28
COLD_DAY_MAX_C = 10


def measures():
    """Per-record measures over fact rows, as decimals."""
    return [
        F.round(F.sum("consumo_total"), 2).alias("total_agua"),
        exact_mean("consumo_prom", scale=10).alias("consumo_promedio"),
    ]


def consumption_by(facts: DataFrame, keys: list[str], count: bool = True) -> DataFrame:
    """Per-record measures per ``keys``, with ``registros`` = fact rows when ``count``."""
    aggs = measures() + ([F.count(F.lit(1)).alias("registros")] if count else [])
    return facts.groupBy(*keys).agg(*aggs)


def record_sums(facts: DataFrame, keys: list[str]) -> DataFrame:
    """Additive per-record sums per ``keys``: exact decimal sums and counts.

    Coarser groupings roll these up without losing exactness
    (``measures_from_sums``), so one pass over the records serves several
    report grains.
    """
    return facts.groupBy(*keys).agg(
        F.sum("consumo_total").alias("suma_total"),
        F.sum("consumo_prom").alias("suma_prom"),
        F.count("consumo_prom").alias("n_prom"),
        F.count(F.lit(1)).alias("registros"),
    )


def measures_from_sums(sums: DataFrame, keys: list[str], count: bool = True) -> DataFrame:
    """The per-record measures per ``keys`` from finer ``record_sums`` rows; equal to ``consumption_by``."""
    aggs = [
        F.round(F.sum("suma_total"), 2).alias("total_agua"),
        exact_rounded_mean(F.sum("suma_prom"), F.sum("n_prom"), scale=10).alias("consumo_promedio"),
    ]
    if count:
        aggs.append(F.sum("registros").cast("long").alias("registros"))
    return sums.groupBy(*keys).agg(*aggs)


def rollup(period_rows: DataFrame, keys: list[str], count: bool = True) -> DataFrame:
    """Per-period measures per ``keys``: sum of period totals, unweighted mean of period averages."""
    aggs = [
        F.round(F.sum("total_agua"), 2).alias("total_agua"),
        exact_mean("consumo_promedio", scale=2).alias("consumo_promedio"),
    ]
    if count:
        aggs.append(F.sum("registros").cast("long").alias("registros"))
    return period_rows.groupBy(*keys).agg(*aggs)


def weather_by_period(days: DataFrame, hot: float = HOT_DAY_MIN_C, cold: float = COLD_DAY_MAX_C) -> DataFrame:
    """Per period: mean of daily means, hot and cold day counts, total rain.

    Days weigh equally whatever their number of readings; a day may be both
    hot and cold.
    """
    return days.groupBy(*PERIOD).agg(
        exact_mean("temp_promedio", scale=14).alias("temp_promedio"),
        F.count_if(F.col("temp_maxima") >= F.lit(hot)).alias("dias_ola_calor"),
        F.count_if(F.col("temp_minima") <= F.lit(cold)).alias("dias_frio"),
        F.round(F.sum("lluvia_total"), 2).alias("total_lluvia"),
    )


def weather_summary(days: DataFrame) -> DataFrame:
    """Per period: mean daily temperature, extreme temperatures and rain, each rounded to 2."""
    return days.groupBy(*PERIOD).agg(
        exact_mean("temp_promedio", scale=14).alias("temp_promedio"),
        F.round(F.max("temp_maxima"), 2).alias("temp_maxima_periodo"),
        F.round(F.min("temp_minima"), 2).alias("temp_minima_periodo"),
        F.round(F.sum("lluvia_total"), 2).alias("lluvia_total"),
    )


def consumption_weather(facts: DataFrame, days: DataFrame) -> DataFrame:
    """Consumption beside weather per period; a period missing on either side is absent.

    Both sides are aggregated first, so the join sees one row per period on
    each side.  The weather side has at most six rows per calendar year, a
    bound that holds by construction, so it is broadcast.
    """
    return join_period_sides(consumption_by(facts, PERIOD, count=False), weather_by_period(days))


def join_period_sides(water: DataFrame, weather: DataFrame) -> DataFrame:
    """Per-period consumption beside per-period weather; periods on one side only are absent."""
    return water.join(F.broadcast(weather), PERIOD, "inner").select(
        "anio",
        "bimestre",
        "total_agua",
        "consumo_promedio",
        "temp_promedio",
        "dias_ola_calor",
        "dias_frio",
        "total_lluvia",
    )


def correlations(period_report: DataFrame) -> list:
    """Aggregates: Pearson correlation of the rounded period totals with temperature and with rain."""
    y = F.col("total_agua")
    return [
        guarded_pearson(y, F.col("temp_promedio")).alias("correlacion_consumo_temperatura"),
        guarded_pearson(y, F.col("total_lluvia")).alias("correlacion_consumo_lluvia"),
    ]


def weather_correlation(period_report: DataFrame, b: int | None = None) -> DataFrame:
    """One row of the two correlations across the kept periods."""
    kept = filter_period(period_report, b)
    return kept.agg(*correlations(kept))


def kpi_aggregates(period_report: DataFrame) -> list:
    return [
        F.round(F.sum("total_agua"), 2).alias("consumo_total"),
        exact_mean("consumo_promedio", scale=2).alias("consumo_promedio"),
        F.count(F.lit(1)).alias("bimestres"),
    ] + correlations(period_report)


def kpis(period_report: DataFrame, b: int | None = None) -> DataFrame:
    """Headline indicators over the kept periods; with none, ``bimestres`` is 0 and the rest NULL."""
    kept = filter_period(period_report, b)
    return kept.agg(*kpi_aggregates(kept))


def filters_of_period(df: DataFrame) -> DataFrame:
    """Each period row twice: under filter 0 (every period) and under its own bimester."""
    return df.withColumn("filtro", F.explode(F.array(F.lit(0), F.col("bimestre").cast("int"))))


def filter_spine(df: DataFrame) -> DataFrame:
    """The dashboard's seven filters 0..6 as ``filtro`` rows."""
    return df.sparkSession.range(0, 7).select(F.col("id").cast("int").alias("filtro"))


def kpis_by_filter(period_report: DataFrame) -> DataFrame:
    """The indicators for filter 0 and each bimester 1..6, in one aggregation."""
    per = filters_of_period(period_report).groupBy("filtro").agg(*kpi_aggregates(period_report))
    spine = filter_spine(period_report)
    joined = spine.join(per, "filtro", "left")
    return joined.select(
        "filtro",
        "consumo_total",
        "consumo_promedio",
        F.coalesce(F.col("bimestres"), F.lit(0)).cast("long").alias("bimestres"),
        "correlacion_consumo_temperatura",
        "correlacion_consumo_lluvia",
    )


def as_report(df: DataFrame) -> DataFrame:
    """Decimals to doubles, the type every report returns."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.DecimalType):
            c = c.cast("double")
        cols.append(c.alias(f.name))
    return df.select(*cols)


def series_label() -> F.Column:
    """Dashboard label of a period, such as ``2019 B1``."""
    return F.concat(F.col("anio").cast("string"), F.lit(" B"), F.col("bimestre").cast("string"))

