"""Approximate aggregates and least-squares fits over aggregated reports.

Approximations are Spark's mergeable sketches (HyperLogLog++ for distinct
counts, the Greenwald-Khanna summary for quantiles), so a borough holding a
third of all records is summarised on the map side and merged, never
gathered into one task.  The fits use population covariances, computed by
Spark's numerically stable one-pass aggregates, and solve the normal
equations in closed form: one aggregation, no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hidromet.functions.stats import cross_moment

# Relative standard deviation of the distinct-count sketch: 1%, so a 5% error
# bound holds at five standard deviations.
DISTINCT_RSD = 0.01

# Rank accuracy of the quantile summary: ranks within n / 10000 of the exact ones.
QUANTILE_ACCURACY = 10_000

# Fraction digits of the predictors that the test for a unique fit looks at.
PREDICTOR_DIGITS = 4


def approx_distinct(df: DataFrame, keys: list[str], col: str, alias: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.approx_count_distinct(col, rsd=DISTINCT_RSD).cast("long").alias(alias))


def approx_quantiles(df: DataFrame, keys: list[str], col: str) -> DataFrame:
    """``p50``, ``p90`` and the value count ``registros`` of ``col`` per ``keys``, NULLs skipped."""
    q = F.percentile_approx(F.col(col), [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(*keys)
        .agg(q.alias("_q"), F.count(F.lit(1)).alias("registros"))
        .select(
            *keys,
            F.col("_q")[0].cast("double").alias("p50"),
            F.col("_q")[1].cast("double").alias("p90"),
            "registros",
        )
    )


def two_predictor_fit(y: Column, x1: Column, x2: Column) -> list[Column]:
    """Aggregates of ``y = b0 + b1 x1 + b2 x2`` by least squares over the given rows.

    Returns ``[b0, b1, b2, r2, n]`` columns; all but ``n`` are NULL when the
    fit is not unique (fewer than three rows, or collinear or constant
    predictors).  That is tested on exact integer sums of the predictors alone.
    ``r2`` is also NULL when ``y`` is constant.
    """
    rows = F.count(F.lit(1))
    a, b = ((x * F.lit(10**PREDICTOR_DIGITS)).cast("decimal(38,0)") for x in (x1, x2))
    n = rows.cast("decimal(38,0)")
    aa, bb, ab = cross_moment(a, a, n), cross_moment(b, b, n), cross_moment(a, b, n)
    unique = (rows >= 3) & (F.try_multiply(aa, bb) > F.try_multiply(ab, ab))
    y, x1, x2 = (c.cast("double") for c in (y, x1, x2))
    c11, c22, c12 = F.var_pop(x1), F.var_pop(x2), F.covar_pop(x1, x2)
    c1y, c2y, cyy = F.covar_pop(x1, y), F.covar_pop(x2, y), F.var_pop(y)
    det = c11 * c22 - c12 * c12
    b1 = F.try_divide(c1y * c22 - c2y * c12, det)
    b2 = F.try_divide(c2y * c11 - c1y * c12, det)
    b0 = F.avg(y) - b1 * F.avg(x1) - b2 * F.avg(x2)
    r2 = F.when(F.min(y) < F.max(y), F.try_divide(b1 * c1y + b2 * c2y, cyy))
    return [F.when(unique, b0), F.when(unique, b1), F.when(unique, b2), F.when(unique, r2), rows.cast("long")]


def consumption_weather_regression(period_report: DataFrame) -> DataFrame:
    """One row: ``total_agua ~ temp_promedio + total_lluvia`` across periods with all three values."""
    rows = period_report.where(
        F.col("total_agua").isNotNull() & F.col("temp_promedio").isNotNull() & F.col("total_lluvia").isNotNull()
    )
    y, x1, x2 = F.col("total_agua"), F.col("temp_promedio"), F.col("total_lluvia")
    b0, b1, b2, r2, n = two_predictor_fit(y, x1, x2)
    return rows.agg(
        b0.alias("intercepto"),
        b1.alias("coef_temperatura"),
        b2.alias("coef_lluvia"),
        r2.alias("r2"),
        n.alias("periodos"),
    )


def period_index(year: Column, bim: Column) -> Column:
    """Consecutive number of a period: six per year."""
    return year * F.lit(6) + bim - F.lit(1)


def forecast_next_period(period_borough: DataFrame, period_weather: DataFrame) -> DataFrame:
    """Next-period consumption per borough from its past periods and the weather.

    Period totals are heavy-tailed (a few records are huge), so the forecast
    level is the median of the borough's past period totals, a mergeable
    quantile sketch that no single huge period can drag; on held-out periods
    it beats both the last value and the mean.  Weather enters as a pooled
    sensitivity: across all boroughs, the relative deviation of a period from
    its borough's level is fitted against the period's deviation from the
    borough's mean temperature.  ``total_ajustado_clima`` applies that
    sensitivity at the next period's expected temperature (the mean that
    bimester had in past years).

    The next period is the one after the latest period with consumption.  Output:
    ``alcaldia, anio, bimestre, total_pronosticado, total_ajustado_clima,
    sensibilidad_temperatura, temp_esperada, periodos``.
    """
    w = period_weather.select("anio", "bimestre", F.col("temp_promedio").cast("double").alias("temp"))
    series = (
        period_borough.where(F.col("total_agua").isNotNull())
        .select("alcaldia", "anio", "bimestre", F.col("total_agua").cast("double").alias("y"))
        .join(w, ["anio", "bimestre"], "left")
        .withColumn("t", period_index(F.col("anio"), F.col("bimestre")))
    )
    levels = series.groupBy("alcaldia").agg(
        F.percentile_approx("y", 0.5, QUANTILE_ACCURACY).alias("nivel"),
        F.avg("temp").alias("temp_media"),
        F.count(F.lit(1)).alias("periodos"),
    )
    dev = series.join(levels.select("alcaldia", "nivel", "temp_media"), "alcaldia").where(
        (F.col("nivel") != 0) & F.col("temp").isNotNull()
    )
    rel = F.col("y") / F.col("nivel") - F.lit(1.0)
    dt = F.col("temp") - F.col("temp_media")
    pooled = dev.agg(
        F.try_divide(F.sum(rel * dt), F.sum(dt * dt)).alias("sensibilidad_temperatura"),
    )
    latest = period_borough.agg(F.max(period_index(F.col("anio"), F.col("bimestre"))).alias("t_ultimo"))
    # Both sides have exactly one row, so broadcasting them is bounded.
    pooled = pooled.withColumn("_one", F.lit(1)).join(F.broadcast(latest.withColumn("_one", F.lit(1))), "_one")
    fits = levels.withColumn("_one", F.lit(1)).join(F.broadcast(pooled), "_one").drop("_one")
    t_next = F.col("t_ultimo") + F.lit(1)
    fits = fits.withColumn("anio", F.floor(t_next / 6).cast("int")).withColumn(
        "bimestre", (t_next - F.floor(t_next / 6) * 6 + 1).cast("int")
    )
    climate = w.groupBy("bimestre").agg(F.avg("temp").alias("temp_esperada"))
    joined = fits.join(F.broadcast(climate), "bimestre", "left")
    adjust = F.lit(1.0) + F.col("sensibilidad_temperatura") * (F.col("temp_esperada") - F.col("temp_media"))
    return joined.select(
        "alcaldia",
        "anio",
        "bimestre",
        F.col("nivel").alias("total_pronosticado"),
        F.coalesce(F.col("nivel") * adjust, F.col("nivel")).alias("total_ajustado_clima"),
        "sensibilidad_temperatura",
        "temp_esperada",
        F.col("periodos").cast("long").alias("periodos"),
    )
