"""Period, borough and class reports over the raw tables.

Fact rows are the consumption records with date, borough, neighbourhood and
class all present (repeats count, strings exact); the period comes from the
date.  Days are the calendar dates of the weather readings.  See
``hidromet.operators.reports`` for the two measures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hidromet.functions.measures import exact_mean, rounded_sum
from hidromet.functions.periods import filter_period
from hidromet.operators import hourly, rankings
from hidromet.operators import reports as rep
from hidromet.operators.facts import dropped_consumption, keys_present
from hidromet.plans import inputs
from hidromet.plans.sql import (
    DAY_CTE,
    FACT_CTE,
    PERIOD_REPORT_CTE,
    WEATHER_PERIOD_CTE,
    as_double,
    grouped_cte,
    guarded_corr,
    mean_cents,
    rollup_select,
    total_cents,
)
from hidromet.session import scratch_path

PERIOD = rep.PERIOD


def consumption_weather_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Per period: consumption totals beside temperature, hot days, cold days and rain."""
    return rep.as_report(inputs.period_report(spark, folder)).orderBy(*PERIOD)


CONSUMPTION_WEATHER_BY_PERIOD_SQL = f"""WITH {PERIOD_REPORT_CTE}
SELECT anio, bimestre, {as_double('total_c')} AS total_agua, {as_double('prom_c')} AS consumo_promedio,
       {as_double('temp_c')} AS temp_promedio, dias_ola_calor, dias_frio, {as_double('lluvia_c')} AS total_lluvia
FROM report ORDER BY anio, bimestre"""


def weather_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Per period: mean daily temperature, hot-day and cold-day counts, total rain."""
    return rep.as_report(rep.weather_by_period(inputs.weather_days(spark, folder))).orderBy(*PERIOD)


WEATHER_BY_PERIOD_SQL = f"""WITH {DAY_CTE},
{WEATHER_PERIOD_CTE}
SELECT anio, bimestre, {as_double('temp_c')} AS temp_promedio, dias_ola_calor, dias_frio,
       {as_double('lluvia_c')} AS total_lluvia
FROM weather ORDER BY anio, bimestre"""


def weather_summary_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Per period: mean daily temperature, highest and lowest temperature, total rain."""
    return rep.as_report(rep.weather_summary(inputs.weather_days(spark, folder))).orderBy(*PERIOD)


WEATHER_SUMMARY_BY_PERIOD_SQL = f"""WITH {DAY_CTE},
summary AS (
    SELECT anio, bimestre,
           (CASE WHEN count(t14) = 0 THEN NULL ELSE
              (CASE WHEN sum(t14) >= 0 THEN (2 * sum(t14) + count(t14) * 1000000000000) // (2 * count(t14) * 1000000000000)
               ELSE -((2 * (-sum(t14)) + count(t14) * 1000000000000) // (2 * count(t14) * 1000000000000)) END) END) AS temp_c,
           round(max(temp_maxima), 2) AS tmax, round(min(temp_minima), 2) AS tmin,
           round(sum(lluvia_total), 2) AS lluvia
    FROM day GROUP BY anio, bimestre
)
SELECT anio, bimestre, {as_double('temp_c')} AS temp_promedio, CAST(tmax AS DOUBLE) AS temp_maxima_periodo,
       CAST(tmin AS DOUBLE) AS temp_minima_periodo, CAST(lluvia AS DOUBLE) AS lluvia_total
FROM summary ORDER BY anio, bimestre"""


def consumption_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Per period: total consumption and mean per-record average consumption."""
    facts = inputs.fact_rows(spark, folder)
    return rep.as_report(rep.consumption_by(facts, PERIOD, count=False)).orderBy(*PERIOD)


CONSUMPTION_BY_PERIOD_SQL = f"""WITH {FACT_CTE},
{grouped_cte('g', 'anio, bimestre', count=False)}
SELECT anio, bimestre, {as_double('total_c')} AS total_agua, {as_double('prom_c')} AS consumo_promedio
FROM g ORDER BY anio, bimestre"""


USES = {"domestico": "dom", "no_domestico": "no_dom", "mixto": "mixto"}


def consumption_by_use(spark: SparkSession, folder: str) -> DataFrame:
    """Per period, borough and use: total, mean average consumption and the use's share of the three totals."""
    measures = []
    for use, suffix in USES.items():
        measures.append(rounded_sum(f"consumo_total_{suffix}").alias(f"total_{use}"))
        measures.append(exact_mean(f"consumo_prom_{suffix}", 10).alias(f"prom_{use}"))
    groups = inputs.fact_rows(spark, folder).groupBy(*PERIOD, "alcaldia").agg(*measures)
    whole = sum(F.coalesce(F.col(f"total_{use}"), F.lit(0)) for use in USES).cast("double")
    rows = F.array(*[
        F.struct(
            F.lit(use).alias("uso"),
            F.col(f"total_{use}").cast("double").alias("total_agua"),
            F.col(f"prom_{use}").cast("double").alias("consumo_promedio"),
        )
        for use in USES
    ])
    out = groups.select(*PERIOD, "alcaldia", whole.alias("whole"), F.explode(rows).alias("x")).select(*PERIOD, "alcaldia", "whole", "x.*")
    share = F.when(F.col("whole") != 0, F.col("total_agua") / F.col("whole"))
    return out.withColumn("participacion", share).drop("whole").orderBy(*PERIOD, "alcaldia", "uso")


CONSUMPTION_BY_USE_SQL = "WITH u AS (" + " UNION ALL ".join(
    f"""SELECT year(fecha_referencia)::INT AS anio, ((month(fecha_referencia) + 1) // 2)::INT AS bimestre, alcaldia, '{use}' AS uso,
    {total_cents(f'consumo_total_{suffix}')} AS t, {mean_cents(f'consumo_prom_{suffix}')} AS p
    FROM consumo_crudo WHERE fecha_referencia IS NOT NULL AND alcaldia IS NOT NULL AND colonia IS NOT NULL AND indice_des IS NOT NULL
    GROUP BY ALL"""
    for use, suffix in USES.items()
) + f""")
SELECT anio, bimestre, alcaldia, uso, {as_double('t')}, {as_double('p')},
       t::DOUBLE / nullif(sum(t) OVER (PARTITION BY anio, bimestre, alcaldia), 0)::DOUBLE
FROM u ORDER BY anio, bimestre, alcaldia, uso"""


HOT_DAY = 28
SENSOR_ERROR = 999.9


def heat_wave_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Unbroken runs of hot days, one row each, with their length and highest temperature.

    A day is hot if a reading reaches 28 degrees; the sensor's error value does
    not count.  A day without readings ends a run.
    """
    temperature = F.col("temperatura")
    readings = inputs.weather_staging(spark, folder).where((temperature >= HOT_DAY) & (temperature != F.lit(SENSOR_ERROR).cast("decimal(24,10)")))
    days = readings.where("fecha_hora IS NOT NULL").groupBy(F.to_date("fecha_hora").alias("fecha")).agg(F.max("temperatura").alias("temp"))
    run = F.date_sub("fecha", F.row_number().over(Window.orderBy("fecha")))
    spells = days.withColumn("run", run).groupBy("run").agg(
        F.min("fecha").alias("inicio"),
        F.max("fecha").alias("fin"),
        F.count("*").cast("int").alias("dias"),
        F.max("temp").cast("double").alias("temp_maxima"),
    )
    return spells.drop("run").orderBy("inicio")


HEAT_WAVE_SPELLS_SQL = """WITH d AS (
    SELECT fecha_hora::DATE AS fecha, max(temperatura) AS t FROM clima_crudo
    WHERE fecha_hora IS NOT NULL AND temperatura NOT IN (999.9, -99.9) GROUP BY ALL HAVING t >= 28
), s AS (SELECT fecha AS inicio FROM d WHERE fecha - 1 NOT IN (SELECT fecha FROM d)
), f AS (SELECT inicio, (SELECT min(fecha) FROM d WHERE fecha >= inicio AND fecha + 1 NOT IN (SELECT fecha FROM d)) AS fin FROM s)
SELECT inicio, fin, (fin - inicio + 1)::INT, (SELECT max(t)::DOUBLE FROM d WHERE fecha BETWEEN inicio AND fin) FROM f ORDER BY inicio"""


def consumption_by_borough_period(spark: SparkSession, folder: str) -> DataFrame:
    """Per period and borough: totals, mean average consumption and record count."""
    return rep.as_report(inputs.period_borough(spark, folder)).orderBy(*PERIOD, "alcaldia")


CONSUMPTION_BY_BOROUGH_PERIOD_SQL = f"""WITH {FACT_CTE},
{grouped_cte('g', 'anio, bimestre, alcaldia')}
SELECT anio, bimestre, alcaldia, {as_double('total_c')} AS total_agua, {as_double('prom_c')} AS consumo_promedio,
       registros
FROM g ORDER BY anio, bimestre, alcaldia"""


def consumption_by_dev_index_period(spark: SparkSession, folder: str) -> DataFrame:
    """Per period and development class: totals, mean average consumption and record count."""
    return rep.as_report(inputs.period_dev_index(spark, folder)).orderBy(*PERIOD, "indice_des")


CONSUMPTION_BY_DEV_INDEX_PERIOD_SQL = f"""WITH {FACT_CTE},
{grouped_cte('g', 'anio, bimestre, indice_des')}
SELECT anio, bimestre, indice_des, {as_double('total_c')} AS total_agua, {as_double('prom_c')} AS consumo_promedio,
       registros
FROM g ORDER BY anio, bimestre, indice_des"""


def consumption_by_borough_dev_index(spark: SparkSession, folder: str) -> DataFrame:
    """Per period, borough and class, ordered by period then total (NULL first)."""
    facts = inputs.fact_rows(spark, folder)
    grouped = rep.consumption_by(facts, PERIOD + ["alcaldia", "indice_des"], count=False)
    order = [F.col("anio"), F.col("bimestre")] + rankings.total_order(["alcaldia", "indice_des"])
    return rep.as_report(grouped).orderBy(*order)


CONSUMPTION_BY_BOROUGH_DEV_INDEX_SQL = f"""WITH {FACT_CTE},
{grouped_cte('g', 'anio, bimestre, alcaldia, indice_des', count=False)}
SELECT anio, bimestre, alcaldia, indice_des, {as_double('total_c')} AS total_agua,
       {as_double('prom_c')} AS consumo_promedio
FROM g ORDER BY anio, bimestre, total_c DESC NULLS FIRST, alcaldia, indice_des"""


def dev_index_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per development class over all records, largest total first."""
    grouped = rep.consumption_by(inputs.fact_rows(spark, folder), ["indice_des"], count=False)
    return rep.as_report(grouped).orderBy(*rankings.total_order(["indice_des"]))


DEV_INDEX_TOTALS_SQL = f"""WITH {FACT_CTE},
{grouped_cte('g', 'indice_des', count=False)}
SELECT indice_des, {as_double('total_c')} AS total_agua, {as_double('prom_c')} AS consumo_promedio
FROM g ORDER BY total_c DESC NULLS FIRST, indice_des"""


def dev_index_rollup(spark: SparkSession, folder: str, b: int | None = None) -> DataFrame:
    """Per class: sum of period totals and mean of period averages, optionally one bimester."""
    per = rep.rollup(filter_period(inputs.period_dev_index(spark, folder), b), ["indice_des"], count=False)
    return rep.as_report(per).orderBy(*rankings.total_order(["indice_des"]))


DEV_INDEX_ROLLUP_SQL = f"""WITH {FACT_CTE},
{grouped_cte('g', 'anio, bimestre, indice_des')},
r AS ({rollup_select('indice_des', 'g', count=False)})
SELECT indice_des, {as_double('total_c')} AS total_agua, {as_double('prom_c')} AS consumo_promedio
FROM r ORDER BY total_c DESC NULLS FIRST, indice_des"""


def weather_consumption_correlation(spark: SparkSession, folder: str, b: int | None = None) -> DataFrame:
    """Pearson correlation across periods of total consumption with temperature and with rain."""
    return rep.weather_correlation(inputs.period_report(spark, folder), b)


WEATHER_CONSUMPTION_CORRELATION_SQL = f"""WITH {PERIOD_REPORT_CTE},
d AS (SELECT {as_double('total_c')} AS y, {as_double('temp_c')} AS t, {as_double('lluvia_c')} AS l FROM report)
SELECT {guarded_corr('y', 't')} AS correlacion_consumo_temperatura,
       {guarded_corr('y', 'l')} AS correlacion_consumo_lluvia
FROM d"""


def _kpi_sql(where: str = "") -> str:
    return f"""SELECT {as_double('sum(total_c)')} AS consumo_total,
       {as_double("CASE WHEN count(prom_c) = 0 THEN NULL ELSE (CASE WHEN sum(prom_c) >= 0 THEN (2 * sum(prom_c) + count(prom_c)) // (2 * count(prom_c)) ELSE -((2 * (-sum(prom_c)) + count(prom_c)) // (2 * count(prom_c))) END) END")} AS consumo_promedio,
       count(*) AS bimestres,
       {guarded_corr(as_double('total_c'), as_double('temp_c'))} AS correlacion_consumo_temperatura,
       {guarded_corr(as_double('total_c'), as_double('lluvia_c'))} AS correlacion_consumo_lluvia
FROM report {where}"""


def dashboard_kpis(spark: SparkSession, folder: str, b: int | None = None) -> DataFrame:
    """Headline indicators over the kept periods: totals, period count and both correlations."""
    return rep.as_report(rep.kpis(inputs.period_report(spark, folder), b))


DASHBOARD_KPIS_SQL = f"""WITH {PERIOD_REPORT_CTE}
{_kpi_sql()}"""


def kpis_by_bimester(spark: SparkSession, folder: str) -> DataFrame:
    """The headline indicators for every dashboard filter: 0 (all periods) and bimesters 1..6."""
    return rep.as_report(rep.kpis_by_filter(inputs.period_report(spark, folder))).orderBy("filtro")


KPIS_BY_BIMESTER_SQL = f"""WITH {PERIOD_REPORT_CTE},
filters AS (SELECT CAST(f AS INTEGER) AS filtro FROM range(0, 7) t(f)),
kept AS (
    SELECT f.filtro, r.* FROM filters f JOIN report r ON f.filtro = 0 OR r.bimestre = f.filtro
),
agg AS (
    SELECT filtro,
           {as_double('sum(total_c)')} AS consumo_total,
           {as_double("CASE WHEN count(prom_c) = 0 THEN NULL ELSE (CASE WHEN sum(prom_c) >= 0 THEN (2 * sum(prom_c) + count(prom_c)) // (2 * count(prom_c)) ELSE -((2 * (-sum(prom_c)) + count(prom_c)) // (2 * count(prom_c))) END) END")} AS consumo_promedio,
           count(*) AS bimestres,
           {guarded_corr(as_double('total_c'), as_double('temp_c'))} AS correlacion_consumo_temperatura,
           {guarded_corr(as_double('total_c'), as_double('lluvia_c'))} AS correlacion_consumo_lluvia
    FROM kept GROUP BY filtro
)
SELECT f.filtro, a.consumo_total, a.consumo_promedio, coalesce(a.bimestres, 0) AS bimestres,
       a.correlacion_consumo_temperatura, a.correlacion_consumo_lluvia
FROM filters f LEFT JOIN agg a ON f.filtro = a.filtro ORDER BY f.filtro"""


def period_series(spark: SparkSession, folder: str, b: int | None = None) -> DataFrame:
    """The period report in time order with the dashboard label, such as ``2019 B1``."""
    kept = filter_period(inputs.period_report(spark, folder), b)
    labelled = kept.withColumn("etiqueta", rep.series_label()).select(
        "anio",
        "bimestre",
        "etiqueta",
        "total_agua",
        "consumo_promedio",
        "temp_promedio",
        "dias_ola_calor",
        "dias_frio",
        "total_lluvia",
    )
    return rep.as_report(labelled).orderBy(*PERIOD)


PERIOD_SERIES_SQL = f"""WITH {PERIOD_REPORT_CTE}
SELECT anio, bimestre, CAST(anio AS VARCHAR) || ' B' || CAST(bimestre AS VARCHAR) AS etiqueta,
       {as_double('total_c')} AS total_agua, {as_double('prom_c')} AS consumo_promedio,
       {as_double('temp_c')} AS temp_promedio, dias_ola_calor, dias_frio, {as_double('lluvia_c')} AS total_lluvia
FROM report ORDER BY anio, bimestre"""


def top_boroughs(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The ``n`` boroughs with the largest total over all records (per-record measures)."""
    grouped = rep.consumption_by(inputs.fact_rows(spark, folder), ["alcaldia"], count=False)
    return rep.as_report(rankings.top_n(grouped, ["alcaldia"], n))


TOP_BOROUGHS_SQL = f"""WITH {FACT_CTE},
{grouped_cte('g', 'alcaldia', count=False)}
SELECT alcaldia, {as_double('total_c')} AS total_agua, {as_double('prom_c')} AS consumo_promedio
FROM g ORDER BY total_c DESC NULLS FIRST, alcaldia LIMIT 10"""


def top_borough_periods(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The ``n`` borough-period rows with the largest totals; a borough may repeat."""
    return rep.as_report(rankings.top_n(inputs.period_borough(spark, folder), PERIOD + ["alcaldia"], n))


TOP_BOROUGH_PERIODS_SQL = f"""WITH {FACT_CTE},
{grouped_cte('g', 'anio, bimestre, alcaldia')}
SELECT anio, bimestre, alcaldia, {as_double('total_c')} AS total_agua, {as_double('prom_c')} AS consumo_promedio,
       registros
FROM g ORDER BY total_c DESC NULLS FIRST, anio, bimestre, alcaldia LIMIT 10"""


def period_leaderboard_borough(spark: SparkSession, folder: str, limit: int = 20) -> DataFrame:
    """Borough totals by period then largest total; the first ``limit`` rows overall."""
    board = rankings.period_leaderboard(inputs.period_borough(spark, folder), "alcaldia", limit)
    return rep.as_report(board)


PERIOD_LEADERBOARD_BOROUGH_SQL = f"""WITH {FACT_CTE},
{grouped_cte('g', 'anio, bimestre, alcaldia')}
SELECT CAST(row_number() OVER (ORDER BY anio, bimestre, total_c DESC NULLS FIRST, alcaldia) AS BIGINT) AS posicion,
       anio, bimestre, alcaldia, {as_double('total_c')} AS total_agua, {as_double('prom_c')} AS consumo_promedio,
       registros
FROM g ORDER BY posicion LIMIT 20"""


def period_leaderboard_dev_index(spark: SparkSession, folder: str) -> DataFrame:
    """Class totals for every period, by period then largest total."""
    board = rankings.period_leaderboard(inputs.period_dev_index(spark, folder), "indice_des")
    return rep.as_report(board)


PERIOD_LEADERBOARD_DEV_INDEX_SQL = f"""WITH {FACT_CTE},
{grouped_cte('g', 'anio, bimestre, indice_des')}
SELECT CAST(row_number() OVER (ORDER BY anio, bimestre, total_c DESC NULLS FIRST, indice_des) AS BIGINT) AS posicion,
       anio, bimestre, indice_des, {as_double('total_c')} AS total_agua, {as_double('prom_c')} AS consumo_promedio,
       registros
FROM g ORDER BY posicion"""


def source_period_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose written year or bimester disagrees with their date, counted per combination."""
    staged = inputs.consumption_staging(spark, folder).where(F.col("fecha_referencia").isNotNull())
    d = F.col("fecha_referencia")
    rows = staged.select(
        F.col("anio").alias("anio_fuente"),
        F.col("bimestre").alias("bimestre_fuente"),
        F.year(d).alias("anio_fecha"),
        ((F.month(d) + 1) / 2).cast("int").alias("bimestre_fecha"),
    )
    differs = ~F.col("anio_fuente").eqNullSafe(F.col("anio_fecha")) | ~F.col("bimestre_fuente").eqNullSafe(
        F.col("bimestre_fecha")
    )
    return (
        rows.where(differs)
        .groupBy("anio_fuente", "bimestre_fuente", "anio_fecha", "bimestre_fecha")
        .agg(F.count(F.lit(1)).alias("registros"))
    )


SOURCE_PERIOD_MISMATCH_SQL = """WITH r AS (
    SELECT anio AS anio_fuente, bimestre AS bimestre_fuente,
           CAST(year(fecha_referencia) AS INTEGER) AS anio_fecha,
           CAST((month(fecha_referencia) + 1) // 2 AS INTEGER) AS bimestre_fecha
    FROM consumo_crudo WHERE fecha_referencia IS NOT NULL
)
SELECT anio_fuente, bimestre_fuente, anio_fecha, bimestre_fecha, count(*) AS registros
FROM r
WHERE anio_fuente IS DISTINCT FROM anio_fecha OR bimestre_fuente IS DISTINCT FROM bimestre_fecha
GROUP BY ALL"""


def load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """One row: staging rows = fact rows + quarantined rows, counted in one pass."""
    staged = inputs.consumption_staging(spark, folder)
    return staged.agg(
        F.count(F.lit(1)).alias("filas_staging"),
        F.count_if(keys_present()).alias("filas_hecho"),
        F.count_if(~keys_present()).alias("filas_descartadas"),
    )


LOAD_RECONCILIATION_SQL = """SELECT count(*) AS filas_staging,
       count(*) FILTER (WHERE fecha_referencia IS NOT NULL AND alcaldia IS NOT NULL AND colonia IS NOT NULL AND indice_des IS NOT NULL) AS filas_hecho,
       count(*) FILTER (WHERE fecha_referencia IS NULL OR alcaldia IS NULL OR colonia IS NULL OR indice_des IS NULL) AS filas_descartadas
FROM consumo_crudo"""


def dropped_consumption_rows(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Quarantine the records the load cannot key, with the reason; returns the written table."""
    quarantined = dropped_consumption(inputs.consumption_staging(spark, folder))
    target = path or scratch_path(spark, "cuarentena_consumo")
    quarantined.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


DROPPED_CONSUMPTION_ROWS_SQL = """SELECT *, concat_ws(',',
        CASE WHEN fecha_referencia IS NULL THEN 'fecha_referencia' END,
        CASE WHEN alcaldia IS NULL THEN 'alcaldia' END,
        CASE WHEN colonia IS NULL THEN 'colonia' END,
        CASE WHEN indice_des IS NULL THEN 'indice_des' END) AS motivo
FROM consumo_crudo
WHERE fecha_referencia IS NULL OR alcaldia IS NULL OR colonia IS NULL OR indice_des IS NULL"""


def borough_period_change(spark: SparkSession, folder: str) -> DataFrame:
    """Per borough and period: the total beside the immediately preceding period's, and the change.

    ``total_anterior`` is the borough's total in the period just before
    (NULL when that period has no records for it); ``cambio`` is the
    difference and ``cambio_pct`` the change in percent of the earlier total
    (NULL when that is NULL or zero).  The window is partitioned by borough
    over per-period rows, so each task sees one borough's few dozen periods.
    """
    per = rep.consumption_by(inputs.fact_rows(spark, folder), PERIOD + ["alcaldia"], count=False)
    idx = F.col("anio") * 6 + F.col("bimestre") - 1
    w = Window.partitionBy("alcaldia").orderBy("anio", "bimestre")
    prev_idx = F.lag(idx).over(w)
    prev_total = F.when(prev_idx == idx - 1, F.lag("total_agua").over(w))
    out = per.withColumn("total_anterior", prev_total).withColumn("cambio", F.col("total_agua") - F.col("total_anterior"))
    pct = F.when(F.col("total_anterior") != 0, F.col("cambio").cast("double") / F.col("total_anterior").cast("double") * 100)
    return rep.as_report(
        out.select("anio", "bimestre", "alcaldia", "total_agua", "total_anterior", "cambio", pct.alias("cambio_pct"))
    ).orderBy("alcaldia", "anio", "bimestre")


BOROUGH_PERIOD_CHANGE_SQL = f"""WITH {FACT_CTE},
{grouped_cte('g', 'anio, bimestre, alcaldia', count=False)},
l AS (
    SELECT anio, bimestre, alcaldia, total_c,
           CASE WHEN lag(anio * 6 + bimestre - 1) OVER w = anio * 6 + bimestre - 2 THEN lag(total_c) OVER w END AS prev_c
    FROM g WINDOW w AS (PARTITION BY alcaldia ORDER BY anio, bimestre)
)
SELECT anio, bimestre, alcaldia, {as_double('total_c')} AS total_agua, {as_double('prev_c')} AS total_anterior,
       {as_double('total_c - prev_c')} AS cambio,
       CASE WHEN prev_c <> 0 THEN (total_c - prev_c)::DOUBLE / prev_c::DOUBLE * 100 END AS cambio_pct
FROM l ORDER BY alcaldia, anio, bimestre"""



def borough_weather_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Per borough: Pearson correlation of its period totals with the period's temperature and rain.

    Over the periods where the borough has records and the weather has days
    (the per-record period total, mean daily temperature and total rain, each
    rounded to 2).  NULL for fewer than two periods or a constant side.  The
    exact integer moments are summed per borough with partial aggregation, so
    no borough's periods are gathered in one place.
    """
    per = inputs.period_borough(spark, folder).select(*PERIOD, "alcaldia", "total_agua")
    weather = F.broadcast(rep.weather_by_period(inputs.weather_days(spark, folder)))
    joined = per.join(weather, PERIOD, "inner")
    return joined.groupBy("alcaldia").agg(
        *rep.correlations(joined), F.count(F.lit(1)).alias("periodos")
    ).orderBy("alcaldia")


BOROUGH_WEATHER_CORRELATION_SQL = f"""WITH {FACT_CTE},
{DAY_CTE},
{WEATHER_PERIOD_CTE},
{grouped_cte('g', 'anio, bimestre, alcaldia', count=False)},
d AS (SELECT g.alcaldia, {as_double('g.total_c')} AS y, {as_double('w.temp_c')} AS t, {as_double('w.lluvia_c')} AS l
      FROM g JOIN weather w ON g.anio = w.anio AND g.bimestre = w.bimestre)
SELECT alcaldia, {guarded_corr('y', 't')} AS correlacion_consumo_temperatura,
       {guarded_corr('y', 'l')} AS correlacion_consumo_lluvia, count(*) AS periodos
FROM d GROUP BY alcaldia ORDER BY alcaldia"""



def consumption_weather_by_borough_period(spark: SparkSession, folder: str) -> DataFrame:
    """Per period and borough: consumption beside that period's weather, for a map of one period.

    The borough's per-record measures and record count, and the period's mean
    daily temperature, hot and cold days and rain; a period without weather
    is absent, as in the period report.  The weather side has one row per
    period and is broadcast.
    """
    per = inputs.period_borough(spark, folder)
    weather = F.broadcast(rep.weather_by_period(inputs.weather_days(spark, folder)))
    joined = per.join(weather, PERIOD, "inner").select(
        "anio",
        "bimestre",
        "alcaldia",
        "total_agua",
        "consumo_promedio",
        "registros",
        "temp_promedio",
        "dias_ola_calor",
        "dias_frio",
        "total_lluvia",
    )
    return rep.as_report(joined).orderBy(*PERIOD, "alcaldia")


CONSUMPTION_WEATHER_BY_BOROUGH_PERIOD_SQL = f"""WITH {FACT_CTE},
{DAY_CTE},
{WEATHER_PERIOD_CTE},
{grouped_cte('g', 'anio, bimestre, alcaldia')}
SELECT g.anio, g.bimestre, g.alcaldia, {as_double('g.total_c')} AS total_agua, {as_double('g.prom_c')} AS consumo_promedio,
       g.registros, {as_double('w.temp_c')} AS temp_promedio, w.dias_ola_calor, w.dias_frio,
       {as_double('w.lluvia_c')} AS total_lluvia
FROM g JOIN weather w ON g.anio = w.anio AND g.bimestre = w.bimestre
ORDER BY g.anio, g.bimestre, g.alcaldia"""


def weather_before_billing(spark: SparkSession, folder: str, days: int = 60) -> DataFrame:
    """Each neighbourhood's billed consumption beside the weather of the ``days`` before its billing date."""
    facts = inputs.fact_rows(spark, folder).groupBy("fecha", "alcaldia", "colonia")
    billed = facts.agg(F.count("*").alias("registros"), F.sum("consumo_total").cast("double").alias("total_agua"))
    # Billing dates take their place among the days, so one pass over the calendar serves them all.
    calendar = inputs.weather_days(spark, folder).withColumn("dia", F.lit(1)).unionByName(
        billed.select("fecha").distinct().withColumn("fin", F.lit(True)), allowMissingColumns=True
    )
    before = Window.orderBy(F.unix_date("fecha")).rangeBetween(-days, -1)
    weather = calendar.select(
        "fecha",
        "fin",
        F.count("dia").over(before).alias("dias_con_clima"),
        F.avg("temp_promedio").over(before).cast("double").alias("temp_promedio"),
        F.count_if(F.col("temp_maxima") >= 28).over(before).alias("dias_ola_calor"),
        F.count_if(F.col("temp_minima") <= 10).over(before).alias("dias_frio"),
        F.sum("lluvia_total").over(before).cast("double").alias("total_lluvia"),
    )
    return billed.join(weather.where("fin").drop("fin"), "fecha").orderBy("fecha", "alcaldia", "colonia")


WEATHER_BEFORE_BILLING_SQL = f"""WITH {FACT_CTE}, d AS (
    SELECT CAST(fecha_hora AS DATE) AS dia, avg(temperatura) AS media, max(temperatura) AS alta, min(temperatura) AS baja, sum(lluvia) AS lluvia
    FROM clima_crudo WHERE fecha_hora IS NOT NULL GROUP BY 1
), w AS (
    SELECT fecha, count(dia) AS dias, avg(media) AS media, count(*) FILTER (alta >= 28) AS calor, count(*) FILTER (baja <= 10) AS frio, sum(lluvia)::DOUBLE AS lluvia
    FROM (SELECT DISTINCT fecha FROM fact) LEFT JOIN d ON dia < fecha AND dia >= fecha - 60 GROUP BY fecha
)
SELECT fecha, alcaldia, colonia, count(*), sum(consumo_total)::DOUBLE, any_value(dias), any_value(w.media), any_value(calor), any_value(frio), any_value(w.lluvia)
FROM fact JOIN w USING (fecha) GROUP BY ALL"""


def hourly_weather(spark: SparkSession, folder: str) -> DataFrame:
    """The weather at every full hour, so that results don't depend on when readings were taken."""
    return hourly.hourly_weather(inputs.weather_staging(spark, folder))


__all__ = [
    "CONSUMPTION_WEATHER_BY_BOROUGH_PERIOD_SQL",
    "consumption_weather_by_borough_period",
    "BOROUGH_WEATHER_CORRELATION_SQL",
    "borough_weather_correlation",
    "BOROUGH_PERIOD_CHANGE_SQL",
    "CONSUMPTION_BY_BOROUGH_DEV_INDEX_SQL",
    "CONSUMPTION_BY_BOROUGH_PERIOD_SQL",
    "CONSUMPTION_BY_DEV_INDEX_PERIOD_SQL",
    "CONSUMPTION_BY_PERIOD_SQL",
    "CONSUMPTION_WEATHER_BY_PERIOD_SQL",
    "DASHBOARD_KPIS_SQL",
    "DEV_INDEX_ROLLUP_SQL",
    "DEV_INDEX_TOTALS_SQL",
    "DROPPED_CONSUMPTION_ROWS_SQL",
    "KPIS_BY_BIMESTER_SQL",
    "LOAD_RECONCILIATION_SQL",
    "PERIOD_LEADERBOARD_BOROUGH_SQL",
    "PERIOD_LEADERBOARD_DEV_INDEX_SQL",
    "PERIOD_SERIES_SQL",
    "SOURCE_PERIOD_MISMATCH_SQL",
    "TOP_BOROUGHS_SQL",
    "TOP_BOROUGH_PERIODS_SQL",
    "WEATHER_BY_PERIOD_SQL",
    "WEATHER_CONSUMPTION_CORRELATION_SQL",
    "WEATHER_SUMMARY_BY_PERIOD_SQL",
    "borough_period_change",
    "consumption_by_borough_dev_index",
    "consumption_by_borough_period",
    "consumption_by_dev_index_period",
    "consumption_by_period",
    "consumption_by_use",
    "consumption_weather_by_period",
    "dashboard_kpis",
    "dev_index_rollup",
    "dev_index_totals",
    "dropped_consumption_rows",
    "heat_wave_spells",
    "hourly_weather",
    "kpis_by_bimester",
    "load_reconciliation",
    "period_leaderboard_borough",
    "period_leaderboard_dev_index",
    "period_series",
    "source_period_mismatch",
    "top_borough_periods",
    "top_boroughs",
    "weather_by_period",
    "weather_consumption_correlation",
    "weather_summary_by_period",
    "weather_before_billing",
]
