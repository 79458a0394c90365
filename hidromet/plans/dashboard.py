"""Dashboard reports: borough ranking and what the map and filters derive from it.

The ranking uses the per-period measures: per period and borough first, then
per borough the sum of period totals and the unweighted mean of period
averages.  ``ranking`` numbers boroughs by total, NULL first, ties by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hidromet.operators import rankings
from hidromet.operators import reports as rep
from hidromet.operators.maps import lookup_borough as lookup
from hidromet.plans import inputs
from hidromet.functions.periods import filter_period
from hidromet.plans.sql import FACT_CTE, as_double, grouped_cte, rollup_select
from hidromet.sources.sinks import export_report_json as export_json
from hidromet.session import scratch_path, shared_dir

# Borough looked up when no name is given.
DEFAULT_LOOKUP_NAME = "CERRO INDIGO"


def ranking_frame(spark: SparkSession, folder: str, b: int | None = None) -> DataFrame:
    """The borough ranking with decimals kept."""
    return rankings.borough_ranking(inputs.period_borough(spark, folder), b)


def borough_ranking(spark: SparkSession, folder: str, b: int | None = None) -> DataFrame:
    """Boroughs ranked by total for the map, with mean average consumption and record counts."""
    return rep.as_report(ranking_frame(spark, folder, b)).orderBy("ranking")


_RANKING_CTE = f"""{FACT_CTE},
{grouped_cte('g', 'anio, bimestre, alcaldia')},
r AS ({rollup_select('alcaldia', 'g')}),
ranked AS (
    SELECT alcaldia, total_c, prom_c, registros,
           CAST(row_number() OVER (ORDER BY total_c DESC NULLS FIRST, alcaldia) AS BIGINT) AS ranking
    FROM r
)"""

BOROUGH_RANKING_SQL = f"""WITH {_RANKING_CTE}
SELECT alcaldia, {as_double('total_c')} AS total_agua, {as_double('prom_c')} AS consumo_promedio, registros, ranking
FROM ranked ORDER BY ranking"""


def borough_ranking_by_bimester(spark: SparkSession, folder: str) -> DataFrame:
    """The ranking for every dashboard filter: 0 (all periods) and bimesters 1..6."""
    ranked = rankings.borough_ranking_by_filter(inputs.period_borough(spark, folder))
    return rep.as_report(ranked).orderBy("filtro", "ranking")


BOROUGH_RANKING_BY_BIMESTER_SQL = f"""WITH {FACT_CTE},
{grouped_cte('g', 'anio, bimestre, alcaldia')},
filters AS (SELECT CAST(f AS INTEGER) AS filtro FROM range(0, 7) t(f)),
kept AS (SELECT f.filtro, g.* FROM filters f JOIN g ON f.filtro = 0 OR g.bimestre = f.filtro),
r AS ({rollup_select('filtro, alcaldia', 'kept')})
SELECT filtro, alcaldia, {as_double('total_c')} AS total_agua, {as_double('prom_c')} AS consumo_promedio, registros,
       CAST(row_number() OVER (PARTITION BY filtro ORDER BY total_c DESC NULLS FIRST, alcaldia) AS BIGINT) AS ranking
FROM r ORDER BY filtro, ranking"""


def top_boroughs_rollup(spark: SparkSession, folder: str, limit: int | None = 10, b: int | None = None) -> DataFrame:
    """The first ``limit`` ranked boroughs (limit clamped to 1..20), without record counts."""
    top = rankings.top_boroughs_rollup(inputs.period_borough(spark, folder), limit, b)
    return rep.as_report(top)


TOP_BOROUGHS_ROLLUP_SQL = f"""WITH {_RANKING_CTE}
SELECT alcaldia, {as_double('total_c')} AS total_agua, {as_double('prom_c')} AS consumo_promedio
FROM ranked WHERE ranking <= 10 ORDER BY ranking"""


def intensity_classes(spark: SparkSession, folder: str, b: int | None = None) -> DataFrame:
    """Each ranked borough's map class by its share of the largest total, with the legend range."""
    return rep.as_report(rankings.intensity_classes(ranking_frame(spark, folder, b)))


INTENSITY_CLASSES_SQL = f"""WITH {_RANKING_CTE},
m AS (SELECT greatest(max({as_double('total_c')}), 0.0) AS maximo FROM ranked),
c AS (SELECT alcaldia, {as_double('total_c')} AS total_agua, maximo FROM ranked, m)
SELECT alcaldia, total_agua,
       CASE WHEN total_agua IS NULL OR total_agua = 0 OR maximo = 0 THEN NULL
            WHEN total_agua / maximo >= 0.8 THEN 4 WHEN total_agua / maximo >= 0.6 THEN 3
            WHEN total_agua / maximo >= 0.4 THEN 2 WHEN total_agua / maximo >= 0.2 THEN 1 ELSE 0 END::INTEGER AS clase,
       0.2 * maximo AS leyenda_min, maximo AS leyenda_max
FROM c"""


def borough_extremes(spark: SparkSession, folder: str, b: int | None = None) -> DataFrame:
    """Highest and lowest consuming borough of the ranking, with total and rank."""
    return rep.as_report(rankings.borough_extremes(ranking_frame(spark, folder, b)))


BOROUGH_EXTREMES_SQL = f"""WITH {_RANKING_CTE},
hi AS (SELECT 'mayor' AS extremo, alcaldia, total_c, ranking FROM ranked
       ORDER BY coalesce(total_c, 0) DESC, ranking ASC LIMIT 1),
lo AS (SELECT 'menor' AS extremo, alcaldia, total_c, ranking FROM ranked
       ORDER BY coalesce(total_c, 0) ASC, ranking DESC LIMIT 1)
SELECT extremo, alcaldia, {as_double('total_c')} AS total_agua, ranking FROM hi
UNION ALL
SELECT extremo, alcaldia, {as_double('total_c')} AS total_agua, ranking FROM lo"""


def lookup_borough(spark: SparkSession, folder: str, nombre: str = DEFAULT_LOOKUP_NAME, b: int | None = None) -> DataFrame:
    """The ranking row of a loosely typed borough name (case, accents and punctuation ignored)."""
    return rep.as_report(lookup(ranking_frame(spark, folder, b), nombre))


def boroughs_collated(spark: SparkSession, folder: str, locale: str = "es") -> DataFrame:
    """Borough names of the fact rows in Spanish alphabetical order, numbered ``orden``."""
    return rankings.boroughs_collated(inputs.fact_rows(spark, folder), locale)


def export_report_json(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Write the borough ranking as JSON Lines (floats, NULLs kept) and read it back."""
    target = path or scratch_path(spark, "ranking_json")
    exported = export_json(ranking_frame(spark, folder), target)
    return exported.select("alcaldia", "total_agua", "consumo_promedio", "registros", "ranking")


EXPORT_REPORT_JSON_SQL = BOROUGH_RANKING_SQL


def dashboard_snapshot(spark: SparkSession, folder: str, b: int | None = None, limit: int | None = 10) -> DataFrame:
    """Every dashboard report for one filter, refreshed in a single job.

    One row per report row: ``reporte`` names the report (``kpis``, ``serie``,
    ``top_alcaldias``, ``ranking``, ``indice``, ``correlacion``), ``orden``
    its row's position, and ``datos`` the row as a JSON object.

    The records are read once: their exact sums per period, borough and class
    are checkpointed (a table bounded by periods x boroughs x classes), and
    every report grain rolls up from it; the weather is read once into
    per-period rows, checkpointed too.
    """
    shared_dir(spark)
    sums = rep.record_sums(inputs.fact_rows(spark, folder), rep.PERIOD + ["alcaldia", "indice_des"]).checkpoint(eager=True)
    weather = rep.weather_by_period(inputs.weather_days(spark, folder)).checkpoint(eager=True)
    report = rep.join_period_sides(rep.measures_from_sums(sums, rep.PERIOD, count=False), weather)
    borough = rep.measures_from_sums(sums, rep.PERIOD + ["alcaldia"])
    dev = rep.measures_from_sums(sums, rep.PERIOD + ["indice_des"])
    kept = filter_period(report, b)
    series = kept.withColumn("etiqueta", rep.series_label())
    ranking = rankings.borough_ranking(borough, b)
    top = ranking.where(F.col("ranking") <= rankings.clamp_limit(limit))
    dev_roll = rep.rollup(filter_period(dev, b), ["indice_des"], count=False)
    parts = [
        ("kpis", rep.kpis(report, b), [F.lit(1)]),
        ("serie", series, [F.col("anio"), F.col("bimestre")]),
        ("top_alcaldias", top.drop("registros"), [F.col("ranking")]),
        ("ranking", ranking, [F.col("ranking")]),
        ("indice", dev_roll, rankings.total_order(["indice_des"])),
        ("correlacion", rep.weather_correlation(report, b), [F.lit(1)]),
    ]
    out = None
    for name, df, order in parts:
        shown = rep.as_report(df)
        rows = shown.select(
            F.lit(name).alias("reporte"),
            F.row_number().over(Window.orderBy(*order)).cast("long").alias("orden"),
            F.to_json(F.struct(*[F.col(c) for c in shown.columns]), {"ignoreNullFields": "false"}).alias("datos"),
        )
        out = rows if out is None else out.unionByName(rows)
    return out


__all__ = [
    "BOROUGH_EXTREMES_SQL",
    "BOROUGH_RANKING_BY_BIMESTER_SQL",
    "BOROUGH_RANKING_SQL",
    "EXPORT_REPORT_JSON_SQL",
    "INTENSITY_CLASSES_SQL",
    "TOP_BOROUGHS_ROLLUP_SQL",
    "borough_extremes",
    "borough_ranking",
    "borough_ranking_by_bimester",
    "boroughs_collated",
    "dashboard_snapshot",
    "export_report_json",
    "intensity_classes",
    "lookup_borough",
    "top_boroughs_rollup",
]
