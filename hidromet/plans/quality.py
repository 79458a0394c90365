"""Load checks over the warehouse built from a folder's raw tables.

A correct load gives zero orphans, no duplicate keys, no constraint
violations and full map coverage; the same checks gate every publication in
``hidromet.plans.warehouse``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hidromet.operators import conformance, places, quality
from hidromet.plans import inputs
from hidromet.plans.loads import TABLE_COUNTS_SQL, session_warehouse
from hidromet.plans.warehouse import row_counts
from hidromet.plans.sql import DAY_CTE, FACT_CTE
from hidromet.session import scratch_path
from hidromet.sources.tables import read_table


def distinct_date_count(spark: SparkSession, folder: str) -> DataFrame:
    """One row: ``fechas``, the distinct dates of the time dimension."""
    dim = session_warehouse(spark, folder)["dim_tiempo"]
    return dim.agg(F.count_distinct("fecha").alias("fechas"))


DISTINCT_DATE_COUNT_SQL = """SELECT count(*) AS fechas FROM (
    SELECT fecha_referencia AS fecha FROM consumo_crudo WHERE fecha_referencia IS NOT NULL
    UNION SELECT CAST(fecha_hora AS DATE) FROM clima_crudo WHERE fecha_hora IS NOT NULL)"""


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of each of the five warehouse tables after the load."""
    return row_counts(session_warehouse(spark, folder))


TABLE_ROW_COUNTS_SQL = TABLE_COUNTS_SQL


def check_not_empty(spark: SparkSession, folder: str) -> DataFrame:
    """Both fact counts, consumption first; raises ``QualityError`` when either is empty."""
    wh = session_warehouse(spark, folder)
    counts = quality.fact_counts(wh["fact_consumo_agua"], wh["fact_clima"])
    quality.require_not_empty(counts)
    return counts


CHECK_NOT_EMPTY_SQL = f"""WITH {FACT_CTE},
{DAY_CTE}
SELECT 'fact_consumo_agua' AS tabla, (SELECT count(*) FROM fact) AS registros
UNION ALL SELECT 'fact_clima', (SELECT count(*) FROM day)"""


def check_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """``hechos_agua_huerfanos``: consumption facts lacking a dimension row (0 for a correct load)."""
    wh = session_warehouse(spark, folder)
    return quality.orphan_facts(wh["fact_consumo_agua"], wh["dim_tiempo"], wh["dim_ubicacion"], wh["dim_indice_des"])


CHECK_ORPHANS_SQL = "SELECT CAST(0 AS BIGINT) AS hechos_agua_huerfanos"


def check_duplicate_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Dates occurring more than once in the time dimension (none for a correct load)."""
    return quality.check_duplicates(session_warehouse(spark, folder)["dim_tiempo"], ["fecha"])


CHECK_DUPLICATE_DATES_SQL = "SELECT CAST(NULL AS DATE) AS fecha, CAST(NULL AS BIGINT) AS duplicados WHERE false"


def check_duplicate_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Borough-neighbourhood pairs occurring more than once in the location dimension."""
    return quality.check_duplicates(session_warehouse(spark, folder)["dim_ubicacion"], ["alcaldia", "colonia"])


CHECK_DUPLICATE_LOCATIONS_SQL = (
    "SELECT CAST(NULL AS VARCHAR) AS alcaldia, CAST(NULL AS VARCHAR) AS colonia, "
    "CAST(NULL AS BIGINT) AS duplicados WHERE false"
)


def check_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Expected boroughs with no consumption data, matched without case or acute accents."""
    expected = read_table(spark, folder, inputs.EXPECTED_TABLE)
    return quality.missing_expected(expected, inputs.fact_rows(spark, folder))


CHECK_COVERAGE_SQL = f"""WITH {FACT_CTE},
have AS (SELECT DISTINCT translate(lower(alcaldia), 'áéíóúü', 'aeiouu') AS clave FROM fact)
SELECT DISTINCT alcaldia AS alcaldia_sin_datos FROM alcaldias_esperadas
WHERE translate(lower(alcaldia), 'áéíóúü', 'aeiouu') NOT IN (SELECT clave FROM have)
ORDER BY 1"""


def check_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Violations per warehouse table of every declared rule; 0 everywhere for a correct load."""
    return quality.constraint_violations(session_warehouse(spark, folder))


CHECK_CONSTRAINTS_SQL = """SELECT * FROM (VALUES ('dim_tiempo', 0::BIGINT), ('dim_ubicacion', 0::BIGINT),
    ('dim_indice_des', 0::BIGINT), ('fact_consumo_agua', 0::BIGINT), ('fact_clima', 0::BIGINT)) t(tabla, violaciones)"""


# Plausible ranges of a reading; the feed writes sensor errors as 999.9 or
# -99.9 degrees, humidity outside 0..100 and negative rain.
TEMP_MIN_C = -50
TEMP_MAX_C = 60
HUMIDITY_MIN = 0
HUMIDITY_MAX = 100


def weather_sensor_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Per day with readings: how many readings carry an implausible value, by kind.

    The daily weather table keeps such values as given, so this report shows
    which days they distort.  Only days with at least one flagged reading are
    listed.  Columns: ``fecha, lecturas, temperatura_fuera_de_rango,
    humedad_fuera_de_rango, lluvia_negativa``.
    """
    readings = inputs.weather_staging(spark, folder).where(F.col("fecha_hora").isNotNull())
    t, h, r = F.col("temperatura"), F.col("humedad_relativa"), F.col("lluvia")
    daily = readings.groupBy(F.to_date("fecha_hora").alias("fecha")).agg(
        F.count(F.lit(1)).alias("lecturas"),
        F.count_if((t < TEMP_MIN_C) | (t > TEMP_MAX_C)).alias("temperatura_fuera_de_rango"),
        F.count_if((h < HUMIDITY_MIN) | (h > HUMIDITY_MAX)).alias("humedad_fuera_de_rango"),
        F.count_if(r < 0).alias("lluvia_negativa"),
    )
    flagged = (F.col("temperatura_fuera_de_rango") + F.col("humedad_fuera_de_rango") + F.col("lluvia_negativa")) > 0
    return daily.where(flagged).orderBy("fecha")


WEATHER_SENSOR_ERRORS_SQL = f"""SELECT * FROM (
    SELECT CAST(fecha_hora AS DATE) AS fecha, count(*) AS lecturas,
           count(*) FILTER (WHERE temperatura < {TEMP_MIN_C} OR temperatura > {TEMP_MAX_C}) AS temperatura_fuera_de_rango,
           count(*) FILTER (WHERE humedad_relativa < {HUMIDITY_MIN} OR humedad_relativa > {HUMIDITY_MAX}) AS humedad_fuera_de_rango,
           count(*) FILTER (WHERE lluvia < 0) AS lluvia_negativa
    FROM clima_crudo WHERE fecha_hora IS NOT NULL GROUP BY 1)
WHERE temperatura_fuera_de_rango + humedad_fuera_de_rango + lluvia_negativa > 0
ORDER BY fecha"""


def conform_consumption_records(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Records with official borough and class names and upright coordinates; the others are set aside with the reason.

    One pass writes both under ``path``: usable records to ``usable=true``, the
    unchanged others with their ``motivo`` to ``usable=false``.
    """
    path = path or scratch_path(spark, "conformados")
    boroughs = read_table(spark, folder, inputs.EXPECTED_TABLE).select("alcaldia")
    rows = conformance.conform_records(inputs.consumption_staging(spark, folder), boroughs)
    rows.withColumn("usable", F.col("motivo").isNull()).write.partitionBy("usable").mode("errorifexists").parquet(path)
    return spark.read.schema(rows.schema.add("usable", "boolean")).parquet(path).where("usable").drop("motivo", "usable")


def reporting_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Neighbourhoods without records for one or more periods, so that a missing delivery isn't read as a fall in consumption."""
    return places.reporting_gaps(inputs.consumption_staging(spark, folder))


__all__ = [
    "CHECK_CONSTRAINTS_SQL",
    "CHECK_COVERAGE_SQL",
    "CHECK_DUPLICATE_DATES_SQL",
    "CHECK_DUPLICATE_LOCATIONS_SQL",
    "CHECK_NOT_EMPTY_SQL",
    "CHECK_ORPHANS_SQL",
    "DISTINCT_DATE_COUNT_SQL",
    "TABLE_ROW_COUNTS_SQL",
    "WEATHER_SENSOR_ERRORS_SQL",
    "check_constraints",
    "check_coverage",
    "check_duplicate_dates",
    "check_duplicate_locations",
    "check_not_empty",
    "check_orphans",
    "distinct_date_count",
    "reporting_gaps",
    "table_row_counts",
    "weather_sensor_errors",
    "conform_consumption_records",
]
