"""Load jobs: staging, dimensions, facts and the published warehouse.

Jobs that show one warehouse table build (or reuse) a published warehouse
under the session's shared folder: the first job in a session loads it, and
later ones find it published and only read it, until an input file changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hidromet.operators.dimensions import date_spine as spine
from hidromet.operators.dimensions import insert_if_absent, location_rows
from hidromet.plans import inputs
from hidromet.plans import warehouse as wh_mod
from hidromet.plans.sql import DAY_CTE, FACT_CTE
from hidromet.operators.warehouse_tables import consumption_rows, weather_days
from hidromet.schemas import DIM_UBICACION, MEASURES
from hidromet.session import scratch_path
from hidromet.sources import files
from hidromet.sources.csv_files import write_csv
from hidromet.sources.sinks import cast_to
from hidromet.sources.staging import read_consumption_csv, read_weather_csv
from hidromet.sources.tables import read_table, table_path

_SESSION_ROOTS: dict[tuple, str] = {}


def session_root(spark: SparkSession, folder: str) -> str:
    """The warehouse root this session uses for ``folder``'s tables as they are now."""
    tables = (inputs.CONSUMPTION_TABLE, inputs.WEATHER_TABLE)
    key = (spark.sparkContext.applicationId, folder, *(files.state(spark, table_path(folder, t)) for t in tables))
    if key not in _SESSION_ROOTS:
        _SESSION_ROOTS[key] = scratch_path(spark, "almacen")
    return _SESSION_ROOTS[key]


def session_warehouse(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The published warehouse of ``folder``'s tables, loading it on first use."""
    root = session_root(spark, folder)
    c, w = (read_table(spark, folder, t) for t in (inputs.CONSUMPTION_TABLE, inputs.WEATHER_TABLE))
    wh_mod.load_warehouse(spark, c, w, root, stage=False)
    return wh_mod.open_warehouse(spark, root)


def build_warehouse(
    spark: SparkSession,
    folder: str,
    root: str | None = None,
    force: bool = False,
    consumption_csv: str | None = None,
    weather_csv: str | None = None,
) -> DataFrame:
    """Load both raw tables into a validated star schema; the row count of each published table.

    An input given as CSV is read from there instead of from ``folder``, and
    staged first, so that it is parsed once.  Typed tables are not copied.  A
    warehouse published under ``root`` before is left as it is unless ``force``.
    """
    target = root or scratch_path(spark, "almacen")
    c = read_consumption_csv(spark, consumption_csv) if consumption_csv else read_table(spark, folder, inputs.CONSUMPTION_TABLE)
    w = read_weather_csv(spark, weather_csv) if weather_csv else read_table(spark, folder, inputs.WEATHER_TABLE)
    return wh_mod.load_warehouse(spark, c, w, target, force=force, stage=bool(consumption_csv or weather_csv))


TABLE_COUNTS_SQL = f"""WITH {FACT_CTE},
{DAY_CTE},
dates AS (SELECT fecha_referencia AS fecha FROM consumo_crudo WHERE fecha_referencia IS NOT NULL
          UNION SELECT CAST(fecha_hora AS DATE) FROM clima_crudo WHERE fecha_hora IS NOT NULL)
SELECT 'dim_tiempo' AS tabla, (SELECT count(*) FROM dates) AS registros
UNION ALL SELECT 'dim_ubicacion', (SELECT count(*) FROM (SELECT DISTINCT alcaldia, colonia FROM consumo_crudo
                                    WHERE alcaldia IS NOT NULL AND colonia IS NOT NULL))
UNION ALL SELECT 'dim_indice_des', (SELECT count(DISTINCT indice_des) FROM consumo_crudo)
UNION ALL SELECT 'fact_consumo_agua', (SELECT count(*) FROM fact)
UNION ALL SELECT 'fact_clima', (SELECT count(*) FROM day)"""

BUILD_WAREHOUSE_SQL = TABLE_COUNTS_SQL


def rerun_warehouse_build(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Load, rerun unforced (a no-op), rerun forced (a full rebuild); the final table counts."""
    target = root or scratch_path(spark, "almacen")
    build_warehouse(spark, folder, target).collect()
    build_warehouse(spark, folder, target).collect()
    return build_warehouse(spark, folder, target, force=True)


RERUN_WAREHOUSE_BUILD_SQL = TABLE_COUNTS_SQL


def load_warehouse_csv(spark: SparkSession, folder: str, root: str | None = None, force: bool = False) -> DataFrame:
    """Write both raw tables as CSV, load the warehouse from these files alone, and give each table a control total.

    ``total`` adds up the consumption of the fact rows and the rain of all days.
    """
    target, files_ = root or scratch_path(spark, "almacen"), scratch_path(spark, "csv")
    for table in (inputs.CONSUMPTION_TABLE, inputs.WEATHER_TABLE):
        write_csv(read_table(spark, folder, table), f"{files_}/{table}")
    consumption = read_consumption_csv(spark, f"{files_}/{inputs.CONSUMPTION_TABLE}", multi_line=True)
    counts = wh_mod.load_warehouse(spark, consumption, read_weather_csv(spark, f"{files_}/{inputs.WEATHER_TABLE}"), target, force=force)
    wh = wh_mod.open_warehouse(spark, target)
    totals = wh["fact_consumo_agua"].selectExpr("'fact_consumo_agua' AS tabla", "CAST(sum(consumo_total) AS DOUBLE) AS total")
    totals = totals.union(wh["fact_clima"].selectExpr("'fact_clima'", "CAST(sum(lluvia_total) AS DOUBLE)"))
    return counts.join(totals, "tabla", "left")


LOAD_WAREHOUSE_CSV_SQL = f"""SELECT tabla, registros, CASE tabla
    WHEN 'fact_consumo_agua' THEN (SELECT sum(consumo_total)::DOUBLE FROM consumo_crudo WHERE fecha_referencia IS NOT NULL
                                   AND alcaldia IS NOT NULL AND colonia IS NOT NULL AND indice_des IS NOT NULL)
    WHEN 'fact_clima' THEN (SELECT sum(lluvia)::DOUBLE FROM clima_crudo WHERE fecha_hora IS NOT NULL) END
FROM ({TABLE_COUNTS_SQL})"""


def warehouse_build_history(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Load into a warehouse, again without need, then forced; list what was published when and how large it is."""
    target = root or scratch_path(spark, "almacen")
    rerun_warehouse_build(spark, folder, target)
    return wh_mod.build_history(spark, target)


def load_consumption_staging(spark: SparkSession, folder: str) -> DataFrame:
    """The raw consumption records, typed and validated (types, lengths, emptiness), unchanged."""
    return inputs.consumption_staging(spark, folder, validate=True)


LOAD_CONSUMPTION_STAGING_SQL = "SELECT * FROM consumo_crudo"


def load_weather_staging(spark: SparkSession, folder: str) -> DataFrame:
    """The raw weather readings, typed and validated, unchanged."""
    return inputs.weather_staging(spark, folder, validate=True)


LOAD_WEATHER_STAGING_SQL = "SELECT * FROM clima_crudo"


def date_spine(spark: SparkSession, folder: str) -> DataFrame:
    """Every observed date of both sources, deduplicated."""
    return spine(inputs.consumption_staging(spark, folder), inputs.weather_staging(spark, folder)).orderBy("fecha")


DATE_SPINE_SQL = """SELECT fecha_referencia AS fecha FROM consumo_crudo WHERE fecha_referencia IS NOT NULL
UNION SELECT CAST(fecha_hora AS DATE) FROM clima_crudo WHERE fecha_hora IS NOT NULL"""


def build_dim_time(spark: SparkSession, folder: str) -> DataFrame:
    """The published time dimension: every observed date with year, month, day and bimester."""
    return session_warehouse(spark, folder)["dim_tiempo"]


def build_dim_location(spark: SparkSession, folder: str) -> DataFrame:
    """The published location dimension: one row per borough and neighbourhood, mean coordinates."""
    dim = session_warehouse(spark, folder)["dim_ubicacion"]
    return dim.select("id_ubicacion", "alcaldia", "colonia", F.col("latitud").cast("double"), F.col("longitud").cast("double"))


def build_dim_dev_index(spark: SparkSession, folder: str) -> DataFrame:
    """The published development-class dimension."""
    return session_warehouse(spark, folder)["dim_indice_des"]


def build_fact_consumption(spark: SparkSession, folder: str) -> DataFrame:
    """The published consumption fact, shown by natural keys with its eight measures."""
    rows = consumption_rows(session_warehouse(spark, folder))
    return rows.select("id_fact", "fecha", "alcaldia", "colonia", "indice_des", *MEASURES)


# The fact rows by natural keys, without the meaningless ``id_fact``.
FACT_CONSUMPTION_NATURAL_SQL = """SELECT fecha_referencia AS fecha, alcaldia, colonia, indice_des,
       consumo_total_mixto, consumo_prom_dom, consumo_total_dom, consumo_prom_mixto,
       consumo_total, consumo_prom, consumo_prom_no_dom, consumo_total_no_dom
FROM consumo_crudo
WHERE fecha_referencia IS NOT NULL AND alcaldia IS NOT NULL AND colonia IS NOT NULL AND indice_des IS NOT NULL"""


def build_fact_weather(spark: SparkSession, folder: str) -> DataFrame:
    """The published daily weather fact, shown by date, measures as doubles."""
    days = weather_days(session_warehouse(spark, folder))
    return days.select(
        "id_fact_clima",
        "fecha",
        *[F.col(c).cast("double").alias(c) for c in ("temp_maxima", "temp_minima", "temp_promedio", "humedad_promedio", "lluvia_total")],
    ).orderBy("fecha")


# The daily weather fact without the meaningless ``id_fact_clima``.
FACT_WEATHER_NATURAL_SQL = f"""WITH {DAY_CTE}
SELECT fecha, CAST(temp_maxima AS DOUBLE) AS temp_maxima, CAST(temp_minima AS DOUBLE) AS temp_minima,
       t14::DOUBLE / 1e14 AS temp_promedio, h14::DOUBLE / 1e14 AS humedad_promedio,
       CAST(lluvia_total AS DOUBLE) AS lluvia_total
FROM day ORDER BY fecha"""


def upsert_dim_location(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Add newly seen borough-neighbourhood pairs to the stored location dimension.

    The earlier dimension is first stored at ``path`` (a new folder by
    default); then only pairs absent from it are appended, with new keys after
    its largest one.  Existing rows and keys never change, and a second run
    appends nothing.
    """
    target = path or scratch_path(spark, "dim_ubicacion")
    previous = read_table(spark, folder, inputs.PREVIOUS_LOCATION_TABLE)
    cast_to(previous, DIM_UBICACION).write.mode("errorifexists").parquet(target)
    return append_new_locations(spark, inputs.consumption_staging(spark, folder), target)


def append_new_locations(spark: SparkSession, consumption: DataFrame, target: str) -> DataFrame:
    """Append ``consumption``'s new location pairs to the dimension stored at ``target``; returns it."""
    stored = spark.read.schema(DIM_UBICACION).parquet(target)
    added = insert_if_absent(stored, location_rows(consumption), ["alcaldia", "colonia"], "id_ubicacion")
    cast_to(added, DIM_UBICACION).write.mode("append").parquet(target)
    out = spark.read.schema(DIM_UBICACION).parquet(target)
    return out.select("id_ubicacion", "alcaldia", "colonia", F.col("latitud").cast("double"), F.col("longitud").cast("double"))


def register_views(spark: SparkSession, folder: str) -> DataFrame:
    """Expose the published warehouse and its four analysis views to SQL; list the views."""
    return wh_mod.register_views(spark, session_warehouse(spark, folder))


REGISTER_VIEWS_SQL = """SELECT * FROM (VALUES ('vw_consumo_clima_bimestral'), ('vw_consumo_por_alcaldia'),
    ('vw_consumo_por_indice_desarrollo'), ('vw_correlacion_clima_consumo')) t(vista) ORDER BY vista"""


__all__ = [
    "BUILD_WAREHOUSE_SQL",
    "DATE_SPINE_SQL",
    "FACT_CONSUMPTION_NATURAL_SQL",
    "LOAD_WAREHOUSE_CSV_SQL",
    "FACT_WEATHER_NATURAL_SQL",
    "LOAD_CONSUMPTION_STAGING_SQL",
    "LOAD_WEATHER_STAGING_SQL",
    "REGISTER_VIEWS_SQL",
    "RERUN_WAREHOUSE_BUILD_SQL",
    "TABLE_COUNTS_SQL",
    "build_dim_dev_index",
    "build_dim_location",
    "build_dim_time",
    "build_fact_consumption",
    "build_fact_weather",
    "build_warehouse",
    "date_spine",
    "load_consumption_staging",
    "load_warehouse_csv",
    "load_weather_staging",
    "register_views",
    "rerun_warehouse_build",
    "upsert_dim_location",
    "warehouse_build_history",
]
