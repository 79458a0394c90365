"""The warehouse load: raw records to a validated, published star schema.

``load_warehouse`` runs the whole load as one batch job:

1. Stage both inputs with their declared schemas.  Staging is written once to
   the new build's folder; row counts and over-long strings are counted by
   ``observe`` during that same write, and an empty or invalid input stops
   the load.  With ``stage=False`` (for inputs that are already typed
   Parquet) nothing is copied: the counts ride on the one pass that finds the
   dimension rows, and the facts read the input itself.
2. Build the three dimensions from one pass over staging and key them; write
   them.
3. Key the facts against the written dimensions (so keys never change under
   recomputation) and write them.
4. Gate: both facts must have rows, and every declared constraint must hold.
5. Publish: write the build's completion marker with its row counts, last, then
   drop staging.

Spark has no multi-table transaction, so each build lives in its own folder
under ``<root>/builds`` and readers open the newest build with a marker in
``<root>/published``.  A stopped or failed run leaves no marker, the previous
build stays the one readers see, and the next run starts from scratch.  A run
finds a published build with a non-empty consumption fact and returns its
counts untouched, unless ``force`` is set.  One writer at a time is assumed.
"""

from __future__ import annotations

import json
import time
import uuid
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hidromet.operators import quality
from hidromet.operators import reports as rep
from hidromet.operators.dimensions import dimension_candidate_rows, dimensions_from_candidates
from hidromet.operators.warehouse_tables import (
    build_fact_consumption,
    build_fact_weather,
    consumption_rows,
    weather_days,
)
from hidromet.schemas import CONSUMPTION_STAGING, TABLE_ORDER, WAREHOUSE_TABLES, WEATHER_STAGING
from hidromet.session import together
from hidromet.sources import files
from hidromet.sources.sinks import cast_to
from hidromet.sources.staging import (
    conform,
    consumption_violations,
    raise_on_metrics,
    staging_metrics,
)


def new_build_id() -> str:
    """A build id that sorts by creation time, to the nanosecond, then a random suffix."""
    ns = time.time_ns()
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime(ns // 10**9))
    return f"{stamp}.{ns % 10**9:09d}-{uuid.uuid4().hex[:12]}"


def published_builds(spark: SparkSession, root: str) -> list[str]:
    """Ids of the complete builds under ``root``, oldest first."""
    return [n for n in files.child_names(spark, f"{root}/published") if not n.startswith((".", "_"))]


def open_warehouse(spark: SparkSession, root: str, build_id: str | None = None) -> dict[str, DataFrame] | None:
    """The five tables of the newest published build (or of ``build_id``); None when there is none."""
    ids = published_builds(spark, root)
    if build_id is None:
        if not ids:
            return None
        build_id = ids[-1]
    base = f"{root}/builds/{build_id}"
    return {name: spark.read.schema(schema).parquet(f"{base}/{name}") for name, schema in WAREHOUSE_TABLES.items()}


def build_history(spark: SparkSession, root: str) -> DataFrame:
    """The published builds in order, as their completion markers tell: when, and how many rows each table had.

    A build stays in the history after a later one replaced it.
    ``staging_eliminado`` tells whether its staging data is gone.
    """
    ids = published_builds(spark, root)
    staged = [f"{root}/builds/{b}/_staging" for b in ids]
    builds = [(b, k + 1, not files.exists(spark, path)) for k, (b, path) in enumerate(zip(ids, staged))]
    listed = spark.createDataFrame(builds, "id string, construccion int, staging_eliminado boolean")
    manifest = f"publicada double, {', '.join(f'{t} long' for t in TABLE_ORDER)}"
    if not ids:
        told = spark.createDataFrame([], f"{manifest}, id string")
    else:
        told = spark.read.schema(manifest).json([f"{root}/published/{b}" for b in ids]).withColumn("id", F.element_at(F.split("_metadata.file_path", "/"), -1))
    return listed.join(told, "id").select(
        "construccion", F.timestamp_seconds("publicada").alias("publicada"), *TABLE_ORDER, "staging_eliminado"
    ).orderBy("construccion")


def row_counts(wh: dict[str, DataFrame]) -> DataFrame:
    """``tabla, registros`` of the five tables, in publication order."""
    return quality.table_row_counts({name: wh[name] for name in TABLE_ORDER})


def _stage(df: DataFrame, schema, path: str, what: str, rules: dict) -> DataFrame:
    staged = conform(df, schema, what)
    obs = Observation(what)
    staged.observe(obs, *staging_metrics(rules)).write.mode("errorifexists").parquet(path)
    raise_on_metrics(obs.get, what)
    return staged.sparkSession.read.schema(schema).parquet(path)


def _materialize(df: DataFrame, path: str) -> DataFrame:
    """Write an intermediate result of this build and read it back (a lineage cut)."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _write(df: DataFrame, name: str, base: str) -> DataFrame:
    schema = WAREHOUSE_TABLES[name]
    path = f"{base}/{name}"
    cast_to(df, schema).write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(schema).parquet(path)


def load_warehouse(
    spark: SparkSession,
    consumption: DataFrame,
    weather: DataFrame,
    root: str,
    force: bool = False,
    stage: bool = True,
) -> DataFrame:
    """Load ``consumption`` and ``weather`` into a new published build under ``root``.

    Returns the row count of each published table.  Raises
    ``StagingError`` or ``QualityError`` and publishes nothing when an input is
    missing, empty or invalid, a fact would be empty, or a constraint breaks.
    ``stage=False`` skips the staging copy (see the module notes).
    """
    if not force:
        current = open_warehouse(spark, root)
        if current is not None and current["fact_consumo_agua"].limit(1).count() > 0:
            return row_counts(current)

    build_id = new_build_id()
    base = f"{root}/builds/{build_id}"
    try:
        if stage:
            staging_c, staging_w = together(
                partial(_stage, consumption, CONSUMPTION_STAGING, f"{base}/_staging/consumo", "consumo", consumption_violations()),
                partial(_stage, weather, WEATHER_STAGING, f"{base}/_staging/clima", "clima", {}),
            )
            candidates = _materialize(dimension_candidate_rows(staging_c, staging_w), f"{base}/_staging/candidatos")
        else:
            staging_c = conform(consumption, CONSUMPTION_STAGING, "consumo")
            staging_w = conform(weather, WEATHER_STAGING, "clima")
            obs_c, obs_w = Observation("consumo"), Observation("clima")
            rows = dimension_candidate_rows(
                staging_c.observe(obs_c, *staging_metrics(consumption_violations())),
                staging_w.observe(obs_w, *staging_metrics({})),
            )
            candidates = _materialize(rows, f"{base}/_staging/candidatos")
            raise_on_metrics(obs_c.get, "consumo")
            raise_on_metrics(obs_w.get, "clima")

        def written(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
            return dict(zip(tables, together(*(partial(_write, df, name, base) for name, df in tables.items()))))

        wh = written(dimensions_from_candidates(candidates))
        wh |= written({
            "fact_consumo_agua": build_fact_consumption(staging_c, wh["dim_tiempo"], wh["dim_ubicacion"], wh["dim_indice_des"]),
            "fact_clima": build_fact_weather(staging_w, wh["dim_tiempo"]),
        })

        quality.require_not_empty(quality.fact_counts(wh["fact_consumo_agua"], wh["fact_clima"]))
        violations, counted = together(partial(quality.constraint_violations, wh), row_counts(wh).collect)
        quality.require_no_violations(violations)
        counts = {r.tabla: r.registros for r in counted}
    except Exception:
        files.remove_own(spark, base)
        raise

    files.create(spark, f"{root}/published/{build_id}", json.dumps({"publicada": time.time(), **counts}))
    files.remove_own(spark, f"{base}/_staging")
    return row_counts(open_warehouse(spark, root, build_id))


def published_inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Fact rows by natural keys and the daily weather of the newest published build.

    Every report operator takes these as it takes rows derived from the raw
    tables, so a warehouse loaded once serves reports from its compact fact
    (three integer keys and the measures) and broadcast dimensions.
    """
    wh = open_warehouse(spark, root)
    if wh is None:
        raise FileNotFoundError(f"no published warehouse under {root}")
    return consumption_rows(wh), weather_days(wh)


# Names under which ``register_views`` exposes the analysis views.
VIEW_NAMES = (
    "vw_consumo_clima_bimestral",
    "vw_consumo_por_alcaldia",
    "vw_consumo_por_indice_desarrollo",
    "vw_correlacion_clima_consumo",
)


def analysis_views(wh: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The four analysis views over a built warehouse."""
    facts = consumption_rows(wh)
    report = rep.consumption_weather(facts, weather_days(wh))
    return {
        "vw_consumo_clima_bimestral": rep.as_report(report),
        "vw_consumo_por_alcaldia": rep.as_report(rep.consumption_by(facts, rep.PERIOD + ["alcaldia"])),
        "vw_consumo_por_indice_desarrollo": rep.as_report(rep.consumption_by(facts, rep.PERIOD + ["indice_des"])),
        "vw_correlacion_clima_consumo": rep.weather_correlation(report),
    }


def register_views(spark: SparkSession, wh: dict[str, DataFrame]) -> DataFrame:
    """Expose the five tables and four views to SQL; returns the ``vw*`` view names as ``vista``."""
    for name, df in wh.items():
        df.createOrReplaceTempView(name)
    for name, df in analysis_views(wh).items():
        df.createOrReplaceTempView(name)
    shown = spark.sql("SHOW VIEWS LIKE 'vw*'")
    return shown.select(F.col("viewName").alias("vista")).distinct().orderBy("vista")
