"""A consumption warehouse that grows by yearly files.

Each load writes a folder of its own: the dates, places and classes seen for the
first time, and the year's facts.  Creating the load's entry in
``<root>/published`` makes them visible.  The entry names, for every year, the
load that holds its facts, so a year delivered again is replaced as a whole or not
at all, and the facts of other years are neither read nor written.  One writer at
a time is assumed.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hidromet.operators.dimensions import dimension_candidate_rows, insert_if_absent
from hidromet.operators.warehouse_tables import build_fact_consumption, consumption_rows
from hidromet.plans.warehouse import new_build_id, published_builds
from hidromet.schemas import CONSUMPTION_STAGING, FACT_CONSUMO_AGUA, WEATHER_STAGING
from hidromet.session import shared_dir
from hidromet.sources import files
from hidromet.sources.sinks import cast_to
from hidromet.sources.staging import StagingError, conform, consumption_violations, raise_on_metrics, staging_metrics
from hidromet.streaming.consumption_facts import DIMENSIONS, incoming_dimensions


def _published(spark: SparkSession, root: str) -> dict:
    """The newest entry: ``cargas``, all loads, and per year ``[load, times delivered]`` in ``anios``."""
    ids = published_builds(spark, root)
    if not ids:
        return {"cargas": [], "anios": {}}
    return json.loads(spark.read.text(f"{root}/published/{ids[-1]}", wholetext=True).first()[0])


def _table(spark: SparkSession, root: str, loads: list[str], name: str, schema) -> DataFrame:
    if not loads:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{root}/loads/{load}/{name}" for load in loads])


def open_years(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The three dimensions and the consumption fact as published; ``id_fact`` is unique within a year."""
    state = _published(spark, root)
    tables = {name: _table(spark, root, state["cargas"], name, schema) for name, (schema, _, _) in DIMENSIONS.items()}
    facts = [load for load, _ in state["anios"].values()]
    return tables | {"fact_consumo_agua": _table(spark, root, facts, "fact_consumo_agua", FACT_CONSUMO_AGUA)}


def load_year(records: DataFrame, root: str, year: int) -> None:
    """Add a year's records to the warehouse under ``root``, or replace those of an earlier delivery.

    Keys of dates, places and classes already stored never change.  Records that
    lack a key column are left out, as in every load.  An empty or unreadable input,
    over-long text or a record dated in another year raises an error and leaves the
    warehouse as it was.
    """
    spark = records.sparkSession
    shared_dir(spark)
    state, load = _published(spark, root), new_build_id()
    base = f"{root}/loads/{load}"
    staged = conform(records, CONSUMPTION_STAGING, "consumo")
    strays = F.count_if(F.year("fecha_referencia") != year).alias("ajenos")
    found = staged.agg(*staging_metrics(consumption_violations()), strays).first().asDict()
    if found.pop("ajenos"):
        raise StagingError(f"consumo: records of other years in the file of {year}")
    raise_on_metrics(found, "consumo")
    try:
        candidates = dimension_candidate_rows(staged, spark.createDataFrame([], WEATHER_STAGING)).checkpoint()
        incoming, tables = incoming_dimensions(candidates), {}
        for name, (schema, keys, id_col) in DIMENSIONS.items():
            stored = _table(spark, root, state["cargas"], name, schema)
            added = insert_if_absent(stored, incoming[name], keys, id_col)
            cast_to(added, schema).write.mode("errorifexists").parquet(f"{base}/{name}")
            tables[name] = _table(spark, root, [*state["cargas"], load], name, schema)
        facts = build_fact_consumption(staged, tables["dim_tiempo"], tables["dim_ubicacion"], tables["dim_indice_des"])
        cast_to(facts, FACT_CONSUMO_AGUA).write.mode("errorifexists").parquet(f"{base}/fact_consumo_agua")
    except Exception:
        files.remove_own(spark, base)
        raise
    _, times = state["anios"].get(str(year), (None, 0))
    entry = {"cargas": [*state["cargas"], load], "anios": state["anios"] | {str(year): [load, times + 1]}}
    files.create(spark, f"{root}/published/{load}", json.dumps(entry))


def year_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per period the fact rows, their total consumption, and how many times its year was delivered."""
    times = [(int(year), n) for year, (_, n) in _published(spark, root)["anios"].items()]
    totals = consumption_rows(open_years(spark, root)).groupBy("anio", "bimestre").agg(
        F.count("*").alias("registros"), F.sum("consumo_total").cast("double").alias("total_agua")
    )
    return totals.join(spark.createDataFrame(times, "anio int, entrega int"), "anio").select(
        "anio", "bimestre", "registros", "total_agua", "entrega"
    ).orderBy("anio", "bimestre")
