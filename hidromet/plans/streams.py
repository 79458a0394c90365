"""Streaming jobs over a folder of raw tables.

The raw table files are read as a stream in file order and processed to
completion (``availableNow``); the stored tables and checkpoints live under
the session's shared folder unless paths are given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hidromet.operators import reports as rep
from hidromet.plans import inputs
from hidromet.plans.loads import FACT_CONSUMPTION_NATURAL_SQL, FACT_WEATHER_NATURAL_SQL
from hidromet.plans.sql import as_double, mean_cents
from hidromet.session import scratch_path
from hidromet.sources.tables import stream_path
from hidromet.streaming import consumption_facts, corrections, weather_daily


def stream_weather_daily(spark: SparkSession, folder: str, table: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Keep the daily weather table from the readings stream; the table once all input is processed."""
    table = table or scratch_path(spark, "clima_diario")
    checkpoint = checkpoint or scratch_path(spark, "clima_diario_checkpoint")
    readings = weather_daily.readings_stream(spark, stream_path(folder, inputs.WEATHER_TABLE))
    days = weather_daily.run_daily_weather(readings, table, checkpoint)
    return days.select("fecha", *[F.col(c).cast("double").alias(c) for c in weather_daily.DAY_COLUMNS[1:]]).orderBy("fecha")


STREAM_WEATHER_DAILY_SQL = FACT_WEATHER_NATURAL_SQL


def stream_consumption_facts(
    spark: SparkSession, folder: str, table: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Append the records stream to the fact table, growing dimensions; the facts by natural keys."""
    table = table or scratch_path(spark, "hechos_stream")
    checkpoint = checkpoint or scratch_path(spark, "hechos_stream_checkpoint")
    records = consumption_facts.records_stream(spark, stream_path(folder, inputs.CONSUMPTION_TABLE))
    return consumption_facts.run_consumption_facts(records, table, checkpoint)


STREAM_CONSUMPTION_FACTS_SQL = FACT_CONSUMPTION_NATURAL_SQL


def _stored_deliveries(spark: SparkSession, folder: str, table: str | None, checkpoint: str | None, totals: bool) -> str:
    table = table or scratch_path(spark, "entregas")
    checkpoint = checkpoint or scratch_path(spark, "entregas_checkpoint")
    deliveries = corrections.deliveries_stream(spark, stream_path(folder, inputs.DELIVERY_TABLE))
    corrections.run_corrections(deliveries, table, checkpoint, totals)
    return table


def stream_consumption_corrections(
    spark: SparkSession, folder: str, table: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Keep the current version of every record as deliveries arrive; the records that aren't withdrawn."""
    records = corrections.current_records(spark, _stored_deliveries(spark, folder, table, checkpoint, totals=False))
    return records.select(
        "id_registro", "id_entrega", "llegada", "fecha_referencia", "alcaldia", "colonia", "indice_des", "consumo_total", "consumo_prom"
    )


STREAM_CONSUMPTION_CORRECTIONS_SQL = """SELECT id_registro, id_entrega, llegada, fecha_referencia, alcaldia, colonia, indice_des, consumo_total, consumo_prom
FROM (
    SELECT * FROM consumo_entregas WHERE id_registro IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id_registro ORDER BY llegada DESC NULLS LAST, id_entrega DESC) = 1
) WHERE anulado IS DISTINCT FROM true"""


def refresh_period_totals(
    spark: SparkSession, folder: str, table: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Keep borough totals per period current as deliveries arrive, from what each batch changes alone."""
    totals = corrections.current_totals(spark, _stored_deliveries(spark, folder, table, checkpoint, totals=True))
    return rep.as_report(totals).orderBy("anio", "bimestre", "alcaldia")


REFRESH_PERIOD_TOTALS_SQL = f"""SELECT year(fecha_referencia)::INT AS anio, ((month(fecha_referencia) + 1) // 2)::INT AS bimestre, alcaldia,
       round(sum(consumo_total), 2)::DOUBLE,
       {as_double(mean_cents("consumo_prom"))},
       count(*)
FROM ({STREAM_CONSUMPTION_CORRECTIONS_SQL})
WHERE fecha_referencia IS NOT NULL AND alcaldia IS NOT NULL AND colonia IS NOT NULL AND indice_des IS NOT NULL
GROUP BY ALL ORDER BY anio, bimestre, alcaldia"""


__all__ = [
    "REFRESH_PERIOD_TOTALS_SQL",
    "STREAM_CONSUMPTION_CORRECTIONS_SQL",
    "STREAM_CONSUMPTION_FACTS_SQL",
    "STREAM_WEATHER_DAILY_SQL",
    "refresh_period_totals",
    "stream_consumption_corrections",
    "stream_consumption_facts",
    "stream_weather_daily",
]
