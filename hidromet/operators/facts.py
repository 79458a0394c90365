"""Accepted consumption records and daily weather.

A consumption record enters the fact table when its date, borough,
neighbourhood and development class are all present; strings are compared
exactly, repeats are kept, and the period is derived from the date alone.  The
rest is quarantined with the reason instead of being dropped silently.

Weather readings are downsampled to calendar days (the timestamp carries no
zone, so the day never shifts).  Daily figures are exact decimals, with no
rounding and no gap filling; sensor errors count as given.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hidromet.functions.periods import with_period
from hidromet.schemas import CONSUMPTION_KEYS, DEC, MEASURES

FACT_COLUMNS = ("fecha", "anio", "bimestre", "alcaldia", "colonia", "indice_des") + MEASURES


def keys_present(prefix: str = ""):
    return reduce(lambda a, b: a & b, [F.col(prefix + k).isNotNull() for k in CONSUMPTION_KEYS])


def accepted_consumption(staging: DataFrame) -> DataFrame:
    """Fact rows with natural keys: ``fecha, anio, bimestre, alcaldia, colonia, indice_des`` and the measures.

    ``anio`` and ``bimestre`` come from ``fecha``; the source's own columns are ignored.
    """
    rows = staging.where(keys_present()).withColumn("fecha", F.col("fecha_referencia"))
    rows = rows.drop("anio", "bimestre")
    return with_period(rows, "fecha").select(*FACT_COLUMNS)


def dropped_consumption(staging: DataFrame) -> DataFrame:
    """Records missing a key, with ``motivo`` naming the NULL keys in order, comma-separated."""
    reason = F.concat_ws(",", *[F.when(F.col(k).isNull(), F.lit(k)) for k in CONSUMPTION_KEYS])
    return staging.where(~keys_present()).withColumn("motivo", reason)


def daily_weather_aggregates():
    """Aggregates of one day's readings, shared by the batch and streaming jobs."""
    return [
        F.max("temperatura").alias("temp_maxima"),
        F.min("temperatura").alias("temp_minima"),
        F.avg("temperatura").alias("temp_promedio"),
        F.avg(F.col("humedad_relativa").cast(DEC)).alias("humedad_promedio"),
        F.sum("lluvia").alias("lluvia_total"),
    ]


def daily_weather(readings: DataFrame) -> DataFrame:
    """One row per calendar date of a non-NULL ``fecha_hora``, with the period of the day.

    Columns: ``fecha, anio, bimestre, temp_maxima, temp_minima, temp_promedio,
    humedad_promedio, lluvia_total`` (decimals; means keep 14 fraction digits).
    Grouping on the day is a partial-then-final aggregation, so a day with a
    third of all readings still combines on the map side before the shuffle.
    """
    days = (
        readings.where(F.col("fecha_hora").isNotNull())
        .groupBy(F.to_date("fecha_hora").alias("fecha"))
        .agg(*daily_weather_aggregates())
    )
    return with_period(days, "fecha").select(
        "fecha", "anio", "bimestre", "temp_maxima", "temp_minima", "temp_promedio", "humedad_promedio", "lluvia_total"
    )
