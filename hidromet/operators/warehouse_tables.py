"""The five warehouse tables built from staged records, and the way back to natural keys.

Spark chooses each dimension join by the dimension's size in bytes; where it
shuffles, adaptive execution splits a skewed key.  Fact keys come from
``monotonically_increasing_id`` at the write, so they are unique and fixed
once stored, never recomputed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hidromet.operators.facts import FACT_COLUMNS, accepted_consumption, daily_weather
from hidromet.schemas import MEASURES


def build_fact_consumption(consumption: DataFrame, dim_time: DataFrame, dim_location: DataFrame, dim_dev_index: DataFrame) -> DataFrame:
    """Accepted records with the three surrogate keys and all eight measures; repeats kept."""
    rows = accepted_consumption(consumption)
    t = dim_time.select("id_tiempo", "fecha")
    u = dim_location.select("id_ubicacion", "alcaldia", "colonia")
    i = dim_dev_index.select("id_indice_des", "indice_des")
    keyed = rows.join(t, "fecha").join(u, ["alcaldia", "colonia"]).join(i, "indice_des")
    return keyed.select(
        F.monotonically_increasing_id().alias("id_fact"), "id_tiempo", "id_ubicacion", "id_indice_des", *MEASURES
    )


def build_fact_weather(weather: DataFrame, dim_time: DataFrame) -> DataFrame:
    """One row per day with readings, keyed to ``dim_tiempo``; no rounding, no gap filling."""
    days = daily_weather(weather)
    t = dim_time.select("id_tiempo", "fecha")
    return days.join(t, "fecha").select(
        F.monotonically_increasing_id().alias("id_fact_clima"),
        "id_tiempo",
        "temp_maxima",
        "temp_minima",
        "temp_promedio",
        "humedad_promedio",
        "lluvia_total",
    )


def consumption_rows(wh: dict[str, DataFrame]) -> DataFrame:
    """Fact rows of a built warehouse, shown by natural keys (the reports' input)."""
    t = wh["dim_tiempo"].select("id_tiempo", "fecha", "anio", "bimestre")
    u = wh["dim_ubicacion"].select("id_ubicacion", "alcaldia", "colonia")
    i = wh["dim_indice_des"].select("id_indice_des", "indice_des")
    rows = wh["fact_consumo_agua"].join(t, "id_tiempo").join(u, "id_ubicacion").join(i, "id_indice_des")
    return rows.select("id_fact", *FACT_COLUMNS)


def weather_days(wh: dict[str, DataFrame]) -> DataFrame:
    """Daily weather of a built warehouse with each day's period."""
    t = wh["dim_tiempo"].select("id_tiempo", "fecha", "anio", "bimestre")
    return wh["fact_clima"].join(t, "id_tiempo").select(
        "id_fact_clima", "fecha", "anio", "bimestre", "temp_maxima", "temp_minima", "temp_promedio", "humedad_promedio", "lluvia_total"
    )
