"""The relations every job starts from, read from a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hidromet.operators.facts import accepted_consumption, daily_weather
from hidromet.operators.reports import PERIOD, consumption_by, consumption_weather
from hidromet.sources.staging import load_consumption_staging, load_weather_staging
from hidromet.sources.tables import read_table

CONSUMPTION_TABLE = "consumo_crudo"
WEATHER_TABLE = "clima_crudo"
DELIVERY_TABLE = "consumo_entregas"
BOUNDARY_TABLE = "alcaldias_limites"
EXPECTED_TABLE = "alcaldias_esperadas"
PREVIOUS_LOCATION_TABLE = "ubicacion_previa"


def consumption_staging(spark: SparkSession, folder: str, validate: bool = False) -> DataFrame:
    return load_consumption_staging(read_table(spark, folder, CONSUMPTION_TABLE), validate=validate)


def weather_staging(spark: SparkSession, folder: str, validate: bool = False) -> DataFrame:
    return load_weather_staging(read_table(spark, folder, WEATHER_TABLE), validate=validate)


def fact_rows(spark: SparkSession, folder: str) -> DataFrame:
    return accepted_consumption(consumption_staging(spark, folder))


def weather_days(spark: SparkSession, folder: str) -> DataFrame:
    return daily_weather(weather_staging(spark, folder))


def period_report(spark: SparkSession, folder: str) -> DataFrame:
    """Consumption beside weather per period, decimals kept."""
    return consumption_weather(fact_rows(spark, folder), weather_days(spark, folder))


def period_borough(spark: SparkSession, folder: str) -> DataFrame:
    """Per-record measures and ``registros`` per period and borough, decimals kept."""
    return consumption_by(fact_rows(spark, folder), PERIOD + ["alcaldia"])


def period_dev_index(spark: SparkSession, folder: str) -> DataFrame:
    return consumption_by(fact_rows(spark, folder), PERIOD + ["indice_des"])
