"""Analytics over consumption and weather: sketches, fits and a forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hidromet.operators import analytics, conformance, leaks, places
from hidromet.operators import reports as rep
from hidromet.operators.facts import keys_present
from hidromet.plans import inputs
from hidromet.session import shared_dir


def approx_distinct_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct neighbourhoods per borough over the fact rows (about 1% error)."""
    return analytics.approx_distinct(inputs.fact_rows(spark, folder), ["alcaldia"], "colonia", "colonias")


def approx_consumption_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of record total consumption per borough."""
    return analytics.approx_quantiles(inputs.fact_rows(spark, folder), ["alcaldia"], "consumo_total")


def consumption_weather_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares fit of period total consumption on mean temperature and total rain."""
    return analytics.consumption_weather_regression(inputs.period_report(spark, folder))


def forecast_period_consumption(spark: SparkSession, folder: str) -> DataFrame:
    """Next-period consumption per borough from its past periods and the weather."""
    shared_dir(spark)
    # The forecast uses both small tables several times; each input is read once.
    weather = rep.weather_by_period(inputs.weather_days(spark, folder)).checkpoint()
    return analytics.forecast_next_period(inputs.period_borough(spark, folder).checkpoint(), weather).orderBy("alcaldia")


def leak_suspects(spark: SparkSession, folder: str) -> DataFrame:
    """Neighbourhoods and periods whose consumption rose well above their own past and their peers."""
    facts = inputs.fact_rows(spark, folder)
    for column in ("alcaldia", "indice_des"):
        # One spelling per name, so that a place's past isn't split.
        named = conformance.with_official_name(facts, column, facts.select(column).distinct(), "oficial")
        facts = named.where("oficial IS NOT NULL").drop(column).withColumnRenamed("oficial", column)
    return leaks.leak_suspects(facts)


def consumption_hot_spots(spark: SparkSession, folder: str, km: float = 2.0) -> DataFrame:
    """Where neighbourhoods of high or low mean consumption lie together, beyond what chance would give."""
    return places.hot_spots(inputs.consumption_staging(spark, folder).where(keys_present()), km)


def demand_profiles(spark: SparkSession, folder: str, groups: int = 4) -> DataFrame:
    """Neighbourhoods grouped by the seasonal shape of their consumption, to plan supply per type."""
    return places.demand_profiles(inputs.fact_rows(spark, folder), groups)


__all__ = [
    "approx_consumption_quantiles",
    "approx_distinct_locations",
    "consumption_hot_spots",
    "consumption_weather_regression",
    "demand_profiles",
    "forecast_period_consumption",
    "leak_suspects",
]
