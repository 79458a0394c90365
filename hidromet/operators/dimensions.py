"""Dimensions, surrogate keys and insert-only dimension loads.

Dimension rows are unique by natural key.  ``dimension_candidate_rows``
finds the rows of all three dimensions in one pass over the consumption records
(one aggregation with three grouping sets) plus one pass over the weather dates.

Surrogate keys are consecutive integers with no meaning.  Rows are
range-partitioned on the natural key, numbered within their partition, and
shifted by the sizes of the partitions before them (a table with one row per
partition, so its broadcast is bounded by the partition count).  The partitioned
rows are checkpointed first, so both passes see the same partitions.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hidromet.functions.periods import bimester
from hidromet.session import shared_dir, together


def date_spine(consumption: DataFrame, weather: DataFrame) -> DataFrame:
    """Distinct non-NULL dates observed in either source: ``fecha``.  No calendar filling."""
    a = consumption.select(F.col("fecha_referencia").alias("fecha"))
    b = weather.select(F.to_date("fecha_hora").alias("fecha"))
    return a.unionByName(b).where(F.col("fecha").isNotNull()).distinct()


def time_attributes(dates: DataFrame) -> DataFrame:
    """Year, month, day and bimester of each ``fecha``."""
    d = F.col("fecha")
    return dates.select(
        "fecha",
        F.year(d).alias("anio"),
        F.month(d).alias("mes"),
        F.dayofmonth(d).alias("dia"),
        bimester(d).alias("bimestre"),
    )


def location_rows(consumption: DataFrame) -> DataFrame:
    """One row per non-NULL ``(alcaldia, colonia)`` with the mean of its non-NULL coordinates.

    Rows that lack a date or class still count toward the means.
    """
    return (
        consumption.where(F.col("alcaldia").isNotNull() & F.col("colonia").isNotNull())
        .groupBy("alcaldia", "colonia")
        .agg(F.avg("latitud").alias("latitud"), F.avg("longitud").alias("longitud"))
    )


def assign_surrogate_keys(df: DataFrame, id_col: str, order_cols: list[str], start: int = 1) -> DataFrame:
    """Add ``id_col``: consecutive integers from ``start`` in ``order_cols`` order."""
    shared_dir(df.sparkSession)
    parts = df.repartitionByRange(*order_cols).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        parts.groupBy("_part")
        .count()
        .withColumn("_offset", F.coalesce(F.sum("count").over(before), F.lit(0)))
        .drop("count")
    )
    within = Window.partitionBy("_part").orderBy(*order_cols)
    keyed = parts.join(F.broadcast(offsets), "_part").withColumn(
        id_col, (F.lit(start) + F.col("_offset") + F.row_number().over(within) - F.lit(1)).cast("int")
    )
    return keyed.select(id_col, *[c for c in df.columns])


def dimension_candidate_rows(consumption: DataFrame, weather: DataFrame) -> DataFrame:
    """Rows of all three dimensions, tagged by ``conjunto`` (``fecha``, ``ubicacion``, ``indice``).

    One aggregation over the records with three grouping sets (date; borough
    and neighbourhood, with mean coordinates; class) and the distinct weather
    dates.  NULL keys are dropped.
    """
    c = consumption.select(
        F.col("fecha_referencia").alias("fecha"), "alcaldia", "colonia", "indice_des", "latitud", "longitud"
    )
    sets = c.groupingSets([["fecha"], ["alcaldia", "colonia"], ["indice_des"]], "fecha", "alcaldia", "colonia", "indice_des")
    grouped = sets.agg(
        F.avg("latitud").alias("latitud"),
        F.avg("longitud").alias("longitud"),
        F.when(F.grouping("fecha") == 0, F.lit("fecha"))
        .when(F.grouping("alcaldia") == 0, F.lit("ubicacion"))
        .otherwise(F.lit("indice"))
        .alias("conjunto"),
    )
    kept = grouped.where(
        ((F.col("conjunto") == "fecha") & F.col("fecha").isNotNull())
        | ((F.col("conjunto") == "ubicacion") & F.col("alcaldia").isNotNull() & F.col("colonia").isNotNull())
        | ((F.col("conjunto") == "indice") & F.col("indice_des").isNotNull())
    )
    weather_dates = (
        weather.select(F.to_date("fecha_hora").alias("fecha"))
        .where(F.col("fecha").isNotNull())
        .distinct()
        .select(
            "fecha",
            F.lit(None).cast("string").alias("alcaldia"),
            F.lit(None).cast("string").alias("colonia"),
            F.lit(None).cast("string").alias("indice_des"),
            F.lit(None).cast(kept.schema["latitud"].dataType).alias("latitud"),
            F.lit(None).cast(kept.schema["longitud"].dataType).alias("longitud"),
            F.lit("fecha").alias("conjunto"),
        )
    )
    return kept.unionByName(weather_dates)


def dimensions_from_candidates(candidates: DataFrame) -> dict[str, DataFrame]:
    """The three keyed dimensions cut from ``dimension_candidate_rows``."""

    def part(name: str) -> DataFrame:
        return candidates.where(F.col("conjunto") == name)

    dates = part("fecha").select("fecha").distinct()
    places = part("ubicacion").select("alcaldia", "colonia", "latitud", "longitud")
    classes = part("indice").select("indice_des")
    keyed = together(
        partial(assign_surrogate_keys, time_attributes(dates), "id_tiempo", ["fecha"]),
        partial(assign_surrogate_keys, places, "id_ubicacion", ["alcaldia", "colonia"]),
        partial(assign_surrogate_keys, classes, "id_indice_des", ["indice_des"]),
    )
    return dict(zip(("dim_tiempo", "dim_ubicacion", "dim_indice_des"), keyed))


def insert_if_absent(existing: DataFrame, incoming: DataFrame, keys: list[str], id_col: str) -> DataFrame:
    """New rows of ``incoming`` whose natural key is absent from ``existing``, keyed after its largest id.

    Existing rows never change, and a second run with the same input adds
    nothing (``ON CONFLICT DO NOTHING``).  ``incoming`` must be unique by key.
    """
    fresh = incoming.join(existing.select(*keys), keys, "left_anti")
    top = existing.agg(F.max(id_col)).first()[0] or 0
    return assign_surrogate_keys(fresh, id_col, keys, start=top + 1)
