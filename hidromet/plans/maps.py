"""Boundary polygons and the name keys that match them to the data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hidromet.functions.names import fold_key, normalize_key
from hidromet.operators import maps
from hidromet.operators import reports as rep
from hidromet.plans import inputs
from hidromet.plans.dashboard import ranking_frame
from hidromet.sources.boundaries import boundary_features
from hidromet.sources.tables import read_table


def features(spark: SparkSession, folder: str) -> DataFrame:
    return boundary_features(read_table(spark, folder, inputs.BOUNDARY_TABLE))


def read_boundaries(spark: SparkSession, folder: str) -> DataFrame:
    """One row per boundary feature: file, position, name, geometry type, coordinates."""
    return features(spark, folder).orderBy("archivo", "posicion")


READ_BOUNDARIES_SQL = """SELECT archivo, CAST(generate_subscripts(features, 1) - 1 AS INTEGER) AS posicion,
       unnest(features).properties.NOMGEO AS nombre,
       unnest(features).geometry.type AS tipo_geometria,
       unnest(features).geometry.coordinates AS coordenadas
FROM alcaldias_limites"""


def join_boundaries(spark: SparkSession, folder: str, b: int | None = None) -> DataFrame:
    """Each polygon with its matched borough's total, average and rank; unmatched polygons kept."""
    joined = maps.join_boundaries(features(spark, folder), ranking_frame(spark, folder, b))
    cols = ["posicion", "nombre", "clave", "alcaldia", "total_agua", "consumo_promedio", "ranking"]
    return rep.as_report(joined.select(*cols)).orderBy("posicion")


def borough_map_layer(spark: SparkSession, folder: str, b: int | None = None) -> DataFrame:
    """Map-ready polygons with matched figures, rank and intensity class."""
    return rep.as_report(maps.borough_map_layer(features(spark, folder), ranking_frame(spark, folder, b)))


def fold_names(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct borough spelling (NULL once) with its validation key."""
    names = inputs.consumption_staging(spark, folder).select("alcaldia").distinct()
    return names.withColumn("clave", fold_key(F.col("alcaldia")))


FOLD_NAMES_SQL = """SELECT alcaldia, translate(lower(alcaldia), 'áéíóúü', 'aeiouu') AS clave
FROM (SELECT DISTINCT alcaldia FROM consumo_crudo)"""


def normalize_names(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct name of the records and the boundary features (NULL once) with its map key."""
    records = inputs.consumption_staging(spark, folder).select(F.col("alcaldia").alias("nombre"))
    polygons = features(spark, folder).select("nombre")
    names = records.unionByName(polygons).distinct()
    return names.withColumn("clave", normalize_key(F.col("nombre")))


def borough_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Borough spellings of the fact rows grouped by their loose map key.

    One row per key: ``variantes`` distinct spellings, ``registros`` fact
    rows, and the first and last spelling in binary order, so a reviewer sees
    which spellings one borough arrives under without gathering them into one
    list.  Keys with more spellings come first.
    """
    names = inputs.fact_rows(spark, folder).groupBy("alcaldia").agg(F.count(F.lit(1)).alias("registros"))
    grouped = names.groupBy(normalize_key(F.col("alcaldia")).alias("clave")).agg(
        F.count("alcaldia").alias("variantes"),
        F.sum("registros").alias("registros"),
        F.min("alcaldia").alias("primera_variante"),
        F.max("alcaldia").alias("ultima_variante"),
    )
    return grouped.orderBy(F.col("variantes").desc(), F.col("clave"))


def borough_location_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How many records with coordinates lie in the borough they name, in another one or in none."""
    return maps.audit_locations(read_table(spark, folder, inputs.CONSUMPTION_TABLE), features(spark, folder))


__all__ = [
    "FOLD_NAMES_SQL",
    "READ_BOUNDARIES_SQL",
    "borough_location_audit",
    "borough_map_layer",
    "borough_name_variants",
    "fold_names",
    "join_boundaries",
    "normalize_names",
    "read_boundaries",
]
