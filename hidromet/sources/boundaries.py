"""Borough boundary polygons from GeoJSON FeatureCollections.

Each collection becomes one row per feature: file, position, name, geometry
type and the rings of ``[longitude, latitude]`` pairs, untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hidromet.schemas import BOUNDARY_COLLECTION


def read_boundaries_json(spark: SparkSession, path: str) -> DataFrame:
    """Read GeoJSON files (one FeatureCollection each) as ``archivo, type, features`` rows."""
    return (
        spark.read.schema(BOUNDARY_COLLECTION)
        .json(path, multiLine=True)
        .withColumn("archivo", F.element_at(F.split(F.input_file_name(), "/"), -1))
        .select("archivo", "type", "features")
    )


def boundary_features(collections: DataFrame, name_property: str = "NOMGEO") -> DataFrame:
    """One row per feature: ``archivo, posicion, nombre, tipo_geometria, coordenadas``.

    ``posicion`` is the feature's 0-based index in its collection.
    """
    exploded = collections.select("archivo", F.posexplode("features").alias("posicion", "f"))
    return exploded.select(
        "archivo",
        F.col("posicion").cast("int").alias("posicion"),
        F.col("f.properties").getField(name_property).alias("nombre"),
        F.col("f.geometry.type").alias("tipo_geometria"),
        F.col("f.geometry.coordinates").alias("coordenadas"),
    )
