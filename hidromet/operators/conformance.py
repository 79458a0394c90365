"""Consumption records with official names and upright coordinates, the unusable ones set aside."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hidromet.functions.names import normalize_key
from hidromet.functions.periods import with_period

CLASSES = ("ALTO", "MEDIO", "BAJO", "POPULAR")


def with_official_name(records: DataFrame, column: str, official: DataFrame, name: str) -> DataFrame:
    """Every record with ``name``: the official name that shares its name key with ``column``, or NULL.

    ``official`` has one column; of several names with one key the smallest counts.
    The names are few, so every task gets them all: a join that brings equal names
    together would put all records of a large borough or class into one task.
    """
    names = official.toDF(name).where(F.col(name).isNotNull()).groupBy(normalize_key(F.col(name)).alias("clave")).agg(F.min(name).alias(name))
    keyed = records.withColumn("clave", normalize_key(F.col(column)))
    return keyed.join(F.broadcast(names.where("clave <> ''")), "clave", "left").drop("clave")


def conform_records(records: DataFrame, boroughs: DataFrame) -> DataFrame:
    """Every record with ``motivo``: NULL where it is usable and conformed, else why it isn't.

    Usable records get the official borough and class names, the period of their
    date, and their coordinates exchanged if only that makes the latitude
    possible.  Others stay as they are.
    """
    spark = records.sparkSession
    classes = spark.range(1).selectExpr(f"explode(array{CLASSES}) AS nombre")
    rows = with_official_name(records, "alcaldia", boroughs, "alcaldia_oficial")
    rows = with_official_name(rows, "indice_des", classes, "indice_oficial")
    rows = with_period(rows, "fecha_referencia", "anio_", "bimestre_").withColumn(
        "motivo",
        F.expr(
            """CASE WHEN fecha_referencia IS NULL THEN 'sin fecha' WHEN colonia IS NULL THEN 'sin colonia'
               WHEN alcaldia_oficial IS NULL THEN 'alcaldia desconocida' WHEN indice_oficial IS NULL THEN 'indice desconocido' END"""
        ),
    )
    swapped = "NOT latitud BETWEEN -90 AND 90 AND longitud BETWEEN -90 AND 90"
    conformed = {
        "anio": "anio_",
        "bimestre": "bimestre_",
        "alcaldia": "alcaldia_oficial",
        "indice_des": "indice_oficial",
        "latitud": f"if({swapped}, longitud, latitud)",
        "longitud": f"if({swapped}, latitud, longitud)",
    }
    values = [f"if(motivo IS NULL, {conformed[c]}, {c}) AS {c}" if c in conformed else c for c in records.columns]
    return rows.selectExpr(*values, "motivo")
