"""Declared schemas of the raw inputs and of the five warehouse tables.

Table and column names are Spanish because they are the names of the
source files and of the published warehouse.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Unbounded NUMERIC of the source data, bounded to 14 integer and 10 fraction
# digits.  Change it here and every reader, writer and check follows.
DEC = T.DecimalType(24, 10)

# Stored means keep four more fraction digits than their inputs, as Spark's
# ``avg`` of a ``DEC`` does, so later means of means round only once.
MEAN_DEC = T.DecimalType(28, 14)

# The eight consumption measures, in the order the source file lists them.
MEASURES = (
    "consumo_total_mixto",
    "consumo_prom_dom",
    "consumo_total_dom",
    "consumo_prom_mixto",
    "consumo_total",
    "consumo_prom",
    "consumo_prom_no_dom",
    "consumo_total_no_dom",
)

# Natural keys a consumption record needs to enter the fact table, in the order
# a quarantine reason names them.
CONSUMPTION_KEYS = ("fecha_referencia", "alcaldia", "colonia", "indice_des")

# Longest strings the warehouse accepts.
MAX_LEN_DEV_INDEX = 50
MAX_LEN_PLACE = 255


def _fields(*pairs: tuple[str, T.DataType], nullable: bool = True) -> list[T.StructField]:
    return [T.StructField(name, dtype, nullable) for name, dtype in pairs]


CONSUMPTION_STAGING = T.StructType(
    _fields(("fecha_referencia", T.DateType()), ("anio", T.IntegerType()), ("bimestre", T.IntegerType()))
    + _fields(*[(m, DEC) for m in MEASURES])
    + _fields(
        ("indice_des", T.StringType()),
        ("colonia", T.StringType()),
        ("alcaldia", T.StringType()),
        ("latitud", DEC),
        ("longitud", DEC),
    )
)

WEATHER_STAGING = T.StructType(
    _fields(
        ("fecha_hora", T.TimestampNTZType()),
        ("temperatura", DEC),
        ("humedad_relativa", T.IntegerType()),
        ("lluvia", DEC),
    )
)

# Deliveries of consumption records; a later one with the same record number replaces the record.
DELIVERIES = T.StructType(
    _fields(
        ("id_entrega", T.LongType()),
        ("llegada", T.TimestampNTZType()),
        ("id_registro", T.LongType()),
        ("anulado", T.BooleanType()),
        ("fecha_referencia", T.DateType()),
        ("alcaldia", T.StringType()),
        ("colonia", T.StringType()),
        ("indice_des", T.StringType()),
        ("consumo_total", DEC),
        ("consumo_prom", DEC),
    )
)

# What is stored per period and borough to keep its total and mean current.
PERIOD_COUNTERS = T.StructType(
    _fields(
        ("anio", T.IntegerType()),
        ("bimestre", T.IntegerType()),
        ("alcaldia", T.StringType()),
        ("registros", T.LongType()),
        ("total", T.DecimalType(34, 10)),
        ("con_total", T.LongType()),
        ("promedios", T.DecimalType(34, 10)),
        ("con_promedio", T.LongType()),
    )
)

BOUNDARY_FEATURE = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("properties", T.StructType([T.StructField("NOMGEO", T.StringType())])),
        T.StructField(
            "geometry",
            T.StructType(
                [
                    T.StructField("type", T.StringType()),
                    T.StructField(
                        "coordinates", T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType())))
                    ),
                ]
            ),
        ),
    ]
)

BOUNDARY_COLLECTION = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("features", T.ArrayType(BOUNDARY_FEATURE)),
    ]
)

DIM_TIEMPO = T.StructType(
    _fields(
        ("id_tiempo", T.IntegerType()),
        ("fecha", T.DateType()),
        ("anio", T.IntegerType()),
        ("mes", T.IntegerType()),
        ("dia", T.IntegerType()),
        ("bimestre", T.IntegerType()),
        nullable=False,
    )
)

# Coordinates are means of the records' coordinates, kept like other means.
DIM_UBICACION = T.StructType(
    _fields(("id_ubicacion", T.IntegerType()), ("alcaldia", T.StringType()), ("colonia", T.StringType()), nullable=False)
    + _fields(("latitud", MEAN_DEC), ("longitud", MEAN_DEC))
)

DIM_INDICE_DES = T.StructType(
    _fields(("id_indice_des", T.IntegerType()), ("indice_des", T.StringType()), nullable=False)
)

FACT_CONSUMO_AGUA = T.StructType(
    _fields(
        ("id_fact", T.LongType()),
        ("id_tiempo", T.IntegerType()),
        ("id_ubicacion", T.IntegerType()),
        ("id_indice_des", T.IntegerType()),
        nullable=False,
    )
    + _fields(*[(m, DEC) for m in MEASURES])
)

FACT_CLIMA = T.StructType(
    _fields(("id_fact_clima", T.LongType()), ("id_tiempo", T.IntegerType()), nullable=False)
    + _fields(
        ("temp_maxima", DEC),
        ("temp_minima", DEC),
        ("temp_promedio", MEAN_DEC),
        ("humedad_promedio", MEAN_DEC),
        ("lluvia_total", DEC),
    )
)

WAREHOUSE_TABLES = {
    "dim_tiempo": DIM_TIEMPO,
    "dim_ubicacion": DIM_UBICACION,
    "dim_indice_des": DIM_INDICE_DES,
    "fact_consumo_agua": FACT_CONSUMO_AGUA,
    "fact_clima": FACT_CLIMA,
}

# Publication order of the row-count report.
TABLE_ORDER = tuple(WAREHOUSE_TABLES)
