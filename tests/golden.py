"""A small hand-made input whose every expected figure is worked out by hand.

The rows exercise the semantics that matter: a record dropped for a NULL class
still feeds the location means, a source bimester of 9 is ignored, a period
without weather disappears from the joined report, a borough whose measures
are all NULL ranks first, and a day whose readings are all NULL still exists.
"""

from __future__ import annotations

import os
from pyspark.sql import SparkSession
from pyspark.sql import types as T

from hidromet.schemas import BOUNDARY_FEATURE
from hidromet.sources.staging import read_consumption_csv, read_weather_csv

CONSUMPTION_CSV = """fecha_referencia,anio,bimestre,consumo_total_mixto,consumo_prom_dom,consumo_total_dom,consumo_prom_mixto,consumo_total,consumo_prom,consumo_prom_no_dom,consumo_total_no_dom,indice_des,colonia,alcaldia,latitud,longitud
2019-02-28,2019,1,1,2,3,4,100.005,10,5,6,ALTO,Centro,Coyoacán,19.30,-99.10
2019-02-28,2019,1,NA,NA,NA,NA,200,20,NA,NA,BAJO,Centro,Coyoacán,19.32,-99.12
2019-02-28,2019,1,NA,NA,NA,NA,40,4,NA,NA,BAJO,Centro,TLAHUAC,19.28,-99.00
2019-04-30,2019,2,NA,NA,NA,NA,300,45.01,NA,NA,ALTO,Centro,Coyoacán,NA,NA
2019-04-30,2019,2,NA,NA,NA,NA,200,8,NA,NA,BAJO,Centro,TLAHUAC,19.28,-99.00
2019-06-30,2019,9,NA,NA,NA,NA,150,6,NA,NA,BAJO,Centro,TLAHUAC,19.28,-99.00
2019-06-30,2019,3,NA,NA,NA,NA,NA,NA,NA,NA,MEDIO,Norte,Milpa Alta,19.19,-99.02
2019-08-31,2019,4,NA,NA,NA,NA,60,2,NA,NA,BAJO,Centro,TLAHUAC,19.28,-99.00
2019-02-28,2019,1,NA,NA,NA,NA,999,99,NA,NA,NA,Centro,Coyoacán,19.37,-99.17
2019-02-28,2019,1,NA,NA,NA,NA,888,88,NA,NA,POPULAR,NA,Coyoacán,19.00,-99.00
"""

WEATHER_CSV = """fecha_hora,temperatura,humedad_relativa,lluvia
2019-01-01T00:00,10,80,0.5
2019-01-01T08:00,12,70,1.0
2019-01-01T16:00,20,31,0
2019-02-28T12:00,20.5,40,0
2019-03-10T06:00,12,50,0
2019-03-10T15:00,28,20,0
2019-05-05T12:00,24,60,12.25
2019-05-06T12:00,NA,NA,NA
NA,99,1,1
"""

# Borough names of the made-up boundary file and of the expected list.
BOROUGHS = ["Coyoacán", "Tláhuac", "Milpa Alta", "Tlalpan"]


def square(x: float, y: float) -> list:
    return [[[x, y], [x + 0.01, y], [x + 0.01, y + 0.01], [x, y + 0.01], [x, y]]]


def write_golden(spark: SparkSession, folder: str) -> str:
    """Write the golden tables as ``<folder>/<name>.parquet`` and return ``folder``."""
    os.makedirs(folder, exist_ok=True)
    c_csv = os.path.join(folder, "consumo.csv")
    w_csv = os.path.join(folder, "clima.csv")
    with open(c_csv, "w", encoding="utf-8") as fh:
        fh.write(CONSUMPTION_CSV)
    with open(w_csv, "w", encoding="utf-8") as fh:
        fh.write(WEATHER_CSV)
    read_consumption_csv(spark, c_csv).write.parquet(os.path.join(folder, "consumo_crudo.parquet"))
    read_weather_csv(spark, w_csv).write.parquet(os.path.join(folder, "clima_crudo.parquet"))
    features = [("Feature", (name,), ("Polygon", square(-99.0 - i * 0.1, 19.0))) for i, name in enumerate(BOROUGHS)]
    schema = T.StructType(
        [
            T.StructField("archivo", T.StringType()),
            T.StructField("type", T.StringType()),
            T.StructField("features", T.ArrayType(BOUNDARY_FEATURE)),
        ]
    )
    spark.createDataFrame([("alcaldias.geojson", "FeatureCollection", features)], schema).write.parquet(
        os.path.join(folder, "alcaldias_limites.parquet")
    )
    spark.createDataFrame([(n,) for n in BOROUGHS], "alcaldia string").write.parquet(
        os.path.join(folder, "alcaldias_esperadas.parquet")
    )
    return folder

