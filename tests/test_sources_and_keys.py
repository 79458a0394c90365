"""Readers of raw files, and surrogate keys on both of their paths."""

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from hidromet.operators.dimensions import assign_surrogate_keys
from hidromet.sources.boundaries import boundary_features, read_boundaries_json
from hidromet.sources.staging import read_weather_csv


def test_surrogate_keys_are_consecutive_in_key_order(spark):
    names = [f"n{i:05d}" for i in range(3000)]
    df = spark.createDataFrame([(n,) for n in reversed(names)], "nombre string").repartition(7)
    keyed = assign_surrogate_keys(df, "id", ["nombre"], start=11)
    got = sorted((r.id, r.nombre) for r in keyed.collect())
    assert got == [(11 + i, n) for i, n in enumerate(names)]
    assert keyed.schema["id"].dataType.simpleString() == "int"


def test_partitioned_keys_survive_recomputation(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 % 5000).cast("string").alias("k")).distinct()
    keyed = assign_surrogate_keys(df, "id", ["k"])
    first = {r.k: r.id for r in keyed.collect()}
    second = {r.k: r.id for r in keyed.collect()}
    assert first == second
    assert sorted(first.values()) == list(range(1, 5001))


def test_geojson_collections_become_feature_rows(spark):
    folder = tempfile.mkdtemp(prefix="geo-")
    ring = [[[-99.1, 19.3], [-99.0, 19.3], [-99.0, 19.4], [-99.1, 19.3]]]
    collection = {
        "type": "FeatureCollection",
        "features": [
            {"type": "Feature", "properties": {"NOMGEO": "Coyoacán"}, "geometry": {"type": "Polygon", "coordinates": ring}},
            {"type": "Feature", "properties": {"NOMGEO": None}, "geometry": {"type": "Polygon", "coordinates": ring}},
        ],
    }
    with open(os.path.join(folder, "limites.geojson"), "w", encoding="utf-8") as fh:
        json.dump(collection, fh, ensure_ascii=False, indent=2)
    rows = boundary_features(read_boundaries_json(spark, folder)).orderBy("posicion").collect()
    assert [(r.archivo, r.posicion, r.nombre, r.tipo_geometria) for r in rows] == [
        ("limites.geojson", 0, "Coyoacán", "Polygon"),
        ("limites.geojson", 1, None, "Polygon"),
    ]
    assert rows[0].coordenadas == ring


def test_weather_csv_with_empty_fields_as_null(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "clima.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("fecha_hora,temperatura,humedad_relativa,lluvia\n2019-01-01T05:00,12.5,,0.2\n,10,50,\n")
    rows = read_weather_csv(spark, path, null_value="").collect()
    assert str(rows[0].fecha_hora) == "2019-01-01 05:00:00"
    assert rows[0].humedad_relativa is None
    assert rows[1].fecha_hora is None and rows[1].lluvia is None


@pytest.mark.parametrize("table,reader", [("consumo_crudo", "consumption"), ("clima_crudo", "weather")])
def test_csv_round_trip_is_exact(spark, data_dir, table, reader):
    from hidromet.sources.staging import read_consumption_csv

    src = spark.read.parquet(f"{data_dir}/odd/{table}.parquet")
    out = tempfile.mkdtemp(prefix="csv-rt-") + "/csv"
    (
        src.write.option("header", True)
        .option("nullValue", "NA")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
        .csv(out)
    )
    back = read_consumption_csv(spark, out) if reader == "consumption" else read_weather_csv(spark, out)
    assert back.count() == src.count()
    assert src.exceptAll(back).count() == 0 and back.exceptAll(src).count() == 0


def test_quoted_line_breaks_and_doubled_quotes(spark):
    from hidromet.sources.staging import read_consumption_csv

    from golden import CONSUMPTION_CSV

    header, first = CONSUMPTION_CSV.splitlines()[:2]
    # A made-up neighbourhood name with a comma, doubled quotes and a line break.
    odd = first.replace(",Centro,", ',"Centro, ""Sur""\nbis",')
    path = os.path.join(tempfile.mkdtemp(prefix="csv-ml-"), "c.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(header + "\n" + odd + "\n")
    rows = read_consumption_csv(spark, path, multi_line=True).collect()
    assert [r.colonia for r in rows] == ['Centro, "Sur"\nbis']
