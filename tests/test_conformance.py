"""Conformed records, planted leaks, exact CSV files and the history of builds."""

import random
import tempfile
from collections import Counter
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from hidromet.functions.names import normalize_key_py
from hidromet.operators import conformance
from hidromet.operators.leaks import leak_suspects
from hidromet.plans import analytics, loads, quality, warehouse
from hidromet.schemas import CONSUMPTION_STAGING
from hidromet.sources.csv_files import read_csv, write_csv
from hidromet.sources.tables import read_table


def conformed(r, boroughs):
    """The record as it should come out, or None where it is set aside."""
    key = normalize_key_py(r.alcaldia)
    level = normalize_key_py(r.indice_des).upper()
    if r.fecha_referencia is None or r.colonia is None or key not in boroughs or level not in ("ALTO", "MEDIO", "BAJO", "POPULAR"):
        return None
    new = r.asDict() | {"alcaldia": boroughs[key], "indice_des": level, "anio": r.fecha_referencia.year, "bimestre": (r.fecha_referencia.month + 1) // 2}
    if r.latitud is not None and r.longitud is not None and abs(r.latitud) > 90 >= abs(r.longitud):
        new["latitud"], new["longitud"] = r.longitud, r.latitud
    return tuple(new.values())


def test_usable_and_other_records_add_up_to_the_input(spark, data_dir):
    folder, path = f"{data_dir}/odd", tempfile.mkdtemp(prefix="conformed-") + "/t"
    boroughs = {normalize_key_py(r.alcaldia): r.alcaldia for r in read_table(spark, folder, "alcaldias_esperadas").collect()}
    records = read_table(spark, folder, "consumo_crudo").collect()
    got = quality.conform_consumption_records(spark, folder, path)
    assert got.columns == CONSUMPTION_STAGING.names
    assert Counter(map(tuple, got.collect())) == Counter(x for r in records if (x := conformed(r, boroughs)))
    aside = spark.read.parquet(path).where("NOT usable")
    assert Counter(map(tuple, aside.select(*CONSUMPTION_STAGING.names).collect())) == Counter(tuple(r) for r in records if not conformed(r, boroughs))
    assert aside.where("motivo IS NULL").count() == 0 < aside.count()


@pytest.mark.parametrize("job", [quality.conform_consumption_records, analytics.leak_suspects])
def test_no_join_gathers_the_records_of_a_name(spark, data_dir, job, monkeypatch):
    """Tables above the size for automatic broadcasts, as large inputs are."""
    plans, conform = [], conformance.conform_records

    def noted(*inputs):
        plans.append(conform(*inputs))
        return plans[0]

    monkeypatch.setattr(conformance, "conform_records", noted)
    limit = "spark.sql.autoBroadcastJoinThreshold"
    usual = spark.conf.get(limit)
    try:
        spark.conf.set(limit, "-1")
        plans.append(job(spark, f"{data_dir}/sf0.001"))
        plan = plans[0]._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(limit, usual)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan


def test_planted_leaks_are_found_and_few_others(spark):
    """Made-up consumption with season, noise and typing errors; eight places leak in the last two periods."""
    rng, rows = random.Random(4), []
    for place in range(240):
        level = rng.uniform(10, 60)
        for k in range(18):
            used = level * (1 + 0.3 * (k % 6 in (1, 2))) * rng.lognormvariate(0, 0.06)
            if place < 8 and k >= 16:
                used *= 1.8
            if rng.random() < 0.01 and k < 16:
                used *= 10
            rows.append(("A", f"c{place}", ["ALTO", "BAJO"][place % 2], 2020 + k // 6, k % 6 + 1, Decimal(round(used, 3))))
    facts = spark.createDataFrame(rows, "alcaldia string, colonia string, indice_des string, anio int, bimestre int, consumo_prom decimal(24,10)")
    last = [r for r in leak_suspects(facts).collect() if (r.anio, r.bimestre) >= (2022, 5)]
    found = Counter(r.colonia for r in last)
    assert all(found[f"c{p}"] == 2 for p in range(8))
    # Of 464 other rows in these periods, under one in a hundred may be a false alarm.
    assert sum(n for c, n in found.items() if int(c[1:]) >= 8) <= 4


def test_text_survives_csv_files(spark):
    texts = [None, "", "NA", '"', '"NA"', " a, b ", "two\nlines", "x\r\ny", "plain", "ñ é", ",", '""']
    df = spark.createDataFrame([(date(2020, 1, 1) if i % 2 else None, t, i) for i, t in enumerate(texts)], "fecha date, texto string, n int")
    path = tempfile.mkdtemp(prefix="csv-") + "/t"
    write_csv(df.repartition(3), path)
    assert sorted(read_csv(spark, path, df.schema, multi_line=True).collect(), key=lambda r: r.n) == df.collect()
    for line in ["2020-01-01,x", "2020-13-01,x,1", "2020-01-01,x,1,2"]:
        bad = tempfile.mkdtemp(prefix="csv-") + "/t"
        spark.createDataFrame([(line,)], "value string").write.text(bad)
        with pytest.raises(Exception, match="expected 3 fields|not a date"):
            read_csv(spark, bad, df.schema).collect()


def test_line_breaks_survive_where_a_file_is_read_in_blocks(spark):
    """Made-up text; lines that look like records stand within quotes, and text spans whole blocks."""
    texts = ["a", "x\n2020-01-01,b,7\ny", "\n", '"\n"', "\n\n" + "long\n" * 300, 'q"', "", None]
    df = spark.createDataFrame([(date(2020, 1, 1), texts[i * i % 11 % 8], i) for i in range(400)], "fecha date, texto string, n int")
    path, size = tempfile.mkdtemp(prefix="csv-") + "/t", "spark.sql.files.maxPartitionBytes"
    write_csv(df.coalesce(1), path)
    usual = spark.conf.get(size)
    try:
        spark.conf.set(size, "1000")
        rows = read_csv(spark, path, df.schema, multi_line=True)
        assert sorted(rows.collect(), key=lambda r: r.n) == df.collect()
        one_line = tempfile.mkdtemp(prefix="csv-") + "/t"
        write_csv(df.withColumn("texto", F.lit("a")).coalesce(1), one_line)
        assert read_csv(spark, one_line, df.schema, multi_line=True).rdd.getNumPartitions() > 1
    finally:
        spark.conf.set(size, usual)


def test_history_lists_published_builds_only(spark, data_dir):
    folder, root = f"{data_dir}/sf0.001", tempfile.mkdtemp(prefix="history-") + "/almacen"
    assert warehouse.build_history(spark, root).count() == 0
    builds = loads.warehouse_build_history(spark, folder, root).collect()
    empty = read_table(spark, folder, "consumo_crudo").limit(0)
    with pytest.raises(ValueError):
        warehouse.load_warehouse(spark, empty, read_table(spark, folder, "clima_crudo"), root, force=True)
    assert warehouse.build_history(spark, root).collect() == builds
    assert [r.construccion for r in builds] == [1, 2] and all(r.staging_eliminado for r in builds)
    assert builds[0].publicada <= builds[1].publicada
    want = {r.tabla: r.registros for r in warehouse.row_counts(warehouse.open_warehouse(spark, root)).collect()}
    assert all(r[t] == n for r in builds for t, n in want.items())
