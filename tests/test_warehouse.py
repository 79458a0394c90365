"""Publishing all or nothing, reruns, restarts and injected faults."""

import os
import tempfile
from contextlib import contextmanager
from datetime import date

import pytest
from pyspark.sql import functions as F

from hidromet.operators import quality
from hidromet.operators.dimensions import insert_if_absent, location_rows
from hidromet.plans import warehouse as wh
from hidromet.schemas import DIM_UBICACION
from hidromet.sources.staging import StagingError, read_consumption_csv
from hidromet.sources.tables import read_table

from golden import CONSUMPTION_CSV, write_golden


@pytest.fixture(scope="module")
def golden(spark):
    return write_golden(spark, tempfile.mkdtemp(prefix="golden-wh-") + "/t")


def inputs(spark, folder):
    return read_table(spark, folder, "consumo_crudo"), read_table(spark, folder, "clima_crudo")


def counts(df):
    return dict((r.tabla, r.registros) for r in df.collect())


@pytest.mark.parametrize("stage", [True, False])
def test_unstaged_load_equals_staged_load(spark, golden, stage):
    root = tempfile.mkdtemp(prefix="wh-")
    c, w = inputs(spark, golden)
    got = counts(wh.load_warehouse(spark, c, w, root, stage=stage))
    assert got == {"dim_tiempo": 8, "dim_ubicacion": 3, "dim_indice_des": 4, "fact_consumo_agua": 8, "fact_clima": 5}
    built = wh.open_warehouse(spark, root)
    loc = {(r.alcaldia, r.colonia): float(r.latitud) for r in built["dim_ubicacion"].collect()}
    assert loc[("Coyoacán", "Centro")] == pytest.approx(19.33)
    latest = wh.published_builds(spark, root)[-1]
    assert not os.path.exists(os.path.join(root, "builds", latest, "_staging"))


@pytest.mark.parametrize("stage", [True, False])
def test_invalid_input_fails_on_both_paths(spark, golden, stage):
    root = tempfile.mkdtemp(prefix="wh-")
    c, w = inputs(spark, golden)
    with pytest.raises(StagingError, match="empty"):
        wh.load_warehouse(spark, c, w.limit(0), root, stage=stage)
    long_place = c.withColumn("colonia", F.when(F.col("colonia") == "Norte", F.lit("N" * 256)).otherwise(F.col("colonia")))
    with pytest.raises(StagingError, match="too long"):
        wh.load_warehouse(spark, long_place, w, root, stage=stage)
    assert wh.open_warehouse(spark, root) is None


def test_rerun_is_a_no_op_and_force_rebuilds(spark, golden):
    root = tempfile.mkdtemp(prefix="wh-")
    c, w = inputs(spark, golden)
    first = counts(wh.load_warehouse(spark, c, w, root))
    builds = wh.published_builds(spark, root)
    assert counts(wh.load_warehouse(spark, c, w, root)) == first
    assert wh.published_builds(spark, root) == builds
    assert counts(wh.load_warehouse(spark, c, w, root, force=True)) == first
    assert len(wh.published_builds(spark, root)) == 2
    latest = wh.published_builds(spark, root)[-1]
    assert not os.path.exists(os.path.join(root, "builds", latest, "_staging"))


@contextmanager
def failing_write(monkeypatch, table):
    """Let the write of ``table`` fail, as on a full disk."""
    write = wh._write

    def failing(df, name, base):
        if name == table:
            raise OSError(f"no space left for {name}")
        return write(df, name, base)

    with monkeypatch.context() as m:
        m.setattr(wh, "_write", failing)
        yield


def test_stopped_load_leaves_previous_build_readable_and_restart_completes(spark, golden, monkeypatch):
    root = tempfile.mkdtemp(prefix="wh-")
    c, w = inputs(spark, golden)
    first = counts(wh.load_warehouse(spark, c, w, root))
    with failing_write(monkeypatch, "fact_clima"), pytest.raises(OSError):
        wh.load_warehouse(spark, c, w, root, force=True)
    assert len(wh.published_builds(spark, root)) == 1
    assert counts(wh.row_counts(wh.open_warehouse(spark, root))) == first
    assert counts(wh.load_warehouse(spark, c, w, root, force=True)) == first


def test_stopped_first_load_publishes_nothing(spark, golden, monkeypatch):
    root = tempfile.mkdtemp(prefix="wh-")
    c, w = inputs(spark, golden)
    with failing_write(monkeypatch, "dim_ubicacion"), pytest.raises(OSError):
        wh.load_warehouse(spark, c, w, root)
    assert wh.open_warehouse(spark, root) is None
    assert counts(wh.load_warehouse(spark, c, w, root))["fact_consumo_agua"] == 8


def test_empty_input_fails_and_publishes_nothing(spark, golden):
    root = tempfile.mkdtemp(prefix="wh-")
    c, w = inputs(spark, golden)
    with pytest.raises(StagingError):
        wh.load_warehouse(spark, c.limit(0), w, root)
    with pytest.raises(StagingError):
        wh.load_warehouse(spark, c, w.limit(0), root)
    assert wh.open_warehouse(spark, root) is None


def test_no_accepted_fact_row_fails(spark, golden):
    root = tempfile.mkdtemp(prefix="wh-")
    c, w = inputs(spark, golden)
    with pytest.raises(quality.QualityError, match="fact_consumo_agua"):
        wh.load_warehouse(spark, c.withColumn("indice_des", F.lit(None).cast("string")), w, root)
    assert wh.open_warehouse(spark, root) is None


def test_missing_column_or_other_type_fails(spark, golden):
    root = tempfile.mkdtemp(prefix="wh-")
    c, w = inputs(spark, golden)
    with pytest.raises(StagingError, match="missing column colonia"):
        wh.load_warehouse(spark, c.drop("colonia"), w, root)
    with pytest.raises(StagingError, match="consumo_total"):
        wh.load_warehouse(spark, c.withColumn("consumo_total", F.col("consumo_total").cast("double")), w, root)


def test_over_long_class_fails(spark, golden):
    root = tempfile.mkdtemp(prefix="wh-")
    c, w = inputs(spark, golden)
    long_class = c.withColumn("indice_des", F.when(F.col("indice_des") == "ALTO", F.lit("A" * 51)).otherwise(F.col("indice_des")))
    with pytest.raises(StagingError, match="too long"):
        wh.load_warehouse(spark, long_class, w, root)
    assert wh.open_warehouse(spark, root) is None


def test_text_in_a_numeric_csv_column_fails(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    bad = CONSUMPTION_CSV.replace("100.005", "cien")
    path = os.path.join(folder, "bad.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(bad)
    header_only = os.path.join(folder, "empty.csv")
    with open(header_only, "w", encoding="utf-8") as fh:
        fh.write(CONSUMPTION_CSV.splitlines()[0] + "\n")
    root = tempfile.mkdtemp(prefix="wh-")
    weather = spark.createDataFrame([], "fecha_hora timestamp_ntz, temperatura decimal(24,10), humedad_relativa int, lluvia decimal(24,10)")
    with pytest.raises(Exception):
        wh.load_warehouse(spark, read_consumption_csv(spark, path), weather, root)
    with pytest.raises(StagingError):
        wh.load_warehouse(spark, read_consumption_csv(spark, header_only), weather, root)
    assert wh.open_warehouse(spark, root) is None


def test_repeated_staging_rows_both_reach_the_fact(spark, golden):
    root = tempfile.mkdtemp(prefix="wh-")
    c, w = inputs(spark, golden)
    got = counts(wh.load_warehouse(spark, c.unionByName(c.limit(1)), w, root))
    assert got["fact_consumo_agua"] == 9


def test_checks_report_injected_faults(spark, golden):
    root = tempfile.mkdtemp(prefix="wh-")
    c, w = inputs(spark, golden)
    wh.load_warehouse(spark, c, w, root)
    tables = wh.open_warehouse(spark, root)
    t = tables["dim_tiempo"]
    bad_time = t.unionByName(
        spark.createDataFrame([(999, date(2019, 1, 1), 2019, 13, 1, 1)], t.schema)
    ).unionByName(spark.createDataFrame([(1000, None, 2019, 1, 1, 1)], "id_tiempo int, fecha date, anio int, mes int, dia int, bimestre int"))
    assert [(r.fecha, r.duplicados) for r in quality.check_duplicates(bad_time, ["fecha"]).collect()] == [(date(2019, 1, 1), 2)]
    i = tables["dim_indice_des"]
    bad_dev = i.unionByName(spark.createDataFrame([(50, "X" * 51)], i.schema))
    fact = tables["fact_consumo_agua"]
    orphan = fact.limit(1).withColumn("id_tiempo", F.lit(-1)).withColumn("id_ubicacion", F.lit(-1))
    bad = dict(tables, dim_tiempo=bad_time, dim_indice_des=bad_dev, fact_consumo_agua=fact.unionByName(orphan))
    v = counts_of(quality.constraint_violations(bad))
    # The repeated date (two rows), the month 13 (same row) and the NULL date: 3 rows.
    assert v["dim_tiempo"] == 3
    assert v["dim_indice_des"] == 1
    # The orphan shares its id with the row it copies, so both rows break a rule.
    assert v["fact_consumo_agua"] == 2
    assert v["dim_ubicacion"] == 0 and v["fact_clima"] == 0
    orphans = quality.orphan_facts(bad["fact_consumo_agua"], t, tables["dim_ubicacion"], i).first()[0]
    assert orphans == 1
    with pytest.raises(quality.QualityError):
        quality.require_no_violations(quality.constraint_violations(bad))


def counts_of(df):
    return {r.tabla: r.violaciones for r in df.collect()}


def test_insert_if_absent_keeps_old_rows_and_is_idempotent(spark, golden):
    c, _ = inputs(spark, golden)
    existing = spark.createDataFrame([(7, "Coyoacán", "Centro", None, None)], DIM_UBICACION)
    incoming = location_rows(c)
    added = insert_if_absent(existing, incoming, ["alcaldia", "colonia"], "id_ubicacion")
    got = {(r.alcaldia, r.colonia): r.id_ubicacion for r in added.collect()}
    assert set(got) == {("TLAHUAC", "Centro"), ("Milpa Alta", "Norte")}
    assert sorted(got.values()) == [8, 9]
    merged = existing.unionByName(added.select(*existing.columns))
    again = insert_if_absent(merged, incoming, ["alcaldia", "colonia"], "id_ubicacion")
    assert again.count() == 0


def test_upsert_job_keeps_previous_keys(spark, data_dir):
    from hidromet.plans.loads import append_new_locations, upsert_dim_location

    folder = f"{data_dir}/sf0.001"
    target = tempfile.mkdtemp(prefix="dim-") + "/dim"
    out = upsert_dim_location(spark, folder, target)
    previous = read_table(spark, folder, "ubicacion_previa")
    prev = {r.id_ubicacion: (r.alcaldia, r.colonia, r.latitud) for r in previous.collect()}
    now = {r.id_ubicacion: (r.alcaldia, r.colonia) for r in out.collect()}
    assert all(now[k] == v[:2] for k, v in prev.items())
    assert len(now) == out.count()
    pairs = [(r.alcaldia, r.colonia) for r in out.collect()]
    assert len(pairs) == len(set(pairs))
    staged = read_table(spark, folder, "consumo_crudo")
    seen = {(r.alcaldia, r.colonia) for r in staged.where("alcaldia is not null and colonia is not null").select("alcaldia", "colonia").distinct().collect()}
    assert seen <= set(pairs)
    twice = append_new_locations(spark, staged, target)
    assert twice.count() == out.count()


def test_gate_names_consumption_first_when_both_facts_are_empty(spark):
    empty_c = spark.createDataFrame([], "id_fact long")
    empty_w = spark.createDataFrame([], "id_fact_clima long")
    with pytest.raises(quality.QualityError, match="fact_consumo_agua"):
        quality.require_not_empty(quality.fact_counts(empty_c, empty_w))
    with pytest.raises(quality.QualityError, match="fact_clima"):
        quality.require_not_empty(quality.fact_counts(spark.range(3).withColumnRenamed("id", "id_fact"), empty_w))


def test_registered_views_answer_sql_like_the_jobs(spark, data_dir):
    from hidromet.plans import dashboard, loads, reports

    folder = f"{data_dir}/odd"
    assert [r.vista for r in loads.register_views(spark, folder).collect()] == [
        "vw_consumo_clima_bimestral",
        "vw_consumo_por_alcaldia",
        "vw_consumo_por_indice_desarrollo",
        "vw_correlacion_clima_consumo",
    ]
    by_sql = spark.sql("SELECT * FROM vw_consumo_clima_bimestral ORDER BY anio, bimestre").collect()
    assert [tuple(r) for r in by_sql] == [tuple(r) for r in reports.consumption_weather_by_period(spark, folder).collect()]
    per_borough = spark.sql("SELECT * FROM vw_consumo_por_alcaldia").collect()
    assert sorted(map(tuple, per_borough), key=repr) == sorted(map(tuple, reports.consumption_by_borough_period(spark, folder).collect()), key=repr)
    corr = spark.sql("SELECT * FROM vw_correlacion_clima_consumo").first()
    assert tuple(corr) == tuple(reports.weather_consumption_correlation(spark, folder).first())
    counts = spark.sql("SELECT count(*) AS n FROM fact_consumo_agua").first().n
    assert counts == dict((r.tabla, r.registros) for r in loads.build_warehouse(spark, folder).collect())["fact_consumo_agua"]
    assert dashboard.borough_ranking(spark, folder).count() == spark.sql("SELECT count(DISTINCT alcaldia) AS n FROM vw_consumo_por_alcaldia").first().n


def test_reports_from_a_published_build_equal_reports_from_raw_tables(spark, data_dir):
    from hidromet.operators import rankings
    from hidromet.operators import reports as rep
    from hidromet.plans import dashboard, reports

    folder = f"{data_dir}/odd"
    root = tempfile.mkdtemp(prefix="wh-pub-")
    c, w = inputs(spark, folder)
    wh.load_warehouse(spark, c, w, root)
    facts, days = wh.published_inputs(spark, root)
    from_build = rep.as_report(rep.consumption_weather(facts, days)).orderBy("anio", "bimestre").collect()
    assert [tuple(r) for r in from_build] == [tuple(r) for r in reports.consumption_weather_by_period(spark, folder).collect()]
    ranking = rep.as_report(rankings.borough_ranking(rep.consumption_by(facts, rep.PERIOD + ["alcaldia"]))).collect()
    assert [tuple(r) for r in ranking] == [tuple(r) for r in dashboard.borough_ranking(spark, folder).collect()]
    with pytest.raises(FileNotFoundError):
        wh.published_inputs(spark, tempfile.mkdtemp(prefix="wh-none-"))


def test_quarantine_and_fact_partition_the_staged_records(spark, data_dir):
    from hidromet.plans import loads, reports

    folder = f"{data_dir}/odd"
    dropped = reports.dropped_consumption_rows(spark, folder).count()
    facts = loads.build_fact_consumption(spark, folder).count()
    assert dropped + facts == read_table(spark, folder, "consumo_crudo").count()


def test_unforced_rerun_leaves_published_files_untouched(spark, golden):
    root = tempfile.mkdtemp(prefix="wh-")
    c, w = inputs(spark, golden)
    wh.load_warehouse(spark, c, w, root)

    def snapshot():
        out = {}
        for dirpath, _, names in os.walk(root):
            for n in names:
                p = os.path.join(dirpath, n)
                out[p] = (os.path.getsize(p), os.path.getmtime(p))
        return out

    before = snapshot()
    wh.load_warehouse(spark, c, w, root).collect()
    assert snapshot() == before


def test_build_ids_sort_by_creation_time():
    ids = [wh.new_build_id() for _ in range(50)]
    assert ids == sorted(ids) and len(set(ids)) == len(ids)
