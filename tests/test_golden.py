"""Hand-worked expected results on the golden input."""

import tempfile
from datetime import date

import pytest

from hidromet.plans import dashboard, loads, maps, quality, reports

from golden import write_golden


@pytest.fixture(scope="module")
def golden(spark):
    return write_golden(spark, tempfile.mkdtemp(prefix="golden-") + "/t")


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_consumption_weather_by_period(spark, golden):
    assert rows(reports.consumption_weather_by_period(spark, golden)) == [
        (2019, 1, 340.01, 11.33, 17.25, 0, 1, 1.5),
        (2019, 2, 500.0, 26.51, 20.0, 1, 0, 0.0),
        (2019, 3, 150.0, 6.0, 24.0, 0, 0, 12.25),
    ]


def test_borough_ranking_puts_null_total_first(spark, golden):
    assert rows(dashboard.borough_ranking(spark, golden)) == [
        ("Milpa Alta", None, None, 1, 1),
        ("Coyoacán", 600.01, 30.01, 3, 2),
        ("TLAHUAC", 450.0, 5.0, 4, 3),
    ]


def test_intensity_classes(spark, golden):
    got = {r.alcaldia: (r.clase, r.leyenda_max) for r in dashboard.intensity_classes(spark, golden).collect()}
    assert got == {"Milpa Alta": (None, 600.01), "Coyoacán": (4, 600.01), "TLAHUAC": (3, 600.01)}


def test_table_counts(spark, golden):
    got = dict(rows(loads.build_warehouse(spark, golden)))
    assert got == {"dim_tiempo": 8, "dim_ubicacion": 3, "dim_indice_des": 4, "fact_consumo_agua": 8, "fact_clima": 5}


def test_location_means_include_dropped_rows(spark, golden):
    dim = {(r.alcaldia, r.colonia): (r.latitud, r.longitud) for r in loads.build_dim_location(spark, golden).collect()}
    assert dim[("Coyoacán", "Centro")] == pytest.approx((19.33, -99.13))
    assert dim[("TLAHUAC", "Centro")] == pytest.approx((19.28, -99.00))
    assert len(dim) == 3


def test_per_record_and_per_period_means_differ(spark, golden):
    per_record = {r.alcaldia: r.consumo_promedio for r in reports.top_boroughs(spark, golden).collect()}
    per_period = {r.alcaldia: r.consumo_promedio for r in dashboard.top_boroughs_rollup(spark, golden).collect()}
    assert per_record["Coyoacán"] == 25.0
    assert per_period["Coyoacán"] == 30.01


def test_correlations_and_kpis(spark, golden):
    corr = reports.weather_consumption_correlation(spark, golden).first()
    assert corr.correlacion_consumo_temperatura == pytest.approx(-0.628475, abs=1e-6)
    assert corr.correlacion_consumo_lluvia == pytest.approx(-0.935319, abs=1e-6)
    k = reports.dashboard_kpis(spark, golden).first()
    assert (k.consumo_total, k.consumo_promedio, k.bimestres) == (990.01, 14.61, 3)
    assert k.correlacion_consumo_temperatura == pytest.approx(-0.628475, abs=1e-6)


def test_kpis_for_one_bimester(spark, golden):
    assert tuple(reports.dashboard_kpis(spark, golden, b=2).first()) == (500.0, 26.51, 1, None, None)
    assert tuple(reports.dashboard_kpis(spark, golden, b=4).first()) == (None, None, 0, None, None)
    assert tuple(reports.dashboard_kpis(spark, golden, b=0).first())[:3] == (990.01, 14.61, 3)


def test_kpis_by_bimester_has_every_filter(spark, golden):
    got = {r.filtro: r.bimestres for r in reports.kpis_by_bimester(spark, golden).collect()}
    assert got == {0: 3, 1: 1, 2: 1, 3: 1, 4: 0, 5: 0, 6: 0}


def test_borough_extremes(spark, golden):
    got = {r.extremo: (r.alcaldia, r.total_agua, r.ranking) for r in dashboard.borough_extremes(spark, golden).collect()}
    assert got == {"mayor": ("Coyoacán", 600.01, 2), "menor": ("Milpa Alta", None, 1)}


def test_join_boundaries_matches_loosely_and_keeps_unmatched(spark, golden):
    got = {r.nombre: (r.alcaldia, r.ranking) for r in maps.join_boundaries(spark, golden).collect()}
    assert got == {
        "Coyoacán": ("Coyoacán", 2),
        "Tláhuac": ("TLAHUAC", 3),
        "Milpa Alta": ("Milpa Alta", 1),
        "Tlalpan": (None, None),
    }
    layer = {r.nombre: r.clase for r in maps.borough_map_layer(spark, golden).collect()}
    assert layer == {"Coyoacán": 4, "Tláhuac": 3, "Milpa Alta": None, "Tlalpan": None}


def test_coverage_names_the_borough_without_data(spark, golden):
    assert rows(quality.check_coverage(spark, golden)) == [("Tlalpan",)]


def test_period_series_labels(spark, golden):
    assert [r.etiqueta for r in reports.period_series(spark, golden).collect()] == ["2019 B1", "2019 B2", "2019 B3"]
    assert [r.etiqueta for r in reports.period_series(spark, golden, b=3).collect()] == ["2019 B3"]


def test_lookup_ignores_case_and_accents(spark, golden):
    assert [r.alcaldia for r in dashboard.lookup_borough(spark, golden, "tláhuac").collect()] == ["TLAHUAC"]
    assert dashboard.lookup_borough(spark, golden, " ... ").count() == 0
    assert dashboard.lookup_borough(spark, golden, "Nowhere").count() == 0


def test_quarantine_reasons(spark, golden):
    got = sorted(r.motivo for r in reports.dropped_consumption_rows(spark, golden).collect())
    assert got == ["colonia", "indice_des"]
    rec = reports.load_reconciliation(spark, golden).first()
    assert (rec.filas_staging, rec.filas_hecho, rec.filas_descartadas) == (10, 8, 2)


def test_sensor_errors_and_name_variants(spark, golden):
    from hidromet.plans import quality as q

    assert q.weather_sensor_errors(spark, golden).count() == 0
    variants = maps.borough_name_variants(spark, golden).collect()
    assert {(r.clave, r.variantes, r.registros) for r in variants} == {("coyoacan", 1, 3), ("tlahuac", 1, 4), ("milpa alta", 1, 1)}


def test_json_export_keeps_nulls_as_null(spark, golden):
    import glob
    import json

    target = tempfile.mkdtemp(prefix="json-") + "/out"
    back = dashboard.export_report_json(spark, golden, target)
    lines = [json.loads(line) for path in sorted(glob.glob(f"{target}/part-*")) for line in open(path, encoding="utf-8")]
    milpa = next(o for o in lines if o["alcaldia"] == "Milpa Alta")
    assert milpa == {"alcaldia": "Milpa Alta", "total_agua": None, "consumo_promedio": None, "registros": 1, "ranking": 1}
    assert isinstance(next(o for o in lines if o["alcaldia"] == "Coyoacán")["total_agua"], float)
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in dashboard.borough_ranking(spark, golden).collect())


def test_borough_period_change(spark, golden):
    got = {(r.alcaldia, r.bimestre): (r.total_anterior, r.cambio, r.cambio_pct) for r in reports.borough_period_change(spark, golden).collect()}
    assert got[("TLAHUAC", 1)] == (None, None, None)
    assert got[("TLAHUAC", 2)] == (40.0, 160.0, 400.0)
    assert got[("TLAHUAC", 3)] == (200.0, -50.0, -25.0)
    assert got[("TLAHUAC", 4)] == (150.0, -90.0, -60.0)
    assert got[("Coyoacán", 2)][:2] == (300.01, -0.01)
    assert got[("Milpa Alta", 3)] == (None, None, None)


def test_classes_by_period(spark, golden):
    assert sorted(rows(reports.consumption_by_dev_index_period(spark, golden))) == [
        (2019, 1, "ALTO", 100.01, 10.0, 1),
        (2019, 1, "BAJO", 240.0, 12.0, 2),
        (2019, 2, "ALTO", 300.0, 45.01, 1),
        (2019, 2, "BAJO", 200.0, 8.0, 1),
        (2019, 3, "BAJO", 150.0, 6.0, 1),
        (2019, 3, "MEDIO", None, None, 1),
        (2019, 4, "BAJO", 60.0, 2.0, 1),
    ]


def test_classes_by_borough_largest_first_within_a_period(spark, golden):
    assert rows(reports.consumption_by_borough_dev_index(spark, golden)) == [
        (2019, 1, "Coyoacán", "BAJO", 200.0, 20.0),
        (2019, 1, "Coyoacán", "ALTO", 100.01, 10.0),
        (2019, 1, "TLAHUAC", "BAJO", 40.0, 4.0),
        (2019, 2, "Coyoacán", "ALTO", 300.0, 45.01),
        (2019, 2, "TLAHUAC", "BAJO", 200.0, 8.0),
        (2019, 3, "Milpa Alta", "MEDIO", None, None),
        (2019, 3, "TLAHUAC", "BAJO", 150.0, 6.0),
        (2019, 4, "TLAHUAC", "BAJO", 60.0, 2.0),
    ]


def test_class_totals_put_null_first_and_round_half_up(spark, golden):
    assert rows(reports.dev_index_totals(spark, golden)) == [("MEDIO", None, None), ("BAJO", 650.0, 8.0), ("ALTO", 400.01, 27.51)]


def test_weather_summary(spark, golden):
    assert rows(reports.weather_summary_by_period(spark, golden)) == [
        (2019, 1, 17.25, 20.5, 10.0, 1.5),
        (2019, 2, 20.0, 28.0, 12.0, 0.0),
        (2019, 3, 24.0, 24.0, 24.0, 12.25),
    ]


def test_written_period_that_disagrees_with_the_date(spark, golden):
    assert rows(reports.source_period_mismatch(spark, golden)) == [(2019, 9, 2019, 3, 1)]


def test_consumption_by_use(spark, golden):
    got = rows(reports.consumption_by_use(spark, golden))
    assert len(got) == 21
    assert sorted(r for r in got if r[4] is not None) == [
        (2019, 1, "Coyoacán", "domestico", 3.0, 2.0, 0.3),
        (2019, 1, "Coyoacán", "mixto", 1.0, 4.0, 0.1),
        (2019, 1, "Coyoacán", "no_domestico", 6.0, 5.0, 0.6),
    ]


def test_one_hot_day_is_a_spell(spark, golden):
    assert rows(reports.heat_wave_spells(spark, golden)) == [(date(2019, 3, 10), date(2019, 3, 10), 1, 28.0)]


def test_boroughs_beside_the_weather(spark, golden):
    got = {(r.bimestre, r.alcaldia): (r.total_agua, r.temp_promedio, r.total_lluvia) for r in reports.consumption_weather_by_borough_period(spark, golden).collect()}
    assert got == {
        (1, "Coyoacán"): (300.01, 17.25, 1.5),
        (1, "TLAHUAC"): (40.0, 17.25, 1.5),
        (2, "Coyoacán"): (300.0, 20.0, 0.0),
        (2, "TLAHUAC"): (200.0, 20.0, 0.0),
        (3, "TLAHUAC"): (150.0, 24.0, 12.25),
        (3, "Milpa Alta"): (None, 24.0, 12.25),
    }
    fits = {r.alcaldia: (r.correlacion_consumo_temperatura, r.correlacion_consumo_lluvia) for r in reports.borough_weather_correlation(spark, golden).collect()}
    assert fits["TLAHUAC"] == pytest.approx((0.58939, 0.10056), abs=1e-4)
    assert fits["Coyoacán"] == pytest.approx((-1.0, 1.0))
    assert fits["Milpa Alta"] == (None, None)
